"""The whole job on a small made-up pair of CSV extracts."""

import os
import tempfile

import pytest

from cohortkit.plans.job import run_cohort_job
from cohortkit.sources.csv import read_raw_csv
from cohortkit.sources.headers import MissingColumnsError

# Made-up patients: messy header spellings, no first-race column, an unused
# column, a padded duplicate id, and ids that differ only by leading zeros.
PATIENTS = '''Durable Key,Portal Status,Patient Birth Year Bin,smoking status,OMB Race,OmbEthnicity,Sex Assigned At Birth,Notes
P1,Activated,1980,Never,White,Not Hispanic,Female,"said ""hello"""
" P1 ",Inactivated,1990,Former,Asian,Hispanic,Male,duplicate
P2," activated ",1980,Former,Asian,*Unspecified,Male,
P3,Not Activated,1990,Every Day,White,Hispanic,Unknown,
P4,,1990,Never Smoker,NA,"  ",Female,
P5,ACTIVATED,*Unknown,Former Smoker,"Other, Multiple",Not Hispanic,Male,
007,Pending,1980,Non-smoker,White,not applicable,Female,
7,Activated,1970,,Asian,Hispanic,Male,
'''

# Made-up encounters: a repeated key, a null key, two bad dates and an orphan.
ENCOUNTERS = '''EncounterKey,Patient Durable Key,Date,Department
E1,P1,2024-01-05,a
E2, P1,2024-03-01,a
E2,P1,not a date,b
E3,P2,2023-12-31,a
,P3,2024-02-02,b
E4,P5,2024-02-30,a
E5,P9,2024-04-04,b
'''

MASTER = {
    "P1": ("Activated", "1980", "Never", "White", "Not Hispanic", "Missing", "Female", 1, 3, "2024-03-01", "2-3"),
    "P2": ("activated", "1980", "Former", "Asian", "Missing", "Missing", "Male", 1, 1, "2023-12-31", "1"),
    "P3": ("Not Activated", "1990", "Current", "White", "Hispanic", "Missing", "Missing", 0, 0, "2024-02-02", "0"),
    "P4": ("Missing", "1990", "Passive / Not Assessed", "Missing", "Missing", "Missing", "Female", 0, 0, None, "0"),
    "P5": ("ACTIVATED", "Missing", "Passive / Not Assessed", "Other, Multiple", "Not Hispanic", "Missing", "Male", 1, 1, None, "1"),
    "007": ("Pending", "1980", "Current", "White", "Missing", "Missing", "Female", 0, 0, None, "0"),
    "7": ("Activated", "1970", "Passive / Not Assessed", "Asian", "Hispanic", "Missing", "Male", 1, 0, None, "0"),
}


def _folder(name, text):
    d = tempfile.mkdtemp(prefix=f"golden-{name}-")
    with open(os.path.join(d, f"{name}.csv"), "w", encoding="utf-8", newline="") as fh:
        fh.write(text)
    return d


@pytest.fixture(scope="module")
def inputs(spark):
    return read_raw_csv(spark, _folder("patients", PATIENTS)), read_raw_csv(spark, _folder("encounters", ENCOUNTERS))


def test_missing_mandatory_header_writes_nothing(spark, inputs):
    patients, encounters = inputs
    out = tempfile.mkdtemp(prefix="golden-bad-")
    with pytest.raises(MissingColumnsError):
        run_cohort_job(spark, patients.drop("Portal Status"), out, encounters)
    with pytest.raises(MissingColumnsError):
        run_cohort_job(spark, patients, out, encounters.drop("Patient Durable Key"))
    assert os.listdir(out) == []


def test_cluster_conf_scales_partitions_with_input(spark):
    from cohortkit.session import cluster_conf, input_size_bytes

    size = input_size_bytes(spark, _folder("patients", PATIENTS))
    assert size == len(PATIENTS.encode("utf-8"))
    assert cluster_conf(size)["spark.sql.shuffle.partitions"] == "200"
    large = 100 * 1024**4
    conf = cluster_conf(large)
    splits, partitions = large // int(conf["spark.sql.files.maxPartitionBytes"]), int(conf["spark.sql.shuffle.partitions"])
    assert partitions > 5000 and splits * partitions <= 1.1e9
