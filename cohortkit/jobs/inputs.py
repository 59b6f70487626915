"""The site A inputs most jobs start from, read from ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortkit.plans import cohort as plan
from cohortkit.plans import utilization as U
from cohortkit.sources.extracts import (
    ENCOUNTER_EXTRACT,
    ENCOUNTER_FIELDS,
    PATIENT_EXTRACT,
    VISIT_DETAIL_FIELDS,
    read_extract,
)
from cohortkit.sources.headers import match_fields, require_columns


# What most analyses need of a patient besides the id.
FLAG = ("activated_flag",)
CHARACTERISTICS = (*plan.DIMENSIONS, "activated_flag")


def clean_patients(spark: SparkSession, data_dir: str, columns: tuple[str, ...] = plan.CLEAN_COLUMNS) -> DataFrame:
    """Site A patients_clean: the id and ``columns``."""
    return plan.patients_clean(read_extract(spark, data_dir, PATIENT_EXTRACT), PATIENT_EXTRACT, columns=columns)


def master(spark: SparkSession, data_dir: str, columns: tuple[str, ...] = plan.CLEAN_COLUMNS) -> DataFrame:
    """Site A patient_master with encounters on: the id, ``columns`` of the patient, and the roll-up."""
    encs = read_extract(spark, data_dir, ENCOUNTER_EXTRACT)
    return plan.patient_master(clean_patients(spark, data_dir, columns), plan.encounter_summary(encs, ENCOUNTER_EXTRACT))


def encounters(spark: SparkSession, data_dir: str) -> tuple[DataFrame, dict]:
    """The raw site A encounter extract and its matched headers, visit
    details (department, encounter type) included."""
    raw = read_extract(spark, data_dir, ENCOUNTER_EXTRACT)
    require_columns(raw, ENCOUNTER_FIELDS, ENCOUNTER_EXTRACT)
    return raw, match_fields(raw.columns, ENCOUNTER_FIELDS + VISIT_DETAIL_FIELDS)


def visits(spark: SparkSession, data_dir: str, extra_headers: dict[str, str] | None = None) -> DataFrame:
    """Site A encounter rows as (patient_id, visit_time[, extra columns])."""
    raw, m = encounters(spark, data_dir)
    return U.visits(raw, m["patient_id"], m["enc_date"], {k: raw[h] for k, h in (extra_headers or {}).items()})
