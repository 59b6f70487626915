"""Physical plan shape of the main jobs: pruned scans, the expected number of
shuffles, and no Python evaluation in the hot path."""

import contextlib
import io
import re

import pytest

from cohortkit.jobs import analysis, audits, cohort, inputs
from tests.conftest import sf_dir


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def _shuffles(plan: str) -> int:
    """Number of Exchange nodes in the node details of a formatted plan."""
    return sum(1 for line in plan.splitlines() if re.match(r"^\(\d+\) Exchange", line))


@pytest.fixture
def no_broadcast(spark):
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


def test_encounter_summary_is_one_partial_aggregate_and_one_shuffle(spark):
    plan = _plan(cohort.encounter_summary(spark, sf_dir("sf0.001")))
    assert _shuffles(plan) == 1
    assert "partial_sum" in plan and "partial_max" in plan
    assert "ReadSchema: struct<EncounterKey:string,PatientDurableKey:string,Date:string>" in plan
    assert "Python" not in plan


def test_patient_master_join_reuses_the_aggregates_partitioning(spark, no_broadcast):
    plan = _plan(inputs.master(spark, sf_dir("sf0.001")))
    assert "SortMergeJoin" in plan
    assert _shuffles(plan) == 2
    assert "Python" not in plan


@pytest.mark.parametrize(
    "job",
    [inputs.clean_patients, analysis.rates_by_dimension, audits.extract_profile, analysis.department_activation_reach],
)
def test_no_python_in_hot_path(spark, job):
    assert "Python" not in _plan(job(spark, sf_dir("sf0.001")))


def test_summaries_read_only_their_columns(spark):
    plan = _plan(cohort._ranked(spark, sf_dir("sf0.001"), "omb_race"))
    read = plan.split("ReadSchema:")[1].split("\n")[0]
    assert "struct<src_file:string,src_line:bigint,extracted_at:timestamp,DurableKey:string,PortalStatus:string,OmbRace:string>" in read


def test_patients_cross_the_shuffle_with_one_order_key(spark):
    plan = _plan(inputs.clean_patients(spark, sf_dir("sf0.001")))
    assert _shuffles(plan) == 1
    partial = next(part for part in plan.split("\n\n") if "partial_min_by" in part)
    assert partial.count("partial_min_by") == 1


def test_hot_key_join_splits_and_keeps_every_row(spark, no_broadcast):
    from pyspark.sql import functions as F

    from cohortkit.operators.joins import join_splitting_hot_keys

    # made-up facts: key 'hot' holds most rows, one key is null, one unknown
    facts = spark.createDataFrame(
        [("hot", i) for i in range(50)] + [("a", 1), ("b", 2), (None, 3), ("zz", 4)], "k string, v int"
    )
    lookup = spark.createDataFrame([("hot", "H"), ("a", "A"), ("b", "B")], "id string, name string")
    got = join_splitting_hot_keys(facts, lookup, "k", "id", "left", min_share=0.1)
    want = facts.join(lookup, facts["k"] == lookup["id"], "left")
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)
    assert "BroadcastHashJoin" in _plan(got) and "SortMergeJoin" in _plan(got)
    assert got.where(F.col("k") == "hot").count() == 50


def test_equal_patient_rows_are_counted_before_their_fields_are_stacked(spark):
    tree = _plan(audits.duplicate_patient_conflicts(spark, sf_dir("sf0.001"))).split("\n\n")[0]
    assert "HashAggregate" in tree[tree.index("Generate") :]
