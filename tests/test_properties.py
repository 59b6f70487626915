"""Properties that hold for any input."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cohortkit.functions import standardize_missing
from cohortkit.functions.text import MISSING_SENTINELS, WHITESPACE
from cohortkit.jobs import cohort
from tests.conftest import rows_of, sf_dir

texts = st.one_of(
    st.none(),
    st.sampled_from(list(MISSING_SENTINELS) + ["Missing", "White", "Unknown Race"]),
    st.text(alphabet=st.sampled_from(list(WHITESPACE) + list("aNn/*Uk ")), max_size=8),
)


@settings(max_examples=30, deadline=None)
@given(st.lists(st.tuples(texts, st.sampled_from(["", " ", "\t", "　", "\xa0 "])), min_size=1, max_size=20))
def test_standardize_missing_is_idempotent_and_ignores_padding(spark, rows):
    df = spark.createDataFrame([(v, None if v is None else pad + v + pad) for v, pad in rows], "v string, padded string")
    once = df.select(standardize_missing("v").alias("a"), standardize_missing("padded").alias("b"))
    got = once.select("a", "b", standardize_missing("a").alias("c")).collect()
    for a, b, c in got:
        assert a == b == c
        assert a is not None


def test_cohort_invariants(spark):
    d = sf_dir("odd")
    clean = cohort.patients_clean(spark, d)
    master = cohort.patient_master(spark, d)
    assert clean.count() == master.count()
    assert clean.select("patient_id").distinct().count() == clean.count()
    n_ids = clean.where(F.col("patient_id").isNotNull()).count()
    for job in (cohort.summary_age, cohort.summary_race, cohort.summary_smoking):
        assert job(spark, d).agg(F.sum("n")).first()[0] == n_ids


def test_results_do_not_depend_on_partition_count(spark):
    d = sf_dir("odd")
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = rows_of(cohort.patient_master(spark, d))
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        b = rows_of(cohort.patient_master(spark, d))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert a == b
