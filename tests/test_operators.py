"""Small operators on rows the tests build."""

import tempfile

import pytest

from cohortkit.operators.dedup import keep_first, keep_last
from cohortkit.operators.profile import distinct_values, table_shape
from cohortkit.sources.extracts import PATIENT_FIELDS, read_optional
from cohortkit.sources.headers import (
    MissingColumnsError,
    fill_absent_columns,
    match_fields,
    require_columns,
    spelling,
    with_addressable_headers,
)


def test_header_normalisation_and_alias_priority():
    assert spelling("Patient_Durable Key!") == "patientdurablekey"
    m = match_fields(["PatientDurableKey", "durable-key", "PORTAL STATUS"], PATIENT_FIELDS)
    # the first alias wins even when the second also matches
    assert m["patient_id"] == "durable-key"
    assert m["portal_status"] == "PORTAL STATUS"
    assert m["first_race"] is None


def test_headers_that_normalise_alike_let_the_later_one_win():
    m = match_fields(["Durable Key", "DURABLE_KEY", "PortalStatus"], PATIENT_FIELDS)
    assert m["patient_id"] == "DURABLE_KEY"


def test_headers_with_dots_or_differing_only_in_case(spark):
    df = spark.createDataFrame([("1", "Activated", "x")], "`Durable.Key` string, PortalStatus string, portalstatus string")
    assert [r.asDict() for r in with_addressable_headers(df).collect()] == [
        {"Durable_Key": "1", "PortalStatus": "Activated", "portalstatus_": "x"}
    ]
    repeated = with_addressable_headers(spark.range(1).selectExpr("'a' x", "'b' x", "'c' y"))
    assert [r.asDict() for r in repeated.collect()] == [{"x": "a", "y": "c"}]


def test_patients_need_a_row_order(spark):
    from cohortkit.plans.cohort import patients_clean

    rows = spark.createDataFrame([("1", "Pending"), ("1", "Activated")], "`Durable.Key` string, PortalStatus string")
    with pytest.raises(ValueError, match="src_line"):
        patients_clean(rows)
    placed = spark.createDataFrame([(3, "1", "Pending"), (2, "1", "Activated")], "src_line long, `Durable.Key` string, PortalStatus string")
    assert [(r.patient_id, r.activated_flag) for r in patients_clean(placed).collect()] == [("1", 1)]


def test_left_join_keeps_rows_without_a_key_out_of_the_shuffle(spark):
    from cohortkit.operators.joins import join_splitting_hot_keys

    rows = spark.createDataFrame([("a", 1), (None, 2), ("b", 3)], "k string, v int")
    lookup = spark.createDataFrame([("a", "A")], "id string, name string")
    joined = join_splitting_hot_keys(rows, lookup, "k", "id", min_share=0.9)
    assert sorted((r.v, r.name) for r in joined.collect() if r.name) == [(1, "A")]
    assert joined.count() == 3


def test_require_columns_names_what_is_missing(spark):
    df = spark.createDataFrame([("1",)], "DurableKey string")
    with pytest.raises(MissingColumnsError, match="portal_status"):
        require_columns(df, PATIENT_FIELDS, "patients")


def test_read_optional(spark):
    assert read_optional(spark, tempfile.mkdtemp() + "/absent") is None
    folder = tempfile.mkdtemp(prefix="optional-")
    spark.createDataFrame([(1,)], "x int").write.mode("overwrite").parquet(folder + "/t")
    assert read_optional(spark, folder + "/t", enabled=False) is None
    assert read_optional(spark, folder + "/t").count() == 1


def test_fill_absent_columns(spark):
    df = spark.createDataFrame([("a",)], "birth_year_bin string")
    out = fill_absent_columns(df, {"birth_year_bin": "Missing", "first_race": "Missing"})
    assert out.collect()[0].asDict() == {"birth_year_bin": "a", "first_race": "Missing"}


def test_keep_first_and_last_follow_the_order_and_treat_null_keys_as_one(spark):
    # made-up rows: two keys plus two null keys, out of order
    df = spark.createDataFrame(
        [("a", 2, "second"), ("a", 1, "first"), (None, 5, "n5"), (None, 3, "n3"), ("b", 9, "only")],
        "k string, o int, v string",
    )
    first = {r["k"]: r["v"] for r in keep_first(df, ["k"], ["o"]).collect()}
    last = {r["k"]: r["v"] for r in keep_last(df, ["k"], ["o"]).collect()}
    assert first == {"a": "first", None: "n3", "b": "only"}
    assert last == {"a": "second", None: "n5", "b": "only"}


def test_shape_and_distinct_values(spark):
    df = spark.createDataFrame([("x", 1), ("y", 2), ("x", 3), (None, 4)], "g string, n int")
    assert [tuple(r) for r in table_shape(df, "stage").collect()] == [("stage", 4, 2)]
    assert [r[0] for r in distinct_values(df, "g").collect()] == ["x", "y"]
