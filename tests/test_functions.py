"""Truth tables of the column cleaners."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cohortkit.functions import (
    activation_flag,
    fill_count,
    nan_compat,
    normalize_key,
    normalize_status,
    parse_timestamp,
    recode_smoking,
    standardize_missing,
    usage_band,
)


def _apply(spark, fn, values, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("v"))).collect()]


def test_normalize_key_trims_unicode_space_keeps_case_and_zeros(spark):
    got = _apply(spark, normalize_key, ["\tP1 ", "　007 ", " ", None, "p1"])
    assert got == ["P1", "007", "", None, "p1"]


def test_standardize_missing(spark):
    missing = [None, "", "  ", "NONE", "*Not Applicable", " N/A\t", "unknown", "*UNSPECIFIED", "null", "na"]
    assert _apply(spark, standardize_missing, missing) == ["Missing"] * len(missing)
    kept = ["Unknown Race", "*None", "Declined", " White ", "Missing"]
    assert _apply(spark, standardize_missing, kept) == ["Unknown Race", "*None", "Declined", "White", "Missing"]


def test_status_and_flag(spark):
    assert _apply(spark, normalize_status, [None, " ", "Unknown", " ACTIVATED "]) == [
        "missing",
        "missing",
        "unknown",
        "activated",
    ]
    values = ["Activated", " ACTIVATED ", "Inactivated", "Not Activated", None, "Activated - Proxy Only"]
    assert _apply(spark, activation_flag, values) == [1, 1, 0, 0, 0, 0]


@pytest.mark.parametrize(
    "raw,group",
    [
        ("never", "Never"),
        (" NEVER ", "Never"),
        ("Former", "Former"),
        ("Every Day", "Current"),
        ("Some Days", "Current"),
        ("Light Smoker", "Current"),
        ("Former heavy smoker", "Current"),
        ("Non-smoker", "Current"),
        ("Smoker, Current Status Unknown", "Current"),
        ("Never Smoker", "Passive / Not Assessed"),
        ("Former Smoker", "Passive / Not Assessed"),
        ("Passive smoker", "Passive / Not Assessed"),
        ("Never Assessed", "Passive / Not Assessed"),
        ("vapes", "Passive / Not Assessed"),
        (None, "Passive / Not Assessed"),
        ("*Unknown", "Passive / Not Assessed"),
    ],
)
def test_smoking_recode(spark, raw, group):
    assert _apply(spark, recode_smoking, [raw]) == [group]


def test_parse_timestamp(spark):
    values = [
        "2024-03-05",
        "3/5/2024",
        "20240305",
        "2024-03-05 10:11:12",
        "3/5/2024 2:07 PM",
        "3/5/2024 14:07",
        "3/5/2024 2:07:09 pm",
        "03/05/2024 14:07:09",
        "3/5/24",
        "2024-02-30",
        "13/45/2021",
        "00/00/0000",
        "not a date",
        "TBD",
        "0",
        "",
        " 2024-03-05",
        "2024-3-5",
        None,
    ]
    t = dt.datetime
    assert _apply(spark, parse_timestamp, values) == [
        t(2024, 3, 5),
        t(2024, 3, 5),
        t(2024, 3, 5),
        t(2024, 3, 5, 10, 11, 12),
        t(2024, 3, 5, 14, 7),
        t(2024, 3, 5, 14, 7),
        t(2024, 3, 5, 14, 7, 9),
        t(2024, 3, 5, 14, 7, 9),
        t(2024, 3, 5),
    ] + [None] * 10


def test_parse_timestamp_ignores_session_time_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # 2:30 AM does not exist in New York on that day; the wall clock is kept
        got = _apply(spark, parse_timestamp, ["3/10/2024 2:30 AM"])
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == [dt.datetime(2024, 3, 10, 2, 30)]


def test_bands_are_closed_on_the_right(spark):
    counts = [0, 1, 2, 3, 4, 10, 11, 500]
    got = _apply(spark, lambda c: usage_band(c), counts, "bigint")
    assert got == ["0", "1", "2-3", "2-3", "4-10", "4-10", "11+", "11+"]
    assert _apply(spark, fill_count, [None, 4], "bigint") == [0, 4]


def test_nan_compat(spark):
    got = _apply(spark, nan_compat, [None, "", "NA", "n/a", "NaN", " NA", "Unknown", "x"])
    assert got == ["nan", "nan", "nan", "nan", "nan", " NA", "Unknown", "x"]
