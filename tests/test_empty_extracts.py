"""Audits of an extract without rows, and of a small one, against literal rows."""

from cohortkit.plans import quality

SCHEMA = "DurableKey string, Visits int"


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_duplicate_audit(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert _rows(quality.duplicate_audit(empty, "DurableKey", "t")) == [("t", 0, 0, 0)]
    some = spark.createDataFrame([(" 1", 1), ("1", 2), (None, 3), (None, 4), ("", 5), ("01", 6)], SCHEMA)
    assert _rows(quality.duplicate_audit(some, "DurableKey", "t")) == [("t", 6, 4, 2)]


def test_extract_profile(spark):
    empty = spark.createDataFrame([], SCHEMA)
    expected = [("t", "DurableKey", 0, 0, 0, None, None), ("t", "Visits", 0, 0, 0, None, None)]
    assert _rows(quality.extract_profile(empty, "t")) == expected
    some = spark.createDataFrame([("a", 1), ("a", None), ("abc", 1), (None, 2)], SCHEMA)
    expected = [("t", "DurableKey", 4, 1, 2, 1, 3), ("t", "Visits", 4, 1, 2, None, None)]
    assert _rows(quality.extract_profile(some, "t")) == expected
