"""Rolling fact rows up to one row per entity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def counted_key(c: Column) -> Column:
    """1 for a usable encounter key (neither null nor empty), else 0."""
    return F.when(c.isNotNull() & (c != F.lit("")), F.lit(1)).otherwise(F.lit(0))


def rollup_by_key(
    df: DataFrame,
    key: str,
    count_flag: str | None,
    ts: str | None,
    count_name: str = "encounter_count",
    latest_name: str = "last_encounter_date",
) -> DataFrame:
    """One row per non-null ``key``: a count and the latest timestamp.

    With ``count_flag`` the count is the sum of that 0/1 column, otherwise the
    number of rows. Without ``ts`` no latest column is produced. Both
    aggregates have fixed-width buffers, so Spark runs a hash aggregate with a
    map-side partial step and a hot key costs one row per partition in the
    shuffle.
    """
    aggs = [
        (F.sum(F.col(count_flag)) if count_flag else F.count(F.lit(1))).cast("bigint").alias(count_name)
    ]
    if ts is not None:
        aggs.append(F.max(F.col(ts)).alias(latest_name))
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(*aggs)
