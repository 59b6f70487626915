"""Keeping one row per key in a defined order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _pick(df: DataFrame, keys: list[str], order_by: list[str], columns: tuple[str, ...] | None, pick) -> DataFrame:
    wanted = [c for c in df.columns if c not in keys and (columns is None or c in columns)]
    if not wanted:
        return df.select(*keys).distinct()
    # one struct, so that each row crosses the shuffle with its order columns once
    row = pick(F.struct(*wanted), F.struct(*order_by)).alias("_row")
    return df.groupBy(*keys).agg(row).select(*(F.col("_row")[c].alias(c) if c in wanted else c for c in df.columns if c in wanted or c in keys))


def keep_first(df: DataFrame, keys: list[str], order_by: list[str], columns: tuple[str, ...] | None = None) -> DataFrame:
    """The first row per key, by ``order_by`` ascending: the keys and ``columns`` (default: all).

    Only those columns are read and shuffled, so name them where few are
    needed: the optimizer can't tell from what is selected later. Written
    as a grouped ``min_by`` over the order columns, so the
    partial aggregate runs before the shuffle: a hot key (for example a
    placeholder id holding a third of all rows) is reduced to one row per input
    partition before anything moves, and no task ever holds a whole group. A
    null key forms one group. Rows equal in every order column must be copies
    of each other for the result to be unique.
    """
    return _pick(df, keys, order_by, columns, F.min_by)


def keep_last(df: DataFrame, keys: list[str], order_by: list[str], columns: tuple[str, ...] | None = None) -> DataFrame:
    """The last row per key, by ``order_by`` ascending (see keep_first)."""
    return _pick(df, keys, order_by, columns, F.max_by)
