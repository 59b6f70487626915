"""Attaching per-key roll-ups to an entity table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def attach_rollup(entities: DataFrame, rollup: DataFrame, key: str) -> DataFrame:
    """Left equi-join of a one-row-per-key roll-up onto the entities.

    Every entity is kept, roll-up keys without an entity are dropped, and since
    the roll-up is unique on ``key`` no entity can be repeated. A null key
    matches nothing. No broadcast is forced: the roll-up grows with the number
    of patients, so the strategy is left to adaptive execution, which
    broadcasts only when the measured size is under the broadcast threshold
    and otherwise sort-merges on the hash partitioning both aggregates already
    have.
    """
    return entities.join(rollup, on=key, how="left")


def join_splitting_hot_keys(
    rows: DataFrame, lookup: DataFrame, row_key: str, lookup_key: str, how: str = "left", min_share: float = 0.01
) -> DataFrame:
    """Join fact rows to a lookup that is unique per key, with hot keys split off.

    Keys holding at least ``min_share`` of the rows (a placeholder id can hold
    a third of them) would land in one shuffle partition. They are found from
    a partial-aggregated count per key; there are at most ``1 / min_share`` of
    them, so their lookup rows (one per key) are broadcast and joined to the
    hot rows without a shuffle, while all other rows take the ordinary
    shuffle join. In a left join, rows without a key match nothing and are
    not shuffled at all.
    """
    if how == "left":
        unnamed = rows.where(rows[row_key].isNull())
        unnamed = unnamed.select("*", *(F.lit(None).cast(f.dataType).alias(f.name) for f in lookup.schema.fields))
        named = rows.where(rows[row_key].isNotNull())
        return _join_named(named, lookup, row_key, lookup_key, how, min_share).unionByName(unnamed)
    return _join_named(rows, lookup, row_key, lookup_key, how, min_share)


def _join_named(rows: DataFrame, lookup: DataFrame, row_key: str, lookup_key: str, how: str, min_share: float) -> DataFrame:
    total = rows.count()
    if total == 0:
        return rows.join(lookup, rows[row_key] == lookup[lookup_key], how)
    counts = rows.groupBy(row_key).agg(F.count(F.lit(1)).alias("_n"))
    hot = [
        r[0]
        for r in counts.where((F.col("_n") >= F.lit(min_share * total)) & F.col(row_key).isNotNull())
        .select(row_key)
        .limit(int(1 / min_share) + 1)
        .collect()
    ]
    if not hot:
        return rows.join(lookup, rows[row_key] == lookup[lookup_key], how)
    is_hot = F.coalesce(rows[row_key].isin(hot), F.lit(False))
    hot_rows = rows.where(is_hot)
    cold_rows = rows.where(~is_hot)
    hot_lookup = F.broadcast(lookup.where(lookup[lookup_key].isin(hot)))
    hot_part = hot_rows.join(hot_lookup, hot_rows[row_key] == hot_lookup[lookup_key], how)
    cold_part = cold_rows.join(lookup, cold_rows[row_key] == lookup[lookup_key], how)
    return hot_part.unionByName(cold_part)
