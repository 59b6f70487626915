"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.worktables import WorkTables


def connected_components(links: DataFrame, tables: WorkTables) -> DataFrame:
    """``node`` and ``root`` (the component's smallest node) for links ``a``, ``b``.

    Roots themselves have no row. In turn, every node's larger and smaller
    neighbours are linked to the smallest node it knows, until all links lead
    to a root. The number of rounds grows with the logarithm of the longest
    chain, and no round makes more links than it was given.
    """
    edges = tables.keep(
        links.where(F.col("a") != F.col("b")).select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct()
    )
    state = _summary(edges)
    while True:
        both = edges.unionByName(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        lowest = both.groupBy("node").agg(F.min("root").alias("low"))
        lowest = lowest.select("node", F.least("node", "low").alias("low"))
        raised = both.join(lowest, "node").where(F.col("root") > F.col("node")).select(F.col("root").alias("node"), F.col("low").alias("root"))
        lowest = raised.groupBy("node").agg(F.min("root").alias("low"))
        joined = raised.join(lowest, "node").where(F.col("root") != F.col("low")).select(F.col("root").alias("node"), F.col("low").alias("root"))
        edges = tables.keep(joined.unionByName(lowest.withColumnRenamed("low", "root")).distinct())
        before, state = state, _summary(edges)
        if state == before:
            return edges


def _summary(edges: DataFrame) -> tuple:
    hashes = [F.bit_xor(F.xxhash64(F.lit(seed), "node", "root")) for seed in (1, 2)]
    return tuple(edges.agg(F.count(F.lit(1)), *hashes).first())
