"""Consecutive pairs within ordered per-key sequences, without putting any
key's whole sequence in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.session import checkpoint_dir


def consecutive_pairs(df: DataFrame, key: str, order_by: list[str], value: str, partitions: int | None = None) -> DataFrame:
    """(key, from_value, to_value) for every row and the next row of the same
    key in ``order_by`` order. Order keys must be unique within a key.

    Rows are range-partitioned by (key, order) so a key with very many rows
    spans several partitions ("chunks") instead of one task. Successors are
    taken within each (chunk, key) group, whose size is bounded by the chunk
    size; then the last row of each (chunk, key) is paired with the first
    row of that key's next chunk. A key spans at most ``partitions`` chunks,
    so the stitching groups are small. The range-partitioned rows are
    checkpointed so both steps see the same chunks.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = F.struct(*order_by)
    ranged = (
        df.select(key, ordered.alias("_o"), F.col(value).alias("_v"))
        .repartitionByRange(n, key, "_o")
        .withColumn("_chunk", F.spark_partition_id())
        .checkpoint()
    )
    within = Window.partitionBy("_chunk", key).orderBy("_o")
    inner = (
        ranged.withColumn("_next", F.lead(F.struct(F.lit(True).alias("present"), F.col("_v").alias("v"))).over(within))
        .where(F.col("_next").isNotNull())
        .select(key, F.col("_v").alias("from_value"), F.col("_next")["v"].alias("to_value"))
    )
    edges = ranged.groupBy("_chunk", key).agg(
        F.min(F.struct("_o", "_v")).alias("_first"), F.max(F.struct("_o", "_v")).alias("_last")
    )
    across = Window.partitionBy(key).orderBy(F.col("_first")["_o"])
    boundary = (
        edges.withColumn("_next_first", F.lead("_first").over(across))
        .where(F.col("_next_first").isNotNull())
        .select(key, F.col("_last")["_v"].alias("from_value"), F.col("_next_first")["_v"].alias("to_value"))
    )
    return inner.unionByName(boundary)
