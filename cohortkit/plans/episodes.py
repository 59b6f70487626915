"""Visits grouped into episodes of care."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LONGEST_GAP = 30


def care_episodes(rows: DataFrame, longest_gap: int = LONGEST_GAP) -> DataFrame:
    """One row per patient and episode: visit days that follow each other within ``longest_gap`` days.

    ``rows`` are conformed encounter rows with ``key_counted``. They become one
    row per patient and visit day before anything is put in order, so even an id
    that holds a large share of all visits has no more rows than there are days.
    """
    dated = rows.where(F.col("patient_id").isNotNull() & F.col("visit_time").isNotNull())
    days = dated.groupBy("patient_id", F.to_date("visit_time").alias("day")).agg(F.sum("key_counted").alias("encounters"))
    order = Window.partitionBy("patient_id").orderBy("day")
    starts = F.coalesce(F.date_diff("day", F.lag("day").over(order)) > longest_gap, F.lit(True))
    numbered = days.withColumn("starts", starts.cast("bigint")).withColumn("episode", F.sum("starts").over(order))
    return numbered.groupBy("patient_id", "episode").agg(
        F.min("day").alias("start_date"),
        F.max("day").alias("end_date"),
        F.count(F.lit(1)).alias("visit_days"),
        F.sum("encounters").cast("bigint").alias("encounter_count"),
    )
