"""A patient table that can leave the house: no ids, no dates, no rare combinations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.plans.cohort import DIMENSIONS

# Characteristics are given up in this order, the most telling ones last.
HIDDEN_FIRST = ("sex_assigned_at_birth", "smoking_group", "omb_ethnicity", "omb_race", "birth_year_bin")

SMALLEST_GROUP = 11

_BLOCK = 10_000


def shareable_rows(master: DataFrame, smallest: int = SMALLEST_GROUP) -> DataFrame:
    """Patients with their characteristics, of which every combination is held by
    at least ``smallest`` of them.

    In turn, each characteristic is hidden (null) for patients whose
    combination of all five, as it then stands, is rarer than that. What
    is still rare in the end is left out, fewer than ``smallest`` rows.

    All of this happens on counts per combination. The rows are then made anew from
    the counts, so neither a value nor the order of the result leads
    back to a patient, and no large group has to fit one task.
    """
    copied = ["activated_flag", "encounter_count_group"]

    def counted(rows: DataFrame, n) -> DataFrame:
        return rows.groupBy(*DIMENSIONS, *copied).agg(n.alias("_n"))

    alike = F.sum("_n").over(Window.partitionBy(*DIMENSIONS))
    counts = counted(master, F.count(F.lit(1)))
    for name in HIDDEN_FIRST:
        hidden = counts.withColumn("_alike", alike).withColumn(name, F.when(F.col("_alike") >= smallest, F.col(name)))
        counts = counted(hidden, F.sum("_n"))
    counts = counts.withColumn("_alike", alike).where(F.col("_alike") >= smallest)

    partitions = int(master.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    start = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_n") - 1, F.lit(_BLOCK).cast("bigint")))
    blocks = counts.withColumn("_start", start).repartition(partitions)
    size = F.least(F.lit(_BLOCK), F.col("_n") - F.col("_start")).cast("int")
    rows = blocks.select("*", F.explode(F.array_repeat(F.lit(0), size)).alias("_row"))
    return rows.select("birth_year_bin", "omb_race", "omb_ethnicity", "smoking_group", "sex_assigned_at_birth", *copied)
