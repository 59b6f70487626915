"""How patients' portal status changes between consecutive extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.operators.dedup import keep_first
from cohortkit.operators.sequence import consecutive_pairs
from cohortkit.sources.extracts import EXTRACT_ORDER, ROW_IDENTITY


def status_transitions(rows: DataFrame, partitions: int | None = None) -> DataFrame:
    """Counts of (from_status, to_status) between consecutive extract rows of
    the same patient, over cleaned rows with a non-null id. A file landed
    twice counts once (rows equal in src_file and src_line are copies).
    ``patients``: distinct patients with that transition."""
    distinct_rows = (
        rows.where(F.col("patient_id").isNotNull())
        .groupBy(*ROW_IDENTITY)
        .agg(
            F.first("extracted_at").alias("extracted_at"),
            F.first("patient_id").alias("patient_id"),
            F.first("portal_status").alias("portal_status"),
        )
    )
    pairs = consecutive_pairs(distinct_rows, "patient_id", list(EXTRACT_ORDER), "portal_status", partitions)
    return pairs.groupBy(F.col("from_value").alias("from_status"), F.col("to_value").alias("to_status")).agg(
        F.count(F.lit(1)).cast("bigint").alias("transitions"),
        F.count_distinct("patient_id").cast("bigint").alias("patients"),
    )


def activation_by_extract_month(rows: DataFrame, partitions: int | None = None) -> DataFrame:
    """Activation of the cohort as it stood at the end of each extract month.

    At the end of month M every patient seen so far counts with their latest
    row in extract order. Rather than re-stating every patient for every
    month, the job takes the change each row makes (a first row adds a
    patient and its flag; a later row replaces the previous flag, found with
    the chunked consecutive-pairs step) and runs a cumulative sum over the
    months, a table with one row per month.
    """
    # calendar month of the extract in UTC, whatever the session time zone
    utc_day = F.date_from_unix_date(F.floor(F.unix_seconds("extracted_at") / 86400).cast("int"))
    month = F.trunc(utc_day, "month")
    distinct_rows = (
        rows.where(F.col("patient_id").isNotNull())
        .groupBy(*ROW_IDENTITY)
        .agg(
            F.first("extracted_at").alias("extracted_at"),
            F.first("patient_id").alias("patient_id"),
            F.first("activated_flag").alias("activated_flag"),
        )
        .withColumn("_state", F.struct(F.col("activated_flag").alias("flag"), month.alias("month")))
    )
    pairs = consecutive_pairs(distinct_rows, "patient_id", list(EXTRACT_ORDER), "_state", partitions)
    changes = pairs.select(
        F.col("to_value")["month"].alias("month"),
        F.lit(0).cast("bigint").alias("d_patients"),
        (F.col("to_value")["flag"] - F.col("from_value")["flag"]).cast("bigint").alias("d_activated"),
    )
    first = keep_first(distinct_rows.select("patient_id", *EXTRACT_ORDER, "_state"), ["patient_id"], list(EXTRACT_ORDER), ("_state",))
    arrivals = first.select(
        F.col("_state")["month"].alias("month"),
        F.lit(1).cast("bigint").alias("d_patients"),
        F.col("_state")["flag"].cast("bigint").alias("d_activated"),
    )
    # every extract month gets a row, also when nothing changed in it
    months = distinct_rows.select(
        F.col("_state")["month"].alias("month"),
        F.lit(0).cast("bigint").alias("d_patients"),
        F.lit(0).cast("bigint").alias("d_activated"),
    ).distinct()
    per_month = arrivals.unionByName(changes).unionByName(months).groupBy("month").agg(
        F.sum("d_patients").alias("d_patients"), F.sum("d_activated").alias("d_activated")
    )
    running = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return per_month.select(
        "month",
        F.sum("d_patients").over(running).cast("bigint").alias("patients"),
        F.sum("d_activated").over(running).cast("bigint").alias("activated"),
    ).withColumn("activation_rate", F.col("activated").cast("double") / F.col("patients").cast("double"))
