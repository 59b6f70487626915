"""Activation-rate analyses of the patient master.

Every rate here is ``activated / rows`` over cleaned groups; ``n`` counts the
rows with a non-null patient id (the single null-id row counts in the rate but
not in ``n``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortkit.functions.bands import USAGE_BAND_LABELS, bin_right_closed
from cohortkit.operators.rates import extreme_groups, long_by_dimension, rate_by_group, rates_by_dimension
from cohortkit.operators.stats import chi_square_by_dimension, wilson_interval
from cohortkit.plans.cohort import DIMENSIONS


def dimension_rates(master: DataFrame) -> DataFrame:
    """Rate for every value of the five characteristics, in one long table."""
    return rates_by_dimension(master, list(DIMENSIONS))


def extremes(master: DataFrame) -> DataFrame:
    """Highest- and lowest-rate values of each characteristic, ties kept."""
    return extreme_groups(dimension_rates(master))


def dimension_counts(master: DataFrame) -> DataFrame:
    """Per dimension and value: all rows (m) and activated rows (k)."""
    long = long_by_dimension(master, list(DIMENSIONS), ["activated_flag"])
    return long.groupBy("dimension", "value").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.sum("activated_flag").cast("bigint").alias("activated"),
    )


def rate_gap_vs_overall(master: DataFrame) -> DataFrame:
    """Each group's rate minus the overall rate, and its ratio to the best
    rate of its characteristic. Every dimension covers all rows, so the
    overall rate is the per-dimension total, taken with a window over the
    small rate table instead of a separate pass."""
    long = long_by_dimension(master, list(DIMENSIONS), ["patient_id", "activated_flag"])
    g = long.groupBy("dimension", "value").agg(
        F.count("patient_id").cast("bigint").alias("n"),
        F.sum("activated_flag").alias("_k"),
        F.count(F.lit(1)).alias("_m"),
    )
    w = Window.partitionBy("dimension")
    rate = F.col("_k").cast("double") / F.col("_m").cast("double")
    overall = F.sum("_k").over(w).cast("double") / F.sum("_m").over(w).cast("double")
    best = F.max("activation_rate").over(w)
    return (
        g.withColumn("activation_rate", rate)
        .withColumn("overall_rate", overall)
        .withColumn("gap", F.col("activation_rate") - F.col("overall_rate"))
        .withColumn("ratio_to_best", F.when(best != 0, F.col("activation_rate") / best))
        .select("dimension", "value", "n", "activation_rate", "overall_rate", "gap", "ratio_to_best")
    )


def age_standardized_rate_by_race(master: DataFrame) -> DataFrame:
    """Race rates directly standardised to the overall birth-year mix.

    adjusted = sum_b w_b * rate(r, b) / sum_b w_b over the bins where race r
    has rows, with w_b the share of all rows in bin b. The common total
    cancels, so bin row counts serve as weights. The weighted sum is folded
    over the race's bins in label order (one short list per race, at most one
    entry per bin), so the floating-point result does not depend on how
    partial sums were combined.
    """
    cells = master.groupBy("omb_race", "birth_year_bin").agg(
        F.count("patient_id").alias("_n"),
        F.sum("activated_flag").alias("_k"),
        F.count(F.lit(1)).alias("_m"),
    )
    bins = master.groupBy("birth_year_bin").agg(F.count(F.lit(1)).alias("_w"))
    joined = cells.join(bins, "birth_year_bin")
    term = F.col("_w").cast("double") * (F.col("_k").cast("double") / F.col("_m").cast("double"))
    per_race = joined.groupBy("omb_race").agg(
        F.sum("_n").cast("bigint").alias("n"),
        (F.sum("_k").cast("double") / F.sum("_m").cast("double")).alias("crude_rate"),
        F.array_sort(F.collect_list(F.struct("birth_year_bin", term.alias("t")))).alias("_terms"),
        F.sum("_w").cast("double").alias("_wsum"),
    )
    weighted = F.aggregate("_terms", F.lit(0.0), lambda acc, x: acc + x["t"])
    return per_race.select("omb_race", "n", "crude_rate", (weighted / F.col("_wsum")).alias("adjusted_rate"))


def rate_confidence_intervals(master: DataFrame) -> DataFrame:
    """Each group's rate with a 95% Wilson score interval."""
    c = dimension_counts(master)
    lower, upper = wilson_interval(F.col("activated"), F.col("rows"))
    return c.select(
        "dimension",
        "value",
        "rows",
        "activated",
        (F.col("activated").cast("double") / F.col("rows").cast("double")).alias("activation_rate"),
        lower.alias("lower"),
        upper.alias("upper"),
    )


def activation_chi_square(master: DataFrame) -> DataFrame:
    """Pearson chi-square test of activation against each characteristic."""
    return chi_square_by_dimension(dimension_counts(master))


def small_cell_suppressed_rates(master: DataFrame, threshold: int = 11) -> DataFrame:
    """Rates ready for release: groups with n below ``threshold`` are suppressed."""
    rates = dimension_rates(master)
    small = F.col("n") < F.lit(threshold)
    return rates.select(
        "dimension",
        "value",
        F.when(~small, F.col("n")).alias("n"),
        F.when(~small, F.col("activation_rate")).alias("activation_rate"),
        small.alias("suppressed"),
    )


def rate_by_race_and_age(master: DataFrame) -> DataFrame:
    """Rate for each (race, birth-year bin) pair that occurs."""
    return rate_by_group(master, ["omb_race", "birth_year_bin"])


def rate_by_usage_band(master: DataFrame) -> DataFrame:
    """Rate per encounter usage band that occurs."""
    return rate_by_group(master, ["encounter_count_group"])


def usage_band_distribution(spark: SparkSession, master: DataFrame) -> DataFrame:
    """Patients per usage band, all five bands shown, with shares of all rows."""
    bands = spark.createDataFrame([(b, i) for i, b in enumerate(USAGE_BAND_LABELS)], "encounter_count_group string, _o int")
    counts = master.groupBy("encounter_count_group").agg(F.count(F.lit(1)).alias("_c"))
    joined = bands.join(counts, "encounter_count_group", "left")
    patients = F.coalesce(F.col("_c"), F.lit(0)).cast("bigint")
    total = F.sum("patients").over(Window.partitionBy(F.lit(1)))
    return (
        joined.select("encounter_count_group", "_o", patients.alias("patients"))
        .withColumn("share", F.col("patients").cast("double") / total.cast("double"))
        .orderBy("_o")
        .drop("_o")
    )


def encounter_counts_by_group(master: DataFrame) -> DataFrame:
    """Mean encounters per patient by characteristic value and activation."""
    long = long_by_dimension(master, list(DIMENSIONS), ["activated_flag", "encounter_count"])
    return long.groupBy("dimension", "value", "activated_flag").agg(
        F.count(F.lit(1)).cast("bigint").alias("patients"),
        (F.sum("encounter_count").cast("double") / F.count(F.lit(1)).cast("double")).alias("mean_encounters"),
    )


def top_utilizers(master: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` patients with the most encounters (ties by id ascending).

    ``orderBy().limit()`` plans a per-partition top-k followed by a merge of
    ``k`` rows per partition, so no task sorts the whole table.
    """
    order = [F.desc("encounter_count"), F.asc("patient_id")]
    top = master.where(F.col("patient_id").isNotNull()).orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
        "patient_id",
        "encounter_count",
        "activated_flag",
    )


# Days since the last visit, as right-closed bands; patients without a dated
# visit form their own band.
RECENCY_BANDS = (
    (-1, 90, "0-90 days"),
    (90, 180, "91-180 days"),
    (180, 365, "181-365 days"),
    (365, 730, "1-2 years"),
    (730, float("inf"), "over 2 years"),
)
NO_VISIT = "no dated visit"


def activation_by_visit_recency(master: DataFrame) -> DataFrame:
    """Activation rate by how long before the latest visit in the data each
    patient was last seen. The reference day is one scalar from the master."""
    latest = master.agg(F.max("last_encounter_date")).first()[0]
    days = F.datediff(F.lit(latest).cast("date"), F.to_date("last_encounter_date")) if latest else F.lit(None)
    band = F.coalesce(bin_right_closed(days, RECENCY_BANDS), F.lit(NO_VISIT))
    return rate_by_group(master.withColumn("recency_band", band), ["recency_band"])
