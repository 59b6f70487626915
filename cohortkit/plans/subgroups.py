"""Activation in combinations of characteristics, and in groups of very different size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.plans.cohort import DIMENSIONS

SMALLEST_SUBGROUP = 100


def lowest_subgroups(clean: DataFrame, smallest: int = SMALLEST_SUBGROUP) -> DataFrame:
    """Combinations of one to five characteristics with a lower activation rate
    than every broader group, so that each characteristic named adds to the gap.

    Characteristics that a group leaves open are null. Patients are counted
    per combination of all five first. Groups below ``smallest`` patients go before any are
    compared, which loses nothing, as a broader group is never smaller.
    """
    dims = list(DIMENSIONS)
    total = {"n": F.count("patient_id"), "activated": F.sum("activated_flag"), "rows": F.count(F.lit(1))}
    counts = clean.groupBy(*dims).agg(*(c.alias(name) for name, c in total.items()))
    groups = counts.cube(*dims).agg(F.grouping_id().cast("int").alias("open"), *(F.sum(name).alias(name) for name in total))
    rate = F.col("activated").cast("double") / F.col("rows").cast("double")
    groups = groups.where(F.col("n") >= smallest).withColumn("activation_rate", rate)

    # bit i of ``open``, from the left, says that characteristic i is left open
    every = (1 << len(dims)) - 1
    wider = F.filter(F.sequence(F.lit(0), F.lit(every)), lambda m: (m.bitwiseAND(F.col("open")) == F.col("open")) & (m != F.col("open")))

    def values(mask):
        closed = [mask.bitwiseAND(F.lit((every + 1) >> (i + 1))) == 0 for i in range(len(dims))]
        return F.struct(mask.alias("open"), *(F.when(c, F.col(d)).alias(d) for c, d in zip(closed, dims)))

    named = groups.where(F.col("open") != every)
    pairs = named.withColumn("mask", F.explode(wider)).select(values(F.col("open")).alias("group"), values(F.col("mask")).alias("broader"))
    rates = groups.select(values(F.col("open")).alias("broader"), F.col("activation_rate").alias("rate"))
    least = pairs.join(rates, "broader").groupBy("group").agg(F.min("rate").alias("least"))
    lower = named.withColumn("group", values(F.col("open"))).join(least, "group").where("activation_rate < least")
    position = F.rank().over(Window.orderBy("activation_rate"))
    return lower.select(*dims, "n", "activation_rate", position.cast("int").alias("position"))


def shrunken_rates(reach: DataFrame) -> DataFrame:
    """Adds ``shrunken_rate``: each department's rate, drawn towards the overall
    one the more, the fewer patients it has.

    The beta prior is fitted to all departments by its moments: ``spread`` is the share of
    the variance between departments that chance does not explain. The
    windows hold one row per department.
    """
    every = Window.partitionBy()
    n = F.col("patients").cast("double")

    def total(c):
        return F.sum(c).over(every)

    sums = reach.withColumns({"_n": total(n), "_squares": total(n * n), "_others": total(F.lit(1.0)) - 1})
    sums = sums.withColumn("_mean", total(F.col("activated_patients").cast("double")) / F.col("_n"))
    mean, others = F.col("_mean"), F.col("_others")
    scatter = F.try_divide(n * (F.col("reach") - mean) * (F.col("reach") - mean), mean * (1 - mean))
    spread = F.try_divide(F.col("_scatter") - others, F.col("_n") - F.col("_squares") / F.col("_n") - others)
    sums = sums.withColumn("_scatter", total(scatter)).withColumn("_spread", F.least(F.greatest(F.coalesce(spread, F.lit(0.0)), F.lit(0.0)), F.lit(1.0)))
    share = F.col("_spread")
    shrunken = F.try_divide(share * F.col("activated_patients") + (1 - share) * mean, share * n + 1 - share)
    return sums.select(*reach.columns, shrunken.alias("shrunken_rate"))
