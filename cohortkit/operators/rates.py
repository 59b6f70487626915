"""Activation-rate tables and the statistics built on them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _rate(activated: Column, rows: Column) -> Column:
    # Ratio of two exact integer totals: the result does not depend on the
    # order in which partial sums are combined.
    return (activated.cast("double") / rows.cast("double")).alias("activation_rate")


def rate_by_group(
    df: DataFrame, dims: list[str] | str, flag: str = "activated_flag", id_col: str = "patient_id"
) -> DataFrame:
    """Per group: ``n`` (rows with a non-null id) and the mean of the 0/1 flag
    over all rows of the group. Null group values are kept as a group."""
    dims = [dims] if isinstance(dims, str) else dims
    return df.groupBy(*dims).agg(
        F.count(F.col(id_col)).cast("bigint").alias("n"),
        _rate(F.sum(F.col(flag)), F.count(F.lit(1))),
    )


def with_position(summary: DataFrame, label: str, rate: str = "activation_rate") -> DataFrame:
    """Number groups from 1 by rate descending, then label ascending.

    The window has no partition key, so it runs in one task; it is only ever
    applied to an aggregated summary with one row per group label.
    """
    w = Window.orderBy(F.desc(rate), F.asc(label))
    return summary.withColumn("position", F.row_number().over(w).cast("int"))


def ranked_rate_summary(df: DataFrame, dim: str) -> DataFrame:
    """Rate per value of ``dim``, highest first, with a ``position`` column."""
    return with_position(rate_by_group(df, dim), dim).orderBy("position")


def long_by_dimension(df: DataFrame, dims: list[str], keep: list[str]) -> DataFrame:
    """One row per input row and dimension: ``dimension``, ``value`` and ``keep``."""
    return df.unpivot(
        ids=keep, values=dims, variableColumnName="dimension", valueColumnName="value"
    )


def rates_by_dimension(
    df: DataFrame, dims: list[str], flag: str = "activated_flag", id_col: str = "patient_id"
) -> DataFrame:
    """Rate for every value of every dimension in one long table, in one scan."""
    long = long_by_dimension(df, dims, [id_col, flag])
    return rate_by_group(long, ["dimension", "value"], flag=flag, id_col=id_col)


def extreme_groups(rates: DataFrame, rate: str = "activation_rate") -> DataFrame:
    """Values at each dimension's highest and lowest rate, ties included."""
    w = Window.partitionBy("dimension")
    marked = rates.withColumn("_max", F.max(rate).over(w)).withColumn("_min", F.min(rate).over(w))
    hi = marked.where(F.col(rate) == F.col("_max")).withColumn("extreme", F.lit("highest"))
    lo = marked.where(F.col(rate) == F.col("_min")).withColumn("extreme", F.lit("lowest"))
    return hi.unionByName(lo).select("dimension", "extreme", "value", "n", rate)
