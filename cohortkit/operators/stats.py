"""Statistics over small aggregated tables: Wilson intervals, Pearson
chi-square and its upper-tail probability."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

# Two-sided 95% normal quantile.
Z_95 = 1.959963984540054


def wilson_interval(k: Column, m: Column, z: float = Z_95) -> tuple[Column, Column]:
    """Lower and upper bound of the Wilson score interval for k successes in m trials."""
    m = m.cast("double")
    p = k.cast("double") / m
    z2 = F.lit(z * z)
    denom = F.lit(1.0) + z2 / m
    center = (p + z2 / (F.lit(2.0) * m)) / denom
    half = F.lit(z) * F.sqrt(p * (F.lit(1.0) - p) / m + z2 / (F.lit(4.0) * m * m)) / denom
    return center - half, center + half


def _upper_gamma_regularized(a: float, x: float) -> float:
    """Q(a, x) = Gamma(a, x) / Gamma(a): series below a + 1, continued
    fraction above (modified Lentz)."""
    if x <= 0:
        return 1.0
    log_prefix = -x + a * math.log(x) - math.lgamma(a)
    if x < a + 1:
        term = total = 1.0 / a
        n = a
        for _ in range(10000):
            n += 1
            term *= x / n
            total += term
            if abs(term) < abs(total) * 1e-16:
                break
        return max(0.0, 1.0 - total * math.exp(log_prefix))
    tiny = 1e-300
    b = x + 1 - a
    c = 1 / tiny
    d = 1 / b
    h = d
    for i in range(1, 10000):
        an = -i * (i - a)
        b += 2
        d = an * d + b
        d = tiny if abs(d) < tiny else d
        c = b + an / c
        c = tiny if abs(c) < tiny else c
        d = 1 / d
        delta = d * c
        h *= delta
        if abs(delta - 1) < 1e-16:
            break
    return math.exp(log_prefix) * h


def chi2_upper_tail(statistic: float, df: float) -> float:
    """P(X >= statistic) for a chi-square variable with ``df`` degrees of freedom."""
    return _upper_gamma_regularized(df / 2.0, statistic / 2.0)


@F.pandas_udf(DoubleType())
def chi2_sf(statistic: pd.Series, df: pd.Series) -> pd.Series:
    """Vectorised upper tail of the chi-square distribution (null in, null out)."""
    out = np.full(len(statistic), np.nan)
    for i, (x, k) in enumerate(zip(statistic, df)):
        if pd.notna(x) and pd.notna(k) and k > 0:
            out[i] = chi2_upper_tail(float(x), float(k))
    return pd.Series(out).where(pd.notna(statistic), None)


def chi_square_by_dimension(counts: DataFrame) -> DataFrame:
    """Pearson chi-square test of independence of group and a 0/1 flag.

    ``counts`` has one row per (dimension, value) with ``rows`` (m) and
    ``activated`` (k). Expected cells are row total times column total over
    the grand total. When a dimension has one group, or every row shares one
    flag value, the statistic and p-value are null.
    """
    w = Window.partitionBy("dimension")
    n_all = F.sum("rows").over(w).cast("double")
    k_all = F.sum("activated").over(w).cast("double")
    m = F.col("rows").cast("double")
    k = F.col("activated").cast("double")
    e1 = m * F.col("_k") / F.col("_n")
    e0 = m * (F.col("_n") - F.col("_k")) / F.col("_n")
    cells = (
        counts.withColumn("_n", n_all)
        .withColumn("_k", k_all)
        # Degenerate dimensions have an expected cell of 0; their statistic is
        # nulled below, so the cells divide without failing.
        .withColumn("_cell", F.try_divide((k - e1) * (k - e1), e1) + F.try_divide(((m - k) - e0) * ((m - k) - e0), e0))
    )
    per_dim = cells.groupBy("dimension").agg(
        F.count(F.lit(1)).cast("bigint").alias("groups"),
        F.sum("_cell").alias("_stat"),
        F.first("_n").alias("_n"),
        F.first("_k").alias("_k"),
    )
    degenerate = (F.col("groups") <= 1) | (F.col("_k") == 0) | (F.col("_k") == F.col("_n"))
    stat = F.when(~degenerate, F.col("_stat"))
    out = per_dim.select(
        "dimension", "groups", stat.alias("statistic"), (F.col("groups") - 1).cast("bigint").alias("df")
    )
    return out.withColumn("p_value", chi2_sf(F.col("statistic"), F.col("df").cast("double")))
