"""Count filling and right-closed banding."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Encounter usage bands: right-closed intervals and their labels.
USAGE_BANDS = (
    (-1.0, 0.0, "0"),
    (0.0, 1.0, "1"),
    (1.0, 3.0, "2-3"),
    (3.0, 10.0, "4-10"),
    (10.0, math.inf, "11+"),
)

USAGE_BAND_LABELS = tuple(label for _, _, label in USAGE_BANDS)


def fill_count(c: Column | str) -> Column:
    """Count of an unmatched row: null becomes 0."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c, F.lit(0)).cast("bigint")


def bin_right_closed(c: Column | str, bands=USAGE_BANDS) -> Column:
    """Label of the band (lo, hi] holding the value; null outside all bands.

    Spark's Bucketizer closes intervals on the left, which puts band edges one
    band too high, so the bands are a plain ``when`` chain.
    """
    c = F.col(c) if isinstance(c, str) else c

    def edge(x: float):
        # whole-number edges compare as integers, so integer counts need no cast
        return F.lit(int(x)) if float(x).is_integer() else F.lit(x)

    out = None
    for lo, hi, label in bands:
        cond = c > edge(lo)
        if not math.isinf(hi):
            cond = cond & (c <= edge(hi))
        out = (F.when if out is None else out.when)(cond, F.lit(label))
    return out.otherwise(F.lit(None).cast("string"))


def usage_band(count: Column | str) -> Column:
    """Encounter usage band of a (filled) encounter count."""
    return bin_right_closed(count, USAGE_BANDS)
