"""Text cleaners for ids, categories and the portal status."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that count as white space when trimming: the Unicode white-space
# set (what Python's str.strip() removes). Spark's trim() only removes U+0020.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Answers that mean "no answer", compared after trimming and lower-casing.
MISSING_SENTINELS = (
    "",
    "na",
    "n/a",
    "null",
    "none",
    "unknown",
    "*unknown",
    "unspecified",
    "*unspecified",
    "*not applicable",
    "not applicable",
)

MISSING_LABEL = "Missing"

# Cell texts a pandas-style CSV reader turns into a missing value, compared
# exactly (case-sensitive, before trimming).
READER_NA_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; null stays null."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def normalize_key(c: Column | str) -> Column:
    """Patient or visit id as a join key: text, trimmed; case and leading zeros kept."""
    return strip(_col(c).cast("string"))


def standardize_missing(
    c: Column | str,
    sentinels: tuple[str, ...] = MISSING_SENTINELS,
    label: str = MISSING_LABEL,
    null_as: str | None = MISSING_LABEL,
) -> Column:
    """Trim, then map blanks and no-answer sentinels (any case) to ``label``.

    Other values keep their case. A null input becomes ``null_as``.
    """
    s = strip(c)
    return (
        F.when(s.isNull(), F.lit(null_as))
        .when(F.lower(s).isin(list(sentinels)), F.lit(label))
        .otherwise(s)
    )


def normalize_status(c: Column | str) -> Column:
    """Trimmed, lower-cased status; null or blank becomes ``missing``."""
    return F.coalesce(F.nullif(F.lower(strip(c)), F.lit("")), F.lit("missing"))


def activation_flag(c: Column | str, positive: str = "activated") -> Column:
    """1 when the normalised status equals ``positive``, else 0; never null."""
    return (normalize_status(c) == F.lit(positive)).cast("bigint")


def nan_compat(c: Column | str, tokens: tuple[str, ...] = READER_NA_TOKENS) -> Column:
    """Reproduce older CSV-reader output: null and reader NA tokens become 'nan'.

    The comparison is exact and happens before trimming, as the reader does it.
    """
    c = _col(c)
    return F.when(c.isNull() | c.isin(list(tokens)), F.lit("nan")).otherwise(c)
