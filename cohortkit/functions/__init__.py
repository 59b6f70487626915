"""Column-level cleaners. Every function returns a Spark ``Column`` built only
from built-in expressions, so it stays inside whole-stage code generation."""

from cohortkit.functions.bands import USAGE_BANDS, bin_right_closed, fill_count, usage_band
from cohortkit.functions.dates import DATE_FORMATS, parse_timestamp
from cohortkit.functions.recode import SMOKING_RULES, recode, recode_smoking
from cohortkit.functions.text import (
    MISSING_LABEL,
    MISSING_SENTINELS,
    READER_NA_TOKENS,
    WHITESPACE,
    activation_flag,
    nan_compat,
    normalize_key,
    normalize_status,
    standardize_missing,
    strip,
)

__all__ = [
    "DATE_FORMATS",
    "MISSING_LABEL",
    "MISSING_SENTINELS",
    "READER_NA_TOKENS",
    "SMOKING_RULES",
    "USAGE_BANDS",
    "WHITESPACE",
    "activation_flag",
    "bin_right_closed",
    "fill_count",
    "nan_compat",
    "normalize_key",
    "normalize_status",
    "parse_timestamp",
    "recode",
    "recode_smoking",
    "standardize_missing",
    "strip",
    "usage_band",
]
