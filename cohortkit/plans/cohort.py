"""The cohort job: clean patients, roll up encounters, build the patient
master and the activation summaries.

Data flow::

    patient extract --conform, clean, flag--> keep first per id --> patients_clean
    encounter extract --conform, parse--> count + latest per id --> encounter_summary
    patients_clean LEFT JOIN encounter_summary --zero-fill, band--> patient_master
    patient_master --rate per group--> summary_age / summary_race / summary_smoking
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.functions import (
    activation_flag,
    fill_count,
    nan_compat,
    normalize_key,
    parse_timestamp,
    recode_smoking,
    standardize_missing,
    usage_band,
)
from cohortkit.operators.dedup import keep_first
from cohortkit.operators.joins import attach_rollup
from cohortkit.operators.rates import ranked_rate_summary
from cohortkit.operators.rollup import counted_key, rollup_by_key
from cohortkit.sources.extracts import ENCOUNTER_FIELDS, EXTRACT_ORDER, PATIENT_FIELDS
from cohortkit.sources.headers import field_column, fill_absent_columns, match_fields, require_columns, with_addressable_headers

CATEGORY_FIELDS = ("birth_year_bin", "omb_race", "omb_ethnicity", "first_race", "sex_assigned_at_birth")

CLEAN_COLUMNS = (
    "patient_id",
    "portal_status",
    "birth_year_bin",
    "smoking_status",
    "smoking_group",
    "omb_race",
    "omb_ethnicity",
    "first_race",
    "sex_assigned_at_birth",
    "activated_flag",
)
MASTER_COLUMNS = CLEAN_COLUMNS + ("encounter_count", "last_encounter_date", "encounter_count_group")

# The five patient characteristics the activation analysis compares.
DIMENSIONS = ("birth_year_bin", "omb_race", "omb_ethnicity", "smoking_group", "sex_assigned_at_birth")


def clean_patient_rows(
    raw: DataFrame, source: str = "patients", nan_compat_mode: bool = False, extra: dict | None = None
) -> DataFrame:
    """Every patient row cleaned, not yet deduplicated, with the extract-order
    columns kept in front.

    ``nan_compat_mode`` reproduces the older CSV-reader output in which null
    cells and the reader's NA tokens come out as the text ``nan``. ``extra``
    adds more columns (name -> Column over ``raw``) after the standard ones.
    """
    raw = with_addressable_headers(require_columns(raw, PATIENT_FIELDS, source))
    m = match_fields(raw.columns, PATIENT_FIELDS)
    col = {name: field_column(raw, header) for name, header in m.items()}

    def category(name: str):
        if nan_compat_mode:
            if m[name] is None:
                return F.lit("Missing")
            return standardize_missing(nan_compat(col[name]))
        return standardize_missing(col[name])

    pid = normalize_key(col["patient_id"])
    if nan_compat_mode:
        pid = normalize_key(nan_compat(col["patient_id"]))
    smoking = recode_smoking(col["smoking_status"])
    order = [raw[c] for c in EXTRACT_ORDER if c in raw.columns]
    return raw.select(
        *order,
        pid.alias("patient_id"),
        category("portal_status").alias("portal_status"),
        category("birth_year_bin").alias("birth_year_bin"),
        smoking.alias("smoking_status"),
        smoking.alias("smoking_group"),
        category("omb_race").alias("omb_race"),
        category("omb_ethnicity").alias("omb_ethnicity"),
        category("first_race").alias("first_race"),
        category("sex_assigned_at_birth").alias("sex_assigned_at_birth"),
        activation_flag(col["portal_status"]).alias("activated_flag"),
        *[c.alias(name) for name, c in (extra or {}).items()],
    )


def dedup_patients(rows: DataFrame, columns: tuple[str, ...] = CLEAN_COLUMNS) -> DataFrame:
    """One row per patient_id (nulls form one), the first in extract order, with ``columns``.

    Raises an error if the rows don't say where they stand in their file:
    without ``src_line`` no row is the first.
    """
    order = [c for c in EXTRACT_ORDER if c in rows.columns]
    if "src_line" not in order:
        raise ValueError("patient rows need src_line, their place in the extract file, to keep the first of each patient")
    return keep_first(rows, ["patient_id"], order, columns).select(*(c for c in CLEAN_COLUMNS if c == "patient_id" or c in columns))


def patients_clean(
    raw: DataFrame, source: str = "patients", nan_compat_mode: bool = False, columns: tuple[str, ...] = CLEAN_COLUMNS
) -> DataFrame:
    """Clean patient extract rows into one row per patient: its id and ``columns``."""
    return dedup_patients(clean_patient_rows(raw, source, nan_compat_mode), columns)


def encounter_rows(raw: DataFrame, source: str = "encounters", keep: tuple[str, ...] = ()) -> DataFrame:
    """Encounter rows conformed: trimmed patient id, a 0/1 flag for a usable
    encounter key (absent when the extract has no key header), the parsed
    visit time (absent when there is no date header), and landing fields to ``keep``."""
    raw = with_addressable_headers(require_columns(raw, ENCOUNTER_FIELDS, source))
    m = match_fields(raw.columns, ENCOUNTER_FIELDS)
    cols = [normalize_key(raw[m["patient_id"]]).alias("patient_id")]
    if m["encounter_key"] is not None:
        cols.append(counted_key(raw[m["encounter_key"]]).alias("key_counted"))
    if m["enc_date"] is not None:
        cols.append(parse_timestamp(raw[m["enc_date"]]).alias("visit_time"))
    return raw.select(*cols, *keep)


def encounter_rows_of_sites(*extracts: DataFrame) -> DataFrame:
    """Conformed encounter rows of several sites; at a site without encounter keys, every row counts."""
    return reduce(DataFrame.unionByName, (fill_absent_columns(encounter_rows(raw), {"key_counted": 1}) for raw in extracts))


def summarize_encounter_rows(rows: DataFrame) -> DataFrame:
    """Roll conformed encounter rows up per non-null patient id."""
    return rollup_by_key(
        rows,
        "patient_id",
        "key_counted" if "key_counted" in rows.columns else None,
        "visit_time" if "visit_time" in rows.columns else None,
    )


def encounter_summary(raw: DataFrame, source: str = "encounters") -> DataFrame:
    """One row per trimmed non-null patient id: encounter_count (rows with a
    usable encounter key, or all rows when the extract has no key header) and
    last_encounter_date (latest parsed visit time)."""
    return summarize_encounter_rows(encounter_rows(raw, source))


def patient_master(clean: DataFrame, summary: DataFrame | None = None) -> DataFrame:
    """Attach the encounter roll-up to every cleaned patient.

    Without a summary the master is the clean table itself. Otherwise counts
    are zero-filled and banded; the latest date stays null when unmatched.
    """
    if summary is None:
        return clean
    joined = attach_rollup(clean, summary, "patient_id")
    count = fill_count(joined["encounter_count"])
    cols = [joined[c] for c in clean.columns] + [count.alias("encounter_count")]
    if "last_encounter_date" in summary.columns:
        cols.append(joined["last_encounter_date"])
    cols.append(usage_band(count).alias("encounter_count_group"))
    return joined.select(*cols)


def summary_by(master: DataFrame, dim: str) -> DataFrame:
    """Activation rate per cleaned value of ``dim``, highest first."""
    return ranked_rate_summary(master, dim)


SUMMARY_DIMENSIONS = {
    "summary_age": "birth_year_bin",
    "summary_race": "omb_race",
    "summary_smoking": "smoking_group",
}
