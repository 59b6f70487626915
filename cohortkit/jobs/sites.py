"""Activation by site and by primary language.

Language access is one of the barriers the activation analysis is meant to
surface. Site B's extract records a primary language; site A keeps it in an
extract of its own. The two-site view
compares activation between the sites on the deduplicated two-site cohort,
each patient counted once, at the site of their first extract row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.functions import normalize_key, standardize_missing
from cohortkit.jobs import sql_common as _q
from cohortkit.operators.dedup import keep_first
from cohortkit.operators.rates import ranked_rate_summary
from cohortkit.plans import cohort as plan
from cohortkit.plans.changes import RECORD_FIELDS, complete_records
from cohortkit.plans.linkage import language_gaps
from cohortkit.sources.extracts import (
    EXTRACT_ORDER,
    PATIENT_EXTRACT,
    PATIENT_EXTRACT_ALT,
    PATIENT_FIELDS,
    PATIENT_LANGUAGE_EXTRACT,
    read_extract,
)
from cohortkit.sources.headers import Field, field_column, match_fields

LANGUAGE_FIELD = Field("primary_language", ("PrimaryLanguage",))


def rate_by_primary_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Site B activation rate per cleaned primary language, highest first,
    over one row per patient (the first in extract order)."""
    raw = read_extract(spark, data_dir, PATIENT_EXTRACT_ALT)
    header = match_fields(raw.columns, (LANGUAGE_FIELD,))["primary_language"]
    language = standardize_missing(field_column(raw, header))
    rows = plan.clean_patient_rows(raw, PATIENT_EXTRACT_ALT, extra={"primary_language": language})
    first = keep_first(rows, ["patient_id"], list(EXTRACT_ORDER), ("primary_language", "activated_flag"))
    return ranked_rate_summary(first, "primary_language")


def rate_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activation rate per site over the two-site cohort, highest first."""
    parts = [
        plan.clean_patient_rows(read_extract(spark, data_dir, t), t, extra={"site": F.lit(site)})
        for t, site in ((PATIENT_EXTRACT, "A"), (PATIENT_EXTRACT_ALT, "B"))
    ]
    first = keep_first(parts[0].unionByName(parts[1]), ["patient_id"], list(EXTRACT_ORDER), ("site", "activated_flag"))
    return ranked_rate_summary(first, "site")


def language_access_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activation rate per primary language at both sites, against the site's overall rate."""
    patients = plan.patients_clean(read_extract(spark, data_dir, PATIENT_EXTRACT), PATIENT_EXTRACT, columns=("activated_flag",))
    answers = read_extract(spark, data_dir, PATIENT_LANGUAGE_EXTRACT)
    answers = answers.select(*EXTRACT_ORDER, normalize_key("PatientDurableKey").alias("patient_id"), F.col("PrimaryLanguage").alias("language"))
    asked = keep_first(answers, ["patient_id"], list(EXTRACT_ORDER), ("language",))
    site_a = patients.join(asked, "patient_id", "left").select("patient_id", "activated_flag", "language")

    raw = read_extract(spark, data_dir, PATIENT_EXTRACT_ALT)
    language = field_column(raw, match_fields(raw.columns, (LANGUAGE_FIELD,))["primary_language"])
    rows = plan.clean_patient_rows(raw, PATIENT_EXTRACT_ALT, extra={"language": language})
    site_b = keep_first(rows, ["patient_id"], list(EXTRACT_ORDER), ("activated_flag", "language"))
    return language_gaps({"A": site_a, "B": site_b})


def patient_complete_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each patient's first known answer to every question, from all extracts of both sites."""
    parts = []
    for site, table in (("A", PATIENT_EXTRACT), ("B", PATIENT_EXTRACT_ALT)):
        raw = read_extract(spark, data_dir, table)
        smoking = standardize_missing(field_column(raw, match_fields(raw.columns, PATIENT_FIELDS)["smoking_status"]))
        parts.append(plan.clean_patient_rows(raw, table, extra={"smoking_text": smoking, "site": F.lit(site)}))
    return complete_records(parts[0].unionByName(parts[1]))


# Reference SQL (DuckDB, tables registered as views under their names).

RATE_BY_PRIMARY_LANGUAGE_SQL = _q.ranked_summary_sql(
    "SELECT * FROM ("
    + _q.clean_rows("patient_extract_alt", _q.PATIENT_HEADERS_B).replace(
        " FROM patient_extract_alt", f", {_q.clean('Primary_Language')} AS primary_language FROM patient_extract_alt"
    )
    + ") QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY extracted_at, src_file, src_line) = 1",
    "primary_language",
)

RATE_BY_SITE_SQL = _q.ranked_summary_sql(
    "SELECT * FROM ("
    + _q.clean_rows("patient_extract", _q.PATIENT_HEADERS_A).replace(" FROM patient_extract", ", 'A' AS site FROM patient_extract")
    + " UNION ALL "
    + _q.clean_rows("patient_extract_alt", _q.PATIENT_HEADERS_B).replace(
        " FROM patient_extract_alt", ", 'B' AS site FROM patient_extract_alt"
    )
    + ") QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY extracted_at, src_file, src_line) = 1",
    "site",
)

LANGUAGE_ACCESS_GAP_SQL = (
    "WITH l AS (SELECT * FROM (SELECT *, " + _q.trim("PatientDurableKey") + " AS patient_id FROM patient_language_extract) "
    "QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY extracted_at, src_file, src_line) = 1), "
    f"p AS (SELECT 'A' AS site, a.activated_flag, l.PrimaryLanguage AS answer FROM ({_q.CLEAN_A}) a "
    "LEFT JOIN l ON a.patient_id = l.patient_id WHERE a.patient_id IS NOT NULL UNION ALL "
    f"SELECT 'B', {_q.flag('PORTAL_STATUS')}, Primary_Language FROM patient_extract_alt "
    f"WHERE {_q.trim('Patient_Durable_Key')} IS NOT NULL QUALIFY row_number() OVER "
    f"(PARTITION BY {_q.trim('Patient_Durable_Key')} ORDER BY extracted_at, src_file, src_line) = 1), "
    f"g AS (SELECT site, lower({_q.clean('answer')}) AS language, count(*)::BIGINT AS n, sum(activated_flag) AS k FROM p GROUP BY ALL) "
    "SELECT site, language, n, k::DOUBLE / n::DOUBLE AS activation_rate, k::DOUBLE / n::DOUBLE - "
    "(sum(k) OVER (PARTITION BY site))::DOUBLE / (sum(n) OVER (PARTITION BY site))::DOUBLE AS gap FROM g"
)


def _answers(table: str, headers: dict, site: str) -> str:
    return _q.clean_rows(table, headers).replace(
        f" FROM {table}", f", {_q.clean(headers['smoking_status'])} AS smoking_text, '{site}' AS site FROM {table}"
    )


def _text_of(field: str) -> str:
    return "smoking_text" if field == "smoking_group" else field


_FIRST = "ORDER BY extracted_at, src_file, src_line, site"

PATIENT_COMPLETE_RECORD_SQL = (
    f"WITH r AS ({_answers('patient_extract', _q.PATIENT_HEADERS_A, 'A')} UNION ALL "
    f"{_answers('patient_extract_alt', _q.PATIENT_HEADERS_B, 'B')}), g AS (SELECT patient_id, "
    + ", ".join(
        f"first({_text_of(f)} {_FIRST}) AS first_{f}, first({_text_of(f)} {_FIRST}) FILTER ({_text_of(f)} <> 'Missing') AS known_{f}"
        for f in RECORD_FIELDS
    )
    + f", first(activated_flag {_FIRST}) FILTER (portal_status <> 'Missing') AS flag FROM r WHERE patient_id IS NOT NULL GROUP BY patient_id) "
    "SELECT patient_id, "
    + ", ".join(_q.smoking("known_smoking_group") + " AS smoking_group" if f == "smoking_group" else f"coalesce(known_{f}, 'Missing') AS {f}" for f in RECORD_FIELDS)
    + ", coalesce(flag, 0)::BIGINT AS activated_flag, list_filter(["
    + ", ".join(f"CASE WHEN first_{f} = 'Missing' AND known_{f} IS NOT NULL THEN '{f}' END" for f in sorted(RECORD_FIELDS))
    + "], lambda x: x IS NOT NULL) AS filled_fields FROM g"
)
