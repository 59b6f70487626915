"""Audit tables over the landed extracts and the site A job's stages."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.jobs import sql_common as _q
from cohortkit.plans import cohort as plan
from cohortkit.operators.profile import distinct_values, table_shape
from cohortkit.plans import drift, linkage, quality
from cohortkit.session import work_dir
from cohortkit.sources.extracts import (
    ALL_TABLES,
    ENCOUNTER_EXTRACT,
    ENCOUNTER_FIELDS,
    ENCOUNTER_TABLES,
    PATIENT_EXTRACT,
    PATIENT_FIELDS,
    PATIENT_TABLES,
    fields_for,
    read_extract,
)
from cohortkit.sources.headers import match_fields, require_columns
from cohortkit.sources.outputs import commit, new_run_id, output_path, read_output, write_output


def _schemas(spark: SparkSession, data_dir: str) -> dict:
    return {t: (read_extract(spark, data_dir, t).columns, fields_for(t)) for t in ALL_TABLES}


def _header(df: DataFrame, table: str, field: str) -> str:
    fields = fields_for(table)
    require_columns(df, fields, table)
    return match_fields(df.columns, fields)[field]


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def column_match_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which source header feeds each canonical field of each extract."""
    return quality.column_match_report(spark, _schemas(spark, data_dir))


def required_columns_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per extract, whether the mandatory headers are present (schema only)."""
    return quality.required_columns_check(spark, _schemas(spark, data_dir))


def extract_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """New answers and the change of mix in each month's patient extracts."""
    return _union([drift.extract_drift(read_extract(spark, data_dir, t), t) for t in PATIENT_TABLES])


def duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows removed by keeping one row per patient, per patient extract."""
    parts = []
    for t in PATIENT_TABLES:
        raw = read_extract(spark, data_dir, t)
        parts.append(quality.duplicate_audit(raw, _header(raw, t, "patient_id"), t))
    return _union(parts)


def stage_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and column counts of each stage of the site A job."""
    pats = read_extract(spark, data_dir, PATIENT_EXTRACT)
    encs = read_extract(spark, data_dir, ENCOUNTER_EXTRACT)
    clean = plan.patients_clean(pats, PATIENT_EXTRACT)
    master = plan.patient_master(clean, plan.encounter_summary(encs, ENCOUNTER_EXTRACT))
    # Raw extracts count only the headers that feed a canonical field.
    raw_p = pats.select(*[h for h in match_fields(pats.columns, PATIENT_FIELDS).values() if h])
    raw_e = encs.select(*[h for h in match_fields(encs.columns, ENCOUNTER_FIELDS).values() if h])
    return _union(
        [
            table_shape(raw_p, "raw_patients"),
            table_shape(clean, "patients_clean"),
            table_shape(raw_e, "raw_encounters"),
            table_shape(master, "patient_master"),
        ]
    )


def smoking_group_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """The smoking groups present after cleaning and dedup, ascending."""
    clean = plan.patients_clean(read_extract(spark, data_dir, PATIENT_EXTRACT), PATIENT_EXTRACT, columns=("smoking_group",))
    return distinct_values(clean, "smoking_group")


def id_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null, blank, padded and zero-prefixed patient ids of every extract."""
    parts = []
    for t in ALL_TABLES:
        raw = read_extract(spark, data_dir, t)
        parts.append(quality.id_quality(raw, _header(raw, t, "patient_id"), t))
    return _union(parts)


def exact_repeated_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract files whose rows were landed more than once."""
    return _union([quality.exact_repeated_rows(read_extract(spark, data_dir, t), t) for t in ALL_TABLES])


def duplicate_encounter_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encounter ids on more than one row, with patients and identical rows."""
    raw = read_extract(spark, data_dir, ENCOUNTER_EXTRACT)
    return quality.duplicate_encounter_keys(
        raw, _header(raw, ENCOUNTER_EXTRACT, "encounter_key"), _header(raw, ENCOUNTER_EXTRACT, "patient_id")
    )


def smoking_recode_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw smoking answer with its count and smoking group."""
    raw = read_extract(spark, data_dir, PATIENT_EXTRACT)
    return quality.smoking_recode_audit(raw, _header(raw, PATIENT_EXTRACT, "smoking_status"))


def status_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw portal status with its cleaned value and activation flag."""
    raw = read_extract(spark, data_dir, PATIENT_EXTRACT)
    return quality.status_value_audit(raw, _header(raw, PATIENT_EXTRACT, "portal_status"))


SENTINEL_AUDIT_FIELDS = ("portal_status", "birth_year_bin", "omb_race", "omb_ethnicity", "first_race", "sex_assigned_at_birth")


def missing_sentinel_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw values that cleaning maps to 'Missing', per field."""
    raw = read_extract(spark, data_dir, PATIENT_EXTRACT)
    m = match_fields(raw.columns, PATIENT_FIELDS)
    return quality.missing_sentinel_audit(raw, {f: m[f] for f in SENTINEL_AUDIT_FIELDS if m[f] is not None})


def unparseable_encounter_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encounter date texts that no accepted format reads, with row counts."""
    raw = read_extract(spark, data_dir, ENCOUNTER_EXTRACT)
    return quality.unparseable_dates(raw, _header(raw, ENCOUNTER_EXTRACT, "enc_date"))


def extract_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls, distinct values and text lengths of every column of every extract."""
    return _union([quality.extract_profile(read_extract(spark, data_dir, t), t) for t in ALL_TABLES])


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site A encounter file: rows landed late or before their visit."""
    raw = read_extract(spark, data_dir, ENCOUNTER_EXTRACT)
    return quality.late_arrivals(raw, _header(raw, ENCOUNTER_EXTRACT, "enc_date"))


def hot_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patient ids holding at least 1% of an encounter extract's rows."""
    parts = []
    for t in ENCOUNTER_TABLES:
        raw = read_extract(spark, data_dir, t)
        parts.append(quality.hot_keys(raw, _header(raw, t, "patient_id"), t))
    return _union(parts)


def _known_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan.patients_clean(read_extract(spark, data_dir, PATIENT_EXTRACT), PATIENT_EXTRACT, columns=("activated_flag",))


def orphan_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encounter patient ids that match no cleaned patient."""
    raw = read_extract(spark, data_dir, ENCOUNTER_EXTRACT)
    return linkage.orphan_encounters(raw, _header(raw, ENCOUNTER_EXTRACT, "patient_id"), _known_patients(spark, data_dir))


def patients_without_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned patients with no encounter row."""
    raw = read_extract(spark, data_dir, ENCOUNTER_EXTRACT)
    return linkage.patients_without_encounters(
        _known_patients(spark, data_dir), raw, _header(raw, ENCOUNTER_EXTRACT, "patient_id")
    )


def duplicate_patient_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields whose cleaned values disagree between a patient's extract rows."""
    rows = plan.clean_patient_rows(read_extract(spark, data_dir, PATIENT_EXTRACT), PATIENT_EXTRACT)
    return linkage.duplicate_patient_conflicts(rows)


def encounter_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split site A encounter rows into usable rows and a quarantine.

    Both parts are published (``encounters_usable`` and
    ``encounters_quarantined``) under the shared work folder; the returned
    rows are the quarantined ones with their reason.
    """
    raw = read_extract(spark, data_dir, ENCOUNTER_EXTRACT)
    tagged = linkage.quarantine_reasons(
        raw,
        _header(raw, ENCOUNTER_EXTRACT, "patient_id"),
        _header(raw, ENCOUNTER_EXTRACT, "enc_date"),
        _known_patients(spark, data_dir),
    )
    out_dir = work_dir(spark, "encounter_quarantine")
    run_id = new_run_id()
    tagged_path = output_path(out_dir, "_tagged", run_id)
    write_output(tagged, tagged_path)
    tagged = spark.read.parquet(tagged_path)
    write_output(tagged.where(F.col("reason").isNull()).drop("reason"), output_path(out_dir, "encounters_usable", run_id))
    write_output(tagged.where(F.col("reason").isNotNull()), output_path(out_dir, "encounters_quarantined", run_id))
    commit(spark, out_dir, run_id, ["encounters_usable", "encounters_quarantined"], "parquet")
    return read_output(spark, out_dir, "encounters_quarantined").select("src_file", "src_line", "reason")


# Reference SQL (DuckDB, tables registered as views under their names).

_T = _q.trim

DUPLICATE_AUDIT_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS source_table, count(*)::BIGINT AS rows_before, "
    f"(count(DISTINCT {_T(c)}) + max(CASE WHEN {_T(c)} IS NULL THEN 1 ELSE 0 END))::BIGINT AS rows_after, "
    f"(count(*) - count(DISTINCT {_T(c)}) - max(CASE WHEN {_T(c)} IS NULL THEN 1 ELSE 0 END))::BIGINT AS rows_dropped "
    f"FROM {t}"
    for t, c in (("patient_extract", "DurableKey"), ("patient_extract_alt", "Patient_Durable_Key"))
)

_ID_HEADERS = {
    "patient_extract": "DurableKey",
    "patient_extract_alt": "Patient_Durable_Key",
    "encounter_extract": "PatientDurableKey",
    "encounter_extract_alt": "Durable_Key",
}

ID_QUALITY_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS source_table, count(*)::BIGINT AS rows, count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS null_ids, "
    f"count(*) FILTER (WHERE {c} IS NOT NULL AND {_T(c)} = '')::BIGINT AS blank_ids, "
    f"count(*) FILTER (WHERE {c} IS NOT NULL AND {_T(c)} <> '' AND {_T(c)} <> {c})::BIGINT AS padded_ids, "
    f"count(*) FILTER (WHERE length({_T(c)}) > 1 AND starts_with({_T(c)}, '0'))::BIGINT AS zero_prefixed, "
    f"count(DISTINCT {_T(c)})::BIGINT AS distinct_ids FROM {t}"
    for t, c in _ID_HEADERS.items()
)

EXACT_REPEATED_ROWS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS source_table, src_file, sum(c)::BIGINT AS rows, (sum(c) - count(*))::BIGINT AS repeated_rows "
    f"FROM (SELECT *, count(*) AS c FROM {t} GROUP BY ALL) GROUP BY src_file HAVING sum(c) - count(*) > 0"
    for t in ALL_TABLES
)

DUPLICATE_ENCOUNTER_KEYS_SQL = (
    "SELECT EncounterKey AS encounter_key, sum(c)::BIGINT AS rows, "
    f"count(DISTINCT {_T('PatientDurableKey')})::BIGINT AS patients, (sum(c) - count(*))::BIGINT AS identical_rows "
    "FROM (SELECT *, count(*) AS c FROM encounter_extract WHERE EncounterKey IS NOT NULL GROUP BY ALL) "
    "GROUP BY EncounterKey HAVING sum(c) >= 2"
)

SMOKING_RECODE_AUDIT_SQL = (
    f"SELECT SmokingStatus AS raw_value, count(*)::BIGINT AS rows, {_q.smoking('SmokingStatus')} AS smoking_group "
    "FROM patient_extract GROUP BY SmokingStatus"
)

STATUS_VALUE_AUDIT_SQL = (
    f"SELECT PortalStatus AS raw_value, count(*)::BIGINT AS rows, {_q.clean('PortalStatus')} AS portal_status, "
    f"{_q.flag('PortalStatus')} AS activated_flag FROM patient_extract GROUP BY PortalStatus"
)

MISSING_SENTINEL_AUDIT_SQL = " UNION ALL ".join(
    f"SELECT '{f}' AS field, {h} AS raw_value, count(*)::BIGINT AS rows FROM patient_extract "
    f"WHERE {_q.clean(h)} = 'Missing' GROUP BY {h}"
    for f, h in _q.PATIENT_HEADERS_A.items()
    if f in SENTINEL_AUDIT_FIELDS
)

UNPARSEABLE_ENCOUNTER_DATES_SQL = (
    "SELECT Date AS raw_date, count(*)::BIGINT AS rows FROM encounter_extract "
    f"WHERE Date IS NOT NULL AND {_q.parse_date('Date')} IS NULL GROUP BY Date"
)

LATE_ARRIVAL_REPORT_SQL = (
    "SELECT src_file, count(*)::BIGINT AS rows, count(v)::BIGINT AS parsed, "
    "count(*) FILTER (WHERE e - v > 30)::BIGINT AS late_rows, count(*) FILTER (WHERE e - v < 0)::BIGINT AS early_rows, "
    "max(e - v)::INTEGER AS max_lag_days FROM ("
    f"SELECT src_file, CAST({_q.parse_date('Date')} AS DATE) AS v, "
    "CAST(timezone('UTC', extracted_at) AS DATE) AS e FROM encounter_extract) GROUP BY src_file"
)

HOT_KEY_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS source_table, patient_id, rows, share FROM ("
    f"SELECT {_T(c)} AS patient_id, count(*)::BIGINT AS rows, count(*)::DOUBLE / (SELECT count(*) FROM {t})::DOUBLE AS share "
    f"FROM {t} WHERE {_T(c)} IS NOT NULL GROUP BY 1) WHERE share >= 0.01"
    for t, c in (("encounter_extract", "PatientDurableKey"), ("encounter_extract_alt", "Durable_Key"))
)

ORPHAN_ENCOUNTERS_SQL = (
    f"SELECT {_T('PatientDurableKey')} AS patient_id, count(*)::BIGINT AS encounter_rows FROM encounter_extract "
    f"WHERE {_T('PatientDurableKey')} IS NOT NULL AND {_T('PatientDurableKey')} NOT IN "
    f"(SELECT patient_id FROM ({_q.CLEAN_A}) WHERE patient_id IS NOT NULL) GROUP BY 1"
)

PATIENTS_WITHOUT_ENCOUNTERS_SQL = (
    f"SELECT patient_id, activated_flag FROM ({_q.CLEAN_A}) c WHERE patient_id IS NOT NULL AND NOT EXISTS "
    f"(SELECT 1 FROM encounter_extract e WHERE {_T('e.PatientDurableKey')} = c.patient_id)"
)

SMOKING_GROUP_DOMAIN_SQL = (
    f"SELECT DISTINCT smoking_group FROM ({_q.CLEAN_A}) WHERE smoking_group IS NOT NULL"
)

DUPLICATE_PATIENT_CONFLICTS_SQL = (
    "SELECT patient_id, field, sum(c)::BIGINT AS rows, count(*)::BIGINT AS distinct_values FROM ("
    "SELECT patient_id, field, value, count(*) AS c FROM ("
    f"SELECT patient_id, portal_status, birth_year_bin, smoking_group, omb_race, omb_ethnicity, first_race, "
    f"sex_assigned_at_birth, CAST(activated_flag AS VARCHAR) AS activated_flag "
    f"FROM ({_q.clean_rows('patient_extract', _q.PATIENT_HEADERS_A)}) WHERE patient_id IS NOT NULL) "
    "UNPIVOT INCLUDE NULLS (value FOR field IN (portal_status, birth_year_bin, smoking_group, omb_race, omb_ethnicity, "
    "first_race, sex_assigned_at_birth, activated_flag)) GROUP BY ALL) "
    "GROUP BY patient_id, field HAVING sum(c) >= 2 AND count(*) > 1"
)

ENCOUNTER_QUARANTINE_SQL = (
    "SELECT src_file, src_line, reason FROM (SELECT src_file, src_line, CASE "
    f"WHEN {_T('PatientDurableKey')} IS NULL OR {_T('PatientDurableKey')} = '' THEN 'null_id' "
    f"WHEN {_T('PatientDurableKey')} NOT IN (SELECT patient_id FROM ({_q.CLEAN_A}) WHERE patient_id IS NOT NULL) "
    "THEN 'orphan_id' "
    f"WHEN Date IS NOT NULL AND Date <> '' AND {_q.parse_date('Date')} IS NULL THEN 'bad_date' END AS reason "
    "FROM encounter_extract) WHERE reason IS NOT NULL"
)

# Header matching stated in SQL: each canonical field's aliases by priority,
# matched against the normalised column names of each view.
_ALIASES = " UNION ALL ".join(
    f"SELECT '{t}' AS source_table, '{f.name}' AS canonical, {i} AS priority, '{a}' AS alias, "
    f"{str(f.mandatory).upper()} AS mandatory, {j} AS field_order"
    for t in ALL_TABLES
    for j, f in enumerate(fields_for(t))
    for i, a in enumerate(f.aliases)
)

_MATCHES = (
    "SELECT a.source_table, a.canonical, a.mandatory, a.field_order, "
    "arg_min(c.column_name, a.priority) AS matched_header "
    f"FROM ({_ALIASES}) a LEFT JOIN information_schema.columns c ON c.table_name = a.source_table "
    "AND regexp_replace(lower(c.column_name), '[^a-z0-9]', '', 'g') = regexp_replace(lower(a.alias), '[^a-z0-9]', '', 'g') "
    "GROUP BY a.source_table, a.canonical, a.mandatory, a.field_order"
)

COLUMN_MATCH_REPORT_SQL = f"SELECT source_table, canonical, matched_header, mandatory FROM ({_MATCHES})"

REQUIRED_COLUMNS_CHECK_SQL = (
    "SELECT source_table, count(*) FILTER (WHERE mandatory AND matched_header IS NULL) = 0 AS ok, "
    "coalesce(list_sort(list(canonical) FILTER (WHERE mandatory AND matched_header IS NULL)), []::VARCHAR[]) AS missing "
    f"FROM ({_MATCHES}) GROUP BY source_table"
)

STAGE_SHAPES_SQL = (
    "SELECT 'raw_patients' AS stage, (SELECT count(*) FROM patient_extract)::BIGINT AS n_rows, "
    f"(SELECT count(matched_header) FROM ({_MATCHES}) WHERE source_table = 'patient_extract')::INTEGER AS n_columns "
    f"UNION ALL SELECT 'patients_clean', (SELECT count(*) FROM ({_q.CLEAN_A}))::BIGINT, 10 "
    "UNION ALL SELECT 'raw_encounters', (SELECT count(*) FROM encounter_extract)::BIGINT, "
    f"(SELECT count(matched_header) FROM ({_MATCHES}) WHERE source_table = 'encounter_extract')::INTEGER "
    f"UNION ALL SELECT 'patient_master', (SELECT count(*) FROM ({_q.MASTER_A}))::BIGINT, 13"
)

# Columns of each extract and whether each holds text.
_EXTRACT_COLUMNS = {
    "patient_extract": (
        "DurableKey", "PortalStatus", "PatientBirthYearBin", "SmokingStatus", "OmbRace", "OmbEthnicity",
        "FirstRace", "SexAssignedAtBirth", "Notes",
    ),
    "patient_extract_alt": (
        "Patient_Durable_Key", "PORTAL_STATUS", "Patient_Birth_Year_Bin", "smoking_status", "OMB_Race",
        "Omb_Ethnicity", "Sex_Assigned_At_Birth", "Primary_Language",
    ),
    "encounter_extract": ("EncounterKey", "PatientDurableKey", "Date", "DepartmentName", "EncounterType"),
    "encounter_extract_alt": ("Durable_Key", "Encounter_Date", "Visit_Type"),
}


def _profile_sql(t: str, c: str, text: bool) -> str:
    lengths = (
        f"min(length({c}))::INTEGER AS min_length, max(length({c}))::INTEGER AS max_length"
        if text
        else "NULL::INTEGER AS min_length, NULL::INTEGER AS max_length"
    )
    return (
        f"SELECT '{t}' AS source_table, '{c}' AS column_name, count(*)::BIGINT AS rows, "
        f"(count(*) - count({c}))::BIGINT AS nulls, count(DISTINCT {c})::BIGINT AS distinct_values, {lengths} FROM {t}"
    )


EXTRACT_PROFILE_SQL = " UNION ALL ".join(
    _profile_sql(t, c, text)
    for t, cols in _EXTRACT_COLUMNS.items()
    for c, text in [("src_file", True), ("src_line", False), ("extracted_at", False), *[(x, True) for x in cols]]
)


def _answers_sql(table: str, headers: dict) -> str:
    """One row per distinct landed row and field, with its month and cleaned answer."""
    rows = f"SELECT DISTINCT ON (src_file, src_line) *, CAST(date_trunc('month', timezone('UTC', extracted_at)) AS DATE) AS month FROM {table}"
    return " UNION ALL ".join(
        f"SELECT '{table}' AS source_table, '{field}' AS field, month, lower({_q.clean(header)}) AS value FROM ({rows})"
        for field, header in headers.items()
        if header and field != "patient_id"
    )


EXTRACT_DRIFT_SQL = (
    f"WITH a AS ({_answers_sql('patient_extract', _q.PATIENT_HEADERS_A)} UNION ALL "
    f"{_answers_sql('patient_extract_alt', _q.PATIENT_HEADERS_B)}), "
    "m AS (SELECT DISTINCT source_table, field, month FROM a), "
    "c AS (SELECT m.*, a.value, count(*) FILTER (a.month = m.month) AS now, count(*) FILTER (a.month < m.month) AS before "
    "FROM m JOIN a ON m.source_table = a.source_table AND m.field = a.field AND a.month <= m.month GROUP BY ALL), "
    "s AS (SELECT *, sum(now) OVER w AS rows, sum(before) OVER w AS rows_before FROM c WINDOW w AS (PARTITION BY source_table, field, month)) "
    "SELECT source_table, field, month, rows::BIGINT AS rows, "
    "coalesce(list(value ORDER BY value) FILTER (before = 0), []) AS new_values, "
    "sum(abs(now::DOUBLE / rows - before::DOUBLE / rows_before)) / 2 AS distance FROM s WHERE rows_before > 0 GROUP BY ALL"
)
