"""DuckDB SQL fragments shared by the reference SQL of the jobs.

Each job module keeps, next to its Spark code, a plain SQL statement that
states what the job returns over the same tables registered as views. Tests run
those statements in DuckDB and compare. The fragments below spell out the
cleaning rules once.
"""

from __future__ import annotations

# Unicode white space (code points), the set the cleaners trim.
WHITESPACE_CODEPOINTS = (
    9, 10, 11, 12, 13, 28, 29, 30, 31, 32, 133, 160, 5760,
    8192, 8193, 8194, 8195, 8196, 8197, 8198, 8199, 8200, 8201, 8202,
    8232, 8233, 8239, 8287, 12288,
)

WS = "(" + " || ".join(f"chr({c})" for c in WHITESPACE_CODEPOINTS) + ")"

SENTINELS = (
    "'', 'na', 'n/a', 'null', 'none', 'unknown', '*unknown', 'unspecified', "
    "'*unspecified', '*not applicable', 'not applicable'"
)


def trim(x: str) -> str:
    return f"trim({x}, {WS})"


def clean(x: str) -> str:
    return (
        f"CASE WHEN {trim(x)} IS NULL THEN 'Missing' "
        f"WHEN lower({trim(x)}) IN ({SENTINELS}) THEN 'Missing' ELSE {trim(x)} END"
    )


def smoking(x: str) -> str:
    s = f"lower({clean(x)})"
    return (
        f"CASE WHEN {s} = 'never' THEN 'Never' WHEN {s} = 'former' THEN 'Former' "
        f"WHEN contains({s}, 'every day') OR contains({s}, 'some days') "
        f"OR contains({s}, 'heavy smoker') OR contains({s}, 'light smoker') THEN 'Current' "
        f"WHEN contains({s}, 'smoker') AND NOT contains({s}, 'never smoker') "
        f"AND NOT contains({s}, 'former') AND NOT contains({s}, 'passive') THEN 'Current' "
        f"ELSE 'Passive / Not Assessed' END"
    )


def flag(x: str) -> str:
    return f"(CASE WHEN coalesce(nullif(lower({trim(x)}), ''), 'missing') = 'activated' THEN 1 ELSE 0 END)::BIGINT"


def parse_date(x: str) -> str:
    """Visit-date parsing: the whole text must fit one format and be a real date."""
    d = r"[0-9]"
    return (
        "CASE "
        f"WHEN regexp_full_match({x}, '{d}{{4}}-{d}{{2}}-{d}{{2}}') THEN try_strptime({x}, '%Y-%m-%d') "
        f"WHEN regexp_full_match({x}, '{d}{{4}}-{d}{{2}}-{d}{{2}} {d}{{2}}:{d}{{2}}:{d}{{2}}') "
        f"THEN try_strptime({x}, '%Y-%m-%d %H:%M:%S') "
        f"WHEN regexp_full_match({x}, '{d}{{1,2}}/{d}{{1,2}}/{d}{{4}}') THEN try_strptime({x}, '%m/%d/%Y') "
        f"WHEN regexp_full_match({x}, '{d}{{1,2}}/{d}{{1,2}}/{d}{{4}} {d}{{1,2}}:{d}{{2}}') "
        f"THEN try_strptime({x}, '%m/%d/%Y %H:%M') "
        f"WHEN regexp_full_match({x}, '{d}{{1,2}}/{d}{{1,2}}/{d}{{4}} {d}{{1,2}}:{d}{{2}}:{d}{{2}}') "
        f"THEN try_strptime({x}, '%m/%d/%Y %H:%M:%S') "
        f"WHEN regexp_full_match({x}, '{d}{{1,2}}/{d}{{1,2}}/{d}{{4}} {d}{{1,2}}:{d}{{2}} [AaPp][Mm]') "
        f"THEN try_strptime({x}, '%m/%d/%Y %I:%M %p') "
        f"WHEN regexp_full_match({x}, '{d}{{1,2}}/{d}{{1,2}}/{d}{{4}} {d}{{1,2}}:{d}{{2}}:{d}{{2}} [AaPp][Mm]') "
        f"THEN try_strptime({x}, '%m/%d/%Y %I:%M:%S %p') "
        f"WHEN regexp_full_match({x}, '{d}{{1,2}}/{d}{{1,2}}/{d}{{2}}') "
        f"THEN try_strptime(regexp_replace({x}, '/({d}{{2}})$', '/20\\1'), '%m/%d/%Y') "
        f"WHEN regexp_full_match({x}, '{d}{{8}}') THEN try_strptime({x}, '%Y%m%d') "
        "END"
    )


# Site A and site B patient headers feeding each canonical field (None: absent).
PATIENT_HEADERS_A = {
    "patient_id": "DurableKey",
    "portal_status": "PortalStatus",
    "birth_year_bin": "PatientBirthYearBin",
    "smoking_status": "SmokingStatus",
    "omb_race": "OmbRace",
    "omb_ethnicity": "OmbEthnicity",
    "first_race": "FirstRace",
    "sex_assigned_at_birth": "SexAssignedAtBirth",
}
PATIENT_HEADERS_B = {
    "patient_id": "Patient_Durable_Key",
    "portal_status": "PORTAL_STATUS",
    "birth_year_bin": "Patient_Birth_Year_Bin",
    "smoking_status": "smoking_status",
    "omb_race": "OMB_Race",
    "omb_ethnicity": "Omb_Ethnicity",
    "first_race": None,
    "sex_assigned_at_birth": "Sex_Assigned_At_Birth",
}

CLEAN_COLS = (
    "patient_id, portal_status, birth_year_bin, smoking_status, smoking_group, omb_race, "
    "omb_ethnicity, first_race, sex_assigned_at_birth, activated_flag"
)


# Cell texts older CSV readers turned into a missing value.
READER_NA_TOKENS = (
    "'', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', "
    "'<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'"
)


def nan_text(x: str) -> str:
    return f"(CASE WHEN {x} IS NULL OR {x} IN ({READER_NA_TOKENS}) THEN 'nan' ELSE {x} END)"


def clean_rows(table: str, h: dict, nan_compat: bool = False) -> str:
    """SELECT of every patient row cleaned, with the extract-order columns."""

    def cat(name):
        if h[name] is None:
            return "'Missing'"
        return clean(nan_text(h[name])) if nan_compat else clean(h[name])

    pid = trim(nan_text(h["patient_id"])) if nan_compat else trim(h["patient_id"])
    return (
        f"SELECT extracted_at, src_file, src_line, {pid} AS patient_id, "
        f"{cat('portal_status')} AS portal_status, {cat('birth_year_bin')} AS birth_year_bin, "
        f"{smoking(h['smoking_status'])} AS smoking_status, {smoking(h['smoking_status'])} AS smoking_group, "
        f"{cat('omb_race')} AS omb_race, {cat('omb_ethnicity')} AS omb_ethnicity, "
        f"{cat('first_race')} AS first_race, {cat('sex_assigned_at_birth')} AS sex_assigned_at_birth, "
        f"{flag(h['portal_status'])} AS activated_flag FROM {table}"
    )


def first_per_patient(rows_sql: str) -> str:
    return (
        f"SELECT {CLEAN_COLS} FROM ({rows_sql}) "
        "QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY extracted_at, src_file, src_line) = 1"
    )


CLEAN_A = first_per_patient(clean_rows("patient_extract", PATIENT_HEADERS_A))
CLEAN_B = first_per_patient(clean_rows("patient_extract_alt", PATIENT_HEADERS_B))


def encounter_summary_sql(table: str, id_col: str, date_col: str, key_col: str | None) -> str:
    count = (
        f"sum(CASE WHEN {key_col} IS NOT NULL AND {key_col} <> '' THEN 1 ELSE 0 END)"
        if key_col
        else "count(*)"
    )
    return (
        f"SELECT {trim(id_col)} AS patient_id, {count}::BIGINT AS encounter_count, "
        f"max({parse_date(date_col)}) AS last_encounter_date FROM {table} "
        f"WHERE {trim(id_col)} IS NOT NULL GROUP BY 1"
    )


SUMMARY_A = encounter_summary_sql("encounter_extract", "PatientDurableKey", "Date", "EncounterKey")
SUMMARY_B = encounter_summary_sql("encounter_extract_alt", "Durable_Key", "Encounter_Date", None)


def band(x: str) -> str:
    return (
        f"CASE WHEN {x} <= 0 THEN '0' WHEN {x} <= 1 THEN '1' WHEN {x} <= 3 THEN '2-3' "
        f"WHEN {x} <= 10 THEN '4-10' ELSE '11+' END"
    )


def master_sql(clean_sql: str, summary_sql: str) -> str:
    return (
        f"SELECT c.*, coalesce(s.encounter_count, 0)::BIGINT AS encounter_count, s.last_encounter_date, "
        f"{band('coalesce(s.encounter_count, 0)')} AS encounter_count_group "
        f"FROM ({clean_sql}) c LEFT JOIN ({summary_sql}) s ON c.patient_id = s.patient_id"
    )


MASTER_A = master_sql(CLEAN_A, SUMMARY_A)
MASTER_B = master_sql(CLEAN_B, SUMMARY_B)


def ranked_summary_sql(source_sql: str, dim: str) -> str:
    return (
        f"SELECT {dim}, count(patient_id)::BIGINT AS n, "
        f"sum(activated_flag)::DOUBLE / count(*)::DOUBLE AS activation_rate, "
        f"(row_number() OVER (ORDER BY sum(activated_flag)::DOUBLE / count(*)::DOUBLE DESC, {dim} ASC))::INTEGER "
        f"AS position FROM ({source_sql}) GROUP BY {dim}"
    )
