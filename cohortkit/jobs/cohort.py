"""The cohort tables, the job outputs and the shipped summaries."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.jobs import sql_common as _q
from cohortkit.plans import cohort as plan
from cohortkit.plans.job import run_cohort_job
from cohortkit.plans.sharing import shareable_rows
from cohortkit.session import work_dir
from cohortkit.sources.outputs import publish, read_output_as_text
from cohortkit.sources.extracts import (
    ENCOUNTER_EXTRACT,
    ENCOUNTER_EXTRACT_ALT,
    PATIENT_EXTRACT,
    PATIENT_EXTRACT_ALT,
    read_extract,
)


log = logging.getLogger(__name__)


def _clean(spark: SparkSession, data_dir: str, columns: tuple[str, ...] = plan.CLEAN_COLUMNS) -> DataFrame:
    return plan.patients_clean(read_extract(spark, data_dir, PATIENT_EXTRACT), PATIENT_EXTRACT, columns=columns)


def _summary(spark: SparkSession, data_dir: str, table: str = ENCOUNTER_EXTRACT) -> DataFrame:
    return plan.encounter_summary(read_extract(spark, data_dir, table), table)


def patients_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Site A patients cleaned into one row per patient.

    Checks the mandatory headers before any row is read, publishes the table
    and a dedup report (rows before, after and dropped) under the shared work
    folder, logs the report, and returns the published table.
    """
    raw = read_extract(spark, data_dir, PATIENT_EXTRACT)
    clean = plan.patients_clean(raw, PATIENT_EXTRACT)
    report = raw.agg(F.count(F.lit(1)).cast("bigint").alias("rows_before"))
    published = publish(spark, work_dir(spark, "patients_clean"), {"patients_clean": clean})
    after = published["patients_clean"].count()
    before = report.first()["rows_before"]
    dedup = spark.createDataFrame([(before, after, before - after)], "rows_before bigint, rows_after bigint, rows_dropped bigint")
    publish(spark, work_dir(spark, "patients_clean"), {"dedup_report": dedup})
    log.info("patients_clean: %d rows before dedup, %d after, %d dropped", before, after, before - after)
    return published["patients_clean"]


def patients_clean_nan_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """patients_clean as older CSV readers produced it: null cells and NA
    tokens come out as the text 'nan' (and a null-like id as the id 'nan')."""
    raw = read_extract(spark, data_dir, PATIENT_EXTRACT)
    return plan.patients_clean(raw, PATIENT_EXTRACT, nan_compat_mode=True)


def encounter_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Site A encounters rolled up per patient: count and latest visit."""
    return _summary(spark, data_dir)


def encounter_summary_alt_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Site B encounters rolled up per patient; with no encounter-key header
    every row counts."""
    return _summary(spark, data_dir, ENCOUNTER_EXTRACT_ALT)


def patient_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Site A patient master with encounters switched on; published under the
    shared work folder and returned as published."""
    master = plan.patient_master(_clean(spark, data_dir), _summary(spark, data_dir))
    return publish(spark, work_dir(spark, "patient_master"), {"patient_master": master})["patient_master"]


def patient_master_without_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The job as shipped, with the encounter step off: patients_clean and
    patient_master (the same table) are both published; no encounter input is
    read."""
    return run_cohort_job(
        spark,
        read_extract(spark, data_dir, PATIENT_EXTRACT),
        work_dir(spark, "patient_master_without_encounters"),
        None,
        include_encounters=False,
    )


def _ranked(spark: SparkSession, data_dir: str, dim: str) -> DataFrame:
    # Summaries read only cleaned patient columns, and the master has exactly
    # the clean table's rows, so the encounter join is skipped: the result is
    # the same with encounters on or off.
    return plan.summary_by(_clean(spark, data_dir, (dim, "activated_flag")), dim)


def _published_summary(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    summary = _ranked(spark, data_dir, plan.SUMMARY_DIMENSIONS[name])
    return publish(spark, work_dir(spark, name), {name: summary})[name].orderBy("position")


def summary_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activation rate per birth-year bin, highest first; published as its own output."""
    return _published_summary(spark, data_dir, "summary_age")


def summary_race(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activation rate per race category, highest first; published as its own output."""
    return _published_summary(spark, data_dir, "summary_race")


def summary_smoking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activation rate per smoking group, highest first; published as its own output."""
    return _published_summary(spark, data_dir, "summary_smoking")


def summary_ethnicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activation rate per ethnicity, highest first."""
    return _ranked(spark, data_dir, "omb_ethnicity")


def summary_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activation rate per sex assigned at birth, highest first."""
    return _ranked(spark, data_dir, "sex_assigned_at_birth")


def summary_first_race(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activation rate per first listed detailed race, highest first."""
    return _ranked(spark, data_dir, "first_race")


def cohort_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole site A job; publishes five outputs under the shared work
    folder and returns the published patient_master."""
    return run_cohort_job(
        spark,
        read_extract(spark, data_dir, PATIENT_EXTRACT),
        work_dir(spark, "cohort_build"),
        read_extract(spark, data_dir, ENCOUNTER_EXTRACT),
    )


def cohort_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole site A job with its five outputs as headed CSV files; returns
    patient_master as a plain CSV reader gets it back."""
    out_dir = work_dir(spark, "cohort_csv_export")
    patients, encounters = (read_extract(spark, data_dir, t) for t in (PATIENT_EXTRACT, ENCOUNTER_EXTRACT))
    run_cohort_job(spark, patients, out_dir, encounters, fmt="csv")
    return read_output_as_text(spark, out_dir, "patient_master")


def shareable_patient_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients without ids, dates and rare combinations of characteristics; published as its own table."""
    patients = _clean(spark, data_dir, (*plan.DIMENSIONS, "activated_flag"))
    shared = shareable_rows(plan.patient_master(patients, _summary(spark, data_dir)))
    return publish(spark, work_dir(spark, "shareable_patient_table"), {"shareable_patient_table": shared})["shareable_patient_table"]


def cohort_build_alt_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole job over site B's extracts and header spellings."""
    return run_cohort_job(
        spark,
        read_extract(spark, data_dir, PATIENT_EXTRACT_ALT),
        work_dir(spark, "cohort_build_alt_site"),
        read_extract(spark, data_dir, ENCOUNTER_EXTRACT_ALT),
    )


def patient_master_multi_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """One master over both sites: patients deduplicated together in combined
    extract order, encounters of both sites rolled up together."""
    rows = plan.clean_patient_rows(read_extract(spark, data_dir, PATIENT_EXTRACT), PATIENT_EXTRACT)
    rows_b = plan.clean_patient_rows(read_extract(spark, data_dir, PATIENT_EXTRACT_ALT), PATIENT_EXTRACT_ALT)
    clean = plan.dedup_patients(rows.unionByName(rows_b))
    encounters = (read_extract(spark, data_dir, t) for t in (ENCOUNTER_EXTRACT, ENCOUNTER_EXTRACT_ALT))
    return plan.patient_master(clean, plan.summarize_encounter_rows(plan.encounter_rows_of_sites(*encounters)))


# Reference SQL (DuckDB, tables registered as views under their names).

PATIENTS_CLEAN_SQL = _q.CLEAN_A
PATIENTS_CLEAN_NAN_COMPAT_SQL = _q.first_per_patient(
    _q.clean_rows("patient_extract", _q.PATIENT_HEADERS_A, nan_compat=True)
)
ENCOUNTER_SUMMARY_SQL = _q.SUMMARY_A
ENCOUNTER_SUMMARY_ALT_SITE_SQL = _q.SUMMARY_B
PATIENT_MASTER_SQL = _q.MASTER_A
PATIENT_MASTER_WITHOUT_ENCOUNTERS_SQL = _q.CLEAN_A
COHORT_BUILD_SQL = _q.MASTER_A
COHORT_BUILD_ALT_SITE_SQL = _q.MASTER_B
SUMMARY_AGE_SQL = _q.ranked_summary_sql(_q.CLEAN_A, "birth_year_bin")
SUMMARY_RACE_SQL = _q.ranked_summary_sql(_q.CLEAN_A, "omb_race")
SUMMARY_SMOKING_SQL = _q.ranked_summary_sql(_q.CLEAN_A, "smoking_group")
SUMMARY_ETHNICITY_SQL = _q.ranked_summary_sql(_q.CLEAN_A, "omb_ethnicity")
SUMMARY_SEX_SQL = _q.ranked_summary_sql(_q.CLEAN_A, "sex_assigned_at_birth")
SUMMARY_FIRST_RACE_SQL = _q.ranked_summary_sql(_q.CLEAN_A, "first_race")
PATIENT_MASTER_MULTI_SITE_SQL = _q.master_sql(
    f"SELECT {_q.CLEAN_COLS} FROM ({_q.clean_rows('patient_extract', _q.PATIENT_HEADERS_A)} "
    f"UNION ALL {_q.clean_rows('patient_extract_alt', _q.PATIENT_HEADERS_B)}) "
    "QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY extracted_at, src_file, src_line) = 1",
    "SELECT patient_id, sum(encounter_count)::BIGINT AS encounter_count, "
    "max(last_encounter_date) AS last_encounter_date FROM ("
    f"{_q.SUMMARY_A} UNION ALL {_q.SUMMARY_B}) GROUP BY patient_id",
)

COHORT_CSV_EXPORT_SQL = "SELECT " + ", ".join(
    f"coalesce({'strftime(last_encounter_date, $$%Y-%m-%d %H:%M:%S$$)' if c == 'last_encounter_date' else c + '::VARCHAR'}, '') AS {c}"
    for c in plan.MASTER_COLUMNS
) + f" FROM ({_q.MASTER_A})"


def _without_rare(source: str, hidden: str | None, smallest: int = 11) -> str:
    """One turn of hiding ``hidden`` in rare combinations, or of leaving them out."""
    alike = f"count(*) OVER (PARTITION BY {', '.join(plan.DIMENSIONS)}) >= {smallest}"
    if hidden is None:
        return f"SELECT * FROM ({source}) QUALIFY {alike}"
    return f"SELECT * REPLACE (CASE WHEN {alike} THEN {hidden} END AS {hidden}) FROM ({source})"


SHAREABLE_PATIENT_TABLE_SQL = (
    "SELECT birth_year_bin, omb_race, omb_ethnicity, smoking_group, sex_assigned_at_birth, activated_flag, "
    f"encounter_count_group FROM ({_q.MASTER_A})"
)
for _name in ("sex_assigned_at_birth", "smoking_group", "omb_ethnicity", "omb_race", "birth_year_bin", None):
    SHAREABLE_PATIENT_TABLE_SQL = _without_rare(SHAREABLE_PATIENT_TABLE_SQL, _name)
