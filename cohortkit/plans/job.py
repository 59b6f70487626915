"""The whole cohort job: extracts in, five published outputs out."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from cohortkit.plans.cohort import (
    SUMMARY_DIMENSIONS,
    encounter_summary,
    patient_master,
    patients_clean,
    summary_by,
)
from cohortkit.sources.extracts import ENCOUNTER_FIELDS, PATIENT_FIELDS
from cohortkit.sources.headers import require_columns
from cohortkit.sources.outputs import (
    CSV_READ_OPTIONS,
    commit,
    new_run_id,
    output_path,
    read_output,
    write_output,
)

log = logging.getLogger(__name__)

OUTPUT_NAMES = ("patients_clean", "patient_master", *SUMMARY_DIMENSIONS)


def run_cohort_job(
    spark: SparkSession,
    patients: DataFrame,
    out_dir: str,
    encounters: DataFrame | None = None,
    include_encounters: bool = True,
    fmt: str = "parquet",
) -> DataFrame:
    """Build and publish patients_clean, patient_master and the three summaries.

    Both inputs' mandatory headers are checked before anything is written. The
    clean table is written first and read back for the master, and the master
    is written and read back for the summaries, so each stage reads a
    materialised table instead of recomputing (or caching) its lineage. All
    five outputs become current together when the run commits; returns the
    published patient_master.
    """
    require_columns(patients, PATIENT_FIELDS, "patients")
    use_encounters = include_encounters and encounters is not None
    if include_encounters and encounters is None:
        log.warning("encounter input is switched on but absent; building the master from patients only")
    if use_encounters:
        require_columns(encounters, ENCOUNTER_FIELDS, "encounters")

    run_id = new_run_id()
    summary_files = fmt == "csv"

    schemas = {}
    clean_df = patients_clean(patients)
    schemas["patients_clean"] = clean_df.schema.json()
    clean = _write_and_reload(spark, clean_df, output_path(out_dir, "patients_clean", run_id), fmt)
    summary = encounter_summary(encounters) if use_encounters else None
    master_df = patient_master(clean, summary)
    schemas["patient_master"] = master_df.schema.json()
    master = _write_and_reload(spark, master_df, output_path(out_dir, "patient_master", run_id), fmt)

    for name, dim in SUMMARY_DIMENSIONS.items():
        summary_df = summary_by(master, dim)
        schemas[name] = summary_df.schema.json()
        write_output(summary_df, output_path(out_dir, name, run_id), fmt, single_file=summary_files)

    commit(spark, out_dir, run_id, list(OUTPUT_NAMES), fmt, schemas)
    return read_output(spark, out_dir, "patient_master")


def _write_and_reload(spark: SparkSession, df: DataFrame, path: str, fmt: str) -> DataFrame:
    write_output(df, path, fmt)
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.options(**CSV_READ_OPTIONS).schema(df.schema)
    return reader.load(path)
