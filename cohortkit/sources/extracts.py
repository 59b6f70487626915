"""The landed extract tables and their field definitions.

Every extract row carries three landing fields: ``src_file`` (the extract
file), ``src_line`` (line in that file, the header being line 1) and
``extracted_at`` (when the file was produced). Extract order is
``extracted_at``, then ``src_file``, then ``src_line``. A file may have been
landed twice, so whole rows can repeat.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from cohortkit.sources.headers import Field

LANDING_FIELDS = ("src_file", "src_line", "extracted_at")
EXTRACT_ORDER = ("extracted_at", "src_file", "src_line")
# A landed row is identified by its file and line: rows equal in these are
# copies of each other (the same file landed twice).
ROW_IDENTITY = ("src_file", "src_line")

PATIENT_EXTRACT = "patient_extract"
PATIENT_EXTRACT_ALT = "patient_extract_alt"
ENCOUNTER_EXTRACT = "encounter_extract"
ENCOUNTER_EXTRACT_ALT = "encounter_extract_alt"
PATIENT_LANGUAGE_EXTRACT = "patient_language_extract"

PATIENT_TABLES = (PATIENT_EXTRACT, PATIENT_EXTRACT_ALT)
ENCOUNTER_TABLES = (ENCOUNTER_EXTRACT, ENCOUNTER_EXTRACT_ALT)
ALL_TABLES = (PATIENT_EXTRACT, PATIENT_EXTRACT_ALT, ENCOUNTER_EXTRACT, ENCOUNTER_EXTRACT_ALT)

# Canonical patient fields and the headers that feed them, by priority.
PATIENT_FIELDS = (
    Field("patient_id", ("DurableKey", "PatientDurableKey"), mandatory=True),
    Field("portal_status", ("PortalStatus",), mandatory=True),
    Field("birth_year_bin", ("PatientBirthYearBin",)),
    Field("smoking_status", ("SmokingStatus",)),
    Field("omb_race", ("OmbRace",)),
    Field("omb_ethnicity", ("OmbEthnicity",)),
    Field("first_race", ("FirstRace",)),
    Field("sex_assigned_at_birth", ("SexAssignedAtBirth",)),
)

# Canonical encounter fields. The patient id aliases are tried in the
# opposite order to the patient extract's.
ENCOUNTER_FIELDS = (
    Field("patient_id", ("PatientDurableKey", "DurableKey"), mandatory=True),
    Field("enc_date", ("Date", "EncounterDate")),
    Field("encounter_key", ("EncounterKey",)),
)

# Visit details some encounter analyses use; they are not needed by the
# cohort job itself.
VISIT_DETAIL_FIELDS = (
    Field("department", ("DepartmentName",)),
    Field("encounter_type", ("EncounterType", "VisitType")),
)


def fields_for(table: str) -> tuple[Field, ...]:
    """Field definitions of an extract, by its table name."""
    return ENCOUNTER_FIELDS if table.startswith("encounter") else PATIENT_FIELDS


def read_extract(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read one landed extract table (Parquet) from ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def read_optional(spark: SparkSession, path: str, enabled: bool = True, reader=None) -> DataFrame | None:
    """The input at ``path`` when ``enabled`` and it exists, else None.

    Only a missing path is treated as absent (on any Spark file system);
    every other read error is raised.
    """
    if not enabled:
        return None
    try:
        return reader(path) if reader else spark.read.parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
