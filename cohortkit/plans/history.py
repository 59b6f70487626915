"""What each patient's record said at which time.

The cohort table keeps one row per patient. The plans here use all extract
rows instead, in extract order, to date changes of status and characteristics.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.functions.dates import utc_micros
from cohortkit.operators.ordered import PIECE, OrderedRows
from cohortkit.session import checkpoint_dir
from cohortkit.sources.extracts import ROW_IDENTITY

# Extract order with the time as a number, which compares alike in every session time zone.
ORDER = ["at", *ROW_IDENTITY]

TRACKED = (
    "portal_status",
    "birth_year_bin",
    "smoking_group",
    "omb_race",
    "omb_ethnicity",
    "first_race",
    "sex_assigned_at_birth",
    "activated_flag",
)

MICROS_PER_DAY = 86_400_000_000


def dated(rows: DataFrame) -> DataFrame:
    """Cleaned patient rows with an id, and with ``at`` (microseconds since 1970)."""
    return rows.where(F.col("patient_id").isNotNull()).withColumn("at", F.unix_micros("extracted_at"))


def dated_once(rows: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """The same without copies from files that were landed twice."""
    # rows equal in file and line are copies, so any of them will do
    row = F.first(F.struct("patient_id", "at", "extracted_at", *columns)).alias("_row")
    return dated(rows).groupBy(*ROW_IDENTITY).agg(row).select(*ROW_IDENTITY, "_row.*")


def patient_versions(rows: DataFrame, pieces: int | None = None) -> DataFrame:
    """One row per patient and version of the record, with the time it was valid.

    A row that differs from the patient's row before it in any tracked column
    starts a new version, also if an earlier answer comes back. ``valid_to`` is
    the start of the next version, null for the latest.
    """
    tracked = F.struct(*TRACKED)
    ordered = OrderedRows(dated_once(rows, TRACKED), "patient_id", ORDER, pieces)
    ordered.add_latest("_before", tracked, own=False)
    starts = ordered.rows.where(~tracked.eqNullSafe(F.col("_before"))).drop("_before", PIECE)
    versions = OrderedRows(starts, "patient_id", ORDER, pieces)
    versions.add_running_sum("version", F.lit(1))
    versions.add_latest("valid_to", F.col("extracted_at"), own=False, later=True)
    return versions.rows.select(
        "patient_id", F.col("version").cast("bigint"), *TRACKED, F.col("extracted_at").alias("valid_from"), "valid_to"
    )


def with_state_at(visits: DataFrame, rows: DataFrame, state: Column, pieces: int | None = None) -> DataFrame:
    """Adds ``state`` to every visit: that of the patient's last dated row at or
    before ``visit_time`` (read as UTC), null if there is none.

    Both tables are put in one order per patient, and the last state is carried
    on to the visits after it, so the work grows with the number of rows and not with
    visits times extract rows. Visits without an id or time match nothing and
    take no part in it. The visits are checkpointed, so that their dates are parsed once.
    """
    checkpoint_dir(visits.sparkSession)
    visits = visits.checkpoint()
    matchable = F.col("patient_id").isNotNull() & F.col("visit_time").isNotNull()
    states = rows.select("patient_id", *ORDER, F.lit(0).alias("is_visit"), state.alias("state"))
    known = visits.where(matchable).select(
        "patient_id",
        utc_micros("visit_time").alias("at"),
        F.lit("").alias("src_file"),
        F.lit(0).cast("bigint").alias("src_line"),
        F.lit(1).alias("is_visit"),
        F.struct(*visits.columns).alias("visit"),
    )
    both = states.unionByName(known, allowMissingColumns=True)
    ordered = OrderedRows(both, "patient_id", ["at", "is_visit", *ROW_IDENTITY], pieces)
    ordered.add_latest("_state", F.col("state"))
    found = ordered.rows.where("is_visit = 1").select("visit.*", F.col("_state").alias("state"))
    return found.unionByName(visits.where(~matchable), allowMissingColumns=True)


def status_at_visits(visits: DataFrame, rows: DataFrame, pieces: int | None = None) -> DataFrame:
    """Every visit with the portal status that its patient had at that time, and since when it is known."""
    state = F.struct("portal_status", "activated_flag", F.col("extracted_at").alias("known_since"))
    return with_state_at(visits, dated(rows), state, pieces).select(*visits.columns, "state.*")


def time_to_activation(rows: DataFrame) -> DataFrame:
    """Kaplan-Meier estimate, per race category, of the share of patients not yet activated.

    Patients are those whose first row shows no active portal. They are followed
    up to the first row that does, or else to their last one. Each patient
    becomes one length of follow-up and each race a count per length in days, so
    the running product sees at most a row per day.
    """
    at, active = F.unix_micros("extracted_at"), F.col("activated_flag") == 1
    patients = (
        rows.where(F.col("patient_id").isNotNull())
        .groupBy("patient_id")
        .agg(
            F.min_by(F.struct("omb_race", "activated_flag"), F.struct("extracted_at", *ROW_IDENTITY)).alias("first"),
            F.min(at).alias("start"),
            F.min(F.when(active, at)).alias("activation"),
            F.max(at).alias("end"),
        )
        .where("first.activated_flag = 0")
    )
    length = F.floor((F.coalesce("activation", "end") - F.col("start")) / MICROS_PER_DAY)
    counts = patients.groupBy("first.omb_race", length.alias("days")).agg(
        F.count(F.lit(1)).alias("left"), F.count("activation").alias("activated")
    )
    longer = Window.partitionBy("omb_race").orderBy(F.desc("days"))
    until = Window.partitionBy("omb_race").orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    events = counts.withColumn("at_risk", F.sum("left").over(longer)).where("activated > 0")
    stay = F.lit(1.0) - F.col("activated").cast("double") / F.col("at_risk").cast("double")
    return events.select("omb_race", "days", "at_risk", "activated", F.product(stay).over(until).alias("not_activated"))


def activation_after_visits(visits: DataFrame, rows: DataFrame, pieces: int | None = None) -> DataFrame:
    """Per department, the patients without an active portal who visited it, and
    how many of them had one at their next extract row.

    ``visits`` also has a ``department``. The next row after a visit is the one after the
    patient's last row before it, so it is attached to that row first.
    """
    ordered = OrderedRows(dated_once(rows, ("activated_flag",)), "patient_id", ORDER, pieces)
    ordered.add_latest("next_flag", F.col("activated_flag"), own=False, later=True)
    found = with_state_at(visits, ordered.rows, F.struct("activated_flag", "next_flag"), pieces)
    counted = found.where("state.activated_flag = 0 and state.next_flag is not null")
    patients = counted.groupBy("department", "patient_id").agg(F.max("state.next_flag").alias("flag"))
    return patients.groupBy("department").agg(
        F.count(F.lit(1)).alias("patients"),
        F.sum("flag").cast("bigint").alias("activated_patients"),
        (F.sum("flag").cast("double") / F.count(F.lit(1)).cast("double")).alias("activation_rate"),
    )
