"""Streaming jobs: the cohort tables kept current as extract files arrive.

Every job reads a stream of landed extract files, keeps its progress and
state in ``<root>/_checkpoint`` and writes its tables through a
:class:`BatchLog` under ``<root>``. Running a job again with the same root
resumes where it stopped: files already processed are not read again, and a
micro-batch interrupted before its commit is redone without double counting.
By default a run processes everything that has landed and stops
(``availableNow``), which suits scheduled catch-up runs. With
``trigger={"processingTime": "5 minutes"}`` the call keeps running until the
query is stopped (for example through ``spark.streams``).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortkit.functions import fill_count, normalize_key, parse_timestamp, strip, usage_band
from cohortkit.operators.rates import with_position
from cohortkit.operators.rollup import rollup_by_key
from cohortkit.plans import cohort as plan
from cohortkit.sources.extracts import ENCOUNTER_FIELDS, EXTRACT_ORDER, VISIT_DETAIL_FIELDS
from cohortkit.sources.headers import field_column, fill_absent_columns, match_fields, matched, require_columns
from cohortkit.streaming.batchlog import BatchLog

AVAILABLE_NOW = {"availableNow": True}

CLEAN_SCHEMA = (
    "patient_id string, portal_status string, birth_year_bin string, smoking_status string, "
    "smoking_group string, omb_race string, omb_ethnicity string, first_race string, "
    "sex_assigned_at_birth string, activated_flag bigint"
)


# Keeps state on disk. Spark's default provider holds all of it in memory and copies it for every batch.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}


def _start(df: DataFrame, log: BatchLog, sink, mode: str, trigger: dict | None) -> None:
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", log.checkpoint).foreachBatch(sink)
    conf = df.sparkSession.conf
    before = {name: conf.get(name, None) for name in STATE_STORE}
    try:
        for name, value in STATE_STORE.items():
            conf.set(name, value)
        query = writer.trigger(**(trigger or AVAILABLE_NOW)).start()  # takes the settings of this moment
    finally:
        for name, value in before.items():
            conf.unset(name) if value is None else conf.set(name, value)
    query.awaitTermination()


# Every this many batches, and again every this many such runs, are rewritten as one.
COMPACT_EVERY = 20


def _compact(log: BatchLog, name: str, schema: str, batch_id: int, merge: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> None:
    """Rewrite the run of batches that ends with this one, if one does. A row is
    rewritten once for each length of run, not at every compaction."""
    run = 1
    while (batch_id + 1) % (run * COMPACT_EVERY) == 0:
        run *= COMPACT_EVERY
    if run > 1:
        log.compact_append(name, schema, batch_id, batch_id + 1 - run, merge)


def _keep_merged(
    rows: DataFrame, root: str, name: str, schema: str, merge: Callable[[DataFrame], DataFrame], trigger: dict | None
) -> DataFrame:
    """Merge a stream of rows into a table with one row per key, and return the table.

    ``merge`` turns rows into one row per key with the same columns, and gives
    the same however the rows were merged in parts before. So each micro-batch
    only adds its own merged rows, which costs as much as the batch is large,
    and reads merge those of all batches. Nothing is held in memory between batches.
    """
    log = BatchLog(rows.sparkSession, root)
    if log.commits() and not log.committed_paths(name):
        raise ValueError(f"{root} holds another table than {name}, or one of an earlier version; start the job in a new folder")

    def sink(batch: DataFrame, batch_id: int) -> None:
        attempt = log.new_attempt()
        log.commit(batch_id, attempt, {name: log.write(merge(batch), name, batch_id, attempt)})
        _compact(log, name, schema, batch_id, merge)

    _start(rows, log, sink, "append", trigger)
    return merge(log.read_append(name, schema))


# -- encounter roll-up -------------------------------------------------------

SUMMARY_SCHEMA = "patient_id string, encounter_count bigint, last_encounter_date timestamp_ntz"


def _counted_rows(*extracts: DataFrame) -> DataFrame:
    """Encounter rows with a patient id, each as the roll-up of itself."""
    rows = fill_absent_columns(plan.encounter_rows_of_sites(*extracts), {"visit_time": None})
    return rows.where(F.col("patient_id").isNotNull()).select(
        "patient_id",
        F.col("key_counted").cast("bigint").alias("encounter_count"),
        F.col("visit_time").cast("timestamp_ntz").alias("last_encounter_date"),
    )


def encounter_summary_stream(
    spark: SparkSession, encounters: DataFrame | list[DataFrame], root: str, trigger: dict | None = None
) -> DataFrame:
    """Keep the per-patient encounter roll-up current; returns the table.

    With a list of extract streams, one for each site, all feed one roll-up. A
    single checkpoint holds how far each of them has been read.
    """
    rows = _counted_rows(*(encounters if isinstance(encounters, list) else [encounters]))

    def merge(parts: DataFrame) -> DataFrame:
        return rollup_by_key(parts, "patient_id", "encounter_count", "last_encounter_date")

    return _keep_merged(rows, root, "encounter_counts", SUMMARY_SCHEMA, merge, trigger)


# -- clean patients and the smoking summary ----------------------------------

COUNTS_SCHEMA = "smoking_group string, n bigint, activated bigint, rows bigint"


def patients_clean_stream(spark: SparkSession, patients: DataFrame, root: str, trigger: dict | None = None) -> None:
    """Build patients_clean and the smoking summary incrementally.

    Spark's state store keeps, per trimmed id (nulls form one id), the first
    cleaned row in extract order and the first and last micro-batch times the id
    was seen at; both are compared, as a clock can be set back between runs (
    ``current_timestamp()`` is fixed per micro-batch and replayed
    identically after a restart). Each micro-batch emits the ids it touched;
    those first seen in this batch are new patients and are appended with
    their first row (the lowest extract position within the batch), and their
    counts are added to the smoking summary. Rows of ids already held are
    ignored. The work per batch is proportional to the batch, not to the
    table, and a replayed batch is ignored by the commit log.
    """
    log = BatchLog(spark, root)
    cleaned = plan.clean_patient_rows(patients, "patients")
    payload = [c for c in plan.CLEAN_COLUMNS if c != "patient_id"]
    first_rows = (
        cleaned.withColumn("_seen", F.current_timestamp())
        .groupBy("patient_id")
        .agg(F.min(F.struct(*EXTRACT_ORDER, *payload)).alias("_first"), F.min("_seen").alias("_first_seen"), F.max("_seen").alias("_last_seen"))
        .withColumn("_now", F.current_timestamp())
    )

    def sink(batch: DataFrame, batch_id: int) -> None:
        attempt = log.new_attempt()
        new = batch.where((F.col("_first_seen") == F.col("_now")) & (F.col("_last_seen") == F.col("_now"))).select(
            "patient_id", *[F.col("_first")[c].alias(c) for c in payload]
        )
        new_path = log.write(new, "patients_clean", batch_id, attempt)
        added = spark.read.parquet(new_path).groupBy("smoking_group").agg(
            F.count("patient_id").alias("n"), F.sum("activated_flag").alias("activated"), F.count(F.lit(1)).alias("rows")
        )
        before = log.read_snapshot("smoking_counts", COUNTS_SCHEMA)
        counts = before.unionByName(added).groupBy("smoking_group").agg(
            F.sum("n").cast("bigint").alias("n"),
            F.sum("activated").cast("bigint").alias("activated"),
            F.sum("rows").cast("bigint").alias("rows"),
        )
        counts_path = log.write(counts.coalesce(1), "smoking_counts", batch_id, attempt)
        log.commit(batch_id, attempt, {"patients_clean": new_path, "smoking_counts": counts_path})
        _compact(log, "patients_clean", CLEAN_SCHEMA, batch_id)

    _start(first_rows, log, sink, "update", trigger)


def read_patients_clean(spark: SparkSession, root: str) -> DataFrame:
    return BatchLog(spark, root).read_append("patients_clean", CLEAN_SCHEMA)


def read_summary_smoking(spark: SparkSession, root: str) -> DataFrame:
    counts = BatchLog(spark, root).read_snapshot("smoking_counts", COUNTS_SCHEMA)
    summary = counts.select(
        "smoking_group", "n", (F.col("activated").cast("double") / F.col("rows").cast("double")).alias("activation_rate")
    )
    return with_position(summary, "smoking_group")


# -- daily counts with a watermark -------------------------------------------

DAY_COUNTS_SCHEMA = "visit_day date, patient_id string, encounters bigint"
WATERMARK_SCHEMA = "max_visit_day date, extract timestamp, extract_day date"


def daily_encounters_stream(
    spark: SparkSession, encounters: DataFrame, root: str, allowed_lateness_days: int = 30, trigger: dict | None = None
) -> DataFrame:
    """Encounters and distinct patients per visit day, dropping rows that
    arrive too late.

    Rows sharing one ``extracted_at`` form an extract, taken in increasing
    ``extracted_at``. Each extract is checked against the watermark left by
    the extracts before it: the newest parsed visit day seen so far minus
    ``allowed_lateness_days``; its rows with an earlier visit day are
    dropped. A micro-batch may hold several extracts: their watermarks come
    from a running maximum over the batch's per-extract newest days, on top
    of the newest day that earlier batches committed for the extracts before
    the newest one. That day and the newest extract's own are
    committed with the batch's counts, so it survives restarts and a replayed
    batch sees the same one. (Spark's built-in watermark is not used: it
    only guarantees to keep on-time rows, not to drop every late one.)
    """
    require_columns(encounters, ENCOUNTER_FIELDS, "encounters")
    m = match_fields(encounters.columns, ENCOUNTER_FIELDS)
    v = encounters.select(
        "extracted_at",
        normalize_key(encounters[m["patient_id"]]).alias("patient_id"),
        F.to_date(parse_timestamp(encounters[m["enc_date"]])).alias("visit_day"),
    ).where(F.col("visit_day").isNotNull())
    log = BatchLog(spark, root)

    def merge(cells: DataFrame) -> DataFrame:
        return cells.groupBy("visit_day", "patient_id").agg(F.sum("encounters").cast("bigint").alias("encounters"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        attempt = log.new_attempt()
        before = log.read_snapshot("watermark", WATERMARK_SCHEMA).first()
        newest, last, last_day = before if before is not None else (None, None, None)
        # One row per extract in this batch, no more than it has files.
        days = batch.select("extracted_at", "visit_day")
        if last is not None:  # files of the newest extract may arrive in several micro-batches
            days = days.unionByName(spark.createDataFrame([(last, last_day)], "extracted_at timestamp, visit_day date"))
        extracts = days.groupBy("extracted_at").agg(F.max("visit_day").alias("_newest")).cache()
        earlier = Window.orderBy("extracted_at").rowsBetween(Window.unboundedPreceding, -1)
        prior = F.greatest(F.max("_newest").over(earlier), F.lit(newest).cast("date"))
        marks = extracts.select("extracted_at", F.date_sub(prior, allowed_lateness_days).alias("_mark"))
        kept = batch.join(F.broadcast(marks), "extracted_at").where(
            F.col("_mark").isNull() | (F.col("visit_day") >= F.col("_mark"))
        )
        counts = merge(kept.select("visit_day", "patient_id", F.lit(1).alias("encounters")))
        counts_path = log.write(counts, "day_patient_counts", batch_id, attempt)
        newest_extract = extracts.orderBy(F.desc("extracted_at")).first()
        if newest_extract is not None:
            last, last_day = newest_extract
            seen = extracts.where(F.col("extracted_at") < F.lit(last)).agg(F.max("_newest")).first()[0]
            newest = max([d for d in (newest, seen) if d is not None], default=None)
        mark_path = log.write(spark.createDataFrame([(newest, last, last_day)], WATERMARK_SCHEMA), "watermark", batch_id, attempt)
        log.commit(batch_id, attempt, {"day_patient_counts": counts_path, "watermark": mark_path})
        extracts.unpersist()
        _compact(log, "day_patient_counts", DAY_COUNTS_SCHEMA, batch_id, merge)

    _start(v, log, sink, "append", trigger)
    cells = log.read_append("day_patient_counts", DAY_COUNTS_SCHEMA)
    return cells.groupBy("visit_day").agg(
        F.sum("encounters").cast("bigint").alias("encounters"),
        F.count_distinct("patient_id").cast("bigint").alias("patients"),
    )


# -- upserts -----------------------------------------------------------------


def _latest_struct(rows: DataFrame, key: str, payload: list[str]) -> DataFrame:
    ordered = list(EXTRACT_ORDER) + payload
    return rows.groupBy(key).agg(F.max(F.struct(*ordered)).alias("_r")).select(
        key, *[F.col("_r")[c].alias(c) for c in ordered]
    )


def patient_current_stream(spark: SparkSession, patients: DataFrame, root: str, trigger: dict | None = None) -> DataFrame:
    """Current patient table: per trimmed id (nulls one key), the cleaned row
    latest in extract order. The latest-row aggregate is order-free, so a
    re-merged or older file changes nothing."""
    cleaned = plan.clean_patient_rows(patients, "patients")
    payload = [c for c in plan.CLEAN_COLUMNS if c != "patient_id"]
    schema = "patient_id string, extracted_at timestamp, src_file string, src_line bigint, " + CLEAN_SCHEMA.split(", ", 1)[1]
    current = _keep_merged(cleaned, root, "patient_versions", schema, lambda rows: _latest_struct(rows, "patient_id", payload), trigger)
    return current.select(*plan.CLEAN_COLUMNS)


ENCOUNTER_UPSERT_SCHEMA = (
    "encounter_key string, extracted_at timestamp, src_file string, src_line bigint, patient_id string, "
    "visit_time timestamp_ntz, department string, encounter_type string"
)


def encounter_upsert_stream(spark: SparkSession, encounters: DataFrame, root: str, trigger: dict | None = None) -> DataFrame:
    """Encounter table keyed by encounter id: re-sent, corrected visits
    replace earlier versions (last in extract order wins); rows without a key
    are not kept."""
    require_columns(encounters, ENCOUNTER_FIELDS, "encounters")
    m = match_fields(encounters.columns, ENCOUNTER_FIELDS + VISIT_DETAIL_FIELDS)
    key = encounters[matched(m, "encounter_key", "encounters")]
    rows = encounters.where(key.isNotNull() & (key != "")).select(
        key.alias("encounter_key"),
        *EXTRACT_ORDER,
        normalize_key(encounters[m["patient_id"]]).alias("patient_id"),
        parse_timestamp(field_column(encounters, m["enc_date"])).alias("visit_time"),
        strip(field_column(encounters, m["department"])).alias("department"),
        field_column(encounters, m["encounter_type"]).alias("encounter_type"),
    )
    payload = ["patient_id", "visit_time", "department", "encounter_type"]

    def merge(versions: DataFrame) -> DataFrame:
        return _latest_struct(versions, "encounter_key", payload)

    return _keep_merged(rows, root, "encounter_versions", ENCOUNTER_UPSERT_SCHEMA, merge, trigger).select(
        "encounter_key", "patient_id", "visit_time", "department", "encounter_type", "src_file", "src_line"
    )


# -- patient master over two streams -----------------------------------------

MASTER_STATE_SCHEMA = (
    "patient_id string, patient struct<extracted_at: timestamp, src_file: string, src_line: bigint, "
    "portal_status: string, birth_year_bin: string, smoking_status: string, smoking_group: string, "
    "omb_race: string, omb_ethnicity: string, first_race: string, sex_assigned_at_birth: string, "
    "activated_flag: bigint>, encounter_count bigint, last_encounter_date timestamp_ntz"
)


def patient_master_stream(
    spark: SparkSession, patients: DataFrame, encounters: DataFrame, root: str, trigger: dict | None = None
) -> DataFrame:
    """Keep the patient master current while patient and encounter files
    both arrive; encounter rows may come before or after their patient.

    Both streams feed one table with a row per patient id: the first patient
    row in extract order, the encounter count and the latest visit. Ids seen
    only in encounters stay in it (their patient may still arrive) but are not
    part of the master.
    """
    cleaned = plan.clean_patient_rows(patients, "patients")
    pstruct = F.struct(*EXTRACT_ORDER, *[c for c in plan.CLEAN_COLUMNS if c != "patient_id"])
    p = cleaned.select("patient_id", pstruct.alias("patient"))
    rows = p.unionByName(_counted_rows(encounters), allowMissingColumns=True)

    def merge(parts: DataFrame) -> DataFrame:
        return parts.groupBy("patient_id").agg(
            F.min("patient").alias("patient"),
            F.sum("encounter_count").cast("bigint").alias("encounter_count"),
            F.max("last_encounter_date").alias("last_encounter_date"),
        )

    current = _keep_merged(rows, root, "master_parts", MASTER_STATE_SCHEMA, merge, trigger).where(F.col("patient").isNotNull())
    count = fill_count(F.col("encounter_count"))
    return current.select(
        "patient_id",
        *[F.col("patient")[c].alias(c) for c in plan.CLEAN_COLUMNS if c != "patient_id"],
        count.alias("encounter_count"),
        "last_encounter_date",
        usage_band(count).alias("encounter_count_group"),
    )
