"""Data-quality audits of the landed extracts: header matches, id quality,
repeated rows and keys, and how the cleaners treat raw values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.functions import normalize_key, parse_timestamp, recode_smoking, standardize_missing, strip
from cohortkit.functions.text import activation_flag
from cohortkit.operators.profile import column_profile, repeated_rows_by, stack_columns
from cohortkit.sources.extracts import ROW_IDENTITY
from cohortkit.sources.headers import Field, match_fields, missing_mandatory


def column_match_rows(table: str, columns: list[str], fields: tuple[Field, ...]) -> list[tuple]:
    """(source_table, canonical, matched_header, mandatory) per field, from the schema alone."""
    matched = match_fields(columns, fields)
    return [(table, f.name, matched[f.name], f.mandatory) for f in fields]


def column_match_report(spark: SparkSession, schemas: dict[str, tuple[list[str], tuple[Field, ...]]]) -> DataFrame:
    """Which header feeds each canonical field of each extract."""
    rows = [r for t, (cols, fields) in schemas.items() for r in column_match_rows(t, cols, fields)]
    return spark.createDataFrame(
        rows, "source_table string, canonical string, matched_header string, mandatory boolean"
    )


def required_columns_check(spark: SparkSession, schemas: dict[str, tuple[list[str], tuple[Field, ...]]]) -> DataFrame:
    """Per extract: whether every mandatory field has a header, and which do not."""
    rows = []
    for t, (cols, fields) in schemas.items():
        missing = missing_mandatory(cols, fields)
        rows.append((t, not missing, missing))
    return spark.createDataFrame(rows, "source_table string, ok boolean, missing array<string>")


def duplicate_audit(raw: DataFrame, id_header: str, table: str) -> DataFrame:
    """Rows before and after keeping one row per trimmed id (nulls one id)."""
    ids = raw.select(normalize_key(raw[id_header]).alias("pid")).groupBy("pid").agg(F.count(F.lit(1)).alias("c"))
    return ids.agg(
        F.lit(table).alias("source_table"),
        F.coalesce(F.sum("c"), F.lit(0)).cast("bigint").alias("rows_before"),
        F.count(F.lit(1)).cast("bigint").alias("rows_after"),
    ).withColumn("rows_dropped", F.col("rows_before") - F.col("rows_after"))


def id_quality(raw: DataFrame, id_header: str, table: str) -> DataFrame:
    """Null, blank, padded and zero-prefixed ids, and distinct trimmed ids."""
    raw_id = raw[id_header]
    t = strip(raw_id)
    return raw.agg(
        F.lit(table).alias("source_table"),
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_if(raw_id.isNull()).cast("bigint").alias("null_ids"),
        F.count_if(raw_id.isNotNull() & (t == "")).cast("bigint").alias("blank_ids"),
        F.count_if(raw_id.isNotNull() & (t != "") & (t != raw_id)).cast("bigint").alias("padded_ids"),
        F.count_if((F.length(t) > 1) & t.startswith("0")).cast("bigint").alias("zero_prefixed"),
        F.count_distinct(t).cast("bigint").alias("distinct_ids"),
    )


def exact_repeated_rows(raw: DataFrame, table: str) -> DataFrame:
    """Extract files whose rows were landed more than once."""
    return (
        repeated_rows_by(raw, "src_file", list(ROW_IDENTITY))
        .where(F.col("repeated_rows") > 0)
        .select(F.lit(table).alias("source_table"), "src_file", "rows", "repeated_rows")
    )


def duplicate_encounter_keys(raw: DataFrame, key_header: str, id_header: str) -> DataFrame:
    """Encounter keys on two or more rows: rows, distinct patients, identical rows.

    Whole rows are identified by their landing position (rows equal in
    ``src_file`` and ``src_line`` are copies), and each distinct row keeps
    its key and patient id for the per-key step.
    """
    keyed = raw.where(raw[key_header].isNotNull())
    distinct_rows = keyed.groupBy(*ROW_IDENTITY).agg(
        F.count(F.lit(1)).alias("_copies"),
        F.first(key_header).alias(key_header),
        F.first(id_header).alias(id_header),
    )
    return (
        distinct_rows.groupBy(F.col(key_header).alias("encounter_key"))
        .agg(
            F.sum("_copies").cast("bigint").alias("rows"),
            F.count_distinct(normalize_key(F.col(id_header))).cast("bigint").alias("patients"),
            (F.sum("_copies") - F.count(F.lit(1))).cast("bigint").alias("identical_rows"),
        )
        .where(F.col("rows") >= 2)
    )


def value_counts(raw: DataFrame, header: str) -> DataFrame:
    """Distinct raw values (exact, untrimmed, null its own value) with row counts."""
    return raw.groupBy(raw[header].alias("raw_value")).agg(F.count(F.lit(1)).cast("bigint").alias("rows"))


def smoking_recode_audit(raw: DataFrame, header: str) -> DataFrame:
    """Each raw smoking answer, its row count and the group it recodes to.
    The recode runs on distinct values only."""
    return value_counts(raw, header).withColumn("smoking_group", recode_smoking(F.col("raw_value")))


def status_value_audit(raw: DataFrame, header: str) -> DataFrame:
    """Each raw portal status with its cleaned value and activation flag."""
    v = F.col("raw_value")
    return value_counts(raw, header).select(
        "raw_value", "rows", standardize_missing(v).alias("portal_status"), activation_flag(v).alias("activated_flag")
    )


def missing_sentinel_audit(raw: DataFrame, fields: dict[str, str]) -> DataFrame:
    """Per field, the raw values that cleaning turns into 'Missing', with counts."""
    long = stack_columns(raw, {name: raw[h] for name, h in fields.items()}, "field", "raw_value")
    counted = long.groupBy("field", "raw_value").agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
    return counted.where(standardize_missing(F.col("raw_value")) == F.lit("Missing"))


def unparseable_dates(raw: DataFrame, date_header: str) -> DataFrame:
    """Distinct non-null date texts no accepted format reads, with row counts.
    Counting comes first, so each distinct text is parsed once."""
    counted = value_counts(raw.where(raw[date_header].isNotNull()), date_header)
    return counted.where(parse_timestamp(F.col("raw_value")).isNull()).withColumnRenamed("raw_value", "raw_date")


def extract_profile(raw: DataFrame, table: str) -> DataFrame:
    """Every column of an extract profiled."""
    return column_profile(raw).select(F.lit(table).alias("source_table"), "*")


def late_arrivals(raw: DataFrame, date_header: str, late_after_days: int = 30) -> DataFrame:
    """Per extract file: rows, parsed dates, rows landed late or before the visit."""
    visit_day = F.to_date(parse_timestamp(raw[date_header]))
    # The UTC calendar day of the extract, independent of the session time zone.
    extracted_day = F.date_from_unix_date(F.floor(F.unix_seconds(raw["extracted_at"]) / 86400).cast("int"))
    lag = F.datediff(extracted_day, visit_day)
    return raw.groupBy("src_file").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count(visit_day).cast("bigint").alias("parsed"),
        F.count_if(lag > late_after_days).cast("bigint").alias("late_rows"),
        F.count_if(lag < 0).cast("bigint").alias("early_rows"),
        F.max(lag).cast("int").alias("max_lag_days"),
    )


def hot_keys(raw: DataFrame, id_header: str, table: str, min_share: float = 0.01) -> DataFrame:
    """Trimmed ids holding at least ``min_share`` of an extract's rows.

    The total comes from a row count (answered from file metadata for Parquet),
    so the per-id counts never need a global window.
    """
    total = raw.count()
    counts = (
        raw.select(normalize_key(raw[id_header]).alias("patient_id"))
        .where(F.col("patient_id").isNotNull())
        .groupBy("patient_id")
        .agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
    )
    share = F.col("rows") / F.lit(float(total))
    return counts.select(F.lit(table).alias("source_table"), "patient_id", "rows", share.alias("share")).where(
        F.col("share") >= F.lit(min_share)
    )
