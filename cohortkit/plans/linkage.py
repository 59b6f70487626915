"""How rows of different extracts link up: orphans, patients without visits,
quarantine of unusable rows, per-field conflicts between a patient's repeated
extract rows, and languages that one site keeps apart."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.functions import normalize_key, parse_timestamp, standardize_missing
from cohortkit.operators.joins import join_splitting_hot_keys

CONFLICT_FIELDS = (
    "portal_status",
    "birth_year_bin",
    "smoking_group",
    "omb_race",
    "omb_ethnicity",
    "first_race",
    "sex_assigned_at_birth",
    "activated_flag",
)


def encounter_rows_per_id(raw: DataFrame, id_header: str) -> DataFrame:
    """Rows per trimmed non-null encounter patient id, counted before any join
    so a hot id reaches the join as a single row."""
    return (
        raw.select(normalize_key(raw[id_header]).alias("patient_id"))
        .where(F.col("patient_id").isNotNull())
        .groupBy("patient_id")
        .agg(F.count(F.lit(1)).cast("bigint").alias("encounter_rows"))
    )


def orphan_encounters(raw: DataFrame, id_header: str, clean: DataFrame) -> DataFrame:
    """Encounter patient ids matching no cleaned patient, with their row counts."""
    ids = clean.select("patient_id").where(F.col("patient_id").isNotNull())
    return encounter_rows_per_id(raw, id_header).join(ids, "patient_id", "left_anti")


def patients_without_encounters(clean: DataFrame, raw: DataFrame, id_header: str) -> DataFrame:
    """Cleaned patients with no encounter row at all."""
    seen = encounter_rows_per_id(raw, id_header).select("patient_id")
    return (
        clean.where(F.col("patient_id").isNotNull())
        .join(seen, "patient_id", "left_anti")
        .select("patient_id", "activated_flag")
    )


def quarantine_reasons(raw: DataFrame, id_header: str, date_header: str, clean: DataFrame) -> DataFrame:
    """Every encounter row with its first applicable quarantine reason (null
    when usable): null_id, orphan_id, bad_date.

    The id lookup joins each row to the distinct cleaned ids. A placeholder id
    can hold a large share of all rows, so hot ids are split off and joined
    against a broadcast of their own lookup rows.
    """
    ids = clean.select("patient_id").where(F.col("patient_id").isNotNull()).withColumn("_known", F.lit(True))
    rows = raw.withColumn("_pid", normalize_key(raw[id_header]))
    joined = join_splitting_hot_keys(rows, ids, "_pid", "patient_id", "left")
    d = joined[date_header]
    reason = (
        F.when(joined["_pid"].isNull() | (joined["_pid"] == ""), F.lit("null_id"))
        .when(joined["_known"].isNull(), F.lit("orphan_id"))
        .when(d.isNotNull() & (d != "") & parse_timestamp(d).isNull(), F.lit("bad_date"))
    )
    return joined.select(*[joined[c] for c in raw.columns], reason.alias("reason"))


def duplicate_patient_conflicts(rows: DataFrame) -> DataFrame:
    """For ids with two or more cleaned rows, the fields whose cleaned values
    disagree. Equal rows of an id are counted first, so that a task holds one
    entry for them and not one for each field. Then rows are counted per (id,
    field, value), so each id's rows collapse to its distinct values before the
    per-id step."""
    rows = rows.where(F.col("patient_id").isNotNull()).groupBy("patient_id", *CONFLICT_FIELDS).agg(F.count(F.lit(1)).alias("c"))
    pairs = [F.struct(F.lit(f).alias("field"), F.col(f).cast("string").alias("value")) for f in CONFLICT_FIELDS]
    long = rows.select("patient_id", "c", F.inline(F.array(*pairs)))
    per_value = long.groupBy("patient_id", "field", "value").agg(F.sum("c").alias("c"))
    return (
        per_value.groupBy("patient_id", "field")
        .agg(F.sum("c").cast("bigint").alias("rows"), F.count(F.lit(1)).cast("bigint").alias("distinct_values"))
        .where((F.col("rows") >= 2) & (F.col("distinct_values") > 1))
    )


def language_gaps(sites: dict[str, DataFrame]) -> DataFrame:
    """Activation rate per site and language, and its gap to the rate of all the site's patients.

    Each site has one row per patient with ``activated_flag`` and the raw
    ``language``. Patients without an id are left out.
    """
    named = (rows.where(F.col("patient_id").isNotNull()).withColumn("site", F.lit(site)) for site, rows in sites.items())
    language = F.lower(standardize_missing("language")).alias("language")
    groups = reduce(DataFrame.unionByName, named).groupBy("site", language).agg(F.count(F.lit(1)).alias("n"), F.sum("activated_flag").alias("k"))
    site = Window.partitionBy("site")
    rate, overall = F.col("k") / F.col("n"), F.sum("k").over(site) / F.sum("n").over(site)
    return groups.select("site", "language", "n", rate.alias("activation_rate"), (rate - overall).alias("gap"))
