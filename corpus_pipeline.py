"""Turns raw documents into token ids: poor, repeated and contaminated text
goes, and the rest is encoded.

Every stage takes the session, the documents that its predecessor kept and the
folder with the other tables. ``run`` writes each stage's result and reads it
again, so a lost executor never costs more than the current stage.

In every stage a null text counts as empty, an empty table gives an empty one,
and columns besides ``doc_id`` and ``text`` pass through unchanged, whatever they
are called (``n_chars`` follows the text). Repeated rows of a document share its
fate; near-duplicate removal keeps one of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm import byte_bpe
from cohortkit.llm.decontamination import benchmark_matches
from cohortkit.llm.jobs import rank_file
from cohortkit.llm.line_dedup import remove_repeated_lines
from cohortkit.llm.near_duplicates import drop_near_duplicates
from cohortkit.llm.quality import fit_quality_model, quality_rules
from cohortkit.llm.worktables import WorkTables


def _packed(docs: DataFrame) -> DataFrame:
    """The documents with all other columns in one, so that no result can clash with them."""
    others = [docs[c].alias(f"c{i}") for i, c in enumerate(docs.columns) if c not in ("doc_id", "text")]
    return docs.select("doc_id", "text", F.struct(F.lit(0).alias("none"), *others).alias("other_columns"))


def _unpacked(packed: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` again."""
    return packed.select(*(c if c in ("doc_id", "text") else F.col("other_columns")[f"c{i}"].alias(c) for i, c in enumerate(docs.columns)))


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that the quality rules reject."""
    model = fit_quality_model(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return _unpacked(quality_rules(_packed(docs), model).where("kept"), docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Removes passages that earlier documents hold, and documents of which nothing is left."""
    left = _unpacked(remove_repeated_lines(_packed(docs)).where("n_removed = 0 or length(trim(text)) > 0"), docs)
    return left.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return _unpacked(drop_near_duplicates(_packed(docs)), docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that hold a notable share of benchmark text."""
    items = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return _unpacked(benchmark_matches(_packed(docs), items).where("not contaminated"), docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document, and whether they decode to its exact text."""
    encoded = byte_bpe.encode(docs.select("doc_id", "text"), rank_file())
    decoded = byte_bpe.decode(encoded.withColumn("ids", F.col("tokens")), rank_file())
    exact = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return decoded.select("doc_id", F.col("ids").alias("tokens"), F.size("ids").cast("long").alias("n_tokens"), exact.alias("exact"))


STAGES = [
    ("quality rules", keep_good_quality),
    ("line dedup", drop_repeated_passages),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("byte-level BPE", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the ``documents`` table of the folder."""
    tables = WorkTables(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = tables.keep(stage(spark, docs, data_dir))
    return docs
