"""Ready-to-run jobs over a folder with ``documents``, ``labels``, ``benchmark``,
``embeddings`` and ``conversations`` tables. Each takes the session and the folder."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm import byte_bpe, privacy
from cohortkit.llm.clustering import cluster_vectors
from cohortkit.llm.compression import compress
from cohortkit.llm.decontamination import benchmark_matches
from cohortkit.llm.language_model import loss_difference
from cohortkit.llm.licenses import license_scan
from cohortkit.llm.line_dedup import remove_repeated_lines
from cohortkit.llm.near_duplicates import near_duplicates
from cohortkit.llm.quality import fit_quality_model, quality_rules
from cohortkit.llm.ranking import fit_ranking, rank_documents
from cohortkit.operators.joins import join_splitting_hot_keys


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _table(spark, data_dir, "documents").select("doc_id", "text")


def rank_file() -> str:
    """The byte-level BPE rank file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join("file://" + os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the passages that earlier documents hold."""
    return remove_repeated_lines(_texts(spark, data_dir))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds personal data, and terms that reveal it."""
    found = privacy.sanitise(_texts(spark, data_dir))
    base = F.filter("spans", lambda s: s["kind"] < len(privacy.KINDS))
    return found.select(
        "doc_id",
        *(privacy.count_kind(F.col("spans"), kind).alias(f"n_{kind}") for kind in privacy.KINDS),
        F.sha2(privacy.span_list(base), 256).alias("base_sha256"),
        privacy.span_list(F.col("spans")).alias("spans"),
        F.size("spans").cast("long").alias("n_spans"),
    )


def token_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checksums of each document's token ids, and of the text decoded from them."""
    encoded = byte_bpe.encode(_texts(spark, data_dir), rank_file()).select("doc_id", "tokens")
    return byte_bpe.decode(encoded, rank_file(), checksums=True)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document stands in benchmark items."""
    found = benchmark_matches(_texts(spark, data_dir), _table(spark, data_dir, "benchmark"))
    names = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(names, 256).alias("items_sha256"),
        "contaminated",
        "longest_match",
        "longest_start",
        "longest_item",
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of each document, and whether its quality is good enough to keep it."""
    docs = _texts(spark, data_dir)
    rated = quality_rules(docs, fit_quality_model(docs, _table(spark, data_dir, "labels")))
    return rated.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "probability")


def likeness_to_good_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much better a model of the documents labelled good predicts each document than a model of all."""
    good = _table(spark, data_dir, "labels").where("quality = 1")
    return loss_difference(_texts(spark, data_dir), good).select("doc_id", "n_tokens", "loss_difference")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licenses that each document names or states."""
    found = license_scan(_texts(spark, data_dir))
    named = F.array_sort(F.array_distinct(F.transform("phrases", lambda p: p["label"])))
    stated = F.coalesce(F.transform("statements", lambda s: s["statement"]), F.array().cast("array<string>"))
    starts = F.transform("phrases", lambda p: p["start"])
    return found.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        F.array_join(named, ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_distinct(F.concat(named, stated))), ",").alias("labels"),
        "score",
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near duplicates that each document belongs to."""
    return near_duplicates(_texts(spark, data_dir)).select("doc_id", "class_id")


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of each vector, and how far its members lie from its centroid."""
    found = cluster_vectors(_table(spark, data_dir, "embeddings").select("vec_id", "embedding"))
    name = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", name.alias("centroid_sha256"))


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's quality score, learned without the fifth of the labels that is held out."""
    docs = _texts(spark, data_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    ranking = fit_ranking(docs, _table(spark, data_dir, "labels").where(~held_out))
    return rank_documents(docs, ranking).select("doc_id", held_out.alias("held_out"), "score", F.col("good").cast("int").alias("predicted"))


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vector's short code, and how much is lost by it for the vector and for all of its label."""
    codes, books = compress(_table(spark, data_dir, "embeddings").select("vec_id", "embedding", "label"))
    codes = codes.withColumn("of", F.coalesce(F.col("label").cast("string"), F.lit("none")))
    lost = codes.groupBy(F.col("of").alias("same")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return join_splitting_hot_keys(codes, lost, "of", "same").select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
