"""A quality score learned from preferences between pairs of documents."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortkit.llm.linear import sigmoid
from cohortkit.llm.textblocks import NOT_SPACE, Block, add_text_columns, blocks, mix
from cohortkit.llm.worktables import WorkTables

WORD_SLOTS = 1 << 16
PAIR_SLOTS = 1 << 16  # one for each pair of bytes
SIZE = WORD_SLOTS + PAIR_SLOTS + 2  # the last two are for words said twice in a row, and word pairs said before
PART_ROWS = 3000  # labelled documents that one task compares with each other
OPPONENTS = 16  # documents of the other class that each one is compared with
CUT = 0.3  # the score at which a document counts as good
SLICE_BYTES = 1 << 20
RANKS = 1_000_000  # the cut is off by at most this fraction of the documents it is taken from


@dataclass
class Ranking:
    """A weight per feature, and the weighted sum that gets the score ``CUT``."""

    weights: np.ndarray
    cut: float
    scale: float

    def strengths(self, block: Block) -> np.ndarray:
        out = np.zeros(len(block))
        for text, slot, share in features(block):
            out += np.bincount(text, self.weights[slot] * share, len(block))
        return out

    def scores(self, block: Block) -> np.ndarray:
        return sigmoid((self.strengths(block) - self.cut) / self.scale + np.log(CUT / (1 - CUT)))


def features(block: Block) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Text, slot and share in its text of each word, repetition and pair of bytes."""
    words = block.words(NOT_SPACE)
    share = 1 / np.maximum(words.counts, 1)
    yield words.text, (mix(words.hashes) % np.uint64(WORD_SLOTS)).astype(np.int64), share[words.text]
    at, hashes = words.windows(2)
    twice = words.text[at[words.hashes[at] == words.hashes[at + 1]]]
    yield twice, np.full(len(twice), SIZE - 2), share[twice]
    _, first = np.unique(mix(hashes + words.text[at].astype(np.uint64)), return_index=True)
    again = np.delete(words.text[at], first)
    yield again, np.full(len(again), SIZE - 1), share[again]
    pairs = np.maximum(np.diff(block.offsets) - 1, 1)
    for start in range(0, len(block.data) - 1, SLICE_BYTES):
        data = block.data[start : start + SLICE_BYTES + 1].astype(np.int64)
        text = np.searchsorted(block.offsets, np.arange(start, start + len(data)), "right") - 1
        inside = text[:-1] == text[1:]
        yield text[:-1][inside], WORD_SLOTS + ((data[:-1] << 8) | data[1:])[inside], 1 / pairs[text[:-1][inside]]


def fit_preferences(
    row: np.ndarray, column: np.ndarray, value: np.ndarray, better: np.ndarray, worse: np.ndarray, l2: float = 1e-6, steps: int = 300
) -> np.ndarray:
    """Weights of a Bradley-Terry model: the better row of each pair wins with
    the probability sigmoid(difference of the two weighted sums).

    Features come as (row, column, value) entries. The mean log loss of all
    pairs plus an L2 penalty is minimised by gradient steps with momentum.
    """
    n = int(row.max(initial=-1)) + 1
    n = max(n, int(max(better.max(initial=-1), worse.max(initial=-1))) + 1)
    norm = np.bincount(row, value * value, n)
    step = 1 / (0.25 * (norm[better] + norm[worse]).mean() + l2)
    weights = ahead = np.zeros(SIZE)
    for k in range(steps):
        strength = np.bincount(row, value * ahead[column], n)
        surprise = sigmoid(strength[worse] - strength[better]) / len(better)
        pull = np.bincount(worse, surprise, n) - np.bincount(better, surprise, n)
        new = ahead - step * (np.bincount(column, value * pull[row], SIZE) + l2 * ahead)
        ahead, weights = new + k / (k + 3) * (new - weights), new
    return weights


def _entries(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, column and value of the features of all texts, each once."""
    keys, shares = [], []
    for start, _, block in blocks(texts):
        for text, slot, share in features(block):
            key, which = np.unique((text + start) * SIZE + slot, return_inverse=True)
            keys.append(key)
            shares.append(np.bincount(which, share))
    key, which = np.unique(np.concatenate(keys), return_inverse=True)
    return key // SIZE, key % SIZE, np.bincount(which, np.concatenate(shares))


def _fit_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of the weights learned from each batch, times its documents; the last slot holds the documents."""
    total = np.zeros(SIZE + 1)
    for batch in batches:
        good = batch.column("quality").to_numpy() == 1
        sides = np.flatnonzero(good), np.flatnonzero(~good)
        if not len(sides[0]) or not len(sides[1]):
            continue
        draw = np.random.default_rng(1)
        better = np.concatenate([np.repeat(sides[0], OPPONENTS), draw.choice(sides[0], OPPONENTS * len(sides[1]))])
        worse = np.concatenate([draw.choice(sides[1], OPPONENTS * len(sides[0])), np.repeat(sides[1], OPPONENTS)])
        total += len(good) * np.append(fit_preferences(*_entries(batch.column("text")), better, worse), 1)
    slot = np.flatnonzero(total)
    yield pa.RecordBatch.from_pydict({"slot": slot, "total": total[slot]})


def fit_ranking(docs: DataFrame, labels: DataFrame, part_rows: int = PART_ROWS) -> Ranking:
    """Learns from all documents labelled good (``labels.quality`` 1) or bad (0).

    Two thirds of them teach the weights. They are dealt into parts of about
    ``part_rows``; in each part, every document is compared with ``OPPONENTS``
    of the other class, and the good one is preferred. The weights are the mean
    over all parts. The scores of the last third give the cut, below which as
    many of them lie as are bad. Labels other than 0 and 1 are left out. Unless
    both the two thirds and the last third hold both classes, all scores are equal.
    """
    labels = labels.where("quality in (0, 1)").groupBy("doc_id").agg(F.max("quality").cast("int").alias("quality"))
    held = F.pmod(F.xxhash64(F.lit("held"), "doc_id"), F.lit(3)) == 0
    # Labels grow with the corpus, so the join is a shuffle at every size.
    known = docs.select("doc_id", "text").join(labels.hint("merge"), "doc_id").withColumn("held", held)
    known = WorkTables(docs.sparkSession, "ranking").keep(known)
    counts = {(r["held"], r["quality"]): r["count"] for r in known.groupBy("held", "quality").count().collect()}
    if len(counts) < 4:
        return Ranking(np.zeros(SIZE, np.float32), 0.0, 1.0)

    parts = -(-(counts[False, 0] + counts[False, 1]) // part_rows)
    dealt = known.where(~F.col("held")).repartition(parts, F.xxhash64("doc_id", "text")).sortWithinPartitions("doc_id", "text")
    fitted = dealt.select("text", "quality").mapInArrow(_fit_parts, "slot long, total double")
    sums = fitted.groupBy("slot").agg(F.sum("total").alias("total")).toArrow()  # at most one row per slot
    weights = np.zeros(SIZE + 1)
    weights[sums["slot"].to_numpy()] = sums["total"].to_numpy()
    weights = (weights[:-1] / max(weights[-1], 1)).astype(np.float32)
    shared = docs.sparkSession.sparkContext.broadcast(Ranking(weights, 0.0, 1.0))

    def strengths(block: Block) -> Iterable[pa.Array]:
        yield pa.array(shared.value.strengths(block))

    rated = add_text_columns(known.where("held").select("text"), strengths, [T.StructField("strength", T.DoubleType())], drop_text=True)
    bad, rows = counts[True, 0], counts[True, 0] + counts[True, 1]
    around = F.percentile_approx("strength", [(bad - 0.5) / rows, (bad + 0.5) / rows], RANKS)  # the two on either side of the cut
    found = rated.agg(around.alias("around"), F.stddev_pop("strength").alias("scale")).first()
    return Ranking(weights, sum(found["around"]) / 2, found["scale"] or 1.0)


def rank_documents(docs: DataFrame, ranking: Ranking) -> DataFrame:
    """Adds ``score`` (0 to 1, higher is better) and ``good`` (a score of at least ``CUT``).

    Null and empty texts have no features and get the score of a weighted sum
    of 0. New columns replace input columns of their names.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranking)  # one weight per slot: a fixed size

    def rate(block: Block) -> Iterable[pa.Array]:
        scores = shared.value.scores(block)
        yield pa.array(scores)
        yield pa.array(scores >= CUT)

    return add_text_columns(docs, rate, [T.StructField("score", T.DoubleType()), T.StructField("good", T.BooleanType())])
