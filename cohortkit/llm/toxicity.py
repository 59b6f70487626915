"""Toxicity categories predicted by a chain of linear models."""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from math import erfc

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortkit.llm.linear import calibrate, fit_sparse, sigmoid
from cohortkit.llm.samples import labelled_sample
from cohortkit.llm.textblocks import ALPHANUMERIC, Block, add_text_columns, blocks

BUCKETS = 1 << 18
FOLDS = 3
SAMPLE_ROWS = 2500  # labelled documents of each combination of labels that the chain is fitted on
MIN_PROBABILITY = 0.5
MIN_HOLDERS = 3  # sample texts that hold a word before it can count
MAX_BY_CHANCE = 0.2  # expected share of the chosen words that only seem to tell the classes apart


@dataclass
class Link:
    """One category's model: word weights, weights of the earlier categories' probabilities, calibration."""

    category: str
    weights: np.ndarray
    earlier: np.ndarray
    bias: float
    slope: float
    offset: float

    def score(self, row: np.ndarray, column: np.ndarray, before: np.ndarray) -> np.ndarray:
        return np.bincount(row, self.weights[column], len(before)) + before @ self.earlier + self.bias

    def probability(self, row: np.ndarray, column: np.ndarray, before: np.ndarray) -> np.ndarray:
        return sigmoid(self.slope * self.score(row, column, before) + self.offset)


def _present(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Text and hash bucket of the different words of each text, A-Z as a-z."""
    words = block.words(ALPHANUMERIC, lower=True)
    key = np.unique(words.text * BUCKETS + (words.hashes % np.uint64(BUCKETS)).astype(np.int64))
    return key // BUCKETS, key % BUCKETS


def _telling(column: np.ndarray, toxic: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Which words tell the classes apart, from the entries' words and classes.

    Each word gets a likelihood-ratio test of whether both classes hold it
    equally often, so a word of a small group counts if it is sure enough,
    however few of all toxic texts hold it. The limit for the tests bounds the
    share of words chosen by chance (Benjamini and Hochberg).
    """
    size = np.array([np.sum(target == 0), np.sum(target > 0)], float)[:, None]
    held = np.stack([np.bincount(column[toxic == k], minlength=BUCKETS) for k in (False, True)])
    tested = np.flatnonzero(held.sum(axis=0) >= MIN_HOLDERS)
    telling = np.zeros(BUCKETS, bool)
    if not len(tested) or not size.all():
        return telling
    held = held[:, tested]
    share = held.sum(axis=0) / size.sum()
    ratio = np.zeros(len(tested))
    for seen, expected in ((held, size * share), (size - held, size * (1 - share))):
        ratio += 2 * (seen * np.log(np.where(seen > 0, seen, 1) / np.where(seen > 0, expected, 1))).sum(axis=0)
    chance = np.array([erfc(x) for x in np.sqrt(np.maximum(ratio, 0) / 2)])
    ranked = np.sort(chance)
    passed = np.flatnonzero(ranked <= MAX_BY_CHANCE * np.arange(1, len(ranked) + 1) / len(ranked))
    if len(passed):
        telling[tested[chance <= ranked[passed[-1]]]] = True
    return telling


def _fit_link(category: str, row: np.ndarray, column: np.ndarray, before: np.ndarray, target: np.ndarray, fold: np.ndarray) -> tuple[Link, np.ndarray]:
    """The category's model on all rows, and each row's probability from models that did not see it."""
    n, extra = len(target), before.shape[1]
    rows = np.concatenate([row, np.repeat(np.arange(n), extra)])
    columns = np.concatenate([column, np.tile(BUCKETS + np.arange(extra), n)])
    values = np.concatenate([np.ones(len(row)), before.ravel()])

    def fit(chosen: np.ndarray) -> Link:
        place, use = np.cumsum(chosen) - 1, chosen[rows]
        words = column[chosen[row]]
        telling = _telling(words, target[row[chosen[row]]] > 0, target[chosen])
        use &= np.concatenate([telling, np.ones(extra, bool)])[columns]
        weights, bias = fit_sparse(place[rows[use]], columns[use], values[use], target[chosen], BUCKETS + extra, l2=1e-3)
        return Link(category, weights[:BUCKETS].astype(np.float32), weights[BUCKETS:], bias, 1.0, 0.0)

    held_scores = np.zeros(n)
    for k in range(FOLDS):
        held = fold == k
        held_scores[held] = fit(~held).score(row, column, before)[held]
    link = fit(np.ones(n, bool))
    link.slope, link.offset = calibrate(held_scores, target)
    return link, sigmoid(link.slope * held_scores + link.offset)


def fit_toxicity_chain(docs: DataFrame, labels: DataFrame, categories: list[str], rows_per_class: int = SAMPLE_ROWS) -> list[Link]:
    """Fits one linear model per category, in the given order.

    ``labels`` has ``doc_id`` and a 0/1 column per category. Each model sees
    the words of a text and the probabilities of the earlier categories. In
    training those come from models fitted without that row, as the texts to
    be scored later were not seen either. The sample is bounded by
    ``rows_per_class``, so one task fits the chain. Without any labelled
    document, nothing is toxic.
    """
    sample = labelled_sample(docs, labels, categories, rows_per_class)
    sample = sample.select(F.col("doc_id").cast("long"), "text", *(F.col(c).cast("int") for c in categories)).repartition(1)
    schema = pa.schema([("doc_id", pa.int64()), ("text", pa.string()), *((c, pa.int32()) for c in categories)])

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(batches), schema)
        if not len(table):
            return
        table = table.take(np.argsort(table["doc_id"].to_numpy(), kind="stable"))
        present = [(start, *_present(block)) for start, _, block in blocks(table["text"].combine_chunks())]
        row, column = np.concatenate([start + row for start, row, _ in present]), np.concatenate([column for *_, column in present])
        fold, before, chain = np.arange(len(table)) % FOLDS, np.zeros((len(table), 0)), []
        for category in categories:
            link, unseen = _fit_link(category, row, column, before, table[category].to_numpy().astype(float), fold)
            before = np.column_stack([before, unseen])
            chain.append(link)
        yield pa.RecordBatch.from_pydict({"chain": [pickle.dumps(chain)]})

    fitted = sample.mapInArrow(fit, "chain binary").first()
    if fitted is None:
        return [Link(c, np.zeros(BUCKETS, np.float32), np.zeros(k), -30.0, 1.0, 0.0) for k, c in enumerate(categories)]
    return pickle.loads(fitted["chain"])


def score_toxicity(docs: DataFrame, chain: list[Link], min_probability: float = MIN_PROBABILITY) -> DataFrame:
    """Adds ``p_<category>`` for each category of the chain and ``toxic``, true
    where the last category has at least ``min_probability``. Null and empty
    texts have no words and are never toxic."""
    shared = docs.sparkSession.sparkContext.broadcast(chain)  # one weight per bucket and category: a fixed size
    fields = [T.StructField(f"p_{link.category}", T.DoubleType()) for link in chain] + [T.StructField("toxic", T.BooleanType())]

    def score(block: Block) -> Iterable[pa.Array]:
        row, column = _present(block)
        before = np.zeros((len(block), 0))
        for link in shared.value:
            before = np.column_stack([before, link.probability(row, column, before)])
            yield pa.array(before[:, -1].copy())
        yield pa.array((before[:, -1] >= min_probability) & (np.bincount(row, minlength=len(block)) > 0))

    return add_text_columns(docs, score, fields)
