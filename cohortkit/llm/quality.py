"""Quality rules: text measures, and a classifier of word and character n-grams."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortkit.llm.linear import calibrate, fit_sparse, sigmoid
from cohortkit.llm.samples import labelled_sample
from cohortkit.llm.textblocks import NOT_SPACE, Block, Words, add_text_columns, blocks, byte_set, mix

BUCKETS = 1 << 17
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MIN_PROBABILITY = 0.5
SAMPLE_ROWS = 1500  # labelled documents of each class that the classifier is fitted on
SLICE_BYTES = 1 << 20  # of text whose groups of bytes are hashed at once, so that long texts take no more memory

_SYMBOL = byte_set(*((ord(c),) * 2 for c in "#*$%&|<>"))
_CODE_POINT = ~byte_set((0x80, 0xBF))


@dataclass
class QualityModel:
    """Weight per hashed n-gram, and the calibration of the summed score."""

    weights: np.ndarray
    bias: float
    slope: float
    offset: float

    def probability(self, block: Block, words: Words) -> np.ndarray:
        score = np.full(len(block), self.bias)
        for text, bucket, count in _grams(block, words):
            score += np.bincount(text, self.weights[bucket], len(block)) / np.maximum(count, 1)
        return sigmoid(self.slope * score + self.offset)


def _grams(block: Block, words: Words) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Text and hash bucket of each n-gram, and their number per text: single
    words, pairs of words, and groups of three bytes (in slices). Case is kept."""
    for size in (1, 2):
        at, hashes = words.windows(size)
        text = words.text[at]
        yield text, (mix(hashes + np.uint64(size)) % np.uint64(BUCKETS)).astype(np.int64), np.bincount(text, minlength=len(block))
    count = np.maximum(np.diff(block.offsets) - 2, 0)
    for start in range(0, len(block.data) - 2, SLICE_BYTES):
        data = block.data[start : start + SLICE_BYTES + 2].astype(np.uint64)
        text = np.searchsorted(block.offsets, np.arange(start, start + len(data)), "right") - 1
        inside = text[:-2] == text[2:]
        code = ((data[:-2] << np.uint64(16)) | (data[1:-1] << np.uint64(8)) | data[2:])[inside]
        yield text[:-2][inside], (mix(code + np.uint64(3)) % np.uint64(BUCKETS)).astype(np.int64), count


def fit_quality_model(docs: DataFrame, labels: DataFrame, rows_per_class: int = SAMPLE_ROWS) -> QualityModel:
    """Fits the classifier on labelled documents (``labels.quality``: 1 good, 0 bad).

    The sample is bounded by ``rows_per_class``, so one task fits the model. A
    third of the sample is held out to calibrate the probabilities. Without
    any labelled document, every probability is 0.5.
    """
    sample = labelled_sample(docs, labels, ["quality"], rows_per_class)

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(batches), schema)
        if not len(table):
            return
        table = table.take(np.argsort(table["doc_id"].to_numpy(), kind="stable"))
        target = table["quality"].to_numpy().astype(float)
        held = np.arange(len(target)) % 3 == 2
        keys, values = [], []
        for start, _, block in blocks(table["text"].combine_chunks()):
            for text, bucket, count in _grams(block, block.words(NOT_SPACE)):
                key, times = np.unique(text * BUCKETS + bucket, return_counts=True)
                keys.append(key + start * BUCKETS)
                values.append(times / count[key // BUCKETS])
        key, which = np.unique(np.concatenate(keys), return_inverse=True)
        value = np.bincount(which, np.concatenate(values))
        row, column = key // BUCKETS, key % BUCKETS
        train = ~held[row]
        place = np.cumsum(~held) - 1
        weights, bias = fit_sparse(place[row[train]], column[train], value[train], target[~held], BUCKETS, l2=1e-5)
        score = np.bincount(row, value * weights[column], len(target)) + bias
        slope, offset = calibrate(score[held], target[held])
        yield pa.RecordBatch.from_pydict({"weights": [weights.astype(np.float32).tobytes()], "numbers": [[bias, slope, offset]]})

    schema = pa.schema([("doc_id", pa.int64()), ("text", pa.string()), ("quality", pa.int32())])
    sample = sample.select(F.col("doc_id").cast("long"), "text", F.col("quality").cast("int")).repartition(1)
    fitted = sample.mapInArrow(fit, "weights binary, numbers array<double>").first()
    if fitted is None:
        return QualityModel(np.zeros(BUCKETS, np.float32), 0.0, 1.0, 0.0)
    return QualityModel(np.frombuffer(fitted["weights"], np.float32), *fitted["numbers"])


def repeated_window_words(words: Words, size: int = 3) -> np.ndarray:
    """Marks words inside runs of ``size`` words that their text holds twice or more."""
    marked = np.zeros(len(words.hashes) + size, bool)
    at, hashes = words.windows(size)
    if len(at):
        _, which, times = np.unique(mix(hashes + words.text[at].astype(np.uint64)), return_inverse=True, return_counts=True)
        repeated = at[times[which] > 1]
        for k in range(size):
            marked[repeated + k] = True
    return marked[: len(words.hashes)]


def repeated_lines(block: Block, words: Words) -> np.ndarray:
    """Lines with a word that equal an earlier line, per text."""
    breaks = np.flatnonzero(block.data == 10)
    before = np.searchsorted(breaks, words.starts)
    line = before + words.text
    new = np.flatnonzero(np.diff(line, prepend=-1))
    text, before = words.text[new], before[new]
    edges = np.concatenate(([-1], breaks, [len(block.data)]))
    starts = np.maximum(edges[before] + 1, block.offsets[text])
    ends = np.minimum(edges[before + 1], block.offsets[text + 1])
    hashes = mix(block.hashes(starts, ends) + text.astype(np.uint64))
    _, first = np.unique(hashes, return_index=True)
    return np.bincount(text, minlength=len(block)) - np.bincount(text[first], minlength=len(block))


def quality_rules(docs: DataFrame, model: QualityModel, min_probability: float = MIN_PROBABILITY) -> DataFrame:
    """Adds text measures, the probability of good quality, and ``kept``.

    Words stand between ASCII white space. ``base_failed`` marks texts of
    fewer than 50 words and texts more than half of whose words lie in
    repeated three-word runs; of the others, those with a probability of at
    least ``min_probability`` are kept. Null and empty texts have no words and
    fail.
    """
    long = T.LongType()
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    fields = [T.StructField(n, long) for n in names]
    fields += [T.StructField("base_failed", T.BooleanType()), T.StructField("probability", T.DoubleType()), T.StructField("kept", T.BooleanType())]
    shared = docs.sparkSession.sparkContext.broadcast(model)  # one weight per bucket: a fixed size

    def measure(block: Block) -> Iterable[pa.Array]:
        words = block.words(NOT_SPACE)
        n_words = words.counts
        repeated = np.bincount(words.text[repeated_window_words(words)], minlength=len(block))
        failed = (n_words < MIN_WORDS) | (100 * repeated > MAX_REPEATED_PERCENT * n_words)
        probability = shared.value.probability(block, words)
        for count in (
            n_words,
            block.count((NOT_SPACE & _CODE_POINT)[block.data]),
            block.count(_SYMBOL[block.data]),
            repeated_lines(block, words),
            repeated,
        ):
            yield pa.array(count, pa.int64())
        yield pa.array(failed)
        yield pa.array(probability)
        yield pa.array(~failed & (probability >= min_probability))

    return add_text_columns(docs, measure, fields)
