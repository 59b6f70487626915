"""Finds passages of benchmark items in documents, with suffix arrays.

Every block of documents gets a suffix array of its words. Each suffix of each
benchmark item is looked up in it by binary search, which gives all places
where its first words stand verbatim. Words that no item holds can't be part
of a match, so only runs of known words are indexed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortkit.llm.textblocks import ALPHANUMERIC, Block, add_text_columns

WINDOW = 13
MIN_PERCENT = 5
ITEM_BLOCK_BYTES = 16 << 20


@dataclass
class Suffixes:
    """All windows of a block of benchmark items, as bytes that sort like their words."""

    vocabulary: np.ndarray
    low: np.ndarray
    high: np.ndarray
    length: np.ndarray
    item: np.ndarray
    place: np.ndarray

    @classmethod
    def of(cls, ids: list[int], texts: list[str], window: int) -> Suffixes:
        """Windows of ``window`` words, or the whole item where it has fewer."""
        words = Block.of(texts).words(ALPHANUMERIC, lower=True)
        vocabulary, code = np.unique(words.hashes, return_inverse=True)
        left = words.first[words.text + 1] - np.arange(len(code))
        whole = (words.counts[words.text] < window) & (words.first[words.text] == np.arange(len(code)))
        start = np.flatnonzero((left >= window) | whole)
        length = np.minimum(left[start], window)
        rows = np.zeros((len(start), window), np.int64)
        for k in range(window):
            inside = k < length
            rows[inside, k] = code[start[inside] + k] + 1
        low = _sortable(rows)
        rows[np.arange(window) >= length[:, None]] = 2**32 - 1
        return cls(vocabulary, low, _sortable(rows), length, np.array(ids, np.int64)[words.text[start]], start)

    def matches(self, hashes: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every (word of the block, window) where that window begins."""
        none = np.empty(0, np.int64), np.empty(0, np.int64)
        if not len(self.low) or not len(hashes):
            return none
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        known = self.vocabulary[at] == hashes
        breaks = np.flatnonzero(~known | np.diff(text, prepend=-1).astype(bool))
        position = np.arange(len(hashes))
        following = np.append(breaks, len(hashes))[np.searchsorted(breaks, position, "right")]
        suffix = np.flatnonzero(known & (following - position >= self.length.min()))
        if not len(suffix):
            return none
        window = self.low.dtype.itemsize // 4
        code = np.concatenate((at + 1, np.zeros(window, np.int64)))
        rows = np.stack([np.where(suffix + k < following[suffix], code[suffix + k], 0) for k in range(window)], 1)
        keys = _sortable(rows)
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        first, last = np.searchsorted(keys, self.low), np.searchsorted(keys, self.high, "right")
        found = np.repeat(np.arange(len(first)), last - first)
        shift = np.cumsum(last - first) - (last - first)
        return suffix[order[np.arange(len(found)) - shift[found] + first[found]]], found


def _sortable(rows: np.ndarray) -> np.ndarray:
    """Rows of numbers as byte strings with the same order."""
    return np.ascontiguousarray(rows.astype(">u4")).view(f"S{4 * rows.shape[1]}").ravel()


def _item_blocks(items: DataFrame, window: int, block_bytes: int) -> Iterator[Suffixes]:
    ids, texts, size = [], [], 0
    for row in items.select("item_id", "text").dropna().toLocalIterator():
        ids.append(row.item_id)
        texts.append(row.text)
        size += len(row.text)
        if size >= block_bytes:
            yield Suffixes.of(ids, texts, window)
            ids, texts, size = [], [], 0
    yield Suffixes.of(ids, texts, window)


def benchmark_matches(docs: DataFrame, items: DataFrame, window: int = WINDOW, block_bytes: int = ITEM_BLOCK_BYTES) -> DataFrame:
    """Adds what each document shares with the benchmark ``items`` (``item_id``, ``text``).

    ``n_words``; ``hits``, the word ranges (end exclusive) that lie in
    occurrences of a window; ``items``, the items that have one;
    ``longest_match`` (words), its first word ``longest_start`` and
    ``longest_item``; and ``contaminated``, true if hit words make up at least
    5 % of the text. Items of fewer words than a window count as one window.
    Null texts have no words; items without an id or text are left out.

    The items are searched in blocks of bounded size, one pass over the
    documents each. With more than one block, the findings are merged.
    """
    hit = T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())])
    fields = [
        T.StructField("n_words", T.LongType()),
        T.StructField("hits", T.ArrayType(hit)),
        T.StructField("items", T.ArrayType(T.LongType())),
        T.StructField("longest", T.StructType([T.StructField(n, T.LongType()) for n in ("match", "start", "item")])),
    ]
    parts = [_search(docs, suffixes, fields) for suffixes in _item_blocks(items, window, block_bytes)]
    found = parts[0] if len(parts) == 1 else _merge(docs, parts)
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, h: n + h["end"] - h["start"])
    return (
        found.withColumn("n_hit", n_hit)
        .withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") * 100 >= F.col("n_words") * MIN_PERCENT))
        .withColumns({f"longest_{n}": F.col("longest")[n] for n in ("match", "start", "item")})
        .drop("longest")
    )


def _search(docs: DataFrame, suffixes: Suffixes, fields: list[T.StructField]) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(suffixes)

    def search(block: Block) -> Iterable[pa.Array]:
        tests = shared.value
        words = block.words(ALPHANUMERIC, lower=True)
        place, found = tests.matches(words.hashes, words.text)
        change = np.zeros(len(words.hashes) + 1, np.int64)
        np.add.at(change, place, 1)
        np.add.at(change, place + tests.length[found], -1)
        covered = np.cumsum(change)[:-1] > 0
        edge = np.flatnonzero(np.diff(words.text, prepend=-1))
        new = covered & ~np.concatenate(([False], covered[:-1]))
        new[edge] |= covered[edge]
        stop = covered & ~np.concatenate((covered[1:], [False]))
        stop[edge[1:] - 1] |= covered[edge[1:] - 1]
        start, end = np.flatnonzero(new), np.flatnonzero(stop) + 1
        text, n = words.text[start], len(block)
        yield pa.array(words.counts, pa.int64())
        ranges = [pa.array(x - words.first[text], pa.int32()) for x in (start, end)]
        yield pa.ListArray.from_arrays(_bounds(text, n), pa.StructArray.from_arrays(ranges, ["start", "end"]))
        pairs = np.unique(np.stack([words.text[place], tests.item[found]], 1), axis=0)
        yield pa.ListArray.from_arrays(_bounds(pairs[:, 0], n), pa.array(pairs[:, 1], pa.int64()))
        # Windows that follow each other in both the document and the item make one longer match.
        order = np.lexsort((place, place - tests.place[found]))
        place, found = place[order], found[order]
        begins = np.flatnonzero(
            (np.diff(place, prepend=-2) != 1) | (np.diff(tests.place[found], prepend=-2) != 1) | (np.diff(tests.item[found], prepend=-1) != 0)
            | (np.diff(words.text[place], prepend=-1) != 0)
        )
        length = np.diff(begins, append=len(place)) - 1 + tests.length[found[begins]]
        place, found = place[begins], found[begins]
        best = np.lexsort((tests.item[found], place, -length, words.text[place]))
        best = best[np.flatnonzero(np.diff(words.text[place[best]], prepend=-1))]
        text, missing = words.text[place[best]], np.ones(n, bool)
        missing[text] = False
        columns = []
        for values in (length[best], place[best] - words.first[text], tests.item[found[best]]):
            column = np.zeros(n, np.int64)
            column[text] = values
            columns.append(pa.array(column))
        yield pa.StructArray.from_arrays(columns, ["match", "start", "item"], mask=pa.array(missing))

    return add_text_columns(docs, search, fields)


def _bounds(text: np.ndarray, n: int) -> pa.Array:
    return pa.array(np.searchsorted(text, np.arange(n + 1)), pa.int32())


def _merge(docs: DataFrame, parts: list[DataFrame]) -> DataFrame:
    """One row per document from the findings of several item blocks.

    Findings are gathered by id and text, so repeated rows share them.
    """
    key = {"_id": F.col("doc_id"), "_text": F.md5(F.coalesce("text", F.lit("")))}
    found = None
    for part in parts:
        part = part.select(*(c.alias(n) for n, c in key.items()), "n_words", "hits", "items", "longest")
        found = part if found is None else found.unionByName(part)
    joined = F.aggregate(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("hits")))),
        F.array().cast("array<struct<start:int,end:int>>"),
        lambda done, h: F.when(
            (F.size(done) > 0) & (h["start"] <= F.element_at(done, -1)["end"]),
            F.concat(
                F.slice(done, 1, F.size(done) - 1),
                F.array(F.struct(F.element_at(done, -1)["start"].alias("start"), F.greatest(F.element_at(done, -1)["end"], h["end"]).alias("end"))),
            ),
        ).otherwise(F.concat(done, F.array(h))),
    )
    merged = found.groupBy("_id", "_text").agg(
        F.max("n_words").alias("n_words"),
        joined.alias("hits"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
        F.max_by("longest", F.struct(F.col("longest.match"), -F.col("longest.start"), -F.col("longest.item"))).alias("longest"),
    )
    made = [c for c in docs.columns if c.lower() not in {"n_words", "hits", "items", "longest"}]
    left = docs.select(*made).withColumns(key)
    same = left["_id"].eqNullSafe(merged["_id"]) & (left["_text"] == merged["_text"])
    return left.join(merged, same).select(*made, "n_words", "hits", "items", "longest")
