"""Short codes for vectors: each part of a vector becomes the number of the
nearest entry in a codebook.

The entries of a codebook form a geometric near-neighbour access tree. Each
node has a few split points, and every other entry belongs to the child of its
nearest one. The node knows how near and how far each child's entries are from
every split point, so distances to the split points rule out whole children.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.vectors import far_apart, matrix, means, squared_distances, sum_over_rows, sums_by_group, whole_numbers
from cohortkit.llm.worktables import WorkTables

PARTS = 4
ENTRIES = 256  # at most 256, as a code has one byte a part
ROUNDS = 4
SIZE = 64
SCALE = 1024
SPLITS = 8

_SLACK = 1e-9  # far above the rounding error of a root, so that no entry that could be nearest is ruled out


@dataclass
class Node:
    """Entries to compare with, in ascending order, and the children behind them."""

    numbers: np.ndarray
    points: np.ndarray
    children: list[Child] = field(default_factory=list)


@dataclass
class Child:
    """The entries nearest to one split point, and their range of distances from each."""

    split: int
    near: np.ndarray
    far: np.ndarray
    node: Node


def build_tree(numbers: np.ndarray, points: np.ndarray) -> Node:
    """The search tree of some entries, given with their numbers in ascending order."""
    if len(numbers) <= 2 * SPLITS:
        return Node(numbers, points)
    splits = np.sort(far_apart(points, SPLITS))
    rest = np.setdiff1d(np.arange(len(numbers)), splits)
    distances = squared_distances(points[rest], points[splits])
    node, nearest, roots = Node(numbers[splits], points[splits]), distances.argmin(axis=1), np.sqrt(distances)
    for split in range(len(splits)):
        mine = nearest == split
        if mine.any():
            below = build_tree(numbers[rest[mine]], points[rest[mine]])
            node.children.append(Child(split, roots[mine].min(axis=0) * (1 - _SLACK), roots[mine].max(axis=0) * (1 + _SLACK), below))
    return node


def nearest_entries(tree: Node, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of, and squared distance to, each query's nearest entry; of equally near ones, the first."""
    best = np.full(len(queries), np.iinfo(np.int64).max)
    number = np.full(len(queries), np.iinfo(np.int64).max)

    def search(node: Node, rows: np.ndarray) -> None:
        distances = squared_distances(queries[rows], node.points)
        split = distances.argmin(axis=1)
        found, name = distances.min(axis=1), node.numbers[split]
        better = (found < best[rows]) | ((found == best[rows]) & (name < number[rows]))
        best[rows[better]], number[rows[better]] = found[better], name[better]
        roots = np.sqrt(distances) if node.children else None
        # Each query's likeliest child goes first, as a near entry rules out more of the others.
        for likeliest in (True, False):
            for child in node.children:
                due = np.flatnonzero((split == child.split) == likeliest)
                reach = np.sqrt(best[rows[due]])[:, None] * (1 + _SLACK)
                outside = (roots[due] * (1 + _SLACK) + reach < child.near) | (roots[due] * (1 - _SLACK) - reach > child.far)
                due = due[~outside.any(axis=1)]
                if len(due):
                    search(child.node, rows[due])

    if len(queries):
        search(tree, np.arange(len(queries)))
    return number, best


def compress(
    vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS, size: int = SIZE, scale: int = SCALE
) -> tuple[DataFrame, np.ndarray]:
    """Adds ``code`` (one byte a part) and ``error`` to all vectors, and returns the codebooks.

    Reads ``embedding``, whose components count as floor(``scale`` * x). Rows
    whose vector is null, has another number of components than ``size`` or
    holds a null, NaN or infinite one are left out. Other columns stay, unless they are
    called ``code`` or ``error``. Every part has a codebook of its own. It starts with that part of
    the vectors with the smallest ``vec_id`` (rows without an id last, equal
    ids by their components). In each round, entries move to the rounded-down
    means of the parts nearest to them; of equally near entries, the first counts. Unused
    entries stay. ``error`` is the squared distance between the vector
    and its entries. The codebooks have the shape parts, entries, components;
    with fewer vectors than entries, they are shorter, and without any, empty.
    """
    tables = WorkTables(vectors.sparkSession, "codes")
    width = size // parts
    others = [c for c in vectors.columns if c.lower() not in ("embedding", "code", "error", "_vector")]
    whole = vectors.select(*others, whole_numbers(F.col("embedding"), scale, size).alias("_vector"))
    stored = tables.keep(whole.where("_vector is not null"))
    first = stored.orderBy(F.col("vec_id").asc_nulls_last(), "_vector").limit(entries).select("_vector").collect()
    books = np.array([r["_vector"] for r in first], np.int64).reshape(len(first), parts, width).transpose(1, 0, 2)

    def nearest(column: pa.Array, trees: list[Node]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        rows = matrix(column, size).reshape(-1, parts, width)
        found = [nearest_entries(tree, np.ascontiguousarray(rows[:, part])) for part, tree in enumerate(trees)]
        return rows, np.stack([number for number, _ in found], axis=1), np.stack([distance for _, distance in found], axis=1)

    def trees_of(books: np.ndarray) -> list[Node]:
        different = [np.sort(np.unique(book, axis=0, return_index=True)[1]) for book in books]  # the first of equal entries
        return [build_tree(numbers, book[numbers]) for numbers, book in zip(different, books)]

    for _ in range(rounds if first else 0):

        def totals(batch: pa.RecordBatch, trees: list[Node] = trees_of(books)) -> np.ndarray:
            rows, code, _ = nearest(batch.column("_vector"), trees)
            return np.stack([sums_by_group(code[:, part], rows[:, part], len(first)) for part in range(parts)])

        books = means(sum_over_rows(stored.select("_vector"), totals, (parts, len(first), width + 1)), books)

    trees = trees_of(books)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                _, code, distance = nearest(batch.column("_vector"), trees)
                codes = [row.tobytes() for row in code.astype(np.uint8)]
                columns = [batch.column(c) for c in others]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(codes, pa.binary()), pa.array(distance.sum(axis=1))], [*others, "code", "error"])

    schema = stored.select(*others, F.lit(b"").alias("code"), F.lit(0).cast("long").alias("error")).schema
    return tables.keep(stored.mapInArrow(encode, schema)), books
