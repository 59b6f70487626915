"""Vectors of whole numbers: exact distances, and sums over all rows of a table."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Squared distances of vectors beyond this would not fit 64 bits.
LARGEST = 1 << 26


def whole_numbers(vector: Column, scale: int, size: int) -> Column:
    """floor(scale * x) of each component x; null unless there are ``size``
    components, none of them null, NaN or infinite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when((F.size(vector) == size) & finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def matrix(column: pa.Array, size: int) -> np.ndarray:
    """An Arrow column of equally long lists as a matrix."""
    return np.asarray(column.flatten()).reshape(len(column), size)


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact squared distance of every row of ``a`` to every row of ``b``."""
    top = max(int(np.abs(m).max(initial=0)) for m in (a, b))
    if top > LARGEST:
        raise ValueError(f"vector component {top} is too large for exact distances")
    if 4 * a.shape[1] * top**2 < 1 << 53:  # doubles hold all these sums exactly, and multiply faster
        a, b = a.astype(float), b.astype(float)
    return ((a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * (a @ b.T)).astype(np.int64)


def far_apart(points: np.ndarray, count: int) -> np.ndarray:
    """Indexes of up to ``count`` different points, each as far as possible from those before it."""
    chosen, nearest = [0], squared_distances(points, points[:1])[:, 0]
    while len(chosen) < count and nearest.max() > 0:
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, squared_distances(points, points[chosen[-1:]])[:, 0])
    return np.array(chosen)


def sums_by_group(group: np.ndarray, values: np.ndarray, groups: int) -> np.ndarray:
    """Per group, the sum of each column of its rows and, last, their number."""
    values = np.column_stack([values, np.ones(len(values), np.int64)])
    order = np.argsort(group, kind="stable")
    present, start = np.unique(group[order], return_index=True)
    out = np.zeros((groups, values.shape[1]), np.int64)
    if len(present):
        out[present] = np.add.reduceat(values[order], start, axis=0)
    return out


def means(sums: np.ndarray, before: np.ndarray) -> np.ndarray:
    """Rounded-down means from ``sums_by_group``; groups without rows stay as they were."""
    count = sums[..., -1:]
    return np.where(count > 0, sums[..., :-1] // np.maximum(count, 1), before)


def sum_over_rows(rows: DataFrame, compute: Callable[[pa.RecordBatch], np.ndarray], shape: tuple[int, ...]) -> np.ndarray:
    """The sum of what ``compute`` returns for each Arrow batch of a table.

    Every task adds up its own batches, and Spark adds up the tasks, so that
    only one array of the given shape, which must not grow with the table,
    reaches the driver.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape, np.int64)
        for batch in batches:
            total += compute(batch)
        slot = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"slot": slot, "total": total.reshape(-1)[slot]})

    out = np.zeros(shape, np.int64)
    for slot, total in rows.mapInArrow(run, "slot long, total long").groupBy("slot").agg(F.sum("total")).collect():
        out.reshape(-1)[slot] = total
    return out
