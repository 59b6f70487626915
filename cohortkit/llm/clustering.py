"""Clusters of vectors around centroids, with a table of distances to pivots.

The distances of all vectors to a few fixed pivots are stored once. In every
round, the triangle inequality turns them into a lower bound for the distance
to each centroid, and only centroids that can still be the nearest are
measured.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.vectors import far_apart, matrix, means, squared_distances, sum_over_rows, sums_by_group, whole_numbers
from cohortkit.llm.worktables import WorkTables

CLUSTERS = 16
ROUNDS = 3
PIVOTS = 6
SIZE = 64
SCALE = 64

_SLACK = 1e-9  # far above the rounding error of a root, so that no bound is too high

RESULT = "vec_id long, cluster int, distance long, centroid array<bigint>, cluster_inertia long, inertia long"


def nearest_centroids(
    vectors: np.ndarray, to_pivots: np.ndarray, centroids: np.ndarray, pivots: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Number of, and squared distance to, each vector's nearest centroid; of equally near ones, the first."""
    from_pivots = np.sqrt(squared_distances(pivots, centroids))
    least = np.zeros((len(vectors), len(centroids)))
    for mine, theirs in zip(to_pivots.T, from_pivots):
        bound = np.abs(mine[:, None] - theirs) - _SLACK * (mine[:, None] + theirs)
        np.maximum(least, bound, out=least)
    least *= least * (1 - _SLACK)

    cluster = least.argmin(axis=1)
    distance = np.empty(len(vectors), np.int64)
    for number, centroid in enumerate(centroids):
        mine = np.flatnonzero(cluster == number)
        distance[mine] = squared_distances(vectors[mine], centroid[None])[:, 0]
    guess = cluster.copy()
    for number, centroid in enumerate(centroids):
        left = np.flatnonzero((least[:, number] <= distance) & (guess != number))
        exact = squared_distances(vectors[left], centroid[None])[:, 0]
        better = (exact < distance[left]) | ((exact == distance[left]) & (number < cluster[left]))
        cluster[left[better]], distance[left[better]] = number, exact[better]
    return cluster, distance


def cluster_vectors(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, size: int = SIZE, scale: int = SCALE) -> DataFrame:
    """The nearest centroid of each vector after some rounds of k-means.

    Reads ``vec_id`` and ``embedding`` only. Components count as
    floor(``scale`` * x). Rows whose vector is null, has another number of
    components than ``size`` or holds a null, NaN or infinite one are left
    out; a row without an id is clustered, but never starts a cluster.
    The first centroids are the vectors with the smallest
    SHA-256 of ``1:<vec_id>``. Each round assigns every vector to the nearest
    centroid (of equally near ones, the first) and moves centroids to the
    rounded-down means of their vectors; one without vectors stays. Repeated rows
    count each. With fewer vectors than ``clusters``, each starts a cluster;
    without any, the result is empty.

    Returns ``vec_id``, ``cluster``, the squared ``distance`` to its
    ``centroid``, and the sum of distances in the cluster and of all.
    """
    spark = vectors.sparkSession
    tables = WorkTables(spark, "clusters")
    whole = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), whole_numbers(F.col("embedding"), scale, size).alias("vector"))
    whole = whole.where("vector is not null")
    name = F.sha2(F.concat(F.lit("1:"), F.col("vec_id").cast("string")), 256)
    starts = whole.where("vec_id is not null").orderBy(name, "vector").limit(clusters).select("vector").collect()
    if not starts:
        return spark.createDataFrame([], RESULT)
    centroids = np.array([r.vector for r in starts])
    pivots = centroids[far_apart(centroids, PIVOTS)]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            roots = np.sqrt(squared_distances(matrix(batch.column("vector"), size), pivots))
            bounds = pa.array(np.arange(len(batch) + 1) * len(pivots), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("vector"), pa.ListArray.from_arrays(bounds, roots.ravel())], ["vec_id", "vector", "to_pivots"]
            )

    stored = tables.keep(whole.mapInArrow(measure, "vec_id long, vector array<bigint>, to_pivots array<double>"))

    def nearest(batch: pa.RecordBatch, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        rows = matrix(batch.column("vector"), size)
        return rows, *nearest_centroids(rows, matrix(batch.column("to_pivots"), len(pivots)), centroids, pivots)

    for _ in range(rounds):

        def totals(batch: pa.RecordBatch, centroids: np.ndarray = centroids) -> np.ndarray:
            rows, cluster, _ = nearest(batch, centroids)
            return sums_by_group(cluster, rows, len(centroids))

        centroids = means(sum_over_rows(stored, totals, (len(centroids), size + 1)), centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, cluster, distance = nearest(batch, centroids)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), pa.array(cluster, pa.int32()), pa.array(distance)], ["vec_id", "cluster", "distance"]
            )

    assigned = tables.keep(stored.mapInArrow(assign, "vec_id long, cluster int, distance long"))
    inertia = dict(assigned.groupBy("cluster").agg(F.sum("distance")).collect())
    summary = [(c, centroids[c].tolist(), x, sum(inertia.values())) for c, x in inertia.items()]
    summary = spark.createDataFrame(summary, "cluster int, centroid array<bigint>, cluster_inertia long, inertia long")
    # one row per cluster, so a broadcast however many vectors there are
    return assigned.join(F.broadcast(summary), "cluster").select("vec_id", "cluster", "distance", "centroid", "cluster_inertia", "inertia")
