"""Clusters and codes of vectors, compared with plain Python."""

import math
import os
import random

import numpy as np
import pytest

from cohortkit.llm import jobs
from cohortkit.llm.clustering import cluster_vectors
from cohortkit.llm.compression import build_tree, compress, nearest_entries
from cohortkit.llm.vectors import squared_distances
from tests.conftest import sf_dir
from tests.llm import brute_force as plain

SCHEMA = "vec_id long, embedding array<float>, label int, code string, cluster string, distance string"


def table(spark, rows):
    return spark.createDataFrame([(*r, "a", "b", "c") for r in rows], SCHEMA)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    path = sf_dir(request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def embeddings(spark, folder):
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding", "label").collect()
    return [tuple(r) for r in rows]


def same(rows, expected):
    assert sorted(map(repr, map(tuple, rows))) == sorted(map(repr, expected))


def test_clusters_of_a_whole_table(spark, folder):
    same(jobs.vector_clusters(spark, folder).collect(), plain.vector_clusters(embeddings(spark, folder)))


def test_codes_of_a_whole_table(spark, folder):
    same(jobs.vector_codes(spark, folder).collect(), plain.vector_codes(embeddings(spark, folder)))


def odd_vectors():
    """Made-up vectors on a coarse grid: many ties and copies, and unusable rows."""
    draw = random.Random(5)
    rows = [(i, [draw.randint(-2, 2) / 2 for _ in range(4)], i % 3 or None) for i in range(300)]
    rows += [(i, [0.5, 0.5, 0.5, 0.5], 7) for i in range(300, 500)]
    rows += [(600, None, 1), (601, [], 1), (602, [1.0, None, 0.0, 0.0], 1), (603, [math.nan, 0.0, 0.0, 0.0], 1)]
    return rows + [(604, [math.inf, 0.0, 0.0, 0.0], 1), (605, [1.0, 2.0], 1), (3, rows[3][1], 0), (None, [1.0, 1.0, 0.0, 0.0], None)]


def test_clusters_with_ties_copies_and_unusable_rows(spark):
    rows = odd_vectors()
    found = cluster_vectors(table(spark, rows), clusters=40, size=4, scale=2).collect()
    expected = [r[:5] for r in plain.vector_clusters(rows, clusters=40, size=4, scale=2)]
    same([(r.vec_id, r.cluster, r.distance, r.cluster_inertia, r.inertia) for r in found], expected)


def test_codes_with_ties_copies_and_unusable_rows(spark):
    rows = odd_vectors()
    codes, _ = compress(table(spark, rows), parts=2, entries=100, size=4, scale=2)
    assert "cluster" in codes.columns
    found = [(r.vec_id, r.code.hex(), r.error) for r in codes.collect()]
    same(found, [r[:3] for r in plain.vector_codes(rows, parts=2, entries=100, size=4, scale=2)])


def test_tables_with_no_or_few_vectors(spark):
    none, one = table(spark, []), table(spark, [(1, [1.0, 0.0, 0.0, 0.0], None), (2, None, 1)])
    assert cluster_vectors(none, size=4).collect() == [] and compress(none, size=4)[0].collect() == []
    assert [(r.vec_id, r.cluster, r.distance) for r in cluster_vectors(one, size=4).collect()] == [(1, 0, 0)]
    assert [(r.vec_id, r.code, r.error) for r in compress(one, size=4)[0].collect()] == [(1, bytearray(4), 0)]


def test_the_tree_finds_the_first_nearest_entry():
    draw = np.random.default_rng(3)
    for spread in (2, 1000, 10**7):
        entries, queries = draw.integers(-spread, spread, (256, 5)), draw.integers(-spread, spread, (2000, 5))
        entries = entries[np.sort(np.unique(entries, axis=0, return_index=True)[1])]
        distances = squared_distances(queries, entries)
        number, best = nearest_entries(build_tree(np.arange(len(entries)), entries), queries)
        assert (best == distances.min(axis=1)).all() and (number == distances.argmin(axis=1)).all()


def test_distances_are_exact_or_refused():
    a, b = np.array([[2**26, -(2**26) + 1]]), np.array([[-(2**26), 2**26]])
    assert squared_distances(a, b)[0, 0] == 2**54 + (2**27 - 1) ** 2
    with pytest.raises(ValueError):
        squared_distances(a * 2, b)
