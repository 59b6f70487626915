"""Jobs over whole tables, compared with plain Python."""

import os

import pytest

from cohortkit.llm import jobs
from tests.conftest import sf_dir
from tests.llm import brute_force as plain


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    path = sf_dir(request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.fixture(scope="module")
def docs(spark, folder):
    return [(r.doc_id, r.text) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]


def same(rows, expected):
    assert sorted(map(repr, rows)) == sorted(map(repr, expected))


def test_personal_data(spark, folder, docs):
    rows = jobs.personal_data_spans(spark, folder).collect()
    expected = []
    for doc, text in docs:
        found = plain.personal_data(text)
        names = ",".join(f"{('email', 'ip', 'card', 'phone')[k]}:{s}:{e}" for s, k, e in found)
        expected.append((doc, *(sum(k == kind for _, k, _ in found) for kind in range(4)), plain.sha(names)))
    same([tuple(r)[:6] for r in rows], expected)


def test_benchmark_overlap(spark, folder, docs):
    items = [(r.item_id, r.text) for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()]
    same([tuple(r)[:6] for r in jobs.benchmark_overlap(spark, folder).collect()], plain.benchmark_overlap(docs, items))


def test_document_quality(spark, folder, docs):
    rows = jobs.document_quality(spark, folder).collect()
    same([tuple(r)[:7] for r in rows], [(d, *plain.quality_measures(t)) for d, t in docs])
    assert not any(r.base_failed and r.kept for r in rows)


def test_document_licenses(spark, folder, docs):
    same([tuple(r)[:6] for r in jobs.document_licenses(spark, folder).collect()], [(d, *plain.license_phrases(t)) for d, t in docs])


def test_near_duplicate_classes(spark, folder, docs):
    known = [(d, t) for d, t in docs if d is not None]
    if len({d for d, _ in known}) < len(known):
        pytest.skip("the plain version needs unique ids")
    assert {r.doc_id: r.class_id for r in jobs.near_duplicate_classes(spark, folder).collect()} == plain.near_duplicate_classes(known)


def test_token_checksums(spark, folder, docs):
    import base64

    import numpy as np
    import tiktoken

    lines = open(jobs.rank_file().removeprefix("file://"), "rb").read().splitlines()
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    tokenizer = tiktoken.Encoding("plain", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    expected = []
    for doc, text in docs:
        ids = tokenizer.encode_ordinary(text or "")
        digest = plain.hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        expected.append((doc, len(ids), digest, plain.sha(text or "")))
    same([tuple(r) for r in jobs.token_checksums(spark, folder).collect()], expected)
