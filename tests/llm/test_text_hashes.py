"""Hashes of byte spans, and the operators that rely on them, tell apart texts that simpler hashes mix up."""

import random

import numpy as np

from cohortkit.llm import byte_bpe, jobs
from cohortkit.llm.decontamination import benchmark_matches
from cohortkit.llm.quality import fit_quality_model, quality_rules
from cohortkit.llm.textblocks import span_hashes

# a, b by the parity of the ones in the position: every polynomial hash modulo
# 2^64 gives this word and the one with its letters swapped the same value.
ALTERNATING = "".join("ab"[bin(n).count("1") % 2] for n in range(2048))
SWAPPED = ALTERNATING.translate(str.maketrans("ab", "ba"))


def test_equal_spans_and_only_they_hash_alike():
    draw = random.Random(1)
    spans = [bytes(draw.choice(b"ab") for _ in range(draw.choice([0, 1, 2, 3, 7, 8, 9, 63, 64, 65, 130, 600, 5000]))) for _ in range(3000)]
    spans += [b"x" * n for n in range(200)] + [b"\0" * n for n in range(200)] + [ALTERNATING.encode(), SWAPPED.encode()]
    data = np.frombuffer(b"".join(spans), np.uint8)
    ends = np.cumsum([len(s) for s in spans])
    hashes = span_hashes(data, np.concatenate(([0], ends[:-1])), ends)
    by_hash = {}
    for span, value in zip(spans, hashes.tolist()):
        assert by_hash.setdefault(value, span) == span
    assert len(by_hash) == len(set(spans))


def test_operators_keep_such_words_apart(spark):
    filler = " ".join(f"word{i}" for i in range(60))
    docs = spark.createDataFrame([(1, f"{filler}\n{ALTERNATING}\n{SWAPPED}"), (2, SWAPPED)], "doc_id long, text string")
    decoded = byte_bpe.decode(byte_bpe.encode(docs, jobs.rank_file()).withColumnRenamed("text", "before"), jobs.rank_file())
    assert all(bytes(r.decoded).decode() == r.before for r in decoded.collect())
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert {r.n_dup_lines for r in quality_rules(docs, fit_quality_model(docs, labels)).collect()} == {0}
    items = spark.createDataFrame([(1, ALTERNATING)], "item_id long, text string")
    assert {r.doc_id: r.contaminated for r in benchmark_matches(docs, items).collect()} == {1: False, 2: False}
    assert {r.doc_id: r.n_hit for r in benchmark_matches(docs, items).collect()} == {1: 1, 2: 0}
