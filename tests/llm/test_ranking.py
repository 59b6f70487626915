"""The ranking learned from preferences: order of held-out documents, and odd tables."""

import numpy as np

from cohortkit.llm import jobs
from cohortkit.llm.ranking import WORD_SLOTS, fit_ranking, rank_documents
from cohortkit.llm.textblocks import NOT_SPACE, Block, mix
from tests.conftest import sf_dir


def test_held_out_documents_are_told_apart(spark):
    folder = sf_dir("sf0.1")
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    rows = jobs.ranked_documents(spark, folder).collect()
    assert len(rows) == spark.read.parquet(f"{folder}/documents.parquet").count()
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in rows)
    held = [(r.score, labels[r.doc_id], r.predicted) for r in rows if r.held_out and labels.get(r.doc_id) is not None]
    good, bad = ([s for s, q, _ in held if q == side] for side in (1, 0))
    wins = sum((g > b) + (g == b) / 2 for g in good for b in bad)
    assert wins >= 0.95 * len(good) * len(bad)
    assert sum(q == p for _, q, p in held) >= 0.95 * len(held)


def test_odd_rows_and_missing_labels(spark):
    # Made-up texts; the columns score and good clash with results.
    good = [(i, f"plain words about number {i} and more", "a", "b") for i in range(40)]
    bad = [(i, "BUY!! " * (i - 30), "a", "b") for i in range(40, 70)]
    odd = [(None, "BUY!! BUY!!", "a", "b"), (100, None, "a", "b"), (101, "", "a", "b"), (1, good[1][1], "a", "b"), (102, "x" * 100_000, "a", "b")]
    docs = spark.createDataFrame([*good, *bad, *odd], "doc_id long, text string, score string, good string")
    schema = "doc_id long, quality int, text string"
    labels = spark.createDataFrame([(i, int(i < 40), "c") for i in range(70)] + [(None, 1, "c"), (3, None, "c"), (5, 9, "c")], schema)
    found = rank_documents(docs, fit_ranking(docs, labels)).collect()
    assert len(found) == len(good) + len(bad) + len(odd)
    by_text = {r.text: r.good for r in found}
    assert not by_text["BUY!! BUY!!"] and all(by_text[t] for _, t, _, _ in good)
    assert len({r.score for r in found if not r.text}) == 1
    alike = rank_documents(docs, fit_ranking(docs, labels.where("quality = 1"))).select("score").distinct().collect()
    assert len(alike) == 1
    assert rank_documents(docs.limit(0), fit_ranking(docs.limit(0), labels.limit(0))).collect() == []


def test_every_labelled_document_teaches(spark):
    # Made-up texts: each bad document has a word of its own.
    good = [(i, f"plain words about number {i}", 1) for i in range(400)]
    bad = [(i, f"plain words about junk{i}", 0) for i in range(400, 600)]
    docs = spark.createDataFrame([*good, *bad], "doc_id long, text string, quality int")
    ranking = fit_ranking(docs.drop("quality"), docs.drop("text"), 50)
    own = Block.of([text.split()[-1] for _, text, _ in bad]).words(NOT_SPACE).hashes
    taught = ranking.weights[(mix(own) % np.uint64(WORD_SLOTS)).astype(int)] < 0
    assert taught.sum() >= 110  # about two thirds; the others set the cut
