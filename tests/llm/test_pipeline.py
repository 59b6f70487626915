"""Every stage of the corpus pipeline on made-up documents: nulls, repeated rows,
empty tables, and columns named like results."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as P

ITEM = " ".join(f"question{i}" for i in range(20))


def prose(name, n=80):
    return " ".join(f"{name}{i}" for i in range(n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(1, ITEM), (None, "x"), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    spark.createDataFrame([(1, 1), (None, 0)], "doc_id long, quality int").write.parquet(f"{path}/labels.parquet")
    return path


def documents(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    # names that the operators also use for their results
    extra = ["kept", "probability", "n_words", "n_removed", "component", "contaminated", "hits", "_text", "tokens", "id", "covered"]
    return docs.withColumns({name: F.concat(F.lit(name), F.col("doc_id")) for name in extra}).withColumn("n_chars", F.length("text").cast("long"))


LINES = "first shared line\nsecond shared line\nthird shared line"
CASES = {
    "quality rules": ([(1, prose("a")), (1, prose("a")), (2, "too short"), (3, None), (4, ""), (None, prose("b"))], {1: 2, None: 1}),
    "line dedup": ([(1, LINES), (2, LINES), (3, LINES + "\nown line"), (3, LINES + "\nown line"), (4, None), (None, "")], {1: 1, 3: 2, 4: 1, None: 1}),
    "near duplicates": ([(1, prose("a")), (2, prose("a")), (2, prose("a")), (3, prose("a") + " end"), (4, None), (None, prose("c"))], {1: 1, 4: 1, None: 1}),
    "benchmark decontamination": ([(1, prose("a")), (2, ITEM), (2, ITEM), (3, None), (None, prose("c") + ITEM)], {1: 1, 3: 1}),
}


@pytest.mark.parametrize("name", CASES)
def test_stage_keeps_the_right_rows_and_all_columns(spark, folder, name):
    stage = dict(P.STAGES)[name]
    rows, expected = CASES[name]
    docs = documents(spark, rows)
    left = stage(spark, docs, folder)
    assert left.columns == docs.columns
    kept = left.collect()
    found = {i: sum(r.doc_id == i for r in kept) for i in {r.doc_id for r in kept}}
    assert found == expected
    assert all(r.kept == (r.doc_id and f"kept{r.doc_id}") and r.n_chars == (None if r.text is None else len(r.text)) for r in kept)
    assert stage(spark, docs.limit(0), folder).collect() == []


def test_last_stage_gives_ids_that_decode_exactly(spark, folder):
    stage = dict(P.STAGES)["byte-level BPE"]
    docs = documents(spark, [(1, "some text"), (1, "some text"), (2, None), (None, "é　x")])
    rows = stage(spark, docs, folder).collect()
    assert len(rows) == 4 and all(r.exact for r in rows) and {r.n_tokens for r in rows if r.doc_id == 2} == {0}
    assert stage(spark, docs.limit(0), folder).collect() == []
