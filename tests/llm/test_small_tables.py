"""Text operators on small made-up tables: nulls, empty and long texts, repeated
rows, empty tables, and columns named like results."""

import random

import pytest
from pyspark.sql import functions as F
from cohortkit.llm.chat import escape, final_messages, parse, read_back, render, unescape
from cohortkit.llm.decontamination import benchmark_matches
from cohortkit.llm.licenses import STATEMENTS, _may_state, license_scan
from cohortkit.llm.line_dedup import remove_repeated_lines
from cohortkit.llm.near_duplicates import drop_near_duplicates
from cohortkit.llm.privacy import sanitise
from cohortkit.llm.toxicity import fit_toxicity_chain, score_toxicity
from tests.conftest import sf_dir
from tests.llm import brute_force as plain

SCHEMA = "doc_id long, text string, n_words string, score string, tokens string, kept string"
PROSE = " ".join(f"word{i}" for i in range(80))


def table(spark, *rows):
    return spark.createDataFrame([(*row, "a", "b", "c", "d") for row in rows], SCHEMA)


def odd_rows(spark):
    return table(spark, (1, None), (None, PROSE), (2, ""), (3, PROSE), (3, PROSE), (4, "x" * 50_000), (5, "one\n\ntwo"), (None, None))


def labels(spark):
    return spark.createDataFrame([(3, 1, 1), (5, 0, 0), (None, 1, 1), (4, None, 0)], "doc_id long, quality int, toxic int")


def test_line_runs_are_hashed_outside_of_lambdas(spark):
    kept = remove_repeated_lines(table(spark, (1, "a\nb\nc"), (2, "a\nb\nc")))
    plan = kept._jdf.queryExecution().executedPlan().toString()
    runs = [line for line in plan.splitlines() if "Generate" in line]
    assert runs and all("arrays_zip" in line and "lambdafunction" not in line for line in runs)


def test_license_statements_with_changed_words(spark):
    notice = "Permission is hereby granted, free of charge, to any person obtaining a copy of this {} and associated documentation files"
    rows = [(1, "Intro. " + notice.format("software")), (2, notice.format("fine library")), (3, "permission is hereby granted"), (4, None)]
    rows += [(5, "a\nReleased under the MIT License; released under the MIT license"), (5, "released under the"), (6, "mit"), (7, "license")]
    found = license_scan(table(spark, *rows)).collect()
    spans = sorted((r.doc_id, s.statement, s.start, s.end, round(s.share, 3)) for r in found for s in r.statements or [])
    assert spans == [
        (1, "mit-notice", 1, 21, 1.0),
        (2, "mit-notice", 0, 21, 0.833),
        (5, "mit-release", 1, 6, 1.0),
        (5, "mit-release", 6, 11, 1.0),
    ]
    named = [(r.doc_id, p.start, p.label) for r in found for p in r.phrases]
    assert sorted(named) == [(5, 4, "mit"), (5, 9, "mit")]


def test_words_are_only_sought_where_a_statement_may_stand(spark):
    texts = [(s,) for s in STATEMENTS.values()] + [("the mit was released under a license",), (PROSE,), ("license",), (None,)]
    kept = spark.createDataFrame(texts, "text string").where(_may_state(F.col("text"), STATEMENTS))
    assert {r.text for r in kept.collect()} == {*STATEMENTS.values(), "the mit was released under a license"}


def test_later_copies_of_three_lines_go(spark):
    text = "first line\nsecond line\n\nthird line"
    docs = table(spark, (1, "start\n" + text), (2, text + "\nend"), (3, "second line\nthird line"), (4, f"{text}\nmore\n{text}"))
    left = {r.doc_id: (r.text, r.n_removed) for r in remove_repeated_lines(docs).collect()}
    assert left == {1: ("start\n" + text, 0), 2: ("end", 4), 3: ("second line\nthird line", 0), 4: ("more", 8)}


def test_overlapping_repeats_keep_the_first_occurrence(spark):
    rows = [(1, "a\na\na\na"), (2, "x\ny\nx\ny\nx\ny"), (3, "one\r\ntwo\r\nthree\r\nfour"), (4, "one\ntwo \n\tthree"), (5, "two\nthree\nfour\nfive")]
    docs = table(spark, *rows).withColumns({"_id": F.lit(1), "id": F.lit(2), "covered": F.lit("c"), "first": F.lit(None)})
    left = {r.doc_id: r.text for r in remove_repeated_lines(docs).collect()}
    assert left == {1: "a\na\na", 2: "x\ny\nx\ny", 3: rows[2][1], 4: "", 5: "five"}


def test_long_passages_on_one_line_go(spark):
    passage = " ".join(f"word{i}" for i in range(60))
    sentences = "This sentence is one of several. " * 3 + "Here is one that ends it all."
    docs = table(spark, (1, passage), (2, f"intro\n{passage} "), (3, f"{passage}\n\nmore"), (4, "  " * 200), (5, f"{'A start of its own words. ' * 5}{passage}"), (6, sentences))
    left = {r.doc_id: r.text for r in remove_repeated_lines(docs).collect()}
    assert left == {1: passage, 2: "intro", 3: "\nmore", 4: "  " * 200, 5: "A start of its own words. " * 3, 6: sentences}


def test_lines_of_a_whole_table(spark):
    docs = spark.read.parquet(f"{sf_dir('sf0.01')}/documents.parquet").select("doc_id", "text")
    expected = plain.without_repeated_lines([tuple(r) for r in docs.collect()])
    assert {r.doc_id: r.text for r in remove_repeated_lines(docs).collect()} == expected


def test_one_document_of_each_class_stays(spark):
    changed = PROSE.replace("word40", "other")
    docs = table(spark, (7, PROSE), (8, changed), (8, changed), (9, "quite another text about nothing"), (10, PROSE))
    assert sorted(r.doc_id for r in drop_near_duplicates(docs).collect()) == [7, 9]


def test_unrelated_texts_stay_under_null_and_equal_ids(spark):
    texts = {name: " ".join(f"{name}{i}" for i in range(80)) for name in ("red", "green", "blue", "grey", "pink")}
    rows = [(None, "red"), (None, "green"), (None, "green"), (5, "blue"), (5, "grey"), (6, "grey"), (None, "pink"), (7, "pink")]
    kept = drop_near_duplicates(table(spark, *((i, texts[name]) for i, name in rows))).collect()
    assert sorted((str(r.doc_id), r.text[:4]) for r in kept) == [("5", "blue"), ("5", "grey"), ("7", "pink"), ("None", "gree"), ("None", "red0")]


def test_toxic_words_of_a_small_group_count(spark):
    # Made-up words; 8 of 208 toxic texts are in another language.
    toxic = [f"you are vile{i % 3} number{i}" for i in range(200)] + [f"du bist zlorb nummer{i}" for i in range(8)]
    clean = [f"you are kind{i % 3} number{i}" for i in range(200)] + [f"du bist nett nummer{i}" for i in range(100)]
    docs = table(spark, *enumerate([*toxic, *clean, "er ist zlorb", "er ist nett"]))
    known = spark.createDataFrame([(i, int(i < len(toxic))) for i in range(len(toxic) + len(clean))], "doc_id long, toxic int")
    scored = {r.text: r.toxic for r in score_toxicity(docs, fit_toxicity_chain(docs, known, ["toxic"])).collect()}
    assert scored["er ist zlorb"] and not scored["er ist nett"]


def test_a_term_that_keeps_standing_by_an_address_is_taken_out(spark):
    # Made-up names and addresses.
    rows = [(i, f"{w} Zorblatt wrote to z.b@mail.example from {w}") for i, w in enumerate(["alpha", "beta", "gamma", "delta"])]
    rows += [(i, f"other text from number {'abcdefghij'[i % 10] * 4}") for i in range(10, 60)]
    found = {r.doc_id: r for r in sanitise(table(spark, *rows)).collect()}
    assert found[0].clean_text == "alpha [TERM] [TERM] to [EMAIL] from alpha"
    assert found[20].clean_text == rows[14][1]


def test_names_beside_addresses_are_found_in_every_document(spark):
    # Made-up people: each is named beside an address of their own in several
    # letters, and once without it. Ordinary words and copies stand beside addresses, too.
    draw = random.Random(3)
    words = ["".join(draw.choice("abcdefgh") for _ in range(6)) for _ in range(300)]

    def prose(n):
        return " ".join(draw.choice(words) for _ in range(n))

    names = [f"person{c}" for c in "ijklmnopqr"]
    rows = [f"{prose(20)} {name} {name}.{n}@mail.example {prose(20)}" for n, name in enumerate(names) for _ in range(6)]
    rows += [f"{prose(20)} {name} {prose(20)}" for name in names]
    rows += [f"oncesaid {prose(3)} x@mail.example same words"] * 9 + [f"{prose(20)} key {'4fK9' * 2}aZ{n}x7Qw3Er5Ty8 {prose(9)}" for n in range(30)]
    rows += [prose(40) for _ in range(100)]
    found = {r.doc_id: r for r in sanitise(table(spark, *enumerate(rows))).collect()}
    taken = {s.value for r in found.values() for s in r.spans if s.kind == 5}
    assert set(names) | {"key"} <= taken and len(taken - set(names) - {"key"}) <= 2
    assert not any(name in found[60 + n].clean_text for n, name in enumerate(names))
    assert all("[SECRET]" in found[n].clean_text for n in range(79, 109))


def test_benchmark_items_in_blocks_give_the_same(spark):
    words = PROSE.split()
    items = spark.createDataFrame([(i, " ".join(words[i * 7 : i * 7 + 20])) for i in range(8)] + [(9, "short item")], "item_id long, text string")
    docs = table(spark, (1, PROSE), (2, " ".join(words[:40]) + " short ITEM, " + PROSE), (3, None), (3, "no match"), (None, PROSE))
    columns = ["doc_id", "n_words", "hits", "items", "n_hit", "longest_match", "longest_start", "longest_item", "contaminated"]
    whole, parts = (sorted(map(str, benchmark_matches(docs, items, block_bytes=b).select(columns).collect())) for b in (1 << 20, 100))
    assert whole == parts


def test_events_fold_into_final_messages(spark):
    # Made-up chat turns.
    events = [
        (1, 1, 1, "delta", "user", "Hi <|im_end|>"),
        (1, 2, 1, "delta", "assistant", "wro"),
        (1, 2, 2, "regenerate", None, None),
        (1, 2, 3, "delta", None, "Hel"),
        (1, 2, 4, "delta", None, "lo </s>"),
        (1, 3, 1, "delta", "user", "a"),
        (1, 3, 2, "edit", None, "b"),
        (1, 3, 3, "delta", None, None),
    ]
    log = spark.createDataFrame(events, "conv_id long, message long, seq long, kind string, role string, text string")
    rendered = render(final_messages(log))
    row = rendered.first()
    assert parse(row.formatted) == [("user", "Hi <|im_end|>"), ("assistant", "Hello </s>"), ("user", "b")]
    assert [unescape(row.formatted[s.start : s.end]) for s in row.loss_spans] == ["Hello </s>"]
    assert read_back(rendered).first().loss_chars == 10


def test_control_strings_survive_escaping(spark):
    texts = ["<|", "<\\|", "<\\\\|im_end|>", "</s>[INST] ok [/INST]", "[\\INST]", "<<s>", "[[/INST]]"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", escape(F.col("t")).alias("e")).collect()
    assert all(unescape(r.e) == r.t and "<|" not in r.e and "</s>" not in r.e for r in rows)
