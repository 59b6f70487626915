"""Finds license statements in documents, by diagonal voting."""

from __future__ import annotations

from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

GRAM = 3
MIN_SHARE = 0.6  # of a statement's word groups that a span must hold
MAX_SHIFT = 2  # words inserted or left out between neighbouring diagonals

# Usual wordings of license statements, in lower case and without punctuation.
STATEMENTS = {
    "apache-2.0": "licensed under the apache license version 2 0",
    "apache-2.0-notice": "you may not use this file except in compliance with the license you may obtain a copy of the license at",
    "bsd-notice": "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
    "cc-by-nc": "licensed under cc by nc 4 0",
    "cc-by-sa": "licensed under cc by sa 4 0",
    "gpl-notice": "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license",
    "gpl-work": "this work is licensed under the gnu general public license version 3",
    "mit-notice": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files",
    "mit-release": "released under the mit license",
    "mpl-2.0": "this source code form is subject to the terms of the mozilla public license v 2 0",
}

# Phrases that name a license, and its label.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}


def lower_words(text: Column) -> Column:
    """Words of digits, letters and characters beyond ASCII, with A-Z in lower case."""
    for sign in ("K", "İ"):  # their lower case begins with an ASCII letter
        text = F.replace(text, F.lit(sign), F.lit("é"))
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), F.lit(0))


def _phrase_places(words: Column) -> Column:
    """First word and label of each place where a phrase stands."""
    return F.flatten(F.array(*(_places_of(words, phrase.split(), label) for phrase, label in PHRASES.items())))


def _places_of(words: Column, parts: list[str], label: str) -> Column:
    def stands(i: Column) -> Column:
        same = F.get(words, i) == parts[0]
        for k, part in enumerate(parts[1:], 1):
            same &= F.get(words, i + k) == part
        return same

    starts = F.when(F.size(words) >= len(parts), F.sequence(F.lit(0), F.size(words) - len(parts)))
    places = F.transform(F.filter(starts, stands), lambda i: F.struct(i.cast("long").alias("start"), F.lit(label).alias("label")))
    return F.coalesce(places, F.array().cast("array<struct<start:bigint,label:string>>"))


def _statement_grams(docs: DataFrame, statements: dict[str, str]) -> DataFrame:
    rows = []
    for name, text in statements.items():
        words = text.split()
        rows += [(name, at, len(words) - GRAM + 1, words[at : at + GRAM]) for at in range(len(words) - GRAM + 1)]
    table = docs.sparkSession.createDataFrame(rows, "statement string, at int, n_grams int, words array<string>")
    return table.select("statement", "at", "n_grams", F.xxhash64(*(F.get("words", F.lit(k)) for k in range(GRAM))).alias("gram"))


def _needed_words(statement: str) -> list[list[str]]:
    """Sets of words of a statement, each of which a text must hold a word of:
    too few of the statement's word groups do without all words of a set."""
    words = statement.split()
    grams = [words[at : at + GRAM] for at in range(len(words) - GRAM + 1)]
    needed, some = [], []
    for word in sorted(set(words), key=lambda w: (-len(w), w)):  # long words are rarer
        some.append(word)
        if sum(not set(some) & set(gram) for gram in grams) / len(grams) < MIN_SHARE:
            needed.append(some)
            some = []
    return needed


def _may_state(text: Column, statements: dict[str, str]) -> Column:
    """Whether a text holds the words needed for any of the statements, which is quicker to tell than its words are to find."""

    def holds(lower: Column) -> Column:
        every = (reduce(and_, (reduce(or_, map(lower.contains, some)) for some in _needed_words(s))) for s in statements.values())
        return reduce(or_, every)

    return F.exists(F.array(F.lower(text)), holds)  # lower-cased once, not for each word


def license_spans(docs: DataFrame, statements: dict[str, str] = STATEMENTS) -> DataFrame:
    """Spans of license statements: ``doc_id``, ``copy`` (hash of the text),
    ``statement``, ``start`` and ``end`` (words, end exclusive) and ``share``.

    Each group of three words of a document that also stands in a statement
    votes for the distance between the two places. Votes for the same or
    nearly the same distance come from one occurrence, with a few words
    changed. A span counts if it holds at least 60 % of the statement's
    groups and is not much longer than the statement.
    """
    stating = docs.where(_may_state(F.col("text"), statements))
    words = stating.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("copy"), lower_words(F.col("text")).alias("words"))
    grams = F.transform(F.sequence(F.lit(0), F.size("words") - GRAM), lambda i: F.xxhash64(*(F.get("words", i + k) for k in range(GRAM))))
    grams = words.where(F.size("words") >= GRAM).select("doc_id", "copy", F.posexplode(grams).alias("place", "gram"))
    known = F.broadcast(_statement_grams(docs, statements))  # a few hundred rows
    votes = grams.join(known, "gram").withColumn("shift", F.col("place") - F.col("at"))
    votes = votes.groupBy("doc_id", "copy", "statement", "n_grams", "shift").agg(
        F.collect_set("at").alias("held"), F.min("place").alias("start"), F.max("place").alias("last")
    )
    order = Window.partitionBy("doc_id", "copy", "statement").orderBy("shift")
    apart = F.coalesce(F.col("shift") - F.lag("shift").over(order) > MAX_SHIFT, F.lit(True))
    votes = votes.withColumn("apart", apart.cast("int")).withColumn("span", F.sum("apart").over(order))
    spans = votes.groupBy("doc_id", "copy", "statement", "n_grams", "span").agg(
        F.size(F.array_distinct(F.flatten(F.collect_list("held")))).alias("held"), F.min("start").alias("start"), (F.max("last") + GRAM).alias("end")
    )
    spans = spans.withColumn("share", F.col("held") / F.col("n_grams"))
    fits = (F.col("share") >= MIN_SHARE) & (F.col("end") - F.col("start") <= 1.5 * (F.col("n_grams") + GRAM - 1))
    return spans.where(fits).select("doc_id", "copy", "statement", "start", "end", "share")


def license_scan(docs: DataFrame) -> DataFrame:
    """One row per document: ``n_words``, ``phrases`` (places that name a license),
    ``statements`` (spans of whole statements) and ``score``, the largest share
    of a statement found (0 without one). Null texts have no words."""
    text = F.lower("text")
    may_name = F.coalesce(text.contains("license") | text.contains("cc"), F.lit(False))
    words = docs.select("doc_id", F.xxhash64("text").alias("copy"), may_name.alias("may_name"), lower_words(F.col("text")).alias("words"))
    none = F.array().cast("array<struct<start:bigint,label:string>>")
    phrases = F.when(F.col("may_name"), _phrase_places(F.col("words"))).otherwise(none)
    base = words.select("doc_id", "copy", F.size("words").cast("long").alias("n_words"), phrases.alias("phrases"))
    spans = license_spans(docs).groupBy(F.col("doc_id").alias("_id"), F.col("copy").alias("_copy")).agg(
        F.array_sort(F.collect_list(F.struct("start", "end", "statement", "share"))).alias("statements"), F.max("share").alias("score")
    )
    same = F.col("doc_id").cast("long").eqNullSafe(F.col("_id")) & (F.col("copy") == F.col("_copy"))
    return base.join(spans, same, "left").drop("_id", "_copy", "copy").withColumn("score", F.coalesce("score", F.lit(0.0)))
