"""Removes passages of three or more lines that an earlier document, or the
same one, already holds."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.functions import strip
from cohortkit.llm.worktables import WorkTables

WINDOW = 3
LONG_LINE = 200  # characters
# 5 to 16 words up to the first end of a sentence, else 16 words or what is left
_PART = r"\s*+(?:(?:\S++\s++){4,15}?\S++(?<=[.!?])\s*+|(?:\S++\s*+){1,16})"


def _cut(line: Column) -> Column:
    """The line, or its parts if it is long."""
    parts = F.regexp_extract_all(line, F.lit(_PART), F.lit(0))
    # Most lines are short with their white space too, which is quicker to tell.
    is_long = (F.length(line) > LONG_LINE) & (F.length(strip(line)) > LONG_LINE)
    return F.when(is_long, parts).otherwise(F.array(line))


def _lines(text: Column) -> Column:
    """The text's lines (``of``, the line's number, and ``text``), with long ones cut into parts."""

    def numbered(line: Column, n: Column) -> Column:
        return F.transform(_cut(line), lambda part: F.struct(n.alias("of"), part.alias("text")))

    return F.flatten(F.transform(F.split(text, "\n"), numbered))


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once per row."""
    return F.get(F.transform(F.array(value), lambda v: use(v)), F.lit(0))


def _joined(lines: Column) -> Column:
    """The text of lines, where parts of one line follow each other directly."""

    def text(line: Column, i: Column) -> Column:
        return F.when((i > 0) & (line["of"] != F.get(lines, i - 1)["of"]), F.concat(F.lit("\n"), line["text"])).otherwise(line["text"])

    return F.array_join(F.transform(lines, text), "")


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """Replaces ``text`` by what is left of it, and adds ``n_lines`` and
    ``n_removed``, the lines that went or lost a part.

    Every run of three lines is hashed (blank lines between them don't count,
    nor does white space at a line's ends, such as a carriage return). Documents
    come in order of ``doc_id`` (null last). Lines go if they lie in a run that an
    earlier document holds. Lines in a run that stands earlier in the same
    document go too, but not where the first occurrence of a repeated run
    covers them as well, as with overlapping repeats. Lines of over 200
    characters are cut into parts of 5 to 16 words, at the ends of sentences
    where there are any, and each part counts as a line, so that long passages
    on one or two lines are found too. Texts of fewer than three lines stay
    whole. Repeated rows of one document stand at the same place, so they all
    keep the same lines. A null text stays null.
    """
    docs = docs.drop("n_lines", "n_removed")
    lines = _lines(docs["text"])
    id_, copy = docs["doc_id"].cast("long"), F.xxhash64(docs["text"])
    parts = F.flatten(F.transform(F.split(docs["text"], "\n"), _cut))
    stripped = F.transform(parts, lambda part, at: F.struct(strip(part).alias("line"), at.alias("at")))
    filled = F.filter(stripped, lambda x: F.length(x["line"]) > 0)
    hashed = F.transform(filled, lambda x: F.struct(*(F.xxhash64(F.lit(seed), x["line"]).alias(f"h{seed}") for seed in (1, 2)), x["at"]))
    source = docs.select(id_.alias("id"), copy.alias("copy"), hashed.alias("filled"))

    # Each line beside the ones after it; the last lines of a text have too few.
    beside = [F.slice("filled", 1 + k, F.size("filled")).alias(f"line{k}") for k in range(WINDOW)]
    runs = source.select("id", "copy", F.inline(F.arrays_zip(*beside))).where(f"line{WINDOW - 1} is not null")
    hashes = [F.xxhash64(*(F.col(f"line{k}.{h}") for k in range(WINDOW))).alias(h) for h in ("h1", "h2")]
    runs = runs.select("id", "copy", F.struct(*hashes, F.col("line0.at").alias("start"), F.col(f"line{WINDOW - 1}.at").alias("end")).alias("w"))
    place = F.struct(F.col("id").isNull().alias("unnamed"), "id", "copy", F.col("w.start").alias("start"))
    runs = runs.select("w.h1", "w.h2", place.alias("place"), F.col("w.end").alias("end"))
    repeated = runs.groupBy("h1", "h2").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    # As a stored table, it is shuffled like the runs, and Spark can split the join where many documents share a run.
    repeated = WorkTables(docs.sparkSession, "repeated-lines").keep(repeated)

    def lines_where(condition):
        return F.array_distinct(F.flatten(F.collect_list(F.when(condition, F.sequence("place.start", "end")))))

    own = (F.col("place.id").eqNullSafe(F.col("first.id"))) & (F.col("place.copy") == F.col("first.copy"))
    is_first = F.col("place") == F.col("first")
    found = runs.join(repeated, ["h1", "h2"]).groupBy(F.col("place.id").alias("id"), F.col("place.copy").alias("copy"))
    found = found.agg(lines_where(~own).alias("elsewhere"), lines_where(own & ~is_first).alias("again"), lines_where(is_first).alias("first"))
    covered = found.select("id", "copy", F.array_union("elsewhere", F.array_except("again", "first")).alias("covered")).where(F.size("covered") > 0)
    joined = docs.join(covered, id_.eqNullSafe(covered["id"]) & (copy == covered["copy"]), "left")
    gone = covered["covered"]

    def left(every: Column) -> Column:
        places = F.array_except(F.sequence(F.lit(0), F.size(every) - 1), gone)
        return _with(F.transform(places, lambda i: F.get(every, i)), _joined)

    kept = _with(lines, left)
    touched = _with(lines, lambda every: F.array_distinct(F.transform(gone, lambda i: F.get(every, i)["of"])))
    n_removed = F.when(gone.isNull(), 0).otherwise(F.size(touched)).cast("long")
    return joined.select(
        *(F.when(gone.isNull(), docs["text"]).otherwise(kept).alias("text") if c == "text" else docs[c] for c in docs.columns),
        F.when(docs["text"].isNull(), 0).otherwise(F.size(F.split(docs["text"], "\n"))).cast("long").alias("n_lines"),
        n_removed.alias("n_removed"),
    )
