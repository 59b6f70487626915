"""Finds personal data, and terms that give it away, and takes both out of texts.

Addresses, numbers and secrets such as access keys are found by their form. A
term that stands next to one of them wherever it occurs gives it away: a name
beside an address reveals whose text it is, also where the address is missing, and
a word that only ever announces keys shows where to look for one. How strongly
a term does so is estimated from the whole corpus.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.worktables import WorkTables

# Form of each kind of personal data. The look-behinds only keep the search
# from starting again inside a run that has already failed.
KINDS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){13,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
# Keys and passwords: long unbroken strings with several digits.
SECRET = r"(?<![A-Za-z0-9_])[A-Za-z0-9_]{20,}+"
NEEDS = {"email": "@", "ip": ".", "phone": "+"}
CONTEXT_WORDS, CONTEXT_CHARS = 8, 200
GENERALISE_FROM, REMOVE_FROM = 0.7, 0.95

_SPAN = "struct<start:int,kind:int,end:int,value:string>"
_PATTERNS = {**KINDS, "secret": SECRET}
_TERM = len(_PATTERNS)
_NAMES = [*_PATTERNS, "term"]
_WORD = r"\p{L}{3,}"


def matches(text: Column, pattern: Column, kind: int) -> Column:
    """Places of all matches in code points, from the lengths of the matches and of what lies between."""
    parts = F.zip_with(F.split(text, pattern, -1), F.regexp_extract_all(text, pattern, F.lit(0)), lambda gap, value: F.struct(F.length(gap).alias("gap"), value.alias("value")))

    def add(done: Column, part: Column) -> Column:
        start = done["at"] + part["gap"]
        end = start + F.coalesce(F.length(part["value"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), part["value"].alias("value"))
        return F.struct(end.alias("at"), F.when(part["value"].isNull(), done["spans"]).otherwise(F.concat(done["spans"], F.array(span))).alias("spans"))

    empty = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{_SPAN}>").alias("spans"))
    return F.aggregate(parts, empty, add, lambda done: done["spans"])


def _passes_luhn(digits: Column) -> Column:
    def add(total: Column, i: Column) -> Column:
        digit = F.substring(digits, F.length(digits) - i, F.lit(1)).cast("int")
        return total + F.when(i % 2 == 0, digit).when(digit > 4, 2 * digit - 9).otherwise(2 * digit)

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add) % 10 == 0


CHECKS: dict[str, Callable[[Column], Column]] = {
    "email": lambda value: F.lit(True),
    "ip": lambda value: value.rlike(r"^(?:0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9]?)(?:\.|$)){4}$"),
    "card": lambda value: _passes_luhn(F.regexp_replace(value, "[ -]", "")),
    "phone": lambda value: F.length(F.regexp_replace(value, "[^0-9]", "")).between(10, 15),
    "secret": lambda value: value.rlike("[A-Za-z]") & value.rlike("(?:[^0-9]*[0-9]){4}") & (F.size(F.array_distinct(F.split(value, ""))) >= 10),
}


def _checked(name: str) -> Callable[[Column], Column]:
    return lambda span: CHECKS[name](span["value"])


def personal_data(text: Column) -> Column:
    """Spans of e-mail addresses, IP addresses, card and phone numbers and secrets, by start and kind."""
    none = F.array().cast(f"array<{_SPAN}>")
    found = []
    for kind, (name, pattern) in enumerate(_PATTERNS.items()):
        may = text.contains(NEEDS[name]) if name in NEEDS else F.lit(True)
        may = may & text.rlike(pattern)
        found.append(F.when(may, F.filter(matches(text, F.lit(pattern), kind), _checked(name))).otherwise(none))
    return F.array_sort(F.flatten(F.array(*found)))


def _contexts(entities: DataFrame) -> DataFrame:
    """The words around each entity, with one row per word, for the entity itself and for its kind."""
    start, end = F.col("entity.start"), F.col("entity.end")
    cut = F.greatest(start - CONTEXT_CHARS, F.lit(0))
    before = F.regexp_extract_all(F.lower(F.substring("text", cut + 1, start - cut)), F.lit(_WORD), F.lit(0))
    after = F.regexp_extract_all(F.lower(F.substring("text", end + 1, F.lit(CONTEXT_CHARS))), F.lit(_WORD), F.lit(0))
    around = F.concat(F.slice(before, -F.least(F.size(before), F.lit(CONTEXT_WORDS)), CONTEXT_WORDS), F.slice(after, 1, CONTEXT_WORDS))
    around = F.when(F.size(before) == 0, F.slice(after, 1, CONTEXT_WORDS)).otherwise(around)
    kind = F.col("entity.kind").cast("string")
    names = F.array(F.concat_ws(":", kind, F.lower("entity.value")), kind)
    rows = entities.select("doc_id", "copy", names.alias("names"), around.alias("around"))
    rows = rows.select("doc_id", "copy", F.xxhash64("around").alias("context"), F.explode("names").alias("entity"), "around")
    return rows.select("doc_id", "copy", "context", "entity", F.explode(F.array_distinct("around")).alias("term"))


def _terms(docs: DataFrame) -> DataFrame:
    """Each document's different words."""
    words = F.regexp_extract_all(F.lower("text"), F.lit(_WORD), F.lit(0))
    return docs.select("doc_id", "copy", F.explode(F.array_distinct(words)).alias("term"))


def revealing_terms(docs: DataFrame) -> DataFrame:
    """``term`` and ``disclosure``, how surely the term gives away an entity or a kind of entity.

    That is the share of the documents with the term in which it stands next to the
    entity, times c / (c + 1) for c different surroundings: a term seen once
    or twice may stand there by chance, and copies of a passage are one
    surrounding. Terms below ``GENERALISE_FROM`` are left out.
    """
    entities = docs.where(F.size("spans") > 0).select("doc_id", "copy", "text", F.explode("spans").alias("entity"))
    joint = _contexts(entities).groupBy("entity", "term")
    joint = joint.agg(F.count_distinct("context").alias("c"), F.count_distinct(F.struct("doc_id", "copy")).alias("near"))
    surely = F.col("c") / (F.col("c") + 1)
    joint = joint.where(surely >= GENERALISE_FROM)
    holders = _terms(docs).groupBy("term").agg(F.count(F.lit(1)).alias("holders"))
    share = F.least(F.col("near") / F.col("holders"), F.lit(1.0)) * surely
    return joint.join(holders, "term").groupBy("term").agg(F.max(share).alias("disclosure")).where(F.col("disclosure") >= GENERALISE_FROM)


def sanitise(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``spans`` (start, kind, end and value of what was found, in
    code points, end exclusive) and ``clean_text``.

    Personal data, secrets and revealing terms are replaced by the name of their
    kind; terms that reveal an entity almost surely are removed. Terms go from
    all documents, also from those without the entity. Where spans overlap,
    the first one's replacement covers them. A null text counts as empty.
    """
    tables = WorkTables(docs.sparkSession, "privacy")
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    # stored, so that the patterns run over every text only once
    found = tables.keep(docs.withColumn("spans", personal_data(F.col("text"))).withColumn("copy", F.xxhash64("text")))
    terms = tables.keep(revealing_terms(found))
    removed = F.collect_set(F.when(F.col("disclosure") >= REMOVE_FROM, F.col("term"))).alias("removed")
    listed = _terms(found).join(terms, "term").groupBy(F.col("doc_id").alias("_id"), F.col("copy").alias("_copy"))
    listed = tables.keep(listed.agg(F.sort_array(F.collect_set("term")).alias("terms"), removed))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("copy") == F.col("_copy"))
    joined = found.join(listed, same, "left")
    pattern = F.concat(F.lit(r"(?iu)(?<!\p{L})(?:"), F.array_join("terms", "|"), F.lit(r")(?!\p{L})"))
    outside = F.filter(
        matches(F.col("text"), pattern, _TERM),
        lambda t: ~F.exists("spans", lambda s: (s["start"] < t["end"]) & (t["start"] < s["end"])),
    )
    spans = F.when(F.col("terms").isNull(), F.col("spans")).otherwise(F.array_sort(F.concat("spans", outside)))
    gone = F.coalesce("removed", F.array().cast("array<string>"))
    joined = joined.select("doc_id", "text", gone.alias("removed"), spans.alias("spans"))
    clean = F.when(F.size("spans") == 0, F.col("text")).otherwise(_replace(F.col("text"), F.col("spans"), F.col("removed")))
    return joined.select("doc_id", "spans", clean.alias("clean_text"))


def _replace(text: Column, spans: Column, removed: Column) -> Column:
    def add(done: Column, span: Column) -> Column:
        label = F.concat(F.lit("["), F.upper(F.get(F.array(*map(F.lit, _NAMES)), span["kind"])), F.lit("]"))
        label = F.when((span["kind"] == _TERM) & F.array_contains(removed, F.lower(span["value"])), "").otherwise(label)
        between = F.substring(text, done["at"] + 1, span["start"] - done["at"])
        longer = F.struct(span["end"].alias("at"), F.concat(done["text"], between, label).alias("text"))
        return F.when(span["start"] >= done["at"], longer).otherwise(F.struct(F.greatest(done["at"], span["end"]).alias("at"), done["text"].alias("text")))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
    return F.aggregate(spans, start, add, lambda done: F.concat(done["text"], F.substring(text, done["at"] + 1, F.length(text))))


def span_list(spans: Column) -> Column:
    """The spans as ``kind:start:end``, joined by commas."""
    name = F.array(*map(F.lit, _NAMES))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(name, s["kind"]), s["start"], s["end"])), ",")


def count_kind(spans: Column, name: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == _NAMES.index(name))).cast("long")
