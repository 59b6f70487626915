"""Near-duplicate documents: weighted min-hashing of word shingles (BagMinHash),
banding, and exact checks of the multisets' overlap."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortkit.llm.components import connected_components
from cohortkit.llm.textblocks import ALPHANUMERIC, Block, Words, add_text_columns, blocks, mix
from cohortkit.llm.worktables import WorkTables

SHINGLE = 5
MIN_SIMILARITY = 0.8
BANDS, ROWS = 25, 5  # two texts of similarity 0.8 share a band with probability 0.99995
GROUP_ROWS = 512

_STEP = np.uint64(0xD1342543DE82EF95)


def shingles(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, hash and count of each different shingle; a text of fewer words is one shingle."""
    at, hashes = words.windows(SHINGLE)
    text, hashes = [words.text[at]], [hashes]
    for size in range(1, SHINGLE):
        at, short = words.windows(size)
        whole = words.counts[words.text[at]] == size
        text.append(words.text[at][whole])
        hashes.append(short[whole])
    text, hashes = np.concatenate(text), np.concatenate(hashes)
    order = np.lexsort((hashes, text))
    text, hashes = text[order], hashes[order]
    new = np.flatnonzero((np.diff(text, prepend=-1) != 0) | np.concatenate(([True], hashes[1:] != hashes[:-1]))[: len(text)])
    return text[new], hashes[new], np.diff(new, append=len(text))


def signatures(text: np.ndarray, hashes: np.ndarray, weight: np.ndarray, n: int, size: int = BANDS * ROWS) -> np.ndarray:
    """BagMinHash: for each text and component, the time of the first point of
    any shingle's Poisson process.

    Weights are cut into levels (0, 1], (1, 2], (2, 4], (4, 8] and so on. Each
    level has a process of its own, as dense as the level is wide, and a point
    in it has a weight: shingles count it only up to their own weight. Two
    texts therefore agree in a component with a probability equal to their
    weighted Jaccard similarity. Points come in order of time, and a text is
    done once no later point can be the first of a component.
    """
    level = [np.zeros(len(text), np.int64)]
    row = [np.arange(len(text))]
    while len(more := row[-1][weight[row[-1]] > (1 << len(level)) // 2]):
        row.append(more)
        level.append(np.full(len(more), len(level), np.int64))
    row, level = np.concatenate(row), np.concatenate(level)
    width, below = np.maximum(1 << level >> 1, 1), (1 << level) // 2
    text, weight = text[row], weight[row]
    state = mix(hashes[row] + level.astype(np.uint64) * _STEP)
    time = np.zeros(len(row))
    component = np.zeros(len(row), np.int64)
    counted = np.zeros(len(row), bool)

    def advance(of: np.ndarray) -> None:
        state[of] = draw = mix(state[of] + _STEP)
        uniform = ((draw >> np.uint64(11)).astype(float) + 0.5) / 2**53
        time[of] -= np.log(uniform) / (size * width[of])
        second = mix(draw)
        component[of] = ((second >> np.uint64(32)) % np.uint64(size)).astype(np.int64)
        point = below[of] + 1 + ((second & np.uint64(2**32 - 1)).astype(np.int64) % width[of])
        counted[of] = point <= weight[of]

    first = np.full((n, size), np.inf)
    total = np.bincount(text, np.minimum(width, weight - below), n)
    horizon = np.where(total > 0, (np.log(size) + 2) / np.maximum(total, 1), np.inf)
    horizon[total == 0] = -1
    due = np.arange(len(row))
    advance(due)
    while True:
        due = due[time[due] <= horizon[text[due]]]
        if len(due):
            hit = due[counted[due]]
            np.minimum.at(first.reshape(-1), text[hit] * size + component[hit], time[hit])
            advance(due)
            continue
        unsure = (total > 0) & (first.max(axis=1) > horizon)
        if not unsure.any():
            return first
        horizon[unsure] *= 1.5
        due = np.flatnonzero(unsure[text])


def band_keys(block: Block) -> Iterable[pa.Array]:
    """The hash of each band of a text's signature; none for texts without words."""
    words = block.words(ALPHANUMERIC, lower=True)
    first = signatures(*shingles(words), len(block)).view(np.uint64).reshape(len(block), BANDS, ROWS)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(block), BANDS)).copy()
    for k in range(ROWS):
        keys = mix(keys * _STEP + first[:, :, k])
    filled = words.counts > 0
    bounds = np.concatenate(([0], np.cumsum(filled * BANDS)))
    yield pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(keys[filled].ravel().view(np.int64)))


def _similar_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keeps pairs of texts whose shingles overlap enough."""
    for batch in (batch.slice(start, 1000) for batch in batches for start in range(0, len(batch), 1000)):
        a, b = batch.column("text_a"), batch.column("text_b")
        both = pa.concat_arrays([a, b]).take(pa.array(np.arange(2 * len(a)).reshape(2, -1).T.ravel()))
        # The two texts of a pair follow each other, and so do their blocks.
        text, hashes, count = [], [], []
        for start, _, block in blocks(both):
            t, h, c = shingles(block.words(ALPHANUMERIC, lower=True))
            text.append(t + start)
            hashes.append(h)
            count.append(c)
        text, hashes, count = (np.concatenate(x) if x else np.empty(0, np.int64) for x in (text, hashes, count))
        total = np.bincount(text // 2, count, len(a))
        order = np.lexsort((hashes, text // 2))
        pair, hashes, count = text[order] // 2, hashes[order], count[order]
        same = np.flatnonzero((pair[1:] == pair[:-1]) & (hashes[1:] == hashes[:-1]))
        common = np.bincount(pair[same], np.minimum(count[same], count[same + 1]), len(a))
        keep = pa.array(common >= MIN_SIMILARITY * (total - common) - 1e-9)
        yield pa.RecordBatch.from_arrays([batch.column("a").filter(keep), batch.column("b").filter(keep)], ["a", "b"])


def _links_in_group(key: tuple, table: pa.Table) -> pa.Table:
    """Links between the components that meet in a group, enough to join all that belong together."""
    _, low, high = (k.as_py() for k in key)
    part = table["part"].to_numpy()
    names, component = np.unique(np.array(table["component"].to_pylist(), object), return_inverse=True)
    text, hashes, count = [], [], []
    for start, _, block in blocks(table["text"].combine_chunks()):
        t, h, c = shingles(block.words(ALPHANUMERIC, lower=True))
        text.append(t + start)
        hashes.append(h)
        count.append(c)
    text, hashes, count = np.concatenate(text), np.concatenate(hashes), np.concatenate(count)
    total = np.bincount(text, count, len(table))
    _, column, times = np.unique(hashes, return_inverse=True, return_counts=True)
    shared = times[column] > 1
    text, count = text[shared], count[shared]
    _, column = np.unique(column[shared], return_inverse=True)
    common = np.zeros((len(table), len(table)), np.float32)
    for value in range(1, int(count.max(initial=0)) + 1):  # min(a, b) is the number of values that both reach
        reach = count >= value
        order = np.argsort(column[reach], kind="stable")
        rows, columns = text[reach][order], column[reach][order]
        for start in range(0, int(columns.max(initial=-1)) + 1, 4096):
            cut = slice(*np.searchsorted(columns, (start, start + 4096)))
            if cut.stop - cut.start > 1:
                _, dense = np.unique(columns[cut], return_inverse=True)
                held = np.zeros((len(table), int(dense.max()) + 1), np.float32)
                held[rows[cut], dense] = 1
                common += held @ held.T
    similar = common >= MIN_SIMILARITY * (total[:, None] + total - common) - 1e-4
    similar &= (component[:, None] < component) | (component[:, None] > component)
    if low != high:
        similar &= part[:, None] != part
    a, b = np.nonzero(similar)
    found = np.unique(np.sort(np.stack([component[a], component[b]], 1), axis=1), axis=0)
    root = list(range(len(names)))

    def top(x: int) -> int:
        while root[x] != x:
            root[x] = x = root[root[x]]
        return x

    links = []
    for x, y in found.tolist():
        if (p := top(x)) != (q := top(y)):
            root[p] = q
            links.append((names[x], names[y]))
    return pa.table({"a": pa.array([x for x, _ in links], pa.binary()), "b": pa.array([y for _, y in links], pa.binary())})


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_id``, ``class_id`` (the class's smallest ``doc_id``) and ``component`` of every row.

    Texts are linked if the multisets of their five-word shingles have a
    Jaccard similarity of at least 0.8; a class holds all texts that links
    connect. Equal texts are one class. Null and empty texts are each alone,
    and rows without an id get the class of their text. ``component``, the
    ``text_id`` of one of its texts, tells classes apart even where ids are
    null or stand for several texts; all null and empty texts share one.

    Equal texts count once from the start. In each band with several texts,
    all are first compared with one of them, the one that shares most bands
    with others; that joins groups of copies in linear time. Bands in which
    several components still meet are then compared in full, in groups of
    bounded size.
    """
    tables = WorkTables(docs.sparkSession, "near-duplicates")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    text_id = F.unhex(F.md5(F.coalesce("text", F.lit("")))).alias("text_id")
    signed = add_text_columns(docs.select("doc_id", text_id, "text"), band_keys, [T.StructField("bands", T.ArrayType(T.LongType()))], drop_text=True)
    texts = tables.keep(signed.groupBy("text_id").agg(F.min("doc_id").alias("doc_id"), F.first("bands").alias("bands")))

    rows = texts.select("text_id", F.explode("bands").alias("band"))
    sizes = rows.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    meets = tables.keep(rows.join(sizes, "band"))
    known = meets.groupBy("text_id").agg(F.sum("n").alias("known"))
    pivots = meets.join(known, "text_id").groupBy("band").agg(F.max(F.struct("known", "text_id")).alias("pivot"))
    pairs = meets.join(pivots, "band").select(F.col("pivot.text_id").alias("a"), F.col("text_id").alias("b"))
    pairs = tables.keep(pairs.where("a != b").distinct())

    wanted = meets.select("text_id").distinct()
    # copies go before the shuffle, so that no task gets all of them
    full = docs.select(text_id, "text").groupBy("text_id").agg(F.first("text").alias("text"))
    full = tables.keep(full.join(wanted, "text_id", "left_semi"))
    side = {s: full.select(F.col("text_id").alias(s), F.col("text").alias(f"text_{s}")) for s in "ab"}
    links = pairs.join(side["a"], "a").join(side["b"], "b").mapInArrow(_similar_pairs, "a binary, b binary")
    first = connected_components(links, tables)

    # Bands with the same texts need one look only.
    placed = meets.join(first.withColumnRenamed("node", "text_id"), "text_id", "left").withColumn("component", F.coalesce("root", "text_id"))
    same = [F.bit_xor(F.xxhash64(F.lit(seed), "text_id")).alias(f"h{seed}") for seed in (1, 2)]
    mixed = placed.where("n > 2").groupBy("band", "n").agg(F.min("component").alias("low"), F.max("component").alias("high"), *same)
    mixed = mixed.where("low != high").groupBy("n", "h1", "h2").agg(F.min("band").alias("band"))
    parts = F.ceil(F.col("n") / GROUP_ROWS).cast("int")
    members = placed.select("band", "text_id", "component").join(mixed.select("band", parts.alias("parts")), "band")
    members = members.withColumn("part", F.pmod(F.xxhash64(F.lit(3), "text_id"), "parts").cast("int"))
    members = members.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    members = members.select("band", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "part", "text_id", "component")
    more = members.join(full, "text_id").groupBy("band", "low", "high").applyInArrow(_links_in_group, "a binary, b binary")
    second = connected_components(more, tables)

    place = texts.select("text_id", "doc_id").join(first.withColumnRenamed("node", "text_id"), "text_id", "left")
    place = place.select("text_id", "doc_id", F.coalesce("root", "text_id").alias("node")).join(second, "node", "left")
    place = tables.keep(place.select("text_id", "doc_id", F.coalesce("root", "node").alias("component")))
    classes = place.groupBy("component").agg(F.min("doc_id").alias("class_id"))
    place = place.join(classes, "component").select("text_id", "class_id", "component")
    empty = F.col("text_id") == F.unhex(F.md5(F.lit("")))
    return docs.select("doc_id", text_id).join(place, "text_id").select(
        "doc_id", "text_id", F.when(empty, F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"), "component"
    )


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """Keeps one row of each class of near duplicates: that of the smallest id
    (null last; of equal ids, the text with the smallest ``text_id``). Null and empty texts stay,
    but repeated rows of one id are one row."""
    tables = WorkTables(docs.sparkSession, "near-duplicates")
    found = tables.keep(near_duplicates(docs).select("doc_id", "text_id", "component"))
    empty = F.unhex(F.md5(F.lit("")))
    alone = found.where(F.col("text_id") == empty).select("doc_id", "text_id").distinct()
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_id")
    first = found.where(F.col("text_id") != empty).groupBy("component").agg(F.min(place).alias("first")).select("first.doc_id", "first.text_id")
    chosen = first.unionByName(alone).select(F.col("doc_id").alias("_doc_id"), F.col("text_id").alias("_text_id"))
    keyed = docs.withColumn("_text", F.unhex(F.md5(F.coalesce("text", F.lit("")))))
    same = keyed["doc_id"].eqNullSafe(chosen["_doc_id"]) & (keyed["_text"] == chosen["_text_id"])
    return keyed.join(chosen, same, "left_semi").dropDuplicates(["doc_id", "_text"]).drop("_text")
