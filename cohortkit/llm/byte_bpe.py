"""Byte-level BPE: text to token ids and back.

A text is cut into pieces by the vocabulary's split rule, and every distinct
piece of a block is merged once: neighbouring tokens join in the order of
their merged token's rank until no pair is in the vocabulary.
"""

from __future__ import annotations

import base64
import hashlib
import unicodedata
from collections.abc import Iterable
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortkit.llm.textblocks import Block, add_text_columns, mix

_NONE = np.int32(2**31 - 1)
_LETTER, _NUMBER, _SPACE, _OTHER = range(4)
_SPACES = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]


class Vocabulary:
    """Token bytes by id, and the id that each mergeable pair of ids joins to."""

    def __init__(self, lines: list[str], merges: bool = True):
        """``lines`` hold a base64 token and its rank each. Decoding needs no ``merges``."""
        ranks = {base64.b64decode(a): int(b) for a, b in (line.split() for line in lines if line.strip())}
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self.single = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self.lengths = np.array([len(t) for t in tokens], np.int64)
        self.starts = np.concatenate(([0], np.cumsum(self.lengths)))[:-1]
        self.data = np.frombuffer(b"".join(tokens), np.uint8)
        if not merges:
            return
        pairs = {
            (left << 32) | right: rank
            for token, rank in ranks.items()
            for cut in range(1, len(token))
            if (left := ranks.get(token[:cut])) is not None and (right := ranks.get(token[cut:])) is not None
        }
        self._index(np.fromiter(pairs, np.uint64, len(pairs)), np.fromiter(pairs.values(), np.int32, len(pairs)))

    def _index(self, keys: np.ndarray, ranks: np.ndarray) -> None:
        """A hash table: entries that share a slot move on to the next layer."""
        self.layers = []
        while len(keys):
            bits = max(len(keys) * 2, 2).bit_length()
            slot, first = np.unique(self._place(keys) >> np.uint64(64 - bits), return_index=True)
            layer = np.full(1 << bits, 2**64 - 1, np.uint64), np.full(1 << bits, _NONE, np.int32)
            layer[0][slot], layer[1][slot] = keys[first], ranks[first]
            self.layers.append((np.uint64(64 - bits), *layer))
            keys, ranks = np.delete(keys, first), np.delete(ranks, first)

    def _place(self, keys: np.ndarray) -> np.ndarray:
        return (keys ^ (keys >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15)

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Id of each joined pair, or a number above all ids."""
        keys = (left.astype(np.uint64) << np.uint64(32)) | right.astype(np.uint64)
        place = self._place(keys)
        out = np.full(len(keys), _NONE, np.int32)
        for shift, known, ranks in self.layers:
            open_ = np.flatnonzero(out == _NONE)
            at = place[open_] >> shift
            out[open_] = np.where(known[at] == keys[open_], ranks[at], _NONE)
        return out

    def merge(self, tokens: np.ndarray, piece: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merges the tokens of many pieces at once; ``piece`` numbers each token's piece, ascending.

        Each step joins the pairs of lowest rank in every piece, leftmost first:
        where such pairs overlap, every other one of the run joins.
        """
        done = [(tokens[:0], piece[:0])]  # empty texts have nothing to merge
        rank = np.full(len(tokens), _NONE, np.int32)  # of each token with the next of its piece
        changed = np.arange(len(tokens))
        while len(tokens):
            changed = changed[changed < len(tokens) - 1]
            rank[-1] = _NONE
            rank[changed] = np.where(piece[changed] == piece[changed + 1], self.merged(tokens[changed], tokens[changed + 1]), _NONE)
            first = np.flatnonzero(np.diff(piece, prepend=-1))
            size = np.diff(first, append=len(piece))
            lowest = np.minimum.reduceat(rank, first)
            live = np.repeat(lowest < _NONE, size)
            done.append((tokens[~live], piece[~live]))
            tokens, piece, rank = tokens[live], piece[live], rank[live]
            best = rank == np.repeat(lowest[lowest < _NONE], size[lowest < _NONE])
            position = np.flatnonzero(best)
            start = np.maximum.accumulate(np.where(np.diff(position, prepend=-2) > 1, position, 0))
            joins = np.zeros(len(tokens), bool)
            joins[position[(position - start) % 2 == 0]] = True
            tokens = np.where(joins, rank, tokens)
            stale = joins.copy()
            stale[:-1] |= joins[1:]
            stays = ~np.roll(joins, 1)
            tokens, piece, rank = tokens[stays], piece[stays], rank[stays]
            changed = np.flatnonzero(stale[stays])
        tokens, piece = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(piece, kind="stable")
        return tokens[order], piece[order]

    def decode(self, tokens: np.ndarray) -> np.ndarray:
        """The bytes of the tokens, one after the other."""
        return self.data[_spread(self.starts[tokens], self.lengths[tokens])]


def _spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indexes start, start + 1, ... of each of the given lengths, joined."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)


@cache
def _classes() -> np.ndarray:
    """Letter, number, white space or other, for every code point."""
    kinds = {"L": _LETTER, "N": _NUMBER}
    table = np.array([kinds.get(unicodedata.category(chr(c))[0], _OTHER) for c in range(0x110000)], np.uint8)
    table[_SPACES] = _SPACE
    return table


def split_pieces(block: Block) -> np.ndarray:
    """First byte of each piece of the block.

    Pieces are runs of letters, of numbers or of other characters, each with
    one space before it; English contractions ('s 't 're 've 'm 'll 'd) after
    anything but a space or another such character; and what remains of white
    space.
    """
    data = np.concatenate((block.data, np.zeros(3, np.uint8)))
    at = np.flatnonzero((block.data & 0xC0) != 0x80)
    code = data[at].astype(np.int32)
    for lead, size in ((0xC0, 2), (0xE0, 3), (0xF0, 4)):
        chars = np.flatnonzero((code >= lead) & (data[at] >= lead) & (data[at] < lead + (0x20 >> (size - 2))))
        value = data[at[chars]].astype(np.int32) & (0x7F >> size)
        for k in range(1, size):
            value = (value << 6) | (data[at[chars] + k] & 0x3F)
        code[chars] = value
    kind, n = _classes()[code], len(at)
    border = np.zeros(n + 4, bool)  # the first character of a text
    border[np.searchsorted(at, block.offsets)] = True
    starts = border.copy()
    starts[1:n] |= kind[1:] != kind[:-1]
    last = np.flatnonzero((kind[:-1] == _SPACE) & (kind[1:] != _SPACE) & ~border[1:n])  # before a word of the same text
    starts[last] = True
    starts[last[code[last] == 0x20] + 1] = False
    padded = np.concatenate((code, np.zeros(3, np.int32)))
    quote = np.flatnonzero((code == ord("'")) & starts[:n])
    second, third = padded[quote + 1] * ~border[quote + 1], padded[quote + 2] * ~border[quote + 2]
    size = 2 * np.isin(second, [ord(c) for c in "stmd"])
    for a, b in ("re", "ve", "ll"):
        size[(second == ord(a)) & (third == ord(b))] = 3
    quote, size = quote[size > 0], size[size > 0]
    starts[quote + 1] = False
    starts[quote + size] = True
    return at[starts[:n]]


def encode_block(vocabulary: Vocabulary, block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all texts of the block, and where each text's ids begin and end."""
    starts = split_pieces(block)
    ends = np.concatenate((starts[1:], [len(block.data)])) if len(starts) else starts
    keys = mix(block.hashes(starts, ends) + (ends - starts).astype(np.uint64))
    _, first, which = np.unique(keys, return_index=True, return_inverse=True)
    lengths = (ends - starts)[first]
    letters = vocabulary.single[block.data[_spread(starts[first], lengths)]]
    tokens, piece = vocabulary.merge(letters, np.repeat(np.arange(len(first)), lengths))
    size = np.bincount(piece, minlength=len(first))
    begin = np.concatenate(([0], np.cumsum(size)))[:-1]
    ids = tokens[_spread(begin[which], size[which])]
    total = np.concatenate(([0], np.cumsum(size[which])))
    return ids, total[np.searchsorted(starts, block.offsets)]


def read_vocabulary(docs: DataFrame, path: str) -> list[str]:
    """Lines of a rank file, which holds one line per token of the vocabulary."""
    return [r.value for r in docs.sparkSession.read.text(path).collect()]


def encode(docs: DataFrame, rank_file: str) -> DataFrame:
    """Adds ``tokens``, the ids of the whole text without special tokens. Null and empty texts give none."""
    shared = docs.sparkSession.sparkContext.broadcast(Vocabulary(read_vocabulary(docs, rank_file)))  # the vocabulary's size is fixed

    def ids(block: Block) -> Iterable[pa.Array]:
        tokens, bounds = encode_block(shared.value, block)
        yield pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(tokens, pa.int32()))

    return add_text_columns(docs, ids, [T.StructField("tokens", T.ArrayType(T.IntegerType(), False))])


def decode(docs: DataFrame, rank_file: str, checksums: bool = False) -> DataFrame:
    """Replaces ``tokens`` by ``decoded``, the bytes they stand for; null counts as no tokens.

    With ``checksums`` the bytes are summed up where they are made: ``n_tokens``,
    ``ids_sha256`` (of the ids as little-endian 32-bit integers) and
    ``decoded_sha256``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Vocabulary(read_vocabulary(docs, rank_file), merges=False))
    sums = [("n_tokens", T.LongType()), ("ids_sha256", T.StringType()), ("decoded_sha256", T.StringType())]
    fields = [T.StructField(*f) for f in (sums if checksums else [("decoded", T.BinaryType())])]
    kept = [f for f in docs.schema.fields if f.name not in {"tokens", *(f.name for f in fields)}]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        for batch in batches:
            made: list[list] = [[] for _ in fields]
            for ids in batch.column("tokens"):
                ids = ids.values.to_numpy().astype("<u4") if ids.is_valid else np.empty(0, "<u4")
                text = shared.value.decode(ids).tobytes()
                row = (len(ids), hashlib.sha256(ids.tobytes()).hexdigest(), hashlib.sha256(text).hexdigest()) if checksums else (text,)
                for column, value in zip(made, row):
                    column.append(value)
            columns = [batch.column(f.name) for f in kept] + [pa.array(m, t) for m, t in zip(made, types)]
            yield pa.RecordBatch.from_arrays(columns, [f.name for f in [*kept, *fields]])

    types = [pa.int64(), pa.string(), pa.string()] if checksums else [pa.binary()]
    return docs.mapInArrow(run, T.StructType([*kept, *fields]))
