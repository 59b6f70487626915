"""Words and hashes of whole Arrow batches of text.

Texts arrive in executors as Arrow batches. The functions here work on the
UTF-8 bytes of a block of texts at once, so no Python code runs per word.
Blocks hold about ``BLOCK_BYTES`` (a longer text is a block of its own), which
bounds the memory of a task whatever the size of its partition.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

BLOCK_BYTES = 1 << 19

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C17)
_PIECE = 64  # bytes that are hashed one after the other; longer spans hash the hashes of their pieces
_FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """Which of the 256 byte values lie in the inclusive ranges."""
    out = np.zeros(256, bool)
    for low, high in ranges:
        out[low : high + 1] = True
    return out


# Words between ASCII white space, and words of letters and digits (any character beyond ASCII counts as a letter).
NOT_SPACE = ~byte_set((0x09, 0x0D), (0x20, 0x20))
ALPHANUMERIC = byte_set((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the 64 output bits."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of the bytes from each start to its end."""
    size = ends - starts
    out = mix(size.astype(np.uint64) + _MULTIPLIER)
    long = np.flatnonzero(size > _PIECE)
    if len(long):
        pieces = -(-size[long] // _PIECE)
        last = np.cumsum(pieces)
        within = np.arange(last[-1]) - np.repeat(last - pieces, pieces)
        begin = np.repeat(starts[long], pieces) + within * _PIECE
        hashes = span_hashes(data, begin, np.minimum(begin + _PIECE, np.repeat(ends[long], pieces)))
        out[long] ^= span_hashes(hashes.view(np.uint8), 8 * (last - pieces), 8 * last)
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    eight = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))  # the eight bytes from each place on
    due = np.flatnonzero((size > 0) & (size <= _PIECE))
    for done in range(0, _PIECE, 8):
        due = due[size[due] > done]
        if not len(due):
            break
        left = np.minimum(size[due] - done, 8)
        out[due] = mix((out[due] ^ (eight[starts[due] + done] & _FIRST_BYTES[left])) * _MULTIPLIER)
    return out


@dataclass
class Words:
    """Words of a block: byte spans, the text each is in, and 64-bit hashes."""

    starts: np.ndarray
    ends: np.ndarray
    text: np.ndarray
    first: np.ndarray  # index of each text's first word, and the number of words at the end
    hashes: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Index of the first word and hash of all runs of ``size`` words within a text."""
        n = len(self.hashes) - size + 1
        if n <= 0:
            return np.empty(0, np.int64), np.empty(0, np.uint64)
        at = np.flatnonzero(self.text[:n] == self.text[size - 1 :])
        joined = self.hashes[at]
        for k in range(1, size):
            joined = mix(joined * _MULTIPLIER + self.hashes[at + k])
        return at, joined


class Block:
    """A run of texts as one array of bytes."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data, self.offsets = data, offsets

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @classmethod
    def of(cls, texts: list[str | None]) -> Block:
        encoded = [(text or "").encode() for text in texts]
        offsets = np.cumsum([0, *map(len, encoded)])
        return cls(np.frombuffer(b"".join(encoded), np.uint8), offsets)

    def hashes(self, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
        """Hash of each byte span; with ``lower``, A-Z count as a-z."""
        return span_hashes(_LOWER[self.data] if lower else self.data, starts, ends)

    def count(self, marked: np.ndarray) -> np.ndarray:
        """Marked bytes in each text."""
        total = np.concatenate(([0], np.cumsum(marked, dtype=np.int64)))
        return total[self.offsets[1:]] - total[self.offsets[:-1]]

    def words(self, letters: np.ndarray, lower: bool = False) -> Words:
        """Longest runs of the given byte values within each text."""
        inside = letters[self.data]
        border = np.zeros(len(inside) + 1, bool)
        border[self.offsets] = True
        before = np.concatenate(([False], inside[:-1])) if len(inside) else inside
        after = np.concatenate((inside[1:], [False])) if len(inside) else inside
        starts = np.flatnonzero(inside & (~before | border[:-1]))
        ends = np.flatnonzero(inside & (~after | border[1:])) + 1
        first = np.searchsorted(starts, self.offsets)
        text = np.repeat(np.arange(len(self)), np.diff(first))
        return Words(starts, ends, text, first, self.hashes(starts, ends, lower))


def blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, int, Block]]:
    """Cuts a string column into blocks of texts: first row, end row, block."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + block_bytes, "right")) - 1)
        yield row, end, Block(data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row])
        row = end


def add_text_columns(
    docs: DataFrame, compute: Callable[[Block], Iterable[pa.Array]], fields: list[T.StructField], drop_text: bool = False
) -> DataFrame:
    """Adds columns computed from blocks of the ``text`` column.

    ``compute`` gives one array per field, one value per text. A new column
    replaces an input column of the same name.
    """
    names = {f.name.lower() for f in fields} | ({"text"} if drop_text else set())
    kept = [f for f in docs.schema.fields if f.name.lower() not in names]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch.column(f.name) for f in kept]
            for start, end, block in blocks(batch.column("text")):
                made = list(compute(block))
                yield pa.RecordBatch.from_arrays(
                    [c.slice(start, end - start) for c in columns] + made, [f.name for f in [*kept, *fields]]
                )

    return docs.mapInArrow(run, T.StructType([*kept, *fields]))
