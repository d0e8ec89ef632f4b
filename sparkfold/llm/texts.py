"""Texts as NumPy arrays: UTF-8 bytes, words and hashes of any span of them.

Arrow hands a task its texts as one buffer of UTF-8 bytes with offsets. The
helpers here keep that layout: a chunk is the bytes of some whole documents, a
word is a pair of positions in it, and the hash of any span comes from two
prefix sums. No Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once. The arrays of a chunk take about a hundred times its size.
CHUNK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit (a bijection)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


BYTE_SYMBOLS = mix(np.arange(1, 257, dtype=np.uint64))
#: The same with A-Z read as a-z.
LOWER_SYMBOLS = BYTE_SYMBOLS.copy()
LOWER_SYMBOLS[65:91] = BYTE_SYMBOLS[97:123]

#: Bytes that separate words: blank, tab, line feed, vertical tab, form feed, carriage return.
IS_SEPARATOR = np.zeros(256, bool)
IS_SEPARATOR[[32, 9, 10, 11, 12, 13]] = True


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, at least ``n`` of each."""
    if len(_powers[0]) < n:
        size = max(n, 1 << 16)
        for k, base in enumerate((_BASE, pow(_BASE, -1, 2**64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps, dtype=np.uint64)
    return _powers[0], _powers[1]


class SpanHashes:
    """64-bit hashes of spans of a symbol sequence; equal spans have equal hashes wherever they stand."""

    def __init__(self, symbols: np.ndarray):
        n = len(symbols)
        powers, self._inverse = _power_tables(n + 1)
        self._sums = np.zeros(n + 1, np.uint64)
        np.cumsum(symbols * powers[:n], out=self._sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._sums[end] - self._sums[start]) * self._inverse[start])

    def grams(self, k: int) -> np.ndarray:
        """The hash of the ``k`` symbols from each position on."""
        n = max(0, len(self._sums) - k)
        return mix((self._sums[k : k + n] - self._sums[:n]) * self._inverse[:n])


def text_chunks(batches: Iterable[pa.RecordBatch], column: str = "text", max_bytes: int = CHUNK_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Split batches into runs of whole documents of up to ``max_bytes`` (one document may exceed it).

    Gives the rows, the bytes of their texts in a row, and n + 1 offsets into
    them. A null text counts as empty.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        texts = batch.column(column)
        texts = texts.cast(pa.large_string()) if texts.type != pa.large_string() else texts
        if texts.null_count:
            texts = pc.fill_null(texts, "")
        _, where, data = texts.buffers()
        offsets = np.frombuffer(where, np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
        first = 0
        while first < len(texts):
            last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + max_bytes, "right")) - 1)
            yield batch.slice(first, last - first), data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
            first = last


class Words:
    """The words (runs of bytes other than white space) of a chunk of documents.

    ``start`` and ``end`` are byte positions, ``hashes`` one 64-bit value a word,
    ``offsets`` the n + 1 positions in the word list where documents begin.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, lower: bool = False):
        inside = ~IS_SEPARATOR[data]
        before = np.empty(len(inside), bool)
        before[1:] = inside[:-1]
        edges = offsets[:-1][offsets[:-1] < len(data)]
        before[edges] = False
        self.start = np.flatnonzero(inside & ~before)
        after = np.zeros(len(inside), bool)
        after[:-1] = inside[1:]
        after[edges[edges > 0] - 1] = False
        self.end = np.flatnonzero(inside & ~after) + 1
        self.hashes = SpanHashes((LOWER_SYMBOLS if lower else BYTE_SYMBOLS)[data]).of(self.start, self.end)
        self.offsets = np.searchsorted(self.start, offsets)

    def __len__(self) -> int:
        return len(self.start)


def owners(offsets: np.ndarray) -> np.ndarray:
    """The document number of each item, given n + 1 offsets."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
