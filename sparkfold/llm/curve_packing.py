"""Token sequences packed from neighbouring documents along a Hilbert curve.

Each document's tokens are hashed to directions in a space of three dimensions. Their
mean, seen from the mean of a sample of documents, gives the direction in which the
document lies, whatever its length; documents of like content lie near each other. A Hilbert
curve through that space puts them in a row. Ranges of the curve, cut by splitters of
a sample, are packed side by side: each document goes where the one before it ended,
cut where a sequence is full. The rest of a range is cut into sequences whose lengths
are powers of two, so nothing is padded.

A null text is an empty document: only its end token. Rows that share an id are
packed as documents of their own.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from sparkfold.llm import buckets
from sparkfold.llm.rows import keyed
from sparkfold.llm.texts import mix
from sparkfold.llm.token_machine import byte_symbols
from sparkfold.tables import read_table

SEQUENCE = 1024
BYTES_PER_RANGE = 16 << 20
END_TOKEN = 0
CURVE_BITS = 10

#: How byte-level BPE of this vocabulary splits a text before it merges bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


#: White space in a row that the fast encoder's pattern can't take.
LONG_SPACE = 1 << 16


class ByteTokenizer:
    """The ids of a byte-level tokenizer file, found by a faster encoder of the same vocabulary.

    Special tokens in a text get their own ids, as in the tokenizer's library. Texts with
    very long runs of white space are left to that library.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        symbols = byte_symbols()
        ranks = {bytes(map(symbols.__getitem__, token)): number for token, number in spec["model"]["vocab"].items()}
        special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self._fast = tiktoken.Encoding("byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)
        self._library = Tokenizer.from_file(path)
        self._long_space = re.compile(r"\s{%d}" % LONG_SPACE)
        self.size = self._fast.n_vocab

    def ids(self, text: str) -> list[int]:
        if len(text) >= LONG_SPACE and self._long_space.search(text):
            return self._library.encode(text, add_special_tokens=False).ids
        return self._fast.encode(text, allowed_special="all")


@cache
def byte_tokenizer(path: str) -> ByteTokenizer:
    return ByteTokenizer(path)


def hilbert_index(points: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of points with integer coordinates below 2**bits (after Skilling, 2004)."""
    x = points.astype(np.int64).T.copy()
    n = len(x)
    for shift in range(bits - 1, 0, -1):
        bit, below = 1 << shift, (1 << shift) - 1
        for i in range(n):
            high = (x[i] & bit) != 0
            swap = np.where(high, 0, (x[0] ^ x[i]) & below)
            x[0] ^= np.where(high, below, swap)
            x[i] ^= swap
    for i in range(1, n):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    for shift in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] & (1 << shift), (1 << shift) - 1, 0)
    x ^= turn
    index = np.zeros_like(turn)
    for shift in range(bits - 1, -1, -1):
        for i in range(n):
            index = (index << 1) | ((x[i] >> shift) & 1)
    return index


@cache
def _directions(tokens: int) -> np.ndarray:
    drawn = mix(np.arange(tokens * 3, dtype=np.uint64) + np.uint64(99)).reshape(tokens, 3)
    return (drawn >> np.uint64(11)).astype(np.float32) / np.float32(2**52) - np.float32(1)


def _means(ids: np.ndarray, offsets: np.ndarray, vocabulary: int) -> np.ndarray:
    """The mean direction of each document's tokens."""
    sums = np.stack([np.add.reduceat(_directions(vocabulary)[:, d][ids], offsets[:-1], dtype=np.float64) for d in range(3)], axis=1)
    return sums / np.diff(offsets)[:, None]


def curve_places(means: np.ndarray, centre: np.ndarray) -> np.ndarray:
    """Where each document lies on the curve: by the direction of its mean from the centre."""
    away = means - centre
    away /= np.maximum(np.linalg.norm(away, axis=1), 1e-12)[:, None]
    cells = np.clip((away + 1) * (1 << (CURVE_BITS - 1)), 0, (1 << CURVE_BITS) - 1)
    return hilbert_index(cells, CURVE_BITS)


def _tokenized(batches: Iterable[pa.RecordBatch], path: str) -> Iterator[tuple[np.ndarray, list[np.ndarray], np.ndarray]]:
    tokenizer = byte_tokenizer(path)
    kind = _id_type(path)
    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            rows = batch.slice(at, 256)
            ids = [np.array(tokenizer.ids(text or "") + [END_TOKEN], kind) for text in rows.column("text").to_pylist()]
            offsets = np.append(0, np.cumsum([len(x) for x in ids]))
            yield rows.column("key").to_numpy(), ids, _means(np.concatenate(ids), offsets, tokenizer.size)


def _id_type(path: str) -> type:
    return np.uint16 if byte_tokenizer(path).size <= 1 << 16 else np.uint32


def _cut(pieces: list[tuple[int, int, int, np.ndarray]], lengths: Iterable[int], sequence: int) -> Iterator[tuple]:
    """Lay pieces (document, its tokens, start, ids) into sequences of the given lengths."""
    lengths = iter(lengths)
    room, offset = next(lengths), 0
    for key, total, start, ids in pieces:
        while len(ids):
            if offset == room:
                room, offset, sequence = next(lengths), 0, sequence + 1
            part = ids[: room - offset]
            yield key, start, len(part), zlib.crc32(part.astype("<u4")), total, sequence, offset
            ids, start, offset = ids[len(part) :], start + len(part), offset + len(part)


def _pack(batches: Iterable[pa.RecordBatch], kind: type, length: int) -> Iterator[pa.RecordBatch]:
    """Pack documents in the order they come; a new range starts new sequences."""
    names = [c.split()[0] for c in PIECES.split(", ")]
    held, size, current, sequence = [], 0, None, 0

    def laid(last: bool) -> Iterator[tuple]:
        nonlocal held, size, sequence
        whole = size // length
        if whole:
            cut, done = [], 0
            rest = []
            for key, total, start, ids in held:
                take = min(len(ids), whole * length - done)
                if take:
                    cut.append((key, total, start, ids[:take]))
                if take < len(ids):
                    rest.append((key, total, start + take, ids[take:]))
                done += take
            yield from _cut(cut, [length] * whole, sequence)
            held, size, sequence = rest, size - whole * length, sequence + whole
        if last and size:
            parts = [1 << b for b in range(size.bit_length() - 1, -1, -1) if size >> b & 1]
            yield from _cut(held, parts, sequence)
            held, size = [], 0

    def batch(rows: Iterable[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows)) or [[]] * len(names)
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

    for rows in batches:
        out = []
        for bucket, key, ids in zip(*(rows.column(c).to_pylist() for c in ("bucket", "key", "ids"))):
            if bucket != current:
                out += laid(True)
                current, sequence = bucket, bucket << 40
            ids = np.frombuffer(ids, kind)
            held.append((key, len(ids), 0, ids))
            size += len(ids)
            if size >= 64 * length:
                out += laid(False)
        yield batch(out)
    yield batch(laid(True))


def packed_pieces(docs: DataFrame, tokenizer_file: str, length: int = SEQUENCE, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Pieces of documents in sequences of up to ``length`` tokens, one row each.

    ``start`` counts the document's tokens before the piece, ``offset`` those of the
    sequence before it; ``ids_crc32`` is over the ids as little-endian 32-bit numbers.
    """
    texts = keyed(docs, id_column, text_column).select("key", "text")
    total = buckets.text_bytes(texts)
    ranges = buckets.bucket_count(total, BYTES_PER_RANGE)

    def means(batches):
        for _, _, mean in _tokenized(batches, tokenizer_file):
            yield pa.RecordBatch.from_arrays(list(map(pa.array, mean.T)), ["x", "y", "z"])

    # The sample only places the centre and the splitters; every document is packed.
    share = min(1.0, buckets.SAMPLE_BYTES / 4 / max(total, 1))
    sampled = texts.sample(share, seed=7).mapInArrow(means, "x double, y double, z double").toArrow()
    sampled = np.stack([c.to_numpy() for c in sampled.columns], axis=1)
    centre = sampled.mean(axis=0) if len(sampled) else np.zeros(3)
    values = np.sort(curve_places(sampled, centre))
    splitters = values[(np.arange(1, ranges) * len(values)) // ranges] if len(values) else np.zeros(0, np.int64)

    def tokens(batches):
        for key, ids, mean in _tokenized(batches, tokenizer_file):
            place = curve_places(mean, centre)
            # documents at one place on the curve may lie on either side of a splitter there
            low, high = np.searchsorted(splitters, place, "left"), np.searchsorted(splitters, place, "right")
            bucket = low + (mix(key.view(np.uint64)) >> np.uint64(8)).astype(np.int64) % (high - low + 1)
            yield pa.RecordBatch.from_pydict({"bucket": bucket, "place": place, "key": key, "ids": pa.array([x.tobytes() for x in ids], pa.binary())})

    kind = _id_type(tokenizer_file)
    dealt = texts.mapInArrow(tokens, "bucket long, place long, key long, ids binary").repartition(ranges, "bucket")
    return dealt.sortWithinPartitions("bucket", "place", "key", "ids").mapInArrow(lambda batches: _pack(batches, kind, length), PIECES)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents as pieces of 1,024-token sequences, with the tokenizer file of ``TOKENIZER_DIR``."""
    return packed_pieces(read_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
