"""SentencePiece encoding and decoding of whole columns by a batched Viterbi search.

A text becomes words that start with their blank; no piece spans two of them. The
distinct words of a batch are searched once: words of equal length advance together,
position by position. The hashes of all substrings that end there are looked up among
the sorted hashes of the pieces, and the best piece whose left neighbour may stand
before it is stored as a backpointer.

The files hold byte-pair models, whose pieces merge in order of score. Which two pieces
may be neighbours follows from that order: they may not if merging would have joined
across them first. With these pairs ruled out the search has one path left, that of
the merges, so the ids are those of the SentencePiece library.

Characters without a piece become byte pieces. A null text stays null.
"""

from __future__ import annotations

import heapq
import os
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from sparkfold.llm import texts
from sparkfold.llm.rows import column
from sparkfold.llm.texts import BYTE_SYMBOLS, SpanHashes, mix, text_chunks
from sparkfold.tables import read_table

#: Lengths of substrings in the order they are tried. One piece at most fits, so common lengths go first.
SIZES = [3, 4, 2, 5, 6, 7, 8, 1, *range(9, 65)]
LONGEST_WORD = 64
#: Words that an encoder remembers, about 40 bytes each.
MOST_WORDS = 1_500_000
TEXT_BYTES = 2 << 20
NEVER = np.int64(1 << 40)
BLANK = "▁"


class Pieces:
    """The pieces of a model file, with what the search needs to know about each."""

    def __init__(self, path: str):
        model = SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        names = [model.id_to_piece(i) for i in range(size)]
        self.byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        normal = [i for i in range(size) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        self.bytes_of = [b"" if model.is_control(i) else names[i].replace(BLANK, " ").encode() for i in range(size)]
        for b, i in enumerate(self.byte_ids):
            self.bytes_of[i] = bytes([b])
        self.score = {names[i]: model.get_score(i) for i in normal}
        self.id = {names[i]: i for i in normal}
        ranked = sorted((i for i in normal if len(names[i]) > 1), key=lambda i: (-model.get_score(i), i))
        self.rank = np.full(size, -1, np.int64)
        self.rank[ranked] = np.arange(len(ranked))
        self.left, self.right = np.full(size, -1), np.full(size, -1)
        reached = []
        for i in normal:
            parts = self.merged(names[i], keep_last=True)
            if len(parts) == 2:
                self.left[i], self.right[i] = (self.id[p] for p in parts)
            if len(names[i]) == 1 or len(parts) == 2:
                reached.append(i)
        # raw sums of symbols times powers, from which the hash of two joined pieces follows
        powers, _ = texts._power_tables(256)
        self.length = np.array([len(b) for b in self.bytes_of])
        self.power = powers[self.length]
        self.data, self.place = np.frombuffer(b"".join(self.bytes_of), np.uint8), np.cumsum(self.length) - self.length
        self.raw = np.array([(BYTE_SYMBOLS[np.frombuffer(b, np.uint8)] * powers[: len(b)]).sum(dtype=np.uint64) for b in self.bytes_of])
        hashes = mix(self.raw[reached])
        order = np.argsort(hashes)
        self.keys, self.ids = hashes[order], np.array(reached)[order]
        self.longest = int(self.length[reached].max())
        self.answers = np.zeros(1 << 21, np.uint64)
        self.maybe = np.zeros(1 << 22, bool)  # a first look that most substrings fail
        self.maybe[(self.keys >> np.uint64(42)).astype(np.int64)] = True

    def merged(self, word: str, keep_last: bool = False) -> list[str]:
        """Characters merged step by step, best score first, leftmost of equals; ``keep_last``: all but a last merge into one."""
        parts = list(word)
        while len(parts) > 1:
            joined = [self.score.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
            at = int(np.argmax(joined)) if len(joined) > 1 else 0
            if joined[at] == -np.inf or (keep_last and len(parts) == 2):
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def merged_all(self, word: str) -> list[str]:
        """As ``merged``, for words of any length: a queue holds the neighbours that can merge, so time grows about in line with length."""
        parts, before, after = list(word), list(range(-1, len(word) - 1)), list(range(1, len(word) + 1))
        queue = []

        def offer(i: int) -> None:
            if i >= 0 and after[i] < len(parts):
                joined = parts[i] + parts[after[i]]
                if joined in self.score:
                    heapq.heappush(queue, (-self.score[joined], i, joined))

        for i in range(len(parts)):
            offer(i)
        while queue:
            _, i, joined = heapq.heappop(queue)
            j = after[i]
            if not parts[i] or j >= len(parts) or parts[i] + parts[j] != joined:
                continue  # one of the two has merged with another since
            parts[i], parts[j], after[i] = joined, "", after[j]
            if after[i] < len(parts):
                before[after[i]] = i
            offer(before[i])
            offer(i)
        return [part for part in parts if part]

    def encode_one(self, word: str) -> list[int]:
        """Ids of one word by plain merging."""
        ids = []
        for part in self.merged_all(word.replace(" ", BLANK)):
            ids += [self.id[part]] if part in self.id else self.byte_ids[list(part.encode())].tolist()
        return ids

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The piece of each hash, or -1."""
        out = np.full(len(hashes), -1)
        some = np.flatnonzero(self.maybe[(hashes >> np.uint64(42)).astype(np.int64)])
        place = np.minimum(np.searchsorted(self.keys, hashes[some]), len(self.keys) - 1)
        hit = self.keys[place] == hashes[some]
        out[some[hit]] = self.ids[place[hit]]
        return out

    def neighbours(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether merging leaves pieces a and b side by side. Answers are kept in a table of fixed size."""
        pair = (a.astype(np.uint64) << np.uint64(32)) | (b.astype(np.uint64) << np.uint64(1)) | np.uint64(1 << 63)
        slot = ((pair * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(43)).astype(np.int64)
        kept = self.answers[slot]
        good = (kept & np.uint64(1)).astype(bool)
        new = np.flatnonzero((kept | np.uint64(1)) != (pair | np.uint64(1)))
        if len(new):
            good[new] = self._neighbours(a[new], b[new])
            self.answers[slot[new]] = pair[new] | good[new].astype(np.uint64)
        return good

    def _neighbours(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Undo the merges of a and b, latest first, and look for one across that would have come before."""
        good = np.ones(len(a), bool)
        at, limit = np.arange(len(a)), np.full(len(a), NEVER)
        a, b = a.copy(), b.copy()
        while len(at):
            across = self.find(mix(self.raw[a] + self.raw[b] * self.power[a]))
            bad = (across >= 0) & (self.rank[across] < limit)
            good[at[bad]] = False
            open_ = ~bad & ((self.rank[a] >= 0) | (self.rank[b] >= 0))
            at, a, b = at[open_], a[open_], b[open_]
            undo_a = self.rank[a] > self.rank[b]
            limit = np.where(undo_a, self.rank[a], self.rank[b] + 1)
            a, b = np.where(undo_a, self.right[a], a), np.where(undo_a, b, self.left[b])
        return good


@cache
def pieces_of(path: str) -> Pieces:
    return Pieces(path)


def _search(pieces: Pieces, hashes: SpanHashes, begins_at: np.ndarray, start: np.ndarray, length: int) -> np.ndarray:
    """For words of one length, the last piece of the best segmentation up to each position; negative where a byte piece ends."""
    last = np.full((length + 1, len(start)), -1)
    for end in range(1, length + 1):
        open_ = np.flatnonzero(begins_at[start + end] | (end == length))
        for size in (s for s in SIZES if s <= min(end, pieces.longest)):
            open_ = open_[last[end, open_] == -1]
            row = open_[last[end - size, open_] != -1] if end > size else open_
            found = pieces.find(hashes.of(start[row] + end - size, start[row] + end))
            row, found = row[found >= 0], found[found >= 0]
            if end > size:
                before = last[end - size, row]
                fits = before < 0  # nothing merges across a byte piece
                fits[~fits] = pieces.neighbours(before[~fits], found[~fits])
                row, found = row[fits], found[fits]
            last[end, row] = found
        last[end, open_[last[end, open_] == -1]] = -2
    return last


def _walk_back(pieces: Pieces, data: np.ndarray, last: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids of the words in order, one word after the other, and how many each has."""
    at = np.full(len(start), len(last) - 1)
    rows, word, ids = np.arange(len(start)), [], []
    while len(rows):
        piece = last[at[rows], rows]
        single = piece < 0
        piece = np.where(single, pieces.byte_ids[data[start[rows] + at[rows] - 1]], piece)
        word.append(rows)
        ids.append(piece)
        at[rows] -= np.where(single, 1, pieces.length[piece])
        rows = rows[at[rows] > 0]
    word, ids = np.concatenate(word[::-1]), np.concatenate(ids[::-1])
    return ids[np.argsort(word, kind="stable")], np.bincount(word, minlength=len(start))


class Encoder:
    """Encodes batches of texts and remembers the words it has met, up to a bound."""

    def __init__(self, path: str):
        self.pieces = pieces_of(path)
        self._forget()

    def _forget(self) -> None:
        self.known, self.first, self.count = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.int32)

    def _learn(self, data: np.ndarray, hashes: SpanHashes, new: np.ndarray, start: np.ndarray, size: np.ndarray) -> None:
        begins_at = np.append((data & 0xC0) != 0x80, True)
        double = np.append(0, np.cumsum((data[1:] == 32) & (data[:-1] == 32)))
        odd = (double[start + size - 1] > double[start]) | (size > LONGEST_WORD)
        order, ids, count = [], [], []
        for length in np.unique(size[~odd]):
            group = np.flatnonzero(~odd & (size == length))
            found, n = _walk_back(self.pieces, data, _search(self.pieces, hashes, begins_at, start[group], int(length)), start[group])
            order.append(group)
            ids.append(found)
            count.append(n)
        for i in np.flatnonzero(odd):  # runs of blanks, whose pieces have equal scores, and very long words
            found = self.pieces.encode_one(data[start[i] : start[i] + size[i]].tobytes().decode())
            order.append([i])
            ids.append(found)
            count.append([len(found)])
        order, count = np.concatenate(order).astype(np.int64), np.concatenate(count).astype(np.int64)
        first = len(self.ids) + np.cumsum(count) - count
        self.ids = np.append(self.ids, np.concatenate(ids).astype(np.int32))
        known = np.append(self.known, new[order])
        sort = np.argsort(known, kind="stable")
        self.known, self.first, self.count = known[sort], np.append(self.first, first)[sort], np.append(self.count, count)[sort]

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the texts one after another, with n + 1 offsets."""
        sizes = np.diff(offsets)
        lead = offsets[:-1][sizes > 0]  # a text that is not empty gets a blank in front
        data = np.insert(data, lead, 32)
        offsets = np.append(0, np.cumsum(sizes + (sizes > 0)))
        blank = data == 32
        starts = blank.copy()
        starts[1:] &= ~blank[:-1]
        starts[offsets[:-1][sizes > 0]] = True
        start = np.flatnonzero(starts)
        if not len(start):
            return np.zeros(0, np.int32), np.zeros(len(offsets), np.int64)
        end = np.append(start[1:], len(data))
        hashes = SpanHashes(BYTE_SYMBOLS[data])
        words, at, which = np.unique(hashes.of(start, end), return_index=True, return_inverse=True)
        if len(self.known) > MOST_WORDS:
            self._forget()
        place = np.searchsorted(self.known, words)
        new = np.ones(len(words), bool)
        inside = place < len(self.known)
        new[inside] = self.known[place[inside]] != words[inside]
        if new.any():
            self._learn(data, hashes, words[new], start[at[new]], (end - start)[at[new]])
        place = np.searchsorted(self.known, words)[which]
        count = self.count[place]
        bounds = np.append(0, np.cumsum(count))
        ids = self.ids[np.repeat(self.first[place] - bounds[:-1], count) + np.arange(bounds[-1])]
        return ids, bounds[np.searchsorted(start, offsets)]


@cache
def encoder_of(path: str) -> Encoder:
    return Encoder(path)


def encoded(docs: DataFrame, model_file: str, text_column: str = "text", into: str = "piece_ids") -> DataFrame:
    """The rows with one more column, the ids of the text's pieces."""

    def encode(batches):
        for rows, data, offsets in text_chunks(batches, "text", TEXT_BYTES):
            ids, bounds = encoder_of(model_file).encode(data, offsets)
            lists = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids), mask=rows.column("text").is_null())
            yield pa.RecordBatch.from_arrays([rows.column("row"), lists], ["row", "ids"])

    packed = docs.select(F.struct(*[column(c) for c in docs.columns]).alias("row"), column(text_column).alias("text"))
    schema = packed.select("row", F.lit(None).cast("array<int>").alias("ids")).schema
    out = packed.mapInArrow(encode, schema)
    return out.select(*[F.col("row")[c].alias(c) for c in docs.columns], F.col("ids").alias(into))


def decode_ids(pieces: Pieces, ids: np.ndarray, bounds: np.ndarray) -> list[str]:
    """Texts of id sequences; the blank in front goes."""
    length = pieces.length[ids]
    at = np.append(0, np.cumsum(length))
    data = pieces.data[np.repeat(pieces.place[ids] - at[:-1], length) + np.arange(at[-1])]
    return [data[a + 1 : b].tobytes().decode("utf-8", "replace") if b > a and data[a] == 32 else data[a:b].tobytes().decode("utf-8", "replace") for a, b in zip(at[bounds[:-1]], at[bounds[1:]])]


def decoded(docs: DataFrame, model_file: str, ids_column: str = "piece_ids", into: str = "decoded") -> DataFrame:
    """The rows with one more column, the text that the ids stand for. Null ids give a null text."""

    def decode(batches):
        for batch in batches:
            lists = batch.column("ids")
            bounds = np.append(0, np.cumsum(pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False))).astype(np.int64)
            found = decode_ids(pieces_of(model_file), lists.flatten().to_numpy(), bounds)
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(found, pa.string(), mask=np.asarray(lists.is_null()))], ["row", "text"])

    packed = docs.select(F.struct(*[column(c) for c in docs.columns]).alias("row"), column(ids_column).cast("array<int>").alias("ids"))
    out = packed.mapInArrow(decode, packed.select("row", F.lit(None).cast("string").alias("text")).schema)
    return out.select(*[F.col("row")[c].alias(c) for c in docs.columns], F.col("text").alias(into))


def round_trips(docs: DataFrame, model_file: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id``, ``n_pieces``, ``piece_ids``, and whether they decode to the text again, in one pass.

    One Python worker a task holds the tables for both directions. A null text has null
    ids, which stand for it; rows that share an id are rows of their own.
    """

    def encode_and_decode(batches):
        for rows, data, offsets in text_chunks(batches, "text", TEXT_BYTES):
            encoder = encoder_of(model_file)
            ids, bounds = encoder.encode(data, offsets)
            empty = rows.column("text").is_null()
            lists = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids), mask=empty)
            found = pa.array(decode_ids(encoder.pieces, ids, bounds), pa.string())
            same = pc.equal(found, pc.fill_null(rows.column("text"), "").cast(pa.string()))
            count = pc.if_else(empty, -1, pa.array(np.diff(bounds).astype(np.int32)))
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), count.cast(pa.int32()), lists, same], ["doc_id", "n_pieces", "piece_ids", "round_trip"])

    own = docs.select(column(id_column).cast("long").alias("doc_id"), column(text_column).alias("text"))
    out = own.mapInArrow(encode_and_decode, "doc_id long, n_pieces int, piece_ids array<int>, round_trip boolean")
    return out.withColumn("n_pieces", F.nullif("n_pieces", F.lit(-1)))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of every document, and whether decoding them gives its text again; uses the files of ``TOKENIZER_DIR``."""
    return round_trips(read_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
