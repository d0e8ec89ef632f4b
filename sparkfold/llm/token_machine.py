"""Token counts of texts from a compiled tokenizer, without encoding anything.

A byte-pair tokenizer is compiled into a deterministic transducer over bytes. Its state
says which tokens may still be growing at the end of what was read; its transitions
carry how many tokens the text up to there has more (or fewer) than before, so the sum
along a text is its number of tokens. Transitions are worked out the first time a text
needs them.

Texts are read in parallel chunks of equal length, one byte of every chunk at a time. A
chunk stands for a map from the state before it to the state after it. Where a new word
begins inside a chunk, the map is constant from there on; a running maximum over the
chunks composes these maps, which gives each chunk its true first state. Only the bytes
before a chunk's first word are read again with it.

Words are split as the tokenizer file says, by its own classes of characters, and special
tokens in a text count as one. A null or empty text has no tokens, repeated rows are
counted one by one, and other columns are ignored.
"""

from __future__ import annotations

import json
import math
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sparkfold.llm.rows import column
from sparkfold.llm.texts import CHUNK_BYTES, text_chunks
from sparkfold.tables import read_table

#: Tokens that a text of a training sequence may have.
TOKEN_LIMIT = 1024

#: Bytes of a chunk that is read in step with the others.
CHUNK_STEPS = 256

#: Transitions after which a task compiles anew, so that odd texts don't fill its memory.
MOST_TRANSITIONS = 1 << 19

COUNTS = "doc_id long, n_bytes long, n_tokens long"

LETTER, NUMBER, OTHER, SPACE, BLANK, UNKNOWN = range(6)  # BLANK: " ", SPACE: any other white space
SUFFIXES = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")  # after an apostrophe they are a word


def byte_symbols() -> dict[str, int]:
    """The characters that stand for bytes in the file: visible ones for themselves, the rest from 256 on."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Splitter:
    """Finds where words begin, with the character classes of the tokenizer's own splitter."""

    def __init__(self, tokenizer: Tokenizer):
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        self._classes = np.full(0x110000, UNKNOWN, np.uint8)
        self.classes_of(np.arange(128))

    def classes_of(self, points: np.ndarray) -> np.ndarray:
        found = self._classes[points]
        for point in np.unique(points[found == UNKNOWN]).tolist():
            # a character joins one of its own class into one word
            together = [len(self._split(first + chr(point))) == 1 for first in "a1!\n"]
            self._classes[point] = BLANK if point == 32 else together.index(True)
        return self._classes[points] if (found == UNKNOWN).any() else found

    def begins(self, data: np.ndarray, edges: np.ndarray) -> np.ndarray:
        """Whether a word begins at each byte; ``edges`` are the positions where texts begin."""
        lead = np.flatnonzero((data & 0xC0) != 0x80)
        points = data[lead].astype(np.int32)
        wide = np.flatnonzero(points >= 0xC0)
        if len(wide):
            at, first = lead[wide], points[wide]
            rest = [data[np.minimum(at + k, len(data) - 1)].astype(np.int32) & 0x3F for k in (1, 2, 3)]
            two, three = (first & 0x1F) << 6 | rest[0], (first & 0x0F) << 12 | rest[0] << 6 | rest[1]
            four = (first & 0x07) << 18 | rest[0] << 12 | rest[1] << 6 | rest[2]
            points[wide] = np.where(first < 0xE0, two, np.where(first < 0xF0, three, four))
        kind = self.classes_of(points)

        n = len(lead)
        first = np.zeros(n + 1, bool)
        first[np.searchsorted(lead, edges)] = True
        first[n] = True
        before = np.concatenate([[OTHER], kind[:-1]]).astype(np.uint8)
        white, white_before = kind >= SPACE, before >= SPACE
        more = np.append(~white[1:], False) & ~first[1:]  # a word follows in the same text
        starts = np.where(white, ~white_before | more, (before != kind) & (before != BLANK)) | first[:n]

        quotes = np.flatnonzero((points == 39) & starts)
        for suffix in SUFFIXES:
            held = quotes[quotes + len(suffix) < n]
            for k, byte in enumerate(suffix, 1):
                held = held[(points[held + k] == byte) & ~first[held + k]]
            starts[held + 1] = False
            after = held + len(suffix) + 1
            starts[after[after < n]] |= ~white[after[after < n]]
        out = np.zeros(len(data), bool)
        out[lead] = starts
        return out


class TokenMachine:
    """The transducer of a byte-level byte-pair tokenizer file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model, split = spec["model"], spec["pre_tokenizer"]
        plain = not any(model.get(k) for k in ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"))
        if model["type"] != "BPE" or split["type"] != "ByteLevel" or not split["use_regex"] or split["add_prefix_space"] or spec["normalizer"] or not plain:
            raise ValueError(f"{path} is no plain byte-level byte-pair tokenizer")
        special = [t["content"].encode() for t in spec["added_tokens"]]
        if any(t[k] for t in spec["added_tokens"] for k in ("single_word", "lstrip", "rstrip")) or any(b" " in t for t in special):
            raise ValueError(f"{path} has special tokens that take in what stands beside them")
        self.special = re.compile(b"|".join(re.escape(t) for t in sorted(special, key=len, reverse=True))) if special else None
        self.splitter = Splitter(Tokenizer.from_file(path))

        symbols = byte_symbols()
        ids = model["vocab"]
        self._ranks: dict[tuple[int, int], int] = {}
        self._made = {ids[c]: -1 for c in symbols if c in ids}  # the merge that makes a token; bytes are there from the start
        self._halves: dict[int, tuple[int, int]] = {}
        for rank, (left, right) in enumerate(model["merges"]):
            pair, token = (ids[left], ids[right]), ids[left + right]
            if token in self._made or not all(p in self._made for p in pair):
                raise ValueError(f"{path} makes a token in several ways or before its parts")
            self._ranks[pair], self._made[token], self._halves[token] = rank, rank, pair

        self._nodes: dict[int, int] = {}  # the tree of all tokens: node * 256 + byte -> node
        self._token_at = [-1]
        self._grows = [True]
        for text, token in ids.items():
            if token in self._halves and not self._apart(*self._halves[token], self._made[token]):
                continue  # other merges always come first
            node = 0
            for byte in map(symbols.__getitem__, text):
                self._grows[node] = True
                key = node << 8 | byte
                node = self._nodes.setdefault(key, len(self._token_at))
                if node == len(self._token_at):
                    self._token_at.append(-1)
                    self._grows.append(False)
            self._token_at[node] = token
        self._allowed: dict[tuple[int, int], bool] = {}
        self._forget()

    def _apart(self, left: int, right: int, until: float = math.inf) -> bool:
        """Whether no merge before ``until`` reaches over the border between two neighbouring tokens.

        Merges are undone from the last to the first. At each time the parts that touch
        would merge if their rank came before the merges that used them up.
        """
        left_until = right_until = until
        while True:
            rank = self._ranks.get((left, right))
            if rank is not None and rank < left_until and rank <= right_until:  # of equal merges the left one comes first
                return False
            if self._made[left] < 0 and self._made[right] < 0:
                return True
            if self._made[left] > self._made[right]:
                left_until, left = self._made[left], self._halves[left][1]
            else:
                right_until, right = self._made[right], self._halves[right][0]

    def _forget(self) -> None:
        """Start with two states: 0 before a word, 1 in the rest of a word that began elsewhere."""
        self._states = [((0, -1, 0),), ()]
        self._numbers = {state: number for number, state in enumerate(self._states)}
        self._moves: dict[int, tuple[int, int]] = {}
        self._used = 0
        self._resize(1 << 14)

    def _resize(self, slots: int) -> None:
        self._keys = np.full(slots, -1, np.int64)
        self._next = np.zeros(slots, np.int32)
        self._gain = np.zeros(slots, np.int8)

    def _compiled(self, state: int, byte: int) -> tuple[int, int]:
        """The state after a byte and the tokens gained.

        A state lists the tokens that may be growing: their node in the tree, the token
        before them, and the tokens up to there compared with now. Of the tokens that end
        here, exactly one stays apart from the token before it.
        """
        if not self._states[state]:
            return state, 0
        grown, last, gain = [], -1, 0
        for node, left, count in self._states[state]:
            node = self._nodes.get(node << 8 | byte, -1)
            if node < 0:
                continue
            token = self._token_at[node]
            if last < 0 <= token:
                pair = (left, token)
                allowed = left < 0 or self._allowed.get(pair)
                if allowed is None:
                    allowed = self._allowed[pair] = self._apart(left, token)
                if allowed:
                    last, gain = token, count + 1
            if self._grows[node]:
                grown.append((node, left, count))
        after = (*((node, left, count - gain) for node, left, count in grown), (0, last, 0))
        number = self._numbers.setdefault(after, len(self._states))
        if number == len(self._states):
            self._states.append(after)
        return number, gain

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        """Where each key stands in the table, or the free place for it."""
        mask = len(self._keys) - 1
        slots = ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)).astype(np.int64) & mask
        held = self._keys[slots]
        lost = np.flatnonzero((held != keys) & (held >= 0))
        while len(lost):
            slots[lost] = (slots[lost] + 1) & mask
            held = self._keys[slots[lost]]
            lost = lost[(held != keys[lost]) & (held >= 0)]
        return slots

    def _insert(self, keys: np.ndarray, after: np.ndarray, gains: np.ndarray) -> None:
        if 2 * (self._used + len(keys)) > len(self._keys):
            old = self._keys >= 0
            keys, after, gains = (np.concatenate(p) for p in ((self._keys[old], keys), (self._next[old], after), (self._gain[old], gains)))
            self._resize(1 << int(4 * len(keys)).bit_length())
            self._used = 0
        self._used += len(keys)
        while len(keys):  # of keys that want the same place, one takes it and the others look on
            slots = self._slots(keys)
            _, one = np.unique(slots, return_index=True)
            self._keys[slots[one]], self._next[slots[one]], self._gain[slots[one]] = keys[one], after[one], gains[one]
            keys, after, gains = (np.delete(p, one) for p in (keys, after, gains))

    def step(self, states: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Read one byte in each state."""
        keys = states.astype(np.int64) << 8 | data
        slots = self._slots(keys)
        new = self._keys[slots] != keys
        if new.any():
            unseen = np.unique(keys[new])
            made = np.array([self._compiled(key >> 8, key & 255) for key in unseen.tolist()])
            self._insert(unseen, made[:, 0].astype(np.int32), made[:, 1].astype(np.int8))
            slots = self._slots(keys)
        return self._next[slots], self._gain[slots]

    def gains(self, data: np.ndarray, edges: np.ndarray) -> np.ndarray:
        """The tokens that each byte adds to its text (negative where tokens grow together)."""
        if not len(data):
            return np.zeros(0, np.int8)
        if self._used > MOST_TRANSITIONS:
            self._forget()
            self._allowed.clear()
        begins = self.splitter.begins(data, edges)
        chunks = -(-len(data) // CHUNK_STEPS)
        padding = chunks * CHUNK_STEPS - len(data)
        bytes_at = np.ascontiguousarray(np.pad(data, (0, padding)).reshape(chunks, CHUNK_STEPS).T)
        begins_at = np.ascontiguousarray(np.pad(begins, (0, padding), constant_values=True).reshape(chunks, CHUNK_STEPS).T)
        gains = np.empty(bytes_at.shape, np.int8)
        states = np.ones(chunks, np.int32)
        for k in range(CHUNK_STEPS):
            states[begins_at[k]] = 0
            states, gains[k] = self.step(states, bytes_at[k])

        # A chunk in which a word begins leads to one state whatever came before it. Composed from
        # left to right, the maps give each chunk the state of the nearest such chunk before it.
        head = np.where(begins_at.any(axis=0), begins_at.argmax(axis=0), CHUNK_STEPS)
        nearest = np.maximum.accumulate(np.where(head < CHUNK_STEPS, np.arange(chunks), 0))
        states = states[nearest]
        for chunk in np.flatnonzero(head == CHUNK_STEPS).tolist():  # the middle of a word longer than a chunk
            states[chunk] = self._read_on(int(states[chunk - 1]), bytes_at[:, chunk], gains[:, chunk])
        late = np.flatnonzero((head > 0) & (head < CHUNK_STEPS))
        current = states[late - 1]
        for k in range(int(head[late].max(initial=0))):
            current, gains[k, late] = self.step(current, bytes_at[k, late])
            more = head[late] > k + 1
            late, current = late[more], current[more]
        return gains.T.ravel()[: len(data)]

    def _read_on(self, state: int, data: np.ndarray, gains: np.ndarray) -> int:
        """Read bytes one after another from a state, set their gains, and return the last state."""
        for k, byte in enumerate(data.tolist()):
            move = self._moves.get(state << 8 | byte)
            if move is None:
                move = self._moves[state << 8 | byte] = self._compiled(state, byte)
            state, gains[k] = move
        return state

    def counts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Tokens of each text of a chunk of texts."""
        found = np.zeros(len(data) + 1, np.int64)
        edges = offsets
        spans = []
        if self.special:
            owner_end = offsets[1:]
            for match in self.special.finditer(data.tobytes()):
                if match.end() <= owner_end[np.searchsorted(owner_end, match.start(), "right")]:  # else it runs over two texts
                    spans.append(match.span())
            edges = np.unique(np.concatenate([offsets, np.array(spans, np.int64).ravel()]))
        found[1:] = self.gains(data, edges[edges < len(data)])
        for start, end in spans:
            found[start + 1 : end + 1] = 0
            found[start + 1] = 1
        return np.diff(np.cumsum(found)[offsets])


def bounded_slices(data: np.ndarray, offsets: np.ndarray, size: int = CHUNK_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Cut a text longer than ``size`` where a blank stands between two visible ASCII characters.

    No tokenizer of this kind joins what stands on both sides of such a place, so the counts
    of the slices add up. Chunks of several texts stay whole.
    """
    if len(data) <= size or len(offsets) != 2:
        yield data, offsets
        return
    start = 0
    while start < len(data):
        end, reach = min(start + size, len(data)), size
        while end < len(data):
            last = data[start:end]
            cuts = np.flatnonzero((last[1:-1] == 32) & (last[:-2] > 32) & (last[:-2] < 127) & (last[2:] > 32) & (last[2:] < 127))
            if len(cuts):
                end = start + int(cuts[-1]) + 1
                break
            reach *= 2
            end = min(start + reach, len(data))
        yield data[start:end], np.array([0, end - start])
        start = end


@lru_cache(maxsize=1)
def compiled_machine(path: str) -> TokenMachine:
    """The machine of a file, kept by a Python worker for its next tasks."""
    return TokenMachine(path)


def token_counts(docs: DataFrame, tokenizer_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id``, ``n_bytes`` and ``n_tokens`` of every text. Every worker must be able to read the tokenizer file."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = compiled_machine(tokenizer_path)
        for rows, data, offsets in text_chunks(batches):
            tokens = np.zeros(rows.num_rows, np.int64)
            for part, edges in bounded_slices(data, offsets):
                tokens += machine.counts(part, edges)
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(np.diff(offsets)), pa.array(tokens)], ["doc_id", "n_bytes", "n_tokens"])

    own = docs.select(column(id_column).cast("long").alias("doc_id"), column(text_column).alias("text"))
    return own.mapInArrow(count, COUNTS)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all documents, and whether they exceed a training sequence, with the tokenizer file of ``TOKENIZER_DIR``."""
    counts = token_counts(read_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
