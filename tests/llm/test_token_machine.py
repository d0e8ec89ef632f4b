"""Counts of the compiled tokenizer against the library's own encoding."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from sparkfold.llm import token_machine as tm


@pytest.fixture(scope="module")
def path() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def machine(path):
    return tm.compiled_machine(path)


def _expected(path, texts):
    return [len(e.ids) for e in Tokenizer.from_file(path).encode_batch([t or "" for t in texts], add_special_tokens=False)]


def _counted(machine, texts):
    parts = [t.encode() for t in texts]
    offsets = np.concatenate([[0], np.cumsum([len(p) for p in parts])]).astype(np.int64)
    return machine.counts(np.frombuffer(b"".join(parts), np.uint8), offsets).tolist()


# Made-up fragments that meet at every kind of border between words.
FRAGMENTS = ["a", "the", "ing", "A", " ", "  ", "\n", "\t", "\r\n", "\x1c", "\x85", "　", "'", "'s", "'ll", "'re", "1", "²", "é", "ß", "ʼ", "中", "!", "...", "😀", "<|endoftext|>", "<|endof"]


def test_mixed_texts(machine, path):
    draw = random.Random(5)
    texts = ["".join(draw.choices(FRAGMENTS, k=draw.randint(0, 60))) for _ in range(3000)]
    assert _counted(machine, texts) == _expected(path, texts)


def test_words_of_any_letters_and_lengths(machine, path):
    draw = random.Random(6)
    texts = ["".join(draw.choices("abcdefghijklmnopqrstuvwxyzABC", k=draw.randint(0, 900))) for _ in range(300)]
    texts += [c * n + end for c in (" ", "\n", "a", "-", "中") for n in range(0, 600, 7) for end in ("", "x", " x")]
    assert _counted(machine, texts) == _expected(path, texts)


def test_every_character(machine, path):
    texts = ["a" + "".join(map(chr, range(start, start + 97))) for start in [*range(0, 0x3400, 97), *range(0xF900, 0x11000, 97), 0x1F600, 0xE0000]]
    assert _counted(machine, texts) == _expected(path, texts)


def test_compiling_anew(path, monkeypatch):
    monkeypatch.setattr(tm, "MOST_TRANSITIONS", 50)
    texts = ["one two three", "three two one", "two three"]
    fresh = tm.TokenMachine(path)
    assert [_counted(fresh, [t])[0] for t in texts] == _expected(path, texts)


def test_documents(spark, path):
    words = " ".join(f"Word{i} isn't, é{i}" for i in range(150_000))  # over 2 MB, with blanks to cut at
    texts = [None, "", words, "中文" * 400_000, "x <|endoftext|> y", *["a copy"] * 20]
    rows = [(None if i == 4 else i, t, i, "clash") for i, t in enumerate(texts)]
    got = tm.token_counts(spark.createDataFrame(rows, "doc_id long, text string, n_tokens int, n_bytes string"), path).collect()
    assert [tuple(r) for r in got] == [(r[0], len((t or "").encode()), n) for r, t, n in zip(rows, texts, _expected(path, texts))]


def test_empty_table(spark, path):
    assert tm.token_counts(spark.createDataFrame([], "doc_id long, text string"), path).collect() == []


def test_other_kinds_of_tokenizers_are_refused(path):
    with pytest.raises(ValueError):
        tm.TokenMachine(os.path.join(os.path.dirname(path), "word_bpe_49k.json"))
