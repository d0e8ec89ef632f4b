"""Removal of repeated byte strings against a direct search for every window."""

from __future__ import annotations

import hashlib
import random
import tracemalloc

import numpy as np
import pytest

from sparkfold.llm import buckets, rows, suffix_dedup


def brute_force(docs, length):
    first = {}
    for key, text in sorted(docs):
        data = (text or "").encode()
        for p in range(len(data) - length + 1):
            first.setdefault(data[p : p + length], key)
    out = {}
    for key, text in docs:
        data = (text or "").encode()
        gone = [False] * len(data)
        for p in range(len(data) - length + 1):
            if first[data[p : p + length]] < key:
                gone[p : p + length] = [True] * length
        kept = bytes(b for b, g in zip(data, gone) if not g)
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out[key] = (len(data), sum(gone), runs, hashlib.sha256(kept).hexdigest())
    return out


def made_up_documents(seed, count=120):
    """Texts invented for the test: random words, shared passages, near copies, copies, odd ones."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 7)))
    passages = [" ".join(word() for _ in range(rng.randint(8, 40))) for _ in range(6)]
    texts = []
    for _ in range(count):
        kind = rng.random()
        if kind < 0.2 and texts:
            texts.append(rng.choice(texts))
        elif kind < 0.4 and texts:
            words = (rng.choice(texts) or "x").split(" ")
            for _ in range(3):
                words[rng.randrange(len(words))] = word()
            texts.append(" ".join(words))
        else:
            parts = [" ".join(word() for _ in range(rng.randint(0, 60))), rng.choice(passages), " ".join(word() for _ in range(5))]
            texts.append(" ".join(parts[: rng.randint(1, 3)]))
    texts += [None, "", "a" * 49, "a" * 50, "a" * 400, "ab" * 130, "a" * 51, "é" * 40]
    ids = rng.sample(range(10_000), len(texts))
    return list(zip(ids, texts))


@pytest.mark.parametrize("per_range", [24 << 20, 3000])
def test_report_equals_brute_force(spark, monkeypatch, per_range):
    monkeypatch.setattr(suffix_dedup, "BYTES_PER_RANGE", per_range)
    docs = made_up_documents(per_range)
    frame = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    got = {r.doc_id: tuple(r)[1:] for r in suffix_dedup.removal_report(frame).collect()}
    assert got == brute_force(docs, 50)


@pytest.mark.parametrize("per_range", [24 << 20, 500])
def test_passage_held_twice_by_one_document(spark, monkeypatch, per_range):
    monkeypatch.setattr(suffix_dedup, "BYTES_PER_RANGE", per_range)
    rng = random.Random(8)
    # texts made up for the test: the later document holds each passage twice, in the same surroundings
    some = lambda n: "".join(rng.choice("abcdefgh ") for _ in range(n))
    docs = []
    for i in range(40):
        passage, before, after = some(rng.randint(50, 120)), some(60), some(60)
        docs += [(2 * i, some(60) + passage + some(60)), (2 * i + 1, (before + passage + after) * 2)]
    frame = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    got = {r.doc_id: tuple(r)[1:] for r in suffix_dedup.removal_report(frame).collect()}
    assert got == brute_force(docs, 50)


def test_common_gram_is_dealt_over_ranges(spark, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "BYTES_PER_RANGE", 500)
    rng = random.Random(5)
    line = "this one line stands in every single document of the test, all of them"
    docs = [(i, f"{rng.random()} {line} {rng.random()}") for i in range(60)]
    frame = spark.createDataFrame(docs, "doc_id long, text string").repartition(4)
    got = {r.doc_id: tuple(r)[1:] for r in suffix_dedup.removal_report(frame).collect()}
    assert got == brute_force(docs, 50)


def test_cleaned_documents_keep_rows_and_columns(spark):
    text = "a passage that stands in two documents and is longer than fifty bytes"
    docs = [(1, text, "x", 1), (2, text + " é", None, 2), (None, None, "y", 3), (2, text + " é", None, 2)]
    frame = spark.createDataFrame(docs, "doc_id long, text string, key string, `a.b` int")
    out = suffix_dedup.remove_repeats(frame)
    assert out.columns == frame.columns
    assert sorted(map(tuple, out.collect()), key=str) == sorted([(1, text, "x", 1), (2, " é", None, 2), (2, " é", None, 2), (None, None, "y", 3)], key=str)


def test_empty_table(spark):
    frame = spark.createDataFrame([], "doc_id long, text string")
    assert suffix_dedup.removal_report(frame).count() == 0
    assert suffix_dedup.remove_repeats(frame).count() == 0


def test_different_texts_under_one_id_or_none(spark, monkeypatch):
    monkeypatch.setattr(rows, "MOST_BROADCAST", 1)  # more shared ids than may be broadcast
    passage = "a passage that stands in many documents and is longer than fifty bytes"
    table = [(1, passage), (5, "x"), (5, passage + " and much more text than that"), (5, passage + " and much more text than that"), (7, "y" * 9), (7, ""), (None, "z" + passage), (None, "short"), (None, None)]
    frame = spark.createDataFrame(table, "doc_id long, text string").repartition(3)
    report = suffix_dedup.removal_report(frame).collect()
    assert sorted((r.doc_id or 0, r.n_bytes) for r in report) == sorted((i or 0, len(t or "")) for i, t in table)
    kept = suffix_dedup.remove_repeats(frame).collect()
    assert len(kept) == len(table) and sum(passage in (r.text or "") for r in kept) in (1, 2)  # in one text or its copies
    assert {r.text for r in kept} >= {"x", "y" * 9, "", "short", None}


def test_windows_are_hashed_a_few_texts_at_a_time():
    rng = np.random.default_rng(5)
    texts = np.tile(rng.integers(0, 256, (20_000, 80), np.uint8), (3, 1)).view("V80").ravel()
    count = np.tile(rng.integers(1, 32, 20_000).astype(np.uint8), 3)
    tracemalloc.start()
    hashes = suffix_dedup._window_hashes(texts, count, 50)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    first, second, third = np.split(hashes, 3)
    assert len(hashes) == count.sum(dtype=int) and (first == second).all() and (first == third).all()
    assert len(np.unique(first)) == len(first)
    assert peak < 3 * hashes.nbytes + 60 * suffix_dedup.TEXT_BYTES
