"""Removal of repeated word sequences against a direct count of every window."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import pytest

from sparkfold.llm import suffix_trees


def brute_force(docs, length):
    words = {key: re.findall(r"[^\x20\x09-\x0D]+", text or "") for key, text in docs}
    places = Counter(tuple(w[p : p + length]) for w in words.values() for p in range(len(w) - length + 1))
    out = {}
    for key, w in words.items():
        gone = [False] * len(w)
        for p in range(len(w) - length + 1):
            if places[tuple(w[p : p + length])] > 1:
                gone[p : p + length] = [True] * length
        kept = " ".join(x for x, g in zip(w, gone) if not g)
        out[key] = (len(w), sum(gone), hashlib.sha256(kept.encode()).hexdigest(), kept)
    return out


def made_up_documents(seed, count=100):
    """Texts invented for the test: shared passages, near copies, loops, odd white space."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcé ") for _ in range(rng.randint(1, 3)))
    passages = [[word() for _ in range(rng.randint(20, 90))] for _ in range(5)]
    texts = []
    for _ in range(count):
        words = [word() for _ in range(rng.randint(0, 80))] + rng.choice(passages) + [word() for _ in range(9)]
        if texts and rng.random() < 0.4:
            words = (rng.choice(texts) or "").split(" ")
            words[rng.randrange(len(words))] = word()
        texts.append(rng.choice([" ", "\n", "\t "]).join(words))
    texts += [None, "", " \n", "x", "x " * 34, "y " * 36, " z" * 300, "p q " * 60, texts[0], texts[0]]
    return list(enumerate(texts))


@pytest.mark.parametrize("per_group", [32 << 20, 2000])
def test_report_equals_brute_force(spark, monkeypatch, per_group):
    monkeypatch.setattr(suffix_trees, "BYTES_PER_GROUP", per_group)
    docs = made_up_documents(per_group)
    frame = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    got = {r.doc_id: tuple(r)[1:] for r in suffix_trees.removal_report(frame).collect()}
    assert got == brute_force(docs, 35)


def test_empty_table(spark):
    assert suffix_trees.removal_report(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_different_texts_under_one_id_or_none(spark):
    passage = " ".join(f"w{i}" for i in range(40))
    table = [(None, passage), (None, "a b"), (3, "c " + passage + " d"), (3, "e f g"), (3, None), (4, "h")]
    found = suffix_trees.removal_report(spark.createDataFrame(table, "doc_id long, text string").repartition(2)).collect()
    left = sorted((r.doc_id or 0, r.n_words, r.n_removed, r.kept_text) for r in found)
    assert left == [(0, 2, 0, "a b"), (0, 40, 40, ""), (3, 0, 0, ""), (3, 3, 0, "e f g"), (3, 42, 40, "c d"), (4, 1, 0, "h")]
