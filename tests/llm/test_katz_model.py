"""Scores against a plain model, sums of probabilities, and accuracy on held-out text."""

from __future__ import annotations

import math
import random
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pytest

from sparkfold.llm import katz_model


def tokens(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lowered), "</s>"]


def held_out(key):
    return zlib.crc32(str(key).encode()) % 7 == 2


class PlainModel:
    def __init__(self, docs):
        self.words, self.pairs, self.histories = Counter(), Counter(), Counter()
        for key, text in docs:
            if not held_out(key):
                own = tokens(text)
                self.words.update(own)
                self.pairs.update(zip(["<s>", *own], own))
                self.histories.update(["<s>", *own[:-1]])
        self.total = sum(self.words.values())
        self.outcomes = self.total + len(self.words) + 1
        times = Counter(self.pairs.values())
        self.discount = katz_model.discounts([times[r] for r in range(1, 7)])

    def single(self, word):
        return (self.words[word] + 1) / self.outcomes

    def after(self, history, word):
        def seen(w):
            r = self.pairs[history, w]
            return (self.discount[r - 1] if r <= 5 else 1) * r / (self.histories[history] + 1)

        if self.pairs[history, word]:
            return seen(word)
        followers = [w for w in self.words if self.pairs[history, w]]
        return (1 - sum(map(seen, followers))) / (1 - sum(map(self.single, followers))) * self.single(word)


def made_up_documents(count=150):
    """Texts invented for the test from a small vocabulary with habits."""
    rng = random.Random(4)
    texts = []
    for _ in range(count):
        words = ["a"]
        for _ in range(rng.randint(0, 60)):
            words.append(chr(97 + (ord(words[-1][0].lower()) - 97 + rng.choice([1, 1, 1, 2, 5])) % 20) + rng.choice(["", "", "", "é", "X"]))
        texts.append(" ".join(words))
    return list(enumerate(texts + [None, "", " \n "]))


@pytest.mark.parametrize("per_table", [24 << 20, 1000])
def test_scores_equal_the_plain_model(spark, monkeypatch, per_table):
    monkeypatch.setattr(katz_model, "BYTES_PER_TABLE", per_table)
    docs = made_up_documents()
    model = PlainModel(docs)
    for history in ["<s>", "a", "b", "never"]:
        assert math.isclose(sum(model.after(history, w) for w in [*model.words, "unknown"]), 1)
    rows = {r.doc_id: r for r in katz_model.katz_scores(spark.createDataFrame(docs, "doc_id long, text string").repartition(3)).collect()}
    assert len(rows) == len(docs)
    better = 0
    for key, text in docs:
        own, r = tokens(text), rows[key]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held_out(key), len(own), sum(model.words[w] > 0 for w in own), model.total)
        assert math.isclose(r.base_score, sum(math.log10(model.single(w)) for w in own), rel_tol=1e-9)
        assert math.isclose(r.score, sum(math.log10(model.after(h, w)) for h, w in zip(["<s>", *own], own)), rel_tol=1e-9)
        better += r.held_out * (r.score - r.base_score)
    assert better > 0  # word order helps on text the model has not seen


def test_empty_table(spark):
    assert katz_model.katz_scores(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_a_table_takes_few_times_the_size_of_its_tokens():
    def peak(size):
        rng = np.random.default_rng(3)
        word, history = (rng.zipf(1.3, (2, size)) % 50_000).astype(np.uint64) << np.uint64(16)
        part = {"word": word, "history": history, "key": rng.integers(0, 2000, size), "held": (rng.random(size) < 0.1).astype(np.uint8)}
        tracemalloc.start()
        for _ in katz_model._look_up(part, 4, np.zeros(0, np.uint64), np.zeros(0, np.int64)):
            pass
        most = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        return most

    peak(1000)  # loads modules
    assert peak(200_000) < 90 * 200_000
