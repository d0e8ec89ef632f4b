"""Groups of similar documents against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import pytest

from sparkfold.llm import jaccard_join


def brute_force(docs):
    sets = {}
    for key, text in docs:
        lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
        sets[key] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    root = {k: k for k in sets}

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    keys = sorted(sets)
    for i, a in enumerate(keys):
        for b in keys[i + 1 :]:
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {k: (len(sets[k]), find(k)) for k in keys}


def made_up_documents(seed, count=300):
    """Texts invented for the test: near copies at many distances, chains of them, short and odd texts."""
    rng = random.Random(seed)
    word = lambda: rng.choice("abcdefghijklmnop") + rng.choice("aeiouéÉ") + rng.choice("xyzXYZ")
    passage = [word() for _ in range(40)]
    texts = []
    while len(texts) < count:
        words = [word() for _ in range(rng.choice([1, 3, 4, 5, 6, 7, 9, 12, 20, 60, 130, 300]))]
        if rng.random() < 0.3:
            words += passage
        for _ in range(rng.choice([1, 2, 5, 12])):
            texts.append(" ".join(words))
            words = list(words)
            for _ in range(rng.randint(0, 1 + len(words) // 30)):
                words[rng.randrange(len(words))] = word()
            if rng.random() < 0.2:
                del words[rng.randrange(len(words)) :][:1]
                words = words or [word()]
    texts += [None, "", " ", "a a a a a a a a", "A a a a a a", "one", "ONE", "one two", texts[0]]
    ids = rng.sample(range(10_000), len(texts))
    return list(zip(ids, texts))


@pytest.mark.parametrize(("seed", "per_bucket", "small"), [(1, 24 << 20, 6), (2, 5000, 6), (3, 5000, 2)])
def test_groups_equal_brute_force(spark, monkeypatch, seed, per_bucket, small):
    monkeypatch.setattr(jaccard_join, "BYTES_PER_BUCKET", per_bucket)
    monkeypatch.setattr(jaccard_join, "SMALL_GROUP", small)
    docs = made_up_documents(seed)
    frame = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.similar_groups(frame).collect()}
    assert got == brute_force(docs)


def test_one_document_of_each_group_stays(spark):
    rows = [(3, "a b c d e f", 1), (2, "A B c d e f", 2), (5, None, 3), (6, "", 4), (2, "A B c d e f", 2), (None, "x y", 5)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, key int")
    assert sorted(map(tuple, jaccard_join.keep_one_of_each_group(frame).collect()), key=str) == sorted([rows[1], rows[2], rows[3], rows[5]], key=str)


def test_different_texts_without_an_id_or_with_a_shared_one_stay(spark):
    text = lambda name: " ".join(f"{name}{k}" for k in range(30))
    rows = [(None, text("a")), (None, text("b")), (7, text("c")), (7, text("d")), (3, text("d")), (9, text("c"))]
    frame = spark.createDataFrame(rows + rows[:3], "doc_id long, text string")
    kept = sorted(map(tuple, jaccard_join.keep_one_of_each_group(frame).collect()), key=str)
    assert kept == sorted([rows[0], rows[1], rows[2], rows[4]], key=str)


def test_empty_table(spark):
    assert jaccard_join.similar_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0
