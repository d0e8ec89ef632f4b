"""Searches over a stored index equal scores computed by hand."""

from __future__ import annotations

import math

from sparkfold.operators.search import search, write_index


def test_scores_ties_and_empty_documents(spark, tmp_path):
    docs = {1: "red fox red".split(), 2: "red hen".split(), 3: "hen red".split(), 4: [], 5: None, 6: "blue owl sat".split()}
    path = str(tmp_path / "index")
    for _ in range(2):  # a second index takes the place of the first
        write_index(spark.createDataFrame(list(docs.items()), "key long, words array<string>"), path, "key", "words")
    got = [tuple(r) for r in search(spark, path, ["Red hen", "unseen", "owl owl"], top=2).orderBy("query", "rank").collect()]
    mean = sum(len(d or []) for d in docs.values()) / len(docs)

    def score(words, doc):
        df = lambda w: sum(w in (d or []) for d in docs.values())
        return round(sum(math.log(1 + (6 - df(w) + 0.5) / (df(w) + 0.5)) * 2.2 * doc.count(w) / (doc.count(w) + 1.2 * (0.25 + 0.75 * len(doc) / mean)) for w in words), 6)

    assert got == [("Red hen", 1, 2, score(["red", "hen"], docs[2])), ("Red hen", 2, 3, score(["red", "hen"], docs[3])), ("owl owl", 1, 6, score(["owl"], docs[6]))]
