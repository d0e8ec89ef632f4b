"""Recall of the pivot index against all pairs, exact counts of what it links, and odd vectors."""

from __future__ import annotations

import numpy as np
import pytest

from sparkfold.llm import pivot_index


@pytest.mark.parametrize("block", [1024, 16])
def test_links_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(pivot_index, "BLOCK", block)
    rng = np.random.default_rng(block)
    centres = rng.normal(size=(40, 16))
    vectors = np.concatenate([c + rng.normal(size=(rng.integers(1, 30), 16)) * 0.12 for c in centres])
    labels = rng.integers(0, 3, len(vectors))
    ids = rng.permutation(len(vectors) * 3)[: len(vectors)]
    frame = spark.createDataFrame([(int(i), v.tolist(), int(l)) for i, v, l in zip(ids, vectors, labels)], "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: (r.n_links, r.component_id) for r in pivot_index.near_vectors(frame).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    close = (unit @ unit.T >= 0.93) & (labels[:, None] == labels)
    np.fill_diagonal(close, False)
    found = sum(n for n, _ in got.values())
    assert 0.97 * close.sum() <= found <= close.sum()
    assert all(got[int(i)][0] <= n for i, n in zip(ids, close.sum(axis=1)))
    group = ids.copy()
    for _ in range(len(ids)):
        group = np.minimum(group, np.where(close, group[:, None], ids.max()).min(axis=0))
    assert np.mean([got[int(i)][1] == g for i, g in zip(ids, group)]) > 0.97


def test_links_inside_a_large_group_of_near_copies(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(1500, 64))
    vectors[::3] = vectors[0] + rng.normal(size=(500, 64)) * 0.2  # a third of all: cosines of about 0.96
    frame = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: (r.n_links, r.component_id) for r in pivot_index.near_vectors(frame).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = np.count_nonzero(unit @ unit.T >= 0.93) - len(vectors)
    assert links > 240_000
    assert 0.9 * links <= sum(n for n, _ in got.values()) <= links
    assert all(got[i][1] == 0 for i in range(0, 1500, 3))


def test_odd_vectors_are_linked_with_nothing(spark):
    a = [1.0, 2.0, 3.0]
    rows = [(1, a, 1), (2, a, 1), (2, a, 1), (3, a, None), (4, None, 1), (5, [0.0] * 3, 1), (6, [1.0, None, 3.0], 1), (7, [1.0, float("nan"), 3.0], 1)]
    rows += [(8, [1.0, float("inf"), 3.0], 1), (9, [], 1), (10, a + [0.0], 1), (11, a, 2), (None, [3.0, -2.0, 1.0], 1)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: (r.n_links, r.component_id) for r in pivot_index.near_vectors(frame).collect()}
    assert got.pop(1) == (1, 1) and got.pop(2) == (1, 1)
    assert got == {k: (0, k) for k in [3, 4, 5, 6, 7, 8, 9, 10, 11, -(2**63)]}


def test_empty_table(spark):
    assert pivot_index.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
