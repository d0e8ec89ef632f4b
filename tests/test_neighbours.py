"""The neighbour join against all pairs, with blocks and leaves of all sizes, common points and ties."""

from __future__ import annotations

import math
import random

import pytest

from sparkfold.operators import neighbours as nb


def _expected(queries, refs, k):
    out = []
    for qid, a, b, fold in queries:
        near = sorted((math.sqrt((a - x) ** 2 + (b - y) ** 2), rid) for rid, x, y, other in refs if other != fold)[:k]
        out += [(qid, rid, dist, rank) for rank, (dist, rid) in enumerate(near, 1)]
    return sorted(out)


@pytest.mark.parametrize("refs_at_once, queries_at_once, leaf", [(1 << 16, 1 << 15, 256), (100, 50, 8), (20, 1000, 4)])
def test_against_all_pairs(spark, monkeypatch, refs_at_once, queries_at_once, leaf):
    monkeypatch.setattr(nb, "REFS_AT_ONCE", refs_at_once)
    monkeypatch.setattr(nb, "QUERIES_AT_ONCE", queries_at_once)
    monkeypatch.setattr(nb, "LEAF_ROWS", leaf)
    draw = random.Random(4)
    rows = [(i, float(draw.randrange(30)), draw.choice([0.0, draw.random() * 9]), i % 5) for i in range(400)]
    rows += [(i, 7.0, 0.0, i % 5) for i in range(400, 600)] + [(600, 900.0, -50.0, 0), (601, 7.0, 0.0, 1)]
    frame = spark.createDataFrame(rows, "id long, a double, b double, fold int")
    near = nb.knn_join(frame, frame, ["a", "b"], 6, query_id="id", ref_id="id", ref_cols=["fold"], apart=[("fold", "fold")])
    got = near.collect()
    assert sorted((r.qid, r.rid, r.dist, r.rank) for r in got) == _expected(rows, rows, 6)
    assert all(r.r_fold == rows[r.rid][3] for r in got)


def test_a_common_point_leaves_few_rows_to_compare(spark, monkeypatch):
    sizes = []
    cuts = nb.cuts
    monkeypatch.setattr(nb, "cuts", lambda points, cells: sizes.append(len(points)) or cuts(points, cells))
    refs = spark.range(5000).selectExpr("id as rid", "1D as a")
    near = nb.knn_join(spark.range(3).selectExpr("id as qid", "2D as a"), refs, ["a"], 4)
    assert sorted((r.qid, r.rid) for r in near.collect()) == [(q, r) for q in range(3) for r in range(4)]
    assert sizes == [4]


def test_fewer_rows_than_neighbours_and_none(spark):
    queries = spark.range(2).selectExpr("id as qid", "1D * id as a")
    refs = spark.range(3).selectExpr("id as rid", "2D * id as a")
    assert nb.knn_join(queries, refs, ["a"], 5).count() == 6
    assert nb.knn_join(queries, refs.limit(0), ["a"], 5).count() == 0
