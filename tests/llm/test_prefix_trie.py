"""Nodes and totals against a tree built from tuples in plain Python."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest

from sparkfold.llm import prefix_trie as pt

TURNS = "conv_id long, turn int, role string, text string, depth int"


def _expected(rows, ids):
    talks = {i: [] for i in {*ids, *(r[0] for r in rows)} if i is not None}
    for conv, turn, role, text, _ in sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0)):
        if conv is not None:
            talks[conv].append((role or "", text or ""))
    members = {}
    for conv, turns in talks.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    children = {node: 0 for node in members}
    for node in members:
        if node:
            children[node[:-1]] += 1
    leaves, saved = dict.fromkeys(members, 0), dict.fromkeys(members, 0)
    for node, convs in members.items():
        words = len(node[-1][1].split()) if node else 0
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += children[node] == 0
            saved[node[:depth]] += (len(convs) - 1) * words
    out = []
    for node, convs in members.items():
        ends = ",".join(str(c) for c in sorted(convs) if len(talks[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        out.append((min(convs), len(node), parent, len(convs), children[node], leaves[node], saved[node], sha256(ends.encode()).hexdigest()))
    return sorted(out)


def _talks(count, seed):
    # Made-up turns from few texts, so that openings of all lengths are shared.
    draw = random.Random(seed)
    rows = []
    for conv in range(count):
        length = draw.choice([0, 1, 2, 3, 5, 9])
        rows += [(conv * 3, turn or None, draw.choice(["user", None]), draw.choice(["a b", "a  b", "", None, "c"]), 7) for turn in range(length)]
    return rows


def _found(spark, rows, ids):
    frame = pt.prefix_trie(spark.createDataFrame(rows, TURNS), spark.createDataFrame([(i,) for i in ids], "conv_id long"))
    return sorted(tuple(r) for r in frame.collect())


@pytest.mark.parametrize("shard, seed", [(1 << 14, 1), (5, 2), (1, 3)])
def test_against_a_plain_tree(spark, monkeypatch, shard, seed):
    monkeypatch.setattr(pt, "SHARD_CONVERSATIONS", shard)
    rows = _talks(150, seed) + [(None, 1, "user", "lost", 7)]
    rows += [(9000, turn, "user", "again and again", 7) for turn in range(700)]  # one very long conversation
    rows += [(9001 + i, turn, "user", "the same", 7) for i in range(120) for turn in range(3)]  # and one told many times
    ids = [*range(0, 460, 3), None, 5]
    assert _found(spark, rows, ids) == _expected(rows, ids)


def test_repeated_rows_and_empty_tables(spark):
    rows = [(1, 1, "user", "x y", 0)] * 5 + [(2, 1, "user", "x y", 0)] * 3
    assert _found(spark, rows, []) == _expected(rows, [])
    assert _found(spark, [], []) == []
    assert _found(spark, [], [4]) == [(4, 0, None, 1, 0, 1, 0, sha256(b"4").hexdigest())]
