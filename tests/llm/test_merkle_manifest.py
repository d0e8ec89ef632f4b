"""Leaves, tops and proofs against a tree built in plain Python."""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pytest

from sparkfold.llm import merkle_manifest as mm

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, received string, tree string"


def _sha(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def _leaf(row, text) -> str:
    values = [row[0], row[3], row[2], row[4], text]
    return _sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def _levels(leaves):
    levels = [leaves]
    while len(levels[-1]) > 1:
        last = levels[-1]
        levels.append([_sha("".join(last[i : i + 8])) for i in range(0, len(last), 8)])
    return levels


def _siblings(levels, pos):
    for level in levels[:-1]:
        first = pos // 8 * 8
        yield level[first:pos], level[pos + 1 : first + 8]
        pos //= 8


def _expected(rows):
    trees = {}
    for row in rows:
        trees.setdefault(row[2], []).append(row)
    names = sorted(trees, key=lambda n: (n is not None, (n or "").encode()))
    built = {}
    for name in names:
        trees[name].sort(key=lambda r: (r[0] is not None, r[0] or 0, _leaf(r, r[1])))
        built[name] = _levels([_leaf(r, r[1]) for r in trees[name]])
    upper = _levels([built[name][-1][0] for name in names])
    out = []
    for place, name in enumerate(names):
        for pos, row in enumerate(trees[name]):
            beside = [*_siblings(built[name], pos), *_siblings(upper, place)]
            folded = _leaf(row, row[5])
            for left, right in beside:
                folded = _sha("".join([*left, folded, *right]))
            proof = _sha("".join("".join(left + right) for left, right in beside))
            root = upper[-1][0]
            out.append((row[0], built[name][0][pos], built[name][-1][0], root, proof, folded, folded == root))
    return out


def _rows(count, langs):
    # Made-up documents; every fifth copy was changed on the way.
    rows = [(i * 3 % 101 if i % 9 else None, f"Text é {i}", langs[i % len(langs)], None if i % 4 == 0 else "web", i, None, "x") for i in range(count)]
    rows += [(5, None, langs[0], None, None, None, None), (6, "", langs[0], "", 0, None, None), (7, "word " * 100_000, langs[-1], "s", 1, None, None)]
    rows += [rows[0]] * 11
    return [(*r[:5], r[1] + "!" if r[1] and i % 5 == 0 else r[1], r[6]) for i, r in enumerate(rows)]


@pytest.mark.parametrize("count, langs, levels", [(700, ["en", None, "é", ""], 1), (90, ["en"], 4), (40, [f"l{i}" for i in range(30)], 2)])
def test_against_a_plain_tree(spark, monkeypatch, count, langs, levels):
    monkeypatch.setattr(mm, "FOLD_LEVELS", levels)
    rows = _rows(count, langs)
    got = [tuple(r) for r in mm.verified_documents(spark.createDataFrame(rows, SCHEMA), "received").collect()]
    assert sorted(got, key=repr) == sorted(_expected(rows), key=repr)
    assert {r[-1] for r in got} == {True, False}


@pytest.mark.parametrize("count", [0, 1])
def test_tiny_tables(spark, count):
    rows = [(1, "a", "en", "web", 1, "a", None)][:count]
    got = [tuple(r) for r in mm.verified_documents(spark.createDataFrame(rows, SCHEMA)).collect()]
    assert got == _expected(rows)


def test_leaves_apart_share_what_they_lack():
    lacking = {level: places.tolist() for level, places in mm.lacking_nodes(np.array([1, 2, 70]), 100)}
    assert lacking == {0: [0, 3, 4, 5, 6, 7, 64, 65, 66, 67, 68, 69, 71], 1: [1, 2, 3, 4, 5, 6, 7, 9, 10, 11, 12], 2: []}
