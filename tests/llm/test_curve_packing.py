"""Packed pieces hold every token once and in order, without padding; the curve keeps neighbours together."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from sparkfold.llm import curve_packing


def test_hilbert_curve_moves_one_step_at_a_time():
    grid = np.stack(np.meshgrid(*[np.arange(8)] * 3), axis=-1).reshape(-1, 3)
    index = curve_packing.hilbert_index(grid, 3)
    assert sorted(index) == list(range(512))
    assert (np.abs(np.diff(grid[np.argsort(index)], axis=0)).sum(axis=1) == 1).all()


@pytest.mark.parametrize("per_range", [16 << 20, 4000])
def test_pieces_rebuild_every_document(spark, monkeypatch, per_range):
    monkeypatch.setattr(curve_packing, "BYTES_PER_RANGE", per_range)
    folder = os.environ["TOKENIZER_DIR"]
    rng = random.Random(1)
    texts = ["".join(rng.choice(["the ", "word", "é", "\n ", "  ", "42", "'s", "<|endoftext|>", "日本", "!?"]) for _ in range(rng.choice([1, 20, 300, 4000]))) for _ in range(60)]
    docs = list(enumerate(texts + [None, "", "a", "\n" * 1_000_000, "x" + " " * 1_000_000 + "y"]))
    frame = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    rows = curve_packing.packed_pieces(frame, os.path.join(folder, "byte_bpe_50k.json")).collect()
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    for key, text in docs:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        at = 0
        for r in sorted(pieces[key], key=lambda r: r.start):
            assert r.start == at and r.doc_tokens == len(ids)
            at += r.length
            assert r.ids_crc32 == zlib.crc32(np.array(ids[r.start : at], "<u4"))
        assert at == len(ids)
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 1024 and at & (at - 1) == 0


def test_empty_table(spark):
    frame = spark.createDataFrame([], "doc_id long, text string")
    assert curve_packing.packed_pieces(frame, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).count() == 0


def test_repeated_rows_and_clashing_names(spark):
    rows = [(None, "a b", 1, 2, "x")] * 3 + [(1, "c", None, None, None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, key int, place int, ids string")
    found = curve_packing.packed_pieces(frame, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).collect()
    assert sum(r.length for r in found) == 3 * 3 + 2


def test_long_documents_spread_over_the_curve():
    rng = np.random.default_rng(3)
    # Made-up means: all documents share frequent tokens, long ones vary less around them.
    means = np.array([0.4, -0.2, 0.1]) + np.concatenate([rng.normal(size=(500, 3)) * 0.1, rng.normal(size=(500, 3)) * 0.01])
    places = curve_packing.curve_places(means, means.mean(axis=0)) / 2 ** (3 * curve_packing.CURVE_BITS)
    for half in (places[:500], places[500:]):
        assert np.histogram(half, 8, (0, 1))[0].min() > 20
