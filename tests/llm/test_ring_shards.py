"""Shards are even and gapless, and a further shard moves few documents."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import pytest

from sparkfold.llm import ring_shards


@pytest.mark.parametrize("count", [0, 1, 7, 1003])
def test_counts_and_slots(spark, count):
    frame = spark.createDataFrame([(i * 7, None if i % 50 == 0 else f"é{i}") for i in range(count)], "doc_id long, text string")
    rows = ring_shards.ring_shards(frame).collect()
    sizes = Counter({s: 0 for s in range(8)})
    slots = defaultdict(list)
    for r in rows:
        text = "" if r.doc_id // 7 % 50 == 0 else f"é{r.doc_id // 7}"
        assert (r["size"], r.text_crc32) == (len(text.encode()) + 1, zlib.crc32(text.encode()))
        sizes[r.shard] += 1
        slots[r.shard].append(r.slot)
    assert sorted(r.doc_id for r in rows) == [i * 7 for i in range(count)]
    assert max(sizes.values()) - min(sizes.values()) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_a_further_shard_moves_few_documents(spark):
    frame = spark.createDataFrame([(i, "x") for i in range(4000)], "doc_id long, text string")
    eight, nine = ({r.doc_id: r.shard for r in ring_shards.ring_shards(frame, n).collect()} for n in (8, 9))
    moved = sum(eight[i] != nine[i] for i in eight)
    assert 4000 / 9 - 1 <= moved <= 4000 * 0.4  # dealing by id modulo the number of shards moves 8 in 9


def test_repeated_rows_and_null_ids(spark):
    rows = ring_shards.ring_shards(spark.createDataFrame([(None, None, 1)] * 9 + [(1, "a", 2)] * 9, "doc_id long, text string, shard int")).collect()
    assert len(rows) == 18 and set(Counter(r.shard for r in rows).values()) <= {2, 3}
