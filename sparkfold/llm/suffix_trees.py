"""Removal of word sequences that stand in more than one place, by suffix trees.

Suffixes are split by prefixes of varying length: one word where that is rare,
more where a sample shows that too many suffixes begin alike, so that every group
fits a task. A group's tree has a leaf for each suffix; an inner node at least
``length`` words deep is a sequence that occurs at every leaf below it.

Leaves are the runs of ``windows.anchored_runs``, about one in fifteen words. Runs
with the same text hang below one deep node and repeat as a whole. Where runs part
between their gram and their end, each window of one run a text gets a leaf of its
own, and nodes exactly ``length`` words deep are counted in a second round.

Leaves that a task finds below the same node travel as one, so a passage in a third
of all documents costs one record a task. Each row is a document, whether it has an id
of its own or not, and a null text has no words.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfold.llm import buckets
from sparkfold.llm.rows import NULL_KEY, keyed, told_apart
from sparkfold.llm.texts import SpanHashes, Words, owners, text_chunks
from sparkfold.llm.windows import anchored_runs
from sparkfold.session import cut_lineage
from sparkfold.tables import read_table

#: Length of the sequences that may not repeat, in words.
LENGTH = 35
GRAM = 8
BYTES_PER_GROUP = 32 << 20

#: ``many`` is 1 for a leaf that stands for several.
LEAF = {"node": np.uint64, "text": np.uint64, "key": np.int64, "first": np.uint32, "count": np.uint8, "many": np.uint8}
SPAN = {"key": np.int64, "span": np.int64}


def _leaves(batches: Iterable[pa.RecordBatch], length: int, common: np.ndarray) -> Iterator[buckets.Columns]:
    """Runs of each document; ``group`` is the hash of the shortest prefix that is not common."""
    for rows, data, offsets in text_chunks(batches):
        words = Words(data, offsets)
        hashes = SpanHashes(words.hashes)
        runs = anchored_runs(hashes, words.offsets, length, GRAM)
        doc = np.searchsorted(words.offsets, runs["first"], "right") - 1
        group, open_ = np.zeros(len(doc), np.uint64), np.ones(len(doc), bool)
        for n in range(1, GRAM + 1):
            group[open_] = hashes.of(runs["anchor"][open_], runs["anchor"][open_] + n)
            open_ &= np.isin(group, common)
        group[open_] = runs["text"][open_]  # even the whole gram is common: runs of one text stay together
        yield {
            "node": runs["gram"],
            "text": runs["text"],
            "key": rows.column("key").to_numpy()[doc],
            "first": (runs["first"] - words.offsets[doc]).astype(np.uint32),
            "count": (runs["last"] - runs["first"] + 1).astype(np.uint8),
            "many": np.zeros(len(doc), np.uint8),
            "group": group,
        }


def _common_prefixes(texts: DataFrame, total: int, groups: int, length: int) -> np.ndarray:
    """Hashes of prefixes that would fill more than a hundredth of a group each."""
    if groups == 1:
        return np.zeros(0, np.uint64)

    def prefixes(batches):
        for rows, data, offsets in text_chunks(batches):
            words = Words(data, offsets)
            hashes = SpanHashes(words.hashes)
            anchor = anchored_runs(hashes, words.offsets, length, GRAM)["anchor"]
            yield pa.RecordBatch.from_pydict({"prefix": np.concatenate([hashes.of(anchor, anchor + n) for n in range(1, GRAM + 1)]).view(np.int64)})

    sample = texts.sample(min(1.0, buckets.SAMPLE_BYTES / total), seed=7).mapInArrow(prefixes, "prefix long").toArrow()
    found, counts = np.unique(sample.column("prefix").to_numpy().view(np.uint64), return_counts=True)
    return found[counts > max(4, len(sample) / GRAM / groups / 100)]


def _nodes(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that puts leaves of one node together, and where a node starts in it."""
    order = np.lexsort(keys[::-1])
    new = np.ones(len(order), bool)
    new[1:] = False
    for key in keys:
        new[1:] |= key[order][1:] != key[order][:-1]
    return order, new


def _grown(part: buckets.Columns) -> tuple[buckets.Columns, np.ndarray, np.ndarray]:
    """The leaves by node, where nodes start, and which leaves hang below a node with others."""
    order, new = _nodes(part["node"], part["text"])
    part = {c: v[order] for c, v in part.items()}
    number = np.cumsum(new) - 1
    leaves = np.bincount(number, 1 + part["many"].astype(np.int64)) if len(number) else np.zeros(0)
    return part, new, leaves[number] > 1


def _spans(part: buckets.Columns, at: np.ndarray, length: int) -> buckets.Columns:
    first = part["first"][at].astype(np.int64)
    return {"key": part["key"][at], "span": (first << 32) | (first + part["count"][at] + (length - 1))}


def _send(parts: Iterable[buckets.Columns], groups: int, length: int) -> Iterator[pa.RecordBatch]:
    """Pack leaves for their groups, one for all that a node has here; spans already known go along."""
    columns = [*LEAF, "span"]
    for part in buckets.collected(parts):
        part, new, repeat = _grown(part)
        part["many"] = repeat.astype(np.uint8)
        sent = {c: v[new] for c, v in part.items()}
        group = sent.pop("group")
        yield buckets.pack((group % np.uint64(groups)).astype(np.int64), sent, columns)
        known = _spans(part, repeat, length)
        yield buckets.pack(groups + known["key"] % groups, known, columns)


def repeated_word_spans(texts: DataFrame, length: int = LENGTH) -> DataFrame:
    """Word spans (start << 32 | end) that lie in sequences of ``length`` words which occur elsewhere too.

    ``texts`` has ``key`` and ``text``; the result ``key`` and ``spans``. Spans may overlap.
    """
    total = buckets.text_bytes(texts)
    groups = buckets.bucket_count(total, BYTES_PER_GROUP)
    common = _common_prefixes(texts, total, groups, length)
    schema = buckets.packed_schema([*LEAF, "span"])

    def first_round(table: pa.Table) -> pa.Table:
        if table.column("bucket")[0].as_py() >= groups:
            return pa.table(buckets.unpack(table, SPAN))
        part, new, repeat = _grown(buckets.unpack(table, LEAF))
        gram = np.cumsum(np.append(True, part["node"][1:] != part["node"][:-1])) - 1 if len(new) else np.zeros(0, np.int64)
        parts = new & ((np.bincount(gram, new)[gram] > 1) | np.isin(part["node"], common))
        found = _spans(part, repeat, length)
        # a run whose windows need leaves of their own is a negative span: first window, number of windows, many
        first = part["first"][parts].astype(np.int64)
        asked = -((first << 32) | (part["count"][parts].astype(np.int64) << 1) | repeat[parts])
        return pa.table({"key": np.append(found["key"], part["key"][parts]), "span": np.append(found["span"], asked)})

    def windows(batches):
        for rows, data, offsets in text_chunks(batches):
            words = Words(data, offsets)
            lists = rows.column("runs")
            asked = -lists.flatten().to_numpy()
            count = (asked & 0xFFFFFFFF) >> 1
            run = np.repeat(np.arange(len(asked)), count)
            doc = owners(np.asarray(lists.offsets) - lists.offsets[0].as_py())[run]
            first = (asked >> 32)[run] + np.arange(len(run)) - np.repeat(np.cumsum(count) - count, count)
            place = first + words.offsets[doc]
            text = SpanHashes(words.hashes).of(place, place + length)
            one = np.ones(len(run), np.uint8)
            yield {"node": text, "text": text, "key": rows.column("key").to_numpy()[doc], "first": first.astype(np.uint32), "count": one, "many": (asked & 1).astype(np.uint8)[run], "group": text}

    def second_round(table: pa.Table) -> pa.Table:
        if table.column("bucket")[0].as_py() >= groups:
            return pa.table(buckets.unpack(table, SPAN))
        part, _, repeat = _grown(buckets.unpack(table, LEAF))
        return pa.table(_spans(part, repeat, length))

    packed = texts.mapInArrow(lambda batches: _send(_leaves(batches, length, common), groups, length), schema)
    found = cut_lineage(packed.groupBy("bucket").applyInArrow(first_round, "key long, span long"))
    asked = found.where("span < 0").groupBy("key").agg(F.collect_list("span").alias("runs"))
    packed = texts.join(asked, "key").mapInArrow(lambda batches: _send(windows(batches), groups, length), schema)
    closer = packed.groupBy("bucket").applyInArrow(second_round, "key long, span long")
    return found.where("span >= 0").unionByName(closer).groupBy("key").agg(F.collect_list("span").alias("spans"))


def _kept_words(words: Words, data: np.ndarray, offsets: np.ndarray, spans: pa.ListArray) -> tuple[np.ndarray, list[bytes]]:
    """Which words of a chunk go, and what is left of each document, its words joined by single blanks."""
    found = spans.flatten().to_numpy()
    base = words.offsets[np.repeat(np.arange(len(spans)), pc.fill_null(pc.list_value_length(spans), 0).to_numpy())]
    edges = np.zeros(len(words) + 1, np.int32)
    np.add.at(edges, (found >> 32) + base, 1)
    np.add.at(edges, (found & 0xFFFFFFFF) + base, -1)
    gone = np.cumsum(edges[:-1]) > 0
    kept = np.flatnonzero(~gone)
    doc = owners(words.offsets)[kept]
    joined = np.append(doc[1:] == doc[:-1], False)[: len(kept)]  # another word follows, and so does white space
    text = data.copy()
    text[words.end[kept[joined]]] = 32
    inside = np.zeros(len(data) + 1, np.int8)
    inside[words.start[kept]] += 1
    np.subtract.at(inside, words.end[kept] + joined, 1)
    taken = np.cumsum(inside[:-1], dtype=np.int8) > 0
    bounds = np.append(0, np.cumsum(taken))[offsets]
    text = text[taken]
    return gone, [text[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])]


def removal_report(docs: DataFrame, length: int = LENGTH, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row a document: its words, how many go, the text that remains and its SHA-256."""
    own = keyed(docs, id_column, text_column).select("key", "text", F.col("key").alias("doc_id"))
    texts = told_apart(own).select("key", "text", "doc_id")

    def report(batches):
        for rows, data, offsets in text_chunks(batches):
            words = Words(data, offsets)
            gone, kept = _kept_words(words, data, offsets, rows.column("spans"))
            removed = np.diff(np.append(0, np.cumsum(gone))[words.offsets])
            yield pa.RecordBatch.from_pydict({
                "doc_id": rows.column("doc_id"),
                "n_words": np.diff(words.offsets),
                "n_removed": removed.astype(np.int64),
                "kept_sha256": [hashlib.sha256(k).hexdigest() for k in kept],
                "kept_text": pa.array(kept, pa.binary()).cast(pa.string()),
            })

    joined = texts.join(repeated_word_spans(texts.select("key", "text"), length), "key", "left").withColumn("doc_id", F.nullif("doc_id", F.lit(NULL_KEY)))
    return joined.mapInArrow(report, "doc_id long, n_words long, n_removed long, kept_sha256 string, kept_text string")


def repeated_word_report(spark: SparkSession, folder: str) -> DataFrame:
    """What removal of repeated 35-word sequences does to each document."""
    return removal_report(read_table(spark, folder, "documents")).drop("kept_text")
