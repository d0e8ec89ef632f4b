"""Suffix-array removal of byte strings that an earlier document already holds.

The suffixes of all texts are cut into ranges of leading bytes by splitters that
a sample gives; a task sorts the suffixes of a range and compares neighbours.
Only the suffixes of ``windows.anchored_runs`` are sorted, about one in sixteen,
which is enough to meet every repeated string:

1. Each run of windows goes to the range of its leading bytes, with hashes of the
   gram it starts from and of its whole text. Copies within a task are settled
   there, so a text that a third of all documents share sends one suffix a task.
2. A range is sorted by gram, text and document. A run equal to one of an earlier
   document is a repeat as a whole. Where runs share the gram but not the whole
   text, or the gram lies on a boundary between ranges, all that are no such repeat are
   looked at closer: a document may hold a text twice, and both may repeat an earlier one.
3. Those few send their actual bytes, and every window among them is compared.

Documents are ordered by id; a null id comes first. Copies under one id count as one
document, different texts under one id as documents of their own (see ``told_apart``),
and a null text as an empty one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfold.llm import buckets
from sparkfold.llm.rows import NULL_KEY, keyed, restored, told_apart
from sparkfold.llm.texts import BYTE_SYMBOLS, CHUNK_BYTES, SpanHashes, owners, text_chunks
from sparkfold.llm.windows import anchored_runs
from sparkfold.session import cut_lineage
from sparkfold.tables import read_table

#: Length of the strings that may not repeat, in bytes.
LENGTH = 50
GRAM = 20
#: Small, since one task may get several ranges: it holds them all, in the JVM and on their way to Python.
BYTES_PER_RANGE = 4 << 20

#: Text and records that a task works on at once, small because each takes many times its size.
TEXT_BYTES = CHUNK_BYTES // 2
RECORDS = buckets.FLUSH_RECORDS // 2

#: Into how many buckets the windows of a range's runs go.
WINDOW_PARTS = 4

RUN = {"gram": np.uint64, "text": np.uint64, "key": np.int64, "first": np.uint32, "count": np.uint8}
CLOSE = {"gram": np.uint64, "key": np.int64, "first": np.uint32, "count": np.uint8}
SPAN = {"key": np.int64, "span": np.int64}


def _leading(data: np.ndarray, anchor: np.ndarray, gram: np.ndarray) -> np.ndarray:
    """Two leading bytes of a suffix, then 40 bits of its gram's hash: sorts by leading bytes, tells grams apart."""
    lead = (data[anchor].astype(np.uint64) << np.uint64(8)) | data[anchor + 1]
    return (lead << np.uint64(48)) | ((gram >> np.uint64(16)) & np.uint64(0xFFFFFFFFFF00))


def _runs(batches: Iterable[pa.RecordBatch], length: int) -> Iterator[buckets.Columns]:
    for rows, data, offsets in text_chunks(batches, max_bytes=TEXT_BYTES):
        found = anchored_runs(SpanHashes(BYTE_SYMBOLS[data]), offsets, length, GRAM)
        doc = np.searchsorted(offsets, found["first"], "right") - 1
        yield {
            "gram": _leading(data, found["anchor"], found["gram"]),
            "text": found["text"] & np.uint64(0xFFFFFFFFFFFF0000),
            "key": rows.column("key").to_numpy()[doc],
            "first": (found["first"] - offsets[doc]).astype(np.uint32),
            "count": (found["last"] - found["first"] + 1).astype(np.uint8),
        }


def _spread(splitters: np.ndarray, gram: np.ndarray, text: np.ndarray) -> np.ndarray:
    """The range of each suffix. A gram so common that it makes up whole ranges is dealt over them by its text."""
    low, high = np.searchsorted(splitters, gram, "left"), np.searchsorted(splitters, gram, "right")
    return low + (text >> np.uint64(20)).astype(np.int64) % (high - low + 1)


def multikey_order(*keys: np.ndarray) -> np.ndarray:
    """Order by the first key, then sort only runs of ties by the next key, and so on."""
    order = np.argsort(keys[0], kind="stable")
    tied = np.zeros(len(order), bool)
    if len(keys) > 1 and len(order) > 1:
        same = keys[0][order][1:] == keys[0][order][:-1]
        tied[1:] |= same
        tied[:-1] |= same
        group = np.cumsum(np.append(True, ~same))[tied]
        at = order[tied]
        order[tied] = at[np.lexsort((*[k[at] for k in keys[:0:-1]], group))]
    return order


def _span(first: np.ndarray, end: np.ndarray) -> np.ndarray:
    return (first.astype(np.int64) << 32) | end.astype(np.int64)


def _joined_spans(key: np.ndarray, first: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Spans of each document with those that touch or overlap joined."""
    order = np.lexsort((first, key))
    key, first, end = key[order], first[order].astype(np.int64), end[order].astype(np.int64)
    if not len(key):
        return key, first
    number = np.cumsum(np.append(True, key[1:] != key[:-1]))
    reach = np.maximum.accumulate(end + (number << 33)) - (number << 33)
    new = np.append(True, (number[1:] != number[:-1]) | (first[1:] > reach[:-1]))
    starts = np.flatnonzero(new)
    return key[starts], _span(first[starts], reach[np.append(starts[1:], len(key)) - 1])


def _settle(part: buckets.Columns) -> tuple[buckets.Columns, np.ndarray, np.ndarray, np.ndarray]:
    """The runs in suffix order, and which of them start a gram, start a text, repeat an earlier document."""
    order = multikey_order(part["gram"], part["text"], part["key"])
    part = {c: v[order] for c, v in part.items()}
    gram, text, key = part["gram"], part["text"], part["key"]
    new_gram = np.ones(len(order), bool)
    new_gram[1:] = gram[1:] != gram[:-1]
    new_text = new_gram.copy()
    new_text[1:] |= text[1:] != text[:-1]
    head = np.maximum.accumulate(np.where(new_text, np.arange(len(order)), 0))
    return part, new_gram, new_text, key > key[head]


def _covered(part: buckets.Columns, at: np.ndarray, length: int) -> buckets.Columns:
    first = part["first"][at].astype(np.int64)
    key, span = _joined_spans(part["key"][at], first, first + part["count"][at] + (length - 1))
    return {"key": key, "span": span}


def _splitters(texts: DataFrame, total: int, ranges: int, length: int) -> np.ndarray:
    if ranges == 1:
        return np.zeros(0, np.uint64)

    def grams(batches):
        for part in _runs(batches, length):
            yield pa.RecordBatch.from_pydict({"gram": part["gram"][::8].view(np.int64)})

    sampled = texts.sample(min(1.0, buckets.SAMPLE_BYTES / total), seed=7).mapInArrow(grams, "gram long").toArrow()
    values = np.sort(sampled.column("gram").to_numpy().view(np.uint64))
    return values[(np.arange(1, ranges) * len(values)) // ranges] if len(values) else np.zeros(0, np.uint64)


def repeated_spans(texts: DataFrame, length: int = LENGTH) -> DataFrame:
    """Byte spans that lie in strings of ``length`` bytes which an earlier document holds too.

    ``texts`` has ``key`` and ``text``; the result ``key`` and ``spans``, a list of
    start << 32 | end. Spans of a document may overlap. Other columns of ``texts`` stay
    with it, so that a join of the same rows with the result can reuse their shuffle.
    """
    total = buckets.text_bytes(texts)
    ranges = buckets.bucket_count(total, BYTES_PER_RANGE)
    splitters = _splitters(texts, total, ranges, length)
    columns = [*RUN, "span"]

    def send(batches):
        for part in buckets.collected(_runs(batches, length), RECORDS):
            part, _, _, repeat = _settle(part)
            sent = {c: v[~repeat] for c, v in part.items()}
            yield buckets.pack(_spread(splitters, sent["gram"], sent["text"]), sent, columns)
            known = _covered(part, repeat, length)
            yield buckets.pack(ranges + known["key"] % ranges, known, columns)

    def compare(table: pa.Table) -> pa.Table:
        if table.column("bucket")[0].as_py() >= ranges:
            return pa.table(buckets.unpack(table, SPAN))
        part, new_gram, new_text, repeat = _settle(buckets.unpack(table, RUN))
        group = np.cumsum(new_gram) - 1
        close = ~repeat & ((np.bincount(group, new_text)[group] > 1) | np.isin(part["gram"], splitters))
        found = _covered(part, repeat, length)
        # a run to look at closer is a negative span: its first window and the one after its last
        first = part["first"][close].astype(np.int64)
        asked = -_span(first, first + part["count"][close])
        return pa.table({"key": np.append(found["key"], part["key"][close]), "span": np.append(found["span"], asked)})

    packed = texts.select("key", "text").mapInArrow(send, buckets.packed_schema(columns))
    found = cut_lineage(packed.groupBy("bucket").applyInArrow(compare, "key long, span long"))
    asked = found.where("span < 0").groupBy("key").agg(F.collect_list("span").alias("runs"))
    # Every run unfolds into its windows there, so a task gets fewer of them.
    closer = _compare_windows(texts.join(asked, "key"), WINDOW_PARTS * ranges, splitters, length)
    return found.where("span >= 0").unionByName(closer).groupBy("key").agg(F.collect_list("span").alias("spans"))


def _steps(count: np.ndarray) -> np.ndarray:
    """0, 1, ... up to each count, one after another."""
    ends = np.cumsum(count, dtype=np.int64)
    return np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - count, count)


def _window_hashes(texts: np.ndarray, count: np.ndarray, length: int) -> np.ndarray:
    """Hashes of the first ``count`` windows of each text, for a few texts at a time: hashing takes many times their size."""
    width = texts.dtype.itemsize
    at_once = max(1, TEXT_BYTES // width)
    out = [np.zeros(0, np.uint64)]
    for i in range(0, len(texts), at_once):
        some = count[i : i + at_once]
        start = np.repeat(np.arange(len(some)) * width, some) + _steps(some)
        out.append(SpanHashes(BYTE_SYMBOLS[texts[i : i + at_once].view(np.uint8)]).of(start, start + length))
    return np.concatenate(out)


def _compare_windows(texts: DataFrame, ranges: int, splitters: np.ndarray, length: int) -> DataFrame:
    """Compare every window of the ``runs`` of each text with those that share its gram.

    A run sends the bytes that its windows cover. Windows around a gram so common
    that it lies on a splitter are sent one by one, under their own hash, and
    copies of one window within a task as one.
    """
    columns = ["gram", "key", "first", "count", "text", "span"]
    width = 2 * length - GRAM

    def runs(batches):
        for rows, data, offsets in text_chunks(batches, max_bytes=TEXT_BYTES):
            lists = rows.column("runs")
            runs = -lists.flatten().to_numpy()
            doc = owners(np.asarray(lists.offsets) - lists.offsets[0].as_py())
            start, count = runs >> 32, (runs & 0xFFFFFFFF) - (runs >> 32)
            hashes = SpanHashes(BYTE_SYMBOLS[data])
            place = start + offsets[doc]
            # the gram that all windows of the run share, found as before
            grams = hashes.grams(GRAM)
            inner = place + count - 1
            steps = np.arange(length - GRAM + 1)
            near = grams[np.minimum(inner[:, None] + steps, len(grams) - 1)] & ~np.uint64((1 << 31) - 1)
            near[inner[:, None] + steps > (place + length - GRAM)[:, None]] = np.uint64(2**64 - 1)
            anchor = inner + near.argmin(axis=1)
            gram = _leading(data, anchor, grams[anchor])
            common = np.isin(gram, splitters)
            one = np.repeat(np.flatnonzero(common), count[common])
            step = np.arange(len(one)) - np.repeat(np.cumsum(count[common]) - count[common], count[common])
            single = place[one] + step
            place = np.append(place[~common], single)
            count = np.append(count[~common], np.zeros(len(one), np.int64))  # 0: a window under its own hash
            doc = np.append(doc[~common], doc[one])
            gram = np.append(gram[~common], hashes.of(single, single + length))
            padded = np.append(data, np.zeros(width, np.uint8))
            yield {
                "gram": gram,
                "key": rows.column("key").to_numpy()[doc],
                "first": (place - offsets[doc]).astype(np.uint32),
                "count": count.astype(np.uint8),
                "text": np.lib.stride_tricks.sliding_window_view(padded, width)[place].copy().view(f"V{width}").ravel(),
            }

    def send(batches):
        for part in buckets.collected(runs(batches), RECORDS // 4):
            # copies of a single window: the first document's stands for all
            order = np.lexsort((part["key"], part["gram"], part["count"] > 0))
            part = {c: v[order] for c, v in part.items()}
            same = np.zeros(len(order), bool)
            same[1:] = (part["gram"][1:] == part["gram"][:-1]) & (part["count"][1:] == 0) & (part["count"][:-1] == 0)
            head = np.maximum.accumulate(np.where(same, 0, np.arange(len(order))))
            repeat = part["key"] > part["key"][head]
            yield buckets.pack((part["gram"][~repeat] % np.uint64(ranges)).astype(np.int64), {c: v[~repeat] for c, v in part.items()}, columns)
            known = _covered(part | {"count": np.maximum(part["count"], 1)}, repeat, length)
            yield buckets.pack(ranges + known["key"] % ranges, known, columns)

    def compare(table: pa.Table) -> pa.Table:
        if table.column("bucket")[0].as_py() >= ranges:
            return pa.table(buckets.unpack(table, SPAN))
        part = buckets.unpack(table, CLOSE | {"text": f"V{width}"})
        count = np.maximum(part["count"], 1)
        text = _window_hashes(part.pop("text"), count, length)
        key = np.repeat(part["key"], count)
        first = np.repeat(part["first"], count) + _steps(count).astype(np.uint32)
        order = np.lexsort((key, text))
        text, key, first = text[order], key[order], first[order]
        new = np.ones(len(order), bool)
        new[1:] = text[1:] != text[:-1]
        repeat = key > key[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
        found, span = _joined_spans(key[repeat], first[repeat], first[repeat] + length)
        return pa.table({"key": found, "span": span})

    return texts.mapInArrow(send, buckets.packed_schema(columns)).groupBy("bucket").applyInArrow(compare, "key long, span long")


def _kept(data: np.ndarray, spans: np.ndarray | None) -> tuple[bytes, int]:
    """The bytes outside the spans, and the number of maximal runs removed."""
    if spans is None or not len(spans):
        return data.tobytes(), 0
    edges = np.zeros(len(data) + 1, np.int32)
    np.add.at(edges, spans >> 32, 1)
    np.add.at(edges, spans & 0xFFFFFFFF, -1)
    gone = np.cumsum(edges[:-1]) > 0
    return data[~gone].tobytes(), int(gone[0]) + int(np.count_nonzero(gone[1:] & ~gone[:-1]))


def _cut(docs: DataFrame, length: int) -> DataFrame:
    return docs.join(repeated_spans(docs, length), "key", "left")


def _texts_and_spans(batches):
    for rows, data, offsets in text_chunks(batches, max_bytes=TEXT_BYTES):
        spans = rows.column("spans")
        for i in range(len(rows)):
            yield rows, i, data[offsets[i] : offsets[i + 1]], spans[i].values.to_numpy() if spans[i].is_valid else None


def remove_repeats(docs: DataFrame, length: int = LENGTH, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents, their texts without the strings that an earlier document holds.

    A character cut in the middle goes as a whole. All columns and rows stay; a
    null text stays null.
    """
    own = told_apart(keyed(docs, id_column, text_column))

    def cut(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            kept = [_kept(data, spans)[0].decode("utf-8", "ignore") if rows.column("text")[i].is_valid else None for rows, i, data, spans in _texts_and_spans([batch])]
            yield pa.RecordBatch.from_arrays([pa.array(kept, pa.string()), batch.column("rest")], ["text", "rest"])

    cleaned = _cut(own, length).select("text", "rest", "spans").mapInArrow(cut, own.select("text", "rest").schema)
    return restored(cleaned, docs.columns, text_column)


def removal_report(docs: DataFrame, length: int = LENGTH, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row a document: its bytes, how many go, in how many runs, and the SHA-256 of the rest."""

    def report(batches):
        for batch in batches:
            found = [(rows.column("doc_id")[i].as_py(), len(data), *_kept(data, spans)) for rows, i, data, spans in _texts_and_spans([batch])]
            if found:
                key, size, kept, runs = zip(*found)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(key, pa.int64()),
                    "n_bytes": pa.array(size, pa.int64()),
                    "n_removed": pa.array([n - len(k) for n, k in zip(size, kept)], pa.int64()),
                    "n_spans": pa.array(runs, pa.int64()),
                    "kept_sha256": [hashlib.sha256(k).hexdigest() for k in kept],
                })

    own = keyed(docs, id_column, text_column).select("key", "text", F.col("key").alias("doc_id"))
    cut = _cut(told_apart(own).select("key", "text", "doc_id"), length).withColumn("doc_id", F.nullif("doc_id", F.lit(NULL_KEY)))
    return cut.mapInArrow(report, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def repeated_byte_report(spark: SparkSession, folder: str) -> DataFrame:
    """What removal of 50-byte strings seen in earlier documents does to each document."""
    return removal_report(read_table(spark, folder, "documents"))
