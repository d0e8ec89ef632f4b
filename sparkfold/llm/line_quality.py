"""Quality rules: lines that too many documents of a host share, and plain text measures.

A line is known by the hash of its lower-case words. A host's documents that hold it
are counted, each once; above the limit the line is boilerplate, and goes from all of
them but one. A document that is too short or repeats itself too much is rejected, and
so is one that loses more than half its words with such lines. The document that keeps
a line is the one with the smallest id among those neither too short nor too repetitive,
so a text that many share stays once. A line still goes altogether if the document that
keeps it loses more than half its words with other lines.

A null host counts as an empty one. A null or empty text has no words and is rejected.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfold.llm.rows import keyed, restored
from sparkfold.llm.texts import BYTE_SYMBOLS, SpanHashes, Words, owners, text_chunks
from sparkfold.session import cut_lineage
from sparkfold.tables import read_table

#: A line is boilerplate in more than this share of a host's documents, and in more than so many of them.
MOST_SHARE = 0.1
MOST_DOCUMENTS = 10
LEAST_WORDS_LEFT = 0.5
LEAST_WORDS = 10
#: Percent of words inside five-word sequences that the text holds twice or more.
MOST_REPEATED = 20

IS_SYMBOL = np.zeros(256, bool)
IS_SYMBOL[list(b"#*$%&|<>")] = True

MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
LINES = "lines array<long>, line_words array<int>"


def _per_document(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.append(0, np.cumsum(flags, dtype=np.int64))[offsets])


def _twice(doc: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which items stand in their document more than once, and which of them are not the first."""
    order = np.lexsort((value, doc))
    same = np.zeros(len(order) + 1, bool)
    same[1:-1] = (doc[order][1:] == doc[order][:-1]) & (value[order][1:] == value[order][:-1])
    often, later = np.zeros(len(order), bool), np.zeros(len(order), bool)
    often[order], later[order] = same[1:] | same[:-1], same[:-1]
    return often, later


def _line_spans(data: np.ndarray, offsets: np.ndarray, words: Words) -> tuple[np.ndarray, ...]:
    """Lines that hold a word: first and last byte position, first word and the one after the last, document."""
    breaks = np.union1d(np.flatnonzero(data == 10) + 1, offsets)
    start, end = breaks[:-1], breaks[1:]
    first, last = np.searchsorted(words.start, start), np.searchsorted(words.start, end)
    held = last > first
    start, end, first, last = start[held], end[held], first[held], last[held]
    return start, end - (data[end - 1] == 10), first, last, np.searchsorted(offsets, start, "right") - 1


def _measure(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray | pa.Array]:
    words = Words(data, offsets)
    n = np.diff(words.offsets)
    grams = SpanHashes(words.hashes).grams(5)
    whole = np.arange(len(grams)) + 5 <= words.offsets[1:][owners(words.offsets)[: len(grams)]]
    at = np.flatnonzero(whole)
    often, _ = _twice(owners(words.offsets)[at], grams[at])
    edges = np.zeros(len(words) + 1, np.int64)
    edges[at[often]] += 1
    edges[at[often] + 5] -= 1
    start, end, first, last, doc = _line_spans(data, offsets, words)
    _, later = _twice(doc, SpanHashes(BYTE_SYMBOLS[data]).of(start, end))
    normal = SpanHashes(Words(data, offsets, lower=True).hashes).of(first, last)
    bounds = np.searchsorted(doc, np.arange(len(n) + 1))
    separators = _per_document((data == 32) | ((data >= 9) & (data <= 13)), offsets)
    return {
        "n_words": n,
        "word_chars": _per_document((data & 0xC0) != 0x80, offsets) - separators,
        "n_symbols": _per_document(IS_SYMBOL[data], offsets),
        "n_dup_lines": _per_document(later, bounds),
        "n_repeat_words": _per_document(np.cumsum(edges[:-1]) > 0, words.offsets),
        "lines": pa.ListArray.from_arrays(bounds.astype(np.int32), normal.view(np.int64)),
        "line_words": pa.ListArray.from_arrays(bounds.astype(np.int32), (last - first).astype(np.int32)),
    }


def judged(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", host_column: str = "source") -> DataFrame:
    """One row a document: ``key``, ``text_crc``, the measures, ``removed`` (hashes of lines that go), ``base_failed`` and ``kept``."""

    def measure(batches):
        for rows, data, offsets in text_chunks(batches):
            yield pa.RecordBatch.from_pydict({c: rows.column(c) for c in ("key", "host", "text_crc")} | _measure(data, offsets))

    own = keyed(docs, id_column, text_column).select("key", F.coalesce(F.col("rest")[host_column].cast("string"), F.lit("")).alias("host"), F.crc32("text").alias("text_crc"), "text")
    measured = cut_lineage(own.mapInArrow(measure, f"key long, host string, text_crc long, {MEASURES}, {LINES}"))
    hosts = measured.groupBy("host").agg(F.count("*").alias("documents"))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    held = measured.select("host", "key", "text_crc", failed.alias("base_failed"), F.explode(F.array_distinct("lines")).alias("line"))
    often = held.groupBy("host", "line").agg(F.count("*").alias("holders"), F.min(F.when(~F.col("base_failed"), F.col("key"))).alias("first")).where(F.col("holders") > MOST_DOCUMENTS)
    often = cut_lineage(often.join(hosts, "host").where(F.col("holders") > F.col("documents") * MOST_SHARE).select("host", "line", "first"))
    gone = held.join(often, ["host", "line"]).where("key != first").groupBy("key", "text_crc").agg(F.collect_set("line").alias("removed"))
    lost = F.aggregate(F.zip_with("lines", "line_words", lambda line, n: F.when(F.array_contains("removed", line), n).otherwise(0)), F.lit(0), lambda total, n: total + n)
    return (
        measured.withColumn("text_crc", F.coalesce("text_crc", F.lit(-1)))
        .join(gone.withColumn("text_crc", F.coalesce("text_crc", F.lit(-1))), ["key", "text_crc"], "left")
        .withColumn("left", F.col("n_words") - F.when(F.col("removed").isNull(), 0).otherwise(lost))
        .withColumn("base_failed", failed)
        .withColumn("kept", ~failed & (F.col("left") >= F.col("n_words") * LEAST_WORDS_LEFT))
    )


def clean_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", host_column: str = "source") -> DataFrame:
    """The documents that pass, without the boilerplate lines; all columns stay."""
    verdict = judged(docs, id_column, text_column, host_column).where("kept").select("key", "text_crc", "removed").dropDuplicates(["key", "text_crc"])
    own = keyed(docs, id_column, text_column).withColumn("text_crc", F.crc32("text")).join(verdict, ["key", "text_crc"])

    def cut(batches):
        for batch in batches:
            texts = []
            for rows, data, offsets in text_chunks([batch]):
                removed = rows.column("removed")
                if removed.null_count == len(rows):
                    texts += rows.column("text").to_pylist()
                    continue
                words = Words(data, offsets, lower=True)
                start, end, first, last, doc = _line_spans(data, offsets, words)
                hashes = SpanHashes(words.hashes).of(first, last).view(np.int64)
                for i in range(len(rows)):
                    mine = slice(*np.searchsorted(doc, [i, i + 1]))
                    text = data[offsets[i] : offsets[i + 1]]
                    keep = np.ones(len(text), bool)
                    if removed[i].is_valid:
                        bad = np.isin(hashes[mine], removed[i].values.to_numpy())
                        for a, b in zip(start[mine][bad] - offsets[i], end[mine][bad] - offsets[i]):
                            keep[a : b + 1] = False  # with its line break
                    texts.append(text[keep].tobytes().decode())
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([pa.array(texts, pa.string()), batch.column("rest")], ["text", "rest"])

    return restored(own.select("text", "rest", "removed").mapInArrow(cut, own.select("text", "rest").schema), docs.columns, text_column)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of each document and whether it passes the quality rules."""
    found = judged(read_table(spark, folder, "documents"))
    return found.select(F.col("key").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
