"""Katz backoff language model: training and scoring of all documents in two shuffles.

p(w | h) = d(r) r / (c(h) + 1)   where the pair (h, w) was seen r > 0 times in training,
           a(h) p(w)             otherwise, with p(w) = (c(w) + 1) / (N + V + 1).

d is the Good-Turing discount of pairs seen up to five times. One count more is set
aside for each history, so there is mass for unseen words after any of them, and a(h)
makes the probabilities after h, those of known words and of one unknown, sum to one
exactly.

Tokens are dealt by word: a table of a range of words holds the counts of every pair
that ends in one of them. There each token is looked up at once. Tokens of unseen pairs
go on to the table of their history, which has the backoff weights. A document's score
is the sum of what both tables find, so no model is sent anywhere. A word so frequent
that it would fill much of a table is counted beforehand and dealt by its history.

Words are lower-case (A-Z only); each text ends in an end token. Rows that share an id
are scored as one document. A null text is an empty one: only its end token.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfold.llm import buckets
from sparkfold.llm.rows import keyed
from sparkfold.llm.texts import CHUNK_BYTES, Words, mix, owners, text_chunks
from sparkfold.session import fresh_folder, shuffles_dropped
from sparkfold.tables import read_table

#: A document is held out of training if crc32 of its id as text leaves this remainder.
FOLDS, HELD_OUT = 7, 2
#: Pairs seen up to so many times are discounted.
DISCOUNTED = 5
BYTES_PER_TABLE = 9 << 20

#: Text and tokens that a task works on at once, small because each takes many times its size.
TEXT_BYTES = CHUNK_BYTES // 2
TOKENS = buckets.FLUSH_RECORDS // 2

START, END = (int(x) & ~0xFFFF for x in mix(np.array([2**63, 2**63 + 1], np.uint64)))
_HISTORY = np.uint64(0xFFFFFFFFFFFF0000)  # 48 bits tell words apart and cost two bytes less a token

TOKEN = {"word": np.uint64, "history": np.uint64, "key": np.int64, "held": np.uint8}
TIMES = {f"times_{r}": np.uint32 for r in range(1, DISCOUNTED + 1)}
DOCUMENT = {"key": np.int64, "known_log": np.float64, "seen_log": np.float64, "tokens": np.uint32, "known": np.uint32, "unseen": np.uint32} | TIMES
FOLLOWERS = {"history": np.uint64, "mass": np.uint64, "more": np.uint64} | TIMES
UNSEEN = {"history": np.uint64, "key": np.int64}
SCORE = {"key": np.int64, "n_tokens": np.int64, "n_known": np.int64, "base_score": np.float64, "score": np.float64}
SCORES = "key long, n_tokens long, n_known long, base_score double, score double"
TOTALS = [f"pairs_{r}" for r in range(1, DISCOUNTED + 2)] + ["train_tokens", "vocabulary"]
STORED = list(dict.fromkeys([*DOCUMENT, *FOLLOWERS]))


def _tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[buckets.Columns]:
    for rows, data, offsets in text_chunks(batches, max_bytes=TEXT_BYTES):
        words = Words(data, offsets, lower=True)
        keys = rows.column("key").to_numpy()
        held = np.array([zlib.crc32(str(k).encode()) % FOLDS == HELD_OUT for k in keys.tolist()], np.uint8)
        word = np.insert(words.hashes & _HISTORY, words.offsets[1:], END)
        doc = np.insert(owners(words.offsets), words.offsets[1:], np.arange(len(keys)))
        history = np.append(np.uint64(0), word[:-1])
        history[words.offsets[:-1] + np.arange(len(keys))] = START
        yield {"word": word, "history": history, "key": keys[doc], "held": held[doc]}


def _sums(group: np.ndarray, size: int, **values: np.ndarray) -> dict[str, np.ndarray]:
    return {c: np.bincount(group, v, size) for c, v in values.items()}


def _starts(*keys: np.ndarray) -> np.ndarray:
    new = np.ones(len(keys[0]), bool)
    new[1:] = False
    for key in keys:
        new[1:] |= key[1:] != key[:-1]
    return new


def _frequent(texts: DataFrame, total: int, tables: int) -> tuple[np.ndarray, np.ndarray]:
    """Words that a sample finds in an eighth of a table or more, and their exact counts in training."""

    def words(batches):
        for part in _tokens(batches):
            yield pa.RecordBatch.from_pydict({"word": part["word"].view(np.int64)})

    if tables == 1:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    sampled = texts.sample(min(1.0, buckets.SAMPLE_BYTES / total), seed=7).mapInArrow(words, "word long").toArrow().column("word").to_numpy()
    found, times = np.unique(sampled.view(np.uint64), return_counts=True)
    found = found[times > len(sampled) / tables / 8]

    def count(batches):
        totals = np.zeros(len(found), np.int64)
        for part in _tokens(batches):
            word = part["word"][part["held"] == 0]
            place = np.minimum(np.searchsorted(found, word), len(found) - 1)
            totals += np.bincount(place[found[place] == word], minlength=len(found))
        yield pa.RecordBatch.from_pydict({"at": np.arange(len(found)), "n": totals})

    counts = np.zeros(len(found), np.int64)
    if len(found):
        for row in texts.mapInArrow(count, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).collect():
            counts[row["at"]] = row["n"]
    return found, counts


def _look_up(part: buckets.Columns, tables: int, frequent: np.ndarray, frequent_counts: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Count the pairs of a range of words and look up its tokens: sums by document, by history, and unseen pairs."""
    # an array here has a value for every token of the table, so each goes as soon as it is used
    order = np.lexsort((part["history"], part["word"]))
    word, history, key, held = (part.pop(c)[order] for c in TOKEN)
    del order
    new_word, new_pair = _starts(word), _starts(word, history)
    words = word[new_word]
    del word
    number = np.cumsum(new_word, dtype=np.int32) - 1
    count = np.bincount(number, held == 0)
    here = count.sum()
    often = np.isin(words, frequent)
    count[often] = frequent_counts[np.searchsorted(frequent, words[often])]
    c = count[number]
    del number
    pair = np.cumsum(new_pair, dtype=np.int32) - 1
    pair_count = np.bincount(pair, held == 0)
    r = pair_count[pair]
    del pair, held
    seen = r > 0
    # what each document gets from this table
    keys = np.unique(key)
    doc = np.searchsorted(keys, key).astype(np.int32)
    logs = np.log10(count + 1)[np.cumsum(new_word, dtype=np.int32) - 1]
    sums = {"key": keys} | _sums(doc, len(keys), known_log=logs)
    np.log10(r, out=logs, where=seen)
    sums |= _sums(doc, len(keys), seen_log=logs)
    del logs
    sums |= _sums(doc, len(keys), known=c > 0, unseen=~seen, **{f"times_{k}": r == k for k in range(1, DISCOUNTED + 1)})
    sums["tokens"] = np.bincount(doc, minlength=len(keys))
    del doc
    yield buckets.pack((mix(keys.view(np.uint64)) % np.uint64(tables)).astype(np.int64), {c: sums[c].astype(t) for c, t in DOCUMENT.items()}, STORED)
    # what each history's seen followers take of the lower order, and how often they follow
    once = new_pair & seen
    histories, after = np.unique(history[once], return_inverse=True)
    r, c = r[once], c[once]
    sums = _sums(after, len(histories), mass=c + 1, more=np.where(r > DISCOUNTED, r, 0), **{f"times_{k}": r == k for k in range(1, DISCOUNTED + 1)})
    sums = {"history": histories} | sums
    by_history = lambda h: (tables + (h >> np.uint64(16)) % np.uint64(tables)).astype(np.int64)
    yield buckets.pack(by_history(histories), {c: sums[c].astype(t) for c, t in FOLLOWERS.items()}, STORED)
    yield buckets.pack(by_history(history[~seen]), {"history": history[~seen], "key": key[~seen]}, STORED)
    totals = [*(np.count_nonzero(pair_count == k) for k in range(1, DISCOUNTED + 2)), int(here), np.count_nonzero(count[~often])]
    yield pa.RecordBatch.from_pydict({"totals": [totals]})


def discounts(pairs: list[int]) -> np.ndarray:
    """Good-Turing discounts of pairs seen 1, 2, ... times, from how many pairs were; 1 where the counts give none."""
    r = np.arange(1, DISCOUNTED + 1)
    n = np.array(pairs, float)
    with np.errstate(divide="ignore", invalid="ignore"):
        top = (DISCOUNTED + 1) * n[-1] / n[0]
        d = ((r + 1) * n[1:] / (r * n[:-1]) - top) / (1 - top)
    return np.where(np.isfinite(d) & (d > 0) & (d <= 1), d, 1.0)


def _by_document(key: np.ndarray, **values: np.ndarray) -> buckets.Columns:
    """One record a document with the sums of its values; those not given are zero."""
    keys, doc = np.unique(key, return_inverse=True)
    sums = {c: np.bincount(doc, values[c], len(keys)) if c in values else np.zeros(len(keys)) for c in SCORE if c != "key"}
    return {"key": keys} | {c: v.astype(SCORE[c]) for c, v in sums.items()}


def _evaluate(table: pa.Table, tables: int, discount: np.ndarray, outcomes: int) -> pa.Table:
    """Scores by document, from its sums or from the backoff weights of its unseen pairs, packed for its last bucket."""
    if table.column("bucket")[0].as_py() < tables:
        part = buckets.unpack(table, DOCUMENT)
        lost = sum(part[f"times_{k}"] * np.log10(discount[k - 1]) for k in range(1, DISCOUNTED + 1))
        score = part["seen_log"] - part["known_log"] + lost - part["unseen"] * np.log10(outcomes)
        base = part["known_log"] - part["tokens"] * np.log10(outcomes)
        found = _by_document(part["key"], n_tokens=part["tokens"], n_known=part["known"], base_score=base, score=score)
    else:
        follows = pc.is_valid(table.column("mass"))
        part, unseen = buckets.unpack(table.filter(follows), FOLLOWERS), buckets.unpack(table.filter(pc.invert(follows)), UNSEEN)
        histories, at = np.unique(part["history"], return_inverse=True)
        total = part["more"] + sum(k * part[f"times_{k}"].astype(float) for k in range(1, DISCOUNTED + 1))
        taken = part["more"] + sum(k * discount[k - 1] * part[f"times_{k}"] for k in range(1, DISCOUNTED + 1))
        free = 1 + np.bincount(at, total - taken, len(histories))
        weight = np.log10(free / (1 - np.bincount(at, part["mass"] / outcomes, len(histories))))
        place = np.minimum(np.searchsorted(histories, unseen["history"]), max(0, len(histories) - 1))
        known = histories[place] == unseen["history"] if len(histories) else np.zeros(len(place), bool)
        found = _by_document(unseen["key"], score=np.where(known, weight[place], 0.0) if len(histories) else np.zeros(len(place)))
    return pa.Table.from_batches([buckets.pack((mix(found["key"].view(np.uint64)) % np.uint64(tables)).astype(np.int64), found)])


def _add_up(table: pa.Table) -> pa.Table:
    """One row for each document of a bucket."""
    part = buckets.unpack(table, SCORE)
    return pa.table(_by_document(part.pop("key"), **part))


def katz_scores(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row a document: log10 probability under the model (``score``) and under single words (``base_score``)."""
    spark = docs.sparkSession
    texts = keyed(docs, id_column, text_column).select("key", "text")
    total = buckets.text_bytes(texts)
    tables = buckets.bucket_count(total, BYTES_PER_TABLE)
    frequent, frequent_counts = _frequent(texts, total, tables)

    def send(batches):
        for part in buckets.collected(_tokens(batches), TOKENS):
            order = np.argsort(part["word"], kind="stable")  # equal words side by side compress
            part = {c: v[order] for c, v in part.items()}
            spread = np.where(np.isin(part["word"], frequent), part["history"] >> np.uint64(20), np.uint64(0))
            yield buckets.pack((((part["word"] >> np.uint64(24)) + spread) % np.uint64(tables)).astype(np.int64), part)

    def look_up(table: pa.Table) -> pa.Table:
        return pa.concat_tables([pa.Table.from_batches([b]) for b in _look_up(buckets.unpack(table, TOKEN), tables, frequent, frequent_counts)], promote_options="default").select(names)

    schema = buckets.packed_schema(STORED) + ", totals array<long>"
    names = ["bucket", *STORED, "totals"]
    counted = texts.mapInArrow(send, buckets.packed_schema(TOKEN)).groupBy("bucket").applyInArrow(look_up, schema)
    folder = fresh_folder(spark, "katz")
    with shuffles_dropped(spark):  # the tokens are several times the text
        counted.write.option("compression", "zstd").parquet(folder)
    stored = spark.read.schema(schema).parquet(folder)
    sums = stored.where("totals is not null").agg(*[F.coalesce(F.sum(F.col("totals")[i]), F.lit(0)) for i in range(len(TOTALS))]).first()
    *pairs, train_tokens, vocabulary = sums
    vocabulary += int(np.count_nonzero(frequent_counts))
    discount, outcomes = discounts(pairs), train_tokens + vocabulary + 1
    scored = stored.where("totals is null").drop("totals").groupBy("bucket").applyInArrow(
        lambda table: _evaluate(table, tables, discount, outcomes), buckets.packed_schema(SCORE)
    )
    return scored.groupBy("bucket").applyInArrow(_add_up, SCORES).select(
        F.col("key").alias("doc_id"), "n_tokens", "n_known", F.lit(train_tokens).alias("train_tokens"), "base_score", "score"
    ).withColumn("held_out", F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(FOLDS)) == HELD_OUT)


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model scores of all documents, six of seven of them in training."""
    return katz_scores(read_table(spark, folder, "documents"))
