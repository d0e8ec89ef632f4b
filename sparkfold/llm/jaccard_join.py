"""Groups of documents with similar word shingles: an exact Jaccard join by PartEnum signatures.

Similar sets differ in few elements. So the domain of shingle hashes is cut into
parts, more of them than two similar sets of a size band can differ in elements:
then some part holds the same elements of both. What a set holds of a part is a
signature, and sets are compared only if they share one.

* Sets of sizes up to a factor of two form a band with its own number of parts. A
  set also signs for the next band if a partner can be there.
* A set that fills t parts and differs from any partner in at most d elements needs
  to send only its first d + 1 signatures in an order all sets agree on. Signatures
  that a sample found often come last, then large ones come first: a passage that
  many different documents share is rarely among those sent.
* A set that fills no more than d parts sends all, and also its first single
  shingles, which two such sets must share.

A sketch of two to four parity bits an element bounds from below in how many elements two sets
differ, which spares most dissimilar pairs a look at their texts. Its shortest form, eight
words, is looked at first. The pairs that pass are
compared in full before they count as linked. Equal sets travel as one, so
copies make no pairs. Rows that share an id count as one document.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfold.llm import buckets
from sparkfold.llm.components import components
from sparkfold.llm.rows import keyed, restored
from sparkfold.llm.texts import SpanHashes, Words, mix, text_chunks
from sparkfold.session import cut_lineage
from sparkfold.tables import read_table

SHINGLE = 5
#: Linked: intersection / union of at least 75 / 100.
SIMILARITY = (75, 100)
#: Small, since one task may get several buckets and holds them all.
BYTES_PER_BUCKET = 4 << 20
#: 64-bit words of the shortest sketch.
LEAST_WORDS = 8
#: In a group of up to so many sets with one signature, all pairs are compared at once.
SMALL_GROUP = 6
#: Up to so many ids (8 bytes each) are sent to every task.
MOST_BROADCAST_KEYS = 1 << 20

SIGNED = {"signature": np.uint64, "set": np.int64}
SIZED = {"key": np.int64, "set": np.int64, "size": np.uint32}


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each document, in order, with n + 1 offsets.

    A document with fewer words than a shingle has all its words as one.
    """
    words = Words(data, offsets, lower=True)
    count = np.diff(words.offsets)
    shingles = np.where(count > 0, np.maximum(count - SHINGLE + 1, 1), 0)
    doc = np.repeat(np.arange(len(count)), shingles)
    start = np.arange(len(doc)) - np.repeat(np.cumsum(shingles) - shingles, shingles) + words.offsets[doc]
    found = SpanHashes(words.hashes).of(start, np.minimum(start + SHINGLE, words.offsets[doc + 1]))
    order = np.lexsort((found, doc))
    found, doc = found[order], doc[order]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (doc[1:] != doc[:-1])
    found, doc = found[new], doc[new]
    return found, np.searchsorted(doc, np.arange(len(count) + 1))


def _first_of_each(doc: np.ndarray, keys: tuple[np.ndarray, ...], most: np.ndarray) -> np.ndarray:
    """Positions of the first ``most[doc]`` items of each document by ``keys``."""
    order = np.lexsort((*keys[::-1], doc))
    sorted_doc = doc[order]
    rank = np.arange(len(doc)) - np.searchsorted(sorted_doc, sorted_doc)
    return order[rank < most[sorted_doc]]


def _signatures(shingles: np.ndarray, offsets: np.ndarray, common: np.ndarray, all_of_them: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Signatures and the document number of each."""
    size = np.diff(offsets)
    num, den = SIMILARITY
    partner = size * den // num
    band = np.frexp(size.astype(float))[1]
    differ = partner - size  # most elements that two similar sets differ in: the larger holds the smaller
    out = []
    for step in (0, 1):
        signs = (size > 0) & ((np.frexp(partner.astype(float))[1] > band) if step else True)
        doc = np.repeat(np.arange(len(size)), np.where(signs, size, 0))
        if not len(doc):
            continue
        element = shingles[np.repeat(signs, size)]
        own = (band + step).astype(np.uint64)
        parts = np.ceil(0.42 * 2.0 ** (band + step)).astype(np.uint64)[doc]
        part = (element >> np.uint64(20)) % parts
        order = np.argsort((doc.astype(np.uint64) << np.uint64(40)) | part, kind="stable")
        doc_s, part_s = doc[order], part[order]
        new = np.ones(len(order), bool)
        new[1:] = (doc_s[1:] != doc_s[:-1]) | (part_s[1:] != part_s[:-1])
        at = np.flatnonzero(new)
        held = np.diff(np.append(at, len(order)))
        filled = doc_s[at]
        signature = mix(np.add.reduceat(mix(element[order]), at) + own[filled])
        if all_of_them:
            out.append((signature, filled))
            continue
        few = np.bincount(filled, minlength=len(size)) <= differ
        first = _first_of_each(filled, (np.isin(signature, common), -held, signature), differ + 1)
        out.append((signature[first], filled[first]))
        single = few[doc]
        if single.any():
            one, doc_1 = mix(element[single] ^ (own[doc[single]] << np.uint64(56))), doc[single]
            first = _first_of_each(doc_1, (np.isin(one, common), one), size - -(-size * num // den) + 1)
            out.append((one[first], doc_1[first]))
    if not out:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    return tuple(np.concatenate(x) for x in zip(*out))


def _set_ids(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One hash for each whole set."""
    sums = np.append(np.uint64(0), np.cumsum(mix(shingles), dtype=np.uint64))
    return mix(sums[offsets[1:]] - sums[offsets[:-1]] + np.diff(offsets).astype(np.uint64)).view(np.int64)


def _parity_words(size: np.ndarray) -> np.ndarray:
    """64-bit words of a set's sketch: a power of two, at least ``LEAST_WORDS``."""
    return 1 << np.maximum(LEAST_WORDS.bit_length() - 1, np.frexp(np.maximum(size, 1).astype(float))[1].astype(np.int64) - 5)


def _parity(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sketches one after another: each bit the parity of the elements that fall there.

    Two sets differ in at least as many elements as sketches of one length do in
    bits; the halves of a longer one, laid over each other, make the shorter.
    """
    size = np.diff(offsets)
    words = _parity_words(size)
    doc = np.repeat(np.arange(len(size)), size)
    bits = (words * 64)[doc].astype(np.uint64)
    place = ((np.cumsum(words) - words) * 64)[doc] + (shingles >> np.uint64(11) & (bits - np.uint64(1))).astype(np.int64)
    odd = (np.bincount(place, minlength=int(words.sum()) * 64) & 1).astype(np.uint8)
    return np.packbits(odd, bitorder="little").view(np.int64)


def _lists(rows: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.arange(0, rows.size + 1, rows.shape[1], dtype=np.int32), rows.ravel())


def _signed(batches: Iterable[pa.RecordBatch], common: np.ndarray) -> Iterator[tuple[buckets.Columns, buckets.Columns, np.ndarray]]:
    for rows, data, offsets in text_chunks(batches):
        shingles, bounds = shingle_sets(data, offsets)
        ids = _set_ids(shingles, bounds)
        signature, doc = _signatures(shingles, bounds, common)
        sized = {"key": rows.column("key").to_numpy(), "set": ids, "size": np.diff(bounds).astype(np.uint32)}
        yield {"signature": signature, "set": ids[doc]}, sized, _parity(shingles, bounds)


def _common_signatures(texts: DataFrame, total: int) -> np.ndarray:
    """Signatures that several documents of a sample share. They only order signatures."""

    def sampled(batches):
        for _, data, offsets in text_chunks(batches):
            shingles, bounds = shingle_sets(data, offsets)
            yield pa.RecordBatch.from_pydict({"signature": _signatures(shingles, bounds, np.zeros(0, np.uint64), True)[0].view(np.int64)})

    if not total:
        return np.zeros(0, np.uint64)
    found = texts.sample(min(1.0, buckets.SAMPLE_BYTES / total), seed=7).mapInArrow(sampled, "signature long").toArrow()
    values, counts = np.unique(found.column("signature").to_numpy().view(np.uint64), return_counts=True)
    return values[counts > 2]


def _group_pairs(signature: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of sets that share a signature: all in small groups, in large ones each with the first; and which rows are in large groups."""
    group = np.cumsum(np.append(True, signature[1:] != signature[:-1])) - 1
    count = np.bincount(group)
    start = np.cumsum(count) - count
    rank = np.arange(len(ids)) - start[group]
    small = count[group] <= SMALL_GROUP
    a, b = [ids[start[group[~small & (rank > 0)]]]], [ids[~small & (rank > 0)]]
    for back in range(1, SMALL_GROUP):
        at = np.flatnonzero(small & (rank >= back))
        a.append(ids[at - back])
        b.append(ids[at])
    return np.concatenate(a), np.concatenate(b), ~small


def _candidates(texts: DataFrame) -> DataFrame:
    """Rows (``kind``, ``a``, ``b``, ``size``, ``parity``, ``brief``: its shortest form): documents with their set, pairs of sets, members of large groups."""
    total = buckets.text_bytes(texts)
    n = buckets.bucket_count(total, BYTES_PER_BUCKET)
    common = _common_signatures(texts, total)
    columns = ["signature", "set", "key", "size", "parity"]

    def send(batches):
        sizes = []

        def signed():
            for signs, sized, parity in _signed(batches, common):
                row = buckets.pack(np.full(len(sized["key"]), n + int(sized["key"][0]) % n), sized, columns)
                sizes.append(row.set_column(row.schema.get_field_index("parity"), "parity", pa.array([parity.tobytes()], pa.binary())))
                yield signs

        for part in buckets.collected(signed()):
            order = np.lexsort((part["set"], part["signature"]))
            part = {c: v[order] for c, v in part.items()}
            new = np.ones(len(order), bool)
            new[1:] = (part["signature"][1:] != part["signature"][:-1]) | (part["set"][1:] != part["set"][:-1])
            yield buckets.pack((part["signature"][new] % np.uint64(n)).astype(np.int64), {c: v[new] for c, v in part.items()}, columns)
            yield from sizes
            sizes.clear()
        yield from sizes

    def match(table: pa.Table) -> pa.Table:
        if table.column("bucket")[0].as_py() >= n:
            part = buckets.unpack(table, SIZED)
            words = np.frombuffer(b"".join(table.column("parity").to_pylist()), np.int64)
            bounds = np.append(0, np.cumsum(_parity_words(part["size"])))
            return pa.table({
                "kind": np.zeros(len(part["key"]), np.int32),
                "a": part["key"],
                "b": part["set"],
                "size": part["size"].astype(np.int64),
                "parity": pa.ListArray.from_arrays(bounds.astype(np.int32), words),
                "brief": _lists(np.bitwise_xor.reduceat(words.reshape(-1, LEAST_WORDS), bounds[:-1] // LEAST_WORDS)),
            })
        part = buckets.unpack(table, SIGNED)
        order = np.lexsort((part["set"], part["signature"]))
        signature, ids = part["signature"][order], part["set"][order]
        new = np.append(True, (signature[1:] != signature[:-1]) | (ids[1:] != ids[:-1]))
        signature, ids = signature[new], ids[new]
        a, b, large = _group_pairs(signature, ids)
        pairs = np.unique(np.stack([np.minimum(a, b), np.maximum(a, b)], axis=1), axis=0)
        kind = np.repeat(np.array([1, 2], np.int32), [len(pairs), large.sum()])
        return pa.table({
            "kind": kind,
            "a": np.append(pairs[:, 0], signature[large].view(np.int64)),
            "b": np.append(pairs[:, 1], ids[large]),
            "size": np.zeros(len(kind), np.int64),
            "parity": pa.nulls(len(kind), pa.list_(pa.int64())),
            "brief": pa.nulls(len(kind), pa.list_(pa.int64())),
        })

    packed = texts.mapInArrow(send, buckets.packed_schema(columns))
    return cut_lineage(packed.groupBy("bucket").applyInArrow(match, "kind int, a long, b long, size long, parity array<long>, brief array<long>"))


def _similar(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (``a``, ``b``: keys) whose shingle sets are similar, from their whole texts."""
    num, den = SIMILARITY

    def compare(batches):
        for rows, data, offsets in text_chunks(batches, "text_a"):
            left, at = shingle_sets(data, offsets)
            kept = []
            start = 0
            for part, data_b, offsets_b in text_chunks([rows], "text_b"):
                right, at_b = shingle_sets(data_b, offsets_b)
                for i in range(len(part)):
                    a, b = left[at[start + i] : at[start + i + 1]], right[at_b[i] : at_b[i + 1]]
                    place = np.searchsorted(a, b)
                    both = int(np.count_nonzero(a[np.minimum(place, len(a) - 1)] == b)) if len(a) else 0
                    kept.append(both * den >= num * (len(a) + len(b) - both))
                start += len(part)
            yield rows.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))

    pairs = cut_lineage(pairs)
    wanted = pairs.select(F.col("a").alias("key")).union(pairs.select("b")).distinct()
    if wanted.count() <= MOST_BROADCAST_KEYS:  # else Spark shuffles all texts to find those of the pairs
        wanted = F.broadcast(wanted)
    texts = texts.join(wanted, "key", "left_semi")
    joined = pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
    return joined.select("a", "b", "text_a", "text_b").mapInArrow(compare, "a long, b long")


def similar_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row a document: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id its links reach.

    A null text, or one without words, is linked with nothing.
    """
    texts = keyed(docs, id_column, text_column).select("key", "text")
    found = _candidates(texts)
    sized = found.where("kind = 0").select(F.col("a").alias("doc_id"), F.col("b").alias("set"), F.col("size").alias("n_shingles"))
    first = found.where("kind = 0 and size > 0").groupBy(F.col("b").alias("set")).agg(F.min_by(F.struct(F.col("a").alias("doc"), "size", "parity", "brief"), "a").alias("of")).select("set", "of.*")

    near = found.where("kind = 1").select("a", "b").distinct()
    near = near.join(_named(first, "x").withColumnRenamed("set_x", "a"), "a").join(_named(first, "y").withColumnRenamed("set_y", "b"), "b")
    links = cut_lineage(_similar(near.where(_may_be_similar()).select(F.col("doc_x").alias("a"), F.col("doc_y").alias("b")), texts))
    groups = components(links)
    members = found.where("kind = 2").select(F.col("a").alias("signature"), F.col("b").alias("set")).join(first.select("set", "doc"), "set")
    more = _across_components(members, first, groups)
    if more is not None:
        links = links.union(cut_lineage(_similar(more, texts)))
        groups = components(links)
    return (
        sized.join(first, "set", "left")
        .join(groups.withColumnRenamed("node", "doc"), "doc", "left")
        .select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce("component", "doc")).otherwise(F.col("doc_id")).alias("component_id"))
    )


def _named(sets: DataFrame, suffix: str) -> DataFrame:
    return sets.toDF(*[f"{c}_{suffix}" for c in sets.columns])


def _may_be_similar():
    """False only where the parity bits of sets x and y prove that they differ in too many elements."""
    num, den = SIMILARITY
    words = F.least(F.size("parity_x"), F.size("parity_y"))

    def folded(parity: str):
        return F.when(F.size(parity) > words, F.zip_with(F.slice(parity, 1, words), F.slice(parity, words + 1, words), lambda x, y: x.bitwiseXOR(y))).otherwise(F.col(parity))

    bits = F.aggregate(F.zip_with(folded("parity_x"), folded("parity_y"), lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda total, n: total + n)
    most = (F.col("size_x") + F.col("size_y")) * (den - num)
    few = sum((F.bit_count(F.col("brief_x")[i].bitwiseXOR(F.col("brief_y")[i])) for i in range(LEAST_WORDS)), F.lit(0))
    return (
        F.when(F.abs(F.col("size_x") - F.col("size_y")) * (den + num) > most, F.lit(False))
        .when(few * (den + num) > most, F.lit(False))
        .otherwise(bits * (den + num) <= most)
    )


def _across_components(members: DataFrame, first: DataFrame, groups: DataFrame) -> DataFrame | None:
    """Pairs still open in large groups of one signature.

    Members outside the group's largest component are compared with that component,
    once however many signatures they share with it, and with each other.
    """
    known = cut_lineage(members.join(groups.withColumnRenamed("node", "doc"), "doc", "left").select("signature", "doc", F.coalesce("component", "doc").alias("component")))
    counts = known.groupBy("signature", "component").count()
    largest = counts.groupBy("signature").agg(F.max_by("component", F.struct("count", "component")).alias("main"), F.count("*").alias("n")).where("n > 1").drop("n")
    outside = cut_lineage(known.join(largest, "signature").where("component != main"))
    if outside.isEmpty():
        return None
    sketches = first.select("doc", "size", "parity", "brief")
    grouped = sketches.join(groups.withColumnRenamed("node", "doc"), "doc", "left").withColumn("component", F.coalesce("component", "doc"))
    left, right = _named(outside.select("doc", "main").distinct().join(sketches, "doc"), "x"), _named(grouped, "y")
    with_main = left.join(right, (F.col("main_x") == F.col("component_y")) & _may_be_similar())
    apart = outside.select("signature", "doc", "component").join(sketches, "doc")
    left, right = _named(apart, "x"), _named(apart, "y")
    others = left.join(right, (F.col("signature_x") == F.col("signature_y")) & (F.col("component_x") < F.col("component_y")) & _may_be_similar())
    pairs = with_main.select("doc_x", "doc_y").union(others.select("doc_x", "doc_y"))
    return pairs.select(F.least("doc_x", "doc_y").alias("a"), F.greatest("doc_x", "doc_y").alias("b")).distinct()


def similar_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose five-word shingles overlap by three quarters."""
    return similar_groups(read_table(spark, folder, "documents"))


def keep_one_of_each_group(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The document with the smallest id of each group; of rows that repeat both its id and its text, one.

    Different texts are documents of their own, also if they share an id or have none.
    Documents without words stay. Columns stay as they are.
    """
    own = keyed(docs, id_column, text_column).withColumn("doc", F.xxhash64("key", "text"))
    groups = similar_groups(own.select("doc", "text"), "doc", "text").select(F.col("doc_id").alias("doc"), "component_id")
    first = groups.join(own.select("doc", "key").distinct(), "doc").groupBy("component_id").agg(F.min(F.struct("key", "doc"))["doc"].alias("doc"))
    return restored(own.join(first, "doc", "left_semi").dropDuplicates(["doc"]), docs.columns, text_column)
