"""Near-copies among vectors by a pivot-permutation index.

Reference vectors (pivots) are drawn from the table, so far apart that no vector is a
near-copy of two: a large group of near-copies gives one pivot, and the others tell its
members from the rest. Each vector is described by the few pivots nearest to it, and
near-copies have nearly the same ones. The inverted
lists hold vectors by label and by two of their pivots, so two vectors meet in a list
once they share two; a pair that shares more is compared in the first such list only.
Comparison is by cosine in double precision.

A long list is cut into blocks and every two blocks are compared in a task of their
own, so no task holds a list whole. A task returns link counts and, for each vector,
the smallest one of its links' group there: never the pairs.

Rows that share an id count as one vector (the smallest by value), a null id as the
smallest id. Vectors that are null, zero or hold a null or non-finite number, and
those without a label, are linked with nothing; neither are vectors of different lengths.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfold.llm.components import components
from sparkfold.llm.rows import NULL_KEY, column
from sparkfold.session import cut_lineage
from sparkfold.tables import read_table

LEAST_COSINE = 0.93
PIVOTS = 64
#: Vectors drawn to choose the pivots from.
DRAWN = 1024
NEAREST = 4
BLOCK = 1024
ROWS_PER_TASK = 50_000

LISTED = "vec_id long, label string, pivots long, list int, embedding array<double>"


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(float)
    vectors = flat.reshape(len(column), -1)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _apart(vectors: np.ndarray, least: float) -> np.ndarray:
    """The first vectors that lie more than twice the angle of a link from each other, up to the number of pivots."""
    most = np.cos(min(2 * np.arccos(least), np.pi))
    free, chosen = np.ones(len(vectors), bool), []
    while free.any() and len(chosen) < PIVOTS:
        chosen.append(int(free.argmax()))
        free &= vectors @ vectors[chosen[-1]] < most
        free[chosen[-1]] = False
    return vectors[chosen]


def _lists(vectors: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each vector's nearest pivots as bits, and its lists: the vector's number and the two pivots as one number."""
    near = min(NEAREST, len(pivots))
    if near < 2:  # too few pivots to share two: everything is in one list
        return np.full(len(vectors), 3, np.int64), np.arange(len(vectors)), np.full(len(vectors), 1, np.int32)
    top = np.sort(np.argsort(-(vectors @ pivots.T), axis=1, kind="stable")[:, :near], axis=1).astype(np.uint64)
    bits = (np.uint64(1) << top).sum(axis=1, dtype=np.uint64).view(np.int64)
    a, b = np.triu_indices(near, 1)
    lists = top[:, a] * np.uint64(64) + top[:, b]
    return bits, np.repeat(np.arange(len(vectors)), len(a)), lists.astype(np.int32).ravel()


def _linked(left: dict, right: dict | None, at: int, least: float) -> np.ndarray:
    """Which vectors of two blocks (or of one) are linked and have ``at`` as the first list they share."""
    other = right or left
    close = left["vectors"] @ other["vectors"].T >= least
    shared = left["pivots"][:, None] & other["pivots"][None, :]
    lowest = shared & (~shared + np.uint64(1))
    rest = shared ^ lowest
    first, second = np.uint64(1) << np.uint64(at // 64), np.uint64(1) << np.uint64(at % 64)
    close &= (lowest == first) & (rest & (~rest + np.uint64(1)) == second)
    if right is None:
        np.fill_diagonal(close, False)
    return close


def _compare(table: pa.Table, least: float) -> pa.Table:
    """Compare the blocks of each list in the table."""
    frame = table.select(["label", "list", "size", "low", "high"]).to_pandas()
    block, ids = table.column("block").to_numpy(), table.column("vec_id").to_numpy()
    pivots, embedding = table.column("pivots").to_numpy().view(np.uint64), table.column("embedding").combine_chunks()
    out = []
    for (_, at, _, low, high), rows in frame.groupby(["label", "list", "size", "low", "high"]).indices.items():
        sides = [rows[block[rows] == b] for b in dict.fromkeys((low, high))]
        parts = [{"vectors": _matrix(embedding.take(pa.array(s))), "pivots": pivots[s]} for s in sides if len(s)]
        if len(parts) < len(sides):
            continue
        close = _linked(parts[0], parts[1] if len(parts) > 1 else None, int(at), least)
        a = ids[sides[0]]
        b = ids[sides[-1]]
        if not close.any():
            continue
        # groups inside the blocks: the smallest id spreads over links until nothing changes
        most = np.iinfo(np.int64).max
        group_a, group_b = a.copy(), b.copy()
        while True:
            new_b = np.minimum(group_b, np.where(close, group_a[:, None], most).min(axis=0))
            new_a = np.minimum(group_a, np.where(close, new_b[None, :], most).min(axis=1))
            if (new_a == group_a).all() and (new_b == group_b).all():
                break
            group_a, group_b = new_a, new_b
        out.append(np.stack([a, close.sum(axis=1), group_a]))
        if len(parts) > 1:
            out.append(np.stack([b, close.sum(axis=0), group_b]))
    found = np.concatenate(out, axis=1) if out else np.zeros((3, 0), np.int64)
    found = found[:, found[1] > 0]
    return pa.table({"vec_id": found[0], "links": found[1], "group": found[2]})


def near_vectors(vectors: DataFrame, least: float = LEAST_COSINE, id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label") -> DataFrame:
    """One row a vector: ``vec_id``, ``n_links`` and ``component_id``, the smallest id its links reach."""
    own = vectors.select(
        F.coalesce(column(id_column).cast("long"), F.lit(NULL_KEY)).alias("vec_id"),
        column(vector_column).cast("array<double>").alias("embedding"),
        column(label_column).cast("string").alias("label"),
    )
    own = own.groupBy("vec_id").agg(F.min(F.struct("embedding", "label")).alias("of")).select("vec_id", "of.*")
    finite = F.forall("embedding", lambda x: F.coalesce((F.abs(x) < float("inf")) & ~F.isnan(x), F.lit(False)))
    usable = own.where(F.col("label").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))
    drawn = usable.orderBy(F.xxhash64("vec_id")).select("embedding").limit(DRAWN).toArrow().column("embedding").combine_chunks()
    sizes = np.asarray(drawn.value_lengths())
    pivots = {int(n): _apart(_matrix(drawn.take(pa.array(np.flatnonzero(sizes == n)))), least) for n in np.unique(sizes)}

    def describe(batches):
        for batch in batches:
            sizes = np.asarray(batch.column("embedding").value_lengths())
            for size in np.unique(sizes):
                rows = batch.take(pa.array(np.flatnonzero(sizes == size)))
                bits, number, lists = _lists(_matrix(rows.column("embedding")), pivots.get(int(size), np.zeros((0, size))))
                taken = rows.take(pa.array(number))
                yield pa.RecordBatch.from_pydict({"vec_id": taken.column("vec_id"), "label": taken.column("label"), "pivots": bits[number], "list": lists, "embedding": taken.column("embedding")})

    listed = usable.select("vec_id", "label", "embedding").mapInArrow(describe, LISTED).withColumn("size", F.size("embedding"))
    listed = cut_lineage(listed)
    blocks = listed.groupBy("label", "list", "size").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    tasks = max(1, listed.count() // ROWS_PER_TASK)
    dealt = (
        listed.join(blocks, ["label", "list", "size"])
        .withColumn("block", F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("low", F.least("block", "other"))
        .withColumn("high", F.greatest("block", "other"))
        .withColumn("bucket", F.pmod(F.xxhash64("label", "list", "size", "low", "high"), F.lit(tasks)))
    )
    found = cut_lineage(dealt.groupBy("bucket").applyInArrow(lambda table: _compare(table, least), "vec_id long, links long, group long"))
    groups = components(found.where("vec_id != group").select(F.col("vec_id").alias("a"), F.col("group").alias("b")).distinct())
    counts = found.groupBy("vec_id").agg(F.sum("links").alias("n_links"))
    return (
        own.select("vec_id")
        .join(counts, "vec_id", "left")
        .join(groups.toDF("vec_id", "component"), "vec_id", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
    )


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of near-copies among the embeddings; the first of each group is kept."""
    found = near_vectors(read_table(spark, folder, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
