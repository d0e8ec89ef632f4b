"""A Merkle tree over a dataset, and the check of received copies against it.

Every document is a leaf. The documents of one language form a tree in order of
their ids: each run of eight neighbours has one parent, whose digest covers theirs,
up to a single top. The tops of the languages are the leaves of one more tree, and
its top stands for the whole dataset. Whoever holds that digest can tell whether a
document is the original from the document and the digests beside its path.

Proofs are made for whole partitions of leaves at once (a multiproof): a partition
first works out which digests it lacks for all its paths together, fetches those
once, derives the digests that the paths share, and only then writes down the proof
of each document. No proof is ever shuffled.

Null values are hashed as such, a null language is a language of its own, and a
repeated row is one more leaf. Other columns of the table are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkfold.llm.rows import column
from sparkfold.operators.ordering import number_rows
from sparkfold.session import cut_lineage

#: Nodes under one parent.
FAN = 8

#: Levels that one task folds, and so the leaves of a partition: FAN ** FOLD_LEVELS.
FOLD_LEVELS = 4

#: The tree over the languages. Names of language trees start with a letter.
TOP = ""

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

NODE = "tree string, size long, level int, pos long, digest string"
LACKING = "tree string, part long, node_tree string, level int, pos long"
PROOF = "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def height(size: int) -> int:
    """Levels above the leaves of a tree of ``size`` leaves."""
    levels = 0
    while size > 1:
        size, levels = -(-size // FAN), levels + 1
    return levels


def leaf_digest(text: Column | None = None) -> Column:
    """The digest of a document, with ``text`` in place of its own text if given."""
    parts = []
    for name in FIELDS:
        value = (text if text is not None and name == "text" else column(name)).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def placed_leaves(docs: DataFrame, received: str | None = None) -> DataFrame:
    """Leaves with their tree, position from 0, and the sizes and places of their trees.

    Languages and ids may repeat at will: rows are dealt by range over language, id,
    digest and place in the input, so no task gets a whole language or a whole group of copies.
    """
    tree = F.coalesce(F.concat(F.lit("v"), column("lang")), F.lit("n"))  # null comes first
    copy = leaf_digest() if received is None else F.when(column(received).eqNullSafe(column("text")), leaf_digest()).otherwise(leaf_digest(column(received)))
    keys = ["tree", "doc_id", "leaf", "_row"]
    leaves = docs.select(tree.alias("tree"), column("doc_id").cast("long").alias("doc_id"), leaf_digest().alias("leaf"), copy.alias("copy"))
    leaves = leaves.withColumn("_row", F.monotonically_increasing_id())
    slices = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    leaves = leaves.repartitionByRange(slices, *keys).sortWithinPartitions(*keys).drop("_row").withColumn("_id", F.monotonically_increasing_id())
    leaves = cut_lineage(leaves.withColumn("_slice", F.shiftright("_id", 33)))

    runs = leaves.groupBy("_slice", "tree").agg(F.count(F.lit(1)).alias("_n"), F.min("_id").alias("_first"))
    earlier = Window.partitionBy("tree").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    sizes = runs.groupBy("tree").agg(F.sum("_n").alias("size"))
    trees = number_rows(sizes, ["tree"], name="place").withColumn("place", F.col("place") - 1)
    count = trees.count()
    placed = leaves.join(runs.join(trees, "tree"), ["_slice", "tree"])
    pos = F.col("_before") + F.col("_id") - F.col("_first")
    return placed.select("tree", "doc_id", "leaf", "copy", pos.alias("pos"), "size", "place", F.lit(count).cast("long").alias("trees"))


def runs_of(at: np.ndarray, digests: list[str]) -> tuple[np.ndarray, list[str]]:
    """The parents of sorted nodes, and the digests of each parent's children in a row."""
    parents, first = np.unique(at // FAN, return_index=True)
    bounds = [*first.tolist(), len(at)]
    return parents, ["".join(digests[a:b]) for a, b in zip(bounds, bounds[1:])]


def _fold(nodes: pa.Table) -> pa.Table:
    """The next levels above neighbouring nodes, up to the top of their tree."""
    nodes = nodes.sort_by("pos")
    tree, size, level = (nodes.column(c)[0].as_py() for c in ("tree", "size", "level"))
    at, digests = nodes.column("pos").to_numpy(), nodes.column("digest").to_pylist()
    levels, places, made = [], [], []
    for level in range(level + 1, min(level + FOLD_LEVELS, height(size)) + 1):
        at, runs = runs_of(at, digests)
        digests = [digest(run) for run in runs]
        levels += [level] * len(at)
        places += at.tolist()
        made += digests
    out = {"tree": [tree] * len(made), "size": [size] * len(made), "level": levels, "pos": places, "digest": made}
    return pa.Table.from_pydict(out, pa.schema([("tree", pa.string()), ("size", pa.int64()), ("level", pa.int32()), ("pos", pa.int64()), ("digest", pa.string())]))


def tree_nodes(leaves: DataFrame) -> DataFrame:
    """All nodes above the leaves (``tree, size, level 0, pos, digest``) of any number of trees."""
    largest = leaves.agg(F.max("size")).first()[0] or 0
    found, last = [], leaves
    for level in range(0, height(largest), FOLD_LEVELS):
        group = F.expr(f"pos div {FAN**FOLD_LEVELS}").alias("part")
        made = cut_lineage(last.groupBy("tree", group).applyInArrow(_fold, NODE))
        found.append(made)
        last = made.where(F.col("level") == level + FOLD_LEVELS)
    out = leaves.limit(0)
    for made in found:
        out = out.unionByName(made)
    return out


def lacking_nodes(at: np.ndarray, size: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each level, the fewest nodes that the paths of these leaves need and their own subtrees don't give."""
    level = 0
    while size > 1:
        parents = np.unique(at // FAN)
        children = (parents[:, None] * FAN + np.arange(FAN)).ravel()
        yield level, np.setdiff1d(children[children < size], at, assume_unique=True)
        at, size, level = parents, -(-size // FAN), level + 1


def _lacking(leaves: pa.Table) -> pa.Table:
    tree, part, size, place, trees = (leaves.column(c)[0].as_py() for c in ("tree", "part", "size", "place", "trees"))
    rows = []
    for name, paths in ((tree, lacking_nodes(np.unique(leaves.column("pos").to_numpy()), size)), (TOP, lacking_nodes(np.array([place]), trees))):
        rows += [(tree, part, name, level, pos) for level, places in paths for pos in places.tolist()]
    kinds = [("tree", pa.string()), ("part", pa.int64()), ("node_tree", pa.string()), ("level", pa.int32()), ("pos", pa.int64())]
    return pa.Table.from_arrays([pa.array([r[i] for r in rows], kind) for i, (_, kind) in enumerate(kinds)], schema=pa.schema(kinds))


def _paths(at: np.ndarray, digests: list[str], size: int, fetched: dict[int, list[tuple[int, str]]]) -> tuple[list[dict[int, str]], str]:
    """For each level the children of every parent in a row, and the top's digest."""
    levels = []
    for level in range(height(size)):
        known = dict(zip(at.tolist(), digests)) | dict(fetched.get(level, ()))
        places = sorted(known)
        at, runs = runs_of(np.array(places), [known[p] for p in places])
        levels.append(dict(zip(at.tolist(), runs)))
        digests = [digest(run) for run in runs]
    return levels, digests[0]


def _prove(leaves: pa.Table, nodes: pa.Table) -> pa.Table:
    """Proofs of the leaves of a partition, and the top that each received copy leads to."""
    size, place, trees = (leaves.column(c)[0].as_py() for c in ("size", "place", "trees"))
    fetched: dict[bool, dict[int, list]] = {False: {}, True: {}}
    for name, level, pos, value in zip(*(nodes.column(c).to_pylist() for c in ("node_tree", "level", "pos", "digest"))):
        fetched[name == TOP].setdefault(level, []).append((pos, value))
    leaves = leaves.sort_by("pos")
    at, own = leaves.column("pos").to_numpy(), leaves.column("leaf").to_pylist()
    levels, subroot = _paths(at, own, size, fetched[False])
    upper, root = _paths(np.array([place]), [subroot], trees, fetched[True])

    width = len(root)
    proofs, folded = [], []
    for pos, value in zip(at.tolist(), leaves.column("copy").to_pylist()):
        beside = []
        for start, path in ((pos, levels), (place, upper)):
            for runs in path:
                start, child = divmod(start, FAN)
                left, right = runs[start][: child * width], runs[start][(child + 1) * width :]
                beside += [left, right]
                value = digest(left + value + right)
        proofs.append(digest("".join(beside)))
        folded.append(value)
    n = len(own)
    out = [leaves.column("doc_id"), own, [subroot] * n, [root] * n, proofs, folded, [value == root for value in folded]]
    return pa.Table.from_arrays(
        [x if isinstance(x, pa.ChunkedArray) else pa.array(x) for x in out],
        names=["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"],
    )


def verified_documents(docs: DataFrame, received: str | None = None) -> DataFrame:
    """Each document's leaf, the digests above it, its proof, and whether the received copy passes.

    ``received`` names a column with the text as it arrived; without it the documents
    are checked as they are. ``folded_root`` is what the copy and the proof lead to;
    a copy is ``verified`` if that is the root. An empty table gives no rows.
    """
    leaves = cut_lineage(placed_leaves(docs, received))
    base = leaves.select("tree", "size", F.lit(0).alias("level"), "pos", F.col("leaf").alias("digest"))
    nodes = base.unionByName(tree_nodes(base))
    tops = leaves.select("tree", "place", "trees").distinct()
    subroots = nodes.join(tops, "tree").where((F.col("pos") == 0) & (F.col("level") == height_of("size")))
    upper = cut_lineage(subroots.select(F.lit(TOP).alias("tree"), F.col("trees").alias("size"), F.lit(0).alias("level"), F.col("place").alias("pos"), "digest"))
    nodes = nodes.unionByName(upper).unionByName(tree_nodes(upper))

    parts = leaves.withColumn("part", F.expr(f"pos div {FAN**FOLD_LEVELS}"))
    lacking = parts.groupBy("tree", "part").applyInArrow(_lacking, LACKING)
    found = lacking.join(nodes.select(F.col("tree").alias("node_tree"), "level", "pos", "digest"), ["node_tree", "level", "pos"])
    return parts.groupBy("tree", "part").cogroup(found.groupBy("tree", "part")).applyInArrow(_prove, PROOF)


def height_of(size: str) -> Column:
    """``height`` of a column, in whole numbers."""
    levels = F.lit(0)
    for level in range(21):  # FAN ** 21 exceeds every long
        levels = levels + (F.col(size) > F.lit(FAN**level)).cast("int")
    return levels
