"""The tree of shared conversation openings, with totals for every subtree.

Conversations that begin with the same turns share the nodes of these turns, so a model
can read a shared opening once. A node is named by the smallest conversation that runs
through it and its depth. The nodes of one name form a path down the tree, and every
other path hangs from a node of a conversation with a smaller id.

Totals go up the tree by time-forward processing. Paths are visited from the deepest to
the highest, and each sends its total to its parent through a priority queue in the order
of the visits. This happens inside shards first: a shard is a largest subtree that few
conversations run through, so its queue stays within a task's memory. The totals of the
shard roots then go up the part of the tree above them, which has few nodes by
construction. Running sums along the paths give the totals of all nodes.

No task holds a whole conversation: turns are dealt by range, and the identity of an
opening is a digest that slices of a conversation contribute to one by one.

Turns are in order of ``turn`` with null first, turns of one number by role and then
digest of the text; a repeated row is one more turn. A null role or text counts as
empty. Turns without a conversation id are left out. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkfold.operators.ordering import running_sums
from sparkfold.session import cut_lineage

#: Conversations through the root of a shard.
SHARD_CONVERSATIONS = 1 << 14

#: Nodes above all shards; shards grow beyond their usual size before these exceed it.
MOST_UPPER_NODES = 1 << 17

OPENING = ["depth", "a", "b"]  # a and b are two halves of a digest
ENDS = "depth long, a long, b long, ends_sha256 string"
NO_ENDS = sha256(b"").hexdigest()


def opening_rows(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for every conversation and depth, from 0 for the root on, with the opening up to there.

    The digest of an opening is the exclusive or of digests of its turns and their places.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    keys = ["conv_id", "turn", "role", "x", "y", "_row"]
    marks = turns.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long").alias("conv_id"),
        "turn",
        role.alias("role"),
        F.xxhash64(F.lit(1), role, text).alias("x"),
        F.xxhash64(F.lit(2), role, text).alias("y"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"),
        F.monotonically_increasing_id().alias("_row"),
    )
    slices = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    marks = marks.repartitionByRange(slices, *keys).sortWithinPartitions(*keys).select("conv_id", "x", "y", "words", F.monotonically_increasing_id().alias("_id"))
    marks = cut_lineage(marks.withColumn("_slice", F.shiftright("_id", 33)))

    run, whole = ["_slice", "conv_id"], Window.partitionBy("conv_id")
    earlier = whole.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    runs = marks.groupBy(*run).agg(F.count(F.lit(1)).alias("_n"), F.min("_id").alias("_first"))
    runs = runs.select(*run, "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"), F.sum("_n").over(whole).alias("length"))
    placed = marks.join(runs, run).withColumn("depth", F.col("_before") + F.col("_id") - F.col("_first") + 1)
    placed = placed.select(*run, "depth", "length", "words", F.xxhash64("depth", "x").alias("x"), F.xxhash64("depth", "y").alias("y"))

    parts = placed.groupBy(*run).agg(F.bit_xor("x").alias("_x"), F.bit_xor("y").alias("_y"))
    parts = parts.select(*run, *[F.coalesce(F.bit_xor(c).over(earlier), F.lit(0)).alias(c) for c in ("_x", "_y")])
    so_far = Window.partitionBy(*run).orderBy("depth").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    halves = [F.col(f"_{c}").bitwiseXOR(F.bit_xor(c).over(so_far)).alias(name) for c, name in (("x", "a"), ("y", "b"))]
    openings = placed.join(parts, run).select("conv_id", "depth", "length", "words", *halves)

    lengths = runs.groupBy("conv_id").agg(F.max("length").alias("length"))
    ids = conversations.where(F.col("conv_id").isNotNull()).select(F.col("conv_id").cast("long").alias("conv_id"))
    ids = ids.unionByName(lengths.select("conv_id")).distinct().join(lengths, "conv_id", "left")
    zero = F.lit(0).cast("long")
    roots = ids.select("conv_id", zero.alias("depth"), F.coalesce("length", zero).alias("length"), zero.alias("words"), zero.alias("a"), zero.alias("b"))
    return openings.unionByName(roots)


def pass_up(paths: pa.Table) -> pa.Table:
    """Add the totals of paths to those they hang from, the deepest first; a null parent takes none.

    A parent begins higher up than its children, so it comes after all of them, and the
    message at the head of the queue is always for the next path that has any.
    """
    ids, levels, parents = (paths.column(c).to_pylist() for c in ("conv_id", "level", "parent"))
    leaves, saved = (paths.column(c).to_pylist() for c in ("leaves", "saved"))
    level_of = dict(zip(ids, levels))
    queue: list[tuple[int, int, int, int]] = []
    for i in np.lexsort((ids, -np.array(levels))).tolist():
        while queue and queue[0][1] == ids[i]:
            _, _, more_leaves, more_saved = heappop(queue)
            leaves[i] += more_leaves
            saved[i] += more_saved
        if parents[i] is not None:
            heappush(queue, (-level_of[parents[i]], parents[i], leaves[i], saved[i]))
    for name, values in (("leaves", leaves), ("saved", saved)):
        paths = paths.set_column(paths.schema.get_field_index(name), name, pa.array(values, pa.int64()))
    return paths


def end_digests(openings: DataFrame) -> DataFrame:
    """For each opening that is a whole conversation, the digest of the ids of those conversations.

    The ids come in order and are digested as they pass, however many share an opening.
    """

    def digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, state = None, None
        for batch in batches:
            keys = np.stack([batch.column(c).to_numpy() for c in OPENING], axis=1)
            first = np.flatnonzero(np.append(True, (keys[1:] != keys[:-1]).any(axis=1))) if len(keys) else np.zeros(0, int)
            ids, done = batch.column("conv_id").to_pylist(), []
            for start, end in zip(first.tolist(), [*first[1:].tolist(), len(ids)]):
                key, text = tuple(keys[start].tolist()), ",".join(map(str, ids[start:end])).encode()
                if key == last:
                    state.update(b"," + text)
                    continue
                if last is not None:
                    done.append((*last, state.hexdigest()))
                last, state = key, sha256(text)
            yield _rows(done)
        if last is not None:
            yield _rows([(*last, state.hexdigest())])

    def _rows(rows: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.int64()] * 3 + [pa.string()]
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)], [*OPENING, "ends_sha256"])

    ends = openings.where("depth = length").select(*OPENING, "conv_id")
    return ends.repartition(*OPENING).sortWithinPartitions(*OPENING, "conv_id").mapInArrow(digests, ENDS)


def named_paths(openings: DataFrame, nodes: DataFrame, light: Column, upper: DataFrame) -> DataFrame:
    """For each conversation that names nodes: where its path begins, what it hangs from, and its shard.

    Nodes that many conversations run through are few and are broadcast, so no busy
    opening meets its node in one task.
    """
    marked = openings.select("conv_id", *OPENING).join(F.broadcast(upper), OPENING, "left")
    rest = marked.where("owner is null").drop("owner", "n_convs").join(nodes.where(light).select(*OPENING, "owner", "n_convs"), OPENING)
    met = marked.where("owner is not null").unionByName(rest)
    own = F.col("owner") == F.col("conv_id")
    paths = met.groupBy("conv_id").agg(
        F.min(F.when(own, F.col("depth"))).alias("top"),
        F.max(F.when(~own, F.struct("depth", "owner", "n_convs"))).alias("above"),
        F.min(F.when(light, F.struct("depth", "owner")))["owner"].alias("shard"),
    )
    return paths.where("top is not null").select(
        "conv_id", "top", F.col("above.owner").alias("above"), F.col("above.depth").alias("above_depth"), F.col("above.n_convs").alias("n_convs"), "shard"
    )


def prefix_trie(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Every node of the tree of the turns' openings.

    ``turns`` has ``conv_id, turn, role, text``; ``conversations`` has ``conv_id`` and
    adds conversations without turns. Gives ``conv_id`` (the smallest through the node),
    ``depth``, ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves``,
    ``saved_tokens`` (words that need no second reading, in the whole subtree) and
    ``ends_sha256`` (a digest of the conversations that end here). Without any
    conversation there is no node.
    """
    openings = cut_lineage(opening_rows(turns, conversations))
    nodes = openings.groupBy(*OPENING).agg(F.min(F.struct("conv_id", "length")).alias("first"), F.count(F.lit(1)).alias("n_convs"), F.max("words").alias("words"))
    nodes = cut_lineage(nodes.select(*OPENING, F.col("first.conv_id").alias("owner"), F.col("first.length").alias("length"), "n_convs", "words"))

    rows = openings.count()
    limit = max(SHARD_CONVERSATIONS, rows // MOST_UPPER_NODES)
    light = F.col("n_convs") <= limit
    upper = nodes.where(~light).select(*OPENING, "owner", "n_convs")  # at most openings / limit rows
    paths = cut_lineage(named_paths(openings, nodes, light, upper))

    hanging = paths.where("above is not null").groupBy(F.col("above").alias("owner"), F.col("above_depth").alias("depth")).agg(F.count(F.lit(1)).alias("hanging"))
    nodes = nodes.join(hanging, ["owner", "depth"], "left").withColumn("n_children", F.coalesce("hanging", F.lit(0)) + (F.col("depth") < F.col("length")).cast("long"))
    nodes = nodes.withColumn("leaves", (F.col("n_children") == 0).cast("long")).withColumn("saved", (F.col("n_convs") - 1) * F.col("words"))
    nodes = cut_lineage(nodes.drop("hanging", "length", "words"))

    # A path that begins above the shards is cut in two where it enters one.
    pieces = nodes.groupBy(F.col("owner").alias("conv_id"), light.alias("light")).agg(F.min("depth").alias("level"), F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))
    whole = F.col("level") == F.col("top")
    pieces = pieces.join(paths, "conv_id").select(
        "conv_id", "light", "level", "leaves", "saved", "shard", "above", "above_depth", whole.alias("is_top"),
        F.when(whole, F.col("above")).otherwise(F.col("conv_id")).alias("parent"),
        (whole & light).alias("parent_light"),  # n_convs is here that of the node above
    )
    columns = pieces.columns
    inside = pieces.where("light").withColumn("root", F.when(~F.coalesce("parent_light", F.lit(False)), F.col("parent")))
    inside = inside.withColumn("parent", F.when(F.col("parent_light"), F.col("parent")))
    task = F.pmod(F.xxhash64("shard"), F.lit(rows // limit + 1))  # small shards share a task's queue
    inside = cut_lineage(inside.groupBy(task).applyInArrow(pass_up, inside.schema))
    roots = inside.where("root is not null").groupBy(F.col("root").alias("conv_id")).agg(F.sum("leaves").alias("_leaves"), F.sum("saved").alias("_saved"))
    above = pieces.where("not light").join(roots, "conv_id", "left")
    above = above.select(*[(F.col(c) + F.coalesce(f"_{c}", F.lit(0))).alias(c) if c in ("leaves", "saved") else F.col(c) for c in columns])
    above = above.groupBy("light").applyInArrow(pass_up, above.schema)

    totals = inside.select(*columns).unionByName(above).where("is_top and above is not null")
    totals = totals.groupBy(F.col("above").alias("owner"), F.col("above_depth").alias("depth")).agg(F.sum("leaves").alias("_leaves"), F.sum("saved").alias("_saved"))
    nodes = nodes.join(totals, ["owner", "depth"], "left")
    for name in ("leaves", "saved"):
        nodes = nodes.withColumn(name, F.col(name) + F.coalesce(f"_{name}", F.lit(0))).drop(f"_{name}")
    nodes = running_sums(nodes.withColumn("height", -F.col("depth")), ["height"], ["leaves", "saved"], within=["owner"])

    tops = paths.select(F.col("conv_id").alias("owner"), F.col("top").alias("depth"), "above")
    nodes = nodes.join(tops, ["owner", "depth"], "left").join(end_digests(openings), OPENING, "left")
    return nodes.select(
        F.col("owner").alias("conv_id"),
        "depth",
        F.when(F.col("depth") > 0, F.coalesce("above", "owner")).alias("parent_conv_id"),
        "n_convs",
        "n_children",
        (F.col("leaves") + F.col("leaves_before")).alias("n_leaves"),
        (F.col("saved") + F.col("saved_before")).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(NO_ENDS)).alias("ends_sha256"),
    )
