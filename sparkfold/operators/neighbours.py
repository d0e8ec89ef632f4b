"""Exact k-nearest-neighbour join without forming all pairs.

Space is cut into blocks that hold about as many reference rows each; the cuts come from
a bounded sample, which decides where rows lie but never which rows count. First every
query meets a few reference rows of its own block. The k-th nearest of them gives a
distance that its k nearest cannot exceed. Then the query goes to each block within that
distance, and only to those. A task holds one block, as a tree of small leaves, and
compares a query with the leaves in reach. Candidates live in arrays inside the task, so
what Spark shuffles is about in line with queries and neighbours.

Ties in distance are broken by the smaller reference id, so the result is deterministic.
Of reference rows at the same point only the first k of a kind can be neighbours; the
others are left out at the start, so that a common point cannot fill a block.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkfold.session import cut_lineage

#: Reference rows of a block, and queries that a task compares with them.
REFS_AT_ONCE = 1 << 16
QUERIES_AT_ONCE = 1 << 15
#: Reference rows of a leaf, and distances computed at a time.
LEAF_ROWS = 256
CELLS = 1 << 20
#: Reference rows, about, from which the cuts between blocks are taken.
SAMPLED_ROWS = 20_000
#: Boxes count as within reach up to this factor, so that rounding loses no neighbour.
SLACK = 1 + 1e-9


class Cuts(NamedTuple):
    """A balanced tree of cuts: node ``n`` sends rows with ``axis[n]`` above ``cut[n]`` to ``2 n + 1``, others to ``2 n``."""

    levels: int
    axis: np.ndarray
    cut: np.ndarray

    def place(self, points: np.ndarray) -> np.ndarray:
        """The cell of each point, from 0."""
        node = np.ones(len(points), np.int64)
        for _ in range(self.levels):
            node = 2 * node + (points[np.arange(len(points)), self.axis[node]] > self.cut[node])
        return node - (1 << self.levels)

    def column(self, features: list[str], node: int = 1) -> Column:
        """``place`` as a Spark expression."""
        if node >= 1 << self.levels:
            return F.lit(node - (1 << self.levels))
        above = F.col(features[self.axis[node]]) > F.lit(float(self.cut[node]))
        return F.when(above, self.column(features, 2 * node + 1)).otherwise(self.column(features, 2 * node))

    def boxes(self, dimensions: int) -> tuple[np.ndarray, np.ndarray]:
        """Lower and upper corner of each cell; together the cells fill the space."""
        low, high = (np.full((2 << self.levels, dimensions), side) for side in (-np.inf, np.inf))
        for node in range(1, 1 << self.levels):
            low[2 * node : 2 * node + 2], high[2 * node : 2 * node + 2] = low[node], high[node]
            high[2 * node, self.axis[node]] = low[2 * node + 1, self.axis[node]] = self.cut[node]
        return low[1 << self.levels :], high[1 << self.levels :]


def cuts(points: np.ndarray, cells: float) -> Cuts:
    """Cuts at medians of the widest side, into at least so many cells."""
    levels = max(0, math.ceil(math.log2(max(cells, 1))))
    axis, cut = np.zeros(1 << levels, np.int64), np.zeros(1 << levels)
    held = {1: points}
    for node in range(1, 1 << levels):
        rows = held.pop(node)
        above = np.zeros(len(rows), bool)
        if len(rows):
            axis[node] = np.argmax(np.ptp(rows, axis=0))
            values = rows[:, axis[node]]
            cut[node] = np.median(values)
            if cut[node] == values.max():  # half of the rows or more: they become the upper side
                cut[node] = values[values < cut[node]].max(initial=values.min())
            above = values > cut[node]
        held[2 * node], held[2 * node + 1] = rows[~above], rows[above]
    return Cuts(levels, axis, cut)


def _matrix(table: pa.Table, prefix: str, kind: type) -> np.ndarray:
    columns = [table.column(c).to_numpy().astype(kind) for c in table.column_names if c.startswith(prefix)]
    return np.stack(columns, axis=1) if columns else np.empty((len(table), 0), kind)


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances of all rows of ``a`` from all rows of ``b``."""
    total = np.zeros((len(a), len(b)))
    for i in range(a.shape[1]):
        total += (a[:, i, None] - b[None, :, i]) ** 2
    return total


def _in_reach(points: np.ndarray, reach: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Which points have some of the box within ``reach``."""
    total = np.zeros(len(points))
    for i in range(points.shape[1]):
        total += np.maximum(np.maximum(low[i] - points[:, i], points[:, i] - high[i]), 0) ** 2
    return np.flatnonzero(np.sqrt(total) <= reach * SLACK)


def _chunks(rows: np.ndarray, others: int):
    step = max(1, CELLS // max(others, 1))
    return (rows[i : i + step] for i in range(0, len(rows), step))


def _first(k: int, query: np.ndarray, dist: np.ndarray, ref: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the ``k`` nearest of each query, in order, and their ranks from 1."""
    order = np.lexsort((ref, dist, query))
    rank = np.arange(len(order)) - np.searchsorted(query[order], query[order]) + 1
    return order[rank <= k], rank[rank <= k]


def _visits(k: int, blocks: Cuts, leaf_rows: int):
    def visits(queries: pa.Table, refs: pa.Table) -> pa.Table:
        """Each query once for every block that can hold one of its ``k`` nearest."""
        q, r, q_kind, r_kind = _matrix(queries, "x", float), _matrix(refs, "x", float), _matrix(queries, "kind", int), _matrix(refs, "kind", int)
        tree = cuts(r, len(r) / leaf_rows)
        q_leaf, r_leaf = tree.place(q), tree.place(r)
        order = np.argsort(r_leaf, kind="stable")
        reach = np.full(len(q), np.inf)
        # queries without k neighbours in their leaf go on to the leaf and its sibling, and so on
        for step in range(tree.levels + 1):
            open_ = np.flatnonzero(np.isinf(reach))
            open_ = open_[np.argsort(q_leaf[open_] >> step, kind="stable")]
            nodes, starts = np.unique(q_leaf[open_] >> step, return_index=True)
            for node, rows in zip(nodes, np.split(open_, starts[1:])):
                some = order[slice(*np.searchsorted(r_leaf[order] >> step, [node, node + 1]))]
                if len(some) < k:
                    continue
                for part in _chunks(rows, len(some)):
                    squares = _squares(q[part], r[some])
                    for i in range(q_kind.shape[1]):
                        squares[q_kind[part, i, None] == r_kind[None, some, i]] = np.inf
                    reach[part] = np.sqrt(np.partition(squares, k - 1, axis=1)[:, k - 1])
        found = [_in_reach(q, reach, *box) for box in zip(*blocks.boxes(q.shape[1]))]
        rows = np.concatenate(found)
        number = np.bincount(rows, minlength=len(q))
        out = queries.drop_columns(["block", "part"]).take(pa.array(rows))
        out = out.append_column("reach", pa.array(reach[rows])).append_column("alone", pa.array(number[rows] == 1))
        return out.append_column("block", pa.array(np.repeat(np.arange(len(found)), [len(f) for f in found]).astype(np.int32)))

    return visits


def _nearest(k: int, carried: list[str], leaf_rows: int):
    def nearest(queries: pa.Table, refs: pa.Table) -> pa.Table:
        """The ``k`` nearest rows of this block for each query, as far as they are within its reach."""
        q, r, q_kind, r_kind = _matrix(queries, "x", float), _matrix(refs, "x", float), _matrix(queries, "kind", int), _matrix(refs, "kind", int)
        ids, query = np.unique(queries.column("qid").to_numpy(), return_inverse=True)
        reach, rid = queries.column("reach").to_numpy(), refs.column("rid").to_numpy()
        leaf = cuts(r, len(r) / leaf_rows).place(r)
        order = np.argsort(leaf, kind="stable")
        found = [(np.empty(0, np.int64), np.empty(0), np.empty(0, np.int64))]
        for some in np.split(order, np.flatnonzero(np.diff(leaf[order])) + 1) if len(r) else []:
            for part in _chunks(_in_reach(q, reach, r[some].min(axis=0), r[some].max(axis=0)), len(some)):
                squares = _squares(q[part], r[some])
                at, ref = np.nonzero(squares <= (reach[part, None] * SLACK) ** 2)
                dist, at, ref = np.sqrt(squares[at, ref]), part[at], some[ref]
                fits = (dist <= reach[at]) & (q_kind[at] != r_kind[ref]).all(axis=1)
                at, dist, ref = query[at[fits]], dist[fits], ref[fits]
                if len(at) > k * len(part):
                    keep, _ = _first(k, at, dist, rid[ref])
                    at, dist, ref = at[keep], dist[keep], ref[keep]
                found.append((at, dist, ref))
        at, dist, ref = (np.concatenate(c) for c in zip(*found))
        keep, rank = _first(k, at, dist, rid[ref])
        taken = refs.take(pa.array(ref[keep]))
        columns = {"qid": ids[at[keep]], "rid": taken.column("rid"), "dist": dist[keep], "rank": rank.astype(np.int32)}
        return pa.table(columns | {c: taken.column(c) for c in carried})

    return nearest


def _side_by_side(queries: DataFrame, refs: DataFrame, blocks: int):
    """Queries and reference rows of each block; many queries are dealt among tasks that all see the block."""
    counts = {r["block"]: r["count"] for r in queries.groupBy("block").count().collect()}
    parts = F.array(*[F.lit(max(1, math.ceil(counts.get(b, 0) / QUERIES_AT_ONCE))) for b in range(blocks)])[F.col("block")]
    left = queries.withColumn("part", F.pmod(F.xxhash64("qid"), parts).cast("int"))
    right = refs.where(F.col("block").isin(list(counts))).withColumn("part", F.explode(F.sequence(F.lit(0), parts - 1)))
    return left.groupBy("block", "part").cogroup(right.groupBy("block", "part"))


def knn_join(
    queries: DataFrame,
    refs: DataFrame,
    features: list[str],
    k: int,
    query_id: str = "qid",
    ref_id: str = "rid",
    ref_cols: list[str] | None = None,
    apart: list[tuple[str, str]] | None = None,
) -> DataFrame:
    """The k nearest reference rows of every query row, exactly.

    ``queries`` must have ``query_id`` (unique) and the ``features``; ``refs``
    must have ``ref_id`` and the same features. The output has ``qid`` and ``rid``
    (the two ids), ``dist``, ``rank`` (1 = nearest) and the ``ref_cols``, prefixed
    ``r_``. ``apart`` names pairs of whole-number columns, of a query and of a reference
    row, that must all differ (for example, the fold).
    """
    apart = apart or []
    xs = [f"x{i}" for i in range(len(features))]
    kinds = [f"kind{i}" for i in range(len(apart))]
    carried = [f"r_{c}" for c in ref_cols or []]

    def rows(df: DataFrame, key: str, name: str, side: int, *more: Column) -> DataFrame:
        points = [F.col(f).cast("double").alias(x) for f, x in zip(features, xs)]
        return df.select(F.col(key).alias(name), *points, *[F.col(pair[side]).cast("long").alias(c) for pair, c in zip(apart, kinds)], *more)

    q = rows(queries, query_id, "qid", 0).dropna()
    r = rows(refs, ref_id, "rid", 1, *[F.col(c).alias(f"r_{c}") for c in ref_cols or []]).dropna(subset=["rid", *xs, *kinds])
    same = Window.partitionBy(*xs, *kinds).orderBy("rid")
    r = cut_lineage(r.withColumn("_at", F.row_number().over(same)).where(F.col("_at") <= k).drop("_at"))
    n_refs = r.count()
    sample = r.select(*xs).sample(min(1.0, SAMPLED_ROWS / max(n_refs, 1)), seed=1).toPandas().to_numpy(float)
    blocks = cuts(sample, n_refs / REFS_AT_ONCE)
    q, r = (df.withColumn("block", blocks.column(xs)) for df in (q, r))

    def schema(df: DataFrame, *names: str) -> str:
        return ", ".join(f"{c} {df.schema[c].dataType.simpleString()}" for c in names)

    seen = schema(q, "qid", *xs, *kinds) + ", reach double, alone boolean, block int"
    visits = cut_lineage(_side_by_side(q, r, 1 << blocks.levels).applyInArrow(_visits(k, blocks, LEAF_ROWS), seen))
    found = ", ".join(filter(None, [schema(q, "qid"), schema(r, "rid"), "dist double, rank int", schema(r, *carried)]))

    def nearest(some: DataFrame) -> DataFrame:
        return _side_by_side(some, r, 1 << blocks.levels).applyInArrow(_nearest(k, carried, LEAF_ROWS), found)

    # Only what comes from several blocks has to be ranked again.
    ranked = nearest(visits.where("not alone")).withColumn("rank", F.row_number().over(Window.partitionBy("qid").orderBy("dist", "rid")))
    return nearest(visits.where("alone")).unionByName(ranked.where(F.col("rank") <= k))


def vote(neighbours: DataFrame, query_id: str, label: str, ks: list[int]) -> DataFrame:
    """Binary majority vote of the k nearest for each k; an even split takes the nearest neighbour's class."""
    agg = neighbours.groupBy(query_id).agg(
        F.max(F.when(F.col("rank") == 1, F.col(label))).alias("_first"),
        *[F.sum(F.when(F.col("rank") <= k, F.col(label))).alias(f"_v{k}") for k in ks],
        *[F.count_if(F.col("rank") <= k).alias(f"_n{k}") for k in ks],
    )
    entries = F.array(
        *[
            F.struct(
                F.lit(k).alias("k"),
                F.when(2 * F.col(f"_v{k}") > F.col(f"_n{k}"), 1)
                .when(2 * F.col(f"_v{k}") < F.col(f"_n{k}"), 0)
                .otherwise(F.col("_first"))
                .alias("predicted"),
            )
            for k in ks
        ]
    )
    return agg.select(query_id, F.inline(entries))
