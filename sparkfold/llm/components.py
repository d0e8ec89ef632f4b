"""Connected components of an edge table, by forests of parts and contraction."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkfold.session import cut_lineage

#: Edges that a task joins into trees at once.
EDGES_PER_TASK = 500_000


def _stars(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each node of the edges with the smallest node it reaches through them."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = ends[: len(a)], ends[len(a) :]
    label = np.arange(len(nodes))
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, label[a], low)
        np.minimum.at(new, label[b], low)
        new = new[new]
        if (new == label).all():
            return nodes, nodes[label]
        label = new


def _forest(table: pa.Table) -> pa.Table:
    nodes, roots = _stars(table.column("a").to_numpy(), table.column("b").to_numpy())
    return pa.table({"node": nodes, "root": roots})


def _roots(edges: DataFrame, turn: int) -> DataFrame:
    """``node`` and ``root``, the same for all nodes of a component.

    Edges are dealt into parts of bounded size, and each part is reduced to stars.
    With more than one part, a node may be in several stars: it moves to one of their
    centres, and edges between centres are what is left for the next turn.
    """
    parts = -(-edges.count() // EDGES_PER_TASK)
    part = F.pmod(F.xxhash64(F.lit(turn), "a"), F.lit(max(parts, 1)))
    stars = cut_lineage(edges.withColumn("part", part).groupBy("part").applyInArrow(_forest, "node long, root long"))
    if parts <= 1:
        return stars
    parents = stars.groupBy("node").agg(F.min("root").alias("parent"))
    parents = cut_lineage(parents)
    between = stars.join(parents, "node").where("root != parent").select(F.col("parent").alias("a"), F.col("root").alias("b"))
    upper = _roots(cut_lineage(between.union(parents.where("node != parent").join(parents.toDF("parent", "next"), "parent").where("next != parent").select("parent", "next")).distinct()), turn + 1)
    return parents.join(upper.toDF("parent", "top"), "parent", "left").select("node", F.coalesce("top", "parent").alias("root"))


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that its links reach, for every node of an edge (``a``, ``b``: longs)."""
    roots = cut_lineage(_roots(edges.select("a", "b"), 0))
    return roots.join(roots.groupBy("root").agg(F.min("node").alias("component")), "root").select("node", "component")
