"""A property graph as two DataFrames, and the graph queries run on it.

Nodes have (label, node_id, name); edges have (label, src, dst, role). Both are
also served stacked in one frame with a ``kind`` column. Merging is an
anti-join on the identifying keys followed by a union, so it is idempotent and
never duplicates a node or an edge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkfold.session import cut_lineage

NODE_KEY = ["label", "node_id"]
EDGE_KEY = ["label", "src", "dst"]
GRAPH_COLUMNS = ["kind", "label", "node_id", "name", "src", "dst", "role"]


def stack(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Nodes and edges in one frame: node rows have null src/dst, edge rows null node_id/name."""
    n = nodes.select(
        F.lit("node").alias("kind"),
        "label",
        "node_id",
        "name",
        F.lit(None).cast("string").alias("src"),
        F.lit(None).cast("string").alias("dst"),
        F.lit(None).cast("int").alias("role"),
    )
    e = edges.select(
        F.lit("edge").alias("kind"),
        "label",
        F.lit(None).cast("string").alias("node_id"),
        F.lit(None).cast("string").alias("name"),
        "src",
        "dst",
        F.col("role").cast("int").alias("role"),
    )
    return n.unionByName(e)


def split(graph: DataFrame) -> tuple[DataFrame, DataFrame]:
    nodes = graph.where(F.col("kind") == "node").select("label", "node_id", "name")
    edges = graph.where(F.col("kind") == "edge").select("label", "src", "dst", "role")
    return nodes, edges


def merge(nodes: DataFrame, edges: DataFrame, new_nodes: DataFrame, new_edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Add nodes whose (label, node_id) and edges whose (label, src, dst) are absent; keep the rest as is."""
    add_nodes = new_nodes.join(nodes.select(*NODE_KEY), NODE_KEY, "left_anti")
    add_edges = new_edges.join(edges.select(*EDGE_KEY), EDGE_KEY, "left_anti")
    return nodes.unionByName(add_nodes), edges.unionByName(add_edges)


def co_neighbours(edges: DataFrame, start: DataFrame, label: str) -> DataFrame:
    """Other sources sharing a destination with the start node, and how many distinct ones they share.

    ``start`` is a one-column frame of the start node's id as ``src``. A semi
    join selects the start's destinations; no pairs of sources are formed.
    """
    e = edges.where(F.col("label") == label).select("src", "dst").distinct()
    targets = e.join(start, "src", "left_semi").select("dst")
    shared = e.join(targets, "dst", "left_semi").join(start, "src", "left_anti")
    return shared.groupBy("src").agg(F.count(F.lit(1)).alias("shared"))


def steps_from(pairs: DataFrame, start: DataFrame) -> DataFrame:
    """Fewest steps from ``start`` to every ``src`` that shares a ``dst`` with the one before it (``src, steps``).

    ``pairs`` is distinct (src, dst), ``start`` has ``src``. Each round visits only what
    the last one reached first: new sources, their new destinations, the new sources there.
    Sources that no chain reaches are left out.
    """
    reached = cut_lineage(start.select("src", F.lit(0).alias("steps")))
    frontier, known, steps = reached.select("src"), None, 0
    while True:
        steps += 1
        places = pairs.join(frontier, "src", "left_semi").select("dst").distinct()
        if known is not None:
            places = places.join(known, "dst", "left_anti")
        places = cut_lineage(places)
        known = places if known is None else known.unionByName(places)
        new = pairs.join(places, "dst", "left_semi").select("src").distinct().join(reached, "src", "left_anti")
        frontier = cut_lineage(new)
        if frontier.isEmpty():
            return reached
        reached = reached.unionByName(frontier.select("src", F.lit(steps).alias("steps")))
