"""Choosing the size of a random forest by the cost of its decisions.

Trees grow greedily from the top, so a tree of depth nine, cut off at depth four, is the
tree that would have been grown to depth four. The first trees of a forest are a smaller
forest in the same way. One fit per fold with the most trees and the greatest depth thus
holds all forests of the search, and one scan of the fold scores them together.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class NodeArrays:
    """The nodes of a forest one tree after another; a leaf is its own child."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    share: np.ndarray  # of label 1 among the training rows of the node, inner nodes included
    roots: np.ndarray

    def shares(self, x: np.ndarray, depths: range) -> Iterator[tuple[int, np.ndarray]]:
        """For each depth the share that every tree, cut off there, gives each row (rows by trees)."""
        node = np.repeat(self.roots[None, :], len(x), axis=0)
        row = np.arange(len(x))[:, None]
        for depth in range(1, depths.stop):
            node = np.where(x[row, self.feature[node]] <= self.threshold[node], self.left[node], self.right[node])
            if depth in depths:
                yield depth, self.share[node]


def fit_forest(train: DataFrame, features: list[str], label: str, trees: int, depth: int, folder: str, seed: int = 42) -> NodeArrays:
    """Fit a forest, store it below ``folder``, and read its nodes back.

    The stored form also has the class counts of inner nodes. A forest has at most
    ``trees * 2 ** (depth + 1)`` nodes, whatever it was trained on.
    """
    rows = VectorAssembler(inputCols=features, outputCol="features", handleInvalid="skip").transform(train.withColumn("label", F.col(label).cast("double")))
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed).fit(rows.select("label", "features"))
    forest.write().overwrite().save(folder)
    stored = train.sparkSession.read.parquet(f"{folder}/data").select("treeID", "nodeData.*")
    nodes = stored.select("treeID", "id", "impurityStats", "leftChild", "rightChild", "split.featureIndex", "split.leftCategoriesOrThreshold").collect()
    nodes.sort(key=lambda n: (n["treeID"], n["id"]))
    first = {}
    for at, node in enumerate(nodes):
        first.setdefault(node["treeID"], at)
    inner = np.array([n["leftChild"] >= 0 for n in nodes])
    here, start = np.arange(len(nodes)), np.array([first[n["treeID"]] for n in nodes])
    children = [np.where(inner, start + np.array([n[c] for n in nodes]), here) for c in ("leftChild", "rightChild")]
    feature = np.where(inner, [n["featureIndex"] for n in nodes], 0)
    threshold = np.array([n["leftCategoriesOrThreshold"][0] if i else 0.0 for n, i in zip(nodes, inner)])
    share = np.array([n["impurityStats"][1] / sum(n["impurityStats"]) for n in nodes])
    return NodeArrays(feature, threshold, *children, share, np.array(sorted(first.values())))


def decision_costs(rows: DataFrame, forest: NodeArrays, features: list[str], label: str, missed_cost: str, flag_cost: float, sizes: list[int], depths: range) -> dict[tuple[int, int], float]:
    """Total cost of the decisions of the first ``size`` trees at each depth.

    A row is flagged if its mean share exceeds a half, which costs ``flag_cost``; a row of
    label 1 that is not flagged costs its ``missed_cost``.
    """

    def costs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.stack([batch.column(i).to_numpy(zero_copy_only=False) for i in range(len(features))], axis=1)
            missed = np.nan_to_num(batch.column("_missed").to_numpy(zero_copy_only=False))
            found = []
            for depth, shares in forest.shares(x, depths):
                totals = np.cumsum(shares, axis=1)
                for size in sizes:
                    flagged = totals[:, size - 1] > size / 2
                    found.append((size, depth, float(np.where(flagged, flag_cost, missed).sum())))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], ["trees", "depth", "cost"])

    missed = F.when(F.col(label) == 1, F.col(missed_cost)).otherwise(0.0).alias("_missed")
    parts = rows.select(*[F.col(f).cast("double").alias(f"_f{i}") for i, f in enumerate(features)], missed).mapInArrow(costs, "trees long, depth long, cost double")
    return {(r["trees"], r["depth"]): r["cost"] for r in parts.groupBy("trees", "depth").agg(F.sum("cost").alias("cost")).collect()}
