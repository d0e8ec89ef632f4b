"""Logistic regression by Newton steps on Spark aggregates, for many models at once.

Each step joins the rows to a small table of current coefficients (one row per
model, broadcast: its size is the number of models), and one aggregation per
model returns the weighted gradient and Hessian: (p + 1)^2 sums, combined
map-side. The driver solves the (p + 1) x (p + 1) Newton systems. A run of
cross-validation folds or pairwise models is therefore a handful of passes
over the data in total, and the inverse Hessian at the optimum gives the
coefficients' standard errors.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkfold.tables import small_frame


@dataclass
class LogisticFit:
    names: list[str]
    beta: np.ndarray  # intercept first
    cov: np.ndarray
    n: float
    iterations: int

    def std_errors(self) -> np.ndarray:
        return np.sqrt(np.diag(self.cov))

    def linear(self, cols: list[str] | None = None) -> Column:
        expr = F.lit(float(self.beta[0]))
        for b, c in zip(self.beta[1:], cols or self.names):
            expr = expr + F.lit(float(b)) * F.col(c)
        return expr

    def probability(self, cols: list[str] | None = None) -> Column:
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-self.linear(cols)))


def fit_logistic(
    df: DataFrame,
    features: list[str],
    label: str,
    keys: list[str] | None = None,
    weight: str | None = None,
    l2: float = 0.0,
    max_iter: int = 50,
    tol: float = 1e-10,
) -> dict[tuple, LogisticFit]:
    """Fit one model per value of ``keys``: maximise the weighted log-likelihood minus l2 / 2 * |slopes|^2."""
    keys = keys or []
    p = len(features) + 1
    rows = df.select(
        *keys,
        *[F.col(c).cast("double").alias(f"_x{i + 1}") for i, c in enumerate(features)],
        F.col(label).cast("double").alias("_y"),
        (F.col(weight).cast("double") if weight else F.lit(1.0)).alias("_w"),
    ).persist(StorageLevel.MEMORY_AND_DISK)
    x = [F.lit(1.0)] + [F.col(f"_x{i}") for i in range(1, p)]
    model_keys = [tuple(r) for r in rows.select(*keys).distinct().collect()] if keys else [()]
    beta = {k: np.zeros(p) for k in model_keys}
    penalty = l2 * np.diag([0.0] + [1.0] * (p - 1))
    spark = df.sparkSession
    it = 0
    hess = {}
    for it in range(1, max_iter + 1):
        schema = ", ".join([f"`{k}` {df.schema[k].dataType.simpleString()}" for k in keys] + [f"_b{j} double" for j in range(p)])
        params = small_frame(spark, [tuple(k) + tuple(beta[k]) for k in model_keys], schema)
        joined = rows.join(F.broadcast(params), keys) if keys else rows.crossJoin(F.broadcast(params))
        eta = sum((F.col(f"_b{j}") * x[j] for j in range(1, p)), F.col("_b0"))
        mu = F.lit(1.0) / (F.lit(1.0) + F.exp(-eta))
        scored = joined.select(*keys, *[f"_x{i}" for i in range(1, p)], "_y", "_w", mu.alias("_mu"))
        v = F.col("_w") * F.col("_mu") * (F.lit(1.0) - F.col("_mu"))
        r = F.col("_w") * (F.col("_y") - F.col("_mu"))
        aggs = [F.sum(F.col("_w")).alias("_n")]
        aggs += [F.sum(r * x[j]).alias(f"_g{j}") for j in range(p)]
        aggs += [F.sum(v * x[i] * x[j]).alias(f"_h{i}_{j}") for i in range(p) for j in range(i, p)]
        grouped = scored.groupBy(*keys).agg(*aggs) if keys else scored.agg(*aggs)
        moved = 0.0
        for row in grouped.collect():
            k = tuple(row[c] for c in keys)
            g = np.array([row[f"_g{j}"] for j in range(p)]) - penalty @ beta[k]
            h = np.zeros((p, p))
            for i in range(p):
                for j in range(i, p):
                    h[i, j] = h[j, i] = row[f"_h{i}_{j}"]
            h = h + penalty
            step = np.linalg.solve(h, g) if np.linalg.cond(h) < 1e12 else np.linalg.pinv(h) @ g
            beta[k] = beta[k] + step
            hess[k] = (h, row["_n"])
            moved = max(moved, float(np.max(np.abs(step) / (1.0 + np.abs(beta[k])))))
        if moved < tol:
            break
    rows.unpersist()
    return {k: LogisticFit(list(features), beta[k], np.linalg.pinv(hess[k][0]), hess[k][1], it) for k in model_keys}


def normal_two_sided(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2.0))
