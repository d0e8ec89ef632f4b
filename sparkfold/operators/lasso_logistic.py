"""L1-penalised logistic regression for all folds and penalties of a search at once.

Every pass over the rows adds up loss, gradient and Hessian of all models together: a
row meets the current coefficients of the models that train on its fold, a small
broadcast table with one row per fold and model. The driver then takes a proximal
Newton step for each model, which is coordinate descent on a few sums. A search over
any number of penalties therefore needs about as many passes as one unpenalised fit.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkfold.operators import moments as mo
from sparkfold.tables import small_frame

MOST_PASSES = 60
TOLERANCE = 1e-9


@dataclass
class PenalisedModel:
    """A model on the standardized scale of its own training rows, intercept first."""

    left_out: int | None
    penalty: float
    to_standard: np.ndarray  # from (1, shared scale) to (1, own standardized scale)
    coef: np.ndarray
    accepted: np.ndarray = field(default_factory=lambda: np.zeros(0))
    objective: float = np.inf
    done: bool = False

    def shared_coef(self) -> list[float]:
        return (self.to_standard.T @ self.coef).tolist()

    def advance(self, n: float, loss: float, gradient: np.ndarray, hessian: np.ndarray) -> None:
        """Take a step from the sums at the current coefficients, or go half-way back if the last one made it worse."""
        objective = loss / n + self.penalty * np.abs(self.coef[1:]).sum()
        if objective > self.objective + 1e-12 * max(1.0, abs(self.objective)):
            self.coef = (self.coef + self.accepted) / 2
            self.done = np.abs(self.coef - self.accepted).max() < TOLERANCE
            return
        self.accepted, self.objective = self.coef.copy(), objective
        t = self.to_standard
        self.coef = penalised_step(self.coef, t @ gradient / n, t @ hessian @ t.T / n, self.penalty)
        self.done = np.abs(self.coef - self.accepted).max() < TOLERANCE


def penalised_step(coef: np.ndarray, gradient: np.ndarray, hessian: np.ndarray, penalty: float) -> np.ndarray:
    """The minimum of the quadratic model of the loss plus the penalty on the slopes."""
    new = coef.copy()
    for _ in range(10_000):
        moved = 0.0
        for j in range(len(coef)):
            curve = max(hessian[j, j], 1e-12)
            target = new[j] - (gradient[j] + hessian[j] @ (new - coef)) / curve
            if j:
                target = np.sign(target) * max(abs(target) - penalty / curve, 0.0)
            moved, new[j] = max(moved, abs(target - new[j])), target
        if moved < TOLERANCE / 100:
            break
    return new


def _margin(names: list[str]) -> Column:
    return sum((F.col(f"_b{j}") * F.col(name) for j, name in enumerate(names, 1)), F.col("_b0"))


def lasso_logistic_folds(df: DataFrame, features: list[str], label: str, fold: str, penalties: list[float]) -> tuple[list[PenalisedModel], dict[tuple[int, float], float]]:
    """Fit every penalty on all rows and on all but each fold.

    A model minimises the mean log-loss plus ``penalty`` times the sum of its absolute
    slopes, on features standardized within its training rows. Returns the models of all
    rows, and for each fold and penalty the share of the fold's rows that the model of the
    other folds misclassifies. ``fold`` is an int column; rows must be complete.
    """
    by_fold = {key[0]: m for key, m in mo.moments_by(df, features, [fold]).items()}
    whole = mo.combine(list(by_fold.values()))
    scale = np.where(whole.sd() > 0, whole.sd(), 1.0)
    names = [f"_u{j}" for j in range(1, len(features) + 1)]
    rows = df.select(F.col(fold).cast("int").alias("_fold"), F.col(label).cast("double").alias("_y"),
                     *[((F.col(c) - float(m)) / float(s)).alias(name) for c, name, m, s in zip(features, names, whole.mean, scale)])
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)

    models = []
    for left_out in [None, *sorted(by_fold)]:
        own = mo.combine([m for key, m in by_fold.items() if key != left_out]) if len(by_fold) > 1 or left_out is None else whole
        sd = np.where(own.sd() > 0, own.sd(), 1.0)
        t = np.diag([1.0, *(scale / sd)])
        t[1:, 0] = (whole.mean - own.mean) / sd
        models += [PenalisedModel(left_out, penalty, t, np.zeros(len(features) + 1)) for penalty in penalties]

    spark, p = df.sparkSession, len(features) + 1
    schema = "_fold int, _model int, " + ", ".join(f"_b{j} double" for j in range(p))
    x = [F.lit(1.0), *[F.col(name) for name in names]]
    for _ in range(MOST_PASSES):
        trained = [(key, i, *m.shared_coef()) for i, m in enumerate(models) if not m.done for key in by_fold if key != m.left_out]
        if not trained:
            break
        scored = rows.join(F.broadcast(small_frame(spark, trained, schema)), "_fold").withColumn("_eta", _margin(names))
        scored = scored.withColumn("_mu", 1.0 / (1.0 + F.exp(-F.col("_eta"))))
        weight, miss = F.col("_mu") * (1.0 - F.col("_mu")), F.col("_mu") - F.col("_y")
        loss = F.greatest("_eta", F.lit(0.0)) + F.log1p(F.exp(-F.abs("_eta"))) - F.col("_y") * F.col("_eta")
        sums = [F.count(F.lit(1)).alias("n"), F.sum(loss).alias("loss")]
        sums += [F.sum(miss * x[j]).alias(f"g{j}") for j in range(p)]
        sums += [F.sum(weight * x[i] * x[j]).alias(f"h{i}_{j}") for i in range(p) for j in range(i, p)]
        for row in scored.groupBy("_model").agg(*sums).collect():
            hessian = np.array([[row[f"h{min(i, j)}_{max(i, j)}"] for j in range(p)] for i in range(p)])
            models[row["_model"]].advance(row["n"], row["loss"], np.array([row[f"g{j}"] for j in range(p)]), hessian)

    judges = [(m.left_out, i, *m.shared_coef()) for i, m in enumerate(models) if m.left_out is not None]
    judged = rows.join(F.broadcast(small_frame(spark, judges, schema)), "_fold")
    wrong = (_margin(names) > 0).cast("double") != F.col("_y")
    errors = {}
    for row in judged.groupBy("_model").agg(F.avg(wrong.cast("double")).alias("error")).collect():
        errors[models[row["_model"]].left_out, models[row["_model"]].penalty] = row["error"]
    rows.unpersist()
    return [m for m in models if m.left_out is None], errors
