"""Gaussian class models (linear and quadratic discriminants, naive Bayes) from class moments.

Training is one grouped moments pass (count, means, scatter per class). Each
class becomes log prior + log normal density, a quadratic expression over the
feature columns with the fitted numbers as literals, so scoring a table is a
single projection. The predicted class is the largest score, ties to the
smaller class; its posterior comes from a log-sum-exp over the class scores.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from sparkfold.operators.moments import Moments


@dataclass
class ClassDensity:
    label: int
    log_prior: float
    mean: np.ndarray
    precision: np.ndarray
    log_det: float


def fit_gaussian(parts: dict[int, Moments], kind: str) -> list[ClassDensity]:
    """``kind`` is "lda" (pooled covariance / (n - K)), "qda" (per class, n_k - 1) or "nb" (per class diagonal, n_k - 1)."""
    labels = sorted(parts)
    n = sum(parts[c].n for c in labels)
    d = len(parts[labels[0]].mean)
    pooled = sum(parts[c].scatter for c in labels) / (n - len(labels))
    out = []
    for c in labels:
        m = parts[c]
        if kind == "lda":
            cov = pooled
        elif kind == "qda":
            cov = m.scatter / (m.n - 1)
        elif kind == "nb":
            cov = np.diag(np.diag(m.scatter) / (m.n - 1))
        else:
            raise ValueError(kind)
        sign, log_det = np.linalg.slogdet(cov)
        out.append(ClassDensity(c, math.log(m.n / n), m.mean.copy(), np.linalg.inv(cov), float(log_det) if sign > 0 else float("inf")))
    assert d == len(out[0].mean)
    return out


def log_score(density: ClassDensity, features: list[str]) -> Column:
    """log prior + log of the normal density at the row's features."""
    d = len(features)
    diff = [F.col(f) - F.lit(float(density.mean[i])) for i, f in enumerate(features)]
    quad = F.lit(0.0)
    for i in range(d):
        for j in range(d):
            if density.precision[i, j] != 0.0:
                quad = quad + F.lit(float(density.precision[i, j])) * diff[i] * diff[j]
    const = density.log_prior - 0.5 * (d * math.log(2 * math.pi) + density.log_det)
    return F.lit(const) - F.lit(0.5) * quad


def pick_class(scores: dict[int, Column]) -> tuple[Column, Column, Column]:
    """(predicted class, its score, its posterior) from per-class log scores; ties go to the smaller class."""
    labels = sorted(scores)
    best_label, best = F.lit(labels[0]), scores[labels[0]]
    for c in labels[1:]:
        better = scores[c] > best
        best_label = F.when(better, F.lit(c)).otherwise(best_label)
        best = F.greatest(best, scores[c])
    total = sum((F.exp(scores[c] - best) for c in labels), F.lit(0.0))
    return best_label, best, F.lit(1.0) / total
