"""Moments: the sufficient statistics of least-squares models, computed by Spark.

One aggregation returns, per group, the row count, the means and the centred
cross-product matrix of a list of columns. Spark's ``covar_pop`` merges partial
states with a numerically stable update, so the pass is a single map-side
combine and a tiny shuffle regardless of table size. Only p x p summaries reach
the driver, where NumPy solves the small systems: ordinary least squares,
ridge, lasso by coordinate descent, subset search and per-fold refits all reuse
the same pass.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass
class Moments:
    names: list[str]
    n: float
    mean: np.ndarray
    scatter: np.ndarray  # sum over rows of (x - mean)(x - mean)^T

    def index(self, name: str) -> int:
        return self.names.index(name)

    def sub(self, names: list[str]) -> "Moments":
        idx = [self.index(c) for c in names]
        return Moments(list(names), self.n, self.mean[idx], self.scatter[np.ix_(idx, idx)])

    def cov(self, ddof: int = 1) -> np.ndarray:
        return self.scatter / (self.n - ddof)

    def sd(self, ddof: int = 1) -> np.ndarray:
        return np.sqrt(np.diag(self.scatter) / (self.n - ddof))


def combine(parts: list[Moments]) -> Moments:
    """Moments of the union of disjoint groups."""
    n = sum(p.n for p in parts)
    mean = sum(p.n * p.mean for p in parts) / n
    scatter = sum(p.scatter + p.n * np.outer(p.mean - mean, p.mean - mean) for p in parts)
    return Moments(parts[0].names, n, mean, scatter)


def moments_by(df: DataFrame, cols: list[str], by: list[str] | None = None) -> dict:
    """Moments of ``cols`` per value of ``by`` (a single entry keyed ``()`` without ``by``).

    Rows must be complete in ``cols``.
    """
    by = by or []
    aggs = [F.count(F.lit(1)).alias("_n")] + [F.avg(c).alias(f"_m{i}") for i, c in enumerate(cols)]
    pairs = list(combinations_with_replacement(range(len(cols)), 2))
    aggs += [F.covar_pop(cols[i], cols[j]).alias(f"_c{i}_{j}") for i, j in pairs]
    grouped = df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)
    out = {}
    for row in grouped.collect():
        n = float(row["_n"])
        if n == 0:
            continue
        mean = np.array([row[f"_m{i}"] for i in range(len(cols))], dtype=float)
        scatter = np.zeros((len(cols), len(cols)))
        for i, j in pairs:
            scatter[i, j] = scatter[j, i] = row[f"_c{i}_{j}"] * n
        key = tuple(row[b] for b in by)
        out[key] = Moments(list(cols), n, mean, scatter)
    return out


def moments(df: DataFrame, cols: list[str]) -> Moments:
    return moments_by(df, cols)[()]


@dataclass
class LinearFit:
    names: list[str]
    intercept: float
    coef: np.ndarray
    rss: float
    n: float
    tss: float

    @property
    def r2(self) -> float:
        return 1.0 - self.rss / self.tss if self.tss > 0 else float("nan")


def ols(m: Moments, xs: list[str], y: str, ridge: float = 0.0) -> LinearFit:
    """Least squares of y on xs with an unpenalised intercept; ``ridge`` adds lambda * I to X'X."""
    sub = m.sub(list(xs) + [y])
    p = len(xs)
    sxx = sub.scatter[:p, :p] + ridge * np.eye(p)
    sxy = sub.scatter[:p, p]
    coef = np.linalg.pinv(sxx) @ sxy if p else np.zeros(0)
    intercept = sub.mean[p] - sub.mean[:p] @ coef if p else sub.mean[p]
    syy = sub.scatter[p, p]
    rss = syy - 2 * coef @ sxy + coef @ sub.scatter[:p, :p] @ coef
    return LinearFit(list(xs), float(intercept), coef, float(max(rss, 0.0)), m.n, float(syy))


def sse_on(m: Moments, fit: LinearFit, y: str) -> float:
    """Sum of squared errors of ``fit`` on the rows summarised by ``m``."""
    sub = m.sub(fit.names + [y])
    p = len(fit.names)
    b = fit.coef
    resid_mean = sub.mean[p] - fit.intercept - sub.mean[:p] @ b
    var_part = sub.scatter[p, p] - 2 * b @ sub.scatter[:p, p] + b @ sub.scatter[:p, :p] @ b
    return float(max(var_part, 0.0) + m.n * resid_mean**2)


def zscore_system(m: Moments, xs: list[str], y: str, ddof: int = 1) -> dict:
    """The least-squares system of y on z-scored xs (scales from ``m`` with ``ddof``)."""
    sub = m.sub(list(xs) + [y])
    p = len(xs)
    scale = np.sqrt(np.diag(sub.scatter)[:p] / (m.n - ddof))
    return {
        "szz": sub.scatter[:p, :p] / np.outer(scale, scale),
        "szy": sub.scatter[:p, p] / scale,
        "scale": scale,
        "xmean": sub.mean[:p],
        "ymean": sub.mean[p],
        "syy": sub.scatter[p, p],
        "n": m.n,
    }


def raw_fit(system: dict, zcoef: np.ndarray, xs: list[str]) -> LinearFit:
    """Turn coefficients on the z scale into a fit on the raw scale, with its training RSS."""
    coef = zcoef / system["scale"]
    intercept = system["ymean"] - system["xmean"] @ coef
    rss = system["syy"] - 2 * zcoef @ system["szy"] + zcoef @ system["szz"] @ zcoef
    return LinearFit(list(xs), float(intercept), coef, float(max(rss, 0.0)), system["n"], float(system["syy"]))


def lasso_cd(szz: np.ndarray, szy: np.ndarray, n: float, lam: float, tol: float = 1e-13, max_iter: int = 100000) -> np.ndarray:
    """Minimise RSS / (2n) + lam * |b|_1 over centred data by coordinate descent."""
    p = len(szy)
    b = np.zeros(p)
    diag = np.diag(szz) / n
    for _ in range(max_iter):
        delta = 0.0
        for j in range(p):
            rho = (szy[j] - szz[j] @ b + szz[j, j] * b[j]) / n
            new = np.sign(rho) * max(abs(rho) - lam, 0.0) / diag[j] if diag[j] > 0 else 0.0
            delta = max(delta, abs(new - b[j]))
            b[j] = new
        if delta < tol:
            break
    return b
