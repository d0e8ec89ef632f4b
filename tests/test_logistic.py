"""Batched logistic fits against a NumPy Newton solve, one model per key, with and without a penalty."""

from __future__ import annotations

import numpy as np
import pytest

from sparkfold.operators.logistic import fit_logistic


def _newton(X, y, w, l2):
    A = np.column_stack([np.ones(len(X)), X])
    pen = l2 * np.diag([0.0] + [1.0] * X.shape[1])
    b = np.zeros(A.shape[1])
    for _ in range(100):
        mu = 1 / (1 + np.exp(-A @ b))
        g = A.T @ (w * (y - mu)) - pen @ b
        H = A.T @ (A * (w * mu * (1 - mu))[:, None]) + pen
        step = np.linalg.solve(H, g)
        b += step
        if np.max(np.abs(step)) < 1e-12:
            break
    return b, np.linalg.inv(H)


@pytest.mark.parametrize("l2", [0.0, 2.0])
def test_batched_fits_match_newton(spark, l2):
    # Made-up rows for the test: two groups with different true coefficients and uneven weights.
    rng = np.random.default_rng(11)
    rows = []
    for g, (b0, b1, b2) in enumerate([(0.5, 1.0, -2.0), (-1.0, 0.3, 0.8)]):
        x = rng.normal(size=(300, 2))
        p = 1 / (1 + np.exp(-(b0 + x @ np.array([b1, b2]))))
        y = (rng.uniform(size=300) < p).astype(int)
        w = rng.choice([1.0, 2.5], size=300)
        rows += [(g, float(a), float(c), int(t), float(u)) for (a, c), t, u in zip(x, y, w)]
    df = spark.createDataFrame(rows, "g int, x1 double, x2 double, y int, w double")
    fits = fit_logistic(df, ["x1", "x2"], "y", keys=["g"], weight="w", l2=l2)
    data = np.array(rows)
    for g in (0, 1):
        part = data[data[:, 0] == g]
        beta, cov = _newton(part[:, 1:3], part[:, 3], part[:, 4], l2)
        np.testing.assert_allclose(fits[(g,)].beta, beta, rtol=1e-6, atol=1e-8)
        np.testing.assert_allclose(fits[(g,)].std_errors(), np.sqrt(np.diag(cov)), rtol=1e-5)
