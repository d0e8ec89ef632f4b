"""Regression jobs against brute-force NumPy on the collected clean vehicles (small tables only)."""

from __future__ import annotations

import itertools

import numpy as np
import pytest

from sparkfold.plans import regression as rg
from sparkfold.plans.vehicles import read_clean

COLS = ["id", "mpg"] + rg.CANDIDATES


@pytest.fixture(scope="module")
def clean(spark, sf001):
    pdf = read_clean(spark, sf001).select(*COLS).toPandas().sort_values("id")
    return pdf.reset_index(drop=True)


def _design(pdf, xs):
    return np.column_stack([np.ones(len(pdf))] + [pdf[c].to_numpy(float) for c in xs])


def test_linear_regression_matches_lstsq(spark, sf001, clean):
    X, y = _design(clean, rg.LINEAR_XS), clean["mpg"].to_numpy(float)
    beta, *_ = np.linalg.lstsq(X, y, rcond=None)
    resid = y - X @ beta
    n, p = X.shape
    se = np.sqrt(np.diag(np.linalg.inv(X.T @ X)) * (resid @ resid) / (n - p))
    got = {r["term"]: r for r in rg.linear_regression(spark, sf001).collect()}
    for term, b, s in zip(["intercept"] + rg.LINEAR_XS, beta, se):
        assert got[term]["estimate"] == pytest.approx(b, rel=1e-6, abs=1e-9)
        assert got[term]["std_error"] == pytest.approx(s, rel=1e-5)


def test_residual_diagnostics_use_the_hat_matrix(spark, sf001, clean):
    X, y = _design(clean, rg.DIAGNOSTIC_XS), clean["mpg"].to_numpy(float)
    hat = X @ np.linalg.inv(X.T @ X) @ X.T
    fitted = hat @ y
    got = rg.residual_diagnostics(spark, sf001).toPandas().sort_values("id").reset_index(drop=True)
    np.testing.assert_allclose(got["leverage"], np.diag(hat), rtol=1e-6, atol=1e-12)
    np.testing.assert_allclose(got["fitted"], fitted, rtol=1e-8)
    np.testing.assert_allclose(got["residual"], y - fitted, atol=1e-7)


def test_subset_selection_exhaustive_is_least_rss(spark, sf001, clean):
    y = clean["mpg"].to_numpy(float)
    best = {}
    for k in range(1, len(rg.CANDIDATES) + 1):
        options = []
        for combo in itertools.combinations(rg.CANDIDATES, k):
            X = _design(clean, combo)
            r = y - X @ np.linalg.lstsq(X, y, rcond=None)[0]
            options.append((r @ r, ",".join(sorted(combo))))
        best[k] = min(options)
    got = rg.subset_selection(spark, sf001).where("method = 'exhaustive'").collect()
    for row in got:
        rss, names = best[row["size"]]
        assert row["predictors"] == names
        assert row["rss"] == pytest.approx(rss, rel=1e-6)


def test_lasso_meets_optimality_conditions(spark, sf001, clean):
    Z = clean[rg.CANDIDATES].to_numpy(float)
    Z = (Z - Z.mean(0)) / Z.std(0, ddof=1)
    y = clean["mpg"].to_numpy(float)
    yc = y - y.mean()
    n = len(y)
    path = rg.lasso_path(spark, sf001).toPandas()
    for lam, part in path.groupby("lambda"):
        b = part.set_index("term").loc[rg.CANDIDATES, "coefficient"].to_numpy()
        grad = Z.T @ (yc - Z @ b) / n
        for g, bj in zip(grad, b):
            if abs(bj) > 1e-6:
                assert g == pytest.approx(lam * np.sign(bj), abs=1e-4)
            else:
                assert abs(g) <= lam + 1e-4


def test_prediction_intervals_nest(spark, sf001):
    rows = rg.prediction_intervals(spark, sf001).collect()
    assert rows
    for r in rows:
        assert r["id"] % rg.HOLDOUT_MOD == 0
        assert r["pred_low"] < r["conf_low"] < r["fit"] < r["conf_high"] < r["pred_high"]


def test_tree_regression_shape_and_quality(spark, sf001):
    pdf = rg.tree_regression(spark, sf001).toPandas()
    assert (pdf["depth"] <= rg.TREE_DEPTH).all() and (pdf["n_nodes"] <= 63).all()
    sse = ((pdf["mpg"] - pdf["predicted"]) ** 2).sum()
    sst = ((pdf["mpg"] - pdf["mpg"].mean()) ** 2).sum()
    assert 1 - sse / sst >= 0.7


def test_polynomial_degree_one_matches_simple_line(spark, sf001, clean):
    train = clean[clean["id"] % rg.HOLDOUT_MOD != 0]
    X, y = _design(train, ["horsepower"]), train["mpg"].to_numpy(float)
    r = y - X @ np.linalg.lstsq(X, y, rcond=None)[0]
    r2 = 1 - (r @ r) / ((y - y.mean()) @ (y - y.mean()))
    got = rg.polynomial_selection(spark, sf001).where("degree = 1").collect()[0]
    assert got["train_r2"] == pytest.approx(r2, rel=1e-9)
