"""Searches over forests and penalties, and stepwise subsets, against plain NumPy on small made-up rows."""

from __future__ import annotations

import itertools

import numpy as np
import pytest

from sparkfold.operators import moments as mo
from sparkfold.operators.forests import decision_costs, fit_forest
from sparkfold.operators.lasso_logistic import lasso_logistic_folds
from sparkfold.plans import model_search, regression


def _objective(z, y, coef, penalty):
    eta = coef[0] + z @ coef[1:]
    return np.mean(np.logaddexp(0, eta) - y * eta) + penalty * np.abs(coef[1:]).sum()


def test_lasso_logistic_reaches_the_minimum_of_every_model(spark):
    draw = np.random.default_rng(4)
    x = draw.normal(size=(400, 3)) * [1, 50, 0.1] + [0, 900, 3]
    y = (x[:, 0] - (x[:, 1] - 900) / 60 + draw.normal(size=400) > 0).astype(int)
    fold = np.arange(400) % 3
    frame = spark.createDataFrame([(*map(float, r), int(a), int(f)) for r, a, f in zip(x, y, fold)], "a double, b double, c double, y int, fold int")
    penalties = [0.001, 0.05, 0.4]
    models, errors = lasso_logistic_folds(frame, ["a", "b", "c"], "y", "fold", penalties)
    z = (x - x.mean(0)) / x.std(0, ddof=1)
    for model in models:
        best = _objective(z, y, model.coef, model.penalty)
        steps = [np.array(s) for s in itertools.product([-1e-3, 0, 1e-3], repeat=4)]
        assert all(_objective(z, y, model.coef + s, model.penalty) >= best - 1e-12 for s in steps)
    assert models[0].coef[2] < 0 < models[0].coef[1] and not models[2].coef[1:].any()
    assert set(errors) == {(f, p) for f in range(3) for p in penalties}
    assert errors[0, 0.001] < 0.35 and 0.3 < errors[0, 0.4] < 0.7


@pytest.fixture(scope="module")
def payments(spark):
    draw = np.random.default_rng(8)
    rows = [(i, int(a > 1.2), *[float(a)] * 3, 100.0) for i, a in enumerate(draw.normal(size=600))]
    return spark.createDataFrame(rows, "txn_id long, class int, f1 double, f2 double, f3 double, amount double")


def test_cut_off_trees_are_shallower_trees(spark, payments, tmp_path):
    names = ["f1", "f2", "f3"]
    deep = fit_forest(payments, names, "class", 6, 4, f"{tmp_path}/deep")
    x = np.array(payments.select(*names).collect())
    shares = dict(deep.shares(x, range(1, 5)))
    for depth in (1, 2):
        own = dict(fit_forest(payments, names, "class", 6, depth, f"{tmp_path}/own{depth}").shares(x, range(depth, depth + 1)))[depth]
        # Equal features offer the same split, so the draw of features cannot matter.
        assert np.allclose(own, shares[depth])
    costs = decision_costs(payments.repartition(3), deep, names, "class", "amount", 5.0, [1, 6], range(2, 5))
    label = np.array([r[0] for r in payments.select("class").collect()])
    for (size, depth), cost in costs.items():
        flagged = shares[depth][:, :size].mean(1) > 0.5
        assert np.isclose(cost, np.where(flagged, 5.0, label * 100.0).sum())


def test_forest_search_finds_cheap_screening(spark, sf001):
    found = model_search.forest_cost_search(spark, sf001).collect()
    assert len(found) == 24 and sum(r.is_best for r in found) == 1
    best = min(found, key=lambda r: (r.cv_cost, r.trees, r.depth))
    assert best.is_best


def test_lasso_search_on_vehicles(spark, sf001):
    found = {r["lambda"]: r for r in model_search.lasso_logistic_search(spark, sf001).collect()}
    assert list(found) == model_search.LOGISTIC_PENALTIES
    assert sum(r.is_min for r in found.values()) == sum(r.is_1se for r in found.values()) == 1
    kept = [len([p for p in r.predictors.split(",") if p]) for r in found.values()]
    assert kept[0] >= kept[-1] and found[0.001].cv_error < 0.2


def test_stepwise_subsets(spark, sf001, monkeypatch):
    best = {r["size"]: r for r in regression.subset_selection(spark, sf001).collect() if r.method == "exhaustive"}
    found = regression.stepwise_subsets(spark, sf001).collect()
    assert sorted((r.method, r["size"]) for r in found) == [(m, k) for m in ("backward", "replacement") for k in range(1, 7)]
    assert all(r.rss >= best[r["size"]].rss * (1 - 1e-9) and len(r.predictors.split(",")) == r["size"] for r in found)
    assert {r.predictors for r in found if r["size"] == 6} == {best[6].predictors}

    # Made-up rows where the best single predictor is in none of the best pairs: y = a + b, c is close to y.
    draw = np.random.default_rng(1)
    a, b = draw.normal(size=(2, 500))
    c = a + b + 0.1 * draw.normal(size=500)
    data = np.stack([a, b, c, a + b], axis=1)
    centred = data - data.mean(0)
    m = mo.Moments(["a", "b", "c", "y"], 500.0, data.mean(0), centred.T @ centred)
    monkeypatch.setattr(regression, "CANDIDATES", ["a", "b", "c"])
    assert [regression.forward_subsets(m, "y")[k][0] for k in (1, 2)] == ["c", "b,c"] or regression.forward_subsets(m, "y")[2][0] == "a,c"
    assert [regression.exchanged_subsets(m, "y")[k][0] for k in (1, 2, 3)] == ["c", "a,b", "a,b,c"]
    assert [regression.backward_subsets(m, "y")[k][0] for k in (3, 2)] == ["a,b,c", "a,b"]
