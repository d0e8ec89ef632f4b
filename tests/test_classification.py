"""Classification jobs: exact models against NumPy, fitted models against their quality bars."""

from __future__ import annotations

import numpy as np
import pytest

from sparkfold.plans import classification as cl


@pytest.fixture(scope="module")
def rows(spark, sf001):
    return cl.labelled(spark, sf001).toPandas().sort_values("id").reset_index(drop=True)


def _xy(pdf, label):
    return pdf[cl.FEATURES].to_numpy(float), pdf[label].to_numpy(int)


def _accuracy(pdf):
    return float((pdf["actual"] == pdf["predicted"]).mean())


def _auc(actual, score):
    pos, neg = score[actual == 1], score[actual == 0]
    greater = (pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()
    return greater / (len(pos) * len(neg))


def test_labels_split_at_the_median(rows):
    assert rows["efficient"].sum() == (rows["mpg"] > np.median(rows["mpg"])).sum()


@pytest.mark.parametrize("kind", ["lda", "qda", "nb"])
def test_gaussian_models_match_numpy(spark, sf001, rows, kind):
    train, test = rows[~rows["is_test"]], rows[rows["is_test"]]
    X, y = _xy(train, "band")
    Xt, _ = _xy(test, "band")
    classes = sorted(set(y))
    n, d = X.shape
    pooled = sum((X[y == c] - X[y == c].mean(0)).T @ (X[y == c] - X[y == c].mean(0)) for c in classes) / (n - len(classes))
    scores = []
    for c in classes:
        Xc = X[y == c]
        mu = Xc.mean(0)
        cov = {"lda": pooled, "qda": np.cov(Xc.T, ddof=1), "nb": np.diag(Xc.var(0, ddof=1))}[kind]
        diff = Xt - mu
        quad = np.einsum("ij,jk,ik->i", diff, np.linalg.inv(cov), diff)
        scores.append(np.log(len(Xc) / n) - 0.5 * (d * np.log(2 * np.pi) + np.linalg.slogdet(cov)[1] + quad))
    scores = np.array(scores).T
    want = np.array(classes)[scores.argmax(1)]
    job = {"lda": cl.linear_discriminant, "qda": cl.quadratic_discriminant, "nb": cl.naive_bayes}[kind]
    got = job(spark, sf001).toPandas().sort_values("id")
    assert (got["predicted"].to_numpy() == want).all()
    if kind == "nb":
        np.testing.assert_allclose(got["log_score"], scores.max(1), rtol=1e-8)
    else:
        post = np.exp(scores.max(1)) / np.exp(scores).sum(1)
        np.testing.assert_allclose(got["posterior"], post, rtol=1e-8)


def test_linear_threshold_matches_lstsq(spark, sf001, rows):
    train, test = rows[~rows["is_test"]], rows[rows["is_test"]]
    X, y = _xy(train, "efficient")
    A = np.column_stack([np.ones(len(X)), X])
    beta = np.linalg.lstsq(A, y, rcond=None)[0]
    cut = (A @ beta).mean()
    Xt, _ = _xy(test, "efficient")
    score = np.column_stack([np.ones(len(Xt)), Xt]) @ beta
    got = cl.linear_threshold_classifier(spark, sf001).toPandas().sort_values("id")
    np.testing.assert_allclose(got["score"], score, rtol=1e-7, atol=1e-9)
    assert (got["predicted"].to_numpy() == (score > cut).astype(int)).all()


def test_logistic_quality_and_errors(spark, sf001):
    got = cl.logistic_regression(spark, sf001).toPandas()
    assert got["prob"].between(0, 1).all()
    assert _accuracy(got) >= 0.8
    assert _auc(got["actual"].to_numpy(), got["prob"].to_numpy()) >= 0.85
    coef = cl.logistic_coefficients(spark, sf001).toPandas()
    assert len(coef) == len(cl.FEATURES) + 1 and (coef["std_error"] > 0).all()


def test_one_vs_one_quality(spark, sf001):
    got = cl.one_vs_one(spark, sf001).toPandas()
    assert _accuracy(got) >= 0.7 and got["votes"].between(1, 2).all()


def test_tree_quality_and_rules(spark, sf001):
    got = cl.decision_tree(spark, sf001).toPandas()
    assert _accuracy(got) >= 0.8
    rules = cl.decision_tree_rules(spark, sf001).toPandas().set_index("leaf")
    assert set(got["leaf"]) <= set(rules.index)
    assert (got["predicted"].to_numpy() == rules.loc[got["leaf"], "predicted"].to_numpy()).all()


def test_bagged_trees_quality_and_oob(spark, sf001):
    got = cl.bagged_trees(spark, sf001).toPandas()
    acc = _accuracy(got)
    assert acc >= 0.8
    assert abs(got["oob_error"].iloc[0] - (1 - acc)) <= 0.05


def test_forest_quality_and_importance(spark, sf001):
    got = cl.random_forest(spark, sf001).toPandas()
    assert _accuracy(got) >= 0.8
    imp = cl.forest_importance(spark, sf001).toPandas()
    assert (imp["importance"] >= 0).all() and imp["importance"].sum() == pytest.approx(1.0)


def test_svms_quality(spark, sf001):
    lin = cl.linear_svm(spark, sf001).toPandas()
    test = lin[lin["part"] == "test"]
    assert _accuracy(test) >= 0.8
    assert test["in_margin"].isna().all() and lin.loc[lin["part"] == "train", "in_margin"].notna().all()
    assert _accuracy(cl.kernel_svm(spark, sf001).toPandas()) >= 0.8


def test_networks_quality(spark, sf001):
    got = cl.neural_classifier(spark, sf001).toPandas()
    assert (got["test_accuracy"] >= 0.75).all() and (got["test_ce"] <= 0.6).all()
