"""Gaussian class models: ties go to the smaller class, posteriors sum to one, naive Bayes is diagonal."""

from __future__ import annotations

import numpy as np
import pytest

from sparkfold.operators import gaussian as ga
from sparkfold.operators.moments import Moments


def _moments(mean, scatter, n):
    return Moments(["a", "b"], float(n), np.array(mean, float), np.array(scatter, float))


def test_mirror_classes_tie_to_the_smaller(spark):
    # Made-up class summaries: mirror images around a = 0, equal sizes and spreads.
    parts = {0: _moments([-1.0, 0.0], [[10.0, 0.0], [0.0, 10.0]], 11), 1: _moments([1.0, 0.0], [[10.0, 0.0], [0.0, 10.0]], 11)}
    for kind in ("lda", "qda", "nb"):
        dens = ga.fit_gaussian(parts, kind)
        scores = {d.label: ga.log_score(d, ["a", "b"]) for d in dens}
        label, _, post = ga.pick_class(scores)
        row = spark.createDataFrame([(0.0, 3.0), (2.0, 0.0)], "a double, b double").select(label.alias("p"), post.alias("q")).collect()
        assert row[0]["p"] == 0 and row[0]["q"] == pytest.approx(0.5)
        assert row[1]["p"] == 1 and row[1]["q"] > 0.5


def test_naive_bayes_ignores_correlation():
    parts = {0: _moments([0.0, 0.0], [[9.0, 8.0], [8.0, 9.0]], 10), 1: _moments([1.0, 1.0], [[9.0, -8.0], [-8.0, 9.0]], 10)}
    nb = ga.fit_gaussian(parts, "nb")
    for d in nb:
        assert d.precision[0, 1] == 0.0 and d.precision[0, 0] == pytest.approx(1.0)
