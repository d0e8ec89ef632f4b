"""Encoding by training means, and both rating models, on small made-up movies and on the tables."""

from __future__ import annotations

import csv
import glob

import numpy as np
import pytest
from sparkfold.operators.encoding import target_means
from sparkfold.plans.movies import movie_feature_table


def test_training_rows_do_not_see_their_own_target(spark):
    rows = [(1, "a", None, 4.0, True), (2, "a", "x", 8.0, True), (3, "b", "x", 6.0, True), (4, "a", "y", 9.0, False), (5, "c", "x", 9.0, False)]
    frame = spark.createDataFrame(rows, "id long, p string, q string, t double, tr boolean")
    found = {r.id: (r.p, r.q) for r in target_means(frame, "id", ["p", "q"], "t", "tr", prior_rows=1.0).collect()}
    mean = 6.0
    assert found == {
        1: ((8 + mean) / 2, mean), 2: ((4 + mean) / 2, (6 + mean) / 2), 3: (mean, (8 + mean) / 2),
        4: ((12 + mean) / 3, mean), 5: (mean, (14 + mean) / 3),
    }
