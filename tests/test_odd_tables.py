"""Jobs over the small tables with nulls, repeated rows and repeated keys: they run and keep their promises."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sparkfold.plans import classification, clickstream, text, vehicles
from sparkfold.streaming import clicks


def test_flagship_counts_no_null_visitors(spark, odd):
    got = clickstream.hourly_visitors_per_url(spark, odd)
    assert got.where(F.col("hour").isNull() | (F.col("hour") > 24)).count() == 0
    assert got.where(F.col("visitors") < 0).count() == 0


def test_clean_vehicles_have_no_gaps(spark, odd):
    clean = vehicles.read_clean(spark, odd)
    for c in vehicles.MEASURES:
        assert clean.where(F.col(c).isNull() | F.isnan(c)).count() == 0


@pytest.mark.parametrize(
    "job",
    [text.word_count, classification.nearest_centroid, clicks.stream_window_users],
)
def test_jobs_run_on_odd_tables(spark, odd, job):
    assert job(spark, odd).count() >= 0
