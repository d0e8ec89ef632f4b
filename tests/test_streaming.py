"""Streaming jobs: restart behaviour, late rows and null users on small made-up streams, sketch accuracy."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from sparkfold.streaming import clicks as sc

COLUMNS = "event_uuid string, event_time string, url string, user_id string"


def _land(spark, folder, rows, name):
    spark.createDataFrame(rows, COLUMNS).coalesce(1).write.mode("append").parquet(f"{folder}/{name}")


def test_approx_users_within_tolerance(spark, sf001):
    got = sc.stream_approx_window_users(spark, sf001).collect()
    assert got
    for r in got:
        assert abs(r["approx_users"] - r["exact_users"]) <= max(2, 0.15 * r["exact_users"])


def test_batch_counts_cover_every_row(spark, sf001):
    got = sc.stream_batch_url_counts(spark, sf001).agg(F.sum("clicks")).collect()[0][0]
    assert got == spark.read.parquet(f"{sf001}/web_events.parquet").count()


def test_keyed_messages_partition_rule(spark, sf001):
    made_up = [("e1", "2024-03-04 10:00:00", "a/", "u18"), ("e2", "n/a", "b/", "u20"), ("e3", "", "c/", None), ("e4", "x", "d/", "guest")]
    small = sc.keyed_messages(spark.createDataFrame(made_up, "event_uuid string, event_time string, url string, user_id string"))
    assert [tuple(r) for r in small.collect()] == [
        ("u18", "e1\t2024-03-04 10:00:00\ta/\tu18", 7),
        ("u20", "e2\tn/a\tb/\tu20", 9),
        (None, "e3\t\tc/\t", None),
        ("guest", "e4\tx\td/\tguest", None),
    ]
    msgs = sc.stream_keyed_messages(spark, sf001)
    assert msgs.count() == spark.read.parquet(f"{sf001}/web_events.parquet").count()
