"""Stores of web events on small made-up rows."""

from __future__ import annotations

import datetime as dt

from sparkfold.operators import clickstream as ck

STORED = "country string, url string, event_hour timestamp, event_time timestamp, event_uuid string, ttfb_ms int"
NOON = dt.datetime(2024, 3, 12, 12)


def _stored(spark, *pairs):
    return spark.createDataFrame([("DE", "/a", NOON, NOON, event, ttfb) for event, ttfb in pairs], STORED)


def test_incoming_events_replace_stored_ones(spark, tmp_path):
    ck.write_hour_buckets(_stored(spark, ("a", 1), ("b", 1), (None, 1)), f"{tmp_path}/v1")
    incoming = _stored(spark, ("b", 2), ("c", 2), ("c", 2), (None, 2))
    ck.write_hour_buckets(incoming, f"{tmp_path}/v2", existing=spark.read.parquet(f"{tmp_path}/v1"))
    kept = [(r.event_uuid, r.ttfb_ms, str(r.day)) for r in spark.read.parquet(f"{tmp_path}/v2").collect()]
    assert sorted(kept, key=str) == [("a", 1, "2024-03-12"), ("b", 2, "2024-03-12"), ("c", 2, "2024-03-12"), (None, 2, "2024-03-12")]
    ck.write_hour_buckets(incoming.limit(0), f"{tmp_path}/v3", existing=spark.read.parquet(f"{tmp_path}/v2"))
    assert spark.read.parquet(f"{tmp_path}/v3").count() == 4


def test_an_upsert_shuffles_each_side_once(spark):
    events = spark.createDataFrame([("DE", "/a", "a", 1, "2024-03-12 12:00:00")], "country string, url string, event_uuid string, ttfb_ms int, event_time string")
    latest = ck.latest_events(ck.hour_bucket_rows(events), _stored(spark, ("a", 2), ("b", 2)))
    assert latest.count() == 2
    above_union = latest._jdf.queryExecution().executedPlan().toString().split("Union")[0]
    assert "Window" in above_union and "Exchange" not in above_union
