"""Clickstream jobs over the web-event log (``web_events``) and community membership.

Each job takes a session and the folder holding the tables, and returns a
DataFrame. Jobs that must persist output write under a fresh folder below
``spark.checkpoint.dir`` and return what they read back. The SQL constants state
each result in plain SQL over tables registered under their own names; the
tests run them in DuckDB and compare.
"""

from __future__ import annotations

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfold.operators import clickstream as ck
from sparkfold.operators.moments import moments, ols
from sparkfold.session import fresh_folder
from sparkfold.tables import read_table

# Stamp shapes in DuckDB's regular-expression dialect.
_V24 = r"'^[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-4]):[0-5][0-9]:[0-5][0-9]$'"
_V23 = r"'^[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$'"


def hourly_visitors_per_url(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct visitors per hour of day and URL over the web-event log."""
    return ck.hourly_visitors_per_url(read_table(spark, folder, "web_events"))


HOURLY_VISITORS_PER_URL_SQL = f"""
SELECT CAST(substr(event_time, 12, 2) AS INTEGER) AS hour, url, COUNT(DISTINCT user_id) AS visitors
FROM web_events WHERE regexp_matches(event_time, {_V24})
GROUP BY 1, 2
"""


def clickstream_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct URLs, visitors per URL, clicks per URL and user, URLs per hour, clicks per hour/URL/user."""
    return ck.clickstream_counts(read_table(spark, folder, "web_events"))


CLICKSTREAM_COUNTS_SQL = f"""
WITH ev AS (
  SELECT DISTINCT event_uuid, CAST(substr(event_time, 12, 2) AS INTEGER) AS hour, url, user_id
  FROM web_events WHERE regexp_matches(event_time, {_V24}))
SELECT 'unique_urls' AS measure, NULL::INTEGER AS hour, NULL::VARCHAR AS url, NULL::VARCHAR AS user_id,
       COUNT(DISTINCT url) AS value FROM ev
UNION ALL SELECT 'visitors_per_url', NULL, url, NULL, COUNT(DISTINCT user_id) FROM ev GROUP BY url
UNION ALL SELECT 'clicks_per_url_user', NULL, url, user_id, COUNT(*) FROM ev GROUP BY url, user_id
UNION ALL SELECT 'hourly_unique_urls', hour, NULL, NULL, COUNT(DISTINCT url) FROM ev GROUP BY hour
UNION ALL SELECT 'hourly_clicks', hour, url, user_id, COUNT(*) FROM ev GROUP BY hour, url, user_id
"""


def write_daily_report(events: DataFrame, path: str) -> None:
    """Write distinct URLs and visitors per day to the report table at ``path``, in place of an earlier report."""
    ck.daily_unique_counts(events).coalesce(1).write.mode("overwrite").parquet(path)


def daily_traffic_report(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct URLs and visitors per day, written to a report table and read back."""
    path = fresh_folder(spark, "daily-traffic")
    write_daily_report(read_table(spark, folder, "web_events"), path)
    return spark.read.parquet(path).select("day", "n_urls", "n_visitors")


DAILY_TRAFFIC_REPORT_SQL = f"""
SELECT CAST(substr(event_time, 1, 10) AS DATE) AS day, COUNT(DISTINCT url) AS n_urls,
       COUNT(DISTINCT user_id) AS n_visitors
FROM web_events WHERE regexp_matches(event_time, {_V24}) GROUP BY 1
"""


def community_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks per community and URL, with users outside any community under a null community."""
    return ck.clicks_per_community(read_table(spark, folder, "web_events"), read_table(spark, folder, "communities"))


COMMUNITY_CLICKS_SQL = """
WITH ev AS (SELECT DISTINCT event_uuid, user_id, url FROM web_events),
     m AS (SELECT DISTINCT user_id, community FROM communities)
SELECT m.community, ev.url, COUNT(DISTINCT ev.event_uuid) AS clicks
FROM ev LEFT JOIN m ON ev.user_id = m.user_id GROUP BY 1, 2
"""


def time_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Hour, day, year, hour bucket, minute of day and clock label of each event."""
    return ck.time_parts(read_table(spark, folder, "web_events"))


TIME_PARTS_SQL = f"""
WITH ev AS (SELECT DISTINCT event_uuid, event_time FROM web_events),
p AS (
  SELECT event_uuid,
         CASE WHEN regexp_matches(event_time, {_V24}) THEN event_time END AS t24,
         CASE WHEN regexp_matches(event_time, {_V23}) THEN try_strptime(event_time, '%Y-%m-%d %H:%M:%S') END AS ts
  FROM ev)
SELECT event_uuid, CAST(substr(t24, 12, 2) AS INTEGER) AS hour, CAST(substr(t24, 1, 10) AS DATE) AS day,
       CAST(year(CAST(substr(t24, 1, 10) AS DATE)) AS INTEGER) AS year,
       date_trunc('hour', ts) AS hour_bucket, CAST(hour(ts) * 60 + minute(ts) AS INTEGER) AS minute_of_day,
       CASE WHEN ts IS NOT NULL THEN
         CAST(CASE WHEN hour(ts) % 12 = 0 THEN 12 ELSE hour(ts) % 12 END AS VARCHAR) || ':' ||
         lpad(CAST(minute(ts) AS VARCHAR), 2, '0') || CASE WHEN hour(ts) < 12 THEN ' a.m.' ELSE ' p.m.' END
       END AS label
FROM p
"""


def union_distinct(spark: SparkSession, folder: str) -> DataFrame:
    """Two deliveries of the web-event log stacked; each row kept once, arrival time left out."""
    ev = read_table(spark, folder, "web_events")
    return ck.union_distinct([ev, ev], ignore=["ingest_ts"])


UNION_DISTINCT_SQL = """
SELECT DISTINCT event_uuid, event_time, url, user_id, country, location, browser, os, response_status, ttfb_ms
FROM (SELECT * FROM web_events UNION ALL SELECT * FROM web_events)
"""

# Fixed lookup boxes: (name, lat low, lat high, lon low, lon high), bounds inclusive.
REGION_BOXES = [
    ("north", 30.0, 70.0, -170.0, -50.0),
    ("south", -60.0, 0.0, -80.0, -30.0),
    ("east", 0.0, 60.0, 60.0, 150.0),
]


def events_in_region(spark: SparkSession, folder: str) -> DataFrame:
    """Events and distinct users inside each fixed latitude/longitude box."""
    return ck.events_in_boxes(read_table(spark, folder, "web_events"), REGION_BOXES)


EVENTS_IN_REGION_SQL = """
WITH ev AS (
  SELECT DISTINCT event_uuid, user_id,
    CASE WHEN len(string_split(location, ',')) = 2 THEN TRY_CAST(trim(string_split(location, ',')[1]) AS DOUBLE) END AS lat,
    CASE WHEN len(string_split(location, ',')) = 2 THEN TRY_CAST(trim(string_split(location, ',')[2]) AS DOUBLE) END AS lon
  FROM web_events),
b(box, a, b2, c, d) AS (VALUES ('north', 30, 70, -170, -50), ('south', -60, 0, -80, -30), ('east', 0, 60, 60, 150))
SELECT b.box, COUNT(DISTINCT ev.event_uuid) AS n_events, COUNT(DISTINCT ev.user_id) AS n_users
FROM b LEFT JOIN ev ON ev.lat IS NOT NULL AND ev.lon IS NOT NULL
  AND ev.lat BETWEEN b.a AND b.b2 AND ev.lon BETWEEN b.c AND b.d
GROUP BY b.box
"""


def hour_bucket_store(spark: SparkSession, folder: str) -> DataFrame:
    """Events stored by day with an hour bucket, sorted for range scans; a rewrite upserts by event id."""
    rows = ck.hour_bucket_rows(read_table(spark, folder, "web_events"))
    rows = rows.persist(StorageLevel.DISK_ONLY)  # both writes read it twice: for the bounds of the ranges and for the rows
    root = fresh_folder(spark, "hour-buckets")
    ck.write_hour_buckets(rows, f"{root}/v1")
    # Rewriting the same events must keep one row per event id.
    ck.write_hour_buckets(rows, f"{root}/v2", existing=spark.read.parquet(f"{root}/v1"))
    rows.unpersist()
    return spark.read.parquet(f"{root}/v2").drop("day")


HOUR_BUCKET_STORE_SQL = f"""
SELECT DISTINCT country, url,
  date_trunc('hour', strptime(event_time, '%Y-%m-%d %H:%M:%S')) AS event_hour,
  strptime(event_time, '%Y-%m-%d %H:%M:%S') AS event_time, event_uuid, ttfb_ms
FROM web_events WHERE regexp_matches(event_time, {_V23})
  AND try_strptime(event_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL
"""

# The lookup probe: one hour bucket and an open time range inside it (UTC).
RANGE_BUCKET = "2024-03-12 13:00:00"
RANGE_LO = "2024-03-12 13:05:00"
RANGE_HI = "2024-03-12 13:55:00"


def range_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Count and mean latency per country and URL in one hour bucket and open time range."""
    rows = ck.hour_bucket_rows(read_table(spark, folder, "web_events"))
    path = fresh_folder(spark, "range-lookup")
    ck.write_hour_buckets(rows, path)
    return ck.range_lookup(spark.read.parquet(path), RANGE_BUCKET, RANGE_LO, RANGE_HI)


RANGE_LOOKUP_SQL = f"""
WITH s AS (
  SELECT DISTINCT event_uuid, country, url, ttfb_ms, strptime(event_time, '%Y-%m-%d %H:%M:%S') AS ts
  FROM web_events WHERE regexp_matches(event_time, {_V23}) AND try_strptime(event_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL)
SELECT country, url, COUNT(*) AS n_events, AVG(CAST(ttfb_ms AS DOUBLE)) AS avg_ttfb_ms FROM s
WHERE date_trunc('hour', ts) = TIMESTAMP '{RANGE_BUCKET}' AND ts > TIMESTAMP '{RANGE_LO}' AND ts < TIMESTAMP '{RANGE_HI}'
GROUP BY 1, 2
"""


def daily_event_documents(spark: SparkSession, folder: str) -> DataFrame:
    """One JSON document per event in a folder per day; a rerun replaces documents by id."""
    docs = ck.daily_documents(read_table(spark, folder, "web_events"))
    path = fresh_folder(spark, "event-documents")
    ck.write_daily_documents(docs, path)
    schema = (
        "day date, doc_id string, event_uuid string, event_time timestamp, url string, country string, user_id string, "
        "browser string, os string, response_status int, ttfb_ms int, lat double, lon double"
    )
    return spark.read.schema(schema).json(path).select("day", *[c for c in docs.columns if c != "day"])


DAILY_EVENT_DOCUMENTS_SQL = f"""
WITH ev AS (
  SELECT DISTINCT event_uuid, strptime(event_time, '%Y-%m-%d %H:%M:%S') AS event_time, url, country, user_id,
         browser, os, response_status, ttfb_ms, location
  FROM web_events WHERE regexp_matches(event_time, {_V23}) AND try_strptime(event_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL)
SELECT CAST(event_time AS DATE) AS day,
  printf('%04d', row_number() OVER (PARTITION BY CAST(event_time AS DATE) ORDER BY event_time, event_uuid)) AS doc_id,
  event_uuid, event_time, url, country, user_id, browser, os, response_status, ttfb_ms,
  CASE WHEN len(string_split(location, ',')) = 2 AND TRY_CAST(trim(string_split(location, ',')[1]) AS DOUBLE) IS NOT NULL
        AND TRY_CAST(trim(string_split(location, ',')[2]) AS DOUBLE) IS NOT NULL
       THEN TRY_CAST(trim(string_split(location, ',')[1]) AS DOUBLE) END AS lat,
  CASE WHEN len(string_split(location, ',')) = 2 AND TRY_CAST(trim(string_split(location, ',')[1]) AS DOUBLE) IS NOT NULL
        AND TRY_CAST(trim(string_split(location, ',')[2]) AS DOUBLE) IS NOT NULL
       THEN TRY_CAST(trim(string_split(location, ',')[2]) AS DOUBLE) END AS lon
FROM ev
"""


def demand_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Events per minute of day with a cubic least-squares fit of count on minute."""
    counts = ck.minute_counts(read_table(spark, folder, "web_events")).cache()
    # Powers of minute scaled to [0, 1] keep the normal equations well conditioned.
    t = F.col("minute") / F.lit(1440.0)
    powered = counts.select("minute", t.alias("t1"), (t**2).alias("t2"), (t**3).alias("t3"), F.col("n_events").cast("double").alias("y"))
    fit = ols(moments(powered, ["t1", "t2", "t3", "y"]), ["t1", "t2", "t3"], "y")
    b = [float(v) for v in np.asarray(fit.coef)]
    fitted = F.lit(fit.intercept) + F.lit(b[0]) * t + F.lit(b[1]) * t**2 + F.lit(b[2]) * t**3
    return counts.select(F.col("minute").cast("int").alias("minute"), "n_events", fitted.alias("fitted"))


def traffic_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """How each day's traffic figures grew as late events came in, at the end of every arrival date."""
    return ck.traffic_restatements(read_table(spark, folder, "web_events"))


TRAFFIC_RESTATEMENTS_SQL = f"""
WITH ev AS (
  SELECT CAST(substr(event_time, 1, 10) AS DATE) AS day, url, user_id, CAST(MIN(ingest_ts) AS DATE) AS as_of
  FROM web_events WHERE regexp_matches(event_time, {_V24}) GROUP BY event_uuid, event_time, url, user_id),
dates AS (SELECT DISTINCT day, as_of FROM ev)
SELECT d.day, d.as_of, COUNT(*) FILTER (ev.as_of = d.as_of) AS new_events, COUNT(*) AS n_events,
       COUNT(DISTINCT url) AS n_urls, COUNT(DISTINCT user_id) AS n_visitors
FROM dates d JOIN ev ON ev.day = d.day AND ev.as_of <= d.as_of GROUP BY 1, 2
"""
