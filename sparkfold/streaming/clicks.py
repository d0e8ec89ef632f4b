"""Streaming jobs over the web-event log and landed log lines.

Each job reads its table as a file stream, runs a checkpointed query until the
input is drained, and returns the batch view of what the sink holds. Windowed
and running aggregates use an event-time watermark of 72 hours (collectors
deliver at most about two days late) and an update log sink; distinct users
per window come from a watermarked de-duplication of (window, user) pairs, so
state is bounded by the open windows and never gathers a window in one task.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkfold.functions.timeparse import stamp_ts
from sparkfold.plans.logs import _CLICK_SQL, _EVENT_SELECT
from sparkfold.sources import clicklogs as cl
from sparkfold.streaming import runner as rn

WATERMARK = "72 hours"
WINDOW = "1 hour"
SLIDE = "15 minutes"
TOPIC_PARTITIONS = 10
APPROX_RSD = 0.05
# A HyperLogLog sketch with 2^k buckets has relative standard error about 1.04 / sqrt(2^k):
# k = 9 (512 buckets) gives 0.046, the smallest sketch within the 0.05 target. Small
# windows stay in the sketch's exact list and set modes.
SKETCH_LG_K = math.ceil(math.log2((1.04 / APPROX_RSD) ** 2))


def timed_events(events: DataFrame) -> DataFrame:
    """Events whose event_time is a real UTC time with hour 00 to 23, with ``event_ts`` and the watermark."""
    return events.withColumn("event_ts", stamp_ts("event_time")).where(F.col("event_ts").isNotNull()).withWatermark("event_ts", WATERMARK)


WRITERS_PER_FOLDER = 4


def parse_events(spark: SparkSession, folder: str) -> DataFrame:
    return rn.stream_table(spark, folder, "web_events")


def stream_parse_events(spark: SparkSession, folder: str) -> DataFrame:
    """Click-log lines parsed from a stream with the batch rules; one row per valid line, source kept."""
    out, ck = rn.fresh_run(spark, "stream-parse")
    lines = rn.stream_table(spark, folder, "log_lines")
    rn.run_append(cl.parse_click_lines(cl.click_lines(lines), keep_source=True), out, ck)
    return spark.read.parquet(out)


def stream_partitioned_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Web events landed in event_date / event_hour folders by event time; late rows go to their event's folder."""
    out, ck = rn.fresh_run(spark, "stream-landing")
    events = parse_events(spark, folder)
    columns = events.columns
    ts = stamp_ts("event_time")
    landed = events.where(ts.isNotNull()).select(*columns, F.to_date(ts).alias("event_date"), F.hour(ts).alias("event_hour"))
    # A few writer tasks per (date, hour) folder: few files, and no task holds a busy hour whole.
    landed = landed.repartition("event_date", "event_hour", F.pmod(F.xxhash64("event_uuid"), F.lit(WRITERS_PER_FOLDER)))
    rn.run_append(landed, out, ck, partition_by=["event_date", "event_hour"])
    back = spark.read.parquet(out)
    return back.select(*columns, F.col("event_date").cast("date"), F.col("event_hour").cast("int"))


def keyed_messages(events: DataFrame) -> DataFrame:
    """Topic messages: key = user id, value = the event line, partition = one less than the user id's last digit (0 goes last)."""
    last = F.substring(F.col("user_id"), -1, 1)
    return events.select(
        F.col("user_id").alias("key"),
        F.concat_ws("\t", *[F.coalesce(F.col(c), F.lit("")) for c in ("event_uuid", "event_time", "url", "user_id")]).alias("value"),
        F.when(last.rlike("^[0-9]$"), F.pmod(last.cast("int") - 1, F.lit(TOPIC_PARTITIONS))).alias("partition"),
    )


def _write_messages(spark: SparkSession, folder: str) -> str:
    out, ck = rn.fresh_run(spark, "stream-messages")
    rn.run_append(keyed_messages(parse_events(spark, folder)), out, ck)
    return out


def stream_keyed_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Every web event as a keyed message for a ten-partition topic, written by a checkpointed stream."""
    return spark.read.parquet(_write_messages(spark, folder))


def stream_partition_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Running message count per partition from the message stream, with each partition's share of all messages."""
    messages = _write_messages(spark, folder)
    schema = spark.read.parquet(messages).schema
    out, ck = rn.fresh_run(spark, "stream-shares")
    counts = rn.stream_folder(spark, messages, schema).groupBy("partition").agg(F.count(F.lit(1)).alias("n_messages"))
    rn.run_update_log(counts, out, ck)
    current = rn.read_update_log(spark, out, ["partition"])
    # At most eleven rows (ten partitions and null): the total is a tiny window.
    return current.select(
        "partition", "n_messages", (F.lit(100.0) * F.col("n_messages") / F.sum("n_messages").over(Window.partitionBy())).alias("share_pct")
    )


def stream_batch_url_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks per URL inside each micro-batch; each batch overwrites its own folder, so replays write once."""
    out, ck = rn.fresh_run(spark, "stream-batch-counts")

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.groupBy("url").agg(F.count(F.lit(1)).alias("clicks")).write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    rn.run_batches(rn.stream_table(spark, folder, "web_events", max_files=1), handle, ck)
    return spark.read.parquet(out).select(F.col("batch_id").cast("long"), "url", "clicks")


def stream_running_url_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Running clicks per URL kept in checkpointed state; a restart resumes the totals."""
    out, ck = rn.fresh_run(spark, "stream-running")
    counts = parse_events(spark, folder).groupBy("url").agg(F.count(F.lit(1)).alias("clicks"))
    rn.run_update_log(counts, out, ck)
    return rn.read_update_log(spark, out, ["url"])


def _window_cols() -> list[Column]:
    return [F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end")]


def _windowed_url_counts(spark: SparkSession, folder: str, window: Column, job: str) -> DataFrame:
    out, ck = rn.fresh_run(spark, job)
    counts = timed_events(parse_events(spark, folder)).groupBy(window.alias("window"), "url").agg(F.count(F.lit(1)).alias("clicks"))
    rn.run_update_log(counts.select(*_window_cols(), "url", "clicks"), out, ck)
    return rn.read_update_log(spark, out, ["window_start", "url"])


def stream_tumbling_url_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks per URL per one-hour event-time window, accepting rows up to 72 hours late."""
    return _windowed_url_counts(spark, folder, F.window("event_ts", WINDOW), "stream-tumbling")


def stream_sliding_url_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks per URL in one-hour windows sliding every fifteen minutes; only windows with rows appear."""
    return _windowed_url_counts(spark, folder, F.window("event_ts", WINDOW, SLIDE), "stream-sliding")


def _window_user_pairs(spark: SparkSession, folder: str) -> str:
    """Distinct (window, user) pairs, de-duplicated in watermarked state and appended exactly once."""
    out, ck = rn.fresh_run(spark, "stream-window-pairs")
    events = parse_events(spark, folder).withColumn("event_ts", stamp_ts("event_time")).where(F.col("event_ts").isNotNull())
    pairs = (
        events.select(F.window("event_ts", WINDOW).alias("window"), "user_id")
        .select(*_window_cols(), "user_id")
        .withWatermark("window_start", WATERMARK)
        .dropDuplicates(["window_start", "window_end", "user_id"])
    )
    rn.run_append(pairs, out, ck)
    return out


def _users_per_window(spark: SparkSession, pairs: str) -> DataFrame:
    return spark.read.parquet(pairs).groupBy("window_start", "window_end").agg(F.count("user_id").alias("users"))


def stream_window_users(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct users per one-hour event-time window; windows whose users are all null count 0."""
    return _users_per_window(spark, _window_user_pairs(spark, folder))


def stream_approx_window_users(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch-based distinct users per window (relative standard deviation 0.05) beside the exact count."""
    out, ck = rn.fresh_run(spark, "stream-approx-users")
    approx = timed_events(parse_events(spark, folder)).groupBy(F.window("event_ts", WINDOW).alias("window")).agg(
        F.hll_sketch_agg("user_id", SKETCH_LG_K).alias("_sketch")
    )
    approx = approx.select("window", F.hll_sketch_estimate("_sketch").alias("approx_users"))
    rn.run_update_log(approx.select(*_window_cols(), "approx_users"), out, ck)
    sketch = rn.read_update_log(spark, out, ["window_start"])
    exact = _users_per_window(spark, _window_user_pairs(spark, folder)).withColumnRenamed("users", "exact_users")
    return exact.join(sketch.drop("window_end"), "window_start").select("window_start", "window_end", "exact_users", "approx_users")


# SQL statements of the final results, for tests over the same tables.
_V23 = r"'^[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$'"
_TIMED_SQL = f"""
SELECT * FROM (SELECT *, try_strptime(event_time, '%Y-%m-%d %H:%M:%S') AS ts FROM web_events
               WHERE regexp_matches(event_time, {_V23})) WHERE ts IS NOT NULL
"""
STREAM_PARSE_EVENTS_SQL = f"WITH v AS ({_CLICK_SQL}) SELECT file_path, line_no, {_EVENT_SELECT} FROM v"
STREAM_PARTITIONED_SINK_SQL = f"""
SELECT event_uuid, event_time, url, user_id, country, location, browser, os, response_status, ttfb_ms, ingest_ts,
  CAST(ts AS DATE) AS event_date, hour(ts) AS event_hour FROM ({_TIMED_SQL})
"""
STREAM_PARTITION_SHARES_SQL = f"""
WITH m AS (SELECT CASE WHEN regexp_matches(right(user_id, 1), '^[0-9]$') THEN (CAST(right(user_id, 1) AS INTEGER) + {TOPIC_PARTITIONS} - 1) % {TOPIC_PARTITIONS} END
             AS partition FROM web_events),
c AS (SELECT partition, COUNT(*) AS n_messages FROM m GROUP BY partition)
SELECT partition, n_messages, 100.0 * n_messages / SUM(n_messages) OVER () AS share_pct FROM c
"""
STREAM_RUNNING_URL_COUNTS_SQL = "SELECT url, COUNT(*) AS clicks FROM web_events GROUP BY url"
STREAM_TUMBLING_URL_COUNTS_SQL = f"""
SELECT time_bucket(INTERVAL 1 HOUR, ts) AS window_start, time_bucket(INTERVAL 1 HOUR, ts) + INTERVAL 1 HOUR AS window_end,
  url, COUNT(*) AS clicks FROM ({_TIMED_SQL}) GROUP BY ALL
"""
STREAM_SLIDING_URL_COUNTS_SQL = f"""
WITH w AS (SELECT time_bucket(INTERVAL 15 MINUTE, ts) - i * INTERVAL 15 MINUTE AS window_start, url
           FROM ({_TIMED_SQL}), (VALUES (0), (1), (2), (3)) k(i))
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, url, COUNT(*) AS clicks FROM w GROUP BY ALL
"""
STREAM_WINDOW_USERS_SQL = f"""
SELECT time_bucket(INTERVAL 1 HOUR, ts) AS window_start, time_bucket(INTERVAL 1 HOUR, ts) + INTERVAL 1 HOUR AS window_end,
  COUNT(DISTINCT user_id) AS users FROM ({_TIMED_SQL}) GROUP BY ALL
"""
