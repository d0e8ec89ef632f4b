"""Visits: what each visitor of the web-event log looks at between two longer breaks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkfold.functions.timeparse import stamp_ts_0_24
from sparkfold.operators.sessions import with_session_start
from sparkfold.tables import read_table

BREAK_SECONDS = 30 * 60


def page_views(events: DataFrame) -> DataFrame:
    """Distinct views of known visitors with a real time (``event_uuid, user_id, event_ts, url``); redelivered copies count once."""
    views = events.select("event_uuid", "user_id", stamp_ts_0_24("event_time").alias("event_ts"), "url")
    return views.where("user_id is not null and event_ts is not null").distinct()


def visits_of(events: DataFrame, break_seconds: int = BREAK_SECONDS) -> DataFrame:
    """Page views with the start of their visit and the view before them in it."""
    return with_session_start(page_views(events), "user_id", "event_ts", break_seconds, ties=["url", "event_uuid"])


def sessions_of(events: DataFrame, break_seconds: int = BREAK_SECONDS) -> DataFrame:
    """One row per visit: its first and last time, clicks, distinct URLs, and the URLs it begins and ends with.

    Events are first added up per visit and URL, so a visit that never ends (a
    monitor, a crawler) is merged from as many rows as it has URLs. Of several
    URLs in the same second, the smallest stands for it.
    """
    views = visits_of(events, break_seconds)
    by_url = views.groupBy("user_id", "session_start", "url").agg(
        F.count(F.lit(1)).alias("clicks"), F.min("event_ts").alias("first"), F.max("event_ts").alias("last")
    )
    unknown = F.col("url").isNull()
    return by_url.groupBy("user_id", "session_start").agg(
        F.max("last").alias("session_end"),
        F.sum("clicks").alias("clicks"),
        F.count("url").alias("urls"),
        F.min(F.struct("first", unknown.alias("unknown"), "url"))["url"].alias("entry_url"),
        F.min(F.struct(-F.unix_micros("last"), unknown.alias("unknown"), "url"))["url"].alias("exit_url"),
    )


_RUNS_SQL = f"""WITH parsed AS (
  SELECT DISTINCT event_uuid, user_id, url,
    TRY_CAST(substr(event_time, 1, 10) AS TIMESTAMP) + to_seconds(CAST(substr(event_time, 12, 2) AS INTEGER) * 3600
      + CAST(substr(event_time, 15, 2) AS INTEGER) * 60 + CAST(substr(event_time, 18, 2) AS INTEGER)) AS ts
  FROM web_events WHERE user_id IS NOT NULL
    AND regexp_matches(event_time, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} ([01][0-9]|2[0-4]):[0-5][0-9]:[0-5][0-9]$')),
gaps AS (SELECT *, lag(ts) OVER (PARTITION BY user_id ORDER BY ts, event_uuid, url) AS before FROM parsed WHERE ts IS NOT NULL),
runs AS (
  SELECT *, SUM(CASE WHEN before IS NULL OR date_diff('second', before, ts) > {BREAK_SECONDS} THEN 1 ELSE 0 END)
    OVER (PARTITION BY user_id ORDER BY ts, event_uuid, url ROWS UNBOUNDED PRECEDING) AS session FROM gaps)"""


def visitor_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Visits of all visitors, with a break of more than thirty minutes between them."""
    return sessions_of(read_table(spark, folder, "web_events"))


VISITOR_SESSIONS_SQL = f"""
{_RUNS_SQL},
ends AS (SELECT *, MIN(ts) OVER (PARTITION BY user_id, session) AS s, MAX(ts) OVER (PARTITION BY user_id, session) AS e FROM runs)
SELECT user_id, s AS session_start, e AS session_end, COUNT(*) AS clicks, COUNT(DISTINCT url) AS urls,
  MIN(url) FILTER (WHERE ts = s) AS entry_url, MIN(url) FILTER (WHERE ts = e) AS exit_url
FROM ends GROUP BY user_id, s, e
"""


def page_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Moves from page to page within visits: how many, by how many visitors, and their share of all moves from the page."""
    views = visits_of(read_table(spark, folder, "web_events")).where("previous is not null")
    by_visitor = views.groupBy(F.col("previous.url").alias("from_url"), F.col("url").alias("to_url"), "user_id").agg(F.count(F.lit(1)).alias("moves"))
    moves = by_visitor.groupBy("from_url", "to_url").agg(F.sum("moves").alias("moves"), F.count(F.lit(1)).alias("visitors"))
    return moves.withColumn("share", F.col("moves") / F.sum("moves").over(Window.partitionBy("from_url")))


PAGE_TRANSITIONS_SQL = f"""
{_RUNS_SQL},
steps AS (SELECT user_id, url AS from_url, lead(url) OVER w AS to_url, lead(ts) OVER w AS next FROM runs
          WINDOW w AS (PARTITION BY user_id, session ORDER BY ts, url, event_uuid)),
moves AS (SELECT from_url, to_url, COUNT(*) AS moves, COUNT(DISTINCT user_id) AS visitors FROM steps WHERE next IS NOT NULL GROUP BY 1, 2)
SELECT *, moves / SUM(moves) OVER (PARTITION BY from_url) AS share FROM moves
"""
