"""Sessions: runs of a visitor's events without a long gap.

A window over all events of a visitor would sort a busy one in a single task.
Here events are dealt by range over visitor and time. Each slice finds the gaps
between its own events; a small table with one row per slice and visitor carries
the last event and the last session start over to the next slice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkfold.session import cut_lineage

_SLICE_SHIFT = 33  # monotonically_increasing_id keeps the partition number above these bits


def with_session_start(events: DataFrame, user: str, time: str, gap_seconds: int, ties: list[str] | None = None) -> DataFrame:
    """Add ``session_start``, the time of the first event of the run that an event belongs to, and ``previous``.

    ``previous`` holds time and ``ties`` of the event before it in the same run, null for
    the first. An event belongs to the run of the event before it if it comes at most
    ``gap_seconds`` later. ``user`` and ``time`` must not be null. ``ties`` are
    further columns to deal and order events of one second by.
    """
    keys = [user, time, *(ties or [])]
    slices = int(events.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = events.repartitionByRange(slices, *keys).sortWithinPartitions(*keys)
    # The bounds of the slices come from a sample; the checkpoint pins them for the uses below.
    placed = cut_lineage(placed.withColumn("_slice", F.shiftright(F.monotonically_increasing_id(), _SLICE_SHIFT)))

    run = ["_slice", user]
    inner = Window.partitionBy(*run).orderBy(*keys)
    across = Window.partitionBy(user).orderBy("_slice")
    event = F.struct(*keys[1:])
    edges = placed.groupBy(*run).agg(F.max(event).alias("_last")).select(*run, F.lag("_last").over(across).alias("_carried"))
    events = placed.join(edges, run).withColumn("previous", F.coalesce(F.lag(event).over(inner), F.col("_carried")))
    apart = F.col("previous").isNull() | (F.unix_micros(time) - F.unix_micros(F.col("previous")[time]) > gap_seconds * 1_000_000)
    events = events.withColumn("_start", F.when(apart, F.col(time))).withColumn("previous", F.when(~apart, F.col("previous")))

    starts = events.groupBy(*run).agg(F.max("_start").alias("_open"))
    starts = starts.select(*run, F.max("_open").over(across.rowsBetween(Window.unboundedPreceding, -1)).alias("_open"))
    so_far = inner.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    started = events.join(starts, run).withColumn("session_start", F.coalesce(F.max("_start").over(so_far), F.col("_open")))
    return started.drop("_slice", "_carried", "_start", "_open")
