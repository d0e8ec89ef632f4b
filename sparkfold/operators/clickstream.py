"""Clickstream counts over page-view events.

Input frames carry at least ``url``, ``user_id`` and a raw ``event_time`` text
(``yyyy-MM-dd HH:mm:ss``). Redelivered copies share ``event_uuid``; counts of
events count distinct ids, so copies never inflate them. Every operator is a
declarative aggregate: Spark runs partial aggregation before each shuffle, which
keeps a hot URL or a heavy user from landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkfold.functions.timeparse import STAMP_0_23, clock_label, is_stamp_0_24, stamp_day, stamp_hour, stamp_ts
from sparkfold.operators.ordering import number_rows


def with_stamp_parts(events: DataFrame, time_col: str = "event_time") -> DataFrame:
    """Keep rows with a valid stamp (hour 00 to 24) and add ``hour`` and ``day`` from its text."""
    return (
        events.where(is_stamp_0_24(time_col))
        .withColumn("hour", stamp_hour(time_col))
        .withColumn("day", stamp_day(time_col))
    )


def with_event_ts(events: DataFrame, time_col: str = "event_time", out: str = "event_ts") -> DataFrame:
    """Keep rows whose stamp is a real UTC time with hour 00 to 23 and add it as a timestamp."""
    return events.withColumn(out, stamp_ts(time_col)).where(F.col(out).isNotNull())


def hourly_visitors_per_url(events: DataFrame) -> DataFrame:
    """Distinct non-null users per hour of day (pooled over dates, 24 kept) and URL."""
    return (
        with_stamp_parts(events.select("event_time", "url", "user_id"))
        .groupBy("hour", "url")
        .agg(F.count_distinct("user_id").alias("visitors"))
    )


def clickstream_counts(events: DataFrame) -> DataFrame:
    """Five counts stacked by ``measure``, all derived from one finest-grain aggregate.

    The finest grain is (hour, url, user_id) with its number of distinct events;
    every other measure rolls that small table up, so the raw events are
    shuffled once.
    """
    base = (
        with_stamp_parts(events.select("event_uuid", "event_time", "url", "user_id"))
        .groupBy("hour", "url", "user_id")
        .agg(F.count_distinct("event_uuid").alias("clicks"))
    )
    null_s = F.lit(None).cast("string")
    null_i = F.lit(None).cast("int")

    def shape(df, measure, hour, url, user, value):
        return df.select(
            F.lit(measure).alias("measure"),
            hour.alias("hour"),
            url.alias("url"),
            user.alias("user_id"),
            value.cast("long").alias("value"),
        )

    unique_urls = shape(base.agg(F.count_distinct("url").alias("v")), "unique_urls", null_i, null_s, null_s, F.col("v"))
    per_url = base.groupBy("url").agg(F.count_distinct("user_id").alias("v"))
    visitors = shape(per_url, "visitors_per_url", null_i, F.col("url"), null_s, F.col("v"))
    per_pair = base.groupBy("url", "user_id").agg(F.sum("clicks").alias("v"))
    clicks_pair = shape(per_pair, "clicks_per_url_user", null_i, F.col("url"), F.col("user_id"), F.col("v"))
    per_hour = base.groupBy("hour").agg(F.count_distinct("url").alias("v"))
    hourly_urls = shape(per_hour, "hourly_unique_urls", F.col("hour"), null_s, null_s, F.col("v"))
    hourly = shape(base, "hourly_clicks", F.col("hour"), F.col("url"), F.col("user_id"), F.col("clicks"))
    return unique_urls.unionByName(visitors).unionByName(clicks_pair).unionByName(hourly_urls).unionByName(hourly)


def daily_unique_counts(events: DataFrame) -> DataFrame:
    """Distinct URLs and distinct non-null users per written calendar day."""
    return (
        with_stamp_parts(events.select("event_time", "url", "user_id"))
        .groupBy("day")
        .agg(F.count_distinct("url").alias("n_urls"), F.count_distinct("user_id").alias("n_visitors"))
    )


def clicks_per_community(events: DataFrame, members: DataFrame) -> DataFrame:
    """Distinct events per (community, url); users without membership fall under a null community.

    Events are first reduced to (user_id, url, clicks), which is far smaller
    than the log and removes the heavy-user skew before the join; membership is
    made distinct so repeated rows count once.
    """
    per_user = events.groupBy("user_id", "url").agg(F.count_distinct("event_uuid").alias("clicks"))
    member_pairs = members.select("user_id", "community").distinct()
    return (
        per_user.join(member_pairs, "user_id", "left")
        .groupBy("community", "url")
        .agg(F.sum("clicks").cast("long").alias("clicks"))
    )


def time_parts(events: DataFrame) -> DataFrame:
    """Calendar parts of each distinct event's raw time text."""
    base = events.select("event_uuid", "event_time").dropDuplicates(["event_uuid"])
    ts = stamp_ts("event_time")
    return base.select(
        "event_uuid",
        stamp_hour("event_time").alias("hour"),
        stamp_day("event_time").alias("day"),
        F.year(stamp_day("event_time")).alias("year"),
        F.date_trunc("hour", ts).alias("hour_bucket"),
        (F.hour(ts) * 60 + F.minute(ts)).alias("minute_of_day"),
        clock_label(ts).alias("label"),
    )


def union_distinct(frames: list[DataFrame], ignore: list[str] | None = None) -> DataFrame:
    """Stack deliveries by column name and keep each distinct row once (nulls compare equal)."""
    stacked = frames[0]
    for f in frames[1:]:
        stacked = stacked.unionByName(f)
    if ignore:
        stacked = stacked.drop(*ignore)
    return stacked.distinct()


def parse_geo(location) -> tuple:
    """(lat, lon) doubles from ``"lat,lon"``; both null unless it is exactly two numbers."""
    loc = F.col(location) if isinstance(location, str) else location
    parts = F.split(loc, ",", -1)
    ok = F.size(parts) == 2
    lat = F.when(ok, F.trim(parts.getItem(0)).try_cast("double"))
    lon = F.when(ok, F.trim(parts.getItem(1)).try_cast("double"))
    both = lat.isNotNull() & lon.isNotNull()
    return F.when(both, lat), F.when(both, lon)


def events_in_boxes(events: DataFrame, boxes: list[tuple]) -> DataFrame:
    """Events and distinct users inside each (name, lat_lo, lat_hi, lon_lo, lon_hi) box, bounds included.

    Box membership is an array expression per row, so there is no theta join;
    every box gets a row, zero included.
    """
    lat, lon = parse_geo("location")
    located = events.select("event_uuid", "user_id", lat.alias("lat"), lon.alias("lon")).where(
        F.col("lat").isNotNull()
    )
    names = [
        F.when(F.col("lat").between(a, b) & F.col("lon").between(c, d), F.lit(n)) for n, a, b, c, d in boxes
    ]
    inside = located.select(
        "event_uuid", "user_id", F.explode(F.filter(F.array(*names), lambda x: x.isNotNull())).alias("box")
    )
    counts = inside.groupBy("box").agg(
        F.count_distinct("event_uuid").alias("n_events"), F.count_distinct("user_id").alias("n_users")
    )
    spark = events.sparkSession
    all_boxes = spark.createDataFrame([(b[0],) for b in boxes], "box string")
    return all_boxes.join(counts, "box", "left").select(
        "box",
        F.coalesce("n_events", F.lit(0)).cast("long").alias("n_events"),
        F.coalesce("n_users", F.lit(0)).cast("long").alias("n_users"),
    )


def hour_bucket_rows(events: DataFrame) -> DataFrame:
    """One row per distinct valid event (hour 00 to 23) with its hour bucket, for range lookups."""
    parsed = with_event_ts(events.select("country", "url", "event_uuid", "ttfb_ms", "event_time"), out="ts")
    return parsed.dropDuplicates(["event_uuid"]).select(
        "country",
        "url",
        F.date_trunc("hour", "ts").alias("event_hour"),
        F.col("ts").alias("event_time"),
        "event_uuid",
        "ttfb_ms",
    )


def latest_events(rows: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """One row per ``event_uuid``: incoming rows, and stored rows whose id does not come in again."""
    data = rows.withColumn("_rank", F.lit(0))
    if existing is not None:
        # Rows of ``hour_bucket_rows`` lie by event id; with the stored rows beside them, neither is shuffled again.
        data = data.unionByName(existing.repartition("event_uuid").withColumn("_rank", F.lit(1)))
    newest_first = Window.partitionBy("event_uuid").orderBy("_rank")
    return data.withColumn("_keep", F.row_number().over(newest_first)).where("_keep = 1").drop("_keep", "_rank")


def write_hour_buckets(rows: DataFrame, path: str, existing: DataFrame | None = None) -> None:
    """Store rows partitioned by day of ``event_hour`` and sorted for scans.

    With ``existing``, the write is an upsert by ``event_uuid``: incoming rows
    replace stored rows with the same id and the rest are kept.
    """
    merged = latest_events(rows, existing.drop("day") if existing is not None else None)
    (
        merged.withColumn("day", F.to_date("event_hour"))
        .repartitionByRange("day", "country", "url", "event_hour", "event_time")
        .sortWithinPartitions("day", "country", "url", "event_hour", "event_time")
        .write.mode("overwrite")
        .partitionBy("day")
        .parquet(path)
    )


def range_lookup(store: DataFrame, bucket: str, lo: str, hi: str) -> DataFrame:
    """Count and mean latency per (country, url) in one hour bucket and the open range (lo, hi)."""
    b = F.to_timestamp(F.lit(bucket))
    sel = store.where(
        (F.col("day") == F.to_date(b))
        & (F.col("event_hour") == b)
        & (F.col("event_time") > F.to_timestamp(F.lit(lo)))
        & (F.col("event_time") < F.to_timestamp(F.lit(hi)))
    )
    return sel.groupBy("country", "url").agg(
        F.count(F.lit(1)).alias("n_events"), F.avg(F.col("ttfb_ms").cast("double")).alias("avg_ttfb_ms")
    )


def daily_documents(events: DataFrame) -> DataFrame:
    """One document row per distinct valid event with a zero-padded position within its day and a geo point."""
    parsed = with_event_ts(events, out="ts").dropDuplicates(["event_uuid"])
    lat, lon = parse_geo("location")
    docs = parsed.select(
        F.to_date("ts").alias("day"),
        "event_uuid",
        F.col("ts").alias("event_time"),
        "url",
        "country",
        "user_id",
        "browser",
        "os",
        "response_status",
        "ttfb_ms",
        lat.alias("lat"),
        lon.alias("lon"),
    )
    numbered = number_rows(docs, ["event_time", "event_uuid"], within=["day"], name="seq")
    return numbered.select(
        "day",
        F.format_string("%04d", F.col("seq")).alias("doc_id"),
        "event_uuid",
        "event_time",
        "url",
        "country",
        "user_id",
        "browser",
        "os",
        "response_status",
        "ttfb_ms",
        "lat",
        "lon",
    )


def write_daily_documents(docs: DataFrame, path: str) -> None:
    """One JSON document per event in a folder per day.

    Each run replaces the day folders it writes (dynamic partition overwrite),
    so a rerun replaces documents by doc id instead of adding copies.
    """
    (
        docs.repartitionByRange("day", "doc_id")
        .sortWithinPartitions("day", "doc_id")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day")
        .json(path)
    )


def minute_counts(events: DataFrame) -> DataFrame:
    """Distinct valid events (hour 00 to 23) per minute of day, pooled over dates."""
    parsed = events.select("event_uuid", "event_time").where(F.col("event_time").rlike(STAMP_0_23))
    parsed = with_event_ts(parsed, out="ts")
    return parsed.groupBy((F.hour("ts") * 60 + F.minute("ts")).alias("minute")).agg(
        F.count_distinct("event_uuid").alias("n_events")
    )


def traffic_restatements(events: DataFrame) -> DataFrame:
    """Per day and arrival date: events that arrived then, and the day's events, URLs and visitors known by its end.

    An event, a URL of a day or a visitor of a day counts from the UTC date of its first arrival. Only these
    first dates are counted and summed up, so later copies change nothing and no day is gathered whole.
    """
    rows = with_stamp_parts(events.select("event_uuid", "event_time", "url", "user_id", "ingest_ts"))
    arrived = F.date_from_unix_date(F.floor(F.unix_seconds(F.min("ingest_ts").cast("timestamp")) / 86400).cast("int")).alias("as_of")
    kinds = {"new_events": (rows, ["event_uuid", "event_time", "url", "user_id"]), "new_urls": (rows, ["url"]), "new_visitors": (rows.where("user_id IS NOT NULL"), ["user_id"])}
    firsts = None
    for name, (counted, keys) in kinds.items():
        first = counted.groupBy("day", *keys).agg(arrived).groupBy("day", "as_of").agg(F.count(F.lit(1)).alias("n")).withColumn("kind", F.lit(name))
        firsts = first if firsts is None else firsts.unionByName(first)
    daily = firsts.groupBy("day", "as_of").agg(*[F.coalesce(F.sum(F.when(F.col("kind") == k, F.col("n"))), F.lit(0)).alias(k) for k in kinds])
    so_far = Window.partitionBy("day").orderBy("as_of")  # one row per arrival date
    sums = [F.sum(new).over(so_far).alias(out) for new, out in [("new_events", "n_events"), ("new_urls", "n_urls"), ("new_visitors", "n_visitors")]]
    return daily.select("day", "as_of", "new_events", *sums)
