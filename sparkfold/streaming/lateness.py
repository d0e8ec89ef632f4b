"""Windowed counts that keep account of the rows they drop for being late.

Spark's own watermark drops late rows without a trace. Here each micro-batch is judged
by the watermark that the batches before it left behind, and rows for windows that are
already closed go to a side table, in full. The newest event time of every batch is
stored beside its counts, so a restarted query takes up the same watermark. Every batch
writes only folders of its own number, so a batch that is run again after a failure
replaces what it wrote before.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfold.streaming import runner as rn


@dataclass(frozen=True)
class LateAwareCounts:
    """Counts per window below ``root``; rows more than ``delay`` behind the newest are late once their window has closed."""

    root: str
    delay: str
    window: str = "1 hour"

    def _stored(self, spark: SparkSession, name: str, schema: str) -> DataFrame:
        return spark.read.schema(f"{schema}, batch long").parquet(f"{self.root}/{name}")

    def _watermark(self, spark: SparkSession, batch_id: int):
        """The newest event time of all earlier batches less the delay, or null before the first."""
        if batch_id == 0:
            return None
        newest = self._stored(spark, "newest", "event_ts timestamp").where(F.col("batch") < batch_id)
        return newest.agg((F.max("event_ts") - F.expr(f"INTERVAL {self.delay}"))).first()[0]

    def _handle(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        watermark = self._watermark(spark, batch_id)
        span = F.window("event_ts", self.window)
        rows = batch.withColumn("window_start", span["start"]).withColumn("window_end", span["end"])
        late = F.lit(False) if watermark is None else F.col("window_end") <= F.lit(watermark)
        rows = rows.withColumn("is_late", late).persist()
        rows.where("is_late").drop("is_late").write.mode("overwrite").parquet(f"{self.root}/dropped/batch={batch_id}")
        counts = rows.groupBy("window_start", "window_end").agg(F.count_if(~F.col("is_late")).alias("clicks"), F.count_if("is_late").alias("dropped"))
        counts.write.mode("overwrite").parquet(f"{self.root}/counts/batch={batch_id}")
        rows.agg(F.max("event_ts").alias("event_ts")).write.mode("overwrite").parquet(f"{self.root}/newest/batch={batch_id}")
        rows.unpersist()

    def run(self, events: DataFrame) -> None:
        """Count all events that have arrived and stop; ``events`` is a stream with a non-null ``event_ts``."""
        rn.run_batches(events, self._handle, f"{self.root}/checkpoint")

    def counts(self, spark: SparkSession) -> DataFrame:
        """Rows counted and dropped of every window that any row fell into."""
        stored = self._stored(spark, "counts", "window_start timestamp, window_end timestamp, clicks long, dropped long")
        return stored.groupBy("window_start", "window_end").agg(F.sum("clicks").alias("clicks"), F.sum("dropped").alias("dropped"))

    def dropped(self, spark: SparkSession) -> DataFrame:
        """The late rows themselves, as they arrived, with the window they missed."""
        return spark.read.parquet(f"{self.root}/dropped").drop("batch")
