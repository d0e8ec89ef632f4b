"""Session helpers: a UTC session for standalone jobs and the shared work folder.

Jobs that write intermediate or final files put them under the folder named by
``spark.checkpoint.dir``. On a cluster that setting points at shared storage
(HDFS, S3, ...).
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "sparkfold", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with UTC time and adaptive execution on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for files a job writes.

    ``spark.checkpoint.dir`` when set (the cluster names its shared storage
    there); otherwise a folder inside the session's warehouse. Spark's default
    warehouse is on the driver's own disk, so a cluster must set one of the two.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_sparkfold_work"
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, job: str) -> str:
    """A new, unused folder for one run of ``job`` under the shared folder."""
    return f"{checkpoint_root(spark)}/sparkfold-{job}-{uuid.uuid4().hex[:12]}"


@contextmanager
def shuffles_dropped(spark: SparkSession) -> Iterator[None]:
    """Within it, shuffle files go as soon as their query ends, not when the driver next collects garbage.

    For large intermediate results that are written once and read back from their files.
    """
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def cut_lineage(df):
    """Materialise ``df`` as a reliable checkpoint so later stages do not replay its lineage."""
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))
    return df.checkpoint(eager=True)
