"""Shuffle files of a result that is written once, and the session's setting afterwards."""

from __future__ import annotations

import re

from sparkfold.session import shuffles_dropped

SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _shuffle_files(spark) -> set[str]:
    files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    return set(re.findall(r"shuffle_\d+_\d+_\d+\.data", files.mkString(" ")))


def test_shuffle_files_go_with_their_query(spark, tmp_path):
    setting, files = spark.conf.get(SETTING, None), _shuffle_files(spark)
    with shuffles_dropped(spark):
        spark.range(1000).repartition(3, "id").write.parquet(str(tmp_path / "rows"))
    assert not _shuffle_files(spark) - files
    assert spark.conf.get(SETTING, None) == setting
    assert spark.read.parquet(str(tmp_path / "rows")).count() == 1000
    spark.range(1000).repartition(3, "id").write.parquet(str(tmp_path / "more"))
    assert _shuffle_files(spark) - files
