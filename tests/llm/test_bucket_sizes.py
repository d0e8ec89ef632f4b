"""The records that a task compares at once stay small, however large the table."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sparkfold.llm import jaccard_join, suffix_dedup


@pytest.mark.parametrize("find", [suffix_dedup.removal_report, jaccard_join.similar_groups])
def test_no_bucket_holds_more_than_a_few_megabytes(spark, monkeypatch, find):
    # 12 MB of texts made up for the test: words of seven hexadecimal digits, all different
    words = F.transform(F.sequence(F.lit(1), F.lit(1500)), lambda i: F.substring(F.sha1(F.concat_ws(" ", "id", i)), 1, 7))
    docs = spark.range(1000).select(F.col("id").alias("doc_id"), F.array_join(words, " ").alias("text"))
    sizes, frame = [], type(docs)
    group = frame.groupBy

    def measured(self, *by):
        if [str(b) for b in by] == ["bucket"]:
            held = sum(F.coalesce(F.length(c), F.lit(0)) for c in self.columns if c != "bucket")
            sizes.append(group(self, "bucket").agg(F.sum(held).alias("held")).agg(F.max("held")).first()[0] or 0)
        return group(self, *by)

    monkeypatch.setattr(frame, "groupBy", measured)
    assert find(docs).count() == 1000
    assert sizes and 0 < max(sizes) < 12 << 20
