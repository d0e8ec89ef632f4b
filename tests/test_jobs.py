"""Every standalone job writes its result to the given folder, and a second run replaces it."""

from __future__ import annotations

import pytest

from sparkfold import jobs

# What each job leaves behind: sub-folder, reader, and a column of it.
RESULTS = {
    "click-events": ("events", "parquet", "event_ts"),
    "hourly-report": ("report", "json", "value"),
    "daily-report": ("", "parquet", "n_visitors"),
    "visitor-sessions": ("", "parquet", "session_start"),
    "movie-features": ("", "parquet", "star_aud"),
    "movie-ratings": ("errors", "parquet", "rmse_full"),
    "fraud-model": ("confusion", "parquet", "n"),
    "loan-default-model": ("metrics", "parquet", "accuracy"),
}


def test_every_job_is_covered():
    assert set(RESULTS) == set(jobs.JOBS)


@pytest.mark.parametrize("job", RESULTS)
def test_a_second_run_replaces_the_first(spark, sf0001, tmp_path, job):
    folder, kind, column = RESULTS[job]
    counts = []
    for _ in range(2):
        jobs.main([job, sf0001, str(tmp_path)])
        found = spark.read.format(kind).load(f"{tmp_path}/{folder}")
        counts.append(found.where(f"{column} is not null").count())
    assert counts[0] == counts[1] > 0
