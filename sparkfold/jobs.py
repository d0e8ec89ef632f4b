"""Standalone jobs: ``python -m sparkfold.jobs JOB INPUT OUTPUT``.

INPUT is a folder of ``<table>.parquet`` datasets, OUTPUT the folder that the job writes
to. A job replaces what an earlier run of it left there, so it can be run again after a
failure or on newer tables.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from sparkfold.plans import clickstream, fraud, loans, logs, movie_models, movies, visits
from sparkfold.tables import read_table


def _movie_features(spark: SparkSession, tables: str) -> DataFrame:
    return movies.movie_feature_table(*[read_table(spark, tables, name) for name in ("movies", "movie_cast", "movie_genres")])


def click_events(spark: SparkSession, tables: str, output: str) -> None:
    """Typed click events by day, and rejected lines in quarantine."""
    logs.write_click_events(read_table(spark, tables, "log_lines"), output)


def hourly_report(spark: SparkSession, tables: str, output: str) -> None:
    """The hourly click report as tagged JSON lines in ``report``, made from the events in ``ingest``."""
    click_events(spark, tables, f"{output}/ingest")
    logs.export_tagged_results(logs.report_rows(logs.read_click_events(spark, f"{output}/ingest")), f"{output}/report")


def daily_report(spark: SparkSession, tables: str, output: str) -> None:
    """Distinct URLs and visitors per day."""
    clickstream.write_daily_report(read_table(spark, tables, "web_events"), output)


def visitor_sessions(spark: SparkSession, tables: str, output: str) -> None:
    """The visits of all visitors."""
    visits.visitor_sessions(spark, tables).write.mode("overwrite").parquet(output)


def movie_features(spark: SparkSession, tables: str, output: str) -> None:
    """The movie feature table for rating models."""
    _movie_features(spark, tables).write.mode("overwrite").parquet(output)


def movie_ratings(spark: SparkSession, tables: str, output: str) -> None:
    """Rating models of movies: predictions and errors."""
    movie_models.fit_movie_ratings(_movie_features(spark, tables), output)


def fraud_model(spark: SparkSession, tables: str, output: str) -> None:
    """The fraud model, the scores of test transactions and their confusion counts."""
    fraud.run_fraud_model(read_table(spark, tables, "card_txns"), output)


def loan_default_model(spark: SparkSession, tables: str, output: str) -> None:
    """The default model with its profile, predictions, metrics and lending profit."""
    loans.run_default_model(read_table(spark, tables, "loans"), output)


JOBS: dict[str, Callable[[SparkSession, str, str], None]] = {
    "click-events": click_events,
    "hourly-report": hourly_report,
    "daily-report": daily_report,
    "visitor-sessions": visitor_sessions,
    "movie-features": movie_features,
    "movie-ratings": movie_ratings,
    "fraud-model": fraud_model,
    "loan-default-model": loan_default_model,
}


def main(argv: list[str] | None = None) -> None:
    from sparkfold.session import build_session

    parser = argparse.ArgumentParser(description="Run a job on a folder of tables.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("input", help="folder of <table>.parquet datasets")
    parser.add_argument("output", help="folder to write to; an earlier result there is replaced")
    args = parser.parse_args(argv)
    JOBS[args.job](build_session(f"sparkfold-{args.job}"), args.input, args.output)


if __name__ == "__main__":
    main()
