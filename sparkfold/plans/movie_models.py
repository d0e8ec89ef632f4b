"""Models of the critics' rating of movies, fitted on the movie feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfold.functions.draws import uniform
from sparkfold.operators import moments as mo
from sparkfold.operators.encoding import target_means
from sparkfold.plans.movies import movie_feature_table
from sparkfold.session import cut_lineage, fresh_folder
from sparkfold.sources.files import write_delimited
from sparkfold.tables import read_table

SPLIT_TAG = "42"
TEST_SHARE = 0.2
TARGET = "critics_rating"
NUMBERS = ["year", "star_country", "audience"]
CATEGORIES = ["country", "director_name", "actor1", "genre1", "genre2", "genre3", "actor1_ends_a"]


def _predicted(fit: mo.LinearFit):
    return sum((F.lit(float(b)) * F.col(c) for b, c in zip(fit.coef, fit.names)), F.lit(fit.intercept))


def fit_movie_ratings(features: DataFrame, root: str) -> DataFrame:
    """Predict the ratings of test movies by two least-squares models, both fitted on training movies only.

    The simple model uses the blend of star power and audience rating. The full one uses
    year, country, director, leading actor, genres and more; names enter as the mean
    rating of the training movies they stand for. Writes the test predictions of both
    below ``root``/predictions as delimited text with a header, and their errors to
    ``root``/errors. Returns the test movies with the rating that the simple model predicts.
    """
    rows = cut_lineage(features.withColumn("is_train", uniform(SPLIT_TAG, "id") >= TEST_SHARE))
    train, test = rows.where("is_train"), rows.where("not is_train")
    if train.isEmpty():
        return test.select("id", "title", "star_aud", TARGET, F.lit(None).cast("double").alias("predicted"))
    simple = mo.ols(mo.moments(train, ["star_aud", TARGET]), ["star_aud"], TARGET)

    encoded = target_means(rows.select("id", TARGET, "is_train", *[F.col(c).cast("double").alias(c) for c in NUMBERS], *CATEGORIES), "id", CATEGORIES, TARGET, "is_train")
    encoded = cut_lineage(encoded.na.drop(subset=NUMBERS))
    columns = NUMBERS + CATEGORIES
    full = mo.ols(mo.moments(encoded.where("is_train"), columns + [TARGET]), columns, TARGET)

    predictions = test.select("id", "title", "star_aud", TARGET, _predicted(simple).alias("predicted"))
    both = predictions.join(encoded.where("not is_train").select("id", _predicted(full).alias("predicted_full")), "id", "left")
    write_delimited(both, f"{root}/predictions")
    errors = both.agg(*[F.sqrt(F.avg((F.col(c) - F.col(TARGET)) ** 2)).alias(name) for c, name in (("predicted", "rmse_simple"), ("predicted_full", "rmse_full"))])
    errors.write.mode("overwrite").parquet(f"{root}/errors")
    return predictions


def movie_rating_model(spark: SparkSession, folder: str) -> DataFrame:
    """Critics' ratings of held-out movies as predicted from star power and audience rating."""
    features = movie_feature_table(*[read_table(spark, folder, name) for name in ("movies", "movie_cast", "movie_genres")])
    return fit_movie_ratings(features, fresh_folder(spark, "movie-ratings"))
