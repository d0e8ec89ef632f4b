"""Columns with very many categories as numbers, learned from training rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows' worth of the overall mean that a category's own mean is mixed with.
PRIOR_ROWS = 5.0


def target_means(df: DataFrame, key: str, categories: list[str], target: str, is_train: str, prior_rows: float = PRIOR_ROWS) -> DataFrame:
    """Replace each category by the mean target of the training rows that share it, drawn towards the overall mean.

    A training row does not count towards its own value, so a category that occurs once
    tells a model nothing about that row. Unseen and missing categories get the overall
    mean. All columns are counted in one aggregation however many categories they have.
    ``key`` must be unique.
    """
    train = F.col(is_train)
    overall = df.where(train).agg(F.avg(target)).first()[0] or 0.0
    long = df.select(key, target, is_train, F.explode(F.array(*[F.struct(F.lit(i).alias("c"), F.col(c).cast("string").alias("v")) for i, c in enumerate(categories)])).alias("_e"))
    long = long.select(key, target, is_train, "_e.c", "_e.v").where("v is not null")
    seen = long.where(train).groupBy("c", "v").agg(F.sum(target).alias("_sum"), F.count(target).alias("_n"))
    own = F.when(train, F.col(target)).otherwise(0.0)
    mean = (F.coalesce("_sum", F.lit(0.0)) - own + prior_rows * overall) / (F.coalesce("_n", F.lit(0)) - train.cast("int") + prior_rows)
    values = long.join(seen, ["c", "v"], "left").select(key, "c", mean.alias("_mean"))
    wide = values.groupBy(key).agg(*[F.max(F.when(F.col("c") == i, F.col("_mean"))).alias(f"_m{i}") for i in range(len(categories))])
    kept = [c for c in df.columns if c not in categories]
    return df.select(*kept).join(wide, key, "left").select(*kept, *[F.coalesce(f"_m{i}", F.lit(overall)).alias(c) for i, c in enumerate(categories)])
