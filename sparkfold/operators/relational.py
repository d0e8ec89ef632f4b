"""General relational operators: grouped summaries, top-k, inverted lists, keyed sets, previews.

All are declarative DataFrame plans. Top-k uses ``orderBy().limit()``, which
Spark runs as a per-partition top-k followed by one small merge, never a full
sort. Collection aggregates first reduce to distinct (key, value, count) rows so
a key holding a large share of the table ships one row per distinct value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def group_summary(df: DataFrame, keys: list[str], value: str, id_col: str) -> DataFrame:
    """Rows, distinct ids, and min/max/mean of ``value`` per group."""
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct(id_col).alias("n_ids"),
        F.min(value).alias("min"),
        F.max(value).alias("max"),
        F.avg(value).alias("mean"),
    )


def group_size_stats(df: DataFrame, outer: str, inner: str) -> DataFrame:
    """Fewest, most and mean rows per ``inner`` group within each ``outer`` group."""
    sizes = df.groupBy(outer, inner).agg(F.count(F.lit(1)).alias("_size"))
    return sizes.groupBy(outer).agg(
        F.min("_size").alias("min_size"), F.max("_size").alias("max_size"), F.avg("_size").alias("avg_size")
    )


def top_k(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first k rows under ``order`` (a total order), with a 1-based rank."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(df: DataFrame, keys: list[str], order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first k rows of each group; Spark pushes the limit below the window sort."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).where(F.col(rank_col) <= k)


def invert_pairs(df: DataFrame, key: str, value: str, sep: str = ",") -> DataFrame:
    """For each value, its keys sorted as text and joined by ``sep``, one entry per row (repeats kept).

    Rows are first reduced to (value, key, count), so the collected list per
    value has one entry per distinct key.
    """
    counted = df.where(F.col(value).isNotNull()).groupBy(value, key).agg(F.count(F.lit(1)).alias("_n"))
    grouped = counted.groupBy(value).agg(
        F.array_sort(F.collect_list(F.struct(F.col(key).cast("string").alias("k"), F.col("_n").alias("n")))).alias("_kv"),
        F.sum("_n").alias("n_rows"),
    )
    repeated = F.flatten(F.transform("_kv", lambda e: F.array_repeat(e["k"], e["n"].cast("int"))))
    return grouped.select(value, F.array_join(repeated, sep).alias("joined"), F.col("n_rows").cast("long").alias("n_rows"))


def keyed_sets(df: DataFrame, key: str, value: str) -> DataFrame:
    """One row per key with its distinct values as a sorted array, and the array size."""
    distinct = df.select(key, value).where(F.col(value).isNotNull()).distinct()
    return distinct.groupBy(key).agg(F.array_sort(F.collect_list(value)).alias("values")).withColumn(
        "n_values", F.size("values")
    )


def preview_with_total(df: DataFrame, order: list[Column], n: int = 10) -> DataFrame:
    """The first n rows under ``order``, each with the table's total row count."""
    total = df.agg(F.count(F.lit(1)).alias("total_rows"))
    return total.crossJoin(df.orderBy(*order).limit(n))
