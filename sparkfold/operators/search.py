"""Ranked full-text search over a stored word index.

``write_index`` stores one row per document and word, ordered by word, so that a search
reads only the row groups of its own words. Scores follow BM25 with k1 = 1.2 and b = 0.75.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

K1, B = 1.2, 0.75


def write_index(docs: DataFrame, path: str, id_col: str, words_col: str) -> None:
    """Index documents, given as arrays of words, below ``path`` in place of an earlier index.

    ``postings`` holds how often each word occurs in each document; ``collection`` the number
    of documents and their mean length. Empty documents count there and are never found.
    """
    sized = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(words_col), F.array().cast("array<string>")).alias("words")).withColumn("length", F.size("words"))
    sized.agg(F.count(F.lit(1)).alias("n_docs"), F.avg("length").alias("mean_length")).write.mode("overwrite").parquet(f"{path}/collection")
    counts = sized.select("id", "length", F.explode("words").alias("word")).groupBy("word", "id", "length").agg(F.count(F.lit(1)).alias("tf"))
    # the id in the range key spreads a frequent word over several files
    counts.repartitionByRange("word", "id").sortWithinPartitions("word", "id").write.mode("overwrite").parquet(f"{path}/postings")


def search(spark: SparkSession, path: str, queries: list[str], top: int = 10) -> DataFrame:
    """(query, rank, id, score): the ``top`` documents that hold any word of each query, best first, equal scores by id."""
    wanted = [(q, w) for q in queries for w in dict.fromkeys(q.lower().split())]
    hits = spark.read.parquet(f"{path}/postings").where(F.col("word").isin(sorted({w for _, w in wanted})))
    holding = hits.groupBy("word").agg(F.count(F.lit(1)).alias("df"))
    asked = spark.createDataFrame(wanted, "query string, word string").join(holding, "word").crossJoin(spark.read.parquet(f"{path}/collection"))  # one row
    weight = F.log(1 + (F.col("n_docs") - F.col("df") + 0.5) / (F.col("df") + 0.5))
    norm = K1 * (1 - B + B * F.col("length") / F.col("mean_length"))
    scored = hits.join(F.broadcast(asked), "word").groupBy("query", "id").agg(F.round(F.sum(weight * (K1 + 1) * F.col("tf") / (F.col("tf") + norm)), 6).alias("score"))
    best = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    return scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top).select("query", "rank", "id", "score")
