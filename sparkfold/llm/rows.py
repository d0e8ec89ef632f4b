"""Documents with a key, a text and all else packed away, so that no column name can clash."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkfold.session import cut_lineage

#: Stands for a null id: smaller than any other.
NULL_KEY = -(2**63)

#: Rows of 16 bytes that may be broadcast.
MOST_BROADCAST = 1 << 20


def column(name: str):
    """A column whose name may hold dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def keyed(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Columns ``key`` (the id as a long), ``text`` and ``rest``, a struct of all columns but the text."""
    rest = [column(c) for c in docs.columns if c != text_column]
    return docs.select(
        F.coalesce(column(id_column).cast("long"), F.lit(NULL_KEY)).alias("key"),
        column(text_column).alias("text"),
        F.struct(*rest).alias("rest"),
    )


def restored(frame: DataFrame, columns: list[str], text_column: str = "text") -> DataFrame:
    """The columns of the original documents in their order, from ``text`` and ``rest``."""
    return frame.select(*[(F.col("text") if c == text_column else F.col("rest")[c]).alias(c) for c in columns])


def told_apart(docs: DataFrame) -> DataFrame:
    """Give different texts under one ``key`` keys of their own, so that a key stands for one text.

    The text with the smallest hash keeps the key. Others, and all texts without an id, get
    keys from their hashes that come before all ids. Copies of one text keep sharing a key.
    Few rows need this as a rule, and then no text is shuffled.
    """
    own = F.lit(NULL_KEY) + F.xxhash64("text").bitwiseAND(F.lit((1 << 62) - 1))
    docs = docs.withColumn("key", F.when(F.col("key") == NULL_KEY, own).otherwise(F.col("key")))
    shared = docs.groupBy("key").agg(F.min(own).alias("_kept"), F.max(own).alias("_last")).where("_kept < _last").drop("_last")
    shared = cut_lineage(shared)
    found = shared.count()
    if not found:
        return docs
    docs = docs.join(F.broadcast(shared) if found <= MOST_BROADCAST else shared, "key", "left")
    return docs.withColumn("key", F.when(own > F.col("_kept"), own).otherwise(F.col("key"))).drop("_kept")
