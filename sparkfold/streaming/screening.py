"""Fraud screening of a feed of transaction messages.

A message packs several transactions as a JSON array. The stream unpacks them by a
declared schema, drops transactions that were delivered before, and scores the rest. The
ids it has seen are keyed state in the checkpoint, so neither a restart nor another
grouping of the messages repeats or loses a transaction. Messages that are no such array
are kept apart with the reason for a later look.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkfold.plans.fraud import stored_score
from sparkfold.streaming import runner as rn

RECORD = "txn_id bigint, time double, " + ", ".join(f"v{i} double" for i in range(1, 29)) + ", amount double, class int"
FLAG_ABOVE = 0.5


def transactions(messages: DataFrame) -> DataFrame:
    """One row per transaction of every well-formed message."""
    return messages.select(F.inline(F.from_json("payload", f"array<struct<{RECORD}>>"))).where("txn_id is not null")


def malformed(messages: DataFrame) -> DataFrame:
    """Messages that hold no transaction, or records without an id."""
    records = F.from_json("payload", f"array<struct<{RECORD}>>")
    return messages.where(F.coalesce(F.size(records) <= 0, F.lit(True)) | F.exists(records, lambda r: r["txn_id"].isNull()))


def screened(messages: DataFrame) -> DataFrame:
    """Each transaction once, with its fraud probability, and flagged if that exceeds a half."""
    once = transactions(messages).dropDuplicates(["txn_id"])
    scored = once.select("txn_id", "time", "amount", stored_score().alias("prob"))
    return scored.withColumn("flagged", F.coalesce(F.col("prob") > FLAG_ABOVE, F.lit(False)).cast("int"))


def screen_feed(messages: DataFrame, root: str) -> None:
    """Screen all messages that have arrived into ``root``/scored and ``root``/malformed, and stop.

    A later call on the same folder goes on where this one ended.
    """
    rn.run_append(screened(messages), f"{root}/scored", f"{root}/checkpoint-scored")
    rn.run_append(malformed(messages), f"{root}/malformed", f"{root}/checkpoint-malformed")
