"""Online auction jobs over ``auction_bids``.

Exact repeated rows are one bid except where a job says otherwise. The report
reads bids with a declared schema, stores them as Parquet and computes from the
stored table, as a reporting pipeline would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkfold.operators import relational as rel
from sparkfold.operators.ordering import number_rows
from sparkfold.session import fresh_folder
from sparkfold.tables import table_path

# Declared layout of an auction bid record.
BIDS_SCHEMA = T.StructType(
    [
        T.StructField("auctionid", T.StringType()),
        T.StructField("bid", T.DoubleType()),
        T.StructField("bidtime", T.DoubleType()),
        T.StructField("bidder", T.StringType()),
        T.StructField("bidderrate", T.IntegerType()),
        T.StructField("openbid", T.DoubleType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("item", T.StringType()),
        T.StructField("daystolive", T.IntegerType()),
    ]
)
BID_COLUMNS = [f.name for f in BIDS_SCHEMA.fields]


def read_bids(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(BIDS_SCHEMA).parquet(table_path(folder, "auction_bids"))


def distinct_bids(spark: SparkSession, folder: str) -> DataFrame:
    return read_bids(spark, folder).distinct()


def auction_report(spark: SparkSession, folder: str) -> DataFrame:
    """Auctions, bids per item, bid range and mean per item, and bids-per-auction figures by item."""
    stored = fresh_folder(spark, "bids")
    read_bids(spark, folder).write.mode("overwrite").parquet(stored)
    bids = spark.read.schema(BIDS_SCHEMA).parquet(stored).distinct()
    per_item = bids.groupBy("item").agg(
        F.count_distinct("auctionid").alias("n_auctions"),
        F.count(F.lit(1)).alias("n_bids"),
        F.min("bid").alias("min_bid"),
        F.max("bid").alias("max_bid"),
        F.avg("bid").alias("avg_bid"),
    )
    sizes = rel.group_size_stats(bids, "item", "auctionid").select(
        "item",
        F.col("min_size").alias("min_bids_per_auction"),
        F.col("max_size").alias("max_bids_per_auction"),
        F.col("avg_size").alias("avg_bids_per_auction"),
    )
    total = bids.agg(F.count_distinct("auctionid").alias("total_auctions"))
    return per_item.join(sizes, "item").crossJoin(total)


AUCTION_REPORT_SQL = """
WITH b AS (SELECT DISTINCT * FROM auction_bids),
s AS (SELECT item, auctionid, COUNT(*) AS c FROM b GROUP BY 1, 2)
SELECT i.item, i.n_auctions, i.n_bids, i.min_bid, i.max_bid, i.avg_bid,
  z.min_bids_per_auction, z.max_bids_per_auction, z.avg_bids_per_auction,
  (SELECT COUNT(DISTINCT auctionid) FROM b) AS total_auctions
FROM (SELECT item, COUNT(DISTINCT auctionid) AS n_auctions, COUNT(*) AS n_bids, MIN(bid) AS min_bid,
             MAX(bid) AS max_bid, AVG(bid) AS avg_bid FROM b GROUP BY item) i
JOIN (SELECT item, MIN(c) AS min_bids_per_auction, MAX(c) AS max_bids_per_auction, AVG(c) AS avg_bids_per_auction
      FROM s GROUP BY item) z ON i.item = z.item
"""


def bids_over_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct bids whose amount exceeds 100 (the filter is on bid, not price)."""
    return distinct_bids(spark, folder).where(F.col("bid") > 100)


BIDS_OVER_THRESHOLD_SQL = "SELECT DISTINCT * FROM auction_bids WHERE bid > 100"


def bidder_history(spark: SparkSession, folder: str) -> DataFrame:
    """All bids of the most active bidder, numbered by auction, bid and bid time."""
    bids = distinct_bids(spark, folder)
    top = rel.top_k(
        bids.where(F.col("bidder").isNotNull()).groupBy("bidder").agg(F.count(F.lit(1)).alias("n")),
        [F.col("n").desc(), F.col("bidder").asc()],
        1,
    ).select("bidder")
    chosen = bids.join(top, "bidder", "left_semi")
    order = ["auctionid", "bid", "bidtime", "bidderrate", "openbid", "price", "item", "daystolive"]
    numbered = number_rows(chosen, [F.col(c).asc_nulls_first() for c in order], name="seq")
    return numbered.select(F.col("seq").cast("int").alias("seq"), *BID_COLUMNS)


BIDDER_HISTORY_SQL = """
WITH b AS (SELECT DISTINCT * FROM auction_bids),
t AS (SELECT bidder FROM b WHERE bidder IS NOT NULL GROUP BY bidder ORDER BY COUNT(*) DESC, bidder LIMIT 1)
SELECT CAST(row_number() OVER (ORDER BY auctionid, bid, bidtime, bidderrate NULLS FIRST, openbid, price, item, daystolive) AS INTEGER) AS seq,
  b.* FROM b JOIN t USING (bidder)
"""


def bidder_auctions(spark: SparkSession, folder: str) -> DataFrame:
    """Per bidder, the auctions of all its rows sorted as text and comma-joined, repeats kept."""
    inv = rel.invert_pairs(read_bids(spark, folder), key="auctionid", value="bidder")
    return inv.select("bidder", F.col("joined").alias("auctions"), F.col("n_rows").alias("n_bids"))


BIDDER_AUCTIONS_SQL = """
SELECT bidder, string_agg(auctionid, ',' ORDER BY auctionid) AS auctions, COUNT(*) AS n_bids
FROM auction_bids WHERE bidder IS NOT NULL GROUP BY bidder
"""


def top_auctions_by_bids(spark: SparkSession, folder: str) -> DataFrame:
    """The ten auctions with the most distinct bids, ties by auction id."""
    per_auction = distinct_bids(spark, folder).groupBy("auctionid").agg(
        F.max("item").alias("item"), F.count(F.lit(1)).alias("n_bids")
    )
    top = rel.top_k(per_auction, [F.col("n_bids").desc(), F.col("auctionid").asc()], 10)
    return top.select("rank", "auctionid", "item", "n_bids")


TOP_AUCTIONS_BY_BIDS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n_bids DESC, auctionid) AS INTEGER) AS rank, auctionid, item, n_bids
FROM (SELECT auctionid, MAX(item) AS item, COUNT(*) AS n_bids FROM (SELECT DISTINCT * FROM auction_bids) GROUP BY 1)
ORDER BY n_bids DESC, auctionid LIMIT 10
"""


def auction_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Per auction: zero-padded bid count and the closing price with a currency sign and grouped digits."""
    per = distinct_bids(spark, folder).groupBy("auctionid").agg(
        F.count(F.lit(1)).alias("n_bids"), F.max("price").alias("price")
    )
    return per.select(
        "auctionid",
        "n_bids",
        F.format_string("%04d", "n_bids").alias("bids_label"),
        "price",
        F.concat(F.lit("$"), F.format_number(F.round("price", 2), 2)).alias("price_label"),
    )


AUCTION_LABELS_SQL = """
SELECT auctionid, COUNT(*) AS n_bids, printf('%04d', COUNT(*)) AS bids_label, MAX(price) AS price,
  '$' || format('{:,.2f}', round(MAX(price), 2)) AS price_label
FROM (SELECT DISTINCT * FROM auction_bids) GROUP BY auctionid
"""
