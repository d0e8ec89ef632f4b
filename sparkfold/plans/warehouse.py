"""Jobs over the order tables: a join with top-k, SQL over registered tables, and file round trips.

``top_orders_by_items`` counts line items per order with a partial
aggregation before the shuffle and keeps the ten largest with a per-partition
top-k merged once (``TakeOrderedAndProject``). ``sql_over_tables`` registers
tables as views and runs one SQL statement through Catalyst. The round trips
write files under a fresh shared folder and read them back, so a caller can
check that nothing is lost or altered on the way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfold.session import fresh_folder
from sparkfold.sources import files
from sparkfold.tables import read_table

TOP_ORDERS = 10


def top_orders_by_items(spark: SparkSession, folder: str) -> DataFrame:
    """The ten orders with the most line items (ties to the smaller order key), with customer and total price."""
    orders = read_table(spark, folder, "orders").select("o_orderkey", "o_custkey", "o_totalprice")
    items = read_table(spark, folder, "lineitem").groupBy("l_orderkey").agg(F.count(F.lit(1)).alias("n_items"))
    joined = orders.join(items, orders.o_orderkey == items.l_orderkey).drop("l_orderkey")
    return joined.orderBy(F.col("n_items").desc(), "o_orderkey").limit(TOP_ORDERS)


TOP_ORDERS_BY_ITEMS_SQL = f"""
SELECT o_orderkey, o_custkey, o_totalprice, COUNT(*) AS n_items
FROM orders JOIN lineitem ON o_orderkey = l_orderkey
GROUP BY o_orderkey, o_custkey, o_totalprice ORDER BY n_items DESC, o_orderkey LIMIT {TOP_ORDERS}
"""


def run_sql(spark: SparkSession, sql: str, tables: dict[str, DataFrame]) -> DataFrame:
    """Register each frame as a temporary view under its name and run ``sql`` over them."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)


# Revenue and order count per nation and market segment; written in SQL that both Spark and DuckDB accept.
SEGMENT_REVENUE_SQL = """
SELECT n.n_name AS nation, c.c_mktsegment AS segment, COUNT(*) AS n_orders, SUM(o.o_totalprice) AS revenue
FROM orders o JOIN customer c ON o.o_custkey = c.c_custkey JOIN nation n ON c.c_nationkey = n.n_nationkey
GROUP BY n.n_name, c.c_mktsegment
"""


def sql_over_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, customers and nations registered as views; revenue per nation and segment by one SQL statement."""
    names = ["orders", "customer", "nation"]
    return run_sql(spark, SEGMENT_REVENUE_SQL, {n: read_table(spark, folder, n) for n in names})


SQL_OVER_TABLES_SQL = SEGMENT_REVENUE_SQL


def delimited_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Customers written as pipe-separated text with a header and read back with the declared schema."""
    customer = read_table(spark, folder, "customer")
    path = fresh_folder(spark, "customer-psv")
    files.write_delimited(customer, path, sep="|")
    return files.read_delimited(spark, path, sep="|", schema=customer.schema, trim=False)


DELIMITED_ROUND_TRIP_SQL = "SELECT * FROM customer"


def text_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of every post written to text files and read back as lines."""
    posts = read_table(spark, folder, "posts")
    path = fresh_folder(spark, "post-lines")
    files.write_text_lines(posts.select(F.explode(F.split("text", "\n", -1)).alias("line")), "line", path)
    return files.text_lines(spark, path)


TEXT_ROUND_TRIP_SQL = "SELECT unnest(string_split(text, chr(10))) AS line FROM posts"
