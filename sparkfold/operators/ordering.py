"""Dense row positions under a total order, without funnelling rows into one task.

A window ``row_number()`` over a whole table (or over one day) sorts every row
of that group in a single task. Here the rows are range-partitioned on the
order keys instead, so every task sorts a slice; each slice counts its rows per
group, a tiny table of per-slice offsets is built from those counts, and each
row's position is its slice's offset plus its place inside the slice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkfold.session import cut_lineage

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row's place in its partition in the low 33 bits


def number_rows(
    df: DataFrame,
    order: list[Column | str],
    within: list[str] | None = None,
    name: str = "pos",
    slices: int | None = None,
) -> DataFrame:
    """Add ``name``: the 1-based position of each row ordered by ``order``.

    With ``within``, positions restart at 1 for every value of those columns.
    ``order`` must be a total order for the result to be deterministic.
    """
    within = within or []
    keys = [F.col(c) for c in within] + [F.col(c) if isinstance(c, str) else c for c in order]
    spark = df.sparkSession
    n = slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    placed = (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_slice", F.shiftright(F.col("_mid"), _LOCAL_BITS))
    )
    # The slice bounds come from a sample; a checkpoint pins them so both uses below see one layout.
    placed = cut_lineage(placed)
    # Rows of one group are contiguous inside a slice and their ids consecutive,
    # so a row's place in its (slice, group) run is its id minus the run's first id.
    counts = placed.groupBy("_slice", *within).agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    w = Window.partitionBy(*within).orderBy("_slice") if within else Window.orderBy("_slice")
    offsets = counts.withColumn(
        "_offset", F.coalesce(F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).drop("_n")
    # Without groups the offsets table has one row per slice, a known small bound.
    offsets = F.broadcast(offsets) if not within else offsets
    return (
        placed.join(offsets, ["_slice", *within])
        .withColumn(name, (F.col("_offset") + F.col("_mid") - F.col("_first") + 1).cast("long"))
        .drop("_mid", "_slice", "_first", "_offset")
    )


def running_sums(
    df: DataFrame,
    order: list[Column | str],
    values: list[str],
    within: list[str] | None = None,
    slices: int | None = None,
) -> DataFrame:
    """Add ``<value>_before``: the sum of each value over all earlier rows in ``order``.

    With ``within``, sums restart for every value of those columns. ``order``
    must be a total order inside each group. Rows are range-partitioned on
    (within, order); each slice sums its rows per group, a small table of
    per-slice offsets is built, and the running sum inside a slice is a window
    over that slice only, so no task ever holds a whole group.
    """
    within = within or []
    keys = [F.col(c) for c in within] + [F.col(c) if isinstance(c, str) else c for c in order]
    spark = df.sparkSession
    n = slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    placed = (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_slice", F.shiftright(F.monotonically_increasing_id(), _LOCAL_BITS))
    )
    placed = cut_lineage(placed)
    totals = placed.groupBy("_slice", *within).agg(*[F.sum(v).alias(f"_t_{v}") for v in values])
    base = Window.partitionBy(*within).orderBy("_slice") if within else Window.orderBy("_slice")
    w = base.rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_slice", *within, *[F.coalesce(F.sum(f"_t_{v}").over(w), F.lit(0)).alias(f"_o_{v}") for v in values]
    )
    inner = Window.partitionBy("_slice", *within).orderBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    local = placed.select("*", *[F.coalesce(F.sum(v).over(inner), F.lit(0)).alias(f"_l_{v}") for v in values])
    offsets = F.broadcast(offsets) if not within else offsets
    out = local.join(offsets, ["_slice", *within])
    for v in values:
        out = out.withColumn(f"{v}_before", F.col(f"_o_{v}") + F.col(f"_l_{v}"))
    return out.drop("_slice", *[f"_o_{v}" for v in values], *[f"_l_{v}" for v in values])
