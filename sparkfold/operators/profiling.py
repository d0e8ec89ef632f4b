"""Column profiles in one pass: nulls, missing shares and numeric ranges of every column.

All statistics of all columns come from a single wide aggregate; the one result
row is turned into one row per column with ``inline``. NaN counts as missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def _missing(field: T.StructField):
    c = F.col(f"`{field.name}`")
    if isinstance(field.dataType, (T.FloatType, T.DoubleType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def _present(field: T.StructField):
    c = F.col(f"`{field.name}`")
    return F.when(~_missing(field), c.cast("double"))


def profile_columns(df: DataFrame) -> DataFrame:
    """One row per column: n_null, missing_share, all_null, any_null, and min/max/mean for numeric columns."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(df.schema.fields):
        aggs.append(F.count_if(_missing(f)).alias(f"_n{i}"))
        if isinstance(f.dataType, _NUMERIC):
            v = _present(f)
            aggs += [F.min(v).alias(f"_lo{i}"), F.max(v).alias(f"_hi{i}"), F.avg(v).alias(f"_mu{i}")]
    wide = df.agg(*aggs)
    null_d = F.lit(None).cast("double")
    entries = []
    for i, f in enumerate(df.schema.fields):
        numeric = isinstance(f.dataType, _NUMERIC)
        entries.append(
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.col(f"_n{i}").alias("n_null"),
                (F.col(f"_lo{i}") if numeric else null_d).alias("min_value"),
                (F.col(f"_hi{i}") if numeric else null_d).alias("max_value"),
                (F.col(f"_mu{i}") if numeric else null_d).alias("mean_value"),
            )
        )
    long = wide.select("_rows", F.inline(F.array(*entries)))
    return long.select(
        "column_name",
        F.col("n_null").cast("long").alias("n_null"),
        (F.col("n_null") / F.col("_rows")).alias("missing_share"),
        (F.col("n_null") == F.col("_rows")).alias("all_null"),
        (F.col("n_null") > 0).alias("any_null"),
        "min_value",
        "max_value",
        "mean_value",
    )


def sparse_column_fate(df: DataFrame, max_missing: float = 0.5) -> DataFrame:
    """Per column: missing share and ``kept`` = share at most ``max_missing``."""
    prof = profile_columns(df)
    return prof.select("column_name", "missing_share", (F.col("missing_share") <= max_missing).alias("kept"))
