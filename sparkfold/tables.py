"""Reading the input tables.

Every table is one Parquet dataset named ``<name>.parquet`` in a folder. The
reader is lazy, so a later ``select`` or ``where`` prunes columns and pushes
filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def _plain(v):
    if isinstance(v, (list, tuple)):
        return type(v)(_plain(x) for x in v)
    return v.item() if hasattr(v, "item") else v


def small_frame(spark: SparkSession, rows, schema: str) -> DataFrame:
    """A DataFrame of a few summary rows computed on the driver (NumPy scalars become Python values)."""
    return spark.createDataFrame([tuple(_plain(v) for v in r) for r in rows], schema)
