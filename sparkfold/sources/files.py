"""Delimited and plain-text files: readers and writers with explicit options.

Spark's CSV and text sources do the work; these helpers only fix the options a
data team otherwise repeats: separator, header, missing-value tokens, trimming,
skipped comment lines and a newline-only line separator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType


def write_delimited(df: DataFrame, path: str, sep: str = ",", header: bool = True, mode: str = "overwrite") -> None:
    """Write ``df`` as delimited text with a header line; nulls are written as empty fields."""
    df.write.mode(mode).option("sep", sep).option("header", str(header).lower()).option("escape", '"').csv(path)


def read_delimited(
    spark: SparkSession,
    path: str,
    sep: str = ",",
    header: bool = True,
    schema: StructType | str | None = None,
    na: str | None = None,
    trim: bool = True,
    comment: str | None = None,
) -> DataFrame:
    """Read delimited files: ``na`` is read as null, fields are trimmed, lines starting with ``comment`` skipped."""
    reader = spark.read.option("sep", sep).option("escape", '"').option("mode", "PERMISSIVE")
    reader = reader.option("ignoreLeadingWhiteSpace", str(trim).lower()).option("ignoreTrailingWhiteSpace", str(trim).lower())
    if na is not None:
        reader = reader.option("nullValue", na)
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", "true")
    if comment:
        reader = reader.option("comment", comment)
    return reader.option("header", str(header).lower()).csv(path)


def read_headerless(spark: SparkSession, path: str, schema: StructType, na: str = "?", sep: str = ",", opening_line: bool = False) -> DataFrame:
    """Read files of bare records, whose fields may hold separators, quotes and line breaks.

    ``opening_line`` says that the delivery opens with a line that is no record: the first
    line of its first file by name is skipped. Text is stripped of white space around it,
    and a field that is only ``na`` is null.
    """
    reader = spark.read.schema(schema).option("sep", sep).option("escape", '"').option("multiLine", "true").option("nullValue", na)
    reader = reader.option("ignoreLeadingWhiteSpace", "true").option("ignoreTrailingWhiteSpace", "true")
    if opening_line:
        first, *others = sorted(spark.read.text(path).inputFiles())
        # A header is whatever stands in the first line; with a declared schema its content plays no part.
        records = reader.option("header", "true").option("enforceSchema", "true").csv(first)
        if others:
            records = records.unionByName(reader.option("header", "false").csv(others))
    else:
        records = reader.option("header", "false").csv(path)
    stripped = {f.name: F.regexp_replace(F.col(f.name), r"^\s+|\s+$", "") for f in schema if isinstance(f.dataType, StringType)}
    return records.select(*[F.nullif(stripped[f.name], F.lit(na)).alias(f.name) if f.name in stripped else F.col(f.name) for f in schema])


def text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the text files under ``path`` (split on newline only, so carriage returns stay in the line)."""
    return spark.read.option("lineSep", "\n").text(path).withColumnRenamed("value", "line")


def write_text_lines(df: DataFrame, column: str, path: str, mode: str = "overwrite") -> None:
    df.select(F.col(column).alias("value")).write.mode(mode).option("lineSep", "\n").text(path)
