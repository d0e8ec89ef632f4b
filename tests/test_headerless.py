"""Headerless files with an opening line, and fields with separators, quotes and line breaks."""

from __future__ import annotations

from sparkfold.sources.files import read_headerless


def test_opening_line_and_awkward_fields(spark, tmp_path):
    schema = spark.createDataFrame([], "id int, name string, x double").schema
    (tmp_path / "a.csv").write_text('Sent on 1 May, with "care"\n1, plain ,2.5\n2,"a, ""b""\nand c",?\n3,?,NaN\n')
    (tmp_path / "b.csv").write_text('4," ? ",-1\n')
    found = sorted(tuple(r) for r in read_headerless(spark, str(tmp_path), schema, opening_line=True).collect())
    assert found[:2] == [(1, "plain", 2.5), (2, 'a, "b"\nand c', None)]
    assert found[2][:2] == (3, None) and found[2][2] != found[2][2]
    assert found[3] == (4, None, -1.0)
    assert read_headerless(spark, str(tmp_path / "b.csv"), schema).count() == 1
