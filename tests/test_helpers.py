"""Small DataFrame helpers on rows built here."""

import datetime as dt

import pytest

from zonewise.functions.cleansing import cast_columns, null_placeholders, null_sentinels, parse_date
from zonewise.operators.joins import using_join


def test_cast_and_placeholder_helpers(spark):
    df = spark.createDataFrame([("12", "NA", "x"), ("NA", " 7 ", "NA")], "a string, b string, c string")
    out = null_placeholders(cast_columns(df, {"a": "smallint", "b": "int"}), ["c"])
    assert [tuple(r) for r in out.collect()] == [(12, None, "x"), (None, 7, None)]
    assert out.dtypes == [("a", "smallint"), ("b", "int"), ("c", "string")]


def test_sentinels_and_date_formats(spark):
    df = spark.createDataFrame([("9999-12-31",), ("2020-06-30",), ("20200630",), ("2020-02-30",), (None,)], "d string")
    parsed = df.select(parse_date("d", ("yyyy-MM-dd", "yyyyMMdd")).alias("d"))
    cleaned = null_sentinels(parsed, {"d": dt.date(9999, 12, 31)})
    assert [r.d for r in cleaned.collect()] == [None, dt.date(2020, 6, 30), dt.date(2020, 6, 30), None, None]


def test_using_join_keeps_one_copy_of_keys(spark):
    left = spark.createDataFrame([(1, "x"), (2, "y")], "id int, l string")
    right = spark.createDataFrame([(1, "z")], "id int, r string")
    out = using_join(left, right, ["id"])
    assert out.columns == ["id", "l", "r"]
    assert sorted(tuple(r) for r in out.collect()) == [(1, "x", "z"), (2, "y", None)]
