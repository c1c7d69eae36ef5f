"""Column functions on small rows built here, odd values included."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from zonewise.functions.calendars import easter_sunday_col, holiday_calendar, is_belgian_holiday_col, label_weekend
from zonewise.functions.cleansing import (
    date_from_parts,
    hhmm_to_minutes,
    normalize_string,
    parse_flag,
    parse_yes_no,
    standard_name,
    standardize_names,
    whole_number,
)
from zonewise.functions.geo import great_circle_km
from zonewise.functions.holiday_rule import day_number, easter_month_day, is_belgian_holiday
from zonewise.functions.periods import extract_period


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_whole_number_casts_bad_text_to_null(spark):
    df = one_col(spark, ["NA", "", "40000", "12.7", " 12 ", "-7", "+3", "1e2", None])
    got = [r[0] for r in df.select(whole_number("v", "smallint")).collect()]
    assert got == [None, None, None, None, 12, -7, 3, None, None]


def test_standard_names():
    assert standard_name("end Date") == "end_date"
    assert standard_name("start_date  ") == "start_date"
    assert standard_name("DayofMonth") == "dayof_month"


def test_standardize_names_rejects_collisions(spark):
    df = spark.createDataFrame([(1, 2)], "`a b` int, `A_B` int")
    with pytest.raises(ValueError):
        standardize_names(df)


def test_flags(spark):
    df = one_col(spark, ["1", "Yes", "n", "2", " y ", None])
    got = [tuple(r) for r in df.select(parse_flag("v"), parse_yes_no("v")).collect()]
    assert got == [(True, True), (None, True), (None, False), (None, None), (None, True), (None, None)]


def test_carrier_period_extraction(spark):
    df = spark.createDataFrame(
        [("Acme (1) (1990 - )",), ("Acme",), ("Acme Lines (Cargo) (1978 - 2001)",), (" Beta Jet (2006 -)",), ("X (1990 - abc)",)],
        "Description string",
    )
    got = [tuple(r) for r in extract_period(df).select("CarrierName", "OperationsStartYear", "OperationsEndYear").collect()]
    assert got == [("Acme (1)", 1990, None), (None, None, None), ("Acme Lines (Cargo)", 1978, 2001),
                   ("Beta Jet", 2006, None), ("X", 1990, None)]


def test_date_from_parts(spark):
    df = spark.createDataFrame([(2008, 2, 29), (2007, 2, 29), (2008, None, 3)], "y int, m int, d int")
    got = [r[0] for r in df.select(date_from_parts("y", "m", "d")).collect()]
    assert got == [dt.date(2008, 2, 29), None, None]


def test_normalize_string_is_idempotent(spark):
    df = one_col(spark, ["\t Brunn-Aster\n", "  VÉLMARK\r\n", None])
    once = df.select(normalize_string("v").alias("v"))
    twice = once.select(normalize_string("v").alias("v"))
    assert [r[0] for r in once.collect()] == ["brunn-aster", "vélmark", None]
    assert once.collect() == twice.collect()


def test_hhmm_to_minutes(spark):
    df = one_col(spark, [5, 930, 2359, 2400, 975, None], "int")
    assert [r[0] for r in df.select(hhmm_to_minutes("v")).collect()] == [5, 570, 1439, 1440, 615, None]


def test_great_circle_distance(spark):
    rows = [(51.5, 4.5, 51.5, 4.5), (0.0, 10.0, 0.0, 100.0), (-90.0, 7.0, 90.0, 7.0), (None, 0.0, 1.0, 1.0),
            (float("nan"), 0.0, 1.0, 1.0), (10.0, 20.0, -30.0, 40.0)]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double")
    got = [r[0] for r in df.select(great_circle_km("a", "b", "c", "d")).collect()]
    assert got[0] == 0
    assert got[1] == pytest.approx(6371 * math.pi / 2)
    assert got[2] == pytest.approx(6371 * math.pi)
    assert got[3] is None
    assert math.isnan(got[4])
    back = df.select(great_circle_km("c", "d", "a", "b")).collect()[5][0]
    assert back == pytest.approx(got[5])


def test_weekend_label(spark):
    # A whole week over the end of a leap February, from Monday on, and a missing day.
    week = [dt.date(2008, 2, 25) + dt.timedelta(days=n) for n in range(7)]
    df = spark.createDataFrame([(n, day) for n, day in enumerate([*week, None])], "flight int, departed date")
    got = label_weekend(df, "departed")
    assert got.columns == ["flight", "departed", "is_weekend"]
    assert {r.flight: r.is_weekend for r in got.collect()} == {n: n in (5, 6) for n in range(7)} | {7: None}


@pytest.mark.parametrize(
    "year,expected",
    [(2008, dt.date(2008, 3, 23)), (2019, dt.date(2019, 4, 21)), (2024, dt.date(2024, 3, 31)),
     (2000, dt.date(2000, 4, 23)), (1818, dt.date(1818, 3, 22)), (2038, dt.date(2038, 4, 25))],
)
def test_easter(spark, year, expected):
    assert easter_month_day(year) == (expected.month, expected.day)
    got = spark.createDataFrame([(year,)], "y int").select(easter_sunday_col("y")).first()[0]
    assert got == expected


def test_holiday_calendar_has_ten_rows_per_year_and_both_coinciding_days(spark):
    years = spark.createDataFrame([(2008,), (2019,), (None,)], "year int")
    cal = holiday_calendar(years)
    assert cal.count() == 20
    may_first_2008 = cal.where(F.col("date") == dt.date(2008, 5, 1)).count()
    assert may_first_2008 == 2


def test_holiday_rule_agrees_with_expression(spark):
    # Every day of 2019, 2020 and 2021 (1,096 days), where no two holidays coincide.
    days = [dt.date(2019, 1, 1) + dt.timedelta(days=i) for i in range(1096)] + [None]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    got = {r[0]: r[1] for r in df.select("d", is_belgian_holiday_col("d")).collect()}
    assert all(got[d] == is_belgian_holiday(d and day_number(d.year, d.month, d.day)) for d in days)
    assert sum(got.values()) == 30
