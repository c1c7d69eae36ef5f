"""Five interchangeable ways to label dates as Belgian holidays.

All give the same column (``is_belgian_holiday`` by default): true on a
statutory holiday, false on other days and for NULL, input columns and row
multiplicities unchanged, years taken from the data with no fixed range.

* ``label_holidays_join``: left join to a generated calendar of the data's
  years (distinct dates, proven small, broadcast). The default at scale.
* ``label_holidays_isin``: the calendar's dates as a literal set.
* ``label_holidays_expr``: the rule evaluated inline; no join, no extra pass.
* ``label_holidays_udf``: a plain Python predicate of one date, per row
  (Arrow-batched transfer).
* ``label_holidays_partitions``: a calendar built once per partition.
* ``label_holidays_vectorized``: a pandas function over batches of dates.

The Python variants exist for user-supplied predicates; the native ones keep
the work inside generated JVM code.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from zonewise.functions import holiday_rule
from zonewise.functions.calendars import data_years, holiday_calendar, is_belgian_holiday_col
from zonewise.functions.holiday_rule import holidays_of_year, is_belgian_holiday
from zonewise.operators.udfs import ship_with_tasks

LABEL = "is_belgian_holiday"


def label_holidays_expr(df: DataFrame, colname: str = "date", label: str = LABEL) -> DataFrame:
    return df.withColumn(label, is_belgian_holiday_col(colname))


def label_holidays_join(
    df: DataFrame,
    colname: str = "date",
    calendar: DataFrame | None = None,
    label: str = LABEL,
) -> DataFrame:
    """Label by a left join against a holiday calendar (``date`` column).

    Without ``calendar`` one is generated for the distinct years of ``colname``.
    Dates are deduplicated first, so two holidays on one day keep one row.
    """
    key = "__holiday_date"
    if calendar is None:
        calendar = holiday_calendar(data_years(df, colname))
        dates = calendar.select(F.col("date").alias(key)).distinct()
        # A generated calendar has at most ten dates per distinct year of the
        # date type's range, so it is small by construction: broadcast it
        # without a counting pass over the facts.
        dates = F.broadcast(dates)
    else:
        dates = calendar.select(F.col("date").alias(key)).where(F.col(key).isNotNull()).distinct()
    joined = df.join(dates, df[colname] == dates[key], "left")
    return joined.withColumn(label, F.col(key).isNotNull()).drop(key)


def holiday_days(df: DataFrame, colname: str) -> list[int]:
    """The holidays of the distinct years of ``colname`` (ten per year), in days since 1970."""
    calendar = holiday_calendar(data_years(df, colname))
    return sorted(row[0] for row in calendar.select(F.unix_date("date")).distinct().collect())


def label_holidays_isin(
    df: DataFrame,
    colname: str = "date",
    dates: Iterable[dt.date] | None = None,
    label: str = LABEL,
) -> DataFrame:
    """Label by membership in a literal list of holiday dates.

    Without ``dates`` the list is built for the data's years; it holds at most
    ten dates per distinct year, so it stays small whatever the table size.
    """
    days = [(day - dt.date(1970, 1, 1)).days for day in dates] if dates is not None else holiday_days(df, colname)
    if not days:
        return df.withColumn(label, F.lit(False))
    return df.withColumn(label, F.coalesce(F.unix_date(colname).isin(days), F.lit(False)))


def label_holidays_udf(
    df: DataFrame,
    colname: str = "date",
    predicate: Callable[[int], bool] = is_belgian_holiday,
    label: str = LABEL,
) -> DataFrame:
    """Label with a Python predicate of one day, called once per row.

    The day comes as a number of days since 1970-01-01, which unlike Python's
    dates covers every year that Spark does. NULL dates give false without
    calling the predicate. Only the day numbers travel, in Arrow batches.
    """
    ship_with_tasks(holiday_rule)

    def call(day):
        return False if day is None else bool(predicate(day))

    return df.withColumn(label, F.udf(call, BooleanType(), useArrow=True)(F.unix_date(colname)))


def label_holidays_partitions(
    df: DataFrame,
    colname: str = "date",
    holidays_for_year: Callable[[int], Iterable[int]] = holidays_of_year,
    label: str = LABEL,
) -> DataFrame:
    """Label with a calendar built once per data partition.

    Each task builds the holidays of the years it meets, once, and labels its
    batches by them. Only the day numbers travel to Python.
    """
    ship_with_tasks(holiday_rule)
    label_days = holiday_rule.label_days

    @F.pandas_udf(BooleanType())
    def labeller(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known: dict[int, Iterable[int]] = {}
        for days in batches:
            yield label_days(days, holidays_for_year, known)

    return df.withColumn(label, labeller(F.unix_date(colname)))


def label_holidays_vectorized(
    df: DataFrame,
    colname: str = "date",
    holidays_for_year: Callable[[int], Iterable[int]] = holidays_of_year,
    label: str = LABEL,
) -> DataFrame:
    """Label with a pandas function applied to batches of day numbers."""
    ship_with_tasks(holiday_rule)
    label_days = holiday_rule.label_days

    @F.pandas_udf(BooleanType())
    def labeller(days: pd.Series) -> pd.Series:
        return label_days(days, holidays_for_year)

    return df.withColumn(label, labeller(F.unix_date(colname)))
