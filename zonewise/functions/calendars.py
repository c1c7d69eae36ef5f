"""Weekend and Belgian statutory holiday labels.

The holiday calendar is computed, not looked up: Easter Sunday comes from the
anonymous Gregorian computus, and every other holiday is a fixed day or a fixed
offset from Easter. That gives three Spark-native forms of the same rule:

* ``holiday_calendar`` builds a calendar table for the years present in a
  table, one row per year and holiday, to join against;
* ``is_belgian_holiday_col`` evaluates the rule inside a projection with no
  join and no extra pass over the data;
* ``zonewise.functions.holiday_rule.is_belgian_holiday`` is the same rule as a
  plain Python predicate of one date, for user functions that run on executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonewise.functions.cleansing import ColumnOrName, _col
from zonewise.functions.holiday_rule import EASTER_OFFSET_HOLIDAYS, FIXED_HOLIDAYS


def _div(a: Column, b: int) -> Column:
    # Integer division of a non-negative value.
    return F.floor(a / F.lit(b)).cast("int")


def easter_sunday_col(year: ColumnOrName) -> Column:
    """Easter Sunday of the year in a column, as a date (same computus as above)."""
    y = _col(year).cast("int")
    a, b, c = F.pmod(y, F.lit(19)), _div(y, 100), F.pmod(y, F.lit(100))
    d, e = _div(b, 4), F.pmod(b, F.lit(4))
    f = _div(b + 8, 25)
    g = _div(b - f + 1, 3)
    h = F.pmod(19 * a + b - d - g + 15, F.lit(30))
    i, k = _div(c, 4), F.pmod(c, F.lit(4))
    l = F.pmod(32 + 2 * e + 2 * i - h - k, F.lit(7))
    m = _div(a + 11 * h + 22 * l, 451)
    n = h + l - 7 * m + 114
    return F.make_date(y, _div(n, 31), F.pmod(n, F.lit(31)) + 1)


def holiday_calendar(years: DataFrame, year_col: str = "year") -> DataFrame:
    """One row per year of ``years`` and Belgian statutory holiday.

    Columns ``year int, date date, holiday_name string``; ten rows per year.
    Two holidays on one date (Ascension on 1 May, as in 2008) give two rows.
    """
    y = F.col(year_col).cast("int")
    easter = easter_sunday_col(y)
    entries = [F.struct(F.lit(name).alias("holiday_name"), F.make_date(y, F.lit(month), F.lit(day)).alias("date"))
               for name, month, day in FIXED_HOLIDAYS]
    entries += [F.struct(F.lit(name).alias("holiday_name"), F.date_add(easter, offset).alias("date"))
                for name, offset in EASTER_OFFSET_HOLIDAYS]
    return (
        years.select(y.alias("year"))
        .where(F.col("year").isNotNull())
        .select("year", F.explode(F.array(*entries)).alias("h"))
        .select("year", F.col("h.date").alias("date"), F.col("h.holiday_name").alias("holiday_name"))
    )


def data_years(df: DataFrame, date_col: str) -> DataFrame:
    """Distinct non-NULL years of a date column (a small aggregate)."""
    return df.select(F.year(date_col).alias("year")).where(F.col("year").isNotNull()).distinct()


def is_belgian_holiday_col(c: ColumnOrName) -> Column:
    """Holiday label evaluated row by row as a native expression; False for NULL.

    Fixed days are matched on ``month * 100 + day`` and movable ones on the
    day's offset from Easter Sunday of its year, all integer arithmetic.
    """
    day = _col(c)
    month_day = F.month(day) * 100 + F.dayofmonth(day)
    fixed = month_day.isin(*[month * 100 + d for _, month, d in FIXED_HOLIDAYS])
    offset = F.datediff(day, easter_sunday_col(F.year(day)))
    movable = offset.isin(*[o for _, o in EASTER_OFFSET_HOLIDAYS])
    return F.coalesce(fixed | movable, F.lit(False))


def is_weekend_col(c: ColumnOrName) -> Column:
    """True on Saturday and Sunday, False on other days, NULL for NULL."""
    return F.dayofweek(_col(c)).isin(1, 7)


def label_weekend(df: DataFrame, colname: str = "date", label: str = "is_weekend") -> DataFrame:
    return df.withColumn(label, is_weekend_col(colname))


def days_to_holiday_col(c: ColumnOrName) -> Column:
    """Days from a date to the nearest Belgian holiday before or after it, in any year; NULL for NULL."""
    day = _col(c)
    year = F.year(day)
    easter = easter_sunday_col(year)
    _, first_month, first_day = min(FIXED_HOLIDAYS, key=lambda holiday: holiday[1:])
    _, last_month, last_day = max(FIXED_HOLIDAYS, key=lambda holiday: holiday[1:])
    holidays = [F.make_date(year, F.lit(month), F.lit(d)) for _, month, d in FIXED_HOLIDAYS]
    holidays += [F.date_add(easter, offset) for _, offset in EASTER_OFFSET_HOLIDAYS]
    holidays += [F.make_date(year - 1, F.lit(last_month), F.lit(last_day)), F.make_date(year + 1, F.lit(first_month), F.lit(first_day))]
    return F.least(*(F.abs(F.datediff(day, holiday)) for holiday in holidays))
