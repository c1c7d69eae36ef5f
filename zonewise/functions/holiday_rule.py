"""The Belgian holiday rule in plain Python, for user functions on executors.

This module depends only on the standard library and pandas and is shipped
with each task by value (see :func:`zonewise.operators.udfs.ship_with_tasks`),
so executors need not have the package installed to run the Python labellers.
"""

from __future__ import annotations


import numpy as np
import pandas as pd

# Belgium's ten statutory public holidays: the fixed (month, day) dates ...
FIXED_HOLIDAYS = (
    ("New Year's Day", 1, 1),
    ("Labour Day", 5, 1),
    ("National Day", 7, 21),
    ("Assumption Day", 8, 15),
    ("All Saints' Day", 11, 1),
    ("Armistice Day", 11, 11),
    ("Christmas Day", 12, 25),
)
# ... and the movable ones, as days after Easter Sunday.
EASTER_OFFSET_HOLIDAYS = (
    ("Easter Monday", 1),
    ("Ascension Day", 39),
    ("Whit Monday", 50),
)


def easter_month_day(year):
    """Month and day of Easter Sunday in a Gregorian year (anonymous computus, Nature 1876).

    Takes a whole number or an array of them.
    """
    a, b, c = year % 19, year // 100, year % 100
    d, e = b // 4, b % 4
    f = (b + 8) // 25
    g = (b - f + 1) // 3
    h = (19 * a + b - d - g + 15) % 30
    i, k = c // 4, c % 4
    l = (32 + 2 * e + 2 * i - h - k) % 7
    m = (a + 11 * h + 22 * l) // 451
    place = h + l - 7 * m + 114
    return place // 31, place % 31 + 1


def day_number(year, month, day):
    """Days since 1970-01-01, in any year; arrays give arrays."""
    months = np.asarray((year - 1970) * 12 + month - 1).astype("datetime64[M]")
    return months.astype("datetime64[D]").astype(np.int64) + day - 1


def year_of(days):
    """Year of a day number or an array of them."""
    return np.asarray(days).astype("datetime64[D]").astype("datetime64[Y]").astype(np.int64) + 1970


def holidays_of_year(year: int) -> frozenset:
    """Day numbers of the ten holidays of one year (fewer when two coincide)."""
    easter = int(day_number(year, *easter_month_day(year)))
    fixed = {int(day_number(year, month, day)) for _, month, day in FIXED_HOLIDAYS}
    return frozenset(fixed | {easter + offset for _, offset in EASTER_OFFSET_HOLIDAYS})


def is_belgian_holiday(day, _years: dict = {}) -> bool:
    """True when ``day``, a number of days since 1970-01-01, is a Belgian statutory holiday.

    Each year's holidays are computed once per Python worker.
    """
    if day is None:
        return False
    year = int(year_of(day))
    if year not in _years:
        _years[year] = holidays_of_year(year)
    return day in _years[year]


def label_days(days: pd.Series, holidays_for_year=holidays_of_year, known: dict | None = None) -> pd.Series:
    """Label a Series of day numbers; a missing one gives False.

    ``known`` keeps each year's holidays between calls.
    """
    known = {} if known is None else known
    numbers = days.dropna().astype("int64")
    for year in np.unique(year_of(numbers)).tolist():
        if year not in known:
            known[year] = holidays_for_year(year)
    return days.isin({day for holidays in known.values() for day in holidays})
