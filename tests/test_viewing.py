"""Series viewings and binge pairs on sessions built here.

Customer numbers, series names and timestamps below are made up for the test.
"""

import datetime as dt

from zonewise.plans.viewing import binge_watchers, series_sessions
from zonewise.sources.schemas import TV_SESSIONS_DDL


def session(customer, ts, episode, genre="13.2", source="box", year=2018, month=None, series="S", season="01", reach=1,
            media="series-videos"):
    # 15-character programme code, season at characters 16-17, "-", episode at 19-22.
    code = None if episode is None else f"prg-0000001-001{season}-{episode}"
    return (year, month or ts.month, media, reach, source, customer, ts, genre, series, code)


def frame(spark, rows):
    return spark.createDataFrame(rows, TV_SESSIONS_DDL)


def test_series_filter_keeps_june_drops_july_and_only_exact_13_6(spark):
    rows = [
        session(1, dt.datetime(2018, 6, 30, 23, 59, 59, 999999), "0001"),
        session(2, dt.datetime(2018, 7, 1, 0, 0), "0001"),
        session(3, dt.datetime(2018, 3, 1), "0001", genre="13.6"),
        session(4, dt.datetime(2018, 3, 1), "0001", genre="13.6.1"),
        session(5, dt.datetime(2018, 3, 1), "0001", source="BOX"),
        session(6, dt.datetime(2018, 3, 1), "0001", reach=None),
        session(7, dt.datetime(2018, 3, 1), "0001", genre=None),
        session(8, dt.datetime(2017, 12, 31), "0001", month=1),
    ]
    out = series_sessions(frame(spark, rows))
    got = {r.customerNumber: (r.date, r.kijkmaand, r.season, r.episode) for r in out.collect()}
    assert got == {1: ("2018-06-30", "06", "01", "0001"), 4: ("2018-03-01", "03", "01", "0001")}


def test_binge_pairs(spark):
    t = dt.datetime
    rows = [
        # customer 1: first on 1 March, highest episode 0005 seen 8 and 7 days later and 20 days before
        session(1, t(2018, 3, 1, 10), "0001"),
        session(1, t(2018, 3, 9, 10), "0005"),
        session(1, t(2018, 3, 8, 23), "0005"),
        session(1, t(2018, 2, 9, 10), "0005", month=2),
        session(1, t(2018, 3, 3), "0003"),
        # customer 2: only episode 1, seen twice
        session(2, t(2018, 4, 1), "0001"),
        session(2, t(2018, 4, 2), "0001"),
        # customer 3: a truncated episode code
        (2018, 5, "series-videos", 1, "box", 3, t(2018, 5, 1), "13.2", "S", "prg-0000001-001"),
    ]
    out = binge_watchers(series_sessions(frame(spark, rows)))
    got = sorted((r.customerNumber, r.first_date, r.last_date, r.max_episode, r.days_spread) for r in out.collect())
    assert got == sorted([
        (1, "2018-03-01", "2018-03-08", "0005", 7),
        (1, "2018-03-01", "2018-02-09", "0005", -20),
        (2, "2018-04-01", "2018-04-01", "0001", 0),
        (2, "2018-04-01", "2018-04-02", "0001", 1),
        (2, "2018-04-02", "2018-04-01", "0001", -1),
        (2, "2018-04-02", "2018-04-02", "0001", 0),
    ])
    assert out.columns == [
        "customerNumber", "programSeriesName", "first_sessionRecordStartTime", "first_date",
        "max_episode", "last_sessionRecordStartTime", "last_date", "days_spread",
    ]


def test_season_completion_counts_gapless_seasons(spark):
    from zonewise.plans.viewing import season_completion

    t = dt.datetime
    rows = [
        session(1, t(2018, 3, 1), "0001"), session(1, t(2018, 3, 2), "0002"), session(1, t(2018, 3, 3), "0002"),
        session(2, t(2018, 3, 1), "0001"), session(2, t(2018, 3, 2), "0003"),
        session(3, t(2018, 3, 1), "0002"),
        # Episode 0 neither fills a gap nor makes one, and starts no season alone.
        session(4, t(2018, 3, 1), "0000"), session(4, t(2018, 3, 2), "0002"),
        session(5, t(2018, 3, 1), "0000"),
    ]
    got = [tuple(r) for r in season_completion(series_sessions(frame(spark, rows))).collect()]
    assert got == [("S", 4, 1, 1 / 4)]


def test_late_rows_and_daily_labels(spark):
    from zonewise.plans.viewing import late_session_rows, sessions_holiday_label

    t = dt.datetime
    rows = [
        session(1, t(2018, 12, 31, 23, 59, 59, 999999), "0001", year=2019, month=2),
        session(2, t(2018, 12, 31, 12), "0002"),
        session(2, t(2019, 1, 1, 0), "0003", year=2019, month=1),
        session(3, t(2019, 1, 1, 8), "0001", year=2019, month=1),
    ]
    df = frame(spark, rows)
    late = [(r.customerNumber, r.lag_months) for r in late_session_rows(df).collect()]
    assert late == [(1, 2)]
    daily = {r.day: (r.sessions, r.viewers, r.is_weekend, r.is_belgian_holiday) for r in sessions_holiday_label(df).collect()}
    assert daily == {dt.date(2018, 12, 31): (2, 2, False, False), dt.date(2019, 1, 1): (2, 2, False, True)}
