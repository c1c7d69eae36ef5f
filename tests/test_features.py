"""Feature tables, delay chains, audience figures and the arrival model on rows built here."""

import datetime as dt

import pytest

from zonewise.functions.calendars import days_to_holiday_col
from zonewise.plans import audience, departures
from zonewise.sources.catalog import LANDING_XML_OPTIONS, DatasetLink

FLIGHTS = (
    "Date date, UniqueCarrier string, FlightNum smallint, TailNum string, Origin string, Dest string, "
    "CRSDepTime smallint, DepDelay smallint, ArrDelay smallint, Cancelled boolean"
)
DAY = dt.date(2030, 3, 4)


def flight(day=DAY, tail="T1", at=600, delay=0, arrival=0, cancelled=False, origin="AAA", dest="BBB", carrier="XX"):
    return (day, carrier, 1, tail, origin, dest, at, delay, arrival, cancelled)


def test_chains_end_at_a_departure_on_time(spark):
    delays = [(400, 5), (500, 9), (500, 20), (600, 0), (700, 3), (800, -1), (900, 7), (950, 8), (990, 9)]
    rows = [flight(at=at, delay=delay) for at, delay in delays]
    rows += [rows[0], flight(at=650, delay=30, cancelled=True), flight(tail="000", delay=9), flight(tail="000", at=700, delay=9)]
    rows += [flight(tail="T2", delay=9), flight(tail="T2", at=700, delay=None), flight(tail=None, delay=9)]
    got = sorted(tuple(r)[2:] for r in departures.delay_chains(spark.createDataFrame(rows, FLIGHTS)).collect())
    assert got == [(400, 500, 2, 5, 20), (900, 990, 3, 7, 9)]


def test_recent_rates_count_the_four_weeks_before_only(spark):
    def ago(days):
        return DAY - dt.timedelta(days=days)

    rows = [flight(day=ago(29), delay=9), flight(day=ago(28), delay=9), flight(day=ago(1)), flight(delay=9), flight(delay=9)]
    rows += [flight(day=ago(2), origin="CCC", delay=4)]
    got = [r for r in departures.flight_delay_features(spark.createDataFrame(rows, FLIGHTS)).collect() if r.Date == DAY]
    assert [(r.origin_rate, r.carrier_rate, r.route_rate) for r in got] == [(0.5, pytest.approx(2 / 3), 0.5)] * 2


def test_days_to_the_nearest_holiday_cross_the_year(spark):
    days = [(dt.date(2029, 12, 30),), (dt.date(2030, 1, 1),), (dt.date(2030, 1, 5),), (dt.date(2030, 4, 20),), (None,)]
    got = spark.createDataFrame(days, "d date").select(days_to_holiday_col("d")).collect()
    assert [r[0] for r in got] == [2, 0, 4, 2, None]


def test_arrival_model_learns_from_earlier_years_only(spark):
    earlier = [flight(day=dt.date(2029, 1, 1 + i % 28), delay=d, arrival=d) for i in range(200) for d in (0, 40)]
    latest = [flight(delay=0, arrival=0), flight(delay=40, arrival=0), flight(delay=None, at=None, carrier=None)]
    clean = spark.createDataFrame(earlier + latest, FLIGHTS)
    got = {r.DepDelay: r.late_probability for r in departures.late_arrival_model(clean).collect()}
    assert len(got) == 3 and got[0] < 0.1 < 0.9 < got[40] and 0 <= got[None] <= 1
    assert departures.late_arrival_model(clean.where("year(Date) = 2030")).isEmpty()
    assert departures.late_arrival_model(clean.where("false")).isEmpty()


SESSIONS = "year int, month int, mediaType string, reach60Srd int, customerNumber bigint, sessionRecordStartTime timestamp_ntz, programSeriesName string"


def session(month, day, customer, series="Tide", reach=1):
    return (2030, month, "series-videos", reach, customer, dt.datetime(2030, *day), series)


def test_audience_figures_follow_deliveries_and_their_corrections(spark, tmp_out):
    def load(rows):
        audience.load_series_audience(spark, spark.createDataFrame(rows, SESSIONS), tmp_out)
        return sorted((r.view_month.month, r.sessions, r.viewers) for r in audience.read_series_audience(spark, tmp_out).collect())

    january = [session(1, (1, 5), 1), session(1, (1, 5), 1), session(1, (1, 6), 2)]
    assert load(january) == [(1, 2, 2)]
    assert load([session(2, (1, 31), 1), session(2, (2, 1), 1)]) == [(1, 3, 2), (2, 1, 1)]
    # The corrected delivery has no session of February any more.
    assert load([session(2, (1, 31), 3)]) == [(1, 3, 3)]
    assert load(january) == [(1, 3, 3)]


def test_a_stop_between_shares_and_figures_leaves_no_stale_month(spark, tmp_out):
    # Made-up sessions: the first delivery has a viewing in February that its correction moves to March.
    def sessions(*days, load=3):
        return spark.createDataFrame([(2018, load, "films", 1, 1, day, "A") for day in days], SESSIONS)

    def figures():
        return sorted((r.view_month.month, r.sessions) for r in audience.read_series_audience(spark, tmp_out).collect())

    audience.load_series_audience(spark, sessions(dt.datetime(2018, 2, 3), dt.datetime(2018, 3, 3)), tmp_out)
    assert figures() == [(2, 1), (3, 1)]
    # The load stops after it replaced the shares. Another delivery comes before it is run again.
    audience.replace_shares(spark, sessions(dt.datetime(2018, 3, 3), dt.datetime(2018, 3, 4)), tmp_out)
    assert figures() == [(2, 1), (3, 1)]
    audience.load_series_audience(spark, sessions(dt.datetime(2018, 4, 1), load=4), tmp_out)
    assert figures() == [(3, 2), (4, 1)]


def test_series_pairs_share_viewers(spark):
    seen = [(1, "b"), (1, "a "), (1, "b"), (2, "b"), (2, "a "), (3, "b"), (4, "Z")]
    rows = [session(1, (1, 1), customer, series) for customer, series in seen] + [session(1, (1, 1), 4, "b", reach=0)]
    got = audience.series_viewed_together(spark.createDataFrame(rows, SESSIONS)).collect()
    assert [tuple(r) for r in got] == [("a ", "b", 2, 3, 2, pytest.approx(2 / 3))]


def test_landing_xml_keeps_text_and_reads_blanks_as_null(spark, tmp_out):
    rows = [("007", " O'Neil & <Sons>\n\"x\" "), ("NA", " \t\n"), ("null", ""), (None, "é")]
    text = spark.createDataFrame(rows, "id string, name string")
    text.write.format("xml").option("rowTag", "row").save(f"{tmp_out}/xml")
    schema = text.withColumns({"never": text["id"]}).schema
    got = DatasetLink("xml", f"{tmp_out}/xml", LANDING_XML_OPTIONS, schema).read(spark).collect()
    assert {tuple(r) for r in got} == {("007", rows[0][1], None), ("NA", None, None), ("null", None, None), (None, "é", None)}
