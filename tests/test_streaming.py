"""Streams stopped and restarted between file deliveries keep every row exactly once."""

import datetime as dt
import glob
import os

from zonewise.operators.compare import frames_equal
from zonewise.plans.flights import clean_flights
from zonewise.plans.viewing import binge_watchers, series_sessions
from zonewise.queries.tables import read_input
from zonewise.sources.schemas import TV_SESSIONS_DDL
from zonewise.streaming.flights import start_clean_flights_stream
from zonewise.streaming.sittings import CUSTOMER_GROUPS, read_viewing_sittings, start_viewing_sittings_stream
from zonewise.streaming.viewing import read_binge_watchers, start_binge_watchers_stream


def deliver(files, landing):
    os.makedirs(landing, exist_ok=True)
    for f in files:
        os.rename(f, os.path.join(landing, os.path.basename(f)))


def run_to_end(query):
    query.awaitTermination()
    query.stop()


def test_clean_flights_stream_survives_restart(spark, tables_root, tmp_out):
    raw = read_input(spark, f"{tables_root}/sf0.001", "raw_flights")
    (raw.repartition(4).write.option("header", "true").option("escape", '"').option("ignoreLeadingWhiteSpace", "false")
     .option("ignoreTrailingWhiteSpace", "false").csv(f"{tmp_out}/staging"))
    files = sorted(glob.glob(f"{tmp_out}/staging/*.csv"))
    assert len(files) == 4
    landing, sink, checkpoint = f"{tmp_out}/landing", f"{tmp_out}/sink", f"{tmp_out}/checkpoint"
    for turn in (files[:2], files[2:]):
        deliver(turn, landing)
        run_to_end(start_clean_flights_stream(spark, landing, sink, checkpoint, max_files_per_trigger=1))
    assert frames_equal(spark.read.parquet(sink), clean_flights(raw))


def test_binge_stream_revises_pairs_when_a_higher_episode_arrives_late(spark, tmp_out):
    # Made-up viewings: the first file holds episode 1 and episode 3, the second
    # file brings a late episode 5 (which replaces the earlier pair) and a new season.
    t = dt.datetime

    def row(customer, ts, season, episode):
        return (2018, ts.month, "series-videos", 1, "box", customer, ts, "13.2", "S", f"prg-0000001-001{season}-{episode}")

    batches = [
        [row(1, t(2018, 3, 1), "01", "0001"), row(1, t(2018, 3, 2), "01", "0003")],
        [row(1, t(2018, 3, 4), "01", "0005"), row(2, t(2018, 4, 1), "02", "0001")],
        [row(1, t(2018, 3, 1, 5), "01", "0001")],
    ]
    # Files with nothing qualifying (a film) give no viewing and change none.
    film = [(2018, 3, "films", 1, "box", 3, t(2018, 3, 1), None, "F", None)]
    batches = [film, *batches, film]
    landing, sink, checkpoint = f"{tmp_out}/landing", f"{tmp_out}/pairs", f"{tmp_out}/checkpoint"
    everything = []
    for i, rows in enumerate(batches):
        everything += rows
        spark.createDataFrame(rows, TV_SESSIONS_DDL).coalesce(1).write.parquet(f"{tmp_out}/staging{i}")
        deliver(glob.glob(f"{tmp_out}/staging{i}/*.parquet"), landing)
        run_to_end(start_binge_watchers_stream(spark, landing, sink, checkpoint))
        expected = binge_watchers(series_sessions(spark.createDataFrame(everything, TV_SESSIONS_DDL)))
        assert frames_equal(read_binge_watchers(spark, sink), expected)
    assert read_binge_watchers(spark, sink).count() == 3


def test_binge_watchers_stay_readable_while_a_batch_is_written(spark, tmp_out):
    # Made-up viewings of one season; the second batch is left half-written.
    t = dt.datetime
    rows = [
        (2018, 3, "series-videos", 1, "box", 1, t(2018, 3, day), "13.2", "S", f"prg-0000001-00101-000{day}") for day in (1, 2)
    ]
    landing, sink, checkpoint = f"{tmp_out}/landing", f"{tmp_out}/pairs", f"{tmp_out}/checkpoint"
    spark.createDataFrame(rows, TV_SESSIONS_DDL).write.parquet(landing)
    run_to_end(start_binge_watchers_stream(spark, landing, sink, checkpoint))
    before = read_binge_watchers(spark, sink).collect()
    series_sessions(spark.createDataFrame(rows, TV_SESSIONS_DDL)).write.mode("append").parquet(f"{tmp_out}/other")
    for path in glob.glob(f"{tmp_out}/other/part-*.parquet"):
        os.rename(path, os.path.join(sink, os.path.basename(path)))
    assert len(before) == 1 and read_binge_watchers(spark, sink).collect() == before


def test_late_viewings_join_sittings(spark, tmp_out):
    # Made-up viewings around midnight, delivered one by one.
    t = dt.datetime
    evening, exactly_later, late, night = t(2018, 3, 1, 21), t(2018, 3, 1, 22, 30), t(2018, 3, 1, 22), t(2018, 3, 2, 0, 0, 0, 1)
    landing, sink, checkpoint = f"{tmp_out}/landing", f"{tmp_out}/parts", f"{tmp_out}/checkpoint"
    steps = [
        ([(evening, "A"), (exactly_later, "B")], [(evening, evening, 1, 1), (exactly_later, exactly_later, 1, 1)]),
        ([(night, "B")], [(evening, evening, 1, 1), (exactly_later, exactly_later, 1, 1), (night, night, 1, 1)]),
        ([(late, "A"), (late, "A"), (evening, "A")], [(evening, exactly_later, 3, 2), (night, night, 1, 1)]),
        ([(t(2018, 3, 1, 23), "C")], [(evening, night, 5, 3)]),
    ]
    for i, (viewings, expected) in enumerate(steps):
        rows = [(2018, 3, "films", 1, "box", 1, time, None, name, None) for time, name in viewings]
        spark.createDataFrame(rows, TV_SESSIONS_DDL).coalesce(1).write.parquet(f"{tmp_out}/staging{i}")
        deliver(glob.glob(f"{tmp_out}/staging{i}/*.parquet"), landing)
        run_to_end(start_viewing_sittings_stream(spark, landing, sink, checkpoint))
        got = sorted(tuple(r)[1:] for r in read_viewing_sittings(spark, sink).collect())
        assert got == expected


def test_sittings_keep_few_states_for_many_customers(spark, tmp_out):
    # Made-up viewings: 200 customers watch once on one day.
    rows = [(2018, 3, "films", 1, "box", customer, dt.datetime(2018, 3, 1, 21), None, "A", None) for customer in range(200)]
    spark.createDataFrame(rows, TV_SESSIONS_DDL).write.parquet(f"{tmp_out}/landing")
    query = start_viewing_sittings_stream(spark, f"{tmp_out}/landing", f"{tmp_out}/parts", f"{tmp_out}/checkpoint")
    query.awaitTermination()
    states = max(progress["stateOperators"][0]["numRowsTotal"] for progress in query.recentProgress if progress["stateOperators"])
    assert 0 < states <= CUSTOMER_GROUPS
    assert read_viewing_sittings(spark, f"{tmp_out}/parts").count() == 200
