"""Shortest connections, nearest places, ranks, checksums and carrier histories against plain versions."""

import datetime as dt
import heapq
import math
import random

import duckdb
import pytest

from zonewise.operators.compare import diff_by_checksums, frames_equal, table_checksums, table_diff
from zonewise.operators.nearest import nearest_places
from zonewise.operators.paths import shortest_paths
from zonewise.operators.ranking import value_ranks
from zonewise.plans import routes
from zonewise.plans.carrier_history import load_carrier_snapshots
from zonewise.plans.delay_summaries import daily_delay_summaries, delay_figures
from zonewise.plans.flights import carrier_periods, clean_flights, master_flights
from zonewise.plans.quality import plainly_fit, with_reasons
from zonewise.queries.flights_sql import CLEAN_FLIGHTS_SQL
from zonewise.queries.tables import read_input
from zonewise.sources.catalog import zone_catalog
from zonewise.sources.schemas import RAW_FLIGHT_COLUMNS, RAW_FLIGHTS_SCHEMA


def dijkstra(legs, start):
    """Smallest (length, legs) of every node other than ``start``."""
    found, waiting = {}, [(0, 0, start)]
    while waiting:
        length, n, node = heapq.heappop(waiting)
        if node in found:
            continue
        found[node] = (length, n)
        for (a, b), more in legs.items():
            if a == node:
                heapq.heappush(waiting, (length + more, n + 1, b))
    found.pop(start)
    return found


def check_ways(got, legs, start):
    assert {r.node: (r.length, r.legs) for r in got} == dijkstra(legs, start)
    ways = {r.node: (r.length, r.legs) for r in got} | {start: (0, 0)}
    for r in got:
        before, n = ways[r.previous]
        assert (r.length, r.legs) == (before + legs[r.previous, r.node], n + 1)


def test_shortest_paths_equal_dijkstra(spark):
    draw = random.Random(6)
    # Short lengths give many ways of equal length, some of them 0.
    legs = {(f"n{draw.randrange(25)}", f"n{draw.randrange(25)}"): draw.randrange(6) for _ in range(70)}
    legs["island", "coast"] = 1
    table = spark.createDataFrame([(a, b, n) for (a, b), n in legs.items()], "a string, b string, length long")
    check_ways(shortest_paths(table, "n1").collect(), legs, "n1")
    assert shortest_paths(table, "nowhere").collect() == []


def test_shortest_connections_of_the_flights(spark, tables_root):
    clean = clean_flights(read_input(spark, f"{tables_root}/odd", "raw_flights"))
    legs = {}
    for r in clean.select("Origin", "Dest", "Distance").collect():
        if r.Origin is not None and r.Dest is not None and (r.Distance or 0) >= 0 and r.Distance is not None:
            legs[r.Origin, r.Dest] = min(r.Distance, legs.get((r.Origin, r.Dest), r.Distance))
    start = routes.busiest_origin(clean)
    got = routes.shortest_connections(clean, start).withColumnsRenamed({"airport": "node", "miles": "length"}).collect()
    check_ways(got, legs, start)


def km(a, b):
    p, q = math.radians(a[0]), math.radians(b[0])
    h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(math.radians(b[1] - a[1]) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


@pytest.mark.parametrize("n", [3, 400])
def test_nearest_places_equal_all_pairs(spark, n):
    draw = random.Random(n)
    places = {f"p{i}": (math.degrees(math.asin(draw.uniform(-1, 1))), draw.uniform(-180, 180)) for i in range(n)}
    # A crowded town, both sides of the date line, both poles, and one place twice.
    places |= {f"t{i}": (50 + draw.random() / 50, 4 + draw.random() / 50) for i in range(n // 10)}
    places |= {"east": (10.0, 179.99), "west": (10.0, -179.99), "north": (90.0, 20.0), "n2": (90.0, -100.0), "south": (-90.0, 0.0), "one": (0.0, 0.0), "two": (0.0, 0.0)}
    rows = [(name, *at) for name, at in places.items()] + [("bad", None, 1.0), ("worse", 91.0, 1.0), ("worst", float("nan"), 1.0)]
    got = nearest_places(spark.createDataFrame(rows, "name string, lat double, long double"), "name", k=4).collect()
    found = {(r.name, r["rank"]): (r.neighbour, r.km) for r in got}
    assert len(found) == len(got) == 4 * len(places)
    for name, at in places.items():
        nearest = sorted((round(km(at, other), 6), to) for to, other in places.items() if to != name)[:4]
        for rank, (distance, to) in enumerate(nearest, 1):
            assert found[name, rank][1] == pytest.approx(distance, abs=2e-6)
    assert found["east", 1][0] == "west" and found["north", 1] == ("n2", pytest.approx(0, abs=1e-6)) and found["one", 1] == ("two", 0)


def test_value_ranks(spark):
    draw = random.Random(1)
    values = [draw.choice([None, 0, 0, draw.randrange(-40, 900)]) for _ in range(3_000)]
    for blocks in (2, 7):
        got = value_ranks(spark.createDataFrame([(v,) for v in values], "v int"), "v", blocks).collect()
        known = [v for v in values if v is not None]
        assert {r.v: (r.smaller, r.equal, r.greater) for r in got} == {
            v: (sum(w < v for w in known), known.count(v), sum(w > v for w in known)) for v in set(known)
        }
    assert value_ranks(spark.createDataFrame([(None,)], "v int"), "v").collect() == []


def test_checksums_find_the_same_differences(spark):
    draw = random.Random(8)
    rows = [(draw.choice([None, "a", "b"]), draw.choice([None, "a", "b"]), draw.choice([None, 0.0, -0.0, float("nan")]), {"k": i % 50}) for i in range(400)]
    schema = "a string, b string, `c.d` double, m map<string,int>"
    left = spark.createDataFrame(rows, schema)
    # Values that change columns, a row more and a row less.
    changed = [(b, a, c, m) if i == 5 else (a, b, c, m) for i, (a, b, c, m) in enumerate(rows[1:])] + [rows[9]]
    right = spark.createDataFrame(changed, schema).select("m", "`c.d`", "b", "a")
    plain = left.withColumnRenamed("c.d", "c"), right.withColumnRenamed("c.d", "c")
    for parts in (1, 16):
        assert frames_equal(diff_by_checksums(*plain, parts=parts), table_diff(*plain))
        assert diff_by_checksums(plain[0], plain[0].repartition(3), parts=parts).isEmpty()
    stored = table_checksums(plain[0])
    assert frames_equal(diff_by_checksums(*plain, left_sums=stored), table_diff(*plain))


def test_delay_figures_of_any_period_come_from_the_daily_summaries(spark, tables_root, tmp_out):
    root = f"{tables_root}/odd"
    daily_delay_summaries(clean_flights(read_input(spark, root, "raw_flights"))).write.parquet(f"{tmp_out}/summaries")
    summaries = spark.read.parquet(f"{tmp_out}/summaries")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW raw_flights AS SELECT * FROM read_parquet('{root}/raw_flights.parquet')")
    for first, last in ((None, None), (dt.date(2006, 3, 5), dt.date(2006, 5, 17))):
        exact = {
            carrier: rest
            for carrier, *rest in con.execute(
                f"SELECT UniqueCarrier, count(*), count(DISTINCT TailNum), list(ArrDelay ORDER BY ArrDelay) FILTER (WHERE ArrDelay IS NOT NULL) "
                f"FROM ({CLEAN_FLIGHTS_SQL}) c WHERE Date BETWEEN ? AND ? GROUP BY 1", [first or dt.date(1, 1, 1), last or dt.date(9999, 1, 1)]
            ).fetchall()
        }
        got = {r.UniqueCarrier: r for r in delay_figures(summaries, first, last).collect()}
        assert got.keys() == exact.keys()
        for carrier, (flights, aircraft, delays) in exact.items():
            r = got[carrier]
            assert r.flights == flights and abs(r.aircraft - aircraft) <= 0.05 * aircraft
            for value, share in ((r.median_arr_delay, 0.5), (r.p90_arr_delay, 0.9)):
                if not delays:
                    assert value is None
                    continue
                ranks = [i + 1 for i, v in enumerate(delays) if v == value]
                assert min(abs(rank - share * len(delays)) for rank in ranks) <= 0.02 * len(delays) + 1


def test_carrier_history_depends_on_the_snapshots_alone(spark, tmp_out):
    # "B" returns after a gap; no carrier runs in 2003; "C" is known by another name later.
    running = {2000: ["A", "B"], 2001: ["A"], 2002: ["A", "B"], 2003: [], 2004: ["A", "C"], 2005: ["A", "D"]}
    rows = [(year, "C" if c == "D" else c, f"{c} Air") for year, codes in running.items() for c in codes]
    table = spark.createDataFrame(rows, "year int, Code string, CarrierName string")
    wrong = spark.createDataFrame([(2001, "X", "Wrong Air")], table.schema)
    expected = [("A", "A Air", 2000, 2002), ("A", "A Air", 2004, None), ("B", "B Air", 2000, 2000), ("B", "B Air", 2002, 2002), ("C", "C Air", 2004, 2004), ("C", "D Air", 2005, None)]
    for name, loads in (("up", [[2000, 2001, 2002], [2003, 2004, 2005]]), ("down", [[2005, 2003], [2004, 2002, 2000], [2001]])):
        catalog = zone_catalog(f"{tmp_out}/{name}")
        load_carrier_snapshots(spark, catalog, wrong, [2001])
        for years in loads:
            load_carrier_snapshots(spark, catalog, table, years)
        got = sorted(map(tuple, catalog.read(spark, "carrier_history").collect()), key=str)
        assert got == sorted(expected, key=str)


def test_reasons_of_unusual_values(spark):
    usual = {name: "12" for name in RAW_FLIGHT_COLUMNS} | {"Year": "2008", "DayOfWeek": "3", "Cancelled": "0", "Diverted": "1"}
    # Values made up for the test, with the reasons they give.
    cases = [
        ({}, ""), ({"DepTime": None, "Month": None}, ""), ({"ArrDelay": "NA", "Cancelled": "NA"}, ""), ({"ArrDelay": "-7"}, ""),
        ({"ArrDelay": " +7\n", "Distance": "123456"}, ""), ({"ArrDelay": "40000"}, "ArrDelay"), ({"LateAircraftDelay": "1\u0085"}, "LateAircraftDelay"),
        ({"DepTime": "1,2"}, "DepTime"), ({"DepTime": "", "Diverted": "2"}, "DepTime,Diverted"), ({"Origin": "x,y", "TailNum": ""}, ""),
        ({"Month": "2", "DayofMonth": "29"}, ""), ({"Year": "2007", "Month": "2", "DayofMonth": "29"}, "Date"),
        ({"Month": "4", "DayofMonth": "31"}, "Date"), ({"Month": "4", "DayofMonth": "30"}, ""), ({"Month": "13"}, "Date"), ({"Month": "0"}, "Date"),
    ]
    raw = spark.createDataFrame([tuple((usual | odd)[name] for name in RAW_FLIGHT_COLUMNS) for odd, _ in cases], RAW_FLIGHTS_SCHEMA)
    assert [r.reasons for r in with_reasons(raw).collect()] == [reasons for _, reasons in cases]
    # One look at the whole row is enough for usual values.
    assert [r[0] for r in raw.select(plainly_fit(raw)).collect()][:4] == [True, False, True, True]
