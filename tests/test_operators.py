"""Operators on small rows built here, odd values included."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, StructField, StructType

from zonewise.operators import holidays
from zonewise.operators.compare import SchemaMismatchError, frames_equal, table_diff
from zonewise.operators.joins import canonical_join, extract_dimension, rows_at_group_max, validity_join
from zonewise.operators.metrics import grouped_rate, positive_counts, profile, top_by
from zonewise.plans.flights import carrier_period_overlaps, carrier_periods


def test_table_diff_schema_checks(spark):
    a = spark.createDataFrame([(1,)], "x long")
    b = spark.createDataFrame([("1",)], "x string")
    with pytest.raises(SchemaMismatchError):
        table_diff(a, b)
    nullable = spark.createDataFrame([(1,)], StructType([StructField("x", IntegerType(), True)]))
    required = spark.createDataFrame([(1,)], StructType([StructField("x", IntegerType(), False)]))
    with pytest.raises(SchemaMismatchError):
        table_diff(nullable, required)
    assert frames_equal(nullable, required, check_nullability=False)


def test_table_diff_compares_maps(spark):
    a = spark.createDataFrame([({"a": 1, "b": 2},)], "m map<string,int>")
    b = spark.createDataFrame([({"b": 2, "a": 1},)], "m map<string,int>")
    assert frames_equal(a, b)


CARRIERS = [
    ("C1", "One Air (1980 - 1997)"), ("C1", "One Jet (1997 - )"),
    ("C2", "Two Air (1980 - 1997)"), ("C2", "Two Jet (1999 - )"),
    ("C3", "Three Air (1980 - )"),
]


def test_validity_join_overlap_gap_and_unknown(spark):
    periods = carrier_periods(spark.createDataFrame(CARRIERS, "Code string, Description string"))
    flights = spark.createDataFrame([("C1", 1997), ("C2", 1998), ("C9", 2000), (None, 2000), ("C3", None)], "carrier string, y int")
    out = validity_join(flights, periods, {"carrier": "Code"}, F.col("y"), "OperationsStartYear", "OperationsEndYear")
    got = sorted((r.carrier, r.y) for r in out.collect())
    assert got == [("C1", 1997), ("C1", 1997)]


def test_period_overlaps(spark):
    periods = carrier_periods(spark.createDataFrame(CARRIERS + [("C4", "No period")], "Code string, Description string"))
    got = [tuple(r) for r in carrier_period_overlaps(periods).collect()]
    assert got == [("C1", "One Air (1980 - 1997)", 1980, 1997, "One Jet (1997 - )", 1997, None, 1997, 1997)]


def test_rows_at_group_max_keeps_ties_and_drops_null_keys(spark):
    df = spark.createDataFrame(
        [("a", "0002", 1), ("a", "0002", 2), ("a", "0001", 3), (None, "0009", 4), ("b", None, 5), ("b", "0001", 6)],
        "k string, ep string, id int",
    )
    got = sorted(r.id for r in rows_at_group_max(df, ["k"], "ep").collect())
    assert got == [1, 2, 6]


def test_canonical_join_and_dimension(spark):
    facts = spark.createDataFrame([("\tBrunn-Aster\n", 1), ("brunn-aster", 2), (None, 3), ("nowhere", 4)], "p string, id int")
    dim = spark.createDataFrame([("Brunn-Aster", "PV10")], "name string, code string")
    joined = {r.id: r.code for r in canonical_join(facts, dim, "p", "name").collect()}
    assert joined == {1: "PV10", 2: "PV10", 3: None, 4: None}
    dimension, keyed = extract_dimension(facts, "p", "province")
    assert dimension.count() == 2
    keys = {r.id: r.province_key for r in keyed.collect()}
    assert keys[1] == keys[2] and keys[3] is None and keys[4] != keys[1]
    assert keyed.columns == ["province_key", "id"]


def test_grouped_rate_counts_null_as_not_met(spark):
    df = spark.createDataFrame([("x", 5), ("x", 0), ("x", -3), ("x", None)], "k string, d int")
    row = grouped_rate(df, ["k"], F.col("d") > 0).first()
    assert (row.flights, row.delayed, row.delay_rate) == (4, 1, 0.25)


def test_positive_counts_null_and_zero(spark):
    df = spark.createDataFrame([(None, 0), (None, 0)], "a int, b int")
    row = positive_counts(df, ["a", "b"]).first()
    assert (row.pos_a_count, row.pos_b_count) == (None, 0)
    empty = positive_counts(df.where("false"), ["a"]).first()
    assert empty.pos_a_count is None


def test_profile_compares_numbers_and_passes_over_nulls(spark):
    # As text, 100 would come before 20, and 8 after it.
    df = spark.createDataFrame([(8, None), (None, None), (100, 3), (20, None)], "minutes int, delay int")
    rows = {r.column_name: r for r in profile(df, ["minutes", "delay"]).collect()}
    minutes, delay = rows["minutes"], rows["delay"]
    assert (minutes["count"], minutes["min"], minutes["max"]) == (3, 8.0, 100.0)
    assert (delay["count"], delay["mean"], delay.stddev) == (1, 3.0, None)


def test_top_by_ranks_in_total_order(spark):
    df = spark.createDataFrame([("b", 3), ("a", 3), ("c", 1)], "k string, n int")
    got = [tuple(r) for r in top_by(df, [F.col("n").desc(), F.col("k")], 2, rank_name="rank").collect()]
    assert got == [("a", 3, 1), ("b", 3, 2)]


HOLIDAY_VARIANTS = [
    holidays.label_holidays_join,
    holidays.label_holidays_isin,
    holidays.label_holidays_udf,
    holidays.label_holidays_partitions,
    holidays.label_holidays_vectorized,
    holidays.label_holidays_expr,
]


def test_parameterized_udf_and_map_rows(spark):
    from zonewise.operators.udfs import map_rows, parameterized_udf

    cut = parameterized_udf(lambda s, start, length: s[start - 1:start - 1 + length], start=16, length=2)
    df = spark.createDataFrame([("prg-0000275-00101-0005",), ("short",), (None,)], "code string")
    assert [r[0] for r in df.select(cut("code")).collect()] == ["01", "", None]
    mapped = map_rows(df, lambda pdf: pdf.assign(n=pdf["code"].str.len().fillna(-1).astype("int64")), "code string, n long")
    assert sorted((r.code or "", r.n) for r in mapped.collect()) == [("", -1), ("prg-0000275-00101-0005", 22), ("short", 5)]


def test_flights_without_carrier_gives_one_reason_each(spark):
    import datetime as dt

    from zonewise.plans.flights import flights_without_carrier

    periods = carrier_periods(spark.createDataFrame(CARRIERS, "Code string, Description string"))
    flights = spark.createDataFrame(
        [("C1", dt.date(1990, 1, 1)), ("C2", dt.date(1998, 6, 1)), ("C2", dt.date(1998, 7, 1)),
         ("C9", dt.date(2000, 1, 1)), (None, dt.date(2000, 1, 1)), ("C3", None)],
        "UniqueCarrier string, Date date",
    )
    got = sorted((tuple(r) for r in flights_without_carrier(flights, periods).collect()), key=repr)
    assert got == sorted([("C2", 1998, "no period", 2), ("C9", 2000, "unknown code", 1),
                          (None, 2000, "no code", 1), ("C3", None, "no date", 1)], key=repr)


def test_latest_carrier_period_breaks_ties_by_description(spark):
    import datetime as dt

    from zonewise.plans.flights import CLEAN_FLIGHT_TYPES, master_flights_latest_carrier

    carriers = spark.createDataFrame(
        CARRIERS + [("C5", "Zeta Air (1990 - )"), ("C5", "Alpha Air (1990 - )")], "Code string, Description string"
    )
    airports = spark.createDataFrame([("AAA", "Somewhere, QA: Field")], "Code string, Description string")
    schema = ", ".join(f"{n} {t}" for n, t in CLEAN_FLIGHT_TYPES)
    base = {n: None for n, _ in CLEAN_FLIGHT_TYPES}
    rows = []
    for carrier, day in [("C1", dt.date(1997, 5, 1)), ("C5", dt.date(2000, 1, 1)), ("C2", dt.date(1998, 1, 1)),
                         ("C1", None), (None, dt.date(2000, 1, 1))]:
        rows.append(tuple({**base, "UniqueCarrier": carrier, "Origin": "AAA", "Date": day}[n] for n, _ in CLEAN_FLIGHT_TYPES))
    flights = spark.createDataFrame(rows, schema)
    out = master_flights_latest_carrier(flights, airports, carrier_periods(carriers))
    got = sorted(((r.UniqueCarrier, r.Description) for r in out.collect()), key=repr)
    assert got == sorted([("C1", "One Jet (1997 - )"), ("C5", "Alpha Air (1990 - )"), ("C2", None),
                          ("C1", None), (None, None)], key=repr)
    assert out.count() == 5


def test_table_diff_returns_surplus_copies_of_the_side_with_more(spark, monkeypatch):
    from zonewise.operators import compare

    monkeypatch.setattr(compare, "COPIES_AT_ONCE", 3)
    ports = [("BRU", 7)] * 8 + [("OST", None)]
    left = spark.createDataFrame(ports, "code string, gates int")
    right = spark.createDataFrame([(None, "OST"), (None, "OST"), (7, "BRU")], "gates int, code string")
    got = sorted(tuple(r) for r in table_diff(left, right).collect() if r.gates)
    assert got == [("BRU", 7, "left")] * 7
    assert table_diff(left, right).where("side = 'right'").count() == 1
    assert frames_equal(left, left.select("gates", "code").orderBy("code"))


@pytest.mark.parametrize("variant", HOLIDAY_VARIANTS, ids=[v.__name__ for v in HOLIDAY_VARIANTS])
def test_labellers_agree_in_every_year(spark, variant):
    holidays_and_others = [
        ("1600, 12, 25", True), ("1600, 12, 24", False), ("2008, 5, 1", True), ("2008, 5, 2", False),
        ("2300, 8, 15", True), ("2300, 8, 16", False), ("12008, 11, 11", True), ("12008, 11, 12", False),
        ("NULL, 1, 1", False),
    ]
    rows = [f"({i}, make_date({day}))" for i, (day, _) in enumerate(holidays_and_others)]
    days = spark.sql(f"SELECT * FROM VALUES {', '.join(rows)} AS t(i, day)")
    labelled = variant(days, "day")
    assert labelled.columns == ["i", "day", "is_belgian_holiday"]
    assert labelled.schema["is_belgian_holiday"].dataType == BooleanType()
    got = {r.i: r.is_belgian_holiday for r in labelled.drop("day").collect()}
    assert got == {i: label for i, (_, label) in enumerate(holidays_and_others)}


def test_given_calendar_labels_its_dates_once(spark):
    days = spark.createDataFrame([(dt.date(2022, 3, 4),), (dt.date(2022, 3, 5),)], "day date")
    closed = spark.createDataFrame([(dt.date(2022, 3, 5),), (dt.date(2022, 3, 5),), (None,)], "date date")
    got = sorted(tuple(r) for r in holidays.label_holidays_join(days, "day", closed).collect())
    assert got == [(dt.date(2022, 3, 4), False), (dt.date(2022, 3, 5), True)]


def test_period_that_ends_before_it_starts_overlaps_nothing(spark):
    rows = [("QX", "One (2000 - 1990)"), ("QX", "Two (1980 - )")]
    periods = carrier_periods(spark.createDataFrame(rows, "Code string, Description string"))
    assert carrier_period_overlaps(periods).isEmpty()


def test_cancelled_flights_use_no_aircraft_and_do_not_depart(spark):
    from zonewise.plans.flights import origin_hour_taxi_out, tail_number_utilisation

    flown = spark.createDataFrame(
        [("N1", dt.date(2007, 5, 2), 90, "AAA", 600, 12, 3, False), ("N1", dt.date(2007, 5, 9), None, "AAA", 610, None, None, True)],
        "TailNum string, Date date, AirTime int, Origin string, CRSDepTime int, TaxiOut int, DepDelay int, Cancelled boolean",
    )
    assert [tuple(r) for r in tail_number_utilisation(flown).collect()] == [("N1", dt.date(2007, 5, 1), 1, 90)]
    assert [tuple(r) for r in origin_hour_taxi_out(flown).collect()] == [("AAA", 10, 1, 12.0, 1)]
