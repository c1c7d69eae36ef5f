"""Laws checked on generated inputs (each example is one small DataFrame)."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from zonewise.functions.cleansing import normalize_string
from zonewise.functions.geo import great_circle_km
from zonewise.operators import holidays
from zonewise.operators.compare import frames_equal, table_diff
from zonewise.operators.joins import lookup_join

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

padded_text = st.lists(
    st.builds(lambda pre, core, post: pre + core + post,
              st.sampled_from(["", " ", "\t", "\n", " \r\n"]),
              st.text(alphabet="aBcÉ- '", max_size=8),
              st.sampled_from(["", " ", "\t", "\n"])),
    min_size=1, max_size=20,
)


@SETTINGS
@given(padded_text)
def test_normalize_is_idempotent_and_merges_case_and_padding(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    once = [r[0] for r in df.select(normalize_string("v")).collect()]
    twice = [r[0] for r in df.select(normalize_string(normalize_string("v"))).collect()]
    assert once == twice
    assert once == [v.strip(" \t\r\n").lower() for v in values]


coordinates = st.lists(
    st.tuples(st.floats(-90, 90), st.floats(-180, 180), st.floats(-90, 90), st.floats(-180, 180)),
    min_size=1, max_size=20,
)


@SETTINGS
@given(coordinates)
def test_distance_is_symmetric_bounded_and_zero_on_identical_points(spark, rows):
    df = spark.createDataFrame(rows, "a double, b double, c double, d double")
    out = df.select(
        great_circle_km("a", "b", "c", "d").alias("x"),
        great_circle_km("c", "d", "a", "b").alias("y"),
        great_circle_km("a", "b", "a", "b").alias("z"),
    ).collect()
    for r in out:
        assert abs(r.x - r.y) < 1e-6
        assert 0 <= r.x <= 6371 * 3.14159266
        assert r.z == 0


rows_strategy = st.lists(
    st.tuples(st.one_of(st.none(), st.integers(0, 3)), st.one_of(st.none(), st.sampled_from(["a", "b"]))),
    max_size=15,
)


@SETTINGS
@given(rows_strategy, rows_strategy, st.randoms())
def test_table_diff_is_order_free_and_exact(spark, left_rows, extra_rows, rnd):
    left = spark.createDataFrame(left_rows, "n int, s string")
    shuffled = list(left_rows)
    rnd.shuffle(shuffled)
    right = spark.createDataFrame([(s, n) for n, s in shuffled], "s string, n int")
    assert frames_equal(left, right)
    more = spark.createDataFrame(left_rows + extra_rows, "n int, s string")
    diff = sorted(((r.n, r.s, r.side) for r in table_diff(left, more).collect()), key=repr)
    assert diff == sorted(((n, s, "right") for n, s in extra_rows), key=repr)


@SETTINGS
@given(st.lists(st.sampled_from(["A1", "A2", "A3", "ZZ", None]), max_size=30))
def test_lookup_join_keeps_row_count(spark, codes):
    facts = spark.createDataFrame([(c, i) for i, c in enumerate(codes)], "code string, i int")
    dim = spark.createDataFrame([("A1", "one"), ("A2", "two"), ("A3", "three")], "Code string, Description string")
    out = lookup_join(facts, dim, "code", "Code", {"Description": "name"})
    assert out.count() == len(codes)
    assert out.where(F.col("name").isNull()).count() == sum(c not in ("A1", "A2", "A3") for c in codes)


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.dates(dt.date(1583, 1, 1), dt.date(9999, 12, 31))), min_size=1, max_size=25))
def test_holiday_labellers_agree(spark, days):
    df = spark.createDataFrame([(d, i) for i, d in enumerate(days)], "day date, i int")
    results = []
    for label in (holidays.label_holidays_join, holidays.label_holidays_isin, holidays.label_holidays_expr,
                  holidays.label_holidays_vectorized, holidays.label_holidays_udf, holidays.label_holidays_partitions):
        results.append(sorted((r.i, r.is_belgian_holiday) for r in label(df, "day").collect()))
    assert all(r == results[0] for r in results)
    assert len(results[0]) == len(days)

