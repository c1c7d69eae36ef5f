"""Rows packed for a shuffle come back exactly, and only the packed column is shuffled."""

from zonewise.operators import packing
from zonewise.operators.compare import frames_equal, table_diff
from zonewise.operators.packing import distinct_rows, row_counts

# Made-up texts that hold the signs used for packing, beside empty ones and NULLs.
ROWS = [("a\x1fb", "c", 1), ("a", "b\x1fc", 1), ("\x1bn", None, 1), (None, "\x1bn", 1), ("\x1bs\x1be", "", 2), ("", "\x1bs\x1be", 2), ("", None, None)]
DDL = "`first.name` string, last string, n int"


def shuffle_keys(df, capsys):
    df.explain()
    return [line for line in capsys.readouterr().out.splitlines() if "Exchange hashpartitioning" in line]


def test_row_counts_are_exact(spark):
    df = spark.createDataFrame(ROWS * 2 + ROWS[:1], DDL)
    expected = {row: 3 if row == ROWS[0] else 2 for row in ROWS}
    counted = row_counts(df, "copies")
    assert counted.columns == ["first.name", "last", "n", "copies"]
    assert {tuple(row)[:3]: row["copies"] for row in counted.collect()} == expected
    assert sorted(map(tuple, distinct_rows(df).collect()), key=repr) == sorted(ROWS, key=repr)


def test_counted_rows_are_shuffled_as_one_text(spark, capsys):
    keys = shuffle_keys(row_counts(spark.createDataFrame(ROWS, DDL), "copies"), capsys)
    assert len(keys) == 1 and "last" not in keys[0]


def test_compared_rows_are_shuffled_as_one_text(spark, capsys):
    df = spark.createDataFrame([row[:2] for row in ROWS], "a string, last string")
    surplus = table_diff(df.union(df), df)
    keys = shuffle_keys(surplus, capsys)
    assert len(keys) == 1 and "last" not in keys[0]
    assert sorted((tuple(row) for row in surplus.collect()), key=repr) == sorted(((*row[:2], "left") for row in ROWS), key=repr)


def _shuffled_bytes(df):
    """Run ``df`` and return what its shuffles wrote."""
    plan = df._jdf.queryExecution().executedPlan()
    plan.execute().count()
    nodes, total = [plan], 0
    while nodes:
        node = nodes.pop()
        nodes += [node.children().apply(i) for i in range(node.children().size())]
        if node.nodeName() == "Exchange":
            total += node.metrics().apply("shuffleBytesWritten").value()
    return total


def test_spread_rows_are_compressed_on_their_way(spark):
    numbers = [f"smallint(xxhash64(id, {i}) % 100) AS n{i}" for i in range(20)]
    df = spark.range(0, 60_000, 1, 2).selectExpr("string(xxhash64(id) % 50) AS name", *numbers)
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        assert _shuffled_bytes(packing.spread_rows(df, 3)) < _shuffled_bytes(df.repartition(3)) / 2
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)


def test_spread_rows_keeps_all_rows_and_deals_them_evenly(spark, monkeypatch):
    monkeypatch.setattr(packing, "HELD_BYTES", 1)
    df = spark.range(0, 25_000, 1, 2).selectExpr("id AS `a.b`", "nullif(string(id % 7), '3') AS t", "array(id, NULL) AS l")
    out = packing.spread_rows(df, 3)
    assert out.schema == df.schema and frames_equal(out.toDF("a", "t", "l"), df.toDF("a", "t", "l"))
    sizes = [len(rows) for rows in out.rdd.glom().collect()]
    assert len(sizes) == 3 and max(sizes) - min(sizes) <= 4


def test_spread_rows_takes_intervals_of_months(spark):
    df = spark.range(6).selectExpr("id", "make_ym_interval(0, int(id)) AS months")
    assert packing.spread_rows(df, 3).selectExpr("string(months)").distinct().count() == 6
