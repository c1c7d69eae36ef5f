"""Every query with a reference statement returns the same bag of rows as DuckDB."""

import pytest

from zonewise.queries import flights, flights_sql, viewing


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_delay_quantiles_within_rank_tolerance(spark, tables_root, folder):
    import duckdb

    root = f"{tables_root}/{folder}"
    got = {r.UniqueCarrier: r for r in flights.approx_delay_quantiles(spark, root).collect()}
    con = duckdb.connect()
    clean = f"WITH clean AS ({flights_sql.CLEAN_FLIGHTS_SQL.replace('FROM raw_flights', f'FROM read_parquet(\'{root}/raw_flights.parquet\')')})"
    delays = con.execute(
        clean + " SELECT UniqueCarrier, list(ArrDelay ORDER BY ArrDelay) FROM clean WHERE ArrDelay IS NOT NULL GROUP BY 1"
    ).fetchall()
    assert set(got) == {carrier for carrier, _ in delays}
    for carrier, values in delays:
        n = len(values)
        row = got[carrier]
        assert row.flights == n
        for value, q in ((row.median_arr_delay, 0.5), (row.p90_arr_delay, 0.9)):
            # 1-based ranks holding this value must come within 1% of n of the target rank.
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_distinct_viewers_within_five_percent(spark, tables_root, folder):
    import duckdb

    root = f"{tables_root}/{folder}"
    exact = dict(duckdb.connect().execute(
        f"SELECT programSeriesName, count(DISTINCT customerNumber) FROM read_parquet('{root}/tv_sessions.parquet') "
        "WHERE mediaType = 'series-videos' GROUP BY 1"
    ).fetchall())
    got = {r.programSeriesName: r.viewers_estimate for r in viewing.approx_distinct_viewers(spark, root).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
