"""Physical plans: the shapes the jobs rely on at scale."""

from zonewise.queries import flights, viewing


import contextlib
import io


def formatted(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_master_table_uses_hash_joins_not_nested_loops(spark, tables_root):
    text = formatted(flights.master_flights(spark, f"{tables_root}/sf0.001"))
    assert "NestedLoop" not in text and "Cartesian" not in text
    assert text.count("BroadcastHashJoin") >= 3
    assert "Python" not in text


def test_holiday_master_table_stays_in_the_jvm(spark, tables_root):
    text = formatted(flights.master_flights_holidays(spark, f"{tables_root}/sf0.001"))
    assert "Python" not in text and "NestedLoop" not in text


def test_series_filters_reach_the_scan_and_prune_columns(spark, tables_root):
    text = formatted(viewing.series_sessions(spark, f"{tables_root}/sf0.001"))
    assert "PushedFilters" in text
    for pushed in ("EqualTo(year,2018)", "EqualTo(mediaType,series-videos)", "StringStartsWith(programGenreLevel,13.)"):
        assert pushed in text


def test_report_reads_only_needed_columns(spark, tables_root):
    text = formatted(flights.cancellation_reasons(spark, f"{tables_root}/sf0.001"))
    read_schema = [line for line in text.splitlines() if "ReadSchema" in line][0]
    assert "Cancelled" in read_schema and "CancellationCode" in read_schema
    assert "DepDelay" not in read_schema and "TailNum" not in read_schema


def test_hot_keys_meet_partial_aggregation_before_the_shuffle(spark, tables_root):
    root = f"{tables_root}/sf0.001"
    binge = formatted(viewing.binge_watchers(spark, root))
    assert "partial_max(episode" in binge
    by_province = formatted(viewing.viewing_by_province(spark, root))
    assert "partial_count(1" in by_province


def test_cleansing_is_one_stage_without_shuffle_or_python(spark, tables_root):
    text = formatted(flights.clean_flights(spark, f"{tables_root}/sf0.001"))
    assert "Exchange" not in text
    assert "Python" not in text


def test_reports_look_up_no_airports(spark, tables_root):
    root = f"{tables_root}/sf0.001"
    for report in (flights.delay_rate_by_weekday, flights.carrier_punctuality, flights.delay_by_holiday):
        assert "raw_airports" not in formatted(report(spark, root))


def test_route_shares_read_the_flights_once(spark, tables_root):
    text = formatted(flights.carrier_route_share(spark, f"{tables_root}/sf0.001"))
    assert text.count("Location: ") == 1
