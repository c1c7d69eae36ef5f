"""TV viewing queries over a folder of input tables (see :mod:`zonewise.queries`)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from zonewise.plans import audience, retention
from zonewise.plans import viewing as plan
from zonewise.queries.tables import read_input
from zonewise.session import work_path


def tv_sessions(spark: SparkSession, root: str) -> DataFrame:
    return read_input(spark, root, "tv_sessions")


def series_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Qualifying series viewings of 2018's first half with derived day, month, genre, season, episode."""
    return plan.series_sessions(tv_sessions(spark, root))


def series_sessions_udf(spark: SparkSession, root: str) -> DataFrame:
    """``series_sessions`` with the fixed-width fields cut by a parameterized Python function."""
    return plan.series_sessions(tv_sessions(spark, root), cut=plan.python_cut)


def binge_watchers(spark: SparkSession, root: str) -> DataFrame:
    return plan.binge_watchers(series_sessions(spark, root))


def latest_episode_sessions(spark: SparkSession, root: str) -> DataFrame:
    return plan.latest_episode_sessions(series_sessions(spark, root))


def max_episode_per_season(spark: SparkSession, root: str) -> DataFrame:
    return plan.max_episode_per_season(series_sessions(spark, root))


def binge_share_by_series(spark: SparkSession, root: str) -> DataFrame:
    series = series_sessions(spark, root)
    return plan.binge_share_by_series(series, plan.binge_seasons(series))


def distinct_sessions_per_series(spark: SparkSession, root: str) -> DataFrame:
    return plan.distinct_sessions_per_series(tv_sessions(spark, root))


def earliest_sessions(spark: SparkSession, root: str) -> DataFrame:
    return plan.earliest_sessions(tv_sessions(spark, root), 20)


def late_session_rows(spark: SparkSession, root: str) -> DataFrame:
    return plan.late_session_rows(tv_sessions(spark, root))


def sessions_holiday_label(spark: SparkSession, root: str) -> DataFrame:
    return plan.sessions_holiday_label(tv_sessions(spark, root))


def approx_distinct_viewers(spark: SparkSession, root: str) -> DataFrame:
    return plan.approx_distinct_viewers(tv_sessions(spark, root))


def viewing_by_province(spark: SparkSession, root: str) -> DataFrame:
    return plan.viewing_by_province(
        tv_sessions(spark, root), read_input(spark, root, "customer_contracts"), read_input(spark, root, "provinces")
    )


def season_completion(spark: SparkSession, root: str) -> DataFrame:
    return plan.season_completion(series_sessions(spark, root))


def series_viewed_together(spark: SparkSession, root: str) -> DataFrame:
    return audience.series_viewed_together(tv_sessions(spark, root))


def incremental_series_audience(spark: SparkSession, root: str) -> DataFrame:
    """Monthly figures per series, loaded year by year, with the second year delivered again at the end."""
    sessions, store = tv_sessions(spark, root), work_path(spark, "series-audience")
    for delivered in ("year = 2017", "year = 2018", "year NOT IN (2017, 2018)", "year = 2018"):
        audience.load_series_audience(spark, sessions.where(delivered), store)
    return audience.read_series_audience(spark, store)


def viewer_retention(spark: SparkSession, root: str) -> DataFrame:
    return retention.viewer_retention(tv_sessions(spark, root))
