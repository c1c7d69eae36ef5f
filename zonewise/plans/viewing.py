"""TV viewing jobs: qualifying series viewings and binge-watchers.

A binge-watcher saw the first episode of a season and the highest episode they
saw of it within a week. Season maxima are partial aggregates joined back on
the (customer, series, season) key, so shared demo boxes that appear in every
series are reduced before any shuffle and their join partitions are split by
adaptive skew handling instead of being buffered in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonewise.functions.calendars import is_belgian_holiday_col, is_weekend_col
from zonewise.functions.cleansing import normalize_string
from zonewise.functions.text import fixed_width_field
from zonewise.operators.joins import rows_at_group_max
from zonewise.operators.metrics import top_by
from zonewise.operators.udfs import parameterized_udf

SERIES_MEDIA_TYPE = "series-videos"
SERIES_SOURCES = ("box", "corder")
# Main genre of series viewings, and the sub-genre (soaps) left out.
SERIES_MAIN_GENRE = "13."
EXCLUDED_GENRE = "13.6"
FIRST_EPISODE = "0001"
SEASON_KEYS = ("customerNumber", "programSeriesName", "season")
SERIES_SESSION_COLUMNS = (
    "customerNumber", "sessionRecordStartTime", "programGenreLevel", "programSeriesName",
    "programSeasonEpisode", "date", "kijkmaand", "hoofdgenre", "season", "episode",
)
BINGE_COLUMNS = (
    "customerNumber", "programSeriesName", "first_sessionRecordStartTime", "first_date",
    "max_episode", "last_sessionRecordStartTime", "last_date", "days_spread",
)


def series_sessions(
    sessions: DataFrame,
    year: int = 2018,
    months: Sequence[int] = (1, 2, 3, 4, 5, 6),
    sources: Sequence[str] = SERIES_SOURCES,
    cut=fixed_width_field,
) -> DataFrame:
    """Qualifying series viewings of ``year`` with their derived fields.

    Keeps series videos watched for at least 60 seconds on a box or recorder,
    delivered in ``year`` (load columns), viewed in one of ``months`` (by the
    timestamp) and of main genre ``13.`` except ``13.6``. Comparisons are exact.
    Derives the day (``yyyy-MM-dd`` of the wall-clock timestamp), the view month,
    the main genre, and season and episode cut from the fixed-width episode code.
    The tests on load columns, media type, source and genre prefix reach the
    Parquet scan as pushed filters. ``cut(column, start, length)`` extracts the
    fixed-width fields; the default is the native ``substring``.
    """
    view_months = [f"{m:02d}" for m in months]
    kept = sessions.where(
        (F.col("year") == year)
        & (F.col("month") >= 1)
        & (F.col("mediaType") == SERIES_MEDIA_TYPE)
        & (F.col("reach60Srd") == 1)
        & F.col("source").isin(*sources)
        & F.col("programGenreLevel").startswith(SERIES_MAIN_GENRE)
        & (F.col("programGenreLevel") != EXCLUDED_GENRE)
    )
    day = F.date_format("sessionRecordStartTime", "yyyy-MM-dd")
    derived = kept.select(
        "customerNumber", "sessionRecordStartTime", "programGenreLevel", "programSeriesName",
        "programSeasonEpisode", day.alias("date"),
    ).withColumns(
        {
            "kijkmaand": cut("date", 6, 2),
            "hoofdgenre": cut("programGenreLevel", 1, 3),
            "season": cut("programSeasonEpisode", 16, 2),
            "episode": cut("programSeasonEpisode", 19, 4),
        }
    )
    return derived.where(F.col("kijkmaand").isin(*view_months)).select(*SERIES_SESSION_COLUMNS)


def python_cut(column: str, start: int, length: int):
    """The fixed-width cut as a Python user function built from its parameters
    (Arrow-batched); same result as the native ``substring``, NULL for NULL."""
    # A nested function travels with the task by value, so executors need not
    # import this package.
    def cut(text: str, start: int, length: int) -> str:
        return text[start - 1:start - 1 + length]

    return parameterized_udf(cut, start=start, length=length)(F.col(column))


def _with_keys(series: DataFrame) -> DataFrame:
    cond = F.lit(True)
    for k in SEASON_KEYS:
        cond = cond & F.col(k).isNotNull()
    return series.where(cond)


def max_episode_per_season(series: DataFrame) -> DataFrame:
    """Highest episode (as text) each customer saw per series and season."""
    return series.groupBy(*SEASON_KEYS).agg(F.max("episode").alias("max_episode"))


def latest_episode_sessions(series: DataFrame) -> DataFrame:
    """Viewings of the highest episode seen per customer, series and season; ties kept."""
    return rows_at_group_max(_with_keys(series), SEASON_KEYS, "episode").select(*SERIES_SESSION_COLUMNS)


def binge_watchers(series: DataFrame, max_days: int = 7, keep_season: bool = False) -> DataFrame:
    """Pairs of a first-episode viewing and a viewing of the season's highest episode seen.

    Every episode-0001 row pairs with every row at the group's highest episode;
    ``days_spread`` counts calendar days from the first to the last viewing
    (negative when the last came earlier) and pairs up to ``max_days`` are kept.
    A season seen only at episode 1 pairs its rows with themselves. With
    ``keep_season`` the season key is kept as a last column.
    """
    keyed = _with_keys(series)
    last = rows_at_group_max(keyed, SEASON_KEYS, "episode", max_name="max_episode").select(
        *SEASON_KEYS, "max_episode",
        F.col("sessionRecordStartTime").alias("last_sessionRecordStartTime"),
        F.col("date").alias("last_date"),
    )
    first = keyed.where(F.col("episode") == FIRST_EPISODE).select(
        *SEASON_KEYS,
        F.col("sessionRecordStartTime").alias("first_sessionRecordStartTime"),
        F.col("date").alias("first_date"),
    )
    pairs = first.join(last, list(SEASON_KEYS), "inner")
    spread = F.datediff(F.to_date("last_date"), F.to_date("first_date"))
    out = pairs.withColumn("days_spread", spread).where(F.col("days_spread") <= max_days)
    return out.select(*BINGE_COLUMNS, "season") if keep_season else out.select(*BINGE_COLUMNS)


def binge_seasons(series: DataFrame, max_days: int = 7) -> DataFrame:
    """The customers, series and seasons for which :func:`binge_watchers` has a pair, without making any.

    The closest pair is the latest viewing of the first episode with the earliest
    of the highest, so two aggregates tell whether one is close enough.
    """
    days = F.unix_date(F.to_date("date"))
    seasons = _with_keys(series).where(F.col("episode").isNotNull()).groupBy(*SEASON_KEYS).agg(
        F.max(F.when(F.col("episode") == FIRST_EPISODE, days)).alias("first"),
        F.max(F.struct("episode", (-days).alias("before"))).alias("last"),
    )
    return seasons.where(-F.col("last.before") - F.col("first") <= max_days).select(*SEASON_KEYS)


def binge_share_by_series(series: DataFrame, binges: DataFrame) -> DataFrame:
    """Per series: distinct viewers, distinct binge-watchers among them, and the share.

    ``binges`` has the customers and series of binge-watchers, repeated or not.
    """
    viewers = series.select("programSeriesName", "customerNumber").distinct()
    bingers = binges.select("programSeriesName", "customerNumber").distinct().withColumn("__binge", F.lit(1))
    joined = viewers.join(bingers, ["programSeriesName", "customerNumber"], "left")
    return (
        joined.groupBy("programSeriesName")
        .agg(F.count(F.lit(1)).alias("viewers"), F.count("__binge").alias("binge_viewers"))
        .withColumn("binge_share", F.col("binge_viewers") / F.col("viewers"))
    )


def distinct_sessions_per_series(sessions: DataFrame) -> DataFrame:
    """Distinct session records per series (rows equal in every column count once)."""
    return sessions.distinct().groupBy("programSeriesName").agg(F.count(F.lit(1)).alias("sessions"))


def earliest_sessions(sessions: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` records by start time, then customer, then the other columns."""
    rest = [c for c in sessions.columns if c not in ("sessionRecordStartTime", "customerNumber")]
    order = [F.col(c).asc_nulls_first() for c in ["sessionRecordStartTime", "customerNumber", *rest]]
    return top_by(sessions, order, n, rank_name="rank")


def late_session_rows(sessions: DataFrame) -> DataFrame:
    """Records delivered in another load month than they started, with the lag in months."""
    started = F.year("sessionRecordStartTime") * 12 + F.month("sessionRecordStartTime")
    lag = (F.col("year") * 12 + F.col("month")) - started
    return sessions.withColumn("lag_months", lag.cast("int")).where(F.col("lag_months") != 0)


def sessions_holiday_label(sessions: DataFrame) -> DataFrame:
    """Daily sessions and distinct viewers, flagged as weekend and Belgian holiday."""
    daily = sessions.groupBy(F.to_date("sessionRecordStartTime").alias("day")).agg(
        F.count(F.lit(1)).alias("sessions"), F.countDistinct("customerNumber").alias("viewers")
    )
    return daily.withColumns(
        {"is_weekend": is_weekend_col("day"), "is_belgian_holiday": is_belgian_holiday_col("day")}
    )


def approx_distinct_viewers(sessions: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct customers per series from mergeable HyperLogLog++ sketches.

    ``rsd`` is the relative standard deviation of the estimate; at 0.01 an
    error of 5% is five standard deviations away.
    """
    return (
        sessions.where(F.col("mediaType") == SERIES_MEDIA_TYPE)
        .groupBy("programSeriesName")
        .agg(F.approx_count_distinct("customerNumber", rsd).cast("double").alias("viewers_estimate"))
    )


def customer_provinces(contracts: DataFrame, provinces: DataFrame) -> DataFrame:
    """``__customer`` and ``province_name`` for customers whose contracts name a known province;
    the smallest matching name wins."""
    names = provinces.select(F.lower("province_name").alias("__name_norm"), "province_name")
    located = contracts.select(
        F.col("Customer_ID").try_cast("bigint").alias("__customer"), normalize_string("Province").alias("__prov_norm")
    )
    return (
        located.join(names, located["__prov_norm"] == names["__name_norm"], "inner")
        .groupBy("__customer")
        .agg(F.min("province_name").alias("province_name"))
    )


def viewing_by_province(sessions: DataFrame, contracts: DataFrame, provinces: DataFrame) -> DataFrame:
    """Sessions and distinct viewers per canonical province.

    Sessions are first reduced to one row per customer (partial aggregation
    absorbs demo boxes that own a large share of rows); only those counts are
    joined to each customer's province, chosen as the smallest matching name.
    """
    per_customer = sessions.groupBy("customerNumber").agg(F.count(F.lit(1)).alias("sessions"))
    customer_province = customer_provinces(contracts, provinces)
    joined = per_customer.join(
        customer_province, per_customer["customerNumber"] == customer_province["__customer"], "left"
    )
    return joined.groupBy("province_name").agg(
        # One row per customer after the pre-aggregate, so rows are distinct viewers.
        F.sum("sessions").alias("sessions"), F.count(F.lit(1)).alias("viewers")
    )


# Episode codes that count towards season completion: four digits.
NUMBERED_EPISODE = r"^[0-9]{4}$"


def season_completion(series: DataFrame) -> DataFrame:
    """Per series: seasons started by a customer and those seen without a gap.

    Only episodes from 1 up count. A (customer, series, season) is completed when every episode from
    0001 up to the highest numbered episode the customer saw was viewed at
    least once. Episodes are de-duplicated per season first (a partial
    aggregate), then counted per season and per series.
    """
    numbered = _with_keys(series).where(F.col("episode").rlike(NUMBERED_EPISODE))
    episodes = numbered.select(*SEASON_KEYS, F.col("episode").cast("int").alias("ep")).where("ep >= 1").distinct()
    seasons = episodes.groupBy(*SEASON_KEYS).agg(F.count(F.lit(1)).alias("seen"), F.max("ep").alias("highest"))
    return (
        seasons.groupBy("programSeriesName")
        .agg(
            F.count(F.lit(1)).alias("seasons"),
            F.count_if(F.col("seen") == F.col("highest")).alias("completed"),
        )
        .withColumn("completion_share", F.col("completed") / F.col("seasons"))
    )
