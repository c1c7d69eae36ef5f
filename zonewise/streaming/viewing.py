"""Series viewings and binge-watchers kept up to date from session files.

One stream filters sessions and appends the qualifying viewings to a Parquet
table, another appends the pairs of every season that new viewings change.
Spark's file sink commits each batch once, so a restart neither loses nor
repeats rows, and readers see only whole batches.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from zonewise.operators.joins import rows_at_group_max
from zonewise.plans.viewing import BINGE_COLUMNS, FIRST_EPISODE, SEASON_KEYS, binge_watchers, series_sessions
from zonewise.sources.schemas import TV_SESSIONS_DDL


def sessions_stream(spark: SparkSession, landing: str, fmt: str = "parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """New session files under ``landing`` as a stream with the declared schema."""
    reader = spark.readStream.schema(TV_SESSIONS_DDL).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(landing)


def series_sessions_stream(spark: SparkSession, landing: str, fmt: str = "parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    return series_sessions(sessions_stream(spark, landing, fmt, max_files_per_trigger))


def start_append(rows: DataFrame, sink: str, checkpoint: str, available_now: bool, interval: str) -> StreamingQuery:
    """Append the rows of a stream to the Parquet table at ``sink``, until all has been read or every ``interval``."""
    writer = rows.writeStream.format("parquet").outputMode("append").option("path", sink).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)).start()


def start_series_sessions_stream(
    spark: SparkSession,
    landing: str,
    sink: str,
    checkpoint: str,
    fmt: str = "parquet",
    available_now: bool = True,
    interval: str = "1 minute",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append the series viewings of every new session file to the Parquet table at ``sink``."""
    viewings = series_sessions_stream(spark, landing, fmt, max_files_per_trigger)
    return start_append(viewings, sink, checkpoint, available_now, interval)


SEASON_VIEWINGS_DDL = "version int, max_episode string, firsts array<string>, lasts array<string>"


def changed_seasons(series: DataFrame) -> DataFrame:
    """Each batch's seasons with new first or highest episodes: all viewings of both, and a rising version.

    Spark keeps these viewings by customer, series and season, so no earlier
    viewing is read again. When a higher episode arrives, however late, its
    viewings take the place of those of the episode that was highest before.
    """
    # A nested function travels with the task by value, so executors need not
    # import this package.
    keys, first = list(SEASON_KEYS), FIRST_EPISODE

    def revise(key: tuple, frames: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        version, highest, firsts, lasts = state.get if state.exists else (0, None, [], [])
        firsts, lasts, changed = list(firsts), list(lasts), False
        for frame in frames:
            for episode, time in zip(frame["episode"], frame["time"]):
                if episode == first:
                    firsts.append(time)
                if highest is None or episode > highest:
                    highest, lasts = episode, []
                if episode == highest:
                    lasts.append(time)
                changed |= episode in (first, highest)
        if changed:
            state.update((version + 1, highest, firsts, lasts))
            values = [*key, version + 1, highest, firsts, lasts]
            yield pd.DataFrame({name: [value] for name, value in zip([*keys, "version", "max_episode", "firsts", "lasts"], values)})

    known = series.dropna(subset=[*SEASON_KEYS, "episode"])
    viewings = known.select(*SEASON_KEYS, "episode", F.col("sessionRecordStartTime").cast("string").alias("time"))
    keyed = ", ".join(f"{name} {viewings.schema[name].dataType.simpleString()}" for name in SEASON_KEYS)
    return viewings.groupBy(*SEASON_KEYS).applyInPandasWithState(
        revise, f"{keyed}, {SEASON_VIEWINGS_DDL}", SEASON_VIEWINGS_DDL, "append", "NoTimeout"
    )


def season_pairs(seasons: DataFrame, max_days: int) -> DataFrame:
    """The binge-watching pairs of each season and version; one row without times where there is none."""

    def pair(first, last):
        start, end = first.cast("timestamp_ntz"), last.cast("timestamp_ntz")
        return F.struct(
            start.alias("first_sessionRecordStartTime"), F.date_format(start, "yyyy-MM-dd").alias("first_date"),
            end.alias("last_sessionRecordStartTime"), F.date_format(end, "yyyy-MM-dd").alias("last_date"),
            F.datediff(end, start).alias("days_spread"),
        )

    pairs = F.flatten(F.transform("firsts", lambda first: F.transform("lasts", lambda last: pair(first, last))))
    close = F.filter(pairs, lambda found: found["days_spread"] <= max_days)
    return seasons.select(*SEASON_KEYS, "version", "max_episode", F.inline_outer(close))


def start_binge_watchers_stream(
    spark: SparkSession,
    landing: str,
    sink: str,
    checkpoint: str,
    max_days: int = 7,
    fmt: str = "parquet",
    available_now: bool = True,
    interval: str = "1 minute",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append the pairs of every season that new session files change to the Parquet table at ``sink``."""
    seasons = changed_seasons(series_sessions_stream(spark, landing, fmt, max_files_per_trigger))
    return start_append(season_pairs(seasons, max_days), sink, checkpoint, available_now, interval)


def read_binge_watchers(spark: SparkSession, sink: str) -> DataFrame:
    """The binge-watchers that the stream has committed to ``sink``: each season's newest version.

    Earlier versions are pairs that a later viewing added to or made wrong.
    """
    pairs = binge_watchers(series_sessions(spark.createDataFrame([], TV_SESSIONS_DDL)), keep_season=True)
    stored = spark.read.schema(pairs.withColumn("version", F.lit(0)).schema).parquet(sink)
    newest = rows_at_group_max(stored, SEASON_KEYS, "version")
    return newest.where(F.col("days_spread").isNotNull()).select(*BINGE_COLUMNS)
