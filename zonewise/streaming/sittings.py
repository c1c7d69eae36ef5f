"""Viewings that follow each other closely, joined into sittings as session files arrive."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from zonewise.operators.joins import rows_at_group_max
from zonewise.streaming.viewing import sessions_stream, start_append

# Only start times are recorded, so the gap has to span an episode.
SITTING_GAP = dt.timedelta(minutes=90)

# Customers are dealt to so many groups, and a day's viewings of one group are worked on together.
CUSTOMER_GROUPS = 8

PARTS_DDL = "customerNumber bigint, day int, version int, first bigint, last bigint, viewings bigint, series array<string>"
DAY_DDL = "version int, viewings binary"


def sitting_parts(sessions: DataFrame, gap: dt.timedelta = SITTING_GAP, groups: int = CUSTOMER_GROUPS) -> DataFrame:
    """The sittings within each customer's day, again with a higher version whenever a batch adds to that day.

    Spark keeps one state for each day and group of customers: most customers have
    one or two viewings a day, so a state for each would cost far more than the
    viewings in it. A box with very many viewings is spread over its days. Rows
    equal in all columns count once. Times are microseconds since 1970. A running
    stream must keep its number of ``groups``.
    """
    columns = StructType.fromDDL(PARTS_DDL).names
    micros = gap // dt.timedelta(microseconds=1)

    # A nested function travels with the task by value, so executors need not
    # import this package.
    def revise(key: tuple, frames: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        version, stored = state.get if state.exists else (0, None)
        added = pd.concat(list(frames))[["record", "customerNumber", "time", "series"]].drop_duplicates("record")
        viewings = added
        if stored is not None:
            known = pa.ipc.open_stream(stored).read_pandas()
            added = added[~added["record"].isin(known["record"])]
            viewings = pd.concat([known, added])
        if added.empty:
            return
        table, packed = pa.Table.from_pandas(viewings, preserve_index=False), pa.BufferOutputStream()
        with pa.ipc.new_stream(packed, table.schema) as writer:
            writer.write_table(table)
        state.update((version + 1, packed.getvalue().to_pybytes()))
        changed = viewings[viewings["customerNumber"].isin(added["customerNumber"])].sort_values(["customerNumber", "time"])
        customers, times, names = (changed[name].to_numpy() for name in ("customerNumber", "time", "series"))
        apart = (customers[1:] != customers[:-1]) | (times[1:] - times[:-1] >= micros)
        starts = np.flatnonzero(np.append(True, apart))
        ends = np.append(starts[1:], len(times))
        series = [[name for name in set(names[start:end]) if name is not None] for start, end in zip(starts, ends)]
        parts = (customers[starts], key[0], version + 1, times[starts], times[ends - 1], ends - starts, series)
        yield pd.DataFrame(dict(zip(columns, parts)))

    started = F.expr("timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', sessionRecordStartTime)")
    # Hashing passes over NULLs, so which values are NULL is hashed as well.
    record = F.xxhash64(*sessions.columns, *(F.col(name).isNull() for name in sessions.columns))
    known = sessions.where(F.col("customerNumber").isNotNull() & F.col("sessionRecordStartTime").isNotNull()).select(
        F.unix_date(F.to_date("sessionRecordStartTime")).alias("day"), F.pmod(F.xxhash64("customerNumber"), F.lit(groups)).alias("customers"),
        "customerNumber", record.alias("record"), started.alias("time"), F.col("programSeriesName").alias("series"),
    )
    return known.groupBy("day", "customers").applyInPandasWithState(revise, PARTS_DDL, DAY_DDL, "append", "NoTimeout")


def start_viewing_sittings_stream(
    spark: SparkSession,
    landing: str,
    sink: str,
    checkpoint: str,
    gap: dt.timedelta = SITTING_GAP,
    fmt: str = "parquet",
    available_now: bool = True,
    interval: str = "1 minute",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append the sittings of every customer's day that new session files change to the Parquet table at ``sink``."""
    parts = sitting_parts(sessions_stream(spark, landing, fmt, max_files_per_trigger), gap)
    return start_append(parts, sink, checkpoint, available_now, interval)


def read_viewing_sittings(spark: SparkSession, sink: str, gap: dt.timedelta = SITTING_GAP) -> DataFrame:
    """``customerNumber``, ``sitting_start``, ``sitting_end``, ``viewings`` and distinct ``series`` of each sitting so far.

    A viewing belongs to the sitting before it if it starts less than ``gap``
    later. Each day's newest version counts, and sittings that go on past midnight
    are joined here. So a late viewing may turn two sittings into one.
    """
    stored = spark.read.schema(PARTS_DDL).parquet(sink)
    newest = rows_at_group_max(stored, ["customerNumber", "day"], "version")
    in_order = Window.partitionBy("customerNumber").orderBy("first")
    apart = F.col("first") - F.lag("last").over(in_order) >= gap // dt.timedelta(microseconds=1)
    numbered = newest.withColumn("apart", F.coalesce(apart, F.lit(True))).withColumn("sitting", F.count_if("apart").over(in_order))
    sittings = numbered.groupBy("customerNumber", "sitting").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("viewings").alias("viewings"),
        F.size(F.array_distinct(F.flatten(F.collect_list("series")))).cast("long").alias("series"),
    )
    times = {name: F.expr(f"timestampadd(MICROSECOND, {at}, TIMESTAMP_NTZ'1970-01-01 00:00:00')") for name, at in (("sitting_start", "first"), ("sitting_end", "last"))}
    return sittings.select("customerNumber", *(time.alias(name) for name, time in times.items()), "viewings", "series")
