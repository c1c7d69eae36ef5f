"""Queries that write a dataset and return it as read back.

They show the layouts the writers produce (partitioned by year and month,
spread over a fixed number of files, or a catalog dataset replaced in place).
Output goes under the session's shared work folder (``spark.checkpoint.dir``,
else the table warehouse; see ``zonewise.session.shared_dir``), in a fresh
location per run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from zonewise.plans.flights import carrier_periods
from zonewise.queries.flights import clean_flights
from zonewise.plans.zones import dated_clean_flights_job
from zonewise.queries.tables import INPUT_TABLES, read_input
from zonewise.session import work_path
from zonewise.sources.catalog import table_catalog, zone_catalog
from zonewise.sources.files import partitioned_sink as write_partitioned
from zonewise.sources.files import repartitioned_sink as write_repartitioned
from zonewise.sources.files import with_time_partitions


def partitioned_sink(spark: SparkSession, root: str) -> DataFrame:
    """Clean flights written with one directory per year and month of Date, read back."""
    path = work_path(spark, "flights-by-month")
    write_partitioned(with_time_partitions(clean_flights(spark, root), "Date"), path, ["year", "month"])
    return spark.read.parquet(path)


def repartitioned_sink(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    """Clean flights written as exactly ``n`` Parquet files, read back."""
    path = work_path(spark, "flights-in-files")
    write_repartitioned(clean_flights(spark, root), path, n)
    return spark.read.parquet(path)


def catalog_write(spark: SparkSession, root: str) -> DataFrame:
    """Carrier periods saved twice under the name ``clean_carriers``; the second write
    replaces the first, so reading the name back gives each row once."""
    catalog = zone_catalog(work_path(spark, "zones"))
    periods = carrier_periods(read_input(spark, root, "raw_carriers"))
    catalog.write(periods, "clean_carriers")
    catalog.write(periods, "clean_carriers")
    return catalog.read(spark, "clean_carriers")


def flights_dated_snapshot(spark: SparkSession, root: str, dates=("2024-01-01", "2024-01-02", "2024-01-01")) -> DataFrame:
    """Clean flights written once per execution date in ``dates``, in order, read back.

    A rerun for a date already written replaces only that date's partition, so
    the result holds the clean flights once per distinct date.
    """
    path = work_path(spark, "dated-flights")
    catalog = table_catalog(root, INPUT_TABLES)
    dated_clean_flights_job(spark, catalog, path, *map(dt.date.fromisoformat, dates))
    return spark.read.parquet(path)
