"""Readers, writers and the catalog, on rows built here written to a fresh folder."""

import contextlib
import datetime as dt
import glob
import io
import os

import pytest
from pyspark.sql import functions as F

from zonewise.operators.compare import frames_equal
from zonewise.plans.flights import clean_flights
from zonewise.plans.zones import dated_clean_flights_job, run_flight_zones
from zonewise.queries.tables import read_input
from zonewise.sources.catalog import  table_catalog, zone_catalog
from zonewise.sources.schemas import RAW_LOOKUP_SCHEMA

# Made-up airport descriptions with commas, quotes, accents and a long value.
AIRPORTS = [
    ("AAA", "Zugor, QA: Field"),
    ("BBB", "L'Aéroport, QB: \"Grand\" Terminal"),
    ("CCC", "Long " + "x" * 2000),
    ("DDD", " padded "),
    ("EEE", None),
]


def airports(spark):
    return spark.createDataFrame(AIRPORTS, RAW_LOOKUP_SCHEMA)


def write_text(df, path, sep=",", compression=None):
    writer = (
        df.write.option("header", "true").option("sep", sep)
        .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
    )
    if compression:
        writer = writer.option("compression", compression)
    writer.option("escape", '"').csv(path)


def test_zone_run_is_repeatable(spark, tables_root, tmp_out):
    root = f"{tables_root}/sf0.001"
    catalog = zone_catalog(tmp_out)
    for name in ("raw_flights", "raw_airports", "raw_carriers"):
        write_text(read_input(spark, root, name), catalog.link(name).path)
    first = run_flight_zones(spark, tmp_out, catalog).collect()
    second = run_flight_zones(spark, tmp_out, catalog)
    assert second.count() == len(first) > 0
    assert "is_belgian_holiday" in second.columns
    assert sorted(os.listdir(tmp_out)) == ["business", "clean", "landing"]


def test_zone_run_command_line(spark, tables_root, tmp_out, capsys):
    from zonewise.plans.zones import main

    catalog = zone_catalog(tmp_out, "parquet")
    for name in ("raw_flights", "raw_airports", "raw_carriers"):
        read_input(spark, f"{tables_root}/sf0.001", name).write.parquet(catalog.link(name).path)
    assert main([tmp_out, "--landing-format", "parquet"]) == 0
    assert "master_flights rows:" in capsys.readouterr().out


def test_flights_of_several_dates_are_typed_once(spark, tables_root, tmp_out):
    some = read_input(spark, f"{tables_root}/sf0.001", "raw_flights").limit(50)
    # Flights that come twice, and made-up ones with nothing but a carrier.
    odd = some.select(*(F.when(F.lit(name == "UniqueCarrier"), F.col(name)).alias(name) for name in some.columns))
    some.union(some.limit(5)).union(odd).write.parquet(f"{tmp_out}/raw_flights.parquet")
    catalog = table_catalog(tmp_out, ["raw_flights"])
    first, second = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    executions = spark._jsparkSession.sharedState().statusStore()
    before = executions.executionsCount()
    dated_clean_flights_job(spark, catalog, f"{tmp_out}/dated", first, second, first)
    found = executions.executionsList()
    writes = [plan for i in range(before, found.size()) if "WriteFiles" in (plan := found.apply(i).physicalPlanDescription())]
    assert len(writes) == 3 and all("InMemoryTableScan" in plan for plan in writes)
    clean = clean_flights(catalog.read(spark, "raw_flights"))
    assert not clean.storageLevel.useDisk
    written = spark.read.parquet(f"{tmp_out}/dated")
    for date in (first, second):
        assert frames_equal(written.where(F.col("execution_date") == date).drop("execution_date"), clean, False)
