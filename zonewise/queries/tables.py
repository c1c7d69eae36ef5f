"""The input tables a query reads, by name, from one root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from zonewise.sources.catalog import table_catalog

INPUT_TABLES = (
    "raw_flights", "raw_airports", "raw_carriers", "airport_locations",
    "tv_sessions", "customer_contracts", "provinces",
)


def read_input(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read input table ``name`` from ``root`` (landing tables with declared string schemas)."""
    return table_catalog(root, INPUT_TABLES).read(spark, name)


def read_landing_flights(spark: SparkSession, root: str) -> DataFrame:
    return read_input(spark, root, "raw_flights")
