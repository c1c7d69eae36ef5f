"""The stored master flights, kept right as years of flights and carrier files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonewise.functions.cleansing import whole_number
from zonewise.plans.flights import MASTER_COLUMNS, carrier_periods, clean_flight_columns, master_flights
from zonewise.sources.catalog import Catalog

# A task keeps a file open for each of its years, up to so many; it sorts the rows of any further ones.
OPEN_YEARS = 32


def replace_years(spark: SparkSession, catalog: Catalog, rows: DataFrame, name: str) -> None:
    """Replace the stored years that ``rows`` has, and leave the others.

    With one open file at a time, a task would have to sort its rows by year, and so
    hold all of them before it writes the first. Open files hold encoded columns,
    which are many times smaller.
    """
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(OPEN_YEARS))
    try:
        catalog.write(rows, name, partition_by=["flight_year"], options={"partitionOverwriteMode": "dynamic"})
    finally:
        spark.conf.set(setting, before)


def refresh_master_flights(
    spark: SparkSession, catalog: Catalog, flights: DataFrame | None = None, carriers: DataFrame | None = None
) -> None:
    """Bring ``master_flights_by_year`` up to date with landing flights of some years, a new carrier file, or both.

    Delivered years replace all earlier flights of theirs, and only these years are
    joined and written again. A carrier file replaces the one before; all years are
    then built anew from the stored clean flights, so flights that were left out
    for want of a carrier appear. The airports and a first carrier file must be there.
    """
    if carriers is not None:
        catalog.write(carriers.select("Code", "Description"), "clean_carriers")
    if flights is not None:
        typed = flights.select(*clean_flight_columns(flights), whole_number("Year", "smallint").cast("int").alias("flight_year"))
        replace_years(spark, catalog, typed, "clean_flights_by_year")
    if not catalog.exists(spark, "clean_flights_by_year"):
        return
    stored = catalog.read(spark, "clean_flights_by_year")
    if carriers is None:
        delivered = [r[0] for r in flights.select(whole_number("Year", "smallint")).distinct().collect()]
        stored = stored.where(F.col("flight_year").isin(*delivered))
    master = master_flights(stored, catalog.read(spark, "clean_airports"), carrier_periods(catalog.read(spark, "clean_carriers")))
    # A year that lost its last flight keeps one unlisted row, so that its old flights are replaced.
    listed = master.select("*", F.lit(True).alias("listed"), F.year("Date").alias("flight_year"))
    years = stored.select("flight_year").distinct().select(F.lit(False).alias("listed"), "flight_year")
    replace_years(spark, catalog, listed.unionByName(years, allowMissingColumns=True), "master_flights_by_year")


def read_master_flights(spark: SparkSession, catalog: Catalog) -> DataFrame:
    """The stored master flights of all years."""
    return catalog.read(spark, "master_flights_by_year").where("listed").select(*MASTER_COLUMNS)
