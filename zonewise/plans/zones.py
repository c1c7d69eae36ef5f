"""The flight jobs as a run through the zones: landing -> clean -> business.

Every dataset location is resolved by name from one :class:`Catalog` rooted
at a parameter. Each job reads its inputs by name and replaces its output, so
running the whole sequence twice leaves the same datasets. The business job
starts only after the clean datasets are written, and reads them back from
the clean zone rather than reusing the in-memory plans, which also cuts the
lineage between zones.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from zonewise.operators.joins import extract_dimension
from zonewise.plans import customers
from zonewise.plans import flights as plan
from zonewise.plans.customer_features import customer_features
from zonewise.plans.delay_summaries import daily_delay_summaries
from zonewise.plans.departures import flight_delay_features
from zonewise.plans.quality import with_reasons
from zonewise.sources.catalog import Catalog, zone_catalog
from zonewise.sources.files import dated_snapshot


def clean_flights_job(spark: SparkSession, catalog: Catalog) -> None:
    """Type the landing flights and replace the clean dataset."""
    catalog.write(plan.clean_flights(catalog.read(spark, "raw_flights")), "clean_flights")


def flights_intake_job(spark: SparkSession, catalog: Catalog) -> None:
    """Type the landing flights that are fit for the clean zone, and set the others aside with the reasons.

    The rows set aside stay as they landed, so they can be corrected and delivered
    again. Both datasets are replaced, and each landing row is in one of them.
    """
    judged = with_reasons(catalog.read(spark, "raw_flights"))
    catalog.write(plan.clean_flights(judged.where("reasons = ''")), "clean_flights")
    catalog.write(judged.where("reasons <> ''"), "quarantined_flights")


def clean_airports_job(spark: SparkSession, catalog: Catalog) -> None:
    """Copy the airport lookup unchanged into the clean zone."""
    catalog.write(catalog.read(spark, "raw_airports"), "clean_airports")


def clean_carriers_job(spark: SparkSession, catalog: Catalog) -> None:
    """Copy the carrier history unchanged (repeated codes kept) into the clean zone."""
    catalog.write(catalog.read(spark, "raw_carriers"), "clean_carriers")


def clean_customer_contracts_job(spark: SparkSession, catalog: Catalog) -> None:
    """Type the landing customer file and replace the clean dataset."""
    catalog.write(customers.clean_customer_contracts(catalog.read(spark, "customer_contracts")), "clean_customer_contracts")


def province_dimension_job(spark: SparkSession, catalog: Catalog) -> None:
    """Replace the province dimension, and the contracts with its key in place of the free text."""
    dimension, contracts = customers.province_dimension(catalog.read(spark, "customer_contracts"))
    catalog.write(contracts, "contracts_by_province")
    catalog.write(dimension, "province_dimension")


def master_flights_job(spark: SparkSession, catalog: Catalog, with_holidays: bool = True) -> None:
    """Build the master table from the clean datasets and replace the business dataset."""
    master = plan.master_flights(
        catalog.read(spark, "clean_flights"),
        catalog.read(spark, "clean_airports"),
        plan.carrier_periods(catalog.read(spark, "clean_carriers")),
    )
    if with_holidays:
        master = plan.master_flights_holidays(master)
    catalog.write(master, "master_flights")


def run_flight_zones(spark: SparkSession, root: str, catalog: Catalog | None = None) -> DataFrame:
    """Run the flight jobs for the data root ``root`` and return the business dataset.

    Cleans flights, airports and carriers into the clean zone, then builds the
    master table with holiday labels into the business zone.
    """
    catalog = catalog or zone_catalog(root)
    clean_flights_job(spark, catalog)
    clean_airports_job(spark, catalog)
    clean_carriers_job(spark, catalog)
    master_flights_job(spark, catalog)
    return catalog.read(spark, "master_flights")


def flight_reports_job(spark: SparkSession, catalog: Catalog, pattern: str = "%American Airlines%", max_delay: int = 10) -> None:
    """Replace the report rows of the business zone, computed from the stored master flights."""
    catalog.write(plan.flight_reports(catalog.read(spark, "master_flights"), pattern, max_delay), "flight_reports")


def flight_delay_features_job(spark: SparkSession, catalog: Catalog) -> None:
    """Replace the delay features of all departed flights, computed from the clean flights."""
    catalog.write(flight_delay_features(catalog.read(spark, "clean_flights")), "flight_delay_features")


def delay_summaries_job(spark: SparkSession, catalog: Catalog) -> None:
    """Replace the daily summaries of delays and aircraft, computed from the clean flights."""
    catalog.write(daily_delay_summaries(catalog.read(spark, "clean_flights")), "delay_summaries")


def customer_features_job(spark: SparkSession, catalog: Catalog, provinces: DataFrame, sessions: DataFrame) -> None:
    """Replace the feature table of all customers."""
    catalog.write(customer_features(catalog.read(spark, "customer_contracts"), provinces, sessions), "customer_features")


def run_customer_zones(spark: SparkSession, catalog: Catalog) -> DataFrame:
    """Take the customer file from landing to the clean zone and return the keyed contracts with their province.

    Writes the typed contracts, the province dimension and the typed contracts
    with ``province_key`` in place of the free text, each from what was written
    before it. A province's key depends on its name alone, so it never changes.
    """
    clean_customer_contracts_job(spark, catalog)
    dimension, keyed = extract_dimension(catalog.read(spark, "clean_customer_contracts"), "province", "province")
    catalog.write(dimension, "province_dimension")
    catalog.write(keyed, "keyed_customer_contracts")
    contracts = catalog.read(spark, "keyed_customer_contracts")
    named = contracts.join(catalog.read(spark, "province_dimension"), "province_key", "left")
    return named.select(*contracts.columns, "province_norm")


def dated_clean_flights_job(spark: SparkSession, catalog: Catalog, path: str, *execution_dates: dt.date) -> None:
    """Write the clean flights under each execution date, in the order given; a rerun of
    the same date replaces only that date's rows.

    The flights are read and typed once. For several dates the executors keep them on
    disk until the last one is written.
    """
    flights = plan.clean_flights(catalog.read(spark, "raw_flights"))
    if len(execution_dates) > 1:
        flights.persist(StorageLevel.DISK_ONLY)
    try:
        for execution_date in execution_dates:
            dated_snapshot(flights, path, execution_date)
    finally:
        if len(execution_dates) > 1:
            flights.unpersist()


def main(argv: list[str] | None = None) -> int:
    """Command line: ``python -m zonewise.plans.zones ROOT [--landing-format csv]``.

    Runs the flight jobs for the data root ``ROOT`` on the session that
    ``spark-submit`` (or the default builder) provides, and prints the number of
    rows written to the business zone.
    """
    import argparse

    from zonewise.session import get_session

    parser = argparse.ArgumentParser(description="Run the flight jobs from landing through clean to business.")
    parser.add_argument("root", help="data root holding landing/raw_flights, landing/raw_airports, landing/raw_carriers")
    parser.add_argument("--landing-format", default="csv", help="format of the landing files (default: csv)")
    args = parser.parse_args(argv)
    spark = get_session("zonewise-flight-zones")
    business = run_flight_zones(spark, args.root, zone_catalog(args.root, args.landing_format))
    print(f"master_flights rows: {business.count()}")
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
