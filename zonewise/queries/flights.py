"""Flight queries over a folder of input tables (see :mod:`zonewise.queries`)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from zonewise.functions.calendars import data_years, holiday_calendar as build_holiday_calendar, label_weekend as add_weekend
from zonewise.operators import holidays
from zonewise.operators.metrics import null_counts, profile
from zonewise.plans import flights as plan
from zonewise.plans import departures, quality, routes, traffic
from zonewise.queries.tables import read_input, read_landing_flights

# The carrier wildcard used on the bundled tables, whose carrier names contain
# no "American Airlines"; the pipeline functions default to that name.
SAMPLE_CARRIER_PATTERN = "%Jet%"


def clean_flights(spark: SparkSession, root: str) -> DataFrame:
    """Landing flights typed into the 26 clean columns."""
    return plan.clean_flights(read_landing_flights(spark, root))


def carrier_periods(spark: SparkSession, root: str) -> DataFrame:
    return plan.carrier_periods(read_input(spark, root, "raw_carriers"))


def master_flights(spark: SparkSession, root: str) -> DataFrame:
    return plan.master_flights(
        clean_flights(spark, root), read_input(spark, root, "raw_airports"), carrier_periods(spark, root)
    )


def master_flights_latest_carrier(spark: SparkSession, root: str) -> DataFrame:
    return plan.master_flights_latest_carrier(
        clean_flights(spark, root), read_input(spark, root, "raw_airports"), carrier_periods(spark, root)
    )


def master_flights_holidays(spark: SparkSession, root: str) -> DataFrame:
    return plan.master_flights_holidays(master_flights(spark, root))


def operated_flights(spark: SparkSession, root: str) -> DataFrame:
    """Clean flights with their carriers; the reports below need no airport names."""
    return plan.operated_flights(clean_flights(spark, root), carrier_periods(spark, root))


def delay_rate_by_weekday(spark: SparkSession, root: str) -> DataFrame:
    return plan.delay_rate_by_weekday(operated_flights(spark, root))


def worst_delay_weekday(spark: SparkSession, root: str) -> DataFrame:
    return plan.worst_delay_weekday(delay_rate_by_weekday(spark, root))


def carrier_punctuality(spark: SparkSession, root: str, pattern: str = SAMPLE_CARRIER_PATTERN, max_delay: int = 10) -> DataFrame:
    return plan.carrier_punctuality(operated_flights(spark, root), pattern, max_delay)


def delay_causes(spark: SparkSession, root: str, pattern: str = SAMPLE_CARRIER_PATTERN) -> DataFrame:
    return plan.delay_causes(operated_flights(spark, root), pattern)


def punctuality_by_carrier(spark: SparkSession, root: str, max_delay: int = 10) -> DataFrame:
    return plan.punctuality_by_carrier(operated_flights(spark, root), max_delay)


def delay_causes_by_carrier(spark: SparkSession, root: str) -> DataFrame:
    return plan.delay_causes_by_carrier(operated_flights(spark, root))


def delay_by_holiday(spark: SparkSession, root: str) -> DataFrame:
    return plan.delay_by_holiday(plan.master_flights_holidays(operated_flights(spark, root)))


def holiday_delay_correlation(spark: SparkSession, root: str) -> DataFrame:
    return plan.holiday_delay_correlation(plan.master_flights_holidays(operated_flights(spark, root)))


def weekend_delay_rate(spark: SparkSession, root: str) -> DataFrame:
    return plan.weekend_delay_rate(clean_flights(spark, root))


def origin_delay_rate(spark: SparkSession, root: str) -> DataFrame:
    return plan.origin_delay_rate(clean_flights(spark, root))


def carrier_delay_rates(spark: SparkSession, root: str) -> DataFrame:
    return plan.carrier_delay_rates(clean_flights(spark, root))


def cancellation_reasons(spark: SparkSession, root: str) -> DataFrame:
    return plan.cancellation_reasons(clean_flights(spark, root))


def busiest_routes(spark: SparkSession, root: str) -> DataFrame:
    return plan.busiest_routes(clean_flights(spark, root), 10)


def approx_delay_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return plan.approx_delay_quantiles(clean_flights(spark, root))


def flights_without_carrier(spark: SparkSession, root: str) -> DataFrame:
    return plan.flights_without_carrier(clean_flights(spark, root), carrier_periods(spark, root))


def carrier_period_overlaps(spark: SparkSession, root: str) -> DataFrame:
    return plan.carrier_period_overlaps(carrier_periods(spark, root))


def profile_flights(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, stddev, min and max of the 18 integer columns of the clean flights."""
    return profile(clean_flights(spark, root), plan.NUMERIC_FLIGHT_COLUMNS)


def clean_flights_null_counts(spark: SparkSession, root: str) -> DataFrame:
    return null_counts(clean_flights(spark, root))


def validate_raw_flights(spark: SparkSession, root: str) -> DataFrame:
    return quality.validate_raw_flights(read_landing_flights(spark, root))


def dedupe_raw_flights(spark: SparkSession, root: str) -> DataFrame:
    return quality.dedupe_raw_flights(read_landing_flights(spark, root))


def unknown_flight_codes(spark: SparkSession, root: str) -> DataFrame:
    return quality.unknown_flight_codes(
        read_landing_flights(spark, root),
        read_input(spark, root, "raw_airports"),
        read_input(spark, root, "raw_carriers"),
    )


def route_distances(spark: SparkSession, root: str) -> DataFrame:
    return routes.route_distances(clean_flights(spark, root), read_input(spark, root, "airport_locations"))


def route_distance_check(spark: SparkSession, root: str) -> DataFrame:
    return routes.route_distance_check(clean_flights(spark, root), read_input(spark, root, "airport_locations"))


def holiday_calendar(spark: SparkSession, root: str) -> DataFrame:
    """The Belgian statutory holidays of every year present in the clean flights."""
    return build_holiday_calendar(data_years(clean_flights(spark, root), "Date"))


def label_weekend(spark: SparkSession, root: str) -> DataFrame:
    return add_weekend(clean_flights(spark, root), "Date")


def label_holidays_join(spark: SparkSession, root: str) -> DataFrame:
    return holidays.label_holidays_join(clean_flights(spark, root), "Date")


def label_holidays_isin(spark: SparkSession, root: str) -> DataFrame:
    return holidays.label_holidays_isin(clean_flights(spark, root), "Date")


def label_holidays_udf(spark: SparkSession, root: str) -> DataFrame:
    return holidays.label_holidays_udf(clean_flights(spark, root), "Date")


def label_holidays_partitions(spark: SparkSession, root: str) -> DataFrame:
    return holidays.label_holidays_partitions(clean_flights(spark, root), "Date")


def label_holidays_vectorized(spark: SparkSession, root: str) -> DataFrame:
    return holidays.label_holidays_vectorized(clean_flights(spark, root), "Date")


def label_holidays_inline(spark: SparkSession, root: str) -> DataFrame:
    """Holiday label evaluated inline, with no calendar join and no extra pass."""
    return holidays.label_holidays_expr(clean_flights(spark, root), "Date")


def departure_hour_delay_rate(spark: SparkSession, root: str) -> DataFrame:
    return plan.departure_hour_delay_rate(clean_flights(spark, root))


def carrier_route_share(spark: SparkSession, root: str) -> DataFrame:
    return plan.carrier_route_share(clean_flights(spark, root))


def tail_number_utilisation(spark: SparkSession, root: str) -> DataFrame:
    return plan.tail_number_utilisation(clean_flights(spark, root))


def origin_hour_taxi_out(spark: SparkSession, root: str) -> DataFrame:
    return plan.origin_hour_taxi_out(clean_flights(spark, root))


def delay_chains(spark: SparkSession, root: str) -> DataFrame:
    return departures.delay_chains(clean_flights(spark, root))


def late_arrival_model(spark: SparkSession, root: str) -> DataFrame:
    return departures.late_arrival_model(clean_flights(spark, root))


def airborne_flights(spark: SparkSession, root: str) -> DataFrame:
    return traffic.airborne_flights(clean_flights(spark, root))


def delay_rank(spark: SparkSession, root: str) -> DataFrame:
    return traffic.delay_rank(clean_flights(spark, root))


def delay_rate_cube(spark: SparkSession, root: str) -> DataFrame:
    return traffic.delay_rate_cube(clean_flights(spark, root))


def nearest_airports(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    return routes.nearest_airports(read_input(spark, root, "airport_locations"), k)


def shortest_connections(spark: SparkSession, root: str, start: str | None = None) -> DataFrame:
    """Shortest ways from ``start``, by default the airport with most departures."""
    flights = clean_flights(spark, root)
    return routes.shortest_connections(flights, start or routes.busiest_origin(flights))
