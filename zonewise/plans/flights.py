"""The flights pipeline: landing text -> typed clean table -> master table -> reports.

Cleansing is one projection (no shuffle). The master table joins the flight
facts to two fixed-size dimensions, airports (in two roles) and carrier
periods. Reports are single
aggregation passes over the master or clean table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonewise.functions.cleansing import date_from_parts, hhmm_to_minutes, null_placeholder, parse_flag, whole_number
from zonewise.functions.calendars import is_weekend_col
from zonewise.functions.periods import extract_period
from zonewise.operators.holidays import label_holidays_expr, label_holidays_join
from zonewise.operators.joins import in_validity, lookup_join, validity_join
from zonewise.operators.metrics import grouped_rate, positive_count, positive_counts, top_by

CLOCK_COLUMNS = ("DepTime", "CRSDepTime", "ArrTime", "CRSArrTime")
CAUSE_COLUMNS = ("CarrierDelay", "WeatherDelay", "NASDelay", "SecurityDelay", "LateAircraftDelay")

# Typed layout of a clean flight, in output order.
CLEAN_FLIGHT_TYPES = (
    ("DepTime", "smallint"), ("CRSDepTime", "smallint"), ("ArrTime", "smallint"), ("CRSArrTime", "smallint"),
    ("UniqueCarrier", "string"), ("FlightNum", "smallint"), ("TailNum", "string"),
    ("ActualElapsedTime", "smallint"), ("CRSElapsedTime", "smallint"), ("AirTime", "smallint"),
    ("ArrDelay", "smallint"), ("DepDelay", "smallint"), ("Origin", "string"), ("Dest", "string"),
    ("Distance", "int"), ("TaxiIn", "smallint"), ("TaxiOut", "smallint"),
    ("Cancelled", "boolean"), ("CancellationCode", "string"), ("Diverted", "boolean"),
    ("CarrierDelay", "smallint"), ("WeatherDelay", "smallint"), ("NASDelay", "smallint"),
    ("SecurityDelay", "smallint"), ("LateAircraftDelay", "smallint"), ("Date", "date"),
)
CLEAN_FLIGHT_COLUMNS = tuple(name for name, _ in CLEAN_FLIGHT_TYPES)
# Integer columns of a clean flight (the profiled measures).
NUMERIC_FLIGHT_COLUMNS = tuple(n for n, t in CLEAN_FLIGHT_TYPES if t in ("smallint", "int"))
FREE_TEXT_COLUMNS = ("UniqueCarrier", "TailNum", "Origin", "Dest", "CancellationCode")
PLACEHOLDER_COLUMNS = ("TailNum", "CancellationCode")
FLAG_COLUMNS = ("Cancelled", "Diverted")
CARRIER_COLUMNS = ("Code", "Description", "CarrierName", "OperationsStartYear", "OperationsEndYear")
MASTER_COLUMNS = CLEAN_FLIGHT_COLUMNS + ("OriginDescription", "DestinationDescription") + CARRIER_COLUMNS


def flight_date(raw: DataFrame) -> Column:
    """The date of the Year, Month and DayofMonth text, NULL unless all three are
    valid integers forming a real day."""
    return date_from_parts(
        whole_number(raw["Year"], "smallint"),
        whole_number(raw["Month"], "tinyint"),
        whole_number(raw["DayofMonth"], "tinyint"),
    )


def clean_flight_column(name: str, dtype: str) -> Column:
    if name in CLOCK_COLUMNS:
        return hhmm_to_minutes(whole_number(name, "smallint"))
    if name in FLAG_COLUMNS:
        return parse_flag(name)
    if name in PLACEHOLDER_COLUMNS:
        return null_placeholder(name, "NA")
    if dtype == "string":
        return F.col(name)
    return whole_number(name, dtype)


def clean_flight_columns(raw: DataFrame) -> list[Column]:
    """The 26 clean columns as expressions over the landing text."""
    return [
        (flight_date(raw) if name == "Date" else clean_flight_column(name, dtype)).cast(dtype).alias(name)
        for name, dtype in CLEAN_FLIGHT_TYPES
    ]


def clean_flights(raw: DataFrame) -> DataFrame:
    """Type the 29 landing text columns into 26 clean ones, in one projection.

    Integers take whole-number text within the type's range, else NULL; clock
    times become minutes since midnight; ``0``/``1`` flags become booleans;
    ``NA`` in TailNum and CancellationCode becomes NULL; Year, Month and
    DayofMonth fold into ``Date`` and DayOfWeek is dropped. Repeated rows stay.
    """
    return raw.select(*clean_flight_columns(raw))


def carrier_periods(carriers: DataFrame) -> DataFrame:
    """Carrier rows with their name and first and last year of operation."""
    return extract_period(carriers.select("Code", "Description"), "Description")


def with_airport_names(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Add ``OriginDescription`` and ``DestinationDescription`` (NULL for unknown codes)."""
    out = lookup_join(flights, airports, "Origin", "Code", {"Description": "OriginDescription"})
    return lookup_join(out, airports, "Dest", "Code", {"Description": "DestinationDescription"})


def operated_flights(flights: DataFrame, periods: DataFrame) -> DataFrame:
    """Flights with the carrier operating their code in their year.

    A flight pairs with every carrier period of its code covering year(Date) (a
    NULL end is open); flights without one, or with a NULL date or code, drop
    out, and a shared hand-over year gives two rows. Reports that name no
    airport start here.
    """
    return validity_join(
        flights,
        periods.select(*CARRIER_COLUMNS),
        {"UniqueCarrier": "Code"},
        F.year(flights["Date"]),
        "OperationsStartYear",
        "OperationsEndYear",
        how="inner",
    )


def master_flights(flights: DataFrame, airports: DataFrame, periods: DataFrame) -> DataFrame:
    """``operated_flights`` with the names of both airports, looked up for those flights only."""
    return with_airport_names(operated_flights(flights, periods), airports).select(*MASTER_COLUMNS)


def master_flights_latest_carrier(flights: DataFrame, airports: DataFrame, periods: DataFrame) -> DataFrame:
    """Every flight exactly once, with the latest carrier period covering its year, or none.

    The periods of each code travel as one small array per code (a small
    dimension); each flight keeps the valid period with the greatest start year,
    ties to the smallest description, using array functions inside the same
    stage. No shuffle of the facts and no extra pass over them.
    """
    named = with_airport_names(flights, airports)
    per_code = periods.where(F.col("OperationsStartYear").isNotNull()).groupBy(F.col("Code").alias("__code")).agg(
        F.collect_list(F.struct(*CARRIER_COLUMNS)).alias("__periods")
    )
    out = named.join(per_code, named["UniqueCarrier"] == per_code["__code"], "left")
    year = F.year(out["Date"])
    valid = F.filter("__periods", lambda p: in_validity(year, p["OperationsStartYear"], p["OperationsEndYear"]))
    # The smallest (-start, description) is the latest start, ties to the smallest description.
    ranked = F.transform(valid, lambda p: F.struct(
        (-p["OperationsStartYear"].cast("int")).alias("k"), p["Description"].alias("d"), p.alias("p")))
    chosen = F.array_min(ranked)["p"]
    return out.select(*CLEAN_FLIGHT_COLUMNS, "OriginDescription", "DestinationDescription",
                      *[chosen[c].alias(c) for c in CARRIER_COLUMNS])


def master_flights_holidays(master: DataFrame, calendar: DataFrame | None = None) -> DataFrame:
    """The master table with ``is_belgian_holiday`` on its Date (row count unchanged).

    Without a ``calendar`` the rule is evaluated inline, which needs no second
    pass over the master table to find its years and no join; with one, the
    label comes from a broadcast join against its dates.
    """
    if calendar is None:
        return label_holidays_expr(master, "Date")
    return label_holidays_join(master, "Date", calendar)


def delay_rate_by_weekday(master: DataFrame) -> DataFrame:
    """Share of flights with a delayed departure per weekday (1 = Sunday .. 7 = Saturday)."""
    return grouped_rate(master, [F.dayofweek("Date").alias("weekday")], F.col("DepDelay") > 0).select(
        "weekday", "flights", "delayed", "delay_rate"
    )


def worst_delay_weekday(rates: DataFrame) -> DataFrame:
    """The weekday with the greatest delay rate; the lowest weekday wins a tie."""
    return top_by(rates, [F.col("delay_rate").desc(), F.col("weekday").asc()], 1).select("weekday", "delay_rate")


def carrier_filter(master: DataFrame, pattern: str) -> DataFrame:
    """Rows whose whole CarrierName matches a case-sensitive ``%``/``_`` wildcard."""
    return master.where(F.col("CarrierName").like(pattern))


def carrier_punctuality(master: DataFrame, pattern: str = "%American Airlines%", max_delay: int = 10) -> DataFrame:
    """One carrier's flights and those arriving at most ``max_delay`` minutes late, in one pass."""
    return carrier_filter(master, pattern).agg(
        F.count(F.lit(1)).alias("flights"),
        F.count_if(F.coalesce(F.col("ArrDelay") <= max_delay, F.lit(False))).alias("on_time"),
    )


def punctuality_by_carrier(master: DataFrame, max_delay: int = 10) -> DataFrame:
    """Flights and on-time arrivals for every carrier name at once."""
    return grouped_rate(
        master, ["CarrierName"], F.col("ArrDelay") <= max_delay, "flights", "on_time", "on_time_rate"
    )


def delay_causes(master: DataFrame, pattern: str = "%American Airlines%") -> DataFrame:
    """For one carrier, flights with a positive value in each delay-cause column."""
    return positive_counts(carrier_filter(master, pattern), CAUSE_COLUMNS)


def flight_reports(master: DataFrame, pattern: str = "%American Airlines%", max_delay: int = 10) -> DataFrame:
    """All reports of the master table as rows ``report``, ``item``, ``value``.

    One carrier's punctuality and delay causes come from one pass over its
    flights, and the worst weekday from the same rates as the other weekdays.
    """
    chosen = carrier_filter(master, pattern).agg(
        F.count("*").alias("flights"), F.count_if(F.coalesce(F.col("ArrDelay") <= max_delay, F.lit(False))).alias("on_time"),
        *map(positive_count, CAUSE_COLUMNS),
    )
    punctuality, causes = chosen.columns[:2], chosen.columns[2:]
    named = [("carrier_punctuality", name) for name in punctuality] + [("delay_causes", name) for name in causes]
    figures = F.array(*(F.struct(F.lit(r).alias("report"), F.lit(i).alias("item"), F.col(i).cast("double").alias("value")) for r, i in named))
    rates = delay_rate_by_weekday(master)
    weekdays = {"delay_rate_by_weekday": rates, "worst_delay_weekday": worst_delay_weekday(rates)}
    out = chosen.select(F.explode(figures).alias("figure")).select("figure.*")
    for report, days in weekdays.items():
        out = out.unionByName(days.select(F.lit(report).alias("report"), F.col("weekday").cast("string").alias("item"), F.col("delay_rate").alias("value")))
    return out


def delay_causes_by_carrier(master: DataFrame) -> DataFrame:
    return positive_counts(master, CAUSE_COLUMNS, keys=["CarrierName"])


def weekend_delay_rate(clean: DataFrame) -> DataFrame:
    """Delayed-departure share on weekends, weekdays and unknown dates."""
    return grouped_rate(clean, [is_weekend_col("Date").alias("is_weekend")], F.col("DepDelay") > 0)


def origin_delay_rate(clean: DataFrame) -> DataFrame:
    """Departure punctuality per origin airport (a NULL origin is one group)."""
    return (
        clean.groupBy("Origin")
        .agg(
            F.count(F.lit(1)).alias("flights"),
            F.count_if(F.coalesce(F.col("DepDelay") > 0, F.lit(False))).alias("delayed"),
            F.avg("DepDelay").alias("mean_dep_delay"),
        )
        .select("Origin", "flights", "delayed",
                (F.col("delayed") / F.col("flights")).alias("delay_rate"), "mean_dep_delay")
    )


def carrier_delay_rates(clean: DataFrame) -> DataFrame:
    """Monthly flights, cancellations and late arrivals per carrier code."""
    return (
        clean.where(F.col("Date").isNotNull())
        .groupBy("UniqueCarrier", F.trunc("Date", "month").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("flights"),
            F.count_if(F.coalesce(F.col("Cancelled"), F.lit(False))).alias("cancelled"),
            F.count_if(F.coalesce(F.col("ArrDelay") > 0, F.lit(False))).alias("late_arrivals"),
        )
        .withColumn("late_rate", F.col("late_arrivals") / F.col("flights"))
    )


def cancellation_reasons(clean: DataFrame) -> DataFrame:
    return clean.where(F.col("Cancelled")).groupBy("CancellationCode").agg(F.count(F.lit(1)).alias("flights"))


def busiest_routes(clean: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` airport pairs with the most flights, ranked (ties by Origin, Dest)."""
    routes = (
        clean.where(F.col("Origin").isNotNull() & F.col("Dest").isNotNull())
        .groupBy("Origin", "Dest")
        .agg(F.count(F.lit(1)).alias("flights"))
    )
    order = [F.col("flights").desc(), F.col("Origin").asc(), F.col("Dest").asc()]
    return top_by(routes, order, k, rank_name="rank").select("rank", "Origin", "Dest", "flights")


def approx_delay_quantiles(clean: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of ArrDelay per carrier code.

    Each group keeps a mergeable quantile sketch (relative rank error
    ``1/accuracy``), so no group is ever sorted or collected whole.
    """
    q = F.percentile_approx("ArrDelay", [0.5, 0.9], accuracy)
    return (
        clean.where(F.col("ArrDelay").isNotNull())
        .groupBy("UniqueCarrier")
        .agg(F.count(F.lit(1)).alias("flights"), q.alias("q"))
        .select("UniqueCarrier", "flights",
                F.col("q")[0].cast("smallint").alias("median_arr_delay"),
                F.col("q")[1].cast("smallint").alias("p90_arr_delay"))
    )


def delay_by_holiday(labelled_master: DataFrame) -> DataFrame:
    return (
        labelled_master.groupBy("is_belgian_holiday")
        .agg(
            F.count(F.lit(1)).alias("flights"),
            F.count_if(F.coalesce(F.col("DepDelay") > 0, F.lit(False))).alias("delayed"),
            F.avg("ArrDelay").alias("mean_arr_delay"),
        )
        .select("is_belgian_holiday", "flights", "delayed",
                (F.col("delayed") / F.col("flights")).alias("delay_rate"), "mean_arr_delay")
    )


def holiday_delay_correlation(labelled_master: DataFrame) -> DataFrame:
    """Pearson correlation of the holiday label (as 0/1) with DepDelay.

    NULL when fewer than two rows or when either variable is constant.
    """
    h = F.col("is_belgian_holiday").cast("double")
    d = F.col("DepDelay").cast("double")
    stats = labelled_master.where(F.col("DepDelay").isNotNull()).agg(
        F.count(F.lit(1)).alias("n"), F.corr(h, d).alias("r"),
        F.stddev_pop(h).alias("sh"), F.stddev_pop(d).alias("sd"),
    )
    defined = (F.col("n") >= 2) & (F.col("sh") > 0) & (F.col("sd") > 0)
    return stats.select("n", F.when(defined, F.col("r")).alias("correlation"))


def flights_without_carrier(clean: DataFrame, periods: DataFrame) -> DataFrame:
    """Why clean flights find no operating carrier, counted per code, year and reason.

    Reasons: ``no date``, ``no code``, ``unknown code`` (no carrier row with the
    code) and ``no period`` (code known, no period covering the year). Matching
    depends only on (code, year), so the facts are first reduced to counts per
    (code, year) and the reasons are decided on that small table.
    """
    counts = clean.groupBy("UniqueCarrier", F.year("Date").alias("year")).agg(F.count(F.lit(1)).alias("flights"))
    p = periods.select("Code", "OperationsStartYear", "OperationsEndYear")
    unmatched = counts.join(
        p, (counts["UniqueCarrier"] == p["Code"]) & in_validity(counts["year"], p["OperationsStartYear"], p["OperationsEndYear"]),
        "left_anti",
    )
    codes = periods.select(F.col("Code").alias("__known")).distinct()
    with_known = unmatched.join(codes, unmatched["UniqueCarrier"] == codes["__known"], "left")
    reason = (
        F.when(F.col("year").isNull(), F.lit("no date"))
        .when(F.col("UniqueCarrier").isNull(), F.lit("no code"))
        .when(F.col("__known").isNull(), F.lit("unknown code"))
        .otherwise(F.lit("no period"))
    )
    return (
        with_known.groupBy("UniqueCarrier", "year", reason.alias("reason"))
        .agg(F.sum("flights").alias("flights"))
    )


def carrier_period_overlaps(periods: DataFrame) -> DataFrame:
    """Pairs of periods of one carrier code whose year ranges intersect (NULL end open).

    Row ``a`` is the one with the smaller (OperationsStartYear, Description). A
    period that ends before it starts covers no year and overlaps nothing.
    The carrier history is a fixed-size dimension, so this equi-join on Code
    stays small; these are the overlaps that duplicate master-table rows.
    """
    started = F.col("OperationsStartYear").isNotNull()
    runs = F.col("OperationsEndYear").isNull() | (F.col("OperationsStartYear") <= F.col("OperationsEndYear"))
    p = periods.where(started & runs).select("Code", "Description", "OperationsStartYear", "OperationsEndYear")
    a = p.select(*[F.col(c).alias(f"a_{c}") for c in p.columns])
    b = p.select(*[F.col(c).alias(f"b_{c}") for c in p.columns])
    ordered = F.struct(a["a_OperationsStartYear"], a["a_Description"]) < F.struct(
        b["b_OperationsStartYear"], b["b_Description"]
    )
    # Each period starts before the other ends (a NULL end is open).
    intersect = (a["a_OperationsEndYear"].isNull() | (b["b_OperationsStartYear"] <= a["a_OperationsEndYear"])) & (
        b["b_OperationsEndYear"].isNull() | (a["a_OperationsStartYear"] <= b["b_OperationsEndYear"])
    )
    pairs = a.join(b, (a["a_Code"] == b["b_Code"]) & ordered & intersect, "inner")
    return pairs.select(
        F.col("a_Code").alias("Code"),
        F.col("a_Description").alias("description_a"),
        F.col("a_OperationsStartYear").alias("start_a"),
        F.col("a_OperationsEndYear").alias("end_a"),
        F.col("b_Description").alias("description_b"),
        F.col("b_OperationsStartYear").alias("start_b"),
        F.col("b_OperationsEndYear").alias("end_b"),
        F.greatest("a_OperationsStartYear", "b_OperationsStartYear").alias("overlap_start"),
        F.least("a_OperationsEndYear", "b_OperationsEndYear").alias("overlap_end"),
    )


def departure_hour_delay_rate(clean: DataFrame) -> DataFrame:
    """Share of delayed departures per scheduled departure hour (0-23 from CRSDepTime
    minutes; a missing scheduled time is one NULL group)."""
    hour = (F.col("CRSDepTime").cast("int") / 60).cast("int").alias("hour")
    return grouped_rate(clean, [hour], F.col("DepDelay") > 0).select("hour", "flights", "delayed", "delay_rate")


def carrier_route_share(clean: DataFrame) -> DataFrame:
    """Each carrier code's flights on every flown route and its share of the route.

    The flights are read once and counted per route and carrier; route totals add
    up those counts.
    """
    flown = clean.where(F.col("Origin").isNotNull() & F.col("Dest").isNotNull())
    per_carrier = flown.groupBy("Origin", "Dest", "UniqueCarrier").agg(F.count(F.lit(1)).alias("flights"))
    on_route = F.sum("flights").over(Window.partitionBy("Origin", "Dest"))
    return per_carrier.withColumn("route_flights", on_route).select(
        "Origin", "Dest", "UniqueCarrier", "flights", "route_flights",
        (F.col("flights") / F.col("route_flights")).alias("share"),
    )


def flew() -> Column:
    """True unless the flight is known to be cancelled."""
    return ~F.coalesce(F.col("Cancelled"), F.lit(False))


# Tail numbers that are empty or only zeros are placeholders, not aircraft.
PLACEHOLDER_TAIL_PATTERN = r"^0*$"


def tail_number_utilisation(clean: DataFrame) -> DataFrame:
    """Flights and airborne minutes per aircraft and month; cancelled flights, placeholder
    tail numbers, missing tail numbers and rows without a date are left out."""
    real = clean.where(flew()).where(
        F.col("TailNum").isNotNull() & ~F.col("TailNum").rlike(PLACEHOLDER_TAIL_PATTERN) & F.col("Date").isNotNull()
    )
    return real.groupBy("TailNum", F.trunc("Date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("flights"), F.sum("AirTime").alias("air_minutes")
    )


def origin_hour_taxi_out(clean: DataFrame) -> DataFrame:
    """Departures and mean taxi-out minutes per origin airport and scheduled departure hour,
    to see whether a hub's departure delays build up on the ground. Cancelled flights
    did not depart and are left out."""
    hour = (F.col("CRSDepTime").cast("int") / 60).cast("int").alias("hour")
    return (
        clean.where(flew() & F.col("Origin").isNotNull())
        .groupBy("Origin", hour)
        .agg(
            F.count(F.lit(1)).alias("flights"),
            F.avg("TaxiOut").alias("mean_taxi_out"),
            F.count_if(F.coalesce(F.col("DepDelay") > 0, F.lit(False))).alias("delayed"),
        )
    )
