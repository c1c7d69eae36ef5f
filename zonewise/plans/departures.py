"""What is known about a flight when it leaves: delays its aircraft carries on, the recent
record of its airport, carrier and route, and the chance that it arrives late."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonewise.functions.calendars import days_to_holiday_col, is_weekend_col
from zonewise.plans.flights import PLACEHOLDER_TAIL_PATTERN

FLIGHT_KEYS = ("Date", "UniqueCarrier", "FlightNum", "Origin", "Dest", "CRSDepTime")

# Departure delays from 20 minutes early to an hour late matter minute by minute; beyond, they say no more.
LEAST_DELAY, MOST_DELAY, DELAY_STEP = -20, 60, 2
DEPARTURE_SIGNS = ("delay", "hour", "carrier")


def departed(clean: DataFrame) -> DataFrame:
    """Flights that left on a known day with a known delay."""
    return clean.where(F.col("Date").isNotNull() & F.col("DepDelay").isNotNull() & ~F.coalesce("Cancelled", F.lit(False)))


def delay_chains(clean: DataFrame) -> DataFrame:
    """Runs of two or more delayed departures in a row of one aircraft on one day.

    Rows of one aircraft, day and scheduled time are one departure with their
    greatest delay. Each departure on time starts a new run, so counting those
    before it tells which run a delayed departure belongs to.
    """
    known = F.col("CRSDepTime").isNotNull() & ~F.col("TailNum").rlike(PLACEHOLDER_TAIL_PATTERN)
    departures = departed(clean).where(known).groupBy("TailNum", "Date", "CRSDepTime").agg(F.max("DepDelay").alias("delay"))
    day = Window.partitionBy("TailNum", "Date").orderBy("CRSDepTime")
    runs = departures.withColumn("run", F.count_if(F.col("delay") <= 0).over(day)).where("delay > 0")
    return (
        runs.groupBy("TailNum", "Date", "run")
        .agg(
            F.min("CRSDepTime").alias("first_departure"),
            F.max("CRSDepTime").alias("last_departure"),
            F.count("*").alias("departures"),
            F.min_by("delay", "CRSDepTime").alias("first_delay"),
            F.max_by("delay", "CRSDepTime").alias("last_delay"),
        )
        .where("departures >= 2")
        .drop("run")
    )


def recent_rate(flights: DataFrame, keys: Sequence[str], name: str, days: int = 28) -> DataFrame:
    """Per ``keys`` and day with flights, the share of delayed ones in the ``days`` days before.

    Flights are first counted by day, so a window holds one row a day however
    many flights a hub has.
    """
    daily = flights.groupBy(*keys, "Date").agg(F.count("*").alias("flights"), F.count_if("delayed").alias("delayed"))
    before = Window.partitionBy(*keys).orderBy(F.unix_date("Date")).rangeBetween(-days, -1)
    return daily.select(*keys, "Date", (F.sum("delayed").over(before) / F.sum("flights").over(before)).alias(name))


def flight_delay_features(clean: DataFrame) -> DataFrame:
    """Every departed flight with calendar labels and the delay record of the four weeks before its day.

    ``origin_rate``, ``carrier_rate`` and ``route_rate`` are shares of delayed
    departures, NULL without any in that time. Repeated rows stay and count.
    """
    flights = departed(clean).select(*FLIGHT_KEYS, (F.col("DepDelay") > 0).alias("delayed"))
    out = flights.withColumns({"is_weekend": is_weekend_col("Date"), "days_to_holiday": days_to_holiday_col("Date")})
    for keys, name in ((["Origin"], "origin_rate"), (["UniqueCarrier"], "carrier_rate"), (["Origin", "Dest"], "route_rate")):
        out = out.join(recent_rate(flights, keys, name), [*keys, "Date"], "left")
    rates = ("origin_rate", "carrier_rate", "route_rate")
    return out.select(*FLIGHT_KEYS, "delayed", "is_weekend", "days_to_holiday", *rates)


def late_arrival_model(clean: DataFrame, max_delay: int = 10) -> DataFrame:
    """The latest year's flights with the chance, as they leave, of arriving over ``max_delay`` minutes late.

    A logistic regression learns from all years before. Flights that look the
    same at departure are counted together first, so it reads a table whose size
    depends on delay steps, hours and carriers, not on the number of flights.
    Without an earlier year there is nothing to learn from and no row.
    """
    arrived = clean.where(F.col("Date").isNotNull() & F.col("ArrDelay").isNotNull())
    clipped = F.least(F.greatest("DepDelay", F.lit(LEAST_DELAY)), F.lit(MOST_DELAY))
    signs = {
        "delay": F.floor(clipped / DELAY_STEP), "hour": F.floor(F.col("CRSDepTime") / 60), "carrier": F.col("UniqueCarrier"),
    }
    signed = arrived.withColumns({name: F.coalesce(sign.cast("string"), F.lit("")) for name, sign in signs.items()})
    signed = signed.withColumns({"late": F.col("ArrDelay") > max_delay, "year": F.year("Date")})
    seen = signed.groupBy("year", *DEPARTURE_SIGNS, F.col("late").cast("double").alias("label")).agg(F.count("*").alias("n"))
    latest = seen.agg(F.max("year"), F.min("year")).first()
    columns = [*FLIGHT_KEYS, "DepDelay", "late"]
    if latest[0] == latest[1]:
        return signed.where("false").select(*columns, F.lit(0.0).alias("late_probability"))
    hasher = FeatureHasher(inputCols=list(DEPARTURE_SIGNS), outputCol="features", numFeatures=1 << 12)
    learner = LogisticRegression(weightCol="n", regParam=1e-4, maxIter=50)
    model = learner.fit(hasher.transform(seen.where(F.col("year") < latest[0])))
    scored = model.transform(hasher.transform(signed.where(F.col("year") == latest[0])))
    return scored.select(*columns, vector_to_array("probability")[1].alias("late_probability"))
