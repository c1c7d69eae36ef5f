"""Flights in the air, and delays compared over the whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonewise.operators.ranking import value_ranks
from zonewise.plans.flights import flew

DAY_MINUTES = 1440
CUBE_KEYS = {"UniqueCarrier": "by_carrier", "Origin": "by_origin", "month": "by_month"}


def airborne_flights(clean: DataFrame) -> DataFrame:
    """The greatest number of flights in the air at once on each day, and the first minute it was reached.

    A flight is in the air for ``AirTime`` minutes from its scheduled departure
    plus ``DepDelay`` and ``TaxiOut``, also past midnight. Repeated rows count
    once; cancelled flights and those with a missing time are left out.

    Every flight is cut at midnight and gives a rise and a fall on each of its
    days. These are summed by minute first, so a day's running total goes over
    1,440 rows at most, however many flights there are.
    """
    timed = clean.where(flew() & (F.col("AirTime") > 0)).dropna(subset=["Date", "CRSDepTime", "DepDelay", "TaxiOut"]).distinct()
    take_off = F.unix_date("Date").cast("long") * DAY_MINUTES + F.col("CRSDepTime") + F.col("DepDelay") + F.col("TaxiOut")
    flights = timed.select(take_off.alias("up"), (take_off + F.col("AirTime")).alias("down"))
    days = F.sequence(F.floor(F.col("up") / DAY_MINUTES), F.floor((F.col("down") - 1) / DAY_MINUTES))
    cut = flights.select("up", "down", F.explode(days).alias("day")).select(
        "day",
        F.greatest(F.col("up") - F.col("day") * DAY_MINUTES, F.lit(0)).alias("up"),
        (F.col("down") - F.col("day") * DAY_MINUTES).alias("down"),
    )
    changes = F.array(F.struct(F.col("up").alias("minute"), F.lit(1).alias("change")), F.struct(F.col("down").alias("minute"), F.lit(-1).alias("change")))
    by_minute = cut.select("day", F.inline(changes)).where(F.col("minute") < DAY_MINUTES).groupBy("day", "minute").agg(F.sum("change").alias("change"))
    in_air = by_minute.withColumn("flights", F.sum("change").over(Window.partitionBy("day").orderBy("minute")))
    peak = in_air.groupBy("day").agg(F.max(F.struct("flights", (-F.col("minute")).alias("earliest"))).alias("peak"))
    return peak.select(
        F.date_from_unix_date(F.col("day").cast("int")).alias("day"),
        F.col("peak.flights").alias("peak_flights"),
        (-F.col("peak.earliest")).cast("int").alias("peak_minute"),
    )


def delay_rank(clean: DataFrame) -> DataFrame:
    """Every flight with a known ``ArrDelay`` and its place among all of them, the most delayed first.

    Equal delays share a rank. ``share_less_delayed`` is the share of flights with
    a smaller delay. Ranks are found per distinct delay and joined to the flights.
    """
    arrived = clean.where(F.col("ArrDelay").isNotNull()).select("Date", "UniqueCarrier", "FlightNum", "Origin", "Dest", "ArrDelay")
    ranks = value_ranks(arrived, "ArrDelay")
    total = F.col("greater") + F.col("equal") + F.col("smaller")
    return arrived.join(ranks, "ArrDelay").select(
        *arrived.columns, (F.col("greater") + 1).alias("delay_rank"), (F.col("smaller") / total).alias("share_less_delayed")
    )


def delay_rate_cube(clean: DataFrame) -> DataFrame:
    """Share of delayed departures for every choice of carrier, origin and month, subtotals included.

    ``by_carrier``, ``by_origin`` and ``by_month`` tell which columns a row is
    about; one that isn't chosen is NULL, as is a missing code or date. Flights
    are counted per carrier, origin and month once, and the subtotals add those up.
    """
    month = F.trunc("Date", "month").alias("month")
    late = F.count_if(F.coalesce(F.col("DepDelay") > 0, F.lit(False)))
    finest = clean.groupBy("UniqueCarrier", "Origin", month).agg(F.count("*").alias("flights"), late.alias("delayed"))
    chosen = [(F.grouping(key) == 0).alias(name) for key, name in CUBE_KEYS.items()]
    cube = finest.cube(*CUBE_KEYS).agg(*chosen, F.sum("flights").alias("flights"), F.sum("delayed").alias("delayed"))
    return cube.select(*CUBE_KEYS.values(), *CUBE_KEYS, "flights", "delayed", (F.col("delayed") / F.col("flights")).alias("delay_rate"))
