"""Small daily summaries of delays and aircraft, from which the figures of any period follow."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Sizes of the sketches: distinct aircraft are off by 0.8% (one standard deviation),
# ranks of delays by 0.4%, however many days are merged.
AIRCRAFT_BITS = 14
DELAY_VALUES = 800


def daily_delay_summaries(clean: DataFrame) -> DataFrame:
    """One row per ``UniqueCarrier`` and ``Date``: flights, arrivals with a known delay, and two sketches.

    ``aircraft`` is a HyperLogLog sketch of the tail numbers, ``delays`` a KLL
    sketch of the arrival delays. Flights without a date are left out.
    """
    return clean.where(F.col("Date").isNotNull()).groupBy("UniqueCarrier", "Date").agg(
        F.count("*").alias("flights"),
        F.count("ArrDelay").alias("arrivals"),
        F.hll_sketch_agg("TailNum", AIRCRAFT_BITS).alias("aircraft"),
        F.kll_sketch_agg_bigint(F.col("ArrDelay").cast("long"), DELAY_VALUES).alias("delays"),
    )


def delay_figures(
    summaries: DataFrame,
    first: dt.date | None = None,
    last: dt.date | None = None,
    keys: Sequence[Column | str] = ("UniqueCarrier",),
) -> DataFrame:
    """Flights, distinct aircraft, median and 90th percentile of the arrival delay from ``first`` to ``last``.

    Reads the daily summaries only. An aircraft seen on several days counts once.
    ``keys`` may hold expressions over ``Date``, such as its year.
    """
    days = summaries
    if first is not None:
        days = days.where(F.col("Date") >= F.lit(first))
    if last is not None:
        days = days.where(F.col("Date") <= F.lit(last))
    grouped = days.groupBy(*keys)
    merged = grouped.agg(
        F.sum("flights").alias("flights"),
        F.sum("arrivals").alias("arrivals"),
        F.hll_sketch_estimate(F.hll_union_agg("aircraft")).cast("double").alias("aircraft"),
        F.kll_merge_agg_bigint("delays", DELAY_VALUES).alias("delays"),
    )

    def quantile(share: float) -> Column:
        found = F.kll_sketch_get_quantile_bigint("delays", F.lit(share))
        return F.when(F.col("arrivals") > 0, found).cast("smallint")

    return merged.withColumns({"median_arr_delay": quantile(0.5), "p90_arr_delay": quantile(0.9)}).drop("arrivals", "delays")
