"""Shortest ways through a network of one-way legs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonewise.session import stored


def shortest_paths(legs: DataFrame, start: str) -> DataFrame:
    """``node``, ``length``, ``legs`` and ``previous`` for every node that can be reached from ``start``.

    ``legs`` has columns ``a``, ``b`` and ``length`` (not negative), one row for
    each pair. Of the shortest ways the one with the fewest legs counts;
    ``previous`` is the node before its last leg.

    Every round goes one leg further from the nodes whose way got shorter in the
    round before, so it ends after as many rounds as the longest of these ways has
    legs. All nodes are held in a table, never in one place.
    """
    spark = legs.sparkSession
    legs = stored(legs.where("a != b"), "legs")
    way = "struct<length: bigint, legs: int, previous: string>"
    best = spark.range(1).select(F.lit(start).alias("node"), F.expr(f"CAST((0, 0, NULL) AS {way})").alias("way"), F.lit(True).alias("new"))
    while True:
        further = best.where("new").join(legs, best["node"] == legs["a"]).groupBy(F.col("b").alias("node")).agg(
            F.min(F.struct((F.col("way.length") + F.col("length")).alias("length"), (F.col("way.legs") + 1).alias("legs"), F.col("a").alias("previous"))).alias("other")
        )
        better = F.col("way").isNull() | (F.struct("other.length", "other.legs") < F.struct("way.length", "way.legs"))
        shorter = F.coalesce(F.col("other").isNotNull() & better, F.lit(False))
        joined = best.drop("new").join(further, "node", "full")
        best = stored(joined.select("node", F.when(shorter, F.col("other")).otherwise(F.col("way")).cast(way).alias("way"), shorter.alias("new")), "ways")
        if best.where("new").isEmpty():
            return best.where(F.col("node") != start).select("node", "way.*")
