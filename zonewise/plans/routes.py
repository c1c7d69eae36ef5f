"""Routes between airports: great-circle lengths, a check of the reported distances against
them, the nearest airports, and the shortest connections over flown routes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonewise.functions.geo import KM_PER_MILE, great_circle_km
from zonewise.operators.joins import lookup_join
from zonewise.operators.metrics import top_by
from zonewise.operators.nearest import nearest_places
from zonewise.operators.paths import shortest_paths


def route_stats(clean: DataFrame) -> DataFrame:
    """Flights and mean reported Distance per flown (Origin, Dest), NULL codes excluded."""
    return (
        clean.where(F.col("Origin").isNotNull() & F.col("Dest").isNotNull())
        .groupBy("Origin", "Dest")
        .agg(F.count(F.lit(1)).alias("flights"), F.avg("Distance").alias("mean_reported_miles"))
    )


def with_route_km(routes: DataFrame, locations: DataFrame) -> DataFrame:
    """Add ``km``, the haversine distance between the two airports' coordinates.

    NULL when an airport has no coordinates row or a NULL coordinate.
    """
    coords = locations.select("iata", "lat", "long")
    out = lookup_join(routes, coords, "Origin", "iata", {"lat": "__lat1", "long": "__lon1"})
    out = lookup_join(out, coords, "Dest", "iata", {"lat": "__lat2", "long": "__lon2"})
    return out.withColumn("km", great_circle_km("__lat1", "__lon1", "__lat2", "__lon2")).drop(
        "__lat1", "__lon1", "__lat2", "__lon2"
    )


def route_distances(clean: DataFrame, locations: DataFrame) -> DataFrame:
    routes = clean.where(F.col("Origin").isNotNull() & F.col("Dest").isNotNull()).select("Origin", "Dest").distinct()
    return with_route_km(routes, locations).select("Origin", "Dest", "km")


def route_distance_check(clean: DataFrame, locations: DataFrame) -> DataFrame:
    """Mean reported miles per route against the great-circle miles, with the relative deviation."""
    stats = with_route_km(route_stats(clean), locations).where(F.col("km").isNotNull())
    gcm = F.col("km") / F.lit(KM_PER_MILE)
    return stats.select(
        "Origin", "Dest", "flights", "mean_reported_miles",
        gcm.alias("great_circle_miles"),
        F.when(gcm != 0, (F.col("mean_reported_miles") - gcm) / gcm).alias("deviation"),
    )


def nearest_airports(locations: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` airports nearest to each airport, as alternates for diverted flights."""
    return nearest_places(locations, "iata", k=k)


def flown_legs(clean: DataFrame) -> DataFrame:
    """Flights with both airports and a distance that isn't negative."""
    return clean.where(F.col("Origin").isNotNull() & F.col("Dest").isNotNull() & (F.col("Distance") >= 0))


def busiest_origin(clean: DataFrame) -> str | None:
    """The airport that most of the flown legs start from, the first by code among equals."""
    origins = flown_legs(clean).groupBy("Origin").agg(F.count("*").alias("flights"))
    first = top_by(origins, [F.col("flights").desc(), F.col("Origin")]).first()
    return first["Origin"] if first else None


def shortest_connections(clean: DataFrame, start: str) -> DataFrame:
    """The shortest way from ``start`` to every other airport over flown routes, in miles.

    A route is as long as the smallest distance reported for it. ``previous`` is
    the airport before the last leg, so the whole way can be followed back.
    """
    legs = flown_legs(clean).groupBy(F.col("Origin").alias("a"), F.col("Dest").alias("b")).agg(F.min("Distance").cast("long").alias("length"))
    return shortest_paths(legs, start).select(F.col("node").alias("airport"), F.col("length").alias("miles"), "legs", "previous")
