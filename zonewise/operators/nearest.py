"""The nearest places to each place on the globe, by a grid instead of all pairs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonewise.functions.geo import great_circle_km

# The globe has radius 1 here. Level 0 is one cell around all of it; cells of each
# further level are half as wide, down to about 6 km.
WHOLE_WIDTH = 2.01
LEVELS = 11
CELL = ("level", "cell_x", "cell_y", "cell_z")


def on_globe(lat: str, long: str) -> dict[str, Column]:
    """Coordinates of a place in space, from 0 to 2. They have no date line and no special poles."""
    up, around = F.radians(lat), F.radians(long)
    return {"x": F.cos(up) * F.cos(around) + 1, "y": F.cos(up) * F.sin(around) + 1, "z": F.sin(up) + 1}


def nearest_places(places: DataFrame, id_col: str, lat: str = "lat", long: str = "long", k: int = 5) -> DataFrame:
    """``id_col``, ``rank``, ``neighbour`` and ``km`` for the ``k`` nearest other places of each place.

    Equal distances (to a millimetre) go by the neighbour's id. Places without
    valid coordinates are left out on both sides; ids must be unique.

    Where a cell holds more than ``k`` places, each of them has its ``k`` nearest
    within the cell's diagonal, and so within the cells around it one level up.
    Each place looks there only, at the finest level where that is so: in a few
    small cells in crowded areas, in wide ones far from everything.
    """
    valid = F.col(lat).between(-90, 90) & F.col(long).between(-180, 180)
    known = places.where(valid).select(F.col(id_col).alias("id"), F.col(lat).cast("double").alias("lat"), F.col(long).cast("double").alias("long"))
    spots = known.withColumns(on_globe("lat", "long"))
    levels = spots.select("*", F.explode(F.sequence(F.lit(0), F.lit(LEVELS))).alias("level"))
    width = F.lit(WHOLE_WIDTH) / F.pow(F.lit(2.0), F.col("level"))
    cells = levels.withColumns({f"cell_{axis}": F.floor(F.col(axis) / width) for axis in "xyz"}).drop("x", "y", "z")

    crowded = cells.groupBy(*CELL).agg(F.count("*").alias("n")).where(F.col("n") > k)
    finest = cells.join(crowded, list(CELL)).groupBy("id").agg(F.greatest(F.max("level") - 1, F.lit(0)).alias("level"))
    asking = cells.join(finest, ["id", "level"])
    if_alone = cells.where("level = 0").join(finest, "id", "left_anti")
    around = F.array(*(F.lit(step) for step in (-1, 0, 1)))
    asking = asking.unionByName(if_alone)
    for axis in "xyz":
        asking = asking.withColumn("step", F.explode(around)).withColumn(f"cell_{axis}", F.col(f"cell_{axis}") + F.col("step")).drop("step")

    others = cells.select(*CELL, F.col("id").alias("neighbour"), F.col("lat").alias("other_lat"), F.col("long").alias("other_long"))
    pairs = asking.join(others, list(CELL)).where(F.col("id") != F.col("neighbour"))
    measured = pairs.select("id", "neighbour", great_circle_km("lat", "long", "other_lat", "other_long").alias("km"))
    by_distance = Window.partitionBy("id").orderBy(F.round("km", 6), "neighbour")
    ranked = measured.withColumn("rank", F.row_number().over(by_distance)).where(F.col("rank") <= k)
    return ranked.select(F.col("id").alias(id_col), "rank", "neighbour", "km")
