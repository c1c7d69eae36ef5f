"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonewise.session import shared_dir


def saved(df: DataFrame) -> DataFrame:
    """The rows written to the shared checkpoint folder, cutting the lineage there."""
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(shared_dir(df.sparkSession))
    return df.checkpoint()


def smallest_near(sides: DataFrame) -> DataFrame:
    """``low``, the smallest node among each ``a`` and its neighbours ``b``."""
    return sides.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))


def link_larger(links: DataFrame) -> DataFrame:
    """Link the larger neighbours of every node to its smallest neighbour or itself."""
    sides = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    moved = sides.where("b > a").join(smallest_near(sides), "a")
    return moved.select(F.col("b").alias("a"), F.col("low").alias("b")).where("a != b").distinct()


def link_smaller(links: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    low = smallest_near(down)
    moved = down.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.unionByName(low.select("a", F.col("low").alias("b"))).where("a != b").distinct()


def components(links: DataFrame) -> DataFrame:
    """Return ``node`` and ``root``, the smallest node it can reach, for all linked nodes.

    ``links`` has two columns ``a`` and ``b`` of one type, without nulls. Each
    step first links every node's larger neighbours to its smallest one, then
    its smaller neighbours, until nothing changes; nodes are never gathered in
    one place, so a node may have any number of links. Nodes without a link to
    another are left out; an empty table gives an empty result.
    """
    links = saved(links.where("a != b").distinct())
    before = None
    while True:
        links = saved(link_smaller(link_larger(links)))
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            )
        before = state
