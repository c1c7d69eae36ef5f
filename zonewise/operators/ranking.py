"""Ranks over a whole table, without sorting it in one place."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonewise.session import stored


def value_ranks(df: DataFrame, column: str, blocks: int = 32) -> DataFrame:
    """For each distinct value of a numeric column, the rows with a ``smaller``, an ``equal`` and a ``greater`` one.

    Rows are counted per value first. The values then fall into ``blocks`` ranges
    of about equal size: each range is summed up by itself, and the totals of the
    ranges before it, ``blocks`` numbers (at least two), are added. NULLs are left out.
    """
    counts = stored(df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count("*").alias("equal")), "value-counts")
    shares = [n / blocks for n in range(1, blocks)]
    splits = sorted(set(counts.agg(F.percentile_approx(column, shares)).first()[0] or []))
    block = sum(((F.col(column) >= split).cast("int") for split in splits), F.lit(0))
    placed = counts.withColumn("block", block)
    found = {r["block"]: r["n"] for r in placed.groupBy("block").agg(F.sum("equal").alias("n")).collect()}
    sizes = [found.get(n, 0) for n in range(len(splits) + 1)]
    before = F.array(*(F.lit(n).cast("long") for n in accumulate(sizes[:-1], initial=0)))
    up_to = F.sum("equal").over(Window.partitionBy("block").orderBy(column)) + F.get(before, F.col("block"))
    return placed.select(
        column, "equal", (up_to - F.col("equal")).alias("smaller"), (F.lit(sum(sizes)).cast("long") - up_to).alias("greater")
    )
