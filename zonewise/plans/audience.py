"""Who watches what: series with a common audience, and monthly figures kept up to date by delivery."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonewise.plans.viewing import SERIES_MEDIA_TYPE

SHARES_DDL = "programSeriesName string, view_month date, customerNumber bigint, sessions bigint, year int, month int"
FIGURES_DDL = "programSeriesName string, sessions bigint, viewers bigint, view_month date"


def series_viewed_together(sessions: DataFrame) -> DataFrame:
    """Pairs of series that at least one customer watched both of, with the overlap of their audiences.

    ``similarity`` is the share of the viewers of either series who watched both.
    Customers who watched the same series are counted once together before any
    pair is made, so shared boxes and popular combinations cost one row each.
    """
    watched = sessions.where((F.col("mediaType") == SERIES_MEDIA_TYPE) & (F.col("reach60Srd") == 1))
    watched = watched.where(F.col("customerNumber").isNotNull() & F.col("programSeriesName").isNotNull())
    # A customer's list is no longer than the list of all series.
    tastes = watched.groupBy("customerNumber").agg(F.array_sort(F.collect_set("programSeriesName")).alias("series"))
    tastes = tastes.groupBy("series").agg(F.count("*").alias("customers"))
    viewers = tastes.select(F.explode("series").alias("name"), "customers").groupBy("name").agg(F.sum("customers").alias("viewers"))
    firsts = tastes.select("series", "customers", F.posexplode("series").alias("at", "series_a"))
    later = F.slice("series", F.col("at") + 2, F.size("series"))
    pairs = firsts.select("series_a", F.explode(later).alias("series_b"), "customers")
    pairs = pairs.groupBy("series_a", "series_b").agg(F.sum("customers").alias("viewers_both"))
    for side in "ab":
        pairs = pairs.join(viewers.select(F.col("name").alias(f"series_{side}"), F.col("viewers").alias(f"viewers_{side}")), f"series_{side}")
    either = F.col("viewers_a") + F.col("viewers_b") - F.col("viewers_both")
    return pairs.select(
        "series_a", "series_b", "viewers_a", "viewers_b", "viewers_both", (F.col("viewers_both") / either).alias("similarity")
    )


def load_series_audience(spark: SparkSession, delivery: DataFrame, root: str) -> None:
    """Bring the monthly figures under ``root`` up to date with the sessions of some load months.

    ``root/shares`` keeps what each load month contributes, one row per series,
    view month and customer; a delivery replaces that of its own load months.
    Then the figures of the view months it touches, before or now, are counted
    again from the shares. Session records of earlier deliveries are not read.

    The view months to count again are noted before anything is replaced, and
    crossed out at the end. So whichever load comes after a stop in between also
    counts the months that were left open.
    """
    replace_shares(spark, delivery, root)
    recount(spark, root)


def stored_shares(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(SHARES_DDL).parquet(f"{root}/shares")


def open_months(spark: SparkSession, root: str) -> DataFrame:
    """View months whose figures may not match the shares, one file for each load that was not finished."""
    return spark.read.schema("view_month date, open boolean, load string").parquet(f"{root}/open-months").groupBy("load").agg(
        F.collect_set("view_month").alias("months"), F.bool_and("open").alias("open")
    ).where("open")


def replace_shares(spark: SparkSession, delivery: DataFrame, root: str) -> None:
    """Note the view months that a delivery touches, then replace the shares of its load months."""
    spark.createDataFrame([], SHARES_DDL).write.mode("ignore").partitionBy("year", "month").parquet(f"{root}/shares")
    view_month = F.trunc("sessionRecordStartTime", "month").alias("view_month")
    loads = delivery.select("year", "month").distinct()
    before = stored_shares(spark, root).join(F.broadcast(loads), ["year", "month"]).select("view_month")
    touched = before.union(delivery.select(view_month)).distinct()
    touched.select("view_month", F.lit(True).alias("open"), F.lit(uuid.uuid4().hex).alias("load")).write.mode("append").parquet(f"{root}/open-months")
    added = delivery.distinct().groupBy("programSeriesName", view_month, "customerNumber", "year", "month")
    added = added.agg(F.count("*").alias("sessions")).select(*spark.createDataFrame([], SHARES_DDL).columns)
    added.write.option("partitionOverwriteMode", "dynamic").mode("overwrite").partitionBy("year", "month").parquet(f"{root}/shares")


def recount(spark: SparkSession, root: str) -> None:
    """Count the figures of all open view months again from the shares, and close them."""
    spark.createDataFrame([], FIGURES_DDL).write.mode("ignore").partitionBy("view_month").parquet(f"{root}/figures")
    # A few calendar months for each load.
    loads = open_months(spark, root).collect()
    months = {month for load in loads for month in load["months"]}
    counted = stored_shares(spark, root).where(F.col("view_month").isin(*months)).groupBy("programSeriesName", "view_month").agg(
        F.sum("sessions").alias("sessions"), F.count_distinct("customerNumber").alias("viewers")
    )
    # A month that lost its last session keeps a row of zero, so that its old figures are replaced.
    empty = spark.createDataFrame([(None, 0, 0, month) for month in months], FIGURES_DDL)
    written = counted.select(*empty.columns).unionByName(empty)
    written.write.option("partitionOverwriteMode", "dynamic").mode("overwrite").partitionBy("view_month").parquet(f"{root}/figures")
    closed = spark.createDataFrame([(None, False, load["load"]) for load in loads], "view_month date, open boolean, load string")
    closed.write.mode("append").parquet(f"{root}/open-months")


def read_series_audience(spark: SparkSession, root: str) -> DataFrame:
    """The stored figures: sessions and distinct viewers per series and calendar month."""
    figures = spark.read.schema(FIGURES_DDL).parquet(f"{root}/figures").where("sessions > 0")
    return figures.select("programSeriesName", "view_month", "sessions", "viewers")
