"""The periods in which carriers operated, from yearly snapshots of those that were running.

Snapshots may come in any order and more than once: the history is always derived
from all that are stored, so it depends on their content alone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonewise.sources.catalog import Catalog
from zonewise.sources.schemas import CARRIER_SNAPSHOTS_DDL


def load_carrier_snapshots(spark: SparkSession, catalog: Catalog, running: DataFrame, years: Sequence[int]) -> None:
    """Store the snapshots of ``years`` and bring the dataset ``carrier_history`` up to date.

    ``running`` has ``year``, ``Code`` and ``CarrierName`` of the carriers running
    in those years; other years in it are ignored. A snapshot replaces the earlier
    one of its year. A year in which no carrier ran is a snapshot as well, so each
    year gets a row of its own beside its carriers.
    """
    listed = running.where(F.col("year").isin(*years)).select("Code", "CarrierName", F.lit(True).alias("listed"), F.col("year").cast("int"))
    taken = spark.createDataFrame([(None, None, False, year) for year in years], CARRIER_SNAPSHOTS_DDL)
    replace = {"partitionOverwriteMode": "dynamic"}
    snapshots = listed.distinct().unionByName(taken).hint("rebalance", "year")
    catalog.write(snapshots, "carrier_snapshots", partition_by=["year"], options=replace)
    catalog.write(carrier_history(catalog.read(spark, "carrier_snapshots")), "carrier_history")


def carrier_history(snapshots: DataFrame) -> DataFrame:
    """``Code``, ``CarrierName`` and the first and last year of each unbroken run of snapshots that list them.

    A run that reaches the latest snapshot is open (NULL end). A year without a
    snapshot says nothing and breaks no run; a snapshot without the carrier does.
    """
    # One row per snapshot year, so this window stays small.
    in_order = Window.orderBy("year")
    years = snapshots.select("year").distinct().withColumns(
        {"place": F.row_number().over(in_order), "latest": F.lead("year").over(in_order).isNull()}
    )
    own = Window.partitionBy("Code", "CarrierName").orderBy("year")
    listed = snapshots.where("listed").join(years, "year").withColumn("run", F.col("place") - F.row_number().over(own))
    runs = listed.groupBy("Code", "CarrierName", "run").agg(F.min("year").alias("first"), F.max("year").alias("last"), F.bool_or("latest").alias("open"))
    return runs.select(
        "Code", "CarrierName",
        F.col("first").cast("smallint").alias("OperationsStartYear"),
        F.when(~F.col("open"), F.col("last")).cast("smallint").alias("OperationsEndYear"),
    )
