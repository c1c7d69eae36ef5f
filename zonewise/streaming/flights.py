"""Clean landing flight files continuously as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from zonewise.plans.flights import clean_flights
from zonewise.sources.catalog import LANDING_TEXT_OPTIONS
from zonewise.sources.schemas import RAW_FLIGHTS_SCHEMA


def landing_flights_stream(spark: SparkSession, landing: str, fmt: str = "csv", max_files_per_trigger: int | None = None) -> DataFrame:
    """New landing flight files under ``landing`` as a stream of all-string rows."""
    reader = spark.readStream.schema(RAW_FLIGHTS_SCHEMA).format(fmt)
    if fmt == "csv":
        reader = reader.options(**LANDING_TEXT_OPTIONS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(landing)


def start_clean_flights_stream(
    spark: SparkSession,
    landing: str,
    sink: str,
    checkpoint: str,
    fmt: str = "csv",
    available_now: bool = True,
    interval: str = "1 minute",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append cleaned rows of every new landing file to the Parquet table at ``sink``.

    The file sink and the checkpoint together commit each micro-batch once, so
    a restart after a stop neither loses nor doubles rows. ``available_now``
    processes what has landed and stops; otherwise the query polls every
    ``interval``.
    """
    writer = (
        clean_flights(landing_flights_stream(spark, landing, fmt, max_files_per_trigger))
        .writeStream.format("parquet")
        .outputMode("append")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()
