"""Session helpers shared by jobs, queries and tests."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: adaptive execution re-plans joins and shuffle
# partition counts from runtime statistics and splits skewed join partitions;
# a pinned UTC session zone keeps wall-clock timestamps unshifted.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def get_session(app_name: str = "zonewise", master: str | None = None, **conf: str) -> SparkSession:
    """Return the active session, or build one with the default settings.

    ``conf`` entries override the defaults; keys use underscores in place of
    dots only when passed as keyword names, so pass dotted keys through a dict.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and work tables.

    Reads ``spark.checkpoint.dir`` from the session (or the directory already
    set on the context). Work tables written there survive the loss of an
    executor, unlike a machine-local temporary folder. Without one, the
    session's table warehouse (``spark.sql.warehouse.dir``) is used. On a cluster
    the folder must be set, and the default warehouse beside the program is refused.
    """
    directory = spark.conf.get("spark.checkpoint.dir", None)
    if not directory:
        directory = spark.sparkContext.getCheckpointDir()
    if not directory:
        directory = spark.conf.get("spark.sql.warehouse.dir")
        local = spark.sparkContext.master.split("[")[0] == "local"
        if not local and directory.removeprefix("file:") == os.path.abspath("spark-warehouse"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that every executor can reach")
    return directory.rstrip("/")


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unused location for a work table of this run under the shared folder."""
    return f"{shared_dir(spark)}/zonewise-work/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a fresh work table and read back: computed once, and safe from lost executors."""
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
