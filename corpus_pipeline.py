"""From raw documents to a training mix, in stages that each write a table the next one reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonewise.llm import benchmarks, language, mixing, secret_scan, simhash
from zonewise.llm.text import whole_rows
from zonewise.session import work_path


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and those that fit no learned language."""
    judged = language.identify(whole_rows(docs), language.train(docs), ["row"])
    return judged.where(~F.col("rejected")).select("row.*")


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.one_of_each_group(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return benchmarks.without_benchmarks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mark and count the characters anew."""
    cleaned = secret_scan.redact(whole_rows(docs), ["row"])
    changed = {"text": F.col("redacted"), "n_chars": F.length("redacted").cast("long")}
    return cleaned.select(*(changed.get(name, F.col(f"row.`{name}`")).alias(name) for name in docs.columns))


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the mix takes, with the number of words taken.

    Each comes once with its whole text. Readers must apply ``taken``: use a
    document ``taken // size`` times whole, and ``taken % size`` of its words
    once more.
    """
    mixed = mixing.mix_sources(docs, docs.columns)
    return mixed.where("taken > 0")


STAGES = [
    ("language identification", known_language),
    ("near-duplicate removal", without_near_copies),
    ("benchmark decontamination", without_benchmarks),
    ("secret removal", without_secrets),
    ("source mixing", mixed_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each result is written to the shared work folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = work_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
