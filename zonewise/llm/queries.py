"""The operators applied to whole tables: each query takes (spark, folder of tables)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonewise.llm import (
    benchmarks,
    byte_pairs,
    collocations,
    infill,
    language,
    licenses,
    mixing,
    page_text,
    quality,
    secret_scan,
    simhash,
    token_counts,
    toxicity,
)


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def fold(id_col: str, folds: int) -> Column:
    """The fold of a row by the CRC-32 of its id as text; null ids are in none."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def document_tokens(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every document under the byte-level BPE tokenizer with 50,000 tokens."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return token_counts.token_counts(table(spark, root, "documents"), f"{folder}/byte_bpe_50k.json")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return quality.quality_rules(table(spark, root, "documents"))


def document_language(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document; fold 2 of 4 is held out from training."""
    docs = table(spark, root, "documents")
    held_out = F.coalesce(fold("doc_id", 4) == 2, F.lit(False))
    models = language.train(docs.where(~held_out))
    return language.identify(docs, models, ["doc_id", held_out.alias("held_out")])


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """License phrases and notices in every document."""
    return licenses.license_notices(table(spark, root, "documents"), ["doc_id"])


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that contain a benchmark item, with the items."""
    return benchmarks.contaminated_documents(table(spark, root, "documents"), table(spark, root, "benchmark"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document; fold 0 of 5 is held out from training."""
    docs = table(spark, root, "documents")
    held_out = F.coalesce(fold("doc_id", 5) == 0, F.lit(False))
    weights = toxicity.train(docs, table(spark, root, "labels"), may_learn=~held_out)
    return toxicity.toxicity(docs, weights, ["doc_id", held_out.alias("held_out")])


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(table(spark, root, "documents"))


def page_main_text(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every web page."""
    pages = table(spark, root, "pages")
    return page_text.extract_main_text(pages, page_text.train(pages), ["page_id", "url"])


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document."""
    return secret_scan.find_secrets(table(spark, root, "documents"), ["doc_id"])


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document the mix of all sources takes."""
    return mixing.mix_sources(table(spark, root, "documents"), ["doc_id"])


def phrase_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The strongest collocations of every language in the documents."""
    return collocations.collocations(table(spark, root, "documents"))


def fill_in_middle_texts(spark: SparkSession, root: str) -> DataFrame:
    """Form, cuts and digests of the fill-in-middle text of every document."""
    stored = infill.store_texts(table(spark, root, "documents"), ["doc_id"])
    return infill.digests(infill.fill_in_middle(stored))


def document_token_ids(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's token ids, and of the text decoded from them."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    vocabulary = byte_pairs.Vocabulary.read(f"{folder}/byte_bpe_multi_50k.tiktoken")
    encoded = byte_pairs.encode(table(spark, root, "documents"), vocabulary, ["doc_id"])
    decoded = byte_pairs.decode(encoded, vocabulary, ["doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256")])
    return decoded.select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))
