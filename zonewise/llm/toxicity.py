"""Toxicity scores from a logistic model of hashed word n-grams and skip-grams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonewise.llm.text import Worker, WordHashes, map_texts, plain_words

# Features hash into this many slots, which bounds the model that tasks get.
BITS = 20


def features(text: bytes | None, hashes: WordHashes) -> np.ndarray:
    """Hash slots of the distinct words, word pairs and pairs with one word between."""
    words = hashes.of(plain_words(text))
    pairs = words[:-1] * np.uint64(0x9E3779B97F4A7C15) + words[1:]
    skips = words[:-2] * np.uint64(0xC2B2AE3D27D4EB4F) + words[2:]
    mixed = np.concatenate([words, pairs, skips]) * np.uint64(0xFF51AFD7ED558CCD)
    return np.unique(mixed >> np.uint64(64 - BITS)).astype(np.int64)


class FollowTheLeader:
    """FTRL-proximal logistic regression: a learning rate per feature, and zero weights by L1."""

    def __init__(self, rate: float = 0.5, l1: float = 10.0, l2: float = 1.0):
        self.rate, self.l1, self.l2 = rate, l1, l2
        self.z = np.zeros((1 << BITS) + 1)
        self.n = np.zeros((1 << BITS) + 1)

    def weights(self, at: np.ndarray | slice) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        shrunk = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -shrunk / ((1 + np.sqrt(n)) / self.rate + self.l2)

    def learn(self, found: np.ndarray, label: int) -> None:
        at = np.append(found, 1 << BITS)
        weights = self.weights(at)
        error = chance(weights.sum()) - label
        before = self.n[at]
        self.n[at] = after = before + error * error
        self.z[at] += error - (np.sqrt(after) - np.sqrt(before)) / self.rate * weights


def chance(total: float) -> float:
    return float(1 / (1 + np.exp(-np.clip(total, -30, 30))))


def train(
    docs: DataFrame, labels: DataFrame, max_rows: int = 10_000, epochs: int = 6, may_learn: Column | None = None
) -> np.ndarray:
    """Fit weights on about ``max_rows`` labelled documents, the intercept last.

    ``labels`` has ``doc_id`` and ``toxic``; rows with a null in either are left
    out, and a document labelled both ways counts as toxic. ``may_learn`` filters
    the labels. Documents are picked and ordered by a hash of their id, so reruns
    agree. Learning is sequential and runs in one task, which ``max_rows``
    bounds. Without labelled rows all weights are zero.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull())
    known = known.where(may_learn) if may_learn is not None else known
    known = known.groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    part = min(1.0, max_rows / max(1, known.count()))
    order = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40))
    sample = known.where(order < int(part * (1 << 40)))
    picked = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")

    def make_worker() -> Worker:
        hashes = WordHashes()
        return lambda texts: [[features(text, hashes).astype(np.int32).tobytes() for text in texts]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [
            (np.frombuffer(found, np.int32).astype(np.int64), label)
            for batch in batches
            for label, found in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())
        ]
        model = FollowTheLeader()
        for _ in range(epochs):
            for found, label in rows:
                model.learn(found, label)
        weights = model.weights(slice(None))
        used = np.flatnonzero(weights)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(weights[used])], ["slot", "weight"])

    hashed = map_texts(picked, [order.alias("order"), "toxic"], "text", {"found": "binary"}, make_worker)
    learned = hashed.repartition(1).sortWithinPartitions("order", "toxic", "found")
    rows = learned.mapInArrow(run, "slot long, weight double").toPandas()
    weights = np.zeros((1 << BITS) + 1)
    weights[rows["slot"].to_numpy(np.int64)] = rows["weight"]
    return weights


def toxicity(docs: DataFrame, weights: np.ndarray, keep: list, text_col: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 from a score of 0.5) to the columns ``keep``.

    Null and empty texts get the score of a text without known words.
    """
    used = np.flatnonzero(weights)
    shared = docs.sparkSession.sparkContext.broadcast((used, weights[used]))

    def make_worker() -> Worker:
        slots, values = shared.value
        table = np.zeros((1 << BITS) + 1)
        table[slots] = values
        hashes = WordHashes()

        def work(texts: list[bytes | None]):
            scores = [chance(table[features(text, hashes)].sum() + table[-1]) for text in texts]
            return scores, [int(score >= 0.5) for score in scores]

        return work

    return map_texts(docs, keep, text_col, {"score": "double", "predicted": "int"}, make_worker)
