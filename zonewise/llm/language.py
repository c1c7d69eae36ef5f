"""Language identification with character language models."""

from __future__ import annotations

from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonewise.llm.text import Worker, map_texts, text_slices

# Every character falls in one of 64 classes, so a 4-gram is a 24-bit hash and a
# language's model holds at most 2**24 entries, however large the corpus.
BITS = 6
ORDER = 4
SPACE, EDGE = 0, 63

DISCOUNT = 0.75
UNKNOWN = "und"


@cache
def classes() -> np.ndarray:
    """Class of each code point: a-z have one each, other letters share 36, the rest is space."""
    table = np.zeros(0x110000, np.uint8)
    letters = [c for c in range(0x110000) if chr(c).isalpha()]
    table[letters] = [27 + c % 36 for c in letters]
    table[ord("a") : ord("z") + 1] = np.arange(1, 27)
    return table


def grams(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """The 4-gram hash that ends at each character, runs of non-letters counting as one
    space, and the number of such hashes in each text."""
    edge = np.full(ORDER - 1, EDGE, np.uint8)
    parts, sizes = [], []
    for text in texts:
        points = np.frombuffer((text or b"").decode().lower().encode("utf-32-le"), np.uint32)
        codes = classes()[points]
        codes = codes[(codes != SPACE) | (np.diff(codes, prepend=1) != 0)]
        parts += [edge, codes]
        sizes.append(len(codes))
    codes = np.concatenate([*parts, edge]).astype(np.int32)
    joined = codes[: -ORDER + 1]
    for k in range(1, ORDER):
        joined = (joined << BITS) | codes[k : len(codes) - ORDER + 1 + k]
    return joined[joined & EDGE != EDGE], np.array(sizes, np.int64)


class CharacterModel:
    """Interpolated Kneser-Ney model of one language over sorted hash arrays."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray):
        self.levels = []
        order = np.argsort(keys)
        keys, counts = keys[order].astype(np.int64), counts[order].astype(np.float64)
        self.keys, self.counts = keys, counts
        for k in range(ORDER, 0, -1):
            contexts, start = np.unique(keys >> BITS, return_index=True)
            totals = np.add.reduceat(counts, start)
            kinds = np.diff(start, append=len(keys))
            self.levels.append((keys, counts, contexts, totals, kinds))
            # A shorter gram counts the different characters seen before it.
            keys, before = np.unique(keys & ((1 << BITS * (k - 1)) - 1), return_counts=True)
            counts = before.astype(np.float64)

    def log2(self, asked: np.ndarray) -> np.ndarray:
        """Log probability of the last character of each gram after the others."""
        chance = np.full(len(asked), 1 / (1 << BITS))
        for k, (keys, counts, contexts, totals, kinds) in zip(range(1, ORDER + 1), reversed(self.levels)):
            gram = asked.astype(np.int64) & ((1 << BITS * k) - 1)
            at = np.minimum(np.searchsorted(keys, gram), len(keys) - 1)
            count = np.where(keys[at] == gram, counts[at], 0)
            on = np.minimum(np.searchsorted(contexts, gram >> BITS), len(contexts) - 1)
            known = contexts[on] == gram >> BITS
            mixed = (np.maximum(count - DISCOUNT, 0) + DISCOUNT * kinds[on] * chance) / totals[on]
            chance = np.where(known, mixed, chance)
        return np.log2(chance)


class LanguageModels:
    """One character model per language, and how badly a text may fit before it is rejected.

    Each language's own training text costs ``own`` bits a character under its
    model, and the text of the closest other language ``other`` bits. A document
    is rejected if it costs more than the middle of the two, plus ``SPREAD``
    standard deviations of the mean over its length.
    """

    SPREAD = 6.0

    def __init__(self, counts: pd.DataFrame):
        """``counts`` has ``lang``, ``gram`` and ``n``."""
        groups = sorted(counts.groupby("lang"), key=lambda group: group[0])
        self.names = [name for name, _ in groups]
        self.models = [CharacterModel(g["gram"].to_numpy(), g["n"].to_numpy()) for _, g in groups]
        cost = np.array([[-np.average(m.log2(text.keys), weights=text.counts) for text in self.models] for m in self.models])
        cost = cost.reshape(len(groups), len(groups))
        own = cost.diagonal()
        other = np.where(np.eye(len(groups), dtype=bool), BITS, cost).min(axis=1, initial=BITS)
        self.bound = (own + np.maximum(other, own)) / 2
        self.deviation = np.array(
            [np.sqrt(np.average((m.log2(m.keys) + c) ** 2, weights=m.counts)) for m, c in zip(self.models, own)]
        )

    def best(self, texts: list[bytes | None]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, its share of the likelihood, and whether the text is rejected."""
        found, sizes = grams(texts)
        numbers, distinct = pd.factorize(found)
        start = np.cumsum(sizes) - sizes
        cost = np.zeros((len(self.names), len(texts)))
        filled = sizes > 0
        for row, model in zip(cost, self.models):
            if len(found):
                row[filled] = -np.add.reduceat(model.log2(distinct)[numbers], start[filled])
        has_letter = np.zeros(len(texts), bool)
        if len(found):
            has_letter[filled] = np.maximum.reduceat(found & EDGE, start[filled]) > SPACE
        if not self.names:
            return [UNKNOWN] * len(texts), np.zeros(len(texts)), np.ones(len(texts), bool)
        best = cost.argmin(axis=0)
        lowest = cost.min(axis=0)
        share = np.where(has_letter, 1 / np.exp2(np.maximum(lowest - cost, -1000)).sum(axis=0), 0.0)
        size = np.maximum(sizes, 1)
        rejected = ~has_letter | (lowest / size > self.bound[best] + self.SPREAD * self.deviation[best] / np.sqrt(size))
        return [self.names[b] if ok else UNKNOWN for b, ok in zip(best, has_letter)], share, rejected


def labelled_sample(docs: DataFrame, max_docs: int, id_col: str, lang_col: str, text_col: str) -> DataFrame:
    """``lang`` and ``text`` of about ``max_docs`` documents of each language, all if it has fewer.

    A hash of id and text picks them, so reruns agree.
    """
    order = F.pmod(F.xxhash64(id_col, text_col), F.lit(1 << 40))
    labelled = docs.where(F.col(lang_col).isNotNull()).select(F.col(lang_col).cast("string").alias("lang"), text_col, id_col)
    part = F.least(max_docs / F.count("*"), F.lit(1.0)) * (1 << 40)
    # One row a language, of which each also has a model on every worker.
    parts = F.broadcast(labelled.groupBy("lang").agg(part.alias("part")))
    picked = labelled.where(F.col(text_col).isNotNull()).join(parts, "lang").where(order < F.col("part"))
    return picked.select("lang", F.col(text_col).cast("binary").alias("text"))


def gram_counts(texts: DataFrame) -> DataFrame:
    """How often each 4-gram hash occurs in the texts of each language, given as ``lang`` and ``text``."""

    def run(batches):
        for batch in batches:
            for part in text_slices(batch):
                found, sizes = grams(part.column(1).to_pylist())
                langs = part.column(0).dictionary_encode()
                lang = np.repeat(langs.indices.to_numpy().astype(np.int64), sizes)
                keys, distinct = pd.factorize(lang << BITS * ORDER | found)
                names = langs.dictionary.take(pa.array(distinct >> BITS * ORDER))
                yield pa.RecordBatch.from_arrays(
                    [names, pa.array(distinct & ((1 << BITS * ORDER) - 1)), pa.array(np.bincount(keys))],
                    ["lang", "gram", "n"],
                )

    counts = texts.mapInArrow(run, "lang string, gram long, n long")
    return counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def train(
    docs: DataFrame, max_docs: int = 20_000, id_col: str = "doc_id", lang_col: str = "lang", text_col: str = "text"
) -> LanguageModels:
    """Fit one model per non-null language on about ``max_docs`` of its documents.

    Whole texts are counted in Spark. What comes back is one row for each language
    and different 4-gram hash of the sample, which ``max_docs`` keeps small: texts of
    one language repeat most of their 4-grams. Null texts are left out, repeated rows
    count one by one, and an empty table gives no model.
    """
    return LanguageModels(gram_counts(labelled_sample(docs, max_docs, id_col, lang_col, text_col)).toPandas())


def identify(docs: DataFrame, models: LanguageModels, keep: list, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``rejected`` to the columns ``keep``.

    The language with the lowest cross-entropy per character wins; ``score`` is
    its share of the likelihood. A text that is null or has no letter is ``und``
    with score 0, and rejected; so is every text if no language was learned.
    Very long texts are judged whole, repeated rows one by one, and an empty table
    gives an empty result. Only the text is read, so other columns may hold nulls
    or any names.
    """
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def make_worker() -> Worker:
        return shared.value.best

    return map_texts(docs, keep, text_col, {"lang_pred": "string", "score": "double", "rejected": "boolean"}, make_worker)
