"""Helpers for operators that read whole texts in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, BooleanType, DoubleType, IntegerType, LongType, StringType, StructType

TYPES = {
    "boolean": (BooleanType(), pa.bool_()),
    "int": (IntegerType(), pa.int32()),
    "long": (LongType(), pa.int64()),
    "double": (DoubleType(), pa.float64()),
    "string": (StringType(), pa.string()),
    "binary": (BinaryType(), pa.binary()),
}

# Bytes of text handed to a worker function at once; a longer text comes alone.
SLICE_BYTES = 3_000_000

# Most distinct words whose hashes a task keeps.
KEPT_WORDS = 500_000

# A-Z lowered, every other ASCII byte that is neither digit nor letter a space;
# bytes above 127 belong to letters outside ASCII and stay.
PLAIN_WORDS = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256)
)

Worker = Callable[[list[bytes | None]], Sequence]


def plain_words(text: bytes | None) -> list[bytes]:
    """Runs of ASCII letters, digits and non-ASCII characters, with A-Z lowered."""
    return (text or b"").translate(PLAIN_WORDS).split()


class WordHashes(dict):
    """Hash of each word, computed once per distinct word."""

    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        if len(self) > KEPT_WORDS:
            self.clear()
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def text_slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Cut a batch whose last column holds the texts into parts of bounded size."""
    sizes = pc.fill_null(pc.binary_length(batch.column(batch.num_columns - 1)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // SLICE_BYTES
    edges = [0, *(np.flatnonzero(np.diff(part)) + 1), len(part)]
    for start, end in zip(edges, edges[1:]):
        if end > start:
            yield batch.slice(start, end - start)


def map_texts(
    docs: DataFrame, keep: list, text_col: str, fields: dict[str, str], make_worker: Callable[[], Worker]
) -> DataFrame:
    """Add columns computed from whole texts, without a shuffle.

    ``keep`` names the columns that pass through. ``make_worker`` runs once in
    each task and returns a function from a list of texts (UTF-8 bytes, or None)
    to one sequence of values for each of ``fields``.
    """
    source = docs.select(*keep, F.col(text_col).cast("binary").alias("text_bytes"))
    schema = StructType(source.schema.fields[:-1])
    for name, kind in fields.items():
        schema = schema.add(name, TYPES[kind][0])
    names, kinds = schema.names, [TYPES[kind][1] for kind in fields.values()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        worker = make_worker()
        for batch in batches:
            for part in text_slices(batch):
                added = worker(part.column(part.num_columns - 1).to_pylist())
                arrays = [*part.columns[:-1], *(pa.array(v, kind) for v, kind in zip(added, kinds, strict=True))]
                yield pa.RecordBatch.from_arrays(arrays, names)

    return source.mapInArrow(run, schema)


def whole_rows(docs: DataFrame, *more: Column) -> DataFrame:
    """All columns as one column ``row`` beside the text and ``more``, so that added columns clash with none."""
    return docs.select(F.struct(*(docs[f"`{name}`"] for name in docs.columns)).alias("row"), F.col("text"), *more)
