"""Wide rows, packed into one column while they are shuffled.

A row keeps 16 bytes or more for each text column, however short the text. In one
packed text the values follow each other, so grouping by whole rows moves and
holds several times fewer bytes. Packing is exact: equal rows, NULLs included,
have equal packed texts, and different rows different ones.

Rows that are only dealt out anew need not be told apart on the way. They travel
in pieces of many rows, compressed column by column, which are smaller still.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# In packed values each escape sign is followed by e (itself), s (a separator) or n (NULL).
SEPARATOR, ESCAPE = "\x1f", "\x1b"
PACKED = "__texts"

# Size of the rows that a task holds before it cuts them into pieces.
HELD_BYTES = 32 << 20


def text_columns(df: DataFrame) -> list[str]:
    """The columns that can be packed: text compared byte by byte."""
    return [f.name for f in df.schema.fields if f.dataType == StringType()]


def _replaced(c: Column, old: str, new: str) -> Column:
    return F.replace(c, F.lit(old), F.lit(new))


def packed(names: Sequence[str]) -> Column:
    """The values of the text columns ``names`` as one text."""
    def escaped(c: Column) -> Column:
        return _replaced(_replaced(c, ESCAPE, ESCAPE + "e"), SEPARATOR, ESCAPE + "s")

    return F.concat_ws(SEPARATOR, *(F.coalesce(escaped(F.col(f"`{name}`")), F.lit(ESCAPE + "n")) for name in names)).alias(PACKED)


def unpacked(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """``df`` with the columns ``names`` in place of their packed text."""
    if not names:
        return df.drop(PACKED)

    def value(c: Column) -> Column:
        plain = _replaced(_replaced(c, ESCAPE + "s", SEPARATOR), ESCAPE + "e", ESCAPE)
        return F.when(c != ESCAPE + "n", plain)

    # Most rows hold no escape sign, so their values are taken as they are.
    parts = F.split(PACKED, SEPARATOR)
    values = df.withColumn(PACKED, F.when(F.contains(F.col(PACKED), F.lit(ESCAPE)), F.transform(parts, value)).otherwise(parts))
    return values.select("*", *(F.col(PACKED)[i].alias(name) for i, name in enumerate(names))).drop(PACKED)


def row_counts(df: DataFrame, count: str) -> DataFrame:
    """Each distinct row once (NULLs equal), with the number of its copies as ``count``."""
    texts = text_columns(df)
    others = [F.col(f"`{name}`") for name in df.columns if name not in texts]
    counts = df.select(*others, packed(texts)).groupBy(*others, PACKED).agg(F.count("*").alias(count))
    return unpacked(counts, texts).select(*(F.col(f"`{name}`") for name in df.columns), count)


def distinct_rows(df: DataFrame) -> DataFrame:
    """The rows of ``df.distinct()``."""
    return row_counts(df, "__copies").drop("__copies")


def spread_rows(df: DataFrame, n: int) -> DataFrame:
    """The rows of ``df`` in any order, spread evenly over ``n`` partitions."""
    if "YearMonthIntervalType" in repr(df.schema):  # Python can't hold these values.
        return df.repartition(n)
    # Names may hold dots, which would be taken for paths.
    plain = df.toDF(*(f"c{i}" for i in range(len(df.columns))))
    texts = [(name, "ascending") for name in text_columns(plain)]

    def pieces(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId()
        cuts = [rows.num_rows * i // n for i in range(n + 1)]
        for i, (start, end) in enumerate(zip(cuts, cuts[1:])):
            if end > start:
                piece = rows.slice(start, end - start)
                out = pa.BufferOutputStream()
                # Equal texts that stand together take almost no room.
                pq.write_table(piece.sort_by(texts) if texts else piece, out, compression="zstd")
                yield pa.record_batch({"target": pa.array([(first + i) % n], pa.int32()), "piece": pa.array([out.getvalue().to_pybytes()], pa.binary())})

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += batch.nbytes
            if size >= HELD_BYTES:
                yield from pieces(pa.Table.from_batches(held))
                held, size = [], 0
        if held:
            yield from pieces(pa.Table.from_batches(held))

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in batch.column("piece"):
                yield from pq.read_table(pa.BufferReader(piece.as_buffer())).to_batches(max_chunksize=10_000)

    return plain.mapInArrow(pack, "target int, piece binary").repartitionById(n, "target").mapInArrow(unpack, df.schema)
