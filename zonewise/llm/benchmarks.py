"""Documents that contain benchmark passages, also with other numbers or names in them."""

from __future__ import annotations

import itertools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructType

from zonewise.llm.components import saved
from zonewise.llm.text import KEPT_WORDS, text_slices

# Signs of arithmetic count as words between numbers or brackets.
TOKEN = re.compile(
    r"\d+(?:[.,:]\d+)*|[^\W\d]+|[.!?:\n]|[-+*/=^×÷−](?:(?<=[\d)].)|(?<=[\d)]\x20.))(?=\x20?[\d(])"
)
UNITS = frozenset(
    "mm cm m km inch inches foot feet yard yards mile miles g mg kg gram grams kilograms pound pounds ounce ounces "
    "ton tons ml l liter liters litre litres gallon gallons second seconds minute minutes hour hours day days week "
    "weeks month months year years cent cents dollar dollars euro euros percent degrees kmh mph watt watts volts".split()
)

# Kinds of tokens, held in the lowest bits of their hashes.
STOP, WORD, NUMBER, UNIT, CAPITAL = range(5)

# A window with placeholders needs this many real words, since a row of
# placeholders alone would match any table of numbers or list of names.
REAL_WORDS = 3

# An odd number and its inverse modulo 2**64, for hashes from running sums.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)

# Benchmark windows mark one of 2**26 bits. The table that tasks get has 8 MB,
# whatever the number of benchmark items; more items let more windows through to
# the join, which decides.
FILTER_BITS = 26


class TokenCodes(dict):
    """Hash and kind of each token, computed once per distinct token."""

    def __missing__(self, token: str) -> int:
        plain = token.lower()
        if token in ".!?:\n":
            kind = STOP
        elif token[0].isdigit():
            kind = NUMBER
        elif plain in UNITS:
            kind = UNIT
        else:
            kind = CAPITAL if token[0].isupper() else WORD
        value = self[token] = xxhash.xxh64_intdigest(plain) & ~7 | kind
        return value


class Words:
    """The words of several texts in one row, as they are and in two forms with placeholders.

    Both forms have small codes for numbers, units and names. A unit counts as
    one after a number. A capital makes a name, in the first form only if no
    sentence starts there, in the second always.
    """

    def __init__(self, texts: list[bytes | None], codes: TokenCodes):
        if len(codes) > KEPT_WORDS:
            codes.clear()
        tokens, ends = [], []
        for text in texts:
            tokens += TOKEN.findall((text or b"").decode())
            tokens.append("\n")
            ends.append(len(tokens))
        found = np.fromiter(map(codes.__getitem__, tokens), np.uint64, len(tokens))
        kind = (found & np.uint64(7)).astype(np.int8)
        before = np.concatenate([np.array([STOP], np.int8), kind[:-1]])
        words = found | np.uint64(7)
        named = words.copy()
        named[kind == NUMBER] = NUMBER
        named[(kind == UNIT) & (before == NUMBER)] = UNIT
        forms = named.copy()
        forms[(kind == CAPITAL) & (before != STOP)] = CAPITAL
        named[kind == CAPITAL] = CAPITAL
        real = kind != STOP
        after = np.append(kind[1:], np.int8(STOP))
        self.begins, self.stops, self.turns = (before == STOP)[real], (after == STOP)[real], (after == CAPITAL)[real]
        self.words, self.forms = words[real], (forms[real], named[real])
        last = running(real)[ends]
        sizes = np.diff(last, prepend=0)
        self.text = np.repeat(np.arange(len(texts)), sizes)
        self.begin, self.end = np.repeat(last - sizes, sizes), np.repeat(last, sizes)
        self.powers = np.cumprod(np.full(len(self.words), BASE, np.uint64))
        self.inverses = np.cumprod(np.full(len(self.words), INVERSE, np.uint64))

    def windows(self, size: int, whole: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray | None]]:
        """Starts, ends and hashes of the windows of ``size`` words, and their form (None: the words themselves).

        A shorter text is one window. Windows of different sizes never have the
        same hash. One of fewer than ``whole`` words counts only where it stands
        alone, between stops, colons or line ends; one of three words may also end
        before a capital. A window with few real words is widened to the right until it
        has enough, and another time to the left, so that one of both stays
        inside a passage.
        """
        size = np.minimum(size, self.end - self.begin)
        at = np.flatnonzero(np.arange(len(self.words)) + size <= self.end)
        stop = at + size[at]
        ended = self.stops[stop - 1] | self.turns[stop - 1] & (size[at] >= REAL_WORDS)
        kept = (size[at] >= whole) | self.begins[at] & ended
        at, stop = at[kept], stop[kept]
        yield at, stop, self.hashes(self.words, at, stop, 2 * size[at]), None
        slots = 0
        for form in self.forms:
            real = running(form > CAPITAL)
            more = stop - at - real[stop] + real[at]
            new, slots = more > slots, more
            start, end = at[new], stop[new]
            right = np.maximum(end, np.searchsorted(real, real[start] + REAL_WORDS))
            inside = right <= self.end[start]
            yield start[inside], end[inside], self.hashes(form, start[inside], right[inside], 2 * size[start[inside]]), form
            left = np.searchsorted(real, real[end] - REAL_WORDS, "right") - 1
            inside = (left < start) & (left >= self.begin[start])
            yield start[inside], end[inside], self.hashes(form, left[inside], end[inside], 2 * size[start[inside]] + 1), form

    def hashes(self, form: np.ndarray, start: np.ndarray, stop: np.ndarray, salt: np.ndarray) -> np.ndarray:
        """A hash for each stretch of words, in the same time for any length."""
        total = running(form * self.powers)
        total = (total[stop] - total[start]) * self.inverses[start] + salt.astype(np.uint64)
        total = (total ^ total >> np.uint64(32)) * np.uint64(BASE)
        return total ^ total >> np.uint64(29)


def running(values: np.ndarray) -> np.ndarray:
    """Sums of the values before each place, and of all."""
    kind = np.int64 if values.dtype == bool else values.dtype
    return np.concatenate([np.zeros(1, kind), np.cumsum(values, dtype=kind)])


def window_rows(texts: DataFrame, sizes: list[int], whole: int, table: object = None) -> DataFrame:
    """The first column, ``at``, ``size``, ``window`` and ``slots`` for all windows that the bit table lets through.

    ``slots`` holds the hashes of the words that placeholders stand for.
    """
    schema = StructType(texts.schema.fields[:1])
    schema = schema.add("at", IntegerType()).add("size", IntegerType()).add("window", LongType()).add("slots", ArrayType(LongType()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = TokenCodes()
        for batch in batches:
            for part in text_slices(batch):
                row = Words(part.column(1).to_pylist(), codes)
                for at, stop, found, form in itertools.chain.from_iterable(row.windows(size, whole) for size in sizes):
                    if table is not None:
                        spot = found >> np.uint64(64 - FILTER_BITS)
                        passed = table.value[spot >> np.uint64(3)] >> (spot & np.uint64(7)).astype(np.uint8) & 1 > 0
                        at, stop, found = at[passed], stop[passed], found[passed]
                    if not len(at):
                        continue
                    values = [[]] * len(at)
                    if form is not None:
                        values = [row.words[i:k][form[i:k] <= CAPITAL].view(np.int64) for i, k in zip(at, stop)]
                    yield pa.RecordBatch.from_arrays(
                        [
                            part.column(0).take(pa.array(row.text[at])),
                            pa.array(at - row.begin[at], pa.int32()),
                            pa.array(stop - at, pa.int32()),
                            pa.array(found.view(np.int64)),
                            pa.array(values, pa.list_(pa.int64())),
                        ],
                        schema.names,
                    )

    return texts.mapInArrow(run, schema)


def bit_table(found: DataFrame) -> tuple[np.ndarray, list[int]]:
    """One bit for the leading bits of every window, and the sizes of windows; at most 2**20 rows come back."""
    spot = F.shiftrightunsigned("window", 64 - FILTER_BITS)
    bits = found.select(spot.alias("spot"), "size").groupBy(F.shiftright("spot", 6).cast("int").alias("word"))
    marks = F.bit_or(F.expr("shiftleft(1L, cast(spot & 63 as int))")).alias("bits")
    rows = bits.agg(marks, F.collect_set("size").alias("sizes")).toPandas()
    table = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    table[rows["word"].to_numpy(np.int64)] = rows["bits"].to_numpy(np.int64)
    return table.view(np.uint8), sorted({int(size) for sizes in rows["sizes"] for size in sizes})


def benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    doc_id: Column | str = "doc_id",
    size: int = 5,
    share: float = 0.8,
) -> DataFrame:
    """Return ``id``, ``item_id`` and ``share`` for every document that contains a benchmark item.

    A document contains an item if it holds at least ``share`` of the item's
    windows of ``size`` words, word for word or with numbers, names and units as
    typed placeholders. Windows with placeholders count only where these are
    filled consistently: along one copy of the passage, equal words of the item
    must stand for equal words in the document. A shorter item is one window of
    its own length, and found only where it stands alone between stops, colons or
    line ends: an item "Yes" is not in every text with that word.

    Texts are judged one by one, also if they share an id or have none. Null or
    empty texts match nothing; repeated documents or items are one match; empty
    tables give an empty result; very long texts are read whole.
    """
    context = docs.sparkSession.sparkContext
    # Different texts under one id are looked for one by one.
    items = benchmark.where(F.col("text").isNotNull() & F.col("item_id").isNotNull()).select(
        F.struct("item_id", F.xxhash64("text").alias("text")).alias("item"), F.col("text").cast("binary").alias("text")
    )
    wanted = saved(window_rows(items, [size], size).withColumnsRenamed({"slots": "item_slots", "at": "item_at"}))
    table, sizes = bit_table(wanted)
    named = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    texts = docs.select(F.struct(named.alias("id"), F.xxhash64("text").alias("text")).alias("doc"), F.col("text").cast("binary"))
    # The few windows that pass are used several times below; saving them reads the texts once.
    found = saved(window_rows(texts, sizes, size, context.broadcast(table)).drop("size"))
    pairs = candidates(found, wanted, share).join(wanted, "item").join(found, ["doc", "window"])
    pairs = pairs.withColumn("shift", F.col("at") - F.col("item_at"))
    copy = ["doc", "item", "shift"]
    filled = pairs.select(*copy, F.explode(F.arrays_zip("item_slots", "slots")).alias("slot")).groupBy(*copy, "slot.item_slots")
    clashing = filled.agg(F.min("slot.slots").alias("least"), F.max("slot.slots").alias("most")).where("least != most")
    clashing = clashing.groupBy(*copy).agg(F.collect_set("item_slots").alias("clashing"))
    # Windows that match word for word have no slots, so they always count.
    clear = F.col("clashing").isNull() | ~F.arrays_overlap("item_slots", "clashing")
    kept = pairs.join(clashing, copy, "left").where(clear)
    totals = wanted.groupBy("item").agg(F.count_distinct("item_at").alias("total"))
    shares = kept.groupBy("doc", "item").agg(F.count_distinct("item_at").alias("found")).join(totals, "item")
    best = shares.groupBy("doc.id", "item.item_id").agg(F.max(F.col("found") / F.col("total")).alias("share"))
    return best.where(F.col("share") >= share)


def candidates(found: DataFrame, wanted: DataFrame, share: float) -> DataFrame:
    """The pairs ``doc`` and ``item`` that may match: those with one of the item's rarest windows in common.

    A match lacks at most 1 - ``share`` of the item's places, so it can't avoid all
    of one place more. Taking the places whose windows are rarest in the documents
    keeps apart the many texts and items that share a stock phrase only.
    """
    often = wanted.join(found.groupBy("window").agg(F.count("*").alias("often")), "window", "left")
    places = often.groupBy("item", "item_at").agg(F.coalesce(F.sum("often"), F.lit(0)).alias("often"), F.collect_set("window").alias("windows"))
    by_item = Window.partitionBy("item")
    ranked = places.withColumns(
        {"total": F.count("*").over(by_item), "rank": F.row_number().over(by_item.orderBy("often", "item_at"))}
    )
    # The small addend keeps rounding errors from leaving out a place.
    rarest = ranked.where(F.col("rank") <= F.floor(F.col("total") * (1 - share) + 1e-6) + 1)
    return rarest.select("item", F.explode("windows").alias("window")).join(found, "window").select("doc", "item").distinct()


def contaminated_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``n_items``, ``items`` and ``share`` for every document with a benchmark item.

    ``items`` lists the item ids in order, comma-joined; ``share`` is the
    largest share of an item's windows that was found.
    """
    matches = benchmark_matches(docs, benchmark).groupBy(F.col("id").alias("doc_id"))
    return matches.agg(
        F.count("*").alias("n_items"),
        F.array_join(F.array_sort(F.collect_set("item_id")).cast("array<string>"), ",").alias("items"),
        F.max("share").alias("share"),
    )


def without_benchmarks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that contain no benchmark item, with all their columns.

    Documents are told apart by a hash of their text, so rows with a null or
    repeated id are judged by what they say.
    """
    found = benchmark_matches(docs, benchmark, F.xxhash64("text")).select(F.col("id").alias("found")).distinct()
    return docs.join(found, F.xxhash64(docs["text"]) == found["found"], "left_anti")
