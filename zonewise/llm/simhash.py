"""Near-duplicate documents by SimHash fingerprints and vantage-point trees."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonewise.llm.components import components, saved
from zonewise.llm.text import Worker, map_texts, whole_rows

BITS = 64
SEED = 42
LEAF = 48

# Rows of shards gathered before whole shards among them are searched.
SHARD_ROWS = 200_000

# Places among which the fingerprints of one component are dealt.
SPREAD = 32


def fingerprint(text: bytes | None, shingle: int) -> int:
    """SimHash of the text's word shingles, as a signed 64-bit number."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    count = max(1, len(words) - shingle + 1)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[: count - 1] + 1).tolist()]
    stops = ends[min(shingle, len(words)) - 1 :].tolist()
    joined = b" ".join(words)
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(joined[a:b], SEED) for a, b in zip(starts, stops)])
    return majority(np.frombuffer(hashes, np.uint8).reshape(count, 8))


def majority(digests: np.ndarray) -> int:
    """The bits set in over half of the rows, which hold big-endian 8-byte hashes."""
    ones = np.unpackbits(digests, axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(digests)).view(">i8")[0])


def fingerprints(docs: DataFrame, keep: list, shingle: int = 4, text_col: str = "text") -> DataFrame:
    """Add ``code``, the SimHash fingerprint of each text, to the columns ``keep``."""

    def make_worker() -> Worker:
        return lambda texts: [[fingerprint(text, shingle) for text in texts]]

    return map_texts(docs, keep, text_col, {"code": "long"}, make_worker)


def far(codes: np.ndarray, code: np.uint64) -> np.ndarray:
    return np.bitwise_count(codes ^ code)


class VantageTree:
    """Fingerprints split by their Hamming distance from a vantage point, again and again."""

    def __init__(self, codes: np.ndarray):
        self.left = len(codes)
        self.inner = self.outer = None
        self.codes = codes
        if len(codes) > LEAF:
            self.point = codes[0]
            distance = far(codes, self.point)
            self.radius = int(np.median(distance))
            inside = distance <= self.radius
            if not inside.all():
                self.inner, self.outer = VantageTree(codes[inside]), VantageTree(codes[~inside])

    def take(self, code: np.uint64, reach: int) -> list[np.ndarray]:
        """Remove and return the fingerprints within ``reach`` of ``code``.

        By the triangle inequality, a branch can only hold some if its side of
        the vantage point's circle comes within ``reach``.
        """
        if not self.left:
            return []
        if self.inner is None:
            near = far(self.codes, code) <= reach
            found = [self.codes[near]] if near.any() else []
            self.codes = self.codes[~near]
        else:
            distance = int(np.bitwise_count(self.point ^ code))
            found = self.inner.take(code, reach) if distance - reach <= self.radius else []
            if distance + reach > self.radius:
                found += self.outer.take(code, reach)
        self.left -= sum(map(len, found))
        return found


def shard_links(codes: np.ndarray, reach: int) -> Iterator[tuple[np.uint64, np.ndarray]]:
    """Links that join all fingerprints of a shard which chains of near pairs connect.

    Every fingerprint is searched once against those not reached yet, so a group
    of many near copies costs one link each, not one for every pair.
    """
    tree = VantageTree(codes)
    for start in codes:
        waiting = [start] if len(tree.take(start, 0)) else []
        while waiting and tree.left:
            code = waiting.pop()
            for near in tree.take(code, reach):
                waiting.extend(near)
                yield code, near


def near_links(codes: DataFrame, reach: int = 4) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints ``code`` within ``reach`` bits.

    The 64 bits fall into ``reach + 2`` groups. Two fingerprints that differ in
    at most ``reach`` bits agree in two whole groups, so they meet in the shard
    of that pair of groups: the shards overlap, each fingerprint lies in one for
    every pair, and no near pair is missed. Inside a shard, a vantage-point tree
    finds the exact pairs.
    """
    edges = np.linspace(0, BITS, reach + 3).astype(int)
    masks = [((1 << int(b - a)) - 1) << int(a) for a, b in zip(edges, edges[1:])]
    signed = [m - (1 << BITS) if m >> (BITS - 1) else m for m in (x | y for x, y in combinations(masks, 2))]
    shards = F.explode(
        F.array(*(F.struct(F.lit(n).alias("pair"), F.col("code").bitwiseAND(F.lit(m)).alias("bits")) for n, m in enumerate(signed)))
    )
    spread = codes.select("code", shards.alias("shard")).select("shard.pair", "shard.bits", "code")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pair, bits, code in whole_shards(batches):
            change = np.flatnonzero((np.diff(pair) != 0) | (np.diff(bits) != 0)) + 1
            starts, ends = np.append(0, change), np.append(change, len(code))
            several = ends - starts > 1
            a, b = [], []
            for start, end in zip(starts[several], ends[several]):
                for one, others in shard_links(code[start:end].view(np.uint64), reach):
                    a.append(np.full(len(others), one))
                    b.append(others)
            if a:
                links = [pa.array(np.concatenate(side).view(np.int64)) for side in (a, b)]
                yield pa.RecordBatch.from_arrays(links, ["a", "b"])

    dealt = spread.repartition("pair", "bits").sortWithinPartitions("pair", "bits")
    return dealt.mapInArrow(run, "a long, b long")


def whole_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """Gather sorted rows until they hold at least one whole shard, keeping the last for later."""
    held: list[list[np.ndarray]] = []
    rows = 0
    for batch in batches:
        held.append([column.to_numpy() for column in batch.columns])
        rows += batch.num_rows
        if rows < SHARD_ROWS:
            continue
        columns = [np.concatenate(parts) for parts in zip(*held)]
        pair, bits, _ = columns
        last = int(np.argmax((pair == pair[-1]) & (bits == bits[-1])))
        if last:
            yield [column[:last] for column in columns]
        held, rows = [[column[last:] for column in columns]], len(pair) - last
    if rows:
        yield [np.concatenate(parts) for parts in zip(*held)]


def near_duplicates(
    docs: DataFrame, shingle: int = 4, reach: int = 4, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return ``id_col``, ``fingerprint`` and ``component_id`` for every document.

    Two documents are linked if their fingerprints differ in at most ``reach``
    of 64 bits; ``component_id`` is the smallest id that links lead to, the
    document's own included. Texts that are null or have no word share the
    fingerprint zero and are linked like any other. Repeated rows stay; a null
    id stays and is never a ``component_id`` unless its whole component has none.

    Copies collapse to one fingerprint before any comparison, and only links
    between distinct fingerprints are shuffled.
    """
    coded = saved(fingerprints(docs, [F.col(id_col).alias("id")], shingle, text_col))
    roots = fingerprint_roots(coded.groupBy("code").agg(F.min("id").alias("low")), reach)
    return coded.join(roots, "code").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id"
    )


def fingerprint_roots(distinct: DataFrame, reach: int) -> DataFrame:
    """The smallest ``low`` of each fingerprint's component, as ``component_id``.

    A component may hold much of the corpus. Its smallest id therefore goes to
    ``SPREAD`` places, among which the component's fingerprints are dealt.
    """
    linked = components(near_links(distinct.select("code"), reach)).withColumnRenamed("node", "code")
    lowest = distinct.join(linked, "code").groupBy("root").agg(F.min("low").alias("component_id"))
    lowest = lowest.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    part = F.pmod(F.xxhash64("code"), F.lit(SPREAD)).cast("int")
    rooted = distinct.join(linked, "code", "left").select("code", "low", F.coalesce("root", "code").alias("root"), part.alias("part"))
    return rooted.join(lowest, ["root", "part"], "left").select("code", F.coalesce("component_id", "low").alias("component_id"))


def one_of_each_group(docs: DataFrame, shingle: int = 4, reach: int = 4) -> DataFrame:
    """The documents without near copies: of each group, the one with the smallest id stays.

    All columns are returned, whatever their names. Groups are those of
    ``near_duplicates``. Among documents with the same smallest id, one text stays;
    a document without id stays only in a group that has no id at all.
    """
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("text"))
    coded = saved(fingerprints(docs, [key.alias("key")], shingle))
    distinct = coded.groupBy("code").agg(F.min("key").alias("low"))
    chosen = fingerprint_roots(distinct, reach).select(F.col("component_id").alias("key")).distinct()
    copies = coded.join(chosen, "key").groupBy("key").agg(F.count("*").alias("copies"))
    keyed = whole_rows(docs, key.alias("key"))
    once = keyed.join(copies.where("copies = 1"), "key", "left_semi")
    repeated = keyed.join(copies.where("copies > 1"), "key", "left_semi")
    return once.unionByName(repeated.dropDuplicates(["key"])).select("row.*")
