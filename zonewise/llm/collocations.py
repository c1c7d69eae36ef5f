"""Phrases whose words occur together more often than their parts suggest, for each language.

Counts of phrases are read from suffix trees over words, cut off at the longest
phrase. The trees are built apart from each other, one for each group of
prefixes: a word that begins too many suffixes for one group's memory is
lengthened by the words after it, until every prefix fits.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonewise.llm.components import saved
from zonewise.llm.text import SLICE_BYTES, text_slices

# A-Z lowered, tabs as spaces, and every sign that ends a piece as a full stop.
PLAIN = bytes(
    b + 32 if 65 <= b <= 90 else 46 if b in b".,;:!?\n\x0b\x0c\r" else 32 if b == 9 else b for b in range(256)
)

# Suffixes that a group should hold, about 60 bytes each while its tree is built.
GROUP_SUFFIXES = 2_000_000

# A language's best phrases are first picked in so many parts, then among those.
PARTS = 64


def stretches(part: pa.RecordBatch) -> Iterator[tuple[str, list[bytes]]]:
    """The language and words of the texts in a batch, with a full stop between pieces.

    Texts of one language come together, in lists of bounded size that end where a piece ends.
    """
    texts = defaultdict(list)
    for lang, text in zip(*(column.to_pylist() for column in part.columns)):
        texts[lang].append((text or b"").translate(PLAIN))
    for lang, found in texts.items():
        joined = b".".join(found)
        start = 0
        while start < len(joined):
            end = joined.find(b".", start + SLICE_BYTES) + 1 or len(joined)
            yield lang, joined[start:end].replace(b".", b" . ").split()
            start = end


def prefix_counts(texts: DataFrame, depth: int, hot: object = None) -> DataFrame:
    """``lang``, ``phrase`` and ``f`` for the phrases of ``depth`` words that begin with a hot phrase one word shorter.

    Without ``hot`` all phrases of that depth are counted.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                for lang, words in stretches(part):
                    found = Counter(words)
                    if hot is not None:
                        phrases = map(b" ".join, zip(*(words[i:] for i in range(depth))))
                        known = hot.value[lang]
                        found = Counter(p for p in phrases if p.rpartition(b" ")[0] in known and b" ." not in p)
                    found.pop(b".", None)
                    if found:
                        values = [[lang] * len(found), list(found), list(found.values())]
                        yield pa.RecordBatch.from_arrays([*map(pa.array, values)], ["lang", "phrase", "f"])

    counted = texts.mapInArrow(run, "lang string, phrase binary, f long").groupBy("lang", "phrase").agg(F.sum("f").alias("f"))
    return saved(counted.select("lang", F.col("phrase").cast("string").alias("phrase"), "f"))


def suffix_rows(words: list[bytes], longest: int) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """The words in use, the distinct suffixes of two words or more in order, and how often each occurs.

    A suffix has up to ``longest`` words, as numbers of words; 0 fills it up after the end of its piece.
    """
    numbers = {b".": 0}
    codes = np.fromiter((numbers.setdefault(word, len(numbers)) for word in words), np.int32, len(words))
    codes = np.concatenate([codes, np.zeros(longest, np.int32)])
    columns = [codes[: len(words)]]
    for at in range(1, longest):
        columns.append(np.where(columns[-1] == 0, 0, codes[at : len(words) + at]))
    rows = np.stack(columns)[:, columns[1] > 0]
    rows = rows[:, np.lexsort(rows[::-1])]
    starts = np.flatnonzero(changes(rows))
    return list(numbers), rows[:, starts], np.diff(starts, append=rows.shape[1])


def changes(rows: np.ndarray) -> np.ndarray:
    """Whether each column differs from the one before it."""
    new = np.ones(rows.shape[1], bool)
    new[1:] = (rows[:, 1:] != rows[:, :-1]).any(0)
    return new


def deal(words: list[bytes], rows: np.ndarray, hot: set[bytes], groups: int) -> np.ndarray:
    """The group of each suffix, by its shortest prefix that isn't hot."""
    group = np.zeros(rows.shape[1], np.int32)
    left = np.arange(rows.shape[1])
    for depth in range(1, len(rows) + 1):
        prefixes = rows[:depth, left]
        starts = np.flatnonzero(changes(prefixes))
        names = [b" ".join(words[w] for w in prefix if w) for prefix in prefixes[:, starts].T.tolist()]
        sizes = np.diff(starts, append=len(left))
        group[left] = np.repeat([xxhash.xxh64_intdigest(name) % groups for name in names], sizes)
        left = left[np.repeat([name in hot for name in names], sizes)]
        if not len(left):
            break
    return group


def dealt_suffixes(texts: DataFrame, longest: int, plan: object) -> DataFrame:
    """Blocks of suffixes for each ``lang`` and ``group``: the words in use, their numbers in each suffix, and counts."""
    names = ["lang", "group", "words", "suffixes", "counts"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups, hot = plan.value
        for batch in batches:
            for part in text_slices(batch):
                for lang, found in stretches(part):
                    words, rows, counts = suffix_rows(found, longest)
                    group = deal(words, rows, hot[lang], groups.get(lang, 1))
                    order = np.argsort(group, kind="stable")
                    edges = np.flatnonzero(np.diff(group[order], prepend=-1, append=-1))
                    blocks = []
                    for start, end in zip(edges, edges[1:]):
                        at = order[start:end]
                        # Number 0 comes first in every block, so that it keeps its meaning.
                        used, again = np.unique(np.append(rows[:, at].ravel(), 0), return_inverse=True)
                        again = again[:-1].astype("<u2" if len(used) <= 1 << 16 else "<u4")
                        said = b" ".join([b"", *(words[w] for w in used[1:])])
                        blocks.append((lang, int(group[at[0]]), said, again.tobytes(), counts[at].astype("<u4").tobytes()))
                    if blocks:
                        yield pa.RecordBatch.from_arrays([*map(pa.array, zip(*blocks))], names)

    return texts.mapInArrow(run, "lang string, group long, words binary, suffixes binary, counts binary")


def tree_counts(blocks: DataFrame, longest: int, least: int, plan: object) -> DataFrame:
    """``lang``, ``phrase`` and ``f`` of all phrases from two words on that occur ``least`` times.

    Each group builds its own tree from the root down: the suffixes below a node
    are told apart by their next word, and a node's count is the total of its
    leaves. Branches below ``least`` are dropped at once. Hot phrases, which
    several groups share, are left out.
    """

    def build(key: tuple, table: pa.Table) -> pa.Table:
        lang = key[0].as_py()
        numbers: dict[bytes, int] = {b"": 0}
        parts, counts = [], []
        for words, suffixes, times in zip(*(table[name].to_pylist() for name in ("words", "suffixes", "counts"))):
            own = np.array([numbers.setdefault(word, len(numbers)) for word in words.split(b" ")], np.int32)
            counts.append(np.frombuffer(times, "<u4"))
            kind = f"<u{len(suffixes) // (longest * len(counts[-1]))}"
            parts.append(own[np.frombuffer(suffixes, kind).reshape(longest, -1)])
        rows, times, words = np.concatenate(parts, 1), np.concatenate(counts), list(numbers)
        node = np.zeros(len(times), np.int64)
        phrases, totals = [], []
        for depth in range(1, longest + 1):
            going = rows[depth - 1] > 0
            rows, times, node = rows[:, going], times[going], node[going]
            _, first, branch = np.unique(node * len(words) + rows[depth - 1], return_index=True, return_inverse=True)
            total = np.bincount(branch, times, len(first)).astype(np.int64)
            often = total >= least
            if depth > 1:
                found = [b" ".join(words[w] for w in row) for row in rows[:depth, first[often]].T.tolist()]
                whole = np.array([phrase not in plan.value[1][lang] for phrase in found], bool)
                phrases += [phrase.decode() for phrase, kept in zip(found, whole) if kept]
                totals += total[often][whole].tolist()
            going = often[branch]
            rows, times, node = rows[:, going], times[going], branch[going]
        return pa.table({"lang": pa.array([lang] * len(phrases), pa.string()), "phrase": pa.array(phrases, pa.string()), "f": pa.array(totals, pa.int64())})

    return blocks.groupBy("lang", "group").applyInArrow(build, "lang string, phrase string, f long")


def phrase_counts(texts: DataFrame, longest: int, least: int, group_suffixes: int = GROUP_SUFFIXES) -> tuple[DataFrame, DataFrame]:
    """The phrases of up to ``longest`` words that occur ``least`` times, and the number of words of each language.

    What comes back to the driver are languages and phrases that occur more than
    ``group_suffixes`` times: no more than the number of words divided by that.
    """
    context = texts.sparkSession.sparkContext
    words = prefix_counts(texts, 1)
    totals = words.groupBy("lang").agg(F.sum("f").alias("n"))
    groups = {r["lang"]: math.ceil(r["n"] / group_suffixes) for r in totals.where(F.col("n") > group_suffixes).collect()}
    hot: defaultdict[str, set[bytes]] = defaultdict(set)
    known, counted = [words], words
    for depth in range(2, longest + 1):
        longer = defaultdict(set)
        for row in counted.where(F.col("f") > group_suffixes).collect():
            longer[row["lang"]].add(row["phrase"].encode())
        if not longer:
            break
        for lang, phrases in longer.items():
            hot[lang] |= phrases
        if depth < longest:
            counted = prefix_counts(texts, depth, context.broadcast(longer))
            known.append(counted.where(F.col("f") > group_suffixes))
    plan = context.broadcast((groups, hot))
    found = tree_counts(dealt_suffixes(texts, longest, plan), longest, least, plan)
    for more in known:
        found = found.unionByName(more.where(F.col("f") >= least))
    return saved(found), totals


def collocations(
    docs: DataFrame,
    least: int = 30,
    longest: int = 4,
    covered_percent: int = 80,
    best: int = 2_000,
    lang_col: str = "lang",
    text_col: str = "text",
    group_suffixes: int = GROUP_SUFFIXES,
) -> DataFrame:
    """The ``best`` phrases of each language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    Texts are lower-cased (A-Z) and fall into pieces at ``.,;:!?`` and line ends.
    A phrase has 2 to ``longest`` words of one piece and occurs ``a`` times,
    ``least`` or more. It is cut in two where its ``score`` is lowest: 2,000,000 *
    ``a`` / (``l`` + ``r``), rounded down, with how often both parts occur.
    Phrases inside a longer one that occurs ``covered_percent`` as often are left
    out. ``n`` counts the words of the language.

    Null languages count as ``und``, null texts as empty; repeated rows count
    each time; an empty table gives an empty result.
    """
    texts = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.col(text_col).cast("binary").alias("text"))
    counts, totals = phrase_counts(texts, longest, least, group_suffixes)
    words = F.split("phrase", " ")
    phrases = counts.where(F.size(words) > 1).select("lang", "phrase", F.col("f").alias("a"), words.alias("words"))

    cuts = phrases.select("*", F.explode(F.expr("sequence(1, size(words) - 1)")).alias("k"))
    cuts = cuts.withColumns(
        {"left": F.expr("array_join(slice(words, 1, k), ' ')"), "right": F.expr("array_join(slice(words, k + 1, size(words)), ' ')")}
    )
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("f").alias(name)), ["lang", side])
    # Decimals, since the product may pass 64 bits.
    score = F.expr("CAST(a AS DECIMAL(20, 0)) * 2000000 div (CAST(l AS DECIMAL(20, 0)) + r)")
    lowest = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    scored = cuts.groupBy("lang", "phrase", "a").agg(lowest)

    size = F.expr("sequence(2, size(words) - 1)")
    inner = phrases.where(F.size("words") > 2).select("lang", "a", "words", F.explode(size).alias("size"))
    inner = inner.select("lang", "a", "words", "size", F.explode(F.expr("sequence(1, size(words) - size + 1)")).alias("at"))
    inner = inner.groupBy("lang", F.expr("array_join(slice(words, at, size), ' ')").alias("phrase")).agg(F.max("a").alias("longer"))
    kept = scored.join(inner, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (F.col("longer").cast("decimal(20,0)") * 100 < F.col("a").cast("decimal(20,0)") * covered_percent)
    )

    order = [F.col("cut.score").desc(), F.col("a").desc(), F.col("phrase")]
    in_part = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(PARTS))).orderBy(*order)
    first = kept.withColumn("rank", F.row_number().over(in_part)).where(F.col("rank") <= best)
    ranked = first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
    return ranked.where(F.col("rank") <= best).join(totals, "lang").select(
        "lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", F.col("cut.score").cast("long").alias("score")
    )
