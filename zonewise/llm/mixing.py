"""Mix sources to target weights by handing out equal blocks of words."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonewise.llm.components import saved
from zonewise.session import stored

# Words are runs of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"

# A source is never taken more often than this.
MOST_TIMES = 3

# About this many documents of a source share a shard.
SHARD_DOCS = 2_000


def source_targets(sources: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Add ``target``: how many words the mix takes from each source.

    ``sources`` has one row per source with ``source``, ``source_size`` and any
    further columns. The
    targets add up to all sizes. In order of name, null last, sources weigh
    ``weights`` in turn; no target exceeds ``MOST_TIMES`` the source's size, and
    what is over goes to the others by weight.

    If sources are sorted by the level at which they fill up, those that do come
    first, so running sums find the common level of the rest.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))).cast("int")
    weighed = sources.withColumn("weight", F.get(F.array(*map(F.lit, weights)), turn))
    most = MOST_TIMES * F.col("source_size")
    ranked = Window.orderBy(most / F.col("weight"), F.col("source").asc_nulls_last())
    before, onward = ranked.rowsBetween(Window.unboundedPreceding, -1), ranked.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(most).over(before), F.lit(0))
    levels = weighed.withColumn("level", left / F.sum("weight").over(onward))
    open_level = F.when(F.col("level") * F.col("weight") <= most, F.col("level"))
    shared = levels.withColumn("level", F.max(open_level).over(everything))
    return shared.select(*sources.columns, F.least(F.col("level") * F.col("weight"), most.cast("double")).alias("target"))


def hand_out(parts: DataFrame, group: list[str], name: str, block: int) -> DataFrame:
    """Add ``given``: the words that each part gets of its group's ``words``, by Sainte-Laguë's rule.

    ``parts`` has one row for each ``group`` and ``name``, with a ``weight`` and the
    group's ``words``, which are cut into blocks of ``block``; the last may be smaller.
    The k-th block of a part has the quotient weight / (k - 1/2), and the blocks go to
    the highest quotients; ties go by name. Parts without weight are left out.

    With n parts, a part's share of (blocks - n/2), less a half, is a number of blocks
    that it gets in any case, and its share of (blocks + n/2), plus a half, is the most
    it can get. Only the quotients between are ranked, a few for each part.
    """
    whole = Window.partitionBy(*group)
    blocks = F.ceil(F.col("words") / block)
    share, slack = F.col("weight") / F.sum("weight").over(whole), F.count("*").over(whole) / 2
    sure = F.greatest(F.floor(share * (blocks - slack) - 0.5), F.lit(0))
    most = F.greatest(F.ceil(share * (blocks + slack) + 0.5), sure + 1)
    bounds = parts.where("weight > 0").withColumns({"sure": sure, "most": most})
    bounds = bounds.withColumn("left", blocks - F.sum("sure").over(whole))
    ranked = bounds.withColumn("k", F.explode(F.sequence(F.col("sure") + 1, F.col("most"))))
    best = whole.orderBy((F.col("weight") / (F.col("k") - 0.5)).desc(), F.col(name).asc_nulls_last(), "k")
    last = F.col("words") - (blocks - 1) * block
    won = ranked.withColumn("rank", F.row_number().over(best)).withColumn(
        "won", F.when(F.col("rank") < F.col("left"), block).when(F.col("rank") == F.col("left"), last).otherwise(0)
    )
    return won.groupBy(*group, name).agg((F.first("sure") * block + F.sum("won")).cast("long").alias("given"))


def shard_quotas(shards: DataFrame, sources: DataFrame, block: int) -> DataFrame:
    """The ``quota`` of words for each ``source``, ``shelf`` and ``shard`` with ``shard_size`` words.

    Sources get their targets in whole words. Blocks then go to the shelves of a
    source and to the shards of a shelf by their sizes. A source with n shards has
    about as many shelves as a shelf has shards, so no ranking sees more than the
    square root of n rows of it.
    """

    def below(parts: DataFrame, given: DataFrame, group: list[str]) -> DataFrame:
        """The parts with the words given to their group, which may have a null name."""
        upper = given.withColumnsRenamed({name: f"of_{name}" for name in group} | {"given": "words"})
        same = [F.col(name).eqNullSafe(F.col(f"of_{name}")) for name in group]
        return parts.join(upper, same).drop(*(f"of_{name}" for name in group))

    total = F.round(F.sum("target").over(Window.partitionBy())).cast("long")
    mix = sources.select(F.lit(0).alias("mix"), "source", F.col("target").alias("weight"), total.alias("words"))
    by_source = hand_out(mix, ["mix"], "source", 1).drop("mix")
    sized = shards.withColumnRenamed("shard_size", "weight")
    shelves = sized.groupBy("source", "shelf").agg(F.sum("weight").alias("weight"))
    by_shelf = hand_out(below(shelves, by_source, ["source"]), ["source"], "shelf", block)
    return hand_out(below(sized, by_shelf, ["source", "shelf"]), ["source", "shelf"], "shard", block)


def mix_sources(docs: DataFrame, keep: list, weights: tuple[int, ...] = (1, 2, 3), block: int = 16, seed: int = 7) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``taken`` to the columns ``keep``, in place of any with these names.

    ``size`` counts the words of a text (null: 0) and ``taken`` how many of them
    the mix takes, repeats counted. Each source is cut into shards, and every
    shard gets blocks of ``block`` words by Sainte-Laguë's rule, which together are
    the whole mix. A shard's documents stand in an order that
    ``seed`` fixes; its blocks are taken from a seeded start onwards, whole rounds
    first, so nearly all documents are taken whole. A shard is never taken more than
    ``MOST_TIMES`` times, so it may leave a part of its last block unused.

    Documents without source form a source of their own; empty texts take
    nothing; very long texts are taken in part; repeated rows count one by one; an
    empty table gives an empty result. Names in ``keep`` may hold dots.

    The texts are read twice: to count words, of which one narrow row a document
    is saved, and to deal the blocks.
    """
    kept = F.struct(*(F.col(f"`{c}`") if isinstance(c, str) else c for c in keep)).alias("kept")
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")
    draw = F.xxhash64(F.lit(seed), "doc_id", "text").alias("draw")
    counted = saved(docs.select("source", size, draw))
    sources = counted.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("source_docs"))
    # One row a source: written first, so that Spark knows the size and broadcasts it if small.
    targets = stored(source_targets(sources, weights), "source-targets")

    def sharded(rows: DataFrame) -> DataFrame:
        """The rows with their source's figures and their place in it."""
        named = targets.withColumnRenamed("source", "from")
        found = rows.join(named, F.col("source").eqNullSafe(F.col("from"))).drop("from")
        shards = F.ceil(F.col("source_docs") / SHARD_DOCS)
        found = found.withColumn("shard", F.pmod(F.xxhash64("draw"), shards))
        return found.withColumn("shelf", F.pmod("shard", F.ceil(F.sqrt(shards))))

    place = ["source", "shelf", "shard"]
    shards = sharded(counted).groupBy(*place).agg(F.sum("size").alias("shard_size"))
    quotas = stored(shard_quotas(shards, targets, block), "shard-quotas")
    quotas = quotas.withColumnsRenamed({name: f"of_{name}" for name in place} | {"given": "quota"})
    same = F.col("source").eqNullSafe(F.col("of_source")) & F.expr("shelf = of_shelf AND shard = of_shard")
    # Shards without a word have no quota.
    dealt = sharded(docs.select(kept, "source", size, draw)).join(quotas, same, "left")
    shard = Window.partitionBy(*place)
    ordered = shard.orderBy("draw", "kept").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = dealt.withColumns({"end": F.sum("size").over(ordered), "shard_size": F.sum("size").over(shard)})
    quota = F.least(F.coalesce("quota", F.lit(0)), MOST_TIMES * F.col("shard_size"))

    length = F.greatest("shard_size", F.lit(1))
    placed = placed.withColumn("quota", quota).withColumns({"rounds": F.floor(F.col("quota") / length), "rest": F.col("quota") % length})
    first = F.pmod(F.xxhash64(F.lit(seed), *place), F.ceil(length / block)) * block
    placed = placed.withColumns({"start": (F.col("end") - F.col("size") - first), "stop": F.col("end") - first})

    def taken_from(offset) -> F.Column:
        """Words of the document between ``offset`` and the end of what is left to take."""
        low, high = F.greatest(F.col("start"), offset), F.least(F.col("stop"), offset + F.col("rest"))
        return F.greatest(high - low, F.lit(0))

    taken = F.col("rounds") * F.col("size") + taken_from(F.lit(0)) + taken_from(-F.col("shard_size"))
    added = {"size": F.col("size"), "source_size": F.col("source_size"), "target": F.col("target"), "taken": taken.cast("long")}
    names = [name for name in placed.schema["kept"].dataType.names if name not in added]
    return placed.select(*(F.col(f"kept.`{name}`").alias(name) for name in names), *(value.alias(name) for name, value in added.items()))
