"""Quality rules by divergence from language references, in DataFrame functions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonewise.llm.components import saved

WORD = r"[^\x20\x09-\x0D]+"
NOT_WORD = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"

# Words in a window, and the greatest share of repeated words in percent.
WINDOW, MOST_REPEATED = 5, 20
LEAST_WORDS = 10

# Character classes: capitals, digits, sentence marks, and all marks left.
# Letters in lower case and white space make up the rest.
CLASSES = {"capital": r"\p{Lu}", "digit": r"\p{N}", "stop": r"[.,;:'’\-]", "mark": r"[^\p{L}\p{M}\p{N}\s.,;:'’\-]"}

# The most frequent words of a language that make its histogram, and the longest word among them.
COMMON, LONGEST = 8, 40

# Languages with references of their own: those with the most words.
LANGUAGES = 200

# Stands for texts of all other languages and of none.
OTHER = "other"


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often it is used."""
    return F.transform(F.array(value), use)[0]


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(text, NOT_WORD), "")


def repeated_words(words: Column) -> Column:
    """Words inside windows of ``WINDOW`` words that occur more than once in the text.

    Only texts with a repeated window go on: their windows are sorted by hash
    with their places. Those next to an equal hash are repeated, and their places
    in order give the words they cover.
    """

    def covered(places: Column) -> Column:
        # The last place has no next one; least() then leaves the whole window.
        onward = F.slice(places, 2, F.greatest(F.size(places) - 1, F.lit(0)))
        steps = F.zip_with(onward, places, lambda after, at: F.least(after - at, F.lit(WINDOW)))
        return F.aggregate(steps, F.lit(0), lambda a, b: a + b)

    def repeated(ordered: Column) -> Column:
        def same(window: Column, i: Column) -> Column:
            return (window["hash"] == F.get(ordered, i - 1)["hash"]) | (window["hash"] == F.get(ordered, i + 1)["hash"])

        return F.sort_array(F.filter(ordered, same)["at"])

    def placed(hashes: Column) -> Column:
        places = F.sequence(F.lit(0), F.size(hashes) - 1)
        return F.sort_array(F.arrays_zip(hashes.alias("hash"), places.alias("at")))

    def count(hashes: Column) -> Column:
        found = let(placed(hashes), lambda ordered: let(repeated(ordered), covered))
        return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), found).otherwise(0)

    return let(F.transform(words, lambda word: F.xxhash64(word)), lambda hashes: let(window_hashes(hashes), count))


def window_hashes(hashes: Column) -> Column:
    """One hash for every five words in a row, made from pairs of pairs and the word after."""

    def after(values: Column, k: int) -> Column:
        return F.slice(values, 1 + k, F.greatest(F.size(values) - k, F.lit(0)))

    def joined(first: Column, second: Column) -> Column:
        return F.zip_with(first, second, lambda a, b: F.xxhash64(a, b))

    def fives(twos: Column) -> Column:
        return joined(joined(twos, after(twos, 2)), after(hashes, WINDOW - 1))

    whole = F.greatest(F.size(hashes) - WINDOW + 1, F.lit(0))
    return F.slice(let(joined(hashes, after(hashes, 1)), fives), 1, whole)


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: F.regexp_like(line, F.lit(WORD)))
    return let(lines, lambda found: F.size(found) - F.size(F.array_distinct(found)))


def occurrences(text: Column, pattern: str) -> Column:
    return F.length(text) - F.length(F.regexp_replace(text, pattern, ""))


def uncommon_characters(text: Column) -> Column:
    """The text without small letters and white space, which is short for prose."""
    return F.regexp_replace(text, r"[\p{Ll}\p{Lo}\p{M}\s]+", "")


def class_counts(text: Column, rest: Column) -> Column:
    """How many characters fall in each class, small letters and white space last."""
    return F.array(*(occurrences(rest, pattern) for pattern in CLASSES.values()), F.length(text) - F.length(rest))


def shares(counts: Column) -> Column:
    total = F.aggregate(counts, F.lit(0.0), lambda a, b: a + b)
    return let(total, lambda t: F.transform(counts, lambda c: F.when(t > 0, c / t).otherwise(0.0)))


def jensen_shannon(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance of two histograms of shares, from 0 to 1."""

    def part(a: Column, b: Column) -> Column:
        return F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(0.0)

    parts = F.zip_with(p, q, lambda a, b: part(a, b) + part(b, a))
    return F.sqrt(F.greatest(F.aggregate(parts, F.lit(0.0), lambda a, b: a + b) / 2, F.lit(0.0)))


def common_words(docs: DataFrame, text_col: str) -> DataFrame:
    """The ``COMMON`` most frequent words of every ``language`` with their shares of all its words.

    Counts cover every word of every text. Languages beyond the ``LANGUAGES`` with
    the most words are left out, so the result has a fixed largest size.
    """
    word = F.explode(words_of(F.col(text_col))).alias("word")
    # Longer words only count towards the total.
    short = F.when(F.length("word") <= LONGEST, F.col("word")).alias("word")
    counts = saved(docs.select("language", word).groupBy("language", short).agg(F.count("*").alias("n")))
    totals = counts.groupBy("language").agg(F.sum("n").alias("total")).orderBy(F.desc("total"), "language").limit(LANGUAGES)
    best = Window.partitionBy("language").orderBy(F.desc("n"), "word")
    top = counts.where("word IS NOT NULL").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= COMMON)
    share = F.struct("word", (F.col("n") / F.col("total")).alias("share"))
    return top.join(F.broadcast(totals), "language").groupBy("language").agg(F.sort_array(F.collect_list(share)).alias("common"))


def compared_with(usual: DataFrame, name: str) -> DataFrame:
    """``name`` of each ``language`` as an array: its own, and for ``OTHER`` those of all languages.

    Texts of no known language may be in any of them. ``usual`` has one row a
    language, ``LANGUAGES`` and one at most.
    """
    every = usual.agg(F.collect_list(name).alias(name)).select(F.lit(OTHER).alias("language"), name)
    return usual.where(F.col("language") != OTHER).select("language", F.array(name).alias(name)).unionByName(every)


def common_distance(words: Column, listed: list[str]) -> Column:
    """Distance of a text's common words to those of the nearest language in column ``common``.

    ``listed`` holds the common words of all languages; the others only count as rest.
    """

    def distance(line: Column, common: Column) -> Column:
        def share(entry: Column) -> Column:
            gone = F.length(line) - F.length(F.replace(line, F.concat(F.lit(" "), entry["word"], F.lit(" "))))
            return gone / (F.length(entry["word"]) + 2) / F.size(words)

        def with_rest(parts: Column) -> Column:
            rest = F.lit(1.0) - F.aggregate(parts, F.lit(0.0), lambda a, b: a + b)
            return F.concat(parts, F.array(F.greatest(rest, F.lit(0.0))))

        usual = with_rest(F.transform(common, lambda entry: entry["share"]))
        return jensen_shannon(with_rest(F.transform(common, share)), usual)

    kept = F.filter(words, lambda word: word.isin(listed))
    line = F.concat(F.lit(" "), F.array_join(kept, "  "), F.lit(" "))
    nearest = let(line, lambda line: F.array_min(F.transform("common", lambda common: distance(line, common))))
    return F.when(F.size(words) > 0, nearest)


def quality_signals(docs: DataFrame, keep: list, listed: list[str], text_col: str = "text") -> DataFrame:
    """Add word, symbol and repetition counts, character classes and ``common_distance`` to the columns ``keep``."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    by_words = let(
        words_of(text),
        lambda words: F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            repeated_words(words).cast("long").alias("n_repeat_words"),
            common_distance(words, listed).alias("common_distance"),
        ),
    )
    by_characters = let(
        uncommon_characters(text),
        lambda rest: F.struct(
            occurrences(rest, SYMBOLS).cast("long").alias("n_symbols"), class_counts(text, rest).alias("classes")
        ),
    )
    lines = repeated_lines(text).cast("long").alias("n_dup_lines")
    measured = docs.select(*keep, by_words.alias("by_words"), by_characters.alias("by_characters"), lines)
    kept = [name for name in measured.columns if name not in ("by_words", "by_characters", "n_dup_lines")]
    return measured.select(*kept, "by_words.*", "by_characters.*", "n_dup_lines")


def usual_classes(measured: DataFrame) -> DataFrame:
    """The shares of the character classes in all texts of each ``language``, as ``usual``."""
    sums = F.array(*(F.sum(F.get("classes", F.lit(i))).cast("double") for i in range(len(CLASSES) + 1)))
    return measured.groupBy("language").agg(sums.alias("sums")).select("language", shares(F.col("sums")).alias("usual"))


def quality_rules(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
    class_words: int = 50, most_classes: float = 0.25, common_words_from: int = 200, most_common: float = 0.24,
) -> DataFrame:
    """Return word and repetition counts and a verdict for every document.

    ``base_failed`` marks texts of fewer than ten words, and those in which more
    than a fifth of the words stand in repeated windows of five. ``kept`` is false
    for these, and for texts whose characters or common words are distributed
    unlike their language's: at a Jensen-Shannon distance above ``most_classes``
    or ``most_common``. The first counts from ``class_words`` words on, the second
    from ``common_words_from``, since shorter texts differ by chance. The common words
    of each language are learned from its texts here. Texts with a null language, and
    those beyond the ``LANGUAGES`` largest, are judged by the nearest of all.

    Null texts count as empty; very long texts are judged whole, repeated rows one
    by one; an empty table gives an empty result. The texts are read twice: to count
    words, and to measure each text.
    """
    named = docs.select(
        F.col(id_col).alias("id"), F.coalesce(F.col(lang_col).cast("string"), F.lit(OTHER)).alias("language"), F.col(text_col).alias("text")
    )
    common = saved(common_words(named, "text"))
    # At most LANGUAGES rows of COMMON short words.
    known = common.collect()
    listed = sorted({entry.word for row in known for entry in row.common})
    language = F.when(F.col("language").isin([row.language for row in known]), F.col("language")).otherwise(OTHER)
    compared = named.withColumn("language", language).join(F.broadcast(compared_with(common, "common")), "language")
    measured = saved(quality_signals(compared, ["id", "language"], listed))
    judged = measured.join(F.broadcast(compared_with(usual_classes(measured), "usual")), "language")
    own = shares(F.col("classes").cast("array<double>"))
    nearest = let(own, lambda own: F.array_min(F.transform("usual", lambda usual: jensen_shannon(own, usual))))
    judged = judged.withColumn("classes_distance", nearest)
    base_failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    unlike = ((F.col("n_words") >= class_words) & (F.col("classes_distance") > most_classes)) | (
        (F.col("n_words") >= common_words_from) & (F.col("common_distance") > most_common)
    )
    return judged.select(
        F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed.alias("base_failed"), (~base_failed & ~unlike).alias("kept"),
        "classes_distance", "common_distance",
    )
