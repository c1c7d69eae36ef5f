"""Operators that compare documents with each other or with a benchmark, and the whole pipeline."""

import itertools
import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from zonewise.llm import benchmarks, mixing, simhash
from zonewise.llm.components import components

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts, source="s"):
    return spark.createDataFrame([(i, t, "en", source, len(t or "")) for i, t in enumerate(texts)], COLUMNS)


def plain_fingerprint(text):
    words = (text or "").lower().split()
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 4]), 42) for i in range(max(1, len(words) - 3))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(nodes, linked):
    """The smallest member of each node's group, by plain search."""
    low = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            if low[a] != low[b]:
                low[a] = low[b] = min(low[a], low[b])
                changed = True
    return low


def varied_texts():
    draw = random.Random(3)
    base = [f"w{draw.randrange(500)}" for _ in range(300)]
    near = [" ".join(w if draw.random() > 0.01 else "new" for w in base) for _ in range(25)]
    return [None, "", "one", "one", "Two words", *near, *(" ".join(f"v{draw.randrange(900)}" for _ in range(40)) for _ in range(20)), " "]


def test_near_duplicates_equal_comparing_all_pairs(spark):
    texts = varied_texts()
    codes = [plain_fingerprint(t) for t in texts]
    near = [(a, b) for a, b in itertools.combinations(range(len(texts)), 2) if (codes[a] ^ codes[b]).bit_count() <= 4]
    expected = groups(range(len(texts)), near)
    got = {r.doc_id: r for r in simhash.near_duplicates(documents(spark, texts)).collect()}
    assert {i: r.component_id for i, r in got.items()} == expected
    assert {i: int(r.fingerprint, 16) for i, r in got.items()} == dict(enumerate(codes))
    kept = simhash.one_of_each_group(documents(spark, texts).union(documents(spark, texts)))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(expected.values()))
    assert simhash.near_duplicates(documents(spark, texts).where("false")).isEmpty()


def test_vantage_trees_split_and_miss_no_near_pair():
    draw = random.Random(9)
    codes = {draw.getrandbits(64) for _ in range(1500)}
    # Codes that share most bits make the circles of a tree overlap.
    codes |= {0x0F0F << 48 | sum(1 << b for b in draw.sample(range(30), draw.randrange(6))) for _ in range(1500)}
    codes = sorted(codes)
    array = np.array(codes, np.uint64)
    tree = simhash.VantageTree(array)
    assert tree.inner.inner is not None and tree.outer.inner is not None
    links = [(int(a), int(b)) for a, others in simhash.shard_links(array, 4) for b in others]
    assert len(links) < len(codes)
    near = [(code, int(other)) for code in codes for other in array[simhash.far(array, np.uint64(code)) <= 4]]
    assert groups(codes, links) == groups(codes, near)
    for code in draw.sample(codes, 40):
        found = np.concatenate([*simhash.VantageTree(array).take(np.uint64(code), 9), array[:0]])
        assert sorted(found.tolist()) == array[simhash.far(array, np.uint64(code)) <= 9].tolist()


def test_components_of_chains_stars_and_repeated_links(spark):
    draw = random.Random(1)
    links = [(i, i + 1) for i in range(40)] + [(100, n) for n in range(101, 140)] + [(draw.randrange(200, 300), draw.randrange(200, 300)) for _ in range(60)]
    nodes = {n for a, b in links if a != b for n in (a, b)}
    got = components(spark.createDataFrame(links + links[:9], "a long, b long")).collect()
    assert len(got) == len(nodes)
    expected = groups({n for link in links for n in link}, links)
    assert all(expected[r.node] == r.root for r in got)


ITEM = "If Anna has 12 apples and gives 5 apples to Peter, then how many of the red apples does she keep for the cold winter?"
OTHER = "Name the longest river that flows through the old capital before it meets the northern sea near the lighthouse."


def test_benchmark_items_are_found_also_with_other_numbers_and_names(spark):
    filler = "plain words about stones and rivers that say nothing of fruit "
    texts = [
        filler + ITEM + " " + filler,
        filler + ITEM.replace("12", "40").replace("5", "7").replace("Peter", "Paul"),
        filler * 3, None, "", ITEM[:40], filler + OTHER.upper(), "1 2 3 4 5 6 7 8 9 10",
    ]
    bench = spark.createDataFrame([(1, ITEM), (1, ITEM), (2, OTHER), (3, None), (4, "")], "item_id long, text string")
    got = {r.doc_id: r["items"] for r in benchmarks.contaminated_documents(documents(spark, texts), bench).collect()}
    assert got.keys() >= {0, 1} and got[0] == got[1] == "1"
    assert not got.keys() & {2, 3, 4, 5, 7}
    kept = benchmarks.without_benchmarks(documents(spark, texts), bench)
    assert kept.columns == documents(spark, []).columns
    assert {r.doc_id for r in kept.collect()} == set(range(len(texts))) - got.keys()
    assert benchmarks.contaminated_documents(documents(spark, texts), bench.where("false")).isEmpty()


def test_slots_must_be_filled_consistently(spark):
    item = "when the clock shows 7 the baker wakes and when the clock shows 7 again the baker sleeps"
    same, mixed = item.replace("7", "9"), item.replace("7", "9", 1)
    bench = spark.createDataFrame([(1, item)], "item_id long, text string")
    got = benchmarks.contaminated_documents(documents(spark, [same, mixed]), bench).collect()
    assert [r.doc_id for r in got] == [0]


def test_short_sentences_full_of_numbers_and_names_are_found_with_others(spark):
    items = ["What is 12 + 7 * 3 - 4?", "Anna has 4 apples. Tom has 7 pears. Who has more fruit?"]
    texts = [
        "Here is a task. What is 15 + 8 * 2 - 9? Think first.",
        "Task: Maria has 6 apples. Paul has 9 pears. Who has more fruit?",
        "What is new? Rows hold 12 7 3 4 and 15 8 2 9 in order. Anna and Tom Miller saw 4 pears.",
    ]
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = benchmarks.contaminated_documents(documents(spark, texts), bench).collect()
    assert {r.doc_id: (r["items"], r.share) for r in got} == {0: ("0", 1.0), 1: ("1", 1.0)}


def test_one_edited_word_leaves_the_literal_rest_of_a_passage(spark):
    words = " ".join(f"stone{chr(97 + i % 26)} lies{chr(97 + i // 26)} there" for i in range(60))
    item = f"in 2019 {words} until 2019 and {words[:300]} after the Haus fell"
    bench = spark.createDataFrame([(1, item)], "item_id long, text string")
    got = benchmarks.contaminated_documents(documents(spark, [item.replace("2019", "2020", 1)]), bench).collect()
    assert [r.doc_id for r in got] == [0] and 0.9 < got[0].share < 1


def test_exact_copies_of_short_items_are_found_in_longer_texts(spark):
    items = ["What is the capital of France?", "Who wrote Faust?", "Name 3 rivers", "Define osmosis briefly", "Is 7 odd?"]
    texts = [f"We were asked this. Question: {item} Then we went home to eat." for item in items]
    bench = spark.createDataFrame([*enumerate(items), (0, "Another text with the same number")], "item_id long, text string")
    got = benchmarks.contaminated_documents(documents(spark, [*texts, "Who wrote it? Is 9 odd?"]), bench).collect()
    assert {r.doc_id: (r["items"], r.share) for r in got} == {i: (str(i), 1.0) for i in range(len(items))}


def reshared(sizes, weights):
    """Targets by handing the excess of full sources to the others, round after round."""
    total, full = sum(sizes), set()
    while True:
        rest = total - sum(3 * sizes[i] for i in full)
        open_weight = sum(w for i, w in enumerate(weights) if i not in full)
        target = [3 * s if i in full else rest * weights[i] / open_weight for i, s in enumerate(sizes)]
        over = {i for i, s in enumerate(sizes) if i not in full and target[i] > 3 * s}
        if not over:
            return target
        full |= over


def test_short_items_are_found_only_where_they_stand_alone(spark):
    texts = ["yes he said yes to it", "Did it rain? Yes. It did", "Answer: yes", "so\nyes\nindeed", "Yes, of course", "Yes"]
    bench = spark.createDataFrame([(7, "Yes")], "item_id long, text string")
    got = benchmarks.contaminated_documents(documents(spark, texts), bench).collect()
    assert sorted(r.doc_id for r in got) == [1, 2, 3, 5]


def test_texts_that_share_an_id_are_judged_one_by_one(spark):
    words = ITEM.split()
    half = len(words) // 2
    rows = [(i, text) for i in (1, None) for text in (" ".join(words[: half + 2]), " ".join(words[half - 2 :]))] + [(None, ITEM), (2, ITEM)]
    bench = spark.createDataFrame([(7, ITEM)], "item_id long, text string")
    got = benchmarks.contaminated_documents(spark.createDataFrame(rows, "doc_id long, text string"), bench).collect()
    assert {(r.doc_id, r.share) for r in got} == {(None, 1.0), (2, 1.0)}


def test_benchmark_matches_equal_comparing_all_pairs(spark):
    draw = random.Random(12)
    stock = "as we all know by now the following is true of"
    items = [" ".join(draw.choices("abcdefgh", k=draw.randrange(5, 14))) for _ in range(40)]
    items += [f"{stock} {' '.join(draw.choices('abcdefgh', k=12))}" for _ in range(40)]
    texts = [f"{stock} {' '.join(draw.choices('abcdefgh', k=30))}" for _ in range(80)]
    for i, item in enumerate(items):
        words = item.split()
        words[draw.randrange(len(words))] = draw.choice("abcz")
        texts[i] += f" z {' '.join(words)} z"

    def windows(text):
        words = text.split()
        return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}, [tuple(words[i : i + 5]) for i in range(len(words) - 4)]

    expected = set()
    for i, text in enumerate(texts):
        have, _ = windows(text)
        for k, item in enumerate(items):
            needed = windows(item)[1]
            if sum(w in have for w in needed) >= 0.8 * len(needed):
                expected.add((i, k))
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = {(r.id, r.item_id) for r in benchmarks.benchmark_matches(documents(spark, texts), bench).collect()}
    assert got == expected and 20 < len(got) < 200


def test_a_stock_phrase_makes_no_pairs_of_texts_and_items(spark):
    # Texts and items share four windows, of twelve that each item has.
    found = spark.range(300).selectExpr("id AS doc", "explode(array(1L, 2L, 3L, 4L)) AS window")
    wanted = spark.range(300).selectExpr("id AS item", "explode(sequence(1, 12)) AS item_at").selectExpr(
        "item", "item_at", "IF(item_at < 5, item_at, item * 100 + item_at) AS window"
    )
    assert benchmarks.candidates(found, wanted, 0.8).isEmpty()
    assert benchmarks.candidates(found, wanted.where("item < 3 AND item_at < 5"), 0.8).count() == 900


@pytest.mark.parametrize("block", [1, 16])
def test_blocks_go_to_the_highest_quotients(spark, block):
    draw = random.Random(6)
    parts, expected = [], {}
    for group in range(40):
        weights = [draw.choice((0, 1, 5, draw.randrange(1, 4000))) for _ in range(draw.randrange(1, 12))]
        words = draw.choice((0, 1, 3, draw.randrange(300 * block))) if any(weights) else 0
        blocks, given = [0] * len(weights), [0] * len(weights)
        for left in range(words, 0, -block):
            winner = max(range(len(weights)), key=lambda i: (weights[i] / (blocks[i] + 0.5), -i))
            blocks[winner] += 1
            given[winner] += min(block, left)
        parts += [(group, i, weight, words) for i, weight in enumerate(weights)]
        expected |= {(group, i): n for i, n in enumerate(given) if weights[i]}
    got = mixing.hand_out(spark.createDataFrame(parts, "g int, part int, weight long, words long"), ["g"], "part", block)
    assert {(r.g, r.part): r.given for r in got.collect()} == expected


def test_mix_meets_its_targets(spark):
    draw = random.Random(2)
    rows, counts = [], {"a": 5, "b": 400, "c": 30, "d": 1, "é": 60, None: 20}
    for source, n in counts.items():
        rows += [(len(rows) + i, "w " * draw.randrange(60), "en", source, 0) for i in range(n)]
    rows += [(9000, None, None, "b", None), rows[3]]
    docs = spark.createDataFrame(rows, COLUMNS).withColumn("size", F.lit("clash"))
    got = mixing.mix_sources(docs, docs.columns).collect()
    assert len(got) == len(rows) and all(0 <= r.taken <= 3 * r.size for r in got)
    names = ["a", "b", "c", "d", "é", None]
    sizes = [sum(r.size for r in got if r.source == name) for name in names]
    targets = reshared(sizes, [1, 2, 3, 1, 2, 3])
    for name, size, target in zip(names, sizes, targets):
        own = [r for r in got if r.source == name]
        assert {r.source_size for r in own} == {size}
        assert own[0].target == pytest.approx(target)
        assert abs(sum(r.taken for r in own) - target) <= 8
    assert abs(sum(r.taken for r in got) - sum(sizes)) <= 8
    again = mixing.mix_sources(docs.repartition(3), ["doc_id"]).collect()
    assert sorted((r.doc_id, r.taken) for r in again) == sorted((r.doc_id, r.taken) for r in got)


def test_pipeline_stages_keep_columns_and_take_effect(spark, tmp_out):
    # The key is made up for this test.
    prose = [" ".join(f"{w} stone{i * k % 97} river{k}" for k, w in enumerate("the of and to in is that it was for".split() * 4)) for i in range(1, 30)]
    texts = [*prose, prose[0], None, "123", prose[4] + " " + ITEM, prose[5] + " password = hunter22"]
    clashing = {"rejected": F.lit(True), "key": F.lit("k"), "a.b": F.lit(1), "low": F.lit(None).cast("int")}
    docs = documents(spark, texts).withColumns(clashing)
    docs.write.parquet(f"{tmp_out}/documents.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{tmp_out}/benchmark.parquet")
    table = spark.read.parquet(f"{tmp_out}/documents.parquet")
    for n, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        table = stage(spark, table, tmp_out)
        assert table.columns == docs.columns
        table.write.parquet(f"{tmp_out}/stage{n}")
        table = spark.read.parquet(f"{tmp_out}/stage{n}")
    kept = {r.doc_id: r.text for r in table.collect()}
    assert not kept.keys() & {29, 30, 31, 32}
    assert not any("hunter22" in text for text in kept.values())
    mixed = corpus_pipeline.run(spark, tmp_out)
    assert set(docs.columns) < set(mixed.columns) and mixed.where("taken > 0").count() > 0
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.where("false"), tmp_out).isEmpty()
