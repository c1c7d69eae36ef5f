"""Collocations, fill-in-middle texts and token ids, against plain versions of the same rules."""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken
import zstandard

from zonewise.llm import byte_pairs, collocations, infill

ODD = [None, "", " \n\t", "a", "été Ça va İ １２ 中文 😀 <|endoftext|> ok", "word " * 30_000, "x" * 5_000, "<P> in a text", "a\x00b\x1c c"]


def documents(spark, rows):
    """``n``, ``group`` and ``form`` clash with names that operators add or use."""
    return spark.createDataFrame(
        [(i, text, lang, 1, 2, 3) for i, (text, lang) in enumerate(rows)], "doc_id long, text string, lang string, n int, `group` int, form int"
    )


def plain_collocations(rows, least, best):
    """The best phrases by counting all of them in memory."""
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = lang or "und"
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            for size in range(1, 5):
                counts[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    result = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        covered = set()
        for longer, a in candidates.items():
            for size in range(2, len(longer)):
                for i in range(len(longer) - size + 1):
                    part = longer[i : i + size]
                    if 100 * a >= 80 * f[part]:
                        covered.add(part)
        found = []
        for phrase, a in candidates.items():
            if phrase in covered:
                continue
            score, k = min((2_000_000 * a // (f[phrase[:k]] + f[phrase[k:]]), k) for k in range(1, len(phrase)))
            found.append((-score, -a, " ".join(phrase).encode(), f[phrase[:k]], f[phrase[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:best], 1):
            result.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(result)


@pytest.mark.parametrize("group_suffixes", [40, 1_000_000])
def test_collocations_equal_a_full_count(spark, group_suffixes):
    draw = random.Random(3)
    words = ["the", "The", "of", "é", "river", "stone", "İn", "x\x00"] + [f"w{i}" for i in range(9)]
    weights = [30, 5, 20, 8, 6, 6, 3, 2] + [2] * 9
    rows = [("new york  city\tcouncil said. " * 3 + "".join(w + draw.choice([" ", " ", "  ", "\t", ". ", ",", "\n"]) for w in draw.choices(words, weights, k=120)), lang)
            for lang in ("en", "en", "de", None, "und") for _ in range(8)]
    rows += [(None, "en"), ("", None), ("the of", "rare"), rows[0], rows[0]]
    got = collocations.collocations(documents(spark, rows), least=6, best=25, group_suffixes=group_suffixes)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    expected = plain_collocations(rows, 6, 25)
    assert len(expected) > 60
    assert sorted(map(tuple, got.collect())) == expected


def test_collocations_of_an_empty_table(spark):
    assert collocations.collocations(documents(spark, [("a b", "en")]).where("false")).collect() == []


def plain_infill(doc_id, text):
    """Form, cuts and output by slicing the text itself."""
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    n = len(text)
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return "plain", None, None, text
    first, last = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = text[:first], text[first:last], text[last:]
    if h[3] % 100 < 20:
        return "spm", first, last - first, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return "psm", first, last - first, f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_fill_in_middle_equals_slicing_and_gives_the_text_back(spark):
    draw = random.Random(2)
    texts = [*ODD, *("".join(draw.choices("aé中😀 <PSM>"[:-1], k=draw.randrange(90))) for _ in range(150)), "中é😀 long " * 30_000]
    docs = documents(spark, [(text, "en") for text in texts])
    filled = infill.fill_in_middle(infill.store_texts(docs, ["doc_id"]))
    got = {r.doc_id: r for r in filled.join(infill.digests(filled).drop("n", "form", "prefix_chars", "middle_chars"), "doc_id").collect()}
    assert {r.form for r in got.values()} == {"plain", "psm", "spm"}
    for i, text in enumerate(texts):
        text, r = text or "", got[i]
        form, prefix, middle, output = plain_infill(i, text)
        assert (r.n, r.form, r.prefix_chars, r.middle_chars) == (len(text), form, prefix, middle)
        assert r.output_sha256 == hashlib.sha256(output.encode()).hexdigest()
        assert r.restored_sha256 == hashlib.sha256(text.encode()).hexdigest()
        # Any Zstandard reader gets the text from the stored frames.
        assert zstandard.ZstdDecompressor().stream_reader(bytes(r.output), read_across_frames=True).read().decode() == output


def test_a_cut_opens_only_the_frames_that_hold_it():
    text = infill.SeekableText.of("ab中" * infill.FRAME_CHARS)
    text = infill.SeekableText.read(text.stored())
    part = text.part(5, 3 * infill.FRAME_CHARS - 5)
    assert sorted(text.opened) == [0, 2] and part[1] == text.frames[1]
    assert text.part(7, 7) == [] and text.part(0, text.ends[-1]) == text.frames


@pytest.fixture(scope="module")
def vocabulary():
    return byte_pairs.Vocabulary.read(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def test_token_ids_equal_the_library(spark, vocabulary):
    draw = random.Random(1)
    texts = [*ODD, *("".join(draw.choices("etaoin  shrdlu'sTN12\n\t.-é中文本", k=draw.randrange(80))) for _ in range(500)), "".join(draw.choices("abcde", k=3_000))]
    encoded = byte_pairs.encode(documents(spark, [(text, None) for text in texts]), vocabulary, ["doc_id"])
    got = {r.doc_id: r for r in byte_pairs.decode(encoded, vocabulary, ["doc_id", "ids", "n_tokens"]).collect()}
    library = tiktoken.Encoding("test", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=vocabulary.ranks, special_tokens={})
    for i, text in enumerate(texts):
        ids = np.frombuffer(bytes(got[i].ids), "<u4").tolist()
        assert ids == library.encode_ordinary(text or "")
        assert got[i].n_tokens == len(ids) and bytes(got[i].decoded) == (text or "").encode()


def test_long_texts_are_split_like_short_ones(vocabulary, monkeypatch):
    text = "don't  stop\n \n now   " * 3 + "x" * 40 + " it's  12 " * 5
    whole = byte_pairs.Encoder(vocabulary).encode([text])
    for chars in range(1, 30, 4):
        monkeypatch.setattr(byte_pairs, "PART_CHARS", chars)
        monkeypatch.setattr(byte_pairs, "KEPT_CHARS", 300)
        assert byte_pairs.Encoder(vocabulary).encode([text]) == whole
    monkeypatch.setattr(byte_pairs, "LONGEST_ROW", 3)
    assert byte_pairs.Encoder(vocabulary).encode([text]) == whole
