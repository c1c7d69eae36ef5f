"""Tokens per document under a byte-level BPE tokenizer."""

from __future__ import annotations

import json
import re
from collections import Counter
from operator import mul

import regex
import tiktoken
from pyspark.sql import DataFrame

from zonewise.llm.text import Worker, map_texts

# The pre-token pattern of byte-level BPE tokenizers.
PRE_TOKEN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

# Texts whose distinct pre-tokens are looked up together.
TEXTS_AT_ONCE = 500

# Pre-tokens kept per task, and the characters of the longest one kept.
KEPT, LONGEST = 1_000_000, 40

# Stands for any special token of the tokenizer in a table of pre-tokens.
SPECIAL = None


def merge_ranks(spec: dict) -> dict[bytes, int]:
    """The vocabulary as byte strings with their merge ranks.

    Tokenizer files write each byte as a printable character: itself where it
    has a visible form in Latin-1, else the next free character from 256 up.
    """
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    byte_of = {chr(b): b for b in visible} | {chr(256 + n): b for n, b in enumerate(hidden)}
    special = {t["content"] for t in spec["added_tokens"]}
    vocab = spec["model"]["vocab"]
    merged = [vocab["".join(m.split(" ") if isinstance(m, str) else m)] for m in spec["model"]["merges"]]
    if merged != sorted(merged):
        raise ValueError("the tokenizer's ids don't follow its merge order")
    return {bytes(map(byte_of.__getitem__, token)): n for token, n in vocab.items() if token not in special}


class TokenCounter:
    """Counts tokens by way of distinct pre-tokens: each is encoded once and its count reused.

    Only the number of tokens of a pre-token is kept, never their ids. The table of
    pre-tokens is emptied when it outgrows ``KEPT``, and those longer than
    ``LONGEST`` characters stay in it for one lookup only. This bounds memory, also
    in texts without spaces, and changes no count.
    """

    def __init__(self, spec: str):
        parts = json.loads(spec)
        before = parts["pre_tokenizer"] or {}
        if parts["normalizer"] or before.get("type") != "ByteLevel" or before["add_prefix_space"]:
            raise ValueError("only byte-level BPE tokenizers without normalizer or prefix space are supported")
        self.encode = tiktoken.Encoding(
            "ranks", pat_str=PRE_TOKEN.pattern, mergeable_ranks=merge_ranks(parts), special_tokens={}
        ).encode_ordinary
        added = sorted((t["content"] for t in parts["added_tokens"]), key=len, reverse=True)
        self.special = re.compile("|".join(map(re.escape, added)) or r"(?!)")
        self.sizes: dict[str | None, int] = {SPECIAL: 1}

    def frequencies(self, text: str) -> Counter:
        """How often each distinct pre-token of the text occurs."""
        found: Counter = Counter()
        start = 0
        for match in self.special.finditer(text):
            found.update(PRE_TOKEN.findall(text[start : match.start()]))
            found[SPECIAL] += 1
            start = match.end()
        found.update(PRE_TOKEN.findall(text[start:]))
        return found

    def count(self, texts: list[str]) -> list[int]:
        frequencies = [self.frequencies(text) for text in texts]
        new = set().union(*frequencies) - self.sizes.keys()
        if len(self.sizes) + len(new) > KEPT:
            self.sizes = {SPECIAL: 1}
            new = set().union(*frequencies) - {SPECIAL}
        self.sizes.update((piece, len(self.encode(piece))) for piece in new)
        size = self.sizes.__getitem__
        counts = [sum(map(mul, found.values(), map(size, found))) for found in frequencies]
        for piece in new:
            if len(piece) > LONGEST:
                del self.sizes[piece]
        return counts


def token_counts(
    docs: DataFrame, tokenizer_file: str, limit: int = 512, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return ``id_col``, ``n_bytes``, ``n_tokens`` and ``over_limit`` for every document.

    Each task counts the tokens of a distinct pre-token once and joins these counts
    to the pre-token frequencies of its documents, so nothing is shuffled. The tokenizer's
    own special strings inside a text count as one token. A null text counts as
    empty (0 bytes, 0 tokens); very long texts are counted whole, repeated rows one
    by one; an empty table gives an empty result; further columns are ignored.

    ``tokenizer_file`` is read here and sent along, so executors need no copy.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        spec = file.read()
    TokenCounter(spec)
    shared = docs.sparkSession.sparkContext.broadcast(spec)

    def make_worker() -> Worker:
        counter = TokenCounter(shared.value)

        def work(texts: list[bytes | None]):
            sizes = [len(text or b"") for text in texts]
            tokens: list[int] = []
            for at in range(0, len(texts), TEXTS_AT_ONCE):
                tokens += counter.count([(text or b"").decode() for text in texts[at : at + TEXTS_AT_ONCE]])
            return sizes, tokens, [n > limit for n in tokens]

        return work

    fields = {"n_bytes": "long", "n_tokens": "long", "over_limit": "boolean"}
    return map_texts(docs, [id_col], text_col, fields, make_worker)
