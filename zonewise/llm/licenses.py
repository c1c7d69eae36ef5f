"""License notices in texts: named phrases, and an exact set-similarity join with notice templates."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonewise.llm.text import Worker, map_texts, plain_words, text_slices

PHRASES = {
    b"gnu general public license": "gpl",
    b"apache license": "apache",
    b"cc by": "cc-by",
    b"mit license": "mit",
}

# Words that tell variants of a license apart. A notice with one of them is no notice of the plain license.
TELLING = frozenset((b"lesser", b"affero", b"noncommercial", b"noderivatives", b"sharealike"))

# Opening sentences of well-known licenses and notices.
NOTICES = {
    "agpl": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
    "Affero General Public License as published by the Free Software Foundation",
    "apache": "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in "
    "compliance with the License",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
    "that the following conditions are met",
    "cc-by": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "cc-by-nc": "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
    "cc-by-nc-nd": "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 "
    "International License",
    "cc-by-nc-sa": "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 "
    "International License",
    "cc-by-nd": "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License",
    "cc-by-sa": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
    "gpl": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
    "General Public License as published by the Free Software Foundation",
    "lgpl": "This library is free software: you can redistribute it and/or modify it under the terms of the GNU "
    "Lesser General Public License as published by the Free Software Foundation",
    "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
    "associated documentation files (the Software), to deal in the Software without restriction",
    "mpl": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
}


def word_frequencies(docs: DataFrame, vocabulary: frozenset[bytes], text_col: str = "text") -> dict[bytes, int]:
    """In how many documents each word of the templates occurs, over the whole corpus."""

    def run(batches):
        for batch in batches:
            for part in text_slices(batch):
                seen: Counter = Counter()
                for text in part.column(0).to_pylist():
                    seen.update(vocabulary.intersection(plain_words(text)))
                if seen:
                    yield pa.RecordBatch.from_arrays([pa.array(list(seen)), pa.array(list(seen.values()))], ["word", "n"])

    counts = docs.select(F.col(text_col).cast("binary")).mapInArrow(run, "word binary, n long")
    return {bytes(r["word"]): r["n"] for r in counts.groupBy("word").agg(F.sum("n").alias("n")).collect()}


class NoticeIndex:
    """Templates as word sets in global order of frequency, indexed by their rarest words.

    A block contains a template if it holds at least ``share`` of its words.
    Ordered by frequency, such a block shares a word with the template's prefix,
    which holds one word more than may be missing. It must also hold the words of
    ``TELLING`` that are in the template; of several variants that fit, the one
    with most of these counts.
    """

    def __init__(self, notices: dict[str, str], frequencies: dict[bytes, int], share: float):
        sets = {label: set(plain_words(text.encode())) for label, text in notices.items()}
        words = sorted(set().union(*sets.values()), key=lambda w: (frequencies.get(w, 0), w))
        self.order = {word: n for n, word in enumerate(words)}
        self.templates = [(label, sorted(map(self.order.get, words))) for label, words in sets.items() if words]
        self.needed = [math.ceil(share * len(words) - 1e-9) for _, words in self.templates]
        self.telling = [TELLING & sets[label] for label, _ in self.templates]
        self.stricter = {
            label: {
                other for (other, also), more in zip(self.templates, self.telling)
                if own < more and len({*template} & {*also}) >= share * len(template) - 1
            }
            for (label, template), own in zip(self.templates, self.telling)
        }
        self.prefixes = defaultdict(list)
        for t, (_, template) in enumerate(self.templates):
            for place, word in enumerate(template[: len(template) - self.needed[t] + 1]):
                self.prefixes[word].append((t, place))
        self.rare = frozenset(word for word in words if self.order[word] in self.prefixes)
        self.stride = 2 * max((len(plain_words(text.encode())) for text in notices.values()), default=1)

    def matches(self, words: list[bytes]) -> dict[str, float]:
        """Labels of the templates that some block of the text contains, with the largest share."""
        found: dict[str, float] = {}
        for _, _, label, share in self.blocks(words):
            found[label] = max(found.get(label, 0.0), share)
        return found

    def blocks(self, words: list[bytes]) -> list[tuple[int, int, str, float]]:
        """First word, last word, label and share of each block of the text that contains a template.

        Blocks are twice as long as their distance, so every passage of up to
        twice the longest template lies whole in one.
        """
        found = []
        if self.rare.isdisjoint(words):
            return []
        for start in range(0, len(words), self.stride):
            said = words[start : start + 2 * self.stride]
            block, alike = sorted({self.order[w] for w in said if w in self.order}), {}
            for at, word in enumerate(block):
                for t, place in self.prefixes.get(word, ()):
                    label, template = self.templates[t]
                    possible = 1 + place + min(len(template) - place - 1, len(block) - at - 1)
                    if len(block) < self.needed[t] or possible < self.needed[t]:
                        continue
                    shared = len(set(block).intersection(template))
                    if shared >= self.needed[t] and self.telling[t].issubset(said):
                        alike[label] = shared / len(template)
            last = min(start + 2 * self.stride, len(words)) - 1
            found += [(start, last, label, alike[label]) for label in sorted(alike) if self.stricter[label].isdisjoint(alike)]
        return found


def phrase_places(words: list[bytes]) -> list[tuple[int, int, str]]:
    """First word, last word and label of each place where a phrase stands."""
    line = b" " + b" ".join(words) + b" "
    found = []
    for phrase, label in PHRASES.items():
        at, first, counted = line.find(b" " + phrase + b" "), 0, 0
        while at >= 0:
            first, counted = first + line.count(b" ", counted, at), at
            found.append((first, first + phrase.count(b" "), label))
            at = line.find(b" " + phrase + b" ", at + 1)
    return found


def license_notices(
    docs: DataFrame, keep: list, text_col: str = "text", notices: dict[str, str] | None = None, share: float = 0.9
) -> DataFrame:
    """Add what each text says about its license to the columns ``keep``.

    ``n_base`` counts the places of the named phrases, ``first_word`` and
    ``last_word`` are the smallest and largest word at which one starts (from 0,
    else null), and ``base_labels`` the licenses they name. ``labels`` adds those
    of all ``notices`` that a block of the text contains by at least ``share`` of
    their words, and ``score`` is 1 for a phrase, else the largest such share.
    Labels are sorted and comma-joined. ``blocks`` lists every such block as
    ``label:first word:last word:share`` by place, comma-joined; blocks overlap,
    so a notice can lie in two. Null texts count as empty, very long ones are read
    whole; repeated rows are scanned one by one; an empty table gives an empty result.
    """
    notices = NOTICES if notices is None else notices
    vocabulary = frozenset(word for text in notices.values() for word in plain_words(text.encode()))
    index = NoticeIndex(notices, word_frequencies(docs, vocabulary, text_col), share)

    def scan(text: bytes | None) -> tuple:
        words = plain_words(text)
        places = phrase_places(words)
        named = {label for _, _, label in places}
        blocks = index.blocks(words)
        alike = {label for _, _, label, _ in blocks}
        starts = [first for first, _, _ in places]
        return (
            len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted(named)),
            ",".join(sorted(named | alike)), 1.0 if named else max((share for *_, share in blocks), default=0.0),
            ",".join(f"{label}:{first}:{last}:{share:.3f}" for first, last, label, share in blocks),
        )

    def make_worker() -> Worker:
        return lambda texts: list(zip(*map(scan, texts)))

    fields = dict.fromkeys(("n_words", "n_base", "first_word", "last_word"), "long")
    fields |= {"base_labels": "string", "labels": "string", "score": "double", "blocks": "string"}
    return map_texts(docs, keep, text_col, fields, make_worker)
