"""Secrets in texts: known forms, and strings that pass a battery of randomness tests."""

from __future__ import annotations

import hashlib
import math
import re
from bisect import bisect_left
from collections import Counter
from itertools import accumulate

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonewise.llm.text import Worker, map_texts, text_slices

# Known forms: kind, pattern, group that must be long enough, its least length, and
# lower-case strings of which a text must hold one.
NAMES = (b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key")
ASSIGN = re.compile(
    r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex", "random")

# Bytes of hex digits become "h", others a space, so that long runs are found fast.
HEX_RUNS = bytes(104 if chr(b) in "0123456789abcdef" else 32 for b in range(256))

# Unbroken strings with letters and digits are tested for randomness from this length on.
RUN = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
DIGIT = re.compile(rb"[0-9]")

# Alphabets by encoding, narrowest first.
ENCODINGS = (
    ("0123456789abcdef", re.compile(r"[0-9a-f]+\Z")),
    ("0123456789ABCDEF", re.compile(r"[0-9A-F]+\Z")),
    ("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", re.compile(r"[A-Z2-7]+=*\Z")),
    ("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-", re.compile(r"")),
)

# How names and words differ from random strings: excess of chi-squared per character
# for each letter of the alphabet, share of places where the kind of character
# changes, and correlation of neighbours.
SKEW, CHANGES, CORRELATION = 0.045, 0.15, 0.35

# Strings compete with others of their length class only.
LENGTHS = (32, 48, 96)
STEPS = 10
LAST_STEP = 300


def lower_tail(z: float) -> float:
    return 0.5 * math.erfc(-z / math.sqrt(2))


def randomness(value: str) -> float:
    """Chance that an ordinary name or word of this length looks as random as ``value``.

    Three tests are combined: chi-squared for an even use of the alphabet, the
    number of runs of letters and digits, and the correlation of neighbours.
    """
    alphabet = next(letters for letters, pattern in ENCODINGS if pattern.match(value))
    value = value.rstrip("=") or value
    n, k = len(value), len(alphabet)
    chi = sum(c * c for c in Counter(value).values()) * k / n - n
    excess = SKEW * k * n
    even = (chi - (k - 1 + excess)) / math.sqrt(2 * (k - 1 + 2 * excess))

    kinds = ["d" if c.isdigit() else "u" if c.isupper() else "l" if c.isalpha() else "s" for c in value]
    changes = sum(map(str.__ne__, kinds, kinds[1:]))
    runs = (CHANGES * (n - 1) - changes) / math.sqrt((n - 1) * CHANGES * (1 - CHANGES))

    places = [alphabet.find(c) for c in value]
    mean = sum(places) / n
    spread = sum((p - mean) ** 2 for p in places)
    near = sum((a - mean) * (b - mean) for a, b in zip(places, places[1:])) / spread if spread else 1.0
    serial = (abs(near) - CORRELATION) * math.sqrt(n)
    return lower_tail((even + runs + serial) / math.sqrt(3))


def step(chance: float) -> int:
    """Tenths of powers of ten below 1, rounded towards 1."""
    return min(LAST_STEP, int(-STEPS * math.log10(max(chance, 1e-300))))


def length_class(value: str) -> int:
    return sum(len(value) >= length for length in LENGTHS)


def known_spans(text: bytes) -> list[tuple[int, int, int]]:
    """Start, kind and end of every secret of a known form, in code points."""
    lowered = text.lower()
    named = any(name in lowered for name in NAMES)
    access = b"AKIA" in text
    long_hex = b"h" * 24 in text.translate(HEX_RUNS)
    if not (named or access or long_hex):
        return []
    whole = text.decode()
    found = []
    if named:
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(whole) if len(m[2]) >= 6]
    if access:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(whole) if len(m[0]) >= 20]
    if long_hex:
        found += [(m.start(), 2, m.end()) for m in HEX.finditer(whole)]
    return sorted(found)


def candidates(text: bytes) -> list[tuple[int, int, str]]:
    """Start, end and value of the strings to test for randomness."""
    if not DIGIT.search(text):
        return []
    found = [(m.start(), m.end(), m[0]) for m in RUN.finditer(text.decode())]
    return [c for c in found if any(x.isdigit() for x in c[2]) and any(x.isalpha() for x in c[2])]


def thresholds(docs: DataFrame, text_col: str = "text", rate: float = 0.01) -> dict[int, int]:
    """The least step at which strings of each length class count as secrets.

    Benjamini-Hochberg over all distinct strings of the corpus: at most ``rate``
    of those declared random are expected to be ordinary. Copies of a string
    count once, so that none moves the threshold for the others. Only counts by
    class and step come back, at most 301 for each of the four classes.
    """

    def run(batches):
        for batch in batches:
            for part in text_slices(batch):
                found = {value for text in part.column(0).to_pylist() for _, _, value in candidates(text or b"")}
                if found:
                    rows = [(xxhash.xxh64_intdigest(v) - (1 << 63), length_class(v), step(randomness(v))) for v in found]
                    columns = [pa.array(list(c), kind) for c, kind in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int32()))]
                    yield pa.RecordBatch.from_arrays(columns, ["value", "length", "step"])

    tested = docs.select(F.col(text_col).cast("binary")).mapInArrow(run, "value long, length int, step int")
    counted = tested.distinct().groupBy("length", "step").agg(F.count("*").alias("n"))
    counts = {(r["length"], r["step"]): r["n"] for r in counted.collect()}
    lowest = {}
    for length in {length for length, _ in counts}:
        total = sum(n for (other, _), n in counts.items() if other == length)
        declared = 0
        for at in sorted((s for other, s in counts if other == length), reverse=True):
            declared += counts[length, at]
            if 10 ** (-at / STEPS) <= rate * declared / total:
                lowest[length] = at
    return lowest


def all_spans(text: bytes | None, least: dict[int, int]) -> list[tuple[int, int, int]]:
    """Known forms, and random strings that no known form touches."""
    known = known_spans(text or b"")
    starts, reached = [start for start, _, _ in known], list(accumulate((end for _, _, end in known), max))

    def touched(start: int, end: int) -> bool:
        """Whether one of the known forms that start before ``end`` reaches beyond ``start``."""
        before = bisect_left(starts, end)
        return before > 0 and reached[before - 1] > start

    free = [
        (start, 3, end)
        for start, end, value in candidates(text or b"")
        if length_class(value) in least and not touched(start, end) and step(randomness(value)) >= least[length_class(value)]
    ]
    return sorted(known + free)


def written(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def find_secrets(docs: DataFrame, keep: list, text_col: str = "text") -> DataFrame:
    """Add counts and places of secrets to the columns ``keep``.

    ``n_assign``, ``n_access`` and ``n_hex`` count the known forms: named
    assignments, access keys and long hex strings. ``spans`` lists every secret
    as ``kind:start:end`` by start, in code points, comma-joined; ``base_sha256``
    is the SHA-256 of that list for the known forms alone. A null or empty text
    has none; repeated rows are scanned one by one.
    """
    least = thresholds(docs, text_col)

    def make_worker() -> Worker:
        def work(texts: list[bytes | None]):
            found = [all_spans(text, least) for text in texts]
            counts = [[sum(kind == k for _, kind, _ in spans) for spans in found] for k in range(3)]
            known = [written([span for span in spans if span[1] < 3]) for spans in found]
            return *counts, [hashlib.sha256(k.encode()).hexdigest() for k in known], [written(spans) for spans in found]

        return work

    fields = {"n_assign": "long", "n_access": "long", "n_hex": "long", "base_sha256": "string", "spans": "string"}
    return map_texts(docs, keep, text_col, fields, make_worker)


def redact(docs: DataFrame, keep: list, text_col: str = "text", mark: str = "[SECRET]") -> DataFrame:
    """Add ``redacted``, the text with ``mark`` in place of every secret, to the columns ``keep``.

    Null texts stay null.
    """
    least = thresholds(docs, text_col)

    def cleaned(text: bytes | None) -> str | None:
        if text is None:
            return None
        whole, parts, at = text.decode(), [], 0
        for start, _, end in all_spans(text, least):
            if start >= at:
                parts += [whole[at:start], mark]
            at = max(at, end)
        return "".join([*parts, whole[at:]])

    def make_worker() -> Worker:
        return lambda texts: [[cleaned(text) for text in texts]]

    return map_texts(docs, keep, text_col, {"redacted": "string"}, make_worker)
