"""Fill-in-middle training texts, cut from texts that are stored in seekable compressed frames."""

from __future__ import annotations

import hashlib
import struct
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from zonewise.llm.text import TYPES, Worker, map_texts, text_slices

# Marks before the prefix, the suffix and the middle, and their order in the two forms.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
ORDERS = {"psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}

# Characters in a frame: what a cut has to decompress, and what a reader holds at once.
FRAME_CHARS = 1 << 16

# Zstandard readers skip frames that begin with this number; the index is in one.
SKIPPED = 0x184D2A50

COMPRESSOR, DECOMPRESSOR = zstandard.ZstdCompressor(), zstandard.ZstdDecompressor()


class Frame(NamedTuple):
    """A stretch of text, compressed on its own, and its number of characters."""

    chars: int
    data: bytes

    @classmethod
    def of(cls, text: str) -> Frame:
        return cls(len(text), COMPRESSOR.compress(text.encode()))

    def raw(self) -> bytes:
        return DECOMPRESSOR.decompress(self.data)


MARKS = {mark: Frame.of(mark) for mark in (PREFIX, SUFFIX, MIDDLE)}


class SeekableText:
    """Frames of a text that can be cut and put together without decompressing all of them.

    ``ends`` counts the characters up to the end of each frame, so a place in the
    text is found by its number.
    """

    def __init__(self, frames: Iterable[Frame]):
        self.frames = [frame for frame in frames if frame.chars]
        self.ends = np.cumsum([frame.chars for frame in self.frames], dtype=np.int64).tolist()
        self.opened: dict[int, str] = {}

    @classmethod
    def of(cls, text: str) -> SeekableText:
        return cls(Frame.of(text[at : at + FRAME_CHARS]) for at in range(0, len(text), FRAME_CHARS))

    @classmethod
    def read(cls, stored: bytes) -> SeekableText:
        """Take apart what ``stored`` gave. Its last four bytes tell how many frames the index has."""
        n = int.from_bytes(stored[-4:], "little")
        index = np.frombuffer(stored, "<i8", 2 * n, len(stored) - 4 - 16 * n).reshape(n, 2).tolist()
        starts = [0, *(end for _, end in index)]
        return cls(Frame(chars, stored[start:end]) for (chars, end), start in zip(index, starts))

    def stored(self) -> bytes:
        """The frames one after the other, then their characters and ends in bytes.

        Any Zstandard reader gets the whole text from this.
        """
        sizes = np.cumsum([len(frame.data) for frame in self.frames], dtype=np.int64)
        index = np.array([[frame.chars for frame in self.frames], sizes], "<i8").T.tobytes()
        head = struct.pack("<II", SKIPPED, len(index) + 4)
        return b"".join([*(frame.data for frame in self.frames), head, index, struct.pack("<I", len(self.frames))])

    def part(self, start: int, end: int) -> list[Frame]:
        """The frames of the characters from ``start`` to before ``end``.

        Frames that lie inside are taken as they are; only one that holds a cut is
        decompressed, once for all cuts in it.
        """
        found = []
        for n in range(bisect_right(self.ends, start), bisect_left(self.ends, end) + 1 if start < end else 0):
            chars = self.frames[n].chars
            before = self.ends[n] - chars
            first, last = max(0, start - before), min(chars, end - before)
            if last - first == chars:
                found.append(self.frames[n])
            else:
                if n not in self.opened:
                    self.opened[n] = self.frames[n].raw().decode()
                found.append(Frame.of(self.opened[n][first:last]))
        return found

    def sha256(self) -> str:
        """The digest of the UTF-8 text, reading one frame after the other."""
        digest = hashlib.sha256()
        for frame in self.frames:
            digest.update(frame.raw())
        return digest.hexdigest()


def rearranged(text: SeekableText, form: str, first: int, last: int) -> SeekableText:
    """The text in ``form``, with its middle from ``first`` to before ``last``."""
    if form not in ORDERS:
        return text
    n = text.ends[-1]
    parts = {PREFIX: text.part(0, first), MIDDLE: text.part(first, last), SUFFIX: text.part(last, n)}
    return SeekableText(frame for mark in ORDERS[form] for frame in (MARKS[mark], *parts[mark]))


def restored(output: SeekableText, form: str) -> SeekableText:
    """The text as it was before ``rearranged``. Each mark is a frame of its own, and in no other place."""
    if form not in ORDERS:
        return output
    parts: dict[str, list[Frame]] = {}
    for frame in output.frames:
        mark = frame.raw().decode() if frame.chars == len(PREFIX) else ""
        if mark in MARKS:
            parts[mark] = []
            filled = parts[mark]
        else:
            filled.append(frame)
    return SeekableText(parts[PREFIX] + parts[MIDDLE] + parts[SUFFIX])


def replace_column(df: DataFrame, name: str, given: list[str], added: dict[str, str], function: Callable) -> DataFrame:
    """Put columns in place of the binary column ``name``, computed row by row from it and the columns ``given``."""
    source = df.select(*(c for c in df.columns if c != name), name)
    schema = StructType(source.schema.fields[:-1])
    for column, kind in added.items():
        schema = schema.add(column, TYPES[kind][0])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                rows = [function(*row) for row in zip(*(part.column(c).to_pylist() for c in (name, *given)))]
                arrays = [pa.array(values, TYPES[kind][1]) for values, kind in zip(zip(*rows), added.values())]
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], *arrays], schema.names)

    return source.mapInArrow(run, schema)


def store_texts(docs: DataFrame, keep: list, text_col: str = "text") -> DataFrame:
    """Add ``frames``, the compressed text, its characters ``n`` and ``marked`` to the columns ``keep``.

    Write the result once and cut it anew in every epoch. ``marked`` tells whether
    a text holds one of the marks itself. A null text counts as empty; repeated
    rows are stored one by one, a long text in many frames.
    """
    marked = F.lit(False)
    for mark in MARKS:
        marked = marked | F.coalesce(F.col(text_col).contains(mark), F.lit(False))

    def make_worker() -> Worker:
        def work(texts: list[bytes | None]):
            decoded = [(text or b"").decode() for text in texts]
            return [SeekableText.of(text).stored() for text in decoded], list(map(len, decoded))

        return work

    return map_texts(docs, [*keep, marked.alias("marked")], text_col, {"frames": "binary", "n": "long"}, make_worker)


def draws(id_col: str, seed: int) -> list[Column]:
    """Four numbers below 2**32 that depend on the id and the seed alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * n + 1, 8), 16, 10).cast("long") for n in range(4)]


def fill_in_middle(
    stored: DataFrame, id_col: str = "doc_id", seed: int = 1, filled_percent: int = 90, suffix_first_percent: int = 20
) -> DataFrame:
    """Replace ``frames`` and ``marked`` by ``output``, the text with its middle moved to the end.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix first) or
    ``plain`` (unchanged): empty texts, those that hold a mark themselves, and the
    rest of ``filled_percent``. ``prefix_chars`` and ``middle_chars`` are null for
    plain texts. The cuts follow from the seed and the id, so reruns agree; rows
    with a null id share one draw. ``output`` is compressed like ``frames``.
    """
    one, two, three, four = draws(id_col, seed)
    places = F.col("n") + 1
    plain = F.col("marked") | (F.col("n") == 0) | (three % 100 >= filled_percent)
    form = F.when(plain, "plain").when(four % 100 < suffix_first_percent, "spm").otherwise("psm")
    first, last = F.least(one % places, two % places), F.greatest(one % places, two % places)
    planned = stored.withColumns(
        {"form": form, "prefix_chars": F.when(~plain, first), "middle_chars": F.when(~plain, last - first)}
    ).drop("marked")

    def work(frames: bytes, form: str, prefix: int | None, middle: int | None) -> tuple[bytes]:
        prefix, middle = prefix or 0, middle or 0
        return (rearranged(SeekableText.read(frames), form, prefix, prefix + middle).stored(),)

    return replace_column(planned, "frames", ["form", "prefix_chars", "middle_chars"], {"output": "binary"}, work)


def digests(filled: DataFrame) -> DataFrame:
    """Replace ``output`` by its SHA-256 and by that of the text rebuilt from it, to check that nothing was lost."""

    def work(output: bytes, form: str) -> tuple[str, str]:
        text = SeekableText.read(output)
        return text.sha256(), restored(text, form).sha256()

    return replace_column(filled, "output", ["form"], {"output_sha256": "string", "restored_sha256": "string"}, work)
