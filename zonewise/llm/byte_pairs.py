"""Token ids of texts under a byte-level BPE vocabulary, and the texts of such ids."""

from __future__ import annotations

import base64
import heapq
from collections import defaultdict
from collections.abc import Iterator
from itertools import batched

import numpy as np
import regex
from pyspark.sql import DataFrame

from zonewise.llm.text import Worker, map_texts

# Contractions, words, numbers and signs with the space before them, then white space.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

# Stands for "no token": at the ends of rows, and as the result of pairs that don't merge.
NONE = np.uint32(0xFFFFFFFF)
MIX = np.uint64(0x9E3779B97F4A7C15)

# Cells of one matrix, and the step between the widths of matrices.
CELLS = 1 << 20
WIDTH_STEP = 4

# The work on a row of a matrix grows with the square of its length, so longer
# pieces (unbroken runs of a thousand letters or signs) take their pairs from a heap.
LONGEST_ROW = 1_000

# Characters split into pieces at once, and the size of the table of known pieces.
PART_CHARS = 1_000_000
KEPT_CHARS = 20_000_000
ENTRY_CHARS = 100


class PairTable:
    """The token that each pair of tokens merges into, in a hash table with open addresses."""

    def __init__(self, left: np.ndarray, right: np.ndarray, merged: np.ndarray):
        bits = max(4, (2 * len(merged)).bit_length())
        self.shift, self.last = np.uint64(64 - bits), np.uint64((1 << bits) - 1)
        self.keys = np.full(1 << bits, ~np.uint64(0))
        self.merged = np.full(1 << bits, NONE)
        keys = self.key(left, right)
        spots, waiting = self.spot(keys), np.arange(len(keys))
        while len(waiting):
            free = waiting[self.merged[spots[waiting]] == NONE]
            taken, first = np.unique(spots[free], return_index=True)
            placed = free[first]
            self.keys[taken], self.merged[taken] = keys[placed], merged[placed]
            waiting = np.setdiff1d(waiting, placed, assume_unique=True)
            spots[waiting] = spots[waiting] + np.uint64(1) & self.last

    @staticmethod
    def key(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.astype(np.uint64) << np.uint64(32) | right

    def spot(self, keys: np.ndarray) -> np.ndarray:
        return keys * MIX >> self.shift

    def look_up(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merged token of each pair, or ``NONE``. A token's id is its rank: lower ones merge first."""
        keys = self.key(left, right).ravel()
        spots = self.spot(keys)
        found = np.where(self.keys[spots] == keys, self.merged[spots], NONE)
        asked = np.flatnonzero((found == NONE) & (self.merged[spots] != NONE))
        while len(asked):
            spots[asked] = spots[asked] + np.uint64(1) & self.last
            here = spots[asked]
            hit = self.keys[here] == keys[asked]
            found[asked[hit]] = self.merged[here[hit]]
            asked = asked[~hit & (self.merged[here] != NONE)]
        return found.reshape(left.shape)


class Vocabulary:
    """Byte strings with their ranks, which are also their token ids."""

    def __init__(self, ranks: dict[bytes, int], split_pattern: str = SPLIT_PATTERN):
        missing = [b for b in range(256) if bytes([b]) not in ranks]
        if missing:
            raise ValueError(f"the vocabulary lacks single bytes: {missing}")
        self.ranks, self.split_pattern = ranks, split_pattern
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.uint32)
        pairs = [
            (ranks[token[:cut]], ranks[token[cut:]], rank)
            for token, rank in ranks.items()
            for cut in range(1, len(token))
            if token[:cut] in ranks and token[cut:] in ranks
        ]
        self.pairs = PairTable(*np.array(pairs, np.uint32).reshape(-1, 3).T)

    @classmethod
    def read(cls, path: str, split_pattern: str = SPLIT_PATTERN) -> Vocabulary:
        """Read a file with one base64-coded token and its rank in each line."""
        with open(path, "rb") as file:
            parts = [line.split() for line in file if line.strip()]
        return cls({base64.b64decode(token): int(rank) for token, rank in parts}, split_pattern)

    def merge_rows(self, pieces: list[bytes]) -> list[bytes]:
        """The token ids of each piece as little-endian unsigned 32-bit integers.

        The pieces are rows of one matrix. Every round merges the leftmost pair of
        the lowest rank in each row, which makes all rows one cell shorter, and
        takes out the rows without such a pair.
        """
        width = max(map(len, pieces))
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        text = np.frombuffer(b"".join(piece.ljust(width, b"\0") for piece in pieces), np.uint8).reshape(-1, width)
        # One empty cell at both ends gives every pair a neighbour on either side.
        ids = np.full((len(pieces), width + 2), NONE)
        ids[:, 1:-1] = np.where(np.arange(width) < sizes[:, None], self.byte_ids[text], NONE)
        merged = self.pairs.look_up(ids[:, :-1], ids[:, 1:])
        numbers, found = np.arange(len(pieces)), [b""] * len(pieces)
        while len(numbers):
            rows = np.arange(len(numbers))
            at = merged.argmin(1)
            best = merged[rows, at]
            ended = best == NONE
            if ended.any():
                done = ids[ended]
                real = done != NONE
                ends = (4 * np.cumsum(real.sum(1))).tolist()
                data = done[real].astype("<u4").tobytes()
                for number, start, end in zip(numbers[ended].tolist(), [0, *ends], ends):
                    found[number] = data[start:end]
                going = ~ended
                ids, merged, numbers, at, best = ids[going], merged[going], numbers[going], at[going], best[going]
                rows = rows[: len(numbers)]
            ids[rows, at] = best
            ids = without(ids, at + 1)
            merged = without(merged, at)
            merged[rows, at - 1] = self.pairs.look_up(ids[rows, at - 1], best)
            merged[rows, at] = self.pairs.look_up(best, ids[rows, at + 1])
        return found

    def merge_long(self, piece: bytes) -> bytes:
        """The token ids of one piece, by the same merges in the same order."""
        parts: list[bytes | None] = [piece[i : i + 1] for i in range(len(piece))]
        before, after = list(range(-1, len(piece) - 1)), list(range(1, len(piece) + 1))

        def rank(i: int) -> int | None:
            """The rank of the token that part ``i`` and the next one make."""
            if i < 0 or parts[i] is None or after[i] == len(piece):
                return None
            return self.ranks.get(parts[i] + parts[after[i]])

        waiting = [(found, i) for i in range(len(piece)) if (found := rank(i)) is not None]
        heapq.heapify(waiting)
        while waiting:
            lowest, i = heapq.heappop(waiting)
            if rank(i) != lowest:
                continue
            gone = after[i]
            parts[i], parts[gone] = parts[i] + parts[gone], None
            after[i] = after[gone]
            if after[i] < len(piece):
                before[after[i]] = i
            for k in (before[i], i):
                if (found := rank(k)) is not None:
                    heapq.heappush(waiting, (found, k))
        return np.array([self.ranks[part] for part in parts if part is not None], "<u4").tobytes()


def without(cells: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The matrix without the cell ``at`` of each row."""
    keep = np.ones(cells.shape, bool)
    keep[np.arange(len(cells)), at] = False
    return cells[keep].reshape(len(cells), cells.shape[1] - 1)


class Encoder:
    """Encodes texts piece by piece; each distinct piece is merged once while it is in the table.

    The table is emptied when it outgrows ``KEPT_CHARS``, which bounds memory and
    changes no result.
    """

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.split = regex.compile(vocabulary.split_pattern)
        self.known: dict[str, bytes] = {}
        self.size = 0

    def pieces(self, text: str) -> Iterator[list[str]]:
        """The matches of the split pattern, in lists of bounded size."""
        at, size = 0, PART_CHARS
        while at + size < len(text):
            found = self.split.findall(text, at, at + size)
            # The last match may go on beyond this part.
            last = found.pop()
            at, size = (at + size - len(last), PART_CHARS) if found else (at, 2 * size)
            yield found
        yield self.split.findall(text, at)

    def learn(self, pieces: list[str]) -> None:
        new = set(pieces).difference(self.known)
        self.size += sum(map(len, new)) + ENTRY_CHARS * len(new)
        if self.size > KEPT_CHARS:
            self.known, self.size, new = {}, 0, set(pieces)
        by_width = defaultdict(list)
        for piece in new:
            data = piece.encode()
            whole = self.vocabulary.ranks.get(data)
            if whole is not None:
                self.known[piece] = whole.to_bytes(4, "little")
            elif len(data) > LONGEST_ROW:
                self.known[piece] = self.vocabulary.merge_long(data)
            else:
                by_width[-(-len(data) // WIDTH_STEP) * WIDTH_STEP].append(piece)
        for width, alike in by_width.items():
            for part in batched(alike, CELLS // width):
                self.known.update(zip(part, self.vocabulary.merge_rows([piece.encode() for piece in part])))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The token ids of each text as little-endian unsigned 32-bit integers."""
        parts = [list(self.pieces(text)) if len(text) <= PART_CHARS else None for text in texts]
        self.learn([piece for part in parts if part for piece in part[0]])
        return [self.joined(part[0]) if part else self.encode_long(text) for text, part in zip(texts, parts)]

    def encode_long(self, text: str) -> bytes:
        ids = []
        for part in self.pieces(text):
            self.learn(part)
            ids.append(self.joined(part))
        return b"".join(ids)

    def joined(self, pieces: list[str]) -> bytes:
        return b"".join(map(self.known.__getitem__, pieces))


def encode(docs: DataFrame, vocabulary: Vocabulary, keep: list, text_col: str = "text") -> DataFrame:
    """Add ``ids``, the token ids of each whole text, and ``n_tokens`` to the columns ``keep``.

    ``ids`` has little-endian unsigned 32-bit integers, as training code maps them
    from files. Each match of the split pattern is encoded separately, without
    special tokens. A null or empty text has no tokens; repeated rows are encoded
    one by one, very long texts part by part; an empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def make_worker() -> Worker:
        encoder = Encoder(shared.value)

        def work(texts: list[bytes | None]):
            ids = encoder.encode([(text or b"").decode() for text in texts])
            return ids, [len(found) // 4 for found in ids]

        return work

    return map_texts(docs, keep, text_col, {"ids": "binary", "n_tokens": "long"}, make_worker)


def decode(encoded: DataFrame, vocabulary: Vocabulary, keep: list, ids_col: str = "ids") -> DataFrame:
    """Add ``decoded``, the UTF-8 bytes that the token ids stand for, to the columns ``keep``.

    Null or no ids give no bytes. An id outside the vocabulary is an error.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary)

    def text_of(ids: bytes | None) -> bytes:
        token, numbers = shared.value.tokens.__getitem__, np.frombuffer(ids or b"", "<u4")
        parts = range(0, len(numbers), PART_CHARS)
        return b"".join(b"".join(map(token, numbers[at : at + PART_CHARS].tolist())) for at in parts)

    return map_texts(encoded, keep, ids_col, {"decoded": "binary"}, lambda: lambda rows: [list(map(text_of, rows))])
