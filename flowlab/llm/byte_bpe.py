"""Byte-level byte-pair encoding and decoding.

Texts are cut by a split pattern and each piece is encoded on its own.  Within
a piece the encoder takes the longest token at each position and steps back
whenever two neighbours could not stand side by side in the merged result.
Whether they can is remembered per pair, and no position is given up twice, so
the time stays in proportion to the length of the piece.
"""
from __future__ import annotations

import base64
from array import array
from collections.abc import Iterator
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# The split pattern published with the vocabulary.
SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")

# Limits on what a Python worker remembers; reaching one empties that store.
REMEMBERED_PIECES = 300_000
REMEMBERED_PAIRS = 250_000
REMEMBERED_LENGTH = 48


def read_ranks(lines: bytes) -> dict[bytes, int]:
    """Token bytes and their ids, from the lines of a rank file."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines())}


class ByteEncoder(dict):
    """Ids of each piece of text, as the bytes of an int32 array, computed when first asked for."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        super().__init__()
        self._ranks = ranks
        self._tokens = {rank: token for token, rank in ranks.items()}
        self._pieces = regex.compile(pattern).findall
        self._compatible: dict[tuple[int, int], bool] = {}
        self._shorter: dict[int, int | None] = {}
        self._matches = ahocorasick.Automaton()
        for token, rank in ranks.items():
            self._matches.add_word(token.decode("latin-1"), (len(token), rank))
        self._matches.make_automaton()

    def _can_adjoin(self, left: int, right: int) -> bool:
        pair = (left, right)
        known = self._compatible.get(pair)
        if known is None:
            if len(self._compatible) >= REMEMBERED_PAIRS:
                self._compatible.clear()
            known = self._compatible[pair] = self._stay_apart(self._tokens[left], self._tokens[right])
        return known

    def _stay_apart(self, left: bytes, right: bytes) -> bool:
        """Whether merging two tokens' bytes by rank never merges across the border between them."""
        data = left + right
        parts = [data[i:i + 1] for i in range(len(data))]
        border = len(left) - 1  # the pair that lies across it
        never = len(self._ranks)
        while True:
            ranks = [self._ranks.get(a + b, never) for a, b in pairwise(parts)]
            lowest = min(ranks)
            if lowest == never:
                return True
            i = ranks.index(lowest)
            if i == border:
                return False
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
            border -= i < border

    def _next_shorter(self, token: int) -> int | None:
        """The longest token that is a proper prefix of this one."""
        if token not in self._shorter:
            data = self._tokens[token]
            self._shorter[token] = next(
                (self._ranks[data[:n]] for n in range(len(data) - 1, 0, -1) if data[:n] in self._ranks), None)
        return self._shorter[token]

    def encode_piece(self, data: bytes) -> list[int]:
        """Ids of one piece, equal to those of merging by rank."""
        if data in self._ranks:
            return [self._ranks[data]]
        size = len(data)
        longest = [0] * size
        reach = [0] * size
        for end, (length, rank) in self._matches.iter(data.decode("latin-1")):
            start = end - length + 1
            if length > reach[start]:
                reach[start], longest[start] = length, rank
        open_ends = bytearray(b"\1") * (size + 1)
        ids: list[int] = []
        position, token = 0, longest[0]
        while position < size:
            while token is not None:
                end = position + len(self._tokens[token])
                if open_ends[end] and (not ids or self._can_adjoin(ids[-1], token)):
                    break
                token = self._next_shorter(token)
            if token is None:  # nothing fits here: this position is a dead end
                open_ends[position] = 0
                token = ids.pop()
                position -= len(self._tokens[token])
            else:
                ids.append(token)
                position = end
                token = longest[end] if end < size else None
        return ids

    def __missing__(self, piece: str) -> bytes:
        ids = array("i", self.encode_piece(piece.encode("utf-8"))).tobytes()
        if len(piece) <= REMEMBERED_LENGTH:
            self[piece] = ids
        return ids

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that a list of ids stands for."""
        return b"".join(map(self._tokens.__getitem__, ids.tolist()))

    def encode(self, text: str | None) -> np.ndarray:
        """Ids of a whole text; a missing text has none."""
        if not text:
            return np.empty(0, np.int32)
        if len(self) > REMEMBERED_PIECES:
            self.clear()
        return np.frombuffer(b"".join(map(self.__getitem__, self._pieces(text))), np.int32)


def _encoder(lines: bytes, pattern: str) -> ByteEncoder:
    """An encoder for one task: idle Python workers would keep its memory, and a new one takes a fraction of a second."""
    return ByteEncoder(read_ranks(lines), pattern)


def encode(spark: SparkSession, text: Column, ranks_file: str, pattern: str = SPLIT_PATTERN) -> Column:
    """Column with the token ids of each text, as array<int>; empty for null and empty texts."""
    lines = _read(spark, ranks_file)

    @F.arrow_udf("array<int>")
    def ids_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _encoder(lines.value, pattern)
        for texts in batches:
            yield _lists([encoder.encode(t.as_py()) for t in texts])

    return ids_of(text)


def decode(spark: SparkSession, ids: Column, ranks_file: str) -> Column:
    """Column with the bytes that each list of token ids stands for; null ids give no bytes."""
    lines = _read(spark, ranks_file)

    @F.arrow_udf("binary")
    def bytes_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = {rank: token for token, rank in read_ranks(lines.value).items()}
        for lists in batches:
            yield pa.array([b"".join(map(tokens.__getitem__, x.values.to_numpy().tolist())) if x.is_valid else b""
                            for x in lists], pa.binary())

    return bytes_of(ids)


def round_trip(spark: SparkSession, text: Column, ranks_file: str, pattern: str = SPLIT_PATTERN) -> Column:
    """Column with the token ids of each text and the bytes that these ids decode to, as struct (ids, decoded).

    The same as ``encode`` and then ``decode``, which would keep two Python
    workers for each task.
    """
    lines = _read(spark, ranks_file)

    @F.arrow_udf("ids array<int>, decoded binary")
    def there_and_back(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _encoder(lines.value, pattern)
        for texts in batches:
            ids = [encoder.encode(t.as_py()) for t in texts]
            yield pa.StructArray.from_arrays([_lists(ids), pa.array(map(encoder.decode, ids), pa.binary())],
                                             ["ids", "decoded"])

    return there_and_back(text)


def _lists(ids: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
    return pa.ListArray.from_arrays(ends, np.concatenate([np.empty(0, np.int32), *ids]))


def _read(spark: SparkSession, ranks_file: str):
    """The rank file's lines, read once and sent to the workers; a vocabulary doesn't grow with the data."""
    with open(ranks_file, "rb") as f:
        return spark.sparkContext.broadcast(f.read())
