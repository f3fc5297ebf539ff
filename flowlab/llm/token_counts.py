"""Token counts of texts under a word-level byte-pair vocabulary.

A word's token count is its number of starting symbols less the merges that
apply to it, so no token ids are looked up or kept.  The merges are found with
a heap of adjacent pairs over a linked list of symbols, which stays fast for a
single "word" of many megabytes.
"""
from __future__ import annotations

import heapq
import json
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Counts of short chunks are remembered up to this many per Python worker.
REMEMBERED_CHUNKS = 1_000_000
REMEMBERED_LENGTH = 48

# How the tokenizer cuts lower-case ASCII text into words; it takes other text through its own rules.
ASCII_WORDS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^\sa-z0-9]+")


def symbols_after_merges(symbols: list[str], ranks: dict[tuple[str, str], int]) -> int:
    """How many symbols are left once every listed pair has been merged.

    The pair with the lowest rank merges first, the leftmost of equal ones.
    """
    n = len(symbols)
    # a heap entry holds the rank and the place of a pair in one number
    heap = [ranks[pair] * n + i for i, pair in enumerate(pairwise(symbols)) if pair in ranks]
    if not heap:
        return n
    heapq.heapify(heap)
    symbols = symbols.copy()
    following = list(range(1, n + 1))
    preceding = list(range(-1, n - 1))
    left = n
    while heap:
        rank, i = divmod(heapq.heappop(heap), n)
        j = following[i]
        # an entry is stale once either of its symbols has grown or gone
        if j >= n or ranks.get((symbols[i], symbols[j])) != rank:
            continue
        left -= 1
        merged = symbols[i] = symbols[i] + symbols[j]
        symbols[j] = ""
        after = following[i] = following[j]
        if after < n:
            preceding[after] = i
            if (pair := (merged, symbols[after])) in ranks:
                heapq.heappush(heap, ranks[pair] * n + i)
        before = preceding[i]
        if before >= 0 and (pair := (symbols[before], merged)) in ranks:
            heapq.heappush(heap, ranks[pair] * n + before)
    return left


class TokenCounter(dict):
    """Token count of each white-space separated chunk of text, computed when first asked for.

    ``definition`` is the JSON text of a tokenizer whose words end in a suffix.
    Its own rules normalise a chunk and cut it into words.  Special tokens
    written out in a text count as one token each.
    """

    def __init__(self, definition: str):
        super().__init__()
        from tokenizers import Tokenizer
        rules = Tokenizer.from_str(definition)
        self._normalise = rules.normalizer.normalize_str
        self._words = rules.pre_tokenizer.pre_tokenize_str
        settings = json.loads(definition)
        self._suffix = settings["model"]["end_of_word_suffix"] or ""
        self._ranks = {tuple(pair if isinstance(pair, list) else pair.split(" ")): rank
                       for rank, pair in enumerate(settings["model"]["merges"])}
        special = [re.escape(t["content"]) for t in settings["added_tokens"]]
        self._special = re.compile("|".join(special) or r"(?!)")

    def __missing__(self, chunk: str) -> int:
        if not chunk:
            count = 0
        else:
            parts = self._special.split(chunk)
            count = len(parts) - 1 + sum(map(self._count_words, parts))
        if len(chunk) <= REMEMBERED_LENGTH:
            self[chunk] = count
        return count

    def _count_words(self, part: str) -> int:
        if part.isascii() and part.isprintable():
            words = ASCII_WORDS.findall(part.lower())
        else:
            words = [word for word, _ in self._words(self._normalise(part))] if part else ()
        return sum(symbols_after_merges([*word[:-1], word[-1] + self._suffix], self._ranks) for word in words)

    def count(self, text: str | None) -> int:
        """Tokens of a whole text; a missing text has none."""
        if not text:
            return 0
        if len(self) > REMEMBERED_CHUNKS:
            self.clear()
        return sum(map(self.__getitem__, text.replace("\n", " ").split(" ")))


@lru_cache(maxsize=1)
def _counter(definition: str) -> TokenCounter:
    """One counter for all tasks of a Python worker, so that each profits from the words seen before."""
    return TokenCounter(definition)


def token_count(spark: SparkSession, text: Column, tokenizer_file: str) -> Column:
    """Column with the number of tokens of each text; 0 for null and empty texts.

    The tokenizer file is read once here and sent to the workers; its size is
    that of a vocabulary, whatever the size of the table.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = spark.sparkContext.broadcast(f.read())

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = _counter(definition.value)
        for texts in batches:
            yield pa.array([counter.count(t.as_py()) for t in texts], pa.int64())

    return count(text)
