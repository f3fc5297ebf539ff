"""Test items of benchmarks that occur in documents, exactly or slightly changed.

An item may differ from the document by one edit in 20 characters.  Cut into
one piece more than it may have edits, it leaves at least one piece untouched
wherever it occurs.  So one pass finds exact hits of all pieces, and only the
text around a hit is compared with the item, by Myers' bit-parallel distance.
Short items count only as exact copies of whole words, and only if asked for.
"""
from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHARACTERS_PER_EDIT = 20
# Shorter items also turn up by chance, so a hit alone is no reason to drop a document.
LEAST_CHARACTERS = 40
# Items are searched in groups of at most so many characters, each with a pass of its own over the text.
CHARACTERS_AT_ONCE = 20_000_000

_words = re.compile(r"\w+").findall


def plain(text: str | None) -> str:
    """Lower-case words with single spaces between them."""
    return " ".join(_words(text.lower())) if text else ""


def closest_end(pattern: str, text: str, budget: int) -> tuple[int, int] | None:
    """Distance and end of the best match of a pattern anywhere in a text, if within the budget.

    A bit for each place of the pattern holds whether the distance rises or
    falls there, so one step handles a whole column of the comparison.
    """
    size = len(pattern)
    masks: dict[str, int] = {}
    for i, c in enumerate(pattern):
        masks[c] = masks.get(c, 0) | 1 << i
    every, last = (1 << size) - 1, 1 << (size - 1)
    rises, falls, distance = every, 0, size
    best = None
    for end, c in enumerate(text, 1):
        same = masks.get(c, 0)
        diagonal = (((same & rises) + rises) ^ rises) | same | falls
        up, down = falls | ~(diagonal | rises), rises & diagonal
        distance += bool(up & last) - bool(down & last)
        up, down = up << 1, down << 1
        rises, falls = (down | ~(diagonal | up)) & every, up & diagonal & every
        if distance <= budget and (best is None or distance < best[0]):
            best = distance, end
    return best


class LeakFinder:
    """Finds items (id, text) in texts, short ones only with ``short_items``."""

    def __init__(self, items: list[tuple[object, str]], *, short_items: bool = False):
        self._items = [(key, plain(text)) for key, text in items]
        pieces: dict[str, list[tuple[int, int]]] = {}
        for number, (_, text) in enumerate(self._items):
            if len(text) >= LEAST_CHARACTERS:
                parts = len(text) // CHARACTERS_PER_EDIT + 1
                cuts = [len(text) * k // parts for k in range(parts + 1)]
                for start, end in zip(cuts, cuts[1:]):
                    pieces.setdefault(text[start:end], []).append((number, start))
            elif text and short_items:
                pieces.setdefault(text, []).append((number, 0))
        self._pieces = ahocorasick.Automaton()
        for piece, where in pieces.items():
            self._pieces.add_word(piece, (len(piece), where))
        if pieces:
            self._pieces.make_automaton()

    def find(self, text: str | None) -> list[dict]:
        """Each item that occurs: its id, the distance and the passage, where it is closest."""
        text = plain(text)
        if not len(self._pieces):
            return []
        found: dict[int, tuple[int, str]] = {}
        compared: set[tuple[int, int]] = set()
        for end, (length, where) in self._pieces.iter(text):
            for number, offset in where:
                item = self._items[number][1]
                budget = len(item) // CHARACTERS_PER_EDIT
                start = end + 1 - length - offset
                if (number, start) in compared or found.get(number, (1,))[0] == 0:
                    continue
                if len(item) < LEAST_CHARACTERS:
                    if not text[start - 1:start].strip() and not text[end + 1:end + 2].strip():
                        found[number] = 0, item
                    continue
                compared.add((number, start))
                window = text[max(0, start - budget):start + len(item) + budget]
                match = closest_end(item, window, budget)
                if match and match[0] < found.get(number, (budget + 1,))[0]:
                    found[number] = match[0], window[max(0, match[1] - len(item)):match[1]]
        return [{"item": self._items[n][0], "distance": d, "passage": p} for n, (d, p) in sorted(found.items())]


def leaks(text: Column, items: DataFrame, id_column: str, text_column: str, *, short_items: bool = False) -> Column:
    """Array column of the items in each text: structs of item, distance and passage.

    Null and empty texts hold none; items without text are passed over.  Items
    of under 40 characters are searched only with ``short_items``.
    """
    items = items.where(F.col(text_column).isNotNull()).select(id_column, text_column)
    kind = items.schema[id_column].dataType.simpleString()
    context = items.sparkSession.sparkContext
    groups = int((items.agg(F.sum(F.length(text_column))).first()[0] or 0) // CHARACTERS_AT_ONCE) + 1

    def search(group: int) -> Column:
        own = items.where(F.pmod(F.xxhash64(text_column), F.lit(groups)) == group).distinct()
        sent = context.broadcast([tuple(r) for r in own.orderBy(id_column, text_column).collect()])

        @F.arrow_udf(f"array<struct<item:{kind},distance:int,passage:string>>")
        def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            finder = LeakFinder(sent.value, short_items=short_items)
            for texts in batches:
                yield pa.array([finder.find(t.as_py()) for t in texts], pa.list_(pa.struct([
                    ("item", id_type), ("distance", pa.int32()), ("passage", pa.string())])))

        return find(text)

    from pyspark.sql.pandas.types import to_arrow_type
    id_type = to_arrow_type(items.schema[id_column].dataType)
    return F.concat(*map(search, range(groups)))
