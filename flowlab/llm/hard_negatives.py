"""Hard negatives for contrastive training: rows of another label that score nearly as high as a positive.

Every anchor is scored against every row, exactly, by the inner product of their
integer vectors:

1. Anchors and rows are dealt into blocks, so that a task multiplies a bounded
   matrix of anchors with its share of the rows, one tile at a time.  Tiles are
   multiplied by Strassen's method, padded with zeros to even sides.
2. A first pass keeps a heap of the best rows of the anchor's own label.
3. Their scores bound the windows in which a second pass looks for rows of other
   labels, with one heap for each anchor and positive.
4. Heaps merge within a task as tiles go by, and between tasks at the end.
"""
from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowlab.llm.stored import stored

POSITIVES = 5
NEGATIVES = 3
# A negative scores at least and at most these percentages of the positive's score.
WINDOW_PERCENT = (50, 95)
# Components are multiplied by this and rounded down, so that scores are exact integers.
SCALE = 256
# Anchors that a task holds at most, and rows of a tile on either side.
ANCHORS_AT_ONCE = 65_536
TILE = 2048
ANCHOR_TILE = 512
# Sides from which on a multiplication is split into seven smaller ones.
SPLIT_FROM = 64
# At most so many tasks share the work; each takes several blocks beyond that.
MOST_TASKS = 20_000

LEAST = np.iinfo(np.int64).min
NO_ID = np.iinfo(np.int64).max


def multiply(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The product of two int64 matrices by Strassen's seven multiplications of halves."""
    if min(*a.shape, b.shape[1]) < SPLIT_FROM:
        return a @ b
    rows, columns = a.shape[0], b.shape[1]
    a = np.pad(a, [(0, n % 2) for n in a.shape])
    b = np.pad(b, [(0, n % 2) for n in b.shape])
    (a11, a12), (a21, a22) = (np.hsplit(half, 2) for half in np.vsplit(a, 2))
    (b11, b12), (b21, b22) = (np.hsplit(half, 2) for half in np.vsplit(b, 2))
    m1 = multiply(a11 + a22, b11 + b22)
    m2 = multiply(a21 + a22, b11)
    m3 = multiply(a11, b12 - b22)
    m4 = multiply(a22, b21 - b11)
    m5 = multiply(a11 + a12, b22)
    m6 = multiply(a21 - a11, b11 + b12)
    m7 = multiply(a12 - a22, b21 + b22)
    return np.block([[m1 + m4 - m5 + m7, m3 + m5], [m2 + m4, m1 - m2 + m3 + m6]])[:rows, :columns]


class Heaps:
    """The best (score, id) entries seen so far for each of many keys, higher scores and then smaller ids first."""

    def __init__(self, keys: int, size: int):
        self.scores = np.full((keys, size), LEAST)
        self.ids = np.full((keys, size), NO_ID)

    def add(self, keys: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Merge the best columns of a score matrix, one row for each key; ``ids`` ascends, ``LEAST`` marks no entry."""
        size = self.scores.shape[1]
        best = scores.max(axis=1, initial=LEAST)
        # an equal score may come with a smaller id
        better = np.flatnonzero((best > LEAST) & (best >= self.scores[keys, -1]))
        keys, scores = keys[better], scores[better]
        if not len(keys):
            return
        line = np.arange(len(keys))
        found = [(self.scores[keys], self.ids[keys])]
        for _ in range(min(size, scores.shape[1])):
            best = scores.argmax(axis=1)  # the first of equal ones, which has the smallest id
            value = scores[line, best]
            found.append((value[:, None], np.where(value > LEAST, ids[best], NO_ID)[:, None]))
            scores[line, best] = LEAST
        values, names = (np.concatenate(x, axis=1) for x in zip(*found))
        order = np.lexsort((names, ~values), axis=1)[:, :size]  # ~x falls as x rises and can't overflow
        self.scores[keys] = np.take_along_axis(values, order, axis=1)
        self.ids[keys] = np.take_along_axis(names, order, axis=1)

    def entries(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Key, score and id of every entry."""
        keys, places = np.nonzero(self.scores > LEAST)
        return keys, self.scores[keys, places], self.ids[keys, places]


class PositiveSearch:
    """Best rows of each anchor's own label."""

    schema = "anchor long, positive long, score long"

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, windows: list):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        self.heaps = Heaps(len(ids), POSITIVES)

    def meet(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        for label in np.intersect1d(self.labels, labels):
            theirs = np.flatnonzero(labels == label)
            mine = np.flatnonzero(self.labels == label)
            for start in range(0, len(mine), ANCHOR_TILE):
                keys = mine[start:start + ANCHOR_TILE]
                scores = multiply(self.vectors[keys], vectors[theirs].T)
                scores[self.ids[keys][:, None] == ids[theirs][None, :]] = LEAST
                self.heaps.add(keys, scores, ids[theirs])

    def result(self) -> list[np.ndarray]:
        keys, scores, found = self.heaps.entries()
        return [self.ids[keys], found, scores]


class NegativeSearch:
    """Best rows of other labels within the window of each anchor's positives."""

    schema = "anchor long, positive long, positive_score long, negative long, negative_score long"

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, windows: list):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        # one key for each anchor and positive
        self.anchor = np.repeat(np.arange(len(ids)), [len(w) for w in windows])
        self.positive = np.array([p["positive"] for w in windows for p in w], np.int64)
        self.score = np.array([p["score"] for w in windows for p in w], np.int64)
        low, high = WINDOW_PERCENT
        self.low, self.high = -(-self.score * low // 100), self.score * high // 100
        self.heaps = Heaps(len(self.anchor), NEGATIVES)

    def meet(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        for start in range(0, len(self.ids), ANCHOR_TILE):
            stop = min(start + ANCHOR_TILE, len(self.ids))
            scores = multiply(self.vectors[start:stop], vectors.T)
            scores[self.labels[start:stop, None] == labels[None, :]] = LEAST
            first, last = np.searchsorted(self.anchor, [start, stop])
            # the positives of an anchor in turn, so that no matrix is larger than the tile
            turn = np.arange(first, last) - np.searchsorted(self.anchor, self.anchor[first:last])
            for k in range(turn.max(initial=-1) + 1):
                keys = first + np.flatnonzero(turn == k)
                mine = scores[self.anchor[keys] - start]
                mine[(mine < self.low[keys, None]) | (mine > self.high[keys, None])] = LEAST
                self.heaps.add(keys, mine, ids)

    def result(self) -> list[np.ndarray]:
        keys, scores, found = self.heaps.entries()
        return [self.ids[self.anchor[keys]], self.positive[keys], self.score[keys], found, scores]


def _columns(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, labels and vectors of rows, in the order of their ids."""
    rows = rows.sort_by("id").combine_chunks()
    vectors = rows.column("vector").combine_chunks()
    return (rows.column("id").to_numpy(), rows.column("label").to_numpy(),
            vectors.flatten().to_numpy().reshape(len(rows), -1))


def _search(kind: type) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Multiplies blocks: rows come sorted by block, the anchors of each block first (``windows`` is not null)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [field.split()[0] for field in kind.schema.split(", ")]
        block, anchors, search = None, [], None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            of, is_anchor = rows.column("block").to_numpy(), rows.column("windows").is_valid().to_numpy()
            # cut where a block or its anchors end, and into tiles
            turns = np.flatnonzero((of[1:] != of[:-1]) | (is_anchor[1:] != is_anchor[:-1])) + 1
            edges = np.unique(np.concatenate([turns, np.arange(0, len(of), TILE), [len(of)]]))
            for start, end in zip(edges[:-1], edges[1:]):
                part = rows.slice(start, end - start)
                if of[start] != block:
                    if search:
                        yield pa.RecordBatch.from_arrays([pa.array(c) for c in search.result()], names)
                    block, anchors, search = of[start], [], None
                if is_anchor[start]:
                    anchors.append(part)
                    continue
                if search is None and anchors:
                    held = pa.concat_tables(anchors).sort_by("id")
                    search, anchors = kind(*_columns(held), held.column("windows").to_pylist()), []
                if search:
                    search.meet(*_columns(part))
        if search:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in search.result()], names)
    return run


def _against_all(anchors: DataFrame, rows: DataFrame, n_anchors: int, n_rows: int, kind: type) -> DataFrame:
    """What each block of anchors finds in each share of the rows.

    There are as many shares as make a share about as large as a block of
    anchors, so that sending anchors to the shares costs no more than the rows.
    """
    groups = max(-(-n_anchors // ANCHORS_AT_ONCE), 1)
    shares = max(n_rows // max(min(n_anchors, ANCHORS_AT_ONCE), 1), 1)

    def dealt(part: DataFrame, own: int, others: int, name: Callable[[Column, Column], Column]) -> DataFrame:
        return part.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(others - 1)))).withColumn(
            "block", name(F.pmod(F.xxhash64("id"), F.lit(own)), F.col("other")).cast("long"))

    left = dealt(anchors, groups, shares, lambda group, share: group * shares + share)
    right = dealt(rows.withColumn("windows", F.lit(None).cast(anchors.schema["windows"].dataType)), shares, groups,
                  lambda share, group: group * shares + share)
    columns = ["block", "id", "label", "vector", "windows"]
    both = left.select(*columns).union(right.select(*columns))
    return (both.repartition(min(groups * shares, MOST_TASKS), "block")
            .sortWithinPartitions("block", F.col("windows").isNull()).drop("other").mapInArrow(_search(kind), kind.schema))


def _best(found: DataFrame, keys: list[str], score: str, name: str, count: int) -> DataFrame:
    """The first entries of every key's merged heaps, with their rank."""
    order = Window.partitionBy(*keys).orderBy(F.desc(score), name)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def hard_negatives(vectors: DataFrame, id_column: str, label_column: str, vector_column: str,
                   is_anchor: Column) -> DataFrame:
    """Hard negatives of all anchors (anchor, positive, rank, negative, positive_score, negative_score).

    An anchor's positives are the five other rows of its label with the highest
    scores.  For each, the three highest-scoring rows of other labels are given
    whose score lies between 50% and 95% of the positive's.  Ties go to the
    smaller id.

    Ids and labels are integers.  Rows without an id, label or vector, or with a
    component that is null or not finite, take no part.  Of rows that share an
    id the one with the smallest label and vector counts.  Shorter vectors go on
    with zeros.  Scores must stay below 2**63 / 100.  Without anchors or rows to
    compare the result is empty.
    """
    usable = vectors.select(
        F.col(id_column).cast("long").alias("id"), F.col(label_column).cast("long").alias("label"),
        F.transform(vector_column, lambda x: x.cast("double")).alias("vector"), is_anchor.alias("is_anchor")).where(
        F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull()
        & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))))
    rows = stored(usable.withColumn("vector", F.transform("vector", lambda x: F.floor(x * SCALE).cast("long")))
                  .groupBy("id").agg(F.min(F.struct("label", "vector", "is_anchor")).alias("row")).select("id", "row.*"),
                  "vectors")
    n_rows, n_anchors, length = rows.agg(F.count("*"), F.count_if("is_anchor"), F.max(F.size("vector"))).first()
    length = max(length or 0, 1)
    rows = rows.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0).cast("long"), length - F.size("vector"))))
    anchors = rows.where("is_anchor").select("id", "label", "vector")
    rows = rows.select("id", "label", "vector")

    no_windows = F.array().cast("array<struct<positive:long,score:long>>")
    near = _against_all(anchors.withColumn("windows", no_windows), rows, n_anchors, n_rows, PositiveSearch)
    positives = (_best(near, ["anchor"], "score", "positive", POSITIVES)
                 .groupBy("anchor").agg(F.collect_list(F.struct("positive", "score")).alias("windows")))
    known = stored(anchors.join(positives, F.col("id") == F.col("anchor")).drop("anchor"), "positives")
    found = _against_all(known, rows, n_anchors, n_rows, NegativeSearch)
    return _best(found, ["anchor", "positive"], "negative_score", "negative", NEGATIVES).select(
        "anchor", "positive", "rank", "negative", "positive_score", "negative_score")
