"""Gradient-boosted trees for two classes that treat zero as a missing value.

Every split learns on which side rows with a zero go.  Values are turned into
bins once, and each round stores every row's score for the next.  A tree grows
level by level: each task adds up the slopes of the loss for every node, feature
and bin of its rows, Spark sums these histograms over the tasks, and the driver,
which sees no more than nodes x features x bins numbers, picks the splits.
"""
from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlab.session import work_path

DEPTH = 7
ROUNDS = 10
BINS = 71
LEARNING_RATE = 0.3
# Added to the summed curvature of a node, so that small nodes get small weights.
SMOOTHING = 1.0
# A split has to gain more than rounding can.
LEAST_GAIN = 1e-9
CUT_ERROR = 0.001


@dataclass
class Tree:
    """Nodes by number: 0 is the root, and those below n are 2n + 1 and 2n + 2."""

    depth: int = DEPTH
    feature: np.ndarray = field(init=False)      # -1 for a leaf
    threshold: np.ndarray = field(init=False)
    first_right: np.ndarray = field(init=False)  # the bin that starts at the threshold
    zeros_left: np.ndarray = field(init=False)
    weight: np.ndarray = field(init=False)
    rows: np.ndarray = field(init=False)         # 0 where there is no node

    def __post_init__(self) -> None:
        size = 2 ** (self.depth + 1) - 1
        self.feature, self.threshold = np.full(size, -1), np.zeros(size)
        self.first_right = np.zeros(size, np.int64)
        self.zeros_left, self.weight, self.rows = np.zeros(size, bool), np.zeros(size), np.zeros(size, np.int64)

    def nodes_of(self, bins: np.ndarray) -> np.ndarray:
        """The lowest node that each row of ``bins`` reaches."""
        node, line = np.zeros(len(bins), np.int64), np.arange(len(bins))
        for _ in range(self.depth):
            feature = self.feature[node]
            value = bins[line, feature]
            left = np.where(value == 0, self.zeros_left[node], value < self.first_right[node])
            node = np.where(feature < 0, node, 2 * node + 2 - left)
        return node


def cut_points(rows: DataFrame, n_features: int, bins: int = BINS) -> list[np.ndarray]:
    """Thresholds for each feature of ``values``, at the quantiles of what is neither zero nor infinite."""
    columns = [F.col("values")[i] for i in range(n_features)]
    shown = rows.select(*[F.when((c != 0) & (F.abs(c) != float("inf")), c).alias(f"f{i}") for i, c in enumerate(columns)])
    # the smallest value is a threshold too: it parts the zeros from all else
    quantiles = shown.approxQuantile(shown.columns, [i / (bins - 1) for i in range(bins - 1)], CUT_ERROR)
    return [np.unique(q) for q in quantiles]


def _matrix(lists: pa.Array, width: int) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(-1, width)


def _binned(rows: DataFrame, cuts: list[np.ndarray]) -> DataFrame:
    """(bins, y, score) for each row, before any tree; bin 0 holds the zeros."""
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = _matrix(batch.column(0), len(cuts))
            bins = np.stack([np.where(v == 0, 0, np.searchsorted(cut, v, side="right") + 1) for v, cut in zip(values.T, cuts)], axis=1)
            offsets = np.arange(0, bins.size + 1, len(cuts), dtype=np.int32)
            yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(offsets, bins.astype(np.int16).ravel()), batch.column(1),
                                              pa.array(np.zeros(len(bins)))], ["bins", "y", "score"])

    return rows.select("values", "y").mapInArrow(place, "bins array<smallint>, y double, score double")


def _scored(rows: DataFrame, tree: Tree, n_features: int) -> DataFrame:
    """The rows with a tree's weights added to their scores."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = batch.column(2).to_numpy() + tree.weight[tree.nodes_of(_matrix(batch.column(0), n_features))]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(score)], ["bins", "y", "score"])

    return rows.mapInArrow(add, rows.schema)


def _stored(rows: DataFrame) -> DataFrame:
    path = work_path(rows.sparkSession, "boosting-rows")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _histograms(rows: DataFrame, tree: Tree, level: int, n_features: int, n_bins: int) -> list:
    """Summed slope and curvature of the loss and the number of rows by (node, feature, bin), for the nodes of a level."""
    first, shape = 2 ** level - 1, (2 ** level, n_features, n_bins)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((3, np.prod(shape)))
        for batch in batches:
            bins, y, score = _matrix(batch.column(0), n_features), batch.column(1).to_numpy(), batch.column(2).to_numpy()
            node = tree.nodes_of(bins)
            # rows in leaves of upper levels are done
            here = node >= first
            p = 1 / (1 + np.exp(-score[here]))
            at = ((node[here, None] - first) * n_features + np.arange(n_features)) * n_bins + bins[here]
            for held, weight in zip(sums, (p - y[here], p * (1 - p), np.ones(len(p)))):
                held += np.bincount(at.ravel(), np.repeat(weight, n_features), len(held))
        filled = np.flatnonzero(sums[2])
        node, feature, bins = np.unravel_index(filled, shape)
        slope, curve, n = sums[:, filled]
        yield pa.RecordBatch.from_arrays([
            pa.array(node + first), pa.array(feature), pa.array(bins), pa.array(slope), pa.array(curve),
            pa.array(n.astype(np.int64))], ["node", "feature", "bin", "slope", "curve", "n"])

    return (rows.mapInArrow(count, "node long, feature long, bin long, slope double, curve double, n long")
            .groupBy("node", "feature", "bin").agg(F.sum("slope"), F.sum("curve"), F.sum("n")).collect())


def best_split(sums: np.ndarray, cuts: list[np.ndarray]) -> tuple[int, float, bool, np.ndarray] | None:
    """Feature, threshold, whether zeros go left, and the left side's sums, from a node's (feature, bin, [slope, curve, n])."""
    total = sums[0].sum(axis=0)

    def worth(part: np.ndarray) -> np.ndarray:
        return part[..., 0] ** 2 / (part[..., 1] + SMOOTHING)

    best, most = None, LEAST_GAIN
    for i, cut in enumerate(cuts):
        # threshold k has the bins 1 to k + 1 on its left
        below = np.cumsum(sums[i, 1:len(cut) + 1], axis=0)
        for zeros_left in (False, True):
            left = below + sums[i, 0] * zeros_left
            right = total - left
            gain = np.where((left[:, 2] > 0.5) & (right[:, 2] > 0.5), worth(left) + worth(right) - worth(total), 0)
            if gain.max(initial=0) > most:
                k, most = int(gain.argmax()), float(gain.max())
                best = i, float(cut[k]), zeros_left, left[k]
    return best


def fit(rows: DataFrame, n_features: int, rounds: int = ROUNDS, depth: int = DEPTH, bins: int = BINS) -> list[Tree]:
    """Boosted trees from ``rows`` (values array<double>, y double 0 or 1), whose bins are read once for each level.

    Values are never null nor NaN.  Without rows there are no trees.
    """
    cuts = cut_points(rows, n_features, bins)
    n_bins = max(map(len, cuts), default=0) + 2
    trees: list[Tree] = []
    binned = _stored(_binned(rows, cuts))
    for _ in range(rounds):
        if trees:
            binned = _stored(_scored(binned, trees[-1], n_features))
        tree = Tree(depth)

        def settle(node: int, total: np.ndarray) -> None:
            tree.rows[node] = round(total[2])
            tree.weight[node] = -LEARNING_RATE * total[0] / (total[1] + SMOOTHING)

        for level in range(depth):
            sums: dict[int, np.ndarray] = {}
            for node, feature, bin_, *values in _histograms(binned, tree, level, n_features, n_bins):
                sums.setdefault(node, np.zeros((n_features, n_bins, 3)))[feature, bin_] = values
            if level == 0 and not sums:
                return []
            for node, held in sums.items():
                total = held[0].sum(axis=0)
                settle(node, total)
                if found := best_split(held, cuts):
                    tree.feature[node], tree.threshold[node], tree.zeros_left[node], left = found
                    cut = cuts[tree.feature[node]]
                    tree.first_right[node] = np.searchsorted(cut, tree.threshold[node], side="right") + 1
                    settle(2 * node + 1, left)
                    settle(2 * node + 2, total - left)
            if (tree.feature[2 ** level - 1:2 ** (level + 1) - 1] < 0).all():
                break
        trees.append(tree)
    return trees


def tree_rows(trees: list[Tree], names: list[str]) -> list[tuple]:
    """One row for each node: round, node, rows, feature, threshold, zeros_left, weight; what doesn't apply is None."""
    out = []
    for number, tree in enumerate(trees):
        for node in map(int, np.flatnonzero(tree.rows)):
            inner = tree.feature[node] >= 0
            split = (names[tree.feature[node]], float(tree.threshold[node]), bool(tree.zeros_left[node]), None)
            out.append((number, node, int(tree.rows[node]), *(split if inner else (None, None, None, float(tree.weight[node])))))
    return out


def scorer(trees: list[Tree], inputs: list[str], output_col: str = "prediction") -> SQLTransformer:
    """A stage that predicts 1 or 0 from the columns ``inputs``, saved and loaded like any other."""
    def branch(tree: Tree, node: int) -> str:
        if tree.feature[node] < 0:
            return f"{float(tree.weight[node])!r}D"
        value = f"`{inputs[tree.feature[node]]}`"
        # nothing is below the lowest double, at which trees are fitted with negative infinity
        lowest = tree.threshold[node] <= -sys.float_info.max
        below = "FALSE" if lowest else f"{value} < {float(tree.threshold[node])!r}D"
        test = f"{value} = 0 OR {below}" if tree.zeros_left[node] else f"{value} <> 0 AND {below}"
        return f"IF({test}, {branch(tree, 2 * node + 1)}, {branch(tree, 2 * node + 2)})"

    score = " + ".join(["0D", *(branch(tree, 0) for tree in trees)])
    return SQLTransformer(statement=f"SELECT *, IF({score} >= 0, 1D, 0D) AS `{output_col}` FROM __THIS__")
