"""Boosted trees that treat zero as missing, against an exhaustive search and on connection records."""
import numpy as np
import pytest
from pyspark.sql import functions as F

from flowlab.operators import sparse_boosting as B
from flowlab.plans import detection
from flowlab.plans import training as TR


def worth(slope, curve) -> float:
    return slope.sum() ** 2 / (curve.sum() + 1)


def test_splits_equal_an_exhaustive_search(spark):
    draw = np.random.default_rng(6)
    values = draw.choice([0.0, 0.0, -2.0, 1.0, 2.5, 7.0], (400, 3))
    y = ((values[:, 0] == 0) ^ (values[:, 2] > 2) ^ (draw.random(400) < 0.1)).astype(float)
    rows = spark.createDataFrame([(v.tolist(), float(t)) for v, t in zip(values, y)], "values array<double>, y double")
    trees = B.fit(rows.repartition(3), 3, rounds=2, depth=3)
    score = np.zeros(len(y))
    for tree in trees:
        p = 1 / (1 + np.exp(-score))
        slope, curve = p - y, p * (1 - p)
        members = {0: np.ones(len(y), bool)}
        for node in range(2 ** 4 - 1):
            here = members.get(node)
            if here is None:
                assert tree.rows[node] == 0
                continue
            assert tree.rows[node] == here.sum()
            best = max((worth(slope[here & left], curve[here & left]) + worth(slope[here & ~left], curve[here & ~left])
                        for f in range(3) for t in np.unique(values[values[:, f] != 0, f]) for zeros in (False, True)
                        for left in [np.where(values[:, f] == 0, zeros, values[:, f] < t)]
                        if (here & left).any() and (here & ~left).any()), default=-1.0)
            if tree.feature[node] < 0:
                assert node >= 7 or best <= worth(slope[here], curve[here]) + 1e-6
                assert tree.weight[node] == pytest.approx(-0.3 * slope[here].sum() / (curve[here].sum() + 1))
                score[here] += tree.weight[node]
                continue
            value = values[:, tree.feature[node]]
            left = np.where(value == 0, tree.zeros_left[node], value < tree.threshold[node])
            members[2 * node + 1], members[2 * node + 2] = here & left, here & ~left
            chosen = sum(worth(slope[m], curve[m]) for m in (here & left, here & ~left))
            assert chosen == pytest.approx(best)
    columns = rows.select("y", *[F.col("values")[i].alias(f"c{i}") for i in range(3)])
    wrong = B.scorer(trees, ["c0", "c1", "c2"]).transform(columns).where("prediction != y").count()
    assert wrong == ((score >= 0) != y).sum() < 80


def test_no_rows_give_no_trees(spark):
    assert B.fit(spark.createDataFrame([], "values array<double>, y double"), 2) == []


def test_saved_trees_classify_records(spark, data_root, tmp_path, monkeypatch):
    monkeypatch.setattr(B.fit, "__defaults__", (3, 4, B.BINS))  # fewer and smaller trees than in use
    data_dir, root = f"{data_root}/sf0.001", str(tmp_path)
    nodes = detection.train_sparse_boosted_trees(spark, data_dir, root).collect()
    assert {r.round for r in nodes} == {0, 1, 2}
    assert all((r.weight is None) == (r.feature is not None) == (r.zeros_left is not None) for r in nodes)
    rows = TR.labelled_clean(spark, data_dir)
    assert {r.rows for r in nodes if r.node == 0} == {rows.count()}
    scored = TR.Detector.load(root).scoring_model("xg").transform(rows)
    assert scored.agg(F.avg((F.col("predictedLabel").startswith("normal") == F.col("label").startswith("normal")).cast("double"))
                      ).first()[0] >= 0.95


def test_rows_keep_their_bins_and_scores_between_rounds(spark):
    rows = spark.createDataFrame([([0.0], 0.0), ([-1.0], 0.0), ([2.0], 1.0), ([float("inf")], 1.0)], "values array<double>, y double")
    tree = B.Tree(1)
    tree.feature[0], tree.threshold[0], tree.first_right[0], tree.zeros_left[0], tree.weight[1:] = 0, 2.0, 3, True, (-0.5, 0.5)
    binned = B._binned(rows, [np.array([-1.0, 2.0])])
    scored = B._scored(B._scored(binned, tree, 1), tree, 1).collect()
    assert sorted((r.bins[0], r.y, r.score) for r in scored) == [(0, 0.0, -1.0), (2, 0.0, -1.0), (3, 1.0, 1.0), (3, 1.0, 1.0)]
