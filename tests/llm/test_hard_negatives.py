"""Hard negatives against a brute-force version."""
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowlab.llm import hard_negatives as H


@pytest.mark.parametrize("shape", [(1, 1, 1), (64, 64, 64), (130, 65, 201), (300, 7, 90)])
def test_split_multiplication_is_exact(shape):
    draw = np.random.default_rng(1)
    a, b = draw.integers(-2**27, 2**27, shape[:2]), draw.integers(-2**27, 2**27, shape[1:])
    assert np.array_equal(H.multiply(a, b), a @ b)


def negatives_by_brute_force(rows, is_anchor) -> list:
    whole = {i: (label, [math.floor(256 * x) for x in vector]) for i, label, vector in rows
             if None not in (i, label, vector) and all(x is not None and math.isfinite(x) for x in vector)}
    out = []
    for a in filter(is_anchor, whole):
        score = {i: sum(x * y for x, y in zip(whole[a][1], v)) for i, (_, v) in whole.items() if i != a}
        ranked = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in ranked if whole[i][0] == whole[a][0]][:5]:
            fit = [i for i in ranked if whole[i][0] != whole[a][0] and 50 * score[p] <= 100 * score[i] <= 95 * score[p]]
            out += [(a, p, k + 1, i, score[p], score[i]) for k, i in enumerate(fit[:3])]
    return sorted(out)


@pytest.mark.parametrize("tile,at_once", [(2048, 65_536), (7, 4)])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, tile, at_once):
    monkeypatch.setattr(H, "TILE", tile)
    monkeypatch.setattr(H, "ANCHORS_AT_ONCE", at_once)
    choose = random.Random(4)
    rows = []
    for i in range(240):  # few directions, so that many scores are equal
        vector = [choose.choice([-0.5, 0.0, 0.25, 0.2509]) + 0.3 for _ in range(6)]
        rows.append((i * 31 % 997, choose.choice([0, 0, 0, 1, 2, -4]), vector))
    rows += [(None, 1, [1.0] * 6), (2000, None, [1.0] * 6), (2010, 1, None), (2020, 1, [1.0, None, 1.0]),
             (2030, 1, [math.nan] * 6), (2040, 1, [math.inf] * 6), (2050, 1, [2.0]), (2060, 7, []), (2070, 9, [3.0] * 6)]
    frame = spark.createDataFrame([(*r, "x") for r in rows], "id long, label int, vector array<double>, windows string")
    got = H.hard_negatives(frame.repartition(6), "id", "label", "vector", F.col("id") % 10 == 0)
    assert got.columns == ["anchor", "positive", "rank", "negative", "positive_score", "negative_score"]
    expected = negatives_by_brute_force(rows, lambda i: i % 10 == 0)
    assert sorted(map(tuple, got.collect())) == expected and len(expected) > 100


def test_hard_negatives_without_rows_or_anchors(spark):
    frame = spark.createDataFrame([(1, 1, [1.0]), (2, 1, [1.0])], "id long, label int, vector array<float>")
    assert H.hard_negatives(frame, "id", "label", "vector", F.lit(False)).collect() == []
    assert H.hard_negatives(frame.limit(0), "id", "label", "vector", F.lit(True)).collect() == []
    assert H.hard_negatives(frame, "id", "label", "vector", F.lit(True)).collect() == []  # no other label


def test_rows_that_share_an_id_count_as_one(spark):
    rows = [(1, 1, [1.0]), (1, 1, [1.0]), (2, 1, [1.0]), (2, 1, [9.0]), (3, 2, [0.75]), (3, 2, [0.75]), (4, 2, [0.5])]
    frame = spark.createDataFrame(rows, "id long, label int, vector array<float>")
    got = H.hard_negatives(frame, "id", "label", "vector", F.col("id") == 1)
    assert [tuple(r) for r in got.orderBy("rank").collect()] == [
        (1, 2, 1, 3, 256 * 256, 256 * 192), (1, 2, 2, 4, 256 * 256, 256 * 128)]
