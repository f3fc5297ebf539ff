"""Detector training and scoring: accuracy floors, save/reload, and output laws."""
import pytest
from pyspark.sql import functions as F

from flowlab.plans import detection


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/sf0.01"


def _accuracy(df):
    return df.select(F.avg((F.col("label") == F.col("prediction")).cast("double"))).collect()[0][0]


def test_train_job_reports_both_algorithms(spark, data_dir):
    rows = {r["algorithm"]: r for r in detection.train_job(spark, data_dir).collect()}
    assert set(rows) == {"dt", "rf"}
    for r in rows.values():
        assert r["feature_count"] == 10 and len(r["selected_features"]) == 10
        assert r["train_accuracy"] >= 0.9


@pytest.mark.parametrize("name,floor", [("train_decision_tree", 0.9), ("train_random_forest", 0.9),
                                        ("train_weighted_forest", 0.85), ("train_five_class_forest", 0.85)])
def test_training_accuracy_floor(spark, data_dir, name, floor):
    df = getattr(detection, name)(spark, data_dir)
    assert _accuracy(df) >= floor


def test_holdout_beats_majority(spark, data_dir):
    for r in detection.holdout_accuracy(spark, data_dir).collect():
        assert r["accuracy"] >= 0.9 and r["accuracy"] > r["majority_share"]


def test_save_reload_scores_identically(spark, data_dir):
    df = detection.model_save_reload_scoring(spark, data_dir)
    assert df.filter(F.col("predicted_before") != F.col("predicted_after")).count() == 0
    assert df.count() > 0


def test_batch_scores_have_probabilities(spark, data_dir):
    df = detection.batch_score_flows(spark, data_dir)
    row = df.select(F.min(F.aggregate("probability", F.lit(0.0), lambda a, b: a + b)).alias("lo"),
                    F.max(F.aggregate("probability", F.lit(0.0), lambda a, b: a + b)).alias("hi")).collect()[0]
    assert abs(row["lo"] - 1) < 1e-9 and abs(row["hi"] - 1) < 1e-9
    assert df.select(F.avg((F.col("label") == F.col("predictedLabel")).cast("double"))).collect()[0][0] >= 0.9


def test_feature_importances_sum_to_one(spark, data_dir):
    rows = detection.feature_importances(spark, data_dir).collect()
    assert len(rows) == 10 and abs(sum(r["importance"] for r in rows) - 1) < 1e-9
    assert all(r["importance"] >= 0 for r in rows)


def test_model_agreement_share(spark, data_dir):
    r = detection.model_agreement(spark, data_dir).collect()[0]
    assert 0 < r["agreeing"] <= r["scored"] and abs(r["agreement_share"] - r["agreeing"] / r["scored"]) < 1e-12
