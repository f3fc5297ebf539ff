"""Saved versions of the detector: what is served, and when a retrained one takes over."""
import pytest
from pyspark.sql import functions as F

from flowlab.plans import promotion
from flowlab.plans import training as TR
from flowlab.sources import model_store


def test_only_promoted_versions_are_served(spark, tmp_path):
    root = str(tmp_path / "models")
    assert model_store.serving_version(spark, root) is None
    with pytest.raises(FileNotFoundError):
        TR.Detector.load(root)
    first, second = model_store.new_version(), model_store.new_version()
    for version in (first, second, first):  # the last one is the way back
        model_store.promote(spark, root, version)
        assert model_store.serving_version(spark, root) == version


@pytest.mark.parametrize("serving,candidate,takes_over", [(0.9, 0.9, True), (0.9, 0.91, True), (0.9, 0.89, False),
                                                          (None, 0.1, True), (0.9, None, False), (None, None, False)])
def test_a_candidate_takes_over_only_if_it_is_as_accurate(spark, tmp_path, monkeypatch, serving, candidate, takes_over):
    root = str(tmp_path)
    model_store.promote(spark, root, "old")
    monkeypatch.setattr(promotion, "saved_accuracy", lambda _, version, __: {"old": serving, "new": candidate}[version])
    assert promotion.promote_if_as_good(spark, root, "new", None) == (serving, candidate, takes_over)
    assert model_store.serving_version(spark, root) == ("new" if takes_over else "old")


def test_retraining_serves_one_complete_version(spark, data_root, tmp_path):
    root = str(tmp_path / "models")
    rows = {r.model: r for r in promotion.retrain_and_promote(spark, f"{data_root}/sf0.001", root).collect()}
    assert rows["serving"].train_rows < rows["candidate"].train_rows and not rows["serving"].promoted
    assert rows["candidate"].promoted == (rows["candidate"].accuracy >= rows["serving"].accuracy)
    assert min(r.accuracy for r in rows.values()) >= 0.9
    # a save that was stopped half-way changes nothing for readers
    served = TR.Detector.load(root)
    served.selector.write().save(model_store.version_path(root, "stopped") + "/selector")
    assert TR.Detector.load(root).selected == served.selected and set(served.classifiers) == {"rf"}


def test_retraining_without_clean_rows(spark, data_root, tmp_path):
    records = spark.read.parquet(f"{data_root}/sf0.001/conn_records.parquet")
    records.withColumn("flag", F.lit(None).cast("string")).write.parquet(str(tmp_path / "conn_records.parquet"))
    assert promotion.retrain_and_promote(spark, str(tmp_path)).collect() == []
