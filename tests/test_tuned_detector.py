"""The job that tunes the forest and scores the topic with it, across a restart."""
from pyspark.sql import functions as F

from flowlab.functions.records import parse_messages
from flowlab.operators import models
from flowlab.operators.cleaning import clean_records
from flowlab.plans import detection, streams
from flowlab.sources import tables


def test_tuned_forest_scores_every_clean_message_once(spark, data_root, tmp_path, monkeypatch):
    for name, values in {"GRID_DEPTHS": (3,), "GRID_TREES": (3,), "GRID_IMPURITIES": ("gini",)}.items():
        monkeypatch.setattr(detection, name, values)  # two settings instead of 24
    data_dir, work = f"{data_root}/sf0.001", str(tmp_path / "work")
    scored = streams.tuned_detector_job(spark, data_dir, work)
    keys = ["topic", "partition", "offset"]
    clean = clean_records(parse_messages(tables.flow_messages(spark, data_dir), keep=keys))
    expected = sorted(map(tuple, clean.select(*keys).collect()))
    assert scored.columns == [*keys, "label", "predictedLabel"]
    assert sorted(map(tuple, scored.select(*keys).collect())) == expected
    assert {r[0] for r in scored.select("predictedLabel").distinct().collect()} == {"normal", "attack"}
    assert scored.agg(F.avg((F.col("label") == F.col("predictedLabel")).cast("double"))).first()[0] >= 0.85
    monkeypatch.setattr(detection, "forest_grid_search", None)  # a restart does not search again
    assert streams.tuned_detector_job(spark, data_dir, work).count() == len(expected)


def test_one_fit_serves_all_depths_of_the_grid(spark, data_root, tmp_path, monkeypatch):
    for name, values in {"GRID_DEPTHS": (1, 3), "GRID_TREES": (3,), "GRID_IMPURITIES": ("gini",)}.items():
        monkeypatch.setattr(detection, name, values)
    fits, fit = [], models.RandomForestClassifier.fit
    monkeypatch.setattr(models.RandomForestClassifier, "fit", lambda self, rows: fits.append(self) or fit(self, rows))
    assert not streams.tuned_detector_job(spark, f"{data_root}/sf0.001", str(tmp_path)).isEmpty()
    assert len(fits) == 2 * 3 + 1  # weighted and plain over three folds, and the best once more


def test_one_fit_serves_all_sizes_of_the_grid(spark, data_root, tmp_path, monkeypatch):
    for name, values in {"GRID_DEPTHS": (1, 3), "GRID_TREES": (2, 3), "GRID_IMPURITIES": ("gini",)}.items():
        monkeypatch.setattr(detection, name, values)
    fits, fit = [], models.RandomForestClassifier.fit
    monkeypatch.setattr(models.RandomForestClassifier, "fit", lambda self, rows: fits.append(self) or fit(self, rows))
    found = detection.forest_grid_search(spark, f"{data_root}/sf0.001", str(tmp_path)).collect()
    assert len(found) == 8 and [r["best"] for r in found].count(True) == 1
    assert len(fits) == 2 * 3 + 1  # weighted and plain over three folds, and the best once more
