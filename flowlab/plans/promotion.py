"""Retraining the detector beside the one that is served, and switching to it only if it is as good."""
from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlab.functions.timeparts import utc_day
from flowlab.plans import training as TR
from flowlab.session import work_path
from flowlab.sources import model_store

REPORT = "model string, train_rows bigint, test_rows bigint, accuracy double, promoted boolean"


def saved_forest(rows: DataFrame, root: str) -> str | None:
    """Train a forest on labelled clean rows and save it apart from the served artifacts; None without rows."""
    if rows.isEmpty():
        return None
    detector, _ = TR.train_detector(rows, algorithms=("rf",))
    return detector.save_version(root)


def saved_accuracy(root: str, version: str | None, test: DataFrame) -> float | None:
    """Share of labelled clean rows that a saved version classifies right."""
    if version is None:
        return None
    scored = TR.Detector.load(root, version).scoring_model("rf").transform(test)
    return scored.agg(F.avg((F.col("predictedLabel") == F.col("label")).cast("double"))).first()[0]


def promote_if_as_good(spark: SparkSession, root: str, candidate: str | None, test: DataFrame
                       ) -> tuple[float | None, float | None, bool]:
    """Compare a saved version with the served one on the same rows, and serve it if it is at least as accurate.

    Gives both accuracies, the served one's first, and whether the candidate
    was promoted.  The served artifacts stay untouched otherwise.
    """
    serving = saved_accuracy(root, model_store.serving_version(spark, root), test)
    found = saved_accuracy(root, candidate, test)
    better = found is not None and (serving is None or found >= serving)
    if better:
        model_store.promote(spark, root, candidate)
    return serving, found, better


def retrain_and_promote(spark: SparkSession, data_dir: str, models_root: str | None = None) -> DataFrame:
    """Retrain with the records of the day before the latest, and serve the result if it does as well on the latest.

    The serving detector knows the records up to two days before the latest
    one, the candidate those of one day more.  Both are tested with the latest
    day's records, which neither has seen.
    """
    rows = TR.training_records(spark, data_dir).withColumn("day", utc_day(F.col("capture_ts")))
    latest = rows.agg(F.max("day")).first()[0]
    if latest is None:
        return spark.createDataFrame([], REPORT)
    root = models_root or work_path(spark, "models")
    known = rows.where(F.col("day") < F.lit(latest - dt.timedelta(days=1)))
    more, test = rows.where(F.col("day") < F.lit(latest)), rows.where(F.col("day") == F.lit(latest))
    served = saved_forest(known, root)
    if served:
        model_store.promote(spark, root, served)
    serving, candidate, promoted = promote_if_as_good(spark, root, saved_forest(more, root), test)
    n_test = test.count()
    return spark.createDataFrame([("serving", known.count(), n_test, serving, False),
                                  ("candidate", more.count(), n_test, candidate, promoted)], REPORT)
