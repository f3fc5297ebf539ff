"""The training entry point reads record files with the fixed schema and saves loadable artifacts."""
from pyspark.sql import functions as F

from flowlab import jobs
from flowlab.functions.records import format_record
from flowlab.plans import training


def test_train_from_record_files_then_load(spark, data_root, tmp_path):
    records = spark.read.parquet(f"{data_root}/sf0.01/conn_records.parquet")
    text = str(tmp_path / "records")
    records.select(format_record().alias("value")).write.text(text)
    root = str(tmp_path / "models")
    fits = {r["algorithm"] for r in jobs.run_training(spark, text, root).collect()}
    assert fits == {"dt", "rf"}
    det = training.Detector.load(root)
    assert len(det.selected) == 10 and set(det.classifiers) == {"dt", "rf"}
    scored = det.scoring_model("dt").transform(
        training.labelled_clean(spark, f"{data_root}/sf0.01"))
    acc = scored.select(F.avg((F.col("label") == F.col("predictedLabel")).cast("double"))).collect()[0][0]
    assert acc >= 0.9


def test_boosted_artifacts_save_and_load(spark, data_root, tmp_path):
    records = f"{data_root}/sf0.001/conn_records.parquet"
    root = str(tmp_path / "models")
    fits = {r["algorithm"] for r in jobs.run_training(spark, records, root, boosted=True).collect()}
    assert fits == {"dt", "rf", "gbt"}
    det = training.Detector.load(root)
    assert set(det.classifiers) == {"dt", "rf", "gbt"}
    scored = det.scoring_model("gbt").transform(training.labelled_clean(spark, f"{data_root}/sf0.001"))
    acc = scored.select(F.avg((F.col("label") == F.col("predictedLabel")).cast("double"))).collect()[0][0]
    assert acc >= 0.9


def test_scoring_rejects_unknown_algorithm_and_missing_connector(spark, tmp_path):
    import pytest
    from flowlab.sources.topic import topic_stream
    with pytest.raises(ValueError):
        jobs.run_scoring(spark, "broker:9092", "flows", str(tmp_path), algorithm="svm")
    try:
        spark.sparkContext._jvm.java.lang.Class.forName("org.apache.spark.sql.kafka010.KafkaSourceProvider")
        has_connector = True
    except Exception:
        has_connector = False
    if not has_connector:
        with pytest.raises(RuntimeError, match="Kafka connector"):
            topic_stream(spark, "broker:9092", "flows")
