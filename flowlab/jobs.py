"""Command-line entry points for training, scoring and publishing.

    spark-submit --py-files flowlab.zip flowlab/jobs.py train --records PATH --models ROOT
    spark-submit --py-files flowlab.zip flowlab/jobs.py score --servers HOSTS --topic NAME --models ROOT
                 [--algorithm dt|rf|gbt|xg] [--index-host HOST|console] [--index-folder DIR]
                 --checkpoint DIR (not needed for the console)
    spark-submit --py-files flowlab.zip flowlab/jobs.py publish --folder DIR --servers HOSTS --topic NAME
                 --checkpoint DIR

``train`` reads headerless record files (or a Parquet table) with the fixed
schema, trains tree and forest and saves every artifact under ROOT.
``score`` loads the artifacts once, subscribes to the topic from the earliest
offset and appends classified flows to the index (or prints them).
``publish`` sends every line of the files that arrive in a folder to a topic, and
those of a file that is written again once more.
"""
from __future__ import annotations

import argparse
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlab.functions import labels as L
from flowlab.operators.cleaning import clean_records
from flowlab.plans import training
from flowlab.session import build_session
from flowlab.sources.index import IndexTarget, stream_writer
from flowlab.sources.records import read_record_files, typed_records
from flowlab.sources.topic import landing_records, publish_values, topic_stream
from flowlab.streaming.folder_versions import follow_folder
from flowlab.streaming.scoring import classify_messages

log = logging.getLogger("flowlab.jobs")

# How often a landing folder is looked at.
WATCH_SECONDS = 10


def run_training(spark: SparkSession, records: str, models_root: str, boosted: bool = False) -> DataFrame:
    """Train on every clean labelled record at ``records`` and save all artifacts."""
    raw = spark.read.parquet(records) if records.endswith(".parquet") else read_record_files(spark, records)
    df = clean_records(typed_records(raw)).withColumn("label", L.two_class(F.col("label")))
    det, prep = training.train_detector(df, algorithms=training.ALGORITHMS + (("gbt",) if boosted else ()))
    det.save(models_root)
    for alg, seconds in det.fit_seconds.items():
        log.info("%s fitted in %.1f s on features %s", alg, seconds, det.selected_names)
    return spark.createDataFrame([(a, s) for a, s in det.fit_seconds.items()], "algorithm string, seconds double")


def run_scoring(spark: SparkSession, servers: str, topic: str, models_root: str, algorithm: str = "rf",
                index_host: str | None = None, index_folder: str | None = None,
                checkpoint: str | None = None):
    """Start the scoring stream; returns the running query."""
    if algorithm not in training.SAVED_AS:
        raise ValueError(f"algorithm must be one of {', '.join(training.SAVED_AS)}")
    model = training.Detector.load(models_root).scoring_model(algorithm)
    target = IndexTarget(host=index_host, folder=index_folder)
    if not checkpoint and not target.is_console:
        raise ValueError("name a checkpoint folder, so that a restart goes on where the stream stopped")
    out = classify_messages(topic_stream(spark, servers, topic), model)
    return stream_writer(out, target, checkpoint).start()


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="flowlab.jobs")
    sub = parser.add_subparsers(dest="command", required=True)
    t = sub.add_parser("train")
    t.add_argument("--records", required=True)
    t.add_argument("--models", required=True)
    t.add_argument("--boosted", action="store_true", help="also train boosted trees")
    s = sub.add_parser("score")
    s.add_argument("--servers", required=True)
    s.add_argument("--topic", required=True)
    s.add_argument("--models", required=True)
    s.add_argument("--algorithm", default="rf")
    s.add_argument("--index-host")
    s.add_argument("--index-folder")
    s.add_argument("--checkpoint")
    p = sub.add_parser("publish")
    for name in ("--folder", "--servers", "--topic", "--checkpoint"):
        p.add_argument(name, required=True)
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO)
    spark = build_session()
    if args.command == "train":
        run_training(spark, args.records, args.models, args.boosted).show()
    elif args.command == "publish":
        follow_folder(spark, args.folder, args.checkpoint, every_seconds=WATCH_SECONDS, process=lambda lines, _:
                      publish_values(landing_records(lines), args.servers, args.topic))
    else:
        run_scoring(spark, args.servers, args.topic, args.models, args.algorithm,
                    args.index_host, args.index_folder, args.checkpoint).awaitTermination()


if __name__ == "__main__":
    main()
