"""Streaming jobs: exactly-once results across restarts, and equality with batch."""
import shutil

import pytest
from pyspark.sql import functions as F

from flowlab.plans import streams
from flowlab.streaming import state


def _messages_in_files(spark, data_root, folder, parts=3):
    msgs = spark.read.parquet(f"{data_root}/sf0.001/flow_messages.parquet")
    for p in range(parts):
        msgs.filter(F.pmod(F.col("offset"), F.lit(parts)) == p).coalesce(1) \
            .write.mode("overwrite").parquet(f"{folder}/part{p}")
        # a file stream reads files, so move each part's file to the top folder
        for f in (folder / f"part{p}").glob("*.parquet"):
            shutil.copy(f, folder / f"msgs-{p}.parquet")
    return msgs


def test_archive_restart_adds_no_rows(spark, data_root, tmp_path):
    from flowlab.streaming.aggregates import archive_writer
    src = tmp_path / "src"
    src.mkdir()
    msgs = _messages_in_files(spark, data_root, tmp_path / "stage")
    schema = msgs.schema
    parts = sorted((tmp_path / "stage").glob("msgs-*.parquet"))
    ck, out = str(tmp_path / "ck"), str(tmp_path / "out")

    def run():
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(str(src))
        streams.run_to_end(archive_writer(stream, out, ck))

    shutil.copy(parts[0], src / parts[0].name)
    run()
    first = spark.read.parquet(out).count()
    assert 0 < first < msgs.count()
    # new files arrive while the job is stopped; the restart reads only those
    for f in parts[1:]:
        shutil.copy(f, src / f.name)
    run()
    run()
    got = spark.read.parquet(out)
    assert got.count() == msgs.count()
    assert got.select("topic", "partition", "offset").distinct().count() == msgs.count()


@pytest.mark.parametrize("job", [streams.raw_message_archive, streams.stream_dedupe_messages,
                                 streams.stream_label_share_windows])
def test_stopped_job_goes_on_where_it_left_off(spark, data_root, tmp_path, job):
    _messages_in_files(spark, data_root, tmp_path, parts=2)
    table = tmp_path / "data" / "flow_messages.parquet"
    table.mkdir(parents=True)
    shutil.copy(tmp_path / "msgs-0.parquet", table)
    job(spark, str(table.parent), work_dir=str(tmp_path / "work"))
    shutil.copy(tmp_path / "msgs-1.parquet", table)
    resumed = job(spark, str(table.parent), work_dir=str(tmp_path / "work"))
    at_once = job(spark, f"{data_root}/sf0.001")
    assert resumed.count() == at_once.count() > 0
    assert resumed.exceptAll(at_once).count() == 0


def test_running_counts_match_batch(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    got = {(r["window_start"], r["partition"]): r["messages"]
           for r in streams.message_rate_windows(spark, data_dir).collect()}
    msgs = spark.read.parquet(f"{data_dir}/flow_messages.parquet")
    want = {(r[0], r[1]): r[2] for r in msgs.groupBy(F.window("timestamp", "5 minutes").start, "partition")
            .count().collect()}
    assert got == want


def test_upsert_log_keeps_newest_row(spark, tmp_path):
    log = state.BatchLog(str(tmp_path / "log"), state.newest_by_key("k"))
    log.write(spark.createDataFrame([("a", 1), ("b", 1)], "k string, n long"), 0)
    log.write(spark.createDataFrame([("a", 3)], "k string, n long"), 1)
    log.write(spark.createDataFrame([("a", 2)], "k string, n long"), 1)   # a retried batch replaces its folder
    got = {r["k"]: r["n"] for r in log.read(spark).collect()}
    assert got == {"a": 2, "b": 1}


def test_unlabelled_scoring_adds_to_labelled_scoring(spark, data_root):
    from flowlab.functions.records import parse_messages
    data_dir = f"{data_root}/sf0.001"
    streamed = streams.stream_scoring_job(spark, data_dir)
    assert set(r[0] for r in streamed.select("predictedLabel").distinct().collect()) <= {"normal", "attack"}
    msgs = spark.read.parquet(f"{data_dir}/flow_messages.parquet")
    clean_labelled = parse_messages(msgs).filter(F.col("label").isNotNull())
    assert streamed.count() <= clean_labelled.count()
    unlabelled = streams.score_unlabelled_flows(spark, data_dir)
    assert unlabelled.count() >= streamed.count()
    assert unlabelled.filter(F.col("label").isNull()).count() > 0


def test_index_upsert_one_document_per_message(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    docs = streams.index_upsert_classified_flows(spark, data_dir)
    n = docs.count()
    assert n == docs.select("topic", "partition", "offset").distinct().count()
    assert n == streams.stream_scoring_job(spark, data_dir).count()


def test_unseen_category_alerts_equal_batch_result(spark, data_root):
    from flowlab.plans import monitoring
    data_dir = f"{data_root}/sf0.01"
    streamed = {(r["column_name"], r["value"]): r["messages"]
                for r in streams.stream_unseen_category_alerts(spark, data_dir).collect()}
    batch = {(r["column_name"], r["value"]): r["messages"]
             for r in monitoring.unseen_category_values(spark, data_dir).collect()}
    assert streamed == batch and batch
