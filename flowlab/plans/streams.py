"""Streaming jobs, each run until the input at hand is processed (``availableNow``).

Every job keeps its output and checkpoint in one folder.  A caller that names
it as ``work_dir`` can stop the job and start it again where it left off: file
and topic offsets are logged before a micro-batch runs, and sinks are either
exactly-once (file sink) or idempotent per batch.  The functions return the
job's result table, read back from its sink.
"""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlab.functions import labels as L
from flowlab.functions.quality import features_complete
from flowlab.functions.records import format_record, parse_messages
from flowlab.operators import daily_quantiles, daily_ranking, dedupe
from flowlab.operators.cleaning import clean_records
from flowlab.operators.encoding import stack_columns
from flowlab.operators.normal_profile import NormalProfile, fit_normal_profile
from flowlab.plans import detection
from flowlab.plans import training as TR
from flowlab.plans.features import SELECTED_FEATURES
from flowlab.schema import CATEGORICAL, WIDE
from flowlab.session import work_path
from flowlab.sources import model_store, tables
from flowlab.sources.index import IndexTarget, read_index, stream_writer
from flowlab.sources.topic import landing_records, publish_values
from flowlab.streaming import aggregates, scoring, state


def run_to_end(writer) -> None:
    """Start a stream writer, process everything available, and wait for it to stop."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def _saved_model(spark: SparkSession, data_dir: str, algorithm: str = "rf", models_root: str | None = None):
    """The scoring model from saved artifacts: those under ``models_root``, or freshly trained ones."""
    return TR.saved_or_trained(spark, data_dir, models_root).scoring_model(algorithm)


def score_stream(spark: SparkSession, msgs: DataFrame, model, target: IndexTarget, checkpoint: str,
                 require_label: bool = True, keep=()):
    """Classify a topic stream and append classified flows to the index target."""
    out = scoring.classify_messages(msgs, model, require_label, keep)
    return stream_writer(out, target, checkpoint)


def stream_scoring_job(spark: SparkSession, data_dir: str, algorithm: str = "rf",
                       host: str | None = None,
                       models_root: str | None = None,
                       work_dir: str | None = None) -> DataFrame:
    """Classify every clean labelled topic record with the saved models and append it to the index."""
    model = _saved_model(spark, data_dir, algorithm, models_root)
    base = work_dir or work_path(spark, "scoring")
    target = IndexTarget(host=host, folder=f"{base}/index")
    msgs = tables.stream_table(spark, data_dir, tables.FLOW_MESSAGES)
    writer = score_stream(spark, msgs, model, target, f"{base}/checkpoint")
    run_to_end(writer)
    schema = scoring.classify_messages(msgs, model).schema
    return read_index(spark, target, schema)


def score_unlabelled_flows(spark: SparkSession, data_dir: str,
                           models_root: str | None = None,
                           work_dir: str | None = None) -> DataFrame:
    """Classify every topic record with complete features, labelled or not."""
    model = _saved_model(spark, data_dir, models_root=models_root)
    base = work_dir or work_path(spark, "scoring-all")
    target = IndexTarget(folder=f"{base}/index")
    msgs = tables.stream_table(spark, data_dir, tables.FLOW_MESSAGES)
    run_to_end(score_stream(spark, msgs, model, target, f"{base}/checkpoint", require_label=False))
    return spark.read.parquet(target.folder)


def tuned_detector_job(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Tune the forest, save the best one as the one that scoring loads, and classify the topic's records with it.

    A restart with the same ``work_dir`` keeps the saved forest and goes on
    with the messages that have not been read.
    """
    base = work_dir or work_path(spark, "tuned-scoring")
    root = f"{base}/models"
    if model_store.serving_version(spark, root) is None:
        detection.forest_grid_search(spark, data_dir, root)
    model = TR.Detector.load(root).scoring_model("rf")
    keys = ["topic", "partition", "offset"]
    msgs = tables.stream_table(spark, data_dir, tables.FLOW_MESSAGES)
    out = scoring.classify_messages(msgs, model, True, keys).select(*keys, "label", "predictedLabel")
    run_to_end(stream_writer(out, IndexTarget(folder=f"{base}/classified"), f"{base}/checkpoint"))
    return spark.read.parquet(f"{base}/classified")


def index_upsert_classified_flows(spark: SparkSession, data_dir: str,
                                  models_root: str | None = None,
                                  work_dir: str | None = None,
                                  host: str | None = None) -> DataFrame:
    """Store classified flows under ids derived from topic, partition and offset.

    With a host they are upserted into its index by document id.
    """
    model = _saved_model(spark, data_dir, models_root=models_root)
    base = work_dir or work_path(spark, "index-upsert")
    msgs = tables.stream_table(spark, data_dir, tables.FLOW_MESSAGES)
    keys = ["topic", "partition", "offset"]
    out = scoring.classify_messages(msgs, model, True, keys)
    if host:
        target = IndexTarget(host=host, id_col="document_id")
        out = out.withColumn("document_id", scoring.document_id(keys))
        run_to_end(stream_writer(out, target, f"{base}/checkpoint"))
        return read_index(spark, target, out.schema)
    # every message has a document of its own, so merging the batches would make them no smaller
    index = state.BatchLog(f"{base}/index", state.newest_by_key(*keys), merge_after=None)
    writer = (out.writeStream.option("checkpointLocation", f"{base}/checkpoint")
              .foreachBatch(index.write))
    run_to_end(writer)
    return index.read(spark)


def directory_stream_scoring(spark: SparkSession, data_dir: str,
                             models_root: str | None = None,
                             work_dir: str | None = None) -> DataFrame:
    """Classify clean record lines from landing files with the saved forest."""
    model = _saved_model(spark, data_dir, models_root=models_root)
    base = work_dir or work_path(spark, "landing-scoring")
    lines = tables.stream_table(spark, data_dir, tables.LANDING_LINES)
    out = scoring.classify_lines(lines, model)
    run_to_end(out.writeStream.format("parquet").option("path", f"{base}/out")
               .option("checkpointLocation", f"{base}/checkpoint"))
    return spark.read.parquet(f"{base}/out")


def raw_message_archive(spark: SparkSession, data_dir: str,
                        work_dir: str | None = None) -> DataFrame:
    """Land every topic record unchanged in a table partitioned by UTC producer date."""
    base = work_dir or work_path(spark, "raw-archive")
    msgs = tables.stream_table(spark, data_dir, tables.FLOW_MESSAGES)
    run_to_end(aggregates.archive_writer(msgs, f"{base}/table", f"{base}/checkpoint"))
    return spark.read.parquet(f"{base}/table").select(
        *aggregates.RAW_COLUMNS, F.col("day").cast("date").alias("day"))


def _running_aggregate(spark: SparkSession, agg: DataFrame, name: str, keys: list[str],
                       work_dir: str | None = None) -> DataFrame:
    base = work_dir or work_path(spark, name)
    results = state.BatchLog(f"{base}/state", state.newest_by_key(*keys))
    writer = (agg.writeStream.outputMode("update").option("checkpointLocation", f"{base}/checkpoint")
              .foreachBatch(results.write))
    run_to_end(writer)
    return results.read(spark)


def stream_dedupe_messages(spark: SparkSession, data_dir: str,
                           work_dir: str | None = None) -> DataFrame:
    """Each distinct non-null value once, with the number of messages that carried it."""
    msgs = tables.stream_table(spark, data_dir, tables.FLOW_MESSAGES)
    return _running_aggregate(spark, aggregates.value_copies(msgs), "dedupe", ["value"], work_dir)


def message_rate_windows(spark: SparkSession, data_dir: str, late_limit: str | None = None,
                         work_dir: str | None = None) -> DataFrame:
    """Messages per partition in five-minute producer-time windows, late ones included.

    Without ``late_limit`` every message counts however late, and window state
    is kept for good (it grows by one row per window and partition); with it
    (e.g. "6 hours") a watermark lets Spark drop state of closed windows.
    """
    msgs = tables.stream_table(spark, data_dir, tables.FLOW_MESSAGES)
    agg = aggregates.rate_windows(msgs, "5 minutes", late_limit)
    return _running_aggregate(spark, agg, "rate-windows", ["window_start", "partition"], work_dir)


def stream_label_share_windows(spark: SparkSession, data_dir: str, late_limit: str | None = None,
                               work_dir: str | None = None) -> DataFrame:
    """Hourly share of attack records among clean labelled stream records (see ``late_limit`` above)."""
    msgs = tables.stream_table(spark, data_dir, tables.FLOW_MESSAGES)
    agg = aggregates.label_share_windows(msgs, "1 hour", late_limit)
    cur = _running_aggregate(spark, agg, "label-share", ["window_start"], work_dir)
    return cur.withColumn("attack_share", F.col("attacks") / F.col("records"))


def stream_alert_counts(spark: SparkSession, data_dir: str,
                        models_root: str | None = None,
                        work_dir: str | None = None) -> DataFrame:
    """Scored and predicted-attack records per minute of processing time."""
    model = _saved_model(spark, data_dir, models_root=models_root)
    msgs = tables.stream_table(spark, data_dir, tables.FLOW_MESSAGES)
    scored = scoring.classify_messages(msgs, model)
    return _running_aggregate(spark, aggregates.alert_counts(scored), "alert-counts", ["window_start"], work_dir)


def stream_unseen_category_alerts(spark: SparkSession, data_dir: str,
                                  work_dir: str | None = None) -> DataFrame:
    """Running count of stream category values that no clean training record holds.

    The training vocabulary (one row per column and value, bounded by the
    categories) is the static side of a stream-static anti join; messages
    whose 41 features are all present are checked, labelled or not.
    """
    train = clean_records(tables.conn_records(spark, data_dir))
    # read and counted once, not in every micro-batch
    vocabulary = work_path(spark, "vocabulary")
    stack_columns(train, CATEGORICAL).select("column_name", "value").distinct().write.parquet(vocabulary)
    seen = spark.read.parquet(vocabulary)
    msgs = tables.stream_table(spark, data_dir, tables.FLOW_MESSAGES)
    values = stack_columns(parse_messages(msgs).filter(features_complete()), CATEGORICAL)
    unseen = values.join(seen, ["column_name", "value"], "left_anti")
    agg = unseen.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("messages"))
    return _running_aggregate(spark, agg, "unseen-categories", ["column_name", "value"], work_dir)


def normal_profile_screening(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Flag the topic's records that don't fit a profile of normal traffic, so unknown kinds of attacks show too.

    A restart with the same ``work_dir`` keeps the saved profile and goes on
    with the messages that have not been read.  Without normal training
    records there is no profile, and the result is empty.
    """
    base = work_dir or work_path(spark, "screening")
    keys = ["topic", "partition", "offset"]
    root = f"{base}/profile"
    if model_store.serving_version(spark, root) is None:
        training = clean_records(tables.conn_records(spark, data_dir))
        profile = fit_normal_profile(training.filter(F.col("label").startswith(L.NORMAL)))
        if profile is None:
            return spark.createDataFrame([], "topic string, partition int, offset long, anomaly double, flagged boolean")
        version = model_store.new_version()
        profile.save(spark, model_store.version_path(root, version))
        model_store.promote(spark, root, version)
    profile = NormalProfile.load(spark, model_store.version_path(root, model_store.serving_version(spark, root)))
    records = parse_messages(tables.stream_table(spark, data_dir, tables.FLOW_MESSAGES), keep=keys)
    screened = profile.add_anomaly(records.filter(features_complete())).select(
        *keys, "anomaly", (F.col("anomaly") > profile.threshold).alias("flagged"))
    run_to_end(stream_writer(screened, IndexTarget(folder=f"{base}/screened"), f"{base}/checkpoint"))
    return spark.read.parquet(f"{base}/screened")


def feature_ranking_by_day(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """The ten strongest features as of every capture day, kept current as records arrive.

    Each micro-batch of new records stores its own counts by capture day, so
    late records correct their day and no record is read twice, also after a
    restart with the same ``work_dir``.
    """
    base = work_dir or work_path(spark, "daily-ranking")
    records = clean_records(tables.stream_table(spark, data_dir, tables.CONN_RECORDS))
    counts = state.BatchLog(f"{base}/counts", state.combined_by_key(*daily_ranking.CELL, o=F.sum))
    writer = (records.withColumn("label", L.two_class(F.col("label")))
              .writeStream.option("checkpointLocation", f"{base}/checkpoint")
              .foreachBatch(lambda batch, batch_id: counts.write(daily_ranking.daily_counts(batch), batch_id)))
    run_to_end(writer)
    return daily_ranking.ranking_by_day(counts.read(spark), SELECTED_FEATURES)


def feature_quantiles_by_day(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Percentiles 1 to 99 of the wide-range features as of every capture day, kept current as records arrive.

    They show how far normal ranges have moved since a detector was trained.
    Each micro-batch stores a summary for each day, and a restart with the same
    ``work_dir`` reads only new records.
    """
    base = work_dir or work_path(spark, "daily-quantiles")
    records = clean_records(tables.stream_table(spark, data_dir, tables.CONN_RECORDS))
    summaries = state.BatchLog(f"{base}/summaries",
                               state.combined_by_key("day", "column_name", summary=daily_quantiles.merged))
    writer = (records.writeStream.option("checkpointLocation", f"{base}/checkpoint")
              .foreachBatch(lambda batch, batch_id: summaries.write(daily_quantiles.daily_summaries(batch, WIDE), batch_id)))
    run_to_end(writer)
    return daily_quantiles.quantiles_by_day(summaries.read(spark), [p / 100 for p in range(1, 100)])


# --- batch ingest and table maintenance ---------------------------------------------------------

def _published(values: DataFrame, servers: str | None, topic: str | None) -> DataFrame:
    """The values themselves, sent to a live topic first if its servers are named."""
    if servers and topic:
        publish_values(values, servers, topic)
    return values


def landing_to_topic_ingest(spark: SparkSession, data_dir: str, servers: str | None = None,
                            topic: str | None = None) -> DataFrame:
    """Every line of every landing file version as a topic value (one trailing CR removed)."""
    return _published(landing_records(tables.landing_lines(spark, data_dir)), servers, topic)


def publish_flows_to_topic(spark: SparkSession, data_dir: str, servers: str | None = None,
                           topic: str | None = None) -> DataFrame:
    """Training records as keyless comma-separated topic values in record order."""
    values = tables.conn_records(spark, data_dir).select("flow_id", format_record().alias("value"))
    return _published(values, servers, topic)


def merge_landing_file_versions(spark: SparkSession, data_dir: str, current: DataFrame | None = None) -> DataFrame:
    """Keep each landing file's newest version, keyed by (file_path, line_no).

    ``current`` is the table so far, if there is one; the merged table is written beside it.
    """
    target = work_path(spark, "landing-files")
    delivery = tables.landing_lines(spark, data_dir)
    if current is None:
        current = spark.createDataFrame([], delivery.schema)
    merge_file_versions(current, delivery).write.parquet(target)
    return spark.read.parquet(target).select("file_path", "line_no", "file_mtime", "line")


def merge_file_versions(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Table after merging file versions: a newer version of a path replaces all its lines."""
    both = current.unionByName(updates)
    return dedupe.latest_versions(both, "file_path", "file_mtime").dropDuplicates(["file_path", "line_no"])


def upsert_training_records(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Add delivered records with new flow_ids to the training table in folder ``table``, or to a new one."""
    target = table or work_path(spark, "training-table")
    delivery = tables.conn_records(spark, data_dir)
    existing = spark.read.parquet(table) if table else spark.createDataFrame([], delivery.schema)
    dedupe.merge_new_by_key(existing, delivery, "flow_id").write.mode("append").parquet(target)
    return spark.read.parquet(target)
