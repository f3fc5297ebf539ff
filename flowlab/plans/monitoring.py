"""Dashboards and audits: stored classified flows, captured traffic and topic input."""
from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlab.functions import labels as L
from flowlab.functions.quality import features_complete
from flowlab.functions.records import parse_messages
from flowlab.functions.timeparts import utc_day
from flowlab.operators import audits, dedupe, intervals, reports, sketches
from flowlab.operators.cleaning import clean_records
from flowlab.operators.encoding import stack_columns
from flowlab.schema import CATEGORICAL, NUMERIC
from flowlab.session import work_path
from flowlab.sources import tables

# Features whose distribution is summarised per class.
PERCENTILE_FEATURES = ("duration", "src_bytes", "dst_bytes", "count")
# Attacks on a host belong to one incident unless so many minutes pass without any.
INCIDENT_GAP_MINUTES = 30
# From this difference between new and training shares on, a detector should be trained again.
DRIFT_LIMIT = 0.05


def _unique_docs(spark, data_dir) -> DataFrame:
    return dedupe.dedupe_documents(tables.alert_docs(spark, data_dir), "doc_id")


def _unique_flows(spark, data_dir, picked: Callable[[DataFrame], DataFrame] = lambda flows: flows) -> DataFrame:
    """One copy of each connection; ``picked`` may choose rows and columns first, since copies are alike."""
    return dedupe.dedupe_by_key(picked(tables.conn_records(spark, data_dir)), "flow_id")


# --- stored classified flows ------------------------------------------------------------------

def alert_dedup(spark: SparkSession, data_dir: str, index_folder: str | None = None) -> DataFrame:
    """One document per distinct content, under its smallest id.

    The deduplicated documents are written as the new version of the index
    folder (the copies are left out), and the result is read back from it.
    For a live index, :func:`flowlab.operators.dedupe.redundant_documents`
    lists the ids to delete.
    """
    index_folder = index_folder or work_path(spark, "alert-index")
    _unique_docs(spark, data_dir).write.mode("overwrite").parquet(index_folder)
    return spark.read.parquet(index_folder)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct documents per (true label, predicted label)."""
    return reports.confusion_matrix(_unique_docs(spark, data_dir))


def detection_quality_by_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-service precision and recall over distinct documents labelled normal or attack."""
    docs = _unique_docs(spark, data_dir).filter(F.col("label").isin(L.NORMAL, L.ATTACK))
    return reports.quality_by(docs, "service")


def detection_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored documents per minute and predicted label."""
    return reports.detection_timeline(tables.alert_docs(spark, data_dir), "1 minute")


def detection_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flows, predicted attacks and bytes per protocol, service and flag."""
    return reports.detection_breakdown(tables.alert_docs(spark, data_dir))


# --- captured traffic -------------------------------------------------------------------------

def hourly_traffic_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connections and bytes per UTC hour and two-class label (null when unlabelled)."""
    flows = _unique_flows(spark, data_dir).select("capture_ts", "label", "src_bytes", "dst_bytes")
    labelled = flows.withColumn(
        "cls", F.when(F.col("label").isNull() | (F.col("label") == ""), F.lit(None).cast("string"))
        .otherwise(L.two_class(F.col("label"))))
    return reports.traffic_profile(labelled, "capture_ts", "hour", "cls")


def feature_summary_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, spread and range of every numeric feature per two-class label.

    Removing copies moves every clean row, so it moves what is summarised as
    one value: with a column for each feature, a flag would go with each.
    """
    def picked(flows: DataFrame) -> DataFrame:
        label = L.two_class(F.col("label")).alias("label")
        return clean_records(flows).select("flow_id", F.struct(label, *NUMERIC).alias("record"))

    return reports.feature_summary(_unique_flows(spark, data_dir, picked).select("record.*"), NUMERIC)


def daily_family_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connections per UTC day and attack family."""
    pairs = L.taxonomy_pairs(tables.attack_types(spark, data_dir))
    flows = _unique_flows(spark, data_dir).select("capture_ts", "label")
    return (flows.groupBy(utc_day(F.col("capture_ts")).alias("day"),
                          L.traffic_family(F.col("label"), pairs).alias("family"))
            .agg(F.count(F.lit(1)).alias("flows")))


def service_family_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connections per service and attack family, with the family's share of the service."""
    pairs = L.taxonomy_pairs(tables.attack_types(spark, data_dir))
    flows = _unique_flows(spark, data_dir).select("service", "label")
    counts = (flows.groupBy("service", L.traffic_family(F.col("label"), pairs).alias("family"))
              .agg(F.count(F.lit(1)).alias("flows")))
    return reports.with_group_share(counts, "service", "flows")


def _host_counts(spark, data_dir) -> DataFrame:
    flows = _unique_flows(spark, data_dir).select("dst_host", "label", "service")
    labelled = F.col("label").isNotNull() & (F.col("label") != "")
    attack = labelled & (L.two_class(F.col("label")) == F.lit(L.ATTACK))
    return flows.withColumn("labelled", labelled).withColumn("attack", attack)


def host_attack_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per destination host: connections, labelled ones, attacks, attack share, services."""
    agg = _host_counts(spark, data_dir).groupBy("dst_host").agg(
        F.count(F.lit(1)).alias("flows"), F.count_if("labelled").alias("labelled"),
        F.count_if("attack").alias("attacks"), F.count_distinct("service").alias("services"))
    return agg.select("dst_host", "flows", "labelled", "attacks",
                      F.when(F.col("labelled") > 0, F.col("attacks") / F.col("labelled")).alias("attack_share"),
                      "services")


def top_attacked_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty hosts with the most attack connections.

    Copies of a flow_id are whole copies, so attack rows are picked before
    the dedupe and only they are shuffled.
    """
    label = F.col("label")
    attacks = (tables.conn_records(spark, data_dir)
               .filter(label.isNotNull() & (label != "") & (L.two_class(label) == F.lit(L.ATTACK)))
               .select("flow_id", "dst_host"))
    agg = (dedupe.dedupe_by_key(attacks, "flow_id")
           .groupBy("dst_host").agg(F.count(F.lit(1)).alias("attacks")))
    return reports.top_k(agg, 20, [F.col("attacks").desc(), F.col("dst_host").asc()]) \
        .select("rank", "dst_host", "attacks")


def host_burst_windows(spark: SparkSession, data_dir: str, width: str = "10 minutes",
                       min_flows: int = 20) -> DataFrame:
    """Destination hosts hit by bursts: ten-minute windows with at least ``min_flows`` connections.

    Per (host, window): connections, distinct services contacted, labelled
    attacks and the attack share among labelled connections, so floods (one
    service, many connections) and scans (many services) stand out.
    """
    flows = _unique_flows(spark, data_dir).select("dst_host", "capture_ts", "label", "service")
    labelled = F.col("label").isNotNull() & (F.col("label") != "")
    attack = labelled & (L.two_class(F.col("label")) == F.lit(L.ATTACK))
    agg = (flows.groupBy("dst_host", F.window("capture_ts", width).start.alias("window_start"))
           .agg(F.count(F.lit(1)).alias("flows"), F.count_distinct("service").alias("services"),
                F.count_if(labelled).alias("labelled"), F.count_if(attack).alias("attacks")))
    return agg.filter(F.col("flows") >= min_flows).select(
        "dst_host", "window_start", "flows", "services", "attacks",
        F.when(F.col("labelled") > 0, F.col("attacks") / F.col("labelled")).alias("attack_share"))


def approx_feature_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketched median, 90th and 99th percentiles of key features per two-class label."""
    flows = clean_records(_unique_flows(spark, data_dir))
    flows = flows.withColumn("label", L.two_class(F.col("label")))
    return sketches.approx_percentiles(flows, PERCENTILE_FEATURES)


def approx_distinct_services_per_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketched distinct services per destination host, with exact row counts."""
    return sketches.approx_distinct_per_key(tables.conn_records(spark, data_dir),
                                            "dst_host", "service", "approx_services") \
        .select("dst_host", "approx_services", "flows")


def approx_heavy_hitter_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Services carrying at least one percent of all connections."""
    return sketches.heavy_hitters(tables.conn_records(spark, data_dir), "service", 0.01)


# --- topic input ------------------------------------------------------------------------------

def late_message_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages more than a minute behind the latest time at lower offsets of their partition."""
    return audits.late_messages(tables.flow_messages(spark, data_dir), 60.0)


def partition_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic partition: count, offset range and gaps, null values, time range."""
    return audits.partition_offset_audit(tables.flow_messages(spark, data_dir))


def _stream_side(spark, data_dir) -> DataFrame:
    return parse_messages(tables.flow_messages(spark, data_dir)).filter(features_complete())


def category_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category frequencies in training records against stream records."""
    train = clean_records(tables.conn_records(spark, data_dir))
    return audits.category_drift(train, _stream_side(spark, data_dir), CATEGORICAL)


def unseen_category_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream category values that no clean training record holds."""
    train = clean_records(tables.conn_records(spark, data_dir))
    return audits.unseen_values(train, _stream_side(spark, data_dir), CATEGORICAL)


def attack_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Waves of attack connections to the same host, so that analysts handle one case for each."""
    flows = _unique_flows(spark, data_dir).select("dst_host", "capture_ts", "service", "label")
    attacks = flows.where((F.col("label") != "") & ~F.col("label").startswith(L.NORMAL))
    return intervals.incidents(
        attacks, "dst_host", "capture_ts", INCIDENT_GAP_MINUTES,
        {"connections": F.count(F.lit(1)), "services": F.collect_set("service"), "attacks": F.collect_set("label")},
        {"connections": F.sum("connections"),
         "services": F.size(F.array_distinct(F.flatten(F.collect_list("services")))).cast("long"),
         "attacks": F.sort_array(F.array_distinct(F.flatten(F.collect_list("attacks"))))})


def scoring_latency_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records scored, duration and delay since producer time for every run of the scoring stream."""
    runs = tables.read_table(spark, data_dir, tables.SCORING_BATCHES)
    ranges = (tables.read_table(spark, data_dir, tables.BATCH_OFFSETS).distinct()
              .join(runs.select("batch_id", "started"), "batch_id"))
    msgs = clean_records(parse_messages(tables.flow_messages(spark, data_dir),
                                        keep=["topic", "partition", "offset", "timestamp"]))
    scored = intervals.in_ranges(msgs.select("topic", "partition", "offset", "timestamp"), ranges)
    lag = (F.unix_micros("started") - F.unix_micros("timestamp")) / 1e6
    per_run = scored.groupBy("batch_id").agg(F.count(F.lit(1)).alias("records"), F.avg(lag).alias("mean_lag_seconds"),
                                             F.max(lag).alias("max_lag_seconds"))
    return runs.join(per_run, "batch_id", "left").select(
        "batch_id", "started", F.coalesce("records", F.lit(0)).alias("records"),
        ((F.unix_micros("finished") - F.unix_micros("started")) / 1e6).alias("duration_seconds"),
        "mean_lag_seconds", "max_lag_seconds")


def retrain_drift_trigger(spark: SparkSession, data_dir: str, limit: float = DRIFT_LIMIT) -> DataFrame:
    """How far categories and classes of the latest day's messages are from the training table, and whether to retrain.

    Drift is half the summed difference between a value's share of the new
    and of the training rows: 0 for equal mixes, 1 for mixes without a common
    value.
    """
    compared = [*CATEGORICAL, "label"]
    two_class = L.two_class(F.when(F.col("label") != "", F.col("label")))
    msgs = parse_messages(tables.flow_messages(spark, data_dir), keep=["timestamp"]).where(features_complete())
    by_day = (stack_columns(msgs.withColumn("label", two_class).withColumn("day", utc_day(F.col("timestamp"))),
                            compared, carry=["day"])
              .groupBy("day", "column_name", "value").agg(F.count(F.lit(1)).alias("new")))
    latest = by_day.agg(F.max("day").alias("day")).where("day is not null")
    new = by_day.where("value is not null").join(F.broadcast(latest), "day").drop("day")
    train = (stack_columns(clean_records(tables.conn_records(spark, data_dir)).withColumn("label", two_class), compared)
             .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("train")))
    counts = new.join(train, ["column_name", "value"], "full").na.fill(0, ["new", "train"])
    totals = counts.groupBy("column_name").agg(F.sum("new").alias("new_rows"), F.sum("train").alias("train_rows"))
    # no share, and so no drift, where one side has no rows
    apart = F.abs(F.try_divide("new", "new_rows") - F.try_divide("train", "train_rows"))
    drift = (counts.join(totals, "column_name").groupBy("column_name")
             .agg(F.first("new_rows").alias("new_rows"), F.first("train_rows").alias("train_rows"),
                  (F.sum(apart) / 2).alias("drift")))
    report = (latest.select("day", F.explode(F.array(*map(F.lit, compared))).alias("column_name"))
              .join(drift, "column_name", "left").na.fill(0, ["new_rows", "train_rows"])
              .withColumn("drifted", F.coalesce(F.col("drift") > limit, F.lit(False))))
    return report.select("column_name", "day", "new_rows", "train_rows", "drift", "drifted",
                         F.max("drifted").over(Window.partitionBy("day")).alias("retrain"))
