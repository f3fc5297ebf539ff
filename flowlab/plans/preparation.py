"""Reading, parsing, cleaning and labelling connection records.

Each function takes a session and the folder holding the tables and returns
a DataFrame; nothing is computed until the caller acts on it.
"""
from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlab.functions import labels as L
from flowlab.functions.records import parse_messages, parse_records, decode_utf8
from flowlab.operators import classes, cleaning, dedupe, traffic
from flowlab.schema import DEFAULT_SPEC
from flowlab.session import work_path
from flowlab.sources import tables


def clean_training_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean labelled training records: score dropped, incomplete rows removed."""
    return cleaning.clean_records(tables.conn_records(spark, data_dir))


def labelled_training_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean training records with ``label`` replaced by its two-class label."""
    df = clean_training_records(spark, data_dir)
    return df.withColumn("label", L.two_class(F.col("label")))


def load_flow_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed records from the lines of record files, one row per line, nothing dropped."""
    lines = tables.landing_lines(spark, data_dir) \
        .withColumn("__text", decode_utf8(F.col("line")))
    return parse_records(lines, "__text", keep=["file_path", "file_mtime", "line_no"])


def parse_flow_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed records from topic messages, one row per message, nothing dropped."""
    return parse_messages(tables.flow_messages(spark, data_dir))


def clean_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training records without score, keeping only rows with every feature and a label."""
    return clean_training_records(spark, data_dir)


def _label_mapping(spark: SparkSession, data_dir: str, name: str, mapper) -> DataFrame:
    counts = (tables.conn_records(spark, data_dir)
              .groupBy(F.col("label").alias("raw_label")).agg(F.count(F.lit(1)).alias("rows")))
    return counts.select("raw_label", mapper(F.col("raw_label")).alias(name), "rows")


def label_two_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw label with its two-class label and row count."""
    return _label_mapping(spark, data_dir, "two_class", L.two_class)


def label_three_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw label with its three-class label (dos, probe, normal) and row count."""
    pairs = L.taxonomy_pairs(tables.attack_types(spark, data_dir))
    return _label_mapping(spark, data_dir, "three_class", lambda c: L.three_class(c, pairs))


def label_five_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw label with its five-class label (four families or normal) and row count."""
    pairs = L.taxonomy_pairs(tables.attack_types(spark, data_dir))
    return _label_mapping(spark, data_dir, "five_class", lambda c: L.five_class(c, pairs))


def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean training rows per two-class label and in total."""
    return classes.class_counts(labelled_training_records(spark, data_dir).select("label"))


def _classed(spark: SparkSession, data_dir: str, scheme: str) -> DataFrame:
    df = clean_training_records(spark, data_dir)
    if scheme == "two":
        return df.select(L.two_class(F.col("label")).alias("label"))
    pairs = L.taxonomy_pairs(tables.attack_types(spark, data_dir))
    fn = L.three_class if scheme == "three" else L.five_class
    return df.select(fn(F.col("label"), pairs).alias("label"))


def class_weights_two(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-class weights: the complement of each class's share of clean rows."""
    return classes.class_weights(_classed(spark, data_dir, "two"), L.TWO_CLASSES)


def class_weights_three(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-class weights: the complement of each class's share of clean rows."""
    return classes.class_weights(_classed(spark, data_dir, "three"), L.THREE_CLASSES)


def class_weights_five(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-class weights: the complement of each class's share of clean rows."""
    return classes.class_weights(_classed(spark, data_dir, "five"), L.FIVE_CLASSES)


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls per record column over all training rows."""
    return cleaning.null_profile(tables.conn_records(spark, data_dir))


def cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows kept and dropped, by first reason."""
    return cleaning.cleaning_report(tables.conn_records(spark, data_dir))


def dedupe_training_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per captured connection (flow_id), all columns unchanged."""
    return dedupe.dedupe_by_key(tables.conn_records(spark, data_dir), "flow_id")


def duplicate_flow_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connections delivered more than once, with their number of copies."""
    return dedupe.duplicate_report(tables.conn_records(spark, data_dir), "flow_id", ["label"])


def label_spelling_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw labels that are neither 'normal' nor an attack name, with a normalised spelling."""
    pairs = L.taxonomy_pairs(tables.attack_types(spark, data_dir))
    known_names = sorted({a for a, _ in pairs} | {L.NORMAL})
    counts = (tables.conn_records(spark, data_dir)
              .groupBy(F.col("label").alias("raw_label")).agg(F.count(F.lit(1)).alias("rows")))
    normalised = L.normalise_spelling(F.col("raw_label"))
    return (counts.filter(F.col("raw_label").isNull() | ~F.col("raw_label").isin(*known_names))
            .select("raw_label", "rows", normalised.alias("normalised"),
                    F.coalesce(normalised.isin(*known_names), F.lit(False)).alias("known")))


def _message_status(spark: SparkSession, data_dir: str) -> DataFrame:
    msgs = tables.flow_messages(spark, data_dir).withColumn("__raw", F.col("value"))
    parsed = parse_messages(msgs, keep=["topic", "partition", "offset", "__raw"])
    return parsed.withColumn("status", cleaning.message_status(DEFAULT_SPEC, "__raw"))


def quarantine_bad_messages(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Split topic messages into accepted clean records and quarantined raw values.

    Accepted records go to ``<target>/accepted`` (typed, with their position),
    rejected ones to ``<target>/quarantine`` (position, status, raw text); the
    result lists every message's position, status and raw text, read back
    from the two tables.
    """
    target = target or work_path(spark, "quarantine")
    status = _message_status(spark, data_dir).withColumn("raw", decode_utf8(F.col("__raw"))).drop("__raw")
    status = status.persist(StorageLevel.MEMORY_AND_DISK)
    status.filter(F.col("status") == "ok").drop("status") \
        .write.mode("overwrite").parquet(f"{target}/accepted")
    status.filter(F.col("status") != "ok").select("topic", "partition", "offset", "status", "raw") \
        .write.mode("overwrite").parquet(f"{target}/quarantine")
    status.unpersist()
    accepted = spark.read.parquet(f"{target}/accepted") \
        .select("topic", "partition", "offset", F.lit("ok").alias("status"), "raw")
    return accepted.unionByName(spark.read.parquet(f"{target}/quarantine"))


def message_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages per partition and validation status, with each status's share of the partition."""
    counts = (_message_status(spark, data_dir)
              .groupBy("partition", "status").agg(F.count(F.lit(1)).alias("messages")))
    return cleaning.with_share(counts, ["partition"], "messages", "share")


def derive_traffic_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traffic statistics of every captured connection, derived from the connections before it.

    They let users train on and score captures that hold only time, host,
    service and flag.  Copies are removed once, into a narrow table.
    """
    connections = work_path(spark, "connections")
    records = traffic.plain_connections(tables.conn_records(spark, data_dir))
    dedupe.dedupe_by_key(records, "flow_id").write.parquet(connections)
    return traffic.traffic_features(spark.read.parquet(connections))
