"""Stream building blocks over topic records: archive, copies, window counts, attack shares.

Each function takes a (streaming or static) DataFrame with the topic-record
layout, so the same code runs on a live subscription and on a stored copy.
"""
from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from flowlab.functions import labels as L
from flowlab.functions.records import parse_messages
from flowlab.functions.timeparts import utc_day
from flowlab.operators.cleaning import clean_records

RAW_COLUMNS = ("key", "value", "topic", "partition", "offset", "timestamp", "timestampType")


def archive_writer(msgs: DataFrame, table_path: str, checkpoint: str) -> DataStreamWriter:
    """Append every record unchanged to a Parquet table partitioned by UTC producer date.

    The file sink logs each micro-batch's files, so a restart adds no rows.
    """
    out = msgs.select(*RAW_COLUMNS, utc_day(F.col("timestamp")).alias("day"))
    return (out.writeStream.format("parquet").partitionBy("day")
            .option("path", table_path).option("checkpointLocation", checkpoint))


def value_copies(msgs: DataFrame) -> DataFrame:
    """Running count of messages per distinct non-null value (bytes compared)."""
    return msgs.filter(F.col("value").isNotNull()).groupBy("value").agg(F.count(F.lit(1)).alias("copies"))


def rate_windows(msgs: DataFrame, width: str = "5 minutes", late_limit: str | None = None) -> DataFrame:
    """Running count of messages per partition in tumbling producer-time windows."""
    if late_limit:
        msgs = msgs.withWatermark("timestamp", late_limit)
    return (msgs.groupBy(F.window("timestamp", width).start.alias("window_start"), "partition")
            .agg(F.count(F.lit(1)).alias("messages")))


def label_share_windows(msgs: DataFrame, width: str = "1 hour", late_limit: str | None = None) -> DataFrame:
    """Running count of clean labelled records and attacks per producer-time window."""
    if late_limit:
        msgs = msgs.withWatermark("timestamp", late_limit)
    parsed = clean_records(parse_messages(msgs, keep=["timestamp"]))
    return (parsed.groupBy(F.window("timestamp", width).start.alias("window_start"))
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count_if(L.two_class(F.col("label")) == F.lit(L.ATTACK)).alias("attacks")))


def alert_counts(scored: DataFrame, width: str = "1 minute") -> DataFrame:
    """Running count of scored flows and predicted attacks per processing-time window."""
    return (scored.groupBy(F.window("timestamp", width).start.alias("window_start"))
            .agg(F.count(F.lit(1)).alias("scored"),
                 F.count_if(F.col("predictedLabel") == F.lit(L.ATTACK)).alias("predicted_attacks")))
