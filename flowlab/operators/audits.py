"""Audits of topic input: completeness of reads, lateness, and category drift."""
from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowlab.operators.encoding import stack_columns

# Offsets per chunk when running maxima are computed along a partition.
OFFSET_CHUNK = 100_000


def partition_offset_audit(msgs: DataFrame) -> DataFrame:
    """Per topic partition: messages, offset range and gaps, null values, time range."""
    agg = msgs.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("messages"), F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"), F.count_if(F.col("value").isNull()).alias("null_values"),
        F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"))
    return agg.select("topic", "partition", "messages", "min_offset", "max_offset",
                      (F.col("max_offset") - F.col("min_offset") + 1 - F.col("messages")).alias("offset_gaps"),
                      "null_values", "first_ts", "last_ts")


def late_messages(msgs: DataFrame, tolerance_seconds: float = 60.0,
                  chunk: int = OFFSET_CHUNK) -> DataFrame:
    """Messages whose time lags the latest time already seen at lower offsets of their partition.

    The running maximum along a partition is split into offset chunks: each
    chunk's own maximum goes into a small table whose running maximum gives
    the carry-in, and inside a chunk a window over at most ``chunk`` offsets
    finishes the job.  No task ever holds a whole partition.
    """
    keyed = msgs.select("topic", "partition", "offset", "timestamp",
                        F.floor(F.col("offset") / F.lit(chunk)).alias("chunk"))
    per_chunk = keyed.groupBy("topic", "partition", "chunk").agg(F.max("timestamp").alias("chunk_max"))
    before = Window.partitionBy("topic", "partition").orderBy("chunk") \
        .rowsBetween(Window.unboundedPreceding, -1)
    carry = per_chunk.select("topic", "partition", "chunk", F.max("chunk_max").over(before).alias("carry"))
    within = Window.partitionBy("topic", "partition", "chunk").orderBy("offset") \
        .rowsBetween(Window.unboundedPreceding, -1)
    running = (keyed.join(carry, ["topic", "partition", "chunk"], "left")
               .withColumn("m", F.greatest(F.max("timestamp").over(within), F.col("carry"))))
    lag = F.unix_micros(F.col("m")) - F.unix_micros(F.col("timestamp"))
    return (running.filter(F.col("m").isNotNull() & (lag > F.lit(int(tolerance_seconds * 1_000_000))))
            .select("topic", "partition", "offset", "timestamp",
                    (lag / F.lit(1_000_000.0)).alias("lateness_seconds")))


def category_counts(df: DataFrame, columns: list[str] | tuple[str, ...], count_col: str) -> DataFrame:
    """Rows per (column_name, value) over the given text columns."""
    return stack_columns(df, columns).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias(count_col))


def category_drift(train: DataFrame, stream: DataFrame, columns: list[str] | tuple[str, ...]) -> DataFrame:
    """Value frequencies on both sides, with each side's share; 0 where a value is absent."""
    t = category_counts(train, columns, "train_rows")
    s = category_counts(stream, columns, "stream_rows")
    # every row holds one value per column, so a column's counts sum to the side's rows
    per_column = Window.partitionBy("column_name")
    both = (t.join(s, ["column_name", "value"], "full_outer")
            .fillna(0, ["train_rows", "stream_rows"])
            .withColumn("n_train", F.sum("train_rows").over(per_column))
            .withColumn("n_stream", F.sum("stream_rows").over(per_column)))
    return both.select(
        "column_name", "value", "train_rows",
        F.when(F.col("n_train") > 0, F.col("train_rows") / F.col("n_train")).otherwise(0.0).alias("train_share"),
        "stream_rows",
        F.when(F.col("n_stream") > 0, F.col("stream_rows") / F.col("n_stream")).otherwise(0.0).alias("stream_share"))


def unseen_values(train: DataFrame, stream: DataFrame, columns: list[str] | tuple[str, ...]) -> DataFrame:
    """Stream values never seen in the same column of the training rows, with message counts."""
    seen = stack_columns(train, columns).select("column_name", "value").distinct()
    return (category_counts(stream, columns, "messages")
            .join(seen, ["column_name", "value"], "left_anti"))
