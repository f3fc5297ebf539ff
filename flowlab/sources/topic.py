"""Topic and folder sources, and the topic sink.

The scoring logic only needs a DataFrame with the topic-record layout
(``key``, ``value``, ``topic``, ``partition``, ``offset``, ``timestamp``,
``timestampType``), so a stored copy of a topic and a live subscription are
interchangeable inputs.  Live topics need the Spark Kafka connector on the
classpath.
"""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from flowlab.functions.records import strip_carriage_return

KAFKA_FORMAT = "kafka"


def _require_kafka(spark: SparkSession) -> None:
    jvm = spark.sparkContext._jvm
    try:
        jvm.java.lang.Class.forName("org.apache.spark.sql.kafka010.KafkaSourceProvider")
    except Exception as exc:
        raise RuntimeError("the Kafka connector (spark-sql-kafka-0-10) is not on the classpath") from exc


def topic_stream(spark: SparkSession, servers: str, topic: str, starting_offsets: str = "earliest",
                 max_offsets_per_trigger: int | None = None, min_partitions: int | None = None,
                 options: dict[str, str] | None = None) -> DataFrame:
    """Subscribe to a topic as a stream (from the earliest offset by default)."""
    _require_kafka(spark)
    reader = (spark.readStream.format(KAFKA_FORMAT)
              .option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets)
              .option("failOnDataLoss", "true"))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    if min_partitions:
        reader = reader.option("minPartitions", str(min_partitions))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def producer_options(servers: str, topic: str) -> dict[str, str]:
    """Options of an idempotent producer that waits for all in-sync replicas."""
    return {"kafka.bootstrap.servers": servers, "topic": topic,
            "kafka.acks": "all", "kafka.enable.idempotence": "true"}


def publish_values(df: DataFrame, servers: str, topic: str, value_col: str = "value") -> None:
    """Send each row's ``value_col`` as one keyless record."""
    _require_kafka(df.sparkSession)
    out = df.select(F.col(value_col).cast("string").alias("value"))
    writer = out.write.format(KAFKA_FORMAT)
    for k, v in producer_options(servers, topic).items():
        writer = writer.option(k, v)
    writer.save()


def publish_stream(df: DataFrame, servers: str, topic: str, checkpoint: str,
                   value_col: str = "value") -> DataStreamWriter:
    """A stream writer that sends each row's ``value_col`` as one keyless record."""
    _require_kafka(df.sparkSession)
    return (df.select(F.col(value_col).cast("string").alias("value")).writeStream.format(KAFKA_FORMAT)
            .options(**producer_options(servers, topic)).option("checkpointLocation", checkpoint))


def folder_lines(spark: SparkSession, folder: str, streaming: bool = True,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of the text files in a landing folder (file_path, file_mtime, line).

    Large files are split over several tasks.  A file stream checkpoints which
    files it has read.  A line feed ends a line; a carriage return before it
    stays in the line.
    """
    reader = spark.readStream if streaming else spark.read
    if streaming and max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.text(folder, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_modification_time").alias("file_mtime"), F.col("value").alias("line"))


def landing_records(lines: DataFrame) -> DataFrame:
    """Topic values for landing lines: the line text with one trailing carriage return removed."""
    return lines.select(*[c for c in lines.columns if c != "line"], strip_carriage_return(F.col("line")).alias("value"))
