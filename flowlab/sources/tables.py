"""Readers for the Parquet tables a deployment keeps.

Every reader takes the folder that holds the tables as an argument; nothing
in the library names a data location of its own.
"""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowlab.session import work_path

CONN_RECORDS = "conn_records"
FLOW_MESSAGES = "flow_messages"
LANDING_LINES = "landing_lines"
ALERT_DOCS = "alert_docs"
ATTACK_TYPES = "attack_types"
SCORING_BATCHES = "scoring_batches"
BATCH_OFFSETS = "batch_offsets"

# Tasks can share a file of unpacked rows in blocks of this size.
BLOCK_BYTES = 16 << 20


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def stored(df: DataFrame, purpose: str, packed: bool = True) -> DataFrame:
    """Write rows that several passes need to the shared folder, and read them back from there.

    Spark sizes tasks by the bytes of the files.  Rows that are not ``packed``
    take about as much room there as in memory, so that no task gets more of
    them than it can hold, however well they would compress.
    """
    path = work_path(df.sparkSession, purpose)
    plain = {} if packed else {"compression": "none", "parquet.enable.dictionary": "false", "parquet.block.size": BLOCK_BYTES}
    df.write.options(**plain).parquet(path)
    return df.sparkSession.read.parquet(path)


def stream_table(spark: SparkSession, data_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a table folder or file as a file stream (new files become new micro-batches).

    A single file is addressed through a one-file glob, which a file stream
    accepts where a bare file path is refused.
    """
    path = table_path(data_dir, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path[:-1] + "[" + path[-1] + "]")


def conn_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CONN_RECORDS)


def flow_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, FLOW_MESSAGES)


def landing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LANDING_LINES)


def alert_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, ALERT_DOCS)


def attack_types(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, ATTACK_TYPES)
