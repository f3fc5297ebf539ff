"""Record files: headerless comma-separated text with the fixed 43-field layout."""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlab.functions.records import parse_records
from flowlab.schema import RECORD_FIELDS, record_schema


def read_record_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Typed records from text files (local, HDFS or object-store paths), one row per line.

    Lines are parsed with the same rules as topic messages, so a file and a
    stream carrying the same text give the same records.
    """
    lines = spark.read.text(paths).select(F.make_valid_utf8(F.col("value")).alias("line"))
    return parse_records(lines, "line")


def typed_records(df: DataFrame, keep: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Any table holding the record fields, cast to the fixed schema in record order."""
    schema = record_schema()
    return df.select(*keep, *[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields
                              if f.name in RECORD_FIELDS])
