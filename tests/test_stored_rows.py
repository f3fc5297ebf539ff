"""Stored rows are dealt out to tasks by the room they take in memory."""
from pyspark.sql import functions as F

from flowlab.sources import tables


def test_rows_that_compress_well_still_get_several_tasks(spark):
    rows = spark.range(0, 600_000, 1, 1).select(*[F.lit(1.0).alias(f"c{i}") for i in range(12)])
    stored = tables.stored(rows, "alike", packed=False)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16m")
    try:
        sizes = [n for n in stored.rdd.mapPartitions(lambda part: [sum(1 for _ in part)]).collect() if n]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sum(sizes) == 600_000 and max(sizes) < 300_000
