"""Groups of equal texts, merged as runs of digests in a tree.

Every partition starts as a run of text digests with the best row for each.
In each round eight runs merge into one, keeping one row per digest, so copies
disappear early and no round holds more than the distinct digests of its runs.
Everything is done with DataFrame functions.
"""
from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlab.llm.stored import stored

WHITE_SPACE = " \t\n\x0b\x0c\r"
# Runs at the start, a power of the number that merge into one.
RUNS = 64
MERGED_AT_ONCE_BITS = 3


def text_digest(text: Column) -> Column:
    """SHA-256 of a text without its ASCII white space; null counts as empty."""
    return F.unhex(F.sha2(F.translate(F.coalesce(text, F.lit("")), WHITE_SPACE, ""), 256))


def exact_duplicate_groups(texts: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """For each row (id, keep_id, group_size, digest): which row of its group stays.

    Texts are equal if they differ in ASCII white space only.  The row with
    the most characters stays, of equally long ones that with the smallest id.
    """
    digests = stored(texts.select(
        F.col(id_column).alias("id"), text_digest(F.col(text_column)).alias("digest"),
        F.coalesce(F.length(text_column), F.lit(0)).alias("length")), "digests")
    best = F.min(F.struct((-F.col("length")).alias("shortness"), "id")).alias("best")
    runs = (digests.withColumn("run", F.spark_partition_id() % RUNS)
            .groupBy("run", "digest").agg(best, F.count("*").alias("group_size")))
    left = RUNS
    while left > 1:
        left >>= MERGED_AT_ONCE_BITS
        runs = (runs.withColumn("run", F.shiftright("run", MERGED_AT_ONCE_BITS))
                .groupBy("run", "digest").agg(F.min("best").alias("best"), F.sum("group_size").alias("group_size")))
    kept = runs.select("digest", F.col("best.id").alias("keep_id"), "group_size")
    return digests.join(kept, "digest").select("id", "keep_id", "group_size", "digest")
