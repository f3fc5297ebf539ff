"""Time gaps and offset ranges, worked out in small cells so that no key's rows meet in one task."""
from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Offsets per cell: about as many as one micro-batch reads from a partition.
OFFSETS_PER_CELL = 64


def incidents(events: DataFrame, key: str, time: str, gap_minutes: int, measures: dict[str, Column],
              merged: dict[str, Column]) -> DataFrame:
    """Events of one key with at most ``gap_minutes`` between neighbours, as one row (key, first_seen, last_seen, ...).

    Events in the same cell of ``gap_minutes`` always belong together, so they
    are aggregated first (``measures``).  Only these cells are then put in
    order and joined into incidents (``merged`` combines their measures).
    """
    width = gap_minutes * 60_000_000
    moment = F.unix_micros(time)
    cells = (events.groupBy(key, F.floor(moment / F.lit(width)).alias("cell"))
             .agg(F.min(time).alias("first_seen"), F.max(time).alias("last_seen"),
                  *[c.alias(name) for name, c in measures.items()]))
    in_order = Window.partitionBy(key).orderBy("cell")
    pause = F.unix_micros("first_seen") - F.unix_micros(F.lag("last_seen").over(in_order))
    numbered = (cells.withColumn("starts", (pause > width).cast("int"))
                .withColumn("incident", F.coalesce(F.sum("starts").over(in_order), F.lit(0))))
    return (numbered.groupBy(key, "incident")
            .agg(F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"),
                 *[c.alias(name) for name, c in merged.items()]).drop("incident"))


def in_ranges(messages: DataFrame, ranges: DataFrame) -> DataFrame:
    """Each message with every range (topic, partition, from_offset, until_offset, ...) that covers its offset."""
    cell = F.floor(F.col("offset") / OFFSETS_PER_CELL)
    first, last = (F.floor(c / OFFSETS_PER_CELL) for c in (F.col("from_offset"), F.col("until_offset") - 1))
    spread = (ranges.where("from_offset < until_offset")
              .withColumn("cell", F.explode(F.sequence(first, last))))
    return (messages.withColumn("cell", cell).join(spread, ["topic", "partition", "cell"])
            .where("offset >= from_offset and offset < until_offset").drop("cell"))
