"""Quantiles of traffic features as of every day, from summaries that can be merged.

Every delivery of records leaves one small summary (a KLL sketch) for each day
and feature.  Summaries of the same day, or of several days, merge into one
that is as exact as if it had seen all their rows, so quantiles as of any day
need no record twice and late records count from their own day.
"""
from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowlab.functions.timeparts import utc_day

# A summary of this size (some 400 KB when full) misses a rank by at most 0.0004 of its rows 99 times
# out of 100, however often it was merged; a miss of 0.001 is seven standard deviations away.
SUMMARY_SIZE = 16_384


def merged(summary: Column | str) -> Column:
    """Aggregate that merges summaries."""
    return F.kll_merge_agg_double(summary, SUMMARY_SIZE)


def daily_summaries(records: DataFrame, columns: list[str] | tuple[str, ...], time_col: str = "capture_ts") -> DataFrame:
    """(day, column_name, summary): the values of each column by UTC day; nulls and NaN are left out."""
    values = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in columns])
    return (records.select(utc_day(F.col(time_col)).alias("day"), F.inline(values))
            .where("value is not null and not isnan(value)")
            .groupBy("day", "column_name").agg(F.kll_sketch_agg_double("value", SUMMARY_SIZE).alias("summary")))


def quantiles_by_day(summaries: DataFrame, shares: list[float]) -> DataFrame:
    """(day, column_name, n, cuts): rows up to and on each day, and their quantiles at ``shares``.

    ``summaries`` may hold several rows for a day and column.  Rows without a
    day are left out.
    """
    days = summaries.where("day is not null").groupBy("day", "column_name").agg(merged("summary").alias("summary"))
    # a row per day, so the window of a column stays small however many records there are
    so_far = Window.partitionBy("column_name").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (days.withColumn("summary", merged("summary").over(so_far))
            .select("day", "column_name", F.kll_sketch_get_n_double("summary").alias("n"),
                    F.kll_sketch_get_quantile_double("summary", F.array(*[F.lit(float(s)) for s in shares])).alias("cuts")))
