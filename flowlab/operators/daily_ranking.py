"""Feature ranking that keeps up with new records without reading old ones again.

A chi-squared ranking needs only the number of rows of each day, feature slot,
value and class.  Such counts add up: every delivery of records stores its
own, late records count from the day they were captured on, and the ranking as
of any day comes from the stored counts up to it.
"""
from __future__ import annotations

import datetime as dt
from bisect import bisect_left

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowlab.functions.timeparts import utc_day
from flowlab.operators import chisq, encoding
from flowlab.schema import DEFAULT_SPEC, FeatureSpec

# What the counts are kept for.
CELL = ("day", "feature_index", "text", "number", "cls")


def daily_counts(records: DataFrame, time_col: str = "capture_ts", spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """(day, feature_index, text, number, cls, o): clean records by UTC day, slot, value and class.

    Text features fill ``text``, all others ``number``.
    """
    slots = [F.struct(F.lit(i).alias("feature_index"),
                      (F.col(c) if c in spec.categorical else F.lit(None)).cast("string").alias("text"),
                      (F.lit(None) if c in spec.categorical else F.col(c)).cast("double").alias("number"))
             for i, c in enumerate(spec.features)]
    return (records.select(utc_day(F.col(time_col)).alias("day"), F.col(spec.label).alias("cls"),
                           F.inline(F.array(*slots)))
            .groupBy(*CELL).agg(F.count(F.lit(1)).alias("o")))


def counts_as_of(counts: DataFrame, days: list[dt.date]) -> DataFrame:
    """For each of ``days``, the counts (feature_index, text, number, cls, o) of all rows up to and on it."""
    cell = ["feature_index", "text", "number", "cls"]
    in_order = Window.partitionBy(*cell).orderBy("day")
    totals = (counts.groupBy(*cell, "day").agg(F.sum("o").alias("o"))
              .withColumn("until", F.lead("day").over(in_order))
              .withColumn("o", F.sum("o").over(in_order)))
    # a total holds from its day until the next day on which the cell has rows
    held = F.filter(F.array(*[F.lit(d) for d in days]).cast("array<date>"),
                    lambda d: (d >= F.col("day")) & (F.col("until").isNull() | (d < F.col("until"))))
    return totals.select(F.explode(held).alias("day"), *cell, "o")


def _bucketed(wide: DataFrame, slots: list[int], num_buckets: int) -> DataFrame:
    """Cells of wide-range features by quantile bucket, cut anew for every day.

    The number of quantiles up to a value is the same for all values of a
    bucket, and differs between buckets, so it stands for the bucket.
    """
    columns = [f"slot_{i}" for i in slots]
    values = wide.select(*[F.when(F.col("feature_index") == i, F.col("number")).alias(c)
                           for i, c in zip(slots, columns)])
    coarse = F.lit(0)
    for i, splits in zip(slots, encoding.range_splits(values, columns, wide.count())):
        inner = F.array(*[F.lit(x) for x in splits[1:-1]])
        coarse = F.when(F.col("feature_index") == i,
                        F.size(F.filter(inner, lambda x: x <= F.col("number")))).otherwise(coarse)
    counts = wide.select("day", "feature_index", "cls", coarse.alias("coarse"), F.col("number").alias("v"),
                         F.col("o").alias("cnt"))
    quantiles = F.least(F.expr(f"(cum * {int(num_buckets)}) div n"), F.lit(int(num_buckets) - 1))
    return (encoding.running_rows(counts, "day", "feature_index")
            .groupBy("day", "feature_index", quantiles.cast("string").alias("value"), "cls")
            .agg(F.sum("cnt").alias("o")))


def ranking_by_day(counts: DataFrame, k: int, since: dt.date | None = None, spec: FeatureSpec = DEFAULT_SPEC,
                   num_buckets: int = encoding.RANKING_BUCKETS) -> DataFrame:
    """The k strongest features as of every day with rows, from stored :func:`daily_counts`.

    Output: day, feature_index, feature, statistic, entered (whether the
    feature was not selected on the day before in the list; null on the first
    day).  With ``since`` only that day and later ones are ranked, as after a
    delivery whose earliest record is of that day.
    """
    days = sorted(r["day"] for r in counts.select("day").distinct().collect())  # one row for each day
    ranked_from = max(bisect_left(days, since) - 1, 0) if since else 0
    cells = counts_as_of(counts, days[ranked_from:])
    wide = [spec.features.index(c) for c in spec.wide]
    is_wide = F.col("feature_index").isin(wide)
    plain = cells.filter(~is_wide).select(
        "day", "feature_index", F.coalesce("text", F.col("number").cast("string")).alias("value"), "cls", "o")
    tables = plain.unionByName(_bucketed(cells.filter(is_wide), wide, num_buckets))
    a_plain_slot = next(i for i in range(len(spec.features)) if i not in wide)
    tests = chisq.statistics_of_cells(tables, chisq.class_totals(plain, "day", slot=a_plain_slot), "day")

    best = Window.partitionBy("day").orderBy(*chisq.strongest_first())
    day_number = F.array_position(F.array(*[F.lit(d) for d in days]).cast("array<date>"), F.col("day"))
    selected = (tests.withColumn("place", F.row_number().over(best)).filter(F.col("place") <= k)
                .withColumn("day_number", day_number))
    last_selected = F.lag("day_number", 1, 0).over(Window.partitionBy("feature_index").orderBy("day"))
    entered = F.when(F.col("day_number") > 1, last_selected != F.col("day_number") - 1)
    names = F.array(*[F.lit(c) for c in spec.features])
    out = selected.select("day", "feature_index", names[F.col("feature_index")].alias("feature"), "statistic",
                          entered.alias("entered"))
    return out.filter(F.col("day") >= F.lit(since)) if since else out
