"""Approximate statistics with bounded error: percentiles, distinct counts, heavy hitters."""
from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowlab.operators.encoding import stack_columns

# Percentile sketch accuracy: rank error at most 1 / PERCENTILE_ACCURACY of the group.
PERCENTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def approx_percentiles(df: DataFrame, features: list[str] | tuple[str, ...], class_col: str = "label",
                       percentiles=(0.5, 0.9, 0.99)) -> DataFrame:
    """Per class and feature: n and sketched percentiles (mergeable, one pass)."""
    long = stack_columns(df, features, "double", "feature", "v", carry=[class_col])
    return (long.groupBy(F.col(class_col).alias("label"), "feature")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.percentile_approx("v", list(percentiles), PERCENTILE_ACCURACY).alias("p"))
            .select("label", "feature", "n", *[F.col("p")[i].alias(f"p{int(round(q * 100))}")
                                                for i, q in enumerate(percentiles)]))


def approx_distinct_per_key(df: DataFrame, key: str, value: str, out_col: str) -> DataFrame:
    """Per key: a distinct-count sketch of ``value`` and the exact row count."""
    return df.groupBy(key).agg(F.approx_count_distinct(value, DISTINCT_RSD).alias(out_col),
                               F.count(F.lit(1)).alias("flows"))


def heavy_hitters(df: DataFrame, column: str, min_share: float = 0.01) -> DataFrame:
    """Values holding at least ``min_share`` of all rows, with their row counts.

    Counting runs as a partial aggregation in every task, so each task ships
    one row per distinct value it saw; the threshold is then applied against
    the total row count.
    """
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias("approx_rows"))
    total = F.sum("approx_rows").over(Window.partitionBy())
    return (counts.withColumn("n", total).filter(F.col(column).isNotNull())
            .filter(F.col("approx_rows") >= F.lit(min_share) * F.col("n"))
            .select(column, "approx_rows"))
