"""Reports over classified flows and captured traffic, as the dashboards show them."""
from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowlab.functions.quality import is_finite
from flowlab.functions.timeparts import utc_truncate


def detection_timeline(docs: DataFrame, width: str = "1 minute", time_col: str = "timestamp") -> DataFrame:
    """Classified flows per tumbling window and predicted label."""
    return (docs.groupBy(F.window(time_col, width).start.alias("window_start"), "predictedLabel")
            .agg(F.count(F.lit(1)).alias("flows")))


def detection_breakdown(docs: DataFrame, dimensions=("protocol_type", "service", "flag")) -> DataFrame:
    """Flows, predicted attacks and byte sums per value of each dimension.

    The dimensions are unpivoted into one grouping key, so one aggregation
    (with map-side partial sums) serves all of them.
    """
    items = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value")) for d in dimensions])
    long = docs.select(F.inline(items), "predictedLabel", "src_bytes", "dst_bytes")
    return (long.groupBy("dimension", "value")
            .agg(F.count(F.lit(1)).alias("flows"),
                 F.count_if(F.col("predictedLabel") == F.lit("attack")).alias("predicted_attacks"),
                 F.sum("src_bytes").alias("src_bytes"), F.sum("dst_bytes").alias("dst_bytes")))


def confusion_matrix(docs: DataFrame, label_col: str = "label",
                     prediction_col: str = "predictedLabel") -> DataFrame:
    """Documents per (true label, predicted label) pair."""
    return docs.groupBy(label_col, prediction_col).agg(F.count(F.lit(1)).alias("docs"))


def quality_by(docs: DataFrame, key: str, positive: str = "attack") -> DataFrame:
    """Precision and recall of the positive class per value of ``key``."""
    actual = F.col("label") == F.lit(positive)
    flagged = F.col("predictedLabel") == F.lit(positive)
    agg = docs.groupBy(key).agg(
        F.count(F.lit(1)).alias("docs"), F.count_if(actual).alias("attacks"),
        F.count_if(flagged).alias("flagged"), F.count_if(actual & flagged).alias("caught"))
    return agg.select(
        key, "docs", "attacks", "flagged", "caught",
        F.when(F.col("flagged") > 0, F.col("caught") / F.col("flagged")).alias("precision"),
        F.when(F.col("attacks") > 0, F.col("caught") / F.col("attacks")).alias("recall"))


def finite_sum(c: str):
    """Sum of finite, non-null values; 0 when there are none."""
    return F.coalesce(F.sum(F.when(is_finite(F.col(c)), F.col(c))), F.lit(0.0))


def traffic_profile(flows: DataFrame, time_col: str, unit: str, class_col: str) -> DataFrame:
    """Connections and byte totals per UTC hour or day and class."""
    seconds = {"hour": 3_600, "day": 86_400}[unit]
    return (flows.groupBy(utc_truncate(F.col(time_col), seconds).alias(unit), F.col(class_col).alias("label"))
            .agg(F.count(F.lit(1)).alias("flows"), finite_sum("src_bytes").alias("src_bytes"),
                 finite_sum("dst_bytes").alias("dst_bytes")))


def feature_summary(flows: DataFrame, features: list[str] | tuple[str, ...], class_col: str = "label") -> DataFrame:
    """n, mean, sample stddev, min and max of each feature's finite values, per class.

    Features are unpivoted to (class, feature, value) and aggregated with
    map-side partial aggregation, so each task ships one small buffer per
    (class, feature) and the generated code stays compact.
    """
    long = flows.select(F.col(class_col).alias("label"),
                        F.inline(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("v"))
                                           for c in features])))
    v = F.when(is_finite(F.col("v")), F.col("v"))
    return long.groupBy("label", "feature").agg(
        F.count(v).alias("n"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("stddev"),
        F.min(v).alias("min"), F.max(v).alias("max"))


def with_group_share(counts: DataFrame, group: str, count_col: str, share_col: str = "share") -> DataFrame:
    """count / group total, over an already aggregated table."""
    return counts.withColumn(share_col, F.col(count_col) / F.sum(count_col).over(Window.partitionBy(group)))


def top_k(df: DataFrame, k: int, order) -> DataFrame:
    """The first k rows in ``order`` with rank 1..k (a per-task top-k, then one merge)."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
