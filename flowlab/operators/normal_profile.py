"""A profile of normal traffic, learned without any attack, and how badly a record fits it.

Every feature is cut into coarse values (text as it is, numbers by size), and
a value surprises the more, the rarer it is among normal records.  A record's
anomaly is the sum of its features' surprises.
"""
from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlab.operators.encoding import stack_columns
from flowlab.schema import DEFAULT_SPEC, FeatureSpec

# Values with a smaller share surprise as much as unseen ones, so a feature has at most 1,000 in the profile.
RAREST_SHARE = 0.001
# Share of normal records that stay at or below the threshold.
NORMAL_SHARE = 0.95


def _coarse(name: str, spec: FeatureSpec) -> Column:
    """Text as it is; a number's sign and the logarithm of its size, in eighths of a doubling."""
    c = F.col(name)
    if name in spec.categorical:
        return c
    size = F.log2(F.least(F.abs(c), F.lit(1e308)) + 1) * 8
    return (F.signum(c) * F.floor(size)).cast("int")


def _surprise(name: str, known: dict[str, float], unseen: float, spec: FeatureSpec) -> Column:
    """The surprise of a feature's coarse value: numbers are looked up by place, text by name."""
    if not known:
        return F.lit(unseen)
    if name in spec.categorical:
        table = F.map_from_arrays(F.array(*map(F.lit, known)), F.array(*map(F.lit, known.values())))
        return F.coalesce(F.try_element_at(table, _coarse(name, spec)), F.lit(unseen))
    least, most = min(map(int, known)), max(map(int, known))
    # one text is quicker to plan than thousands of literals, and becomes one array before any row is read
    places = ",".join(repr(known.get(str(v), unseen)) for v in range(least, most + 1))
    return F.coalesce(F.get(F.split(F.lit(places), ",").cast("array<double>"), _coarse(name, spec) - least), F.lit(unseen))


@dataclass
class NormalProfile:
    """Surprise of each feature's known values, and the anomaly from which on records are flagged."""

    surprises: dict[str, dict[str, float]]
    unseen: float
    threshold: float | None = None
    spec: FeatureSpec = DEFAULT_SPEC

    def add_anomaly(self, records: DataFrame) -> DataFrame:
        """Records with complete features, with their ``anomaly`` (to two decimals)."""
        parts = [_surprise(c, self.surprises.get(c, {}), self.unseen, self.spec) for c in self.spec.features]
        return records.withColumn("anomaly", F.round(reduce(add, parts), 2))

    def save(self, spark: SparkSession, path: str) -> None:
        rows = [(c, v, s) for c, known in self.surprises.items() for v, s in known.items()]
        spark.createDataFrame(rows, "feature string, value string, surprise double") \
            .write.parquet(f"{path}/surprises")
        spark.createDataFrame([(self.unseen, self.threshold)], "unseen double, threshold double") \
            .write.parquet(f"{path}/limits")

    @classmethod
    def load(cls, spark: SparkSession, path: str, spec: FeatureSpec = DEFAULT_SPEC) -> NormalProfile:
        surprises: dict[str, dict[str, float]] = {}
        for r in spark.read.parquet(f"{path}/surprises").collect():  # at most 1,000 values a feature
            surprises.setdefault(r["feature"], {})[r["value"]] = r["surprise"]
        limits = spark.read.parquet(f"{path}/limits").first()
        return cls(surprises, limits["unseen"], limits["threshold"], spec)


def fit_normal_profile(normal: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> NormalProfile | None:
    """The profile of complete normal records, or None if there are none."""
    rows = normal.count()
    if not rows:
        return None
    coarse = normal.select(*[_coarse(c, spec).alias(c) for c in spec.features])
    shares = (stack_columns(coarse, spec.features).groupBy("column_name", "value")
              .agg((F.count(F.lit(1)) / F.lit(rows)).alias("share")).filter(F.col("share") >= RAREST_SHARE))
    surprises: dict[str, dict[str, float]] = {}
    for r in shares.select("column_name", "value", (-F.log2("share")).alias("surprise")).collect():
        surprises.setdefault(r["column_name"], {})[r["value"]] = r["surprise"]
    profile = NormalProfile(surprises, -math.log2(RAREST_SHARE), spec=spec)
    # anomalies have two decimals, so there are few different ones to rank
    profile.threshold = profile.add_anomaly(normal).agg(
        F.expr(f"percentile_disc({NORMAL_SHARE}) WITHIN GROUP (ORDER BY anomaly)")).first()[0]
    return profile
