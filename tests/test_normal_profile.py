"""Screening the topic with a profile of normal traffic: what is flagged, and a restart."""
from pyspark.sql import functions as F

from flowlab.functions.quality import features_complete
from flowlab.functions.records import parse_messages
from flowlab.operators.cleaning import clean_records
from flowlab.operators.normal_profile import NormalProfile, fit_normal_profile
from flowlab.plans import streams
from flowlab.schema import DEFAULT_SPEC
from flowlab.sources import tables


def test_attacks_stand_out_from_normal_traffic(spark, data_root, tmp_path):
    data_dir, work = f"{data_root}/sf0.01", str(tmp_path / "work")
    screened = streams.normal_profile_screening(spark, data_dir, work).cache()
    keys = ["topic", "partition", "offset"]
    messages = parse_messages(tables.flow_messages(spark, data_dir), keep=keys).filter(features_complete())
    assert screened.count() == messages.count()
    assert screened.filter("anomaly IS NULL OR isnan(anomaly) OR flagged IS NULL").isEmpty()
    shares = dict(messages.join(screened, keys).filter("label IS NOT NULL")
                  .groupBy(F.col("label").startswith("normal")).agg(F.avg(F.col("flagged").cast("int"))).collect())
    assert shares[True] <= 0.1 and shares[False] >= 0.8, shares
    assert streams.normal_profile_screening(spark, data_dir, work).count() == screened.count()


def test_few_training_rows_exceed_the_threshold(spark, data_root):
    clean = clean_records(tables.conn_records(spark, f"{data_root}/sf0.001"))
    normal = clean.filter(F.col("label").startswith("normal"))
    profile = fit_normal_profile(normal)
    assert profile.add_anomaly(normal).filter(F.col("anomaly") > profile.threshold).count() <= 0.05 * normal.count()
    assert fit_normal_profile(normal.limit(0)) is None


def test_numbers_are_looked_up_by_place(spark):
    columns = {c: F.lit("a") if c in DEFAULT_SPEC.categorical else F.lit(0.0) for c in DEFAULT_SPEC.features}
    values = {-1e300: 2.0, -3.0: 2.0, 0.0: 1.0, 3.0: 0.5, 5.0: 9.0, float("inf"): 9.0}  # 5 lies between known values, the last beyond
    known = {"src_bytes": {"-16": 2.0, "0": 1.0, "16": 0.5, "30": 4.0, "-7972": 2.0}}
    rows = spark.createDataFrame([(v,) for v in values], "x double").select("x", *[e.alias(c) for c, e in columns.items()])
    records = NormalProfile(known, 9.0).add_anomaly(rows.withColumn("src_bytes", F.col("x")))
    others = 9.0 * (len(columns) - 1)
    assert {r.x: r.anomaly - others for r in records.select("x", "anomaly").collect()} == values
    # a lookup by name would go through a map
    assert "map_from_arrays" not in records._jdf.queryExecution().logical().toString()
