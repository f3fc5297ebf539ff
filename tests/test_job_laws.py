"""Properties each job's result must have, checked on the sf0.01 tables."""
import math

import pytest
from pyspark.sql import functions as F

from flowlab.plans import features, monitoring, preparation
from flowlab.schema import CATEGORICAL


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/sf0.01"


def test_quarantine_ok_rows_are_the_clean_records(spark, data_dir):
    from flowlab.functions.records import parse_messages
    from flowlab.operators.cleaning import clean_records
    status = preparation.quarantine_bad_messages(spark, data_dir)
    msgs = spark.read.parquet(f"{data_dir}/flow_messages.parquet")
    clean = clean_records(parse_messages(msgs)).select("topic", "partition", "offset")
    ok = status.filter(F.col("status") == "ok").select("topic", "partition", "offset")
    assert ok.exceptAll(clean).count() == 0 and clean.exceptAll(ok).count() == 0
    assert status.count() == msgs.count()


def test_validation_shares_sum_to_one(spark, data_dir):
    df = preparation.message_validation_report(spark, data_dir)
    for r in df.groupBy("partition").agg(F.sum("share").alias("s")).collect():
        assert abs(r["s"] - 1) < 1e-9


def test_one_hot_follows_category_index(spark, data_dir):
    index = {(r["column_name"], r["value"]): r["index"] for r in features.category_index(spark, data_dir).collect()}
    sizes = {c: sum(1 for (col, _) in index if col == c) for c in CATEGORICAL}
    clean = {r["flow_id"]: r for r in preparation.clean_flows(spark, data_dir).collect()}
    for r in features.one_hot_categories(spark, data_dir).limit(500).collect():
        for c in CATEGORICAL:
            arr = r[f"{c}_Encoded"]
            assert len(arr) == sizes[c] and sum(arr) == 1.0
            assert arr[index[(c, clean[r["flow_id"]][c])]] == 1.0


def test_unseen_stream_values_get_vocabulary_size(spark, data_dir):
    index = features.category_index(spark, data_dir)
    sizes = {r["column_name"]: r["n"] for r in index.groupBy("column_name").agg(F.count("*").alias("n")).collect()}
    seen = {(r["column_name"], r["value"]) for r in index.collect()}
    from flowlab.functions.records import parse_messages
    from flowlab.operators.cleaning import clean_records
    msgs = clean_records(parse_messages(spark.read.parquet(f"{data_dir}/flow_messages.parquet")))
    parsed = {(r["topic"], r["partition"], r["offset"]): r for r in msgs.collect()}
    for r in features.fit_feature_model(spark, data_dir).collect():
        rec = parsed[(r["topic"], r["partition"], r["offset"])]
        for slot, c in ((1, "protocol_type"), (2, "service"), (3, "flag")):
            if (c, rec[c]) not in seen:
                assert r["features"][slot] == sizes[c]


def test_percentiles_within_rank_error(spark, data_dir):
    got = monitoring.approx_feature_percentiles(spark, data_dir).collect()
    flows = monitoring._unique_flows(spark, data_dir)
    from flowlab.functions import labels as L
    from flowlab.operators.cleaning import clean_records
    flows = clean_records(flows).withColumn("label", L.two_class(F.col("label"))).collect()
    for r in got:
        values = sorted(f[r["feature"]] for f in flows if f["label"] == r["label"])
        n = len(values)
        assert n == r["n"]
        for p, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            assert v in values and lo - 0.001 * n - 1 <= p * n <= hi + 0.001 * n + 1


def test_distinct_services_within_five_percent(spark, data_dir):
    got = {r["dst_host"]: r for r in monitoring.approx_distinct_services_per_host(spark, data_dir).collect()}
    exact = (spark.read.parquet(f"{data_dir}/conn_records.parquet").groupBy("dst_host")
             .agg(F.count_distinct("service").alias("s"), F.count("*").alias("n")).collect())
    for r in exact:
        g = got[r["dst_host"]]
        assert g["flows"] == r["n"] and abs(g["approx_services"] - r["s"]) <= 0.05 * r["s"]


def test_three_class_ranks(spark, data_dir):
    rows = features.three_class_chi_square(spark, data_dir).collect()
    assert sorted(r["rank"] for r in rows) == list(range(1, 42))
    ordered = sorted(rows, key=lambda r: r["rank"])
    assert all(a["statistic"] >= b["statistic"] for a, b in zip(ordered, ordered[1:]))
    assert all(0 <= r["p_value"] <= 1 and not math.isnan(r["p_value"]) for r in rows)


def test_adaptive_selection_takes_at_least_half(spark, data_dir):
    rows = features.adaptive_fpr_selection(spark, data_dir).collect()
    assert len(rows) >= 20 and all(r["p_value"] < r["threshold"] + 1e-6 for r in rows)


def test_adaptive_selector_slices_the_ranking_vector(spark, data_dir):
    from pyspark.ml.functions import vector_to_array
    from flowlab.operators import chisq
    from flowlab.operators.encoding import fit_category_indexer
    from flowlab.plans.preparation import labelled_training_records
    df = labelled_training_records(spark, data_dir)
    vectors, _ = features.selection_vectors_frame(df, fit_category_indexer(df, CATEGORICAL))
    tests = chisq.chi_square_tests(vectors, "featuresForSelection", "label", list(features.FEATURES))
    chosen = chisq.adaptive_fpr_selection(tests)
    slicer = features.adaptive_selector(chosen)
    row = slicer.transform(vectors).select(vector_to_array("featuresForSelection").alias("a"),
                                           vector_to_array("selectedFeatures").alias("s")).first()
    assert row["s"] == [row["a"][i] for i in slicer.getIndices()]
