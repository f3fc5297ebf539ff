"""Insert-only merges by key and file-version merges, on small made-up tables."""
import datetime as dt

from pyspark.sql import functions as F

from flowlab.operators import dedupe
from flowlab.plans.streams import merge_file_versions, upsert_training_records


def test_merge_new_by_key_is_insert_only(spark):
    existing = spark.createDataFrame([(1, "a"), (2, "b")], "flow_id long, v string")
    delivery = spark.createDataFrame([(2, "changed"), (3, "c"), (3, "c")], "flow_id long, v string")
    merged = existing.unionByName(dedupe.merge_new_by_key(existing, delivery, "flow_id"))
    assert sorted(tuple(r) for r in merged.collect()) == [(1, "a"), (2, "b"), (3, "c")]
    again = merged.unionByName(dedupe.merge_new_by_key(merged, delivery, "flow_id"))
    assert again.count() == 3


def test_newer_file_version_replaces_all_lines(spark):
    t0, t1 = dt.datetime(2026, 11, 2, 1), dt.datetime(2026, 11, 2, 2)
    schema = "file_path string, file_mtime timestamp, line_no int, line string"
    current = spark.createDataFrame([("f", t0, 1, "old1"), ("f", t0, 2, "old2"), ("f", t0, 3, "old3"),
                                     ("g", t0, 1, "keep")], schema)
    update = spark.createDataFrame([("f", t1, 1, "new1"), ("f", t1, 2, "new2")], schema)
    got = sorted((r["file_path"], r["line_no"], r["line"]) for r in merge_file_versions(current, update).collect())
    assert got == [("f", 1, "new1"), ("f", 2, "new2"), ("g", 1, "keep")]


def test_redundant_documents_are_the_extra_copies(spark):
    docs = spark.createDataFrame([("b", 1.0, None), ("a", 1.0, None), ("c", 2.0, "x")],
                                 "doc_id string, v double, w string")
    assert [r[0] for r in dedupe.redundant_documents(docs, "doc_id").collect()] == ["b"]
    assert sorted(r[0] for r in dedupe.dedupe_documents(docs, "doc_id").collect()) == ["a", "c"]


def test_delivery_adds_only_new_records_to_an_existing_table(spark, data_root, tmp_path):
    data_dir, table = f"{data_root}/sf0.001", str(tmp_path / "table")
    delivery = spark.read.parquet(f"{data_dir}/conn_records.parquet")
    known = delivery.where("flow_id % 2 = 0").dropDuplicates(["flow_id"]).withColumn("label", F.lit("kept"))
    known.write.parquet(table)
    n_known = known.count()
    for _ in range(2):
        merged = upsert_training_records(spark, data_dir, table)
        assert merged.count() == delivery.select("flow_id").distinct().count()
        assert merged.where("label = 'kept'").count() == n_known > 0
