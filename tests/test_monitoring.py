"""Incidents, scoring delay and drift against brute force, and laws of the held-out reports."""
import random
from collections import Counter
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from flowlab.operators.cleaning import clean_records
from flowlab.functions.records import parse_messages
from flowlab.operators.intervals import in_ranges, incidents
from flowlab.plans import detection, monitoring
from flowlab.sources import tables

from compare import assert_same_rows


def test_incidents_end_after_more_than_the_gap(spark):
    start = datetime(2026, 11, 2)
    half_hour, tick = timedelta(minutes=30), timedelta(microseconds=1)
    times = [start, start + half_hour, start + 2 * half_hour, start + 3 * half_hour + tick, start + 9 * half_hour]
    rows = [("a", t) for t in times] + [("b", start)]
    found = incidents(spark.createDataFrame(rows, "host string, at timestamp"), "host", "at", 30,
                      {"n": F.count("*")}, {"n": F.sum("n")})
    assert sorted(map(tuple, found.collect())) == [
        ("a", times[0], times[2], 3), ("a", times[3], times[3], 1), ("a", times[4], times[4], 1), ("b", start, start, 1)]


def test_ranges_match_brute_force(spark):
    rng = random.Random(5)
    messages = [("t", rng.randrange(2), rng.randrange(1_000)) for _ in range(300)]
    ranges = [(k, "t", rng.randrange(2), a := rng.randrange(1_000), a + rng.choice([0, 1, 5, 64, 700])) for k in range(40)]
    found = in_ranges(spark.createDataFrame(messages, "topic string, partition int, offset long"),
                      spark.createDataFrame(ranges, "run int, topic string, partition int, from_offset long, until_offset long"))
    assert Counter((r.run, r.partition, r.offset) for r in found.collect()) == Counter(
        (k, p, o) for _, p, o in messages for k, _, q, a, b in ranges if p == q and a <= o < b)


def test_scoring_delay_matches_brute_force(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    messages = clean_records(parse_messages(tables.flow_messages(spark, data_dir), keep=[
        "topic", "partition", "offset", "timestamp"])).select("topic", "partition", "offset", "timestamp").collect()
    read = {}
    for r in tables.read_table(spark, data_dir, tables.BATCH_OFFSETS).distinct().collect():
        read.setdefault(r.batch_id, []).extend(
            m.timestamp for m in messages
            if (m.topic, m.partition) == (r.topic, r.partition) and r.from_offset <= m.offset < r.until_offset)
    report = monitoring.scoring_latency_report(spark, data_dir).collect()
    assert len(report) == tables.read_table(spark, data_dir, tables.SCORING_BATCHES).count()
    assert sum(r.records for r in report) > 0
    for r in report:
        lags = [(r.started - t).total_seconds() for t in read.get(r.batch_id, [])]
        assert r.records == len(lags)
        assert r.max_lag_seconds == (max(lags) if lags else None)
        assert not lags or abs(r.mean_lag_seconds - sum(lags) / len(lags)) < 1e-6


def test_drift_matches_shares(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    rows = {r.column_name: r for r in monitoring.retrain_drift_trigger(spark, data_dir).collect()}
    assert set(rows) == {"protocol_type", "service", "flag", "label"}
    day = rows["flag"].day
    new = Counter(r.flag for r in clean_records(parse_messages(tables.flow_messages(spark, data_dir), keep=["timestamp"]),
                                                require_label=False).where(F.to_date("timestamp") == F.lit(day)).collect())
    train = Counter(r.flag for r in clean_records(tables.conn_records(spark, data_dir)).select("flag").collect())
    drift = sum(abs(new[v] / new.total() - train[v] / train.total()) for v in new | train) / 2
    assert (rows["flag"].new_rows, rows["flag"].train_rows) == (new.total(), train.total())
    assert abs(rows["flag"].drift - drift) < 1e-9
    assert all(r.drifted == (r.drift > 0.05) and r.retrain == any(x.drifted for x in rows.values()) for r in rows.values())


def test_alarm_thresholds(spark, data_root):
    rows = sorted(detection.alarm_threshold_curve(spark, f"{data_root}/sf0.01").collect())
    assert [r.threshold for r in rows] == list(range(101))
    assert (rows[0].caught, rows[0].false_alarms) == (rows[0].attacks, rows[0].normals)
    assert all(a.caught >= b.caught and a.false_alarms >= b.false_alarms for a, b in zip(rows, rows[1:]))
    assert rows[50].caught >= 0.85 * rows[50].attacks and rows[50].false_alarms <= 0.1 * rows[50].normals


def test_novel_attacks(spark, data_root):
    rows = {r.family: r for r in detection.novel_attack_detection(spark, f"{data_root}/sf0.001").collect()}
    assert all(0 <= min(r.caught_known, r.caught_novel) <= max(r.caught_known, r.caught_novel) <= r.test_rows
               for r in rows.values())
    assert rows["dos"].caught_known >= 0.9 * rows["dos"].test_rows


def test_feature_summary_leaves_out_copies_and_incomplete_rows(spark, data_root, tmp_path):
    flows = clean_records(tables.conn_records(spark, f"{data_root}/sf0.001")).dropDuplicates(["flow_id"]) \
        .orderBy("flow_id").limit(60).withColumn("score", F.lit(None).cast("double"))
    incomplete = [flows.withColumn("flow_id", -k * F.col("flow_id") - k).withColumn(name, value) for k, (name, value) in enumerate(
        [("service", F.lit(None).cast("string")), ("label", F.lit("")), ("hot", F.lit(float("nan")))], 1)]
    found = []
    for name, parts in (("once", [flows]), ("odd", [flows, flows.limit(40), *incomplete])):
        table = parts[0]
        for part in parts[1:]:
            table = table.unionByName(part)
        table.write.parquet(tables.table_path(str(tmp_path / name), tables.CONN_RECORDS))
        summary = monitoring.feature_summary_by_class(spark, str(tmp_path / name))
        # a row moves as one value, not column by column
        assert summary._jdf.queryExecution().executedPlan().toString().count("partial_first(") == 1
        found.append({(r["label"], r["feature"]): r for r in summary.collect()})
    once, odd = found
    assert once.keys() == odd.keys() and sum(r["n"] for (_, f), r in once.items() if f == "hot") == 60
    for key, r in once.items():
        assert_same_rows([r], [tuple(odd[key])])
