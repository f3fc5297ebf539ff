"""Topic audits and traffic reports against brute force on small inputs."""
import datetime as dt

from flowlab.operators import audits, sketches


def test_late_messages_across_chunks(spark):
    base = dt.datetime(2026, 11, 2)
    # offsets and times made up for the test; offset 5 is late across a chunk boundary
    times = [0, 10, 500, 520, 530, 100, 600, 590, 50, 700]
    rows = [("t", p, o, base + dt.timedelta(seconds=s)) for p in (0, 1) for o, s in enumerate(times)]
    df = spark.createDataFrame(rows, "topic string, partition int, offset long, timestamp timestamp")
    got = sorted((r["partition"], r["offset"], r["lateness_seconds"])
                 for r in audits.late_messages(df, 60.0, chunk=3).collect())
    want = []
    for p in (0, 1):
        for o, s in enumerate(times):
            m = max(times[:o], default=None)
            if m is not None and m - s > 60:
                want.append((p, o, float(m - s)))
    assert got == sorted(want)


def test_heavy_hitters_threshold(spark):
    rows = [("a",)] * 50 + [("b",)] * 30 + [("c",)] * 19 + [(None,)] * 1
    df = spark.createDataFrame(rows, "service string")
    got = {r["service"]: r["approx_rows"] for r in sketches.heavy_hitters(df, "service", 0.2).collect()}
    assert got == {"a": 50, "b": 30}


def test_category_drift_and_unseen(spark):
    train = spark.createDataFrame([("tcp",), ("tcp",), ("udp",)], "protocol_type string")
    stream = spark.createDataFrame([("tcp",), (" tcp",)], "protocol_type string")
    drift = {r["value"]: (r["train_rows"], r["stream_rows"], round(r["train_share"], 6), r["stream_share"])
             for r in audits.category_drift(train, stream, ["protocol_type"]).collect()}
    assert drift == {"tcp": (2, 1, round(2 / 3, 6), 0.5), "udp": (1, 0, round(1 / 3, 6), 0.0),
                     " tcp": (0, 1, 0.0, 0.5)}
    unseen = [(r["value"], r["messages"]) for r in audits.unseen_values(train, stream, ["protocol_type"]).collect()]
    assert unseen == [(" tcp", 1)]
