"""Logs of micro-batches: merged tables change what is read, never the result."""
import pytest
from pyspark.sql import functions as F

from flowlab.sources import model_store
from flowlab.streaming import state


def _batch(spark, i):
    return spark.createDataFrame([(None if i == 0 else f"k{i % 3}", i), ("every", i)], "k string, n long")


def test_merged_log_equals_the_plain_one(spark, tmp_path):
    for name, merge in (("newest", state.newest_by_key("k")), ("sum", state.combined_by_key("k", n=F.sum))):
        plain = state.BatchLog(str(tmp_path / f"{name}-plain"), merge, merge_after=None)
        merging = state.BatchLog(str(tmp_path / name), merge, merge_after=2)
        for i in range(7):
            for log in (plain, merging):
                log.write(_batch(spark, i), i)
        merging.write(_batch(spark, 6), 6)  # retried after its predecessors were merged
        rows = merging.read(spark)
        assert sorted(map(str, rows.collect())) == sorted(map(str, plain.read(spark).collect()))
        opened = {f.split("/")[-2] for f in rows.inputFiles()}
        assert len(opened) <= 3 and "batch=0" not in opened


def test_a_stopped_merge_loses_nothing(spark, tmp_path, monkeypatch):
    log = state.BatchLog(str(tmp_path / "log"), state.combined_by_key("k", n=F.sum), merge_after=2)
    for i in range(2):
        log.write(_batch(spark, i), i)

    def stop(*_):
        raise InterruptedError

    with monkeypatch.context() as m:
        m.setattr(model_store, "promote", stop)
        with pytest.raises(InterruptedError):
            log.write(_batch(spark, 2), 2)
    assert {r["k"]: r["n"] for r in log.read(spark).collect()} == {None: 0, "k1": 1, "every": 1}
    log.write(_batch(spark, 2), 2)
    assert {r["k"]: r["n"] for r in log.read(spark).collect()} == {None: 0, "k1": 1, "k2": 2, "every": 3}
