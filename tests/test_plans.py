"""Physical plans keep the properties the jobs rely on at scale."""
import re

from flowlab.functions.quality import record_complete
from flowlab.functions.records import parse_messages
from flowlab.operators import encoding
from flowlab.plans import detection, features, training
from flowlab.schema import CATEGORICAL

# The JVM only interprets longer methods, which takes several times as long.
COMPILED_BYTES = 8000


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_parse_and_clean_split_each_message_once(spark, data_root):
    msgs = spark.read.parquet(f"{data_root}/sf0.001/flow_messages.parquet")
    plan = _plan(parse_messages(msgs).filter(record_complete()))
    assert plan.count("from_csv(") == 1
    assert "Exchange" not in plan


def test_column_pruning_reaches_the_scan(spark, data_root):
    from flowlab.plans import monitoring
    df = monitoring.partition_offset_audit(spark, f"{data_root}/sf0.001")
    plan = _plan(df)
    assert "ReadSchema: struct<value:binary,topic:string,partition:int,offset:bigint,timestamp:timestamp>" in plan \
        or "key:binary" not in plan.split("ReadSchema")[1].split("\n")[0]


def _longest_method(df, capsys) -> int:
    df.explain("codegen")
    return max(int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out))


def test_scoring_clean_records_is_compiled(spark, data_root, capsys):
    rows = training.labelled_clean(spark, f"{data_root}/sf0.001")
    detector, _ = training.train_detector(rows, algorithms=("rf",))
    scored = detector.scoring_model("rf").transform(rows).select("flow_id", "predictedLabel")
    assert _longest_method(scored, capsys) < COMPILED_BYTES


def test_scoring_before_and_after_saving_is_compiled(spark, data_root, capsys):
    scored = detection.model_save_reload_scoring(spark, f"{data_root}/sf0.001")
    assert _longest_method(scored, capsys) < COMPILED_BYTES


def test_encoding_messages_is_compiled(spark, data_root, capsys):
    encoded = features.fit_feature_model(spark, f"{data_root}/sf0.001")
    assert _longest_method(encoded, capsys) < COMPILED_BYTES


def test_one_hot_arrays_are_made_once_for_each_value(spark, monkeypatch):
    rows = spark.createDataFrame([(i, "tcp", f"port{i % 7}", "SF") for i in range(50)], ["flow_id", *CATEGORICAL])
    indexer = encoding.fit_category_indexer(rows, CATEGORICAL, handle_invalid="error")
    index = {v: i for i, v in enumerate(indexer.labelsArray[1])}
    for limit, join in ((encoding.BROADCAST_BYTES, "BroadcastHashJoin"), (0, "ShuffledHashJoin")):
        monkeypatch.setattr(encoding, "BROADCAST_BYTES", limit)
        out = encoding.one_hot_arrays(rows, indexer, CATEGORICAL)
        assert _plan(out).count(join) == 3
        got = {r["flow_id"]: r for r in out.select("flow_id", "service", "service_Encoded", "flag_Encoded").collect()}
        assert len(got) == 50
        for r in got.values():
            assert r["service_Encoded"] == [float(i == index[r["service"]]) for i in range(7)]
            assert r["flag_Encoded"] == [1.0]
