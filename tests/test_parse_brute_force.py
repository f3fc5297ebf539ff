"""Topic-message parsing against a plain-Python reading of the same rules."""
import csv
import math
import re

import pytest

from flowlab.plans import preparation
from flowlab.schema import RECORD_FIELDS, field_type

DECIMAL = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")


def _number(text):
    t = text.strip(" \t\n\r\x0b\x0c")
    if DECIMAL.match(t):
        return float(t)
    return {"NaN": math.nan, "Inf": math.inf, "-Inf": -math.inf}.get(t)


def _parse(value):
    if value is None:
        return [None] * len(RECORD_FIELDS)
    text = bytes(value).decode("utf-8", errors="replace")
    fields = next(csv.reader([text]), []) if text else []
    out = []
    for i, name in enumerate(RECORD_FIELDS):
        raw = fields[i] if i < len(fields) else None
        if raw is None or raw == "":
            out.append(None)
        elif field_type(name).simpleString() == "double":
            out.append(_number(raw))
        else:
            out.append(raw)
    return out


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a):
        return math.isnan(b)
    return a == b


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_parse_matches_plain_python(spark, data_root, scale):
    data_dir = f"{data_root}/{scale}"
    raw = {(r["topic"], r["partition"], r["offset"]): r["value"]
           for r in spark.read.parquet(f"{data_dir}/flow_messages.parquet").collect()}
    parsed = preparation.parse_flow_messages(spark, data_dir).collect()
    assert len(parsed) == len(raw)
    bad = []
    for r in parsed:
        want = _parse(raw[(r["topic"], r["partition"], r["offset"])])
        got = [r[c] for c in RECORD_FIELDS]
        if not all(_same(x, y) for x, y in zip(want, got)):
            bad.append((raw[(r["topic"], r["partition"], r["offset"])], got, want))
    assert not bad, bad[:3]


def test_published_values_parse_back(spark, data_root):
    from flowlab.functions.records import parse_records
    from flowlab.plans import streams
    data_dir = f"{data_root}/sf0.01"
    published = streams.publish_flows_to_topic(spark, data_dir)
    records = spark.read.parquet(f"{data_dir}/conn_records.parquet").select("flow_id", *RECORD_FIELDS)
    back = parse_records(published, "value",
                         keep=["flow_id"])
    want = {}
    for r in records.collect():
        want.setdefault(r["flow_id"], set()).add(tuple("nan" if isinstance(r[c], float) and math.isnan(r[c])
                                                       else (None if c == "label" and r[c] == "" else r[c])
                                                       for c in RECORD_FIELDS))
    n = 0
    for r in back.collect():
        got = tuple("nan" if isinstance(r[c], float) and math.isnan(r[c]) else r[c] for c in RECORD_FIELDS)
        assert got in want[r["flow_id"]], (r["flow_id"], got)
        n += 1
    assert n == records.count()
