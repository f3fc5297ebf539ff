"""Record text parsing and formatting."""
import math

from pyspark.sql import functions as F

from flowlab.functions.records import format_record, parse_messages, parse_records, strip_carriage_return
from flowlab.schema import RECORD_FIELDS

VALID = ("0,tcp,http,SF,215,45076,0,0,0,0,0,1,0,0,0,0,0,0,0,0,0,0,1,1,0,0,0,0,1,0,0,0,0,0,0,0,0,0,0,0,0,"
         "normal,21")


def _parse(spark, lines):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i int, line string")
    return {r["i"]: r for r in parse_records(df, "line", keep=["i"]).collect()}


def test_valid_line_parses_every_field(spark):
    r = _parse(spark, [VALID])[0]
    assert r["duration"] == 0.0 and r["protocol_type"] == "tcp" and r["dst_bytes"] == 45076.0
    assert r["label"] == "normal" and r["score"] == 21.0


def test_number_rules(spark):
    # each line changes one field of a valid record; the changes are made up for the test
    cases = {
        "NaN": lambda v: math.isnan(v), "Inf": lambda v: v == math.inf, "-Inf": lambda v: v == -math.inf,
        " 12 ": lambda v: v == 12.0, "1.5e3": lambda v: v == 1500.0, "+.5": lambda v: v == 0.5,
        "nan": lambda v: v is None, "inf": lambda v: v is None, "n/a": lambda v: v is None,
        "": lambda v: v is None, "1_000": lambda v: v is None, "0x10": lambda v: v is None,
        "1.5d": lambda v: v is None, "Infinity": lambda v: v is None,
        "\t7.\x0b": lambda v: v == 7.0, "-2E-1": lambda v: v == -0.2, "1 2": lambda v: v is None,
        "1.2.3": lambda v: v is None, "e5": lambda v: v is None, "-": lambda v: v is None,
        "7\x01": lambda v: v is None, " ": lambda v: v is None,
    }
    lines = []
    for text in cases:
        fields = VALID.split(",")
        fields[4] = text
        lines.append(",".join(fields))
    parsed = _parse(spark, lines)
    for i, (text, ok) in enumerate(cases.items()):
        assert ok(parsed[i]["src_bytes"]), (text, parsed[i]["src_bytes"])


def test_text_fields_quotes_short_and_long_lines(spark):
    quoted = VALID.replace(",http,", ',"ht,tp",')
    padded = VALID.replace(",http,", ", http ,")
    short = ",".join(VALID.split(",")[:10])
    extra = VALID + ",x,y"
    empty_cat = VALID.replace(",http,", ",,")
    crlf = VALID + "\r"
    p = _parse(spark, [quoted, padded, short, extra, empty_cat, crlf, "", "duration,protocol_type"])
    assert p[0]["service"] == "ht,tp"
    assert p[1]["service"] == " http "
    assert p[2]["hot"] == 0.0 and p[2]["num_failed_logins"] is None and p[2]["label"] is None
    assert p[3]["score"] == 21.0
    assert p[4]["service"] is None
    assert p[5]["score"] == 21.0
    assert all(p[6][c] is None for c in RECORD_FIELDS)
    assert p[7]["protocol_type"] == "protocol_type" and p[7]["duration"] is None


def test_carriage_return_stays_in_a_text_field(spark):
    cut = ",".join(VALID.split(",")[:3]) + "\r"
    assert _parse(spark, [cut])[0]["service"] == "http\r"


def test_messages_decode_invalid_utf8(spark):
    # deliberately corrupted bytes, made up for the test
    value = bytearray(VALID.replace("http", "ht\xff").encode("latin-1"))
    df = spark.createDataFrame([("t", 0, 0, value), ("t", 0, 1, None)],
                               "topic string, partition int, offset long, value binary")
    rows = {r["offset"]: r for r in parse_messages(df).collect()}
    assert rows[0]["service"] == "ht�"
    assert all(rows[1][c] is None for c in RECORD_FIELDS)


def test_format_then_parse_round_trip(spark, data_root):
    odd = spark.read.parquet(f"{data_root}/odd/conn_records.parquet")
    extra = spark.createDataFrame(
        [(1, "t,cp", 'se"rv', " SF ", float("nan"), float("inf"), None, "")],
        "flow_id long, protocol_type string, service string, flag string, src_bytes double, "
        "dst_bytes double, duration double, label string")
    for c in RECORD_FIELDS:
        if c not in extra.columns:
            extra = extra.withColumn(c, F.lit(0.0))
    table = odd.select("flow_id", *RECORD_FIELDS).unionByName(extra.select("flow_id", *RECORD_FIELDS))
    lines = table.select("flow_id", *RECORD_FIELDS, format_record().alias("line"))
    back = parse_records(lines, "line", keep=["flow_id"]).collect()
    original = {r["flow_id"]: r for r in table.collect()}
    for r in back:
        o = original[r["flow_id"]]
        for c in RECORD_FIELDS:
            a, b = o[c], r[c]
            if c in ("label", "protocol_type", "service", "flag") and a == "":
                a = None
            if isinstance(a, float) and math.isnan(a):
                assert isinstance(b, float) and math.isnan(b)
            else:
                assert a == b, (c, a, b)


def test_strip_one_carriage_return(spark):
    df = spark.createDataFrame([("a\r",), ("a\r\r",), ("a",), ("",)], "line string")
    got = [r[0] for r in df.select(strip_carriage_return(F.col("line"))).collect()]
    assert got == ["a", "a\r", "a", ""]


def test_long_messages_and_doubled_quotes(spark):
    # made-up messages with far more fields than a record has
    lines = spark.createDataFrame([("1,tcp,http" + "," * 25_000,), ('1,"t""cp","a,b"' + "," * 25_000,), ('1,"t""cp","a,b",x',)],
                                  "line string")
    rows = parse_records(lines, "line").select("duration", "protocol_type", "service", "flag").collect()
    assert [tuple(r) for r in rows] == [(1.0, "tcp", "http", None), (1.0, 't"cp', "a,b", None), (1.0, 't"cp', "a,b", "x")]
