"""Order-free comparison of result rows, with a tolerance for floating point."""
from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ("conn_records", "flow_messages", "landing_lines", "alert_docs", "attack_types")


def duck_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    if hasattr(v, "as_tuple"):  # decimal
        return float(v)
    return v


def _key(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        if v.is_integer():
            return (2, f"{v:.17g}")
        return (2, f"{v:.8g}")
    if isinstance(v, tuple):
        return (3, tuple(_key(x) for x in v))
    return (4, repr(v))


def close(a, b, rel=1e-6, abs_=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= max(abs_, rel * max(abs(a), abs(b)))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_rows, duck, rel=1e-6):
    """Both sides hold the same multiset of rows (columns in the same order)."""
    left = sorted((tuple(norm(v) for v in r) for r in spark_rows), key=lambda r: tuple(_key(v) for v in r))
    right = sorted((tuple(norm(v) for v in r) for r in duck), key=lambda r: tuple(_key(v) for v in r))
    assert len(left) == len(right), f"{len(left)} rows against {len(right)}"
    for a, b in zip(left, right):
        assert len(a) == len(b) and all(close(x, y, rel) for x, y in zip(a, b)), f"{a}\n!=\n{b}"
