"""Quantiles as of each day against the sorted values, and under deliveries in any order."""
import datetime as dt
from bisect import bisect_left, bisect_right

import numpy as np

from flowlab.functions.timeparts import utc_day
from flowlab.operators import daily_quantiles
from flowlab.plans import streams
from flowlab.plans.preparation import labelled_training_records
from flowlab.schema import WIDE

SHARES = [p / 100 for p in range(1, 100)]


def _within(cuts, values, error=0.001):
    """Whether each cut is a value that holds a rank close enough to the one asked for."""
    values, n = sorted(values), len(values)
    return all(values[bisect_left(values, c)] == c and
               bisect_left(values, c) - 1 <= (s + error) * n and bisect_right(values, c) + 1 >= (s - error) * n
               for c, s in zip(cuts, SHARES, strict=True))


def test_each_day_covers_all_records_so_far(spark, data_root, tmp_path):
    data_dir = f"{data_root}/sf0.01"
    got = {(r["day"], r["column_name"]): r for r in
           streams.feature_quantiles_by_day(spark, data_dir, str(tmp_path / "work")).collect()}
    rows = labelled_training_records(spark, data_dir).select(utc_day("capture_ts").alias("day"), *WIDE).toPandas()
    rows = rows[rows.day.notna()]
    days = sorted(rows.day.unique())
    assert set(got) == {(d, c) for d in days for c in WIDE}
    for (day, column), row in got.items():
        values = rows[rows.day <= day][column].astype(float).tolist()
        assert row["n"] == len(values) and _within(row["cuts"], values)


def test_merged_summaries_keep_their_rank_error(spark):
    values = np.random.default_rng(3).lognormal(5, 3, 300_000)
    values[::3] = 0.0  # one value holds a third of all rows
    values[1] = np.inf
    days = [dt.datetime(2026, 1, 1 + i % 5, 12) for i in range(len(values))]
    import pandas as pd
    records = spark.createDataFrame(pd.DataFrame({"capture_ts": days, "v": values, "part": np.arange(len(values)) % 7}))
    parts = [daily_quantiles.daily_summaries(records.where(f"part = {p}"), ["v"]) for p in (6, 2, 0, 4, 1, 5, 3)]
    delivered = parts[0]
    for more in parts[1:]:
        delivered = delivered.unionByName(more)
    got = {r["day"].day: r for r in daily_quantiles.quantiles_by_day(delivered, SHARES).collect()}
    for day in range(1, 6):
        seen = [v for i, v in enumerate(values) if i % 5 < day]
        assert got[day]["n"] == len(seen) and _within(got[day]["cuts"], seen)


def test_missing_values_and_no_records(spark):
    rows = [(None, 1.0), (dt.datetime(2026, 1, 1), None), (dt.datetime(2026, 1, 1), float("nan")),
            (dt.datetime(2026, 1, 2), 4.0)]
    records = spark.createDataFrame(rows, "capture_ts timestamp, v double")
    got = daily_quantiles.quantiles_by_day(daily_quantiles.daily_summaries(records, ["v"]), [0.5]).collect()
    assert [tuple(r) for r in got] == [(dt.date(2026, 1, 2), "v", 1, [4.0])]
    assert not daily_quantiles.quantiles_by_day(daily_quantiles.daily_summaries(records.limit(0), ["v"]), [0.5]).collect()
