"""The ranking by day against a full ranking of the records up to each day, and under deliveries in any order."""
import datetime as dt

from pyspark.sql import functions as F

from flowlab.functions.timeparts import utc_day
from flowlab.operators import chisq, daily_ranking
from flowlab.plans import features, streams
from flowlab.plans.preparation import labelled_training_records


def _rows(df):
    return {(r["day"], r["feature_index"]): (r["feature"], float(f"{r['statistic']:.8e}"), r["entered"])
            for r in df.collect()}


def test_each_day_equals_a_full_ranking_of_the_records_so_far(spark, data_root, tmp_path):
    data_dir = f"{data_root}/sf0.001"
    got = _rows(streams.feature_ranking_by_day(spark, data_dir, str(tmp_path / "work")))
    clean = labelled_training_records(spark, data_dir).withColumn("day", utc_day(F.col("capture_ts"))).cache()
    days = sorted(r[0] for r in clean.select("day").distinct().collect())
    assert sorted({d for d, _ in got}) == days and len(got) == 10 * len(days)
    before = None
    for day in (days[0], days[1], days[-1]):
        top = chisq.top_by_statistic(features.rank_features(clean.filter(F.col("day") <= day)).tests).collect()
        assert {r["feature_index"]: float(f"{r['statistic']:.8e}") for r in top} == \
            {i: row[1] for (d, i), row in got.items() if d == day}
    for day in days:
        chosen = {i for d, i in got if d == day}
        assert {i: got[day, i][2] for i in chosen} == {i: None if before is None else i not in before for i in chosen}
        before = chosen
    again = _rows(streams.feature_ranking_by_day(spark, data_dir, str(tmp_path / "work")))
    assert again == got  # a restart counts no record twice


def test_late_deliveries_correct_their_day(spark, data_root):
    clean = labelled_training_records(spark, f"{data_root}/sf0.001")
    whole = daily_ranking.daily_counts(clean)
    parts = [daily_ranking.daily_counts(clean.filter(F.col("flow_id") % 3 == i)) for i in (2, 0, 1)]
    delivered = parts[0].unionByName(parts[1]).unionByName(parts[2])
    expected = _rows(daily_ranking.ranking_by_day(whole, 10))
    assert _rows(daily_ranking.ranking_by_day(delivered, 10)) == expected
    since = dt.date(2026, 11, 5)
    assert _rows(daily_ranking.ranking_by_day(delivered, 10, since)) == \
        {k: v for k, v in expected.items() if k[0] >= since}


def test_no_records(spark, data_root):
    clean = labelled_training_records(spark, f"{data_root}/sf0.001").limit(0)
    assert daily_ranking.ranking_by_day(daily_ranking.daily_counts(clean), 10).collect() == []
