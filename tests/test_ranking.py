"""Chi-squared tests, selection rules and exact quantile cuts against brute force."""
import math
import random
from collections import Counter

from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from flowlab.operators import chisq, encoding


def test_survival_function_known_values(spark):
    assert abs(chisq.chi2_survival(spark, 3.841458820694124, 1) - 0.05) < 1e-12
    assert abs(chisq.chi2_survival(spark, 10.0, 5) - 0.07523524614651217) < 1e-12
    assert chisq.chi2_survival(spark, 0.0, 3) == 1.0
    assert chisq.chi2_survival(spark, 5.0, 0) == 1.0


def test_top_k_ties_favour_higher_slot(spark):
    tests = spark.createDataFrame([(0, "a", 5.0), (1, "b", 9.0), (2, "c", 5.0), (3, "d", 1.0)],
                                  "feature_index int, feature string, statistic double")
    got = sorted(r["feature_index"] for r in chisq.top_by_statistic(tests, 2).collect())
    assert got == [1, 2]


def test_adaptive_threshold_small_case(spark):
    tests = spark.createDataFrame([(0, "a", 0.0), (1, "b", 0.0025), (2, "c", 0.0029), (3, "d", 0.5)],
                                  "feature_index int, feature string, p_value double")
    rows = chisq.adaptive_fpr_selection(tests).collect()
    assert sorted(r["feature_index"] for r in rows) == [0, 1, 2]
    assert abs(rows[0]["threshold"] - 0.003) < 1e-12


def _brute_chi2(pairs):
    n = len(pairs)
    rows = Counter(v for v, _ in pairs)
    cols = Counter(c for _, c in pairs)
    cells = Counter(pairs)
    stat = 0.0
    for v in rows:
        for c in cols:
            e = rows[v] * cols[c] / n
            stat += (cells.get((v, c), 0) - e) ** 2 / e
    return stat, (len(rows) - 1) * (len(cols) - 1)


def test_chi_square_matches_brute_force(spark):
    rnd = random.Random(7)
    data = []
    for _ in range(400):
        cls = rnd.choice(["x", "y", "z"])
        a = float(rnd.randint(0, 3) + (1 if cls == "x" else 0))
        b = float(rnd.randint(0, 7))
        c = 4.0  # a constant slot
        data.append((Vectors.dense([a, b, c]), cls))
    df = spark.createDataFrame(data, ["v", "cls"])
    got = {r["feature_index"]: r for r in chisq.chi_square_tests(df, "v", "cls", ["a", "b", "c"]).collect()}
    for i in range(3):
        stat, dof = _brute_chi2([(float(x[0][i]), x[1]) for x in data])
        assert abs(got[i]["statistic"] - stat) < 1e-9 * max(1.0, stat)
        assert got[i]["dof"] == dof
        assert abs(got[i]["p_value"] - chisq.chi2_survival(spark, stat, dof)) < 1e-12
    assert got[2]["statistic"] == 0.0 and got[2]["dof"] == 0 and got[2]["p_value"] == 1.0


def _brute_cuts(values, q):
    s = sorted(values)
    n = len(s)
    cuts = []
    for i in range(1, q):
        # smallest v with at least i*n/q values at or below it
        k = math.ceil(i * n / q)
        cuts.append(s[max(k, 1) - 1])
    return sorted(set(cuts))


def test_exact_quantile_cuts_match_brute_force(spark):
    rnd = random.Random(3)
    # made-up column: a hot value, a long tail and a few infinities
    values = [0.0] * 300 + [float(rnd.randint(1, 5000)) for _ in range(700)] + [math.inf] * 3
    df = spark.createDataFrame([(v,) for v in values], "x double")
    for q in (4, 16, 100, 10_000):
        got = encoding.exact_quantile_cuts(df, ["x"], q)["x"]
        assert got.cuts == _brute_cuts(values, q), q
        assert sum(got.bucket_rows()) == len(values)
        bucketed = encoding.ExactBuckets({"x": got}).transform(df)
        for row in bucketed.collect():
            assert row["x_Discretized"] == sum(1 for c in got.cuts if c <= row["x"])


def test_approx_cuts_keep_rank_error(spark, data_root):
    from flowlab.plans.features import approx_quantile_cuts
    from flowlab.plans.preparation import labelled_training_records
    data_dir = f"{data_root}/sf0.01"
    cuts = {r["column_name"]: r["cuts"] for r in approx_quantile_cuts(spark, data_dir).collect()}
    df = labelled_training_records(spark, data_dir)
    for col, c in cuts.items():
        assert c[0] == -math.inf and c[-1] == math.inf and c == sorted(set(c)) and len(c) <= 10_001
        values = sorted(r[0] for r in df.select(F.col(col)).collect())
        n = len(values)
        for cut in c[1:-1]:
            lo = sum(1 for v in values if v < cut)
            hi = sum(1 for v in values if v <= cut)
            # some rank of the cut lies within 0.001 * n of a requested rank i * n / 10000
            assert any(abs(r - i * n / 10_000) <= 0.001 * n + 1
                       for r in (lo + 1, hi) for i in range(max(1, int((r - 0.002 * n) * 10_000 / n)),
                                                            min(9_999, int((r + 0.002 * n) * 10_000 / n) + 1) + 1))


def test_bucket_frame_matches_cut_list(spark):
    rnd = random.Random(11)
    # made-up columns: one with a hot value at the bottom, one spread out
    rows = [(0.0 if i % 3 == 0 else float(rnd.randint(1, 300)), float(rnd.randint(-50, 50))) for i in range(600)]
    df = spark.createDataFrame(rows, "a double, b double")
    for q in (7, 100):
        frame = sorted(tuple(r) for r in encoding.bucket_frame(encoding.exact_cut_rows(df, ["a", "b"], q)).collect())
        listed = sorted(encoding.bucket_table(encoding.exact_quantile_cuts(df, ["a", "b"], q)))
        assert frame == listed
        assert sum(r[4] for r in frame if r[0] == "a") == 600


def test_counts_of_billions_of_rows(spark):
    # counts made up so that the product of two totals doesn't fit a 64-bit integer
    n = 5_000_000_000
    cells = spark.createDataFrame([(0, 1.0, "attack", n // 2), (0, 1.0, "normal", n // 2),
                                   (1, 1.0, "attack", n // 2), (1, 2.0, "normal", n // 2)],
                                  "feature_index int, value double, cls string, o long")
    tests = chisq.tests_of_cells(cells, ["constant", "telling"])
    got = {r["feature"]: (r["statistic"], r["dof"], r["p_value"]) for r in tests.collect()}
    assert got == {"constant": (0.0, 0, 1.0), "telling": (float(n), 1, 0.0)}


def test_thousands_of_classes(spark):
    # made-up labels: every row has a spelling of its own
    df = spark.range(10_000).select(array_to_vector(F.array((F.col("id") % 2).cast("double"))).alias("v"),
                                    F.concat(F.lit("normal"), F.col("id")).alias("cls"))
    test = chisq.chi_square_tests(df, "v", "cls", ["parity"]).first()
    assert abs(test["statistic"] - 10_000) < 1e-6 and test["dof"] == 9_999


def test_statistics_equal_but_for_rounding_favour_the_higher_slot(spark):
    tests = spark.createDataFrame([(0, "a", 0.30000000000000004), (1, "b", 0.3)],
                                  "feature_index int, feature string, statistic double")
    assert chisq.top_by_statistic(tests, 1).first()["feature"] == "b"


def test_cells_are_counted_without_a_row_for_every_slot(spark):
    data = [(Vectors.dense([1.0, -0.0]), "x"), (Vectors.dense([1.0, 0.0]), "x"), (Vectors.dense([2.0, float("nan")]), None),
            (Vectors.sparse(2, [0], [2.0]), None)]
    cells = chisq.contingency_cells(spark.createDataFrame(data * 2, ["v", "cls"]), "v", "cls")
    found = sorted((tuple(map(str, r)) for r in cells.collect()))
    assert found == [("0", "1.0", "x", "4"), ("0", "2.0", "None", "4"), ("1", "0.0", "None", "2"), ("1", "0.0", "x", "4"),
                     ("1", "nan", "None", "2")]
    assert "Generate" not in cells._jdf.queryExecution().toString()
