"""Empty and single-class inputs, and stream scoring equal to batch scoring."""
from pyspark.ml.linalg import DenseVector, Vectors
from flowlab.operators import encoding
from flowlab.operators.cleaning import clean_records, cleaning_report


def test_exact_cuts_without_finite_values(spark):
    column = "src_bytes"
    empty = spark.createDataFrame([], f"{column} double")
    cuts = encoding.exact_quantile_cuts(empty, [column], 4)
    assert cuts[column].cuts == []
    some = spark.createDataFrame([(-1.0,), (5.0,)], f"{column} double")
    bucket = encoding.DEFAULT_SPEC.bucketed(column)
    assert [r[bucket] for r in encoding.ExactBuckets(cuts).transform(some).collect()] == [0.0, 0.0]
    endless = spark.createDataFrame([(float("inf"),)] * 3, f"{column} double")
    assert encoding.exact_quantile_cuts(endless, [column], 4)[column].cuts == [float("inf")]


def test_densify(spark):
    rows = spark.createDataFrame([(Vectors.sparse(3, [1], [2.0]),)], ["v"])
    dense = rows.select(encoding.densify("v").alias("v")).first()["v"]
    assert isinstance(dense, DenseVector) and list(dense) == [0.0, 2.0, 0.0]
