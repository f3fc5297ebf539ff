"""Label grouping and class weights on small hand-built inputs."""
from pyspark.sql import functions as F

from flowlab.functions import labels as L

CASES = [  # raw label, two-class, three-class, five-class
    ("normal", "normal", "normal", "normal"),
    ("neptune", "attack", "dos", "dos"),
    ("satan", "attack", "probe", "probe"),
    ("rootkit", "attack", "normal", "u2r"),
    ("guess_passwd", "attack", "normal", "r2l"),
    ("unlisted", "attack", "normal", "normal"),
    ("Normal", "attack", "normal", "normal"),
    ("", "attack", "normal", "normal"),
    ("normal.", "normal.", "normal", "normal"),
    (None, None, "normal", "normal"),
]


def test_label_schemes(spark):
    pairs = L.taxonomy_pairs(None)
    df = spark.createDataFrame([(c[0],) for c in CASES], "label string")
    got = df.select("label", L.two_class(F.col("label")).alias("two"),
                    L.three_class(F.col("label"), pairs).alias("three"),
                    L.five_class(F.col("label"), pairs).alias("five")).collect()
    assert [tuple(r) for r in got] == CASES


def test_taxonomy_table_matches_built_in(spark, data_root):
    table = spark.read.parquet(f"{data_root}/sf0.001/attack_types.parquet")
    assert sorted(L.taxonomy_pairs(table)) == sorted(L.taxonomy_pairs(None))
