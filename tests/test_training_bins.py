"""Trees get bins for the features that they see, not for the largest vocabulary of the table."""
from pyspark.sql import functions as F

from flowlab.operators import encoding
from flowlab.plans import training
from flowlab.schema import CATEGORICAL, DEFAULT_SPEC, FEATURES


def records(spark, telling):
    """Made-up records of 150 services, in which the features ``telling`` give the label away."""
    attack = F.col("id") % 2
    columns = {c: (attack if c in telling else F.lit(0)).cast("double") for c in FEATURES}
    columns |= {c: F.lit("same") for c in CATEGORICAL} | {"service": F.concat(F.lit("service"), (F.col("id") % 150).cast("string"))}
    return spark.range(600).select(F.col("id").alias("flow_id"), *[v.alias(c) for c, v in columns.items()],
                                   F.when(attack == 1, "attack").otherwise("normal").alias("label"))


def test_services_that_are_not_selected_raise_no_bins(spark):
    numeric = [c for c in FEATURES if c not in CATEGORICAL and c not in DEFAULT_SPEC.wide]
    # services repeat every 150 records, so each is all attack or all normal and ranks with the telling features
    shuffled = records(spark, numeric[:12]).withColumn("service", F.concat(F.lit("service"), F.floor(F.col("flow_id") / 4).cast("string")))
    prepared = training.prepare(shuffled, exact=False)
    assert "service" not in prepared.detector.selected_names and prepared.max_bins == 71
    prepared = training.prepare(records(spark, []), exact=False)
    assert "service" in prepared.detector.selected_names and prepared.max_bins == 151


def test_each_indexer_column_lists_its_own_values(spark):
    features, label = encoding.fit_indexers(records(spark, []))
    assert [len(values) for values in features.labelsArray] == [150 if c == "service" else 1 for c in CATEGORICAL]
    assert set(label.labels) == {"attack", "normal"}
