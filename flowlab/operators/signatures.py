"""Attack signatures: the shortest combinations of connection traits that almost only attacks show.

Flows are first counted by their whole set of traits, so everything after that
works on distinct trait sets.  Signatures grow by one trait at a time, and only
those grow on that enough attacks show and that normal traffic shows as well.
"""
from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlab.schema import CATEGORICAL, FEATURES

# Features a firewall or alert rule can test on a single connection.
TRAIT_FEATURES = FEATURES[:FEATURES.index("is_guest_login") + 1]
# Percentage of all attacks that a signature must match, and of its matches that must be attacks.
LEAST_SHARE = 1
LEAST_PRECISION = 95


def traits(features: tuple[str, ...] = TRAIT_FEATURES) -> Column:
    """A flow's traits in code-point order: NAME=VALUE for text features, NAME>0 for numbers above 0."""
    each = [F.concat(F.lit(f"{c}="), F.col(c)) if c in CATEGORICAL else F.when(F.col(c) > 0, F.lit(f"{c}>0"))
            for c in features]
    return F.array_sort(F.array_compact(F.array(*each)))


def attack_signatures(flows: DataFrame, folder: str, least_share: int = LEAST_SHARE,
                      least_precision: int = LEAST_PRECISION) -> DataFrame:
    """(traits, flows, attacks, precision) of every signature none of whose parts is one.

    ``flows`` has the columns traits (sorted array) and is_attack (boolean);
    ``folder`` takes the intermediate tables.  Without attacks there are none.
    """
    spark = flows.sparkSession
    (flows.groupBy("traits").agg(F.count(F.lit(1)).alias("flows"), F.count_if("is_attack").alias("attacks"))
     .write.parquet(f"{folder}/trait_sets"))
    trait_sets = spark.read.parquet(f"{folder}/trait_sets")
    all_attacks = trait_sets.agg(F.sum("attacks")).first()[0] or 0
    enough = (F.col("attacks") > 0) & (F.col("attacks") * 100 >= all_attacks * least_share)
    precise = F.col("attacks") * 100 >= F.col("flows") * least_precision

    grown = trait_sets.select("*", F.explode("traits").alias("trait")).withColumn("signature", F.array("trait"))
    open_sets = None
    for size in range(1, len(TRAIT_FEATURES) + 1):
        counted = (grown.groupBy("signature").agg(F.sum("flows").alias("flows"), F.sum("attacks").alias("attacks"))
                   .filter(enough).withColumn("found", precise))
        if open_sets is not None:
            # a set with a part that is a signature, or has one in it, is no shortest one
            parts = counted.select("signature", F.explode(F.transform(
                "signature", lambda t: F.array_except("signature", F.array(t)))).alias("part"))
            closed = parts.join(open_sets.withColumnRenamed("signature", "part"), "part", "left_anti")
            counted = counted.join(closed.select("signature"), "signature", "left_anti")
        counted.write.parquet(f"{folder}/signatures/size={size}")
        open_sets = (spark.read.parquet(f"{folder}/signatures/size={size}")
                     .filter(~F.col("found")).select("signature"))
        if open_sets.isEmpty():
            break
        # every set is reached once, by adding traits in order
        later = F.filter("traits", lambda t: t > F.element_at("signature", -1))
        (grown.join(open_sets, "signature", "left_semi")
         .select("traits", "flows", "attacks", "signature", F.explode(later).alias("trait"))
         .withColumn("signature", F.concat("signature", F.array("trait")))
         .write.parquet(f"{folder}/grown/size={size + 1}"))
        grown = spark.read.parquet(f"{folder}/grown/size={size + 1}")
    return (spark.read.parquet(f"{folder}/signatures").filter("found")
            .select(F.col("signature").alias("traits"), "flows", "attacks",
                    (F.col("attacks") / F.col("flows")).alias("precision")))
