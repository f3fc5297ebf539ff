"""Connected components of a graph held in a DataFrame of links."""
from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlab.llm.stored import stored


def connected_components(links: DataFrame) -> DataFrame:
    """For each linked node (node) the smallest node that it can reach (component).

    ``links`` has two columns of comparable ids.  Every round hangs the larger
    neighbours of each node, then the smaller ones, on the smallest of its
    neighbourhood, until nothing moves.  The number of rounds grows with the
    logarithm of the longest chain, and no node's links are gathered in one place.
    """
    a, b = links.columns
    edges = stored(links.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("node"), F.least(a, b).alias("parent")).distinct(), "links")
    before = None
    while (state := _fingerprint(edges)) != before:
        before = state
        both = edges.union(edges.select("parent", "node"))
        larger = _hang(both).where("other > node").select(F.col("other").alias("node"), "parent")
        down = larger.where("node != parent").distinct()
        smaller = _hang(down)
        edges = stored(smaller.select(F.col("other").alias("node"), "parent")
                       .union(smaller.select("node", "parent"))
                       .where("node != parent").distinct(), "links")
    roots = edges.select(F.col("parent").alias("node")).distinct().withColumn("component", F.col("node"))
    return edges.select("node", F.col("parent").alias("component")).union(roots)


def _hang(edges: DataFrame) -> DataFrame:
    """Each link (node, other) with the smallest node among the node and its others."""
    smallest = edges.groupBy("node").agg(F.min("parent").alias("least"))
    return (edges.withColumnRenamed("parent", "other").join(smallest, "node")
            .select("node", "other", F.least("node", "least").alias("parent")))


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("node", "parent").cast("decimal(38,0)"))).first())
