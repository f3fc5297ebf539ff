"""Pearson chi-squared independence tests of features against the class, and selection rules.

The contingency tables are built with one aggregation over the exploded
feature slots; map-side partial aggregation folds each task's rows into
(slot, value, class) counts before anything is shuffled, so hot values cost
nothing extra.  There is no cap on the number of distinct values per feature.
"""
from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlab.sources.tables import stored

# Step added to the p-value threshold, and the margin that makes the final threshold inclusive.
FPR_STEP = 0.001
FPR_MARGIN = 0.000001

# Rows are counted in chunks of this size.
CHUNK_BYTES = 32_000_000


def chi2_survival(spark: SparkSession, statistic: float, dof: int) -> float:
    """Upper-tail probability of the chi-squared distribution; 1 when dof is 0."""
    if statistic is None or dof is None or math.isnan(statistic):
        return float("nan")
    if dof <= 0:
        return 1.0
    gamma = spark.sparkContext._jvm.org.apache.commons.math3.special.Gamma
    return float(gamma.regularizedGammaQ(dof / 2.0, statistic / 2.0))


def contingency_cells(df: DataFrame, vector_col: str, class_col: str) -> DataFrame:
    """(feature_index, value, cls, o): counts of each non-empty cell of every slot's table.

    Each task counts its rows by the chunk, so that only cells are added up, not a row for every slot of every row.
    """
    rows = df.select(vector_to_array(F.col(vector_col)).alias("slots"), F.col(class_col).alias("cls"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _chunks(batches):
            classes = chunk["cls"].combine_chunks().dictionary_encode("encode")
            codes = classes.indices.to_numpy()
            values = chunk["slots"].combine_chunks().flatten().to_numpy().reshape(len(codes), -1)
            by_class = np.argsort(codes, kind="stable")
            for code, of_class in enumerate(np.split(by_class, np.cumsum(np.bincount(codes))[:-1])):
                found = [np.unique(slot, return_counts=True) for slot in values[of_class].T]
                sizes = [len(v) for v, _ in found]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(np.arange(len(found), dtype=np.int32), sizes)),
                     pa.array(np.concatenate([v for v, _ in found])),
                     classes.dictionary.take(pa.array(np.full(sum(sizes), code))),
                     pa.array(np.concatenate([n for _, n in found]))], ["feature_index", "value", "cls", "o"])

    cells = rows.mapInArrow(count, f"feature_index int, value double, cls {rows.schema['cls'].dataType.simpleString()}, o long")
    return cells.groupBy("feature_index", "value", "cls").agg(F.sum("o").alias("o"))


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The batches of a task, put together to tables of at least CHUNK_BYTES, but for the last."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if batch.num_rows:
            held.append(batch)
        if sum(b.nbytes for b in held) >= CHUNK_BYTES:
            yield pa.Table.from_batches(held)
            held = []
    if held:
        yield pa.Table.from_batches(held)


def class_totals(cells: DataFrame, *keys: str, slot: int = 0) -> DataFrame:
    """(keys, cls, class_total, n, classes): rows of each class and of all, and the number of classes.

    Every row fills every slot, so the cells of one slot tell them.
    """
    totals = (cells.filter(F.col("feature_index") == slot)
              .groupBy(*keys, "cls").agg(F.sum("o").cast("double").alias("class_total")))
    together = Window.partitionBy(*keys)
    return totals.withColumn("n", F.sum("class_total").over(together)) \
        .withColumn("classes", F.count(F.lit(1)).over(together))


def statistics_of_cells(cells: DataFrame, totals: DataFrame, *keys: str) -> DataFrame:
    """(keys, feature_index, statistic, dof) of every slot's table, from its non-empty cells and the class totals.

    statistic = sum over all cells (o - e)^2 / e with e = row total * column
    total / n.  An empty cell adds its e, and all e of a table sum to n, so
    only non-empty cells are visited, however many classes there are.
    Everything is multiplied as doubles, since the product of two counts
    outgrows a 64-bit integer at a few billion rows.
    """
    row = Window.partitionBy(*keys, "feature_index", "value")
    of_class = F.struct(*keys, "cls").alias("of_class")  # fields of structs are equal also where both are null
    filled = cells.select(*keys, "feature_index", "value", of_class, F.col("o").cast("double").alias("o"),
                          F.sum("o").over(row).cast("double").alias("row_total"))
    e = F.col("row_total") * F.col("class_total") / F.col("n")
    return (filled.join(totals.select(of_class, "class_total", "n", "classes"), "of_class")
            .withColumn("e", e)
            .groupBy(*keys, "feature_index")
            .agg((F.sum((F.col("o") - F.col("e")) * (F.col("o") - F.col("e")) / F.col("e"))
                  + F.max("n") - F.sum("e")).alias("statistic"),
                 ((F.count_distinct("value") - 1) * (F.max("classes") - 1)).alias("dof"))
            .withColumn("statistic", F.greatest("statistic", F.lit(0.0))))


def chi_square_tests(df: DataFrame, vector_col: str, class_col: str,
                     names: list[str] | tuple[str, ...]) -> DataFrame:
    """One row per slot: feature_index, feature, statistic, dof, p_value.

    dof = (categories - 1) * (classes - 1).
    """
    return tests_of_cells(contingency_cells(df, vector_col, class_col), names)


def tests_of_cells(cells: DataFrame, names: list[str] | tuple[str, ...]) -> DataFrame:
    """The tests for the non-empty cells (feature_index, value, cls, o) of every slot's table."""
    spark = cells.sparkSession
    # The counts are used twice.  Stored, they are made once, and the join doesn't have to infer filters
    # from all the conditions on the records they came from, which takes the planner gigabytes.
    cells = stored(cells, "contingency-cells")
    rows = []
    for r in statistics_of_cells(cells, class_totals(cells)).collect():  # one row per feature slot
        rows.append((int(r["feature_index"]), names[r["feature_index"]], r["statistic"], r["dof"],
                     chi2_survival(spark, r["statistic"], r["dof"])))
    return spark.createDataFrame(
        rows, "feature_index int, feature string, statistic double, dof long, p_value double") \
        .withColumn("dof", F.col("dof").cast("int"))


def strongest_first() -> list:
    """Sort order of tests: largest statistic first, equal ones by the higher slot.

    Sums differ in their last digits with the order of rows, so statistics
    count as equal if their first ten digits are.
    """
    return [F.format_string("%.9e", "statistic").cast("double").desc(), F.col("feature_index").desc()]


def top_by_statistic(tests: DataFrame, k: int = 10) -> DataFrame:
    """The k largest statistics; equal statistics favour the higher slot."""
    return tests.orderBy(*strongest_first()).limit(k)


def ranked(tests: DataFrame) -> DataFrame:
    """Rank 1.. by descending statistic, ties to the higher slot (over the per-slot results)."""
    order = Window.orderBy(*strongest_first())
    return tests.withColumn("rank", F.row_number().over(order).cast("int"))


def adaptive_fpr_threshold(p_values: list[float], step: float = FPR_STEP) -> float:
    """Start at the smallest p-value and add ``step`` until half of the features pass."""
    t = min(p_values)
    half = int(len(p_values) * 0.5)
    while sum(1 for p in p_values if p <= t) < half:
        t += step
    return t


def adaptive_fpr_selection(tests: DataFrame, step: float = FPR_STEP,
                           margin: float = FPR_MARGIN) -> DataFrame:
    """Features whose p-value lies below the adaptive threshold plus a small margin.

    The stepping rule is sequential over one p-value per feature, so the
    per-feature rows (bounded by the feature count) are brought to the driver
    once and the selection is built from them.
    """
    rows = tests.select("feature_index", "feature", "p_value").collect()
    t = adaptive_fpr_threshold([float(r["p_value"]) for r in rows], step)
    chosen = [(int(r["feature_index"]), r["feature"], float(r["p_value"]), t)
              for r in rows if r["p_value"] < t + margin]
    return tests.sparkSession.createDataFrame(
        chosen, "feature_index int, feature string, p_value double, threshold double")
