"""Encoding for ranking and models: category indices, quantile buckets, feature vectors.

Fitted steps are stock ``pyspark.ml`` stages, so every fitted model saves and
loads with ML persistence and scores batch tables and streams alike.
"""
from __future__ import annotations

import sys
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.feature import (Bucketizer, OneHotEncoder, QuantileDiscretizer, StringIndexer,
                                StringIndexerModel, VectorAssembler)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowlab.schema import DEFAULT_SPEC, FeatureSpec

# Bucket count the ranking step asks for, and the quantile sketch's rank error.
RANKING_BUCKETS = 10_000
RANKING_RELATIVE_ERROR = 0.001

# The exact quantile computation is spread over tasks in value ranges of about so many rows.
ROWS_PER_RANGE = 10_000_000

# One-hot arrays of a column are sent to every executor if all of them together take no more than this.
BROADCAST_BYTES = 32 << 20


def stack_columns(df: DataFrame, columns: list[str] | tuple[str, ...], value_type: str = "string",
                  name_col: str = "column_name", value_col: str = "value",
                  carry: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Long form: one row per (input row, column) with the column's name and value."""
    items = F.array(*[F.struct(F.lit(c).alias(name_col), F.col(c).cast(value_type).alias(value_col))
                      for c in columns])
    return df.select(*carry, F.inline(items))


# --- category indices -------------------------------------------------------------------------

def category_index(df: DataFrame, columns: list[str] | tuple[str, ...]) -> DataFrame:
    """Index the values of each column by descending frequency, ties by ascending value.

    Output: column_name, value, rows, index.  One aggregation over the rows;
    the ranking window then runs over the (small) per-value counts.
    """
    counts = (stack_columns(df, columns)
              .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows")))
    order = Window.partitionBy("column_name").orderBy(F.col("rows").desc(), F.col("value").asc())
    return counts.withColumn("index", (F.row_number().over(order) - 1).cast("int"))


def fit_category_indexer(df: DataFrame, columns: list[str] | tuple[str, ...],
                         spec: FeatureSpec = DEFAULT_SPEC,
                         handle_invalid: str = "keep") -> StringIndexerModel:
    """Frequency-ordered indexer for the text features.

    ``keep`` gives a value unseen in training the index equal to the vocabulary
    size, so one odd value in a stream cannot stop scoring.
    """
    return StringIndexer(inputCols=list(columns), outputCols=[spec.indexed(c) for c in columns],
                         stringOrderType="frequencyDesc", handleInvalid=handle_invalid).fit(df)


def fit_label_indexer(df: DataFrame, label_col: str = "label",
                      output_col: str = "label_Indexed") -> StringIndexerModel:
    """Index the class label on its own (most frequent class first)."""
    return StringIndexer(inputCol=label_col, outputCol=output_col,
                         stringOrderType="frequencyDesc", handleInvalid="error").fit(df)


def fit_indexers(df: DataFrame, spec: FeatureSpec = DEFAULT_SPEC, label_col: str = "label",
                 handle_invalid: str = "keep") -> tuple[StringIndexerModel, StringIndexerModel]:
    """Feature and label indexers, each with the values of its own column only.

    The feature indexer keeps unseen values (index = vocabulary size); the
    label indexer refuses them, so the class list never grows a slot.  Trees
    keep a bin for every value that an indexer lists.
    """
    return fit_category_indexer(df, spec.categorical, spec, handle_invalid), fit_label_indexer(df, label_col)


def largest_vocabulary(indexer: StringIndexerModel, outputs: list[str] | None = None) -> int:
    """Most values that one of the indexer's columns has, or one of those among ``outputs``."""
    return max((len(v) for c, v in zip(indexer.getOutputCols(), indexer.labelsArray, strict=True)
                if outputs is None or c in outputs), default=0)


def one_hot_arrays(df: DataFrame, indexer: StringIndexerModel, columns: list[str] | tuple[str, ...],
                   spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """One-hot vectors (k slots for k training values) as ``<col>_Encoded`` double arrays.

    The array of each value is made once and joined to the rows by the value's
    index, since making it anew for every row costs more than
    copying it.
    """
    out = indexer.transform(df)
    encoders = [OneHotEncoder(inputCols=[spec.indexed(c)], outputCols=[f"{c}_Encoded__v"],
                              dropLast=False, handleInvalid="error").fit(out) for c in columns]
    # the longest arrays first: if their join moves rows, these don't carry other arrays yet
    for size, c, encoder in sorted(((e.categorySizes[0], c, e) for c, e in zip(columns, encoders)),
                                   key=lambda column: -column[0]):
        values = df.sparkSession.range(size).select(F.col("id").cast("double").alias(spec.indexed(c)))
        arrays = encoder.transform(values).select(spec.indexed(c), vector_to_array(f"{c}_Encoded__v").alias(f"{c}_Encoded"))
        # the planner can't tell how long the arrays are
        fits = 8 * size * size <= BROADCAST_BYTES
        out = out.join(arrays.hint("broadcast" if fits else "shuffle_hash"), spec.indexed(c))
    return out


# --- quantile buckets -------------------------------------------------------------------------

@dataclass(frozen=True)
class QuantileCuts:
    """Interior cut points of one column, with the rows strictly below each cut."""

    column: str
    cuts: list[float]
    rows_below: list[int]
    total: int

    @property
    def splits(self) -> list[float]:
        return [float("-inf")] + self.cuts + [float("inf")]

    def bucket_rows(self) -> list[int]:
        edges = [0] + self.rows_below + [self.total]
        return [edges[i + 1] - edges[i] for i in range(len(edges) - 1)]


def approx_quantile_bucketizer(df: DataFrame, columns: list[str] | tuple[str, ...],
                               spec: FeatureSpec = DEFAULT_SPEC,
                               num_buckets: int = RANKING_BUCKETS,
                               relative_error: float = RANKING_RELATIVE_ERROR) -> Bucketizer:
    """Quantile buckets from the sketch (one pass, rank error ``relative_error``)."""
    return QuantileDiscretizer(inputCols=list(columns), outputCols=[spec.bucketed(c) for c in columns],
                               numBuckets=num_buckets, relativeError=relative_error,
                               handleInvalid="keep").fit(df)


def range_splits(df: DataFrame, columns: list[str], rows: int) -> list[list[float]]:
    """Per column, splits into value ranges of about ROWS_PER_RANGE of its ``rows`` values each, from a sketch."""
    ranges = rows // ROWS_PER_RANGE + 2
    sketch = df.approxQuantile(columns, [i / ranges for i in range(1, ranges)], 0.5 / ranges)
    # a column for which the sketch has no finite value is parted at zero
    return [[float("-inf")] + (sorted(set(s) - {float("-inf"), float("inf")}) or [0.0]) + [float("inf")]
            for s in sketch]


def running_rows(counts: DataFrame, *keys: str) -> DataFrame:
    """Counts (keys, coarse, v, cnt, ...) with ``cum``, the rows up to and at v, and ``n``, all rows of the keys.

    Each value range ``coarse`` is summed by a task of its own, and starts from
    the total of the ranges below it.
    """
    per_range = counts.groupBy(*keys, "coarse").agg(F.sum("cnt").alias("range_rows"))
    upto = Window.partitionBy(*keys).orderBy("coarse") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offsets = per_range.select(
        *keys, "coarse",
        (F.sum("range_rows").over(upto) - F.col("range_rows")).alias("base"),
        F.sum("range_rows").over(Window.partitionBy(*keys)).alias("n"))
    within = Window.partitionBy(*keys, "coarse").orderBy("v") \
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    # the join needs the same partitioning as the window after it
    return (counts.join(offsets, [*keys, "coarse"])
            .withColumn("cum", F.col("base") + F.sum("cnt").over(within)).drop("base"))


def exact_cut_rows(df: DataFrame, columns: list[str] | tuple[str, ...],
                   num_buckets: int = RANKING_BUCKETS) -> DataFrame:
    """Exact quantile cuts as a DataFrame: column_name, v (the cut), prev (rows below it), n.

    q_i is the smallest value with at least i*N/num_buckets rows at or below
    it.  The running row count over the sorted distinct values is computed in
    coarse value ranges (from a quantile sketch), each range in its own task,
    and the ranges' totals are offset through a small table of range sums, so
    no single task sees a whole column.
    """
    columns = list(columns)
    q = int(num_buckets)
    coarse_splits = range_splits(df, columns, df.count())
    coarse_cols = [f"{c}__range" for c in columns]
    ranged = Bucketizer(splitsArray=coarse_splits, inputCols=columns, outputCols=coarse_cols,
                        handleInvalid="keep").transform(df.select(*columns))
    items = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(rc).cast("int").alias("coarse"),
                               F.col(c).cast("double").alias("v")) for c, rc in zip(columns, coarse_cols)])
    counts = (ranged.select(F.inline(items))
              .groupBy("column_name", "coarse", "v").agg(F.count(F.lit(1)).alias("cnt")))
    cum = running_rows(counts, "column_name").withColumn("prev", F.col("cum") - F.col("cnt"))
    # q_i lands on v when prev * q < i * n <= cum * q, for some i in 1..q-1 (integer arithmetic)
    i_lo = F.expr(f"(prev * {q}) div n + 1")
    i_hi = F.expr(f"(cum * {q}) div n")
    return cum.filter(i_lo <= F.least(i_hi, F.lit(q - 1))).select("column_name", "v", "prev", "n")


def exact_quantile_cuts(df: DataFrame, columns: list[str] | tuple[str, ...],
                        num_buckets: int = RANKING_BUCKETS) -> dict[str, QuantileCuts]:
    """Exact quantile cuts per column, brought to the driver (at most num_buckets - 1 per column)."""
    rows = exact_cut_rows(df, columns, num_buckets).collect()
    # every column with rows has at least one cut, and each cut row carries its column's total
    totals = {r["column_name"]: int(r["n"]) for r in rows}
    out = {}
    for c in columns:
        mine = sorted((float(r["v"]), int(r["prev"])) for r in rows if r["column_name"] == c)
        out[c] = QuantileCuts(c, [v for v, _ in mine], [p for _, p in mine], totals.get(c, 0))
    return out


def bucket_frame(cut_rows: DataFrame) -> DataFrame:
    """column_name, bucket, lower, upper, rows for every bucket of the cut table, empty ones included.

    Bucket b is [cut_b, cut_b+1); bucket 0 starts at -Infinity and the last
    ends at +Infinity.  Row counts are differences of the rows below each cut.
    The first cut of a column also emits bucket 0, so the cut table is read once.
    """
    by_value = Window.partitionBy("column_name").orderBy("v")
    ranked = cut_rows.select(
        "column_name", "v", "prev", F.row_number().over(by_value).alias("b"),
        F.coalesce(F.lead("v").over(by_value), F.lit(float("inf"))).alias("next_v"),
        F.coalesce(F.lead("prev").over(by_value), F.col("n")).alias("next_prev"))
    this = F.struct(F.col("b").cast("int").alias("bucket"), F.col("v").alias("lower"),
                    F.col("next_v").alias("upper"), (F.col("next_prev") - F.col("prev")).cast("long").alias("rows"))
    below = F.struct(F.lit(0).alias("bucket"), F.lit(float("-inf")).alias("lower"), F.col("v").alias("upper"),
                     F.col("prev").cast("long").alias("rows"))
    items = F.when(F.col("b") == 1, F.array(below, this)).otherwise(F.array(this))
    return ranked.select("column_name", F.inline(items))


class ExactBuckets:
    """Applies exact cuts: a value's bucket is the number of interior cuts at or below it."""

    def __init__(self, cuts: dict[str, QuantileCuts], spec: FeatureSpec = DEFAULT_SPEC):
        self.cuts = cuts
        self.spec = spec

    def transform(self, df: DataFrame) -> DataFrame:
        cols = list(self.cuts)
        splits, low_shift, high_fix, parted = [], {}, {}, {}
        for c in cols:
            interior = self.cuts[c].cuts
            finite = [x for x in interior if x not in (float("inf"), float("-inf"))]
            # Bucketizer wants a cut; where there is none, both sides of zero are one bucket
            splits.append([float("-inf")] + (finite or [0.0]) + [float("inf")])
            parted[c] = 1.0 if finite else 0.0
            low_shift[c] = 1 if float("-inf") in interior else 0
            high_fix[c] = 1 if float("inf") in interior else 0
        tmp = [f"{c}__b" for c in cols]
        out = Bucketizer(splitsArray=splits, inputCols=cols, outputCols=tmp,
                         handleInvalid="keep").transform(df)
        for c, t in zip(cols, tmp):
            b = F.col(t) * F.lit(parted[c]) + F.lit(float(low_shift[c]))
            if high_fix[c]:
                b = b + F.when(F.col(c) == F.lit(float("inf")), F.lit(1.0)).otherwise(F.lit(0.0))
            out = out.withColumn(self.spec.bucketed(c), b).drop(t)
        return out


def bucket_table(cuts: dict[str, QuantileCuts]) -> list[tuple]:
    """(column_name, bucket, lower, upper, rows) for every bucket, empty ones included."""
    out = []
    for c, qc in cuts.items():
        splits = qc.splits
        for b, n in enumerate(qc.bucket_rows()):
            out.append((c, b, splits[b], splits[b + 1], n))
    return out


# --- vectors ----------------------------------------------------------------------------------

def selection_assembler(spec: FeatureSpec = DEFAULT_SPEC,
                        output_col: str = "featuresForSelection") -> VectorAssembler:
    """41 slots: buckets for wide columns, indices for categories, raw values for the rest."""
    return VectorAssembler(inputCols=spec.selection_inputs, outputCol=output_col, handleInvalid="keep")


def model_assembler(spec: FeatureSpec = DEFAULT_SPEC, output_col: str = "features") -> VectorAssembler:
    """41 slots: indices for categories, raw unscaled values for everything else."""
    return VectorAssembler(inputCols=spec.model_inputs, outputCol=output_col, handleInvalid="keep")


def held_finite(df: DataFrame, columns: list[str] | tuple[str, ...]) -> DataFrame:
    """Rows for a tree learner: infinities in these columns are held at the largest finite double.

    Tree learners refuse infinite values; holding them at the extremes keeps
    every value's order, so splits separate the same rows.  Fitted trees only
    compare, and take infinite values as they are.
    """
    big = F.lit(sys.float_info.max)
    return df.withColumns({c: F.least(F.greatest(F.col(c), -big), big) for c in columns})


def feature_model(indexer: StringIndexerModel, spec: FeatureSpec = DEFAULT_SPEC,
                  output_col: str = "features") -> PipelineModel:
    """The encoding model: category indexer, then the model-vector assembler."""
    return PipelineModel(stages=[indexer, model_assembler(spec, output_col)])


def densify(vector_col: str):
    """Any vector (sparse or dense) as a dense vector column."""
    return array_to_vector(vector_to_array(F.col(vector_col), "float64"))
