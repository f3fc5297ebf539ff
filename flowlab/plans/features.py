"""Feature encoding and ranking over clean training records.

Ranking uses the 41-slot selection vector (quantile buckets for the three
wide-range columns, frequency indices for the text columns, raw values for
the rest) and Pearson's chi-squared statistic against the class.  Models use
the raw 41-slot vector cut down to the selected slots.
"""
from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.feature import StringIndexerModel, VectorSlicer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlab.functions import labels as L
from flowlab.functions.records import parse_messages
from flowlab.operators import chisq, encoding
from flowlab.operators.cleaning import clean_records
from flowlab.plans.preparation import labelled_training_records
from flowlab.schema import CATEGORICAL, DEFAULT_SPEC, FEATURES, WIDE, FeatureSpec
from flowlab.sources import tables
from flowlab.session import work_path

# Number of features the training job keeps.
SELECTED_FEATURES = 10


@dataclass
class Ranking:
    """Everything the ranking step produced for one training table."""

    indexer: StringIndexerModel
    vectors: DataFrame          # input rows with featuresForSelection and features
    tests: DataFrame            # one row per slot
    selected: list[int]         # ascending slot indices
    cuts: dict | None = None
    label_indexer: StringIndexerModel | None = None


def selection_vectors_frame(df: DataFrame, indexer: StringIndexerModel, exact: bool = True,
                            spec: FeatureSpec = DEFAULT_SPEC,
                            num_buckets: int = encoding.RANKING_BUCKETS,
                            relative_error: float = encoding.RANKING_RELATIVE_ERROR):
    """Add ``featuresForSelection`` (buckets, indices, raw values) to clean rows."""
    indexed = indexer.transform(df)
    if exact:
        cuts = encoding.exact_quantile_cuts(df, spec.wide, num_buckets)
        bucketed = encoding.ExactBuckets(cuts, spec).transform(indexed)
    else:
        cuts = None
        bucketed = encoding.approx_quantile_bucketizer(df, spec.wide, spec, num_buckets,
                                                       relative_error).transform(indexed)
    return encoding.selection_assembler(spec).transform(bucketed), cuts


def rank_features(df: DataFrame, class_col: str = "label", exact: bool = True,
                  k: int = SELECTED_FEATURES, spec: FeatureSpec = DEFAULT_SPEC,
                  relative_error: float = encoding.RANKING_RELATIVE_ERROR) -> Ranking:
    """Index, bucket, assemble and test every slot; keep the k largest statistics."""
    indexer, label_indexer = encoding.fit_indexers(df, spec, class_col)
    vectors, cuts = selection_vectors_frame(df, indexer, exact, spec, relative_error=relative_error)
    tests = chisq.chi_square_tests(vectors, "featuresForSelection", class_col, list(spec.features))
    top = chisq.top_by_statistic(tests, k).select("feature_index").collect()
    selected = sorted(int(r["feature_index"]) for r in top)
    return Ranking(indexer, vectors, tests, selected, cuts, label_indexer)


def adaptive_selector(selection: DataFrame, input_col: str = "featuresForSelection",
                      output_col: str = "selectedFeatures") -> VectorSlicer:
    """Slicer that keeps the adaptively selected slots of the bucketed ranking vector.

    ``selection`` is the (per-feature, small) result of the adaptive p-value rule.
    """
    indices = sorted(int(r["feature_index"]) for r in selection.select("feature_index").collect())
    return VectorSlicer(inputCol=input_col, outputCol=output_col, indices=indices)


def selector(indices: list[int], input_col: str = "features",
             output_col: str = "selectedFeatures") -> VectorSlicer:
    """Cut the raw model vector down to the chosen slots (ascending order)."""
    return VectorSlicer(inputCol=input_col, outputCol=output_col, indices=sorted(indices))


# --- queries ----------------------------------------------------------------------------------

def category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency indices of protocol_type, service, flag and the two-class label."""
    df = labelled_training_records(spark, data_dir)
    return encoding.category_index(df, list(CATEGORICAL) + ["label"])


def one_hot_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot arrays of protocol_type, service and flag over the training vocabularies."""
    df = labelled_training_records(spark, data_dir)
    indexer = encoding.fit_category_indexer(df, CATEGORICAL, handle_invalid="error")
    out = encoding.one_hot_arrays(df, indexer, CATEGORICAL)
    return out.select("flow_id", *[f"{c}_Encoded" for c in CATEGORICAL])


def approx_quantile_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based cut points (10,000 buckets requested) of the wide-range columns."""
    df = labelled_training_records(spark, data_dir)
    bucketizer = encoding.approx_quantile_bucketizer(df, WIDE)
    rows = [(c, [float(x) for x in s]) for c, s in zip(WIDE, bucketizer.getSplitsArray())]
    return spark.createDataFrame(rows, "column_name string, cuts array<double>")


def exact_quantile_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact quantile buckets (10,000 requested) of the wide-range columns with row counts."""
    df = labelled_training_records(spark, data_dir)
    return encoding.bucket_frame(encoding.exact_cut_rows(df, WIDE))


def selection_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 41-slot ranking vector of each clean row."""
    df = labelled_training_records(spark, data_dir)
    indexer = encoding.fit_category_indexer(df, CATEGORICAL)
    vectors, _ = selection_vectors_frame(df, indexer)
    return vectors.select("flow_id", vector_to_array("featuresForSelection").alias("featuresForSelection"))


def model_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 41-slot raw model vector of each clean row."""
    df = labelled_training_records(spark, data_dir)
    model = encoding.feature_model(encoding.fit_category_indexer(df, CATEGORICAL))
    return model.transform(df).select("flow_id", vector_to_array("features").alias("features"))


def fit_feature_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the encoding on training records, save and reload it, and apply it to the stream's records."""
    from pyspark.ml import PipelineModel
    train = labelled_training_records(spark, data_dir)
    model = encoding.feature_model(encoding.fit_category_indexer(train, CATEGORICAL))
    path = work_path(spark, "feature-model")
    model.write().overwrite().save(path)
    reloaded = PipelineModel.load(path)
    msgs = parse_messages(tables.flow_messages(spark, data_dir))
    clean = clean_records(msgs)
    return reloaded.transform(clean).select("topic", "partition", "offset",
                                            vector_to_array("features").alias("features"))


def chi_square_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chi-squared test of each ranking slot against the two-class label."""
    df = labelled_training_records(spark, data_dir)
    indexer = encoding.fit_category_indexer(df, CATEGORICAL)
    vectors, _ = selection_vectors_frame(df, indexer)
    return chisq.chi_square_tests(vectors, "featuresForSelection", "label", list(FEATURES))


def top_chi_square_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten slots with the largest chi-squared statistic."""
    return chisq.top_by_statistic(chi_square_tests(spark, data_dir), SELECTED_FEATURES) \
        .select("feature_index", "feature", "statistic", "dof")


def selected_feature_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each clean row's raw model vector cut to the ten top-ranked slots."""
    df = labelled_training_records(spark, data_dir)
    ranking = rank_features(df)
    model = encoding.feature_model(ranking.indexer)
    sliced = selector(ranking.selected).transform(model.transform(df))
    return sliced.select("flow_id", vector_to_array("selectedFeatures").alias("selectedFeatures"))


def adaptive_fpr_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slots passing the adaptive p-value threshold."""
    return chisq.adaptive_fpr_selection(chi_square_tests(spark, data_dir))


def three_class_chi_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chi-squared ranking of every slot against normal / dos / probe."""
    pairs = L.taxonomy_pairs(tables.attack_types(spark, data_dir))
    df = clean_records(tables.conn_records(spark, data_dir))
    df = df.withColumn("label", L.three_class(F.col("label"), pairs))
    indexer = encoding.fit_category_indexer(df, CATEGORICAL)
    vectors, _ = selection_vectors_frame(df, indexer)
    tests = chisq.chi_square_tests(vectors, "featuresForSelection", "label", list(FEATURES))
    return chisq.ranked(tests)
