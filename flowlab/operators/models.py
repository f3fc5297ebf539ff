"""Classifiers over the selected features, and their evaluation.

Every classifier reads ``selectedFeatures`` (raw values of the chosen slots,
with category metadata so indexed text features split as categories) and
``label_Indexed``.  Seeds are fixed so fits are repeatable.
"""
from __future__ import annotations

from pyspark.ml.classification import (DecisionTreeClassifier, GBTClassifier, OneVsRest,
                                       RandomForestClassifier)
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import IndexToString
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Model settings of the two-class detector.
TREE_DEPTH = 10
FOREST_DEPTH = 7
FOREST_TREES = 20
BOOSTED_DEPTH = 7
BOOSTED_ROUNDS = 10
MIN_BINS = 71
SEED = 42

FEATURES_COL = "selectedFeatures"
LABEL_COL = "label_Indexed"


def bins_for(largest_category: int, minimum: int = MIN_BINS) -> int:
    """Bins per feature: the fixed minimum, or more when a category has more values.

    The indexer keeps one extra slot for unseen values, which also needs a bin.
    """
    return max(minimum, largest_category + 1)


def tree(max_bins: int, weight_col: str | None = None, depth: int = TREE_DEPTH,
         impurity: str = "gini") -> DecisionTreeClassifier:
    est = DecisionTreeClassifier(featuresCol=FEATURES_COL, labelCol=LABEL_COL, maxDepth=depth,
                                 maxBins=max_bins, impurity=impurity, seed=SEED)
    return est.setWeightCol(weight_col) if weight_col else est


def forest(max_bins: int, weight_col: str | None = None, depth: int = FOREST_DEPTH,
           trees: int = FOREST_TREES, impurity: str = "gini") -> RandomForestClassifier:
    est = RandomForestClassifier(featuresCol=FEATURES_COL, labelCol=LABEL_COL, maxDepth=depth,
                                 numTrees=trees, maxBins=max_bins, impurity=impurity, seed=SEED)
    return est.setWeightCol(weight_col) if weight_col else est


def boosted(max_bins: int, weight_col: str | None = None, depth: int = BOOSTED_DEPTH,
            rounds: int = BOOSTED_ROUNDS) -> GBTClassifier:
    """Gradient-boosted trees; two classes only."""
    est = GBTClassifier(featuresCol=FEATURES_COL, labelCol=LABEL_COL, maxDepth=depth,
                        maxBins=max_bins, maxIter=rounds, seed=SEED)
    return est.setWeightCol(weight_col) if weight_col else est


def one_vs_rest_boosted(max_bins: int, depth: int = BOOSTED_DEPTH,
                        rounds: int = BOOSTED_ROUNDS, parallelism: int = 1) -> OneVsRest:
    """One boosted model per class against the rest; the best-scoring class wins."""
    return OneVsRest(classifier=boosted(max_bins, depth=depth, rounds=rounds),
                     featuresCol=FEATURES_COL, labelCol=LABEL_COL, parallelism=parallelism)


def decoder(names: list[str], input_col: str = "prediction",
            output_col: str = "predictedLabel") -> IndexToString:
    """Turn a predicted class index back into the class name of training."""
    return IndexToString(inputCol=input_col, outputCol=output_col, labels=names)


def accuracy(predictions: DataFrame, label_col: str = LABEL_COL,
             prediction_col: str = "prediction") -> float:
    """Share of rows whose prediction equals the label (one aggregation)."""
    ev = MulticlassClassificationEvaluator(labelCol=label_col, predictionCol=prediction_col,
                                           metricName="accuracy")
    return float(ev.evaluate(predictions))


def majority_share(df: DataFrame, label_col: str) -> float:
    counts = df.groupBy(label_col).agg(F.count(F.lit(1)).alias("n"))
    row = counts.agg(F.max("n").alias("top"), F.sum("n").alias("all")).collect()[0]
    return 0.0 if not row["all"] else float(row["top"]) / float(row["all"])
