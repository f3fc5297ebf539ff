"""Detector jobs: training variants, evaluation, saved-model scoring and search."""
from __future__ import annotations

import logging
from itertools import product

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlab.functions import labels as L
from flowlab.functions.records import parse_messages
from flowlab.operators import dedupe, models, search, signatures, sparse_boosting
from flowlab.operators.classes import add_class_weights
from flowlab.operators.cleaning import clean_records
from flowlab.operators.forest_depths import accuracy_by_shape
from flowlab.plans import training as TR
from flowlab.schema import FEATURES
from flowlab.session import work_path
from flowlab.sources import tables

log = logging.getLogger("flowlab.detection")

# The forest settings searched by cross-validation.
GRID_DEPTHS = (3, 5, 7)
GRID_TREES = (10, 20)
GRID_IMPURITIES = ("entropy", "gini")
FOLDS = 3


def _family_rows(spark, data_dir, scheme):
    pairs = L.taxonomy_pairs(tables.attack_types(spark, data_dir))
    df = clean_records(tables.conn_records(spark, data_dir))
    fn = L.five_class if scheme == "five" else L.three_class
    return tables.stored(df.withColumn("label", fn(F.col("label"), pairs)), "clean-records")


def train_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train tree and forest on all clean records, save every artifact, report per algorithm."""
    root, det, prep = TR.train_and_save(spark, data_dir)
    n = prep.rows.count()
    out = []
    for alg in TR.ALGORITHMS:
        acc = models.accuracy(det.classifiers[alg].transform(prep.rows))
        log.info("%s: selected %s, fit %.1f s, training accuracy %.4f",
                 alg, det.selected_names, det.fit_seconds[alg], acc)
        out.append((alg, n, len(det.selected), det.selected_names, acc))
    return spark.createDataFrame(out, "algorithm string, train_rows bigint, feature_count int, "
                                      "selected_features array<string>, train_accuracy double")


def _train_one(spark, df, algorithm, weight_col=None, exact=True, **kw) -> DataFrame:
    prep = TR.prepare(df, exact=exact)
    model = TR.fit(prep, algorithm, weight_col, **kw)
    return TR.predictions_frame(prep, model, algorithm)


def train_decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decision tree (depth 10, Gini) on the ten selected features; training predictions."""
    return _train_one(spark, TR.training_records(spark, data_dir), "dt")


def train_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random forest (20 trees, depth 7) on the ten selected features; training predictions."""
    return _train_one(spark, TR.training_records(spark, data_dir), "rf")


def train_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gradient-boosted trees (depth 7) on the ten selected features; training predictions.

    One model separates attacks from everything else.
    """
    return _train_one(spark, TR.training_records(spark, data_dir), "gbt")


def train_sparse_boosted_trees(spark: SparkSession, data_dir: str, models_root: str | None = None) -> DataFrame:
    """Boosted trees that treat zero as missing, saved for scoring as ``xg``; one row for each node of each tree."""
    prep = TR.prepare(TR.training_records(spark, data_dir), exact=True)
    trees = TR.fit_sparse(prep)
    prep.detector.save(models_root or work_path(spark, "models"))
    return spark.createDataFrame(sparse_boosting.tree_rows(trees, prep.detector.selected_names),
                                 "round int, node int, rows bigint, feature string, threshold double, zeros_left boolean, "
                                 "weight double")


def train_weighted_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random forest with rows weighted by their two-class weight."""
    df = add_class_weights(TR.training_records(spark, data_dir), L.TWO_CLASSES)
    return _train_one(spark, df, "rf", "classWeight")


def train_five_class_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted random forest over normal and the four attack families."""
    df = add_class_weights(_family_rows(spark, data_dir, "five"), L.FIVE_CLASSES)
    return _train_one(spark, df, "rf", "classWeight")


def train_one_vs_rest_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """One boosted model per three-class label against the rest; the best score wins."""
    df = _family_rows(spark, data_dir, "three")
    prep = TR.prepare(df, exact=True)
    ovr = models.one_vs_rest_boosted(prep.max_bins, parallelism=3).fit(prep.rows)
    return TR.predictions_frame(prep, ovr)


def feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance of each selected feature in the trained random forest (sums to 1)."""
    prep = TR.prepare(TR.training_records(spark, data_dir), exact=True)
    forest = TR.fit(prep, "rf")
    imp = forest.featureImportances.toArray()
    rows = [(int(i), FEATURES[i], float(imp[pos])) for pos, i in enumerate(prep.detector.selected)]
    return spark.createDataFrame(rows, "feature_index int, feature string, importance double")


def holdout_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tree and forest accuracy on held-out rows (flow_id divisible by 5), fitted on the rest."""
    train, test = _held_out_rows(TR.training_records(spark, data_dir))
    det, prep = TR.train_detector(train, exact=True)
    n_test = test.count()
    majority = models.majority_share(test, "label")
    out = []
    for alg in TR.ALGORITHMS:
        scored = det.scoring_model(alg).transform(test)
        acc = scored.select(F.avg((F.col("predictedLabel") == F.col("label")).cast("double"))
                            .alias("a")).collect()[0]["a"]
        out.append((alg, n_test, float(acc or 0.0), majority))
    return spark.createDataFrame(out, "algorithm string, test_rows bigint, accuracy double, "
                                      "majority_share double")


def _held_out_rows(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows to train on, and those with a flow_id divisible by 5 to test with."""
    test_rows = F.pmod(F.col("flow_id"), F.lit(5)) == 0
    return df.filter(~test_rows), df.filter(test_rows)


def alarm_threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Caught attacks and false alarms on held-out rows at every alarm threshold from 0 to 100 percent."""
    train, test = _held_out_rows(TR.training_records(spark, data_dir))
    det, prep = TR.train_detector(train, exact=True, algorithms=("rf",))
    names = det.label_indexer.labels
    certainty = (vector_to_array("probability")[names.index(L.ATTACK)] if L.ATTACK in names else F.lit(0.0))
    thresholds = F.sequence(F.lit(0), F.lit(100))
    # a row raises the alarm at every threshold up to its own highest one
    highest = F.size(F.filter(thresholds, lambda t: certainty >= t / 100)) - 1
    counts = (det.scoring_model("rf").transform(test)
              .groupBy(highest.alias("threshold"))
              .agg(F.count_if(~F.col("label").startswith(L.NORMAL)).alias("attacks"),
                   F.count_if(F.col("label").startswith(L.NORMAL)).alias("normals")))
    every = spark.range(101).select(F.col("id").cast("int").alias("threshold"))
    # windows over 101 rows
    rows = every.join(counts, "threshold", "left").na.fill(0).withColumn("all", F.lit(1))
    whole, from_top = Window.partitionBy("all"), Window.partitionBy("all").orderBy(F.desc("threshold"))
    return rows.select("threshold", F.sum("attacks").over(whole).alias("attacks"),
                       F.sum("normals").over(whole).alias("normals"), F.sum("attacks").over(from_top).alias("caught"),
                       F.sum("normals").over(from_top).alias("false_alarms"))


def novel_attack_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out attacks of each family caught by a forest that knows the family and by one that never saw it."""
    taxonomy = tables.attack_types(spark, data_dir).where("attack is not null and family is not null")
    pairs = L.taxonomy_pairs(taxonomy)
    df = clean_records(tables.conn_records(spark, data_dir)).withColumn("family", L.family_of(F.col("label"), pairs))
    train, test = _held_out_rows(tables.stored(df.withColumn("label", L.two_class(F.col("label"))), "clean-records"))

    def caught(known: DataFrame, rows: DataFrame) -> DataFrame:
        det, prep = TR.train_detector(known, exact=True, algorithms=("rf",))
        return (det.scoring_model("rf").transform(rows).groupBy("family")
                .agg(F.count(F.lit(1)).alias("test_rows"),
                     F.count_if(F.col("predictedLabel") == L.ATTACK).alias("caught")))

    by_all = {r["family"]: r for r in caught(train, test.where("family is not null")).collect()}
    out = []
    for family, row in sorted(by_all.items()):
        others = train.where(~F.col("family").eqNullSafe(family))
        novel = caught(others, test.where(F.col("family") == family)).first()
        out.append((family, row["test_rows"], row["caught"], novel["caught"]))
    return spark.createDataFrame(out, "family string, test_rows bigint, caught_known bigint, caught_novel bigint")


def batch_score_flows(spark: SparkSession, data_dir: str, algorithm: str = "rf",
                      models_root: str | None = None) -> DataFrame:
    """Score clean training records with saved artifacts (trained first unless a root is given)."""
    det = TR.saved_or_trained(spark, data_dir, models_root)
    rows = TR.labelled_clean(spark, data_dir)
    scored = det.scoring_model(algorithm).transform(rows)
    return scored.select("flow_id", "label", vector_to_array("probability").alias("probability"),
                         "prediction", "predictedLabel")


def model_save_reload_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forest predictions before saving and after reloading, side by side."""
    rows = TR.training_records(spark, data_dir)
    root, det, prep = TR.train_and_save(spark, data_dir, rows=rows)
    reloaded = TR.Detector.load(root)
    before = det.add_predictions(rows, predicted_before="rf")
    return reloaded.add_predictions(before, predicted_after="rf").select("flow_id", "predicted_before", "predicted_after")


def model_agreement(spark: SparkSession, data_dir: str, models_root: str | None = None) -> DataFrame:
    """How often the saved tree and forest agree on clean stream records, scored by both in one pass."""
    det = TR.saved_or_trained(spark, data_dir, models_root)
    msgs = clean_records(parse_messages(tables.flow_messages(spark, data_dir)))
    agg = det.add_predictions(msgs, by_tree="dt", by_forest="rf").agg(
        F.count(F.lit(1)).alias("scored"),
        F.count_if(F.col("by_tree") == F.col("by_forest")).alias("agreeing"))
    return agg.select("scored", "agreeing",
                      F.when(F.col("scored") > 0, F.col("agreeing") / F.col("scored")).alias("agreement_share"))


def forest_grid_search(spark: SparkSession, data_dir: str, models_root: str | None = None,
                       search_dir: str | None = None) -> DataFrame:
    """3-fold cross-validated accuracy of every forest setting; refit the best and save it for scoring.

    A search that was stopped goes on where it was when started again with the
    same ``search_dir``, as long as the training rows are the same.
    """
    df = add_class_weights(TR.training_records(spark, data_dir), L.TWO_CLASSES)
    prep = TR.prepare(df, exact=True)
    rows = prep.rows.withColumn("fold", F.pmod(F.xxhash64("flow_id"), F.lit(FOLDS)).cast("int"))
    grid = {(depth, trees, weighted, impurity): f"depth{depth}-trees{trees}-{'weighted' if weighted else 'plain'}-{impurity}"
            for depth, trees, weighted, impurity in product(GRID_DEPTHS, GRID_TREES, (True, False), GRID_IMPURITIES)}

    def forest(depth: int, trees: int, weighted: bool, impurity: str) -> RandomForestClassifier:
        return models.forest(prep.max_bins, "classWeight" if weighted else None, depth, trees, impurity)

    # one forest of the greatest depth and size tells the accuracy of all smaller ones
    shapes = list(product(GRID_DEPTHS, GRID_TREES))
    forests = {tuple(grid[*shape, *others] for shape in shapes): forest(max(GRID_DEPTHS), max(GRID_TREES), *others)
               for others in product((True, False), GRID_IMPURITIES)}
    # results count for these rows only
    count, content = rows.agg(F.count(F.lit(1)), F.sum(F.xxhash64(
        "flow_id", "label", "classWeight", vector_to_array("selectedFeatures")).cast("decimal(38,0)"))).first()
    folder = f"{search_dir or work_path(spark, 'forest-search')}/rows{count}-{content}"
    means = search.cross_validated_together(
        rows, forests, "fold", lambda model, held_out: list(accuracy_by_shape(model, held_out, shapes).values()), folder)
    best = max(grid, key=lambda setting: means[grid[setting]])
    prep.detector.classifiers["rf"] = forest(*best).fit(rows)
    prep.detector.save(models_root or work_path(spark, "models"))
    return spark.createDataFrame([(*setting, means[name], setting == best) for setting, name in grid.items()],
                                 "max_depth int, num_trees int, weighted boolean, impurity string, "
                                 "mean_accuracy double, best boolean")


def attack_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shortest combinations of connection traits that almost only attacks show, for firewall or alert rules."""
    flows = dedupe.dedupe_by_key(clean_records(tables.conn_records(spark, data_dir)).select(
        "flow_id", signatures.traits().alias("traits"), (~F.col("label").startswith(L.NORMAL)).alias("is_attack")),
        "flow_id")
    return signatures.attack_signatures(flows, work_path(spark, "signatures"))
