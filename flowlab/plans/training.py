"""Training, saving, loading and scoring the detector.

Each save is a version of its own under one root, and switching to it is a
single step (see ``sources.model_store``).  A version holds, saved with ML
persistence:

* ``feature_model``: category indexer (unseen values kept) and model-vector assembler;
* ``selector``: the slicer that keeps the chosen slots of the raw vector;
* ``label_indexer``: the class vocabulary, used to decode predictions;
* ``tree``, ``forest``, ``boosted`` and ``sparse_boosted``: the classifiers, as far as trained;
* ``classifiers``: which of them there are.

Ranking buckets are used only to choose features, so they are not saved.
"""
from __future__ import annotations

import logging
import time
from dataclasses import dataclass, field

from pyspark.ml import PipelineModel
from pyspark.ml.classification import (DecisionTreeClassificationModel, GBTClassificationModel,
                                       RandomForestClassificationModel)
from pyspark.ml.feature import IndexToString, SQLTransformer, StringIndexerModel, VectorSlicer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlab.functions import labels as L
from flowlab.operators import encoding, models, sparse_boosting
from flowlab.operators.cleaning import clean_records
from flowlab.plans.features import SELECTED_FEATURES, Ranking, rank_features, selector
from flowlab.schema import CATEGORICAL, DEFAULT_SPEC, FEATURES
from flowlab.session import work_path
from flowlab.sources import model_store, tables
from flowlab.sources.records import typed_records

log = logging.getLogger("flowlab.training")

ALGORITHMS = ("dt", "rf")
SAVED_AS = {"dt": ("tree", DecisionTreeClassificationModel), "rf": ("forest", RandomForestClassificationModel),
            "gbt": ("boosted", GBTClassificationModel), "xg": ("sparse_boosted", SQLTransformer)}
# Boosted trees know two classes only.
TWO_CLASS_ONLY = ("gbt", "xg")


@dataclass
class Detector:
    """Fitted artifacts of one training run."""

    feature_model: PipelineModel
    selector: VectorSlicer
    label_indexer: StringIndexerModel
    classifiers: dict = field(default_factory=dict)
    fit_seconds: dict = field(default_factory=dict)

    @property
    def selected(self) -> list[int]:
        return list(self.selector.getIndices())

    @property
    def selected_names(self) -> list[str]:
        return [FEATURES[i] for i in self.selected]

    def scoring_model(self, algorithm: str = "rf") -> PipelineModel:
        """Encode, slice, classify and decode, as one model for tables and streams.

        ``dt`` is the tree, ``gbt`` the boosted trees, ``xg`` those that take zero
        as missing (when trained), anything else the forest.
        """
        clf = self.classifiers[algorithm if algorithm in SAVED_AS else "rf"]
        return PipelineModel(stages=[*self.feature_model.stages, self.selector, clf, self.decoder(algorithm)])

    def add_predictions(self, df: DataFrame, **algorithms: str) -> DataFrame:
        """``df`` with a column of predicted class names for each ``column=algorithm``; rows are encoded once."""
        rows = self.selector.transform(self.feature_model.transform(df))
        for column, algorithm in algorithms.items():
            scored = self.decoder(algorithm, column).transform(self.classifiers[algorithm].transform(rows))
            rows = scored.select(*rows.columns, column)
        return rows.select(*df.columns, *algorithms)

    def decoder(self, algorithm: str, output_col: str = "predictedLabel") -> IndexToString:
        """Class names for a classifier's predictions; boosted trees know two classes only."""
        names = list(L.TWO_CLASSES) if algorithm in TWO_CLASS_ONLY else self.label_indexer.labels
        return models.decoder(names, output_col=output_col)

    def save_version(self, root: str) -> str:
        """Write every artifact as a new version under ``root``, which nobody loads before it is promoted."""
        version = model_store.new_version()
        folder = model_store.version_path(root, version)
        self.feature_model.write().save(f"{folder}/feature_model")
        self.selector.write().save(f"{folder}/selector")
        self.label_indexer.write().save(f"{folder}/label_indexer")
        for alg, clf in self.classifiers.items():
            clf.write().save(f"{folder}/{SAVED_AS[alg][0]}")
        spark = SparkSession.active()
        spark.createDataFrame([(alg,) for alg in self.classifiers], "algorithm string").write.parquet(f"{folder}/classifiers")
        return version

    def save(self, root: str) -> str:
        """Write every artifact under ``root`` and serve them all at once in place of an earlier run's."""
        version = self.save_version(root)
        model_store.promote(SparkSession.active(), root, version)
        return version

    @staticmethod
    def load(root: str, version: str | None = None) -> "Detector":
        """Load all artifacts of one version: the serving one, unless another is named."""
        spark = SparkSession.active()
        version = version or model_store.serving_version(spark, root)
        if version is None:
            raise FileNotFoundError(f"no saved detector is served under {root}")
        folder = model_store.version_path(root, version)
        det = Detector(PipelineModel.load(f"{folder}/feature_model"),
                       VectorSlicer.load(f"{folder}/selector"),
                       StringIndexerModel.load(f"{folder}/label_indexer"))
        for row in spark.read.parquet(f"{folder}/classifiers").collect():
            name, kind = SAVED_AS[row["algorithm"]]
            det.classifiers[row["algorithm"]] = kind.load(f"{folder}/{name}")
        return det


@dataclass
class PreparedTraining:
    ranking: Ranking
    detector: Detector
    rows: DataFrame        # selectedFeatures, label_Indexed and pass-through columns
    max_bins: int


def prepare(df: DataFrame, exact: bool = True, k: int = SELECTED_FEATURES,
            keep: tuple[str, ...] = ("flow_id", "label"),
            relative_error: float = encoding.RANKING_RELATIVE_ERROR) -> PreparedTraining:
    """Rank features on labelled clean rows and build the narrow training table.

    The training table keeps only the sliced vector, the label index and the
    ``keep`` columns, and is written to the shared folder for the repeated
    passes of the fits, so that no job leaves a cached table behind.
    """
    ranking = rank_features(df, "label", exact=exact, k=k, relative_error=relative_error)
    fmodel = encoding.feature_model(ranking.indexer)
    slicer = selector(ranking.selected)
    label_indexer = ranking.label_indexer
    extra = [c for c in (*keep, "classWeight") if c in df.columns and c != "label"]
    finite = encoding.held_finite(df, [FEATURES[i] for i in ranking.selected if FEATURES[i] not in CATEGORICAL])
    rows = label_indexer.transform(slicer.transform(fmodel.transform(finite))) \
        .select(*extra, "label", "label_Indexed", "selectedFeatures")
    rows = tables.stored(rows, "training-rows", packed=False)
    # every feature gets this many bins, so a vocabulary that trees don't see must not raise it
    bins = models.bins_for(encoding.largest_vocabulary(ranking.indexer, [DEFAULT_SPEC.model_inputs[i] for i in ranking.selected]))
    log.info("selected features %s", [FEATURES[i] for i in ranking.selected])
    return PreparedTraining(ranking, Detector(fmodel, slicer, label_indexer), rows, bins)


def fit(prep: PreparedTraining, algorithm: str, weight_col: str | None = None, **kw):
    """Fit one classifier on the prepared rows and record its fit time.

    Boosted trees separate two classes: attacks and everything else.
    """
    est = {"dt": models.tree, "rf": models.forest, "gbt": models.boosted}[algorithm](
        prep.max_bins, weight_col, **kw)
    rows = prep.rows
    if algorithm == "gbt":
        is_attack = (F.col("label") == F.lit(L.ATTACK)).cast("double")
        rows = rows.withColumn(models.LABEL_COL, is_attack)
    t0 = time.time()
    model = est.fit(rows)
    prep.detector.fit_seconds[algorithm] = time.time() - t0
    prep.detector.classifiers[algorithm] = model
    log.info("%s fitted in %.1f s", algorithm, prep.detector.fit_seconds[algorithm])
    return model


def fit_sparse(prep: PreparedTraining) -> list[sparse_boosting.Tree]:
    """Fit boosted trees that take zero as missing, as the classifier ``xg``, and give the trees."""
    t0 = time.time()
    rows = prep.rows.select(vector_to_array("selectedFeatures").alias("values"),
                            (~F.col("label").startswith(L.NORMAL)).cast("double").alias("y"))
    trees = sparse_boosting.fit(rows, len(prep.detector.selected))
    inputs = prep.detector.feature_model.stages[-1].getInputCols()
    prep.detector.classifiers["xg"] = sparse_boosting.scorer(trees, [inputs[i] for i in prep.detector.selected])
    prep.detector.fit_seconds["xg"] = time.time() - t0
    return trees


def labelled_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training input: records with the fixed schema, cleaned, with two-class labels."""
    raw = tables.conn_records(spark, data_dir)
    df = clean_records(typed_records(raw, keep=[c for c in ("flow_id", "capture_ts", "dst_host")
                                                 if c in raw.columns]))
    return df.withColumn("label", L.two_class(F.col("label")))


def training_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows of :func:`labelled_clean`, stored.

    Preparing a training passes over them half a dozen times, mostly for a few
    columns, while cleaning has to look at every column of every record.
    """
    return tables.stored(labelled_clean(spark, data_dir), "clean-records")


def train_detector(df: DataFrame, exact: bool = False,
                   algorithms: tuple[str, ...] = ALGORITHMS) -> tuple[Detector, PreparedTraining]:
    """The training job on labelled clean rows: rank, slice, fit tree and forest."""
    prep = prepare(df, exact=exact)
    for alg in algorithms:
        fit(prep, alg)
    return prep.detector, prep


def train_and_save(spark: SparkSession, data_dir: str, root: str | None = None,
                   exact: bool = False, rows: DataFrame | None = None) -> tuple[str, Detector, PreparedTraining]:
    """Train on every clean training record (no hold-out) and save all artifacts under one root.

    ``rows`` are the table's :func:`training_records`, if the caller has them.
    """
    root = root or work_path(spark, "models")
    det, prep = train_detector(training_records(spark, data_dir) if rows is None else rows, exact=exact)
    det.save(root)
    return root, det, prep


def saved_or_trained(spark: SparkSession, data_dir: str, models_root: str | None = None) -> Detector:
    """Artifacts saved under ``models_root``; without one, train on the tables and save first."""
    if models_root is None:
        models_root, _, _ = train_and_save(spark, data_dir)
    return Detector.load(models_root)


def predictions_frame(prep: PreparedTraining, model, algorithm: str = "rf") -> DataFrame:
    """flow_id, label (class name) and prediction (class name) for each training row."""
    dec = prep.detector.decoder(algorithm, "prediction_name")
    out = dec.transform(model.transform(prep.rows))
    return out.select("flow_id", "label", F.col("prediction_name").alias("prediction"))
