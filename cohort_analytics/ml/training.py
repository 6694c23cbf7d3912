"""Training and selection of early-warning classifiers with Spark ML.

Labelled rows are split by a seeded hash of their content (repeatable
whatever the partitioning), the preprocessing is fitted once on the
training part and its vectors cached, and each candidate classifier is
fitted on those vectors. A candidate that fails is recorded and skipped.
The winner is saved as one pipeline: preprocessing, classifier and the
decoder from class index back to the label text.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    LogisticRegression,
    NaiveBayes,
    RandomForestClassifier,
)
from pyspark.ml.feature import IndexToString, StandardScaler, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohort_analytics.ml.evaluation import confusion_counts, roc_auc, weighted_metrics
from cohort_analytics.ml.features import FEATURES_COL, present_features, preprocessing, slot_names
from cohort_analytics.schema import AUDIT_COLUMNS

log = logging.getLogger(__name__)

LABEL_TEXT = "pass_fail_label"
LABEL_INDEX = "label"
PREDICTED_TEXT = "predicted_pass_fail"
POSITIVE = "Pass"
SEED = 42
CANDIDATE_ORDER = ["logistic_regression", "decision_tree", "random_forest", "naive_bayes"]
METRICS = ["accuracy", "f1", "weighted_precision", "weighted_recall", "auc"]


def candidate_stages(name: str) -> list:
    """Unfitted stages of one candidate, reading ``features`` and ``label``."""
    if name == "logistic_regression":
        return [
            StandardScaler(inputCol=FEATURES_COL, outputCol="scaled_features", withStd=True, withMean=False),
            LogisticRegression(featuresCol="scaled_features", labelCol=LABEL_INDEX, maxIter=60, regParam=0.01),
        ]
    if name == "decision_tree":
        return [DecisionTreeClassifier(featuresCol=FEATURES_COL, labelCol=LABEL_INDEX, maxDepth=8, seed=SEED)]
    if name == "random_forest":
        return [
            RandomForestClassifier(
                featuresCol=FEATURES_COL, labelCol=LABEL_INDEX, numTrees=100, maxDepth=8, seed=SEED,
                featureSubsetStrategy="sqrt", cacheNodeIds=True,
            )
        ]
    if name == "naive_bayes":
        return [NaiveBayes(featuresCol=FEATURES_COL, labelCol=LABEL_INDEX, modelType="gaussian", smoothing=1.0)]
    raise ValueError(f"unknown candidate {name}")


def split_key_columns(df: DataFrame) -> list[str]:
    """Columns whose values identify a labelled row: all but the audit times."""
    return [c for c in df.columns if c not in AUDIT_COLUMNS]


def hash_split(df: DataFrame, seed: int = SEED, train_fraction: float = 0.8) -> DataFrame:
    """Add ``part`` ('train' or 'test') from a seeded hash of each row's content.

    Every row goes to train with probability ``train_fraction``,
    independently of its label, and the same row always goes the same way.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in split_key_columns(df)])
    u = F.pmod(h, F.lit(2**53)).cast("double") / float(2**53)
    return df.withColumn("part", F.when(u < train_fraction, F.lit("train")).otherwise(F.lit("test")))


def fit_label_index(df: DataFrame):
    """Label text → class index by descending frequency (ties alphabetical)."""
    return StringIndexer(
        inputCol=LABEL_TEXT, outputCol=LABEL_INDEX, handleInvalid="skip", stringOrderType="frequencyDesc"
    ).fit(df)


def pass_probability(scored: DataFrame, labels: list[str], name: str = "pass_probability") -> DataFrame:
    """Add the probability of 'Pass' taken at that label's index; unchanged when absent."""
    if POSITIVE not in labels or "probability" not in scored.columns:
        return scored
    return scored.withColumn(name, vector_to_array(F.col("probability"))[labels.index(POSITIVE)])


@dataclass
class Prepared:
    """Split, indexed and vectorised labelled rows, ready for candidates."""

    labels: list[str]
    prep_model: PipelineModel
    train: DataFrame
    test: DataFrame
    labelled: DataFrame
    slot_names: list[str] = field(default_factory=list)

    def release(self) -> None:
        for frame in (self.train, self.test, self.labelled):
            frame.unpersist()


def prepare(labelled: DataFrame) -> Prepared:
    """Index the label on all rows, split, fit preprocessing on train, cache both parts.

    The labelled rows are read several times and deduplicated, so they are cached too, until release.
    """
    numeric, categorical = present_features(labelled)
    if not numeric and not categorical:
        raise ValueError("no feature column present")
    labelled = labelled.persist()
    label_model = fit_label_index(labelled)
    split = label_model.transform(hash_split(labelled))
    train_rows = split.where(F.col("part") == "train")
    prep_model = preprocessing(numeric, categorical).fit(train_rows)
    vectors = prep_model.transform(split).select(LABEL_TEXT, LABEL_INDEX, FEATURES_COL, "part")
    train = vectors.where(F.col("part") == "train").persist()
    test = vectors.where(F.col("part") == "test").persist()
    return Prepared(list(label_model.labels), prep_model, train, test, labelled, slot_names(train))


def evaluate(scored: DataFrame, labels: list[str]) -> dict[str, float | None]:
    """Hold-out metrics of a scored frame (label text, predicted text, Pass probability).

    The metrics read the scores several times, so each row is scored once and its scores are kept meanwhile.
    """
    judged = pass_probability(scored, labels)
    judged = judged.select(*[c for c in (LABEL_TEXT, PREDICTED_TEXT, "pass_probability") if c in judged.columns]).persist()
    try:
        row = weighted_metrics(confusion_counts(judged, LABEL_TEXT, PREDICTED_TEXT)).first()
        out = {k: (row[k] if row else None) for k in ["accuracy", "f1", "weighted_precision", "weighted_recall"]}
        out["auc"] = None
        if POSITIVE in labels and len(labels) == 2:
            auc_row = roc_auc(judged, "pass_probability", LABEL_TEXT, POSITIVE).first()
            out["auc"] = auc_row["auc"] if auc_row else None
    finally:
        judged.unpersist()
    return out


def decoder(labels: list[str]) -> IndexToString:
    return IndexToString(inputCol="prediction", outputCol=PREDICTED_TEXT, labels=labels)


@dataclass
class Fitted:
    name: str
    model: PipelineModel
    metrics: dict[str, float | None]


def fit_candidate(prepared: Prepared, name: str) -> Fitted:
    """Fit one candidate on the cached training vectors and score the hold-out part."""
    stages = candidate_stages(name) + [decoder(prepared.labels)]
    model = Pipeline(stages=stages).fit(prepared.train)
    scored = model.transform(prepared.test)
    return Fitted(name, model, evaluate(scored, prepared.labels))


def better(a: Fitted, b: Fitted | None, metric: str = "weighted_recall") -> bool:
    """Whether ``a`` beats ``b``: higher ``metric``, then higher AUC; earlier candidates win ties."""
    if b is None:
        return True

    def key(f: Fitted):
        m = f.metrics.get(metric)
        auc = f.metrics.get("auc")
        return (m if m is not None else float("-inf"), auc if auc is not None else float("-inf"))

    return key(a) > key(b)


@dataclass
class Selection:
    prepared: Prepared
    fitted: list[Fitted]
    failed: dict[str, str]
    winner: Fitted

    def full_model(self, fitted: Fitted | None = None) -> PipelineModel:
        """Preprocessing, classifier and label decoder as one pipeline model."""
        f = fitted or self.winner
        return PipelineModel(stages=list(self.prepared.prep_model.stages) + list(f.model.stages))


def train_and_select(labelled: DataFrame, names: list[str] | None = None,
                     metric: str = "weighted_recall",
                     factory: Callable[[Prepared, str], Fitted] = fit_candidate) -> Selection:
    """Fit each candidate; skip failures; pick the best by ``metric``, then AUC, then order."""
    prepared = prepare(labelled)
    fitted, failed, best = [], {}, None
    for name in names or CANDIDATE_ORDER:
        try:
            f = factory(prepared, name)
        except Exception as exc:
            log.warning("candidate %s failed: %s", name, exc)
            failed[name] = str(exc)
            continue
        fitted.append(f)
        if better(f, best, metric):
            best = f
    if best is None:
        prepared.release()
        raise RuntimeError(f"every candidate failed: {failed}")
    return Selection(prepared, fitted, failed, best)


LEADERBOARD_SCHEMA = T.StructType(
    [T.StructField("model", T.StringType())]
    + [T.StructField(m, T.DoubleType()) for m in METRICS]
    + [T.StructField("selected", T.BooleanType())]
)


def leaderboard(spark: SparkSession, selection: Selection, with_selected: bool = True) -> DataFrame:
    """One row per fitted candidate with its hold-out metrics."""
    rows = []
    for f in selection.fitted:
        vals = [None if f.metrics.get(m) is None else float(f.metrics[m]) for m in METRICS]
        rows.append((f.name, *vals, f.name == selection.winner.name))
    out = spark.createDataFrame(rows, LEADERBOARD_SCHEMA)
    return out if with_selected else out.drop("selected")


def save_model(model: PipelineModel, model_root: str) -> str:
    """Save under a fresh version folder of ``model_root`` and return its path."""
    path = f"{model_root.rstrip('/')}/v-{uuid.uuid4().hex}"
    model.write().save(path)
    return path


def latest_model_path(spark: SparkSession, model_root: str) -> str | None:
    """The most recently completed model version under ``model_root``."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(model_root)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return None
    best, best_time = None, -1
    for status in fs.listStatus(root):
        p = status.getPath()
        done = jvm.org.apache.hadoop.fs.Path(p, "metadata/_SUCCESS")
        if status.isDirectory() and fs.exists(done):
            t = fs.getFileStatus(done).getModificationTime()
            if t > best_time:
                best, best_time = p.toString(), t
    return best


def importances(model: PipelineModel, names: list[str], top: int = 15) -> list[tuple[int, str, float]]:
    """Top slots of a tree or forest by importance; empty for other classifiers."""
    clf = model.stages[-2]
    if not hasattr(clf, "featureImportances"):
        return []
    imp = clf.featureImportances.toArray().tolist()
    named = [(names[i] if i < len(names) else f"feature_{i}", v) for i, v in enumerate(imp)]
    named.sort(key=lambda t: (-t[1], t[0]))
    return [(i + 1, n, float(v)) for i, (n, v) in enumerate(named[:top])]


def coefficients(model: PipelineModel, names: list[str], labels: list[str], top: int = 15):
    """Top logistic coefficients by magnitude with the label each favours."""
    clf = model.stages[-2]
    if not hasattr(clf, "coefficients"):
        return []
    coef = clf.coefficients.toArray().tolist()
    named = [(names[i] if i < len(names) else f"feature_{i}", v) for i, v in enumerate(coef)]
    named.sort(key=lambda t: (-abs(t[1]), t[0]))
    return [(i + 1, n, float(v), labels[1] if v > 0 else labels[0]) for i, (n, v) in enumerate(named[:top])]
