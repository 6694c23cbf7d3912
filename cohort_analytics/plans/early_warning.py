"""Early-warning model jobs: train and select, explain, save, score and check.

Training reads the clean zone through :func:`clean_for_training`. The
selected model is saved under the shared folder, keyed by the rows it was
trained on. Scoring itself only loads a model; the jobs train first if none fits.
"""

from __future__ import annotations

import hashlib
import logging

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohort_analytics.functions.labels import normalized_label
from cohort_analytics.ml.evaluation import confusion_counts, correct_share
from cohort_analytics.ml.features import FEATURES_COL, slot_names, vector_rows
from cohort_analytics.ml.training import (
    LABEL_TEXT,
    METRICS,
    PREDICTED_TEXT,
    Selection,
    coefficients,
    fit_candidate,
    hash_split,
    importances,
    latest_model_path,
    leaderboard,
    pass_probability,
    prepare,
    save_model,
    train_and_select,
)
from cohort_analytics.operators.quantiles import global_row_number
from cohort_analytics.plans.ingest import message_source
from cohort_analytics.plans.zone import clean_for_training, label_counts
from cohort_analytics.schema import ID_COLUMN, LABEL_COLUMN
from cohort_analytics.session import new_run_dir, shared_dir
from cohort_analytics.sources.tables import read_table, table_path
from cohort_analytics.streaming.live import score_messages

log = logging.getLogger(__name__)

METRIC_ROW_SCHEMA = T.StructType(
    [T.StructField("model", T.StringType())] + [T.StructField(m, T.DoubleType()) for m in METRICS]
)


def labelled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_for_training(read_table(spark, data_dir, "clean_records"))


def label_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class number of each outcome label: 0 for the more frequent, ties alphabetical."""
    counts = labelled_rows(spark, data_dir).groupBy(LABEL_TEXT).agg(F.count(F.lit(1)).alias("n"))
    # At most two labels, so a window over the whole result is cheap.
    w = Window.orderBy(F.col("n").desc(), F.col(LABEL_TEXT).asc())
    return counts.select(LABEL_TEXT, "n", (F.row_number().over(w) - 1).cast("double").alias("label_index"))


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per part of the seeded 80/20 hash split of the labelled rows."""
    parts = hash_split(labelled_rows(spark, data_dir))
    return parts.groupBy("part").agg(F.count(F.lit(1)).alias("rows"))


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each labelled row's part, label and feature vector (category slots first)."""
    labelled = labelled_rows(spark, data_dir)
    prepared = prepare(labelled)
    indexed = hash_split(labelled)
    vectors = prepared.prep_model.transform(indexed)
    return vector_rows(vectors, [c for c in [ID_COLUMN, "part", LABEL_TEXT] if c in vectors.columns])


def _single_candidate(name: str):
    def run(spark: SparkSession, data_dir: str) -> DataFrame:
        prepared = prepare(labelled_rows(spark, data_dir))
        try:
            fitted = fit_candidate(prepared, name)
        finally:
            prepared.release()
        vals = [None if fitted.metrics.get(m) is None else float(fitted.metrics[m]) for m in METRICS]
        return spark.createDataFrame([(name, *vals)], METRIC_ROW_SCHEMA)

    run.__name__ = f"train_{name}"
    run.__doc__ = f"Fit the {name.replace('_', ' ')} candidate and report its hold-out metrics."
    return run


train_logistic = _single_candidate("logistic_regression")
train_decision_tree = _single_candidate("decision_tree")
train_random_forest = _single_candidate("random_forest")
train_naive_bayes = _single_candidate("naive_bayes")


def model_root(spark: SparkSession, data_dir: str) -> str:
    """Where models trained on the present rows of a folder's clean zone are kept.

    The folder is named by a checksum of all rows, so a changed table never gets an older table's model.
    """
    rows = read_table(spark, data_dir, "clean_records")
    checksum = F.sum(F.xxhash64(*rows.columns).cast("decimal(38,0)"))
    content = rows.agg(F.count(F.lit(1)), checksum).first()
    key = hashlib.sha1(f"{table_path(data_dir, 'clean_records')}:{content[0]}:{content[1]}".encode()).hexdigest()[:16]
    return f"{shared_dir(spark)}/models/early_warning/{key}"


def train_early_warning_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trainer job: fit four candidates, pick the best, explain and save it; returns the leaderboard.

    What the model learnt from and how it judges is stored with it, see :func:`training_report`.
    """
    selection = train_and_select(labelled_rows(spark, data_dir))
    try:
        board = leaderboard(spark, selection)
        path = save_model(selection.full_model(), model_root(spark, data_dir))
        log.info("saved %s to %s", selection.winner.name, path)
        store_report(selection, read_table(spark, data_dir, "clean_records"), path)
        return board.persist()
    finally:
        selection.prepared.release()


REPORT_TABLES = ("labels", "confusion", "strongest_features")


def store_report(selection: Selection, zone: DataFrame, path: str) -> None:
    """Stores the report tables in the new model's folder."""
    prepared, model = selection.prepared, selection.winner.model
    strongest = importances(model, prepared.slot_names) or coefficients(model, prepared.slot_names, prepared.labels)
    rows = [(rank, feature, value, *(rest or [None])) for rank, feature, value, *rest in strongest]
    tables = (
        label_counts(zone),
        confusion_counts(model.transform(prepared.test), LABEL_TEXT, PREDICTED_TEXT),
        zone.sparkSession.createDataFrame(rows, "feature_rank int, feature string, weight double, favours string"),
    )
    for name, table in zip(REPORT_TABLES, tables, strict=True):
        table.write.parquet(f"{path}/report/{name}")


def training_report(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """What the trainer reports on the latest model.

    ``labels`` has the rows per raw and normalised label, ``confusion`` the hold-out's rows per actual and
    predicted outcome, and ``strongest_features`` the top importances, or coefficients with the outcome they favour.
    """
    path = _latest_path(spark, data_dir)
    return {name: spark.read.parquet(f"{path}/report/{name}") for name in REPORT_TABLES}


def _latest_path(spark: SparkSession, data_dir: str) -> str:
    path = latest_model_path(spark, model_root(spark, data_dir))
    if path is None:
        raise FileNotFoundError(f"no model for the present rows of {data_dir}; run train_early_warning_model first")
    return path


def saved_model(spark: SparkSession, data_dir: str) -> PipelineModel:
    """The latest model trained on the folder's present clean zone; an error when none is saved."""
    return PipelineModel.load(_latest_path(spark, data_dir))


def current_model(spark: SparkSession, data_dir: str) -> PipelineModel:
    """The saved model, after a training run if the clean zone has changed since the last one."""
    if latest_model_path(spark, model_root(spark, data_dir)) is None:
        train_early_warning_model(spark, data_dir)
    return saved_model(spark, data_dir)


def model_labels(model: PipelineModel) -> list[str]:
    return list(model.stages[-1].getLabels())


def score(model: PipelineModel, df: DataFrame, threshold: float = 50.0) -> DataFrame:
    """Predicted label, Pass probability (4 decimals) and the actual label where known."""
    labels = model_labels(model)
    scored = pass_probability(model.transform(df), labels)
    if "pass_probability" in scored.columns:
        scored = scored.withColumn("pass_probability", F.round("pass_probability", 4))
    if LABEL_COLUMN in df.columns:
        scored = scored.withColumn("actual_pass_fail", normalized_label(F.col(LABEL_COLUMN), threshold))
    return scored


def predict_pass_fail(spark: SparkSession, data_dir: str, limit: int | None = None) -> DataFrame:
    """Predictor job: bring the model up to date, then score every new-cohort student with it."""
    cohort = read_table(spark, data_dir, "new_cohort")
    if limit is not None and limit > 0:
        cohort = cohort.limit(limit)
    scored = score(current_model(spark, data_dir), cohort)
    return scored.select(ID_COLUMN, PREDICTED_TEXT, "pass_probability", "actual_pass_fail")


def score_student_stream(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Early warning as messages arrive: each student message scored once with the saved model."""
    root = root or new_run_dir(spark, "scored-messages")
    return score_messages(spark, message_source(data_dir), root, score, current_model(spark, data_dir))


def prediction_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct predictions among new-cohort students whose outcome is known."""
    return correct_share(predict_pass_fail(spark, data_dir), "actual_pass_fail", PREDICTED_TEXT)


def clean_zone_prediction_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predictor's default run over the clean zone (an in-sample figure)."""
    scored = score(current_model(spark, data_dir), read_table(spark, data_dir, "clean_records"))
    return correct_share(scored, "actual_pass_fail", PREDICTED_TEXT)


def early_warning_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Students without results whom the model expects to fail, most at risk first."""
    preds = predict_pass_fail(spark, data_dir)
    at_risk = preds.where(F.col("actual_pass_fail").isNull() & (F.col("pass_probability") < 0.5)).select(
        ID_COLUMN, "pass_probability"
    )
    ranked = global_row_number(
        at_risk, "pass_probability", [F.col("pass_probability").asc(), F.col(ID_COLUMN).asc()], "watch_rank"
    )
    return ranked.select(ID_COLUMN, "pass_probability", "watch_rank")


IMPORTANCE_SCHEMA = "importance_rank int, feature string, importance double"
COEFFICIENT_SCHEMA = "coef_rank int, feature string, coefficient double, favours string"


def _slot_names_of(model: PipelineModel, df: DataFrame) -> list[str]:
    vectors = PipelineModel(stages=[s for s in model.stages if _is_preprocessing(s)]).transform(df)
    return slot_names(vectors, FEATURES_COL)


def _is_preprocessing(stage) -> bool:
    name = type(stage).__name__
    return name in {"SQLTransformer", "StringIndexerModel", "OneHotEncoderModel", "ImputerModel", "VectorAssembler"}


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 15 slots of the saved model by importance when it is a tree or forest."""
    model = current_model(spark, data_dir)
    clf_model = PipelineModel(stages=[s for s in model.stages if not _is_preprocessing(s)])
    names = _slot_names_of(model, labelled_rows(spark, data_dir))
    return spark.createDataFrame(importances(clf_model, names), IMPORTANCE_SCHEMA)


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 15 logistic-regression coefficients by magnitude and the label each favours."""
    prepared = prepare(labelled_rows(spark, data_dir))
    try:
        fitted = fit_candidate(prepared, "logistic_regression")
    finally:
        prepared.release()
    rows = coefficients(fitted.model, prepared.slot_names, prepared.labels)
    return spark.createDataFrame(rows, COEFFICIENT_SCHEMA)
