"""What counsellors need to trust and use the watchlist: how reliable its probabilities are, and why a student is on it."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohort_analytics.functions.labels import normalized_label
from cohort_analytics.functions.numeric import nan_to_null
from cohort_analytics.ml.training import (
    CANDIDATE_ORDER,
    LABEL_TEXT,
    hash_split,
    leaderboard,
    pass_probability,
    train_and_select,
)
from cohort_analytics.operators.quantiles import exact_quantiles
from cohort_analytics.plans.early_warning import current_model, early_warning_watchlist, labelled_rows, model_labels
from cohort_analytics.schema import CATEGORICAL_FEATURES, ID_COLUMN, LABEL_COLUMN, NUMERIC_FEATURES
from cohort_analytics.sources.tables import read_table

BANDS = 10
FEATURES = NUMERIC_FEATURES + CATEGORICAL_FEATURES


def probability_bands(scored: DataFrame, probability: str, label: str) -> DataFrame:
    """Ten equal bands of the Pass probability, each with what was predicted and what happened.

    The ``reached`` columns tell which shares of all students and of all failures a watchlist reaches
    that ends with the band. Empty bands have a row too.
    """
    p = F.col(probability)
    band = reduce(add, [(p >= k / BANDS).cast("int") for k in range(1, BANDS)])
    found = scored.groupBy(band.alias("band_index")).agg(
        F.count(F.lit(1)).alias("students"),
        F.count_if(F.col(label) == "Fail").alias("failed"),
        F.avg(p).alias("mean_pass_probability"),
        F.avg((F.col(label) == "Pass").cast("double")).alias("pass_share"),
    )
    bands = scored.sparkSession.range(BANDS).select(F.col("id").cast("int").alias("band_index"))
    found = bands.join(found, "band_index", "left").na.fill(0, ["students", "failed"])
    # Ten rows: a window over all of them is cheap.
    every = Window.orderBy("band_index").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    so_far = Window.orderBy("band_index").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    reached = [
        F.try_divide(F.sum(n).over(so_far), F.sum(n).over(every)).alias(f"{name}_reached")
        for n, name in (("students", "students"), ("failed", "failures"))
    ]
    return found.select("*", *reached)


def risk_band_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checks the saved model's probabilities on the labelled students that it wasn't trained on."""
    model = current_model(spark, data_dir)
    unseen = hash_split(labelled_rows(spark, data_dir)).where("part = 'test'")
    return probability_bands(pass_probability(model.transform(unseen), model_labels(model)), "pass_probability", LABEL_TEXT)


def typical_values(passing: DataFrame) -> dict[str, object]:
    """The median of each numeric feature and the most frequent value of each category (the smallest of several)."""
    typical = {}
    for name in NUMERIC_FEATURES:
        row = exact_quantiles(passing, name, {"median": 0.5}).first()
        typical[name] = row["median"] if row else None
    for name in CATEGORICAL_FEATURES:
        value = nan_to_null(F.col(name)) if dict(passing.dtypes)[name] == "double" else F.col(name)
        counts = passing.select(value.alias("value")).where("value is not null").groupBy("value").count()
        row = counts.orderBy(F.desc("count"), "value").first()
        typical[name] = row["value"] if row else None
    return typical


def explain_risk(model: PipelineModel, students: DataFrame, typical: dict[str, object]) -> DataFrame:
    """For every student and feature, how far the Pass probability rises with a typical value in its place.

    ``students`` has a unique id, the features and pass_probability, which is kept as it is.
    """
    own = {name: F.col(name) for name in FEATURES}
    kinds = dict(students.dtypes)
    usual = {name: F.lit(typical[name]).cast(kinds[name]) for name in FEATURES}

    def variant(changed: str | None):
        values = [(usual if name == changed else own)[name].alias(name) for name in FEATURES]
        value = nan_to_null(own[changed].cast("double")) if changed else F.lit(None).cast("double")
        return F.struct(F.lit(changed).cast("string").alias("feature"), value.alias("student_value"), *values)

    variants = F.array(*[variant(name) for name in (None, *FEATURES)])
    rows = students.select(ID_COLUMN, F.col("pass_probability").alias("listed"), F.explode(variants).alias("v"))
    scored = pass_probability(model.transform(rows.select(ID_COLUMN, "listed", "v.*")), model_labels(model))
    # A student has ten rows: the own values, and one feature changed in each of the others.
    of_student = Window.partitionBy(ID_COLUMN)
    as_is = F.max(F.when(F.col("feature").isNull(), F.col("pass_probability"))).over(of_student)
    gains = scored.withColumn("gain", F.col("pass_probability") - as_is).where("feature is not null")
    known = {name: float(value) for name, value in typical.items() if value is not None}
    named = reduce(lambda found, name: found.when(F.col("feature") == name, known[name]), known, F.when(F.lit(False), 0.0))
    rank = F.row_number().over(of_student.orderBy(F.desc("gain"), "feature"))
    return gains.select(
        ID_COLUMN, "feature", "student_value", named.alias("typical_value"), F.col("listed").alias("pass_probability"),
        "gain", rank.alias("reason_rank"),
    )


def watchlist_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why each student is on the watchlist: the features, those that lower the chance of passing most first."""
    listed = early_warning_watchlist(spark, data_dir).select(ID_COLUMN, "pass_probability")
    students = read_table(spark, data_dir, "new_cohort").select(ID_COLUMN, *FEATURES).join(listed, ID_COLUMN)
    passing = labelled_rows(spark, data_dir).where(F.col(LABEL_TEXT) == "Pass")
    return explain_risk(current_model(spark, data_dir), students, typical_values(passing))


def watchlist_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Students without a result, and those of them on the watchlist, per parental education and gender."""
    gender = F.lower(F.trim("gender"))
    full = F.when(gender == "f", "female").when(gender == "m", "male").otherwise(gender)
    pending = read_table(spark, data_dir, "new_cohort").where(normalized_label(LABEL_COLUMN).isNull())
    listed = early_warning_watchlist(spark, data_dir).select(ID_COLUMN, F.lit(True).alias("at_risk"))
    groups = [nan_to_null(F.col("parental_education_level")).alias("parental_education_level"), full.alias("gender")]
    return pending.join(listed, ID_COLUMN, "left").groupBy(*groups).agg(
        F.count(F.lit(1)).alias("pending_students"), F.count("at_risk").alias("at_risk_students")
    )


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """All candidate classifiers on the same hold-out, best first: the table the trainer picks its winner from."""
    selection = train_and_select(labelled_rows(spark, data_dir))
    try:
        sizes = [row["count"] for row in selection.prepared.test.groupBy(LABEL_TEXT).count().collect()]
        board = leaderboard(spark, selection, with_selected=False)
    finally:
        selection.prepared.release()
    order = F.array_position(F.array(*map(F.lit, CANDIDATE_ORDER)), F.col("model"))
    # One row per candidate.
    rank = F.row_number().over(Window.orderBy(F.desc("weighted_recall"), F.desc_nulls_last("auc"), order))
    return board.select(
        "model", "accuracy", "weighted_precision", "weighted_recall", "f1", "auc",
        F.lit(sum(sizes)).cast("long").alias("holdout_rows"), F.lit(max(sizes) / sum(sizes)).alias("majority_share"),
        rank.alias("model_rank"),
    )
