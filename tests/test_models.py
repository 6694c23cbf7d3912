"""Early-warning model invariants on the smallest data folder."""

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from cohort_analytics.ml.training import (
    CANDIDATE_ORDER,
    LABEL_TEXT,
    PREDICTED_TEXT,
    candidate_stages,
    evaluate,
    hash_split,
    prepare,
    save_model,
    train_and_select,
)
from cohort_analytics.plans.early_warning import (
    labelled_rows,
    model_root,
    saved_model,
    score,
    store_report,
    train_test_split,
    training_report,
)
from cohort_analytics.sources.tables import read_table


@pytest.fixture(scope="module")
def selection(spark, small_dir):
    sel = train_and_select(labelled_rows(spark, small_dir))
    yield sel
    sel.prepared.release()


def test_every_candidate_beats_the_majority(selection):
    test = selection.prepared.test
    counts = [r["count"] for r in test.groupBy(LABEL_TEXT).count().collect()]
    majority = max(counts) / sum(counts)
    assert {f.name for f in selection.fitted} == set(CANDIDATE_ORDER)
    for f in selection.fitted:
        assert f.metrics["accuracy"] > majority, f.name
        assert f.metrics["weighted_recall"] == pytest.approx(f.metrics["accuracy"])
        assert 0 <= f.metrics["auc"] <= 1


def test_no_excluded_column_in_vector(selection):
    names = " ".join(selection.prepared.slot_names)
    for banned in ["math", "reading", "writing", "gender", "student_id", "pass_fail"]:
        assert banned not in names


def test_probabilities_and_reload(spark, small_dir, selection, scratch):
    model = selection.full_model()
    cohort = read_table(spark, small_dir, "new_cohort")
    scored = model.transform(cohort)
    sums = scored.select(F.aggregate(vector_to_array("probability"), F.lit(0.0), lambda a, b: a + b).alias("s"))
    assert all(abs(r["s"] - 1.0) < 1e-9 for r in sums.collect())
    assert scored.count() == cohort.count()
    path = save_model(model, f"{scratch}/models")
    again = PipelineModel.load(path)
    a = sorted(tuple(r) for r in score(model, cohort).select("student_id", "pass_probability").collect())
    b = sorted(tuple(r) for r in score(again, cohort).select("student_id", "pass_probability").collect())
    assert a == b


def test_scores_ignore_excluded_columns(spark, small_dir, selection):
    model = selection.full_model()
    cohort = read_table(spark, small_dir, "new_cohort")
    changed = cohort.withColumns({"math_score": F.lit(0.0), "gender": F.lit("x"), "pass_fail": F.lit("fail")})
    a = sorted(tuple(r) for r in score(model, cohort).select("student_id", "pass_probability").collect())
    b = sorted(tuple(r) for r in score(model, changed).select("student_id", "pass_probability").collect())
    assert a == b


def test_split_is_stable_and_near_eighty_percent(spark, small_dir):
    rows = labelled_rows(spark, small_dir)
    a = {tuple(r) for r in hash_split(rows).select("student_id", "part").collect()}
    b = {tuple(r) for r in hash_split(rows.repartition(9)).select("student_id", "part").collect()}
    assert a == b
    n = len(a)
    share = sum(1 for _, p in a if p == "train") / n
    assert abs(share - 0.8) <= 4 * (0.16 / n) ** 0.5


def test_trainer_uses_the_reported_split(spark, small_dir):
    reported = {row["part"]: row["rows"] for row in train_test_split(spark, small_dir).collect()}
    prepared = prepare(labelled_rows(spark, small_dir))
    try:
        assert reported == {"train": prepared.train.count(), "test": prepared.test.count()}
    finally:
        prepared.release()


def test_forest_does_not_follow_its_trees_from_the_root_at_each_level():
    assert candidate_stages("random_forest")[0].getCacheNodeIds()


def test_metrics_score_each_row_once(spark):
    scored_rows = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def predict(chance):
        scored_rows.add(1)
        return "Pass" if chance >= 0.5 else "Fail"

    rows = [("Pass", 0.9), ("Pass", 0.4), ("Fail", 0.6), ("Fail", 0.1)]
    frame = spark.createDataFrame(rows, f"{LABEL_TEXT} string, pass_probability double")
    metrics = evaluate(frame.withColumn(PREDICTED_TEXT, predict("pass_probability")), ["Pass", "Fail"])
    assert scored_rows.value == len(rows)
    assert metrics["accuracy"] == 0.5 and metrics["auc"] == 0.75


def test_scoring_needs_a_model_of_the_present_rows(spark, small_dir, selection, scratch):
    folder = f"{scratch}/own-zone"
    rows = read_table(spark, small_dir, "clean_records")
    rows.write.parquet(f"{folder}/clean_records.parquet")
    with pytest.raises(FileNotFoundError):
        saved_model(spark, folder)
    save_model(selection.full_model(), model_root(spark, folder))
    assert saved_model(spark, folder).stages
    changed = rows.withColumn("math_score", F.lit(1.0))
    changed.write.mode("overwrite").parquet(f"{folder}/clean_records.parquet")
    with pytest.raises(FileNotFoundError):
        saved_model(spark, folder)


def test_report_is_kept_with_the_model(spark, small_dir, selection):
    path = save_model(selection.full_model(), model_root(spark, small_dir))
    zone = read_table(spark, small_dir, "clean_records")
    store_report(selection, zone, path)
    report = training_report(spark, small_dir)
    confusion = report["confusion"].collect()
    right = sum(row["n"] for row in confusion if row["actual"] == row["predicted"])
    assert right / sum(row["n"] for row in confusion) == pytest.approx(selection.winner.metrics["accuracy"])
    sums = {row["kind"]: row["n"] for row in report["labels"].groupBy("kind").agg(F.sum("n").alias("n")).collect()}
    assert sums == {"raw": zone.count(), "normalised": zone.count()}
    ranked = report["strongest_features"].orderBy("feature_rank").collect()
    weights = [abs(row["weight"]) for row in ranked]
    assert [row["feature_rank"] for row in ranked] == list(range(1, 16)) and weights == sorted(weights, reverse=True)
    assert {row["feature"] for row in ranked} <= set(selection.prepared.slot_names)
