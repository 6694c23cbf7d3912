"""Student master, risk review, and the values of scoring and ingest jobs, against plain Python.

Records built here are made up for the test.
"""

import random
import statistics
from collections import Counter, defaultdict

import pytest

from cohort_analytics.ml.training import pass_probability
from cohort_analytics.plans import early_warning, ingest, risk_review, student_master, zone
from cohort_analytics.schema import RECORD_COLUMNS


def test_master_prefers_the_current_export(spark):
    rng = random.Random(6)
    fields = {"age": "double", "attendance_rate": "double", "private_tutoring": "boolean", "gender": "string"}

    def export(label):
        schema = "student_id long, " + ", ".join(f"{name} {kind}" for name, kind in fields.items()) + f", {label} string"
        rows = []
        for _ in range(60):
            row = (rng.choice([17.0, 18.0, float("nan")]), rng.choice([0.9, 88.0, 250.0]), rng.random() < 0.5, rng.choice("FM"))
            rows.append((rng.randint(1, 25), *(v if rng.random() < 0.6 else None for v in row), rng.choice(["y", "0", "?"])))
        return rows, schema

    def cleaned(rows):
        of_student = defaultdict(lambda: defaultdict(set))
        for student, age, rate, tutoring, gender, label in rows:
            rate = None if rate is None else min(1.0, rate / 100 if rate > 1 else rate)
            values = (None if age is None or age != age else age, rate, tutoring, gender, {"y": "Pass", "0": "Fail"}.get(label))
            for name, value in zip([*fields, "pass_fail"], values, strict=True):
                of_student[student][name] |= {value} - {None}
        return {student: {name: min(v) for name, v in found.items() if v} for student, found in of_student.items()}

    exports = export("pass_fail"), export("final_result")
    found = student_master.merge_exports(*(spark.createDataFrame(*one) for one in exports))
    new, old = (cleaned(rows) for rows, _ in exports)
    rows = {r["student_id"]: r.asDict() for r in found.collect()}
    assert rows.keys() == new.keys() | old.keys()
    for student, row in rows.items():
        a, b = new.get(student, {}), old.get(student, {})
        assert {name: row[name] for name in RECORD_COLUMNS if row[name] is not None} == b | a
        assert row["legacy_fields"] == len(b.keys() - a.keys())
        assert row["conflicts"] == sum(a[name] != b[name] for name in a.keys() & b.keys())
    again = student_master.merge_exports(found, found.limit(0))
    assert again.select(*RECORD_COLUMNS).exceptAll(found.select(*RECORD_COLUMNS)).isEmpty()


def test_probability_bands(spark):
    rows = [(0.0, "Fail"), (0.1, "Pass"), (0.7, "Pass"), (0.6999999, "Fail"), (1.0, "Pass"), (0.95, "Fail")]
    bands = risk_review.probability_bands(spark.createDataFrame(rows, "p double, label string"), "p", "label").orderBy("band_index").collect()
    assert [b["students"] for b in bands] == [1, 1, 0, 0, 0, 0, 1, 1, 0, 2]
    assert [b["failed"] for b in bands] == [1, 0, 0, 0, 0, 0, 1, 0, 0, 1]
    assert bands[9]["pass_share"] == 0.5 and bands[9]["mean_pass_probability"] == 0.975 and bands[2]["pass_share"] is None
    assert bands[6]["failures_reached"] == pytest.approx(2 / 3) and bands[9]["students_reached"] == 1


def test_reasons_are_the_effect_of_typical_values(spark, small_dir):
    reasons = risk_review.watchlist_reasons(spark, small_dir).toPandas()
    watchlist = early_warning.early_warning_watchlist(spark, small_dir).toPandas()
    assert sorted(reasons["student_id"].unique()) == sorted(watchlist["student_id"])
    model = early_warning.current_model(spark, small_dir)
    cohort = spark.read.parquet(f"{small_dir}/new_cohort.parquet")

    def probabilities(frame):
        return dict(pass_probability(model.transform(frame), early_warning.model_labels(model)).select("student_id", "pass_probability").collect())

    own = probabilities(cohort)
    for feature, found in reasons.groupby("feature"):
        assert len(found) == len(watchlist) and found["typical_value"].nunique() == 1
        typical = float(found["typical_value"].iloc[0])
        changed = probabilities(cohort.withColumn(feature, risk_review.F.lit(typical).cast(dict(cohort.dtypes)[feature])))
        for student, value, gain in found[["student_id", "student_value", "gain"]].itertuples(index=False):
            assert gain == pytest.approx(changed[student] - own[student], abs=1e-12)
            assert value != typical or gain == 0
    for _, found in reasons.groupby("student_id"):
        assert found.sort_values(["gain", "feature"], ascending=[False, True])["reason_rank"].tolist() == list(range(1, 10))


def test_watchlist_and_accuracy_follow_the_predictions(spark, small_dir):
    scored = early_warning.predict_pass_fail(spark, small_dir).collect()
    known = [r for r in scored if r["actual_pass_fail"] is not None]
    right = sum(r["predicted_pass_fail"] == r["actual_pass_fail"] for r in known)
    accuracy = early_warning.prediction_accuracy(spark, small_dir).first().asDict()
    assert pytest.approx(right / len(known), abs=1e-4) in accuracy.values() and len(known) in accuracy.values()
    risky = sorted((r["pass_probability"], r["student_id"]) for r in scored if r["actual_pass_fail"] is None and r["pass_probability"] < 0.5)
    listed = early_warning.early_warning_watchlist(spark, small_dir).orderBy("watch_rank").collect()
    assert [(r["pass_probability"], r["student_id"], r["watch_rank"]) for r in listed] == [(*r, k) for k, r in enumerate(risky, 1)]


def test_watchlist_groups_and_model_ranks(spark, small_dir):
    groups = risk_review.watchlist_by_group(spark, small_dir).collect()
    scored = early_warning.predict_pass_fail(spark, small_dir)
    assert sum(r["at_risk_students"] for r in groups) == early_warning.early_warning_watchlist(spark, small_dir).count()
    assert sum(r["pending_students"] for r in groups) == scored.where("actual_pass_fail is null").count()
    assert all(r["at_risk_students"] <= r["pending_students"] for r in groups) and {r["gender"] for r in groups} <= {"female", "male", None}
    ranked = risk_review.model_comparison(spark, small_dir).orderBy("model_rank").collect()
    selected = early_warning.train_early_warning_model(spark, small_dir).where("selected").first()["model"]
    sizes = dict(early_warning.train_test_split(spark, small_dir).collect())
    assert ranked[0]["model"] == selected and len(ranked) == 4
    assert all(r["accuracy"] > r["majority_share"] and r["holdout_rows"] == sizes["test"] for r in ranked)


def test_income_medians_and_published_records(spark, small_dir):
    raw = [r.asDict() for r in spark.read.parquet(f"{small_dir}/student_raw.parquet").distinct().collect()]
    every = spark.read.parquet(f"{small_dir}/student_raw.parquet").collect()
    incomes = defaultdict(list)
    for r in every:
        if r["parental_education_level"] is not None and r["family_income"] is not None and r["family_income"] == r["family_income"]:
            incomes[r["parental_education_level"]].append(r["family_income"])
    medians = {r["parental_education_level"]: (r["n_income"], r["median_income"]) for r in zone.income_median_by_education_job(spark, small_dir).collect()}
    assert medians == {level: (len(v), statistics.median_low(v)) for level, v in incomes.items()}

    published = ingest.publish_student_records(spark, small_dir).collect()
    assert len(published) == len(raw)
    sleep = defaultdict(list)
    for r in raw:
        if r["sleep_hours"] is not None:
            sleep[r["pass_fail"]].append(r["sleep_hours"])
    expected = Counter()
    for r in raw:
        value = r["sleep_hours"]
        if value is None and r["pass_fail"] in sleep and r["pass_fail"] is not None:
            value = statistics.fmean(sleep[r["pass_fail"]])
        expected[value if value is None else round(value, 6)] += 1
    found = Counter(round(r["sleep_hours"], 6) for r in published)
    # Rows without a label, or with one that has no sleep values, take the mean of the column.
    assert sum((found - expected).values()) == expected[None]
    totals = ingest.ingest_end_to_end(spark, small_dir).collect()
    assert {r["pass_fail"]: r["published_rows"] for r in totals} == dict(Counter(r["pass_fail"] for r in raw))
