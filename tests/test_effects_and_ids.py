"""Adjusted effects, restored ids and retraining against plain Python. All records here are made up for the test."""

import itertools
import random

import numpy as np
import pytest

from cohort_analytics.plans import effects, student_ids
from cohort_analytics.schema import RECORD_FIELDS


def test_slopes_match_a_direct_fit(spark):
    rng = np.random.default_rng(4)
    x = rng.normal([5, 1e6, 0.3], [1, 10, 0.01], (80, 3))
    y = 2 * x[:, 0] - 0.5 * x[:, 1] + rng.normal(size=80)
    rows = [(*map(float, row), 7.0, float(value), None) for row, value in zip(x, y)]
    rows += [(None, 1.0, 1.0, 7.0, 1.0, 1.0), (float("nan"), 1.0, 1.0, 7.0, 1.0, 1.0)]
    frame = spark.createDataFrame(rows, "a double, b double, c double, same double, y double, none double")
    found = {(r["outcome"], r["feature"]): r for r in effects.least_squares(frame, ["a", "b", "c", "same"], ["y", "none"]).collect()}
    centred = x - x.mean(axis=0)
    slopes, rest, *_ = np.linalg.lstsq(centred, y - y.mean(), rcond=None)
    errors = np.sqrt(rest[0] / (80 - 5) * np.diag(np.linalg.inv(centred.T @ centred)))
    for k, name in enumerate("abc"):
        row = found["y", name]
        assert row["n"] == 80
        assert row["slope_alone"] == pytest.approx(np.polyfit(centred[:, k], y, 1)[0], rel=1e-6)
        assert row["slope_adjusted"] == pytest.approx(slopes[k], rel=1e-6)
        assert row["std_error"] == pytest.approx(errors[k], rel=1e-6)
    assert found["y", "same"][2:] == (80, None, None, None)
    assert found["none", "a"][2:] == (0, None, None, None)


def test_dependent_features_have_no_slope_of_their_own(spark):
    rows = [(float(k % 7), 2.0 * (k % 7) + 1, float(k % 5), float(k % 7 + 3 * (k % 5))) for k in range(35)]
    frame = spark.createDataFrame(rows, "a double, twice double, b double, y double")
    found = {r["feature"]: r for r in effects.least_squares(frame, ["a", "twice", "b"], ["y"]).collect()}
    assert found["a"]["slope_adjusted"] is None and found["twice"]["std_error"] is None
    assert found["a"]["slope_alone"] == pytest.approx(1) and found["b"]["slope_adjusted"] == pytest.approx(3)


def test_ids_match_all_pairs(spark):
    rng = random.Random(3)
    names = [name for name, _ in RECORD_FIELDS]
    schema = ", ".join(f"{name} {kind.simpleString()}" for name, kind in RECORD_FIELDS)
    choices = {"gender": ["F", "f", None], "family_income": [1.0, 2.0, None], "sleep_hours": [8.0, 30.0, None],
               "stress_level": [3.0, float("nan")], "attendance_rate": [0.5, 50.0]}
    record = lambda: tuple(rng.choice(choices.get(name, [None])) for name in names)
    raw = [(*record(), rng.randint(1, 12)) for _ in range(25)]
    zone = [(*record(), rng.choice([None, None, 99])) for _ in range(60)]

    def value(name, v, repair):
        if v is None or v != v:
            return None
        if repair and name == "attendance_rate":
            return min(1.0, v / 100 if v > 1 else v)
        return min(24.0, v) if repair and name == "sleep_hours" else v

    def fits(row, of_raw):
        pairs = [(name, value(name, a, False), value(name, b, True)) for name, a, b in zip(names, row, of_raw)]
        return all(a == b or (b is None and name in student_ids.FILLED) for name, a, b in pairs)

    expected = []
    for *row, own in zone:
        ids = {student for *of_raw, student in raw if fits(row, of_raw)}
        matched = (ids.pop(), "matched", 1) if len(ids) == 1 else (None, "none", len(ids))
        expected.append((*row, *((own, "stored", None) if own else matched)))
    both = [spark.createDataFrame(rows, f"{schema}, student_id long") for rows in (zone, raw + raw)]
    found = student_ids.restore_ids(*both)
    assert sorted(map(repr, map(tuple, found.collect()))) == sorted(map(repr, expected))
    assert {source for *_, source, _ in expected} == {"stored", "matched", "none"}
