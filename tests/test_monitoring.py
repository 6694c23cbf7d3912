"""Monitoring jobs against reference SQL and plain Python. All records are made up for the test."""

import random
import statistics
from collections import Counter

import pytest

from cohort_analytics.plans import monitoring, monitoring_sql
from cohort_analytics.schema import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from tests.helpers import compare


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_batch_audit_matches_sql(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    audit = monitoring.clean_zone_batch_audit(spark, path)
    compare(audit, monitoring_sql.CLEAN_ZONE_BATCH_AUDIT_SQL, path)


def test_batch_audit_finds_a_batch_written_twice(spark):
    first, second = [("a", 1), ("b", 1), ("b", 2)], [("b", 5), ("c", 5), ("c", 6)]
    rows = [(*r, "1") for r in first] + [(*r, "2") for r in second * 2]
    text = "record string, kafka_received_at int, source_generated_at string"
    found = {r["source_generated_at"]: tuple(r)[1:] for r in monitoring.audit_batches(spark.createDataFrame(rows, text)).collect()}
    assert found == {"1": (3, 3, False, 0, 1, 2), "2": (6, 3, True, 1, 5, 6)}


def test_reconciliation_counts_each_delivery_once(spark):
    rng = random.Random(2)
    ids = [None, *range(12)]
    raw, zone = ([rng.choice(ids[low:high]) for _ in range(60)] for low, high in ((0, 9), (3, 13)))
    messages = [("t", k % 2, k, rng.choice([None, 4, 5, 6, 7, 8, 11])) for k in range(80)]
    frames = [spark.createDataFrame([(i,) for i in side], "student_id long") for side in (raw, zone)]
    deliveries = spark.createDataFrame(messages + messages[:30], "topic string, partition int, offset long, student_id long")
    found = monitoring.reconcile_records(frames[0], deliveries, frames[1]).collect()
    counts = [Counter(raw), Counter(m[3] for m in messages), Counter(zone)]
    for row in found:
        n = tuple(count[row["student_id"]] for count in counts)
        places = zip(n, ("not_in_raw", "not_published", "not_stored"), strict=True)
        assert tuple(row)[1:] == (*n, next((status for here, status in places if not here), "complete"))
    assert sorted(row["student_id"] for row in found) == sorted(set(counts[0] + counts[1] + counts[2]) - {None})


def test_drift_against_plain_python(spark):
    rng = random.Random(4)

    def table(n, shift, levels):
        rows = []
        for _ in range(n):
            numbers = [rng.choice([None, float("nan"), rng.gauss(shift, 2)]) for _ in NUMERIC_FEATURES[:-1]] + [7.0]
            rows.append((*numbers, rng.choice([None, *levels]), rng.choice([True, None]), rng.choice([float("nan"), *levels])))
        return rows

    sides = table(80, 0, [1.0, 2.0]), table(50, 1, [2.0, 3.0, 0.0])
    names = NUMERIC_FEATURES + CATEGORICAL_FEATURES
    schema = ", ".join(f"{name} {'boolean' if name == 'private_tutoring' else 'double'}" for name in names)
    found = {r["feature"]: tuple(r)[1:] for r in monitoring.feature_drift(*(spark.createDataFrame(side, schema) for side in sides)).collect()}
    assert set(found) == set(names)
    for column, name in enumerate(names):
        old, new = ([row[column] for row in side if row[column] is not None and row[column] == row[column]] for side in sides)
        shift = unseen = None
        if name in CATEGORICAL_FEATURES:
            unseen = pytest.approx(sum(value not in old for value in new) / 50)
        elif name != NUMERIC_FEATURES[-1]:
            shift = pytest.approx((statistics.mean(new) - statistics.mean(old)) / statistics.stdev(old))
        assert found[name] == (pytest.approx(1 - len(old) / 80), pytest.approx(1 - len(new) / 50), shift, unseen)
