"""Live stream tables against plain Python, with late, shuffled and repeated messages and restarts.

All messages are made up for the test.
"""

import datetime as dt
import json
import random
from collections import defaultdict

import pytest

from cohort_analytics.plans import early_warning
from cohort_analytics.schema import ENVELOPE_SCHEMA, RECORD_COLUMNS
from cohort_analytics.sources.tables import folder_names
from cohort_analytics.streaming.live import hourly_outcomes, latest_records, read_live_table, score_messages, update_live_table
from cohort_analytics.streaming.transport import FileTopic

START = dt.datetime(2026, 3, 1, 10, 30)


@pytest.fixture(scope="module")
def deliveries():
    rng = random.Random(3)
    messages = []
    for k in range(120):
        record = {"student_id": rng.randint(1, 9), "math_score": float(rng.randint(-20, 130)), "pass_fail": rng.choice(["Pass", "0", "?", " passed "])}
        record = {name: value for name, value in record.items() if rng.random() < 0.8}
        value = rng.choice(["{bad", "null"]) if k % 20 == 0 else json.dumps(record)
        # Equal times are decided by the offset. Some messages are days late.
        time = START + dt.timedelta(minutes=10 * rng.randint(0, 30), days=-5 * (k % 17 == 0))
        messages.append((None, bytearray(value.encode()), "student_stream", k % 3, k // 3, time, 0))
    return messages + rng.sample(messages, 40)


def record_of(message):
    try:
        return json.loads(message[1]) or {}
    except ValueError:
        return {}


def expected_latest(deliveries):
    of_student = defaultdict(list)
    for message in {m[2:5]: m for m in deliveries}.values():
        if "student_id" in record_of(message):
            of_student[record_of(message)["student_id"]].append(message)
    rows = {}
    for student, messages in of_student.items():
        newest = max(messages, key=lambda m: (m[5], m[4], m[3]))
        rows[student] = (*(record_of(newest).get(name) for name in RECORD_COLUMNS), newest[5], len(messages))
    return rows


def expected_hours(deliveries):
    hours = defaultdict(list)
    for message in {m[2:5]: m for m in deliveries}.values():
        hours[message[5].replace(minute=0)].append(record_of(message))
    rows = {}
    for hour, records in hours.items():
        labels = [{"Pass": 1, " passed ": 1, "0": 0}.get(r.get("pass_fail")) for r in records]
        scores = [min(100.0, max(0.0, r["math_score"])) for r in records if "math_score" in r]
        mean = pytest.approx(sum(scores) / len(scores)) if scores else None
        rows[hour] = (len(records), labels.count(1), labels.count(0), labels.count(None), mean, None, None)
    return rows


@pytest.mark.parametrize("figures, key, expected", [
    (latest_records, "student_id", expected_latest), (hourly_outcomes, "hour_start", expected_hours),
])
def test_any_order_of_arrival_gives_the_same_table(spark, scratch, deliveries, figures, key, expected):
    assert read_live_table(spark, f"{scratch}/none", figures, key).collect() == []
    for seed in range(2):
        arrived = random.Random(seed).sample(deliveries, len(deliveries))
        topic, root = FileTopic(f"{scratch}/topic-{seed}", max_files_per_trigger=1), f"{scratch}/live-{seed}"
        crashed = []

        def crash_once(batch_id):
            if batch_id == 1 and not crashed:
                crashed.append(batch_id)
                raise RuntimeError("made-up failure between a batch's write and its commit")

        for low in range(0, len(arrived), 60):
            spark.createDataFrame(arrived[low : low + 60], ENVELOPE_SCHEMA).coalesce(1).write.mode("append").parquet(topic.path)
            try:
                update_live_table(spark, topic, root, figures, crash_once)
            except Exception:
                update_live_table(spark, topic, root, figures, crash_once)
        assert crashed == [1]
        rows = read_live_table(spark, root, figures, key).collect()
        assert {r[key]: tuple(r)[1:] for r in rows} == expected(deliveries)
        assert len(rows) == len(expected(deliveries))


def test_stream_scores_equal_batch_scores(spark, scratch, small_dir):
    """Every message is scored once, and a restart changes nothing."""
    model = early_warning.current_model(spark, small_dir)
    messages = spark.read.schema(ENVELOPE_SCHEMA).parquet(f"{small_dir}/student_messages.parquet")
    topic = FileTopic(f"{scratch}/topic", max_files_per_trigger=1)
    for part in messages.randomSplit([1.0, 1.0], seed=1):
        part.coalesce(1).write.mode("append").parquet(topic.path)
        first = score_messages(spark, topic, f"{scratch}/scores", early_warning.score, model)
        count = first.count()
    again = score_messages(spark, topic, f"{scratch}/scores", early_warning.score, model)
    key = ["topic", "partition", "offset"]
    assert again.count() == count == again.select(*key).distinct().count()
    whole = early_warning.score_student_stream(spark, small_dir, f"{scratch}/whole")
    assert sorted(map(tuple, whole.collect()), key=str) == sorted(map(tuple, again.collect()), key=str)
    assert whole.where("pass_probability is null").isEmpty()


def test_messages_delivered_again_later_are_scored_once_without_kept_state(spark, scratch, small_dir, deliveries):
    model = early_warning.current_model(spark, small_dir)
    topic = FileTopic(f"{scratch}/topic")
    for low, high in ((0, 70), (40, 120), (0, len(deliveries))):
        spark.createDataFrame(deliveries[low:high], ENVELOPE_SCHEMA).write.mode("append").parquet(topic.path)
        scores = score_messages(spark, topic, f"{scratch}/scores", early_warning.score, model)
    expected = {m[2:5] for m in deliveries if m[1].startswith(b"{") and m[1] != b"{bad"}
    assert sorted(tuple(r)[:3] for r in scores.collect()) == sorted(expected)
    assert "state" not in folder_names(spark, f"{scratch}/scores/checkpoint")


def test_scoring_without_a_model_fails(spark, scratch):
    spark.createDataFrame([(1.0, "Pass")], "age double, pass_fail string").write.parquet(f"{scratch}/clean_records.parquet")
    with pytest.raises(FileNotFoundError):
        early_warning.saved_model(spark, scratch)
