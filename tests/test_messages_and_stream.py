"""Message codec and micro-batch consumer on hand-built messages.

Every record and message below is made up for the test.
"""

import json
import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from cohort_analytics.plans import ingest
from cohort_analytics.schema import ENVELOPE_SCHEMA, ID_RECORD_SCHEMA, RECORD_FIELDS
from cohort_analytics.sources.messages import (
    decode_messages,
    decode_payload,
    encode_records_json,
    quarantine_bad_messages,
    with_validation,
)
from cohort_analytics.streaming import consumer
from cohort_analytics.streaming.consumer import (
    BadMessages,
    ZonePaths,
    batch_label_counts,
    checked_batch,
    make_batch_handler,
    run_consumer,
)
from cohort_analytics.streaming.transport import FileTopic

GOOD = {"student_id": 1, "gender": "Female", "age": 18.0, "parental_education_level": 4.0, "family_income": 40000.0,
        "daily_study_hours": 3.5, "attendance_rate": 92.0, "sleep_hours": 30.0, "stress_level": None,
        "motivation_score": 55.0, "private_tutoring": False, "internet_quality": 3.0, "math_score": 120.0,
        "reading_score": 61.0, "writing_score": -5.0, "pass_fail": "Pass"}


def _envelopes(spark, values, start=0):
    rows = [(None, v if isinstance(v, bytes) else v.encode(), "student_stream", 0, start + i, None, 0)
            for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, ENVELOPE_SCHEMA)
    return df.withColumn("timestamp", F.timestamp_seconds(F.lit(1_700_000_000) + F.col("offset")))


def _msg(**changes):
    rec = dict(GOOD)
    rec.update(changes)
    return json.dumps({k: v for k, v in rec.items() if v is not None})


def test_a_checked_batch_keeps_only_the_text_of_bad_messages(spark):
    checked = checked_batch(_envelopes(spark, [_msg(comment="long " * 1000), "{bad"]))
    assert not {"key", "value"} & set(checked.columns)
    kept = {row["offset"]: (row["reason"], row["value_text"], row["student_id"]) for row in checked.collect()}
    assert kept == {0: (None, None, 1), 1: ("not_object", "{bad", None)}


def test_a_checked_batch_is_dealt_among_tasks(spark):
    merge = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(merge)
    spark.conf.set(merge, "false")
    try:
        one_task = _envelopes(spark, [_msg(student_id=i % 2) for i in range(400)]).coalesce(1)
        sizes = Counter(row[0] for row in checked_batch(one_task).select(F.spark_partition_id()).collect())
    finally:
        spark.conf.set(merge, before)
    assert sum(sizes.values()) == 400 and max(sizes.values()) <= 100


def test_decode_keeps_good_fields_and_nulls_bad_ones(spark):
    values = [
        _msg(),
        _msg(age="eighteen", family_income="40,000"),
        _msg(student_id=1.5, private_tutoring="yes"),
        '{"final_result": "passed", "gender": "Male", "Age": 20, "comment": "überaus lang"}',
        "{bad", "null", "", "not json at all", '[{"age": 18}]',
    ]
    out = decode_messages(_envelopes(spark, values)).orderBy("offset").collect()
    assert out[0]["age"] == 18.0 and out[0]["student_id"] == 1 and out[0]["private_tutoring"] is False
    assert out[1]["age"] is None and out[1]["family_income"] is None and out[1]["math_score"] == 120.0
    assert out[2]["student_id"] is None and out[2]["private_tutoring"] is None and out[2]["age"] == 18.0
    assert out[3]["gender"] == "Male" and out[3]["pass_fail"] is None and out[3]["age"] is None
    for r in out[4:]:
        assert all(r[name] is None for name, _ in RECORD_FIELDS) and r["student_id"] is None


def test_only_strict_json_objects_are_valid(spark):
    bad = ["{'age': 18}", '{"age": 18} junk', '{"age": 18}, {"age": 19}', '{"age": 18}}']
    values = [*bad, ' {"age": 18, "x": [{"y": null}]} ']
    out = quarantine_bad_messages(_envelopes(spark, values)).collect()
    assert {r["offset"]: r["reason"] for r in out} == {k: "not_object" for k in range(4)}
    assert [r["age"] for r in decode_messages(_envelopes(spark, values)).orderBy("offset").collect()] == [None] * 4 + [18.0]


def test_quarantine_reasons(spark):
    values = [_msg(), _msg(age="eighteen"), _msg(student_id=2.5), _msg(private_tutoring=1), _msg(gender=7),
              "{bad", "null", "", '{"unknown": {"nested": true}}', b"{\"gender\": \"\xff\"}"]
    got = {r["offset"]: r["reason"] for r in quarantine_bad_messages(_envelopes(spark, values)).collect()}
    assert got == {1: "bad_field", 2: "bad_field", 3: "bad_field", 5: "not_object", 6: "not_object",
                   7: "not_object", 9: "not_object"}


def test_encode_round_trip(spark):
    rng = random.Random(1)
    rows = []
    for i in range(300):
        rec = {"student_id": i}
        for name, kind in RECORD_FIELDS:
            if rng.random() < 0.2:
                rec[name] = None
            elif kind.typeName() == "double":
                rec[name] = rng.choice([rng.random() * 1e5, float(rng.randint(-5, 120)), 1e-7, 0.1 + 0.2])
            elif kind.typeName() == "boolean":
                rec[name] = rng.random() < 0.5
            else:
                rec[name] = rng.choice(["Pass", " Passed ", "héllo \"quoted\" ✓", "", "line\nbreak"])
        rows.append(rec)
    schema = "student_id long, " + ", ".join(f"{n} {k.simpleString()}" for n, k in RECORD_FIELDS)
    df = spark.createDataFrame([tuple(r[c] for c in ["student_id"] + [n for n, _ in RECORD_FIELDS]) for r in rows],
                               schema)
    encoded = encode_records_json(df)
    for r in encoded.collect():
        obj = json.loads(r["json"])
        assert None not in obj.values()
    back = decode_messages(_envelopes(spark, [r["json"] for r in encoded.collect()]))
    cols = ["student_id"] + [n for n, _ in RECORD_FIELDS]
    assert sorted(tuple(r) for r in back.select(*cols).collect()) == sorted(tuple(r) for r in df.collect())


def _write_batch(spark, path, values, start):
    _envelopes(spark, values, start).coalesce(1).write.mode("append").parquet(path)


def _records(i, n):
    return [_msg(student_id=i * 100 + k, math_score=float(50 + k)) for k in range(n)]


def test_stream_batches_restart_and_replay(spark, scratch):
    topic = FileTopic(f"{scratch}/topic", max_files_per_trigger=1)
    root = f"{scratch}/zone"
    first = _records(1, 5) + [_records(1, 1)[0]]  # one copy inside the batch
    _write_batch(spark, topic.path, first, 0)
    run_consumer(spark, topic, root)
    second = _records(2, 4) + [_records(1, 1)[0]]  # one record seen in the earlier batch
    _write_batch(spark, topic.path, second, 100)
    run_consumer(spark, topic, root)
    paths = ZonePaths(root)
    zone = spark.read.parquet(paths.clean)
    assert {r["batch_id"]: r["count"] for r in zone.groupBy("batch_id").count().collect()} == {0: 5, 1: 5}
    # A restart with nothing new adds nothing.
    run_consumer(spark, topic, root)
    assert spark.read.parquet(paths.clean).count() == 10
    # Cleaning rules: percent attendance rescaled, ranges clamped.
    row = zone.where(F.col("student_id") == 100).first()
    assert row["attendance_rate"] == pytest.approx(0.92) and row["sleep_hours"] == 24.0 and row["writing_score"] == 0.0
    metrics = spark.read.parquet(paths.metrics).orderBy("batch_id").collect()
    assert [m["cleaned_rows"] for m in metrics] == [5, 5]

    # A batch that fails after writing its files is run again and replaces its own output.
    _write_batch(spark, topic.path, _records(3, 3), 200)
    calls = []

    def crash_once(batch_id):
        calls.append(batch_id)
        if len(calls) == 1:
            raise RuntimeError("simulated crash after the write")

    with pytest.raises(Exception):
        run_consumer(spark, topic, root, after_write=crash_once)
    assert spark.read.parquet(paths.clean).where("batch_id = 2").count() == 3
    run_consumer(spark, topic, root, after_write=crash_once)
    final = spark.read.parquet(paths.clean)
    assert {r["batch_id"]: r["count"] for r in final.groupBy("batch_id").count().collect()} == {0: 5, 1: 5, 2: 3}


def test_a_resumed_batch_is_dealt_among_tasks(spark, scratch, monkeypatch):
    topic = FileTopic(f"{scratch}/topic")
    topic.write(spark.createDataFrame([(_msg(student_id=i),) for i in range(400)], "value string").coalesce(1))
    largest = []

    def kept(batch):
        checked = checked_batch(batch)
        largest.append(max(row["count"] for row in checked.groupBy(F.spark_partition_id()).count().collect()))
        return checked

    def stop(batch_id):
        raise RuntimeError("stopped on purpose")

    monkeypatch.setattr(consumer, "checked_batch", kept)
    merge = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(merge)
    spark.conf.set(merge, "false")
    try:
        with pytest.raises(Exception, match="stopped on purpose"):
            run_consumer(spark, topic, f"{scratch}/consumer", after_write=stop)
        run_consumer(spark, topic, f"{scratch}/consumer")
    finally:
        spark.conf.set(merge, before)
    assert len(largest) == 2 and max(largest) <= 100
    assert spark.read.parquet(ZonePaths(f"{scratch}/consumer").clean).count() == 400


def test_bad_message_modes(spark, scratch):
    batch = _envelopes(spark, _records(4, 3) + ["{bad", _msg(age="x")])
    keep = ZonePaths(f"{scratch}/keep")
    make_batch_handler(keep, "keep")(batch, 0)
    assert spark.read.parquet(keep.clean).count() == 5
    assert spark.read.parquet(keep.quarantine).count() == 2
    quarantine = ZonePaths(f"{scratch}/quarantine")
    make_batch_handler(quarantine, "quarantine")(batch, 0)
    assert spark.read.parquet(quarantine.clean).count() == 3
    with pytest.raises(BadMessages):
        make_batch_handler(ZonePaths(f"{scratch}/fail"), "fail")(batch, 0)
    empty = ZonePaths(f"{scratch}/empty")
    make_batch_handler(empty, "keep")(batch.limit(0), 0)
    from cohort_analytics.sources.tables import path_exists

    assert not path_exists(spark, empty.clean)


def test_a_batch_is_read_once(spark, scratch):
    sent = _envelopes(spark, _records(5, 4) + ["{bad", _msg(student_id=9, family_income=None)])
    read = spark.sparkContext.accumulator(0)
    batch = spark.createDataFrame(sent.rdd.map(lambda row: (read.add(1), row)[1]), ENVELOPE_SCHEMA)
    paths = ZonePaths(scratch)
    make_batch_handler(paths)(batch, 0)
    assert read.value == 6
    assert spark.read.parquet(paths.clean).count() == 6


def test_label_counts_read_a_batch_once(spark):
    labels = ["Pass", "Pass", " pass ", "1", "no", "?", "", None, None]
    batch = spark.createDataFrame([(label,) for label in labels], "pass_fail string").persist()
    counts = batch_label_counts(batch, 7)
    assert counts._jdf.queryExecution().sparkPlan().toString().count("InMemoryTableScan") == 1
    assert counts.dtypes == [("batch_id", "bigint"), ("kind", "string"), ("label", "string"), ("n", "bigint")]
    expected = {("raw", label): n for label, n in Counter(labels).items()}
    expected |= {("normalised", "Pass"): 4, ("normalised", "Fail"): 1, ("normalised", None): 4}
    assert sorted(map(str, counts.collect())) == sorted(f"Row(batch_id=7, kind={k!r}, label={v!r}, n={n})" for (k, v), n in expected.items())
    assert batch_label_counts(batch.limit(0), 7).collect() == []
    batch.unpersist()


def test_batch_label_counts_add_up(spark, small_dir):
    counts = ingest.batch_label_counts(spark, small_dir)
    assert counts.dtypes == [("batch_id", "bigint"), ("kind", "string"), ("label", "string"), ("n", "bigint")]
    rows = counts.collect()
    cleaned = ingest.clean_messages_as_one_batch(spark, small_dir).collect()
    raw = {r["label"]: r["n"] for r in rows if r["kind"] == "raw"}
    assert raw == dict(Counter(r["pass_fail"] for r in cleaned))
    assert sum(r["n"] for r in rows if r["kind"] == "normalised") == len(cleaned)
    assert {r["label"] for r in rows if r["kind"] == "normalised"} <= {"Pass", "Fail", None}


def test_ingest_reads_the_export_and_the_topic_once(spark, scratch, monkeypatch):
    first = GOOD | {"stress_level": 4.0}
    records = [first, first]  # a row that comes twice is published once
    records += [first | {"student_id": 2}, first | {"student_id": 3, "family_income": None}]  # the same message as the first
    records += [first | {"pass_fail": None, "sleep_hours": None}, first | {"pass_fail": "no", "age": math.nan, "stress_level": None}]
    read = {"export": spark.sparkContext.accumulator(0), "topic": spark.sparkContext.accumulator(0)}

    def counted(rows, place):
        seen = read[place]
        return spark.createDataFrame(rows.rdd.map(lambda row: (seen.add(1), row)[1]), rows.schema)

    export = spark.createDataFrame([tuple(r[name] for name in ID_RECORD_SCHEMA.names) for r in records], ID_RECORD_SCHEMA)
    monkeypatch.setattr(ingest, "read_table", lambda *_: counted(export, "export"))
    monkeypatch.setattr(ingest, "decode_payload", lambda messages: decode_payload(counted(messages, "topic")))
    found = {row["pass_fail"]: tuple(row)[1:] for row in ingest.ingest_end_to_end(spark, "", scratch).collect()}
    assert found == {"Pass": (3, 1), None: (1, 1), "no": (1, 1)}
    assert {place: seen.value for place, seen in read.items()} == {"export": 6, "topic": 5}


def test_missing_stress_takes_its_band_median(spark, small_dir):
    before = spark.read.parquet(f"{small_dir}/student_raw.parquet")
    after = ingest.impute_banded_median(spark, small_dir)
    assert after.columns == before.columns and after.count() == before.count()

    def by_band(rows):
        found = defaultdict(list)
        for r in rows:
            score = r["motivation_score"]
            found[None if score is None else min(4, max(0, math.ceil(score / 20) - 1))].append(r["stress_level"])
        return found

    filled = by_band(after.collect())
    for band, values in by_band(before.collect()).items():
        known = sorted(v for v in values if v is not None)
        expected = Counter(known) + Counter({known[(len(known) + 1) // 2 - 1]: len(values) - len(known)})
        assert Counter(filled[band]) == expected


def test_only_single_objects_count_as_objects(spark):
    """All values are made up for the test."""
    good = ['{}', ' {"age": 1}\n', '{"age": "x"}', '{"age": 1, "other": {"b": "}{"}}', '{"gender": "}{"}']
    bad = ['{"age": 1}{"age": 2}', '{"age": 1} x', '{"age": 1}\f', '{"age": 1}\u2028', '[{"age": 1}]', "null", "", '{"age": 1', '{"x": tru}']
    rows = spark.createDataFrame([(v, bytearray(v.encode())) for v in good + bad], "text string, value binary")
    reasons = {r["text"]: r["reason"] for r in with_validation(rows).collect()}
    assert [v for v in good + bad if reasons[v] == "not_object"] == bad
