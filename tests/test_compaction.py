"""Compaction of a clean zone under readers and a running consumer. All records are made up for the test."""

import json

import pytest
from pyspark.sql import functions as F

from cohort_analytics.schema import ENVELOPE_SCHEMA
from cohort_analytics.streaming import compaction
from cohort_analytics.streaming.consumer import ZonePaths, run_consumer
from cohort_analytics.streaming.transport import FileTopic


@pytest.fixture
def consume(spark, scratch):
    topic = FileTopic(f"{scratch}/topic")

    def run(first, last):
        rows = [(None, json.dumps({"student_id": k}).encode(), "t", 0, k, None, 0) for k in range(first, last)]
        frame = spark.createDataFrame(rows, ENVELOPE_SCHEMA).withColumn("timestamp", F.timestamp_seconds(F.lit(first) + F.col("offset")))
        frame.write.mode("append").parquet(topic.path)
        run_consumer(spark, topic, f"{scratch}/zone")

    return run


def students(rows):
    return sorted(r["student_id"] for r in rows.collect())


def test_readers_see_the_old_zone_or_the_new_one(spark, scratch, consume):
    paths = ZonePaths(f"{scratch}/zone")
    assert not compaction.compact_clean_zone(spark, paths)
    consume(0, 5)
    consume(3, 8)
    stored = sorted([*range(5), *range(3, 8)])
    before = compaction.read_clean_zone(spark, paths)
    assert students(before) == stored

    # A compaction that was cut off has files and no success marker.
    settings = spark.sparkContext._jsc.hadoopConfiguration()
    settings.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    try:
        assert compaction.compact_clean_zone(spark, paths)
    finally:
        settings.unset("mapreduce.fileoutputcommitter.marksuccessfuljobs")
    assert students(compaction.read_clean_zone(spark, paths)) == stored

    assert compaction.compact_clean_zone(spark, paths) is True
    after = compaction.read_clean_zone(spark, paths)
    assert students(after) == list(range(8))
    assert students(before) == stored
    # The earliest times stay.
    assert {r["student_id"]: r["kafka_received_at"].timestamp() for r in after.collect()} == {k: k + 3.0 * (k >= 5) for k in range(8)}
    assert not compaction.compact_clean_zone(spark, paths)

    consume(7, 10)
    assert students(compaction.read_clean_zone(spark, paths)) == [*range(8), 7, 8, 9]
    assert compaction.compact_clean_zone(spark, paths)
    assert students(compaction.read_clean_zone(spark, paths)) == list(range(10))
