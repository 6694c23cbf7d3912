"""Ingest jobs: publish the raw export, consume the student topic into the clean zone.

Job state (topic files, the clean zone, checkpoints) lives under the shared
folder named by ``spark.checkpoint.dir`` unless a folder is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohort_analytics.functions.numeric import nan_to_null
from cohort_analytics.operators.cleaning import fill_group_medians
from cohort_analytics.schema import ID_COLUMN, LABEL_COLUMN, RECORD_COLUMNS
from cohort_analytics.session import kept_frames, new_run_dir, shared_dir
from cohort_analytics.sources.messages import decode_payload
from cohort_analytics.sources.tables import read_table, table_path
from cohort_analytics.streaming.consumer import (
    CLEAN_COLUMNS,
    ZonePaths,
    decode_batch,
    fill_microbatch,
    motivation_band,
    prepare_microbatch,
    read_zone,
    run_consumer,
)
from cohort_analytics.streaming.live import hourly_outcomes, latest_records, read_live_table, update_live_table
from cohort_analytics.streaming.producer import clean_for_publish, publish
from cohort_analytics.streaming.transport import FileTopic


def message_source(data_dir: str, max_files_per_trigger: int | None = None) -> FileTopic:
    """The student topic's envelope table of a data folder, as a stream source."""
    return FileTopic(table_path(data_dir, "student_messages"), max_files_per_trigger=max_files_per_trigger)


def publish_student_records(spark: SparkSession, data_dir: str, topic=None) -> DataFrame:
    """Producer job: clean the raw export and publish it; returns the published records.

    The records are read back from the topic and decoded, so the result is
    what a consumer receives.
    """
    topic = topic or FileTopic(new_run_dir(spark, "topics"))
    with kept_frames() as keep:
        records = clean_for_publish(read_table(spark, data_dir, "student_raw"), keep)
        publish(records, topic)
    return decode_payload(topic.read(spark)).select(*RECORD_COLUMNS)


def consume(spark: SparkSession, source, root: str | None = None, bad_messages: str = "keep") -> ZonePaths:
    """Run the consumer over everything available in ``source``; return its folders."""
    root = root or new_run_dir(spark, "consumer")
    run_consumer(spark, source, root, bad_messages=bad_messages, available_now=True)
    return ZonePaths(root)


def _clean_zone(spark: SparkSession, paths: ZonePaths) -> DataFrame:
    return read_zone(spark, paths.clean).select(*CLEAN_COLUMNS)


def consume_student_stream(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Consumer job over the student topic; returns the clean zone it wrote."""
    return _clean_zone(spark, consume(spark, message_source(data_dir), root))


def stream_batch_summary(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Per-batch consumer metrics: cleaned rows and score count, mean, std, min, max."""
    paths = consume(spark, message_source(data_dir), root)
    metrics = read_zone(spark, paths.metrics)
    first = ["batch_id", "cleaned_rows"]
    metrics = metrics.withColumn("batch_id", F.col("batch_id").cast("long"))  # read back from folder names as int
    return metrics.select(*first, *[c for c in metrics.columns if c not in first])


def batch_label_counts(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Rows per raw label and per normalised outcome of every batch the consumer stored."""
    counts = read_zone(spark, consume(spark, message_source(data_dir), root).labels)
    return counts.select(F.col("batch_id").cast("long").alias("batch_id"), "kind", "label", "n")


def clean_messages_as_one_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The consumer's cleaning of the whole message table as one batch, without a stream."""
    shared_dir(spark)
    # The fills read the prepared rows several times, so these are written once.
    base = prepare_microbatch(decode_batch(read_table(spark, data_dir, "student_messages"))).checkpoint()
    return fill_microbatch(base)


def impute_banded_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw export with missing stress filled by the median (the lower middle value) of the motivation band."""
    raw = read_table(spark, data_dir, "student_raw")
    stated = raw.withColumn("stress_level", nan_to_null(F.col("stress_level")))
    band = motivation_band(nan_to_null(F.col("motivation_score")))
    return fill_group_medians(stated, {"stress_level": band}, approximate=True)


def resume_student_stream(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """Go on with a consumer that stopped or failed, from the offsets stored under ``root``.

    Committed batches are not read again. A batch that was started but not
    committed is run again and replaces its own output. Returns the clean zone.
    """
    return _clean_zone(spark, consume(spark, message_source(data_dir), root))


def latest_student_records(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """One current record per student, kept from the message stream. Late messages never replace newer ones."""
    root = root or new_run_dir(spark, "latest-records")
    update_live_table(spark, message_source(data_dir), root, latest_records)
    return read_live_table(spark, root, latest_records, ID_COLUMN)


def hourly_outcome_dashboard(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Messages, outcomes and mean scores for each hour of message time, kept from the message stream."""
    root = root or new_run_dir(spark, "hourly-outcomes")
    update_live_table(spark, message_source(data_dir), root, hourly_outcomes)
    return read_live_table(spark, root, hourly_outcomes, "hour_start")


def ingest_end_to_end(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Raw export → producer → topic → consumer → clean zone, with rows and labels conserved.

    Returns published and stored rows per raw label. Raises when the stored
    total differs from the number of distinct published records.
    """
    root = root or new_run_dir(spark, "ingest")
    topic = FileTopic(f"{root}/topic")
    with kept_frames() as keep:
        records = clean_for_publish(read_table(spark, data_dir, "student_raw"), keep)
        publish(records, topic)
    paths = consume(spark, topic, f"{root}/consumer")
    published = decode_payload(topic.read(spark)).select(*RECORD_COLUMNS)
    stored = read_zone(spark, paths.clean)
    # Each distinct record with its copies: one reading of the topic gives the rows and the records of a label.
    distinct = published.groupBy(*RECORD_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    pub = distinct.groupBy(LABEL_COLUMN).agg(
        F.sum("copies").alias("published_rows"), F.count(F.lit(1)).alias("distinct_published")
    )
    sto = stored.groupBy(LABEL_COLUMN).agg(F.count(F.lit(1)).alias("stored_rows"))
    out = pub.join(sto, pub[LABEL_COLUMN].eqNullSafe(sto[LABEL_COLUMN]), "full").select(
        F.coalesce(pub[LABEL_COLUMN], sto[LABEL_COLUMN]).alias(LABEL_COLUMN),
        F.coalesce("published_rows", F.lit(0)).cast("long").alias("published_rows"),
        F.coalesce("stored_rows", F.lit(0)).cast("long").alias("stored_rows"),
        "distinct_published",
    ).persist()
    stored_total, distinct_published = out.agg(F.sum("stored_rows"), F.sum("distinct_published")).first()
    if stored_total != distinct_published:
        raise AssertionError(
            f"clean zone holds {stored_total} rows for {distinct_published} distinct published records"
        )
    return out.select(LABEL_COLUMN, "published_rows", "stored_rows")
