"""The consumer: decode, clean and store each micro-batch of student messages.

Each micro-batch is cleaned on its own: deduplication and medians see that
batch only, so the stream keeps no state between batches. The cleaned batch
is written under ``batch_id=<id>`` with dynamic partition overwrite, which
makes a retried batch replace its own earlier output rather than add to it;
together with the query checkpoint this gives each batch exactly once in
the clean zone. A per-batch metrics table and per-batch label counts are
written the same way, and messages that fail validation go to a
quarantine table.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohort_analytics.functions.binning import open_ended_label
from cohort_analytics.functions.labels import normalized_label
from cohort_analytics.operators.cleaning import (
    Keep,
    clamp_ranges,
    dedup_business,
    fill_group_medians,
    rescale_percent,
)
from cohort_analytics.schema import AUDIT_COLUMNS, CLAMP_RANGES, ID_COLUMN, LABEL_COLUMN, RECORD_COLUMNS, SCORE_COLUMNS
from cohort_analytics.session import kept_frames
from cohort_analytics.sources.messages import decode_payload, payload_fields, value_text, with_validation
from cohort_analytics.sources.tables import path_exists

log = logging.getLogger(__name__)

# Motivation bands used to fill stress: upper bounds and labels; NULL is its own band.
MOTIVATION_UPPERS = [20, 40, 60, 80]
MOTIVATION_LABELS = ["0-20", "21-40", "41-60", "61-80", "81-100"]

CLEAN_COLUMNS = [ID_COLUMN, *RECORD_COLUMNS, *AUDIT_COLUMNS]


def motivation_band(score: Column) -> Column:
    """The band of a motivation score, by which missing stress is filled."""
    return open_ended_label(score, MOTIVATION_UPPERS, MOTIVATION_LABELS)


def decode_batch(envelopes: DataFrame) -> DataFrame:
    """Payload fields and the message time of each envelope; ``final_result`` is not read."""
    decoded = decode_payload(envelopes)
    return decoded.select(ID_COLUMN, *RECORD_COLUMNS, F.col("timestamp").alias("kafka_received_at"))


def checked_batch(envelopes: DataFrame) -> DataFrame:
    """Each envelope's place, time, typed fields and ``reason``; the value's text only where it fails validation.

    A batch is read several times, so it is kept in this form, without the values as they were sent. Well
    compressed files give few tasks many messages, so the rows are dealt evenly among partitions.
    """
    checked = with_validation(envelopes)
    text = F.when(F.col("reason").isNotNull(), value_text("value")).alias("value_text")
    kept = checked.select("topic", "partition", "offset", "timestamp", "reason", text, *payload_fields(checked))
    return kept.hint("rebalance")


def prepare_microbatch(decoded: DataFrame) -> DataFrame:
    """Drop business duplicates, read attendance above 1 as a percentage, clamp ranges."""
    base = dedup_business(decoded, AUDIT_COLUMNS)
    return clamp_ranges(rescale_percent(base, "attendance_rate"), CLAMP_RANGES)


def fill_microbatch(base: DataFrame, processed_at: dt.datetime | None = None, keep: Keep | None = None) -> DataFrame:
    """Fill income, sleep and stress of a prepared batch and stamp its processing time.

    Income is filled by parental education, sleep by age and stress by motivation
    band (NULL motivation is its own band), each with the group's approximate
    median and then that of the partly filled column. ``base`` is read several
    times, so persist it or write it first; if it is persisted, ``keep`` saves
    computing the medians again for each join. ``source_generated_at`` is the
    batch's processing time.
    """
    stamp = F.lit(processed_at) if processed_at else F.current_timestamp()
    band = motivation_band(F.col("motivation_score"))
    keys = {"family_income": "parental_education_level", "sleep_hours": "age", "stress_level": band}
    out = fill_group_medians(base, keys, approximate=True, keep=keep)
    return out.withColumn("source_generated_at", stamp.cast("timestamp")).select(*CLEAN_COLUMNS)


def batch_summary(cleaned: DataFrame, batch_id: int) -> DataFrame:
    """Cleaned row count and count, mean, sample std, min and max of each score."""
    aggs = [F.count(F.lit(1)).alias("cleaned_rows")]
    for score in SCORE_COLUMNS:
        short = score.split("_")[0]
        c = F.col(score)
        aggs += [
            F.count(c).alias(f"{short}_count"),
            F.avg(c).alias(f"{short}_mean"),
            F.stddev_samp(c).alias(f"{short}_std"),
            F.min(c).alias(f"{short}_min"),
            F.max(c).alias(f"{short}_max"),
        ]
    return cleaned.agg(*aggs).select(F.lit(batch_id).cast("long").alias("batch_id"), "*")


def batch_label_counts(cleaned: DataFrame, batch_id: int) -> DataFrame:
    """Rows of one batch per raw label spelling and per normalised outcome; NULL is a group of either kind."""
    raw = cleaned.groupBy(F.col(LABEL_COLUMN).alias("label")).agg(F.count(F.lit(1)).alias("n"))
    # Both kinds come from one count of the rows; a union of two aggregates would count them twice.
    kinds = {"raw": F.col("label"), "normalised": normalized_label(F.col("label"))}
    both = F.array(*[F.struct(F.lit(kind).alias("kind"), label.alias("label"), "n") for kind, label in kinds.items()])
    counts = raw.select(F.inline(both)).groupBy("kind", "label").agg(F.sum("n").alias("n"))
    return counts.select(F.lit(batch_id).cast("long").alias("batch_id"), "kind", "label", "n")


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one batch under ``batch_id=<id>``, replacing that batch's earlier output only."""
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


@dataclass(frozen=True)
class ZonePaths:
    """Folders of the consumer: clean zone, its compacted copies, metrics, label counts, quarantine, checkpoint."""

    root: str

    @property
    def clean(self) -> str:
        return f"{self.root}/clean_zone"

    @property
    def compacted(self) -> str:
        return f"{self.root}/compacted_zone"

    @property
    def metrics(self) -> str:
        return f"{self.root}/batch_metrics"

    @property
    def labels(self) -> str:
        return f"{self.root}/batch_labels"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"


class BadMessages(Exception):
    """Raised by a batch in ``fail`` mode when it holds messages that fail validation."""


def make_batch_handler(
    paths: ZonePaths,
    bad_messages: str = "keep",
    after_write: Callable[[int], None] | None = None,
) -> Callable[[DataFrame, int], None]:
    """The ``foreachBatch`` callback.

    ``bad_messages``: ``keep`` decodes bad messages like any other (a
    non-object becomes an all-NULL record), ``quarantine`` keeps them out of
    the clean zone, ``fail`` stops the batch. In every mode they are written
    to the quarantine table. ``after_write`` runs after the batch's files are
    written and before Spark commits the batch.
    """
    if bad_messages not in ("keep", "quarantine", "fail"):
        raise ValueError("bad_messages is keep, quarantine or fail")

    def handle(batch: DataFrame, batch_id: int) -> None:
        processed_at = dt.datetime.now(dt.timezone.utc)
        with kept_frames() as keep:
            checked = keep(checked_batch(batch))
            if checked.isEmpty():  # asked of the kept rows, so the source is read once
                return
            bad = checked.where(F.col("reason").isNotNull())
            if bad_messages == "fail" and not bad.isEmpty():
                raise BadMessages(f"batch {batch_id} holds messages that fail validation")
            write_batch(
                bad.select("topic", "partition", "offset", "timestamp", "reason", "value_text"),
                paths.quarantine,
                batch_id,
            )
            good = checked.where(F.col("reason").isNull()) if bad_messages == "quarantine" else checked
            records = good.select(ID_COLUMN, *RECORD_COLUMNS, F.col("timestamp").alias("kafka_received_at"))
            base = keep(prepare_microbatch(records))
            cleaned = keep(fill_microbatch(base, processed_at, keep))
            write_batch(cleaned, paths.clean, batch_id)
            write_batch(batch_summary(cleaned, batch_id).drop("batch_id"), paths.metrics, batch_id)
            write_batch(batch_label_counts(cleaned, batch_id).drop("batch_id"), paths.labels, batch_id)
            log.info("batch %d stored", batch_id)
            if after_write:
                after_write(batch_id)

    return handle


def run_consumer(
    spark: SparkSession,
    source,
    root: str,
    bad_messages: str = "keep",
    available_now: bool = True,
    trigger_seconds: int = 1,
    after_write: Callable[[int], None] | None = None,
):
    """Start (or resume) the consumer over ``source`` with its state under ``root``.

    With ``available_now`` the query processes what is there and stops;
    otherwise it triggers every ``trigger_seconds`` and the caller owns the
    returned query. Offsets are stored in the checkpoint under ``root``, so a
    restart resumes where the last committed batch ended.
    """
    paths = ZonePaths(root)
    handler = make_batch_handler(paths, bad_messages, after_write)
    writer = (
        source.read_stream(spark)
        .writeStream.foreachBatch(handler)
        .option("checkpointLocation", paths.checkpoint)
    )
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.trigger(processingTime=f"{trigger_seconds} seconds").start()


def read_zone(spark: SparkSession, path: str, columns=None) -> DataFrame:
    """A table written batch by batch; empty with the given columns when nothing was written."""
    if not path_exists(spark, path):
        if columns is None:
            raise FileNotFoundError(path)
        return spark.createDataFrame([], columns)
    return spark.read.parquet(path)
