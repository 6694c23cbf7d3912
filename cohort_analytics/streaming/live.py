"""Live tables: figures that a stream keeps up to date, however late or often messages arrive.

Spark's state store holds which messages were counted and what each key has so
far, so no batch reads earlier ones again. A batch stores the keys that it
changed under its batch id; the newest row of a key is its present state. A
retried batch replaces its own rows.

State grows with the number of messages, because a message may be delivered
again at any time. For large topics, set the session's state store to RocksDB.
Scores of messages are kept without state, see :func:`score_messages`.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohort_analytics.functions.labels import normalized_label
from cohort_analytics.operators.cleaning import clamp_ranges, rescale_percent
from cohort_analytics.schema import CLAMP_RANGES, ID_COLUMN, LABEL_COLUMN, RECORD_COLUMNS, SCORE_COLUMNS
from cohort_analytics.sources.messages import decode_messages, parse_values, payload_fields
from cohort_analytics.sources.tables import path_exists
from cohort_analytics.streaming.consumer import write_batch

#: What identifies a message; deliveries that are equal in it are copies.
MESSAGE_KEY = ["topic", "partition", "offset"]


def latest_records(messages: DataFrame) -> DataFrame:
    """Each student's newest record, its message time and the number of the student's messages.

    ``messages`` are decoded and distinct. The newest has the greatest time, then
    offset, partition and topic. It replaces the whole record, fields that it lacks included.
    """
    order = F.struct("kafka_received_at", "offset", "partition", "topic")
    newest = F.max_by(F.struct(*RECORD_COLUMNS, "kafka_received_at"), order).alias("newest")
    known = messages.where(F.col(ID_COLUMN).isNotNull())
    latest = known.groupBy(ID_COLUMN).agg(newest, F.count(F.lit(1)).alias("messages"))
    return latest.select(ID_COLUMN, "newest.*", "messages")


def hourly_outcomes(messages: DataFrame) -> DataFrame:
    """Messages, outcomes and mean scores per UTC hour of message time, over decoded, distinct messages."""
    second = F.unix_seconds("kafka_received_at")
    hour = F.timestamp_seconds(second - F.pmod(second, F.lit(3600))).alias("hour_start")
    label = normalized_label(F.col(LABEL_COLUMN))
    scores = clamp_ranges(messages, [r for r in CLAMP_RANGES if r[0] in SCORE_COLUMNS])
    return scores.groupBy(hour).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(label == "Pass").alias("passed"),
        F.count_if(label == "Fail").alias("failed"),
        F.count_if(label.isNull()).alias("other"),
        *[F.avg(score).alias(score.replace("_score", "_mean")) for score in SCORE_COLUMNS],
    )


def update_live_table(
    spark: SparkSession,
    source,
    root: str,
    figures: Callable[[DataFrame], DataFrame],
    after_write: Callable[[int], None] | None = None,
) -> None:
    """Brings the live table under ``root`` up to date with everything that ``source`` holds.

    ``figures`` aggregates decoded messages. Each message counts once, whatever the
    number of its deliveries. A restart goes on from the offsets stored under ``root``.
    ``after_write`` runs after a batch's files are written and before Spark commits it.
    """

    def store(changed: DataFrame, batch_id: int) -> None:
        write_batch(changed, f"{root}/changes", batch_id)
        if after_write:
            after_write(batch_id)

    messages = decode_messages(source.read_stream(spark)).dropDuplicates(MESSAGE_KEY)
    writer = figures(messages).writeStream.outputMode("update").foreachBatch(store)
    writer.option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start().awaitTermination()


def read_live_table(spark: SparkSession, root: str, figures: Callable[[DataFrame], DataFrame], key: str) -> DataFrame:
    """The newest row of each key; no rows before the first batch."""
    messages = decode_messages(spark.createDataFrame([], "value binary, topic string, partition int, offset long, timestamp timestamp"))
    schema = figures(messages).schema
    if not path_exists(spark, f"{root}/changes"):
        return spark.createDataFrame([], schema)
    changes = spark.read.parquet(f"{root}/changes")
    others = [name for name in schema.names if name != key]
    newest = changes.groupBy(key).agg(F.max_by(F.struct(*others), "batch_id").alias("newest"))
    return newest.select(key, "newest.*").select(*schema.names)


def score_messages(
    spark: SparkSession,
    source,
    root: str,
    score: Callable[[PipelineModel, DataFrame], DataFrame],
    model: PipelineModel,
) -> DataFrame:
    """Scores each message once, as it arrives, and returns all scores stored under ``root``.

    ``score`` applies the model to cleaned records. Attendance and sleep are brought
    into range as the consumer does. Messages that hold no JSON object are left out.
    The stored scores tell which messages came before, so no state is kept in memory.
    A batch looks only at those between its own smallest and largest offset. A retried
    batch replaces its own scores, so a restart neither loses nor repeats any.
    """
    path = f"{root}/batch_scores"

    def score_records(parsed: DataFrame, before: DataFrame | None = None) -> DataFrame:
        parsed = parsed.where("_is_object")
        records = parsed.select(*MESSAGE_KEY, *payload_fields(parsed)).dropDuplicates(MESSAGE_KEY)
        if before is not None:
            records = records.join(before.select(*MESSAGE_KEY), MESSAGE_KEY, "left_anti")
        cleaned = clamp_ranges(rescale_percent(records, "attendance_rate"), CLAMP_RANGES)
        return score(model, cleaned).select(
            *MESSAGE_KEY, ID_COLUMN, "predicted_pass_fail", "pass_probability", "actual_pass_fail"
        )

    def store(batch: DataFrame, batch_id: int) -> None:
        before = None
        if batch_id > 0 and path_exists(spark, path):
            low, high = batch.agg(F.min("offset"), F.max("offset")).first()
            stored = spark.read.schema(f"{schema}, batch_id bigint").parquet(path)
            before = stored.where((F.col("batch_id") < batch_id) & F.col("offset").between(low, high))
        write_batch(score_records(parse_values(batch), before), path, batch_id)

    messages = source.read_stream(spark)
    scored = score_records(parse_values(spark.createDataFrame([], messages.schema)))
    schema = ", ".join(f"{name} {kind}" for name, kind in scored.dtypes)
    writer = messages.writeStream.foreachBatch(store).option("checkpointLocation", f"{root}/checkpoint")
    writer.trigger(availableNow=True).start().awaitTermination()
    return spark.read.schema(schema).parquet(path).drop("batch_id") if path_exists(spark, path) else scored
