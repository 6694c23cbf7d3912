"""Checks on data in motion: lost records, batches written twice, and cohorts unlike the training data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohort_analytics.functions.numeric import nan_to_null
from cohort_analytics.operators.cleaning import business_columns
from cohort_analytics.plans.zone import clean_for_training
from cohort_analytics.schema import CATEGORICAL_FEATURES, ID_COLUMN, NUMERIC_FEATURES
from cohort_analytics.sources.messages import decode_messages
from cohort_analytics.sources.tables import read_table
from cohort_analytics.streaming.live import MESSAGE_KEY

BATCH = "source_generated_at"


def reconcile_records(raw: DataFrame, messages: DataFrame, zone: DataFrame) -> DataFrame:
    """Where each student's records are: rows in the export, messages, rows in the clean zone, and a status.

    ``messages`` are decoded; deliveries of one message count once. The status names the first
    place that lacks the student. Rows without a student are left out.
    """
    delivered = messages.where(F.col(ID_COLUMN).isNotNull()).dropDuplicates(MESSAGE_KEY)
    places = {"raw_rows": raw, "messages": delivered, "clean_rows": zone}
    # All sources take part in one aggregate, which adds up each source's rows before the shuffle.
    rows = None
    for place, found in places.items():
        marks = [F.lit(int(name == place)).cast("long").alias(name) for name in places]
        found = found.where(F.col(ID_COLUMN).isNotNull()).select(ID_COLUMN, *marks)
        rows = found if rows is None else rows.unionByName(found)
    status = (
        F.when(F.col("raw_rows") == 0, "not_in_raw")
        .when(F.col("messages") == 0, "not_published")
        .when(F.col("clean_rows") == 0, "not_stored")
        .otherwise("complete")
    )
    return rows.groupBy(ID_COLUMN).agg(*[F.sum(name).alias(name) for name in places]).withColumn("status", status)


def audit_batches(zone: DataFrame) -> DataFrame:
    """One row per batch of a clean zone: its rows, whether it was written twice, and records seen in earlier batches.

    A batch is all rows with one processing time. A record counts as repeated in every batch
    but its first, so the first batch of each record tells all repeats without comparing batches.
    """
    record = business_columns(zone)
    copies = zone.groupBy(*zone.columns).agg(F.count(F.lit(1)).alias("copies"))
    of_batch = copies.groupBy(*record, BATCH).agg(
        F.sum("copies").alias("stored_rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.min("copies").alias("fewest_copies"),
        F.min("kafka_received_at").alias("first_received_at"),
        F.max("kafka_received_at").alias("last_received_at"),
    )
    first = of_batch.groupBy(*record).agg(F.min(BATCH).alias(BATCH))
    new_records = first.groupBy(BATCH).agg(F.count(F.lit(1)).alias("new_records"))
    batches = of_batch.groupBy(BATCH).agg(
        F.sum("stored_rows").alias("stored_rows"),
        F.sum("distinct_rows").alias("distinct_rows"),
        (F.min("fewest_copies") > 1).alias("written_twice"),
        F.count(F.lit(1)).alias("records"),
        F.min("first_received_at").alias("first_received_at"),
        F.max("last_received_at").alias("last_received_at"),
    )
    repeated = F.col("records") - F.coalesce("new_records", F.lit(0))
    return batches.join(new_records, BATCH, "left").select(
        BATCH, "stored_rows", "distinct_rows", "written_twice", repeated.alias("repeated_records"),
        "first_received_at", "last_received_at",
    )


def _feature_moments(rows: DataFrame, side: str) -> DataFrame:
    """feature, and the share of missing values, mean and deviation on one side, from a single pass."""
    figures = []
    for name in NUMERIC_FEATURES + CATEGORICAL_FEATURES:
        is_number = name in NUMERIC_FEATURES
        value = nan_to_null(F.col(name)) if dict(rows.dtypes)[name] == "double" else F.col(name)
        nothing = F.lit(None).cast("double")
        figures.append(F.struct(
            F.lit(name).alias("feature"),
            F.avg(value.isNull().cast("double")).alias(f"{side}_missing"),
            (F.avg(value) if is_number else nothing).alias(f"{side}_mean"),
            (F.stddev_samp(value) if is_number else nothing).alias(f"{side}_std"),
        ))
    return rows.agg(F.array(*figures).alias("figures")).select(F.inline("figures"))


def feature_drift(training: DataFrame, cohort: DataFrame) -> DataFrame:
    """How far each model feature of a cohort departs from the training rows.

    The shares of missing values on both sides; for numbers the shift of the mean in standard
    deviations of the training rows (NULL if these don't vary); for categories the share of the cohort's
    rows with a value that the training rows lack. NaN counts as missing.
    """
    values = None
    for in_cohort, rows in enumerate((training, cohort)):
        text = [nan_to_null(F.col(c)) if dict(rows.dtypes)[c] == "double" else F.col(c) for c in CATEGORICAL_FEATURES]
        pairs = [F.struct(F.lit(c).alias("feature"), v.cast("string").alias("value")) for c, v in zip(CATEGORICAL_FEATURES, text, strict=True)]
        side = rows.select(F.explode(F.array(*pairs)).alias("p"), F.lit(in_cohort).alias("in_cohort")).select("p.*", "in_cohort")
        values = side if values is None else values.unionByName(side)
    known = values.groupBy("feature", "value").agg(F.sum("in_cohort").alias("n"), F.min("in_cohort").alias("unseen"))
    unseen = F.sum(F.when(F.col("value").isNotNull(), F.col("n") * F.col("unseen")).otherwise(0))
    categories = known.groupBy("feature").agg(F.try_divide(unseen, F.sum("n")).alias("unseen_share"))
    moments = _feature_moments(training, "training").join(_feature_moments(cohort, "cohort"), "feature")
    shift = F.try_divide(F.col("cohort_mean") - F.col("training_mean"), F.col("training_std"))
    return moments.join(categories, "feature", "left").select(
        "feature", "training_missing", "cohort_missing", shift.alias("std_diff"), "unseen_share"
    )


def reconcile_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follows every student from the raw export through the message stream to the clean zone."""
    messages = decode_messages(read_table(spark, data_dir, "student_messages"))
    return reconcile_records(
        read_table(spark, data_dir, "student_raw"), messages, read_table(spark, data_dir, "clean_records")
    )


def clean_zone_batch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audits the stored clean zone batch by batch."""
    return audit_batches(read_table(spark, data_dir, "clean_records"))


def training_cohort_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compares the new cohort with the rows that the early-warning model learns from."""
    training = clean_for_training(read_table(spark, data_dir, "clean_records"), check=False)
    return feature_drift(training, read_table(spark, data_dir, "new_cohort"))
