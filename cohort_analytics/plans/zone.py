"""Jobs over the raw exports, the message table and the clean zone.

Scans and decoding, training preparation, clean-zone compaction, data
quality and label or score summaries.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohort_analytics.functions.labels import normalized_label
from cohort_analytics.functions.numeric import nan_to_null
from cohort_analytics.operators.cleaning import dedup_business
from cohort_analytics.operators.profiling import numeric_summary, range_report
from cohort_analytics.schema import (
    AUDIT_COLUMNS,
    CATEGORICAL_FEATURES,
    CLAMP_RANGES,
    LABEL_COLUMN,
    NUMERIC_FEATURES,
    SCORE_COLUMNS,
)
from cohort_analytics.session import new_run_dir
from cohort_analytics.sources.messages import decode_messages, encode_records_json, quarantine_bad_messages
from cohort_analytics.sources.tables import read_table
from cohort_analytics.streaming.compaction import newest_compaction, store_compaction

log = logging.getLogger(__name__)


def decode_messages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed fields of every message of the student topic, without cleaning."""
    return decode_messages(read_table(spark, data_dir, "student_messages"))


def quarantine_bad_messages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages whose value is not a JSON object or holds a wrongly typed field."""
    return quarantine_bad_messages(read_table(spark, data_dir, "student_messages"))


def encode_records_json_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The new cohort encoded as one JSON object per student, NULL fields left out."""
    return encode_records_json(read_table(spark, data_dir, "new_cohort"))


def with_normalized_label(df: DataFrame, threshold: float = 50.0) -> DataFrame:
    return df.withColumn("pass_fail_label", normalized_label(F.col(LABEL_COLUMN), threshold))


def label_counts(df: DataFrame) -> DataFrame:
    """Rows per raw label spelling and per normalised label (NULL is a group)."""
    raw = df.groupBy(F.col(LABEL_COLUMN).alias("label")).agg(F.count(F.lit(1)).alias("n"))
    norm = df.groupBy(normalized_label(F.col(LABEL_COLUMN)).alias("label")).agg(F.count(F.lit(1)).alias("n"))
    return raw.select(F.lit("raw").alias("kind"), "label", "n").unionByName(
        norm.select(F.lit("normalised").alias("kind"), "label", "n")
    )


def clean_for_training(zone: DataFrame, threshold: float = 50.0, check: bool = True) -> DataFrame:
    """Labelled rows for training: normalised label, known outcomes, business duplicates dropped.

    The raw label stays part of the duplicate key. Raises ``ValueError`` when
    the table has no label column, no feature column, or (with ``check``) no
    labelled row.
    """
    if LABEL_COLUMN not in zone.columns:
        raise ValueError("no pass_fail column to learn from")
    features = [c for c in NUMERIC_FEATURES + CATEGORICAL_FEATURES if c in zone.columns]
    if not features:
        raise ValueError("no feature column present")
    labelled = with_normalized_label(zone, threshold).where(F.col("pass_fail_label").isin("Pass", "Fail"))
    if check and labelled.isEmpty():
        raise ValueError("no row has a recognised pass/fail label")
    return dedup_business(labelled, AUDIT_COLUMNS)


def clean_for_training_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training preparation of the clean zone; logs the label counts it starts from."""
    zone = read_table(spark, data_dir, "clean_records")
    if log.isEnabledFor(logging.INFO):
        for r in label_counts(zone).collect():
            log.info("label %s %r: %d rows", r["kind"], r["label"], r["n"])
    return clean_for_training(zone)


def clean_zone_dedup_job(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Stores the clean zone with one row per business record, and returns what readers then see."""
    folder = folder or new_run_dir(spark, "compacted-zone")
    store_compaction(read_table(spark, data_dir, "clean_records"), folder, through=0)
    return spark.read.parquet(newest_compaction(spark, folder)[1])


def label_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label spellings and normalised labels of the clean zone with their row counts."""
    return label_counts(read_table(spark, data_dir, "clean_records"))


def score_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """n, mean, sample std, min and max of the three scores over the clean zone."""
    return numeric_summary(read_table(spark, data_dir, "clean_records"), SCORE_COLUMNS)


def income_median_by_education(raw: DataFrame) -> DataFrame:
    """Approximate median income per parental education level, as the stream cleaner uses it."""
    rows = raw.select(
        nan_to_null(F.col("parental_education_level")).alias("parental_education_level"),
        nan_to_null(F.col("family_income")).alias("family_income"),
    ).where(F.col("parental_education_level").isNotNull() & F.col("family_income").isNotNull())
    return rows.groupBy("parental_education_level").agg(
        F.count(F.lit(1)).alias("n_income"),
        F.percentile_approx("family_income", 0.5, 10000).alias("median_income"),
    )


def income_median_by_education_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return income_median_by_education(read_table(spark, data_dir, "student_raw"))


def data_quality_report(spark: SparkSession, data_dir: str,
                        tables=("student_raw", "student_raw_legacy", "new_cohort")) -> DataFrame:
    """Missing values, NaN and out-of-range counts per column of the raw student tables."""
    ranges = {name: (low, high) for name, low, high in CLAMP_RANGES}
    parts = [range_report(read_table(spark, data_dir, t), t, ranges) for t in tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
