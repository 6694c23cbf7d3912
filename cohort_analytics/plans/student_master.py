"""One record per student, merged from the current and the older raw export."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohort_analytics.functions.labels import normalized_label
from cohort_analytics.operators.cleaning import clamp_ranges, rescale_percent
from cohort_analytics.schema import CLAMP_RANGES, ID_COLUMN, LABEL_COLUMN, RECORD_COLUMNS
from cohort_analytics.session import new_run_dir
from cohort_analytics.sources.records import conform_records
from cohort_analytics.sources.tables import read_table


def merge_exports(current: DataFrame, legacy: DataFrame) -> DataFrame:
    """Each student's fields from the current export, and from the older one where the current has none.

    Both are cleaned first. Of several values for a student in one export, the smallest counts.
    ``legacy_fields`` counts the fields taken from the older export, ``conflicts`` those on which the exports differ.
    """
    rows = None
    for export in (current, legacy):
        cleaned = clamp_ranges(rescale_percent(conform_records(export)), CLAMP_RANGES)
        cleaned = cleaned.withColumn(LABEL_COLUMN, normalized_label(LABEL_COLUMN)).where(F.col(ID_COLUMN).isNotNull())
        cleaned = cleaned.withColumn("is_current", F.lit(export is current))
        rows = cleaned if rows is None else rows.unionByName(cleaned)
    sides = {"new": F.col("is_current"), "old": ~F.col("is_current")}
    found = rows.groupBy(ID_COLUMN).agg(
        *[F.min(F.when(own, F.col(c))).alias(f"{side}_{c}") for side, own in sides.items() for c in RECORD_COLUMNS]
    )
    pairs = [(F.col(f"new_{c}"), F.col(f"old_{c}")) for c in RECORD_COLUMNS]
    from_legacy = reduce(add, [(new.isNull() & old.isNotNull()).cast("int") for new, old in pairs])
    differing = reduce(add, [F.coalesce(new != old, F.lit(False)).cast("int") for new, old in pairs])
    merged = [F.coalesce(new, old).alias(c) for c, (new, old) in zip(RECORD_COLUMNS, pairs, strict=True)]
    return found.select(ID_COLUMN, *merged, from_legacy.alias("legacy_fields"), differing.alias("conflicts"))


def build_student_master(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Merges both raw exports, writes the result to the new folder ``target`` and returns it."""
    target = target or new_run_dir(spark, "student-master")
    merge_exports(*(read_table(spark, data_dir, name) for name in ("student_raw", "student_raw_legacy"))).write.parquet(target)
    return spark.read.parquet(target)
