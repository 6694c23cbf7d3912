"""Compaction of the clean zone while the consumer goes on writing and readers go on reading.

A compacted copy holds all batches up to one that the stream has committed, and its
folder's name says which. It counts from the moment its success marker appears, one
atomic step, so a reader sees the old zone or the new one. Older copies stay for
readers that still use them.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohort_analytics.operators.cleaning import keep_earliest_audit
from cohort_analytics.sources.tables import folder_names, path_exists
from cohort_analytics.streaming.consumer import CLEAN_COLUMNS, ZonePaths, read_zone

SUCCESS = "_SUCCESS"


def committed_through(spark: SparkSession, paths: ZonePaths) -> int | None:
    """The last batch that the stream has committed."""
    return max((int(name) for name in folder_names(spark, f"{paths.checkpoint}/commits") if name.isdigit()), default=None)


def newest_compaction(spark: SparkSession, folder: str) -> tuple[int, str | None]:
    """The last batch in the newest finished compaction, and its folder; (-1, None) before the first."""
    found = []
    for name in folder_names(spark, folder):
        stated = re.fullmatch(r"through-(\d+)-\w+", name)
        if stated and path_exists(spark, f"{folder}/{name}/{SUCCESS}"):
            found.append((int(stated[1]), f"{folder}/{name}"))
    return max(found, default=(-1, None))


def store_compaction(rows: DataFrame, folder: str, through: int) -> None:
    """Stores one row per business record as the newest compaction, which holds all batches up to ``through``."""
    keep_earliest_audit(rows).write.parquet(f"{folder}/through-{through}-{uuid.uuid4().hex}")


def read_clean_zone(spark: SparkSession, paths: ZonePaths) -> DataFrame:
    """The clean zone as it is now: the newest compaction and the batches after it."""
    through, folder = newest_compaction(spark, paths.compacted)
    later = read_zone(spark, paths.clean).where(F.col("batch_id") > through).select(*CLEAN_COLUMNS)
    return later if folder is None else spark.read.parquet(folder).select(*CLEAN_COLUMNS).unionByName(later)


def compact_clean_zone(spark: SparkSession, paths: ZonePaths) -> bool:
    """Replaces the clean zone by one row per business record with its earliest audit times.

    Batches that the stream has not committed are left as they are. Returns whether there was a new batch.
    """
    last = committed_through(spark, paths)
    through, folder = newest_compaction(spark, paths.compacted)
    if last is None or last <= through or not path_exists(spark, paths.clean):
        return False
    rows = read_zone(spark, paths.clean).where(F.col("batch_id").between(through + 1, last)).select(*CLEAN_COLUMNS)
    if folder is not None:
        rows = rows.unionByName(spark.read.parquet(folder).select(*CLEAN_COLUMNS))
    store_compaction(rows, paths.compacted, last)
    return True
