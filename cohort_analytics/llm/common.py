"""Helpers shared by the corpus operators: durable intermediate tables, gapless numbering and table access."""

from __future__ import annotations

import re
import tempfile

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus table of a folder: doc_id, text, lang, source, n_chars."""
    return spark.read.parquet(f"{folder}/documents.parquet")


def checkpoint_folder(spark: SparkSession) -> str:
    """The folder for intermediate tables, which all executors share.

    The session names it in ``spark.checkpoint.dir``. Only a local session without that
    setting gets a temporary folder; on a cluster a missing setting is an error.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if folder is None:
            if not re.match(r"local(\[|$)", context.master):
                raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
            folder = tempfile.mkdtemp(prefix="checkpoints-")
        context.setCheckpointDir(folder)
    return context.getCheckpointDir()


def durable(rows: DataFrame) -> DataFrame:
    """The rows, written to the checkpoint folder so that a lost executor costs no recomputation."""
    checkpoint_folder(rows.sparkSession)
    return rows.checkpoint()


def number_within(rows: DataFrame, key: str, number: str) -> DataFrame:
    """Adds ``number``: a gapless count from 0 within each value of ``key`` (an integer column without nulls).

    A key may hold any share of the rows. Each input partition is numbered on its own, and
    the counts of the partitions before it are added, so no task sees a whole key.
    """
    placed = durable(rows.withColumn("_row", F.monotonically_increasing_id()))
    placed = placed.withColumn("_part", F.shiftright("_row", 33))
    earlier = Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        placed.groupBy(key, "_part")
        .count()
        .select(key, "_part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_before"))
    )
    within = F.row_number().over(Window.partitionBy(key, "_part").orderBy("_row")) - 1
    return (
        placed.withColumn("_within", within)
        .join(offsets, [key, "_part"])
        .withColumn(number, (F.col("_within") + F.col("_before")).cast("long"))
        .drop("_row", "_part", "_within", "_before")
    )
