"""Assignment of records to weighted shards by rendezvous hashing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohort_analytics.llm.common import documents, number_within

SHARDS = 24


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard, from 0, that wins the record's key.

    Every shard draws a pseudo-random number from the key and its own index, stretched by
    its weight, and the highest draw wins. A shard therefore gets keys in proportion to its
    weight. Appending a shard only moves keys into it, and removing one only moves its own keys.
    A shard of weight 0 gets nothing. A null key is a key like any other.
    """
    if not any(weight > 0 for weight in weights) or any(weight < 0 for weight in weights):
        raise ValueError("weights must not be negative, and one must be positive")
    draws = []
    for shard, weight in enumerate(weights):
        if weight > 0:
            uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + 0.5) * 2.0**-53
            draws.append(F.struct((-weight / F.log(uniform)).alias("draw"), F.lit(shard).alias("shard")))
    return (F.greatest(*draws) if len(draws) > 1 else draws[0])["shard"]


def assign_shards(rows: DataFrame, key: str, weights: Sequence[float]) -> DataFrame:
    """All rows and columns, with ``shard`` and ``slot``, the row's gapless position in its shard.

    Rows that share a key share a shard. Columns of the input that are called shard or slot are replaced.
    """
    placed = rows.withColumn("shard", rendezvous_shard(F.col(key), weights))
    return number_within(placed, "shard", "slot")


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Places every document in one of 24 equal shards by its id, with the shard it would have among 25.

    A null text counts as empty: 8 bytes of size and the checksum 0.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    sized = documents(spark, folder).select(
        "doc_id",
        (F.octet_length(text) + F.lit(8)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        rendezvous_shard(F.col("doc_id"), [1.0] * (SHARDS + 1)).alias("grown_shard"),
    )
    placed = assign_shards(sized, "doc_id", [1.0] * SHARDS)
    return placed.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
