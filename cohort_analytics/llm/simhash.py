"""Near-duplicate documents by SimHash fingerprints that differ in few bits."""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from cohort_analytics.llm.common import documents, durable
from cohort_analytics.llm.components import smallest_reachable

SHINGLE_WORDS = 3
SEED = 42
#: Two 32-bit halves, one of which differs in one bit at most when the whole differs in three.
MOST_BITS = 3
#: Signatures that more fingerprints share are compared by a second signature of the other half.
BUSY = 64
#: Shingle hashes whose bits are counted at once.
RUN = 1 << 16


def fingerprint_of(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint of a whole text, as a signed integer.

    Words are runs without ASCII white space, with A-Z lower-cased. Every shingle, repeats
    included, votes with its XXH64 on each bit, and a bit is set if over half vote for it.
    A shorter text is one shingle; null and texts without words have fingerprint 0.
    """
    parts = text.encode().lower().split() if text else []
    if not parts:
        return 0
    votes = np.zeros(64, dtype=np.int64)
    number = max(1, len(parts) - words + 1)
    digest = xxhash.xxh64_intdigest
    for start in range(0, number, RUN):
        run = parts[start : min(start + RUN, number) + words - 1]
        windows = zip(*(run[k:] for k in range(words)), strict=False) if number > 1 else [run]
        hashes = np.array([digest(shingle, SEED) for shingle in map(b" ".join, windows)], dtype=">u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > number).view(">i8")[0])


@F.pandas_udf(LongType())
def fingerprint(texts: pd.Series) -> pd.Series:
    """The fingerprints of texts."""
    return pd.Series([fingerprint_of(text) for text in texts], dtype="int64")


def _wildcards(value: Column, width: int, part: int) -> Column:
    """One signature for each bit of a part of ``width`` bits: the part without that bit, which bit, and which part."""
    lowest = (1 << width) - 1
    piece = F.shiftrightunsigned(value, width * part).bitwiseAND(F.lit(lowest))
    masked = [
        F.lit((part << 5 | bit) << 32).bitwiseOR(piece.bitwiseAND(F.lit(lowest & ~(1 << bit)))) for bit in range(width)
    ]
    return F.array(*masked)


def close_fingerprints(prints: DataFrame) -> DataFrame:
    """Links (a, b) between distinct values of the column ``print`` that differ in one to three bits.

    Each half gives 32 signatures that leave out one bit. Fingerprints that share a signature
    are compared in full. Signatures shared by many are joined together with a second
    signature, of the quarters of the other half, so that a crowd is not compared pair by pair.
    """
    # Fingerprints are few bytes, but each becomes 64 rows: spread them over all tasks first.
    prints = prints.repartition(int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    signed = []
    for part in (0, 1):
        signatures = F.explode(_wildcards(F.col("print"), 32, part)).alias("signature")
        signed.append(prints.select("print", F.lit(part).alias("part"), signatures))
    every = signed[0].union(signed[1])
    shared = every.groupBy("signature").agg(
        F.count("*").alias("n"), F.min("print").alias("a"), F.max("print").alias("b")
    )
    shared = durable(shared.where("n > 1"))
    pairs = shared.where("n = 2").select("a", "b")
    crowds = shared.where("n > 2").select("signature", "n")
    members = durable(every.join(crowds, "signature"))
    other = F.when(F.col("part") == 0, F.shiftrightunsigned("print", 32)).otherwise(F.col("print"))
    quarters = F.concat(_wildcards(other, 16, 0), _wildcards(other, 16, 1))
    once = F.array(F.lit(-1).cast("long"))
    members = members.withColumn("second", F.explode(F.when(F.col("n") > BUSY, quarters).otherwise(once)))
    left = members.select("signature", "second", F.col("print").alias("a"))
    right = members.select("signature", "second", F.col("print").alias("b"))
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MOST_BITS
    crowded = left.join(right, ["signature", "second"]).where((F.col("a") < F.col("b")) & near).select("a", "b")
    return pairs.where(near).union(crowded).distinct()


def _group_prints(smallest: DataFrame) -> DataFrame:
    """The columns print and low of distinct fingerprints, with the smallest fingerprint that links reach as ``group``."""
    tied = smallest_reachable(close_fingerprints(smallest.select("print")))
    grouped = smallest.join(tied, smallest["print"] == tied["node"], "left").select(
        "print", "low", F.coalesce("smallest", "print").alias("group")
    )
    return durable(grouped)


def link_near_duplicates(docs: DataFrame, key: str, text: str) -> DataFrame:
    """One row per document: key, fingerprint as 16 hex digits, and component_id.

    Documents are linked if their fingerprints differ in at most three bits, and the
    component is the smallest key that links reach, the document itself included. Repeated
    keys keep their rows. A null key is never the smallest unless all keys of a component are null.
    """
    printed = durable(docs.select(F.col(key).alias("key"), fingerprint(F.col(text)).alias("print")))
    grouped = _group_prints(printed.groupBy("print").agg(F.min("key").alias("low")))
    lowest = grouped.groupBy("group").agg(F.min("low").alias("component_id"))
    components = grouped.join(lowest, "group").select("print", "component_id")
    return printed.join(components, "print").select(
        F.col("key").alias(key), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_of_each(docs: DataFrame, key: str, text: str) -> DataFrame:
    """The documents without near copies: of every component, the row with the smallest key stays, with all its columns.

    Keys may repeat: a row goes only if a copy of its own text stays. Of a component's texts under
    the smallest key, and of rows that repeat both key and text, one stays. Rows without a key are
    only compared with each other, for equal texts.
    """
    row = F.struct(F.col(key).alias("key"), F.xxhash64(text).alias("content"))
    printed = durable(docs.where(F.col(key).isNotNull()).select(row.alias("row"), fingerprint(F.col(text)).alias("print")))
    grouped = _group_prints(printed.groupBy("print").agg(F.min("row").alias("low")))
    first = grouped.groupBy("group").agg(F.min("low").alias("row")).select(F.col("row.key").alias(key), "row.content")
    hashed = docs.withColumn("content_", F.xxhash64(text))
    kept = hashed.join(first.withColumnRenamed("content", "content_"), [key, "content_"], "left_semi")
    kept = kept.unionByName(hashed.where(F.col(key).isNull()))
    return kept.dropDuplicates([key, "content_"]).select(docs.columns)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    return link_near_duplicates(documents(spark, folder), "doc_id", "text")
