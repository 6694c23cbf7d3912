"""A token store: documents as token ids in key order, compressed by a grammar for each block.

The store is a Parquet table with one row per block of whole documents. Blocks are numbered
by (shard, block), and their order is the ascending order of the keys. A block holds
``keys`` and ``counts`` (ids of each document), and its grammar as little-endian integers:
``first``, ``rules`` (pairs of 32-bit symbols), ``lengths`` (32-bit) and ``symbols`` (16-bit if
``narrow``, else 32-bit).
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohort_analytics.llm.common import checkpoint_folder, documents
from cohort_analytics.llm.grammar import Grammar, compress, read_all, read_ids
from cohort_analytics.llm.tokens import vocabulary_path, word_ids

END_OF_DOCUMENT = 2
#: A block is closed when it has this many ids; it holds one longer document at most.
BLOCK_IDS = 1 << 20


def write_tokens(docs: DataFrame, key: str, text: str, vocabulary: str, end_id: int, folder: str) -> None:
    """Encodes whole texts, closes each with ``end_id``, and writes the store to a new folder.

    Null keys come first. Documents that share a key stand next to each other in any order.
    """
    chosen = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    tie = F.xxhash64("text")
    ordered = chosen.repartitionByRange("key", tie).sortWithinPartitions("key", tie)
    kind = chosen.schema["key"].dataType.simpleString()

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, block, held = TaskContext.get().partitionId(), 0, 0
        keys, counts, parts = [], [], []
        for batch in batches:
            done = 0
            for ids, sizes in word_ids(vocabulary).encode(batch.column(1)):
                keys.append(batch.column(0).slice(done, len(sizes)))
                counts.append(sizes + 1)
                parts.append(np.insert(ids, np.cumsum(sizes), end_id))
                done += len(sizes)
                held += len(parts[-1])
                if held >= BLOCK_IDS:
                    yield _block(shard, block, keys, counts, parts)
                    block, held, keys, counts, parts = block + 1, 0, [], [], []
        if keys:
            yield _block(shard, block, keys, counts, parts)

    schema = (
        f"shard int, block int, keys array<{kind}>, counts array<int>, n_ids long, first int, narrow boolean, "
        "rules binary, lengths binary, symbols binary"
    )
    ordered.mapInArrow(blocks, schema).write.option("compression", "zstd").parquet(folder)


def _block(shard: int, block: int, keys: list, counts: list, parts: list) -> pa.RecordBatch:
    ids = np.concatenate(parts)
    grammar = compress(ids)
    narrow = grammar.first + len(grammar.rules) <= 1 << 16
    one = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
    sizes = pa.array(np.concatenate(counts), pa.int32())
    values = {
        "shard": pa.array([shard], pa.int32()),
        "block": pa.array([block], pa.int32()),
        "keys": one(pa.concat_arrays(keys)),
        "counts": one(sizes),
        "n_ids": pa.array([len(ids)], pa.int64()),
        "first": pa.array([grammar.first], pa.int32()),
        "narrow": pa.array([narrow]),
        "rules": pa.array([grammar.rules.astype("<u4").tobytes()]),
        "lengths": pa.array([grammar.lengths.astype("<u4").tobytes()]),
        "symbols": pa.array([grammar.symbols.astype("<u2" if narrow else "<u4").tobytes()]),
    }
    return pa.RecordBatch.from_pydict(values)


def unpack(row: dict) -> Grammar:
    """The grammar of a block's row."""
    rules = np.frombuffer(row["rules"], "<u4").reshape(-1, 2)
    lengths = np.frombuffer(row["lengths"], "<u4").astype(np.int64)
    return Grammar(row["first"], rules, lengths, np.frombuffer(row["symbols"], "<u2" if row["narrow"] else "<u4"))


def read_document(row: dict, position: int) -> np.ndarray:
    """The ids of one document of a block, by its position there, without decoding the others."""
    start = sum(row["counts"][:position])
    return read_ids(unpack(row), start, start + row["counts"][position])


def describe_tokens(spark: SparkSession, folder: str, key: str) -> DataFrame:
    """Reads a store back: for each document its key, start (ids before it), n_tokens and ids_crc32."""
    store = spark.read.parquet(folder)
    shards = store.groupBy("shard").agg(F.sum("n_ids").alias("total"))
    before = lambda window: window.rowsBetween(Window.unboundedPreceding, -1)
    shards = shards.select(
        "shard", F.coalesce(F.sum("total").over(before(Window.orderBy("shard"))), F.lit(0)).alias("shard_start")
    )
    earlier = F.sum("n_ids").over(before(Window.partitionBy("shard").orderBy("block")))
    starts = store.select("shard", "block", F.coalesce(earlier, F.lit(0)).alias("block_start")).join(shards, "shard")
    starts = starts.select("shard", "block", (F.col("shard_start") + F.col("block_start")).alias("start"))
    placed = store.join(F.broadcast(starts), ["shard", "block"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                block = {name: batch[name][row].as_py() for name in ("first", "narrow", "rules", "lengths", "symbols")}
                ids = read_all(unpack(block)).astype("<u4", copy=False)
                counts = batch["counts"][row].values.to_numpy().astype(np.int64)
                ends = np.cumsum(counts)
                spans = zip((ends - counts).tolist(), ends.tolist(), strict=True)
                sums = [zlib.crc32(ids[start:end]) for start, end in spans]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["keys"][row].values,
                        pa.array(ends - counts + batch["start"][row].as_py()),
                        pa.array(counts),
                        pa.array(sums, pa.int64()),
                    ],
                    [key, "start", "n_tokens", "ids_crc32"],
                )

    kind = store.schema["keys"].dataType.elementType.simpleString()
    return placed.mapInArrow(read, f"`{key}` {kind}, start long, n_tokens long, ids_crc32 long")


def store_corpus_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all documents to a new token store in the shared checkpoint folder and describes them from there."""
    store = f"{checkpoint_folder(spark)}/tokens-{uuid.uuid4()}"
    write_tokens(documents(spark, folder), "doc_id", "text", vocabulary_path(), END_OF_DOCUMENT, store)
    return describe_tokens(spark, store, "doc_id")
