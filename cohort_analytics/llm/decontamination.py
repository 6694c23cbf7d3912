"""Benchmark passages in training documents, found by word windows and verified word by word."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohort_analytics.llm.common import documents

log = logging.getLogger(__name__)

WINDOW = 10
#: Bytes of benchmark text whose windows are sent to all tasks at once. A larger benchmark is scanned in blocks.
BLOCK_BYTES = 16 << 20
#: The same words as a pattern for SQL functions.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Lower-cases A-Z and blanks all other ASCII signs but digits; bytes of other letters stay.
WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def words_of(text: str | None) -> list[bytes]:
    """The words of a text: runs of letters, digits and non-ASCII characters, with A-Z lower-cased."""
    return text.encode().translate(WORD_BYTES).split() if text else []


class BenchmarkIndex(NamedTuple):
    """Numbers of the benchmark's words, and the items of each window by length and word numbers."""

    numbers: dict[bytes, int]
    windows: dict[int, dict[bytes, list[str]]]


def index_items(items: Iterable[tuple[object, str | None]], window: int = WINDOW) -> BenchmarkIndex:
    """Indexes every window of ``window`` words. A shorter item is one window, an item without words none."""
    index = BenchmarkIndex({}, {})
    for item, text in items:
        words = words_of(text)
        coded = np.array([index.numbers.setdefault(word, len(index.numbers) + 1) for word in words], dtype=np.int32)
        size = min(window, len(words))
        for start in range(len(words) - size + 1 if size else 0):
            found = index.windows.setdefault(size, {}).setdefault(coded[start : start + size].tobytes(), [])
            if str(item) not in found:
                found.append(str(item))
    return index


def find_items(text: str | None, index: BenchmarkIndex) -> tuple[int, np.ndarray, set[str]]:
    """The number of words of a whole text, the words inside any occurrence of a window, and the items they are of."""
    words = words_of(text)
    numbers = np.fromiter(map(index.numbers.get, words, [0] * len(words)), np.int32, len(words))
    unknown = np.concatenate(([0], np.cumsum(numbers == 0)))
    edges = np.zeros(len(words) + 1, dtype=np.int64)
    items: set[str] = set()
    for size, windows in index.windows.items():
        if size <= len(words):
            for start in np.flatnonzero(unknown[size:] == unknown[:-size]).tolist():
                if found := windows.get(numbers[start : start + size].tobytes()):
                    items.update(found)
                    edges[start] += 1
                    edges[start + size] -= 1
    return len(words), np.flatnonzero(np.cumsum(edges[:-1]) > 0), items


def overlap_with(benchmark: DataFrame, item: str, text: str, window: int = WINDOW, shortest: int = 1) -> Callable[[str], Column]:
    """A column function: n_words, the hit word positions, and the distinct item ids as sorted strings.

    The windows of up to BLOCK_BYTES of benchmark text are broadcast at once. A benchmark beyond
    that is split by a hash of its texts, each block scans all documents, and the hits are merged.
    Items without an id are listed as "None". Items of fewer than ``shortest`` words are left out; a warning says how many.
    """
    items = benchmark.select(F.col(item).alias("item"), F.col(text).alias("text")).where("text is not null").distinct()
    if shortest > 1:
        enough = F.regexp_count("text", F.lit(WORD)) >= shortest
        if short := items.where(~enough).count():
            log.warning("%d benchmark items have fewer than %d words and are not looked for", short, shortest)
        items = items.where(enough)
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = total // BLOCK_BYTES + 1
    context = benchmark.sparkSession.sparkContext
    scans = []
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).toLocalIterator()
        scans.append(_scan(context.broadcast(index_items(own, window))))

    def overlap(column: str) -> Column:
        found = [scan(column) for scan in scans]
        return F.struct(
            found[0]["n_words"].alias("n_words"),
            F.array_distinct(F.concat(*(x["hits"] for x in found))).alias("hits"),
            F.array_sort(F.array_distinct(F.concat(*(x["items"] for x in found)))).alias("items"),
        )

    return overlap


def _scan(index) -> Callable[[str], Column]:
    @F.pandas_udf("n_words long, hits array<int>, items array<string>")
    def scan(texts: pd.Series) -> pd.DataFrame:
        found = [find_items(text, index.value) for text in texts]
        rows = [(words, hits.astype(np.int32), sorted(items)) for words, hits, items in found]
        return pd.DataFrame(rows, columns=["n_words", "hits", "items"])

    return scan


def _corpus_benchmark(spark: SparkSession, folder: str) -> Callable[[str], Column]:
    return overlap_with(spark.read.parquet(f"{folder}/benchmark.parquet"), "item_id", "text")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """For every document its words, those inside benchmark windows, and the items that these windows belong to."""
    overlap = _corpus_benchmark(spark, folder)
    found = documents(spark, folder).select("doc_id", overlap("text").alias("found"))
    return found.select(
        "doc_id",
        "found.n_words",
        F.size("found.hits").cast("long").alias("n_hit"),
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "found.items"), 256).alias("items_sha256"),
        (F.size("found.hits") > 0).alias("contaminated"),
    )


def drop_contaminated(docs: DataFrame, text: str, overlap: Callable[[str], Column]) -> DataFrame:
    """The documents without any benchmark window, with all their columns."""
    return docs.where(F.size(overlap(text)["hits"]) == 0)
