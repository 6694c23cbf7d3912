"""Packing of tokenised documents into training sequences of fixed capacity.

The plan is made from the number of pieces of each length, never from the pieces, so its
cost depends on the capacity alone and not on the size of the corpus:

1. Large lengths are split into groups of equal cardinality, and every length counts as the
   largest of its group. That leaves few sizes.
2. Column generation finds the configurations of these sizes that fill sequences best.
3. Actual pieces take the places of their groups, which frees the difference in length.
4. All other pieces go, largest first, where the least room stays free.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohort_analytics.llm.common import documents, number_within
from cohort_analytics.llm.tokens import vocabulary_path, word_ids

CAPACITY = 2048
END_OF_DOCUMENT = 0
#: Lengths over a share of the capacity count as large. Each share gives a plan, and the shortest plan wins.
LARGE_SHARES = (0.5, 0.3)
GROUPS = 32

#: Sequences that hold the same lengths: how many there are, and the lengths in order.
Bundle = tuple[int, tuple[int, ...]]


def cut_into_pieces(
    docs: DataFrame, key: str, text: str, vocabulary: str, end_id: int, capacity: int, with_ids: bool = False
) -> DataFrame:
    """The pieces of every document: key, piece, start, length and ids_crc32, and with ``with_ids`` their token ids.

    A document is its token ids and ``end_id``; null and empty texts are just that id. Only
    documents of more than ``capacity`` ids are cut, into full pieces and a last one.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for ids, counts in word_ids(vocabulary).encode(batch.column(1)):
                rows, pieces, starts, lengths, sums, parts = [], [], [], [], [], []
                end = 0
                for count in counts.tolist():
                    own = np.append(ids[end : end + count], np.uint32(end_id)).astype("<u4")
                    for start in range(0, len(own), capacity):
                        part = own[start : start + capacity]
                        rows.append(row)
                        pieces.append(start // capacity)
                        starts.append(start)
                        lengths.append(len(part))
                        sums.append(zlib.crc32(part))
                        if with_ids:
                            parts.append(part.view("<i4"))
                    end += count
                    row += 1
                columns = [pa.array(pieces, pa.int32()), *(pa.array(x, pa.int64()) for x in (starts, lengths, sums))]
                names = ["key", "piece", "start", "length", "ids_crc32"]
                if with_ids:
                    columns.append(pa.array(parts, pa.list_(pa.int32())))
                    names.append("ids")
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows)), *columns], names)

    chosen = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = chosen.schema["key"].dataType.simpleString()
    schema = f"key {kind}, piece int, start long, length long, ids_crc32 long"
    schema += ", ids array<int>" if with_ids else ""
    return chosen.mapInArrow(cut, schema)


def _groups(counts: np.ndarray, smallest: int, groups: int) -> list[np.ndarray]:
    """Grouped lengths, largest first: for each group of equal cardinality the number of pieces of each length."""
    large = counts.copy()
    large[:smallest] = 0
    after = np.cumsum(large[::-1])
    if not after[-1]:
        return []
    edges = np.unique(np.round(np.linspace(0, after[-1], groups + 1)).astype(np.int64))
    before = after - large[::-1]
    found = []
    for low, high in zip(edges[:-1], edges[1:], strict=True):
        found.append(np.maximum(0, np.minimum(after, high) - np.maximum(before, low))[::-1])
    return found


def _best_configuration(sizes: np.ndarray, values: np.ndarray, capacity: int) -> np.ndarray:
    """How often each size should stand in one sequence for the highest total value."""
    best = np.zeros(capacity + 1)
    taken = np.full(capacity + 1, -1)
    ascending = np.argsort(sizes)
    ordered, worth = sizes[ascending], values[ascending]
    fitting = np.searchsorted(ordered, np.arange(capacity + 1), side="right")
    for room in range(int(ordered[0]), capacity + 1):
        totals = worth[: fitting[room]] + best[room - ordered[: fitting[room]]]
        choice = int(totals.argmax())
        best[room], taken[room] = totals[choice], choice
    configuration = np.zeros(len(sizes))
    room = capacity
    while taken[room] >= 0:
        configuration[ascending[taken[room]]] += 1
        room -= int(ordered[taken[room]])
    return configuration


def _configurations(sizes: np.ndarray, demand: np.ndarray, capacity: int, rounds: int = 600) -> tuple:
    """Configurations that cover the demand in few sequences, and how often each is used.

    Column generation for the cutting-stock problem: price the sizes by the current basis,
    look for a configuration worth more than one sequence, and exchange it in.
    """
    basis = np.diag((capacity // sizes).astype(float))
    used = np.linalg.solve(basis, demand)
    for _ in range(rounds):
        prices = np.linalg.solve(basis.T, np.ones(len(sizes)))
        column = _best_configuration(sizes, prices, capacity)
        if prices @ column <= 1 + 1e-6:
            break
        direction = np.linalg.solve(basis, column)
        rising = direction > 1e-9
        ratios = np.where(rising, used / np.where(rising, direction, 1), np.inf)
        leaving = int(ratios.argmin())
        basis[:, leaving] = column
        used = np.maximum(np.linalg.solve(basis, demand), 0)
    return basis.T.astype(int), np.floor(used + 1e-9).astype(np.int64)


def _take(group: np.ndarray, count: int) -> list[tuple[int, int]]:
    """Takes up to ``count`` pieces out of a group, longest first, as (length, number)."""
    runs = []
    for length in np.flatnonzero(group)[::-1].tolist():
        number = min(count, int(group[length]))
        group[length] -= number
        runs.append((length, number))
        count -= number
        if not count:
            break
    return runs


def _substitute(configuration: np.ndarray, times: int, groups: list[np.ndarray]) -> Iterator[Bundle]:
    """Fills ``times`` copies of a configuration with actual lengths, in bundles of equal sequences."""
    places = [k for k in np.flatnonzero(configuration).tolist() for _ in range(configuration[k])]
    if places:
        times = min(times, *(int(groups[k].sum()) // int(configuration[k]) for k in set(places)))
    if not places or not times:
        return
    runs = [_take(groups[k], times) for k in places]
    while times:
        same = min(run[0][1] for run in runs)
        yield same, tuple(run[0][0] for run in runs)
        runs = [[(run[0][0], run[0][1] - same), *run[1:]] if run[0][1] > same else run[1:] for run in runs]
        times -= same


def _best_fit(open_bundles: list[Bundle], counts: np.ndarray, capacity: int) -> list[Bundle]:
    """Places the counted lengths, largest first, where the least room stays; opens sequences when none fits."""
    by_room = defaultdict(list)
    rooms = np.zeros(capacity + 1, dtype=np.int64)

    def put(number: int, held: tuple[int, ...], room: int) -> None:
        if number:
            by_room[room].append((number, held))
            rooms[room] += 1

    for number, held in open_bundles:
        put(number, held, capacity - sum(held))
    for length in np.flatnonzero(counts)[::-1].tolist():
        left = int(counts[length])
        while left:
            fitting = np.flatnonzero(rooms[length:])
            room = length + int(fitting[0]) if len(fitting) else capacity
            if len(fitting):
                number, held = by_room[room].pop()
                rooms[room] -= 1
            else:
                number, held = left, ()
            each = min(room // length, left)
            full = min(number, left // each)
            put(full, held + (length,) * each, room - each * length)
            left -= full * each
            if len(fitting):
                put(number - full, held, room)
    return [bundle for bundles in by_room.values() for bundle in bundles]


def plan_sequences(counts: np.ndarray, capacity: int) -> list[Bundle]:
    """Packs ``counts[length]`` pieces of every length up to ``capacity`` into few sequences."""
    plans = [_plan(counts, capacity, max(1, int(capacity * share))) for share in LARGE_SHARES]
    return min(plans, key=lambda bundles: sum(number for number, _ in bundles))


def _plan(counts: np.ndarray, capacity: int, smallest: int) -> list[Bundle]:
    """One plan, in which lengths from ``smallest`` on are grouped."""
    counts = counts.astype(np.int64).copy()
    bundles: list[Bundle] = [(int(counts[capacity]), (capacity,))] if counts[capacity] else []
    counts[capacity] = 0
    groups = _groups(counts, smallest, GROUPS)
    if groups:
        sizes = np.array([np.flatnonzero(group)[-1] for group in groups])
        configurations, times = _configurations(sizes, np.array([group.sum() for group in groups], float), capacity)
        for k in np.argsort(-times, kind="stable").tolist():
            for number, held in _substitute(configurations[k], int(times[k]), groups):
                bundles.append((number, held))
                np.subtract.at(counts, list(held), number)
    return _best_fit(bundles, counts, capacity)


def _places(bundles: list[Bundle]) -> pd.DataFrame:
    """One row for each place of a bundle: which pieces of its length, by rank, go into which sequences."""
    rows, ranks, first = [], defaultdict(int), 0
    for number, held in bundles:
        offset = 0
        for length in held:
            rows.append((length, ranks[length], first, offset))
            ranks[length] += number
            offset += length
        first += number
    return pd.DataFrame(rows, columns=["length", "rank", "sequence", "offset"]).sort_values(["length", "rank"])


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """All rows of ``pieces`` with sequence_id and offset, their place in a sequence.

    Needs a long column ``length`` between 1 and ``capacity``. Only the number of pieces of
    each length reaches Spark's driver. The table of places it sends back has a row for each
    place of a distinct configuration; its size is bounded by the capacity, whatever the corpus.
    """
    ranked = number_within(pieces, "length", "_rank")
    counts = np.zeros(capacity + 1, dtype=np.int64)
    for length, number in ranked.groupBy("length").count().collect():
        counts[length] = number
    places = _places(plan_sequences(counts, capacity))
    keys = places["length"].to_numpy(np.int64) << 48 | places["rank"].to_numpy(np.int64)
    starts, sequences, offsets = (places[x].to_numpy(np.int64) for x in ("rank", "sequence", "offset"))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        length, rank = length.to_numpy(np.int64), rank.to_numpy(np.int64)
        at = np.searchsorted(keys, length << 48 | rank, side="right") - 1
        return pd.DataFrame({"sequence_id": sequences[at] + rank - starts[at], "offset": offsets[at]})

    placed = ranked.withColumn("_place", place("length", "_rank"))
    return placed.select(*pieces.columns, "_place.sequence_id", "_place.offset")


def pack_documents(
    docs: DataFrame, key: str, text: str, vocabulary: str, end_id: int, capacity: int, with_ids: bool = False
) -> DataFrame:
    """Tokenises whole texts and packs them: one row per piece with its document, ids checksum and place.

    With ``with_ids`` each row holds the piece's token ids; those of a sequence in the order of ``offset`` are its content.
    """
    pieces = cut_into_pieces(docs, key, text, vocabulary, end_id, capacity, with_ids)
    return pack(pieces, capacity).withColumnRenamed("key", key)


def pack_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Packs every document into sequences of at most 2048 tokens, each document closed by id 0."""
    return pack_documents(documents(spark, folder), "doc_id", "text", vocabulary_path(), END_OF_DOCUMENT, CAPACITY)
