"""How two tokenizers cut the same texts, and which of their tokens stand for each other across a corpus.

Tokens of either side that share bytes are linked. How many documents link a pair of ids is counted
outside memory: tasks write sorted, compressed runs of their pairs, dealt by the first id; a merge of
all runs of a part adds the counts up, and since it meets all pairs of a first id in a row, it knows
that id's highest count at once. The counts then flow back to the runs that asked for them.
"""

from __future__ import annotations

import hashlib
import heapq
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cohort_analytics.llm.common import documents, durable
from cohort_analytics.llm.tokens import _byte_symbols

BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"

#: A stretch that both tokenizers encode by itself: white space, what follows it, and on to the next
#: space, tab or line feed that ends a word. Rarer white space may merge with its neighbours. Neither
#: vocabulary has a token that goes on from a letter to a sign, so stretches end there too.
STRETCH = re.compile(r"\s*[A-Za-zÀ-ÖØ-öø-ÿ]+(?=[!-/:-@\[-`{-~])|\s*\S+(?:[^\S \n\t]\s*\S*)*|\s+")
#: Stretches whose alignment a worker keeps; longer ones are encoded anew for each set of texts.
CACHED_STRETCHES = 500_000
LONGEST_CACHED = 64
#: Characters of the texts that are aligned together, or one longer text.
TEXT_LETTERS = 1 << 20
#: Links and documents of a run; one longer document makes a longer run.
RUN_LINKS = 4_000_000
RUN_DOCUMENTS = 1 << 20
#: Parts by first id, which bound what one merge reads.
PARTS = 256


class Aligned(NamedTuple):
    """A stretch's tokens on both sides, its groups as text, and its links as 32-bit numbers; no groups if bytes differ."""

    n_a: int
    n_b: int
    n_groups: int
    groups: bytes
    links: bytes


NOTHING = Aligned(0, 0, 0, b"", b"")


class Aligner(dict):
    """Alignments by stretch. The stretches that a few texts bring in are encoded and aligned together."""

    def __init__(self, byte_path: str, piece_path: str):
        super().__init__()
        # Spark runs one task on each core already.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.first = Tokenizer.from_file(byte_path)
        self.first.encode_special_tokens = True
        self.second = sentencepiece.SentencePieceProcessor(model_file=piece_path)
        of_symbol = {symbol: byte for byte, symbol in _byte_symbols().items()}
        vocabulary = self.first.get_vocab(with_added_tokens=False)
        self.first_bytes = [b""] * self.first.get_vocab_size()
        for token, i in vocabulary.items():
            self.first_bytes[i] = bytes(map(of_symbol.__getitem__, token))
        pieces = (self.second.id_to_piece(i) for i in range(self.second.get_piece_size()))
        self.second_bytes = [
            bytes([int(piece[3:5], 16)]) if self.second.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(pieces)
        ]
        self.sizes = [np.fromiter(map(len, side), np.int64) for side in (self.first_bytes, self.second_bytes)]

    def encode(self, stretches: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """The ids of each stretch on both sides; none where a side's bytes differ from the stretch."""
        first = [found.ids for found in self.first.encode_batch_fast(stretches, add_special_tokens=False)]
        # The second vocabulary puts a space of its own in front. A line feed keeps it apart.
        second = [ids[2:] for ids in self.second.encode(["\n" + stretch for stretch in stretches], num_threads=1)]
        whole = [stretch.encode() for stretch in stretches]
        altered = set()
        for side, known in ((first, self.first_bytes), (second, self.second_bytes)):
            coded = [b"".join(map(known.__getitem__, ids)) for ids in side]
            if coded != whole:
                altered.update(k for k, one in enumerate(coded) if one != whole[k])
        for k in altered:
            first[k], second[k] = [], []
        return first, second

    def align(self, stretches: list[str]) -> Iterator[Aligned]:
        """Encodes stretches of white space and text with both vocabularies and links the tokens that share bytes."""
        sides = self.encode(stretches)
        # Both sides of all stretches in a row cover the same bytes.
        a, b = (np.fromiter(chain.from_iterable(side), np.int64) for side in sides)
        ends_a, ends_b = np.cumsum(self.sizes[0][a]), np.cumsum(self.sizes[1][b])
        # A token's links run from the token that holds its first byte to the one that holds its last.
        low = np.searchsorted(ends_b, ends_a - self.sizes[0][a], side="right")
        linked = np.searchsorted(ends_b, ends_a) + 1 - low
        before = np.append(0, np.cumsum(linked))
        partners = b[np.repeat(low - before[:-1], linked) + np.arange(before[-1])]
        links = (np.repeat(a, linked) * len(self.second_bytes) + partners).astype("<u4").tobytes()
        common = np.intersect1d(ends_a, ends_b, assume_unique=True)
        cuts = [np.searchsorted(ends, common, side="right").tolist() for ends in (ends_a, ends_b)]
        names_a, names_b = (list(map(str, side.tolist())) for side in (a, b))
        groups, last_a, last_b = [], 0, 0
        for i, j in zip(*cuts, strict=True):
            groups.append(f"{','.join(names_a[last_a:i])}|{','.join(names_b[last_b:j])}")
            last_a, last_b = i, j
        sizes = [np.fromiter(map(len, side), np.int64, len(stretches)) for side in sides]
        stops = np.cumsum(sizes[0])
        group_stops = np.searchsorted(cuts[0], stops, side="right").tolist()
        link_stops = (before[stops] * 4).tolist()
        last_group = last_link = 0
        for n_a, n_b, group, link in zip(*(size.tolist() for size in sizes), group_stops, link_stops, strict=True):
            yield Aligned(n_a, n_b, group - last_group, ";".join(groups[last_group:group]).encode(), links[last_link:link])
            last_group, last_link = group, link

    def texts(self, texts: list[str | None]) -> Iterator[Aligned]:
        """The alignment of each whole text with a space in front; nothing for null, empty and altered texts."""
        cut = [STRETCH.findall(f" {text}") if text else [] for text in texts]
        if len(self) >= CACHED_STRETCHES:
            self.clear()
        self[""] = NOTHING
        fresh = list(set(chain.from_iterable(cut)).difference(self))
        if fresh:
            self.update(zip(fresh, self.align(fresh), strict=True))
        for stretches in cut:
            n_a, n_b, n_groups, groups, links = zip(*map(self.__getitem__, stretches or ("",)), strict=True)
            altered = 0 in n_a
            yield NOTHING if altered else Aligned(sum(n_a), sum(n_b), sum(n_groups), b";".join(groups), b"".join(links))
        for stretch in fresh:
            if len(stretch) > LONGEST_CACHED:
                del self[stretch]


@lru_cache(maxsize=1)
def aligner(byte_path: str, piece_path: str) -> Aligner:
    """One aligner for each worker process and pair of vocabularies."""
    return Aligner(byte_path, piece_path)


def some_at_once(texts: pa.Array) -> Iterator[tuple[int, list[str | None]]]:
    """Texts in turn, as many at once as hold TEXT_LETTERS, each time with the place of the first."""
    held, letters, low = [], 0, 0
    for row, text in enumerate(texts):
        held.append(text.as_py())
        letters += len(held[-1] or "")
        if letters >= TEXT_LETTERS or row == len(texts) - 1:
            yield low, held
            held, letters, low = [], 0, row + 1


def packed(*columns: np.ndarray) -> bytes:
    """Columns of unsigned 32-bit numbers as one compressed piece, each number by its distance from the last."""
    steps = [np.diff(column.astype("<u4"), prepend=np.zeros(1, "<u4")) for column in columns]
    return zstandard.compress(np.concatenate(steps).tobytes(), 1)


def unpacked(piece: bytes, columns: int) -> np.ndarray:
    steps = np.frombuffer(zstandard.decompress(piece), "<u4").reshape(columns, -1)
    return np.cumsum(steps, axis=1, dtype=np.uint32)


def merge_runs(runs: list[np.ndarray], width: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Adds up the counts of sorted runs (rows: pairs, their counts) in one k-way merge.

    A pair is ``first id * width + second id``. Returns for every run, in its own order, the pairs'
    total counts and whether each is the highest of its first id (ties included).
    """
    totals = [np.empty(run.shape[1], np.uint32) for run in runs]
    highest = [np.zeros(run.shape[1], np.uint32) for run in runs]
    entries = heapq.merge(*(
        zip(run[0].tolist(), [k] * run.shape[1], range(run.shape[1]), run[1].tolist(), strict=True) for k, run in enumerate(runs)
    ))
    for _, pairs in groupby(entries, key=lambda entry: entry[0] // width):
        most, leaders = 0, []
        for _, same in groupby(pairs, key=lambda entry: entry[0]):
            places = list(same)
            total = sum(entry[3] for entry in places)
            for _, k, at, _ in places:
                totals[k][at] = total
            if total > most:
                most, leaders = total, []
            if total == most:
                leaders += places
        for _, k, at, _ in leaders:
            highest[k][at] = 1
    return list(zip(totals, highest, strict=True))


def align_texts(docs: DataFrame, key: str, text: str, byte_path: str, piece_path: str) -> DataFrame:
    """One row per document: key, n_a, n_b, n_groups, n_links, groups_sha256, n_best and count_sum.

    Texts are encoded with a space in front by a byte-level vocabulary (a) and a piece vocabulary (b).
    Groups end where tokens of both sides end; ``groups_sha256`` is a digest of ``a1,a2|b1;a3|b2,b3``.
    ``count_sum`` adds up, over the links of a document, the number of documents that hold the same
    pair of ids linked, and ``n_best`` counts the links whose number is the highest of their id on
    side a. Null and empty texts, and those that a vocabulary alters, have zeros and an empty digest.
    Repeated and null keys keep their rows.

    A merge reads one row per run for its part of the pairs, whatever share of the documents holds them.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    facts = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
    width = sentencepiece.SentencePieceProcessor(model_file=piece_path).get_piece_size()

    def write_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, task, number = aligner(byte_path, piece_path), TaskContext.get().partitionId(), 0
        keys, found, links = [], [], 0
        for batch in batches:
            for low, texts in some_at_once(batch[1]):
                for row, aligned in enumerate(known.texts(texts), low):
                    keys.append(batch[0][row : row + 1])
                    found.append(aligned)
                    links += len(aligned.links) // 4
                    if links >= RUN_LINKS or len(keys) == RUN_DOCUMENTS:
                        yield one_run(task << 32 | number, pa.concat_arrays(keys), found, width)
                        keys, found, links, number = [], [], 0, number + 1
        if keys:
            yield one_run(task << 32 | number, pa.concat_arrays(keys), found, width)

    def merge(part: pa.Table) -> pa.Table:
        merged = merge_runs([unpacked(piece.as_py(), 2) for piece in part["piece"]], width)
        return part.set_column(2, "piece", pa.array([packed(*columns) for columns in merged], pa.binary()))

    def give_back(run: pa.Table) -> pa.Table:
        pieces = dict(zip(run["part"].to_pylist(), run["piece"].to_pylist(), strict=True))
        pair, place, times = unpacked(pieces.pop(-1), 3)
        total, highest = np.concatenate([unpacked(pieces[part], 2) for part in sorted(pieces)], axis=1)
        # Whole numbers below 2**53 stay exact as doubles.
        best = np.bincount(place, times * highest[pair])
        sums = np.bincount(place, times * total[pair].astype(np.float64))
        columns = [np.full(len(best), run["run"][0].as_py()), np.arange(len(best)), best.astype(np.int64), sums.astype(np.int64)]
        return pa.table(columns, names=["run", "place", "n_best", "count_sum"])

    kind = rows.schema["key"].dataType.simpleString()
    runs = durable(rows.mapInArrow(write_runs, f"run long, part int, piece binary, place long, key {kind}, {facts}"))
    pieces = runs.where("part is not null").select("run", "part", "piece")
    merged = pieces.where("part >= 0").groupBy("part").applyInArrow(merge, pieces.schema)
    counted = merged.union(pieces.where("part = -1")).groupBy("run")
    counted = counted.applyInArrow(give_back, "run long, place long, n_best long, count_sum long")
    return (
        runs.where("part is null")
        .join(counted, ["run", "place"], "left")
        .select(
            F.col("key").alias(key), "n_a", "n_b", "n_groups", "n_links", "groups_sha256",
            F.coalesce("n_best", F.lit(0)).alias("n_best"), F.coalesce("count_sum", F.lit(0)).alias("count_sum"),
        )
    )


def one_run(run: int, keys: pa.Array, found: list[Aligned], width: int) -> pa.RecordBatch:
    """The rows of a run: its documents (part null), the pairs that each holds (part -1), and the distinct pairs by part."""
    places = np.repeat(np.arange(len(found), dtype=np.uint64), [len(x.links) // 4 for x in found])
    numbers = np.frombuffer(b"".join([x.links for x in found]), "<u4").astype(np.uint64)
    # One number sorts by part, pair and document: 8, 32 and 24 bits.
    numbers = (numbers // width % PARTS) << 56 | numbers << 24 | places
    held, times = np.unique(numbers, return_counts=True)
    pairs, first, counts = np.unique(held >> 24, return_index=True, return_counts=True)
    pieces = {}
    if len(pairs):
        pieces[-1] = packed(np.repeat(np.arange(len(first)), counts), held & 0xFFFFFF, times)
        bounds = np.searchsorted(pairs >> 32, np.arange(PARTS + 1))
        for part in np.flatnonzero(np.diff(bounds)).tolist():
            own = slice(bounds[part], bounds[part + 1])
            pieces[part] = packed(pairs[own] & 0xFFFFFFFF, counts[own])
    size, more = len(found), len(pieces)
    facts = [
        (x.n_a, x.n_b, x.n_groups, len(x.links) // 4, hashlib.sha256(x.groups).hexdigest() if x.n_groups else "") for x in found
    ]
    columns = {
        "run": pa.array([run] * (size + more), pa.int64()),
        "part": pa.array([*[None] * size, *pieces], pa.int32()),
        "piece": pa.array([*[None] * size, *pieces.values()], pa.binary()),
        "place": pa.array([*range(size), *[None] * more], pa.int64()),
        "key": pa.concat_arrays([keys, pa.nulls(more, keys.type)]),
    }
    for name, column in zip(("n_a", "n_b", "n_groups", "n_links", "groups_sha256"), zip(*facts, strict=True), strict=True):
        columns[name] = pa.array([*column, *[None] * more], pa.string() if name == "groups_sha256" else pa.int64())
    return pa.RecordBatch.from_pydict(columns)


def align_corpus(spark: SparkSession, folder: str, vocabularies: str | None = None) -> DataFrame:
    """Aligns both vocabularies over the corpus. They are in the given folder, or in the one that TOKENIZER_DIR names."""
    vocabularies = vocabularies or os.environ["TOKENIZER_DIR"]
    paths = [os.path.join(vocabularies, name) for name in (BYTE_VOCABULARY, PIECE_VOCABULARY)]
    return align_texts(documents(spark, folder), "doc_id", "text", *paths)
