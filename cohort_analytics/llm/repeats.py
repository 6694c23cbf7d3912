"""Removal of long passages that occur more than once in a corpus, found in sorted suffixes.

Equal passages must meet before they can be sorted. The least 32-byte gram of a window, by a hash, is its
anchor, and equal windows have theirs at the same place. The windows around one anchor form a string, and
strings that agree next to their anchors go to one task.

A task takes its strings as columns aligned at the anchors and works from the last column to the first.
Every round puts one more byte in front of each string's suffix: the bytes in suffix order are a column of
the Burrows-Wheeler transform, and sorting them gives the new order and the new common prefixes. A window
is repeated where it shares its whole length with a neighbour. Spark's sorted shuffle files are read in
sequence, and a task holds one bounded block of strings at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohort_analytics.llm.common import checkpoint_folder, documents, durable

#: Bytes of the shortest passage that is removed, and of an anchor.
WINDOW = 400
GRAM = 32
#: Places of an anchor in a window, and the bytes beside an anchor that strings of a task share.
PLACES = WINDOW - GRAM + 1
BESIDE = PLACES // 2
SHARED = GRAM + BESIDE
#: Strings that are sorted together, and how many with one key are compared in that way.
BLOCK = 16_384
CROWD = 16_384
#: Bytes hashed at once, or one longer text.
PIECE = 1 << 20
#: Never a byte of UTF-8 text.
BLANK = 0xFF


def _mixed(number: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit numbers."""
    number = (number ^ (number >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return number ^ (number >> np.uint64(29))


def window_hashes(data: np.ndarray, lengths: tuple[int, ...]) -> list[np.ndarray]:
    """For each length, in ascending order, a 64-bit hash of every window of so many bytes."""
    found, size = [], 1
    hashes = _mixed(np.arange(1, 257, dtype=np.uint64))[data]
    for length in lengths:
        while 2 * size <= length:
            hashes = _mixed(hashes[:-size] * np.uint64(2 * size + 1) + hashes[size:])
            size *= 2
        rest = length - size
        found.append(_mixed(hashes[: len(hashes) - rest] * np.uint64(3) + hashes[rest:]) if rest else hashes)
    return found


def least_before(values: np.ndarray, width: int) -> np.ndarray:
    """The least of ``width`` values from each place on."""
    count = len(values) - width + 1
    blocks = -(-len(values) // width)
    padded = np.full(blocks * width, np.iinfo(values.dtype).max, values.dtype)
    padded[: len(values)] = values
    padded = padded.reshape(blocks, width)
    ahead = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    behind = np.minimum.accumulate(padded, axis=1).ravel()
    return np.minimum(ahead[:count], behind[width - 1 : width - 1 + count])


def anchored_strings(data: np.ndarray, ends: np.ndarray) -> dict[str, np.ndarray]:
    """The strings of several texts that lie in a row in ``data`` and stop at ``ends``.

    A string is a stretch of windows with the same anchor on the same half: ``doc`` numbers its text,
    ``start`` is its first byte in ``data``, ``windows`` the number of its windows and ``lead`` the bytes
    before the anchor. ``key`` is a hash of what all its windows share beside the anchor, ``content`` one of
    the whole string.
    """
    if len(data) < WINDOW:
        return {name: np.zeros(0, np.int64) for name in ("doc", "start", "windows", "lead", "key", "content")}
    grams, beside, whole = window_hashes(data, (GRAM, SHARED, WINDOW))
    # The hash decides, and the first place among equals.
    ranked = grams >> np.uint64(32) << np.uint64(32) | np.arange(len(grams), dtype=np.uint64)
    anchor = (least_before(ranked, PLACES) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    place = np.arange(len(anchor))
    doc = np.searchsorted(ends, place, side="right")
    early = anchor - place >= BESIDE
    inside = place + WINDOW <= ends[doc]
    fresh = np.ones(len(anchor), bool)
    fresh[1:] = (anchor[1:] != anchor[:-1]) | (early[1:] != early[:-1]) | (doc[1:] != doc[:-1]) | (inside[1:] != inside[:-1])
    first = np.flatnonzero(fresh)
    windows = np.diff(np.append(first, len(anchor)))
    first, windows = first[inside[first]], windows[inside[first]]
    at, half = anchor[first], early[first]
    key = _mixed(beside[at - BESIDE * half] + half.astype(np.uint64))
    lead = at - first
    edges = _mixed(whole[first] * np.uint64(5) + whole[first + windows - 1])
    content = _mixed(edges + (windows * WINDOW + lead).astype(np.uint64))
    return {
        "doc": doc[first], "start": first, "windows": windows, "lead": lead, "key": key.view(np.int64), "content": content.view(np.int64)
    }


def joined_spans(starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Spans that overlap or touch as one, in order."""
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(stops[order])
    apart = np.flatnonzero(starts[1:] > reach[:-1]) + 1 if len(starts) else np.zeros(0, np.int64)
    return starts[np.append(0, apart)] if len(starts) else starts, reach[np.append(apart - 1, len(reach) - 1)] if len(starts) else stops


def repeated_windows(strings: list[bytes], leads: np.ndarray, times: np.ndarray) -> np.ndarray:
    """For each string (row) and byte before its anchor, from PLACES - 1 down to 0, whether the window from there is repeated.

    One byte is put before every suffix in each round. ``order`` holds the strings by their suffixes, and
    ``common`` how many bytes each shares with the one before it. A string that stands for several has only
    repeated windows.
    """
    count, width = len(strings), PLACES - 1 + WINDOW
    sizes = np.fromiter(map(len, strings), np.int64, count)
    begin = PLACES - 1 - leads
    columns = np.full((count, width), BLANK, np.uint8)
    for row, low, size, string in zip(columns, begin.tolist(), sizes.tolist(), strings, strict=True):
        row[low : low + size] = np.frombuffer(string, np.uint8)
    columns = np.ascontiguousarray(columns.T)
    repeated = np.zeros((PLACES, count), bool)
    order, common = np.arange(count), np.zeros(count + 1, np.int32)
    for column in range(width - 1, -1, -1):
        transformed = columns[column][order]
        moved = np.argsort(transformed, kind="stable")
        order, placed = order[moved], transformed[moved]
        # Neighbours with the same new byte share what all suffixes that stood between them shared, and that byte.
        same = np.flatnonzero(placed[1:] == placed[:-1])
        shared = np.zeros(count + 1, np.int32)
        if len(same):
            between = np.stack([moved[same], moved[same + 1]], axis=1).ravel() + 1
            shared[same + 1] = np.minimum.reduceat(common, between)[::2] + 1
        common = shared
        if column < PLACES:
            equal = common >= WINDOW
            repeated[column][order] = equal[:-1] | equal[1:]
    repeated = repeated.T | (times > 1)[:, None]
    place = np.arange(PLACES)
    return repeated & (place >= begin[:, None]) & (place <= (begin + sizes - WINDOW)[:, None])


def _strings_of_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The strings of each text (columns row, text), and, without a key, spans that repeat inside one text."""
    for batch in batches:
        texts = batch["text"]
        offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
        rows = batch["row"].to_numpy()
        low = 0
        while low < len(texts):
            high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + PIECE, side="right")) - 1)
            found = anchored_strings(data[offsets[low] : offsets[high]], offsets[low + 1 : high + 1] - offsets[low])
            found["start"] = found["start"] - (offsets[low:high] - offsets[low])[found["doc"]]
            # Periodic texts repeat the same few strings: one stays, and all their bytes are known to be repeated.
            order = np.lexsort((found["start"], found["content"], found["key"], found["doc"]))
            found = {name: column[order] for name, column in found.items()}
            fresh = np.ones(len(order), bool)
            fresh[1:] = np.any([found[name][1:] != found[name][:-1] for name in ("doc", "key", "content")], axis=0)
            first = np.flatnonzero(fresh)
            times = np.diff(np.append(first, len(order)))
            again = np.repeat(times > 1, times)
            # Texts keep apart if each is moved by more than its length.
            shift = found["doc"] << 32
            starts, stops = joined_spans((shift + found["start"])[again], (shift + found["start"] + found["windows"] + WINDOW - 1)[again])
            known = {"doc": starts >> 32, "start": starts & 0xFFFFFFFF, "windows": stops - starts - WINDOW + 1}
            nothing = [None] * len(starts)
            columns = [rows[low:high][np.append(found["doc"][first], known["doc"])]]
            columns += [np.append(found[name][first], known[name]).astype(np.int32) for name in ("start", "windows")]
            columns = [pa.array(column) for column in columns]
            columns += [pa.array([*found["lead"][first].tolist(), *nothing], pa.int32())]
            columns += [pa.array([*found[name][first].tolist(), *nothing], pa.int64()) for name in ("key", "content")]
            columns += [pa.array([*times.tolist(), *nothing], pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["row", "start", "windows", "lead", "key", "content", "times"])
            low = high


def _compare_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated windows of strings that come in the order of their keys: key, content and ranges of windows."""

    def compare(block: pa.Table) -> pa.RecordBatch:
        leads, times = (block[name].to_numpy() for name in ("lead", "times"))
        repeated = repeated_windows(block["string"].to_pylist(), leads.astype(np.int64), times)
        edges = np.diff(repeated.astype(np.int8), axis=1, prepend=0, append=0)
        owner, low = np.nonzero(edges == 1)
        high = np.nonzero(edges == -1)[1] - 1
        shift = (PLACES - 1 - leads)[owner]
        own = block.take(pa.array(owner))
        columns = [own["key"].combine_chunks(), own["content"].combine_chunks(), pa.array((low - shift).astype(np.int32)), pa.array((high - shift).astype(np.int32))]
        return pa.RecordBatch.from_arrays(columns, ["key", "content", "low", "high"])

    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= BLOCK:
            block = pa.Table.from_batches(held)
            keys = block["key"].to_numpy()
            # The last key may go on in the next batch.
            cut = int(np.argmax(keys == keys[-1]))
            if cut:
                yield compare(block.slice(0, cut))
                held = block.slice(cut).to_batches()
    if held and sum(map(len, held)):
        yield compare(pa.Table.from_batches(held))


def _compare_crowds(strings: DataFrame) -> DataFrame:
    """As _compare_strings, for keys with too many strings for one task: each window is counted by its digest."""
    digest = lambda i: F.md5(F.substring("string", i + 1, F.lit(WINDOW)))
    every = F.sequence(F.lit(0), F.length("string") - WINDOW)
    windows = strings.select("key", "content", "times", F.posexplode(F.transform(every, digest)).alias("low", "digest"))
    common = windows.groupBy("digest").agg(F.sum("times").alias("n")).where("n > 1").select("digest")
    return windows.join(common, "digest").select("key", "content", "low", F.col("low").alias("high"))


def _cut_out(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """The strings that ``wanted`` places in texts, as bytes. A text's strings are cut in one go, so that it is copied once."""
    placed = wanted.groupBy("row").agg(F.collect_list(F.struct("start", "windows", "lead", "key", "content", "times")).alias("placed"))
    string = lambda w: F.struct(
        w.key.alias("key"), w.content.alias("content"), w.lead.alias("lead"), w.times.alias("times"),
        F.substring("text", w.start + 1, w.windows + WINDOW - 1).alias("string"),
    )
    found = texts.select("row", "text").join(placed.hint("shuffle_hash"), "row")
    return found.select(F.explode(F.transform("placed", string)).alias("s")).select("s.*")


def repeated_spans(texts: DataFrame) -> DataFrame:
    """row, start and stop of the bytes that repeated windows cover; spans may overlap. ``texts`` has row (unique) and text (binary)."""
    folder = f"{checkpoint_folder(texts.sparkSession)}/strings-{uuid.uuid4()}"
    schema = "row long, start int, windows int, lead int, key long, content long, times long"
    texts.select("row", "text").where(F.length("text") >= WINDOW).mapInArrow(_strings_of_texts, schema).write.parquet(folder)
    every = texts.sparkSession.read.schema(schema).parquet(folder)
    keys = every.where("key is not null").groupBy("key").agg(F.sum("times").alias("n")).where("n > 1").select("key")
    shared = durable(every.join(keys, "key"))
    # Equal strings are compared once, however many there are.
    first = F.min(F.struct("row", "start", "windows", "lead")).alias("first")
    distinct = durable(shared.groupBy("key", "content").agg(F.sum("times").alias("times"), first))
    distinct = distinct.select("first.*", "key", "content", "times")
    crowds = durable(distinct.groupBy("key").count().where(F.col("count") > CROWD).select("key"))
    strings = _cut_out(texts, distinct.join(crowds, "key", "left_anti"))
    ranges = "key long, content long, low int, high int"
    found = strings.repartition("key").sortWithinPartitions("key").mapInArrow(_compare_strings, ranges)
    if not crowds.isEmpty():
        found = found.union(_compare_crowds(_cut_out(texts, distinct.join(crowds, "key"))))
    stop = F.col("start") + F.col("high") + WINDOW
    across = shared.join(found, ["key", "content"]).select("row", (F.col("start") + F.col("low")).alias("start"), stop.alias("stop"))
    inside = every.where("key is null").select("row", "start", (F.col("start") + F.col("windows") + WINDOW - 1).alias("stop"))
    return across.union(inside)


def _without_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Takes the column ``spans`` out of each text."""
    for batch in batches:
        kept, removed, spans = [], [], []
        for text, places in zip(batch["text"], batch["spans"], strict=True):
            text = text.as_py()
            size = len(text)
            starts, stops = np.zeros(0, np.int64), np.zeros(0, np.int64)
            if places.is_valid:
                starts, stops = joined_spans(*(places.values.field(name).to_numpy().astype(np.int64) for name in ("start", "stop")))
                text = b"".join([text[a:b] for a, b in zip([0, *stops.tolist()], [*starts.tolist(), size], strict=True)])
            kept.append(text)
            removed.append(size - len(text))
            spans.append(len(starts))
        columns = [batch["key"], pa.array(np.array(removed, np.int64) + [len(x) for x in kept], pa.int64())]
        columns += [pa.array(removed, pa.int64()), pa.array(spans, pa.int64()), pa.array(kept, pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, ["key", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeats(docs: DataFrame, key: str, text: str) -> DataFrame:
    """The texts without passages that occur elsewhere: key, n_bytes, n_removed, n_spans and kept (bytes).

    Texts count as UTF-8 bytes. Every byte goes that a string of WINDOW bytes covers which also starts at
    another place, in the same text or in any other; no copy is spared. ``n_spans`` counts the runs of
    removed bytes. Null texts are empty ones. Repeated and null keys keep their rows.
    """
    folder = f"{checkpoint_folder(docs.sparkSession)}/texts-{uuid.uuid4()}"
    whole = F.coalesce(F.col(text).cast("binary"), F.lit(b"")).alias("text")
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("key"), whole)
    rows.write.option("compression", "zstd").parquet(folder)
    texts = docs.sparkSession.read.schema(rows.schema).parquet(folder)
    spans = repeated_spans(texts).groupBy("row").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    kind = rows.schema["key"].dataType.simpleString()
    schema = f"key {kind}, n_bytes long, n_removed long, n_spans long, kept binary"
    placed = texts.join(spans.hint("shuffle_hash"), "row", "left").select("key", "text", "spans")
    return placed.mapInArrow(_without_spans, schema).withColumnRenamed("key", key)


def corpus_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What the removal of repeated passages leaves of each document: its sizes and a digest of the remaining bytes."""
    cleaned = remove_repeats(documents(spark, folder), "doc_id", "text")
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
