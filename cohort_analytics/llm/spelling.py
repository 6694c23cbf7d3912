"""Spelling variants of corpus words, found by products of letter-count matrices.

Two words that differ by one inserted, deleted or replaced letter have letter counts whose squared
distance is two at most. A product of two blocks of counts (a Gram matrix) gives the distances of
all their pairs at once; the few close pairs are then compared letter by letter.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohort_analytics.llm.common import documents, durable

#: Letters of words: a to z after lower-casing, and the Latin-1 letters as they are.
RUN = re.compile("[a-zÀ-ÿ]+")
FEWEST_LETTERS = 5
FEWEST_PLACES = 3
#: One in so many words of a document loses a letter, which gives each corpus misspellings with a known origin.
DAMAGE = 97
#: How often one form must occur for each place of a variant.
DOMINANCE = 2
#: Words whose counts a task holds before it passes them on.
HELD_WORDS = 400_000
#: Words on each side of a matrix product.
TILE = 1024


def damaged_words(key: object, text: str | None) -> Counter[str]:
    """The words of a text with their occurrences, after one in DAMAGE of them has lost a letter.

    The checksum of ``<key>:<word>`` picks the words to damage and the letter that goes. Only
    words of FEWEST_LETTERS or more count. A null text has none, and a null key
    counts as an empty one.
    """
    found: Counter[str] = Counter()
    if not text:
        return found
    # Bytes lower-case A to Z alone.
    runs = Counter(RUN.findall(text.encode().lower().decode()))
    salt = zlib.crc32(f"{'' if key is None else key}:".encode())
    for word, times in runs.items():
        if len(word) < FEWEST_LETTERS:
            continue
        mark = zlib.crc32(word.encode(), salt)
        if mark % DAMAGE == 0:
            gone = mark % len(word)
            word = word[:gone] + word[gone + 1 :]
            if len(word) < FEWEST_LETTERS:
                continue
        found[word] += times
    return found


def count_words(docs: DataFrame, key: str, text: str) -> DataFrame:
    """word and n, its occurrences in all texts, for words with at least FEWEST_PLACES of them.

    Each task adds up its own words in a table of bounded size before Spark sums over tasks.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[str] = Counter()

        def flush() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(held.keys(), pa.string()), pa.array(held.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for one, words in zip(batch[0].to_pylist(), batch[1], strict=True):
                held.update(damaged_words(one, words.as_py()))
                if len(held) >= HELD_WORDS:
                    yield flush()
                    held.clear()
        if held:
            yield flush()

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    counted = rows.mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= FEWEST_PLACES)


def one_edit_apart(a: str, b: str) -> bool:
    """Whether exactly one inserted, deleted or replaced letter makes one word of the other."""
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) > len(b):
        a, b = b, a
    start = 0
    while start < len(a) and a[start] == b[start]:
        start += 1
    return a[start + (len(a) == len(b)) :] == b[start + 1 :]


def letter_counts(words: list[str]) -> np.ndarray:
    """One row for each word with the number of times that it holds each letter."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    letters = np.frombuffer("".join(words).encode("utf-32-le"), "<u4").astype(np.int64)
    column = np.where(letters >= 0xC0, letters - 0xC0 + 26, letters - ord("a"))
    cells = np.repeat(np.arange(len(words)), lengths) * 90 + column
    return np.bincount(cells, minlength=90 * len(words)).reshape(-1, 90).astype(np.float32)


def close_pairs(left: list[str], right: list[str]) -> list[tuple[str, str]]:
    """The pairs of a word on the left and one on the right that are one edit apart."""
    a, b = letter_counts(left), letter_counts(right)
    apart = (a * a).sum(1)[:, None] + (b * b).sum(1)[None, :] - 2 * (a @ b.T)
    rows, columns = np.nonzero(apart < 2.5)
    return [(left[i], right[j]) for i, j in zip(rows.tolist(), columns.tolist(), strict=True) if one_edit_apart(left[i], right[j])]


def near_words(words: DataFrame) -> DataFrame:
    """All pairs (a, b) of distinct words that are one edit apart, each pair in one order, a the shorter if lengths differ.

    A pair's shorter length fixes where both words are cut in half, and one edit leaves a half
    intact. Words meet in blocks of equal halves, each with the words of one length and those one
    letter longer. Large blocks are cut into tiles, and every pair of tiles goes to a task of its own.
    """
    word, size = F.col("word"), F.length("word")
    options = []
    for longer in (0, 1):
        shorter = size - longer
        front = F.floor(shorter / 2).cast("int")
        for side, part in (("<", F.substring(word, F.lit(1), front)), (">", F.right(word, shorter - front))):
            block = F.concat_ws(":", shorter.cast("string"), F.concat(F.lit(side), part))
            options.append(F.struct(block.alias("block"), F.lit(longer).alias("longer")))
    members = words.select("word", F.explode(F.array(*options)).alias("m")).select("word", "m.*")
    sizes = members.groupBy("block").agg(F.count_if(F.expr("longer = 0")).alias("n"), F.count_if(F.expr("longer = 1")).alias("m"))
    # A block without words of the shorter length, or with a single word, has no pairs.
    sizes = sizes.where("n > 0 and n + m > 1")
    tiles = F.ceil((F.col("n") + F.col("m")) / TILE).cast("int")
    members = members.join(sizes.select("block", tiles.alias("tiles")), "block")
    own = F.pmod(F.xxhash64("word"), F.col("tiles")).cast("int")
    every = F.sequence(F.lit(0), F.col("tiles") - 1)
    # The left side holds words of the shorter length in tile i, the right side all words in tile j.
    as_left = F.transform(every, lambda j: F.struct((own * F.col("tiles") + j).alias("cell"), F.lit(True).alias("left")))
    as_right = F.transform(every, lambda i: F.struct((i * F.col("tiles") + own).alias("cell"), F.lit(False).alias("left")))
    places = F.when(F.col("longer") == 0, F.concat(as_left, as_right)).otherwise(as_right)
    dealt = members.select("block", "word", F.explode(places).alias("p")).select("block", "p.cell", "p.left", "word")
    dealt = dealt.repartition("block", "cell").sortWithinPartitions("block", "cell")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Small blocks share a product; the pairs between them are rejected, or right all the same.
        left: list[str] = []
        right: list[str] = []
        last = None

        def flush() -> pa.RecordBatch:
            pairs = {tuple(sorted(pair, key=lambda word: (len(word), word))) for pair in close_pairs(left, right)}
            ends = zip(*pairs, strict=True) if pairs else ([], [])
            return pa.RecordBatch.from_arrays([pa.array(words, pa.string()) for words in ends], ["a", "b"])

        for batch in batches:
            blocks = zip(*(batch[name].to_pylist() for name in ("block", "cell", "left", "word")), strict=True)
            for block, cell, is_left, one in blocks:
                if (block, cell) != last and len(left) + len(right) >= TILE:
                    yield flush()
                    left, right = [], []
                last = block, cell
                (left if is_left else right).append(one)
        if left:
            yield flush()

    # Words that share both halves' blocks, and neighbours of small blocks, are found more than once.
    return dealt.mapInArrow(compare, "a string, b string").distinct()


def follow_forms(forms: DataFrame) -> DataFrame:
    """word and root: where the chain of forms that starts at each word ends. ``forms`` has word and form, none null.

    A form occurs at least DOMINANCE times as often as its word, so chains end. Each round
    doubles the steps that are covered.
    """
    ends = durable(forms.select("word", F.col("form").alias("root")))
    while True:
        further = ends.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = durable(ends.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        ends = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return ends


def group_spellings(counted: DataFrame) -> DataFrame:
    """Every word of ``counted`` (word, n) with its commoner form and the root of its group.

    ``n_near`` counts the words one edit apart. ``form`` is the commonest of them (the first in
    code-point order if several are), where it occurs at least DOMINANCE times as often as the word;
    else it is null. ``root`` is the last word of the chain of forms, or the word itself.
    """
    words = durable(counted)
    pairs = durable(near_words(words.select("word")))
    both = pairs.union(pairs.select("b", "a"))
    ranked = both.join(words.select(F.col("word").alias("b"), F.col("n").alias("times")), "b")
    best = F.min(F.struct((-F.col("times")).alias("less"), F.col("b").alias("form")))
    near = ranked.groupBy(F.col("a").alias("word")).agg(F.count("*").alias("n_near"), best.alias("best"))
    stated = words.join(near, "word", "left").withColumn("times", -F.col("best.less"))
    known = F.col("times") >= DOMINANCE * F.col("n")
    stated = durable(
        stated.select(
            "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(known, F.col("best.form")).alias("form"), F.when(known, F.col("times")).alias("form_n"),
        )
    )
    roots = follow_forms(stated.where("form is not null"))
    return stated.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def corpus_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Groups the spelling variants of all words in the corpus."""
    return group_spellings(count_words(documents(spark, folder), "doc_id", "text"))
