"""Licence notices in documents, found by diagonal voting of word pairs and verified by the words that tell them apart."""

from __future__ import annotations

import re
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohort_analytics.llm.common import documents
from cohort_analytics.llm.license_texts import SHORT_NOTICES, SPDX_IDS, WHOLE_TEXTS

BREAK = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Pairs of these words stand in any prose and don't vote.
COMMON = set("a and any by for from in is of on or that the this to under with".split())
COVERAGE = 0.7
#: Diagonals whose starts, times their notice's stride, lie this close are one notice.
REACH = 1_000_000
#: An index of up to so many word pairs is sent to all tasks; a larger one is joined by shuffling.
BROADCAST_PAIRS = 200_000
#: Words that make another licence of the same wording, in their different spellings.
TRAITS = {
    "lesser": "lesser",
    "affero": "affero",
    **dict.fromkeys(("nc", "noncommercial", "commercial"), "nc"),
    **dict.fromkeys(("sa", "sharealike", "alike"), "sa"),
    **dict.fromkeys(("nd", "noderivatives", "noderivs", "derivatives"), "nd"),
}
#: Parts of version numbers, which may follow a v.
NUMBERS = {f"{v}{digit}": str(digit) for v in ("", "v") for digit in range(10)}


class Notice(NamedTuple):
    """A wording to look for, of any length. An exact one counts at every place where all its words stand in a row."""

    label: str
    text: str
    exact: bool = False

    def words(self) -> list[str]:
        return re.sub(BREAK, " ", self.text.lower()).split()

    def slack(self) -> int:
        """How many words in all may be missing from the notice or stand in it besides."""
        return 0 if self.exact else 2 + len(self.words()) // 8


NOTICES = (
    Notice("cc-by", "cc by", exact=True),
    Notice("gpl", "general public license", exact=True),
    Notice("reserved", "all rights reserved", exact=True),
    *(Notice(label, text) for label, text in SHORT_NOTICES),
    *(Notice(label, text) for label, text in WHOLE_TEXTS.items()),
    *(Notice(name.lower(), f"SPDX-License-Identifier: {name}") for name in SPDX_IDS),
)


def words_of(text: str) -> Column:
    """Words are runs of letters, digits and non-ASCII characters; A-Z are lower-cased.

    The Kelvin sign and the dotted capital I would turn into ASCII letters, so they are replaced first.
    """
    plain = F.translate(F.coalesce(F.col(text), F.lit("")), "Kİ", "éé")
    return F.array_remove(F.split(F.lower(plain), BREAK), "")


def _index(spark: SparkSession, notices: Iterable[Notice]) -> DataFrame:
    """One row for each voting word pair of each notice; its size is that of the notices.

    Starts that differ by the notice's slack at most differ by REACH at most when multiplied by ``stride``.
    """
    rows = []
    for number, notice in enumerate(notices):
        words, slack = notice.words(), notice.slack()
        places = [k for k in range(len(words) - 1) if not {words[k], words[k + 1]} <= COMMON]
        stride = REACH // slack if slack else REACH + 1
        for k in places:
            rows.append((f"{words[k]} {words[k + 1]}", number, notice.label, notice.exact, k, stride, len(places)))
    schema = "pair string, notice int, label string, exact boolean, place int, stride long, votes int"
    index = spark.createDataFrame(rows, schema).withColumn("pair_hash", F.xxhash64("pair"))
    return F.broadcast(index) if len(rows) <= BROADCAST_PAIRS else index


def _telling(words: Column) -> Column:
    """The places and common spellings of the words that tell licences apart."""
    spelling = F.create_map(*(F.lit(x) for pair in (TRAITS | NUMBERS).items() for x in pair))
    mark = lambda word, at: F.when(word.isin(*TRAITS, *NUMBERS), F.struct(at.alias("at"), word.alias("word")))
    marks = F.filter(F.transform(words, mark), lambda x: x.isNotNull())
    return F.transform(marks, lambda x: F.struct(x["at"].alias("at"), spelling[x["word"]].alias("word")))


def _terms(spark: SparkSession, notices: Iterable[Notice]) -> DataFrame:
    """The number of words, the traits and the version of each notice."""
    rows = []
    for number, notice in enumerate(notices):
        words = notice.words()
        traits = sorted({TRAITS[word] for word in words if word in TRAITS})
        rows.append((number, len(words), traits, [NUMBERS[word] for word in words if word in NUMBERS]))
    return spark.createDataFrame(rows, "notice int, size int, traits array<string>, version array<string>")


def _agrees() -> Column:
    """Whether the telling words from ``first`` up to ``last`` and the notice's length are those of the notice.

    Both need the same traits. A notice with a version needs its main number, and no other minor number.
    """
    inside = F.filter("marks", lambda x: (x["at"] >= F.col("first")) & (x["at"] < F.col("last") + F.col("size")))
    words = F.transform(inside, lambda x: x["word"])
    traits = F.array_sort(F.array_distinct(F.filter(words, lambda word: word.rlike("[a-z]"))))
    numbers = F.filter(words, lambda word: word.rlike("[0-9]"))
    main = F.coalesce(F.get(numbers, F.lit(0)) == F.get("version", F.lit(0)), F.lit(False))
    minor = F.coalesce(F.get(numbers, F.lit(1)) == F.get("version", F.lit(1)), F.lit(True))
    return (traits == F.col("traits")) & ((F.size("version") == 0) | (main & minor))


def find_notices(docs: DataFrame, key: str, text: str, notices: Iterable[Notice] = NOTICES) -> DataFrame:
    """The notices found: key, content (a hash of the text), label, exact, first word, and score (share of its votes).

    Every word pair of a document that a notice holds votes for the diagonal on which the
    notice would start. Neighbouring diagonals are merged as far as the notice's slack reaches,
    so a span is never longer than the notice and its slack. The share of distinct votes must
    reach COVERAGE. An exact notice needs every vote on one diagonal. Pairs are joined by hash
    and compared as text. Of overlapping spans of a notice the best one counts.
    Then the words of each inexact span are compared with the notice: its version and the words
    that make another licence, such as "lesser" or "noncommercial", must agree.
    Rows that repeat key and text count once, and so do wordings of one licence that start at the same word.
    """
    notices = tuple(notices)
    words = docs.select(F.col(key).alias("key"), F.xxhash64(text).alias("content"), words_of(text).alias("words"))
    following = F.slice("words", F.lit(2), F.size("words"))
    pairs = F.zip_with("words", following, lambda a, b: F.concat(a, F.lit(" "), b))
    placed = words.select("key", "content", F.posexplode(pairs).alias("at", "pair"))
    voted = placed.withColumn("pair_hash", F.xxhash64("pair")).join(_index(docs.sparkSession, notices), ["pair_hash", "pair"])
    group = ["key", "content", "notice"]
    kind = ["label", "exact", "votes", "stride"]
    diagonals = voted.groupBy(*group, *kind, (F.col("at") - F.col("place")).alias("start")).agg(
        F.collect_set("place").alias("seen"), F.min("at").alias("from"), F.max("at").alias("to")
    )
    order = Window.partitionBy(*group).orderBy(F.col("start") * F.col("stride"))
    near = order.rangeBetween(0, REACH)
    spans = diagonals.select(
        *group,
        *kind,
        "start",
        (F.size(F.array_distinct(F.flatten(F.collect_list("seen").over(near)))) / F.col("votes")).alias("score"),
        F.min_by("start", "from").over(near).alias("first"),
        F.max_by("start", "to").over(near).alias("last"),
    ).where(F.when(F.col("exact"), F.col("score") == 1).otherwise(F.col("score") >= COVERAGE))
    apart = (F.col("start") - F.lag("start").over(order)) * F.col("stride") > REACH
    narrow = F.struct("score", -F.abs(F.col("last") - F.col("first")), -F.col("start"))
    best = F.max_by(F.struct("score", "first", "last"), narrow).alias("best")
    found = (
        spans.withColumn("apart", F.coalesce(apart, F.lit(True)).cast("int"))
        .withColumn("run", F.sum("apart").over(order))
        .groupBy(*group, "label", "exact", "run")
        .agg(best)
        .select(*group, "label", "exact", "best.*")
        .join(F.broadcast(_terms(docs.sparkSession, notices)), "notice")
    )
    # Only the telling words travel to the spans, not the texts.
    marked = words.select(F.col("key").alias("of"), F.col("content").alias("text"), _telling(F.col("words")).alias("marks"))
    same = found["key"].eqNullSafe(marked["of"]) & (found["content"] == marked["text"])
    verified = found.join(marked, same).where(F.col("exact") | _agrees())
    start = F.greatest("first", F.lit(0)).alias("start")
    return verified.groupBy(F.col("key").alias(key), "content", "label", "exact", start).agg(F.max("score").alias("score"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """For every document the number of words, the places of the three basic phrases, and all licence labels."""
    docs = documents(spark, folder)
    exact = F.col("exact")
    named = lambda labels: F.array_join(F.array_sort(F.collect_set(labels)), ",")
    found = find_notices(docs, "doc_id", "text").groupBy(F.col("doc_id").alias("id"), F.col("content").alias("of")).agg(
        F.count_if(exact).alias("n_base"),
        F.min(F.when(exact, F.col("start"))).cast("long").alias("first_word"),
        F.max(F.when(exact, F.col("start"))).cast("long").alias("last_word"),
        named(F.when(exact, F.col("label"))).alias("base_labels"),
        named("label").alias("labels"),
        F.max("score").alias("score"),
    )
    n_words = F.size(words_of("text")).cast("long").alias("n_words")
    counted = docs.select("doc_id", F.xxhash64("text").alias("content"), n_words)
    match = counted["doc_id"].eqNullSafe(found["id"]) & (counted["content"] == found["of"])
    return counted.join(found, match, "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_base", F.lit(0)).alias("n_base"),
        "first_word",
        "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"),
        F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )
