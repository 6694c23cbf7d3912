"""Quality rules: fixed limits on text statistics, and robust multivariate outliers per language and source."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohort_analytics.llm.common import documents, durable

SPACE = r"[\x20\x09-\x0D]+"
WINDOW = 5
#: A group of fewer rows is judged with all other small groups.
LEAST_ROWS = 100
#: The share of rows that the estimate rests on, and the steps towards the subset with the smallest covariance.
CORE_SHARE = 0.75
STEPS = 3
#: Chi-square with four degrees of freedom: its median, and a distance that one row in 100,000 exceeds.
MEDIAN, LIMIT = 3.3567, 28.473
#: Variance that a statistic has at least, so that groups where most rows agree don't reject all others.
FLOOR = (0.05, 0.002, 0.002, 0.01)
D = range(len(FLOOR))


def text_statistics(docs: DataFrame, text: str) -> DataFrame:
    """All columns with n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of whole texts.

    Repeated words are those inside a five-word window that the text holds twice or more, the
    first one included. Null has no words.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    words = F.array_remove(F.split(content, SPACE), "")
    lines = F.filter(F.split(content, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    starts = F.sequence(F.lit(0), F.size("_words") - WINDOW)
    windows = F.transform(starts, lambda i: F.xxhash64(*(F.get("_hashes", i + k) for k in range(WINDOW))))
    marked = F.array_sort(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    twice = F.filter(
        "_sorted",
        lambda x, i: (x["h"] == F.get("_sorted", i - 1)["h"]) | (x["h"] == F.get("_sorted", i + 1)["h"]),
    )
    symbols = F.char_length(content) - F.char_length(F.translate(content, "#*$%&|<>", ""))
    begun = F.struct(F.lit(0).alias("end"), F.lit(0).alias("total"))

    def cover(state: Column, start: Column) -> Column:
        end = start + WINDOW
        return F.struct(end.alias("end"), (state["total"] + end - F.greatest(state["end"], start)).alias("total"))

    places = F.array_sort(F.transform(twice, lambda x: x["i"]))
    repeated = F.aggregate(places, begun, cover, lambda state: state["total"])
    none = F.array().cast("array<bigint>")
    return (
        docs.withColumn("_words", words)
        .withColumn("_lines", lines)
        .withColumn("n_words", F.size("_words").cast("long"))
        .withColumn("word_chars", F.char_length(F.array_join("_words", "")).cast("long"))
        .withColumn("n_symbols", symbols.cast("long"))
        .withColumn("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"))
        .withColumn("_hashes", F.transform("_words", lambda word: F.xxhash64(word)))
        .withColumn("_windows", F.when(F.size("_words") >= WINDOW, windows).otherwise(none))
        .withColumn("_sorted", F.when(F.size(F.array_distinct("_windows")) < F.size("_windows"), marked))
        .withColumn("n_repeat_words", F.coalesce(repeated, F.lit(0)).cast("long"))
        .drop("_words", "_lines", "_hashes", "_windows", "_sorted")
    )


def _vector() -> list[Column]:
    """Transformed statistics: their scales even out, and counts turn into shares of the text."""
    per_word = lambda name: F.col(name) / F.greatest("n_words", F.lit(1))
    return [
        F.log1p("n_words"),
        F.log1p(per_word("word_chars")),
        F.sqrt(F.col("n_symbols") / F.greatest("word_chars", F.lit(1))),
        F.sqrt(per_word("n_repeat_words")),
    ]


def _distance(names: str = "x") -> Column:
    """The squared Mahalanobis distance of x0... from the centre m0..., through the Cholesky factor l00...."""
    solved: list[Column] = []
    for i in D:
        rest = F.col(f"{names}{i}") - F.col(f"m{i}")
        for j in range(i):
            rest = rest - F.col(f"l{i}{j}") * solved[j]
        solved.append(rest / F.col(f"l{i}{i}"))
    return sum((y * y for y in solved[1:]), solved[0] * solved[0])


def _factor(moments: DataFrame) -> DataFrame:
    """Adds the Cholesky factor and the log-determinant of the covariance c00... to each row."""
    for i in D:
        for j in range(i + 1):
            rest = F.col(f"c{i}{j}") + F.lit(FLOOR[i] if i == j else 0.0)
            for k in range(j):
                rest = rest - F.col(f"l{i}{k}") * F.col(f"l{j}{k}")
            entry = F.sqrt(F.greatest(rest, F.lit(FLOOR[i]))) if i == j else rest / F.col(f"l{j}{j}")
            moments = moments.withColumn(f"l{i}{j}", entry)
    return moments.withColumn("det", sum((F.log(f"l{i}{i}") for i in D), F.lit(0.0)))


def _moments() -> list[Column]:
    means = [F.avg(f"x{i}").alias(f"m{i}") for i in D]
    return means + [F.covar_pop(f"x{i}", f"x{j}").alias(f"c{i}{j}") for i in D for j in range(i + 1)]


def robust_estimates(points: DataFrame) -> DataFrame:
    """Minimum-covariance-determinant estimates of x0... for each value of the column ``peers``.

    Two starts, the quartiles and the plain moments, are improved side by side: keep the
    CORE_SHARE of rows nearest to the centre, and estimate centre and covariance anew from them.
    The start that ends with the smaller determinant counts. ``scale`` makes the distances of
    normal data follow a chi-square distribution. Every step is an aggregate over all rows, so a
    group of any size is shared among tasks.
    """
    quartiles = [F.percentile_approx(f"x{i}", [0.25, 0.5, 0.75], 1000).alias(f"q{i}") for i in D]
    spread = points.groupBy("peers").agg(*quartiles)
    centre = [F.col(f"q{i}")[1].alias(f"m{i}") for i in D]
    covariance = []
    for i in D:
        deviation = (F.col(f"q{i}")[2] - F.col(f"q{i}")[0]) / 1.349
        covariance += [F.lit(0.0).alias(f"c{i}{j}") for j in range(i)] + [F.pow(deviation, 2).alias(f"c{i}{i}")]
    quartile_start = spread.select("peers", F.lit(0).alias("start"), *centre, *covariance)
    moment_start = points.groupBy("peers").agg(*_moments()).withColumn("start", F.lit(1))
    estimates = durable(_factor(quartile_start.unionByName(moment_start)))
    for _ in range(STEPS):
        measured = points.join(estimates, "peers").withColumn("d", _distance())
        radius = measured.groupBy("peers", "start").agg(F.percentile_approx("d", CORE_SHARE, 1000).alias("radius"))
        inside = points.join(estimates.join(radius, ["peers", "start"]), "peers").where(_distance() <= F.col("radius"))
        estimates = durable(_factor(inside.groupBy("peers", "start").agg(*_moments())))
    best = estimates.groupBy("peers").agg(F.min_by("start", "det").alias("start"))
    estimates = estimates.join(best, ["peers", "start"])
    measured = points.join(estimates, "peers").withColumn("d", _distance())
    scale = measured.groupBy("peers").agg((F.percentile_approx("d", 0.5, 1000) / MEDIAN).alias("scale"))
    return durable(estimates.join(scale, "peers").drop("start", "det", *(f"c{i}{j}" for i in D for j in range(i + 1))))


def judge_quality(docs: DataFrame, text: str, language: str, source: str) -> DataFrame:
    """All columns but the text, with the text statistics, base_failed, distance and kept.

    A text fails outright with fewer than 10 words or with over 20% repeated words. Of the others,
    those whose distance from their language and source exceeds LIMIT are rejected too. Languages
    and sources may be null. Groups of fewer than LEAST_ROWS rows are judged together.
    """
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    stated = text_statistics(docs, text).drop(text).withColumn("base_failed", failed)
    named = F.to_json(F.struct(F.col(language).alias("a"), F.col(source).alias("b")))
    rows = durable(stated.withColumns({"_own": named, **{f"x{i}": x.cast("double") for i, x in enumerate(_vector())}}))
    usual = rows.where(~F.col("base_failed"))
    large = usual.groupBy("_own").count().where(F.col("count") >= LEAST_ROWS)
    large = large.select("_own", F.col("_own").alias("_large"))
    rows = rows.join(large, "_own", "left").withColumn("peers", F.coalesce("_large", F.lit("others")))
    estimates = robust_estimates(rows.where(~F.col("base_failed")).select("peers", *(f"x{i}" for i in D)))
    judged = rows.join(estimates, "peers", "left").withColumn("distance", _distance() / F.greatest("scale", F.lit(1.0)))
    kept = ~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= LIMIT)
    added = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "distance"]
    own = [name for name in docs.columns if name not in {text, "kept", *added}]
    return judged.withColumn("kept", kept).select(*own, *added, "kept")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality statistics and the verdict on every document."""
    judged = judge_quality(documents(spark, folder), "text", "lang", "source")
    return judged.drop("lang", "source", "n_chars")
