"""Toxic text found by a classifier that learns from confirmed toxic examples and unlabelled text.

Nobody has to confirm that a text is clean. The unlabelled sample comes from the corpus and holds toxic
texts in the share of the class prior; the non-negative risk estimator takes that share off again.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohort_analytics.llm.common import documents, durable

#: Bounds on the sample that is fitted: confirmed toxic texts, and any texts of the corpus.
MOST_POSITIVE = 4_000
MOST_UNLABELLED = 8_000
#: Folds of five: the first is held out from learning.
FOLDS = 5

BUCKETS = 1 << 18
WORD = re.compile(r"[^\W\d_]+")
#: Inflected and compound words share their first letters.
STEMS = (4, 5, 6)
CACHED_WORDS = 400_000


@dataclass
class ToxicityModel:
    """Weights of word features, and the score of a text without any of them in log-odds."""

    bias: float
    weights: dict[int, float] = field(default_factory=dict)

    def scorer(self) -> Callable[[str | None], float]:
        """A function from a whole text to its probability of being toxic; null and empty texts get the bias."""
        known: dict[str, tuple[int, ...]] = {}
        weights = self.weights

        def score(text: str | None) -> float:
            found: set[int] = set()
            for word in set(WORD.findall(text.lower())) if text else ():
                features = known.get(word)
                if features is None:
                    if len(known) >= CACHED_WORDS:
                        known.clear()
                    features = known[word] = tuple(x for x in word_features(word) if x in weights)
                if features:
                    found.update(features)
            total = self.bias + sum(weights[x] for x in sorted(found))
            return float(1 / (1 + np.exp(-np.clip(total, -30, 30))))

        return score


def word_features(word: str) -> list[int]:
    """The buckets of a word and of its stems."""
    stems = [word[:size] for size in STEMS if len(word) > size]
    return [zlib.crc32(part.encode()) % BUCKETS for part in (f"{word}.", *stems)]


def text_features(text: str | None) -> np.ndarray:
    """The distinct buckets of a whole text."""
    words = set(WORD.findall(text.lower())) if text else ()
    return np.array(sorted({x for word in words for x in word_features(word)}), dtype=np.int32)


def telling_features(toxic: np.ndarray, others: np.ndarray, n_toxic: int, n_others: int) -> np.ndarray:
    """The buckets that toxic texts hold far more often than the sample as a whole.

    ``toxic`` and ``others`` count the texts that hold each bucket, out of n_toxic positive and
    n_others unlabelled ones.
    """
    share = (toxic + others + 1) / (n_toxic + n_others + 2)
    surplus = (toxic - n_toxic * share) / np.sqrt(max(n_toxic, 1) * share * (1 - share))
    return np.flatnonzero((surplus > 5) & (toxic >= 3))


def estimated_prior(positive: list[np.ndarray], unlabelled: list[np.ndarray]) -> float:
    """The share of toxic texts among unlabelled ones, from how many telling features texts hold.

    Unlabelled texts with k features or more number at least the prior times the share of toxic
    texts with as many. The k that bounds the prior best, among those that a third of all toxic texts reach, gives it.
    """
    if not positive or not unlabelled:
        return 0.0
    toxic, others = (np.array([len(x) for x in texts]) for texts in (positive, unlabelled))
    reached = [(toxic >= k).mean() for k in range(1, int(toxic.max()) + 1)]
    bounds = [(others >= k).mean() / share for k, share in enumerate(reached, 1) if share >= 1 / 3]
    return float(min(bounds, default=0.0))


def fit(positive: list[np.ndarray], unlabelled: list[np.ndarray], chosen: np.ndarray, prior: float) -> ToxicityModel:
    """Minimises the non-negative positive-unlabelled risk of a linear classifier.

    The texts are given by those of the ``chosen`` features (sorted buckets) that they hold.
    Without positive or unlabelled texts the model gives every text the prior.
    """
    prior = min(max(prior, 1e-6), 1 - 1e-6)
    bias = float(np.log(prior / (1 - prior)))
    if not positive or not unlabelled:
        return ToxicityModel(bias)
    np_, nu = len(positive), len(unlabelled)
    fp, fu = (np.searchsorted(chosen, np.concatenate(texts).astype(np.int64)) for texts in (positive, unlabelled))
    rp, ru = (np.repeat(np.arange(len(texts)), [len(x) for x in texts]) for texts in (positive, unlabelled))

    solution = np.append(np.zeros(len(chosen)), bias)
    mean, square = np.zeros_like(solution), np.zeros_like(solution)
    for step in range(1, 301):
        weights, bias = solution[:-1], solution[-1]
        of_toxic = np.bincount(rp, weights[fp], np_) + bias
        of_all = np.bincount(ru, weights[fu], nu) + bias
        clean_risk = np.logaddexp(0, of_all).mean() - prior * np.logaddexp(0, of_toxic).mean()
        slope_toxic, slope_all = 1 / (1 + np.exp(-of_toxic)), 1 / (1 + np.exp(-of_all))
        if clean_risk >= 0:
            pull_toxic, pull_all = np.full(np_, -prior / np_), slope_all / nu
        else:  # the risk of clean texts can't be negative: step back from the overfit
            pull_toxic, pull_all = prior * slope_toxic / np_, -slope_all / nu
        gradient = np.bincount(fp, pull_toxic[rp], len(chosen)) + np.bincount(fu, pull_all[ru], len(chosen))
        gradient = np.append(gradient + 1e-4 * weights, pull_toxic.sum() + pull_all.sum())
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.999 * square + 0.001 * gradient**2
        solution = solution - 0.1 * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.999**step)) + 1e-6)
    return ToxicityModel(float(solution[-1]), dict(zip(chosen.tolist(), solution[:-1].tolist(), strict=True)))


def learn_toxicity(
    docs: DataFrame, labels: DataFrame, key: str, text: str, label: str, prior: float | None = None
) -> ToxicityModel:
    """Fits the model on bounded samples of toxic texts and of texts from the whole corpus.

    The positive sample is up to MOST_POSITIVE texts labelled 1, the unlabelled sample up to
    MOST_UNLABELLED documents, whether or not they have a label. Both are the first by a
    hash of the key, so they repeat. Rows without a key take no part. ``prior`` is the share of toxic texts in the corpus, between 0 and 1.
    By default it is the share of ones among the labels, or an estimate from the texts where only toxic
    ones are labelled. Spark counts the sample's features; only the counts and each text's telling features are fetched.
    """
    if prior is not None and not 0 < prior < 1:
        raise ValueError("the share of toxic texts lies between 0 and 1")
    marked = labels.where(F.col(label).isNotNull() & F.col(key).isNotNull()).select(key, F.col(label).alias("toxic"))
    stated = marked.agg(F.avg("toxic")).first()[0] or 0.0
    order = F.xxhash64(key), F.col(key)
    positive = marked.where("toxic = 1").orderBy(*order).limit(MOST_POSITIVE).select(key, F.lit(True).alias("positive"))
    unlabelled = docs.where(F.col(key).isNotNull()).select(key).distinct().orderBy(*order).limit(MOST_UNLABELLED).select(key, F.lit(False).alias("positive"))

    @F.pandas_udf("array<int>")
    def features(texts: pd.Series) -> pd.Series:
        return texts.map(text_features, na_action=None)

    sample = F.broadcast(positive.union(unlabelled).groupBy(key).agg(F.collect_set("positive").alias("sides")))
    found = durable(docs.select(key, text).join(sample, key).select("sides", features(text).alias("features")))
    toxic, other = (F.count_if(F.array_contains("sides", side)) for side in (True, False))
    n_toxic, n_others = found.agg(toxic, other).first()
    held = found.select("sides", F.explode("features").alias("feature")).groupBy("feature")
    counts = held.agg(toxic.alias("toxic"), other.alias("others")).toPandas()
    by_bucket = [np.bincount(counts["feature"], counts[side], BUCKETS) for side in ("toxic", "others")]
    chosen = telling_features(*by_bucket, n_toxic, n_others)

    @F.pandas_udf("array<int>")
    def telling(texts: pd.Series) -> pd.Series:
        return texts.map(lambda x: x[np.isin(x, chosen)])

    texts = found.select("sides", telling("features").alias("features")).toPandas()
    sides = [[x for x, y in zip(texts["features"], texts["sides"], strict=True) if side in y] for side in (True, False)]
    if prior is None:
        prior = stated if stated < 1 else estimated_prior(*sides)
    return fit(*sides, chosen, prior)


def toxicity_score(model: ToxicityModel) -> Callable[[Column | str], Column]:
    """A column function that scores whole texts from 0 to 1."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        one = model.scorer()
        for texts in batches:
            yield pd.Series([one(text) for text in texts], dtype="float64")

    return score


def learning_fold(key: str) -> Column:
    """Whether a row may be learnt from; the rest is held out to measure the model."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % FOLDS != 0


def corpus_model(spark: SparkSession, folder: str) -> ToxicityModel:
    """The model that the labels table of a folder teaches, without the held-out fold."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(learning_fold("doc_id"))
    return learn_toxicity(documents(spark, folder), labels, "doc_id", "text", "toxic")


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Scores every document; held_out marks those whose labels the model never saw."""
    score = toxicity_score(corpus_model(spark, folder))
    held_out = F.coalesce(~learning_fold("doc_id"), F.lit(False))
    scored = documents(spark, folder).select("doc_id", held_out.alias("held_out"), score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def drop_toxic(docs: DataFrame, text: str, model: ToxicityModel) -> DataFrame:
    """The documents that score below 0.5, with all their columns."""
    return docs.where(toxicity_score(model)(text) < 0.5)
