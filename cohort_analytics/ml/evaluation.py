"""Classifier evaluation from aggregates: confusion counts, weighted metrics, exact ROC AUC.

All four class-weighted metrics come from one confusion-count aggregate.
The ROC area is exact (no binning): rows are counted per distinct score,
and the negatives below each score come from distributed running counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohort_analytics.operators.quantiles import _bucketed_running


def confusion_counts(scored: DataFrame, actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    """Rows per (actual, predicted) pair that occurs."""
    return scored.groupBy(F.col(actual).alias("actual"), F.col(predicted).alias("predicted")).agg(
        F.count(F.lit(1)).alias("n")
    )


def weighted_metrics(confusion: DataFrame) -> DataFrame:
    """Accuracy and class-size-weighted precision, recall and F1 from confusion counts.

    For each actual class c: precision = true c / predicted c (0 if none),
    recall = true c / actual c, F1 = 2PR/(P+R) (0 if both are 0); each is
    averaged with weight = share of rows actually in c.
    """
    by_actual = confusion.groupBy("actual").agg(F.sum("n").alias("n_actual"))
    by_pred = confusion.groupBy(F.col("predicted").alias("actual")).agg(F.sum("n").alias("n_pred"))
    hits = confusion.where(F.col("actual") == F.col("predicted")).select("actual", F.col("n").alias("tp"))
    per = by_actual.join(by_pred, "actual", "left").join(hits, "actual", "left").fillna(0, ["n_pred", "tp"])
    p = F.when(F.col("n_pred") > 0, F.col("tp") / F.col("n_pred")).otherwise(0.0)
    r = F.col("tp") / F.col("n_actual")
    f1 = F.when((p + r) > 0, 2 * p * r / (p + r)).otherwise(0.0)
    per = per.select("n_actual", "tp", p.alias("p"), r.alias("r"), f1.alias("f1"))
    one = per.agg(
        F.sum("n_actual").alias("total"),
        F.sum("tp").alias("tp"),
        F.sum(F.col("p") * F.col("n_actual")).alias("wp"),
        F.sum(F.col("r") * F.col("n_actual")).alias("wr"),
        F.sum(F.col("f1") * F.col("n_actual")).alias("wf"),
    )
    return one.select(
        F.try_divide(F.col("tp"), F.col("total")).alias("accuracy"),
        F.try_divide(F.col("wp"), F.col("total")).alias("weighted_precision"),
        F.try_divide(F.col("wr"), F.col("total")).alias("weighted_recall"),
        F.try_divide(F.col("wf"), F.col("total")).alias("f1"),
    )


def roc_auc(scored: DataFrame, score: str, actual: str, positive: str) -> DataFrame:
    """Exact area under the ROC curve with ``positive`` as the positive class.

    The probability that a random positive scores above a random negative,
    counting ties as one half. One row; NULL when a class is absent.
    """
    rows = scored.where(F.col(score).isNotNull() & F.col(actual).isNotNull())
    is_pos = (F.col(actual) == positive).cast("long")
    per = rows.groupBy(F.col(score).cast("double").alias("s")).agg(
        F.sum(is_pos).alias("pos"), F.sum(1 - is_pos).alias("neg")
    )
    ranked, _ = _bucketed_running(per, "s", "neg", False, 64, "neg_upto")
    one = ranked.agg(
        F.sum(F.col("pos") * (F.col("neg_upto") - F.col("neg") + 0.5 * F.col("neg"))).alias("wins"),
        F.sum("pos").alias("P"),
        F.sum("neg").alias("N"),
    )
    return one.select(
        F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("wins") / (F.col("P") * F.col("N"))).alias("auc")
    )


def correct_share(scored: DataFrame, actual: str, predicted: str) -> DataFrame:
    """correct, total and accuracy over rows whose actual label is known."""
    known = F.col(actual).isNotNull()
    return scored.agg(
        F.count_if(known & (F.col(actual) == F.col(predicted))).cast("long").alias("correct"),
        F.count_if(known).cast("long").alias("total"),
    ).select("correct", "total", F.try_divide(F.col("correct"), F.col("total").cast("double")).alias("accuracy"))
