"""What each feature contributes to results once students' other differences are accounted for."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from cohort_analytics.functions.numeric import nan_to_null
from cohort_analytics.ml.training import LABEL_TEXT
from cohort_analytics.plans.early_warning import labelled_rows
from cohort_analytics.schema import SCORE_COLUMNS
from cohort_analytics.session import written_once

MEASURES = [
    "motivation_score", "daily_study_hours", "attendance_rate", "sleep_hours", "stress_level",
    "parental_education_level", "internet_quality",
]
FEATURES = [*MEASURES, "log_family_income", "private_tutoring"]
OUTCOMES = ["avg_score", "passed"]
EFFECT_SCHEMA = "outcome string, feature string, n bigint, slope_alone double, slope_adjusted double, std_error double"
#: Features whose correlation matrix has an eigenvalue below this are linearly dependent.
DEPENDENT = 1e-10


def solve_slopes(totals: Row | None, size: int) -> tuple[int, list[tuple[float | None, float | None, float | None]]]:
    """The number of rows, and for each of ``size`` features its slope alone, adjusted slope and standard error.

    ``totals`` holds n, whether a variable varies (v0...), and the sums s0... and s0_0... of the variables and
    their products; the last variable is the outcome. Slopes that aren't unique are None.
    """
    if totals is None:
        return 0, [(None, None, None)] * size
    n = totals["n"]
    sums = np.array([totals[f"s{i}"] for i in range(size + 1)])
    products = np.array([[totals[f"s{min(i, j)}_{max(i, j)}"] for j in range(size + 1)] for i in range(size + 1)])
    spread = products - np.outer(sums, sums) / n
    varying = [i for i in range(size) if totals[f"v{i}"]]
    found = [(None, None, None)] * size
    if not varying:
        return n, found
    scale = np.sqrt(np.diag(spread)[varying])
    values, vectors = np.linalg.eigh(spread[np.ix_(varying, varying)] / np.outer(scale, scale))
    free = values < DEPENDENT * len(varying)
    inverse = (vectors[:, ~free] / values[~free]) @ vectors[:, ~free].T
    with_outcome = spread[varying, size] / scale
    slopes = inverse @ with_outcome
    rest = max(spread[size, size] - slopes @ with_outcome, 0.0)
    unique = (vectors[:, free] ** 2).sum(axis=1) < DEPENDENT
    for k, i in enumerate(varying):
        alone = float(spread[i, size] / spread[i, i])
        adjusted = float(slopes[k] / scale[k]) if unique[k] else None
        known = unique[k] and n > size + 1
        error = float(np.sqrt(rest / (n - size - 1) * inverse[k, k]) / scale[k]) if known else None
        found[i] = (alone, adjusted, error)
    return n, found


def least_squares(rows: DataFrame, features: Sequence[str], outcomes: Sequence[str]) -> DataFrame:
    """Least-squares slopes of each outcome on each feature, alone and with all the others.

    A row counts for an outcome if that and all features are known. The rows are read twice: for
    their means and spreads, then for the products of standardised values. Only these sums leave the executors.
    """
    columns = [*features, *outcomes]
    complete = written_once(rows.select(*[nan_to_null(F.col(c).cast("double")).alias(c) for c in columns]).na.drop(subset=[*features]))
    measured = complete.agg(*[f(c).alias(f"{f.__name__}_{c}") for c in columns for f in (F.avg, F.stddev_pop)]).first()
    centre = {c: measured[f"avg_{c}"] or 0.0 for c in columns}
    unit = {c: measured[f"stddev_pop_{c}"] or 1.0 for c in columns}
    standard = lambda c: (F.col(c) - centre[c]) / unit[c]
    own = [standard(c).alias(f"x{i}") for i, c in enumerate(features)]
    stated = F.explode(F.array(*[F.struct(F.lit(c).alias("outcome"), standard(c).alias("y")) for c in outcomes])).alias("of")
    size = len(features)
    points = complete.select(*own, stated).select("*", "of.outcome", F.col("of.y").alias(f"x{size}")).where("of.y is not null")
    totals = points.groupBy("outcome").agg(
        F.count(F.lit(1)).alias("n"),
        *[(F.min(f"x{i}") < F.max(f"x{i}")).alias(f"v{i}") for i in range(size)],
        *[F.sum(f"x{i}").alias(f"s{i}") for i in range(size + 1)],
        *[F.sum(F.col(f"x{i}") * F.col(f"x{j}")).alias(f"s{i}_{j}") for i, j in combinations_with_replacement(range(size + 1), 2)],
    )
    by_outcome = {row["outcome"]: row for row in totals.collect()}
    effects = []
    for outcome in outcomes:
        n, slopes = solve_slopes(by_outcome.get(outcome), size)
        for feature, (alone, adjusted, error) in zip(features, slopes, strict=True):
            in_units = [None if v is None else v * unit[outcome] / unit[feature] for v in (alone, adjusted, error)]
            effects.append((outcome, feature, n, *in_units))
    return rows.sparkSession.createDataFrame(effects, EFFECT_SCHEMA)


def adjusted_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each feature's effect on the mean score and on passing, alone and beside the other features."""
    income = nan_to_null(F.col("family_income"))
    scores = F.array_compact(F.array(*[nan_to_null(F.col(c)) for c in SCORE_COLUMNS]))
    total = F.aggregate(scores, F.lit(0.0), lambda a, b: a + b)
    rows = labelled_rows(spark, data_dir).select(
        *MEASURES,
        F.when(income > -1, F.log1p(income)).alias("log_family_income"),
        "private_tutoring",
        F.try_divide(total, F.size(scores)).alias("avg_score"),
        (F.col(LABEL_TEXT) == "Pass").alias("passed"),
    )
    return least_squares(rows, FEATURES, OUTCOMES)
