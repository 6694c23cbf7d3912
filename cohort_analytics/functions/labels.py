"""Outcome label rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohort_analytics.functions.numeric import col
from cohort_analytics.schema import FAIL_WORDS, PASS_THRESHOLD, PASS_WORDS

# Plain decimal text, optionally signed, with an optional exponent.
NUMBER_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def normalized_label(c: str | Column, threshold: float = PASS_THRESHOLD) -> Column:
    """'Pass', 'Fail' or NULL from free-text outcome spellings.

    The text is trimmed and lower-cased. Known words decide first, so '1' is
    a pass and '0' a fail; any other number passes when it is at least
    ``threshold`` ('1.0' fails, '72.5' passes). Everything else is NULL.
    """
    t = F.lower(F.trim(col(c)))
    number = F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))
    return (
        F.when(t.isin(PASS_WORDS), F.lit("Pass"))
        .when(t.isin(FAIL_WORDS), F.lit("Fail"))
        .when(number >= threshold, F.lit("Pass"))
        .when(number < threshold, F.lit("Fail"))
    )


def report_outcome(c: str | Column) -> Column:
    """Outcome shown by the top-scores report for a lower-cased label.

    Text starting with '1', 'pass' and '0' show as 'Pass', anything else
    (NULL included) as 'Fail'.
    """
    x = col(c)
    is_pass = x.startswith("1") | (x == "pass") | (x == "0")
    return F.when(F.coalesce(is_pass, F.lit(False)), F.lit("Pass")).otherwise(F.lit("Fail"))


def target_encoded(c: str | Column) -> Column:
    """1.0 for exactly 'Pass', 0.0 for exactly 'Fail', else NULL."""
    x = col(c)
    return F.when(x == "Pass", F.lit(1.0)).when(x == "Fail", F.lit(0.0))
