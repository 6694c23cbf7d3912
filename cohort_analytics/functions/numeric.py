"""Column expressions for numbers: NaN handling, safe ratios, row means, logs."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL; every other value, NULL included, is kept."""
    x = col(c)
    return F.when(~F.isnan(x), x)


def is_missing(c: str | Column, numeric: bool = True) -> Column:
    """True for NULL, and for NaN when the column is floating point."""
    x = col(c)
    return (x.isNull() | F.isnan(x)) if numeric else x.isNull()


def rounded(c: str | Column, digits: int) -> Column:
    """Round half away from zero on the decimal value (Spark's HALF_UP)."""
    return F.round(col(c), digits)


def row_mean(cols: Iterable[str | Column]) -> Column:
    """Mean of the non-NULL values among ``cols``; NULL when all are NULL."""
    cs = [col(c) for c in cols]
    total = sum((F.coalesce(c, F.lit(0.0)) for c in cs), F.lit(0.0))
    present = sum((F.when(c.isNotNull(), 1).otherwise(0) for c in cs), F.lit(0))
    return F.try_divide(total, present.cast("double"))


def log1p_or_null(c: str | Column) -> Column:
    """ln(1 + x); NULL for NULL, NaN, and x at or below -1."""
    x = col(c)
    return F.when(x > -1.0, F.log1p(x))


def pearson(x: str | Column, y: str | Column) -> Column:
    """Pearson r over rows where both sides are non-NULL.

    NULL instead of an error when fewer than two such rows exist or either
    side is constant on them.
    """
    return pearson_of_sums(F.regr_sxy(col(y), col(x)), F.regr_sxx(col(y), col(x)), F.regr_syy(col(y), col(x)))


def pearson_of_sums(sxy: Column, sxx: Column, syy: Column) -> Column:
    """Pearson r from the sums of products of deviations from the means; NULL if either side is constant."""
    r = F.try_divide(sxy, F.sqrt(sxx * syy))
    # Guard against tiny rounding overshoots of the sums.
    return F.when(r > 1.0, 1.0).when(r < -1.0, -1.0).otherwise(r)
