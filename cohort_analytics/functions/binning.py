"""Band assignment with explicit edges.

Bands are closed on the right, ``(a, b]``, the first one also closed on the
left, so a value equal to an inner edge falls in the lower band. Spark's
``Bucketizer`` closes bands on the left, which is why the bands are written
as ``when`` chains here. Each chain stays a plain expression inside
whole-stage code generation.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohort_analytics.functions.numeric import col


@dataclass(frozen=True)
class Bands:
    """Ordered right-closed bands between ``edges``, one label per band."""

    edges: Sequence[float]
    labels: Sequence[str]

    def __post_init__(self) -> None:
        if len(self.edges) != len(self.labels) + 1:
            raise ValueError("need one more edge than labels")
        if any(b <= a for a, b in zip(self.edges, self.edges[1:])):
            raise ValueError("edges must increase")

    def index(self, c: str | Column) -> Column:
        """Band index of a value; NULL for NULL, NaN or out-of-range values."""
        x = col(c)
        lo = self.edges[0]
        expr = F.when(x.isNull() | F.isnan(x) | (x < F.lit(lo)), F.lit(None).cast("int"))
        for i, upper in enumerate(self.edges[1:]):
            if math.isinf(upper):
                expr = expr.when(x.isNotNull(), F.lit(i))
            else:
                expr = expr.when(x <= F.lit(float(upper)), F.lit(i))
        return expr

    def label(self, c: str | Column) -> Column:
        """Band label of a value; NULL where :meth:`index` is NULL."""
        idx = self.index(c)
        expr = F.when(idx.isNull(), F.lit(None).cast("string"))
        for i, name in enumerate(self.labels):
            expr = expr.when(idx == i, F.lit(name))
        return expr

    def frame(self, spark: SparkSession) -> DataFrame:
        """The band list as a small table: band_index, band, lower, upper."""
        rows = [
            (i, name, float(self.edges[i]), float(self.edges[i + 1]))
            for i, name in enumerate(self.labels)
        ]
        schema = T.StructType(
            [
                T.StructField("band_index", T.IntegerType(), False),
                T.StructField("band", T.StringType(), False),
                T.StructField("lower", T.DoubleType(), False),
                T.StructField("upper", T.DoubleType(), False),
            ]
        )
        return spark.createDataFrame(rows, schema)


def open_ended_label(c: str | Column, uppers: Sequence[float], labels: Sequence[str],
                     missing: str = "missing") -> Column:
    """Label by ``value <= upper`` tests with both ends open; NULL gets ``missing``.

    ``labels`` has one more entry than ``uppers``: the last label takes every
    value above the last upper bound.
    """
    if len(labels) != len(uppers) + 1:
        raise ValueError("need one more label than upper bounds")
    x = col(c)
    expr = F.when(x.isNull(), F.lit(missing))
    for upper, name in zip(uppers, labels):
        expr = expr.when(x <= F.lit(float(upper)), F.lit(name))
    return expr.otherwise(F.lit(labels[-1]))


def edge_band_index(c: str | Column, edges: Column) -> Column:
    """Index of a value among sorted distinct ``edges`` (an array column).

    The index counts the inner edges strictly below the value, so equal values
    always share a band and a value on an edge falls in the band below it.
    """
    x = col(c)
    inner = F.slice(edges, 2, F.greatest(F.size(edges) - 2, F.lit(0)))
    return F.when(x.isNotNull(), F.size(F.filter(inner, lambda e: e < x)))
