"""Table profiling: shapes, missing values, ranges and per-column summaries.

Each profile is one aggregate pass over the table (partial aggregation on
every executor, a tiny final merge), reshaped to one row per column with an
``explode`` of the single result row. Quantiles use the running-count
operator in :mod:`cohort_analytics.operators.quantiles`.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohort_analytics.operators.quantiles import COUNT, quantiles_of_counts, value_counts
from cohort_analytics.session import written_once

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)
FLOAT_TYPES = (T.FloatType, T.DoubleType)


def _explode_rows(one_row: DataFrame, entries: Sequence[Column]) -> DataFrame:
    """Turn a one-row aggregate into rows, one per struct in ``entries``."""
    return one_row.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def _is_float(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, FLOAT_TYPES)


def missing(df: DataFrame, name: str) -> Column:
    """True for NULL, and for NaN in floating-point columns."""
    c = F.col(name)
    return (c.isNull() | F.isnan(c)) if _is_float(df, name) else c.isNull()


def table_profile(df: DataFrame) -> DataFrame:
    """Per column: position, SQL type, non-missing count, numeric flag, table shape."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, name in enumerate(df.columns):
        aggs.append(F.count_if(~missing(df, name)).alias(f"_nn{i}"))
    one = df.agg(*aggs)
    entries = []
    for i, field in enumerate(df.schema.fields):
        entries.append(
            F.struct(
                F.lit(field.name).alias("column_name"),
                F.lit(i + 1).alias("position"),
                F.lit(field.dataType.simpleString()).alias("data_type"),
                F.col(f"_nn{i}").cast("long").alias("non_null"),
                F.lit(isinstance(field.dataType, NUMERIC_TYPES)).alias("is_numeric"),
                F.col("_rows").cast("long").alias("total_rows"),
                F.lit(len(df.columns)).alias("total_columns"),
            )
        )
    return _explode_rows(one, entries)


def missing_counts(df: DataFrame, name: str = "nulls") -> DataFrame:
    """Per column, the count of NULL (or NaN) values."""
    one = df.agg(*[F.count_if(missing(df, c)).alias(f"_m{i}") for i, c in enumerate(df.columns)])
    entries = [
        F.struct(F.lit(c).alias("column_name"), F.col(f"_m{i}").cast("long").alias(name))
        for i, c in enumerate(df.columns)
    ]
    return _explode_rows(one, entries)


def range_report(df: DataFrame, table_name: str, ranges: Mapping[str, tuple[float, float]]) -> DataFrame:
    """Per column: rows, NULLs, NaNs and counts below and above an expected range.

    Range counts consider non-NULL, non-NaN values and are NULL for columns
    without a range.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(df.columns):
        col = F.col(c)
        aggs.append(F.count_if(col.isNull()).alias(f"_n{i}"))
        if _is_float(df, c):
            aggs.append(F.count_if(F.isnan(col)).alias(f"_nan{i}"))
        if c in ranges:
            low, high = ranges[c]
            valid = col.isNotNull() & ~F.isnan(col)
            aggs.append(F.count_if(valid & (col < low)).alias(f"_lo{i}"))
            aggs.append(F.count_if(valid & (col > high)).alias(f"_hi{i}"))
    one = df.agg(*aggs)
    entries = []
    for i, c in enumerate(df.columns):
        nan = F.col(f"_nan{i}") if _is_float(df, c) else F.lit(0)
        lo = F.col(f"_lo{i}") if c in ranges else F.lit(None)
        hi = F.col(f"_hi{i}") if c in ranges else F.lit(None)
        entries.append(
            F.struct(
                F.lit(table_name).alias("table_name"),
                F.lit(c).alias("column_name"),
                F.col("_rows").cast("long").alias("rows"),
                F.col(f"_n{i}").cast("long").alias("null_count"),
                nan.cast("long").alias("nan_count"),
                lo.cast("long").alias("below_range"),
                hi.cast("long").alias("above_range"),
            )
        )
    return _explode_rows(one, entries)


def duplicate_count(df: DataFrame) -> DataFrame:
    """Total rows, distinct rows (NULL equals NULL, NaN equals NaN) and the surplus."""
    distinct = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_c"))
    one = distinct.agg(F.sum("_c").alias("total_rows"), F.count(F.lit(1)).alias("distinct_rows"))
    return one.select(
        F.coalesce(F.col("total_rows"), F.lit(0)).cast("long").alias("total_rows"),
        F.col("distinct_rows").cast("long"),
        (F.coalesce(F.col("total_rows"), F.lit(0)) - F.col("distinct_rows")).cast("long").alias("duplicate_rows"),
    )


def long_values(df: DataFrame, columns: Sequence[str], ids: Sequence[str] = (),
                name: str = "column_name", value: str = "value") -> DataFrame:
    """One row per (input row, column) with the value as double; NaN becomes NULL."""
    cols = [F.col(c).cast("double").alias(c) for c in columns]
    narrowed = df.select(*ids, *cols)
    long = narrowed.unpivot(list(ids), list(columns), name, value)
    v = F.col(value)
    return long.withColumn(value, F.when(~F.isnan(v), v))


def every_column(summary: DataFrame, columns: Sequence[str], counts: Sequence[str]) -> DataFrame:
    """``summary`` with a row for each of ``columns``; those that it lacks have 0 in ``counts`` and NULL elsewhere."""
    names = summary.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return names.join(summary, "column_name", "left").na.fill(0, list(counts))


def describe_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """count, mean, sample std, min, interpolated quartiles and max per column; a column without values has count 0."""
    name, v, n = "column_name", F.col("value"), F.col(COUNT)
    # Everything comes from counts of equal values, so the table is read once.
    counts = written_once(value_counts(long_values(df, columns), "value", [name]))
    sums = counts.groupBy(name).agg(
        F.sum(n).alias("n"), (F.sum(n * v) / F.sum(n)).alias("mean"), F.min(v).alias("min"), F.max(v).alias("max")
    )
    apart = v - F.col("mean")
    spread = counts.join(F.broadcast(sums.select(name, "mean")), name).groupBy(name).agg(F.sum(n * apart * apart).alias("spread"))
    moments = sums.join(spread, name).withColumn("std", F.when(F.col("n") > 1, F.sqrt(F.col("spread") / (F.col("n") - 1))))
    quarts = quantiles_of_counts(counts, "value", COUNT, {"q25": 0.25, "q50": 0.5, "q75": 0.75}, [name])
    order = F.array(*[F.lit(c) for c in columns])
    out = every_column(F.broadcast(moments).join(quarts, "column_name", "left"), columns, ["n"])
    out = out.select("column_name", "n", "mean", "std", "min", "q25", "q50", "q75", "max")
    return out.orderBy(F.array_position(order, F.col("column_name")))


def describe_text(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """count, distinct count, most frequent value (ties to the smallest text) and its count, for every column."""
    texts = df.select(*[F.col(c).cast("string").alias(c) for c in columns])
    long = texts.unpivot([], list(columns), "column_name", "value").where(F.col("value").isNotNull())
    freq = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("c"))
    best = F.min(F.struct((-F.col("c")).alias("neg"), F.col("value").alias("v")))
    out = freq.groupBy("column_name").agg(
        F.sum("c").alias("n"), F.count(F.lit(1)).alias("distinct_values"), best.alias("b")
    )
    found = out.select(
        "column_name",
        F.col("n").cast("long"),
        F.col("distinct_values").cast("long"),
        F.col("b.v").alias("top"),
        (-F.col("b.neg")).cast("long").alias("top_count"),
    )
    return every_column(found, columns, ["n", "distinct_values"])


def numeric_summary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """n, mean, sample std, min and max per column as typed numbers."""
    present = [c for c in columns if c in df.columns]
    aggs = []
    for i, c in enumerate(present):
        v = F.col(c)
        aggs += [
            F.count(v).alias(f"n{i}"),
            F.avg(v).alias(f"m{i}"),
            F.stddev_samp(v).alias(f"s{i}"),
            F.min(v).alias(f"lo{i}"),
            F.max(v).alias(f"hi{i}"),
        ]
    one = df.agg(*aggs)
    entries = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"n{i}").cast("long").alias("n"),
            F.col(f"m{i}").alias("mean"),
            F.col(f"s{i}").alias("std"),
            F.col(f"lo{i}").alias("min"),
            F.col(f"hi{i}").alias("max"),
        )
        for i, c in enumerate(present)
    ]
    return _explode_rows(one, entries)
