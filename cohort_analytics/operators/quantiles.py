"""Exact quantiles and cumulative counts that stay distributed.

Both start by counting rows per distinct value, a map-side combined
aggregate, so later steps see distinct values rather than rows. Quantiles
then order only the values near the wanted ranks. Global running counts (for
``cume_dist`` and ``percent_rank`` over a whole table) avoid a window with no
partition key: values are split into buckets at approximate quantile edges,
each bucket takes its running count in its own task, and bucket offsets,
one number per bucket, are added back.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: The column of a value's occurrences.
COUNT = "_q_count"
_CUM = "_q_cum"
_TOTAL = "_q_total"
#: Buckets of values are a thousandth of a value wide, or narrower below 1.
_BUCKETS_PER_E = 1000


def value_counts(df: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    """Rows per (group, value) over non-NULL, non-NaN values."""
    v = F.col(value)
    return (
        df.where(v.isNotNull() & ~F.isnan(v))
        .groupBy(*by, value)
        .agg(F.count(F.lit(1)).alias(COUNT))
    )


def exact_quantiles(
    df: DataFrame,
    value: str,
    probs: Mapping[str, float],
    by: Sequence[str] = (),
    count_name: str | None = None,
) -> DataFrame:
    """Interpolated quantiles of ``value`` per group, one column per entry of ``probs``.

    The p-quantile of sorted values x0..x(n-1) sits at position p*(n-1),
    interpolating linearly between neighbours (pandas' default, and Spark's
    ``percentile``). NULL and NaN are skipped; groups without values are absent.
    """
    return quantiles_of_counts(value_counts(df, value, by), value, COUNT, probs, by, count_name)


def quantiles_of_counts(
    counts: DataFrame,
    value: str,
    count: str,
    probs: Mapping[str, float],
    by: Sequence[str] = (),
    count_name: str | None = None,
) -> DataFrame:
    """Quantiles from one row per (group, value) and its number of occurrences.

    Values fall into buckets that keep their order. Rows per bucket tell which
    buckets hold the wanted ranks, and only the values of these are put in
    order, each bucket in a task of its own.
    """
    by = list(by)
    v = F.col(value)
    bucket = F.floor(F.signum(v) * F.log1p(F.abs(v)) * _BUCKETS_PER_E)
    # One struct stands for the group: structs are equal where their fields are, NULLs included.
    group = F.struct(*by) if by else F.lit(0)
    counts = counts.select(group.alias("_group"), v.alias("_value"), F.col(count).alias(COUNT), bucket.alias("_bucket"))
    buckets = Window.partitionBy("_group")
    before = F.sum("_rows").over(buckets.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1))
    sizes = (
        counts.groupBy("_group", "_bucket")
        .agg(F.sum(COUNT).alias("_rows"))
        .select("_group", "_bucket", "_rows", F.coalesce(before, F.lit(0)).alias("_before"),
                F.sum("_rows").over(buckets).alias(_TOTAL))
    )
    total = F.col(_TOTAL)
    position = {name: F.lit(float(p)) * (total - 1) for name, p in probs.items()}
    ranks = {name: (F.floor(at), F.ceil(at)) for name, at in position.items()}
    holds = [(F.col("_before") <= r) & (r < F.col("_before") + F.col("_rows")) for pair in ranks.values() for r in pair]
    near = counts.join(sizes.where(reduce(or_, holds)).drop("_rows"), ["_group", "_bucket"])
    ordered = Window.partitionBy("_group", "_bucket").orderBy("_value")
    running = F.sum(COUNT).over(ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    near = near.withColumn(_CUM, running + F.col("_before"))
    aggs = [F.max(_TOTAL).alias(_TOTAL)]
    for name, (low, high) in ranks.items():
        # The value at 0-based rank r is the smallest value whose running count exceeds r.
        aggs.append(F.min(F.when(F.col(_CUM) > low, F.col("_value"))).alias(f"_lo_{name}"))
        aggs.append(F.min(F.when(F.col(_CUM) > high, F.col("_value"))).alias(f"_hi_{name}"))
    out = [F.col("_group")[k].alias(k) for k in by]
    for name, at in position.items():
        lo, hi = F.col(f"_lo_{name}"), F.col(f"_hi_{name}")
        share = at - F.floor(at)
        out.append(F.when(share == 0, lo).otherwise(lo + share * (hi - lo)).alias(name))
    if count_name:
        out.append(total.alias(count_name))
    return near.groupBy("_group").agg(*aggs).select(*out)


def approx_median(df: DataFrame, value: str, by: Sequence[str] = (), name: str = "median",
                  accuracy: int = 10000) -> DataFrame:
    """Approximate median per group from a bounded-memory sketch.

    The returned value is an element of the group whose rank is within
    n/accuracy of the middle rank.
    """
    v = F.col(value)
    return (
        df.where(v.isNotNull() & ~F.isnan(v))
        .groupBy(*by)
        .agg(F.percentile_approx(value, 0.5, accuracy).alias(name))
    )


def cumulative_counts(
    counts: DataFrame,
    order_col: str,
    count_col: str,
    descending: bool = False,
    buckets: int = 64,
    cum_name: str = "cum",
) -> DataFrame:
    """Add ``cum_name``: the total of ``count_col`` over rows ordered at or before each row.

    ``counts`` holds one row per distinct non-NULL ``order_col``. Ascending
    order by default; with ``descending`` the running total starts at the
    largest value. Only ``buckets`` edges and ``buckets`` bucket totals reach
    the driver, whatever the size of the table.
    """
    return _bucketed_running(counts, order_col, count_col, descending, buckets, cum_name)[0]


def _bucketed_running(counts, order_col, count_col, descending, buckets, cum_name):
    probs = [i / buckets for i in range(1, buckets)]
    # Distinct values are read three times (edges, bucket totals, running
    # counts); keep them rather than recompute the grouping each time.
    counts = counts.persist()
    edge_row = counts.agg(F.percentile_approx(order_col, probs, 10000).alias("e")).first()
    edges = sorted(set(edge_row["e"] or [])) if edge_row else []
    x = F.col(order_col)
    bucket = F.lit(0)
    for e in edges:
        bucket = bucket + F.when(x > F.lit(float(e)), 1).otherwise(0)
    n_buckets = len(edges) + 1
    if descending:
        bucket = F.lit(n_buckets - 1) - bucket
    with_bucket = counts.withColumn("_bucket", bucket)
    totals = {
        r["_bucket"]: r["t"]
        for r in with_bucket.groupBy("_bucket").agg(F.sum(count_col).alias("t")).collect()
    }
    offsets = []
    running = 0
    for b in range(n_buckets):
        offsets.append(running)
        running += totals.get(b, 0) or 0
    offset_expr = F.element_at(F.array(*[F.lit(o) for o in offsets]), F.col("_bucket") + 1)
    order = F.col(order_col).desc() if descending else F.col(order_col).asc()
    w = (
        Window.partitionBy("_bucket")
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    ranked = with_bucket.withColumn(
        cum_name, (F.sum(count_col).over(w) + offset_expr).cast("long")
    ).drop("_bucket")
    return ranked, running


def global_row_number(df: DataFrame, bucket_col: str, order: Sequence, name: str = "row_number",
                      buckets: int = 64) -> DataFrame:
    """Number rows 1..N in ``order`` without a window over the whole table.

    ``order`` must start with ascending ``bucket_col`` (a numeric column) and
    be unique overall. Rows are split into buckets at approximate quantile
    edges of ``bucket_col``; each bucket numbers its rows in its own task and
    adds the row count of the buckets before it. The edges are fixed once,
    so a recomputed task numbers its rows the same way.
    """
    probs = [i / buckets for i in range(1, buckets)]
    x = F.col(bucket_col)
    edge_row = df.where(x.isNotNull()).agg(F.percentile_approx(bucket_col, probs, 10000).alias("e")).first()
    edges = sorted(set(edge_row["e"] or [])) if edge_row else []
    bucket = F.when(x.isNull(), F.lit(-1)).otherwise(F.lit(0))
    for e in edges:
        bucket = bucket + F.when(x > F.lit(float(e)), 1).otherwise(0)
    keyed = df.withColumn("_bucket", bucket)
    sizes = {r["_bucket"]: r["c"] for r in keyed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("c")).collect()}
    ordered_ids = sorted(sizes)
    offsets, running = {}, 0
    for b in ordered_ids:
        offsets[b] = running
        running += sizes[b]
    offset = F.lit(0)
    for b in ordered_ids:
        offset = F.when(F.col("_bucket") == b, F.lit(offsets[b])).otherwise(offset)
    w = Window.partitionBy("_bucket").orderBy(*order)
    return keyed.withColumn(name, (F.row_number().over(w) + offset).cast("int")).drop("_bucket")
