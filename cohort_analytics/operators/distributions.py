"""Distribution statistics: correlations, box plots, histograms, densities, lines, samples.

Chart statistics are computed as tables. Each is a bounded number of
aggregate passes; nothing gathers a column on one machine.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohort_analytics.functions.numeric import pearson_of_sums
from cohort_analytics.operators.profiling import long_values
from cohort_analytics.operators.quantiles import COUNT, quantiles_of_counts, value_counts
from cohort_analytics.session import written_once


#: What is summed up for a column pair: rows with both values, means, and sums of products of deviations.
MOMENTS = ("n", "mean_x", "mean_y", "sxx", "syy", "sxy")


def _merged(a: Sequence, b: Sequence) -> list:
    """The moments of two sets of rows together; ``b`` has rows. A constant column keeps exact zeros."""
    n = a[0] + b[0]
    share, dx, dy = b[0] / n, b[1] - a[1], b[2] - a[2]
    apart = a[0] * share
    sums = [a[3] + b[3] + dx * dx * apart, a[4] + b[4] + dy * dy * apart, a[5] + b[5] + dx * dy * apart]
    return [n, a[1] + dx * share, a[2] + dy * share, *sums]


def pair_moments(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """``MOMENTS`` of each column pair as one row per pair and task, over the task's rows with both values."""
    names = sorted({name for pair in pairs for name in pair})
    places = [(names.index(x), names.index(y)) for x, y in pairs]

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = {}
        for batch in batches:
            known = [column.is_valid().to_numpy(zero_copy_only=False) for column in batch.columns]
            values = [column.to_numpy(zero_copy_only=False) for column in batch.columns]
            for k, (i, j) in enumerate(places):
                both = known[i] & known[j]
                x, y = values[i][both], values[j][both]
                if len(x):
                    # Deviations from a value of the column are exact zeros where it is constant.
                    dx, dy = x - x[0], y - y[0]
                    mean_x, mean_y = dx.mean(), dy.mean()
                    dx, dy = dx - mean_x, dy - mean_y
                    new = [float(len(x)), x[0] + mean_x, y[0] + mean_y, dx @ dx, dy @ dy, dx @ dy]
                    found[k] = _merged(found[k], new) if k in found else new
        columns = [pa.array(list(found), pa.int32())]
        columns += [pa.array([float(moments[m]) for moments in found.values()], pa.float64()) for m in range(len(MOMENTS))]
        yield pa.RecordBatch.from_arrays(columns, ["pair_index", *MOMENTS])

    schema = ", ".join(["pair_index int", *(f"{m} double" for m in MOMENTS)])
    return df.select(*[F.col(c).cast("double").alias(c) for c in names]).mapInArrow(summed, schema)


def pair_correlations(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Unrounded Pearson r of each (x, y) column pair as (pair_index, x, y, r) rows.

    Each task sums up its rows for all pairs, so only one row per pair and
    task is shuffled and merged, however many rows the table has.
    """
    merge = lambda a, b: F.struct(*[v.alias(m) for m, v in zip(MOMENTS, _merged([a[m] for m in MOMENTS], [b[m] for m in MOMENTS]))])
    nothing = F.struct(*[F.lit(0.0).alias(m) for m in MOMENTS])
    parts = pair_moments(df, pairs).groupBy("pair_index").agg(F.collect_list(F.struct(*MOMENTS)).alias("parts"))
    whole = parts.select("pair_index", F.aggregate("parts", nothing, merge).alias("m"))
    r = whole.select("pair_index", pearson_of_sums(F.col("m.sxy"), F.col("m.sxx"), F.col("m.syy")).alias("r"))
    # Every pair gets a row, with a NULL r when no row has both values; the
    # pair list is as long as the column list, not the data.
    names = F.array(*[F.struct(F.lit(x).alias("x"), F.lit(y).alias("y")) for x, y in pairs])
    every = df.sparkSession.range(len(pairs)).select(F.col("id").cast("int").alias("pair_index"))
    return (
        every.join(F.broadcast(r), "pair_index", "left")
        .select("pair_index", F.element_at(names, F.col("pair_index") + 1).alias("n"), "r")
        .select("pair_index", "n.x", "n.y", "r")
    )


def correlation_matrix(df: DataFrame, columns: Sequence[str], digits: int | None = 3) -> DataFrame:
    """Pearson r for every ordered pair of ``columns`` over pairwise-complete rows.

    Each unordered pair is computed once; the mirrored pairs are copied from
    it. Rows come in column order, x major.
    """
    cols = list(columns)
    pos = {c: i for i, c in enumerate(cols)}
    pairs = [(x, cols[j]) for i, x in enumerate(cols) for j in range(i, len(cols))]
    once = pair_correlations(df, pairs)
    if digits is not None:
        once = once.withColumn("r", F.round("r", digits))
    # Two entries of one row, as the two sides of a union would each read the table.
    entry, mirrored = F.struct("x", "y", "r"), F.struct(F.col("y").alias("x"), F.col("x").alias("y"), "r")
    entries = F.when(F.col("x") == F.col("y"), F.array(entry)).otherwise(F.array(entry, mirrored))
    both = once.select(F.explode(entries).alias("e")).select("e.*")
    order = F.create_map(*[item for c in cols for item in (F.lit(c), F.lit(pos[c]))])
    return both.orderBy(order[F.col("x")], order[F.col("y")])


def correlations_with(df: DataFrame, target: str, features: Sequence[str]) -> DataFrame:
    """Unrounded Pearson r of each feature with ``target`` as (feature, r) rows."""
    once = pair_correlations(df, [(f, target) for f in features])
    return once.orderBy("pair_index").select(F.col("x").alias("feature"), "r")


def indicator_correlations(df: DataFrame, category: str, target: str, prefix: str,
                           missing_name: str = "missing") -> DataFrame:
    """Pearson r of each category's 0/1 indicator with ``target``, without building the columns.

    Over rows with a non-NULL target, an indicator I of a category with n_c
    rows and target sum t_c has Sxy = t_c - n_c*T/N and Sxx = n_c - n_c^2/N,
    so one grouped aggregate gives every category's r. Categories are rows,
    not columns, so their number is not bounded by the driver.
    """
    rows = df.where(F.col(target).isNotNull()).select(
        F.col(category).cast("string").alias("_cat"),
        F.col(category).isNull().alias("_missing"),
        F.col(target).cast("double").alias("_t"),
    )
    per = rows.groupBy("_cat", "_missing").agg(F.count(F.lit(1)).alias("n_c"), F.sum("_t").alias("t_c"))
    totals = rows.agg(
        F.count(F.lit(1)).alias("N"), F.sum("_t").alias("T"), F.sum(F.col("_t") * F.col("_t")).alias("T2")
    ).withColumn("_one", F.lit(1))
    joined = per.withColumn("_one", F.lit(1)).join(F.broadcast(totals), "_one")
    n, t = F.col("N").cast("double"), F.col("T")
    sxy = F.col("t_c") - F.col("n_c") * t / n
    sxx = F.col("n_c") - F.col("n_c") * F.col("n_c") / n
    syy = F.col("T2") - t * t / n
    r = F.try_divide(sxy, F.sqrt(sxx * syy))
    name = F.when(F.col("_missing"), F.lit(prefix + missing_name)).otherwise(F.concat(F.lit(prefix), F.col("_cat")))
    return joined.select(name.alias("feature"), F.when(F.col("N") >= 2, r).alias("r"))


def ranked_correlations(corr: DataFrame, digits: int = 3) -> DataFrame:
    """Drop undefined r; round; add sign and a rank by unrounded |r| (ties by name)."""
    defined = corr.where(F.col("r").isNotNull() & ~F.isnan("r"))
    # One row per feature, a bounded list, so a global window is cheap here. |r| is
    # compared at 12 decimals so that exact ties blurred by rounding noise go by name.
    w = Window.orderBy(F.round(F.abs("r"), 12).desc(), F.col("feature").asc())
    return defined.select(
        "feature",
        F.round("r", digits).alias("r"),
        F.round(F.abs("r"), digits).alias("abs_r"),
        F.when(F.col("r") >= 0, F.lit("positive")).otherwise(F.lit("negative")).alias("sign"),
        F.row_number().over(w).cast("int").alias("r_rank"),
    )


def box_stats(long: DataFrame, by: Sequence[str]) -> DataFrame:
    """Quartiles, fences, whiskers and outlier counts of ``value`` per group.

    ``long`` holds the group columns and a ``value`` column. Quartiles are
    interpolated; whiskers are the furthest values within 1.5 IQR of the box.
    All come from counts of equal values, so ``long`` is read once.
    """
    by = list(by)
    counts = written_once(value_counts(long, "value", by))
    quarters = {"q1": 0.25, "median": 0.5, "q3": 0.75}
    q = written_once(quantiles_of_counts(counts, "value", COUNT, quarters, by, count_name="n"))
    fences = q.select(
        *by,
        "n",
        "q1",
        "median",
        "q3",
        (F.col("q3") - F.col("q1")).alias("iqr"),
        (F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).alias("low_fence"),
        (F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))).alias("high_fence"),
    )
    # One row per group: adaptive execution broadcasts it when small.
    joined = counts.join(fences.select(*by, "low_fence", "high_fence"), by)
    v, lo, hi = F.col("value"), F.col("low_fence"), F.col("high_fence")
    whiskers = joined.groupBy(*by).agg(
        F.min(F.when(v >= lo, v)).alias("lower_whisker"),
        F.max(F.when(v <= hi, v)).alias("upper_whisker"),
        F.sum(F.when((v < lo) | (v > hi), F.col(COUNT)).otherwise(0)).alias("outliers"),
    )
    return fences.join(whiskers, by, "left")


def outlier_values(long: DataFrame, fences: DataFrame, by: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Every value outside its group's fences with the side it falls on."""
    by = list(by)
    joined = long.where(F.col("value").isNotNull() & ~F.isnan("value")).join(
        fences.select(*by, "low_fence", "high_fence"), by
    )
    v = F.col("value")
    side = F.when(v < F.col("low_fence"), F.lit("low")).when(v > F.col("high_fence"), F.lit("high"))
    return joined.withColumn("side", side).where(F.col("side").isNotNull()).select(*keep, *by, "value", "side")


def histogram(df: DataFrame, value: str, group: str, bins: int) -> DataFrame:
    """Counts and densities in ``bins`` shared equal-width bins per group.

    Bins span the overall minimum to maximum, are closed on the left, and the
    last also holds the maximum. Density is count / (group rows * width), so
    each group's densities integrate to 1. Every bin appears for every group.
    """
    rows = df.where(F.col(value).isNotNull() & ~F.isnan(value) & F.col(group).isNotNull()).select(group, value)
    span = rows.agg(F.min(value).alias("lo"), F.max(value).alias("hi")).withColumn("_one", F.lit(1))
    width = (F.col("hi") - F.col("lo")) / bins
    # The span is one row; joined on a constant key as a broadcast.
    with_span = rows.withColumn("_one", F.lit(1)).join(F.broadcast(span), "_one")
    idx = F.when(width > 0, F.least(F.floor((F.col(value) - F.col("lo")) / width), F.lit(bins - 1))).otherwise(0)
    counts = with_span.groupBy(group, idx.cast("int").alias("bin_index")).agg(F.count(F.lit(1)).alias("count"))
    sizes = rows.groupBy(group).agg(F.count(F.lit(1)).alias("_size"))
    grid = (
        sizes.withColumn("_one", F.lit(1))
        .join(F.broadcast(span), "_one")
        .select(group, "_size", "lo", "hi", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin_index"))
    )
    out = grid.join(counts, [group, "bin_index"], "left").withColumn("count", F.coalesce("count", F.lit(0)).cast("long"))
    w = (F.col("hi") - F.col("lo")) / bins
    return out.select(
        group,
        "bin_index",
        (F.col("lo") + F.col("bin_index") * w).alias("bin_lower"),
        F.when(F.col("bin_index") == bins - 1, F.col("hi")).otherwise(F.col("lo") + (F.col("bin_index") + 1) * w).alias("bin_upper"),
        "count",
        F.try_divide(F.col("count"), F.col("_size") * w).alias("density"),
    )


def kernel_density(df: DataFrame, value: str, group: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density per group on an even grid over the group's range.

    Bandwidth follows Scott's rule, h = s * n^(-1/5) with s the sample
    standard deviation. Values are first counted per distinct value, so the
    work is (distinct values x grid points) per group, spread over tasks by
    value. Groups with fewer than two values or s = 0 give no rows.
    """
    rows = df.where(F.col(value).isNotNull() & ~F.isnan(value) & F.col(group).isNotNull())
    stats = rows.groupBy(group).agg(
        F.count(F.lit(1)).alias("n"),
        F.stddev_samp(value).alias("s"),
        F.min(value).alias("lo"),
        F.max(value).alias("hi"),
    ).where((F.col("n") >= 2) & (F.col("s") > 0))
    stats = stats.withColumn("h", F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2)))
    counts = rows.groupBy(group, value).agg(F.count(F.lit(1)).alias("c"))
    # One stats row per group; adaptive execution broadcasts it.
    paired = counts.join(stats, group)
    step = (F.col("hi") - F.col("lo")) / (points - 1)
    spread = paired.select(
        group, value, "c", "n", "h", "lo", step.alias("step"),
        F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("grid_index"),
    )
    x = F.col("lo") + F.col("grid_index") * F.col("step")
    u = (x - F.col(value)) / F.col("h")
    kernel = F.col("c") * F.exp(-0.5 * u * u) / math.sqrt(2 * math.pi)
    summed = spread.groupBy(group, "grid_index").agg(
        F.sum(kernel).alias("_k"), F.first("n").alias("n"), F.first("h").alias("h"),
        F.first(x).alias("x"),
    )
    return summed.select(
        group, F.col("grid_index").cast("int"), "x", (F.col("_k") / (F.col("n") * F.col("h"))).alias("density")
    )


def trend_lines(df: DataFrame, y: str, xs: Sequence[str]) -> DataFrame:
    """Least-squares line of ``y`` on each x over rows where both are non-NULL."""
    aggs = []
    for i, x in enumerate(xs):
        aggs += [
            F.regr_count(F.col(y), F.col(x)).alias(f"n{i}"),
            F.regr_sxy(F.col(y), F.col(x)).alias(f"sxy{i}"),
            F.regr_sxx(F.col(y), F.col(x)).alias(f"sxx{i}"),
            F.regr_avgx(F.col(y), F.col(x)).alias(f"ax{i}"),
            F.regr_avgy(F.col(y), F.col(x)).alias(f"ay{i}"),
        ]
    one = df.agg(*aggs)
    entries = []
    for i, x in enumerate(xs):
        ok = (F.col(f"n{i}") >= 2) & (F.col(f"sxx{i}") > 0)
        slope = F.when(ok, F.col(f"sxy{i}") / F.col(f"sxx{i}"))
        entries.append(
            F.struct(
                F.lit(x).alias("x_column"),
                F.col(f"n{i}").cast("long").alias("n"),
                slope.alias("slope"),
                F.when(ok, F.col(f"ay{i}") - slope * F.col(f"ax{i}")).alias("intercept"),
            )
        )
    return one.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def seeded_sample(df: DataFrame, n: int, seed: int, row_key: str) -> DataFrame:
    """Exactly min(n, rows) rows, each row equally likely, repeatable for a seed.

    Every row gets a pseudo-random rank from a hash of the seed and its
    stable ``row_key``; the sample is the n lowest ranks. A Bernoulli
    prefilter at a rate a few standard deviations above n/rows keeps the
    final top-n small; if it lets fewer than n rows through, the whole table
    is ranked instead, so the result is the same either way.
    """
    keyed = df.withColumn("_rank", F.xxhash64(F.lit(seed), F.col(row_key)))
    total = df.count()
    if total <= n:
        return df
    rate = min(1.0, (n + 6 * math.sqrt(n) + 100) / total)
    threshold = -(2**63) + rate * 2**64
    pre = keyed.where(F.col("_rank") < F.lit(int(min(threshold, 2**63 - 1))))
    source = pre if rate < 1.0 and pre.count() >= n else keyed
    return source.orderBy("_rank", row_key).limit(n).drop("_rank")


def long_measures(df: DataFrame, columns: Sequence[str], ids: Sequence[str] = (), name: str = "measure") -> DataFrame:
    """(ids, measure, value) rows for the given numeric columns."""
    return long_values(df, columns, ids, name=name)
