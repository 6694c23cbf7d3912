"""Cleaning operators: deduplication, range repair and group-wise imputation.

Every operator takes and returns a DataFrame and keeps its input's column
order. Group statistics are aggregated (map-side combined) and joined back
on the group key; a statistics table has one row per distinct key, and
adaptive execution broadcasts it when it is small. The fallback for rows
that found no group value is a one-row aggregate joined on a constant key,
so operators stay lazy and compose inside streaming micro-batches. Only exact
medians, which write the counts they are computed from, and figures that are
kept for several joins start jobs at once.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohort_analytics.functions.numeric import nan_to_null
from cohort_analytics.operators.quantiles import exact_quantiles, quantiles_of_counts
from cohort_analytics.schema import AUDIT_COLUMNS
from cohort_analytics.session import written_once


def dedup_rows(df: DataFrame) -> DataFrame:
    """Distinct rows over all columns; NULL equals NULL and NaN equals NaN."""
    return df.dropDuplicates()


def business_columns(df: DataFrame, audit: Sequence[str] = AUDIT_COLUMNS) -> list[str]:
    cols = [c for c in df.columns if c not in set(audit)]
    return cols or list(df.columns)


def dedup_business(df: DataFrame, audit: Sequence[str] = AUDIT_COLUMNS) -> DataFrame:
    """Distinct over all columns except the audit columns; a survivor is arbitrary."""
    return df.dropDuplicates(business_columns(df, audit))


def keep_earliest_audit(df: DataFrame, audit: Sequence[str] = AUDIT_COLUMNS) -> DataFrame:
    """One row per business record, carrying the smallest audit times of its copies.

    The minimum of a struct compares its fields in order, so the kept times
    are the smallest first audit column and, among copies with it, the
    smallest second. A hash aggregate combines copies on each executor before
    the shuffle, so a record copied many times costs no more than one row per
    task.
    """
    keys = business_columns(df, audit)
    present = [a for a in audit if a in df.columns]
    if not present:
        return df.dropDuplicates()
    first = F.min(F.struct(*[F.col(a) for a in present])).alias("_first")
    grouped = df.groupBy(*keys).agg(first)
    return grouped.select(*[F.col(f"_first.{c}").alias(c) if c in present else F.col(c)
                            for c in df.columns])


def rescale_percent(df: DataFrame, column: str = "attendance_rate") -> DataFrame:
    """Values above 1 are taken as percentages and divided by 100."""
    c = F.col(column)
    return df.withColumn(column, F.when(c > 1, c / 100.0).otherwise(c))


def clamp_ranges(df: DataFrame, ranges: Sequence[tuple[str, float, float]]) -> DataFrame:
    """Clamp each column to [low, high]; NULL stays NULL."""
    updates = {}
    for name, low, high in ranges:
        if name in df.columns:
            c = F.col(name)
            updates[name] = F.when(c < low, F.lit(float(low))).when(c > high, F.lit(float(high))).otherwise(c)
    return df.withColumns(updates) if updates else df


def fill_constants(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Replace NULLs with fixed values for the columns that exist."""
    present = {k: v for k, v in values.items() if k in df.columns}
    return df.na.fill(present) if present else df


#: Parts among which the rows of each group are dealt when they are joined with the group's figures.
GROUP_PARTS = 64


def _copy_for_parts(figures: DataFrame) -> DataFrame:
    """Each row of ``figures`` once for every part."""
    return figures.select("*", F.explode(F.sequence(F.lit(0), F.lit(GROUP_PARTS - 1))).alias("_part"))


def join_group_figures(rows: DataFrame, figures: DataFrame, key: str | Column, figures_key: str) -> DataFrame:
    """Left join of ``rows`` with one row of ``figures`` per group; a NULL key matches a NULL key.

    A few groups may hold most rows. So the rows of a group are dealt among parts by
    their content, each part with its own copy of the figures, and never all meet in one task.
    """
    key = F.col(key) if isinstance(key, str) else key
    part = F.pmod(F.xxhash64(*rows.columns), F.lit(GROUP_PARTS)).cast("int")
    copies = figures if "_part" in figures.columns else _copy_for_parts(figures)
    return rows.join(copies, key.eqNullSafe(F.col(figures_key)) & (part == F.col("_part")), "left").drop("_part")


StatFn = Callable[[DataFrame, str, Sequence[str], str], DataFrame]


def approx_median_stat(df: DataFrame, value: str, by: Sequence[str], name: str) -> DataFrame:
    """Approximate median per group (rank error at most n/10000)."""
    return df.groupBy(*by).agg(F.percentile_approx(value, 0.5, 10000).alias(name))


def exact_median_stat(df: DataFrame, value: str, by: Sequence[str], name: str) -> DataFrame:
    """Interpolated median per group from running counts of distinct values."""
    return exact_quantiles(df, value, {name: 0.5}, by)


def mean_stat(df: DataFrame, value: str, by: Sequence[str], name: str) -> DataFrame:
    """Mean per group."""
    return df.groupBy(*by).agg(F.avg(value).alias(name))


Keep = Callable[[DataFrame], DataFrame]


def _computed_once(figures: DataFrame, keep: Keep | None) -> DataFrame:
    """Group figures that one plan reads several times; with ``keep`` they are computed now and kept."""
    if keep is None:
        return figures
    figures = keep(figures)
    figures.count()  # in a job of its own, as each read in a plan would start to compute them
    return figures


def fill_group_means(df: DataFrame, targets: Sequence[str], key: str) -> DataFrame:
    """Fill NULL ``targets`` with their mean over rows of the same ``key``.

    A row whose key is NULL matches no group and keeps its NULLs. All means
    come from one grouped aggregate over ``df`` itself, with no filter in
    front of it, so when ``df`` ends in a shuffle (a distinct, say) Spark
    reuses that shuffle for the statistics instead of repeating it.
    """
    targets = [t for t in targets if t in df.columns]
    if not targets:
        return df
    k = F.col(key)
    # The NULL-key group gets NULL means inside the aggregate and is joined
    # null-safe: an equality join would make Spark infer a NOT NULL filter
    # and push it under the shuffle, which then could not be reused.
    means = df.groupBy(k.alias("_mean_key")).agg(
        *[F.avg(F.when(k.isNotNull(), F.col(t))).alias(f"_mean_{t}") for t in targets]
    )
    joined = join_group_figures(df, means, key, "_mean_key")
    return joined.withColumns(
        {t: F.coalesce(F.col(t), F.col(f"_mean_{t}")) for t in targets}
    ).select(*df.columns)


def fill_from_groups(
    df: DataFrame,
    target: str,
    key: str | Column,
    stat: StatFn,
    fallback: bool = True,
    base: DataFrame | None = None,
    keep: Keep | None = None,
) -> DataFrame:
    """Fill NULL ``target`` values with a statistic of their group.

    ``key`` is a column name or an expression that defines the group. A row
    whose key is NULL matches no group. With ``fallback``, rows still NULL
    take the same statistic over the whole partly filled column. ``base``
    is the frame the statistics come from (``df`` by default); pass a
    persisted frame so several fills share one scan, and ``keep`` (see
    ``kept_frames``) so that the group statistics are computed once.
    """
    if target not in df.columns:
        return df
    base = df if base is None else base
    key_col = F.col(key) if isinstance(key, str) else key
    kname = "_fill_key"
    sname = f"_fill_{target}"
    keyed_base = base.select(key_col.alias(kname), nan_to_null(F.col(target)).alias(target))
    known = keyed_base.where(F.col(kname).isNotNull() & F.col(target).isNotNull())
    groups = _computed_once(stat(known, target, [kname], sname), keep)
    keyed = df.withColumn(kname, key_col)
    joined = keyed.join(groups, on=kname, how="left")
    filled = F.coalesce(nan_to_null(F.col(target)), F.col(sname))
    out = joined.withColumn(target, filled).drop(sname)
    if fallback:
        gname = f"_global_{target}"
        partly = keyed_base.join(groups, on=kname, how="left").select(
            F.coalesce(F.col(target), F.col(sname)).alias(target)
        )
        overall = stat(partly.where(F.col(target).isNotNull()), target, [], gname)
        # One row at most: joined on a constant key as a broadcast.
        overall = overall.withColumn("_one", F.lit(1))
        out = (
            out.withColumn("_one", F.lit(1))
            .join(F.broadcast(overall), on="_one", how="left")
            .withColumn(target, F.coalesce(F.col(target), F.col(gname)))
            .drop("_one", gname)
        )
    return out.drop(kname).select(*df.columns)


def fill_group_medians(
    df: DataFrame, keys: Mapping[str, str | Column], approximate: bool = False, keep: Keep | None = None
) -> DataFrame:
    """Fill NULL and NaN values of several numeric columns with medians of their groups.

    ``keys`` names the group of each column: a column or an expression. Rows that
    find no median (NULL key, or a group without values) take the median of the
    whole partly filled column. Medians are exact and interpolated. With
    ``approximate`` they are existing values whose rank is within a ten-thousandth
    of the middle (the lower of two middle values), from one aggregate for all
    groups and one for the columns. Only rows with a missing value are joined.
    Spark would aggregate a persisted ``df`` again for each join with approximate medians;
    with ``keep`` (see ``kept_frames``) they are computed at once and kept.
    """
    keys = {t: F.col(k) if isinstance(k, str) else k for t, k in keys.items() if t in df.columns}
    if not keys:
        return df
    value = {t: nan_to_null(F.col(t).cast("double")) for t in keys}
    # One text names a column and a group in it, so one table of medians serves all columns.
    slot = {t: F.concat(F.lit(f"{t}:"), k.cast("string")) for t, k in keys.items()}
    entries = [F.struct(F.lit(t).alias("field"), slot[t].alias("slot"), value[t].alias("value")) for t in keys]
    long = df.select(F.explode(F.array(*entries)).alias("e")).select("e.*")
    if approximate:
        known = long.where(F.col("slot").isNotNull() & F.col("value").isNotNull())
        # Kept with their copies, so that Spark knows how large a broadcast of them would be.
        medians = _computed_once(_copy_for_parts(approx_median_stat(known, "value", ["slot"], "median")), keep)
    else:
        medians, overall = _exact_medians(long, list(keys))
        medians = _copy_for_parts(medians)

    incomplete = reduce(or_, [v.isNull() for v in value.values()])
    complete, rows = df.where(~incomplete), df.where(incomplete)
    for t in keys:
        own = medians.select(F.col("slot").alias(f"_slot_{t}"), F.col("median").alias(f"_own_{t}"), "_part")
        # A row that has the value asks for no median.
        rows = join_group_figures(rows, own, F.when(value[t].isNull(), slot[t]), f"_slot_{t}")
    partly = {t: F.coalesce(value[t], f"_own_{t}") for t in keys}
    if approximate:
        stated = complete.select(*[v.alias(t) for t, v in value.items()])
        stated = stated.unionByName(rows.select(*[v.alias(t) for t, v in partly.items()]))
        overall = stated.agg(*[F.percentile_approx(t, 0.5, 10000).alias(f"_all_{t}") for t in keys])
    # One row, joined on a constant key as a broadcast.
    rows = rows.withColumn("_one", F.lit(1)).join(F.broadcast(overall.withColumn("_one", F.lit(1))), "_one", "left")
    kinds = {t: df.schema[t].dataType for t in keys}
    repaired = {t: F.coalesce(partly[t], f"_all_{t}").cast(kinds[t]) for t in keys}
    return complete.unionByName(rows.withColumns(repaired).select(*df.columns))


def _exact_medians(long: DataFrame, fields: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Medians per slot, and one row with those of the partly filled columns, from counts of equal values."""
    counts = written_once(long.groupBy("field", "slot", "value").agg(F.count(F.lit(1)).alias("n")))
    known = counts.where(F.col("value").isNotNull())
    half = {"median": 0.5}
    medians = written_once(quantiles_of_counts(known, "value", "n", half, ["slot"]).where(F.col("slot").isNotNull()))
    filled = counts.where(F.col("value").isNull()).drop("value").join(medians, "slot")
    partly = known.select("field", "value", "n").unionByName(filled.select("field", F.col("median").alias("value"), "n"))
    overall = quantiles_of_counts(partly.groupBy("field", "value").agg(F.sum("n").alias("n")), "value", "n", half, ["field"])
    of_all = [F.max(F.when(F.col("field") == t, F.col("median"))).alias(f"_all_{t}") for t in fields]
    return medians, written_once(overall.agg(*of_all))
