"""Cohort tables: grouped measures per band or group, with empty groups kept.

A cohort table aggregates rows per band (or group) and left-joins the
result onto the full band list, so a band without rows still appears with
``n = 0`` and NULL measures. The band list is a handful of rows and is
broadcast.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohort_analytics.functions.binning import Bands, edge_band_index
from cohort_analytics.operators.quantiles import exact_quantiles


def band_table(
    spark: SparkSession,
    df: DataFrame,
    value: str,
    bands: Bands,
    measures: Mapping[str, Column],
    medians: Mapping[str, tuple[str, int | None]] | None = None,
) -> DataFrame:
    """Measures per band of ``value``, one row per band even when empty.

    ``measures`` maps output names to aggregate expressions. ``medians`` maps
    output names to (column, digits): the interpolated median of that
    column within the band, rounded when digits is not None.
    """
    banded = df.withColumn("band_index", bands.index(value)).where(F.col("band_index").isNotNull())
    agg = banded.groupBy("band_index").agg(F.count(F.lit(1)).alias("n"), *[e.alias(k) for k, e in measures.items()])
    out = F.broadcast(bands.frame(spark)).join(agg, "band_index", "left")
    for name, (column, digits) in (medians or {}).items():
        med = exact_quantiles(banded, column, {name: 0.5}, ["band_index"])
        if digits is not None:
            med = med.withColumn(name, F.round(name, digits))
        out = out.join(med, "band_index", "left")
    return out.withColumn("n", F.coalesce(F.col("n"), F.lit(0)).cast("long"))


def quantile_edges(df: DataFrame, value: str, probs: Sequence[float]) -> DataFrame:
    """One row with ``edges``: the distinct interpolated quantiles of ``value``, ascending."""
    named = {f"p{i}": p for i, p in enumerate(probs)}
    q = exact_quantiles(df, value, named)
    return q.select(F.array_sort(F.array_distinct(F.array(*[F.col(k) for k in named]))).alias("edges"))


def quantile_band_table(
    df: DataFrame,
    value: str,
    probs: Sequence[float],
    measures: Mapping[str, Column],
) -> DataFrame:
    """Measures per quantile band of ``value``, with repeated edges merged.

    Bands run between consecutive distinct edges, closed on the right and
    the first also on the left; equal values always share a band. One row
    per band even when empty, with its lower and upper edge.
    """
    edges = quantile_edges(df, value, probs).withColumn("_one", F.lit(1))
    rows = df.where(F.col(value).isNotNull() & ~F.isnan(value)).withColumn("_one", F.lit(1))
    # The edges are one row of at most len(probs) values.
    banded = rows.join(F.broadcast(edges), "_one").withColumn("band_index", edge_band_index(value, F.col("edges")))
    agg = banded.groupBy("band_index").agg(F.count(F.lit(1)).alias("n"), *[e.alias(k) for k, e in measures.items()])
    size = F.size("edges")
    n_bands = F.greatest(size - 1, F.lit(1))
    band_list = edges.select(
        F.explode(
            F.transform(
                F.sequence(F.lit(0), n_bands - 1),
                lambda i: F.struct(
                    i.cast("int").alias("band_index"),
                    F.element_at("edges", i + 1).alias("lower_edge"),
                    F.element_at("edges", F.least(i + 2, size)).alias("upper_edge"),
                ),
            )
        ).alias("b")
    ).select("b.*")
    out = F.broadcast(band_list).join(agg, "band_index", "left")
    return out.withColumn("n", F.coalesce(F.col("n"), F.lit(0)).cast("long"))


def group_table(
    spark: SparkSession,
    df: DataFrame,
    group: Column,
    groups: Sequence[str],
    measures: Mapping[str, Column],
    index_name: str = "group_index",
    group_name: str = "group",
) -> DataFrame:
    """Measures per named group in a fixed order, one row per group even when empty."""
    keyed = df.withColumn(group_name, group).where(F.col(group_name).isNotNull())
    agg = keyed.groupBy(group_name).agg(F.count(F.lit(1)).alias("n"), *[e.alias(k) for k, e in measures.items()])
    order = spark.createDataFrame(list(enumerate(groups)), f"{index_name} int, {group_name} string")
    out = F.broadcast(order).join(agg, group_name, "left")
    return out.withColumn("n", F.coalesce(F.col("n"), F.lit(0)).cast("long")).select(
        index_name, group_name, "n", *measures.keys()
    )
