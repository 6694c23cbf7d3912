"""Connected components of a link table, computed as joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohort_analytics.llm.common import durable


def smallest_reachable(links: DataFrame) -> DataFrame:
    """For every node of ``links`` (a, b) that can reach a smaller one: node and ``smallest``, the smallest it reaches.

    Each round ties all neighbours of a node to the smallest of them, first the larger
    neighbours and then the smaller ones, until only stars are left. The number of rounds
    grows with the logarithm of the longest chain. A hub's links are aggregated before they
    are joined, so no task gathers its neighbours. Links with a null end or equal ends are ignored.
    """
    links = durable(
        links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .where("a is not null and b is not null and a != b")
        .distinct()
    )
    state = None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        larger = both.where("b > a").join(lowest, "a")
        links = larger.select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = links.groupBy("a").agg(F.min("b").alias("low"))
        end = F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b"))
        tied = links.join(lowest, "a").select(end.alias("a"), F.col("low").alias("b"))
        links = durable(tied.where("a != b").distinct())
        found = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("smallest"))
        state = found
