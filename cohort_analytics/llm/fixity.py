"""Fixity audit of web archives: Merkle trees over ranges of records find damage between two replicas.

A leaf covers the records of a few consecutive pages, which lie in one offset range of their archive. The
offsets themselves aren't hashed, so a lost page or one of another length only changes its own leaf.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohort_analytics.llm.common import durable

#: Pages of consecutive ids that one archive file holds.
PAGES_PER_ARCHIVE = 1000
#: The lowest nodes cover so many page ids; every node above has FANOUT children.
LEAF_PAGES = 8
FANOUT = 16


def archive_index(pages: DataFrame) -> DataFrame:
    """The index of the WARC files that hold the pages: archive, offset, length, page_id and digest of each record.

    A record is a WARC/1.1 resource with its headers, and follows the previous page's. Null urls
    and bodies are empty. Pages without an id are spread over the archives by their content.
    """
    body = F.coalesce(F.col("html"), F.lit(""))
    head = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: resource\r\nWARC-Target-URI: "),
        F.coalesce(F.col("url"), F.lit("")),
        F.lit("\r\nContent-Type: text/html\r\nContent-Length: "),
        F.octet_length(body),
        F.lit("\r\n\r\n"),
    )
    record = F.concat(head, body, F.lit("\r\n\r\n"))
    archive = F.coalesce(F.floor(F.col("page_id") / PAGES_PER_ARCHIVE), F.pmod(F.xxhash64("html"), F.lit(1 << 20)))
    listed = pages.select(
        archive.alias("archive"),
        "page_id",
        F.octet_length(record).cast("long").alias("length"),
        F.sha2(record.cast("binary"), 256).alias("digest"),
    )
    earlier = Window.partitionBy("archive").orderBy("page_id", "digest").rowsBetween(Window.unboundedPreceding, -1)
    return listed.withColumn("offset", F.coalesce(F.sum("length").over(earlier), F.lit(0)))


def _leaf() -> Column:
    """The number of a record's leaf in its archive. Records without a page id share one."""
    return F.coalesce(F.floor(F.pmod("page_id", F.lit(PAGES_PER_ARCHIVE)) / LEAF_PAGES), F.lit(0))


def _leaves(records: DataFrame) -> DataFrame:
    """One node for each range of pages that has records: the hash of their ids, lengths, digests and copies in order."""
    distinct = records.groupBy("archive", _leaf().alias("node"), "page_id", "length", "digest").count()
    entries = F.array_sort(F.collect_list(F.struct("page_id", "digest", "length", "count")))
    listed = F.transform(entries, lambda x: F.concat_ws(":", x["page_id"], x["length"], x["digest"], x["count"]))
    return distinct.groupBy("archive", "node").agg(F.sha2(F.array_join(listed, ",").cast("binary"), 256).alias("hash"))


def _parents(nodes: DataFrame) -> DataFrame:
    """The next level: each node hashes the numbers and hashes of its children, of which there are FANOUT at most."""
    children = F.array_sort(F.collect_list(F.concat_ws(":", F.lpad(F.col("node").cast("string"), 20, "0"), "hash")))
    parent = F.floor(F.col("node") / FANOUT).alias("node")
    return nodes.groupBy("archive", parent).agg(F.sha2(F.array_join(children, ",").cast("binary"), 256).alias("hash"))


def merkle_levels(records: DataFrame, height: int) -> list[DataFrame]:
    """The levels of the trees of all archives, from the leaves to the roots at ``height``."""
    levels = [durable(_leaves(records))]
    for _ in range(height):
        levels.append(durable(_parents(levels[-1])))
    return levels


def _mismatches(left: DataFrame, right: DataFrame) -> DataFrame:
    """The nodes that differ between two levels or that only one has."""
    other = right.withColumnRenamed("hash", "other")
    joined = left.join(other, ["archive", "node"], "full")
    return joined.where(~F.col("hash").eqNullSafe(F.col("other"))).select("archive", "node")


def _unmatched(left: DataFrame, right: DataFrame) -> DataFrame:
    """The records of either side without an equal one on the other, each copy with a partner of its own."""
    copy = Window.partitionBy("archive", "page_id", "length", "digest").orderBy("offset")
    numbered = [
        side.withColumn("copy", F.row_number().over(copy)).withColumn("on_right", F.lit(k)) for k, side in enumerate((left, right))
    ]
    same = numbered[0].unionByName(numbered[1]).groupBy("archive", "page_id", "length", "digest", "copy")
    found = same.agg(F.count("*").alias("n"), F.max("on_right").alias("on_right"), F.min("offset").alias("offset"))
    return found.where("n = 1")


def audit_replicas(left: DataFrame, right: DataFrame) -> DataFrame:
    """The records that differ: archive, offset, page_id, and state (changed, missing or added in ``right``).

    Both sides are indexes with archive, offset, length, page_id and digest. The roots are
    compared first, and below them only the children of nodes that differ, down to ranges of
    pages, whose records are compared one by one. Equal replicas end at their roots.
    A page whose record differs is changed, whatever the lengths; the offset is that of the left side where it has
    the record. Records without a page id are only missing or added.
    """
    left, right = durable(left), durable(right)
    height, reach = 0, (PAGES_PER_ARCHIVE - 1) // LEAF_PAGES
    while reach:
        height, reach = height + 1, reach // FANOUT
    trees = merkle_levels(left, height), merkle_levels(right, height)
    suspects = durable(_mismatches(trees[0][height], trees[1][height]))
    for level in range(height - 1, -1, -1):
        above = suspects.withColumnRenamed("node", "parent")
        below = []
        for tree in trees:
            nodes = tree[level].withColumn("parent", F.floor(F.col("node") / FANOUT))
            below.append(nodes.join(above, ["archive", "parent"], "left_semi").drop("parent"))
        suspects = durable(_mismatches(*below))
    near = [side.withColumn("node", _leaf()).join(suspects, ["archive", "node"], "left_semi").drop("node") for side in (left, right)]
    # The first record that only the left side has of a page belongs to the first that only the right side has.
    order = Window.partitionBy("archive", "page_id", "on_right").orderBy("offset")
    single = _unmatched(*near).withColumn("turn", F.row_number().over(order))
    # Without a page id, records of the two sides don't belong together.
    single = single.withColumn("turn", F.when(F.col("page_id").isNull() & (F.col("on_right") == 1), -F.col("turn")).otherwise(F.col("turn")))
    sides = F.count("*"), F.max("on_right")
    state = F.when(sides[0] == 2, "changed").when(sides[1] == 1, "added").otherwise("missing")
    damaged = single.groupBy("archive", "page_id", "turn").agg(F.min_by("offset", "on_right").alias("offset"), state.alias("state"))
    return damaged.select("archive", "offset", "page_id", "state")
