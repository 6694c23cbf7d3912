"""Gives clean-zone records that arrived without a student id their id back."""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohort_analytics.functions.numeric import nan_to_null
from cohort_analytics.operators.cleaning import clamp_ranges, rescale_percent
from cohort_analytics.schema import CLAMP_RANGES, DOUBLE_COLUMNS, ID_COLUMN, RECORD_COLUMNS
from cohort_analytics.sources.records import conform_records
from cohort_analytics.sources.tables import read_table

#: The consumer fills these, so an export without a value fits any record.
FILLED = ["family_income", "sleep_hours", "stress_level"]


def _values() -> Column:
    """The record fields as one value, in which NULL equals NULL."""
    return F.struct(*[(nan_to_null(F.col(c)) if c in DOUBLE_COLUMNS else F.col(c)).alias(c) for c in RECORD_COLUMNS])


def _pattern(known: list[Column], values: str = "") -> Column:
    """What a record and an export row that knows only some FILLED fields must have in common."""
    fixed = [F.col(f"{values}{c}").alias(c) for c in RECORD_COLUMNS if c not in FILLED]
    filled = [F.when(has, F.col(f"{values}{c}")).alias(c) for c, has in zip(FILLED, known, strict=True)]
    return F.struct(*fixed, *filled, *[has.alias(f"has_{c}") for c, has in zip(FILLED, known, strict=True)])


def find_students(records: DataFrame, export: DataFrame) -> DataFrame:
    """For each distinct record (``values``): how many students of the export fit it, and the smallest of their ids.

    A record looks for eight patterns, one for each set of FILLED fields that the export may know, so
    fitting rows meet by equality. Students are counted per pattern before the join. Only students with
    several different rows that agree in all other fields may fit one record twice; they are joined one by one.
    """
    cleaned = clamp_ranges(rescale_percent(conform_records(export)), CLAMP_RANGES).where(F.col(ID_COLUMN).isNotNull())
    patterns = cleaned.select(ID_COLUMN, _pattern([F.col(c).isNotNull() for c in FILLED]).alias("pattern")).distinct()
    fixed = F.struct(*[f"pattern.{c}" for c in RECORD_COLUMNS if c not in FILLED])
    of_student = patterns.groupBy(ID_COLUMN, fixed.alias("fixed")).agg(F.collect_set("pattern").alias("patterns"))
    once = of_student.where(F.size("patterns") == 1).select(ID_COLUMN, F.col("patterns")[0].alias("pattern"))
    often = of_student.where(F.size("patterns") > 1).select(ID_COLUMN, F.explode("patterns").alias("pattern"))
    counted = once.groupBy("pattern").agg(F.count(F.lit(1)).alias("n"), F.min(ID_COLUMN).alias("id"))
    sought = F.array(*[_pattern([F.lit(has) for has in known], "values.") for known in product([True, False], repeat=len(FILLED))])
    looking = records.select(_values().alias("values")).distinct().select("values", F.explode(sought).alias("pattern"))
    repeated = looking.join(often, "pattern").select("values", F.lit(1).alias("n"), F.col(ID_COLUMN).alias("id")).distinct()
    fits = looking.join(counted, "pattern").select("values", "n", "id").unionByName(repeated)
    return fits.groupBy("values").agg(F.sum("n").alias("candidates"), F.min("id").alias("id"))


def restore_ids(zone: DataFrame, export: DataFrame) -> DataFrame:
    """All rows of the zone, with the id of the only student that fits where a record has none.

    ``id_source`` tells where the id is from, ``candidates`` how many students fit a record without one.
    """
    missing = zone.where(F.col(ID_COLUMN).isNull())
    found = find_students(missing, export)
    joined = missing.withColumn("values", _values()).join(found, "values", "left")
    single = F.coalesce(F.col("candidates") == 1, F.lit(False))
    others = [c for c in zone.columns if c != ID_COLUMN]
    restored = joined.select(
        *others,
        F.when(single, F.col("id")).alias(ID_COLUMN),
        F.when(single, "matched").otherwise("none").alias("id_source"),
        F.coalesce("candidates", F.lit(0)).cast("long").alias("candidates"),
    )
    stored = zone.where(F.col(ID_COLUMN).isNotNull())
    stored = stored.select(*others, ID_COLUMN, F.lit("stored").alias("id_source"), F.lit(None).cast("long").alias("candidates"))
    return stored.unionByName(restored).select(*zone.columns, "id_source", "candidates")


def restore_student_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean zone with the ids that the raw export tells."""
    return restore_ids(read_table(spark, data_dir, "clean_records"), read_table(spark, data_dir, "student_raw"))
