"""Raw zone readers: CSV or Parquet exports conformed to the record schema."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohort_analytics.functions.labels import NUMBER_PATTERN
from cohort_analytics.functions.numeric import nan_to_null
from cohort_analytics.schema import (
    ID_COLUMN,
    ID_RECORD_SCHEMA,
    LABEL_COLUMN,
    LEGACY_LABEL_COLUMN,
    RECORD_FIELDS,
    RECORD_SCHEMA,
)
from cohort_analytics.sources.tables import path_size, read_table

log = logging.getLogger(__name__)


#: Comma-separated text with doubled quotes. Quoted values may hold line breaks, and white space counts.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def csv_scan(spark: SparkSession, candidates: Sequence[str]) -> DataFrame:
    """Student records from the first of ``candidates`` (files or folders, any URI) that isn't empty.

    Columns are found by the names in the header: ``student_id`` and the record
    fields, typed and in canonical order. A number or flag that holds other text is
    NULL, and so are empty text, NaN and absent columns, which are logged. Other
    columns are dropped. The files of a folder share one header; Spark stops at a
    file with another. As quoted text may hold line breaks, a file is read in one task.
    """
    for path in candidates:
        if path_size(spark, path) > 0:
            names = spark.read.options(**CSV_OPTIONS).csv(path).columns
            # A schema of its own lets Spark compare every file's header with it.
            schema = T.StructType([T.StructField(name, T.StringType()) for name in names])
            return typed_records(spark.read.options(**CSV_OPTIONS, enforceSchema=False).schema(schema).csv(path))
    raise FileNotFoundError(f"no non-empty CSV among {list(candidates)}")


def typed_records(text: DataFrame) -> DataFrame:
    """``student_id`` and the record fields of a table of texts; what doesn't spell a field's type is NULL."""
    text = rename_label_alias(text)
    patterns = {"double": NUMBER_PATTERN, "bigint": r"^[+-]?\d+$", "boolean": "(?i)^(true|false)$"}
    stated = []
    for field in ID_RECORD_SCHEMA:
        kind = field.dataType.simpleString()
        if field.name not in text.columns:
            log.warning("absent column: %s", field.name)
            value = F.lit(None)
        elif kind in patterns:
            value = F.when(F.trim(field.name).rlike(patterns[kind]), F.trim(field.name))
        else:
            value = F.nullif(F.col(field.name), F.lit(""))
        stated.append(value.try_cast(field.dataType).alias(field.name))
    return text.select(*stated)


def rename_label_alias(df: DataFrame) -> DataFrame:
    """Call the legacy ``final_result`` column ``pass_fail`` unless that exists."""
    if LEGACY_LABEL_COLUMN in df.columns and LABEL_COLUMN not in df.columns:
        return df.withColumnRenamed(LEGACY_LABEL_COLUMN, LABEL_COLUMN)
    return df


def conform_records(df: DataFrame, keep: Sequence[str] = (ID_COLUMN,),
                    fill_absent: bool = True) -> DataFrame:
    """The canonical record columns, typed, in canonical order.

    Columns in ``keep`` come first when present. The legacy label column is
    renamed. Each field is cast with ``try_cast`` (bad text becomes NULL) and
    NaN in a double becomes NULL. An absent field is logged and, with
    ``fill_absent``, added as a typed NULL column; otherwise it is left out.
    Other columns are dropped.
    """
    df = rename_label_alias(df)
    present = set(df.columns)
    missing = [name for name, _ in RECORD_FIELDS if name not in present]
    if missing:
        log.warning("absent record columns: %s", ", ".join(missing))
    cols = [F.col(k) for k in keep if k in present]
    for name, kind in RECORD_FIELDS:
        if name in present:
            c = F.col(name).try_cast(kind)
            if kind.typeName() == "double":
                c = nan_to_null(c)
            cols.append(c.alias(name))
        elif fill_absent:
            cols.append(F.lit(None).cast(kind).alias(name))
    return df.select(*cols)


def select_canonical(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Keep the canonical columns that exist, in canonical order; drop the rest."""
    present = set(df.columns)
    missing = [name for name in RECORD_SCHEMA.names if name not in present]
    if missing:
        log.warning("absent record columns: %s", ", ".join(missing))
    return df.select(*[k for k in keep if k in present],
                     *[n for n in RECORD_SCHEMA.names if n in present])


def raw_zone_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both raw exports as one table of typed records, tagged by source table.

    Every input row is kept, copies included. Text is not trimmed or
    re-cased and values are not range-checked.
    """
    parts = []
    for name in ("student_raw", "student_raw_legacy"):
        df = conform_records(read_table(spark, data_dir, name))
        parts.append(df.select(F.lit(name).alias("source_table"), *df.columns))
    return parts[0].unionByName(parts[1])
