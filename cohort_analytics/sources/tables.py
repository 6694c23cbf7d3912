"""Reading and writing the tables that the jobs share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of a data folder; filters and projections push into the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def read_table_with_row_key(spark: SparkSession, data_dir: str, name: str,
                            key: str = "_row_key") -> DataFrame:
    """A table with a stable per-row key built from its file and row position.

    The key does not depend on how the scan is split into partitions, so
    seeded samples and hash splits pick the same rows on every run.
    """
    df = spark.read.parquet(table_path(data_dir, name))
    return df.withColumn(
        key, F.xxhash64(F.col("_metadata.file_name"), F.col("_metadata.row_index"))
    )


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on its Hadoop file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders under a path; none when it is absent."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [entry.getPath().getName() for entry in fs.listStatus(hpath)] if fs.exists(hpath) else []


def path_size(spark: SparkSession, path: str) -> int:
    """Total bytes under a path on its Hadoop file system; 0 when absent."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return 0
    return int(fs.getContentSummary(hpath).getLength())
