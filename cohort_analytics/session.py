"""Session settings and the shared work folder.

Jobs never pick a machine-local folder for their own output: state that must
survive an executor loss (stream checkpoints, the clean zone, saved models,
lineage cuts) goes under the folder that the cluster names in
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def build_session(
    master: str | None = None,
    app_name: str = "cohort-analytics",
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create or return a session with the settings the jobs rely on.

    Adaptive execution re-plans joins and coalesces small shuffle partitions
    at run time; the session time zone is pinned to UTC so audit times read
    the same everywhere.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(extra or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job state.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Raises when neither is set, rather than falling back to a local folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise ValueError(
            "set spark.checkpoint.dir to a folder shared by all executors; "
            "jobs keep checkpoints, the clean zone and models there"
        )
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder name under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{purpose}/run-{uuid.uuid4().hex[:12]}"


def written_once(rows: DataFrame) -> DataFrame:
    """The rows, computed now and kept in the shared folder, for plans that read them several times."""
    shared_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def kept_frames() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Gives a function that keeps a frame's rows on the executors, once computed, until the block ends."""
    kept = []

    def keep(rows: DataFrame) -> DataFrame:
        kept.append(rows.persist())
        return kept[-1]

    try:
        yield keep
    finally:
        for rows in kept:
            rows.unpersist()
