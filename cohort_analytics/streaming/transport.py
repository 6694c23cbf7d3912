"""Topic transports: Kafka, or Parquet files holding the same message envelope.

The consumer and producer take a transport object, so the same job runs
against a Kafka cluster or against envelope files in a shared folder (used
where no broker is reachable, and in tests). Both carry the envelope
``key, value, topic, partition, offset, timestamp, timestampType``.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohort_analytics.schema import ENVELOPE_SCHEMA, STUDENT_TOPIC


def exact_glob(path: str) -> str:
    """A glob that matches exactly ``path`` (file sources want a folder or a pattern)."""
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic reached through Spark's Kafka connector."""

    bootstrap_servers: str
    topic: str = STUDENT_TOPIC
    starting_offsets: str = "latest"
    max_offsets_per_trigger: int | None = None
    producer_options: dict = field(
        default_factory=lambda: {
            "kafka.acks": "all",
            "kafka.retries": "5",
            "kafka.linger.ms": "10",
            "kafka.max.in.flight.requests.per.connection": "1",
        }
    )

    def read_stream(self, spark: SparkSession) -> DataFrame:
        reader = (
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", self.bootstrap_servers)
            .option("subscribe", self.topic)
            .option("startingOffsets", self.starting_offsets)
        )
        if self.max_offsets_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", str(self.max_offsets_per_trigger))
        return reader.load()

    def write(self, values: DataFrame) -> None:
        """Publish a ``value`` column (and optional ``key``) from the executors."""
        writer = values.write.format("kafka").option("kafka.bootstrap.servers", self.bootstrap_servers)
        writer = writer.option("topic", self.topic)
        for k, v in self.producer_options.items():
            writer = writer.option(k, v)
        writer.save()


@dataclass(frozen=True)
class FileTopic:
    """A topic kept as envelope Parquet files under ``path``.

    ``path`` is a folder of envelope files or a single envelope file. Each
    write adds new files; the stream source picks up files it has not seen,
    ``max_files_per_trigger`` at a time.
    """

    path: str
    topic: str = STUDENT_TOPIC
    partitions: int = 6
    max_files_per_trigger: int | None = None

    def _source_path(self) -> str:
        return exact_glob(self.path) if self.path.endswith(".parquet") else self.path

    def read_stream(self, spark: SparkSession) -> DataFrame:
        reader = spark.readStream.schema(ENVELOPE_SCHEMA)
        if self.max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(self.max_files_per_trigger))
        return reader.parquet(self._source_path())

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(ENVELOPE_SCHEMA).parquet(self._source_path())

    def write(self, values: DataFrame) -> None:
        """Append messages as envelopes; partition and offset come from the writing task."""
        envelope = values.select(
            (F.col("key") if "key" in values.columns else F.lit(None)).cast("binary").alias("key"),
            F.col("value").cast("binary").alias("value"),
            F.lit(self.topic).alias("topic"),
            F.pmod(F.spark_partition_id(), F.lit(self.partitions)).cast("int").alias("partition"),
            F.monotonically_increasing_id().alias("offset"),
            F.current_timestamp().alias("timestamp"),
            F.lit(0).alias("timestampType"),
        )
        envelope.write.mode("append").parquet(self.path)
