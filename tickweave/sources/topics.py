"""Topics of keyed messages, backed by Kafka or, when no broker is available, by a directory of Parquet files.

Both backends are read with the :data:`tickweave.schemas.MESSAGES` schema and written from ``msg_time``, ``msg_key``
and ``msg_value``, so jobs can use them interchangeably.
"""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tickweave import schemas
from tickweave.defaults import FILES_PER_BATCH, MARKET_TOPIC, MESSAGES_PER_BATCH
from tickweave.session import table_settings
from tickweave.sources.files import exists, new_scratch_path

HISTORICAL_SUFFIX = "-historical"
UNKNOWN_KEY = "unknown"
FOLDER_PARTITIONS = 3

# Messages are small on disk but slow to decode. Capping messages per file spreads the work evenly over consumer cores.
MESSAGES_PER_FILE = 200_000

# Kafka producer delivery settings.
KAFKA_PRODUCER_OPTIONS = {
    "kafka.acks": "all",
    "kafka.retries": "5",
    "kafka.batch.size": "16384",
    "kafka.linger.ms": "10",
    "kafka.compression.type": "gzip",
}


class Topic(Protocol):
    """The topic interface used by the producer and consumers."""

    name: str

    def publish(self, messages: DataFrame) -> int:
        """Append messages and return how many were sent."""

    def stream(self, spark: SparkSession) -> DataFrame:
        """Read the topic as a stream, starting from the earliest message if there is no checkpoint."""


def message_columns(timestamp: Column, key: Column, value: Column) -> list[Column]:
    """Build the message columns for publishing from a timestamp and a string key and value."""
    return [
        timestamp.alias("msg_time"),
        key.cast("binary").alias("msg_key"),
        value.cast("binary").alias("msg_value"),
    ]


def _observe_message_count(records: DataFrame) -> tuple[DataFrame, Observation]:
    write_metrics = Observation()
    return records.observe(write_metrics, F.count("*").alias("messages")), write_metrics


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by Parquet files. Supports one producer at a time."""

    name: str
    path: str
    files_per_batch: int = FILES_PER_BATCH

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages in the topic."""
        if not exists(spark, self.path):
            return spark.createDataFrame([], schemas.MESSAGES)
        return spark.read.schema(schemas.MESSAGES).parquet(self.path)

    def publish(self, messages: DataFrame) -> int:
        """Append messages without a shuffle. New offsets are unique and exceed existing ones, but may have gaps."""
        records, write_metrics = _observe_message_count(
            messages.select(
                (
                    self._next_offset(messages.sparkSession)
                    + F.monotonically_increasing_id()
                ).alias("msg_offset"),
                F.pmod(F.hash("msg_key"), F.lit(FOLDER_PARTITIONS)).alias(
                    "msg_partition"
                ),
                "msg_time",
                "msg_key",
                "msg_value",
            )
        )
        with table_settings(messages.sparkSession):
            records.write.mode("append").option(
                "maxRecordsPerFile", MESSAGES_PER_FILE
            ).parquet(self.path)
        return write_metrics.get["messages"]

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream the topic's files, oldest first."""
        # Using a glob pattern allows the path to be a single file or a directory that does not exist yet.
        parent, separator, basename = self.path.rstrip("/").rpartition("/")
        reader = spark.readStream.schema(schemas.MESSAGES).option(
            "maxFilesPerTrigger", self.files_per_batch
        )
        return reader.parquet(f"{parent}{separator}{{{basename}}}")

    def _next_offset(self, spark: SparkSession) -> int:
        if not exists(spark, self.path):
            return 0
        return (
            self.read(spark)
            .agg(F.coalesce(F.max("msg_offset") + 1, F.lit(0)))
            .first()[0]
        )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's ``spark-sql-kafka-0-10`` connector on the classpath."""

    name: str
    servers: str
    messages_per_batch: int = MESSAGES_PER_BATCH

    def writer_options(self) -> dict[str, str]:
        """Return the options for Spark's Kafka sink."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **KAFKA_PRODUCER_OPTIONS,
        }

    def reader_options(self) -> dict[str, str]:
        """Return the options for Spark's Kafka source."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "maxOffsetsPerTrigger": str(self.messages_per_batch),
        }

    def publish(self, messages: DataFrame) -> int:
        """Publish messages with at-least-once delivery. Kafka sets each record's timestamp to its send time."""
        records, write_metrics = _observe_message_count(to_kafka_records(messages))
        records.write.format("kafka").options(**self.writer_options()).save()
        return write_metrics.get["messages"]

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream the topic's records."""
        return from_kafka_records(
            spark.readStream.format("kafka").options(**self.reader_options()).load()
        )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to the schema expected by Spark's Kafka sink."""
    return messages.select(
        F.col("msg_key").alias("key"), F.col("msg_value").alias("value")
    )


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert records from Spark's Kafka source to the message schema."""
    return records.select("offset", "partition", "timestamp", "key", "value").toDF(
        "msg_offset", "msg_partition", "msg_time", "msg_key", "msg_value"
    )


@dataclass(frozen=True)
class Topics:
    """The product snapshot topic and the corresponding candle topic."""

    market: Topic
    historical: Topic

    @classmethod
    def on_kafka(
        cls,
        bootstrap_servers: str,
        name: str = MARKET_TOPIC,
        batch_size: int = MESSAGES_PER_BATCH,
    ) -> "Topics":
        """Return both topics backed by a Kafka cluster."""
        return cls(
            *(
                KafkaTopic(topic, bootstrap_servers, batch_size)
                for topic in (name, name + HISTORICAL_SUFFIX)
            )
        )

    @classmethod
    def in_folder(
        cls, root: str, name: str = MARKET_TOPIC, batch_size: int = FILES_PER_BATCH
    ) -> "Topics":
        """Return both topics backed by directories under ``root``."""
        return cls(
            *(
                FolderTopic(topic, f"{root}/{topic}", batch_size)
                for topic in (name, name + HISTORICAL_SUFFIX)
            )
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Topics":
        """Return new, empty topics under the shared scratch directory."""
        return cls.in_folder(new_scratch_path(spark))
