"""Message topics: append-only logs of keyed messages, backed by Kafka or a Parquet directory."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.clock import to_utc_ntz
from skyledger.schema import MESSAGE_SCHEMA
from skyledger.sources.files import SharedPath
from skyledger.sources.tables import read_if_present, stream_parquet

MAX_KAFKA_PARTITIONS = 2**16

# Default per-core micro-batch size limit when a stream processes a backlog. Connector options can override it.
BATCH_MESSAGES_PER_CORE = 500_000


class Topic(Protocol):
    """Topic interface. Messages are read with the columns `msg_offset, appended_at, msg_key, msg_value`."""

    def publish(self, messages: DataFrame) -> None:
        """Append the binary `msg_key` and `msg_value` of every row."""

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages currently in the topic as a batch."""

    def stream(self, spark: SparkSession) -> DataFrame:
        """Read the topic as a stream, starting from the earliest offset."""


@dataclass(frozen=True)
class ParquetTopic:
    """A Parquet-backed topic for deployments without a broker. Concurrent publishers are not supported."""

    path: str
    files_per_batch: int | None = None

    def publish(self, messages: DataFrame) -> None:
        max_offset = (
            self.read(messages.sparkSession).agg(F.max("msg_offset")).first()[0]
        )
        start_offset = 0 if max_offset is None else max_offset + 1
        messages.select(
            (F.monotonically_increasing_id() + start_offset).alias("msg_offset"),
            to_utc_ntz(F.current_timestamp()).alias("appended_at"),
            "msg_key",
            "msg_value",
        ).write.mode("append").parquet(self.path)

    def read(self, spark: SparkSession) -> DataFrame:
        return read_if_present(spark, self.path, MESSAGE_SCHEMA)

    def stream(self, spark: SparkSession) -> DataFrame:
        SharedPath(spark, self.path).make_folder()
        return stream_parquet(spark, self.path, MESSAGE_SCHEMA, self.files_per_batch)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires the spark-sql-kafka package; `options` are passed through to the connector."""

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def publish(self, messages: DataFrame) -> None:
        records = messages.select(
            F.col("msg_key").alias("key"), F.col("msg_value").alias("value")
        )
        records.write.format("kafka").options(**self.write_options()).save()

    def read(self, spark: SparkSession) -> DataFrame:
        return from_kafka_records(
            spark.read.format("kafka").options(**self.read_options()).load()
        )

    def stream(self, spark: SparkSession) -> DataFrame:
        batch_size = BATCH_MESSAGES_PER_CORE * spark.sparkContext.defaultParallelism
        reader = spark.readStream.format("kafka").option(
            "maxOffsetsPerTrigger", batch_size
        )
        return from_kafka_records(reader.options(**self.read_options()).load())

    def write_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **self.options,
        }

    def read_options(self) -> dict[str, str]:
        defaults = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
        }
        return {**defaults, **self.options}


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to the message schema.

    Kafka offsets are only unique within a partition, so the partition number is encoded into `msg_offset`. All
    versions of a reading stay in order, because they share a key and therefore a partition.
    """
    return records.select(
        (F.col("offset") * MAX_KAFKA_PARTITIONS + F.col("partition")).alias(
            "msg_offset"
        ),
        to_utc_ntz("timestamp").alias("appended_at"),
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
    )
