"""Message brokers: Kafka, or a folder of Parquet files when Kafka is not available.

Both publish and consume rows that follow the `topic_messages` schema.
"""

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, shiftleft

from courtbook.schemas.messages import LEAGUE_TOPICS
from courtbook.schemas.tables import TOPIC_MESSAGES
from courtbook.sources.files import PAYLOAD_COMPRESSION, Folder, escape_glob

_OFFSET_BITS = 48

# Readers can split a Parquet file only at row group boundaries.
_ROW_GROUP_BYTES = 8 * 2**20


class Broker(Protocol):
    def publish(self, messages: DataFrame, run_id: str | None = None) -> bool:
        """Publish rows of `message_id`, `topic`, `msg_key` and `payload`.

        Return False if the write was skipped because `run_id` was already published.
        """

    def subscribe(self, spark: SparkSession) -> DataFrame:
        """Stream deliveries from the league topics, starting with the earliest."""


@dataclass(frozen=True)
class FolderBroker:
    """A broker backed by Parquet files. For read-only use, `path` may be a single file.

    Each run publishes once, to a subfolder that is committed by a single rename.
    """

    path: str
    max_bytes_per_batch: int = 64 * 2**30

    def publish(self, messages: DataFrame, run_id: str | None = None) -> bool:
        folder = Folder(messages.sparkSession, self.path)
        name = f"run-{run_id or uuid.uuid4().hex}"
        if folder.has(name):
            return False
        deliveries = messages.withColumn("received_at", current_timestamp())
        writer = deliveries.select(*TOPIC_MESSAGES.schema.names).write
        writer = writer.option("parquet.block.size", _ROW_GROUP_BYTES)
        with folder.drafting(name) as temp_path:
            writer.parquet(temp_path, compression=PAYLOAD_COMPRESSION)
        return True

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages published so far."""
        return spark.read.schema(TOPIC_MESSAGES.schema).parquet(
            self.path, recursiveFileLookup=True
        )

    def subscribe(self, spark: SparkSession) -> DataFrame:
        # The file stream source needs a glob to accept a single file or a folder not yet created.
        parent, slash, name = escape_glob(self.path.rstrip("/")).rpartition("/")
        return (
            spark.readStream.schema(TOPIC_MESSAGES.schema)
            .option("maxBytesPerTrigger", self.max_bytes_per_batch)
            # By default, files more than a week older than the newest file are skipped.
            .option("maxFileAge", "36500d")
            .parquet(f"{parent}{slash}{{{name}}}", recursiveFileLookup=True)
            .filter(col("topic").isin(LEAGUE_TOPICS))
        )


@dataclass(frozen=True)
class KafkaBroker:
    """A broker backed by a Kafka cluster. Requires the `spark-sql-kafka-0-10` package.

    Spark's Kafka sink is at-least-once, so a rerun publishes its messages again.
    """

    bootstrap_servers: str
    max_messages_per_batch: int = 10_000_000
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def publish(self, messages: DataFrame, run_id: str | None = None) -> bool:
        writer = (
            to_kafka_records(messages)
            .write.format("kafka")
            .options(**self._connection())
        )
        writer.option("kafka.acks", "all").option("kafka.linger.ms", 200).save()
        return True

    def subscribe(self, spark: SparkSession) -> DataFrame:
        return from_kafka_records(
            spark.readStream.format("kafka")
            .option("subscribe", ",".join(LEAGUE_TOPICS))
            .option("startingOffsets", "earliest")
            .option("maxOffsetsPerTrigger", self.max_messages_per_batch)
            .options(**self._connection())
            .load()
        )

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.bootstrap_servers, **self.options}


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to the Kafka sink schema, encoding keys and values as UTF-8."""
    return messages.select(
        "topic",
        col("msg_key").cast("binary").alias("key"),
        col("payload").cast("binary").alias("value"),
    )


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka source records to deliveries. `message_id` is unique within a topic."""
    message_id = shiftleft(col("partition").cast("bigint"), _OFFSET_BITS) + col(
        "offset"
    )
    return records.select(
        message_id.alias("message_id"),
        "topic",
        col("key").cast("string").alias("msg_key"),
        col("value").cast("string").alias("payload"),
        col("timestamp").alias("received_at"),
    )


def broker_at(address: str) -> Broker:
    """Return a `KafkaBroker` for `kafka://host:port[,host:port]`, otherwise a `FolderBroker`."""
    servers = address.removeprefix("kafka://")
    return FolderBroker(address) if servers == address else KafkaBroker(servers)
