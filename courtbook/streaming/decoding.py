"""Decode the message stream into typed columns and quarantine invalid messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery

from courtbook.functions import strict_json
from courtbook.messages.decode import UNREADABLE, VALID, with_envelope, with_natural_key
from courtbook.operators.execution import with_column_once
from courtbook.schemas.messages import MESSAGE_KINDS
from courtbook.schemas.types import BIGINT, INT, TEXT, TIMESTAMP, struct
from courtbook.sources.files import Folder
from courtbook.sources.store import empty_dataframe
from courtbook.streaming.sinks import DEFAULT_INTERVAL_SECONDS, start_stream

DECODED_SCHEMA = struct(
    message_id=BIGINT,
    key_text=TEXT,
    schema_version=INT,
    scraped_at=TIMESTAMP,
    **{kind.name: kind.schema for kind in MESSAGE_KINDS},
    payload=TEXT,
    status=TEXT,
    topic=TEXT,
)


def decode(deliveries: DataFrame) -> DataFrame:
    """Parse each payload into the struct column for its message kind.

    The raw `payload` is retained only for invalid messages.
    """
    df = with_natural_key(with_envelope(deliveries, fields=["schema_version"]))
    status = col("status")
    payload = col("payload")
    for kind in MESSAGE_KINDS:
        readable_json = when(
            (col("topic") == kind.topic) & (status != UNREADABLE), payload
        )
        df = with_column_once(
            df, kind.name, strict_json.parse_object(readable_json, kind.schema)
        )
        df = df.withColumn(kind.name, strict_json.cast_parsed(kind.name, kind.schema))
    return df.withColumn("payload", when(status != VALID, payload)).select(
        *DECODED_SCHEMA.names
    )


def start(
    deliveries: DataFrame,
    root: str,
    interval_seconds: int | None = DEFAULT_INTERVAL_SECONDS,
) -> StreamingQuery:
    """Start a query that writes decoded messages, partitioned by status and topic.

    All partitions other than `status=valid` form the quarantine.
    """
    writer = (
        decode(deliveries).writeStream.format("parquet").partitionBy("status", "topic")
    )
    return start_stream(writer.option("path", root), root, interval_seconds)


def read(spark: SparkSession, root: str) -> DataFrame:
    """Read all messages decoded or quarantined so far."""
    if not Folder(spark, root).find_last("status=*"):
        return empty_dataframe(spark, DECODED_SCHEMA)
    return spark.read.schema(DECODED_SCHEMA).parquet(root)
