"""Ingest messages from the broker into the raw zone."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from courtbook.operators.execution import small_splits
from courtbook.sources.raw_zone import PARTITION_COLUMNS, RawZone, to_raw_lines
from courtbook.streaming.sinks import DEFAULT_INTERVAL_SECONDS, start_stream

# Maximum lines per file: small for low-volume live traffic, large for draining a backlog.
DEFAULT_BATCH_SIZE = 200
BACKLOG_BATCH_SIZE = 250_000


def start(
    deliveries: DataFrame,
    zone: RawZone,
    batch_size: int = DEFAULT_BATCH_SIZE,
    interval_seconds: int | None = DEFAULT_INTERVAL_SECONDS,
) -> StreamingQuery:
    """Start a query that appends each payload as one line, including duplicate and malformed ones.

    Files roll over at `batch_size` lines or at the end of the micro-batch, and are never empty.
    Files and stream progress are committed together, so each delivery is written exactly once
    across restarts.
    """
    if batch_size < 1:
        raise ValueError(f"batch_size must be positive, got {batch_size}")
    zone.require_filled_by(stream=True)
    writer = (
        to_raw_lines(deliveries)
        .writeStream.format("text")
        .partitionBy(*PARTITION_COLUMNS)
        .options(
            path=zone.folder.path,
            maxRecordsPerFile=batch_size,
            compression=zone.compression,
        )
    )
    return start_stream(writer, zone.folder.path, interval_seconds)


def drain(
    deliveries: DataFrame, zone: RawZone, batch_size: int = BACKLOG_BATCH_SIZE
) -> None:
    """Ingest all messages currently available from the broker, blocking until done."""
    with small_splits(deliveries.sparkSession):
        start(deliveries, zone, batch_size, interval_seconds=None).awaitTermination()
