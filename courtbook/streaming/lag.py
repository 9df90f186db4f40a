"""Track hourly message lag from scrape time to arrival at the broker."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, unix_micros
from pyspark.sql.streaming import StreamingQuery

from courtbook.functions.dates import MICROS_PER_SECOND, utc_hour
from courtbook.messages.decode import with_envelope
from courtbook.operators.latest import deduplicate_stream
from courtbook.schemas.types import BIGINT, TEXT, TIMESTAMP, struct
from courtbook.sources.store import Store
from courtbook.streaming.sinks import (
    BATCH_ID,
    DEFAULT_INTERVAL_SECONDS,
    aggregate_log,
    start_commit_stream,
)

# A message that exceeds this lag is likely to miss the run that follows its crawl.
LATE_AFTER_SECONDS = 90

_HOURLY_LAG_LOG = aggregate_log(
    "hourly_lag",
    struct(
        topic=TEXT,
        window_start=TIMESTAMP,
        n_messages=BIGINT,
        n_late=BIGINT,
        max_lag_us=BIGINT,
    ),
    ["topic", "window_start"],
)


def hourly_lag(deliveries: DataFrame) -> DataFrame:
    """Compute message count, late count and maximum lag per topic and UTC hour of scrape time.

    Redeliveries are deduplicated with no time limit, so streaming state retains every message ID.
    """
    scraped_at = col("scraped_at")
    lag = col("lag_us")
    lags = (
        with_envelope(deliveries)
        .filter(scraped_at.isNotNull())
        .select(
            "topic",
            "message_id",
            utc_hour(scraped_at).alias("window_start"),
            (unix_micros("received_at") - unix_micros(scraped_at)).alias("lag_us"),
        )
    )
    return (
        deduplicate_stream(lags, ["topic", "message_id"])
        .groupBy(*_HOURLY_LAG_LOG.keys)
        .agg(
            count("*").alias("n_messages"),
            count_if(lag > LATE_AFTER_SECONDS * MICROS_PER_SECOND).alias("n_late"),
            F.max(lag).alias("max_lag_us"),
        )
    )


def start(
    deliveries: DataFrame,
    store: Store,
    interval_seconds: int | None = DEFAULT_INTERVAL_SECONDS,
) -> StreamingQuery:
    """Start a query that upserts lag metrics for the hours affected by each micro-batch."""

    def stage_updates(updates: DataFrame) -> dict[str, list[str]]:
        return {_HOURLY_LAG_LOG.name: _HOURLY_LAG_LOG.stage(store, updates)}

    return start_commit_stream(
        hourly_lag(deliveries), store, stage_updates, interval_seconds
    )


def read(store: Store) -> DataFrame:
    """Read the hourly lag metrics as of the last committed micro-batch."""
    return _HOURLY_LAG_LOG.read(store).drop(BATCH_ID)
