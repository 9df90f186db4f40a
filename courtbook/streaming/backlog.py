"""Track which rostered players have a fresh, stale or missing profile."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery

from courtbook.messages.decode import extract_player_mentions
from courtbook.schemas.types import TEXT, TIMESTAMP, struct
from courtbook.sources.store import Store
from courtbook.streaming.sinks import (
    BATCH_ID,
    DEFAULT_INTERVAL_SECONDS,
    aggregate_log,
    start_commit_stream,
)

_BACKLOG_LOG = aggregate_log(
    "profile_backlog",
    struct(
        gender=TEXT,
        person_key=TEXT,
        first_listed_at=TIMESTAMP,
        last_listed_at=TIMESTAMP,
        last_profile_at=TIMESTAMP,
        status=TEXT,
    ),
    ["gender", "person_key"],
)


def profile_backlog(deliveries: DataFrame) -> DataFrame:
    """Return each rostered player's scrape times and profile status: "missing", "stale" or "fresh".

    Both topics feed one aggregation instead of a stream-stream join. The state is three timestamps
    per player, and a profile that arrives before its roster is still included.
    """
    scraped_at = col("scraped_at")
    on_roster = col("on_roster")
    profile_at = col("last_profile_at")
    listed_at = col("last_listed_at")
    status = (
        when(profile_at.isNull(), "missing")
        .when(profile_at < listed_at, "stale")
        .otherwise("fresh")
    )
    return (
        extract_player_mentions(deliveries)
        .groupBy(*_BACKLOG_LOG.keys)
        .agg(
            F.min(when(on_roster, scraped_at)).alias("first_listed_at"),
            F.max(when(on_roster, scraped_at)).alias("last_listed_at"),
            F.max(when(~on_roster, scraped_at)).alias("last_profile_at"),
        )
        .filter(listed_at.isNotNull())
        .withColumn("status", status)
    )


def start(
    deliveries: DataFrame,
    store: Store,
    interval_seconds: int | None = DEFAULT_INTERVAL_SECONDS,
) -> StreamingQuery:
    """Start a query that upserts backlog rows for the players in each micro-batch."""

    def stage_updates(updates: DataFrame) -> dict[str, list[str]]:
        return {_BACKLOG_LOG.name: _BACKLOG_LOG.stage(store, updates)}

    return start_commit_stream(
        profile_backlog(deliveries), store, stage_updates, interval_seconds
    )


def read(store: Store) -> DataFrame:
    """Read the backlog as of the last committed micro-batch."""
    return _BACKLOG_LOG.read(store).drop(BATCH_ID)
