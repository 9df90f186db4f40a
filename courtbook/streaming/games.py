"""Stream upserts into the games table. Late-arriving messages never overwrite newer versions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, exists, when
from pyspark.sql.streaming import StreamingQuery

from courtbook.curate.snapshots import with_game_result
from courtbook.messages.decode import VALID, VERSION_ORDER, with_envelope
from courtbook.operators.latest import latest_per_key
from courtbook.schemas.messages import GAME_MESSAGE
from courtbook.schemas.tables import FACT_GAME, TOPIC_MESSAGES
from courtbook.schemas.types import TEXT, TIMESTAMP, extend
from courtbook.sources.keyed_log import KeyedLog
from courtbook.sources.store import Store
from courtbook.streaming.sinks import DEFAULT_INTERVAL_SECONDS, start_commit_stream

INCOMPLETE = "incomplete"

# Seed rows have a null `version_at` and `payload`, so any message supersedes them.
GAMES = KeyedLog(
    "games",
    extend(FACT_GAME.snapshot_schema, version_at=TIMESTAMP, payload=TEXT),
    FACT_GAME.key,
    order=("version_at", "payload"),
)
QUARANTINE_LOG = KeyedLog(
    "quarantine",
    extend(TOPIC_MESSAGES.schema, status=TEXT),
    ["message_id"],
    order=["received_at"],
)


def stage_batch(store: Store, batch: DataFrame) -> dict[str, list[str]]:
    """Stage each game's latest version from a batch of envelopes and quarantine invalid rows."""
    is_valid = col("status") == VALID
    batch.persist()
    try:
        versions = batch.filter(is_valid).select("game_id", *VERSION_ORDER)
        games = with_game_result(latest_per_key(versions, ["game_id"], VERSION_ORDER))
        rejected = (
            batch.filter(~is_valid).select(*QUARANTINE_LOG.schema.names).distinct()
        )
        return {
            GAMES.name: GAMES.stage(
                store, games.withColumnRenamed("scraped_at", "version_at")
            ),
            QUARANTINE_LOG.name: QUARANTINE_LOG.stage(store, rejected),
        }
    finally:
        batch.unpersist()


def start(
    deliveries: DataFrame,
    store: Store,
    initial_games: DataFrame,
    interval_seconds: int | None = DEFAULT_INTERVAL_SECONDS,
) -> StreamingQuery:
    """Start a query that upserts games, seeding the table from `initial_games` on the first run."""
    if not store.paths(GAMES.name):
        store.commit({GAMES.name: GAMES.stage(store, initial_games.to(GAMES.schema))})

    envelopes = with_envelope(deliveries, [GAME_MESSAGE], FACT_GAME.required)
    is_incomplete = exists(array(*FACT_GAME.required), lambda value: value.isNull())
    status = when((col("status") == VALID) & is_incomplete, INCOMPLETE)
    validated = envelopes.withColumn("status", status.otherwise(col("status")))
    return start_commit_stream(
        validated, store, lambda batch: stage_batch(store, batch), interval_seconds
    )


def read(store: Store) -> DataFrame:
    """Read the current games. `version_at` is the scrape time of each row's source message."""
    return GAMES.read(store).drop("payload")
