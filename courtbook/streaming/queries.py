"""Queries that run each stream over all available messages in `data_dir` and return its output."""

from pyspark.sql import DataFrame, SparkSession

from courtbook.schemas.tables import DIM_TEAM, FACT_GAME, TOPIC_MESSAGES
from courtbook.sources.archive import Archive
from courtbook.sources.broker import FolderBroker
from courtbook.sources.store import Store
from courtbook.sources.workspace import new_work_folder
from courtbook.streaming import backlog, decoding, games, lag, landing, standings


def _replay_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return FolderBroker(Archive(spark, data_dir).path(TOPIC_MESSAGES)).subscribe(spark)


def stream_decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the decoding stream and return the status, key and scrape time of each delivery."""
    root = new_work_folder(spark, "decoded")
    decoding.start(
        _replay_deliveries(spark, data_dir), root, interval_seconds=None
    ).awaitTermination()
    return decoding.read(spark, root).select(
        "message_id", "topic", "status", "key_text", "schema_version", "scraped_at"
    )


def stream_upsert_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all game messages into a copy of the stored games and return the result."""
    store = Store(spark, new_work_folder(spark, "games"))
    existing_games = Archive(spark, data_dir).read(FACT_GAME)
    games.start(
        _replay_deliveries(spark, data_dir),
        store,
        existing_games,
        interval_seconds=None,
    ).awaitTermination()
    return games.read(store)


def stream_live_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the division standings published after the last team message."""
    store = Store(spark, new_work_folder(spark, "standings"))
    deliveries = _replay_deliveries(spark, data_dir)
    teams = Archive(spark, data_dir).read(DIM_TEAM)
    standings.start(deliveries, store, teams, interval_seconds=None).awaitTermination()
    return standings.read(store)


def stream_delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages that took over 90 seconds to reach the broker, per topic and hour."""
    store = Store(spark, new_work_folder(spark, "lag"))
    lag.start(
        _replay_deliveries(spark, data_dir), store, interval_seconds=None
    ).awaitTermination()
    return lag.read(store)


def stream_profile_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rostered player's profile status: missing, stale or fresh."""
    store = Store(spark, new_work_folder(spark, "backlog"))
    backlog.start(
        _replay_deliveries(spark, data_dir), store, interval_seconds=None
    ).awaitTermination()
    return backlog.read(store)
