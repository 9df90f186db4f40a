"""Queries over the message log in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from courtbook.messages import history, monitor
from courtbook.messages.decode import get_latest_deliveries
from courtbook.schemas.tables import TOPIC_MESSAGES
from courtbook.sources.archive import Archive
from courtbook.sources.store import Store
from courtbook.sources.workspace import new_work_folder


def _read_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return Archive(spark, data_dir).read(TOPIC_MESSAGES)


def latest_message_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest complete message per natural key, despite late or duplicate deliveries."""
    return get_latest_deliveries(_read_deliveries(spark, data_dir))


def message_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deliveries, messages and keys per topic and kind to expose duplicates and bad data."""
    return monitor.count_messages(_read_deliveries(spark, data_dir))


def roster_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the roster size of each team message, to help detect badly parsed pages."""
    return monitor.measure_rosters(_read_deliveries(spark, data_dir))


def approx_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct keys per topic, by day and overall, from materialized daily sketches."""
    sketches = monitor.build_daily_key_sketches(_read_deliveries(spark, data_dir))
    saved_sketches = Store(spark, new_work_folder(spark, "sketches")).replace(
        "daily_keys", sketches
    )
    return monitor.estimate_distinct_keys(saved_sketches)


def hot_message_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the broker's hot keys, such as the placeholder ID of unplayed games."""
    return monitor.find_hot_keys(_read_deliveries(spark, data_dir))


def team_record_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's coach and record with validity intervals, for point-in-time standings."""
    return history.build_record_history(_read_deliveries(spark, data_dir))


def roster_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find players added, dropped or renumbered between consecutive roster scrapes."""
    return history.detect_roster_changes(_read_deliveries(spark, data_dir))


def game_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find games whose published result changed."""
    return history.find_corrected_games(_read_deliveries(spark, data_dir))


def games_without_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find games that the load drops because the source site never assigned them an ID."""
    return history.find_games_without_id(_read_deliveries(spark, data_dir))
