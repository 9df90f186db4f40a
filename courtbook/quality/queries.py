"""Entry points that run each data quality check on a data directory and return its findings."""

from pyspark.sql import DataFrame, SparkSession

from courtbook.curate.snapshots import LatestMessageReader, make_latest_message_reader
from courtbook.quality import audits, preflight
from courtbook.schemas.tables import (
    DIM_TEAM,
    FACT_PLAYER_STATS,
    FACT_ROSTER,
    TOPIC_MESSAGES,
)
from courtbook.sources.archive import Archive
from courtbook.sources.warehouse import open_tables


def _read_latest_messages(archive: Archive) -> LatestMessageReader:
    return make_latest_message_reader(archive.read(TOPIC_MESSAGES))


def check_column_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return curated values that violate the warehouse's column constraints."""
    return preflight.find_column_violations(
        _read_latest_messages(Archive(spark, data_dir))
    )


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return primary keys that are duplicated within a curated snapshot."""
    return preflight.find_duplicate_keys(
        _read_latest_messages(Archive(spark, data_dir))
    )


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return curated team records whose season or team is missing from the dimension tables."""
    archive = Archive(spark, data_dir)
    return preflight.find_foreign_key_violations(archive.read(TOPIC_MESSAGES), archive)


def stale_roster_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored roster rows for players no longer on their team's latest roster."""
    archive = Archive(spark, data_dir)
    return audits.find_departed_players(
        archive.read(FACT_ROSTER), _read_latest_messages(archive)
    )


def audit_stat_arithmetic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return arithmetic inconsistencies in the stored stat lines."""
    return audits.find_inconsistent_stat_lines(
        open_tables(spark, data_dir).read(FACT_PLAYER_STATS)
    )


def reconcile_records_with_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare reported team records with win and loss counts from the stored games."""
    return audits.records_against_games(open_tables(spark, data_dir))


def reconcile_team_and_profile_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare players' points on team pages with those on their profiles."""
    return audits.reconcile_team_and_profile_points(
        _read_latest_messages(Archive(spark, data_dir))
    )


def reconcile_schedules_with_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare results on team pages with those on the league's game page."""
    archive = Archive(spark, data_dir)
    return audits.schedules_against_games(
        _read_latest_messages(archive), archive.read(DIM_TEAM)
    )
