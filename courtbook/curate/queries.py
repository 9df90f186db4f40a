"""Queries that run individual curation and load steps over a data directory.

The input is never modified. Results are written to a new work directory, then read back.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from courtbook.curate import dimensions, team_pages
from courtbook.curate.snapshots import attach_team, build_snapshot_from_messages
from courtbook.league import CURRENT_SEASON, PLAYER_SEASON_KEY
from courtbook.messages.decode import newest_messages
from courtbook.operators.constraints import violates_any, build_column_checks
from courtbook.schemas.messages import TEAM_MESSAGE
from courtbook.schemas.tables import (
    DIM_PLAYER,
    DIM_SEASON,
    DIM_TEAM,
    FACT_GAME,
    FACT_PLAYER_STATS,
    FACT_ROSTER,
    FACT_TEAM_SEASON,
    TOPIC_MESSAGES,
    TableSpec,
)
from courtbook.sources.archive import Archive
from courtbook.sources.database import Database
from courtbook.sources.store import Store
from courtbook.sources.warehouse import Warehouse, open_tables
from courtbook.sources.workspace import new_work_folder

# Archive loads use a fixed timestamp so that their results are deterministic.
REPLAY_LOAD_TIME = datetime(2026, 3, 8, 6, tzinfo=UTC)


def _write_curated_table(name: str, snapshot: DataFrame) -> DataFrame:
    spark = snapshot.sparkSession
    return Store(spark, new_work_folder(spark, "curated")).replace(name, snapshot)


def _build_and_write_snapshot(archive: Archive, spec: TableSpec) -> DataFrame:
    return _write_curated_table(
        spec.name, build_snapshot_from_messages(spec, archive.read(TOPIC_MESSAGES))
    )


def curate_team_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate the coach, league and win-loss records from the latest message per team and season."""
    return _build_and_write_snapshot(Archive(spark, data_dir), FACT_TEAM_SEASON)


def curate_rosters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate the latest roster per team and season, dropping entries without a `person_key`."""
    return _build_and_write_snapshot(Archive(spark, data_dir), FACT_ROSTER)


def curate_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate the name and biography from each player's latest profile."""
    return _build_and_write_snapshot(Archive(spark, data_dir), DIM_PLAYER)


def curate_player_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate the stat lines from each player's latest profile, joined to that season's team."""
    return _build_and_write_snapshot(Archive(spark, data_dir), FACT_PLAYER_STATS)


def curate_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate the latest version of each game that has an id, and parse its date."""
    return _build_and_write_snapshot(Archive(spark, data_dir), FACT_GAME)


def curate_team_stat_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate the stat lines from each team's latest page, matched to rostered players."""
    teams = newest_messages(Archive(spark, data_dir).read(TOPIC_MESSAGES), TEAM_MESSAGE)
    return _write_curated_table("team_stat_lines", team_pages.stat_lines(teams))


def curate_team_schedules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate the schedule from each team's latest page, with parsed dates and opponent keys."""
    archive = Archive(spark, data_dir)
    teams = newest_messages(archive.read(TOPIC_MESSAGES), TEAM_MESSAGE)
    return _write_curated_table(
        "team_schedules", team_pages.build_schedules(teams, archive.read(DIM_TEAM))
    )


def attach_team_to_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each stored stat line to every team that rostered the player that season."""
    tables = open_tables(spark, data_dir)
    stats = tables.read(FACT_PLAYER_STATS).withColumnRenamed(
        "team_key", "stored_team_key"
    )
    rosters = tables.read(FACT_ROSTER).withColumnRenamed("team_key", "roster_team_key")
    return attach_team(stats, rosters).select(
        *PLAYER_SEASON_KEY,
        "stat_type",
        "roster_team_key",
        "stored_team_key",
        "games_played",
        "points"
    )


def register_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the season dimension after adding the current season and those in team messages."""
    archive = Archive(spark, data_dir)
    warehouse = Warehouse.copy_of(
        archive, new_work_folder(spark, "warehouse"), [DIM_SEASON]
    )
    dimensions.register_seasons(warehouse, archive.read(TOPIC_MESSAGES))
    return warehouse.read_with_actions(DIM_SEASON)


def database_table_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a database table with current-season games, append the rest and read it back."""
    games = open_tables(spark, data_dir).read(FACT_GAME)
    table = "replay_fact_game"
    database = Database.for_trial(spark)
    is_current = col("season") == CURRENT_SEASON
    database.write(games.filter(is_current), table, "overwrite", FACT_GAME.key)
    database.write(games.filter(~is_current), table, "append", FACT_GAME.key)
    return database.read_table(table, "game_id")


def database_staged_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert valid profiles into a database copy of the player dimension and read it back."""
    archive = Archive(spark, data_dir)
    table = "replay_dim_player"
    database = Database.for_trial(spark)
    database.create_keyed(archive.read(DIM_PLAYER), table, DIM_PLAYER.key)
    players = _build_and_write_snapshot(archive, DIM_PLAYER)
    valid_players = players.filter(
        ~violates_any(build_column_checks(players, DIM_PLAYER))
    )
    database.upsert(valid_players, table, DIM_PLAYER.key)
    return database.read_table(table, "person_key")
