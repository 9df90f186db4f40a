"""Entry points that run each analytics query against a directory of warehouse tables."""

from pyspark.sql import DataFrame, SparkSession

from courtbook.analytics import duplicates, games, players, styles
from courtbook.messages.decode import newest_messages
from courtbook.reports.answers import get_regular_season_lines
from courtbook.schemas.messages import PROFILE_MESSAGE
from courtbook.schemas.tables import (
    DIM_PLAYER,
    DIM_TEAM,
    FACT_GAME,
    FACT_PLAYER_STATS,
    FACT_ROSTER,
    TOPIC_MESSAGES,
)
from courtbook.sources.archive import Archive
from courtbook.sources.warehouse import open_tables


def resolve_game_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the team names in each game to team keys, so that games can be joined to teams."""
    tables = open_tables(spark, data_dir)
    return games.resolve_teams(tables.read(FACT_GAME), tables.read(DIM_TEAM))


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the all-time record for every pair of teams that have played each other."""
    return games.compute_head_to_head_records(
        open_tables(spark, data_dir).read(FACT_GAME)
    )


def win_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's longest and current streaks and recent form per season."""
    return games.compute_streaks(open_tables(spark, data_dir).read(FACT_GAME))


def team_strength_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate teams by scoring margin, adjusted for opponent strength."""
    return games.compute_strength_ratings(open_tables(spark, data_dir).read(FACT_GAME))


def career_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return career totals and rates per player and stat type, including assists per game."""
    return players.aggregate_career_stats(
        open_tables(spark, data_dir).read(FACT_PLAYER_STATS)
    )


def player_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transfer with the player's prior team, which the site does not publish."""
    tables = open_tables(spark, data_dir)
    return players.find_transfers(tables.read(FACT_ROSTER), tables.read(DIM_TEAM))


def fill_teams_from_careers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the team from each player's profile for seasons stored without one."""
    archive = Archive(spark, data_dir)
    profiles = newest_messages(archive.read(TOPIC_MESSAGES), PROFILE_MESSAGE)
    return players.infer_teams_from_careers(archive.read(FACT_PLAYER_STATS), profiles)


def teammate_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group players into connected components of the teammate graph."""
    return players.find_teammate_networks(
        open_tables(spark, data_dir).read(FACT_ROSTER)
    )


def approx_stat_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate percentiles of the main statistics per gender and season."""
    return players.compute_stat_percentiles(
        get_regular_season_lines(open_tables(spark, data_dir))
    )


def similar_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each player season, return the five most similar seasons of other players."""
    return styles.find_similar_seasons(
        get_regular_season_lines(open_tables(spark, data_dir))
    )


def match_duplicate_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each duplicate player key to the same person's earlier key and shared career key."""
    tables = open_tables(spark, data_dir)
    return duplicates.link_careers(tables.read(DIM_PLAYER), tables.read(FACT_ROSTER))
