"""Entry points that run each report for all leagues against the warehouse in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from courtbook.reports import answers, boards
from courtbook.sources.warehouse import open_tables

FEEDER_SCHOOLS_SQL = """
    SELECT t.league, r.gender, r.high_school,
           count(DISTINCT r.person_key) AS n_players,
           count(DISTINCT r.team_key) AS n_teams,
           min(r.season) AS first_season,
           max(r.season) AS last_season
    FROM fact_roster r
    JOIN dim_team t ON t.team_key = r.team_key AND t.gender = r.gender
    WHERE r.high_school <> ''
    GROUP BY t.league, r.gender, r.high_school
    HAVING count(DISTINCT r.person_key) >= :min_players
"""


def list_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all seasons, newest first."""
    return answers.seasons(open_tables(spark, data_dir))


def list_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the teams for every league and gender, ordered by division and name."""
    return answers.teams(open_tables(spark, data_dir))


def standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standings for every league, gender and season."""
    return answers.standings(open_tables(spark, data_dir))


def team_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every active team with its coach and records in the current season."""
    return answers.team(open_tables(spark, data_dir))


def team_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the roster for every team and season in jersey order, with display labels."""
    return boards.with_roster_labels(
        answers.roster(open_tables(spark, data_dir), season=None)
    )


def player_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every player with all their stat lines nested, newest season first."""
    return answers.player(open_tables(spark, data_dir))


def stat_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 players per league, gender and season for each of the ten statistics."""
    return answers.leaders(open_tables(spark, data_dir), stat=None)


def recent_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 200 most recent games per gender and season, with a score label."""
    return boards.with_score_label(answers.games(open_tables(spark, data_dir)))


def standings_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return display-ready standings, one row per division."""
    return boards.build_division_standings(open_tables(spark, data_dir))


def leaders_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the display-ready top 25 per league, gender and season for seven statistics."""
    return boards.rank_leaders(open_tables(spark, data_dir))


def player_regular_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every player's display-ready regular-season stat lines, newest first."""
    return boards.build_regular_season_tables(open_tables(spark, data_dir))
