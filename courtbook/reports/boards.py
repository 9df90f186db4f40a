"""Query results grouped, ranked and formatted as text for dashboards."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, struct

from courtbook.functions.display import (
    format_height,
    format_pair,
    format_stat,
    format_or_dash,
    player_label,
)
from courtbook.league import PLAYER_KEY, PLAYER_SEASON_KEY
from courtbook.operators.ordered import ROW_NO, collect_in_order, number_rows
from courtbook.reports import answers
from courtbook.reports.answers import LEAGUE_SEASON
from courtbook.schemas.tables import DIM_PLAYER
from courtbook.sources.archive import Tables

# The statistics available on the leaderboard, and how many players it shows.
BOARD_STATS = (
    "points_pg",
    "rebounds_pg",
    "assists",
    "fg_pct",
    "three_pct",
    "steals",
    "blocks",
)
BOARD_SIZE = 25


def build_division_standings(tables: Tables, **filters: str | None) -> DataFrame:
    """Return one row per league, season and division, with `teams` in standings order."""
    group_keys = [*LEAGUE_SEASON, "division_label"]
    records = answers.get_league_records(tables, **filters)
    records = records.withColumn("division_label", format_or_dash(col("division")))
    team_struct = struct(
        "team_key",
        "display_name",
        format_pair(col("conf_wins"), col("conf_losses")).alias("conf_record"),
        format_stat(col("conf_pct"), 3).alias("pct"),
        format_pair(col("overall_wins"), col("overall_losses")).alias("overall_record"),
        format_or_dash(col("conf_points_for")).alias("points_for"),
        format_or_dash(col("conf_points_against")).alias("points_against"),
    )
    teams = collect_in_order(team_struct, *answers.standings_sort_order())
    return records.groupBy(*group_keys).agg(teams.alias("teams"))


def rank_leaders(tables: Tables, **filters: str | None) -> DataFrame:
    """Return the top `BOARD_SIZE` players per league and season for each of `BOARD_STATS`."""
    return answers.leaders(
        tables, **filters, stat=BOARD_STATS, limit=BOARD_SIZE
    ).select(
        *LEAGUE_SEASON,
        "stat",
        ROW_NO,
        "person_key",
        player_label(col("full_name"), col("person_key")).alias("player_label"),
        "team_key",
        format_stat(col("stat_value"), 2).alias("value_text"),
        format_or_dash(col("games_played")).alias("gp_text"),
        format_stat(col("points_pg")).alias("ppg_text"),
        format_stat(col("rebounds_pg")).alias("rpg_text"),
    )


def build_regular_season_tables(
    tables: Tables, gender: str | None = None, person_key: str | None = None
) -> DataFrame:
    """Build the regular-season table for each known player's page, newest season first."""
    stat_lines = answers.filter_by_values(
        answers.get_regular_season_lines(tables), gender=gender, person_key=person_key
    )
    numbered = number_rows(stat_lines, PLAYER_KEY, [desc("season")])
    return numbered.join(tables.read(DIM_PLAYER), PLAYER_KEY, "left_semi").select(
        *PLAYER_SEASON_KEY,
        ROW_NO,
        format_or_dash(col("team_key")).alias("team_text"),
        format_or_dash(col("games_played")).alias("gp_text"),
        format_stat(col("minutes_per_game")).alias("mpg_text"),
        format_stat(col("points_pg")).alias("ppg_text"),
        format_stat(col("rebounds_pg")).alias("rpg_text"),
        format_or_dash(col("assists")).alias("assists_text"),
        format_stat(col("fg_pct")).alias("fg_text"),
        format_stat(col("three_pct")).alias("three_text"),
        format_stat(col("ft_pct")).alias("ft_text"),
    )


def with_roster_labels(roster: DataFrame) -> DataFrame:
    """Add the player name and height labels shown on a team's page."""
    return roster.withColumns(
        {
            "player_label": player_label(col("full_name"), col("person_key")),
            "height_label": format_height(col("height_inches")),
        }
    )


def with_score_label(games: DataFrame) -> DataFrame:
    """Add each game's score as one label, such as "80-71"."""
    return games.withColumn(
        "score_label", format_pair(col("winner_score"), col("loser_score"))
    )
