"""Snapshots of team message data not stored in the warehouse: stat lines and schedules."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode,
    lit,
    map_from_arrays,
    posexplode,
    size,
    when,
)

from courtbook.analytics.games import build_team_name_lookup
from courtbook.functions.dates import parse_game_date
from courtbook.functions.text import blank_to_null, comparable_name
from courtbook.league import TEAM_SEASON_KEY
from courtbook.messages.decode import explode_entries, with_fields
from courtbook.operators.execution import with_column_once
from courtbook.operators.joins import join_summary
from courtbook.schemas.messages import STAT_FIELDS, TEAM_MESSAGE

_SCOPES = ("overall", "league")
_OUTCOME_FIELDS = ("result", "team_score", "opponent_score", "score_raw", "comment")


def stat_lines(latest_team_messages: DataFrame) -> DataFrame:
    """Flatten both stat tables, the only source of offensive and defensive rebounds.

    Each line is matched by player name to the same page's roster, and gets a `person_key` only if
    exactly one key matches. Matching happens within each message, so there is no shuffle.
    """
    stat_arrays = [f"season_stats_{scope}" for scope in _SCOPES]
    teams = with_fields(
        latest_team_messages,
        TEAM_MESSAGE,
        ["roster.full_name", "roster.person_key", *stat_arrays],
    )
    players = array_distinct(
        F.filter("roster", lambda entry: entry["person_key"] != "")
    )
    by_scope = explode(map_from_arrays(lit(list(_SCOPES)), array(*stat_arrays)))
    team_stats = with_column_once(teams, "players", players).select(
        "*", by_scope.alias("scope", "lines")
    )
    name_matches = F.filter(
        "players", lambda entry: entry["full_name"] == col("line.player_name")
    )
    person_key = when(size(name_matches) == 1, name_matches[0]["person_key"]).alias(
        "person_key"
    )
    stat_columns = [f"line.{name}" for name in STAT_FIELDS]
    return (
        team_stats.select("*", posexplode("lines").alias("line_idx", "line"))
        .filter(col("line").isNotNull())
        .select(
            *TEAM_SEASON_KEY,
            "scope",
            "line_idx",
            "line.player_name",
            person_key,
            *stat_columns,
        )
    )


def build_schedules(latest_team_messages: DataFrame, dim_team: DataFrame) -> DataFrame:
    """Return every scheduled game, played or not, with its date and opponent key if unambiguous."""
    fields = ["section", "date_raw", "location", "opponent_raw", *_OUTCOME_FIELDS]
    entries = explode_entries(latest_team_messages, TEAM_MESSAGE, "schedule", fields)
    entries = entries.withColumn(
        "name", blank_to_null(comparable_name(col("opponent_raw")))
    )
    opponents = build_team_name_lookup(dim_team).withColumnRenamed(
        "team_key", "opponent_key"
    )
    return join_summary(entries, opponents, ["gender", "name"], "left").select(
        *TEAM_SEASON_KEY,
        col("entry_no").alias("entry_idx"),
        "section",
        "date_raw",
        parse_game_date(col("date_raw")).alias("game_date"),
        "location",
        "opponent_raw",
        "opponent_key",
        *_OUTCOME_FIELDS,
    )
