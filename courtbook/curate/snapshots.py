"""Build the five curated snapshots by flattening the latest message per key into table rows.

Values are copied from the messages as is. Nothing is trimmed, recomputed or validated here.
"""

from collections.abc import Callable
from functools import cache, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from courtbook.functions.dates import parse_game_date
from courtbook.league import PLAYER_KEY, PLAYER_SEASON_KEY
from courtbook.messages.decode import newest_messages, explode_entries, with_fields
from courtbook.schemas.messages import (
    GAME_MESSAGE,
    PROFILE_MESSAGE,
    TEAM_MESSAGE,
    MessageKind,
)
from courtbook.schemas.tables import (
    DIM_PLAYER,
    FACT_GAME,
    FACT_PLAYER_STATS,
    FACT_ROSTER,
    FACT_TEAM_SEASON,
    TableSpec,
)

# Given a message kind, returns the key fields and `payload` of the latest message per key.
LatestMessageReader = Callable[[MessageKind], DataFrame]

_RECORD_PREFIXES = {"conference": "conf", "overall": "overall"}
_RECORD_FIELDS = ("wins", "losses", "pct", "points_for", "points_against")
_GAME_FIELDS = (
    "date_raw",
    "location",
    "winner_display",
    "winner_score",
    "loser_display",
    "loser_score",
    "comment",
)


def with_team_record(team_messages: DataFrame) -> DataFrame:
    """Add league, division, coach and the `conf_` and `overall_` columns to team messages."""
    paths = {
        f"{prefix}_{name}": f"record.{scope}.{name}"
        for scope, prefix in _RECORD_PREFIXES.items()
        for name in _RECORD_FIELDS
    }
    fields = ["league", "division", "head_coach", *paths.values()]
    decoded = with_fields(team_messages, TEAM_MESSAGE, fields)
    return decoded.withColumns({name: col(path) for name, path in paths.items()}).drop(
        "record"
    )


def with_game_result(game_messages: DataFrame) -> DataFrame:
    """Add any missing game table columns to game messages."""
    fields = [
        name
        for name in ("gender", "season", *_GAME_FIELDS)
        if name not in game_messages.columns
    ]
    return with_fields(game_messages, GAME_MESSAGE, fields).withColumns(
        {
            "game_date": parse_game_date(col("date_raw")),
            "winner_team_key": col("winner_display"),
            "loser_team_key": col("loser_display"),
        }
    )


def attach_team(stat_lines: DataFrame, rosters: DataFrame) -> DataFrame:
    """Left join stat lines to rosters on player and season; a line may match several rows."""
    return stat_lines.join(rosters, PLAYER_SEASON_KEY, "left")


def _build_team_seasons(read_latest: LatestMessageReader) -> DataFrame:
    return with_team_record(read_latest(TEAM_MESSAGE))


def _build_rosters(read_latest: LatestMessageReader) -> DataFrame:
    excluded = (*TEAM_MESSAGE.key, "prior_team")
    fields = [
        name for name in FACT_ROSTER.snapshot_schema.names if name not in excluded
    ]
    return (
        explode_entries(read_latest(TEAM_MESSAGE), TEAM_MESSAGE, "roster", fields)
        .filter(col("person_key").isNotNull())
        .withColumn("prior_team", lit(None).cast("string"))
    )


def _build_players(read_latest: LatestMessageReader) -> DataFrame:
    profiles = with_fields(
        read_latest(PROFILE_MESSAGE), PROFILE_MESSAGE, ["full_name", "bio"]
    )
    return profiles.select(*PLAYER_KEY, "full_name", "bio.*")


def _build_player_stats(read_latest: LatestMessageReader) -> DataFrame:
    excluded = (*PLAYER_KEY, "team_key", "assists_pg")
    fields = [
        name for name in FACT_PLAYER_STATS.snapshot_schema.names if name not in excluded
    ]
    stat_lines = (
        explode_entries(
            read_latest(PROFILE_MESSAGE), PROFILE_MESSAGE, "season_stats", fields
        )
        .filter(col("season").isNotNull() & col("stat_type").isNotNull())
        .withColumn("assists_pg", lit(None).cast("double"))
    )
    # Keep one team per player and season so that a mid-season transfer cannot duplicate keys.
    player_teams = (
        explode_entries(
            read_latest(TEAM_MESSAGE), TEAM_MESSAGE, "roster", ["person_key"]
        )
        .groupBy(*PLAYER_SEASON_KEY)
        .agg(F.min("team_key").alias("team_key"))
    )
    return attach_team(stat_lines, player_teams)


def _build_games(read_latest: LatestMessageReader) -> DataFrame:
    return with_game_result(read_latest(GAME_MESSAGE))


_BUILDERS = {
    FACT_TEAM_SEASON: _build_team_seasons,
    FACT_ROSTER: _build_rosters,
    DIM_PLAYER: _build_players,
    FACT_PLAYER_STATS: _build_player_stats,
    FACT_GAME: _build_games,
}


def build_snapshot(spec: TableSpec, read_latest: LatestMessageReader) -> DataFrame:
    """Build a curated table's snapshot from messages already deduplicated to the latest per key."""
    return _BUILDERS[spec](read_latest).select(*spec.snapshot_schema.names)


def make_latest_message_reader(messages: DataFrame) -> LatestMessageReader:
    """Return a memoized reader of the latest messages in a DataFrame with `topic` and `payload`."""
    return cache(partial(newest_messages, messages))


def build_snapshot_from_messages(spec: TableSpec, messages: DataFrame) -> DataFrame:
    """Build a curated table's snapshot from any DataFrame with `topic` and `payload` columns."""
    return build_snapshot(spec, make_latest_message_reader(messages))
