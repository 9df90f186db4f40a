"""Data quality audits. Loads copy the site's numbers unchanged and never delete rows."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count_if,
    inline,
    isnotnull,
    lit,
    size,
    struct,
    try_divide,
    when,
)

from courtbook.analytics.games import to_team_games
from courtbook.curate.snapshots import LatestMessageReader, build_snapshot
from courtbook.functions.dates import parse_game_date
from courtbook.functions.text import comparable_name
from courtbook.league import PLAYER_SEASON_KEY, TEAM_KEY, TEAM_SEASON_KEY
from courtbook.messages.decode import explode_entries, with_fields
from courtbook.operators.joins import join_summary
from courtbook.schemas.messages import PROFILE_MESSAGE, TEAM_MESSAGE
from courtbook.schemas.tables import (
    DIM_TEAM,
    FACT_GAME,
    FACT_PLAYER_STATS,
    FACT_ROSTER,
    FACT_TEAM_SEASON,
    FIRST_LOAD,
)
from courtbook.sources.archive import Tables
from courtbook.sources.workspace import materialize

# Maps each count column to the column it cannot exceed.
_UPPER_BOUNDS = {
    "fg_made": "fg_attempted",
    "three_made": "three_attempted",
    "ft_made": "ft_attempted",
    "games_started": "games_played",
}
_POINTS_PG_TOLERANCE = Decimal("0.1")


def find_inconsistent_stat_lines(stat_lines: DataFrame) -> DataFrame:
    """Return one row per reported value that is inconsistent with the rest of its stat line."""

    def build_check(column: str, expected: Column, is_violated: Column) -> Column:
        return when(
            is_violated,
            struct(
                lit(column).alias("rule"),
                col(column).cast("double").alias("stated"),
                expected.cast("double").alias("expected"),
            ),
        )

    points = col("points")
    games = col("games_played")
    expected_points = (
        2 * col("fg_made").cast("bigint") + col("three_made") + col("ft_made")
    )
    ppg_mismatch = F.abs(col("points_pg") * games - points) > games * lit(
        _POINTS_PG_TOLERANCE
    )
    checks = [
        *[
            build_check(column, col(upper_bound), col(column) > col(upper_bound))
            for column, upper_bound in _UPPER_BOUNDS.items()
        ],
        build_check("points", expected_points, points != expected_points),
        build_check("points_pg", try_divide(points, games), (games > 0) & ppg_mismatch),
    ]
    return stat_lines.select(
        *FACT_PLAYER_STATS.key, inline(array_compact(array(*checks)))
    )


def find_departed_players(
    fact_roster: DataFrame, read_latest: LatestMessageReader
) -> DataFrame:
    """Return stored roster rows missing from the latest message for their team and season."""
    rosters = with_fields(
        read_latest(TEAM_MESSAGE), TEAM_MESSAGE, ["roster.person_key"]
    )
    reason = when(size("roster") > 0, "not_listed").otherwise("empty_roster")
    scrapes = rosters.select(
        *TEAM_SEASON_KEY, reason.alias("reason"), col("scraped_at").alias("checked_at")
    )
    current_players = rosters.select(*TEAM_SEASON_KEY, inline("roster"))
    departed_players = fact_roster.join(
        current_players, list(FACT_ROSTER.key), "left_anti"
    )
    return (
        join_summary(departed_players, scrapes, TEAM_SEASON_KEY)
        .withColumnRenamed(FIRST_LOAD, "first_loaded_at")
        .select(
            *FACT_ROSTER.key, "reason", "jersey_number", "first_loaded_at", "checked_at"
        )
    )


def records_against_games(tables: Tables) -> DataFrame:
    """Reconcile each team's reported overall record with stored games, joined on display name."""
    team_games = tables.read(FACT_GAME).unpivot(
        ["gender", "season"],
        ["winner_team_key", "loser_team_key"],
        "side",
        "display_name",
    )
    is_winner = col("side") == "winner_team_key"
    game_counts = team_games.groupBy("gender", "season", "display_name").agg(
        count_if(is_winner).alias("game_wins"),
        count_if(~is_winner).alias("game_losses"),
    )
    team_names = tables.read(DIM_TEAM).select(*TEAM_KEY, "display_name")
    records = tables.read(FACT_TEAM_SEASON).join(team_names, TEAM_KEY)
    joined = (
        join_summary(records, game_counts, ["gender", "season", "display_name"], "left")
        .fillna(0, ["game_wins", "game_losses"])
        .withColumnsRenamed(
            {"overall_wins": "stated_wins", "overall_losses": "stated_losses"}
        )
        .select(
            *TEAM_SEASON_KEY, "stated_wins", "stated_losses", "game_wins", "game_losses"
        )
    )
    wins_diff = col("game_wins") - col("stated_wins")
    losses_diff = col("game_losses") - col("stated_losses")
    return joined.withColumn(
        "status",
        when(wins_diff.isNull() | losses_diff.isNull(), "no_record")
        .when((wins_diff == 0) & (losses_diff == 0), "match")
        .when((wins_diff > 0) | (losses_diff > 0), "extra_games")
        .otherwise("missing_games"),
    )


def reconcile_team_and_profile_points(read_latest: LatestMessageReader) -> DataFrame:
    """Reconcile each rostered player's league points between the team page and their profile.

    Stat lines on the team page have only names, so the roster maps them to player keys.
    """
    paths = [
        "roster.person_key",
        "roster.full_name",
        "season_stats_league.player_name",
        "season_stats_league.points",
    ]
    teams = with_fields(read_latest(TEAM_MESSAGE), TEAM_MESSAGE, paths)
    roster_names = teams.select(*TEAM_SEASON_KEY, inline("roster")).distinct()
    points_by_name = (
        teams.select(*TEAM_SEASON_KEY, inline("season_stats_league"))
        .groupBy(*TEAM_SEASON_KEY, col("player_name").alias("full_name"))
        .agg(F.sum("points").alias("points"))
    )
    team_page_totals = (
        roster_names.filter(col("person_key") != "")
        .join(points_by_name, [*TEAM_SEASON_KEY, "full_name"], "left")
        .groupBy(*TEAM_SEASON_KEY, "person_key")
        .agg(F.sum("points").alias("team_points"))
    )
    stat_fields = ["season", "stat_type", "points"]
    profile_totals = (
        explode_entries(
            read_latest(PROFILE_MESSAGE), PROFILE_MESSAGE, "season_stats", stat_fields
        )
        .filter(col("stat_type") == "regular")
        .groupBy(*PLAYER_SEASON_KEY)
        .agg(F.sum("points").alias("profile_points"))
    )
    team_points = col("team_points")
    profile_points = col("profile_points")
    status = (
        when(team_points == profile_points, "match")
        .when(team_points != profile_points, "differs")
        .when(team_points.isNotNull(), "team_only")
        .when(profile_points.isNotNull(), "profile_only")
        .otherwise("neither")
    )
    return team_page_totals.join(profile_totals, PLAYER_SEASON_KEY, "left").select(
        *TEAM_SEASON_KEY,
        "person_key",
        team_points,
        profile_points,
        status.alias("status"),
    )


def schedules_against_games(
    read_latest: LatestMessageReader, dim_team: DataFrame
) -> DataFrame:
    """Reconcile each dated, scored game on a known team's schedule with the league's game page.

    Games are joined on gender, date and both team names. `status` is "match" if the game page has
    the same score, "differs" if it has the game only with other scores, and "unlisted" otherwise.
    """
    join_keys = ["gender", "game_date", "team_name", "opponent"]
    score_cols = ["team_score", "opponent_score"]
    names = {name: comparable_name(col(name)) for name in ("team_name", "opponent")}
    fields = ["date_raw", "opponent_raw", *score_cols]
    scheduled = (
        explode_entries(read_latest(TEAM_MESSAGE), TEAM_MESSAGE, "schedule", fields)
        .join(
            dim_team.select(*TEAM_KEY, col("display_name").alias("team_name")), TEAM_KEY
        )
        .withColumn("game_date", parse_game_date(col("date_raw")))
        .withColumn("opponent", col("opponent_raw"))
        .withColumns(names)
        .dropna(subset=["game_date", *score_cols])
    )

    def get_score(is_winner: Column) -> Column:
        return when(is_winner, col("winner_score")).otherwise(col("loser_score"))

    scores = {
        "team_score": get_score(col("won")),
        "opponent_score": get_score(~col("won")),
    }
    games = to_team_games(build_snapshot(FACT_GAME, read_latest)).withColumns(
        {**names, **scores}
    )
    results = materialize(
        games.groupBy(*join_keys, *score_cols).agg(F.min("game_id").alias("same")),
        "results",
    )
    matchups = results.groupBy(*join_keys).agg(F.min("same").alias("other"))
    joined = join_summary(
        scheduled.join(results, [*join_keys, *score_cols], "left"),
        matchups,
        join_keys,
        "left",
    )
    status = when(isnotnull("same"), "match").when(isnotnull("other"), "differs")
    return joined.select(
        *TEAM_SEASON_KEY,
        "game_date",
        "opponent_raw",
        *score_cols,
        coalesce("same", "other").alias("game_id"),
        status.otherwise("unlisted").alias("status"),
    )
