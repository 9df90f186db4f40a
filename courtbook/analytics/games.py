"""Team analytics from game results. Games reference teams by display name, not by key."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    greatest,
    least,
    max_by,
    min_by,
    repeat,
    sort_array,
    struct,
    when,
)

from courtbook.functions.arrays import explode_values
from courtbook.functions.text import blank_to_null, comparable_name
from courtbook.operators.fixed_point import solve_damped_averages
from courtbook.operators.joins import join_summary
from courtbook.operators.ordered import OrderedGroups
from courtbook.sources.workspace import materialize

TEAM_NAME_KEY = ["gender", "season", "team_name"]

RECENT_FORM_GAMES = 5
AVERAGE_RATING = 100
OPPONENT_WEIGHT = 0.8
RATING_TOLERANCE = 5e-7

_TEAM_NAME_COLUMNS = ("winner_team_key", "loser_team_key")


def filter_valid_games(games: DataFrame) -> DataFrame:
    """Keep games whose two team names are non-null and distinct."""
    return games.filter(col("winner_team_key") != col("loser_team_key"))


def _winning_margin() -> Column:
    return col("winner_score").cast("bigint") - col("loser_score")


def to_matchups(games: DataFrame) -> DataFrame:
    """Add `team_a` (the name that sorts first), `team_b`, `a_won` and `a_margin` to valid games."""
    a_won = col("winner_team_key") < col("loser_team_key")
    return filter_valid_games(games).withColumns(
        {
            "team_a": least(*_TEAM_NAME_COLUMNS),
            "team_b": greatest(*_TEAM_NAME_COLUMNS),
            "a_won": a_won,
            "a_margin": when(a_won, _winning_margin()).otherwise(-_winning_margin()),
        }
    )


def to_team_games(games: DataFrame) -> DataFrame:
    """Return one row per team per valid game, with `team_name`, `opponent`, `won` and `margin`.

    The recorded winner is authoritative, even if the scores disagree.
    """
    won = col("won")
    winner, loser = map(col, _TEAM_NAME_COLUMNS)
    team_games = filter_valid_games(games).withColumn(
        "won", explode_values([True, False])
    )
    return team_games.withColumns(
        {
            "team_name": when(won, winner).otherwise(loser),
            "opponent": when(won, loser).otherwise(winner),
            "margin": when(won, _winning_margin()).otherwise(-_winning_margin()),
        }
    )


def build_team_name_lookup(dim_team: DataFrame) -> DataFrame:
    """Map each `gender` and normalized display `name` to its team, or to null if ambiguous."""
    is_unique = count("*") == 1
    return dim_team.groupBy(
        "gender", comparable_name(col("display_name")).alias("name")
    ).agg(
        when(is_unique, "resolved").otherwise("ambiguous").alias("status"),
        when(is_unique, F.min("team_key")).alias("team_key"),
        when(is_unique, F.min("league")).alias("league"),
    )


def resolve_teams(games: DataFrame, dim_team: DataFrame) -> DataFrame:
    """Match both sides of every game to a team by display name, ignoring case and spacing.

    `status` is "resolved", "ambiguous" if teams share the name, "unknown", or "missing".
    """
    name_cols = [col(f"{side}_team_key").alias(side) for side in ("winner", "loser")]
    unmatched_status = when(col("name").isNull(), "missing").otherwise("unknown")
    team_games = games.unpivot(["game_id", "gender"], name_cols, "side", "team_name")
    team_games = team_games.withColumn(
        "name", blank_to_null(comparable_name(col("team_name")))
    )
    return (
        join_summary(
            team_games, build_team_name_lookup(dim_team), ["gender", "name"], "left"
        )
        .withColumn("status", coalesce("status", unmatched_status))
        .select("game_id", "side", "team_name", "status", "team_key", "league")
    )


def compute_head_to_head_records(games: DataFrame) -> DataFrame:
    """Compute the all-time record for every pair of teams that have played each other."""
    return (
        to_matchups(games)
        .groupBy("gender", "team_a", "team_b")
        .agg(
            count("*").alias("n_games"),
            count_if("a_won").alias("a_wins"),
            count_if(~col("a_won")).alias("b_wins"),
            F.sum("a_margin").alias("a_margin"),
            F.max("game_date").alias("last_date"),
            max_by("winner_team_key", struct("game_date", "game_id")).alias(
                "last_winner"
            ),
        )
    )


def compute_streaks(games: DataFrame) -> DataFrame:
    """Compute the longest streaks, current streak and last five results per team and season.

    Games without a date are excluded.
    """
    dated_games = to_team_games(games.filter(col("game_date").isNotNull()))
    results = dated_games.select(*TEAM_NAME_KEY, "game_date", "game_id", "won")
    won = col("won")
    games_ago = col("games_ago")
    length = col("length")
    numbered = (
        OrderedGroups.of(results, TEAM_NAME_KEY, [desc("game_date"), desc("game_id")])
        .with_row_number("games_ago")
        .with_running_count("wins_since", won)
        .rows
    )
    # Gaps and islands: games in one streak are followed by the same number of opposite results.
    streak_id = when(won, games_ago - col("wins_since")).otherwise(col("wins_since"))
    streaks = numbered.groupBy(*TEAM_NAME_KEY, won, streak_id).agg(
        count("*").cast("int").alias("length"), F.min(games_ago).alias("games_ago")
    )

    def max_streak_length(condition: Column) -> Column:
        return F.max(when(condition, length).otherwise(0))

    result_codes = repeat(
        when(won, "W").otherwise("L"), least(length, RECENT_FORM_GAMES + 1 - games_ago)
    )
    recent_streak = when(
        games_ago <= RECENT_FORM_GAMES, struct(games_ago, result_codes.alias("letters"))
    )
    recent_form = array_join(
        sort_array(collect_list(recent_streak), asc=False)["letters"], ""
    )
    return streaks.groupBy(*TEAM_NAME_KEY).agg(
        F.sum(length).alias("n_games"),
        max_streak_length(won).alias("longest_wins"),
        max_streak_length(~won).alias("longest_losses"),
        min_by(when(won, length).otherwise(-length), games_ago).alias("current_streak"),
        recent_form.alias("last_five"),
    )


def compute_strength_ratings(
    games: DataFrame, tolerance: float = RATING_TOLERANCE
) -> DataFrame:
    """Compute each team's mean margin and opponent-adjusted rating per season.

    A team's strength is its mean margin plus `OPPONENT_WEIGHT` times the mean strength of its
    opponents, weighted by games played. Interleague games make ratings comparable across leagues.
    """
    opponent_totals = materialize(
        to_team_games(games)
        .filter(col("margin").isNotNull())
        .groupBy(*TEAM_NAME_KEY, "opponent")
        .agg(count("*").alias("weight"), F.sum("margin").alias("amount")),
        "meetings",
    )
    teams = opponent_totals.groupBy(*TEAM_NAME_KEY).agg(
        F.sum("weight").alias("n_games"),
        (F.sum("amount") / F.sum("weight")).alias("mean_margin"),
    )
    edges = opponent_totals.withColumnsRenamed(
        {"team_name": "node", "opponent": "neighbour"}
    )
    strengths = solve_damped_averages(
        edges, ["gender", "season"], OPPONENT_WEIGHT, tolerance
    )
    return teams.join(
        strengths.withColumnRenamed("node", "team_name"), TEAM_NAME_KEY
    ).select(*teams.columns, (AVERAGE_RATING + col("value")).alias("rating"))
