"""Predict win probability with logistic regression on both teams' past results.

A team's features are its mean margin in the season, its mean margin in other seasons, and the share
of its games played at this game's location.
"""

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    exp,
    greatest,
    least,
    lit,
    struct,
    try_divide,
    when,
)

from courtbook.analytics.games import TEAM_NAME_KEY, to_team_games
from courtbook.models.registry import (
    build_feature_array,
    linear_score,
    publish,
    build_training_set,
)
from courtbook.operators.joins import join_summary
from courtbook.sources.store import Store
from courtbook.sources.workspace import materialize

DEFAULT_CUTOFF = date(2026, 1, 1)

# Margins are capped at this value: a blowout is no more informative than a clear win.
DEFAULT_MAX_MARGIN = 35

# Shrink means toward 0 as if the team had played this many extra games with a zero margin.
_PRIOR_GAMES = 3

_N_FEATURES = 3
_SCOPES = {
    "in_season": TEAM_NAME_KEY,
    "ever": ["gender", "team_name"],
    "at_venue": ["gender", "team_name", "location"],
}


def _build_team_games(games: DataFrame, cutoff: date, max_margin: int) -> DataFrame:
    """Return one row per team and dated game, with measures that are 0 from `cutoff` onward.

    `lead` is the margin, signed to match the stored winner. Games without scores get a margin of 1.
    """
    won = col("won")
    is_known = col("game_date") < lit(cutoff)
    margin = least(coalesce(F.abs("margin"), lit(1)), lit(max_margin))
    measures = {
        "n": lit(1),
        "wins": won.cast("int"),
        "lead": when(won, margin).otherwise(-margin),
    }
    return to_team_games(games.filter(col("game_date").isNotNull())).withColumns(
        {
            "is_known": is_known,
            **{name: when(is_known, measures[name]).otherwise(0) for name in measures},
        }
    )


def with_features(
    games: DataFrame, cutoff: date, max_margin: int = DEFAULT_MAX_MARGIN
) -> DataFrame:
    """Build `features` and a `baseline` for each dated game, using only games before `cutoff`.

    `team_a` is the name that sorts first, and each feature is its value minus that of `team_b`.
    Games before the cutoff are excluded from their own features to prevent target leakage, which
    would make the model overconfident on future games.
    """
    team_games = _build_team_games(games, cutoff, max_margin)
    sums = [F.sum(name).alias(name) for name in ("n", "wins", "lead")]
    venue_totals = materialize(
        team_games.groupBy(*TEAM_NAME_KEY, "location").agg(*sums), "venues"
    )
    for scope, keys in _SCOPES.items():
        scope_totals = venue_totals.groupBy(*keys).agg(struct(*sums).alias(scope))
        team_games = join_summary(team_games, scope_totals, keys, "left")

    is_team_a = col("team_name") < col("opponent")
    this_game = struct("lead", "n")
    in_season = col("in_season")
    all_time = col("ever")

    def mean_margin(totals: Column, excluded: Column) -> Column:
        return (totals["lead"] - excluded["lead"]) / (
            totals["n"] - excluded["n"] + _PRIOR_GAMES
        )

    def team_diff(team_value: Column) -> Column:
        return F.sum(when(is_team_a, team_value).otherwise(-team_value))

    venue_share = (col("at_venue.n") - this_game["n"]) / (all_time["n"] + _PRIOR_GAMES)
    features = [
        mean_margin(in_season, this_game),
        mean_margin(all_time, in_season),
        venue_share,
    ]
    win_rate = coalesce(try_divide(in_season["wins"], in_season["n"]), lit(0.5))
    names = col("team_name"), col("opponent")
    teams = [least(*names).alias("team_a"), greatest(*names).alias("team_b")]
    return team_games.groupBy("game_id", "gender", *teams, "is_known").agg(
        bool_or(is_team_a & col("won")).alias("a_won"),
        build_feature_array([team_diff(feature) for feature in features]),
        ((1 + team_diff(win_rate)) / 2).alias("baseline"),
    )


def fit(matchups: DataFrame) -> LogisticRegressionModel:
    """Fit on games before the cutoff, with no intercept because name order gives no advantage."""
    train_df = build_training_set(
        matchups.filter("is_known"), col("a_won"), _N_FEATURES, n_labels=2
    )
    return LogisticRegression(fitIntercept=False, regParam=0.01, tol=1e-4).fit(train_df)


def score(model: LogisticRegressionModel, matchups: DataFrame) -> DataFrame:
    """Predict `p_a_wins` for games on or after the cutoff."""
    win_prob = 1 / (1 + exp(-linear_score(model.coefficients, model.intercept)))
    return matchups.filter(~col("is_known")).select(
        "game_id",
        "gender",
        "team_a",
        "team_b",
        "a_won",
        win_prob.alias("p_a_wins"),
        "baseline",
    )


def evaluate(predictions: DataFrame) -> DataFrame:
    """Compute the mean squared error (Brier score) of the model and of the win-rate baseline."""

    def mse(probability_col: str) -> Column:
        return avg((col(probability_col) - col("a_won").cast("int")) ** 2)

    return predictions.agg(
        count("*").alias("n_games"),
        mse("p_a_wins").alias("model_mse"),
        mse("baseline").alias("baseline_mse"),
    )


def run(
    games: DataFrame,
    store: Store,
    cutoff: date = DEFAULT_CUTOFF,
    max_margin: int = DEFAULT_MAX_MARGIN,
) -> DataFrame:
    """Fit on games before `cutoff`, score the rest, and publish model and predictions."""
    matchups = materialize(with_features(games, cutoff, max_margin), "pairings")
    model = fit(matchups)
    return publish(store, model, score(model, matchups), evaluate).drop("baseline")
