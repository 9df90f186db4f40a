"""Project next season's points per game with linear regression on a player's earlier seasons.

The target is the change from the previous season, so with no history the model predicts no change.
"""

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, greatest, lit, sqrt, struct, when

from courtbook.league import CURRENT_SEASON, PLAYER_KEY, PLAYER_SEASON_KEY
from courtbook.models.registry import (
    build_feature_array,
    linear_score,
    publish,
    build_training_set,
)
from courtbook.operators.ordered import OrderedGroups
from courtbook.sources.store import Store
from courtbook.sources.workspace import materialize

# Per-game rates are capped at this value so that data entry errors cannot distort the fit.
DEFAULT_MAX_RATE = 60.0

_N_FEATURES = 5


def _clamp_rate(rate: Column, max_rate: float) -> Column:
    return (
        when(rate < 0, 0.0)
        .when(rate > max_rate, max_rate)
        .otherwise(rate.cast("double"))
    )


def with_features(
    regular_season_lines: DataFrame, season: str, max_rate: float = DEFAULT_MAX_RATE
) -> DataFrame:
    """Build lag `features` for each scoring stat line through `season`, except a player's first."""
    stat_lines = regular_season_lines.filter(
        col("points_pg").isNotNull() & (col("season") <= season)
    )
    line_struct = struct("season", "points_pg", "minutes_per_game").alias("line")
    lagged_df = (
        OrderedGroups.of(
            stat_lines.select(*PLAYER_SEASON_KEY, line_struct), PLAYER_KEY, ["season"]
        )
        .with_previous("last", col("line"))
        .with_previous("second_last", col("last"))
        .rows.filter(col("last").isNotNull())
    )
    prev_points, prev_minutes = (
        _clamp_rate(col("last")[field], max_rate)
        for field in ("points_pg", "minutes_per_game")
    )
    features = [
        prev_points,
        prev_minutes,
        prev_minutes.isNull(),
        _clamp_rate(col("second_last.points_pg"), max_rate) - prev_points,
        col("second_last").isNull(),
    ]
    return lagged_df.select(
        *PLAYER_SEASON_KEY,
        col("last.season").alias("last_season"),
        col("last.points_pg").alias("last_points_pg"),
        col("line.points_pg").alias("actual_points_pg"),
        (_clamp_rate(col("line.points_pg"), max_rate) - prev_points).alias("change"),
        build_feature_array(features),
    )


def fit(features_df: DataFrame, season: str) -> LinearRegressionModel:
    """Fit the model on season-over-season changes before `season`."""
    train_df = build_training_set(
        features_df.filter(col("season") < season), col("change"), _N_FEATURES
    )
    return LinearRegression(solver="normal", regParam=0.01).fit(train_df)


def score(
    model: LinearRegressionModel, features_df: DataFrame, season: str
) -> DataFrame:
    """Compute `projected_points_pg` for the returning players in `season`."""
    change = linear_score(model.coefficients, model.intercept)
    projected = greatest(col("last_points_pg") + change, lit(0.0))
    return features_df.filter(col("season") == season).select(
        *PLAYER_KEY,
        "last_season",
        "last_points_pg",
        "actual_points_pg",
        projected.alias("projected_points_pg"),
    )


def evaluate(projections: DataFrame) -> DataFrame:
    """Compute the RMSE of the model and of a baseline that repeats the previous season."""

    def rmse(prediction_col: str) -> Column:
        return sqrt(avg((col(prediction_col) - col("actual_points_pg")) ** 2))

    return projections.agg(
        count("*").alias("n_players"),
        rmse("projected_points_pg").alias("model_rmse"),
        rmse("last_points_pg").alias("baseline_rmse"),
    )


def run(
    regular_season_lines: DataFrame,
    store: Store,
    season: str = CURRENT_SEASON,
    max_rate: float = DEFAULT_MAX_RATE,
) -> DataFrame:
    """Fit on earlier seasons, project `season`, and publish model and projections to `store`."""
    features_df = materialize(
        with_features(regular_season_lines, season, max_rate), "lines"
    )
    model = fit(features_df, season)
    return publish(store, model, score(model, features_df, season), evaluate)
