"""Predict a player's position from height and stats with multinomial logistic regression.

The position is often missing because it follows a hometown that the profile parser cannot handle.
"""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    avg,
    coalesce,
    col,
    count,
    get,
    greatest,
    least,
    lit,
    sqrt,
    when,
)

from courtbook.analytics.styles import GAME_MINUTES, STYLE_STATS
from courtbook.league import CURRENT_SEASON, GENDERS, PLAYER_KEY
from courtbook.models.registry import (
    build_feature_array,
    linear_score,
    publish,
    build_training_set,
)
from courtbook.sources.store import Store
from courtbook.sources.workspace import materialize

POSITIONS = ["Guard", "Forward", "Centre"]

# Typical height per gender, in inches. Missing heights are imputed with this value.
_TYPICAL_HEIGHT = dict(zip(GENDERS, (76, 70)))

# Heights are clamped to this range. The source site reports unknown heights as 0.
DEFAULT_HEIGHT_RANGE = (48, 96)

_N_FEATURES = len(STYLE_STATS) + 2


def _sqrt_rate(stat: str) -> Column:
    """Return the square root of a stat's rate per full game, which stabilises its variance.

    The extra game in the denominator smooths extreme rates for players with few minutes.
    """
    is_valid = (col(stat) >= 0) & (col("minutes") > 0)
    total, minutes = (F.sum(when(is_valid, col(name))) for name in (stat, "minutes"))
    return sqrt(total / (minutes + GAME_MINUTES) * GAME_MINUTES)


def with_features(
    dim_player: DataFrame,
    regular_season_lines: DataFrame,
    season: str,
    height_range: tuple[int, int] = DEFAULT_HEIGHT_RANGE,
) -> DataFrame:
    """Build `features` and assign a `split` for each player with a stat line.

    Labelled players are "train", or "test" if `season` is their first; the rest are "unlabelled".
    """
    player_stats = regular_season_lines.groupBy(*PLAYER_KEY).agg(
        F.min("season").alias("first_season"),
        *[_sqrt_rate(stat).alias(stat) for stat in STYLE_STATS],
    )
    is_labelled = col("position").isin(POSITIONS)
    split = (
        when(is_labelled & (col("first_season") == season), "test")
        .when(is_labelled, "train")
        .otherwise("unlabelled")
    )
    gender = col("gender")
    height = col("height_inches")
    typical_height = coalesce(
        *[when(gender == name, inches) for name, inches in _TYPICAL_HEIGHT.items()]
    )
    min_height, max_height = map(lit, height_range)
    features = [
        when(
            height > 0, least(greatest(height, min_height), max_height) - typical_height
        ),
        gender == GENDERS[0],
        *map(col, STYLE_STATS),
    ]
    return dim_player.join(player_stats, PLAYER_KEY).select(
        *PLAYER_KEY, "position", split.alias("split"), build_feature_array(features)
    )


def fit(players: DataFrame) -> LogisticRegressionModel:
    """Fit the model on the "train" split."""
    label = array_position(lit(POSITIONS), col("position")) - 1
    train_df = build_training_set(
        players.filter(col("split") == "train"), label, _N_FEATURES, len(POSITIONS)
    )
    return LogisticRegression(family="multinomial", regParam=0.005, tol=1e-3).fit(
        train_df
    )


def score(model: LogisticRegressionModel, players: DataFrame) -> DataFrame:
    """Return a `predicted_position` for every player."""
    logits = array(
        *map(linear_score, model.coefficientMatrix.toArray(), model.interceptVector)
    )
    predicted = get(
        lit(POSITIONS), array_position(logits, array_max(logits)).cast("int") - 1
    )
    return players.select(
        *PLAYER_KEY, "position", "split", predicted.alias("predicted_position")
    )


def evaluate(predictions: DataFrame) -> DataFrame:
    """Compute the accuracy of the model and of a majority-class baseline on the "test" split."""
    position = col("position")
    class_frequencies = [avg((position == name).cast("int")) for name in POSITIONS]
    return predictions.filter(col("split") == "test").agg(
        count("*").alias("n_players"),
        avg((position == col("predicted_position")).cast("int")).alias("accuracy"),
        greatest(*class_frequencies).alias("baseline_accuracy"),
    )


def run(
    dim_player: DataFrame,
    regular_season_lines: DataFrame,
    store: Store,
    season: str = CURRENT_SEASON,
    height_range: tuple[int, int] = DEFAULT_HEIGHT_RANGE,
) -> DataFrame:
    """Fit on players seen before `season`, score all players, and publish model and predictions."""
    players = materialize(
        with_features(dim_player, regular_season_lines, season, height_range), "players"
    )
    model = fit(players)
    return publish(store, model, score(model, players), evaluate)
