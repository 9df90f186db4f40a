"""Nearest-neighbour search over player seasons, using per-40-minute stats as feature vectors."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, struct

from courtbook.league import PLAYER_SEASON_KEY
from courtbook.operators.neighbours import nearest_neighbours
from courtbook.operators.ordered import ROW_NO

STYLE_STATS = (
    "points",
    "total_rebounds",
    "assists",
    "blocks",
    "steals",
    "three_attempted",
)
GAME_MINUTES = 40

# Rates over fewer minutes are mostly noise.
MIN_MINUTES = 100


def build_style_vectors(regular_season_lines: DataFrame) -> DataFrame:
    """Build a per-40-minute `vector` for stat lines with enough minutes and no null `STYLE_STATS`."""
    rates = [
        col(name).cast("double") * GAME_MINUTES / col("minutes") for name in STYLE_STATS
    ]
    eligible_lines = regular_season_lines.filter(col("minutes") >= MIN_MINUTES).dropna(
        subset=STYLE_STATS
    )
    return eligible_lines.select(*PLAYER_SEASON_KEY, array(*rates).alias("vector"))


def find_similar_seasons(regular_season_lines: DataFrame, k: int = 5) -> DataFrame:
    """For each player season, find the `k` nearest seasons of other players of the same gender."""
    points = build_style_vectors(regular_season_lines).select(
        struct(*PLAYER_SEASON_KEY).alias("id"),
        col("gender").alias("space"),
        col("person_key").alias("owner"),
        "vector",
    )
    return nearest_neighbours(points, len(STYLE_STATS), k).select(
        "id.*",
        ROW_NO,
        col("other_id.person_key").alias("other_person_key"),
        col("other_id.season").alias("other_season"),
        "distance",
    )
