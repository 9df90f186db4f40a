"""Entry points that fit and apply each model on the warehouse tables in a data directory.

The model and its evaluation metrics are saved in a new work folder.
"""

from pyspark.sql import DataFrame, SparkSession

from courtbook.models import archetypes, positions, scoring, winners
from courtbook.reports.answers import get_regular_season_lines
from courtbook.schemas.tables import DIM_PLAYER, FACT_GAME
from courtbook.sources.store import Store
from courtbook.sources.warehouse import open_tables
from courtbook.sources.workspace import new_work_folder


def predict_game_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict win probabilities for games since the January 1 cutoff, training on earlier games."""
    games = open_tables(spark, data_dir).read(FACT_GAME)
    return winners.run(games, Store(spark, new_work_folder(spark, "winners")))


def project_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return projected and actual points per game for this season's returning players."""
    stat_lines = get_regular_season_lines(open_tables(spark, data_dir))
    return scoring.run(stat_lines, Store(spark, new_work_folder(spark, "scoring")))


def infer_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted and stored position of every player who has played."""
    tables = open_tables(spark, data_dir)
    store = Store(spark, new_work_folder(spark, "positions"))
    return positions.run(
        tables.read(DIM_PLAYER), get_regular_season_lines(tables), store
    )


def player_archetypes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster player seasons into five playing styles."""
    stat_lines = get_regular_season_lines(open_tables(spark, data_dir))
    return archetypes.run(
        stat_lines, Store(spark, new_work_folder(spark, "archetypes"))
    )
