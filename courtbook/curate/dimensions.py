"""The season and team dimensions, which are generated or manually maintained, not curated."""

import re

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, substring

from courtbook.functions.arrays import explode_values
from courtbook.league import CURRENT_SEASON, GENDERS
from courtbook.messages.decode import get_valid_messages
from courtbook.operators.merge import insert_if_absent, upsert_by_key
from courtbook.schemas.messages import TEAM_MESSAGE
from courtbook.schemas.tables import DIM_SEASON, DIM_TEAM
from courtbook.sources.warehouse import Warehouse

_SEASON_LABEL_PATTERN = "[0-9]{4}-[0-9]{2}"


def add_seasons(
    dim_season: DataFrame, current_season: str, observed: DataFrame | None = None
) -> DataFrame:
    """Add `current_season` and the well-formed seasons in `observed` to `dim_season`, if absent."""
    if not re.fullmatch(_SEASON_LABEL_PATTERN, current_season):
        raise ValueError(
            f"a season looks like {CURRENT_SEASON}, got {current_season!r}"
        )
    one_row = dim_season.sparkSession.range(1, numPartitions=1)
    labels = one_row.select(explode_values([current_season]).alias("season"))
    if observed is not None:
        valid_labels = observed.select("season").filter(
            col("season").rlike(rf"\A{_SEASON_LABEL_PATTERN}\z")
        )
        labels = labels.union(valid_labels).distinct()
    start_year = substring("season", 1, 4).cast("int")
    seasons = labels.withColumns({"start_year": start_year, "end_year": start_year + 1})
    return insert_if_absent(dim_season, seasons, DIM_SEASON.key)


def expand_teams_by_gender(tracked_teams: DataFrame) -> DataFrame:
    """Deduplicate the tracked teams and expand each into one row per gender."""
    return tracked_teams.distinct().withColumn("gender", explode_values(GENDERS))


def upsert_tracked_teams(dim_team: DataFrame, tracked_teams: DataFrame) -> DataFrame:
    """Upsert the tracked teams into `dim_team`, retaining teams that are no longer tracked."""
    return upsert_by_key(dim_team, expand_teams_by_gender(tracked_teams), DIM_TEAM.key)


def register_seasons(
    warehouse: Warehouse, messages: DataFrame, current_season: str = CURRENT_SEASON
) -> None:
    """Register every season referenced by a team message so that its records can be loaded."""
    team_messages = get_valid_messages(messages, TEAM_MESSAGE)
    seasons = add_seasons(warehouse.read(DIM_SEASON), current_season, team_messages)
    warehouse.store.commit(warehouse.stage_whole(DIM_SEASON, seasons))
