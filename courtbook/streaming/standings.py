"""Division standings, updated incrementally as team messages arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from courtbook.curate.snapshots import with_team_record
from courtbook.league import TEAM_KEY, TEAM_SEASON_KEY
from courtbook.messages.decode import newest_messages
from courtbook.operators.joins import null_safe_join
from courtbook.operators.merge import replace_by_key
from courtbook.operators.ordered import ROW_NO, number_rows
from courtbook.reports.answers import LEAGUE_SEASON, standings_sort_order
from courtbook.schemas.messages import TEAM_MESSAGE
from courtbook.schemas.types import BIGINT, DOUBLE, INT, TEXT, struct
from courtbook.sources.store import Store
from courtbook.sources.workspace import materialize
from courtbook.streaming.sinks import (
    BATCH_ID,
    DEFAULT_INTERVAL_SECONDS,
    aggregate_log,
    start_commit_stream,
)

STANDINGS_SCHEMA = struct(
    team_key=TEXT,
    gender=TEXT,
    season=TEXT,
    league=TEXT,
    division=TEXT,
    display_name=TEXT,
    conf_wins=INT,
    conf_losses=INT,
    conf_pct=DOUBLE,
    place=INT,
)
_DIVISION_KEYS = [*LEAGUE_SEASON, "division"]

# A team removed from the standings keeps a tombstone row with null league and place.
_STANDINGS_LOG = aggregate_log("standings", STANDINGS_SCHEMA, TEAM_SEASON_KEY)


def _rerank_affected_divisions(
    store: Store, team_records: DataFrame, dim_team: DataFrame
) -> DataFrame:
    """Recompute standings for the changed teams and every division they left or joined."""
    team_columns = [name for name in STANDINGS_SCHEMA.names if name != "place"]
    changed_teams = team_records.drop("division").join(
        dim_team.drop("league"), TEAM_KEY
    )
    changed_teams = materialize(changed_teams.select(*team_columns), "changed-teams")
    divisions = changed_teams.select(*_DIVISION_KEYS).union(
        _STANDINGS_LOG.look_up(store, changed_teams).select(*_DIVISION_KEYS)
    )
    divisions = materialize(divisions.dropna(subset="league").distinct(), "divisions")

    def filter_to_divisions(teams: DataFrame) -> DataFrame:
        return null_safe_join(teams, divisions, _DIVISION_KEYS, "left_semi")

    existing_teams = _STANDINGS_LOG.look_up(
        store, filter_to_divisions(_STANDINGS_LOG.versions(store))
    ).select(*team_columns)
    division_teams = filter_to_divisions(
        replace_by_key(existing_teams, changed_teams, TEAM_SEASON_KEY)
    )
    ranked = number_rows(
        division_teams, _DIVISION_KEYS, standings_sort_order()
    ).withColumnRenamed(ROW_NO, "place")
    return ranked.unionByName(
        changed_teams.filter(col("league").isNull()), allowMissingColumns=True
    )


def start(
    deliveries: DataFrame,
    store: Store,
    dim_team: DataFrame,
    interval_seconds: int | None = DEFAULT_INTERVAL_SECONDS,
) -> StreamingQuery:
    """Start a stream that publishes the standings after each micro-batch.

    Full messages are kept in the stream's state. Each batch updates only the state of the teams it
    contains, and only their divisions are re-ranked and rewritten.
    """

    def stage_standings(batch_df: DataFrame) -> dict[str, list[str]]:
        version = lit(store.manifest().number).cast(BIGINT)
        ranked = _rerank_affected_divisions(store, batch_df, dim_team).withColumn(
            BATCH_ID, version
        )
        return {_STANDINGS_LOG.name: _STANDINGS_LOG.stage(store, ranked)}

    team_records = with_team_record(newest_messages(deliveries, TEAM_MESSAGE)).drop(
        "payload"
    )
    return start_commit_stream(team_records, store, stage_standings, interval_seconds)


def read(store: Store) -> DataFrame:
    """Read the latest published standings."""
    return _STANDINGS_LOG.read(store).dropna(subset="place").drop(BATCH_ID)
