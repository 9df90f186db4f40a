"""Setup job: initialise a warehouse for its first load, or update its tracked teams."""

from collections import ChainMap

from pyspark.sql import DataFrame

from courtbook.curate.dimensions import (
    add_seasons,
    upsert_tracked_teams,
    expand_teams_by_gender,
)
from courtbook.league import CURRENT_SEASON
from courtbook.operators.constraints import find_rejected_rows
from courtbook.operators.execution import run_concurrently
from courtbook.reports.views import register_tables, register_views
from courtbook.schemas.tables import CURATED_TABLES, DIM_SEASON, DIM_TEAM
from courtbook.sources.warehouse import Warehouse


def set_up_warehouse(
    warehouse: Warehouse, tracked_teams: DataFrame, season: str = CURRENT_SEASON
) -> None:
    """Create missing tables, add `season`, upsert the tracked teams and register the SQL views.

    The job is idempotent: existing tables, seasons and untracked teams are preserved.
    """
    # The team list is maintained manually, so fail on an invalid row instead of quarantining it.
    if invalid_row := find_rejected_rows(
        expand_teams_by_gender(tracked_teams), DIM_TEAM, warehouse
    ).first():
        raise ValueError(
            f"the list of tracked teams has a bad row: {invalid_row.asDict(True)}"
        )

    base_manifest = warehouse.store.manifest()
    missing_specs = [
        spec for spec in CURATED_TABLES if spec.name not in base_manifest.datasets
    ]
    tables = {spec: warehouse.read(spec) for spec in missing_specs}
    tables[DIM_SEASON] = add_seasons(warehouse.read(DIM_SEASON), season)
    tables[DIM_TEAM] = upsert_tracked_teams(warehouse.read(DIM_TEAM), tracked_teams)

    staged = run_concurrently(
        warehouse.spark, lambda spec: warehouse.stage_whole(spec, tables[spec]), tables
    )
    warehouse.store.commit(ChainMap(*staged.values()), based_on=base_manifest)
    register_tables(warehouse)
    register_views(warehouse)
