"""Daily pipeline: publish, land, curate, load, run the quality gate and optionally serve."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit

from courtbook.curate.load import load_snapshots
from courtbook.league import CURRENT_SEASON
from courtbook.operators.merge import ACTION, INSERTED, UPDATED
from courtbook.plans.batch import curate, read_snapshots
from courtbook.plans.mirror import SERVING_LOG, serve
from courtbook.plans.scrape import publish_pages
from courtbook.plans.stages import run_stages
from courtbook.quality.gate import enforce_gate
from courtbook.schemas.tables import (
    DIM_PLAYER,
    FACT_GAME,
    FACT_PLAYER_STATS,
    FACT_ROSTER,
    FACT_TEAM_SEASON,
    TableSpec,
)
from courtbook.sources.broker import Broker
from courtbook.sources.database import Database
from courtbook.sources.files import Folder
from courtbook.sources.raw_zone import RawZone
from courtbook.sources.store import Store
from courtbook.sources.warehouse import Warehouse
from courtbook.streaming import landing

# The column summed as each table's control total, used to reconcile loads.
_CONTROL_COLUMNS = {
    FACT_TEAM_SEASON: "overall_wins",
    FACT_ROSTER: "height_inches",
    DIM_PLAYER: "height_inches",
    FACT_PLAYER_STATS: "points",
    FACT_GAME: "winner_score",
}


@dataclass(frozen=True)
class DailyRun:
    """A daily pipeline run, identified by `load_time`. Rerunning it resumes where it stopped.

    `other_sources` are brokers that feed the same raw zone. The list must not change between runs
    because they share one checkpoint. Completed dates are read from `compacted` if it is set, and
    `database`, if set, is synced in the final stage.
    """

    pages: DataFrame
    broker: Broker
    zone: RawZone
    curated: Store
    warehouse: Warehouse
    load_time: datetime
    other_sources: Sequence[Broker] = ()
    season: str = CURRENT_SEASON
    strict: bool = False
    compacted: Store | None = None
    database: Database | None = None

    @property
    def run_id(self) -> str:
        return self.load_time.astimezone(UTC).strftime("%Y%m%dT%H%M%SZ")

    def run(self, retries: int = 2, retry_delay_seconds: float = 300) -> DataFrame:
        """Run any incomplete stages and return the warehouse's control totals."""
        stages = {
            "publish": lambda: publish_pages(self.pages, self.broker, self.run_id),
            "land": self._land,
            "curate": lambda: curate(self.zone, self.curated, self.compacted),
            "load": self._load,
            "gate": lambda: enforce_gate(self.warehouse, self.season),
        }
        if self.database:
            stages["serve"] = self._serve
        checkpoint_dir = Folder(
            self.curated.spark, self.curated.folder / f"_runs/{self.run_id}"
        )
        run_stages(stages, checkpoint_dir, retries, retry_delay_seconds)
        return compute_control_totals(self.warehouse)

    def _land(self) -> None:
        sources = (self.broker, *self.other_sources)
        streams = [source.subscribe(self.zone.spark) for source in sources]
        landing.drain(reduce(DataFrame.unionByName, streams), self.zone)

    def _load(self) -> None:
        # The run ID is committed with the tables, so a successful load is never repeated.
        if self.warehouse.store.manifest().notes.get("run_id") != self.run_id:
            snapshots = read_snapshots(self.curated)
            load_snapshots(
                self.warehouse,
                snapshots,
                self.load_time,
                self.strict,
                run_id=self.run_id,
            )

    def _serve(self) -> None:
        serving_log = Store(
            self.warehouse.spark, self.warehouse.store.folder / SERVING_LOG
        )
        serve(self.warehouse, self.database, serving_log, self.season)


def compute_control_totals(warehouse: Warehouse) -> DataFrame:
    """Return the row count, last load's insert/update counts and checksum per table and season."""

    def read_rows_and_actions(spec: TableSpec) -> DataFrame:
        table_rows = warehouse.read(spec).withColumn(
            "control", col(_CONTROL_COLUMNS[spec])
        )
        load_actions = warehouse.read_actions(spec, spec.part_by)
        return table_rows.unionByName(load_actions, allowMissingColumns=True).select(
            lit(spec.name).alias("table_name"),
            (col("season") if "season" in spec.schema.names else lit("all")).alias(
                "season"
            ),
            ACTION,
            "control",
        )

    return (
        reduce(DataFrame.unionByName, map(read_rows_and_actions, _CONTROL_COLUMNS))
        .groupBy("table_name", "season")
        .agg(
            count_if(col(ACTION).isNull()).alias("final_rows"),
            count_if(col(ACTION) == INSERTED).alias("inserted_rows"),
            count_if(col(ACTION) == UPDATED).alias("updated_rows"),
            coalesce(F.sum("control"), lit(0)).alias("control_total"),
        )
    )
