"""Incremental job: maintain the latest message per key, reading only dates with new data."""

from dataclasses import replace
from datetime import date, datetime, timedelta
from functools import partial
from itertools import groupby

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull, lit, when
from pyspark.sql.types import ArrayType

from courtbook.curate.load import load_snapshots
from courtbook.curate.snapshots import LatestMessageReader, build_snapshot
from courtbook.league import PLAYER_KEY, TEAM_SEASON_KEY
from courtbook.messages.decode import (
    VALID,
    VERSION_ORDER,
    of_kind,
    explode_entries,
    with_envelope,
    with_natural_key,
)
from courtbook.operators.execution import run_concurrently, small_splits
from courtbook.operators.latest import latest_per_key
from courtbook.schemas.messages import GAME_MESSAGE, PROFILE_MESSAGE, TEAM_MESSAGE
from courtbook.schemas.tables import (
    CURATED_TABLES,
    FACT_PLAYER_STATS,
    FACT_TEAM_SEASON,
    TableSpec,
)
from courtbook.schemas.types import BIGINT, DATE, TEXT, TIMESTAMP, prune_schema, struct
from courtbook.sources.files import PAYLOAD_COMPRESSION
from courtbook.sources.keyed_log import KeyedLog
from courtbook.sources.raw_zone import RawZone
from courtbook.sources.store import Store
from courtbook.sources.warehouse import Warehouse
from courtbook.sources.workspace import materialize

_PROCESSED_DATES_KEY = "landing_dates_done"
_PENDING_LOAD_KEY = "not_loaded_yet"
_OUTCOMES = ("new", "replaced", "ignored")

_STATE_LOG = KeyedLog(
    "newest_messages",
    struct(
        key_text=TEXT,
        topic=TEXT,
        natural_key=ArrayType(TEXT),
        scraped_at=TIMESTAMP,
        payload=TEXT,
    ),
    keys=["key_text", "topic", "natural_key"],
    order=VERSION_ORDER,
)
# Reads the same files as the state log, with the payload column pruned.
_SCRAPE_TIMES_LOG = replace(
    _STATE_LOG,
    schema=prune_schema(_STATE_LOG.schema, [*_STATE_LOG.keys, "scraped_at"]),
    order=["scraped_at"],
)
_WEEKLY_COUNTS_DATASET = "weekly_counts"
_WEEKLY_COUNTS_SCHEMA = struct(
    week_start=DATE, topic=TEXT, n_new=BIGINT, n_replaced=BIGINT, n_ignored=BIGINT
)


def _get_week_start(landing_date: str) -> date:
    day = date.fromisoformat(landing_date)
    return day - timedelta(days=day.weekday())


def catch_up(zone: RawZone, state: Store) -> None:
    """Process landing dates that are new or have new data, in chronological weekly batches.

    Each week is committed with its dates, so an interrupted run resumes at the first pending week.
    """
    processed_dates = state.manifest().notes.get(_PROCESSED_DATES_KEY, {})
    pending_dates = zone.grown_dates(processed_dates)
    for week_start, days in groupby(pending_dates, _get_week_start):
        week_dates = {day: pending_dates[day] for day in days}
        valid_messages = with_natural_key(with_envelope(zone.read(week_dates))).filter(
            col("status") == VALID
        )
        with small_splits(zone.spark):
            staged = _stage_week(state, valid_messages, week_start)
        processed_dates |= week_dates
        state.commit(staged, **{_PROCESSED_DATES_KEY: processed_dates})


def _classify_changes(state: Store, incoming: DataFrame) -> DataFrame:
    """Return the `outcome` of each incoming key. Payloads are only read to break timestamp ties."""
    keys = _STATE_LOG.keys
    incoming_time = F.struct("scraped_at")
    stored_value = col("known")
    stored_times = _SCRAPE_TIMES_LOG.look_up(state, incoming).select(
        *keys, incoming_time.alias("known")
    )
    outcome = (
        when(stored_value.isNull(), "new")
        .when(incoming_time > stored_value, "replaced")
        .when(incoming_time < stored_value, "ignored")
    )
    time_outcomes = incoming.join(stored_times, keys, "left").select(
        *keys, outcome.alias("outcome")
    )
    time_outcomes = materialize(time_outcomes, "outcomes")
    tied_keys = time_outcomes.filter(isnull("outcome")).select(*keys)
    if tied_keys.isEmpty():
        return time_outcomes

    # Materializing gives Spark size statistics to broadcast the ties and avoid shuffling payloads.
    tied_keys = materialize(tied_keys, "ties")
    stored_payloads = _STATE_LOG.look_up(state, tied_keys).select(
        *keys, col("payload").alias("known")
    )
    outcome = when(col("payload") > stored_value, "replaced").otherwise("ignored")
    payload_outcomes = incoming.join(tied_keys, keys, "left_semi").join(
        stored_payloads.hint("merge"), keys
    )
    payload_outcomes = materialize(
        payload_outcomes.select(*keys, outcome.alias("outcome")), "outcomes"
    )
    return time_outcomes.dropna(subset="outcome").unionByName(payload_outcomes)


def _stage_week(
    state: Store, messages: DataFrame, week_start: date
) -> dict[str, list[str]]:
    """Compare the week's latest messages with the state and stage upserts and outcome counts."""
    latest = latest_per_key(
        messages.select(*_STATE_LOG.schema.names), _STATE_LOG.keys, VERSION_ORDER
    )
    incoming = materialize(latest, "week", PAYLOAD_COMPRESSION)
    outcomes = _classify_changes(state, incoming)
    ignored_keys = materialize(
        outcomes.filter("outcome = 'ignored'").select(*_STATE_LOG.keys), "ignored"
    )

    upserts = incoming.join(ignored_keys, _STATE_LOG.keys, "left_anti")
    upserts_path = state.stage(
        _STATE_LOG.name, upserts, compression=PAYLOAD_COMPRESSION
    )
    counts = outcomes.groupBy(lit(week_start).alias("week_start"), "topic").agg(
        *[count_if(col("outcome") == name).alias(f"n_{name}") for name in _OUTCOMES]
    )
    return {
        _STATE_LOG.name: _STATE_LOG.extended(state, upserts_path),
        _PENDING_LOAD_KEY: [*state.paths(_PENDING_LOAD_KEY), upserts_path],
        _WEEKLY_COUNTS_DATASET: [
            *state.paths(_WEEKLY_COUNTS_DATASET),
            state.stage(_WEEKLY_COUNTS_DATASET, counts),
        ],
    }


def load_changes(
    state: Store, warehouse: Warehouse, load_time: datetime, strict: bool = False
) -> None:
    """Load the keys that changed since the last call, producing the same tables as a full load.

    To match a full load, rejected team records are retried, as their team or season may now exist.
    Stat lines are also reprocessed for every current or former player on a changed roster.
    """
    read_latest = read_latest_state(state)
    read_changed = partial(
        of_kind, _STATE_LOG.read(state, state.paths(_PENDING_LOAD_KEY))
    )
    changed_teams = read_changed(TEAM_MESSAGE)
    rejected_teams = warehouse.read_rejected(FACT_TEAM_SEASON)
    team_keys = changed_teams.select(*TEAM_SEASON_KEY).union(
        rejected_teams.select(*TEAM_SEASON_KEY)
    )
    current_players = explode_entries(
        changed_teams, TEAM_MESSAGE, "roster", ["person_key"]
    )
    previous_players = warehouse.read(FACT_PLAYER_STATS).join(
        changed_teams, TEAM_SEASON_KEY, "left_semi"
    )
    player_keys = read_changed(PROFILE_MESSAGE).select(*PLAYER_KEY)
    player_keys = player_keys.union(current_players.select(*PLAYER_KEY)).union(
        previous_players.select(*PLAYER_KEY)
    )

    affected_messages = {GAME_MESSAGE: read_changed(GAME_MESSAGE)}
    for kind, keys in {TEAM_MESSAGE: team_keys, PROFILE_MESSAGE: player_keys}.items():
        keys = materialize(keys.distinct(), "affected")
        affected_messages[kind] = read_latest(kind).join(
            keys, keys.columns, "left_semi"
        )

    def materialize_snapshot(spec: TableSpec) -> DataFrame:
        # Resolving a stat line's team requires all rosters, including unchanged ones.
        all_teams = (
            {TEAM_MESSAGE: read_latest(TEAM_MESSAGE)}
            if spec is FACT_PLAYER_STATS
            else {}
        )
        return materialize(
            build_snapshot(spec, (affected_messages | all_teams).get), spec.name
        )

    snapshots = run_concurrently(state.spark, materialize_snapshot, CURATED_TABLES)
    load_snapshots(warehouse, snapshots, load_time, strict)
    state.commit({_PENDING_LOAD_KEY: []})


def read_latest_state(state: Store) -> LatestMessageReader:
    """Return a reader over the latest messages in `state`, for building curated snapshots."""
    return partial(of_kind, _STATE_LOG.read(state))


def weekly_counts(state: Store) -> DataFrame:
    """Return the new, replaced, ignored and cumulative key counts per week and topic."""
    weekly_totals = (
        state.scan(state.paths(_WEEKLY_COUNTS_DATASET), _WEEKLY_COUNTS_SCHEMA)
        .groupBy("week_start", "topic")
        .agg(*[F.sum(f"n_{name}").alias(f"n_{name}") for name in _OUTCOMES])
    )
    cumulative_window = Window.partitionBy("topic").orderBy("week_start")
    return weekly_totals.withColumn("n_keys", F.sum("n_new").over(cumulative_window))
