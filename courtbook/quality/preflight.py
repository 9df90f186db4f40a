"""Pre-load validation: report constraint violations in the current messages without loading."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat_ws, inline, lit

from courtbook.curate.snapshots import LatestMessageReader, build_snapshot
from courtbook.messages.decode import get_valid_messages
from courtbook.operators.constraints import (
    violates_any,
    build_column_checks,
    join_parents,
    repeated_keys,
    violations,
)
from courtbook.schemas.messages import TEAM_MESSAGE
from courtbook.schemas.tables import (
    DIM_PLAYER,
    FACT_GAME,
    FACT_PLAYER_STATS,
    FACT_ROSTER,
    FACT_TEAM_SEASON,
    TableSpec,
)
from courtbook.sources.archive import Tables

# The roster's only column constraint is a complete key, which its snapshot always has.
_TABLES_WITH_COLUMN_RULES = (FACT_TEAM_SEASON, DIM_PLAYER, FACT_PLAYER_STATS, FACT_GAME)

# Only snapshots exploded from arrays can contain duplicate keys.
_UNNESTED_TABLES = (FACT_ROSTER, FACT_PLAYER_STATS)


def _row_id_columns(spec: TableSpec) -> list[Column]:
    return [
        lit(spec.name).alias("table_name"),
        concat_ws("|", *spec.key).alias("row_key"),
    ]


def find_column_violations(read_latest: LatestMessageReader) -> DataFrame:
    """Return one row per snapshot value that is missing, too large or not an allowed value."""

    def validate_table(spec: TableSpec) -> DataFrame:
        df = build_snapshot(spec, read_latest)
        checks = build_column_checks(df, spec)
        return df.filter(violates_any(checks)).select(
            *_row_id_columns(spec), inline(violations(checks))
        )

    return reduce(DataFrame.unionByName, map(validate_table, _TABLES_WITH_COLUMN_RULES))


def find_duplicate_keys(read_latest: LatestMessageReader) -> DataFrame:
    """Return one row per primary key that is duplicated within a snapshot."""
    duplicate_dfs = [
        repeated_keys(build_snapshot(spec, read_latest), spec.key).select(
            *_row_id_columns(spec), "n_rows"
        )
        for spec in _UNNESTED_TABLES
    ]
    return reduce(DataFrame.unionByName, duplicate_dfs)


def find_foreign_key_violations(messages: DataFrame, tables: Tables) -> DataFrame:
    """Return one row per team record and foreign key (season or team) with no dimension row."""
    keys = (
        get_valid_messages(messages, TEAM_MESSAGE)
        .select(*FACT_TEAM_SEASON.key)
        .distinct()
    )
    joined, checks = join_parents(keys, FACT_TEAM_SEASON, tables)
    return joined.select(*FACT_TEAM_SEASON.key, inline(violations(checks))).drop(
        "column_name"
    )
