"""Helpers for building small DataFrames, writing Parquet test data and comparing results."""

from collections import Counter
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from courtbook.schemas.tables import (
    SITE_PAGES,
    TOPIC_MESSAGES,
    TRACKED_TEAMS,
    WAREHOUSE_TABLES,
    TableSpec,
)

ALL_TABLES = (SITE_PAGES, TOPIC_MESSAGES, TRACKED_TEAMS, *WAREHOUSE_TABLES)


def at(day: int, hour: int = 6, minute: int = 0, second: int = 0) -> datetime:
    """Return a UTC timestamp in February 2026."""
    return datetime(2026, 2, day, hour, minute, second, tzinfo=UTC)


def arrow_table(schema: StructType, rows) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, schema_spec: TableSpec | StructType | str, rows
) -> DataFrame:
    if isinstance(schema_spec, str):
        schema_spec = StructType.fromDDL(schema_spec)
    schema = schema_spec.schema if isinstance(schema_spec, TableSpec) else schema_spec
    return spark.createDataFrame(arrow_table(schema, rows), schema)


@dataclass
class MemoryTables:
    """In-memory table source backed by lists of rows. Unspecified tables are empty."""

    spark: SparkSession
    rows: dict[TableSpec, list]

    def read(self, spec: TableSpec) -> DataFrame:
        return make_df(self.spark, spec, self.rows.get(spec, []))


def write_archive(data_dir: Path, rows: dict[TableSpec, list]) -> str:
    """Write every table as Parquet and return the directory. Tables not in `rows` are empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for spec in ALL_TABLES:
        pq.write_table(
            arrow_table(spec.schema, rows.get(spec, [])),
            data_dir / f"{spec.name}.parquet",
        )
    return str(data_dir)


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in result order, optionally selecting only `columns`."""
    return [
        tuple(row.values())
        for row in collect_dicts(df.select(*columns) if columns else df)
    ]


def _to_hashable(value):
    if isinstance(value, dict):
        return _to_hashable(list(value.values()))
    return tuple(map(_to_hashable, value)) if isinstance(value, list | tuple) else value


def to_multiset(rows, *columns: str) -> Counter:
    """Convert a DataFrame or list of rows to a multiset for order-independent comparison."""
    return Counter(
        map(
            _to_hashable,
            collect_tuples(rows, *columns) if isinstance(rows, DataFrame) else rows,
        )
    )


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark: SparkSession, overrides: dict[str, str]):
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for spec in ALL_TABLES:
        connection.execute(
            f"CREATE VIEW {spec.name} AS FROM '{data_dir}/{spec.name}.parquet'"
        )
    return connection
