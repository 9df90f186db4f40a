"""Maintenance job: recluster the warehouse for fast lookups by team, player or game date.

Loads sort within each file, but key ranges overlap across a season's files. This job rewrites them
with disjoint ranges, so Parquet min/max statistics let a lookup skip all but one or two files.
"""

import math
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lag,
    lit,
)

from courtbook.operators.execution import max_group_rows, run_concurrently
from courtbook.schemas.tables import CURATED_TABLES, TableSpec
from courtbook.schemas.types import BIGINT, TEXT, struct
from courtbook.sources.files import Folder
from courtbook.sources.store import empty_dataframe
from courtbook.sources.warehouse import Warehouse

DEFAULT_FILE_BYTES = 128 * 2**20

_LAYOUT_KEYS = ["table_name", "season", "gender", "lookup_value"]
_ROW_LOCATIONS_SCHEMA = struct(
    **dict.fromkeys([*_LAYOUT_KEYS, "file"], TEXT), position=BIGINT
)


def organize(warehouse: Warehouse, file_bytes: int = DEFAULT_FILE_BYTES) -> list[str]:
    """Rewrite the five large tables into files of about `file_bytes` and commit them atomically.

    Each file is sorted by one task. To preserve parallelism, a table with many rows that would
    produce fewer files than the cluster has cores gets smaller files, up to one range per core.

    Returns the superseded paths. They are not deleted, because in-flight readers may still be
    using them.
    """
    store = warehouse.store
    base_manifest = warehouse.store.manifest()
    n_cores = store.spark.sparkContext.defaultParallelism

    def rewrite_table(spec: TableSpec) -> list[str]:
        paths = store.paths(spec.name, base_manifest)
        table_bytes = sum(Folder(store.spark, path).size_in_bytes() for path in paths)
        df = store.scan(paths, spec.schema)
        n_tasks = min(math.ceil(df.count() / max_group_rows(store.spark)), n_cores)
        return warehouse.stage(spec, df, max(table_bytes // file_bytes + 1, n_tasks))

    staged = run_concurrently(store.spark, rewrite_table, CURATED_TABLES)
    store.commit(
        {spec.name: paths for spec, paths in staged.items()}, based_on=base_manifest
    )
    return store.superseded_paths()


def describe_layout(warehouse: Warehouse) -> DataFrame:
    """Count rows, files and contiguous runs for each team, player or date, by season and gender."""

    def read_row_locations(spec: TableSpec) -> DataFrame:
        season = col("season") if "season" in spec.cluster_by else lit("all")
        lookup_value = coalesce(col(spec.cluster_by[-1]).cast(TEXT), lit("undated"))
        columns = [lit(spec.name), season, "gender", lookup_value]
        return warehouse.read(spec).select(
            *columns, "_metadata.file_path", "_metadata.row_index"
        )

    per_table_locations = [
        read_row_locations(spec)
        for spec in CURATED_TABLES
        if warehouse.store.paths(spec.name)
    ]
    row_locations = reduce(
        DataFrame.union,
        per_table_locations,
        empty_dataframe(warehouse.spark, _ROW_LOCATIONS_SCHEMA),
    )
    group_key = F.struct(*_LAYOUT_KEYS)
    continues_run = group_key.eqNullSafe(
        lag(group_key).over(Window.partitionBy("file").orderBy("position"))
    )
    file_stats = (
        row_locations.withColumn("opens_run", ~continues_run)
        .groupBy("file", *_LAYOUT_KEYS)
        .agg(count("*").alias("n_rows"), count_if("opens_run").alias("n_runs"))
    )
    group_stats = file_stats.groupBy(*_LAYOUT_KEYS).agg(
        F.sum("n_rows").alias("n_rows"),
        count("*").alias("n_files"),
        F.sum("n_runs").alias("n_runs"),
    )
    table_stats = row_locations.groupBy("table_name").agg(
        count_distinct("file").alias("table_files")
    )
    return group_stats.join(broadcast(table_stats), "table_name")
