"""Parquet storage for the star schema.

Large tables are partitioned by season, so a load rewrites only the affected partitions.
"""

import re
from collections.abc import Collection, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from courtbook.operators.constraints import VIOLATIONS, VIOLATIONS_TYPE
from courtbook.operators.merge import ACTION, KEPT
from courtbook.schemas.tables import WAREHOUSE_TABLES, TableSpec
from courtbook.schemas.types import TEXT, extend, prune_schema
from courtbook.sources.archive import Archive, Tables
from courtbook.sources.store import Manifest, Store

PARTITION_COLUMN = "part"

# Partition values are hashed because they can be empty or contain any character. Values with the
# same ID share a partition, which also caps the number of partitions that bad data can create.
_MAX_PARTITIONS = 4096


def partition_id_for(column: Column | str) -> Column:
    """Hash the values of a table's `part_by` column to partition IDs."""
    return pmod(xxhash64(column), lit(_MAX_PARTITIONS))


def actions_dataset_name(spec: TableSpec) -> str:
    return f"{spec.name}_loaded"


def quarantine_dataset_name(spec: TableSpec) -> str:
    return f"{spec.name}_rejected"


def quarantine_schema(spec: TableSpec) -> StructType:
    return extend(spec.snapshot_schema, **{VIOLATIONS: VIOLATIONS_TYPE})


class Warehouse:
    """The seven tables, each with the merge actions and quarantined rows from its last load."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.store = Store(spark, root)

    @classmethod
    def copy_of(
        cls,
        source: "Archive | WarehouseVersion",
        root: str,
        specs: Iterable[TableSpec] = WAREHOUSE_TABLES,
    ) -> "Warehouse":
        """Create a warehouse as a shallow clone of the `source` tables.

        The first version references the source files without copying them. Loads write to new
        folders, so the source is never modified.
        """
        warehouse = cls(source.spark, root)
        warehouse.store.commit({spec.name: source.paths(spec) for spec in specs})
        return warehouse

    def read(self, spec: TableSpec) -> DataFrame:
        return self.store.scan(self.store.paths(spec.name), spec.schema)

    def read_actions(self, spec: TableSpec, *columns: str) -> DataFrame:
        """Read `columns` and `action` for the rows accepted by the table's last load."""
        return self.store.read(
            actions_dataset_name(spec),
            extend(prune_schema(spec.schema, columns), action=TEXT),
        )

    def read_with_actions(self, spec: TableSpec) -> DataFrame:
        """Read the table with each row's action from the last load: inserted, updated or kept."""
        df = self.read(spec).join(
            self.read_actions(spec, *spec.key), list(spec.key), "left"
        )
        return df.select(*spec.schema.names, coalesce(ACTION, lit(KEPT)).alias(ACTION))

    def read_rejected(self, spec: TableSpec) -> DataFrame:
        """Read the rows rejected by the table's last load, with their constraint violations."""
        return self.store.read(quarantine_dataset_name(spec), quarantine_schema(spec))

    def folders(
        self, spec: TableSpec, partition_ids: Collection[int], as_of: Manifest
    ) -> list[str]:
        """Prune the table's folders to `partition_ids`, always including unpartitioned folders."""
        return [
            path
            for path in self.store.paths(spec.name, as_of)
            if not (match := re.search(rf"/{PARTITION_COLUMN}=(\d+)$", path))
            or int(match[1]) in partition_ids
        ]

    def stage(
        self, spec: TableSpec, df: DataFrame, n_ranges: int | None = None
    ) -> list[str]:
        """Stage `df` with one folder per partition, sorted to enable data skipping.

        Large partitions are split across tasks. With `n_ranges`, range partitioning also gives the
        files disjoint ranges, at the cost of a sampling pass.
        """
        sort_keys = [PARTITION_COLUMN, *dict.fromkeys([*spec.cluster_by, *spec.key])]
        df = df.withColumn(PARTITION_COLUMN, partition_id_for(spec.part_by))
        if n_ranges:
            df = df.repartitionByRange(n_ranges, *sort_keys)
        else:
            df = df.hint("rebalance", PARTITION_COLUMN)
        staged_path = self.store.stage(
            spec.name, df.sortWithinPartitions(*sort_keys), [PARTITION_COLUMN]
        )
        return self.store.subfolders(staged_path, f"{PARTITION_COLUMN}=*")

    def stage_whole(self, spec: TableSpec, df: DataFrame) -> dict[str, list[str]]:
        """Stage a small table in full, including `action`, and return the datasets to commit."""
        folders = [self.store.stage(spec.name, df)]
        return {spec.name: folders, actions_dataset_name(spec): folders}


@dataclass(frozen=True)
class WarehouseVersion:
    """A snapshot of the tables at one commit, so that reports never mix data from two loads."""

    spark: SparkSession
    store: Store
    manifest: Manifest

    def paths(self, spec: TableSpec) -> list[str]:
        return self.store.paths(spec.name, self.manifest)

    def read(self, spec: TableSpec) -> DataFrame:
        return self.store.scan(self.paths(spec), spec.schema)


def open_tables(spark: SparkSession, folder: str) -> Tables:
    """Open the current tables in a warehouse or archive folder for reading."""
    store = Store(spark, folder)
    manifest = store.manifest()
    return (
        WarehouseVersion(spark, store, manifest)
        if manifest.number
        else Archive(spark, folder)
    )
