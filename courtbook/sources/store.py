"""Atomic commits across multiple datasets on a plain file system.

Each dataset version is written to a new folder, and a small numbered manifest then records which
folders are current. A job that fails before writing its manifest has no visible effect, and readers
are isolated from writers. A store supports only one writer at a time.
"""

import json
import uuid
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from functools import reduce
from pathlib import PurePosixPath
from typing import Any
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from courtbook.schemas.types import null_of
from courtbook.sources.files import Folder, escape_glob

_MANIFESTS_FOLDER = "_manifests"


@dataclass(frozen=True)
class Manifest:
    """A snapshot of each dataset's folders, with the matching progress metadata in `notes`."""

    number: int = 0
    datasets: dict[str, list[str]] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return spark.range(1).select(*map(null_of, schema)).limit(0)


class Store:
    """A folder of versioned datasets, updated through `stage` and `commit`."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.folder = Folder(spark, root)

    def manifest(self) -> Manifest:
        name = self.folder.find_last(f"{_MANIFESTS_FOLDER}/*.json")
        return (
            Manifest(**json.loads(self.folder.read_text(name))) if name else Manifest()
        )

    def paths(self, name: str, as_of: Manifest | None = None) -> list[str]:
        """Return a dataset's folders, oldest first, from `as_of` or the latest manifest."""
        return [
            self._absolute(path)
            for path in (as_of or self.manifest()).datasets.get(name, [])
        ]

    def new_path(self, name: str) -> str:
        """Return a unique path for a new version of a dataset."""
        return self.folder / f"{name}/v-{uuid.uuid4().hex}"

    def stage(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        compression: str | None = None,
    ) -> str:
        """Write `df` as Parquet and return its path. Readers do not see it until committed."""
        path = self.new_path(name)
        df.write.partitionBy(*partition_by).parquet(path, compression=compression)
        return path

    def subfolders(self, staged_path: str, pattern: str) -> list[str]:
        """List the staged subfolders that match a glob. Each can be committed independently."""
        staged_folder = Folder(self.spark, staged_path)
        return [staged_folder / name for name in staged_folder.find(pattern)]

    def commit(
        self,
        datasets: Mapping[str, list[str]],
        based_on: Manifest | None = None,
        **notes: Any,
    ) -> None:
        """Atomically commit the given datasets and notes, leaving all others unchanged.

        Raise `FileExistsError` if another commit was made after `based_on`.
        """
        # Record paths under the root as relative paths so that the store can be copied or moved.
        root = self.folder / ""
        datasets = {
            name: [path.removeprefix(root) for path in datasets[name]]
            for name in datasets
        }
        base = based_on or self.manifest()
        manifest = Manifest(
            base.number + 1, {**base.datasets, **datasets}, {**base.notes, **notes}
        )
        name = f"{_MANIFESTS_FOLDER}/{manifest.number:012d}.json"
        self.folder.create_text(name, json.dumps(asdict(manifest), indent=1))

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a dataset and return a DataFrame backed by the written files."""
        path = self.stage(name, df)
        self.commit({name: [path]})
        return self.read_paths([path], df.schema)

    def read(self, name: str, schema: StructType) -> DataFrame:
        """Read the current version of a dataset. The result is empty if it was never written."""
        return self.read_paths(self.paths(name), schema)

    def read_paths(self, paths: Sequence[str], schema: StructType) -> DataFrame:
        dfs = [self.spark.read.schema(schema).parquet(path) for path in paths]
        return (
            reduce(DataFrame.unionByName, dfs)
            if dfs
            else empty_dataframe(self.spark, schema)
        )

    def scan(self, paths: Sequence[str], schema: StructType) -> DataFrame:
        """Read `paths` in a single scan. Unlike `read_paths`, this supports only leaf folders."""
        reader = self.spark.read.schema(schema)
        return reader.parquet(*paths) if paths else empty_dataframe(self.spark, schema)

    def superseded_paths(self) -> list[str]:
        """List folders not in the latest manifest, safe to delete while no job uses the store."""
        active_paths = {
            path for paths in self.manifest().datasets.values() for path in paths
        }
        ancestors = {
            str(parent)
            for path in active_paths
            for parent in PurePosixPath(path).parents
        }

        def find_superseded(pattern: str) -> Iterator[str]:
            for path in self.folder.find(pattern):
                if path in ancestors:
                    yield from find_superseded(f"{escape_glob(path)}/*=*")
                elif path not in active_paths:
                    yield self.folder / path

        return list(find_superseded("*/v-*"))

    def _absolute(self, path: str) -> str:
        return path if urlsplit(path).scheme else self.folder / path
