"""A merge-on-read table that supports frequent small upserts without a full rewrite."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from courtbook.operators.latest import latest_per_key
from courtbook.sources.files import Folder
from courtbook.sources.store import Store


@dataclass(frozen=True)
class KeyedLog:
    """A dataset that resolves each key to its latest row by `order` across all of its folders.

    Each upsert appends a delta folder, so write cost scales with the change, not the table. Above
    `max_folders`, the deltas are compacted into one folder. The base (oldest) folder is included in
    the compaction once the deltas reach half its size.
    """

    name: str
    schema: StructType
    keys: Sequence[str]
    order: Sequence[str]
    max_folders: int = 8

    def read(self, store: Store, paths: Sequence[str] | None = None) -> DataFrame:
        """Read the latest row per key from `paths`, which defaults to the committed folders."""
        paths = store.paths(self.name) if paths is None else paths
        df = store.scan(paths, self.schema)
        if len(paths) > 1:
            df = latest_per_key(df, self.keys, self.order)
        return df.select(*self.schema.names)

    def versions(self, store: Store) -> DataFrame:
        """Read all stored rows, including superseded versions, without a shuffle."""
        return store.scan(store.paths(self.name), self.schema)

    def look_up(self, store: Store, keys_df: DataFrame) -> DataFrame:
        """Return the latest committed rows for the keys in `keys_df`."""
        df = self.versions(store).join(
            keys_df.select(*self.keys), list(self.keys), "left_semi"
        )
        return latest_per_key(df, self.keys, self.order).select(*self.schema.names)

    def stage(self, store: Store, changes: DataFrame) -> list[str]:
        """Stage `changes`, which must have unique keys, and return the folders to commit."""
        return self.extended(
            store, store.stage(self.name, changes.select(*self.schema.names))
        )

    def extended(self, store: Store, staged_path: str) -> list[str]:
        """Return the folders to commit after appending `staged_path`, compacting if needed."""
        paths = [*store.paths(self.name), staged_path]
        if len(paths) <= self.max_folders:
            return paths
        base_size, *delta_sizes = (
            Folder(store.spark, path).size_in_bytes() for path in paths
        )
        n_retained = 1 if 2 * sum(delta_sizes) < base_size else 0
        return [
            *paths[:n_retained],
            store.stage(self.name, self.read(store, paths[n_retained:])),
        ]
