"""Read a directory containing one Parquet dataset per table, named `<table>.parquet`."""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from courtbook.schemas.tables import TableSpec
from courtbook.sources.files import Folder


class Tables(Protocol):
    """Interface that reports use to read tables from an archive, a warehouse or a database."""

    spark: SparkSession

    def read(self, spec: TableSpec) -> DataFrame: ...


@dataclass(frozen=True)
class Archive:
    """Read-only Parquet source that applies each table's declared schema."""

    spark: SparkSession
    folder: str

    def path(self, spec: TableSpec) -> str:
        return f"{str(self.folder).rstrip('/')}/{spec.name}.parquet"

    def paths(self, spec: TableSpec) -> list[str]:
        """Return the table's fully qualified path in a list, matching the format stores use."""
        return [Folder(self.spark, self.path(spec)).path]

    def read(self, spec: TableSpec) -> DataFrame:
        return self.spark.read.schema(spec.schema).parquet(self.path(spec))
