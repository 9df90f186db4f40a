"""Manage small metadata files on any file system Spark supports: local, HDFS or an object store."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Roughly halves the size of Parquet files with full message payloads, versus the default codec.
PAYLOAD_COMPRESSION = "zstd"


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that `path` is matched literally."""
    return re.sub(r"[\\*?\[\]{},]", r"\\\g<0>", path)


class Folder:
    """A Hadoop FileSystem wrapper for a folder of markers, manifests and Spark output."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        root = self._hadoop_path(str(path))
        self._fs = root.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path = self._fs.makeQualified(root).toString()

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def has(self, name: str) -> bool:
        return self._fs.exists(self._hadoop_path(self / name))

    def size_in_bytes(self) -> int:
        return self._fs.getContentSummary(self._hadoop_path(self.path)).getLength()

    def count_files(self, name: str) -> int:
        return self._fs.getContentSummary(self._hadoop_path(self / name)).getFileCount()

    def find(self, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob pattern, relative to this folder."""
        return [self._relative(status) for status in self._glob(pattern)]

    def find_last(self, pattern: str) -> str | None:
        """Return the lexicographically last relative path that matches a glob pattern, or None."""
        matches = self._glob(pattern)
        return self._relative(matches[len(matches) - 1]) if matches else None

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._hadoop_path(self / name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Raise `FileExistsError` if it already exists."""
        with self.drafting(name) as temp_path:
            stream = self._fs.create(self._hadoop_path(temp_path), False)
            try:
                stream.write(text.encode())
            finally:
                stream.close()

    @contextmanager
    def drafting(self, name: str) -> Iterator[str]:
        """Yield a hidden temp path for a file or folder, then atomically rename it to `name`."""
        target = self._hadoop_path(self / name)
        temp_path = self._hadoop_path(target.getParent(), f".{uuid.uuid4().hex}.draft")
        yield temp_path.toString()
        if self._fs.exists(target) or not self._fs.rename(temp_path, target):
            raise FileExistsError(self / name)

    def _glob(self, pattern: str):
        return (
            self._fs.globStatus(
                self._hadoop_path(f"{escape_glob(self.path)}/{pattern}")
            )
            or []
        )

    def _relative(self, status) -> str:
        return status.getPath().toString().removeprefix(f"{self.path}/")
