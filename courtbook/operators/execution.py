"""Execution tuning helpers that do not affect query results."""

import re
from collections.abc import Callable, Collection, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, explode

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_GROUP_ROWS_SETTING = "spark.courtbook.maxGroupRows"
_DEFAULT_MAX_GROUP_ROWS = 200_000

_SMALL_SPLIT_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": 16 * 2**20,
    "spark.sql.files.openCostInBytes": 256 * 2**10,
}


def max_group_rows(spark: SparkSession) -> int:
    """Return the maximum rows per key that one task may process before the key is split."""
    return int(spark.conf.get(MAX_GROUP_ROWS_SETTING, None) or _DEFAULT_MAX_GROUP_ROWS)


def _parse_byte_size(size: str) -> int:
    """Convert a Spark size string, such as "32m", to bytes."""
    number, unit = re.match(r"(\d+)([kmgtp]?)", size.strip().lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")


@contextmanager
def small_splits(spark: SparkSession) -> Iterator[None]:
    """Temporarily reduce the session's input split size, keeping settings that are already lower.

    Messages expand to over ten times their compressed size, so a task that sorts a regular-sized
    split spills all of it to disk.
    """
    current = {key: spark.conf.get(key) for key in _SMALL_SPLIT_SETTINGS}
    oversized = {
        key: size
        for key, size in current.items()
        if _parse_byte_size(size) > _SMALL_SPLIT_SETTINGS[key]
    }
    for key in oversized:
        spark.conf.set(key, _SMALL_SPLIT_SETTINGS[key])
    try:
        yield
    finally:
        for key, size in oversized.items():
            spark.conf.set(key, size)


def with_column_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column so that it is evaluated only once per row.

    The optimizer inlines a regular column's expression into every filter on it, but does not
    push those filters through a generator.
    """
    return df.select("*", explode(array(expr)).alias(name))


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Collection[Item]
) -> dict[Item, Result]:
    """Run a Spark action for each item concurrently, waiting for all before raising any failure."""
    with ThreadPoolExecutor(max_workers=max(len(items), 1)) as pool:
        futures = {
            item: pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        }
    return {item: future.result() for item, future in futures.items()}


@contextmanager
def partitioned_once(df: DataFrame, *keys: str) -> Iterator[DataFrame]:
    """Cache `df` partitioned and sorted by `keys`, so repeated joins on them shuffle only the other
    side. Partitions lost with an executor are recomputed from `df`, which should be materialized.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cached_df = (
        df.repartition(n_partitions, *keys).sortWithinPartitions(*keys).persist()
    )
    try:
        # The planner only sees the output partitioning once the cache is populated.
        cached_df.count()
        yield cached_df
    finally:
        cached_df.unpersist()
