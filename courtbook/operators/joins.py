"""Skew-aware joins that stay parallel on hot keys."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, xxhash64

from courtbook.operators.execution import max_group_rows
from courtbook.sources.workspace import materialize


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on `keys`, treating nulls as equal to match `groupBy` semantics."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    key_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
    ]
    join_condition = reduce(operator.and_, key_conditions, lit(True))
    return left.join(right.withColumnsRenamed(right_aliases), join_condition, how).drop(
        *right_aliases.values()
    )


def split_by_group_size(
    rows: DataFrame, keys: Sequence[str], superset: DataFrame | None = None
) -> tuple[DataFrame, DataFrame | None]:
    """Split `rows` into groups that fit in one task and oversized groups (None if there are none).

    Computing group sizes scans the keys of `rows` once, or those of a cheaper `superset` if given.
    """
    group_sizes = (rows if superset is None else superset).groupBy(*keys).count()
    hot_keys = group_sizes.filter(col("count") > max_group_rows(rows.sparkSession))
    if hot_keys.isEmpty():
        return rows, None
    hot_keys = materialize(hot_keys, "large-groups")
    return null_safe_join(rows, hot_keys, keys, "left_anti"), null_safe_join(
        rows, hot_keys, keys, "left_semi"
    )


def join_summary(
    rows: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `rows` to a `summary` that was just aggregated by the same `keys`.

    Spark's skew join optimisation only applies when both sides come directly from a shuffle, but
    the aggregate is already partitioned by `keys`. Adding a hash of the keys to the join key forces
    the summary through its own shuffle. A small summary is still broadcast instead.
    """
    key_hash = xxhash64(*keys)
    left, right = (df.withColumn("_key_hash", key_hash) for df in (rows, summary))
    return left.join(right, [*keys, "_key_hash"], how).drop("_key_hash")
