"""Skew-aware window functions.

A standard window sends each group to one task, which stalls when a placeholder ID or one club holds
a third of a table. `OrderedGroups` computes group sizes first and uses a standard window for groups
that fit in a task. Oversized groups are range-partitioned into slices that run in parallel, and one
summary row per slice carries running totals and lag/lead values across slice boundaries. Both paths
produce the same results.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_if,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from courtbook.operators.execution import max_group_rows
from courtbook.operators.joins import null_safe_join, split_by_group_size
from courtbook.sources.workspace import materialize

ROW_NO = "row_no"

_SLICE = "_slice"
_POSITION = "_position"
_CARRY = "_carry"


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by `keys` and sorted within each group by `order`, which must have no ties."""

    keys: Sequence[str]
    order: Sequence[Column | str]
    ordinary: DataFrame
    sliced: DataFrame | None = None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[Column | str],
        superset: DataFrame | None = None,
    ) -> "OrderedGroups":
        """Compute group sizes from `df` or a cheaper `superset`, and slice oversized groups."""
        ordinary, oversized = split_by_group_size(df, keys, superset)
        if oversized is None:
            return cls(keys, order_by, ordinary)

        n_slices = math.ceil(oversized.count() / max_group_rows(df.sparkSession))
        # Range boundaries are sampled, so materialize the slices to keep them stable across uses.
        sliced = materialize(
            oversized.repartitionByRange(n_slices, *keys, *order_by)
            .sortWithinPartitions(*keys, *order_by)
            .withColumn(_SLICE, spark_partition_id())
            .withColumn(_POSITION, monotonically_increasing_id()),
            "slices",
        )
        return cls(keys, order_by, ordinary, sliced)

    @property
    def rows(self) -> DataFrame:
        """All rows, with the columns added so far."""
        if self.sliced is None:
            return self.ordinary
        return self.ordinary.unionByName(self.sliced.drop(_SLICE, _POSITION))

    def with_row_number(self, name: str = ROW_NO) -> "OrderedGroups":
        """Add a 1-based row number within each group."""
        return self.with_running_count(name, lit(True))

    def with_running_count(self, name: str, condition: Column) -> "OrderedGroups":
        """Add a running count of rows matching `condition`, including the current row."""
        count = count_if(condition)

        def compute_running_count(window: WindowSpec, offset: Column) -> Column:
            local_count = count.over(
                window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            )
            return (local_count + coalesce(offset, lit(0))).cast("int")

        def sum_preceding_counts(slice_window: WindowSpec) -> Column:
            return F.sum(count).over(
                slice_window.rowsBetween(Window.unboundedPreceding, -1)
            )

        return self._with_column(name, compute_running_count, sum_preceding_counts)

    def with_previous(self, name: str, value: Column) -> "OrderedGroups":
        """Add the previous row's `value` (lag); null for the first row of a group."""
        return self._with_neighbour(name, value, lag, max_by)

    def with_next(self, name: str, value: Column) -> "OrderedGroups":
        """Add the next row's `value` (lead); null for the last row of a group."""
        return self._with_neighbour(name, value, lead, min_by)

    def _with_neighbour(
        self,
        name: str,
        value: Column,
        shift_fn: Callable[..., Column],
        boundary_fn: Callable[..., Column],
    ) -> "OrderedGroups":
        def get_adjacent_row_value(
            window: WindowSpec, boundary_value: Column
        ) -> Column:
            has_neighbour = shift_fn(lit(True)).over(window)
            return when(has_neighbour, shift_fn(value).over(window)).otherwise(
                boundary_value
            )

        def get_adjacent_slice_value(slice_window: WindowSpec) -> Column:
            return shift_fn(boundary_fn(value, _POSITION)).over(slice_window)

        return self._with_column(name, get_adjacent_row_value, get_adjacent_slice_value)

    def _with_column(
        self,
        name: str,
        value_fn: Callable[[WindowSpec, Column], Column],
        carry_fn: Callable[[WindowSpec], Column],
    ) -> "OrderedGroups":
        """Add `value_fn(window, carry)`; `carry_fn` computes the carry-over from other slices."""
        by_group = Window.partitionBy(*self.keys)
        ordinary = self.ordinary.withColumn(
            name, value_fn(by_group.orderBy(*self.order), lit(None))
        )
        if self.sliced is None:
            return replace(self, ordinary=ordinary)

        slice_keys = [*self.keys, _SLICE]
        carry_expr = carry_fn(by_group.orderBy(_SLICE)).alias(_CARRY)
        slice_summaries = materialize(
            self.sliced.groupBy(*slice_keys).agg(carry_expr), "carries"
        )
        by_slice = Window.partitionBy(*slice_keys).orderBy(_POSITION)
        sliced = null_safe_join(self.sliced, slice_summaries, slice_keys, "left")
        sliced = sliced.withColumn(name, value_fn(by_slice, col(_CARRY))).drop(_CARRY)
        return replace(self, ordinary=ordinary, sliced=sliced)


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    superset: DataFrame | None = None,
) -> DataFrame:
    """Add `row_no`, the 1-based row number within each group."""
    return OrderedGroups.of(df, keys, order_by, superset).with_row_number().rows


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first `limit` rows of each group, numbered in `row_no`.

    Below `windowGroupLimitThreshold`, Spark applies the limit to each input partition before the
    shuffle, so skew is not a concern. Larger limits fall back to the skew-aware `number_rows`.
    """
    if limit < 0:
        raise ValueError(f"limit must not be negative, got {limit}")
    if limit < int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        # A leading hash lets the sort order most rows without comparing their full keys.
        window = Window.partitionBy(xxhash64(*keys), *keys)
        numbered = df.withColumn(ROW_NO, row_number().over(window.orderBy(*order_by)))
    else:
        numbered = number_rows(df, keys, order_by)
    return numbered.filter(col(ROW_NO) <= limit)


def collect_in_order(item: Column, *order_by: Column | str) -> Column:
    """Aggregate `item` into an array by ascending `order_by`. Each group must fit in one value."""
    return sort_array(collect_list(struct(*order_by, item.alias("item"))))["item"]
