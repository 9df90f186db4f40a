"""Fixed-point solver where each value is its base plus a damped average of its neighbours' values.

Uses distributed iteration with Chebyshev step sizes. Plain iteration scales the error by `damping`
per step. At a damping of 0.8, Chebyshev steps scale it by 0.5 and need a third as many shuffles.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    isnotnull,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    when,
)

from courtbook.operators.execution import max_group_rows, partitioned_once
from courtbook.sources.workspace import materialize

_STEPS_PER_CYCLE = 13

# Achievable precision when summing doubles, relative to the largest value.
_PRECISION = 1e-13


class NoConvergenceError(RuntimeError):
    """Raised when the error stops decreasing before reaching the tolerance."""


def solve_damped_averages(
    edges: DataFrame, system_keys: Sequence[str], damping: float, tolerance: float
) -> DataFrame:
    """Compute the fixed-point `value` of each `node` per `system_keys` group, within `tolerance`.

    `edges` has `node`, `neighbour`, a positive `weight` and an `amount`, with one row per direction
    and symmetric weights. A node's value is
    `(sum(amount) + damping * sum(weight * neighbour_value)) / sum(weight)`. `edges` is read several
    times, so it should be materialized.

    If a system's values are too large for doubles to meet the tolerance, it is solved to 13 digits.
    """
    if not 0 < damping < 1:
        raise ValueError(f"damping must be between 0 and 1, got {damping}")
    nodes = _index_nodes(edges, system_keys)
    materialized_terms = materialize(
        _build_residual_terms(edges, nodes, system_keys, damping), "terms"
    )
    angles = [
        math.pi * (step + 0.5) / _STEPS_PER_CYCLE for step in range(_STEPS_PER_CYCLE)
    ]
    step_sizes = [1 / (1 - damping * math.cos(angle)) for angle in angles]
    error_bound = F.max(F.abs("residual")) * damping / (1 - damping)
    allowed_error = greatest(lit(tolerance), F.max(F.abs("value")) * _PRECISION)

    values = nodes.select("id", "n_lanes", col("base").alias("value"))
    prev_error_ratio = math.inf
    with partitioned_once(materialized_terms, "sender", "lane") as terms:
        while True:
            # End each cycle with a plain fixed-point step to measure the remaining error.
            for step_size in (*step_sizes, 1.0):
                values = _update_values(terms, values, step_size)
            values = materialize(values, "values")
            solution = nodes.join(values, "id")
            system_errors = solution.groupBy(*system_keys).agg(
                (error_bound / allowed_error).alias("excess")
            )
            error_ratio = system_errors.agg(F.max("excess")).first()[0] or 0
            if error_ratio <= 1:
                return solution.select(*system_keys, "node", "value")
            if not error_ratio < prev_error_ratio:
                raise NoConvergenceError(
                    f"the error stays at {error_ratio:.3g} times the tolerance"
                )
            prev_error_ratio = error_ratio


def _index_nodes(edges: DataFrame, system_keys: Sequence[str]) -> DataFrame:
    """Assign each node a numeric `id`, its `base` and its number of salt buckets (`n_lanes`).

    High-degree nodes get several buckets, so their terms are spread across tasks to avoid skew.
    """
    n_salt_buckets = ceil(count("*") / max_group_rows(edges.sparkSession)).cast("int")
    nodes = edges.groupBy(*system_keys, "node").agg(
        F.sum("weight").alias("total_weight"),
        (F.sum("amount") / F.sum("weight")).alias("base"),
        n_salt_buckets.alias("n_lanes"),
    )
    return materialize(nodes.withColumn("id", monotonically_increasing_id()), "nodes")


def _build_residual_terms(
    edges: DataFrame, nodes: DataFrame, system_keys: Sequence[str], damping: float
) -> DataFrame:
    """Build each node's residual terms: a coefficient (`share`) per `sender`, plus the `base`."""
    senders = nodes.select(*system_keys, "node", "id", "n_lanes")
    senders = senders.toDF(*system_keys, "neighbour", "sender", "sender_lanes")
    salt = pmod(F.hash("id"), col("sender_lanes"))
    coefficient = damping * col("weight") / col("total_weight")
    neighbour_terms = (
        edges.join(nodes, [*system_keys, "node"])
        .join(senders, [*system_keys, "neighbour"])
        .select("id", "sender", salt.alias("lane"), coefficient.alias("share"))
    )
    self_terms = nodes.select("id", "base", "n_lanes").withColumns(
        {"sender": col("id"), "lane": lit(0), "share": lit(-1.0)}
    )
    return neighbour_terms.unionByName(self_terms, allowMissingColumns=True)


def _update_values(terms: DataFrame, values: DataFrame, step_size: float) -> DataFrame:
    """Run one iteration, adding `step_size` times each node's `residual` to its value."""
    salts = explode(sequence(lit(0), col("n_lanes") - 1))
    salted_values = values.select("id", salts, "value").toDF("sender", "lane", "value")
    residual = F.sum(col("share") * col("value")) + F.max("base")
    current_value = F.max(when(isnotnull("base"), col("value")))
    return (
        terms.join(salted_values, ["sender", "lane"])
        .groupBy("id")
        .agg(F.max("n_lanes"), residual, current_value + step_size * residual)
        .toDF("id", "n_lanes", "residual", "value")
    )
