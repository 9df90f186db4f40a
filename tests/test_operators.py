import math
import random
from itertools import accumulate, groupby, pairwise

import numpy as np
import pytest
from pyspark.sql.functions import col, count, desc, when

from courtbook.operators.execution import partitioned_once, run_concurrently
from courtbook.operators.fixed_point import NoConvergenceError, solve_damped_averages
from courtbook.operators.graph import connected_components, compute_hop_counts
from courtbook.operators.joins import join_summary
from courtbook.operators.latest import latest_per_key
from courtbook.operators.neighbours import nearest_neighbours
from courtbook.operators.ordered import OrderedGroups, top_per_group
from tests.support.frames import (
    to_multiset,
    make_df,
    get_executed_plan,
    settings,
    collect_tuples,
)


@pytest.mark.parametrize("partitions", [1, 5])
def test_latest_per_key_returns_entire_row_regardless_of_partitioning(
    spark, partitions
):
    rows = [
        ("a", None, "z"),
        ("a", 2, None),
        ("a", 1, "old"),
        ("b", 1, "x"),
        ("b", 1, "y"),
        (None, None, "n"),
    ]
    versions_df = make_df(
        spark, "key string, time int, value string", rows
    ).repartition(partitions)
    latest_df = latest_per_key(versions_df, ["key"], ["time"], count("*").alias("n"))
    assert to_multiset(latest_df) == to_multiset(
        [("a", 2, None, 3), ("b", 1, "y", 2), (None, None, "n", 1)]
    )


@pytest.fixture
def skewed(spark):
    choice = random.Random(1).choice
    group_sizes = {"hot": 60, None: 20, "edge": 7, "small": 1}
    rows = [
        (key, time, choice([None, 0, 1, 2]))
        for key, n in group_sizes.items()
        for time in range(n, 0, -1)
    ]
    return rows, make_df(spark, "key string, time int, value int", rows).repartition(3)


def test_sliced_windows_match_unsliced_windows(skewed, tiny_groups):
    rows, df = skewed
    groups = (
        OrderedGroups.of(df, ["key"], [desc("time")])
        .with_row_number()
        .with_running_count("ones", col("value") == 1)
        .with_previous("before", col("value"))
        .with_next("after", col("value"))
    )
    expected = []
    for _, group_rows in groupby(rows, lambda row: row[0]):
        group_rows = list(group_rows)
        values = [None, *[row[2] for row in group_rows], None]
        running_counts = list(accumulate(int(value == 1) for value in values))
        expected += [
            (*row, n, running_counts[n], values[n - 1], values[n + 1])
            for n, row in enumerate(group_rows, 1)
        ]
    assert to_multiset(groups.rows) == to_multiset(expected)


def test_only_large_groups_are_sliced_and_slice_size_is_bounded(skewed, tiny_groups):
    slice_sizes = to_multiset(
        OrderedGroups.of(skewed[1], ["key"], ["time"]).sliced, "key", "_slice"
    )
    assert {key for key, _ in slice_sizes} == {"hot", None}
    assert max(slice_sizes.values()) <= 14


@pytest.mark.parametrize("threshold", ["1000", "2"])
def test_top_per_group_with_and_without_limit_pushdown(
    spark, skewed, tiny_groups, threshold
):
    rows, df = skewed
    with settings(spark, {"spark.sql.optimizer.windowGroupLimitThreshold": threshold}):
        top_df = top_per_group(df, ["key"], ["time"], 3)
        assert to_multiset(top_df) == to_multiset(
            [(*row, row[1]) for row in rows if row[1] <= 3]
        )
        assert ("Partial" in get_executed_plan(top_df)) == (threshold == "1000")


def test_join_summary_uses_skew_join_for_hot_key(spark):
    id_col = col("id")
    df = spark.range(60_000, numPartitions=6).withColumn(
        "key", when(id_col % 3 > 0, id_col).otherwise(0)
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with settings(spark, skew_join_conf):
        joined_df = join_summary(df, df.groupBy("key").count(), ["key"], "left")
        assert to_multiset(row[2] for row in collect_tuples(joined_df)) == {
            1: 40_000,
            20_000: 20_000,
        }
        assert "skew=true" in get_executed_plan(joined_df)


def test_hop_counts_follow_directed_edges_and_handle_cycles(spark):
    edges = [(0, 1), (1, 2), (2, 0), (2, 3), (0, 2), (0, 2), (3, 3), (3, 4), (8, 0)]
    start_nodes_df = make_df(spark, "node int", [(0,), (0,), (9,)])
    hops_df = compute_hop_counts(
        make_df(spark, "source int, target int", edges), start_nodes_df
    )
    assert to_multiset(hops_df) == to_multiset(
        [(0, 0), (9, 0), (1, 1), (2, 1), (3, 2), (4, 3)]
    )


@pytest.mark.parametrize("batch_size", ["1", "50"])
def test_connected_components_of_long_chain_star_and_pair(spark, batch_size):
    chain, star = range(300), range(1000, 1200)
    edges = [
        *pairwise(chain),
        *[(spoke, star[0]) for spoke in star],
        (-1, -2),
        (-2, -1),
        (-9, -9),
    ]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_size}):
        components_df = connected_components(
            make_df(spark, "source int, target int", edges)
        )
    nodes_by_component = {}
    for node, component in collect_tuples(components_df):
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == [
        [-2, -1],
        list(chain),
        list(star),
    ]


def test_damped_averages_match_exact_solution_for_large_skewed_and_small_systems(
    spark, tiny_groups
):
    rng = np.random.default_rng(3)
    weights = np.triu(rng.integers(1, 4, (40, 40)) * (rng.random((40, 40)) < 0.05), 1)
    weights[0, 1:38], weights[:, 38:], weights[38, 39] = 1, 0, 2
    weights += weights.T
    amounts = rng.integers(-50, 50, (40, 40)) * (weights > 0)
    edges = [(a, b, weights[a, b], amounts[a, b]) for a, b in zip(*weights.nonzero())]

    schema = "node bigint, neighbour bigint, weight bigint, amount bigint"
    edges_df = make_df(spark, schema, edges).withColumn("is_small", col("node") >= 38)
    actual = dict(
        collect_tuples(
            solve_damped_averages(edges_df, ["is_small"], 0.8, 1e-6), "node", "value"
        )
    )
    expected = np.linalg.solve(
        np.diag(weights.sum(axis=1)) - 0.8 * weights, amounts.sum(axis=1)
    )
    assert actual == pytest.approx(dict(enumerate(expected)), abs=1e-6)


def test_damped_averages_raise_on_non_convergence(spark):
    directed_cycle = [(n, (n + 1) % 4, 1, n) for n in range(4)]
    edges_df = make_df(
        spark, "node int, neighbour int, weight int, amount int", directed_cycle
    )
    with pytest.raises(NoConvergenceError):
        solve_damped_averages(edges_df, [], 0.9, 1e-6)


def test_partitioned_once_avoids_reshuffle_on_join(spark):
    df = spark.range(100).select((col("id") % 7).alias("key"))
    no_broadcast = settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"})
    with no_broadcast, partitioned_once(df, "key") as partitioned_df:
        assert (
            get_executed_plan(
                partitioned_df.join(spark.range(3).toDF("key"), "key")
            ).count("ENSURE_REQUIREMENTS")
            == 1
        )


def test_nearest_neighbours_match_brute_force(spark, tiny_groups):
    rng = random.Random(5)

    def make_random_vector():
        return [rng.gauss(0, 9), float(rng.randrange(3)), rng.expovariate(1)]

    points = [
        *[("big", f"o{n // 3}", make_random_vector()) for n in range(300)],
        *[("big", f"copy{n // 2}", [1.0, 1.0, 1.0]) for n in range(150)],
        *[("big", "hermit", [500.0 + n, 0.0, 0.0]) for n in range(30)],
        *[("few", owner, make_random_vector()) for owner in "aab"],
        ("alone", "a", make_random_vector()),
    ]
    rows = [(point_id, *point) for point_id, point in enumerate(points)]
    points_df = make_df(
        spark, "id int, space string, owner string, vector array<double>", rows
    )
    neighbours_by_id = {point_id: [] for point_id, *_ in rows}
    neighbours_df = nearest_neighbours(points_df, 3, k=4, cell_size=25)
    for point_id, neighbour_id, distance, row_no in collect_tuples(
        neighbours_df.orderBy("row_no")
    ):
        assert (
            points[point_id][0] == points[neighbour_id][0]
            and points[point_id][1] != points[neighbour_id][1]
        )
        assert distance == pytest.approx(
            math.dist(points[point_id][2], points[neighbour_id][2])
        )
        neighbours_by_id[point_id].append((neighbour_id, distance))
        assert row_no == len(dict(neighbours_by_id[point_id]))

    for point_id, space, owner, vector in rows:
        distances = sorted(
            math.dist(vector, v) for s, o, v in points if s == space and o != owner
        )
        assert [
            distance for _, distance in neighbours_by_id[point_id]
        ] == pytest.approx(distances[:4])


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    results = []

    def divide_row_count(divisor):
        results.append(spark.range(6).count() // divisor)

    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, divide_row_count, [0, 2, 3])
    assert sorted(results) == [2, 3]
