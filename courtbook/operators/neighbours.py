"""Exact k-nearest-neighbour search on low-dimensional vectors, without an all-pairs comparison.

A space-partitioning tree assigns points to cells of bounded size. Each tree level is a DataFrame,
so neither the points nor the tree are collected on one machine. Each point first searches its own
cell to get a search radius, then searches only the other cells that intersect that radius.
"""

import math
from itertools import pairwise

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    ceil,
    col,
    count,
    dense_rank,
    explode,
    get,
    greatest,
    lit,
    pmod,
    posexplode,
    sequence,
    stddev_pop,
    when,
)

from courtbook.operators import nearest_in_cell
from courtbook.operators.execution import max_group_rows
from courtbook.operators.joins import join_summary
from courtbook.operators.ordered import top_per_group
from courtbook.schemas.types import DOUBLE, struct
from courtbook.sources.workspace import materialize

cloudpickle.register_pickle_by_value(nearest_in_cell)

DEFAULT_CELL_SIZE = 4_096

# Standard normal quartiles (z-scores), used to split a cell along its highest-variance axis.
_QUARTILES = (-0.6745, 0.0, 0.6745)
_N_SLABS = len(_QUARTILES) + 1
_MAX_DEPTH = 30
_CELL_KEYS = ["space", "cell"]


def nearest_neighbours(
    points: DataFrame, dimensions: int, k: int, cell_size: int = DEFAULT_CELL_SIZE
) -> DataFrame:
    """Return each point's `k` nearest neighbours as `id`, `other_id`, `distance` and `row_no`.

    `points` must have non-null `id` (unique), `vector`, `space` and `owner` columns. Only points
    in the same space and with a different owner qualify as neighbours.
    """
    candidates, duplicate_matches = _split_duplicate_vectors(points, k)
    tree, candidates = _build_tree(candidates, dimensions, cell_size)
    same_cell_matches = _search_cells(
        candidates.withColumn("radius", lit(math.inf)), candidates, k
    )
    matches = duplicate_matches
    if tree:
        same_cell_matches = materialize(same_cell_matches, "neighbours")
        radius = when(count("*") == k, F.max("distance")).alias("radius")
        queries = candidates.join(
            same_cell_matches.groupBy("id").agg(radius), "id", "left"
        )
        replicas = _replicate_to_nearby_cells(
            queries.fillna(math.inf, "radius"), tree, dimensions
        )
        matches = matches.unionByName(
            _search_cells(*_salt_cells(replicas, candidates), k, "lane")
        )
    return top_per_group(
        matches.unionByName(same_cell_matches), ["id"], ["distance", "other_id"], k
    )


def _split_duplicate_vectors(points: DataFrame, k: int) -> tuple[DataFrame, DataFrame]:
    """Return the points to search and the neighbours of the excluded duplicate vectors.

    Identical vectors cannot be split across cells. Keeping the copies from `k + 1` owners is enough
    for any query, and each remaining duplicate has its neighbours among them, at distance 0.
    """
    vector_keys = ["space", "vector"]
    ranked = points.withColumn(
        "rank", dense_rank().over(Window.partitionBy(*vector_keys).orderBy("owner"))
    )
    candidates = materialize(ranked.filter(col("rank") <= k + 1), "points")
    last_owners = candidates.filter(col("rank") == k + 1).select(
        *vector_keys, col("owner").alias("last_owner")
    )
    representatives = top_per_group(
        candidates.join(last_owners.distinct(), vector_keys), vector_keys, ["id"], k
    )
    duplicate_matches = (
        points.join(
            representatives.select(
                *vector_keys, "last_owner", col("id").alias("other_id")
            ),
            vector_keys,
        )
        .filter(col("owner") > col("last_owner"))
        .select("id", "other_id", lit(0.0).alias("distance"))
    )
    return candidates.drop("rank"), duplicate_matches


def _build_tree(
    points: DataFrame, dimensions: int, cell_size: int
) -> tuple[list[DataFrame], DataFrame]:
    """Return each tree level's splits (`axis`, `cuts`) and the points with their leaf `cell`."""

    def build_axis_split(axis: int) -> Column:
        value = col("vector")[axis]
        stddev, mean = stddev_pop(value), avg(value)
        boundaries = array(*[mean + quartile * stddev for quartile in _QUARTILES])
        return F.struct(
            stddev.alias("width"), lit(axis).alias("axis"), boundaries.alias("cuts")
        )

    best_split = array_max(array(*map(build_axis_split, range(dimensions))))
    coordinate = get("vector", "axis")
    slab_index = sum(
        (coordinate > col("cuts")[i]).cast("int") for i in range(_N_SLABS - 1)
    )

    tree: list[DataFrame] = []
    points = points.withColumn("cell", lit(1).cast("bigint"))
    while len(tree) < _MAX_DEPTH:
        cell_stats = points.groupBy(*_CELL_KEYS).agg(
            count("*").alias("size"), best_split.alias("widest")
        )
        oversized_cells = cell_stats.filter(
            (col("size") > cell_size) & (col("widest.width") > 0)
        )
        splits = materialize(
            oversized_cells.select(*_CELL_KEYS, "widest.axis", "widest.cuts"), "splits"
        )
        if splits.isEmpty():
            break
        tree.append(splits)
        points = points.join(splits, _CELL_KEYS, "left").withColumn(
            "cell", _child_cell_id(slab_index)
        )
        points = points.drop("axis", "cuts")
    return tree, materialize(points, "points") if len(tree) > 1 else points


def _child_cell_id(slab_index: Column) -> Column:
    """Return the child cell ID for `slab_index`, or the current ID if the cell is a leaf."""
    return when(col("axis").isNull(), col("cell")).otherwise(
        col("cell") * _N_SLABS + slab_index
    )


def _replicate_to_nearby_cells(
    queries: DataFrame, tree: list[DataFrame], dimensions: int
) -> DataFrame:
    """Replicate each query point to every other cell that is closer than its search radius."""
    gap_columns = [f"gap_{axis}" for axis in range(dimensions)]
    coordinate = get("vector", "axis")
    boundaries = [
        lit(-math.inf),
        *[col("cuts")[i] for i in range(_N_SLABS - 1)],
        lit(math.inf),
    ]
    slab_distances = [
        greatest(low - coordinate, coordinate - high)
        for low, high in pairwise(boundaries)
    ]
    child_distances = when(col("axis").isNull(), lit([0.0])).otherwise(
        array(*slab_distances)
    )
    updated_gaps = {
        name: greatest(name, when(col("axis") == axis, col("to_slab")))
        for axis, name in enumerate(gap_columns)
    }
    is_within_radius = sum(col(name) ** 2 for name in gap_columns) < col("radius") ** 2

    replicas = queries.withColumnRenamed("cell", "home").withColumns(
        {"cell": lit(1).cast("bigint"), **dict.fromkeys(gap_columns, lit(0.0))}
    )
    for splits in tree:
        replicas = (
            replicas.join(splits, _CELL_KEYS, "left")
            .select("*", posexplode(child_distances).alias("slab", "to_slab"))
            .withColumns({"cell": _child_cell_id(col("slab")), **updated_gaps})
            .filter(is_within_radius)
            .drop("axis", "cuts", "slab", "to_slab")
        )
    return replicas.filter(col("cell") != col("home"))


def _salt_cells(
    queries: DataFrame, candidates: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Salt each cell's queries into task-sized buckets (`lane`); replicate candidates to each."""
    queries = materialize(
        queries.select(*_CELL_KEYS, "id", "owner", "vector", "radius"), "visitors"
    )
    n_salts = ceil(count("*") / max_group_rows(queries.sparkSession)).cast("int")
    salt_counts = queries.groupBy(*_CELL_KEYS).agg(n_salts.alias("n_lanes"))
    exploded_salts = explode(sequence(lit(0), col("n_lanes") - 1))
    return (
        join_summary(queries, salt_counts, _CELL_KEYS).withColumn(
            "lane", pmod(F.hash("id"), "n_lanes")
        ),
        candidates.join(salt_counts, _CELL_KEYS).withColumn("lane", exploded_salts),
    )


def _search_cells(
    queries: DataFrame, candidates: DataFrame, k: int, *salt_columns: str
) -> DataFrame:
    keys = [*_CELL_KEYS, *salt_columns]
    # The search is CPU-heavy for its input size, so AQE must not coalesce its partitions.
    n_partitions = int(queries.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def group_by_cell(points: DataFrame, *extra_columns: str) -> GroupedData:
        # Both sides of the cogroup share a source, so alias the columns to disambiguate them.
        columns = [
            col(name).alias(name)
            for name in (*keys, "id", "owner", "vector", *extra_columns)
        ]
        return points.select(*columns).repartition(n_partitions, *keys).groupBy(*keys)

    id_type = candidates.schema["id"].dataType
    return (
        group_by_cell(queries, "radius")
        .cogroup(group_by_cell(candidates))
        .applyInArrow(
            lambda query_table, candidate_table: nearest_in_cell.search(
                query_table, candidate_table, k
            ),
            struct(id=id_type, other_id=id_type, distance=DOUBLE),
        )
    )
