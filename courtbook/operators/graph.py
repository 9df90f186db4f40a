"""Graph algorithms over an edge list with `source` and `target` columns."""

from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    least,
    lit,
    to_json,
    xxhash64,
)

from courtbook.operators.execution import partitioned_once
from courtbook.schemas.types import BIGINT, INT, extend, struct
from courtbook.sources.workspace import materialize, new_work_folder


def node_id(*key_cols: str) -> Column:
    """Encode a composite key of string columns as a single unambiguous node ID."""
    return to_json(array(*key_cols))


def compute_hop_counts(edges: DataFrame, start_nodes: DataFrame) -> DataFrame:
    """Return each `node` reachable from `start_nodes` by directed edges, with its minimum `depth`.

    Runs a breadth-first search that checkpoints each level, so executor loss recomputes at most one
    level. `edges` should be materialized. It is shuffled once, regardless of the number of levels.
    """
    spark = edges.sparkSession
    levels_dir = new_work_folder(spark, "levels")
    frontier = start_nodes.select("node").distinct()
    level_schema = frontier.schema
    with partitioned_once(
        edges.select("source", col("target").alias("node")), "source"
    ) as cached_edges:
        for depth in count():
            level_path = f"{levels_dir}/depth={depth}"
            frontier.write.parquet(level_path)
            level_nodes = (
                spark.read.schema(level_schema).parquet(level_path).toDF("source")
            )
            visited = spark.read.schema(extend(level_schema, depth=INT)).parquet(
                levels_dir
            )
            if level_nodes.isEmpty():
                return visited
            neighbours = (
                cached_edges.join(level_nodes, "source", "left_semi")
                .select("node")
                .distinct()
            )
            frontier = neighbours.join(visited, "node", "left_anti")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` connected to another node with a representative node as its `component`.

    Each iteration merges every node into the lowest-ranked node it is found to be connected to,
    then contracts the graph over the resulting groups. Ranks are hashes reseeded on each iteration,
    so even a long chain shrinks by a constant factor each time (Bögeholz, Brand and Todor,
    "In-database connected component analysis", 2020). Edges are treated as undirected.
    """
    mappings = []
    edges = _simplify_edges(edges)
    while not mappings or not edges.isEmpty():
        mapping = materialize(
            _find_min_reachable_nodes(edges, seed=len(mappings)), "groups"
        )
        mappings.append(mapping)
        for endpoint in ("source", "target"):
            edges = edges.join(mapping.withColumnRenamed("node", endpoint), endpoint)
            edges = edges.withColumn(endpoint, col("component")).drop("component")
        edges = _simplify_edges(edges)

    # Compose the mappings in reverse order so that the large tables are joined only once.
    components = mappings.pop()
    for mapping in reversed(mappings):
        final_labels = components.toDF("component", "final")
        components = mapping.join(final_labels, "component", "left").select(
            "node", coalesce("final", "component").alias("component")
        )
    return components


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Normalise edge direction and drop self-loops and duplicates."""
    endpoints = ("source", "target")
    ordered = edges.select(
        least(*endpoints).alias("source"), greatest(*endpoints).alias("target")
    )
    return materialize(
        ordered.where(col("source") != col("target")).distinct(), "edges"
    )


def _find_min_reachable_nodes(edges: DataFrame, seed: int) -> DataFrame:
    """Map each `node` to the lowest-ranked node reachable within any single batch of edges.

    Checking only direct neighbours would work, but traversing each batch saves most iterations.
    """

    def find_batch_components(batch: pd.DataFrame) -> pd.DataFrame:
        endpoints, nodes = pd.factorize(pd.concat([batch["source"], batch["target"]]))
        ranks = np.empty(len(nodes), np.int64)
        ranks[endpoints] = np.concatenate([batch["source_rank"], batch["target_rank"]])
        rank_order = np.argsort(ranks)
        nodes = nodes[rank_order]
        ranks = ranks[rank_order]
        endpoints = np.argsort(rank_order)[endpoints].reshape(2, -1)

        # Vectorised union-find: hook each tree to its lowest neighbour, flatten by pointer jumping.
        roots = np.arange(len(nodes))
        while endpoints.size:
            np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
            while (roots != (grandparents := roots[roots])).any():
                roots = grandparents
            endpoints = roots[endpoints]
            endpoints = endpoints[:, endpoints[0] != endpoints[1]]
        return pd.DataFrame(
            {"node": nodes, "rank": ranks[roots], "component": nodes[roots]}
        )

    node_type = edges.schema["source"].dataType
    schema = struct(node=node_type, rank=BIGINT, component=node_type)
    return (
        edges.withColumns(
            {
                f"{endpoint}_rank": xxhash64(lit(seed), endpoint)
                for endpoint in edges.columns
            }
        )
        .mapInPandas(lambda batches: map(find_batch_components, batches), schema)
        .groupBy("node")
        .agg(F.min(F.struct("rank", "component"))["component"].alias("component"))
    )
