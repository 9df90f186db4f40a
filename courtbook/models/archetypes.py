"""Cluster playing styles with k-means on standardised per-40-minute stats."""

from collections.abc import Callable

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    lit,
    sqrt,
    stddev_pop,
)
from pyspark.sql.types import ArrayType

from courtbook.analytics.styles import STYLE_STATS, build_style_vectors
from courtbook.league import PLAYER_SEASON_KEY
from courtbook.schemas.types import BIGINT, DOUBLE, INT, TEXT, struct
from courtbook.sources.store import Store, empty_dataframe

N_ARCHETYPES = 5

# Each array has one value per entry in `STYLE_STATS`.
SCALING_SCHEMA = struct(
    n_lines=BIGINT, means=ArrayType(DOUBLE), deviations=ArrayType(DOUBLE)
)
CENTROIDS_SCHEMA = struct(archetype=INT, n_lines=BIGINT, centre=ArrayType(DOUBLE))

_ASSIGNMENTS_SCHEMA = struct(
    **dict.fromkeys(PLAYER_SEASON_KEY, TEXT), archetype=INT, distance=DOUBLE
)
_AXES = range(len(STYLE_STATS))


def _aggregate_per_axis(agg_func: Callable[[Column], Column]) -> Column:
    return array(*[agg_func(col("vector")[axis]) for axis in _AXES])


def _standardise(
    vectors: DataFrame, means: list[float], stddevs: list[float]
) -> DataFrame:
    z_scores = [
        (
            (col("vector")[axis] - means[axis]) / stddevs[axis]
            if stddevs[axis]
            else lit(0.0)
        )
        for axis in _AXES
    ]
    return vectors.withColumn("vector", array(*z_scores))


def _assign_clusters(vectors: DataFrame, n_clusters: int) -> DataFrame:
    features_df = vectors.withColumn("features", array_to_vector(col("vector")))
    k_means = KMeans(
        k=n_clusters, seed=1, maxIter=100, tol=0.01, predictionCol="archetype"
    )
    return k_means.fit(features_df).transform(features_df)


def run(
    regular_season_lines: DataFrame, store: Store, n_clusters: int = N_ARCHETYPES
) -> DataFrame:
    """Return each stat line's `archetype` and centroid `distance`; save centroids and scaling."""
    vectors = build_style_vectors(regular_season_lines)
    n_lines = count("*").alias("n_lines")
    moments = vectors.agg(
        n_lines,
        _aggregate_per_axis(avg).alias("means"),
        _aggregate_per_axis(stddev_pop).alias("deviations"),
    )
    scaling_path = store.stage("scaling", moments)
    scaling = store.read_paths([scaling_path], SCALING_SCHEMA).first()
    if not scaling.n_lines:
        store.commit({"scaling": [scaling_path], "centres": []})
        return empty_dataframe(store.spark, _ASSIGNMENTS_SCHEMA)

    vectors = _assign_clusters(
        _standardise(vectors, scaling.means, scaling.deviations), n_clusters
    )
    # K-means stops just short of full convergence, so recompute centroids from its assignments.
    centroids = vectors.groupBy("archetype").agg(
        n_lines, _aggregate_per_axis(avg).alias("centre")
    )
    store.commit(
        {"scaling": [scaling_path], "centres": [store.stage("centres", centroids)]}
    )

    distance = sqrt(
        sum((col("vector")[axis] - col("centre")[axis]) ** 2 for axis in _AXES)
    )
    assignments = vectors.join(
        broadcast(store.read("centres", CENTROIDS_SCHEMA)), "archetype"
    )
    return assignments.select(
        *PLAYER_SEASON_KEY, "archetype", distance.alias("distance")
    )
