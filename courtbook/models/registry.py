"""Store fitted models together with their predictions and evaluation metrics."""

import logging
from collections.abc import Callable, Iterable, Sequence
from typing import TypeVar

from pyspark.ml.functions import array_to_vector
from pyspark.ml.util import MLReadable, MLWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, lit

from courtbook.functions.arrays import explode_values
from courtbook.sources.store import Store

log = logging.getLogger(__name__)

Model = TypeVar("Model", bound=MLReadable)


def build_feature_array(columns: Sequence[Column]) -> Column:
    """Build the `features` array column, replacing nulls with 0."""
    imputed = [coalesce(column.cast("double"), lit(0.0)) for column in columns]
    return array(*imputed).alias("features")


def linear_score(coefficients: Iterable[float], intercept: float) -> Column:
    """Apply a linear model to `features` as a native expression that supports Spark codegen."""
    terms = (
        col("features")[index] * float(weight)
        for index, weight in enumerate(coefficients)
    )
    return sum(terms, lit(float(intercept)))


def build_training_set(
    df: DataFrame, label: Column, n_features: int, n_labels: int = 1
) -> DataFrame:
    """Select `features` and `label`, adding one zero-vector row per label in `range(n_labels)`.

    The extra rows act as a weak prior, so a model can be fitted on a new league with little or
    no history, in which case it makes neutral predictions.
    """
    prior_df = df.sparkSession.range(1, numPartitions=1).select(
        lit([0.0] * n_features), explode_values(map(float, range(n_labels)))
    )
    train_df = df.select("features", label.cast("double").alias("label")).union(
        prior_df
    )
    return train_df.withColumn("features", array_to_vector(col("features")))


def publish(
    store: Store,
    model: MLWritable,
    predictions: DataFrame,
    evaluate: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Save the model, its predictions and the metrics row from `evaluate` in a single commit.

    Returns the predictions read back from storage.
    """
    model_path = store.new_path("model")
    model.save(model_path)
    predictions_path = store.stage("predictions", predictions)
    saved_predictions = store.read_paths([predictions_path], predictions.schema)
    metrics = evaluate(saved_predictions).first().asDict()
    store.commit(
        {"model": [model_path], "predictions": [predictions_path]}, metrics=metrics
    )
    log.info("saved the model in %s with %s", store.folder.path, metrics)
    return saved_predictions


def load_model(store: Store, model_class: type[Model]) -> Model:
    """Load the most recently published model."""
    (path,) = store.paths("model")
    return model_class.load(path)


def read_metrics(store: Store) -> dict[str, float | None]:
    """Read the evaluation metrics of the most recently published model."""
    return store.manifest().notes["metrics"]
