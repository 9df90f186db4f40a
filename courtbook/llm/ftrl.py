"""FTRL-proximal logistic regression over sparse binary features, for one shard of examples.

Based on McMahan et al., "Ad click prediction: a view from the trenches", 2013.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Ftrl:
    """An FTRL-proximal optimizer and its hyperparameters.

    The per-coordinate learning rate is `alpha / (beta + sqrt(sum of squared gradients))`. A weight
    is exactly zero until the magnitude of its accumulated gradient exceeds `l1`. The bias is an
    extra coordinate that is present in every example and is not regularized.
    """

    alpha: float = 1.0
    beta: float = 0.5
    l1: float = 2.0
    l2: float = 0.0
    epochs: int = 12
    batch_size: int = 16

    def fit(
        self,
        examples: Sequence[np.ndarray],
        labels: np.ndarray,
        feature_values: np.ndarray,
    ) -> tuple[np.ndarray, float]:
        """Fit the model and return each feature's log-odds contribution and the bias.

        Each example is an array of distinct feature indices into `feature_values`.
        """
        bias_idx = len(feature_values)
        feature_values = np.append(feature_values, 1)
        z, grad_sq_sum = np.zeros((2, len(feature_values)))

        def compute_weights(features: np.ndarray) -> np.ndarray:
            is_regularized = features != bias_idx
            thresholded_z = np.maximum(
                np.abs(z[features]) - self.l1 * is_regularized, 0
            )
            denominator = (
                self.beta + np.sqrt(grad_sq_sum[features])
            ) / self.alpha + self.l2 * is_regularized
            return -np.sign(z[features]) * thresholded_z / denominator

        batches = []
        for start in range(0, len(examples), self.batch_size):
            batch_slice = slice(start, start + self.batch_size)
            batch_examples = [
                np.append(example, bias_idx) for example in examples[batch_slice]
            ]
            features, inverse_indices = np.unique(
                np.concatenate(batch_examples), return_inverse=True
            )
            sizes = np.fromiter(map(len, batch_examples), np.int64)
            batches.append(
                (
                    features.astype(np.int32),
                    inverse_indices.astype(np.int32),
                    sizes,
                    labels[batch_slice],
                )
            )

        for _ in range(self.epochs):
            for features, inverse_indices, sizes, targets in batches:
                weights = compute_weights(features)
                inputs = feature_values[features]
                margins = np.add.reduceat(
                    (weights * inputs)[inverse_indices], np.cumsum(sizes) - sizes
                )
                errors = np.repeat(sigmoid(margins) - targets, sizes)
                gradient = np.bincount(inverse_indices, errors) * inputs
                new_grad_sq_sum = grad_sq_sum[features] + gradient**2
                sigma = (
                    np.sqrt(new_grad_sq_sum) - np.sqrt(grad_sq_sum[features])
                ) / self.alpha
                z[features] += gradient - sigma * weights
                grad_sq_sum[features] = new_grad_sq_sum
        weights = compute_weights(np.arange(len(feature_values))) * feature_values
        return weights[:bias_idx], float(weights[bias_idx])


def log_count_ratios(
    examples: Sequence[np.ndarray], labels: np.ndarray, n_features: int
) -> np.ndarray:
    """Return each feature's absolute log-count ratio between the positive and negative classes.

    Used as feature values, these let rare but discriminative features overcome the L1 penalty before
    the common features they co-occur with (Wang and Manning, "Baselines and bigrams", 2012).
    """
    counts = np.zeros((2, n_features))
    for example, label in zip(examples, labels):
        counts[int(label), example] += 1
    totals = counts.sum(axis=1, keepdims=True) + 1
    # Smooth with a pseudocount of one in the minority class, scaled proportionally for the other.
    negative, positive = counts / totals + 1 / totals.min()
    return np.abs(np.log(positive / negative))


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))
