"""Logistic regression trained with FTRL-Proximal (McMahan et al., 2013) on one bounded shard of sparse examples."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from fairstop.llm import arrays


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal optimizer with per-coordinate learning rate `alpha / (beta + sqrt(sum of squared gradients))`.

    L1 regularization keeps a weight at exactly zero until its accumulated gradient exceeds `l1` in magnitude. Training
    runs `passes` epochs in mini-batches of `batch_size`, with extra epochs on a small shard to reach `min_updates`.
    """

    alpha: float = 4.0
    beta: float = 1.0
    l1: float = 0.5
    l2: float = 0.01
    passes: int = 5
    min_updates: int = 3000
    batch_size: int = 32

    def fit(
        self,
        offsets: np.ndarray,
        features: np.ndarray,
        values: np.ndarray,
        labels: np.ndarray,
    ) -> np.ndarray:
        """Fit the model and return one weight per feature.

        Example `i` has the feature IDs `features[offsets[i]:offsets[i + 1]]`, and `values` is indexed by feature ID.
        """
        z, sum_sq_grad = np.zeros((2, len(values)))
        num_batches = math.ceil(len(labels) / self.batch_size)
        rng = np.random.default_rng(0)
        for _ in range(max(self.passes, math.ceil(self.min_updates / num_batches))):
            for batch in np.array_split(rng.permutation(len(labels)), num_batches):
                example_ids = np.repeat(
                    np.arange(len(batch)), offsets[batch + 1] - offsets[batch]
                )
                batch_features = features[
                    arrays.concat_ranges(offsets[batch], offsets[batch + 1])
                ]
                active_ids, inverse = np.unique(batch_features, return_inverse=True)
                weights = self._weights(z[active_ids], sum_sq_grad[active_ids])
                margins = np.bincount(
                    example_ids, (weights * values[active_ids])[inverse], len(batch)
                )
                gradient = (
                    np.bincount(
                        inverse, (sigmoid(margins) - labels[batch])[example_ids]
                    )
                    * values[active_ids]
                )
                sigma = (
                    np.sqrt(sum_sq_grad[active_ids] + gradient**2)
                    - np.sqrt(sum_sq_grad[active_ids])
                ) / self.alpha
                z[active_ids] += gradient - sigma * weights
                sum_sq_grad[active_ids] += gradient**2
        return self._weights(z, sum_sq_grad)

    def _weights(self, z: np.ndarray, sum_sq_grad: np.ndarray) -> np.ndarray:
        soft_thresholded = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -soft_thresholded / (
            (self.beta + np.sqrt(sum_sq_grad)) / self.alpha + self.l2
        )


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 * (1 + np.tanh(margins / 2))
