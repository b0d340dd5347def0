"""Cumulative-link ordinal regression (McCullagh, 1980) on sparse features.

All grades share one weight vector, which maps an example to a score. Increasing thresholds divide the score range
into grades: P(grade > k) = sigmoid(score - thresholds[k]).
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

# A sparse feature vector as (indices, values).
Features = tuple[np.ndarray, np.ndarray]

_BATCH_SIZE = 32
_WEIGHT_LEARNING_RATE = 2.0
_THRESHOLD_LEARNING_RATE = 0.1


@dataclass(frozen=True)
class OrdinalModel:
    """A shared weight vector and one threshold between each pair of consecutive grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def score(self, features: Features) -> float:
        """Return the example's latent score, the dot product of its features and the weights."""
        indices, values = features
        return float(self.weights.take(indices) @ values)


def compute_loss_gradients(
    scores: np.ndarray, grades: np.ndarray, thresholds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradients of the negative log-likelihood with respect to the scores and the thresholds."""
    cutpoints = np.concatenate([[-np.inf], thresholds, [np.inf]])
    lower = cutpoints[grades]
    upper = cutpoints[grades + 1]
    lower_cdf, upper_cdf = (
        (1 + np.tanh((cutpoint - scores) / 2)) / 2 for cutpoint in (lower, upper)
    )
    gap_term = np.exp(lower - upper) / -np.expm1(lower - upper)
    lower_grad = np.bincount(grades, lower_cdf + gap_term, len(cutpoints))
    upper_grad = np.bincount(grades + 1, upper_cdf - 1 - gap_term, len(cutpoints))
    return 1 - upper_cdf - lower_cdf, (lower_grad + upper_grad)[1:-1]


def fit_ordinal(
    examples: Sequence[Features],
    grades: np.ndarray,
    n_grades: int,
    n_features: int,
    l1: float,
    n_updates: int,
) -> OrdinalModel:
    """Fit grades from 0 to `n_grades` - 1 by maximum likelihood, with an L1 penalty of `l1` on the weights.

    Weights are trained with FTRL-Proximal (McMahan et al., 2013), which keeps a weight at zero until its accumulated
    gradient exceeds the penalty. Thresholds are parameterized as the first threshold followed by the log of each gap,
    which keeps them ordered. With no examples, all grades are equally likely.
    """
    ranks = np.arange(1, n_grades)
    thresholds = np.log(ranks / (n_grades - ranks))
    threshold_params = np.concatenate([thresholds[:1], np.log(np.diff(thresholds))])
    param_grad_sq_sum = np.ones(n_grades - 1)
    grad_sums = np.zeros(n_features)
    grad_norms = np.ones(n_features)

    def compute_ftrl_weights(
        feature_indices: np.ndarray | slice, n_steps: int
    ) -> np.ndarray:
        penalty = l1 * max(n_steps * _BATCH_SIZE / max(len(examples), 1), 1)
        selected_sums = grad_sums[feature_indices]
        return (
            (selected_sums.clip(-penalty, penalty) - selected_sums)
            * _WEIGHT_LEARNING_RATE
            / grad_norms[feature_indices]
        )

    rng = np.random.default_rng(0)
    for step in range(n_updates if examples else 0):
        batch = rng.integers(len(examples), size=_BATCH_SIZE)
        indices, values = (
            np.concatenate([examples[i][part] for i in batch]) for part in (0, 1)
        )
        row_indices = np.repeat(
            np.arange(len(batch)), [len(examples[i][0]) for i in batch]
        )
        active_features, inverse_indices = np.unique(indices, return_inverse=True)
        weights = compute_ftrl_weights(active_features, step)
        scores = np.bincount(row_indices, weights[inverse_indices] * values, len(batch))
        score_grad, threshold_grad = compute_loss_gradients(
            scores, grades[batch], thresholds
        )

        weight_grad = np.bincount(inverse_indices, score_grad[row_indices] * values)
        old_norms = grad_norms[active_features]
        grad_norms[active_features] = new_norms = np.sqrt(old_norms**2 + weight_grad**2)
        grad_sums[active_features] += (
            weight_grad - (new_norms - old_norms) / _WEIGHT_LEARNING_RATE * weights
        )

        param_grad = threshold_grad[::-1].cumsum()[::-1] * np.concatenate(
            [[1], np.exp(threshold_params[1:])]
        )
        param_grad_sq_sum += param_grad**2
        threshold_params -= (
            _THRESHOLD_LEARNING_RATE * param_grad / np.sqrt(param_grad_sq_sum)
        )
        thresholds = np.concatenate(
            [threshold_params[:1], np.exp(threshold_params[1:])]
        ).cumsum()
    return OrdinalModel(
        compute_ftrl_weights(slice(None), n_updates).astype(np.float32), thresholds
    )
