"""Train a linear classifier with positive-unlabelled (PU) learning.

Follows Kiryo et al., "Positive-Unlabeled Learning with Non-Negative Risk Estimator" (NeurIPS 2017).
The class prior is the known fraction of positives in the unlabelled data, so the risk on negatives
is estimated as the loss on unlabelled examples minus the prior times the loss on positives. This
estimate only goes negative through overfitting and is clamped at zero. The loss is the paper's
sigmoid loss: the probability the model assigns to the wrong class.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class SparseExamples(NamedTuple):
    """``count`` examples in sparse COO format: a ``row`` and ``feature`` index per occurrence."""

    count: int
    row: np.ndarray
    feature: np.ndarray


class LinearModel(NamedTuple):
    weights: np.ndarray
    bias: float

    def probabilities(self, examples: SparseExamples) -> np.ndarray:
        scores = np.bincount(
            examples.row, self.weights[examples.feature], examples.count
        )
        return 0.5 + 0.5 * np.tanh((self.bias + scores) / 2)


def negative_risk(
    positive_probs: np.ndarray, unlabelled_probs: np.ndarray, prior: float
) -> float:
    """Return an unbiased estimate of the negative-class risk from predicted probabilities."""
    return unlabelled_probs.mean() - prior * positive_probs.mean()


def fit(
    positive: SparseExamples,
    unlabelled: SparseExamples,
    prior: float,
    l1_penalties: np.ndarray,
    l2_penalty: float = 0.003,
    steps: int = 250,
    learning_rate: float = 0.2,
) -> LinearModel:
    """Minimise the non-negative risk with Adam, constraining the weights to be non-negative.

    Features can only raise the score, so benign surrounding text cannot mask a passage.
    The per-weight ``l1_penalties`` and the ``l2_penalty`` are in units of one false negative.
    """
    params = np.append(np.zeros(len(l1_penalties)), np.log(prior / (1 - prior)))
    first_moment = np.zeros_like(params)
    second_moment = np.zeros_like(params)
    for step in range(1, steps + 1):
        gradient = _gradient(
            LinearModel(params[:-1], params[-1]), positive, unlabelled, prior
        )
        gradient[:-1] += (
            (l1_penalties + l2_penalty * params[:-1]) * prior / positive.count
        )
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-12)
        )
        params -= learning_rate * (1 - step / steps) * direction
        np.maximum(params[:-1], 0, out=params[:-1])
    return LinearModel(params[:-1], float(params[-1]))


def _gradient(
    model: LinearModel,
    positive: SparseExamples,
    unlabelled: SparseExamples,
    prior: float,
) -> np.ndarray:
    def mean_probability_gradient(
        examples: SparseExamples, probabilities: np.ndarray
    ) -> np.ndarray:
        sigmoid_grad = probabilities * (1 - probabilities)
        weight_grad = np.bincount(
            examples.feature, sigmoid_grad[examples.row], len(model.weights)
        )
        return np.append(weight_grad, sigmoid_grad.sum()) / examples.count

    positive_probs = model.probabilities(positive)
    unlabelled_probs = model.probabilities(unlabelled)
    positive_grad = prior * mean_probability_gradient(positive, positive_probs)
    if negative_risk(positive_probs, unlabelled_probs, prior) <= 0:
        return -positive_grad
    return mean_probability_gradient(unlabelled, unlabelled_probs) - 2 * positive_grad
