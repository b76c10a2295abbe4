"""Positive-unlabelled (PU) learning for a linear classifier (Kiryo, Niu, du Plessis and Sugiyama, 2017).

The unlabelled data is a mixture in which a fraction `prior` is positive. The negative risk can therefore be estimated
without negative labels: take the risk of treating all unlabelled examples as negative and subtract the contribution
of the positives.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tillstream.llm.arrays import expand_counts

TRAINING_STEPS = 400
_LEARNING_RATE = 0.2


@dataclass(frozen=True)
class Examples:
    """Sparse binary examples: example `rows[i]` has feature `features[i]`. `shares` are sample weights summing to 1."""

    rows: np.ndarray
    features: np.ndarray
    shares: np.ndarray

    @classmethod
    def from_counts(cls, table: pa.Table) -> "Examples":
        """Build examples from a table of distinct `features` lists and the `count` of examples with each list."""
        feature_lists = table["features"].combine_chunks()
        counts = table["count"].to_numpy()
        rows, _ = expand_counts(feature_lists.value_lengths().to_numpy())
        return cls(rows, feature_lists.flatten().to_numpy(), counts / counts.sum())

    def margins(self, weights: np.ndarray) -> np.ndarray:
        """Return each example's log-odds of being positive. The last weight is the bias."""
        return (
            np.bincount(self.rows, weights[self.features], len(self.shares))
            + weights[-1]
        )

    def gradient(self, margin_grads: np.ndarray, size: int) -> np.ndarray:
        """Return the gradient of the mean loss, given the loss derivative with respect to each example's margin."""
        weighted_grads = margin_grads * self.shares
        return np.append(
            np.bincount(self.features, weighted_grads[self.rows], size),
            weighted_grads.sum(),
        )


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return np.exp(-np.logaddexp(0, -margins))


def corrected_risks(
    positives: Examples, unlabelled: Examples, weights: np.ndarray, prior: float
) -> list[tuple]:
    """Return the positive risk and the estimated negative risk, each paired with its gradient.

    Uses the sigmoid loss, which is bounded, so a few outliers cannot dominate the correction.
    """
    size = len(weights) - 1
    pos_probs = sigmoid(positives.margins(weights))
    unl_probs = sigmoid(unlabelled.margins(weights))
    correction = prior * positives.shares @ pos_probs
    correction_grad = prior * positives.gradient(pos_probs * (1 - pos_probs), size)
    return [
        (prior - correction, -correction_grad),
        (
            unlabelled.shares @ unl_probs - correction,
            unlabelled.gradient(unl_probs * (1 - unl_probs), size) - correction_grad,
        ),
    ]


def fit_weights(
    positives: Examples, unlabelled: Examples, size: int, prior: float, penalty: float
) -> np.ndarray:
    """Minimise the non-negative PU risk with Adam and return `size` feature weights followed by the bias.

    An estimated negative risk below zero can only come from overfitting, so it is clipped at zero and contributes no
    gradient. Feature weights are constrained to be non-negative, with L1 regularisation of strength `penalty`.
    """
    weights = np.append(np.zeros(size), np.log(prior / (1 - prior)))
    first_moment = np.zeros(size + 1)
    second_moment = np.zeros(size + 1)
    for step in range(1, TRAINING_STEPS + 1):
        (_, grad), (negative_risk, negative_grad) = corrected_risks(
            positives, unlabelled, weights, prior
        )
        if negative_risk > 0:
            grad += negative_grad
        grad[:-1] += penalty

        first_moment += 0.1 * (grad - first_moment)
        second_moment += 0.01 * (grad**2 - second_moment)
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-12)
        )
        weights -= _LEARNING_RATE * (1 - step / TRAINING_STEPS) * direction
        weights[:-1] = np.maximum(weights[:-1], 0)
    return weights
