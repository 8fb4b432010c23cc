"""Logistic regression and calibration on a bounded set of examples."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# G-test threshold for feature selection; about one in 1,000 features exceeds it by chance.
_SIGNIFICANCE_THRESHOLD = 11.0
_MOST_STEPS, _REMEMBERED_STEPS = 150, 10


def sigmoid(margin: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(margin / 2)


@dataclass(frozen=True)
class SparseModel:
    """A linear model over sets of feature ids. Only the ids in ``features`` have weights."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls, feature_sets: pa.Array, labels: np.ndarray, penalty: float = 0.1
    ) -> SparseModel:
        """Select features by G-test, then fit ridge logistic regression to boolean ``labels``."""
        features, n_total = np.unique(
            feature_sets.flatten().to_numpy(), return_counts=True
        )
        positive_features, counts = np.unique(
            feature_sets.filter(labels).flatten().to_numpy(), return_counts=True
        )
        n_positive = np.zeros_like(n_total)
        n_positive[np.searchsorted(features, positive_features)] = counts
        # Drop features that occur only once: they are the majority and provide no evidence.
        features, n_total, n_positive = (
            x[n_total > 1] for x in (features, n_total, n_positive)
        )
        present_counts = np.stack([n_total - n_positive, n_positive])
        class_totals = np.array([[np.sum(~labels)], [np.sum(labels)]])
        split_log_likelihood = _log_likelihood(present_counts) + _log_likelihood(
            class_totals - present_counts
        )
        features = features[
            2 * (split_log_likelihood - _log_likelihood(class_totals))
            > _SIGNIFICANCE_THRESHOLD
        ]

        rows, columns = _find_feature_occurrences(feature_sets, features)
        weights, bias = _fit_logistic_regression(
            lambda weights: np.bincount(rows, weights[columns], len(labels)),
            lambda errors: np.bincount(columns, errors[rows], len(features)),
            labels.astype(np.float64),
            penalty,
        )
        return cls(features, weights, bias)

    def margins(self, feature_sets: pa.Array) -> np.ndarray:
        """Return the log-odds for each feature set."""
        rows, columns = _find_feature_occurrences(feature_sets, self.features)
        return np.bincount(rows, self.weights[columns], len(feature_sets)) + self.bias

    def scaled(self, slope: float, intercept: float) -> SparseModel:
        """Return a model whose log-odds are ``slope`` times this model's, plus ``intercept``."""
        return SparseModel(
            self.features, self.weights * slope, self.bias * slope + intercept
        )


def calibrate(margins: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, float]:
    """Fit Platt scaling to ``labels``, returning a slope per log-odds column and an intercept.

    The slopes are regularized towards 1 and the intercept towards 0, which are also the values
    returned when there are no examples.
    """
    n_positive = np.sum(labels)
    n_negative = np.sum(~labels)
    targets = np.where(
        labels, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    slope_deltas, intercept = _fit_logistic_regression(
        lambda w: margins @ (1 + w), lambda e: e @ margins, targets, 1.0
    )
    return 1 + slope_deltas, intercept


def _find_feature_occurrences(
    feature_sets: pa.Array, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and feature index of every occurrence of one of ``features``."""
    columns = pc.index_in(feature_sets.flatten(), pa.array(features))
    end_offsets = pc.list_value_length(feature_sets).to_numpy().cumsum()
    rows = np.searchsorted(
        end_offsets, np.flatnonzero(columns.is_valid()), side="right"
    )
    return rows, columns.drop_null().to_numpy()


def _log_likelihood(counts: np.ndarray) -> np.ndarray:
    """Return the log-likelihood of each column of class counts under its empirical distribution."""
    probs = counts / np.maximum(counts.sum(axis=0), 1)
    return (counts * np.log(np.where(counts > 0, probs, 1))).sum(axis=0)


def _fit_logistic_regression(
    forward: Callable[[np.ndarray], np.ndarray],
    backward: Callable[[np.ndarray], np.ndarray],
    targets: np.ndarray,
    penalty: float,
) -> tuple[np.ndarray, float]:
    """Fit weights and bias by L-BFGS, given products with the design matrix and its transpose."""

    def objective(x: np.ndarray) -> tuple[float, np.ndarray]:
        margin = forward(x[:-1]) + x[-1]
        errors = sigmoid(margin) - targets
        loss = (
            np.sum(np.logaddexp(0, margin) - targets * margin) + penalty * (x @ x) / 2
        )
        return loss, np.append(backward(errors), errors.sum()) + penalty * x

    x = np.zeros(len(backward(targets)) + 1)
    loss, gradient = objective(x)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_REMEMBERED_STEPS)
    for _ in range(_MOST_STEPS):
        if np.abs(gradient).max() < 1e-3:
            break
        step, alphas = -gradient, []
        for delta_x, delta_grad in reversed(history):
            alphas.append(delta_x @ step / (delta_x @ delta_grad))
            step = step - alphas[-1] * delta_grad
        delta_x, delta_grad = (
            history[-1] if history else (gradient, gradient * len(targets))
        )
        step = step * (delta_x @ delta_grad) / (delta_grad @ delta_grad)
        for (delta_x, delta_grad), alpha in zip(history, reversed(alphas)):
            step = step + delta_x * (alpha - delta_grad @ step / (delta_x @ delta_grad))
        while (trial := objective(x + step))[0] > loss + 1e-4 * (gradient @ step):
            step = step / 2
        if trial[0] >= loss:
            break
        history.append((step, trial[1] - gradient))
        x, (loss, gradient) = x + step, trial
    return x[:-1], float(x[-1])
