"""A second-order factorization machine (Rendle, 2010) for binary classification on sparse features."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from spendlens.llm.tasks import lengths_to_offsets

BATCH_ROWS = 256
LEARNING_RATE = 0.05


class SparseRows(NamedTuple):
    """A matrix in CSR format: row i is the slice ``offsets[i]:offsets[i + 1]`` of ``columns`` and ``values``."""

    offsets: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def dense(self, rows: np.ndarray, num_features: int) -> np.ndarray:
        """Return the selected rows as a dense matrix."""
        lengths = self.offsets[rows + 1] - self.offsets[rows]
        row_indices = np.repeat(np.arange(len(rows)), lengths)
        entries = (
            np.arange(len(row_indices))
            + (self.offsets[rows] - lengths_to_offsets(lengths)[:-1])[row_indices]
        )
        matrix = np.zeros((len(rows), num_features), np.float32)
        matrix[row_indices, self.columns[entries]] = self.values[entries]
        return matrix


@dataclass(frozen=True)
class FactorizationMachine:
    """Models log odds as ``bias`` plus linear terms plus pairwise interactions from dot products of ``factors``."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        """Return each row's probability of class 1. Interactions take time linear in the row's stored entries."""
        num_rows = len(rows.offsets) - 1
        row_indices = np.repeat(np.arange(num_rows), np.diff(rows.offsets))
        log_odds = self.bias + np.bincount(
            row_indices, self.weights[rows.columns] * rows.values, num_rows
        )
        for factor in self.factors.T:
            terms = factor[rows.columns] * rows.values
            log_odds += (
                np.bincount(row_indices, terms, num_rows) ** 2
                - np.bincount(row_indices, terms**2, num_rows)
            ) / 2
        return _sigmoid(log_odds)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def fit_factorization_machine(
    rows: SparseRows,
    labels: np.ndarray,
    row_weights: np.ndarray,
    prior_std: np.ndarray,
    rank: int,
    steps: int,
) -> FactorizationMachine:
    """Minimize weighted log loss with Adam under Gaussian priors. Deterministic for the same rows in the same order.

    ``prior_std`` is the standard deviation of the prior on each feature's weight.
    """
    rng = np.random.default_rng(0)
    num_features = len(prior_std)
    scales = np.column_stack([prior_std, *[np.sqrt(prior_std / 8)] * rank]).astype(
        np.float32
    )
    normalized_weights = (row_weights / row_weights.mean()).astype(np.float32)

    # Parameter layout: the bias, then each feature's weight and factors in units of their prior standard deviation.
    params = np.append(0, rng.normal(0, 0.05, scales.size)).astype(np.float32)
    first_moment = np.zeros_like(params)
    second_moment = np.zeros_like(params)
    for step in range(1, steps + 1):
        batch = rng.choice(len(labels), min(BATCH_ROWS, len(labels)), replace=False)
        x = rows.dense(batch, num_features)
        coefs = params[1:].reshape(scales.shape) * scales
        x_squared = x * x
        factors = coefs[:, 1:]
        sums = x @ coefs
        interactions = (
            (sums[:, 1:] ** 2).sum(axis=1) - x_squared @ (factors**2).sum(axis=1)
        ) / 2
        error = (
            (_sigmoid(params[0] + sums[:, 0] + interactions) - labels[batch])
            * normalized_weights[batch]
            / np.float32(len(batch))
        )

        sums[:, 0] = 1
        coef_grad = x.T @ (error[:, None] * sums)
        coef_grad[:, 1:] -= (error @ x_squared)[:, None] * factors
        grad = np.append(
            error.sum(), (coef_grad * scales).ravel() + params[1:] / len(labels)
        )
        first_moment += 0.1 * (grad - first_moment)
        second_moment += 0.01 * (grad**2 - second_moment)
        step_size = (
            LEARNING_RATE
            * (1 - (step - 1) / steps)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        params -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)

    coefs = (params[1:].reshape(scales.shape) * scales).astype(np.float64)
    return FactorizationMachine(float(params[0]), coefs[:, 0], coefs[:, 1:])
