"""Cumulative-link regression (McCullagh, 1980) on sparse features."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from linkvox.llm.arrays import lengths_to_parent_indices, concat_ranges

BATCH_SIZE = 32
LEARNING_RATE = 1.0
AVERAGED_STATES = 10


class SparseRows(NamedTuple):
    """CSR matrix: row `i` spans `bounds[i]:bounds[i + 1]` of `slots` (the column indices) and `values`."""

    slots: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    def dot(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            lengths_to_parent_indices(np.diff(self.bounds)),
            weights[self.slots] * self.values,
            len(self.bounds) - 1,
        )


@dataclass(frozen=True)
class OrdinalModel:
    """Ordinal regression model where `P(grade > grades[j]) = sigmoid(row . weights - thresholds[j])`.

    Both `grades` and `thresholds` are in ascending order.
    """

    grades: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, rows: SparseRows) -> np.ndarray:
        """Return the tail probability `P(grade >= g)` for each row and each grade `g`."""
        return _sigmoid(
            rows.dot(self.weights)[:, None] - np.append(-np.inf, self.thresholds)
        )[:, : len(self.grades)]


def fit_ordinal(
    rows: SparseRows, ratings: np.ndarray, slots: int, steps: int, sparsity: float
) -> OrdinalModel:
    """Maximise the L1-penalised log likelihood using adaptive dual averaging over `steps` mini-batches.

    Each feature's penalty is `sparsity` times its L2 norm over all rows. This is proportional to the gradient
    expected from noise alone, so uninformative words get zero weight and cannot accumulate in a long text.
    Thresholds are parameterised as the first threshold and the log gaps, which keeps them ordered. The
    returned model averages checkpoints from the second half of training.
    """
    grades, labels = np.unique(ratings, return_inverse=True)
    if len(grades) < 2:
        return OrdinalModel(grades, np.zeros(slots, np.float32), np.empty(0))
    cdf = np.cumsum(np.bincount(labels))[:-1] / len(labels)
    logits = np.log(cdf / (1 - cdf))
    threshold_params, param_grad_sq_sums = np.append(
        logits[0], np.log(np.diff(logits))
    ), np.zeros(len(logits))
    grad_sums = np.zeros(slots)
    grad_sq_sums = np.zeros(slots)
    checkpoints = []
    penalty = (
        sparsity
        * np.sqrt(np.bincount(rows.slots, rows.values**2, slots))
        * BATCH_SIZE
        / len(labels)
    )

    def compute_weights(active_slots: np.ndarray | slice, step: int) -> np.ndarray:
        excess = np.maximum(
            np.abs(grad_sums[active_slots]) - step * penalty[active_slots], 0
        )
        return (
            -np.sign(grad_sums[active_slots])
            * excess
            * LEARNING_RATE
            / (1 + np.sqrt(grad_sq_sums[active_slots]))
        )

    def compute_thresholds() -> np.ndarray:
        return np.cumsum(np.append(threshold_params[0], np.exp(threshold_params[1:])))

    row_nnz = np.diff(rows.bounds)
    checkpoint_steps = set(
        np.linspace(steps // 2, steps - 1, AVERAGED_STATES, dtype=int)
    )
    for step, batch in enumerate(
        np.random.default_rng(0).integers(len(labels), size=(steps, BATCH_SIZE))
    ):
        entry_idx = concat_ranges(rows.bounds[batch], row_nnz[batch])
        row_idx = lengths_to_parent_indices(row_nnz[batch])
        values, (active_slots, col_idx) = rows.values[entry_idx], np.unique(
            rows.slots[entry_idx], return_inverse=True
        )
        scores = np.bincount(
            row_idx, compute_weights(active_slots, step)[col_idx] * values, BATCH_SIZE
        )
        score_grad, threshold_grad = compute_loss_gradients(
            scores, labels[batch], compute_thresholds()
        )

        weight_grad = np.bincount(col_idx, score_grad[row_idx] * values)
        grad_sums[active_slots] += weight_grad
        grad_sq_sums[active_slots] += weight_grad**2
        param_grad = np.cumsum(threshold_grad[::-1])[::-1] * np.append(
            1, np.exp(threshold_params[1:])
        )
        param_grad_sq_sums += param_grad**2
        threshold_params -= (
            LEARNING_RATE * param_grad / (1 + np.sqrt(param_grad_sq_sums))
        )
        if step in checkpoint_steps:
            checkpoints.append(
                (
                    compute_weights(slice(None), step + 1).astype(np.float32),
                    compute_thresholds(),
                )
            )
    return OrdinalModel(
        grades, *(sum(values) / len(checkpoints) for values in zip(*checkpoints))
    )


def compute_loss_gradients(
    scores: np.ndarray, labels: np.ndarray, thresholds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the negative log likelihood gradients with respect to each row's score and each threshold."""
    edges = np.concatenate([[-np.inf], thresholds, [np.inf]])
    lower, upper = edges[labels], edges[labels + 1]
    p_below = _sigmoid(lower - scores)
    p_above = _sigmoid(scores - upper)
    gap_term = 1 / np.expm1(upper - lower)
    edge_grad = np.bincount(labels, p_below + gap_term, len(edges)) - np.bincount(
        labels + 1, p_above + gap_term, len(edges)
    )
    return p_above - p_below, edge_grad[1:-1]


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
