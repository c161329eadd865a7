"""Cumulative-link regression on sparse features: P(grade > k) = sigmoid(weights . x - thresholds[k])."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_FEATURES_PER_PASS = 300
_ENTRIES_PER_BATCH = 1 << 16
_MAX_PASSES = 30
_STEPS_PER_PASS = 150


class SparseMatrix(NamedTuple):
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray, num_rows: int) -> np.ndarray:
        return self._product(self.features, weights, self.rows, num_rows)

    def transposed_times(self, vector: np.ndarray, width: int) -> np.ndarray:
        return self._product(self.rows, vector, self.features, width)

    def _product(
        self,
        input_idx: np.ndarray,
        vector: np.ndarray,
        output_idx: np.ndarray,
        size: int,
    ) -> np.ndarray:
        sums = np.zeros(size)
        for start in range(0, len(self.values), _ENTRIES_PER_BATCH):
            batch = slice(start, start + _ENTRIES_PER_BATCH)
            np.add.at(
                sums,
                output_idx[batch],
                vector.take(input_idx[batch]) * self.values[batch],
            )
        return sums


def fit_ordinal(
    matrix: SparseMatrix, labels: np.ndarray, width: int, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and increasing thresholds by maximum likelihood, with an L1 ``penalty`` on the weights.

    ``labels`` encodes the rows' grades as consecutive integers from 0. The penalty keeps most weights at zero, so each
    pass optimizes a small active set, adding the features with the largest gradients until none would improve the fit.
    """
    label_cdf = np.cumsum(np.bincount(labels))[:-1] / max(len(labels), 1)
    weights = np.zeros(width)
    thresholds = np.log(label_cdf / (1 - label_cdf))
    for _ in range(_MAX_PASSES if len(thresholds) else 0):
        _, score_grad, _ = _compute_loss_and_gradients(
            matrix.times(weights, len(labels)), thresholds, labels
        )
        abs_grad = np.where(
            weights == 0, np.abs(matrix.transposed_times(score_grad, width)), 0
        )
        top_features = np.argsort(-abs_grad, kind="stable")[:_FEATURES_PER_PASS]
        if abs_grad[top_features[0]] <= 1.05 * penalty:
            break
        active = weights != 0
        active[top_features[abs_grad[top_features] > penalty]] = True
        entry_mask = active[matrix.features]
        submatrix = SparseMatrix(
            matrix.rows[entry_mask],
            (np.cumsum(active) - 1)[matrix.features[entry_mask]],
            matrix.values[entry_mask],
        )
        weights[active], thresholds = _run_proximal_gradient(
            submatrix, labels, weights[active], thresholds, penalty
        )
    return weights, thresholds


def _compute_loss_and_gradients(
    scores: np.ndarray, thresholds: np.ndarray, labels: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the negative log-likelihood (infinite for unordered thresholds) and its score and threshold gradients."""
    cutpoints = np.concatenate([[-np.inf], thresholds, [np.inf]])
    gaps = np.diff(cutpoints)[labels]
    if (gaps <= 0).any():
        return np.inf, np.zeros_like(scores), np.zeros_like(thresholds)
    lower_loss = np.logaddexp(0, cutpoints[labels] - scores)
    upper_loss = np.logaddexp(0, scores - cutpoints[labels + 1])
    gap_factor = -np.expm1(-gaps)
    lower_grad = 1 / gap_factor - np.exp(-lower_loss)
    upper_grad = np.exp(-upper_loss) - 1 / gap_factor
    threshold_grad = (
        np.bincount(labels, lower_grad)[1:] + np.bincount(labels, upper_grad)[:-1]
    )
    return (
        (lower_loss + upper_loss - np.log(gap_factor)).sum(),
        -(lower_grad + upper_grad),
        threshold_grad,
    )


def _run_proximal_gradient(
    matrix: SparseMatrix,
    labels: np.ndarray,
    weights: np.ndarray,
    thresholds: np.ndarray,
    penalty: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Run accelerated proximal gradient descent (FISTA; Beck and Teboulle, 2009) on centred and scaled features."""
    num_rows, width = len(labels), len(weights)
    means = matrix.transposed_times(np.ones(num_rows), width) / num_rows
    sum_sq_dev = (
        np.bincount(matrix.features, matrix.values**2, width) - num_rows * means**2
    )
    scale = np.concatenate(
        [np.maximum(sum_sq_dev, 1e-3), np.full(len(thresholds), num_rows)]
    )
    l1_penalties = np.concatenate([np.full(width, penalty), np.zeros(len(thresholds))])

    def evaluate(params: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        return _compute_loss_and_gradients(
            matrix.times(params[:width], num_rows) - means @ params[:width],
            params[width:],
            labels,
        )

    best_params = lookahead = np.concatenate([weights, thresholds - means @ weights])
    best_objective = np.inf
    step_size = 1.0
    momentum_steps = 0
    for _ in range(_STEPS_PER_PASS):
        loss, score_grad, threshold_grad = evaluate(lookahead)
        grad = np.concatenate(
            [
                matrix.transposed_times(score_grad, width) - means * score_grad.sum(),
                threshold_grad,
            ]
        )
        updated = lookahead - step_size * grad / scale
        params = np.sign(updated) * np.maximum(
            np.abs(updated) - step_size * l1_penalties / scale, 0
        )
        delta = params - lookahead
        new_loss = evaluate(params)[0]
        if new_loss > loss + grad @ delta + scale @ delta**2 / (2 * step_size):
            step_size /= 2
        elif new_loss + l1_penalties @ np.abs(params) >= best_objective:
            lookahead, momentum_steps = best_params, 0
        else:
            lookahead = params + momentum_steps / (momentum_steps + 3) * (
                params - best_params
            )
            best_params = params
            best_objective = new_loss + l1_penalties @ np.abs(params)
            momentum_steps = momentum_steps + 1
            if scale @ (delta / step_size) ** 2 < 1e-3:
                break
            step_size *= 1.1
    return best_params[:width], best_params[width:] + means @ best_params[:width]
