"""Sparse logistic regression with a penalty on logit differences between paired examples."""

from typing import NamedTuple

import numpy as np

from touchline.llm.arrays import lengths_to_offsets

_NEW_FEATURES_PER_SWEEP = 20
_MAX_SWEEPS = 200
_TOLERANCE = 1e-3


class SparseRows(NamedTuple):
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities without overflow."""
    return (1 + np.tanh(logits / 2)) / 2


def fit_paired_logistic(
    examples: SparseRows,
    labels: np.ndarray,
    pair_diffs: SparseRows,
    pair_weights: np.ndarray,
    l1: np.ndarray,
    l2: float,
) -> np.ndarray:
    """Fit ``w`` to minimize log loss plus ``l1 @ |w| + l2 * w @ w / 2`` plus weighted squared logit differences.

    Each row of ``pair_diffs`` is a pair's feature difference, so its product with ``w`` is the pair's logit
    difference. Coordinate descent sweeps over the nonzero weights and the few others with the largest KKT
    violations, so a feature that explains many examples is selected before those merely correlated with it.
    """
    rows = np.concatenate([examples.rows, pair_diffs.rows + len(labels)])
    columns = np.concatenate([examples.columns, pair_diffs.columns])
    order = np.argsort(columns, kind="stable")
    rows, columns, values = (
        rows[order],
        columns[order],
        np.concatenate([examples.values, pair_diffs.values])[order],
    )
    column_offsets = lengths_to_offsets(np.bincount(columns, minlength=len(l1)))
    targets = np.concatenate([labels, np.zeros(len(pair_weights))])
    penalty_hessians = np.concatenate([np.zeros(len(labels)), 2 * pair_weights])
    weights = np.zeros(len(l1))
    logits = np.zeros(len(targets))

    def compute_derivatives(indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        probs = sigmoid(logits[indices])
        is_labeled = indices < len(labels)
        gradients = np.where(
            is_labeled,
            probs - targets[indices],
            penalty_hessians[indices] * logits[indices],
        )
        return gradients, np.where(
            is_labeled, probs * (1 - probs), penalty_hessians[indices]
        )

    def apply_newton_step(column: int) -> float:
        entries = slice(column_offsets[column], column_offsets[column + 1])
        gradients, hessians = compute_derivatives(rows[entries])
        gradient = gradients @ values[entries] + l2 * weights[column]
        hessian = hessians @ values[entries] ** 2 + l2
        newton_weight = weights[column] - gradient / hessian
        thresholded_weight = np.sign(newton_weight) * max(
            abs(newton_weight) - l1[column] / hessian, 0
        )
        # The quadratic approximation is only valid locally, so cap the change in any logit per step.
        max_step = 2 / np.abs(values[entries]).max(initial=1)
        step = np.clip(thresholded_weight - weights[column], -max_step, max_step)
        weights[column] += step
        logits[rows[entries]] += step * values[entries]
        return abs(step)

    for _ in range(_MAX_SWEEPS):
        gradients, _ = compute_derivatives(np.arange(len(targets)))
        violations = np.where(
            weights == 0,
            np.abs(np.bincount(columns, gradients[rows] * values, len(l1))) - l1,
            0,
        )
        candidates = np.argsort(-violations, kind="stable")[:_NEW_FEATURES_PER_SWEEP]
        if (
            max(
                map(
                    apply_newton_step,
                    [*np.flatnonzero(weights), *candidates[violations[candidates] > 0]],
                ),
                default=0,
            )
            < _TOLERANCE
        ):
            break
    return weights
