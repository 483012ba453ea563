"""Regularized logistic regression on a bounded, sparse design matrix, used for score calibration."""

from typing import NamedTuple

import numpy as np

NUM_ITERATIONS = 1500


class SparseDesignMatrix(NamedTuple):
    """A sparse matrix in coordinate (COO) format, with one row per example and one column per feature."""

    row: np.ndarray
    feature: np.ndarray
    value: np.ndarray


def sigmoid(logit):
    return 0.5 + 0.5 * np.tanh(logit / 2)


def fit_logistic(
    design: SparseDesignMatrix,
    positives: np.ndarray,
    totals: np.ndarray,
    prior: np.ndarray,
    l2: float,
    l1: float = 0.0,
) -> np.ndarray:
    """Fit a logistic regression to rows with ``positives`` successes out of ``totals`` trials.

    Returns the intercept followed by one non-negative weight per feature. ``l2`` shrinks all coefficients towards
    ``prior``, which has the same layout; ``l1`` drives feature weights to exactly 0.
    """
    # Rows without features are indistinguishable, so aggregate them into a single row.
    non_empty_rows, row = np.unique(design.row, return_inverse=True)
    positives, totals = (
        np.append(x[non_empty_rows], x.sum() - x[non_empty_rows].sum())
        for x in (positives, totals)
    )
    n_rows = len(totals)
    row = np.append(row, np.arange(n_rows))
    feature = np.append(design.feature + 1, np.zeros(n_rows, int))
    value = np.append(design.value, np.ones(n_rows))

    weighted_row_norms = totals * np.bincount(row, np.abs(value), n_rows)
    curvature = (
        np.bincount(feature, np.abs(value) * weighted_row_norms[row], len(prior)) / 4
        + l2
    )
    weights = lookahead = prior.astype(float)
    for step in range(NUM_ITERATIONS):
        residual = (
            totals * sigmoid(np.bincount(row, value * lookahead[feature], n_rows))
            - positives
        )
        gradient = np.bincount(feature, value * residual[row], len(prior)) + l2 * (
            lookahead - prior
        )
        new_weights = lookahead - gradient / curvature
        new_weights[1:] = np.maximum(new_weights[1:] - l1 / curvature[1:], 0)
        weights, lookahead = new_weights, new_weights + step / (step + 3) * (
            new_weights - weights
        )
    return weights
