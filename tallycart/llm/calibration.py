"""Probability calibration of a classifier's raw scores on held-out rows (Platt scaling)."""

from collections.abc import Sequence

import numpy as np

_NEWTON_STEPS = 40
_STEP_SIZES = 0.5 ** np.arange(12)


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(margins / 2)


def fit_calibration(
    scores: np.ndarray, labels: np.ndarray, prior: Sequence[float], pull: float
) -> tuple[float, ...]:
    """Fit a logistic regression of 0/1 labels on score columns and return its intercept and slopes.

    ``pull`` is the strength of the L2 regularization towards ``prior``, which keeps the
    coefficients finite on perfectly separable data. Returns the prior if either class is absent.
    """
    if len(np.unique(labels)) < 2:
        return tuple(prior)
    design = np.column_stack([np.ones(len(labels)), scores])

    def loss(coefs):
        margins = design @ coefs
        log_loss = np.sum(np.logaddexp(0, margins) - labels * margins)
        return log_loss + pull / 2 * np.sum((coefs - prior) ** 2)

    coefs = np.array(prior, float)
    for _ in range(_NEWTON_STEPS):
        probs = sigmoid(design @ coefs)
        gradient = design.T @ (probs - labels) + pull * (coefs - prior)
        hessian = (design.T * (probs * (1 - probs))) @ design + pull * np.eye(
            len(coefs)
        )
        step = np.linalg.solve(hessian, gradient)
        coefs = min((coefs - step_size * step for step_size in _STEP_SIZES), key=loss)
    return tuple(coefs.tolist())
