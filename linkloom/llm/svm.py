"""Small dense solvers for fitting a classifier to a bounded sample."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from numpy.typing import ArrayLike

_MAX_NEWTON_STEPS = 50
_MAX_LINE_SEARCH_STEPS = 30
_MIN_SLOPE = 1e-6
_PRIOR_PSEUDOCOUNT = 5


def fit_linear_svm(
    features: np.ndarray,
    labels: np.ndarray,
    costs: np.ndarray,
    coef_init: ArrayLike = 0,
) -> np.ndarray:
    """Return the coefficients that minimize the L2-regularized squared hinge loss, weighted by per-row ``costs``.

    The bias is fixed at -1, so inputs unlike any training example lie on the negative margin.
    """
    signs = np.where(labels, 1.0, -1.0)

    def hinge_loss(coef: np.ndarray) -> np.ndarray:
        return np.maximum(0, 1 - signs * (features @ coef.astype(features.dtype) - 1))

    def newton_update(coef: np.ndarray) -> np.ndarray:
        is_active = hinge_loss(coef) > 0
        sqrt_costs = np.sqrt(costs[is_active]).astype(features.dtype)
        active = features[is_active]
        active *= sqrt_costs[:, None]
        return np.linalg.solve(
            active.T @ active + np.eye(len(coef)),
            2 * (sqrt_costs * labels[is_active]) @ active,
        )

    def loss(coef: np.ndarray) -> float:
        return coef @ coef + costs @ np.square(hinge_loss(coef))

    return _minimise(loss, newton_update, coef_init + np.zeros(features.shape[1]))


def fit_sigmoid(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit a positive slope and an intercept that map margins to log-likelihood ratios (Platt, 1999).

    Each class gets a few pseudo-examples at its SVM target margin, so the fit is defined for any number
    of real examples. Margins are clipped at the positive target; otherwise obvious positives would
    raise the decision threshold for obfuscated ones.
    """
    margins = np.append(np.minimum(margins, 2), [0.0, 2.0] * _PRIOR_PSEUDOCOUNT)
    labels = np.append(labels, [False, True] * _PRIOR_PSEUDOCOUNT)
    num_positive = labels.sum()
    num_negative = (~labels).sum()
    targets = np.where(
        labels, (num_positive + 1) / (num_positive + 2), 1 / (num_negative + 2)
    )
    design = np.column_stack([margins, np.ones(len(margins))])

    def newton_update(coef: np.ndarray) -> np.ndarray:
        probabilities = logistic(design @ coef)
        hessian = design.T @ (design * (probabilities * (1 - probabilities))[:, None])
        return coef - np.linalg.lstsq(hessian, (probabilities - targets) @ design)[0]

    def loss(coef: np.ndarray) -> float:
        return (np.logaddexp(0, design @ coef) - targets * (design @ coef)).sum()

    slope, intercept = _minimise(loss, newton_update, np.zeros(2))
    return (
        (slope, intercept - np.log(num_positive / num_negative))
        if slope > _MIN_SLOPE
        else (_MIN_SLOPE, 0.0)
    )


def logistic(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -values))


def _minimise(
    loss: Callable[[np.ndarray], float],
    newton_update: Callable[[np.ndarray], np.ndarray],
    coef: np.ndarray,
) -> np.ndarray:
    """Minimize a convex loss using Newton's method with backtracking line search."""
    for _ in range(_MAX_NEWTON_STEPS):
        step, loss_threshold = newton_update(coef) - coef, loss(coef) * (1 - 1e-12)
        trials = (coef + step / 2**i for i in range(_MAX_LINE_SEARCH_STEPS))
        if (
            next_coef := next(
                (trial for trial in trials if loss(trial) < loss_threshold), None
            )
        ) is None:
            break
        coef = next_coef
    return coef
