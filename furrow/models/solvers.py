"""Linear model solvers that use the moments of the features and the label (the last column).

Spark aggregates the rows into moments. The remaining problem scales with the number of features,
not rows, and can be solved to full precision for any number of penalties.
"""

from dataclasses import dataclass

import numpy as np

from furrow.operators.moments import Moments

# Directions with variance below this fraction of the largest are treated as collinear.
COLLINEARITY = 1e-12

OPTIMALITY_TOLERANCE = 1e-9
MAX_SWEEPS = 20_000


@dataclass(frozen=True)
class Line:
    """A linear model with an intercept and one weight per feature."""

    intercept: float
    weights: np.ndarray

    @classmethod
    def through_mean(cls, moments: Moments, weights: np.ndarray) -> "Line":
        """Build a model from ``weights``, choosing the intercept so that residuals sum to zero."""
        return cls(float(moments.mean[-1] - moments.mean[:-1] @ weights), weights)

    def mse(self, moments: Moments) -> float:
        """Compute the mean squared error from ``moments`` as residual variance plus squared bias."""
        residual_weights = np.append(-self.weights, 1.0)
        bias = moments.mean @ residual_weights - self.intercept
        return float(
            max(residual_weights @ moments.covariance @ residual_weights, 0.0) + bias**2
        )


def least_squares(moments: Moments, fit_intercept: bool = True) -> Line:
    """Fit ordinary least squares, returning the minimum-norm solution if there are several."""
    gram = moments.covariance
    if not fit_intercept:
        gram = gram + np.outer(moments.mean, moments.mean)
    weights = np.linalg.lstsq(gram[:-1, :-1], gram[:-1, -1], rcond=COLLINEARITY)[0]
    return Line.through_mean(moments, weights) if fit_intercept else Line(0.0, weights)


def lasso(moments: Moments, alpha: float) -> Line:
    """Minimise half the mean squared error plus ``alpha`` times the L1 norm of the weights.

    Coordinate descent (Friedman, Hastie and Tibshirani, 2010) finds the signs of the weights. It
    converges slowly on correlated features, so each sweep ends with an exact solve for those signs.
    """
    gram = moments.covariance[:-1, :-1]
    target = moments.covariance[:-1, -1]
    tolerance = OPTIMALITY_TOLERANCE * np.abs(target).max(initial=alpha)
    weights = np.zeros(len(target))
    for _ in range(MAX_SWEEPS):
        neg_grad = target - gram @ weights
        kkt_violation = np.where(
            weights,
            np.abs(neg_grad - alpha * np.sign(weights)),
            np.abs(neg_grad) - alpha,
        )
        if kkt_violation.max(initial=0.0) <= tolerance:
            return Line.through_mean(moments, weights)
        for j in np.argsort(-kkt_violation)[
            : np.count_nonzero(kkt_violation > tolerance)
        ]:
            residual_cov = target[j] - gram[j] @ weights + gram[j, j] * weights[j]
            weights[j] = (
                np.sign(residual_cov) * max(abs(residual_cov) - alpha, 0.0) / gram[j, j]
            )
        _solve_active_set(weights, gram, target - alpha * np.sign(weights))
    raise ArithmeticError(f"The L1 fit with alpha={alpha} did not converge")


def _solve_active_set(
    weights: np.ndarray, gram: np.ndarray, target: np.ndarray
) -> None:
    """Jointly optimise the non-zero weights in place, dropping any that reach zero."""
    while len(active := np.flatnonzero(weights)):
        active_gram = gram[np.ix_(active, active)]
        # Slight damping lets the step follow a collinear direction until one weight reaches zero.
        damped_gram = active_gram + COLLINEARITY * np.diag(np.diag(active_gram))
        step = np.linalg.solve(
            damped_gram, target[active] - active_gram @ weights[active]
        )
        overshoot = -step / weights[active]
        blocking_idx = overshoot.argmax()
        weights[active] += step / max(overshoot[blocking_idx], 1.0)
        if overshoot[blocking_idx] < 1.0:
            return
        weights[active[blocking_idx]] = 0.0
