"""Least-squares solvers based on the Gram matrix (cross products of the regressors and target)."""

import numpy as np

# Relative tolerance below which a sum of squares is treated as zero.
TOLERANCE = 1e-12


class NestedRegressions:
    """Nested regressions of a Gram matrix's last column on its first 1, 2, 3, ... columns.

    All fits share one Cholesky factorisation. It stops at the first linearly dependent
    regressor, so `rank` is the number of regressors in the largest non-singular fit.
    """

    def __init__(self, gram: np.ndarray):
        lower = np.zeros((len(gram), len(gram) - 1))
        self.rank = 0
        for j in range(len(gram) - 1):
            column = gram[j:, j] - lower[j:, :j] @ lower[j, :j]
            if not column[0] > TOLERANCE * abs(gram[j, j]):
                break
            lower[j:, j] = column / np.sqrt(column[0])
            self.rank += 1
        self._lower = lower
        self.effects = lower[-1, : self.rank]
        rss = gram[-1, -1] - np.cumsum(self.effects**2)
        self.residual_squares = np.where(rss > TOLERANCE * gram[-1, -1], rss, 0.0)

    def best_size(self, n_obs: float, at_least: int) -> int:
        """Return the regressor count that minimises AIC, preferring fewer on ties or perfect fits."""
        with np.errstate(divide="ignore"):
            aic = n_obs * np.log(self.residual_squares) + 2 * np.arange(self.rank)
        return at_least + int(np.argmin(aic[at_least - 1 :]))

    def coefficients(self, size: int) -> np.ndarray:
        """Return the coefficients of the fit on the first `size` regressors."""
        return np.linalg.solve(self._lower[:size, :size].T, self.effects[:size])


def fit_ridge(gram: np.ndarray, penalty: float) -> tuple[float, np.ndarray]:
    """Minimise mean squared error + penalty * |weights|^2; return the intercept and the weights.

    The Gram matrix's first column is the constant term and its last is the target. If the
    solution is not unique, the minimum-norm solution is returned.
    """
    moments = gram / max(gram[0, 0], 1.0)
    means = moments[0, 1:]
    covariance = moments[1:, 1:] - np.outer(means, means)
    regularised_cov = covariance[:-1, :-1] + penalty * np.eye(len(means) - 1)
    weights = np.linalg.lstsq(regularised_cov, covariance[:-1, -1], rcond=TOLERANCE)[0]
    return float(means[-1] - means[:-1] @ weights), weights
