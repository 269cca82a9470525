"""Multi-target least squares from sufficient statistics aggregated by Spark."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

# Fraction of a sum of squares that can remain as rounding error after centring.
ROUNDING_TOLERANCE = 1e-13
# Directions with less variance than this, after scaling features to unit variance, are treated as collinear.
COLLINEARITY_TOLERANCE = 1e-11


@dataclass(frozen=True)
class SufficientStatistics:
    """Sums over ``n_rows`` rows, with one element per variable: first the features, then the targets.

    Values are relative to ``origin``. ``cross`` holds each variable's cross-products with every feature, ``low`` and
    ``high`` bound its values, and ``noise`` is the centred sum of squares below which it is treated as constant.
    """

    n_rows: int
    origin: np.ndarray
    totals: np.ndarray
    squares: np.ndarray
    cross: np.ndarray
    low: np.ndarray
    high: np.ndarray
    noise: np.ndarray

    @property
    def size(self) -> int:
        """The number of features."""
        return self.cross.shape[1]

    def __add__(self, other: SufficientStatistics) -> SufficientStatistics:
        low = np.minimum(self.low, other.low)
        high = np.maximum(self.high, other.high)
        return replace(
            self._moved(other, 1), low=low, high=high, noise=self.noise + other.noise
        )

    def __sub__(self, subset: SufficientStatistics) -> SufficientStatistics:
        return self._moved(subset, -1)

    def _moved(self, other: SufficientStatistics, sign: int) -> SufficientStatistics:
        additive_fields = ("n_rows", "totals", "squares", "cross")
        return replace(
            self,
            **{
                name: getattr(self, name) + sign * getattr(other, name)
                for name in additive_fields
            },
        )

    def centred(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return means, centred sums of squares and cross-products. The last two are exactly zero for constants."""
        means = np.where(self.low == self.high, self.low, self.totals / self.n_rows)
        sum_squares = self.squares - self.totals * means
        has_variance = (self.low < self.high) & (sum_squares > self.noise)
        products = (self.cross - np.outer(self.totals, means[: self.size])) * np.outer(
            has_variance, has_variance[: self.size]
        )
        return self.origin + means, np.where(has_variance, sum_squares, 0.0), products

    def inverse(self, penalty: float | np.ndarray = 0.0) -> tuple[np.ndarray, int]:
        """Return the inverse and rank of the features' L2-regularized scatter matrix.

        If the matrix is singular, use the pseudo-inverse of its unit-variance form, which selects the
        least-squares solution with the smallest standardized coefficients.
        """
        scatter = self.centred()[2][: self.size] + self.n_rows * penalty * np.eye(
            self.size
        )
        deviations = np.sqrt(scatter.diagonal())
        scales = np.divide(
            1.0, deviations, out=np.zeros(self.size), where=deviations > 0
        )
        eigenvalues, eigenvectors = np.linalg.eigh(scatter * np.outer(scales, scales))
        is_independent = eigenvalues > COLLINEARITY_TOLERANCE
        inverse_factor = (
            eigenvectors[:, is_independent]
            / np.sqrt(eigenvalues[is_independent])
            * scales[:, None]
        )
        return inverse_factor @ inverse_factor.T, int(is_independent.sum())

    def fit(self, penalty: float | np.ndarray = 0.0) -> tuple[np.ndarray, np.ndarray]:
        """Return the intercepts and coefficients that minimize MSE + ``penalty`` * squared coefficients."""
        means, _, products = self.centred()
        coefficients = products[self.size :] @ self.inverse(penalty)[0] + 0.0
        return means[self.size :] - coefficients @ means[: self.size], coefficients

    def errors(
        self, intercepts: np.ndarray, coefficients: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each model's mean error and sum of squared errors on these rows."""
        means, sum_squares, products = self.centred()
        bias = intercepts + coefficients @ means[: self.size] - means[self.size :]
        explained = (
            (2 * products[self.size :] - coefficients @ products[: self.size])
            * coefficients
        ).sum(axis=1)
        rss = sum_squares[self.size :] - explained
        return (
            bias,
            np.where(rss > ROUNDING_TOLERANCE * sum_squares[self.size :], rss, 0.0)
            + self.n_rows * bias**2,
        )
