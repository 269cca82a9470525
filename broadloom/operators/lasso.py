"""Lasso regression of a single target on all raw columns.

Few coefficients end up non-zero, so the solver alternates two passes: one finds the columns that violate the KKT
optimality conditions, and the other computes the covariance of only those columns, for exact coordinate descent on
that working set. The duality gap bounds the distance to the minimum objective and serves as the stopping criterion.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from broadloom.kernels.eigen import ConvergenceError
from broadloom.kernels.entries import SparseEntries
from broadloom.kernels.least_squares import ROUNDING_TOLERANCE
from broadloom.matrix import Matrix
from broadloom.operators.passes import CachedAggregator, passes_over

# Maximum number of coefficients updated per step. The rest stay fixed and can be selected in later steps.
WORKING_SET = 512


class _LassoState(NamedTuple):
    n_rows: int
    intercept: float
    objective: float
    lower_bound: float
    slopes: np.ndarray
    means: np.ndarray


def _evaluate_coefficients(
    aggregator: CachedAggregator, coefficients: np.ndarray, penalty: float
) -> _LassoState:
    """Compute the objective, its dual lower bound and each column's covariance with the residuals (``slopes``)."""
    width = len(coefficients)

    def compute_sums(
        vectors: np.ndarray, x: SparseEntries, y: np.ndarray
    ) -> np.ndarray:
        residuals = y - x.row_sums(x.values * vectors[0][x.columns])
        column_sums = x.column_sums(x.values, width), x.column_sums(
            x.values * x.per_entry(residuals), width
        )
        return np.concatenate(
            [
                [
                    len(y),
                    y.sum(),
                    residuals.sum(),
                    residuals @ residuals,
                    residuals @ y,
                ],
                *column_sums,
            ]
        )

    totals = aggregator.sum(compute_sums, coefficients[None], 2 * width + 5)[0]
    if not totals[0]:
        raise ValueError("there are no rows to fit on")
    (_, y_mean, intercept, mse, residual_y_mean), means, residual_x_means = np.split(
        totals / totals[0], [5, 5 + width]
    )
    slopes = residual_x_means - means * intercept
    variance = (
        mse - intercept**2 if mse - intercept**2 > ROUNDING_TOLERANCE * mse else 0.0
    )
    dual_scale = penalty / max(penalty, np.abs(slopes).max())
    lower_bound = max(
        dual_scale * (residual_y_mean - intercept * y_mean)
        - dual_scale**2 * variance / 2,
        0.0,
    )
    objective = variance / 2 + penalty * np.abs(coefficients).sum()
    return _LassoState(int(totals[0]), intercept, objective, lower_bound, slopes, means)


def _compute_covariance(
    aggregator: CachedAggregator, columns: np.ndarray, means: np.ndarray
) -> np.ndarray:
    def sum_cross_products(x: SparseEntries, _: np.ndarray) -> np.ndarray:
        blocks = (
            chunk.among(columns).dense(len(columns)) - means for chunk in x.chunks()
        )
        return sum(centred.T @ centred for centred in blocks)

    return aggregator.total(sum_cross_products, len(columns) ** 2).reshape(
        len(columns), -1
    )


def _run_coordinate_descent(
    covariance: np.ndarray, slopes: np.ndarray, coefficients: np.ndarray, penalty: float
) -> np.ndarray:
    """Run coordinate descent with covariance updates (Friedman, Hastie and Tibshirani, 2010)."""
    variances = covariance.diagonal()
    for _ in range(1000):
        max_update = 0.0
        for j in np.flatnonzero(
            (variances > 0) & ((coefficients != 0) | (np.abs(slopes) > penalty))
        ):
            partial_residual_cov = slopes[j] + variances[j] * coefficients[j]
            updated = (
                np.sign(partial_residual_cov)
                * max(abs(partial_residual_cov) - penalty, 0.0)
                / variances[j]
                + 0.0
            )
            slopes = slopes - covariance[j] * (updated - coefficients[j])
            max_update = max(max_update, variances[j] * abs(updated - coefficients[j]))
            coefficients[j] = updated
        if max_update <= 1e-6 * penalty:
            break
    return coefficients


def fit_lasso(
    matrix: Matrix, penalty: float, tolerance: float = 1e-3, max_steps: int = 100
) -> DataFrame:
    """Fit a lasso model of ``target``, minimising half the MSE plus ``penalty`` times the coefficients' L1 norm.

    The result has one row per ``col_index`` and one at -1 for the unpenalised intercept, with ``coefficient``,
    ``n_rows`` and the final ``objective``, which is within the relative ``tolerance`` of the minimum.
    """
    if penalty <= 0:
        raise ValueError(f"the penalty must be positive, not {penalty}")
    coefficients = np.zeros(matrix.width)
    with passes_over(matrix, "target") as aggregator:
        for _ in range(max_steps):
            state = _evaluate_coefficients(aggregator, coefficients, penalty)
            if state.objective <= (1 + tolerance) * state.lower_bound:
                break
            # A converged active column ranks right at the KKT violation threshold, so violators can displace it.
            priority = np.abs(
                state.slopes - penalty * np.sign(coefficients)
            ) + penalty * (coefficients != 0)
            working_set = np.sort(np.argsort(-priority, kind="stable")[:WORKING_SET])
            covariance = (
                _compute_covariance(aggregator, working_set, state.means[working_set])
                / state.n_rows
            )
            coefficients[working_set] = _run_coordinate_descent(
                covariance,
                state.slopes[working_set],
                coefficients[working_set],
                penalty,
            )
        else:
            raise ConvergenceError(
                f"the objective was not within {tolerance} of its minimum after {max_steps} steps"
            )
    model_columns = {
        "col_index": np.arange(-1, matrix.width, dtype=np.int32),
        "coefficient": np.r_[state.intercept, coefficients],
        "n_rows": np.full(matrix.width + 1, state.n_rows, np.int64),
        "objective": np.full(matrix.width + 1, state.objective),
    }
    return matrix.rows.sparkSession.createDataFrame(pa.table(model_columns))
