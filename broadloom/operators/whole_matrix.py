"""Truncated SVD and PCA of a full-width matrix whose covariance matrix is too large to materialize.

Each iteration multiplies the scatter matrix by a few vectors in one pass over the cached rows. Only those
vectors, with one element per column, leave the executors.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from broadloom.cluster import stage_as_parquet
from broadloom.kernels.batches import flat, stacked
from broadloom.kernels.eigen import leading_eigenpairs, normalize_signs
from broadloom.kernels.entries import SparseEntries
from broadloom.kernels.scatter import BlockAxes
from broadloom.matrix import Blocking, Matrix
from broadloom.operators.axes import AXES_SCHEMA, Axes, build_axes_batch
from broadloom.operators.passes import CachedAggregator, passes_over

# Sums of squares below this fraction of the largest are rounding error and do not count towards the rank.
RANK_TOLERANCE = 1e-13
# Extra vectors per pass, so that the last requested vector converges as fast as the others.
OVERSAMPLING_VECTORS = 6


def _summarise_columns(
    aggregator: CachedAggregator, width: int
) -> tuple[int, np.ndarray, np.ndarray]:
    """Return the row count and each column's mean and centred sum of squares."""

    def compute_partial_sums(entries: SparseEntries) -> np.ndarray:
        power_sums = (
            entries.column_sums(entries.values**power, width) for power in (1, 2)
        )
        return np.r_[entries.n_rows, *power_sums]

    (n_rows,), sums, sum_squares = np.split(
        aggregator.total(compute_partial_sums, 2 * width + 1), [1, width + 1]
    )
    means = sums / max(n_rows, 1)
    centred_sum_squares = sum_squares - sums * means
    return (
        int(n_rows),
        means,
        np.where(
            centred_sum_squares > RANK_TOLERANCE * sum_squares, centred_sum_squares, 0.0
        ),
    )


def _make_scatter_operator(
    aggregator: CachedAggregator, centre: np.ndarray
) -> Callable[[np.ndarray], np.ndarray]:
    return lambda vectors: aggregator.sum(
        lambda x, entries: entries.scatter_times(x, centre), vectors, len(centre)
    )


def _as_axes(spark: SparkSession, fitted: BlockAxes) -> Axes:
    count, width = fitted.loadings.shape
    axes_df = spark.createDataFrame(
        pa.Table.from_batches([build_axes_batch(0, fitted)]), AXES_SCHEMA
    )
    return Axes(axes_df, Blocking(width, width), count)


def _make_eigensolver(
    matrix: Matrix,
    count: int,
    tolerance: float,
    max_passes: int,
    seed: int,
    depth: int = 8,
) -> Callable:
    if not 1 <= count <= matrix.width:
        raise ValueError(f"a matrix of {matrix.width} columns cannot have {count} axes")
    options = {"tolerance": tolerance, "max_steps": max_passes, "depth": depth}
    return partial(
        leading_eigenpairs,
        size=matrix.width,
        count=count,
        spare=OVERSAMPLING_VECTORS,
        seed=seed,
        **options,
    )


def singular_axes(
    matrix: Matrix,
    count: int,
    *,
    tolerance: float = 1e-8,
    max_passes: int = 60,
    seed: int = 0,
    depth: int = 8,
) -> Axes:
    """Compute the leading right singular vectors of the matrix without centring or scaling it.

    ``eigenvalue`` is the squared singular value, which equals the sum of the rows' squared scores. Axes beyond the
    matrix's rank are all zero. ``tolerance`` bounds each axis's relative residual; looser values need fewer passes.
    Raises ``ConvergenceError`` if the tolerance is not met within ``max_passes``. About ``depth`` times ``count``
    vectors are held in memory.
    """
    solve = _make_eigensolver(matrix, count, tolerance, max_passes, seed, depth)
    with passes_over(matrix) as aggregator:
        n_rows, means, centred_sum_squares = _summarise_columns(
            aggregator, matrix.width
        )
        values, vectors = solve(
            _make_scatter_operator(aggregator, np.zeros(matrix.width)),
            diagonal=centred_sum_squares + n_rows * means**2,
        )
    rank_mask = values > RANK_TOLERANCE * values[0]
    loadings = normalize_signs(vectors * rank_mask[:, None])
    total_variance = centred_sum_squares.sum() / max(n_rows - 1, 1)
    return _as_axes(
        matrix.rows.sparkSession,
        BlockAxes(n_rows, means, total_variance, values * rank_mask, loadings),
    )


def principal_axes(
    matrix: Matrix,
    count: int,
    *,
    tolerance: float = 1e-8,
    max_passes: int = 60,
    seed: int = 0,
) -> Axes:
    """Compute the leading eigenvectors of the full sample covariance matrix. See ``singular_axes`` for accuracy."""
    fitted = _update_axes_with_rows(
        _empty_axes(matrix.width),
        matrix,
        _make_eigensolver(matrix, count, tolerance, max_passes, seed),
        count,
    )
    if fitted.n_rows < 2:
        raise ValueError("principal axes need at least two rows")
    return _as_axes(matrix.rows.sparkSession, fitted)


def fit_cross_covariance_axes(
    left: Matrix,
    right: Matrix,
    count: int,
    *,
    tolerance: float = 1e-9,
    max_steps: int = 60,
    seed: int = 0,
) -> tuple[Axes, Axes]:
    """Compute the leading singular vectors of the cross-covariance of two matrices joined on ``row_index``.

    ``eigenvalue`` is the singular value, which equals the covariance of the two scores; this determines the sign of
    the right axis. Each iteration takes two passes, one in each direction. See ``singular_axes`` for accuracy.
    """
    spark = left.rows.sparkSession
    width = left.width + right.width
    offset_right_df = right.compact().rows.selectExpr(
        "row_index", f"transform(indices, i -> i + {left.width}) AS i", "vals AS v"
    )
    joined_df = left.compact().rows.hint("merge").join(offset_right_df, "row_index")
    joined_df = stage_as_parquet(
        joined_df.selectExpr(
            "row_index", "concat(indices, i) AS indices", "concat(vals, v) AS vals"
        )
    )
    left_cols = slice(0, left.width)
    right_cols = slice(left.width, width)
    with passes_over(Matrix(joined_df, width, is_compact=True)) as aggregator:
        n_rows, means, centred_sum_squares = _summarise_columns(aggregator, width)
        if n_rows < 2:
            raise ValueError("covariances need at least two pairs of rows")

        def apply_cross_cov(
            vectors: np.ndarray, input_cols: slice, output_cols: slice
        ) -> np.ndarray:
            padded = np.zeros((len(vectors), width))
            padded[:, input_cols] = vectors
            return _make_scatter_operator(aggregator, means)(padded)[:, output_cols] / (
                n_rows - 1
            )

        solve = _make_eigensolver(right, count, tolerance, max_steps, seed)
        _, right_axes = solve(
            lambda x: apply_cross_cov(
                apply_cross_cov(x, right_cols, left_cols), left_cols, right_cols
            ),
            diagonal=centred_sum_squares[right_cols],
        )
        left_vectors = apply_cross_cov(right_axes, right_cols, left_cols)
    left_axes = normalize_signs(np.linalg.qr(left_vectors.T)[0].T)
    covariances = (left_axes * left_vectors).sum(axis=1)
    right_axes = right_axes * np.where(covariances < 0, -1, 1)[:, None]
    return tuple(
        _as_axes(
            spark,
            BlockAxes(
                n_rows,
                means[cols],
                centred_sum_squares[cols].sum() / (n_rows - 1),
                np.abs(covariances),
                axes,
            ),
        )
        for cols, axes in ((left_cols, left_axes), (right_cols, right_axes))
    )


def update_axes(
    previous_axes: Axes | None,
    rows: Matrix,
    count: int,
    *,
    tolerance: float = 0.25,
    seed: int = 0,
) -> Axes:
    """Update the principal axes with new rows using incremental PCA (Ross et al., 2008).

    Previous rows are not reread. They are approximated by their axes, eigenvalues and means, so only their variance
    orthogonal to those axes is lost. Keeping a few times more axes than needed makes this loss small.
    """
    before = _empty_axes(rows.width)
    if previous_axes is not None:
        previous_axes.check_width(rows.width)
        table = previous_axes.table.toArrow().sort_by("component")
        n_rows = table["n_rows"][0].as_py()
        total_variance = table["total_variance"][0].as_py()
        eigenvalues = table["eigenvalue"].to_numpy()
        before = BlockAxes(
            n_rows,
            flat(table["means"]),
            total_variance,
            eigenvalues,
            stacked(table["loadings"]),
        )
    solve = _make_eigensolver(rows, count, tolerance, max_passes=60, seed=seed)
    return _as_axes(
        rows.rows.sparkSession, _update_axes_with_rows(before, rows, solve, count)
    )


def _empty_axes(width: int) -> BlockAxes:
    return BlockAxes(0, np.zeros(width), 0.0, np.zeros(0), np.zeros((0, width)))


def _update_axes_with_rows(
    before: BlockAxes, matrix: Matrix, solve: Callable, count: int
) -> BlockAxes:
    with passes_over(matrix) as aggregator:
        n_new_rows, new_means, new_sum_squares = _summarise_columns(
            aggregator, matrix.width
        )
        n_rows = before.n_rows + n_new_rows
        mean_shift = new_means - before.means
        new_fraction = n_new_rows / max(n_rows, 1)
        apply_new_scatter = _make_scatter_operator(aggregator, new_means)
        # The previous rows and the difference in means add a low-rank term to the new rows' scatter matrix.
        directions = np.vstack([before.loadings, mean_shift])
        weights = np.r_[
            before.eigenvalues * (before.n_rows - 1), before.n_rows * new_fraction
        ]
        total_sum_squares = (
            before.total_variance * (before.n_rows - 1)
            + new_sum_squares.sum()
            + weights[-1] * (mean_shift @ mean_shift)
        )
        values, vectors = np.zeros(count), np.eye(count, matrix.width)
        if total_sum_squares > 0:
            values, vectors = solve(
                lambda x: apply_new_scatter(x)
                + (x @ directions.T * weights) @ directions,
                diagonal=new_sum_squares + weights @ directions**2,
            )
    dof = max(n_rows - 1, 1)
    return BlockAxes(
        n_rows,
        before.means + mean_shift * new_fraction,
        total_sum_squares / dof,
        values / dof,
        normalize_signs(vectors),
    )
