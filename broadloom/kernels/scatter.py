"""Summary statistics for computing a column block's principal axes: row count, means and scatter matrix."""

from __future__ import annotations

from collections.abc import Iterable
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from broadloom.kernels.batches import offsets
from broadloom.kernels.eigen import (
    ConvergenceError,
    leading_eigenpairs,
    normalize_signs,
)
from broadloom.kernels.entries import SparseEntries

# Number of entries a task buffers before flushing them to the scatter matrix.
BUFFER_ENTRIES = 1 << 19
# Rows per stripe of a scatter matrix. Processing one stripe at a time avoids allocating a second full matrix.
STRIPE_HEIGHT = 128
# Rows above this density within their block are faster to multiply in dense form.
DENSITY_THRESHOLD = 1 / 24
# Chunk sizes: the number of rows on the dense path, and of pairwise products on the sparse path.
DENSE_CHUNK_ROWS = 1024
PRODUCTS_PER_CHUNK = 1 << 17
# With at least this many non-constant columns per requested axis, iterating is faster than a full decomposition.
COLUMNS_PER_AXIS = 64


class BlockAxes(NamedTuple):
    """A block's principal axes (the rows of ``loadings``) and their associated statistics."""

    n_rows: int
    means: np.ndarray
    total_variance: float
    eigenvalues: np.ndarray
    loadings: np.ndarray


class ScatterMatrix:
    """Centred cross-products of a block's columns. Only the lower triangle is stored.

    ``stripes`` holds ``(start, end, stripe)`` tuples, each covering rows ``[start, end)`` and columns ``[0, end)``.
    """

    def __init__(self, width: int):
        self.n_rows = 0
        self.means = np.zeros(width)
        row_lengths = np.minimum(
            (np.arange(width) // STRIPE_HEIGHT + 1) * STRIPE_HEIGHT, width
        )
        self._row_starts = offsets(row_lengths)
        self._cells = np.zeros(self._row_starts[-1])
        self.stripes = [
            (
                start,
                end,
                self._cells[self._row_starts[start] : self._row_starts[end]].reshape(
                    -1, end
                ),
            )
            for start, end in pairwise([*range(0, width, STRIPE_HEIGHT), width])
        ]

    @classmethod
    def viewing(
        cls, n_rows: int, means: np.ndarray, stripes: Iterable[np.ndarray]
    ) -> ScatterMatrix:
        """Create a zero-copy view over consecutive stripes. Rows cannot be added to the view."""
        view = cls(0)
        view.n_rows, view.means = n_rows, means
        view.stripes = [
            (stripe.shape[1] - len(stripe), stripe.shape[1], stripe)
            for stripe in stripes
        ]
        return view

    def _add_products(self, left: np.ndarray, right: np.ndarray) -> None:
        for start, end, stripe in self.stripes:
            stripe += left[:, start:end].T @ right[:, :end]

    def add_dense(self, rows: np.ndarray) -> None:
        shifted = rows - rows[0]
        self._add_products(shifted, shifted)
        self._recentre(len(rows), rows[0], shifted.mean(axis=0))

    def add_sparse(self, entries: SparseEntries) -> None:
        width = len(self.means)
        origin, entries = _shift_dense_columns(entries, width)
        dense_rows = np.flatnonzero(entries.lengths > DENSITY_THRESHOLD * width)
        for start in range(0, len(dense_rows), DENSE_CHUNK_ROWS):
            dense_chunk = entries.of_rows(
                dense_rows[start : start + DENSE_CHUNK_ROWS]
            ).dense(width)
            self._add_products(dense_chunk, dense_chunk)
        row_offsets = offsets(entries.lengths)[:-1]
        for length in np.unique(
            entries.lengths[
                (entries.lengths > 0) & (entries.lengths <= DENSITY_THRESHOLD * width)
            ]
        ):
            self._add_short_rows(
                entries, row_offsets[entries.lengths == length], length
            )
        self._recentre(
            entries.n_rows,
            origin,
            entries.column_sums(entries.values, width) / entries.n_rows,
        )

    def _add_short_rows(
        self, entries: SparseEntries, row_offsets: np.ndarray, length: int
    ) -> None:
        tril_rows, tril_cols = np.tril_indices(length)
        for chunk_offsets in np.array_split(
            row_offsets, len(row_offsets) * len(tril_rows) // PRODUCTS_PER_CHUNK + 1
        ):
            positions = chunk_offsets + np.arange(length)[:, None]
            columns = entries.columns[positions]
            values = entries.values[positions]
            flat_indices = self._row_starts[columns][tril_rows] + columns[tril_cols]
            np.add.at(
                self._cells,
                flat_indices.ravel(),
                (values[tril_rows] * values[tril_cols]).ravel(),
            )

    def _recentre(
        self, n_rows: int, origin: np.ndarray, shifted_mean: np.ndarray
    ) -> None:
        """Recentre the products just added from ``origin`` to the combined mean (Chan, Golub and LeVeque, 1979)."""
        total_rows = self.n_rows + n_rows
        mean_delta = origin + shifted_mean - self.means
        shifts = np.stack([shifted_mean, mean_delta])
        self._add_products(
            shifts * [[-n_rows], [self.n_rows * n_rows / total_rows]], shifts
        )
        self.n_rows, self.means = total_rows, self.means + mean_delta * (
            n_rows / total_rows
        )

    def narrowed(self, start: int, end: int) -> ScatterMatrix:
        """Return a view restricted to the columns in ``[start, end)``."""
        sliced_stripes = (
            stripe[max(start - stripe_start, 0) : end - stripe_start, start:end]
            for stripe_start, stripe_end, stripe in self.stripes
            if stripe_start < end and stripe_end > start
        )
        return ScatterMatrix.viewing(self.n_rows, self.means[start:end], sliced_stripes)

    def _square(self, columns: np.ndarray) -> np.ndarray:
        """Return the square submatrix for the sorted ``columns``. Only its lower triangle is valid."""
        matrix = np.zeros((len(columns), len(columns)))
        for start, end, stripe in self.stripes:
            lo, hi = np.searchsorted(columns, [start, end])
            matrix[lo:hi, :hi] = stripe[np.ix_(columns[lo:hi] - start, columns[:hi])]
        return matrix

    def axes(self, count: int) -> BlockAxes:
        sum_squares = np.concatenate(
            [stripe.diagonal(start) for start, _, stripe in self.stripes]
        )
        nonconstant_cols = np.flatnonzero(sum_squares > 0)

        def multiply_by_scatter(vectors: np.ndarray) -> np.ndarray:
            padded, products = np.zeros((2, len(vectors), len(sum_squares)))
            padded[:, nonconstant_cols] = vectors
            for start, end, stripe in self.stripes:
                off_diag = stripe[:, :start]
                diag_block = np.tril(stripe[:, start:])
                products[:, start:end] += padded[:, :start] @ off_diag.T + padded[
                    :, start:end
                ] @ (diag_block + diag_block.T)
                products[:, :start] += padded[:, start:end] @ off_diag
            return (
                products[:, nonconstant_cols] - vectors * sum_squares[nonconstant_cols]
            )

        eigenpairs = _try_iterative_eigensolver(
            multiply_by_scatter, len(nonconstant_cols), count
        )
        if eigenpairs is None:
            eigenvalues, eigenvectors = np.linalg.eigh(
                self._square(nonconstant_cols), UPLO="L"
            )
            eigenpairs = eigenvalues[::-1][:count], eigenvectors.T[::-1][:count]
        return _build_full_width_axes(
            self.n_rows, self.means, sum_squares, count, *eigenpairs
        )


def _shift_dense_columns(
    entries: SparseEntries, width: int
) -> tuple[np.ndarray, SparseEntries]:
    """Subtract the first row's value from each column that contains no zeros.

    Only these columns can lose their variance to catastrophic cancellation, and shifting them preserves sparsity.
    """
    is_dense = np.bincount(entries.columns, minlength=width) == entries.n_rows
    origin = np.zeros(width)
    if not is_dense.any():
        return origin, entries
    origin[is_dense] = entries.of_rows(np.array([0])).dense(width)[0, is_dense]
    return origin, entries._replace(values=entries.values - origin[entries.columns])


def _try_iterative_eigensolver(
    matmul, size: int, count: int
) -> tuple[np.ndarray, np.ndarray] | None:
    """Return the leading eigenpairs to full precision, or None if a full decomposition should be used instead."""
    if size < COLUMNS_PER_AXIS * count:
        return None
    try:
        return leading_eigenpairs(matmul, size, count, tolerance=1e-13, max_steps=300)
    except ConvergenceError:
        return None


def _build_full_width_axes(n_rows, means, spread, count, values, vectors) -> BlockAxes:
    """Expand the axes of the non-constant columns to full width, padding to ``count`` with constant-column axes."""
    loadings = np.zeros((count, len(means)))
    eigenvalues = np.zeros(count)
    loadings[: len(values), spread > 0] = vectors
    loadings[
        np.arange(len(values), count),
        np.flatnonzero(spread <= 0)[: count - len(values)],
    ] = 1.0
    eigenvalues[: len(values)] = np.maximum(values, 0.0) / (n_rows - 1)
    return BlockAxes(
        n_rows,
        means,
        spread[spread > 0].sum() / (n_rows - 1),
        eigenvalues,
        normalize_signs(loadings),
    )


class BlockSummary:
    """Bounded-memory summary of a block's rows. Entries are buffered, then flushed to a ``ScatterMatrix``."""

    def __init__(self, width: int, pieces: Iterable[SparseEntries]):
        self._width = width
        self._folded = ScatterMatrix(width)
        self._buffer: list[SparseEntries] = []
        self.n_rows = buffer_size = 0
        for chunk in pieces:
            self._buffer.append(chunk)
            self.n_rows += chunk.n_rows
            buffer_size += len(chunk.values) + chunk.n_rows
            if buffer_size > BUFFER_ENTRIES:
                self.scatter()
                buffer_size = 0

    def _buffered(self) -> SparseEntries:
        self._buffer = [SparseEntries.stack(self._buffer)]
        return self._buffer[0]

    def scatter(self) -> ScatterMatrix:
        if self._buffer:
            self._folded.add_sparse(self._buffered())
            self._buffer = []
        return self._folded

    def narrowed(self, start: int, end: int) -> BlockSummary | ScatterMatrix:
        """Return the summary restricted to the columns in ``[start, end)``."""
        if self._folded.n_rows:
            return self.scatter().narrowed(start, end)
        return BlockSummary(end - start, [self._buffered().between(start, end)])

    def axes(self, count: int) -> BlockAxes:
        """Compute the leading principal axes, trying the matrix-free solver first if all entries are still buffered."""
        if not self._folded.n_rows:
            origin, entries = _shift_dense_columns(self._buffered(), self._width)
            shifted_mean = (
                entries.column_sums(entries.values, self._width) / self.n_rows
            )
            sum_squares = (
                entries.column_sums(entries.values**2, self._width)
                - self.n_rows * shifted_mean**2
            )
            has_variance = sum_squares > 0

            def multiply_by_scatter(vectors: np.ndarray) -> np.ndarray:
                padded = np.zeros((len(vectors), self._width))
                padded[:, has_variance] = vectors
                return entries.scatter_times(padded, shifted_mean)[:, has_variance]

            if eigenpairs := _try_iterative_eigensolver(
                multiply_by_scatter, int(has_variance.sum()), count
            ):
                return _build_full_width_axes(
                    self.n_rows, origin + shifted_mean, sum_squares, count, *eigenpairs
                )
        return self.scatter().axes(count)
