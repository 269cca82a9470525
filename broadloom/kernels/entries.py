"""Sparse representation of a batch of matrix rows."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from broadloom.kernels.batches import flat, offsets, build_list_array

# Entries per chunk, chosen so that intermediate arrays fit in the CPU cache.
CHUNK_ENTRIES = 1 << 16


class SparseEntries(NamedTuple):
    """CSR-like rows: row i is the next ``lengths[i]`` elements of ``columns`` and ``values``, sorted by column."""

    lengths: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch | pa.Table) -> SparseEntries:
        """Extract the non-zero entries from a batch of well-formed dense or sparse rows."""
        stored_lengths = np.asarray(pc.list_value_length(batch["vals"]))
        values = flat(batch["vals"])
        is_dense = np.asarray(pc.is_null(batch["indices"]))
        is_nonzero = values != 0
        indices = flat(batch["indices"])
        if not is_dense.any():
            entries = cls(
                stored_lengths.astype(np.int64),
                indices.astype(np.int64),
                values.astype(np.float64),
            )
            return entries if is_nonzero.all() else entries.where(is_nonzero)
        row_offsets = offsets(stored_lengths)
        positions = np.flatnonzero(is_nonzero)
        lengths = np.diff(np.searchsorted(positions, row_offsets))
        # In a dense row, the column is the offset within the row. In a sparse row, it is looked up in `indices`.
        columns = positions - np.repeat(
            np.where(
                is_dense, row_offsets[:-1], offsets(stored_lengths * is_dense)[:-1]
            ),
            lengths,
        )
        in_sparse_row = np.repeat(~is_dense, lengths)
        columns[in_sparse_row] = indices[columns[in_sparse_row]]
        return cls(lengths, columns, values[positions].astype(np.float64))

    @classmethod
    def stack(cls, parts: Sequence[SparseEntries]) -> SparseEntries:
        lengths, columns, values = zip(*parts)
        return cls(
            np.concatenate(lengths, dtype=int),
            np.concatenate(columns, dtype=int),
            np.concatenate(values, dtype=float),
        )

    @property
    def n_rows(self) -> int:
        return len(self.lengths)

    def rows(self) -> np.ndarray:
        """Return the row index of each entry."""
        return self.per_entry(np.arange(self.n_rows))

    def per_entry(self, row_values: np.ndarray) -> np.ndarray:
        return np.repeat(row_values, self.lengths)

    def chunks(self, size: int = CHUNK_ENTRIES) -> Iterator[SparseEntries]:
        """Yield consecutive chunks of about ``size`` entries, split on row boundaries."""
        row_offsets = offsets(self.lengths)
        bounds = np.unique(
            np.r_[
                0,
                np.searchsorted(row_offsets, np.arange(0, row_offsets[-1], size)),
                self.n_rows,
            ]
        )
        for start_row, end_row in zip(bounds, bounds[1:]):
            entry_slice = slice(row_offsets[start_row], row_offsets[end_row])
            yield SparseEntries(
                self.lengths[start_row:end_row],
                self.columns[entry_slice],
                self.values[entry_slice],
            )

    def where(self, mask: np.ndarray) -> SparseEntries:
        """Filter entries by a boolean mask, preserving the number of rows."""
        positions = np.flatnonzero(mask)
        return SparseEntries(
            np.diff(np.searchsorted(positions, offsets(self.lengths))),
            self.columns[positions],
            self.values[positions],
        )

    def of_rows(self, rows: np.ndarray) -> SparseEntries:
        lengths = self.lengths[rows]
        positions = np.arange(lengths.sum()) + np.repeat(
            offsets(self.lengths)[rows] - offsets(lengths)[:-1], lengths
        )
        return SparseEntries(lengths, self.columns[positions], self.values[positions])

    def between(self, start: int, end: int) -> SparseEntries:
        """Select the columns in ``[start, end)``, reindexed relative to ``start``."""
        in_range = (self.columns >= start) & (self.columns < end)
        selected = self if in_range.all() else self.where(in_range)
        return (
            selected._replace(columns=selected.columns - start) if start else selected
        )

    def among(self, columns: np.ndarray) -> SparseEntries:
        """Select the given sorted columns, reindexed by their position in ``columns``."""
        index_map = np.full(max(columns[-1], self.columns.max(initial=0)) + 1, -1)
        index_map[columns] = np.arange(len(columns))
        reindexed = self._replace(columns=index_map[self.columns])
        return reindexed.where(reindexed.columns >= 0)

    def row_sums(self, terms: np.ndarray) -> np.ndarray:
        """Sum ``terms`` (one per entry) by row."""
        sums = np.zeros(self.n_rows)
        is_nonempty = self.lengths > 0
        sums[is_nonempty] = np.add.reduceat(
            terms, offsets(self.lengths)[:-1][is_nonempty], dtype=np.float64
        )
        return sums

    def column_sums(self, terms: np.ndarray, width: int) -> np.ndarray:
        """Sum ``terms`` (one per entry) by column."""
        return np.bincount(self.columns, terms, width).astype(np.float64, copy=False)

    def dense(self, width: int) -> np.ndarray:
        matrix = np.zeros((self.n_rows, width))
        matrix[self.rows(), self.columns] = self.values
        return matrix

    def lists(self, value_type: type) -> dict[str, pa.Array]:
        """Convert the rows to ``indices`` and ``vals`` Arrow list columns."""
        return {
            "indices": build_list_array(self.lengths, self.columns.astype(np.int32)),
            "vals": build_list_array(self.lengths, self.values.astype(value_type)),
        }

    def scatter_times(self, vectors: np.ndarray, centre: np.ndarray) -> np.ndarray:
        """Multiply each vector by the scatter matrix, sum((row - centre)(row - centre)'), without materializing it."""
        products = np.zeros_like(vectors)
        score_sums = np.zeros(len(vectors))
        shifts = vectors @ centre
        for lengths, columns, values in self.chunks(
            max(CHUNK_ENTRIES, 2 * len(centre))
        ):
            lengths = lengths[lengths > 0]
            row_offsets = offsets(lengths)[:-1]
            for i, vector in enumerate(vectors):
                scores = np.add.reduceat(values * vector[columns], row_offsets)
                products[i] += np.bincount(
                    columns,
                    values * np.repeat(scores - shifts[i], lengths),
                    len(vector),
                )
                score_sums[i] += scores.sum()
        return (
            products - np.outer(score_sums - self.n_rows * shifts, centre)
            if centre.any()
            else products
        )
