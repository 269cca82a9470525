"""Brute-force reference implementations of the numerical jobs, using local dense NumPy arrays instead of broadloom."""

from functools import cache, cached_property
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow.parquet as pq

DEFAULT_GENES = np.arange(17302, 17307)


def normalise_signs(axes: np.ndarray) -> np.ndarray:
    """Flip signs so that each row's largest-magnitude loading is positive, using the first in case of ties."""
    max_loadings = [
        axis[np.flatnonzero(np.abs(axis) >= np.abs(axis).max() - 1e-9)[0]]
        for axis in axes
    ]
    return axes * np.where(np.array(max_loadings) < 0, -1, 1)[:, None]


def singular_pairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Compute the top squared singular values and right singular vectors from the smaller of the two Gram matrices."""
    nonzero_cols = matrix[:, matrix.any(axis=0)]
    is_wide = len(nonzero_cols) < nonzero_cols.shape[1]
    values, vectors = np.linalg.eigh(
        nonzero_cols @ nonzero_cols.T if is_wide else nonzero_cols.T @ nonzero_cols
    )
    values = values[::-1][:count]
    vectors = vectors[:, ::-1][:, :count]
    axes = np.zeros((count, matrix.shape[1]))
    axes[:, matrix.any(axis=0)] = (
        nonzero_cols.T @ vectors / np.sqrt(values) if is_wide else vectors
    ).T
    return values, normalise_signs(axes)


def principal_components(
    matrix: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    values, axes = singular_pairs(matrix - matrix.mean(axis=0), count)
    return values / (len(matrix) - 1), axes


class BlockModel:
    def __init__(self, matrix: np.ndarray, block_width: int, count: int):
        self.spans = [
            slice(start, start + block_width)
            for start in range(0, matrix.shape[1], block_width)
        ]
        values, self.axes = zip(
            *(principal_components(matrix[:, span], count) for span in self.spans)
        )
        self.eigenvalues = np.array(values)
        self.total_variances = np.array(
            [matrix[:, span].var(axis=0, ddof=1).sum() for span in self.spans]
        )

    def scores(self, matrix: np.ndarray) -> np.ndarray:
        return np.hstack(
            [matrix[:, span] @ axes.T for span, axes in zip(self.spans, self.axes)]
        )


def least_squares(x: np.ndarray, y: np.ndarray, penalty: float = 0.0) -> np.ndarray:
    """Fit OLS or ridge regression and return one column per target: the intercept, then the coefficients."""
    centred = x - x.mean(axis=0)
    if penalty:
        slopes = np.linalg.solve(
            centred.T @ centred + len(x) * penalty * np.eye(x.shape[1]), centred.T @ y
        )
    else:
        scale = np.where(np.ptp(x, axis=0) > 0, x.std(axis=0), np.inf)
        slopes = (
            np.linalg.pinv(centred / scale, rcond=1e-9)
            @ (y - y.mean(axis=0))
            / scale[:, None]
        )
    return np.vstack([y.mean(axis=0) - x.mean(axis=0) @ slopes, slopes])


def predicted(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return weights[0] + x @ weights[1:]


def to_long_form(
    row_name: str, row_keys, column_name: str, column_keys, **measures
) -> pd.DataFrame:
    """Unpivot matrices, or values broadcastable to their shape, into one row per element."""
    shape = (len(row_keys), len(column_keys))
    keys = {
        row_name: np.repeat(np.asarray(row_keys), shape[1]),
        column_name: np.tile(np.asarray(column_keys), shape[0]),
    }
    return pd.DataFrame(
        keys
        | {
            name: np.broadcast_to(value, shape).ravel()
            for name, value in measures.items()
        }
    )


class CleanMatrix(NamedTuple):
    keys: np.ndarray
    labels: pd.DataFrame
    values: np.ndarray

    def label(self, name: str) -> np.ndarray:
        """Return the named label as a column vector."""
        return self.labels[name].to_numpy()[:, None]


def to_dense_row(
    indices: list | None, vals: list | None, width: int
) -> np.ndarray | None:
    """Convert a row to a dense vector of length ``width``, or return None if it is malformed."""
    indices = list(range(width)) if indices is None else indices
    if vals is None or None in vals or None in indices or len(vals) != len(indices):
        return None
    if indices != sorted(set(indices)) or not all(
        0 <= index < width for index in indices
    ):
        return None
    row = np.zeros(width)
    row[indices] = vals
    return row + 0.0


class BruteForce:
    def __init__(self, data_dir: str):
        self.data_dir = data_dir

    @cache
    def rows(self, name: str) -> list[dict]:
        """Return a table's rows, deduplicated and sorted by key."""
        table = pq.read_table(f"{self.data_dir}/{name}.parquet")
        by_key = {row[table.column_names[0]]: row for row in table.to_pylist()}
        return [by_key[key] for key in sorted(by_key)]

    @cache
    def labels(self, axis: str) -> np.ndarray:
        return np.array(
            [
                row["coordinate" if axis == "peaks" else "gene_id"]
                for row in self.rows(axis)
            ],
            object,
        )

    def _usable(self, name: str, finite: bool) -> CleanMatrix:
        width = len(self.labels("genes" if name == "train_targets" else "peaks"))
        dense = (
            (row, to_dense_row(row["indices"], row["vals"], width))
            for row in self.rows(name)
        )
        valid_rows = [
            (row, values)
            for row, values in dense
            if values is not None and (np.isfinite(values).all() or not finite)
        ]
        labels = pd.DataFrame([row for row, _ in valid_rows]).drop(
            columns=["indices", "vals"]
        )
        return CleanMatrix(
            labels.iloc[:, 0].to_numpy(),
            labels,
            np.array([values for _, values in valid_rows]),
        )

    def well_formed(self, name: str) -> CleanMatrix:
        return self._usable(name, finite=False)

    @cache
    def clean(self, name: str) -> CleanMatrix:
        return self._usable(name, finite=True)

    @cache
    def model(self, name: str) -> BlockModel:
        return BlockModel(
            self.clean(name).values,
            *((500, 25) if name == "train_targets" else (4000, 1)),
        )

    @cache
    def features(self, name: str) -> np.ndarray:
        """Project a matrix's valid rows onto the training axes."""
        return self.model("train_inputs").scores(self.clean(name).values)

    @cached_property
    def pair_keys(self) -> np.ndarray:
        return np.intersect1d(
            self.clean("train_inputs").keys, self.clean("train_targets").keys
        )

    def is_paired(self, name: str) -> np.ndarray:
        return np.isin(self.clean(name).keys, self.pair_keys)

    @cached_property
    def x(self) -> np.ndarray:
        return self.features("train_inputs")[self.is_paired("train_inputs")]

    @cached_property
    def y(self) -> np.ndarray:
        return self.clean("train_targets").values[self.is_paired("train_targets")]

    @cached_property
    def donors(self) -> np.ndarray:
        return (
            self.clean("train_inputs")
            .labels["donor_id"]
            .to_numpy()[self.is_paired("train_inputs")]
        )

    @cached_property
    def held_out(self) -> np.ndarray:
        return self.pair_keys % 5 == 0

    @cached_property
    def weights(self) -> np.ndarray:
        return least_squares(self.x, self.y)

    @cached_property
    def holdout_predictions(self) -> np.ndarray:
        return predicted(
            self.x[self.held_out],
            least_squares(self.x[~self.held_out], self.y[~self.held_out]),
        )

    @cached_property
    def input_singular_pairs(self) -> tuple[np.ndarray, np.ndarray]:
        return singular_pairs(self.clean("train_inputs").values, 58)
