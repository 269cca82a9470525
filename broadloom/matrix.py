"""Matrix and feature types that pair a DataFrame with metadata that cannot be inferred from its rows."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import assert_true, concat, isnull, lit

from broadloom.cluster import on_all_cores
from broadloom.functions import sparse


@dataclass(frozen=True)
class Blocking:
    """A partition of ``width`` columns into consecutive blocks of ``block_width``; the last block may be narrower."""

    width: int
    block_width: int

    def __post_init__(self):
        if self.width < 1 or self.block_width < 1:
            raise ValueError(
                f"cannot cut {self.width} columns into blocks of {self.block_width}"
            )

    @property
    def count(self) -> int:
        return -(-self.width // self.block_width)

    def start(self, block: int) -> int:
        return block * self.block_width

    def size(self, block: int) -> int:
        return min(self.block_width, self.width - self.start(block))


@dataclass(frozen=True)
class Matrix:
    """A distributed matrix of well-formed rows with ``width`` columns.

    Besides its key and labels, each row stores float or double ``vals``. Sparse rows have ascending ``indices``;
    dense rows have null ``indices``. Operators accept either form, with or without explicit zeros, and compute in
    double precision. Calling ``compact`` is only worthwhile before a shuffle or write.
    """

    rows: DataFrame
    width: int
    is_compact: bool = False

    @property
    def label_columns(self) -> list[str]:
        """The key and label columns: everything except ``indices`` and ``vals``."""
        return [name for name in self.rows.columns if name not in ("indices", "vals")]

    @property
    def value_type(self) -> type:
        """The NumPy type of the stored values."""
        return (
            np.float32
            if dict(self.rows.dtypes)["vals"] == "array<float>"
            else np.float64
        )

    @property
    def lists_schema(self) -> str:
        return f"indices array<int>, vals {dict(self.rows.dtypes)['vals']}"

    def with_rows(self, rows: DataFrame) -> Matrix:
        return replace(self, rows=rows)

    def where(self, condition: Column | str) -> Matrix:
        return self.with_rows(self.rows.where(condition))

    def keeping(self, *columns: str) -> Matrix:
        """Return the matrix with only the given key and label columns."""
        return self.with_rows(self.rows.select(*columns, "indices", "vals"))

    def on_all_cores(self) -> Matrix:
        """Return the matrix partitioned across all cores. Use before a step that costs much more than the read."""
        return self.with_rows(on_all_cores(self.rows))

    def compact(self) -> Matrix:
        """Return the matrix in sparse form without explicit zeros; an all-zero row has empty arrays."""
        return (
            self
            if self.is_compact
            else Matrix(
                self.rows.withColumns(sparse.drop_explicit_zeros()), self.width, True
            )
        )

    def sparse_vectors(self, *columns: str) -> DataFrame:
        """Select the given columns and each row as a sparse vector: ``size``, ``indices`` and double ``values``."""
        vector_exprs = (
            f"{self.width} AS size",
            "indices",
            "CAST(vals AS ARRAY<DOUBLE>) AS values",
        )
        return self.compact().rows.selectExpr(*columns, *vector_exprs)

    def entries(self) -> DataFrame:
        """Return one row per non-zero value, with the label columns, ``col_index`` and a double ``value``."""
        exploded = self.rows.selectExpr("*", "posexplode(vals) AS (place, v)").where(
            "v != 0F"
        )
        return exploded.selectExpr(
            *self.label_columns,
            "coalesce(indices[place], place) AS col_index",
            "double(v) AS value",
        )

    def checked_positions(self, positions: Iterable[int]) -> tuple[int, ...]:
        """Return sorted, deduplicated column positions. Raise ``ValueError`` if empty or out of range."""
        sorted_positions = tuple(sorted({int(position) for position in positions}))
        if (
            not sorted_positions
            or sorted_positions[0] < 0
            or sorted_positions[-1] >= self.width
        ):
            raise ValueError(
                f"expected column positions from 0 to {self.width - 1}, got {list(sorted_positions)}"
            )
        return sorted_positions


@dataclass(frozen=True)
class RawMatrix:
    """Unvalidated input rows with the same schema as ``Matrix``."""

    rows: DataFrame
    width: int

    def well_formed(self) -> Matrix:
        """Return the rows with structurally valid arrays, allowing NaN and infinities."""
        return Matrix(
            self.rows.where(sparse.is_valid_row(self.width, finite=False)), self.width
        )

    def clean(self) -> Matrix:
        """Return the well-formed rows that contain no NaN or infinities."""
        return Matrix(self.rows.where(sparse.is_valid_row(self.width)), self.width)

    def required_well_formed(self) -> Matrix:
        """Return all rows, with an assertion that fails any job that reads a malformed row."""
        message = concat(
            lit("malformed matrix row: "), sparse.get_invalid_reason(self.width)
        )
        check = assert_true(sparse.is_valid_row(self.width, finite=False), message)
        return Matrix(self.rows.where(isnull(check)), self.width)

    def rejects(self, finite: bool = True) -> DataFrame:
        """Return invalid rows unchanged, plus a ``reason``. If ``finite`` is false, NaN and infinities are valid."""
        return self.rows.where(~sparse.is_valid_row(self.width, finite)).withColumn(
            "reason", sparse.get_invalid_reason(self.width)
        )


@dataclass(frozen=True)
class Features:
    """Rows with a dense ``features`` array of ``size`` doubles.

    ``origin`` is a point near the feature mean, if known. Sums of products are computed relative to it, which
    keeps them numerically stable when a feature's mean is much larger than its standard deviation.
    """

    rows: DataFrame
    size: int
    origin: tuple[float, ...] | None = None

    @property
    def label_columns(self) -> list[str]:
        return [name for name in self.rows.columns if name != "features"]

    def with_rows(self, rows: DataFrame) -> Features:
        return replace(self, rows=rows)

    def keeping(self, *columns: str) -> Features:
        return self.with_rows(self.rows.select(*columns, "features"))

    def long(self) -> DataFrame:
        """Explode the features into long format: the label columns, ``feature_index`` and ``value``."""
        return self.rows.selectExpr(
            *self.label_columns, "posexplode(features) AS (feature_index, value)"
        )
