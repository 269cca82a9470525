"""Sufficient statistics for least squares with any number of targets, computed in one aggregation.

All targets share the same features, so the feature cross-products are summed once, and a target only adds work
for its non-zero values. The aggregation uses built-in sums, which Spark partially aggregates before the
shuffle, so frequent targets and large groups do not skew the final merge.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from broadloom.cluster import coalesce_partitions
from broadloom.functions import sparse, vectors
from broadloom.kernels.batches import (
    build_labelled_batch,
    matrix_to_list_array,
    stacked,
)
from broadloom.kernels.entries import SparseEntries
from broadloom.kernels.least_squares import ROUNDING_TOLERANCE, SufficientStatistics
from broadloom.matrix import Features, Matrix
from broadloom.operators.models import build_output_schema

# Number of target indices per block. Each block is solved in one call.
TARGET_BLOCK = 4096
# Above this many features, pre-aggregating each batch in NumPy is several times faster than built-in sums alone.
MAX_NATIVE_FEATURES = 16
# A task flushes its partial sums once they exceed this many values.
MAX_BUFFERED_VALUES = 1 << 24

SUMS_SCHEMA = "variable int, n_listed bigint, total double, squares double, low double, high double, products array<double>"


@dataclass(frozen=True)
class Pairs:
    """Training rows with dense features and sparse values of the ``targets`` in ``indices`` and ``vals``."""

    features: Features
    targets: Sequence[int]

    @property
    def rows(self) -> DataFrame:
        return self.features.rows

    def with_rows(self, rows: DataFrame) -> Pairs:
        return replace(self, features=self.features.with_rows(rows))

    def where(self, condition: str) -> Pairs:
        return self.with_rows(self.rows.where(condition))


def select_target_values(targets: Matrix, target_indices: tuple[int, ...]) -> DataFrame:
    """Return ``row_index``, the given target ``indices`` and their ``vals`` for each row, including zeros."""
    values_df = targets.rows.select(
        "row_index", sparse.select_values(target_indices).alias("vals")
    )
    return values_df.withColumn("indices", vectors.int_array_literal(target_indices))


def join_features_and_targets(
    features: Features,
    targets: Matrix,
    positions: Iterable[int] | None = None,
    with_zeros: bool = False,
) -> Pairs:
    """Inner join features and targets, using ``row_index`` as the only join key.

    ``positions`` selects target columns before the join, and ``with_zeros`` includes their zeros in ``vals``.
    """
    target_indices = (
        range(targets.width)
        if positions is None
        else targets.checked_positions(positions)
    )
    if positions is None:
        targets_df = targets.keeping("row_index").compact().rows
    elif with_zeros:
        targets_df = select_target_values(targets, target_indices)
    else:
        targets_df = targets.rows.select(
            "row_index", sparse.select_entries(target_indices).alias("kept")
        ).select("row_index", "kept.*")
    # Never broadcast: both sides grow with the data, and on-disk size is a poor estimate for array columns.
    return Pairs(
        features.with_rows(features.rows.hint("merge").join(targets_df, "row_index")),
        target_indices,
    )


@dataclass(frozen=True)
class Moments:
    """Sufficient statistics per group (the ``by`` columns) and ``variable``.

    Non-negative variables are the targets. Variable -1 is the constant 1, which counts the rows, and the ``size``
    variables before it are the features, relative to ``origin``. Each row holds the variable's ``n_listed``,
    ``total``, ``squares``, ``low`` and ``high``, and its cross-product with each feature in ``products``.
    """

    table: DataFrame
    by: tuple[str, ...]
    targets: Sequence[int]
    origin: tuple[float, ...]

    @property
    def size(self) -> int:
        return len(self.origin)

    @classmethod
    def of(cls, pairs: Pairs, by: Sequence[str] = ()) -> Moments:
        """Compute the moments of ``pairs``, grouped by the ``by`` columns."""
        origin = pairs.features.origin or (0.0,) * pairs.features.size
        df = coalesce_partitions(pairs.rows)
        if len(origin) <= MAX_NATIVE_FEATURES:
            return cls(
                _compute_native_sums(df, by, origin), tuple(by), pairs.targets, origin
            )
        return cls(
            _compute_partial_sums(df, by, origin), tuple(by), pairs.targets, origin
        ).merged(by)

    @classmethod
    def of_features(cls, features: Features, by: Sequence[str] = ()) -> Moments:
        """Compute the moments of the features without any targets."""
        df = features.rows.selectExpr(
            "*", "array_repeat(0, 0) AS indices", "array_repeat(0D, 0) AS vals"
        )
        return cls.of(Pairs(features.with_rows(df), ()), by)

    def with_table(self, table: DataFrame) -> Moments:
        return replace(self, table=table)

    def merged(self, by: Sequence[str] = ()) -> Moments:
        """Re-aggregate by the ``by`` columns, to roll up groups or to merge a union of batches."""
        products = ", ".join(f"sum(products[{i}])" for i in range(self.size))
        agg_exprs = [
            "sum(n_listed)",
            "sum(total)",
            "sum(squares)",
            "min(low)",
            "max(high)",
            f"array({products})",
        ]
        return replace(
            self, table=_aggregate_by_variable(self.table, by, agg_exprs), by=tuple(by)
        )

    def blocked(self) -> DataFrame:
        """Return the table with a ``target_block`` column, replicating the feature rows to every block."""
        block_ids = ", ".join(map(str, self.blocks))
        blocks_expr = f"if(variable < 0, array({block_ids}), array(int(variable DIV {TARGET_BLOCK})))"
        return self.table.selectExpr("*", f"explode({blocks_expr}) AS target_block")

    @property
    def blocks(self) -> list[int]:
        return sorted({target // TARGET_BLOCK for target in self.targets}) or [0]

    def solve(
        self,
        solver: Callable[..., dict],
        schema: str,
        *,
        parts: str | None = None,
        blocked: DataFrame | None = None,
        needs_rows: bool = True,
    ) -> DataFrame:
        """Call ``solver(targets, sums)`` for each group and target block; it must return the columns in ``schema``.

        If ``parts`` names one of the ``by`` columns, which must have low cardinality, its groups are solved together
        and ``sums`` maps each value to its statistics. ``blocked`` overrides ``self.blocked()`` as the input. Without
        grouping columns, empty input raises an error unless ``needs_rows`` is false.
        """
        group_cols = [name for name in self.by if name != parts]
        targets = self.targets
        origin = np.array(self.origin)
        df = self.blocked() if blocked is None else blocked
        if needs_rows and not group_cols:
            sentinel_df = df.sparkSession.range(0, 1, numPartitions=1)
            df = df.unionByName(
                sentinel_df.selectExpr(f"{self.blocks[0]} AS target_block"),
                allowMissingColumns=True,
            )

        def solve_block(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
            table = table.filter(pc.is_valid(table["variable"]))
            if not len(table):
                raise ValueError("there are no rows to fit on")
            target_indices = np.array(targets, np.int32)
            target_indices = target_indices[
                target_indices // TARGET_BLOCK == key[-1].as_py()
            ]
            if parts is None:
                sums = _to_dense_sums(table, target_indices, origin)
            else:
                values = sorted(pc.unique(table[parts]).to_pylist())
                sums = {
                    value: _to_dense_sums(
                        table.filter(pc.equal(table[parts], value)),
                        target_indices,
                        origin,
                    )
                    for value in values
                }
            result = pa.table(solver(target_indices, sums))
            for name, value in zip(group_cols, key):
                result = result.append_column(name, pa.repeat(value, len(result)))
            return result

        return df.groupBy(*group_cols, "target_block").applyInArrow(
            solve_block, build_output_schema(df, group_cols, schema)
        )


def _aggregate_by_variable(
    df: DataFrame, by: Sequence[str], agg_exprs: list[str]
) -> DataFrame:
    names = ("n_listed", "total", "squares", "low", "high", "products")
    return df.groupBy(*by, "variable").agg(
        *(F.expr(f"{expr} AS {name}") for expr, name in zip(agg_exprs, names))
    )


def _compute_native_sums(
    df: DataFrame, by: Sequence[str], origin: tuple[float, ...]
) -> DataFrame:
    """Explode each row into its features, the constant and its stored targets, then aggregate per variable."""
    feature_cols = [f"x{i}" for i in range(len(origin))]
    feature_exprs = (
        f"features[{i}] - double('{shift!r}') AS x{i}" for i, shift in enumerate(origin)
    )
    variables = f"concat(sequence({-len(origin) - 1}, -1), indices)"
    values = f"concat(array({', '.join(feature_cols)}, 1D), vals)"
    shifted_df = df.selectExpr(*by, "indices", "vals", *feature_exprs)
    entries_df = shifted_df.selectExpr(
        *by,
        *feature_cols,
        f"inline(arrays_zip({variables}, {values})) AS (variable, v)",
    )
    products = ", ".join(f"sum(v * {name})" for name in feature_cols)
    return _aggregate_by_variable(
        entries_df,
        by,
        ["count(1)", "sum(v)", "sum(v * v)", "min(v)", "max(v)", f"array({products})"],
    )


def _compute_partial_sums(
    df: DataFrame, by: Sequence[str], origin: tuple[float, ...]
) -> DataFrame:
    """Compute partial sums per partition and group in NumPy. The caller must merge the results."""
    group_cols = list(by)

    def flush(buffer: dict) -> Iterator[pa.RecordBatch]:
        while buffer:
            _, (labels, sums) = buffer.popitem()
            yield build_labelled_batch(
                labels,
                group_cols,
                len(sums["variable"]),
                **sums | {"products": matrix_to_list_array(sums["products"])},
            )

    def aggregate_partition(batches: Iterator[pa.RecordBatch]):
        buffer = {}
        for batch in filter(len, batches):
            groups = [batch]
            if group_cols:
                indexed_keys = pa.table(batch.select(group_cols)).append_column(
                    "place", [np.arange(len(batch))]
                )
                group_indices = indexed_keys.group_by(group_cols).aggregate(
                    [("place", "list")]
                )["place_list"]
                groups = (batch.take(indices.values) for indices in group_indices)
            for group in groups:
                sums = _compute_batch_sums(
                    stacked(group["features"]) - origin, SparseEntries.of(group)
                )
                key = tuple(group[name][0].as_py() for name in group_cols)
                buffer[key] = (
                    group.take([0]),
                    _merge_sums(buffer[key][1], sums) if key in buffer else sums,
                )
            if (
                sum(sums["products"].size for _, sums in buffer.values())
                > MAX_BUFFERED_VALUES
            ):
                yield from flush(buffer)
        yield from flush(buffer)

    return df.select(*by, "features", "indices", "vals").mapInArrow(
        aggregate_partition, build_output_schema(df, by, SUMS_SCHEMA)
    )


def _merge_sums(left: dict, right: dict) -> dict:
    """Merge two results of ``_compute_batch_sums``."""
    merged = {"variable": np.union1d(left["variable"], right["variable"])}
    left_indices, right_indices = (
        np.searchsorted(merged["variable"], sums["variable"]) for sums in (left, right)
    )
    for name in list(left)[1:]:
        combine, identity = {
            "low": (np.minimum, np.inf),
            "high": (np.maximum, -np.inf),
        }.get(name, (np.add, 0))
        merged[name] = np.full(
            (len(merged["variable"]), *left[name].shape[1:]), identity, left[name].dtype
        )
        merged[name][left_indices] = left[name]
        merged[name][right_indices] = combine(merged[name][right_indices], right[name])
    return merged


def _compute_batch_sums(features: np.ndarray, targets: SparseEntries) -> dict:
    """Compute the ``SUMS_SCHEMA`` columns for a batch of rows."""
    terms = np.column_stack([features, np.ones(len(features))])
    width = targets.columns.max(initial=0) + 1
    counts = np.bincount(targets.columns, minlength=width)
    low = np.full(width, np.inf)
    high = np.full(width, -np.inf)
    products = np.zeros((features.shape[1], width))
    np.minimum.at(low, targets.columns, targets.values)
    np.maximum.at(high, targets.columns, targets.values)
    offset = 0
    for chunk in targets.chunks():
        for product, feature in zip(
            products, features[offset : offset + chunk.n_rows].T
        ):
            product += chunk.column_sums(chunk.values * chunk.per_entry(feature), width)
        offset += chunk.n_rows
    target_indices = np.flatnonzero(counts)
    return {
        "variable": np.r_[-terms.shape[1] : 0, target_indices].astype(np.int32),
        "n_listed": np.r_[np.full(terms.shape[1], len(terms)), counts[target_indices]],
        "total": np.r_[
            terms.sum(axis=0),
            targets.column_sums(targets.values, width)[target_indices],
        ],
        "squares": np.r_[
            (terms**2).sum(axis=0),
            targets.column_sums(targets.values**2, width)[target_indices],
        ],
        "low": np.r_[terms.min(axis=0), low[target_indices]],
        "high": np.r_[terms.max(axis=0), high[target_indices]],
        "products": np.vstack([terms.T @ features, products.T[target_indices]]),
    }


def _to_dense_sums(
    table: pa.Table, targets: np.ndarray, origin: np.ndarray
) -> SufficientStatistics:
    """Convert one group's rows to dense arrays, filling missing targets with zeros."""
    n_features = len(origin)
    is_count = pc.equal(table["variable"], -1)
    n_rows = table.filter(is_count)["n_listed"][0].as_py()
    table = table.filter(pc.invert(is_count))
    variables = table["variable"].to_numpy()
    indices = np.where(
        variables < 0,
        variables + n_features + 1,
        n_features + np.searchsorted(targets, variables),
    )

    def densify(values: np.ndarray) -> np.ndarray:
        dense = np.zeros((n_features + len(targets), *values.shape[1:]))
        dense[indices] = values
        return dense

    n_listed, totals, squares, low, high = (
        densify(table[name].to_numpy())
        for name in ("n_listed", "total", "squares", "low", "high")
    )
    if not np.isfinite(squares).all():
        raise ValueError("features and targets must be finite")
    low, high = np.where(
        n_listed < n_rows, [np.minimum(low, 0), np.maximum(high, 0)], [low, high]
    )
    products = densify(stacked(table["products"]))
    return SufficientStatistics(
        n_rows,
        np.r_[origin, np.zeros(len(targets))],
        totals,
        squares,
        products,
        low,
        high,
        ROUNDING_TOLERANCE * squares,
    )
