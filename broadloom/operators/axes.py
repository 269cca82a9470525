"""Fitted principal axes and projection of rows onto them."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from broadloom.functions import vectors
from broadloom.kernels.batches import (
    flat,
    build_labelled_batch,
    build_list_array,
    matrix_to_list_array,
    slice_by_output_size,
    stacked,
)
from broadloom.kernels.entries import SparseEntries
from broadloom.kernels.scatter import BlockAxes
from broadloom.matrix import Blocking, Features, Matrix
from broadloom.operators.models import PagedModel, build_output_schema

AXES_SCHEMA = (
    "feature_index int, block_id int, component int, n_rows bigint, eigenvalue double, total_variance double, "
    "mean_score double, loadings array<double>, means array<double>"
)


def build_axes_batch(block: int, block_axes: BlockAxes) -> pa.RecordBatch:
    """Build the axes table rows for one block."""
    count = len(block_axes.eigenvalues)
    components = np.arange(count, dtype=np.int32)
    return pa.record_batch(
        {
            "feature_index": block * count + components,
            "block_id": np.full(count, block, np.int32),
            "component": components,
            "n_rows": np.full(count, block_axes.n_rows, np.int64),
            "eigenvalue": block_axes.eigenvalues,
            "total_variance": np.full(count, block_axes.total_variance, np.float64),
            "mean_score": block_axes.loadings @ block_axes.means,
            "loadings": matrix_to_list_array(block_axes.loadings),
            "means": build_list_array(
                (components == 0) * len(block_axes.means), block_axes.means
            ),
        }
    )


@dataclass(frozen=True)
class Axes:
    """Principal axes, ``per_block`` for each column block. A whole-matrix fit is represented as a single block.

    ``table`` has one row per axis (``AXES_SCHEMA``). ``loadings`` span the block's columns, ``total_variance``
    is the sum of the column variances, and the column ``means`` are stored in the row for component 0.
    """

    table: DataFrame
    blocking: Blocking
    per_block: int

    @property
    def size(self) -> int:
        """The number of output features."""
        return self.blocking.count * self.per_block

    def with_table(self, table: DataFrame) -> Axes:
        return replace(self, table=table)

    def leading(self, count: int) -> Axes:
        """Return the first ``count`` axes of each block."""
        if not 1 <= count <= self.per_block:
            raise ValueError(f"cannot keep {count} of {self.per_block} axes per block")
        table = self.table.where(f"component < {count}")
        return Axes(
            table.withColumn("feature_index", expr(f"block_id * {count} + component")),
            self.blocking,
            count,
        )

    @cached_property
    def by_feature(self) -> PagedModel:
        """The loadings, paged by feature. A block may be split across pages."""
        table = self.table.select("feature_index", "mean_score", "loadings")
        return PagedModel(
            table, "feature_index", range(self.size), 8 * (self.blocking.size(0) + 2)
        )

    @cached_property
    def by_block(self) -> PagedModel:
        """The loadings and means, paged on block boundaries."""
        table = self.table.select(
            "block_id", "feature_index", "mean_score", "loadings", "means"
        )
        block_bytes = 8 * (self.per_block + 1) * (self.blocking.size(0) + 3)
        return PagedModel(table, "block_id", range(self.blocking.count), block_bytes)

    def check_width(self, width: int) -> None:
        if width != self.blocking.width:
            raise ValueError(
                f"the axes were fitted on {self.blocking.width} columns, not on {width}"
            )

    def column_loadings(self, *columns: str) -> DataFrame:
        """Explode to one row per axis and matrix column, with ``columns``, ``col_index`` and ``loading``."""
        exploded_df = self.table.selectExpr(
            "*", "posexplode(loadings) AS (place, loading)"
        )
        col_index_expr = f"block_id * {self.blocking.block_width} + place AS col_index"
        return exploded_df.selectExpr(*columns, col_index_expr, "loading")


class _SparseProjector:
    """Projects sparse rows onto a page of consecutive axes, reading each entry once per axis of its block."""

    def __init__(self, page: pa.Table, blocking: Blocking, per_block: int):
        page = page.sort_by("feature_index")
        blocks, components = np.divmod(page["feature_index"].to_numpy(), per_block)
        self._block_width = blocking.block_width
        self.start = blocking.start(blocks[0])
        self.end = blocking.start(blocks[-1]) + blocking.size(blocks[-1])
        self._blocks = blocks - blocks[0]
        unique_components, self._layers = np.unique(components, return_inverse=True)
        self._loadings = np.zeros((len(unique_components), self.end - self.start))
        for layer, offset, axis in zip(
            self._layers, self._blocks * self._block_width, page["loadings"]
        ):
            self._loadings[layer, offset : offset + len(axis)] = axis.values

    def scores(self, entries: SparseEntries) -> np.ndarray:
        """Return a score vector for each row. Column indices in ``entries`` must be relative to ``start``."""
        return np.vstack([self._chunk_scores(chunk) for chunk in entries.chunks()])

    def _chunk_scores(self, entries: SparseEntries) -> np.ndarray:
        n_blocks = self._blocks[-1] + 1
        row_block_ids = entries.rows() * n_blocks + entries.columns // self._block_width
        scores = np.empty((len(self._loadings), entries.n_rows * n_blocks))
        for layer_scores, loadings in zip(scores, self._loadings):
            layer_scores[:] = np.bincount(
                row_block_ids,
                entries.values * loadings[entries.columns],
                len(layer_scores),
            )
        return scores.reshape(len(scores), -1, n_blocks)[
            self._layers, :, self._blocks
        ].T


def build_feature_batch(
    batch: pa.RecordBatch, labels: list[str], offset: int, features: np.ndarray
) -> pa.RecordBatch:
    """Build a batch of partial feature vectors, starting at feature ``offset``, for ``assemble_features``."""
    return build_labelled_batch(
        batch,
        labels,
        first_feature=np.full(len(batch), offset, np.int32),
        features=matrix_to_list_array(features),
    )


def assemble_features(
    model: PagedModel, df: DataFrame, labels: list[str], kernel
) -> DataFrame:
    """Apply a kernel that yields ``build_feature_batch`` output and concatenate each row's features across pages."""
    partial_df = model.apply(
        df,
        kernel,
        build_output_schema(df, labels, "first_feature int, features array<double>"),
    )
    if model.pages == 1:
        return partial_df.drop("first_feature")
    return partial_df.groupBy(*labels).agg(
        vectors.concat_ordered("first_feature", "features").alias("features")
    )


def project(matrix: Matrix, axes: Axes) -> Features:
    """Project each row onto the axes, in block order. Rows are not centred, so an empty block scores 0.

    The label columns are preserved and must uniquely identify each row.
    """
    axes.check_width(matrix.width)
    labels = matrix.label_columns
    blocking = axes.blocking
    per_block = axes.per_block

    def kernel(page: pa.Table, batches: Iterator[pa.RecordBatch]):
        projector = _SparseProjector(page, blocking, per_block)
        offset = page["feature_index"][0].as_py()
        for batch in slice_by_output_size(batches, len(page)):
            scores = projector.scores(
                SparseEntries.of(batch).between(projector.start, projector.end)
            )
            yield build_feature_batch(batch, labels, offset, scores)

    projected_df = assemble_features(axes.by_feature, matrix.rows, labels, kernel)
    return Features(
        projected_df, axes.size, tuple(axes.by_feature.column("mean_score"))
    )


def project_features(features: Features, axes: Axes) -> Features:
    """Project dense features onto the axes of a single block that spans all features."""
    axes.check_width(features.size)
    if axes.blocking.count != 1:
        raise ValueError("features can only be projected on the axes of a single block")
    labels = features.label_columns

    def kernel(page: pa.Table, batches: Iterator[pa.RecordBatch]):
        loadings = stacked(page["loadings"])
        offset = page["feature_index"][0].as_py()
        for batch in slice_by_output_size(batches, len(page)):
            yield build_feature_batch(
                batch, labels, offset, stacked(batch["features"]) @ loadings.T
            )

    projected_df = assemble_features(axes.by_feature, features.rows, labels, kernel)
    return Features(
        projected_df, axes.size, tuple(axes.by_feature.column("mean_score"))
    )


def compute_reconstruction_error(matrix: Matrix, axes: Axes) -> DataFrame:
    """Compute each row's centred (``total_ss``) and residual (``residual_ss``) sums of squares and residual fraction.

    The axes are orthonormal, so the residual is derived from the scores without densifying any row.
    """
    axes.check_width(matrix.width)
    labels = matrix.label_columns
    blocking = axes.blocking
    per_block = axes.per_block

    def kernel(page: pa.Table, batches: Iterator[pa.RecordBatch]):
        page = page.sort_by("feature_index")
        projector = _SparseProjector(page, blocking, per_block)
        means = flat(page["means"])
        for batch in slice_by_output_size(batches, len(page)):
            entries = SparseEntries.of(batch).between(projector.start, projector.end)
            entry_means = means[entries.columns]
            zeros_contribute = entries.row_sums(entry_means != 0) < np.count_nonzero(
                means
            )
            zeros_ss = np.where(
                zeros_contribute,
                np.maximum(means @ means - entries.row_sums(entry_means**2), 0),
                0,
            )
            total_ss = entries.row_sums((entries.values - entry_means) ** 2) + zeros_ss
            explained_ss = (
                (projector.scores(entries) - page["mean_score"].to_numpy()) ** 2
            ).sum(axis=1)
            yield build_labelled_batch(
                batch,
                labels,
                total_ss=total_ss,
                residual_ss=np.maximum(total_ss - explained_ss, 0.0),
            )

    schema = build_output_schema(
        matrix.rows, labels, "total_ss double, residual_ss double"
    )
    errors_df = axes.by_block.apply(matrix.rows, kernel, schema)
    if axes.by_block.pages > 1:
        errors_df = errors_df.groupBy(*labels).agg(
            *(F.sum(name).alias(name) for name in ("total_ss", "residual_ss"))
        )
    return errors_df.selectExpr("*", "residual_ss / nullif(total_ss, 0) AS lost_share")


def inverse_project(
    scores: Features, axes: Axes, postprocess, output_schema: str
) -> DataFrame:
    """Map scores back to matrix columns: mean + sum of loading * (score - mean score) over the block's axes.

    The dense result can be far larger than the stored data, so ``postprocess(first_column, values)`` converts
    each block to output columns within the task.
    """
    if scores.size != axes.size:
        raise ValueError(f"{axes.size} axes cannot expand {scores.size} scores")
    labels = scores.label_columns
    blocking = axes.blocking
    per_block = axes.per_block

    def kernel(page: pa.Table, batches: Iterator[pa.RecordBatch]):
        page = page.sort_by("feature_index")
        for batch in slice_by_output_size(batches, blocking.size(0)):
            all_scores = stacked(batch["features"])
            for offset in range(0, len(page), per_block):
                block = page.slice(offset, per_block)
                centred = (
                    all_scores[:, block["feature_index"].to_numpy()]
                    - block["mean_score"].to_numpy()
                )
                values = flat(block["means"]) + centred @ stacked(block["loadings"])
                yield build_labelled_batch(
                    batch,
                    labels,
                    **postprocess(blocking.start(block["block_id"][0].as_py()), values),
                )

    return axes.by_block.apply(
        scores.rows, kernel, build_output_schema(scores.rows, labels, output_schema)
    )
