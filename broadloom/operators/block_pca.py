"""Block-wise PCA: fit the principal axes of every column block in a single pass over the rows.

Each task splits its batches by block into small packed chunks. A block's chunks are distributed across shards, with
more shards for denser blocks, and each shard incrementally aggregates its chunks into a scatter matrix. These
matrices are shuffled and merged as independent stripes, so task memory does not depend on the row count. The merge
is skipped when the input is small enough that every block needs only one shard.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import expr

from broadloom.cluster import (
    estimate_size_bytes,
    choose_partition_count,
    coalesce_partitions,
    get_parallelism,
    get_task_bytes,
)
from broadloom.kernels.batches import (
    to_blobs,
    split_into_blobs,
    from_blob,
    joined_blobs,
    offsets,
    slice_by_output_size,
    stacked,
)
from broadloom.kernels.entries import SparseEntries
from broadloom.kernels.scatter import BlockSummary, ScatterMatrix
from broadloom.matrix import Blocking, Features, Matrix
from broadloom.operators.axes import AXES_SCHEMA, Axes, build_axes_batch

PIECE_SCHEMA = "shard int, block_id int, lengths binary, columns binary, numbers binary"
STRIPE_SCHEMA = (
    "block_id int, stripe_start int, n_rows bigint, means binary, products binary"
)

# Merge in two stages when a block has more than this many partial matrices.
MERGE_FAN_IN = 128
# Number of entries split into packed chunks at a time.
ENTRIES_PER_SPLIT = 1 << 18
# Entries plus rows per packed chunk. Spark passes a task 10,000 chunks at once, so this keeps its batches small.
PIECE_ENTRIES = 128

GroupKey = tuple[pa.Scalar, ...]
Summary = BlockSummary | ScatterMatrix
Solver = Callable[[int, Summary], pa.RecordBatch]


def _plan_shards_per_block(matrix: Matrix, blocking: Blocking) -> np.ndarray:
    """Return each block's shard count: about one task's input per shard, and at least an even share of the tasks."""
    spark = matrix.rows.sparkSession
    n_tasks = min(
        estimate_size_bytes(matrix.rows) // get_task_bytes(spark),
        choose_partition_count(matrix.rows),
    )
    if n_tasks <= 1:
        return np.ones(blocking.count, dtype=int)
    counts_df = (
        matrix.keeping()
        .entries()
        .groupBy(expr(f"col_index DIV {blocking.block_width} AS block"))
        .count()
    )
    weights = np.ones(blocking.count)
    for block, n_entries in counts_df.collect():
        weights[block] += n_entries
    task_fractions = np.maximum(weights / weights.sum(), 1 / blocking.count)
    return np.maximum(1, np.rint(n_tasks * task_fractions)).astype(int)


class _BlockPacker:
    """Serializes matrix batches into packed per-block chunks and deserializes them into block summaries."""

    def __init__(self, matrix: Matrix, blocking: Blocking):
        self._blocking = blocking
        self._index_type = np.min_scalar_type(blocking.size(0))
        self._value_type = matrix.value_type

    def pieces(self, matrix: Matrix, shard_counts: np.ndarray) -> DataFrame:
        """Pack the matrix into chunks, sharding each block by input partition ID so task retries are deterministic."""
        first_shard = offsets(shard_counts)[:-1]

        def pack_batches(batches):
            shard = first_shard + TaskContext.get().partitionId() % shard_counts
            for batch in slice_by_output_size(batches, self._blocking.count):
                yield from (
                    self._cut(entries, shard)
                    for entries in SparseEntries.of(batch).chunks(ENTRIES_PER_SPLIT)
                )

        return matrix.keeping().rows.mapInArrow(pack_batches, PIECE_SCHEMA)

    def _cut(self, entries: SparseEntries, shard: np.ndarray) -> pa.RecordBatch:
        n_blocks = self._blocking.count
        block_width = self._blocking.block_width
        blocks = entries.columns // block_width
        columns = (entries.columns - blocks * block_width).astype(self._index_type)
        lengths = (
            np.bincount(
                entries.rows() * n_blocks + blocks, minlength=entries.n_rows * n_blocks
            )
            .reshape(-1, n_blocks)
            .T
        )
        order = np.argsort(blocks.astype(np.min_scalar_type(n_blocks)), kind="stable")
        lengths, starts = lengths.ravel(), offsets(lengths.ravel())
        is_boundary = (
            np.diff((starts + np.arange(len(starts))) // PIECE_ENTRIES, prepend=0) > 0
        )
        is_boundary[:: entries.n_rows] = True
        boundaries = np.flatnonzero(is_boundary)
        chunk_blocks = boundaries[:-1] // entries.n_rows
        return pa.record_batch(
            {
                "shard": shard[chunk_blocks].astype(np.int32),
                "block_id": chunk_blocks.astype(np.int32),
                "lengths": split_into_blobs(
                    lengths.astype(self._index_type), boundaries
                ),
                "columns": split_into_blobs(columns[order], starts[boundaries]),
                "numbers": split_into_blobs(
                    entries.values.astype(self._value_type)[order], starts[boundaries]
                ),
            }
        )

    def summary(self, block: int, batches: Iterator[pa.RecordBatch]) -> BlockSummary:
        dtypes = (self._index_type, self._index_type, self._value_type)
        packed = (
            batch.select(["lengths", "columns", "numbers"])
            for batch in slice_by_output_size(batches, self._blocking.size(0))
        )
        chunks = (
            SparseEntries(*map(joined_blobs, batch.columns, dtypes)) for batch in packed
        )
        chunks = (chunk for chunk in chunks if chunk.n_rows)
        return BlockSummary(self._blocking.size(block), chunks)


def _group_by_block(rows: DataFrame, blocking: Blocking) -> GroupedData:
    """Partition the blocks evenly and group by block. Null placeholder rows ensure empty blocks still get a group."""
    spark = rows.sparkSession
    placeholders_df = spark.range(0, blocking.count, numPartitions=1).selectExpr(
        "int(id) AS block_id"
    )
    padded_df = rows.unionByName(placeholders_df, allowMissingColumns=True)
    return padded_df.repartitionById(
        min(blocking.count, get_parallelism(spark)), "block_id"
    ).groupBy("block_id")


def _build_stripe_batch(
    block: int, start: int, n_rows: int, means: np.ndarray, products: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "block_id": pa.array([block], pa.int32()),
            "stripe_start": pa.array([start], pa.int32()),
            "n_rows": pa.array([n_rows], pa.int64()),
            "means": to_blobs([means]),
            "products": to_blobs([products]),
        }
    )


def _serialize_stripes(block: int, scatter: ScatterMatrix) -> Iterator[pa.RecordBatch]:
    """Serialize the lower triangle as stripes, each with the row count and means needed to merge it."""
    for start, end, stripe in scatter.stripes if scatter.n_rows else ():
        yield _build_stripe_batch(
            block, start, scatter.n_rows, scatter.means[:end], stripe
        )


def _deserialize_stripes(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    for batch in batches:
        for start, n_rows, means, products in zip(
            *batch.select(["stripe_start", "n_rows", "means", "products"])
        ):
            if n_rows.is_valid:
                means = from_blob(means)
                yield start.as_py(), n_rows.as_py(), means, from_blob(products).reshape(
                    -1, len(means)
                )


def _merge_stripe_batches(
    key: GroupKey, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    n_total = 0
    merged_means = 0.0
    merged_products = 0.0
    for start, n_rows, means, products in _deserialize_stripes(batches):
        delta = means - merged_means
        merged_products = (
            merged_products
            + products
            + np.outer(delta[start:] * (n_total * n_rows / (n_total + n_rows)), delta)
        )
        n_total += n_rows
        merged_means = merged_means + delta * (n_rows / n_total)
    yield _build_stripe_batch(
        key[0].as_py(), key[1].as_py(), n_total, merged_means, merged_products
    )


def _deserialize_scatter(batches: Iterator[pa.RecordBatch]) -> ScatterMatrix:
    """Build a zero-copy scatter matrix from one block's merged stripes. The last stripe holds all the means."""
    stripes = sorted(_deserialize_stripes(batches), key=lambda stripe: stripe[0])
    if not stripes:
        return ScatterMatrix(0)
    _, n_rows, means, products = zip(*stripes)
    return ScatterMatrix.viewing(n_rows[-1], means[-1], products)


def _require_enough_rows(summary: Summary) -> Summary:
    if summary.n_rows < 2:
        raise ValueError("principal axes need at least two rows")
    return summary


def _make_axes_solver(blocking: Blocking, per_block: int) -> Solver:
    min_block_width = blocking.size(blocking.count - 1)
    if not 1 <= per_block <= min_block_width:
        raise ValueError(
            f"a block of {min_block_width} columns cannot have {per_block} axes"
        )
    return lambda block, summary: build_axes_batch(block, summary.axes(per_block))


@dataclass(frozen=True)
class BlockScatter:
    """Row count, means and scatter matrix of every block, stored as a table of stripes (``STRIPE_SCHEMA``).

    Its size depends only on the columns. Merging two instances gives the statistics of their combined rows.
    """

    stripes: DataFrame
    blocking: Blocking

    @classmethod
    def of(
        cls, matrix: Matrix, block_width: int, previous_df: DataFrame | None = None
    ) -> BlockScatter:
        """Compute the scatter matrices of ``matrix``, merging in the stripes from ``previous_df`` if given."""
        blocking = Blocking(matrix.width, block_width)
        return cls._of_shards(
            matrix, blocking, _plan_shards_per_block(matrix, blocking), previous_df
        )

    @classmethod
    def _of_shards(
        cls,
        matrix: Matrix,
        blocking: Blocking,
        shard_counts: np.ndarray,
        previous_df=None,
    ) -> BlockScatter:
        packer = _BlockPacker(matrix, blocking)

        def aggregate_shard(
            key: GroupKey, batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            block = key[1].as_py()
            yield from _serialize_stripes(
                block, packer.summary(block, batches).scatter()
            )

        chunks_df = packer.pieces(matrix, shard_counts).repartitionById(
            int(shard_counts.sum()), "shard"
        )
        partial_df = chunks_df.groupBy("shard", "block_id").applyInArrow(
            aggregate_shard, STRIPE_SCHEMA
        )
        return cls(
            partial_df if previous_df is None else partial_df.unionByName(previous_df),
            blocking,
        )._merged(shard_counts.max())

    @classmethod
    def of_features(cls, features: Features) -> BlockScatter:
        """Compute one scatter matrix for dense features. Rows are aggregated map-side, so only stripes are shuffled."""
        n_features = features.size

        def aggregate_partition(batches):
            scatter = ScatterMatrix(n_features)
            for batch in slice_by_output_size(batches, n_features):
                scatter.add_dense(stacked(batch["features"]))
            yield from _serialize_stripes(0, scatter)

        partial_df = coalesce_partitions(features.rows.select("features")).mapInArrow(
            aggregate_partition, STRIPE_SCHEMA
        )
        return cls(partial_df, Blocking(n_features, n_features))._merged(
            choose_partition_count(features.rows)
        )

    def _merged(self, n_partials: int) -> BlockScatter:
        stripes_df = self.stripes
        keys = ["block_id", "stripe_start"]
        if n_partials > MERGE_FAN_IN:
            salted_df = stripes_df.selectExpr(
                "*", f"spark_partition_id() % {math.isqrt(n_partials)} AS salt"
            )
            stripes_df = salted_df.groupBy(*keys, "salt").applyInArrow(
                _merge_stripe_batches, STRIPE_SCHEMA
            )
        return replace(
            self,
            stripes=stripes_df.groupBy(*keys).applyInArrow(
                _merge_stripe_batches, STRIPE_SCHEMA
            ),
        )

    def axes(self, per_block: int) -> Axes:
        """Compute principal axes from the scatter matrices, equivalent to ``fit_block_axes`` on the source rows."""
        return Axes(
            self._solved(_make_axes_solver(self.blocking, per_block), AXES_SCHEMA),
            self.blocking,
            per_block,
        )

    def _solved(self, solver: Solver, schema: str) -> DataFrame:
        def solve(
            key: GroupKey, batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            yield solver(
                key[0].as_py(), _require_enough_rows(_deserialize_scatter(batches))
            )

        return _group_by_block(self.stripes, self.blocking).applyInArrow(solve, schema)


def _solve_blocks(
    matrix: Matrix, blocking: Blocking, solver: Solver, schema: str
) -> DataFrame:
    """Summarise every block and call ``solver(block, summary)`` for it on an executor."""
    shard_counts = _plan_shards_per_block(matrix, blocking)
    if shard_counts.max() > 1:
        return BlockScatter._of_shards(matrix, blocking, shard_counts)._solved(
            solver, schema
        )
    packer = _BlockPacker(matrix, blocking)

    def aggregate_and_solve(
        key: GroupKey, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        block = key[0].as_py()
        yield solver(block, _require_enough_rows(packer.summary(block, batches)))

    return _group_by_block(packer.pieces(matrix, shard_counts), blocking).applyInArrow(
        aggregate_and_solve, schema
    )


def fit_block_axes(matrix: Matrix, block_width: int, per_block: int = 1) -> Axes:
    """Fit the ``per_block`` leading eigenvectors of each block's sample covariance, unscaled and including zeros.

    Each axis is signed so that its largest-magnitude loading is positive. A zero-variance block uses its first
    columns as axes. Covariance between blocks is ignored, which allows very wide matrices to be reduced in one pass.
    """
    blocking = Blocking(matrix.width, block_width)
    return Axes(
        _solve_blocks(
            matrix, blocking, _make_axes_solver(blocking, per_block), AXES_SCHEMA
        ),
        blocking,
        per_block,
    )


def compute_leading_variances(matrix: Matrix, block_widths: Iterable[int]) -> DataFrame:
    """Return one row per ``block_width`` and block, with the block's largest ``eigenvalue`` and ``total_variance``.

    Widths that evenly divide the largest width share a single pass, because their blocks nest inside its blocks.
    """
    widths = set(block_widths)
    blocking = Blocking(matrix.width, max(widths))
    nested = {width for width in widths if blocking.block_width % width == 0}

    def compute_variances(block: int, summary: Summary) -> pa.RecordBatch:
        size = blocking.size(block)
        spans = [(width, start) for width in nested for start in range(0, size, width)]
        fitted_axes = [
            summary.narrowed(start, min(start + width, size)).axes(1)
            for width, start in spans
        ]
        return pa.record_batch(
            {
                "block_width": np.array([width for width, _ in spans], np.int32),
                "eigenvalue": np.array([axes.eigenvalues[0] for axes in fitted_axes]),
                "total_variance": np.array(
                    [axes.total_variance for axes in fitted_axes]
                ),
            }
        )

    variances_df = _solve_blocks(
        matrix,
        blocking,
        compute_variances,
        "block_width int, eigenvalue double, total_variance double",
    )
    return (
        variances_df.unionByName(compute_leading_variances(matrix, widths - nested))
        if widths - nested
        else variances_df
    )
