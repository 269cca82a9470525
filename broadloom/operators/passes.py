"""Repeated aggregation over cached rows, for iterative model fitting.

Rows are converted to NumPy arrays once and cached in that form, so each pass has little overhead. The cache
preserves lineage, so partitions on a lost executor are recomputed.
"""

import io
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from broadloom.cluster import get_broadcast_limit, cached, choose_partition_count
from broadloom.kernels.batches import to_blobs, from_blob, stacked
from broadloom.kernels.entries import SparseEntries
from broadloom.matrix import Matrix

# Number of values in each stripe (contiguous slice) of a partial sum.
STRIPE = 1 << 16
# If the partial sums could exceed this many bytes in total, reduce them with a shuffle before collecting.
COLLECT_BYTES = 256 << 20

STRIPE_SCHEMA = "stripe int, numbers binary"


def _serialize_arrays(arrays: Iterable[np.ndarray]) -> pa.RecordBatch:
    sink = io.BytesIO()
    for array in arrays:
        np.save(sink, array)
    return pa.record_batch({"arrays": pa.array([sink.getvalue()], pa.binary())})


def _deserialize_arrays(cell: pa.Scalar, count: int) -> list[np.ndarray]:
    source = io.BytesIO(cell.as_py())
    return [np.load(source) for _ in range(count)]


def _stripe_batch(stripe: int, numbers: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {"stripe": pa.array([stripe], pa.int32()), "numbers": to_blobs([numbers])}
    )


def _sum_stripe(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    yield _stripe_batch(
        key[0].as_py(),
        sum(from_blob(blob) for batch in batches for blob in batch["numbers"]),
    )


class CachedAggregator:
    """Computes sums over cached rows. Arguments and results scale with the model size, not the row count."""

    def __init__(self, batches: DataFrame, n_extras: int, n_tasks: int):
        self._tasks = n_tasks
        self._batches = batches
        self._n_extras = n_extras
        self._spark = batches.sparkSession

    def sum(
        self, kernel: Callable[..., np.ndarray], vectors: np.ndarray, result_size: int
    ) -> np.ndarray:
        """Sum ``kernel(vectors, entries, *extras)`` over all batches, giving ``result_size`` values per vector.

        The vectors must be independent, because they are split across passes when the broadcast limit is exceeded.
        """
        chunk_size = max(
            1,
            get_broadcast_limit(self._spark)
            // (8 * max(vectors.shape[1], result_size)),
        )
        chunks = (
            vectors[start : start + chunk_size]
            for start in range(0, len(vectors), chunk_size)
        )
        return np.vstack(
            [self._one_pass(kernel, chunk, result_size) for chunk in chunks]
        )

    def total(self, kernel: Callable[..., np.ndarray], result_size: int) -> np.ndarray:
        """Sum ``kernel(entries, *extras)`` over all batches."""
        return self.sum(lambda _, *args: kernel(*args), np.empty((1, 0)), result_size)[
            0
        ]

    def _one_pass(self, kernel, vectors: np.ndarray, result_size: int) -> np.ndarray:
        broadcast_vectors = self._spark.sparkContext.broadcast(vectors)
        size = len(vectors) * result_size
        n_arrays = 3 + self._n_extras

        def aggregate_partition(batches):
            total = np.zeros(size)
            for batch in batches:
                for blob in batch["arrays"]:
                    lengths, columns, values, *extras = _deserialize_arrays(
                        blob, n_arrays
                    )
                    entries = SparseEntries(
                        lengths, columns.astype(np.int64), values.astype(np.float64)
                    )
                    total += kernel(broadcast_vectors.value, entries, *extras).ravel()
            for start in range(0, size, STRIPE):
                yield _stripe_batch(start // STRIPE, total[start : start + STRIPE])

        stripes_df = self._batches.mapInArrow(aggregate_partition, STRIPE_SCHEMA)
        if 8 * size * self._tasks > COLLECT_BYTES:
            stripes_df = stripes_df.groupBy("stripe").applyInArrow(
                _sum_stripe, STRIPE_SCHEMA
            )
        try:
            collected = stripes_df.toArrow()
        finally:
            broadcast_vectors.destroy()
        total = np.zeros(size)
        for stripe, blob in zip(collected["stripe"].to_pylist(), collected["numbers"]):
            total[stripe * STRIPE : (stripe + 1) * STRIPE] += from_blob(blob)
        return total.reshape(len(vectors), result_size)


@contextmanager
def passes_over(matrix: Matrix, *extras: str) -> Iterator[CachedAggregator]:
    """Cache a matrix with a unique ``row_index`` for the duration of a ``with`` block and yield its aggregator.

    ``extras`` names numeric or dense vector columns that are passed to kernels along with each batch's entries.
    """
    index_type = np.min_scalar_type(matrix.width)
    value_type = matrix.value_type

    def serialize_batches(batches: Iterator[pa.RecordBatch]):
        for batch in filter(len, batches):
            lengths, columns, values = SparseEntries.of(batch)
            extra_arrays = (
                stacked(array) if pa.types.is_list(array.type) else array.to_numpy()
                for array in batch.select(extras)
            )
            yield _serialize_arrays(
                [
                    lengths,
                    columns.astype(index_type),
                    values.astype(value_type),
                    *extra_arrays,
                ]
            )

    df = matrix.on_all_cores().keeping(*extras).rows
    n_partitions = choose_partition_count(matrix.rows)
    with cached(
        df.coalesce(n_partitions).mapInArrow(serialize_batches, "arrays binary")
    ) as batches:
        yield CachedAggregator(batches, len(extras), n_partitions)
