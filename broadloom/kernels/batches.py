"""Conversions between Arrow batches and NumPy arrays."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ArrowColumn = pa.Array | pa.ChunkedArray

# Maximum rows per slice, since a row's intermediate arrays can be far larger than its output.
SLICE_ROWS = 2048


def flat(list_column: ArrowColumn) -> np.ndarray:
    """Flatten a list column into a 1-D array."""
    return np.asarray(pc.list_flatten(list_column))


def stacked(list_column: ArrowColumn) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix."""
    return flat(list_column).reshape(len(list_column), -1)


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def build_list_array(lengths: np.ndarray, values: np.ndarray) -> pa.Array:
    """Build a list column by splitting ``values`` into lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(offsets(lengths), pa.int32()), pa.array(values)
    )


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to a list column with one list per row."""
    return build_list_array(np.full(len(matrix), matrix.shape[1]), matrix.ravel())


def build_labelled_batch(
    batch: pa.RecordBatch, labels: list[str], repeat: int = 1, **columns
) -> pa.RecordBatch:
    """Select the label columns, repeat each row ``repeat`` times and append ``columns``."""
    label_batch = batch.select(labels)
    if repeat != 1:
        label_batch = label_batch.take(np.repeat(np.arange(len(batch)), repeat))
    return pa.record_batch({**dict(zip(labels, label_batch.columns)), **columns})


def slice_by_output_size(
    batches: Iterable[pa.RecordBatch], values_per_row: int
) -> Iterator[pa.RecordBatch]:
    """Yield non-empty slices sized so that an output of ``values_per_row`` doubles per row stays within about 8 MB."""
    rows_per_slice = min(max(1, (1 << 20) // values_per_row), SLICE_ROWS)
    for batch in batches:
        for start in range(0, len(batch), rows_per_slice):
            yield batch.slice(start, rows_per_slice)


def to_blobs(arrays: Iterable[np.ndarray]) -> pa.Array:
    """Serialize arrays to a binary column, avoiding Spark's element-by-element conversion of list columns."""
    return pa.array([array.tobytes() for array in arrays], pa.binary())


def split_into_blobs(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Serialize the slices of ``values`` between consecutive ``bounds``, in the same format as ``to_blobs``."""
    buffers = [
        None,
        pa.py_buffer((bounds * values.itemsize).astype(np.int32)),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def joined_blobs(cells: pa.Array, dtype: type) -> np.ndarray:
    """Deserialize all non-null blobs into one concatenated array."""
    return np.frombuffer(
        b"".join(cells.drop_null().to_numpy(zero_copy_only=False)), dtype
    )


def from_blob(blob: pa.Scalar, dtype: type = np.float64) -> np.ndarray:
    return np.frombuffer(blob.as_buffer(), dtype)
