"""Read dense matrices and label lists from NumPy (``.npy``) or HDF5 files in parallel splits on the executors.

An array may be sharded by row across several files, which are concatenated in name order. The files have no row
IDs, so a row's index is its position in that order. HDF5 requires the optional ``h5py`` package on the executors,
and ``hdf5plugin`` for codecs such as Blosc.
"""

from __future__ import annotations

import importlib
import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager, suppress
from dataclasses import dataclass
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession

from broadloom.cluster import get_parallelism
from broadloom.files import FileSystem
from broadloom.functions import vectors
from broadloom.kernels.batches import offsets, build_list_array, matrix_to_list_array
from broadloom.matrix import RawMatrix

# Elements per read. Bounds task memory regardless of row width.
READ_ELEMENTS = 4 << 20
# Labels per read.
READ_LABELS = 1 << 16
# Read each row separately if that skips more than this many bytes per row.
SKIP_BYTES = 1 << 16
# Target reads per task, once there are enough tasks to use every core.
READS_PER_TASK = 32


def resolve_filesystem(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a Hadoop URI to an Arrow file system and path for use in a task."""
    return pyarrow.fs.FileSystem.from_uri(
        quote(uri.replace("s3a://", "s3://", 1), safe=":/@")
    )


class _NpyArray:
    """A lazy ``.npy`` reader that, like an HDF5 dataset, loads only the requested slice."""

    def __init__(self, file: pa.NativeFile):
        is_v1 = np.lib.format.read_magic(file) == (1, 0)
        read_header = (
            np.lib.format.read_array_header_1_0
            if is_v1
            else np.lib.format.read_array_header_2_0
        )
        self.shape, column_major, self._dtype = read_header(file)
        if column_major or self._dtype.hasobject:
            raise ValueError(
                "only row-major arrays of numbers or fixed-width text can be read in ranges"
            )
        self._file, self._data_start = file, file.tell()

    def __getitem__(self, slices: tuple[slice, ...]) -> np.ndarray:
        start, end, _ = slices[0].indices(self.shape[0])
        row_bytes = math.prod(self.shape[1:]) * self._dtype.itemsize
        row_offsets = range(
            self._data_start + start * row_bytes,
            self._data_start + end * row_bytes,
            row_bytes,
        )
        if len(slices) > 1:
            byte_start, byte_end = (
                index * self._dtype.itemsize
                for index in slices[1].indices(self.shape[1])[:2]
            )
            if row_bytes - (byte_end - byte_start) > SKIP_BYTES:
                data = b"".join(
                    self._file.read_at(byte_end - byte_start, pos + byte_start)
                    for pos in row_offsets
                )
                return np.frombuffer(data, self._dtype).reshape(len(row_offsets), -1)
        data = self._file.read_at(len(row_offsets) * row_bytes, row_offsets.start)
        return np.frombuffer(data, self._dtype).reshape(
            len(row_offsets), *self.shape[1:]
        )[:, *slices[1:]]


@contextmanager
def _open_array(uri: str, dataset: str | None) -> Iterator:
    filesystem, path = resolve_filesystem(uri)
    with filesystem.open_input_file(path) as file:
        if dataset is None:
            yield _NpyArray(file)
            return
        with suppress(ImportError):
            importlib.import_module("hdf5plugin")
        try:
            h5py = importlib.import_module("h5py")
        except ImportError as exc:
            raise ImportError(
                "reading HDF5 files needs the h5py package on every executor"
            ) from exc
        with h5py.File(file, "r") as h5_file:
            yield h5_file[dataset]


@dataclass(frozen=True)
class DenseArray:
    """A file-backed 1-D or 2-D array. ``files`` lists each file's ``uri``, ``first_row`` and ``n_rows``."""

    files: DataFrame
    dataset: str | None
    shape: tuple[int, ...]

    @classmethod
    def open(
        cls, spark: SparkSession, pattern: str, dataset: str | None = None
    ) -> DenseArray:
        """Read the headers of the files that match ``pattern``: ``.npy`` files, or HDF5 files if ``dataset`` is set."""
        uris = FileSystem(spark, pattern).glob(pattern)
        if not uris:
            raise FileNotFoundError(f"no files match {pattern}")

        def read_headers(batches: Iterator[pa.RecordBatch]):
            for batch in batches:
                shapes = []
                for uri in batch["uri"].to_pylist():
                    with _open_array(uri, dataset) as array:
                        shapes.append(list(array.shape))
                yield batch.append_column(
                    "shape", pa.array(shapes, pa.list_(pa.int64()))
                )

        uris_df = spark.createDataFrame(pa.table({"uri": uris}))
        headers = (
            uris_df.mapInArrow(read_headers, "uri string, shape array<bigint>")
            .toArrow()
            .sort_by("uri")
        )
        shapes = headers["shape"].to_pylist()
        if len({tuple(shape[1:]) for shape in shapes}) > 1:
            raise ValueError(f"the files that match {pattern} differ in width")
        row_offsets = offsets([shape[0] for shape in shapes])
        files = pa.table(
            {
                "uri": headers["uri"],
                "first_row": row_offsets[:-1],
                "n_rows": np.diff(row_offsets),
            }
        )
        return cls(
            spark.createDataFrame(files),
            dataset,
            (int(row_offsets[-1]), *shapes[0][1:]),
        )

    def _clamped(self, bounds: tuple[int, int] | None, axis: int, ndim: int) -> range:
        if len(self.shape) != ndim:
            raise ValueError(
                f"expected an array of {ndim} dimensions, not one of shape {self.shape}"
            )
        start, end = bounds or (0, self.shape[axis])
        if start < 0:
            raise ValueError(f"a range cannot start at {start}")
        return range(start, min(end, self.shape[axis]))

    def _reads(self, rows: range, step: int, columns: range) -> DataFrame:
        """Return one row per input split: a file, a range of up to ``step`` requested rows, and a ``col_start``."""
        file_ranges = self.files.selectExpr(
            "*",
            f"greatest(first_row, {rows.start}) AS low",
            f"least(first_row + n_rows, {rows.stop}) AS high",
        ).where("low < high")
        splits = file_ranges.selectExpr(
            "*", f"explode(sequence(low, high - 1, {step})) AS start"
        ).selectExpr(
            "uri",
            "first_row",
            "start",
            f"least(start + {step}, high) AS end",
            f"explode(sequence({columns.start}, {columns.stop - 1}, {columns.step})) AS col_start",
        )
        n_tasks = max(
            get_parallelism(self.files.sparkSession),
            len(rows) // step * len(columns) // READS_PER_TASK,
        )
        return splits.repartition(n_tasks, "start", "col_start")

    def labels(self, bounds: tuple[int, int] | None = None) -> DataFrame:
        """Read a list of UTF-8 labels, or a half-open range of it, as ``position`` and ``label`` columns."""
        dataset = self.dataset

        def read_labels(batches: Iterator[pa.RecordBatch]):
            for split in (split for batch in batches for split in batch.to_pylist()):
                with _open_array(split["uri"], dataset) as array:
                    raw = array[
                        (
                            slice(
                                split["start"] - split["first_row"],
                                split["end"] - split["first_row"],
                            ),
                        )
                    ]
                decoded = [
                    label.decode() if isinstance(label, bytes) else str(label)
                    for label in raw.tolist()
                ]
                yield pa.record_batch(
                    {
                        "position": np.arange(split["start"], split["end"]),
                        "label": decoded,
                    }
                )

        splits = self._reads(self._clamped(bounds, 0, 1), READ_LABELS, range(1))
        return splits.mapInArrow(read_labels, "position bigint, label string")

    def matrix(
        self,
        rows: tuple[int, int] | None = None,
        columns: tuple[int, int] | None = None,
        *,
        sparse: bool = True,
        tile: Sequence[int] | None = None,
        doubles: bool = False,
        rounding: bool = False,
    ) -> RawMatrix:
        """Read half-open row and column ranges as ``row_index`` and ``vals``, clamping their ends to the array shape.

        Values are cast to float64 if ``doubles`` is set, otherwise to float32. A lossy cast raises unless
        ``rounding`` is set. Column indices are relative to the start of the range. With ``sparse``, zeros are
        dropped before the rows reach Spark. ``tile`` sets the rows and columns per read, e.g. to match a file's
        chunk shape; it does not affect the result.
        """
        dataset = self.dataset
        row_range = self._clamped(rows, 0, 2)
        col_range = self._clamped(columns, 1, 2)
        if not col_range:
            raise ValueError(
                f"an array of shape {self.shape} has no columns in {columns}"
            )
        tile_rows, tile_columns = tile or (
            max(1, READ_ELEMENTS // self.shape[1]),
            len(col_range),
        )

        def read_tiles(batches: Iterator[pa.RecordBatch]):
            for split in (split for batch in batches for split in batch.to_pylist()):
                local_rows = slice(
                    split["start"] - split["first_row"],
                    split["end"] - split["first_row"],
                )
                with _open_array(split["uri"], dataset) as array:
                    raw = array[
                        local_rows,
                        split["col_start"] : min(
                            split["col_start"] + tile_columns, col_range.stop
                        ),
                    ]
                values = _cast_values(
                    raw, np.float64 if doubles else np.float32, rounding
                )
                yield _tile_batch(
                    values, split["start"], split["col_start"] - col_range.start, sparse
                )

        schema = f"row_index bigint, col_start int, indices array<int>, vals array<{'double' if doubles else 'float'}>"
        tiles = self._reads(row_range, tile_rows, col_range[::tile_columns]).mapInArrow(
            read_tiles, schema
        )
        if tile_columns < len(col_range):
            concat_exprs = (
                vectors.concat_ordered("col_start", name).alias(name)
                for name in ("indices", "vals")
            )
            tiles = tiles.groupBy("row_index").agg(*concat_exprs)
        return RawMatrix(tiles.drop("col_start"), len(col_range))


def _cast_values(raw: np.ndarray, dtype: type, rounding: bool) -> np.ndarray:
    with np.errstate(over="ignore", invalid="ignore"):
        values = raw.astype(dtype, copy=False)
        if not (
            rounding
            or values is raw
            or np.array_equal(values.astype(raw.dtype), raw, equal_nan=True)
        ):
            raise ValueError(
                f"some {raw.dtype} values do not fit {values.dtype}; allow rounding to load them"
            )
    return values


def _tile_batch(
    tile: np.ndarray, first_row: int, first_column: int, sparse: bool
) -> pa.RecordBatch:
    if sparse:
        rows, columns = np.divmod(np.flatnonzero(tile != 0), tile.shape[1])
        lengths = np.bincount(rows, minlength=len(tile))
        indices = build_list_array(lengths, (columns + first_column).astype(np.int32))
        vals = build_list_array(lengths, tile[rows, columns])
    else:
        indices = pa.nulls(len(tile), pa.list_(pa.int32()))
        vals = matrix_to_list_array(tile)
    return pa.record_batch(
        {
            "row_index": np.arange(first_row, first_row + len(tile)),
            "col_start": np.full(len(tile), first_column, np.int32),
            "indices": indices,
            "vals": vals,
        }
    )
