"""Compressed sparse column (CSC) encodings of a matrix, with record sizes bounded regardless of row count."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from broadloom.cluster import materialized
from broadloom.kernels.batches import offsets, build_list_array
from broadloom.kernels.entries import SparseEntries
from broadloom.matrix import Blocking, Matrix
from broadloom.operators.positions import with_prefix_sum
from broadloom.operators.statistics import count_column_nonzeros

RECORD_COLUMNS = ("num_rows", "num_cols", "col_ptrs", "row_indices", "values")
TILE_SCHEMA = (
    "band bigint, block_id int, num_rows bigint, num_cols bigint, first_row bigint, last_row bigint, "
    "col_ptrs array<bigint>, row_indices array<bigint>, values array<double>"
)
BAND_SCHEMA = "band bigint, source_rows array<bigint>, cell_ids array<string>"

# Maximum cells per tile, so that even a fully dense tile fits in a Spark row.
MAX_TILE_CELLS = 1 << 26
# Rows are transposed in chunks of this many consecutive row indices.
ROWS_PER_CHUNK = 1 << 13
# Each task merges the partial segments for this many segments and columns.
TASK_SEGMENTS, TASK_COLUMNS = 16, 1000


def _sort_entries_by_column(
    entries: SparseEntries,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the column indices, row indices and values of the entries, sorted by column and then by row."""
    keys = np.sort((entries.columns << 32) | np.arange(len(entries.columns)))
    order = keys & 0xFFFFFFFF
    return keys >> 32, entries.rows()[order], entries.values[order]


def _build_partial_segments(matrix: Matrix, segment_size: int) -> DataFrame:
    """Transpose each row chunk and split it at segment boundaries. ``place`` is each part's offset in its column."""

    def transpose(rows: pa.Table, prefix_sums: pa.Table) -> pa.Table:
        rows = rows.sort_by("row_index")
        prefix_sums = prefix_sums.sort_by("col_index")
        columns, local_rows, values = _sort_entries_by_column(SparseEntries.of(rows))
        counts = prefix_sums["nnz"].to_numpy()
        positions = np.arange(len(columns)) + np.repeat(
            prefix_sums["before"].to_numpy() - offsets(counts)[:-1], counts
        )
        starts = np.flatnonzero(
            (np.diff(columns, prepend=-1) != 0) | (positions % segment_size == 0)
        )
        lengths = np.diff(starts, append=len(columns))
        return pa.table(
            {
                "col_index": columns[starts].astype(np.int32),
                "place": positions[starts],
                "row_indices": build_list_array(
                    lengths, rows["row_index"].to_numpy()[local_rows]
                ),
                "values": build_list_array(lengths, values),
            }
        )

    chunked = matrix.with_rows(
        matrix.keeping("row_index").rows.selectExpr(
            "*", f"row_index DIV {ROWS_PER_CHUNK} AS stretch"
        )
    )
    counts_df = materialized(
        chunked.entries().groupBy("col_index", "stretch").agg(expr("count(1) AS nnz"))
    )
    min_chunk, max_chunk = counts_df.selectExpr(
        "coalesce(min(stretch), 0)", "coalesce(max(stretch), 0)"
    ).first()
    prefix_sums_df = with_prefix_sum(
        counts_df,
        "stretch",
        range(min_chunk, max_chunk + 1),
        "nnz",
        "before",
        within=["col_index"],
    )
    cogrouped = (
        chunked.compact()
        .rows.groupBy("stretch")
        .cogroup(prefix_sums_df.groupBy("stretch"))
    )
    return cogrouped.applyInArrow(
        transpose,
        "col_index int, place bigint, row_indices array<bigint>, values array<double>",
    )


def build_column_segments(matrix: Matrix, segment_size: int) -> DataFrame:
    """Split each column's entries, sorted by ascending ``row_index``, into segments of ``segment_size``.

    An empty column has one empty segment. Row chunks are transposed independently and get their offsets from a
    per-column prefix sum, so even a fully dense column does not have to be collected in a single task.
    """
    placeholders_df = matrix.rows.sparkSession.range(matrix.width).selectExpr(
        "int(id)", "0L", "array()", "array()"
    )
    partial_df = _build_partial_segments(matrix, segment_size).union(placeholders_df)
    partition_key_expr = f"struct(col_index DIV {TASK_COLUMNS}, place DIV {segment_size * TASK_SEGMENTS}) AS task"
    return (
        partial_df.selectExpr(
            "*", f"int(place DIV {segment_size}) AS segment", partition_key_expr
        )
        .repartition("task")
        .groupBy("task", "col_index", "segment")
        .agg(
            expr(
                "sort_array(collect_list(struct(place, row_indices, values))) AS parts"
            )
        )
        .selectExpr(
            "*",
            "flatten(parts.row_indices) AS row_indices",
            "flatten(parts.values) AS values",
        )
        .selectExpr(
            "col_index",
            "segment",
            "bigint(size(values)) AS nnz",
            "row_indices",
            "values",
        )
    )


def compute_column_pointers(matrix: Matrix) -> DataFrame:
    """Return ``nnz`` and its exclusive prefix sum ``col_ptr`` for each ``col_index`` from 0 to the width inclusive."""
    columns = range(matrix.width + 1)
    zeros_df = matrix.rows.sparkSession.range(len(columns)).selectExpr(
        "int(id) AS col_index", "0L AS nnz"
    )
    counts_df = (
        count_column_nonzeros(matrix)
        .unionByName(zeros_df)
        .groupBy("col_index")
        .agg(expr("sum(nnz) AS nnz"))
    )
    return with_prefix_sum(counts_df, "col_index", columns, "nnz", "col_ptr")


def encode_tiles(matrix: Matrix, band_rows: int, block_width: int) -> DataFrame:
    """Encode one CSC record (``TILE_SCHEMA``) per row band and column block, including all-zero tiles.

    Input rows must have a contiguous ``new_row`` index in addition to ``row_index``.
    """
    blocking = Blocking(matrix.width, block_width)
    if not 0 < band_rows * blocking.size(0) <= MAX_TILE_CELLS:
        raise ValueError(
            f"a record can span 1 to {MAX_TILE_CELLS} cells, not {band_rows} x {blocking.size(0)}"
        )

    def encode(key: tuple[pa.Scalar, ...], band: pa.Table) -> pa.Table:
        band = band.sort_by("row_index")
        columns, rows, values = _sort_entries_by_column(SparseEntries.of(band))
        pointers = offsets(np.bincount(columns, minlength=blocking.width))
        bounds = np.minimum(np.arange(blocking.count + 1) * block_width, blocking.width)
        tile_pointers = [
            pointers[start : end + 1] - pointers[start]
            for start, end in zip(bounds, bounds[1:])
        ]
        return pa.table(
            {
                "band": pa.repeat(key[0], blocking.count),
                "block_id": np.arange(blocking.count, dtype=np.int32),
                "num_rows": np.full(blocking.count, len(band), np.int64),
                "num_cols": np.diff(bounds),
                "first_row": pa.repeat(band["row_index"][0], blocking.count),
                "last_row": pa.repeat(band["row_index"][-1], blocking.count),
                "col_ptrs": build_list_array(
                    np.diff(bounds) + 1, np.concatenate(tile_pointers)
                ),
                "row_indices": build_list_array(np.diff(pointers[bounds]), rows),
                "values": build_list_array(np.diff(pointers[bounds]), values),
            }
        )

    banded_df = matrix.rows.selectExpr(
        f"new_row DIV {band_rows} AS band", "row_index", "indices", "vals"
    )
    return banded_df.groupBy("band").applyInArrow(encode, TILE_SCHEMA)


def pack_labels(
    df: DataFrame, position_col: str, size: int, group_col: str, **array_cols: str
) -> DataFrame:
    """Collect label columns into ordered arrays, one row per ``size`` consecutive positions, preserving nulls.

    ``array_cols`` maps each output array column to its source column.
    """
    fields = ", ".join(dict.fromkeys([position_col, *array_cols.values()]))
    grouped = df.groupBy(expr(f"{position_col} DIV {size} AS {group_col}"))
    packed_df = grouped.agg(
        expr(f"sort_array(collect_list(struct({fields}))) AS ordered")
    )
    return packed_df.selectExpr(
        group_col,
        *(f"ordered.{column} AS {name}" for name, column in array_cols.items()),
    )


def _decode_tile_entries(
    tile: pa.StructScalar, blocking: Blocking, n_rows: int
) -> tuple[np.ndarray, ...]:
    """Validate a stored tile and return its local row indices, matrix column indices and values."""
    block = tile["block_id"].as_py()
    arrays = [tile[name].values for name in ("col_ptrs", "row_indices", "values")]
    tile_name = f"tile {block} of band {tile['band']}"
    if any(array is None or array.null_count for array in arrays):
        raise ValueError(f"{tile_name} holds nulls")
    pointers, rows, values = (array.to_numpy() for array in arrays)
    if (tile["num_rows"].as_py(), tile["num_cols"].as_py()) != (
        n_rows,
        blocking.size(block),
    ):
        raise ValueError(f"{tile_name} does not have the shape of its band and block")
    counts = np.diff(pointers)
    if (
        len(counts) != blocking.size(block)
        or pointers[0]
        or (counts < 0).any()
        or pointers[-1] != len(values)
    ):
        raise ValueError(
            f"{tile_name} has pointers that disagree with its shape or its values"
        )
    columns = blocking.start(block) + np.repeat(np.arange(len(counts)), counts)
    has_valid_rows = len(rows) == len(values) and ((rows >= 0) & (rows < n_rows)).all()
    if not has_valid_rows or (np.diff(columns * n_rows + rows) <= 0).any():
        raise ValueError(
            f"{tile_name} has row numbers that are missing, outside its shape or out of order"
        )
    return rows, columns, values


def decode_tiles(
    tiles_df: DataFrame, bands_df: DataFrame, blocking: Blocking
) -> Matrix:
    """Rebuild labelled sparse rows from tiles and band labels (``BAND_SCHEMA``). Corrupt records raise an error."""

    def decode(
        key: tuple[pa.Scalar, ...], band_tiles: pa.Table, band: pa.Table
    ) -> pa.Table:
        band_tiles = band_tiles.sort_by("block_id")
        if len(band) != 1 or band_tiles["block_id"].to_pylist() != list(
            range(blocking.count)
        ):
            raise ValueError(
                f"band {key[0]} needs one label record and one tile for each block"
            )
        source_rows = band["source_rows"][0].values
        cell_ids = band["cell_ids"][0].values
        tile_entries = [
            _decode_tile_entries(tile, blocking, len(source_rows))
            for tile in band_tiles.to_struct_array()
        ]
        rows, columns, values = map(np.concatenate, zip(*tile_entries))
        order = np.argsort(rows * blocking.width + columns)
        entries = SparseEntries(
            np.bincount(rows, minlength=len(source_rows)), columns[order], values[order]
        )
        return pa.table(
            {"row_index": source_rows, "cell_id": cell_ids, **entries.lists(np.float64)}
        )

    schema = "row_index bigint, cell_id string, indices array<int>, vals array<double>"
    decoded_df = (
        tiles_df.groupBy("band")
        .cogroup(bands_df.groupBy("band"))
        .applyInArrow(decode, schema)
    )
    return Matrix(decoded_df, blocking.width)
