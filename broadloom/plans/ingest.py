"""Jobs that ingest matrices and scores from other file formats."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from broadloom.cluster import run_concurrently
from broadloom.files import FileSystem, escaped, fingerprint_files
from broadloom.sources import csc_files
from broadloom.sources.catalog import AXIS_BY_MATRIX, LABEL_COLUMN_BY_AXIS
from broadloom.sources.dense_files import DenseArray
from broadloom.sources.row_batches import read_batches
from broadloom.sources.stored import assemble_block_scores, store_features, store_matrix
from broadloom.sources.tables import Output, Table

# The datasets within an HDF5 group where pandas stores a DataFrame's values, row labels and column labels.
HDF5_VALUES = "block0_values"
HDF5_ROW_LABELS = "axis1"
HDF5_COLUMN_LABELS = "block0_items"


def _store_axis(out: Output, name: str, labels: DataFrame) -> None:
    """Write new or changed column labels. Changing labels shared with another stored matrix raises in every mode."""
    axis_table = out.table(AXIS_BY_MATRIX[name])
    if axis_table.finished:
        existing_df = axis_table.read()
        if labels.exceptAll(existing_df).union(existing_df.exceptAll(labels)).isEmpty():
            return
        fs = FileSystem(out.spark, out.folder)
        for other in (
            other
            for other in AXIS_BY_MATRIX
            if other != name and AXIS_BY_MATRIX[other] == AXIS_BY_MATRIX[name]
        ):
            if out.table(other).finished or fs.exists(f"{out.folder}/{other}.parquet"):
                raise ValueError(
                    f"the column labels differ from the stored {AXIS_BY_MATRIX[name]}, which {other} uses"
                )
    axis_table.write(labels)


def _ingest_dense_matrix(
    out: Output, name: str, arrays: list[tuple[str, str | None]], **read_options
) -> DataFrame:
    """Write a dense matrix as the input table ``name``, so that any job can use ``out`` as its data directory.

    ``arrays`` holds a (file pattern, dataset) pair for each of the values, the row labels and the column labels.
    ``read_options`` is passed to ``DenseArray.matrix``.
    """
    open_tasks = (partial(DenseArray.open, out.spark, *location) for location in arrays)
    values, row_labels, column_labels = run_concurrently(out.spark, *open_tasks)
    if row_labels.shape + column_labels.shape != values.shape:
        raise ValueError(
            f"{row_labels.shape} and {column_labels.shape} labels do not fit a matrix of {values.shape}"
        )
    out = out.given(
        files=fingerprint_files(out.spark, list({pattern for pattern, _ in arrays})),
        arrays=arrays,
        **read_options,
    )
    if out.keeps(name):
        return out.table(name).read()
    axis, (first_column, _) = AXIS_BY_MATRIX[name], read_options["columns"] or (0, None)
    columns_df = column_labels.labels(read_options["columns"])
    _store_axis(
        out,
        name,
        columns_df.selectExpr(
            f"position - {first_column} AS col_index",
            f"label AS {LABEL_COLUMN_BY_AXIS[axis]}",
        ),
    )
    cells_df = row_labels.labels(read_options["rows"]).toDF("row_index", "cell_id")
    if axis == "peaks":
        cells_df = cells_df.selectExpr("*", "bigint(NULL) AS donor_id")
    return out.store(
        name,
        cells_df.hint("merge").join(values.matrix(**read_options).rows, "row_index"),
    )


def ingest_npy(
    spark: SparkSession,
    values: str,
    row_labels: str,
    column_labels: str,
    out_dir: str | None = None,
    *,
    name: str = "train_inputs",
    rows: Sequence[int] | None = None,
    columns: Sequence[int] | None = None,
    sparse: bool = True,
    rounding: bool = False,
    tile: Sequence[int] | None = None,
    mode: str = "error",
) -> DataFrame:
    """Ingest a dense matrix and its row and column labels, each a glob of ``.npy`` files, into a data directory.

    Executors read the matrix in parallel tiles; ``tile`` sets their shape as (rows, columns). The half-open ranges
    ``rows`` and ``columns`` limit the read to a slice; rows keep their indices and columns are reindexed from 0.
    A value that cannot be represented as float32 raises an error unless ``rounding`` is enabled.
    """
    arrays = [(pattern, None) for pattern in (values, row_labels, column_labels)]
    out = Output.of(spark, out_dir, mode=mode)
    return _ingest_dense_matrix(
        out,
        name,
        arrays,
        rows=rows,
        columns=columns,
        sparse=sparse,
        rounding=rounding,
        tile=tile,
    )


def ingest_hdf5(
    spark: SparkSession,
    files: str,
    group: str,
    out_dir: str | None = None,
    *,
    name: str = "train_inputs",
    rows: Sequence[int] | None = None,
    columns: Sequence[int] | None = None,
    rounding: bool = False,
    tile: Sequence[int] | None = None,
    mode: str = "error",
) -> DataFrame:
    """Ingest the labelled matrix in ``group`` of one or more HDF5 files written by pandas into a data directory.

    See ``ingest_npy`` for the options. Reads are fastest when ``tile`` is a multiple of the file's chunk shape.
    """
    arrays = [
        (files, f"{group}/{dataset}")
        for dataset in (HDF5_VALUES, HDF5_ROW_LABELS, HDF5_COLUMN_LABELS)
    ]
    out = Output.of(spark, out_dir, mode=mode)
    return _ingest_dense_matrix(
        out, name, arrays, rows=rows, columns=columns, rounding=rounding, tile=tile
    )


def _build_source_output(
    spark: SparkSession, source_dir: str, out_dir: str | None, name: str, mode: str
) -> Output:
    out = Output.of(spark, out_dir, name, mode)
    return (
        out
        if out.is_scratch
        else out.given(files=fingerprint_files(spark, [escaped(source_dir)]))
    )


def import_tiles(
    spark: SparkSession,
    tiles_dir: str,
    out_dir: str | None = None,
    *,
    mode: str = "error",
) -> DataFrame:
    """Rebuild labelled sparse rows from exported compressed sparse column tiles, raising if a tile is corrupt."""
    out = _build_source_output(spark, tiles_dir, out_dir, "imported", mode)
    matrix = csc_files.read_tiles(Output(spark, tiles_dir))
    return store_matrix(out, "matrix", matrix).sparse_vectors("row_index", "cell_id")


def compact_batches(
    spark: SparkSession,
    batches_dir: str,
    out_dir: str | None = None,
    *,
    inside: str = "",
    mllib_vectors: bool = False,
    mode: str = "error",
) -> DataFrame:
    """Compact row batches, from ``export_row_batches`` or ``subset_<n>`` directories, into one matrix table."""
    out = _build_source_output(spark, batches_dir, out_dir, "compacted", mode).given(
        inside=inside
    )
    matrix = read_batches(spark, batches_dir, inside, mllib_vectors)
    rebalanced = matrix.with_rows(matrix.rows.hint("rebalance", "row_index"))
    return store_matrix(out, "matrix", rebalanced).sparse_vectors("row_index")


def assemble_features(
    spark: SparkSession,
    scores_dir: str,
    out_dir: str | None = None,
    *,
    mode: str = "error",
) -> DataFrame:
    """Concatenate stored block scores into one vector per cell, keeping only cells present in every block."""
    features = assemble_block_scores(Table(spark, scores_dir))
    return store_features(
        _build_source_output(spark, scores_dir, out_dir, "assembled", mode),
        "features",
        features,
    ).rows
