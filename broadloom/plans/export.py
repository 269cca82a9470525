"""Jobs that export a matrix, or a sample of it, in formats used by other tools."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from broadloom.cluster import run_concurrently
from broadloom.functions import vectors
from broadloom.matrix import Matrix
from broadloom.operators import csc, layout, sampling
from broadloom.plans.study import PEAK_BLOCK, SEED, Study, build_job_output
from broadloom.sources import csc_files
from broadloom.sources.catalog import AXIS_BY_MATRIX, LABEL_COLUMN_BY_AXIS
from broadloom.sources.row_batches import write_row_batches


def sampled_columns(study: Study, axis: str, count: int, seed: int) -> DataFrame:
    """Sample columns from an axis, returning ``new_col`` (in source order), the source ``col_index`` and ``label``."""
    sampled_df = sampling.sample_axis(study.spark, study.width(axis), count, seed)
    labelled_df = study.with_labels(sampled_df, axis, "col_index", spread_by="new_col")
    return labelled_df.selectExpr(
        "new_col", "col_index", f"{LABEL_COLUMN_BY_AXIS[axis]} AS label"
    )


def sample_submatrix(
    study: Study, name: str, n_rows: int, n_cols: int, seed: int
) -> tuple[Matrix, DataFrame]:
    """Sample columns and well-formed rows independently, and reindex both in source order.

    Returns the labelled submatrix and its column mapping: ``new_col``, the source ``col_index`` and ``label``.
    """
    matrix = study.matrix(name).well_formed().keeping("row_index", "cell_id")
    sample_rows = partial(
        sampling.sample, matrix.rows, "row_index", n_rows, seed, "new_row"
    )
    rows_df, columns_df = run_concurrently(
        study.spark,
        sample_rows,
        partial(sampled_columns, study, AXIS_BY_MATRIX[name], n_cols, seed),
    )
    return (
        layout.select_columns(matrix.with_rows(rows_df), columns_df, n_cols),
        columns_df,
    )


def export_input_subset(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    n_rows: int = 100,
    n_cols: int = 200,
    seed: int = SEED,
    mode: str = "error",
) -> DataFrame:
    """Export a labelled random sample of the cell-by-peak matrix as one compressed sparse column (CSC) record."""
    out = build_job_output(
        spark,
        data_dir,
        out_dir,
        "input_subset",
        mode,
        "train_inputs",
        draw=(n_rows, n_cols, seed),
    )
    sample, columns_df = sample_submatrix(
        Study(spark, data_dir), "train_inputs", n_rows, n_cols, seed
    )
    return csc_files.write_bundle(
        out,
        sample,
        n_rows,
        columns_df,
        "train_inputs",
        "cell_ids",
        "genomic_coordinates",
    )


def export_target_subset(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    n_rows: int = 100,
    n_cols: int = 50,
    seed: int = SEED,
    mode: str = "error",
) -> DataFrame:
    """Export a labelled random sample of the cell-by-gene matrix as one compressed sparse column (CSC) record."""
    out = build_job_output(
        spark,
        data_dir,
        out_dir,
        "target_subset",
        mode,
        "train_targets",
        draw=(n_rows, n_cols, seed),
    )
    sample, columns_df = sample_submatrix(
        Study(spark, data_dir), "train_targets", n_rows, n_cols, seed
    )
    return csc_files.write_bundle(
        out, sample, n_rows, columns_df, "train_targets", "cell_ids", "genes"
    )


def export_row_batches(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    name: str = "train_inputs",
    batch_size: int = 10,
    folder_per_batch: bool = False,
    mode: str = "error",
) -> DataFrame:
    """Write a full matrix as numbered batches of sparse rows, which ``read_row_batch`` reads one at a time."""
    study = Study(spark, data_dir)
    out = build_job_output(spark, data_dir, out_dir, f"row_batches/{name}", mode, name)
    with study.setting_aside(out, name, finite=False):
        return write_row_batches(
            out, "rows", study.matrix(name).well_formed(), batch_size, folder_per_batch
        )


def export_mllib_vectors(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    name: str = "train_inputs",
    mode: str = "error",
) -> DataFrame:
    """Write a matrix's clean rows as sparse MLlib vectors for Spark ML, and return them unpacked into columns."""
    rows_df = Study(spark, data_dir).clean(name).sparse_vectors("row_index")
    out = build_job_output(
        spark, data_dir, out_dir, f"mllib_vectors/{name}", mode, name
    )
    stored_df = out.store(
        "rows", rows_df.select("row_index", vectors.sparse_to_mllib().alias("features"))
    )
    unpacked_df = stored_df.withColumns(vectors.mllib_to_sparse_columns("features"))
    return unpacked_df.selectExpr("row_index", "size", "indices", "vals AS values")


def csc_columns(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    segment_size: int = 1000,
    mode: str = "error",
) -> DataFrame:
    """Write the expression matrix by column, so that ``read_column`` can look up one gene without a full scan."""
    out = build_job_output(
        spark,
        data_dir,
        out_dir,
        "csc_columns",
        mode,
        "train_targets",
        segment_size=segment_size,
    )
    segments = csc.build_column_segments(
        Study(spark, data_dir).matrix("train_targets").well_formed(), segment_size
    )
    return csc_files.write_columns(out, "train_targets", segments)


def csc_pointers(
    spark: SparkSession, data_dir: str, *, name: str = "train_inputs"
) -> DataFrame:
    """Compute the CSC column pointers of a full matrix."""
    return csc.compute_column_pointers(
        Study(spark, data_dir).matrix(name).well_formed()
    )


def export_csc_tiles(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    name: str = "train_inputs",
    band_rows: int = 1000,
    block_width: int = PEAK_BLOCK,
    mode: str = "error",
) -> DataFrame:
    """Export a full matrix as CSC tiles of bounded size, along with its row and column labels."""
    study = Study(spark, data_dir)
    out = build_job_output(spark, data_dir, out_dir, f"csc_tiles/{name}", mode, name)
    matrix = study.matrix(name).well_formed()
    column_labels = study.labels(AXIS_BY_MATRIX[name])
    out = out.given(band_rows=band_rows, block_width=block_width)
    return csc_files.write_tiles(out, matrix, column_labels, band_rows, block_width)
