"""Test the relational jobs against equivalent SQL queries."""

import pytest

from broadloom.plans import audit, export, reshape, sql
from tests.support import assert_rows_equal, run_sql

JOBS = {
    "validate_matrices": (audit.validate_matrices, ["dataset", "row_index"]),
    "row_alignment_audit": (audit.row_alignment_audit, ["row_index"]),
    "matrix_shape": (audit.matrix_shape, ["dataset"]),
    "axis_labels": (audit.axis_labels, ["axis", "position"]),
    "column_statistics": (audit.column_statistics, ["dataset", "col_index"]),
    "row_statistics": (audit.row_statistics, ["dataset", "row_index"]),
    "matrix_scan_rows": (reshape.matrix_scan_rows, ["row_index"]),
    "matrix_scan_columns": (reshape.matrix_scan_columns, ["row_index"]),
    "target_columns": (reshape.target_columns, ["row_index", "target_index"]),
    "nonzero_entries": (reshape.nonzero_entries, ["row_index", "col_index"]),
    "column_blocks": (reshape.column_blocks, ["row_index", "block_id"]),
    "stack_matrices": (reshape.stack_matrices, ["new_row"]),
    "submatrix_by_label": (reshape.submatrix_by_label, ["new_row"]),
    "prune_matrix": (reshape.prune_matrix, ["new_row"]),
    "merge_arrivals": (reshape.merge_arrivals, ["row_index"]),
    "row_batches": (export.export_row_batches, ["row_index"]),
    "clean_sparse_rows": (export.export_mllib_vectors, ["row_index"]),
    "csc_columns": (export.csc_columns, ["col_index", "segment"]),
    "csc_pointers": (export.csc_pointers, ["col_index"]),
    "csc_tiles": (export.export_csc_tiles, ["band", "block_id"]),
}


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference_sql(spark, data_dir, name):
    job, keys = JOBS[name]
    assert_rows_equal(
        job(spark, data_dir), run_sql(data_dir, sql.load_statement(name)), keys
    )


@pytest.mark.parametrize(
    "name",
    ["validate_matrices", "matrix_shape", "row_batches", "csc_tiles", "merge_arrivals"],
)
def test_job_matches_reference_sql_on_generated_data(spark, shared_data, name):
    job, keys = JOBS[name]
    input_dir = str(shared_data / "sf0.001")
    assert_rows_equal(
        job(spark, input_dir), run_sql(input_dir, sql.load_statement(name)), keys
    )
