"""Jobs that slice or reshape a matrix."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit

from broadloom.cluster import materialized, meanwhile
from broadloom.functions import sparse
from broadloom.matrix import Matrix
from broadloom.operators import layout, upsert
from broadloom.operators.positions import with_positions
from broadloom.operators.statistics import count_column_nonzeros, profile_rows
from broadloom.plans.study import DEFAULT_GENES, PEAK_BLOCK, Study, build_job_output
from broadloom.sources.stored import load_matrix, store_matrix
from broadloom.sources.tables import Output


def matrix_scan_rows(
    spark: SparkSession,
    data_dir: str,
    *,
    name: str = "train_inputs",
    start: int | None = None,
    end: int | None = None,
) -> DataFrame:
    """Read the well-formed rows in ``[start, end)`` in sparse form, defaulting to the upper half of the index range.

    ``end`` may exceed the last row index. ``local_index`` is the offset from ``start``, so missing rows leave gaps.
    """
    raw_matrix = Study(spark, data_dir).matrix(name)
    if start is None or end is None:
        min_index, max_index = raw_matrix.rows.selectExpr(
            "coalesce(min(row_index), 0)", "coalesce(max(row_index), 0)"
        ).first()
        start = (min_index + max_index) // 2 if start is None else start
        end = max_index + 1 if end is None else end
    submatrix = layout.slice_rows(raw_matrix.well_formed(), start, end)
    return submatrix.sparse_vectors(
        "row_index", f"row_index - ({start}) AS local_index", "cell_id"
    ).drop("size")


def matrix_scan_columns(
    spark: SparkSession,
    data_dir: str,
    *,
    name: str = "train_targets",
    start: int = 17000,
    end: int = 17500,
) -> DataFrame:
    """Read the columns in ``[start, end)`` of every well-formed row as a dense vector."""
    submatrix = layout.slice_columns(
        Study(spark, data_dir).matrix(name).well_formed(), start, end
    )
    dense_df = submatrix.rows.withColumn(
        "values", sparse.to_dense_array(submatrix.width)
    )
    return dense_df.selectExpr(
        "row_index",
        f"{start} AS col_start",
        f"{start + submatrix.width} AS col_end",
        "values",
    )


def target_columns(
    spark: SparkSession, data_dir: str, *, genes: Sequence[int] = DEFAULT_GENES
) -> DataFrame:
    """Unpivot the given genes of the expression matrix into a labelled long-format table, including zeros."""
    study = Study(spark, data_dir)
    unpivoted_df = layout.unpivot_columns(
        study.matrix("train_targets").well_formed(), genes
    )
    labelled_df = study.with_labels(unpivoted_df, "genes", "col_index")
    return labelled_df.selectExpr(
        "row_index", "col_index AS target_index", "gene_id", "value AS target"
    )


def nonzero_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-zero entries of the expression matrix in long format, with cell and gene labels."""
    study = Study(spark, data_dir)
    labelled_df = study.with_labels(
        study.matrix("train_targets").well_formed().entries(), "genes", "col_index"
    )
    return labelled_df.select("row_index", "col_index", "cell_id", "gene_id", "value")


def column_blocks(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    block_width: int = PEAK_BLOCK,
    mode: str = "error",
) -> DataFrame:
    """Split the accessibility matrix into sparse column blocks and write them partitioned by ``block_id``."""
    matrix = (
        Study(spark, data_dir).matrix("train_inputs").well_formed().keeping("row_index")
    )
    blocks_df = layout.column_blocks(matrix, block_width).hint("rebalance", "block_id")
    out = build_job_output(
        spark,
        data_dir,
        out_dir,
        "column_blocks",
        mode,
        "train_inputs",
        block_width=block_width,
    )
    return out.store(
        "blocks",
        blocks_df,
        {"width": matrix.width, "block_width": block_width},
        partition_by=["block_id"],
    )


def stack_matrices(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    mode: str = "error",
) -> DataFrame:
    """Write the clean training cells followed by the clean test cells as one matrix with new row indices."""
    study = Study(spark, data_dir)
    stacked_matrix = layout.stack(
        {
            name: study.clean(name, "cell_id", "donor_id")
            for name in ("train_inputs", "test_inputs")
        }
    )
    out = build_job_output(
        spark, data_dir, out_dir, "stacked", mode, "train_inputs", "test_inputs"
    )
    stored_matrix = store_matrix(out, "matrix", stacked_matrix)
    return stored_matrix.rows.selectExpr(
        "new_row", "dataset", "row_index", "cell_id", "size(vals) AS nnz"
    )


def _store_and_select_peaks(out: Output, matrix: Matrix, peaks: DataFrame) -> Matrix:
    """Reindex the given peaks, store them as the new column axis and select those columns from the matrix."""
    reindexed_df, n_peaks = with_positions(
        peaks, "col_index", "new_col", bucket_bits=16
    )
    return layout.select_columns(
        matrix, out.store("columns", reindexed_df, {"width": n_peaks}), n_peaks
    )


def submatrix_by_label(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    chromosome: str = "chr1",
    donor: int | None = None,
    mode: str = "error",
) -> DataFrame:
    """Filter to one donor's cells and one chromosome's peaks, reindex both and store the new column axis.

    ``donor`` defaults to the donor with the most well-formed rows, with ties broken by lowest ID.
    """
    study = Study(spark, data_dir)
    out = build_job_output(
        spark, data_dir, out_dir, "submatrix", mode, "peaks", chromosome=chromosome
    )
    matrix = study.matrix("train_inputs").well_formed()
    if donor is None:
        donor_counts_df = (
            matrix.rows.where("donor_id IS NOT NULL").groupBy("donor_id").count()
        )
        donor = donor_counts_df.selectExpr(
            "min_by(donor_id, struct(-count, donor_id))"
        ).first()[0]
    donor_matrix = matrix.where(col("donor_id") == lit(donor)).keeping(
        "row_index", "cell_id"
    )
    peaks = study.table("peaks").where(col("coordinate").startswith(f"{chromosome}:"))
    return _store_and_select_peaks(
        out, layout.renumber_rows(donor_matrix)[0], peaks
    ).sparse_vectors("new_row", "row_index", "cell_id")


def prune_matrix(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    min_rows: int = 3,
    mode: str = "error",
) -> DataFrame:
    """Drop peaks that are non-zero in fewer than ``min_rows`` clean cells, then drop empty cells and reindex both.

    The new column axis is stored.
    """
    study = Study(spark, data_dir)
    out = build_job_output(
        spark, data_dir, out_dir, "pruned", mode, "train_inputs", min_rows=min_rows
    )
    matrix = study.clean("train_inputs")
    frequent_peaks_df = (
        count_column_nonzeros(matrix).where(f"nnz >= {min_rows}").drop("nnz")
    )
    submatrix = _store_and_select_peaks(
        out,
        matrix,
        materialized(
            study.with_labels(frequent_peaks_df, "peaks", "col_index", "col_index")
        ),
    )
    pruned_matrix = submatrix.where("size(vals) > 0")
    return layout.renumber_rows(pruned_matrix)[0].sparse_vectors("new_row", "row_index")


def merge_arrivals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the latest measurement of each incoming cell into a stored copy of the test matrix.

    The first run on an ``out_dir`` initializes the table with the clean test rows; every run merges ``cell_arrivals``
    into it. Existing row indices never change, and an interrupted run leaves the previous table version intact.
    """
    study = Study(spark, data_dir)
    out = Output.of(spark, out_dir, "merged_inputs", "overwrite")
    table = out.table("matrix")
    initial_matrix = study.matrix("test_inputs")
    arrivals = study.matrix("cell_arrivals")
    reject_reason = coalesce(
        sparse.get_invalid_reason(arrivals.width),
        expr("if(cell_id IS NULL, 'unlabelled', NULL)"),
    )
    rejected_df = (
        arrivals.rows.withColumn("reason", reject_reason)
        .where("reason IS NOT NULL")
        .dropDuplicates(["arrival_id"])
    )
    with meanwhile(spark, lambda: out.write("rejects/cell_arrivals", rejected_df)):
        if not table.finished:
            next_row = initial_matrix.rows.selectExpr(
                "coalesce(max(row_index) + 1, 0)"
            ).first()[0]
            table.write(
                upsert.add_merge_columns(initial_matrix.clean()).rows,
                properties={"width": initial_matrix.width, "next_row": next_row},
            )
        merged, next_row = upsert.merge_measurements(
            load_matrix(table), arrivals.clean(), table.properties["next_row"]
        )
        table.write(
            merged.rows, properties={"width": merged.width, "next_row": next_row}
        )
    profile_df = profile_rows(
        load_matrix(table).keeping("row_index", "cell_id", "origin", "arrival_id")
    )
    return profile_df.drop("norm")
