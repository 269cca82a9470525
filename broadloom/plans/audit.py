"""Data quality checks and profiling jobs to run on the matrices before model fitting."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from broadloom.cluster import materialized
from broadloom.functions import sparse
from broadloom.operators import labels, statistics
from broadloom.operators.keyed import join_lookup
from broadloom.plans.study import PEAK_BLOCK, Study, build_job_output
from broadloom.sources.catalog import AXIS_BY_MATRIX, LABEL_COLUMN_BY_AXIS, MATRICES

INPUT_MATRICES = ("train_inputs", "test_inputs")


def validate_matrices(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    strict: bool = False,
    mode: str = "error",
) -> DataFrame:
    """Quarantine the invalid rows of the three matrices unchanged, and list them with their rejection reasons.

    Fails if a table does not match its declared schema. In ``strict`` mode, any invalid row also raises an error
    after the quarantine has been written.
    """
    study = Study(spark, data_dir)
    output = build_job_output(spark, data_dir, out_dir, "quarantine", mode, *MATRICES)

    def quarantine_invalid_rows(name: str) -> DataFrame:
        study.check_schema(name)
        study.check_schema(AXIS_BY_MATRIX[name])
        return output.store(
            name, study.matrix(name).rejects().hint("rebalance")
        ).select("row_index", "cell_id", "reason")

    invalid_df = study.per_dataset(MATRICES, quarantine_invalid_rows)
    if strict and (count := invalid_df.count()):
        raise ValueError(
            f"{count} rows are unusable; they are listed under {output.folder}"
        )
    return invalid_df


def row_alignment_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the row indices where inputs and targets refer to different cells, since training joins them by index."""
    study = Study(spark, data_dir)
    return labels.find_misaligned_rows(
        study.table("train_inputs"), study.table("train_targets")
    )


def matrix_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each matrix's shape and the density of its well-formed rows."""
    study = Study(spark, data_dir)

    def compute_shape(name: str) -> DataFrame:
        raw_matrix = study.matrix(name)
        row_nnz_df = raw_matrix.rows.withColumn(
            "well_formed", sparse.is_valid_row(raw_matrix.width, finite=False)
        ).selectExpr(
            "row_index", f"if(well_formed, size({sparse.NON_ZEROS_SQL}), NULL) AS n"
        )
        return row_nnz_df.selectExpr(
            "coalesce(max(row_index) + 1, 0) AS num_rows",
            "count(1) AS stored_rows",
            f"{raw_matrix.width}L AS num_cols",
            "count(n) AS well_formed_rows",
            "coalesce(sum(n), 0) AS nnz",
            "count_if(n = 0) AS empty_rows",
            f"try_divide(sum(n), count(n) * {raw_matrix.width}D) AS density",
        )

    return study.per_dataset(MATRICES, compute_shape)


def axis_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a single position-to-label lookup table for all five axes, identifying duplicate labels."""
    study = Study(spark, data_dir)
    columns_by_axis = {name: ("row_index", "cell_id") for name in MATRICES}
    columns_by_axis |= {
        axis: ("col_index", label_col)
        for axis, label_col in LABEL_COLUMN_BY_AXIS.items()
    }
    axis_dfs = (
        study.table(name).selectExpr(
            f"'{name}' AS axis", f"{position_col} AS position", f"{label_col} AS label"
        )
        for name, (position_col, label_col) in columns_by_axis.items()
    )
    return labels.add_label_counts(reduce(DataFrame.union, axis_dfs))


def column_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every peak and gene over the clean training rows: non-zero count, mean, variance and range."""
    study = Study(spark, data_dir)

    def profile_dataset(name: str) -> DataFrame:
        axis = AXIS_BY_MATRIX[name]
        stats_df = statistics.profile_columns(study.clean(name))
        labelled_df = study.with_labels(
            stats_df, axis, "col_index", spread_by="col_index"
        )
        return labelled_df.selectExpr(
            "col_index", f"{LABEL_COLUMN_BY_AXIS[axis]} AS label", *stats_df.columns[1:]
        )

    return study.per_dataset(("train_inputs", "train_targets"), profile_dataset)


def row_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every clean cell and add its donor's median non-zero count, to detect empty cells and multiplets."""
    study = Study(spark, data_dir)
    profiles_df = materialized(
        study.per_dataset(
            INPUT_MATRICES,
            lambda name: statistics.profile_rows(study.clean(name, "donor_id")),
        )
    )
    medians_df = materialized(
        statistics.compute_group_medians(
            profiles_df, "donor_id", "nnz", "donor_median_nnz"
        )
    )
    return join_lookup(profiles_df, medians_df, "donor_id", "row_index").drop(
        "donor_id"
    )


def value_quantiles(
    spark: SparkSession,
    data_dir: str,
    *,
    block_width: int = PEAK_BLOCK,
    percents: Sequence[int] = (1, 25, 50, 75, 99),
) -> DataFrame:
    """Approximate the percentiles of each block's non-zero values, to compare training and test cells cheaply."""
    study = Study(spark, data_dir)
    quantiles_df = study.per_dataset(
        INPUT_MATRICES,
        lambda name: statistics.compute_block_quantiles(
            study.clean(name), block_width, percents
        ),
    )
    return quantiles_df.select("dataset", "block_id", "percent", "nnz", "value")
