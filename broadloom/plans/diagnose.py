"""Diagnostic jobs that measure how much information block-wise PCA retains and loses."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from broadloom.cluster import materialized, run_concurrently
from broadloom.matrix import Matrix
from broadloom.operators import sampling, statistics
from broadloom.operators.axes import Axes, project, compute_reconstruction_error
from broadloom.operators.block_pca import fit_block_axes, compute_leading_variances
from broadloom.plans.study import GENE_AXES, GENE_BLOCK, PEAK_BLOCK, SEED, Study


def block_pca_variance(
    spark: SparkSession,
    data_dir: str,
    *,
    block_width: int = GENE_BLOCK,
    per_block: int = GENE_AXES,
) -> DataFrame:
    """Report each gene axis's explained variance ratio within its block, to help choose how many axes to keep."""
    axes = fit_block_axes(
        Study(spark, data_dir).clean("train_targets"), block_width, per_block
    )
    variance_ratio_expr = "eigenvalue / nullif(total_variance, 0)"
    return axes.table.selectExpr(
        "block_id",
        "component",
        "eigenvalue",
        f"{variance_ratio_expr} AS explained_variance",
        f"sum({variance_ratio_expr}) OVER (PARTITION BY block_id ORDER BY component) AS cumulative",
    )


def block_reconstruction_error(
    spark: SparkSession,
    data_dir: str,
    *,
    block_width: int = GENE_BLOCK,
    per_block: int = GENE_AXES,
) -> DataFrame:
    """Compute each cell's gene expression reconstruction error under block-wise PCA."""
    matrix = Study(spark, data_dir).clean("train_targets")
    return compute_reconstruction_error(
        matrix, fit_block_axes(matrix, block_width, per_block)
    )


def _fit_leading_axes(matrix: Matrix, block_width: int) -> Axes:
    axes = fit_block_axes(matrix, block_width)
    return axes.with_table(materialized(axes.table))


def _compute_projected_variance(matrix: Matrix, axes: Axes, name: str) -> DataFrame:
    profile_df = statistics.profile_features(project(matrix, axes))
    return profile_df.selectExpr("feature_index AS block_id", f"variance AS {name}")


def train_test_axis_agreement(
    spark: SparkSession, data_dir: str, *, block_width: int = PEAK_BLOCK
) -> DataFrame:
    """Compare the axes fitted separately on the training and test sets for each block.

    ``kept_share`` is the test cells' variance along the training axis divided by their variance along the test axis.
    """
    study = Study(spark, data_dir)
    train = study.clean("train_inputs")
    test = study.clean("test_inputs")
    fit_tasks = (
        partial(_fit_leading_axes, matrix, block_width) for matrix in (train, test)
    )
    train_axes, test_axes = run_concurrently(spark, *fit_tasks)
    joined_df = test_axes.table.join(
        train_axes.table.selectExpr("block_id", "loadings AS trained"), "block_id"
    )
    cosine_expr = "aggregate(zip_with(loadings, trained, (a, b) -> a * b), 0D, (sum, product) -> sum + product)"
    return joined_df.join(
        _compute_projected_variance(test, train_axes, "shared_variance"), "block_id"
    ).selectExpr(
        "block_id",
        f"greatest(least({cosine_expr}, 1), -1) AS cosine",
        "eigenvalue AS own_variance",
        "shared_variance",
        "least(shared_variance, eigenvalue) / nullif(eigenvalue, 0) AS kept_share",
    )


def block_width_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    block_widths: Sequence[int] = (500, 1000, 2000, 4000),
) -> DataFrame:
    """Compare block widths by feature count and explained variance."""
    variances_df = compute_leading_variances(
        Study(spark, data_dir).clean("train_inputs"), block_widths
    )
    agg_exprs = [
        "int(count(1)) AS n_features",
        "sum(eigenvalue) AS kept_variance",
        "sum(total_variance) AS total_variance",
    ]
    totals_df = variances_df.groupBy("block_width").agg(*map(expr, agg_exprs))
    return totals_df.selectExpr(
        "*", "kept_variance / nullif(total_variance, 0) AS kept_share"
    )


def feature_correlation(
    spark: SparkSession, data_dir: str, *, block_width: int = PEAK_BLOCK
) -> DataFrame:
    """Compute the correlations between features of different blocks, which block-wise PCA ignores."""
    return statistics.compute_feature_covariances(
        Study(spark, data_dir, block_width).features("train_inputs")
    )


def block_pca_from_sample(
    spark: SparkSession,
    data_dir: str,
    *,
    one_in: int = 10,
    at_least: int = 1000,
    block_width: int = PEAK_BLOCK,
    seed: int = SEED,
) -> DataFrame:
    """Fit the block axes on a random sample of cells to reduce cost, then evaluate them on all cells."""
    matrix = Study(spark, data_dir).clean("train_inputs")
    keys_df = materialized(matrix.rows.select("row_index"))
    n_rows = keys_df.count()
    sample_size = min(n_rows, max(at_least, -(-n_rows // one_in)))
    axes = _fit_leading_axes(
        matrix.where(
            sampling.build_sample_predicate(keys_df, "row_index", sample_size, seed)
        ),
        block_width,
    )
    evaluated_axes = axes.with_table(
        axes.table.join(
            _compute_projected_variance(matrix, axes, "kept_variance"), "block_id"
        )
    )
    loadings_df = evaluated_axes.column_loadings("block_id", "n_rows", "kept_variance")
    return loadings_df.selectExpr(
        "col_index", "block_id", "n_rows AS sample_rows", "loading", "kept_variance"
    )
