"""Dimensionality reduction jobs that turn a wide matrix into a few features per cell."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from broadloom.cluster import materialized, run_concurrently
from broadloom.matrix import Blocking, Features, Matrix
from broadloom.operators import whole_matrix
from broadloom.operators.axes import Axes, project, project_features
from broadloom.operators.block_pca import BlockScatter, fit_block_axes
from broadloom.operators.keyed import join_lookup
from broadloom.operators.layout import concat_features, split_scores
from broadloom.plans.study import (
    GENE_AXES,
    GENE_BLOCK,
    PEAK_AXES,
    PEAK_BLOCK,
    SEED,
    Study,
    build_job_output,
)
from broadloom.sources.catalog import TRAINING_MATRICES
from broadloom.sources.stored import (
    axes_properties,
    load_axes,
    store_axes,
    store_block_scores,
    store_features,
)
from broadloom.sources.tables import Output, Table

# Block width and number of principal axes per block for each matrix.
REDUCTIONS = {
    "train_inputs": (PEAK_BLOCK, PEAK_AXES),
    "train_targets": (GENE_BLOCK, GENE_AXES),
    "test_inputs": (PEAK_BLOCK, PEAK_AXES),
}


def build_reduction_output(
    study: Study, name: str, out: Output, block_width: int, per_block: int
) -> Output:
    """Build the output location for one matrix's reduction."""
    return study.feeding(out.child(name), name).given(
        block_width=block_width, per_block=per_block
    )


def reduce_matrix(
    study: Study, name: str, out: Output, block_width: int, per_block: int
) -> Features:
    """Fit block PCA on a matrix, project it onto the fitted axes and return the stored feature table.

    Writes ``axes``, ``features``, ``block_scores`` and ``rejects`` under the directory ``name``. Each step reads the
    previous step's stored output, so a rerun in ``resume`` mode only runs steps whose output is missing or stale.
    """
    out = build_reduction_output(study, name, out, block_width, per_block)
    matrix = study.clean(name)
    with study.setting_aside(out, name):
        axes = store_axes(out, "axes", fit_block_axes(matrix, block_width, per_block))
        features = store_features(
            out.after("axes"), "features", project(matrix.on_all_cores(), axes)
        )
        scores = split_scores(features, per_block)
        store_block_scores(
            out.after("features"),
            "block_scores",
            scores,
            axes.blocking.count,
            per_block,
        )
    return features


def reduce_train_inputs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    block_width: int = PEAK_BLOCK,
    per_block: int = PEAK_AXES,
    mode: str = "error",
) -> DataFrame:
    """Reduce the training accessibility matrix to the top principal component scores of each peak block."""
    out = Output.of(spark, out_dir, mode=mode)
    return reduce_matrix(
        Study(spark, data_dir), "train_inputs", out, block_width, per_block
    ).long()


def reduce_train_targets(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    block_width: int = GENE_BLOCK,
    per_block: int = GENE_AXES,
    mode: str = "error",
) -> DataFrame:
    """Reduce the expression matrix to the top principal component scores of each gene block."""
    out = Output.of(spark, out_dir, mode=mode)
    return reduce_matrix(
        Study(spark, data_dir), "train_targets", out, block_width, per_block
    ).long()


def reduce_test_inputs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    block_width: int = PEAK_BLOCK,
    per_block: int = PEAK_AXES,
    mode: str = "error",
) -> DataFrame:
    """Reduce the test accessibility matrix using axes fitted on the test cells themselves.

    These features do not share a basis with the training features; use ``project_test_inputs`` for a shared basis.
    """
    out = Output.of(spark, out_dir, mode=mode)
    return reduce_matrix(
        Study(spark, data_dir), "test_inputs", out, block_width, per_block
    ).long()


def _build_block_report(block_scores_df: DataFrame, blocking: Blocking) -> DataFrame:
    """Report each block's column range, row count, number of scores per row and total score variance."""
    agg_exprs = [
        "max(n) AS n_rows",
        "int(count(1)) AS n_scores",
        "sum(variance) AS score_variance",
    ]
    return (
        block_scores_df.selectExpr(
            "block_number", "posexplode(scores) AS (axis, score)"
        )
        .groupBy("block_number", "axis")
        .agg(expr("count(1) AS n"), expr("var_samp(score) AS variance"))
        .groupBy("block_number")
        .agg(*map(expr, agg_exprs))
        .selectExpr(
            "block_number",
            f"(block_number - 1) * {blocking.block_width} AS col_start",
            f"least(block_number * {blocking.block_width}, {blocking.width}) AS col_end",
            "* EXCEPT (block_number)",
        )
    )


def reduce_all_matrices(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    mode: str = "resume",
) -> DataFrame:
    """Run all three reductions concurrently, resuming any earlier run by default, and report on each stored block."""
    study = Study(spark, data_dir)
    out = Output.of(spark, out_dir, mode=mode)

    def reduce_and_report(name: str) -> DataFrame:
        block_width, per_block = REDUCTIONS[name]
        reduce_matrix(study, name, out, block_width, per_block)
        blocking = Blocking(study.matrix(name).width, block_width)
        return _build_block_report(out.table(f"{name}/block_scores").read(), blocking)

    return study.per_dataset(REDUCTIONS, reduce_and_report)


def block_pca_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    block_width: int = PEAK_BLOCK,
    mode: str = "error",
) -> DataFrame:
    """Fit and store the block PCA axes of the accessibility matrix, and return each peak's loading."""
    out = build_job_output(
        spark,
        data_dir,
        out_dir,
        "block_model",
        mode,
        "train_inputs",
        block_width=block_width,
    )
    study = Study(spark, data_dir, block_width, out)
    loadings_df = study.axes.column_loadings("block_id", "eigenvalue", "total_variance")
    return study.with_labels(loadings_df, "peaks", "col_index", "col_index").selectExpr(
        "col_index",
        "block_id",
        "coordinate",
        "loading",
        "eigenvalue",
        "eigenvalue / nullif(total_variance, 0) AS explained_variance",
    )


def project_test_inputs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    axes_dir: str | None = None,
    block_width: int = PEAK_BLOCK,
    mode: str = "error",
) -> DataFrame:
    """Project the test cells onto the training axes, so that training and test features share one basis.

    The axes are loaded from ``axes_dir`` if given; otherwise they are fitted, stored and read back.
    """
    out = Output.of(spark, out_dir, "projected_test_inputs", mode)
    study = Study(spark, data_dir)
    if axes_dir is None:
        fitted_axes = fit_block_axes(
            study.clean("train_inputs"), block_width, PEAK_AXES
        )
        store_axes(
            study.feeding(out, "train_inputs").given(block_width=block_width),
            "axes",
            fitted_axes,
        )
    axes_table = Table(spark, axes_dir) if axes_dir else out.table("axes")
    features = project(study.clean("test_inputs"), load_axes(axes_table))
    return store_features(
        study.feeding(out, "test_inputs").given(axes=axes_table.version),
        "features",
        features,
    ).long()


def joint_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    gene_axes: int = GENE_AXES,
    mode: str = "error",
) -> DataFrame:
    """Build one feature vector per training pair: all peak block scores followed by all gene block scores."""
    study = Study(spark, data_dir)
    out = build_job_output(
        spark, data_dir, out_dir, "joint", mode, *TRAINING_MATRICES, gene_axes=gene_axes
    )

    def compute_gene_features() -> Features:
        targets = study.clean("train_targets")
        return project(targets, fit_block_axes(targets, GENE_BLOCK, gene_axes))

    features = concat_features(
        *run_concurrently(
            spark, lambda: study.features("train_inputs"), compute_gene_features
        )
    )
    return store_features(out, "features", features).long()


def _join_scores_with_axes(
    features: Features, axes: Axes, *metric_exprs: str
) -> DataFrame:
    """Join long-format scores with per-component ``metric_exprs`` selected from the axes table."""
    components_df = axes.table.selectExpr("component", *metric_exprs)
    scores_df = features.long().toDF("row_index", "component", "score")
    joined_df = join_lookup(
        scores_df,
        components_df,
        "component",
        "row_index",
        lookup_bytes=axes.size * 8 * (len(metric_exprs) + 2),
    )
    return joined_df.select("row_index", *components_df.columns, "score")


def two_level_pca(
    spark: SparkSession,
    data_dir: str,
    *,
    components: int = 10,
    block_width: int = GENE_BLOCK,
    per_block: int = GENE_AXES,
) -> DataFrame:
    """Run a second PCA on the gene block scores to get a few uncorrelated features that span all blocks."""
    matrix = Study(spark, data_dir).clean("train_targets")
    block_scores = project(
        matrix.on_all_cores(), fit_block_axes(matrix, block_width, per_block)
    )
    axes = BlockScatter.of_features(block_scores).axes(components)
    axes = axes.with_table(materialized(axes.table))
    return _join_scores_with_axes(
        project_features(block_scores, axes), axes, "eigenvalue"
    )


def _fit_whole_matrix_axes(
    out: Output, fit: Callable[..., Axes], matrix: Matrix, components: int, **options
) -> Axes:
    """Fit and store whole-matrix axes. ``fit`` runs eagerly, so it is skipped when stored axes can be reused."""
    out = out.given(components=components, **options)
    if out.keeps(
        "axes", axes_properties(Blocking(matrix.width, matrix.width), components)
    ):
        return load_axes(out.table("axes"))
    return store_axes(out, "axes", fit(matrix, components, **options))


def truncated_svd(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    components: int = 10,
    mode: str = "error",
) -> DataFrame:
    """Project the training cells onto the top singular vectors of the full accessibility matrix.

    The axes are stored for reuse on other cells. Raises an error if the solver does not converge.
    """
    matrix = Study(spark, data_dir).clean("train_inputs")
    out = build_job_output(
        spark, data_dir, out_dir, "truncated_svd", mode, "train_inputs"
    )
    axes = _fit_whole_matrix_axes(out, whole_matrix.singular_axes, matrix, components)
    return _join_scores_with_axes(
        project(matrix, axes), axes, "sqrt(eigenvalue) AS singular_value"
    )


def approximate_svd(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    components: int = 58,
    tolerance: float = 0.12,
    seed: int = SEED,
    mode: str = "error",
) -> DataFrame:
    """Approximate many SVD components in a few passes, store the features and return the singular values.

    ``tolerance`` bounds the relative residual of the squared singular values, so the singular values are accurate
    to about half of it.
    """
    matrix = Study(spark, data_dir).clean("train_inputs")
    out = build_job_output(
        spark, data_dir, out_dir, "approximate_svd", mode, "train_inputs"
    )
    axes = _fit_whole_matrix_axes(
        out,
        whole_matrix.singular_axes,
        matrix,
        components,
        tolerance=tolerance,
        seed=seed,
        depth=2,
    )
    store_features(out.after("axes"), "features", project(matrix.on_all_cores(), axes))
    return axes.table.selectExpr(
        "component", "n_rows", "sqrt(eigenvalue) AS singular_value"
    )


def global_pca(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    components: int = 10,
    mode: str = "error",
) -> DataFrame:
    """Project the cells onto the principal axes of the full expression matrix, including cross-block covariance.

    The axes are stored for reuse on other cells. Raises an error if the solver does not converge.
    """
    matrix = Study(spark, data_dir).clean("train_targets")
    out = build_job_output(
        spark, data_dir, out_dir, "global_pca", mode, "train_targets"
    )
    axes = _fit_whole_matrix_axes(out, whole_matrix.principal_axes, matrix, components)
    explained_variance_expr = (
        "eigenvalue / nullif(total_variance, 0) AS explained_variance"
    )
    return _join_scores_with_axes(
        project(matrix, axes), axes, "eigenvalue", explained_variance_expr
    )


def cross_modal_axes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    components: int = 8,
    mode: str = "error",
) -> DataFrame:
    """Project the training pairs onto the axes of maximum covariance between accessibility and expression.

    ``peak_axes`` and ``gene_axes`` are stored for reuse on other cells. Raises an error if the solver does not
    converge.
    """
    study = Study(spark, data_dir)
    table_names = ("peak_axes", "gene_axes")
    out = build_job_output(
        spark,
        data_dir,
        out_dir,
        "cross_modal_axes",
        mode,
        *TRAINING_MATRICES,
        components=components,
    )
    inputs, targets = map(study.clean, TRAINING_MATRICES)
    expected_properties = (
        axes_properties(Blocking(matrix.width, matrix.width), components)
        for matrix in (inputs, targets)
    )
    if not all(map(out.keeps, table_names, expected_properties)):
        for name, axes in zip(
            table_names,
            whole_matrix.fit_cross_covariance_axes(inputs, targets, components),
        ):
            store_axes(out, name, axes)
    peak_axes, gene_axes = (load_axes(out.table(name)) for name in table_names)
    input_scores_df = _join_scores_with_axes(
        project(inputs, peak_axes), peak_axes, "eigenvalue AS covariance"
    )
    target_scores_df = (
        project(targets, gene_axes)
        .long()
        .toDF("row_index", "component", "target_score")
    )
    return (
        input_scores_df.withColumnRenamed("score", "input_score")
        .hint("merge")
        .join(target_scores_df, ["row_index", "component"])
    )
