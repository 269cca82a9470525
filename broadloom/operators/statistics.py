"""Summary statistics for matrices and features. Implicit zeros are accounted for without densifying the data."""

from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, expr, inline, lit, size

from broadloom.cluster import coalesce_partitions, materialized
from broadloom.functions import sparse, vectors
from broadloom.kernels.least_squares import SufficientStatistics
from broadloom.matrix import Features, Matrix
from broadloom.operators.moments import Moments, join_features_and_targets


def count_column_nonzeros(matrix: Matrix) -> DataFrame:
    """Return the non-zero count ``nnz`` for each ``col_index`` with at least one non-zero value."""
    return matrix.entries().groupBy("col_index").agg(expr("count(1) AS nnz"))


def profile_columns(matrix: Matrix) -> DataFrame:
    """Compute ``nnz``, ``mean``, ``variance``, ``min_value`` and ``max_value`` for every column, including zeros."""
    # Append a column of ones to count the rows in the same pass.
    append_exprs = (
        f"array_append(indices, {matrix.width}) AS indices",
        "array_append(vals, 1F) AS vals",
    )
    entries_df = Matrix(
        coalesce_partitions(matrix.rows).selectExpr(*append_exprs), matrix.width + 1
    ).entries()
    agg_exprs = [
        "count(1) AS nnz",
        "avg(value) AS m",
        "var_pop(value) AS v",
        "min(value) AS low",
        "max(value) AS high",
    ]
    nonzero_stats_df = materialized(
        entries_df.groupBy("col_index").agg(*map(expr, agg_exprs))
    )
    count_row = nonzero_stats_df.where(f"col_index = {matrix.width}").first()
    all_columns_df = matrix.rows.sparkSession.range(matrix.width).selectExpr(
        "int(id) AS col_index"
    )
    column_stats_df = all_columns_df.join(nonzero_stats_df, "col_index", "left").fillna(
        0
    )
    return column_stats_df.withColumn(
        "n", lit(count_row.nnz if count_row else 0)
    ).selectExpr(
        "col_index",
        "nnz",
        "CASE WHEN n > 0 THEN m * (nnz / n) END AS mean",
        "CASE WHEN n > 1 THEN (v + m * m * ((n - nnz) / n)) * (nnz / (n - 1)) END AS variance",
        "CASE WHEN nnz < n THEN least(low, 0) WHEN nnz > 0 THEN low END AS min_value",
        "CASE WHEN nnz < n THEN greatest(high, 0) WHEN nnz > 0 THEN high END AS max_value",
    )


def profile_rows(matrix: Matrix) -> DataFrame:
    """Return each row's label columns with its ``nnz``, ``total`` and Euclidean ``norm``."""
    nonzeros_df = matrix.rows.selectExpr(
        *matrix.label_columns, f"{sparse.NON_ZEROS_SQL} AS vals"
    )
    metrics = {
        "nnz": size("vals"),
        "total": vectors.total("vals"),
        "norm": vectors.norm("vals"),
    }
    return nonzeros_df.withColumns(metrics).drop("vals")


def compute_group_medians(
    df: DataFrame, group_col: str, value_col: str, output_col: str
) -> DataFrame:
    """Compute the exact median of a low-cardinality ``value_col`` for each non-null group, using a histogram."""
    histogram_df = (
        df.where(f"{group_col} IS NOT NULL")
        .groupBy(group_col, value_col)
        .agg(expr("count(1) AS frequency"))
    )
    return histogram_df.groupBy(group_col).agg(
        expr(f"percentile({value_col}, 0.5, frequency) AS {output_col}")
    )


def compute_block_quantiles(
    matrix: Matrix, block_width: int, percents: Sequence[int], accuracy: int = 2000
) -> DataFrame:
    """Compute approximate percentiles and the exact count of each block's non-zero values.

    The relative rank error is at most 1 / ``accuracy``.
    """
    entries_df = coalesce_partitions(matrix.entries()).selectExpr(
        f"int(col_index DIV {block_width}) AS block_id", "value"
    )
    fractions_sql = ", ".join(f"{percent / 100}D" for percent in percents)
    quantiles_df = entries_df.groupBy("block_id").agg(
        expr("count(1) AS nnz"),
        expr(f"percentile_approx(value, array({fractions_sql}), {accuracy}) AS found"),
    )
    explode_expr = inline(
        arrays_zip(vectors.int_array_literal(percents), "found")
    ).alias("percent", "value")
    return quantiles_df.select("block_id", "nnz", explode_expr)


def profile_features(features: Features) -> DataFrame:
    """Compute ``n_rows``, ``mean`` and sample ``variance`` for each ``feature_index``."""
    agg_exprs = [
        "count(1) AS n_rows",
        "avg(value) AS mean",
        "var_samp(value) AS variance",
    ]
    return features.keeping().long().groupBy("feature_index").agg(*map(expr, agg_exprs))


def _compute_correlations(
    cross_products: np.ndarray, squared_norm_products: np.ndarray
) -> pa.Array:
    is_defined = squared_norm_products > 0
    return pa.array(
        np.clip(
            cross_products / np.sqrt(np.where(is_defined, squared_norm_products, 1.0)),
            -1,
            1,
        ),
        mask=~is_defined,
    )


def compute_feature_covariances(features: Features) -> DataFrame:
    """Sample ``covariance`` and ``correlation`` for ``feature_a <= feature_b``; the latter is null for a constant."""

    def compute_upper_triangle(_: np.ndarray, stats: SufficientStatistics) -> dict:
        _, centred_sum_squares, cross_products = stats.centred()
        a, b = (indices.astype(np.int32) for indices in np.triu_indices(stats.size))
        return {
            "feature_a": a,
            "feature_b": b,
            "n_rows": np.full(len(a), stats.n_rows, np.int64),
            "covariance": pa.array(
                cross_products[a, b] / max(stats.n_rows - 1, 1),
                mask=np.full(len(a), stats.n_rows < 2),
            ),
            "correlation": _compute_correlations(
                cross_products[a, b], centred_sum_squares[a] * centred_sum_squares[b]
            ),
        }

    schema = "feature_a int, feature_b int, n_rows bigint, covariance double, correlation double"
    return Moments.of_features(features).solve(compute_upper_triangle, schema)


def compute_column_correlations(
    matrix: Matrix, targets: Matrix, positions: Iterable[int]
) -> DataFrame:
    """Compute the Pearson ``correlation`` of every ``col_index`` with each selected ``target_index``.

    Only rows present in both matrices are used. Columns and targets that are constant over those rows are excluded.
    """
    target_indices = targets.checked_positions(positions)

    def correlate(col_indices: np.ndarray, stats: SufficientStatistics) -> dict:
        _, centred_sum_squares, cross_products = stats.centred()
        squared_norm_products = np.outer(
            centred_sum_squares[stats.size :], centred_sum_squares[: stats.size]
        )
        return {
            "target_index": np.tile(
                np.array(target_indices, np.int32), len(col_indices)
            ),
            "col_index": np.repeat(col_indices, len(target_indices)),
            "correlation": _compute_correlations(
                cross_products[stats.size :].ravel(), squared_norm_products.ravel()
            ),
        }

    # Swap the inputs: use the few targets as dense features and the many matrix columns as sparse targets.
    dense_targets = Features(
        targets.rows.select(
            "row_index", sparse.select_values(target_indices).alias("features")
        ),
        len(target_indices),
    )
    schema = "target_index int, col_index int, correlation double"
    correlations_df = Moments.of(
        join_features_and_targets(dense_targets, matrix)
    ).solve(correlate, schema, needs_rows=False)
    return correlations_df.where("correlation IS NOT NULL")
