"""Multi-target least-squares regression on a shared set of features."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from broadloom.kernels.batches import matrix_to_list_array, stacked
from broadloom.kernels.least_squares import SufficientStatistics
from broadloom.operators.axes import Axes
from broadloom.operators.models import PagedModel
from broadloom.operators.moments import Moments

MODEL_SCHEMA = (
    "target_index int, n_rows bigint, intercept double, coefficients array<double>"
)


@dataclass(frozen=True)
class LinearModels:
    """Linear models on ``size`` features, with one ``MODEL_SCHEMA`` row per target. ``targets`` is in ascending order."""

    table: DataFrame
    targets: Sequence[int]
    size: int

    @classmethod
    def from_weights(
        cls,
        spark: SparkSession,
        targets: Sequence[int],
        n_rows: int,
        weights: np.ndarray,
    ) -> LinearModels:
        """Build models from a weight matrix whose rows hold an intercept followed by the coefficients."""
        columns = to_model_columns(
            np.array(targets, np.int32), n_rows, weights[:, 0], weights[:, 1:]
        )
        return cls(
            spark.createDataFrame(pa.table(columns), MODEL_SCHEMA),
            targets,
            weights.shape[1] - 1,
        )

    def with_table(self, table: DataFrame) -> LinearModels:
        return replace(self, table=table)

    @property
    def model_bytes(self) -> int:
        """The size of one model in bytes."""
        return 8 * (self.size + 3)

    @cached_property
    def paged(self) -> PagedModel:
        weights_df = self.table.select("target_index", "intercept", "coefficients")
        return PagedModel(weights_df, "target_index", self.targets, self.model_bytes)

    def check_size(self, size: int) -> None:
        if size != self.size:
            raise ValueError(
                f"the models were fitted on {self.size} features, not on {size}"
            )


def to_model_columns(
    targets: np.ndarray, n_rows: int, intercepts: np.ndarray, coefficients: np.ndarray
) -> dict:
    return {
        "target_index": targets,
        "n_rows": np.full(len(targets), n_rows, np.int64),
        "intercept": intercepts,
        "coefficients": matrix_to_list_array(coefficients),
    }


def to_weight_matrix(models: pa.Table) -> np.ndarray:
    """Convert model rows to a matrix with the intercept in the first column, followed by the coefficients."""
    return np.column_stack(
        [models["intercept"].to_numpy(), stacked(models["coefficients"])]
    )


def fit_per_group(moments: Moments, penalty: float = 0.0) -> DataFrame:
    """Fit one model per group and target, returned as ``MODEL_SCHEMA`` rows. See ``fit_linear``."""
    return moments.solve(
        lambda targets, stats: to_model_columns(
            targets, stats.n_rows, *stats.fit(penalty)
        ),
        MODEL_SCHEMA,
    )


def fit_linear(moments: Moments, penalty: float = 0.0) -> LinearModels:
    """Fit an independent least-squares model with an intercept for each target.

    Constant features get a coefficient of 0, a constant target gets its value as the intercept, and collinear
    features share their weight in proportion to their spread. ``penalty`` is the L2 regularisation strength: the
    loss is the mean squared error plus ``penalty`` times the sum of squared coefficients.
    """
    global_moments = moments.merged() if moments.by else moments
    return LinearModels(
        fit_per_group(global_moments, penalty), moments.targets, moments.size
    )


def terms(models_df: DataFrame) -> DataFrame:
    """Explode model rows into long format. ``term`` is -1 for the intercept, otherwise the zero-based feature index."""
    exploded_df = models_df.selectExpr(
        "*",
        "posexplode(array_prepend(coefficients, intercept)) AS (place, coefficient)",
    )
    return exploded_df.selectExpr(
        "* EXCEPT (place, intercept, coefficients)", "place - 1 AS term"
    )


def build_fit_report(moments: Moments) -> DataFrame:
    """Return each target's coefficients with their classical standard errors, plus the fit's ``rmse`` and ``r2``.

    Standard errors are null if there are no residual degrees of freedom or if any features are constant or
    collinear. ``r2`` is null for a constant target.
    """

    def build_report_columns(targets: np.ndarray, stats: SufficientStatistics) -> dict:
        n_features, n_terms = stats.size, stats.size + 1
        intercepts, coefficients = stats.fit()
        squared_error = stats.errors(intercepts, coefficients)[1]
        means, centred_sum_squares, _ = stats.centred()
        inverse, rank = stats.inverse()
        residual_dof = stats.n_rows - n_terms
        unscaled_variances = np.r_[
            1 / stats.n_rows + means[:n_features] @ inverse @ means[:n_features],
            inverse.diagonal(),
        ]
        std_errors = np.sqrt(
            np.outer(squared_error / max(residual_dof, 1), unscaled_variances)
        ).ravel()
        return {
            "target_index": np.repeat(targets, n_terms),
            "term": np.tile(np.arange(-1, n_features, dtype=np.int32), len(targets)),
            "coefficient": np.column_stack([intercepts, coefficients]).ravel(),
            "std_error": pa.array(
                std_errors,
                mask=np.full(len(std_errors), residual_dof <= 0 or rank < n_features),
            ),
            "n_rows": np.full(len(std_errors), stats.n_rows, np.int64),
            "squared_error": np.repeat(squared_error, n_terms),
            "spread": np.repeat(centred_sum_squares[n_features:], n_terms),
        }

    schema = (
        "target_index int, term int, coefficient double, std_error double, n_rows bigint, "
        "squared_error double, spread double"
    )
    return moments.solve(build_report_columns, schema).selectExpr(
        "* EXCEPT (squared_error, spread)",
        "sqrt(squared_error / n_rows) AS rmse",
        "1 - squared_error / nullif(spread, 0) AS r2",
    )


def project_models(models: LinearModels, axes: Axes) -> LinearModels:
    """Derive least-squares models of the targets' scores on ``axes`` from the models of all target columns.

    A least-squares fit is linear in its target, so the loadings that combine a block's columns into a score also
    combine their models into that score's model. This avoids computing scores for the training rows.
    """
    axes.check_width(len(models.targets))

    def project_block(block_models: pa.Table, block_axes: pa.Table) -> pa.Table:
        weights = stacked(block_axes["loadings"]) @ to_weight_matrix(
            block_models.sort_by("target_index")
        )
        score_indices = block_axes["feature_index"].to_numpy()
        n_rows = block_models["n_rows"][0].as_py()
        return pa.table(
            to_model_columns(score_indices, n_rows, weights[:, 0], weights[:, 1:])
        )

    models_df = models.table.selectExpr(
        "*", f"int(target_index DIV {axes.blocking.block_width}) AS block_id"
    )
    loadings_df = axes.table.select("block_id", "feature_index", "loadings")
    projected_df = (
        models_df.groupBy("block_id")
        .cogroup(loadings_df.groupBy("block_id"))
        .applyInArrow(project_block, MODEL_SCHEMA)
    )
    return LinearModels(projected_df, range(axes.size), models.size)
