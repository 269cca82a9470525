"""Holdout and cross-validation metrics for linear models.

A linear model's squared error on a set of rows can be computed from that set's sufficient statistics. All folds,
penalties and held-out groups are therefore evaluated in one pass over the data, without materializing predictions.
"""

import operator
from collections.abc import Iterator, Sequence
from dataclasses import replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from broadloom.cluster import materialized
from broadloom.kernels.batches import build_labelled_batch, stacked
from broadloom.kernels.entries import SparseEntries
from broadloom.kernels.least_squares import ROUNDING_TOLERANCE, SufficientStatistics
from broadloom.operators.keyed import join_lookup
from broadloom.operators.moments import Moments, Pairs
from broadloom.operators.regression import (
    MODEL_SCHEMA,
    LinearModels,
    to_model_columns,
    to_weight_matrix,
)


def compute_holdout_errors(pairs: Pairs, holdout_condition: str) -> DataFrame:
    """Fit each target on the rows where ``holdout_condition`` is false and evaluate it on those where it is true.

    ``baseline_rmse`` is the error of always predicting the training mean; ``r2`` is null if the held-out
    values are constant.
    """

    def score(
        targets: np.ndarray, stats_by_split: dict[bool, SufficientStatistics]
    ) -> dict:
        if len(stats_by_split) < 2:
            raise ValueError("both the fitting side and the held-out side need rows")
        train = stats_by_split[False]
        test = stats_by_split[True]
        intercepts, coefficients = train.fit()
        return {
            "target_index": targets,
            "n_rows": np.full(len(targets), test.n_rows, np.int64),
            "squared_error": test.errors(intercepts, coefficients)[1],
            "baseline_error": test.errors(
                train.centred()[0][train.size :], np.zeros_like(coefficients)
            )[1],
            "spread": test.centred()[1][test.size :],
        }

    split_pairs = pairs.with_rows(
        pairs.rows.selectExpr("*", f"{holdout_condition} AS held_out")
    )
    schema = "target_index int, n_rows bigint, squared_error double, baseline_error double, spread double"
    errors_df = Moments.of(split_pairs, ["held_out"]).solve(
        score, schema, parts="held_out"
    )
    return errors_df.selectExpr(
        "target_index",
        "n_rows",
        "sqrt(squared_error / n_rows) AS rmse",
        "sqrt(baseline_error / n_rows) AS baseline_rmse",
        "1 - squared_error / nullif(spread, 0) AS r2",
    )


def _compute_fold_moments(pairs: Pairs, fold_expr: str) -> Moments:
    return Moments.of(
        pairs.with_rows(pairs.rows.selectExpr("*", f"int({fold_expr}) AS fold")),
        ["fold"],
    )


def _compute_out_of_fold_errors(
    stats_by_fold: dict[int, SufficientStatistics], penalties: Sequence
) -> np.ndarray:
    """Sum squared errors by penalty and target, scoring each fold with a model trained on the other folds."""
    if len(stats_by_fold) < 2:
        raise ValueError("cross-validation needs rows in at least two folds")
    errors = []
    for fold, test in stats_by_fold.items():
        train = reduce(
            operator.add,
            (
                stats
                for other_fold, stats in stats_by_fold.items()
                if other_fold != fold
            ),
        )
        errors.append([test.errors(*train.fit(penalty))[1] for penalty in penalties])
    return np.sum(errors, axis=0)


def fit_cross_validated(
    pairs: Pairs, penalties: Sequence, n_folds: int = 4
) -> LinearModels:
    """Fit each target on all rows using the ridge penalty with the lowest out-of-fold error.

    Each penalty is a scalar or an array with one value per feature. Ties go to the penalty listed first.
    """

    def fit(
        targets: np.ndarray, stats_by_fold: dict[int, SufficientStatistics]
    ) -> dict:
        best = (
            _compute_out_of_fold_errors(stats_by_fold, penalties).argmin(axis=0)
            if len(stats_by_fold) > 1
            else 0
        )
        total_stats = reduce(operator.add, stats_by_fold.values())
        positions = np.arange(len(targets))
        intercepts, coefficients = map(
            np.array, zip(*(total_stats.fit(penalty) for penalty in penalties))
        )
        return to_model_columns(
            targets,
            total_stats.n_rows,
            intercepts[best, positions],
            coefficients[best, positions],
        )

    model_df = _compute_fold_moments(pairs, f"pmod(hash(row_index), {n_folds})").solve(
        fit, MODEL_SCHEMA, parts="fold"
    )
    return LinearModels(model_df, pairs.targets, pairs.features.size)


def cross_validate_ridge(
    pairs: Pairs, penalties: Sequence[float], n_folds: int
) -> DataFrame:
    """Compute the cross-validated MSE per target and ridge penalty, assigning folds by row_index mod ``n_folds``."""

    def score(
        targets: np.ndarray, stats_by_fold: dict[int, SufficientStatistics]
    ) -> dict:
        errors = _compute_out_of_fold_errors(stats_by_fold, penalties)
        return {
            "target_index": np.tile(targets, len(penalties)),
            "penalty_index": np.repeat(
                np.arange(len(penalties), dtype=np.int32), len(targets)
            ),
            "penalty": np.repeat(np.array(penalties, np.float64), len(targets)),
            "cv_mse": errors.ravel()
            / sum(stats.n_rows for stats in stats_by_fold.values()),
        }

    schema = "target_index int, penalty_index int, penalty double, cv_mse double"
    return _compute_fold_moments(pairs, f"pmod(row_index, {n_folds})").solve(
        score, schema, parts="fold"
    )


def best_penalties(errors_df: DataFrame) -> DataFrame:
    """Return each target's lowest-error row from ``cross_validate_ridge``; ties go to the larger penalty."""
    best = expr(
        "min_by(struct(penalty_index, penalty, cv_mse), struct(cv_mse, -penalty)) AS best"
    )
    return errors_df.groupBy("target_index").agg(best).select("target_index", "best.*")


def cross_validate_by_group(pairs: Pairs, group_col: str) -> DataFrame:
    """Compute the leave-one-group-out ``bias`` and ``rmse`` for each target and non-null value of ``group_col``.

    Training statistics are the total minus the held-out group's, so the cost is linear rather than quadratic in
    the number of groups. Both metrics are null for a group that contains all the rows.
    """

    def score(
        targets: np.ndarray, stats_by_scope: dict[str, SufficientStatistics]
    ) -> dict:
        test = stats_by_scope["own"]
        train = stats_by_scope["total"] - test
        bias, squared_error = (
            test.errors(*train.fit()) if train.n_rows else np.zeros((2, len(targets)))
        )
        null_mask = np.full(len(targets), not train.n_rows)
        return {
            "target_index": targets,
            "n_rows": np.full(len(targets), test.n_rows, np.int64),
            "bias": pa.array(bias, mask=null_mask),
            "rmse": pa.array(np.sqrt(squared_error / test.n_rows), mask=null_mask),
        }

    moments = Moments.of(pairs, [group_col])
    moments = moments.with_table(materialized(moments.table))
    groups_df = moments.blocked().where(f"{group_col} IS NOT NULL")
    keys_df = groups_df.where("variable = -1").select(group_col, "target_block")
    total_bytes = (
        (len(moments.targets) + len(moments.blocks) * (moments.size + 1))
        * 8
        * (moments.size + 8)
    )
    totals_df = join_lookup(
        keys_df,
        moments.merged().blocked(),
        "target_block",
        group_col,
        "inner",
        total_bytes,
    )
    scoped_df = groups_df.selectExpr("*", "'own' AS scope").unionByName(
        totals_df.selectExpr("*", "'total' AS scope")
    )
    schema = "target_index int, n_rows bigint, bias double, rmse double"
    return replace(moments, by=(group_col, "scope")).solve(
        score, schema, parts="scope", blocked=scoped_df
    )


def evaluate_row_predictions(pairs: Pairs, models: LinearModels) -> DataFrame:
    """Compute each row's Pearson ``correlation`` and ``rmse`` between predicted and actual values across targets.

    A row's predictions are linear in its features, so their sum and sum of squares need no per-target work;
    individual predictions are computed only for the row's non-zero values. The correlation is null if either the
    predicted or the actual values are constant.
    """
    models.check_size(pairs.features.size)
    sum_cols = ("p", "pp", "y", "yy", "py")

    def kernel(page: pa.Table, batches: Iterator[pa.RecordBatch]):
        weights = np.ascontiguousarray(to_weight_matrix(page).T)
        for batch in filter(len, batches):
            terms = np.vstack([np.ones(len(batch)), stacked(batch["features"]).T])
            actual = SparseEntries.of(batch).among(page["target_index"].to_numpy())
            predicted = sum(
                actual.per_entry(term) * weight[actual.columns]
                for term, weight in zip(terms, weights)
            )
            sums = (
                weights.sum(axis=1) @ terms,
                (weights @ weights.T @ terms * terms).sum(axis=0),
                actual.row_sums(actual.values),
                actual.row_sums(actual.values**2),
                actual.row_sums(actual.values * predicted),
            )
            yield build_labelled_batch(
                batch, ["row_index"], **dict(zip(sum_cols, sums))
            )

    df = pairs.rows.select("row_index", "features", "indices", "vals")
    sums_df = models.paged.apply(
        df,
        kernel,
        "row_index bigint, " + ", ".join(f"{name} double" for name in sum_cols),
    )
    if models.paged.pages > 1:
        sums_df = sums_df.groupBy("row_index").agg(
            *(F.sum(name).alias(name) for name in sum_cols)
        )
    n = len(models.targets)
    centred_df = sums_df.selectExpr(
        "*", f"pp - p * p / {n} AS p_spread", f"yy - y * y / {n} AS y_spread"
    )
    return centred_df.selectExpr(
        "row_index",
        f"""CASE WHEN p_spread > {ROUNDING_TOLERANCE} * pp AND y_spread > {ROUNDING_TOLERANCE} * yy
                 THEN (py - p * y / {n}) / sqrt(p_spread * y_spread) END AS correlation""",
        f"sqrt(if(pp - 2 * py + yy > {ROUNDING_TOLERANCE} * yy, pp - 2 * py + yy, 0) / {n}) AS rmse",
    )
