"""Jobs that evaluate models on held-out cells. The axes are shared across splits and never refitted."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from broadloom.cluster import materialized, run_concurrently
from broadloom.operators import evaluation, nonlinear
from broadloom.operators.moments import Moments, Pairs
from broadloom.operators.prediction import predict
from broadloom.operators.regression import fit_linear
from broadloom.plans.study import (
    HOLDOUT_PREDICATE,
    DEFAULT_GENES,
    PEAK_BLOCK,
    SEED,
    Study,
    build_job_output,
)
from broadloom.sources.catalog import TRAINING_MATRICES
from broadloom.sources.stored import store_network

MEASURED_VALUE_SQL = "vals[array_position(indices, target_index) - 1]"


def holdout_gene_errors(
    spark: SparkSession, data_dir: str, *, block_width: int = PEAK_BLOCK
) -> DataFrame:
    """Evaluate each gene's model on the 20% holdout set, to find the genes that accessibility predicts."""
    return evaluation.compute_holdout_errors(
        Study(spark, data_dir, block_width).pairs(), HOLDOUT_PREDICATE
    )


def holdout_cell_correlation(
    spark: SparkSession, data_dir: str, *, block_width: int = PEAK_BLOCK
) -> DataFrame:
    """Score each held-out cell by the correlation between its predicted and measured expression across all genes."""
    study = Study(spark, data_dir, block_width)
    models = fit_linear(Moments.of(study.pairs(where=f"NOT ({HOLDOUT_PREDICATE})")))
    return evaluation.evaluate_row_predictions(
        study.pairs(where=HOLDOUT_PREDICATE), models
    )


def cross_validate_by_donor(
    spark: SparkSession,
    data_dir: str,
    *,
    genes: Sequence[int] = DEFAULT_GENES,
    block_width: int = PEAK_BLOCK,
) -> DataFrame:
    """Run leave-one-donor-out cross-validation to estimate how well the given genes are predicted for a new donor."""
    return evaluation.cross_validate_by_group(
        Study(spark, data_dir, block_width).pairs(genes, "donor_id"), "donor_id"
    )


def ridge_penalty_search(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    penalties: Sequence[float] = (0.01, 0.1, 1.0, 10.0),
    folds: int = 5,
    block_width: int = PEAK_BLOCK,
    mode: str = "error",
) -> DataFrame:
    """Cross-validate ridge penalties for every gene and save the best. Rare genes overfit without regularisation."""
    output = build_job_output(
        spark,
        data_dir,
        out_dir,
        "ridge_search",
        mode,
        *TRAINING_MATRICES,
        block_width=block_width,
    )
    errors_df = evaluation.cross_validate_ridge(
        Study(spark, data_dir, block_width).pairs(), penalties, folds
    )
    errors_df = output.given(penalties=penalties, folds=folds).store(
        "errors", errors_df
    )
    output.after("errors").write("best_penalties", evaluation.best_penalties(errors_df))
    return errors_df


def _split_train_holdout(study: Study, genes: Sequence[int]) -> tuple[Pairs, Pairs]:
    """Return the training and holdout pairs for a few genes, materialized because fitting reads them repeatedly."""
    pairs = study.pairs(genes, with_zeros=True)
    pairs = pairs.with_rows(materialized(pairs.rows))
    return pairs.where(f"NOT ({HOLDOUT_PREDICATE})"), pairs.where(HOLDOUT_PREDICATE)


def nonlinear_gene_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    genes: Sequence[int] = DEFAULT_GENES,
    block_width: int = PEAK_BLOCK,
    seed: int = SEED,
    mode: str = "error",
) -> DataFrame:
    """Fit and save non-linear models for the given genes, and compare them with least squares on the holdout set."""
    output = build_job_output(
        spark,
        data_dir,
        out_dir,
        "nonlinear_models",
        mode,
        *TRAINING_MATRICES,
        block_width=block_width,
    )
    train, holdout = _split_train_holdout(
        Study(spark, data_dir, block_width, output), genes
    )

    def fit_predict_nonlinear() -> DataFrame:
        network = nonlinear.fit_regression_network(train, seed=seed)
        return store_network(
            output.after("axes").given(genes=genes, seed=seed), network
        ).predict(holdout.features)

    def fit_predict_linear() -> DataFrame:
        predictions_df = predict(
            holdout.features.keeping("row_index"), fit_linear(Moments.of(train))
        )
        return predictions_df.withColumnRenamed("prediction", "linear_prediction")

    nonlinear_df, linear_df = run_concurrently(
        spark, fit_predict_nonlinear, fit_predict_linear
    )
    joined_df = nonlinear_df.hint("merge").join(
        linear_df, ["row_index", "target_index"]
    )
    return joined_df.selectExpr(
        "row_index",
        "target_index",
        f"{MEASURED_VALUE_SQL} AS target",
        "linear_prediction",
        "prediction",
    )


def gene_detection_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    genes: Sequence[int] = DEFAULT_GENES,
    block_width: int = PEAK_BLOCK,
    seed: int = SEED,
    mode: str = "error",
) -> DataFrame:
    """Fit and save classifiers for whether each given gene is detected, and return their holdout probabilities."""
    output = build_job_output(
        spark,
        data_dir,
        out_dir,
        "detection_models",
        mode,
        *TRAINING_MATRICES,
        block_width=block_width,
    )
    train, holdout = _split_train_holdout(
        Study(spark, data_dir, block_width, output), genes
    )
    network = nonlinear.fit_detection_network(train, seed=seed)
    scored_df = store_network(
        output.after("axes").given(genes=genes, seed=seed), network
    ).probabilities(holdout.features)
    return scored_df.selectExpr(
        "row_index",
        "target_index",
        f"{MEASURED_VALUE_SQL} != 0 AS detected",
        "probability",
    )
