"""Test the training, prediction and evaluation jobs against a dense NumPy reference."""

import numpy as np
import pandas as pd
import pytest

from broadloom.operators.prediction import look_up_predictions
from broadloom.plans import evaluate, train
from broadloom.sources.stored import load_network
from broadloom.sources.tables import Output, Table
from tests.brute_force import DEFAULT_GENES, least_squares, to_long_form, predicted
from tests.support import assert_rows_equal, column, make_features

CELL_GENE_KEYS = ["row_index", "target_index"]
GENE_TERM_KEYS = ["target_index", "term"]


def terms(genes, weights, **measures):
    return to_long_form(
        "target_index",
        genes,
        "term",
        range(-1, len(weights) - 1),
        coefficient=weights.T,
        **measures,
    )


def make_expected_predictions(truth, predictions, **labels):
    keys = truth.clean("test_inputs").keys
    return to_long_form(
        "row_index",
        keys,
        "target_index",
        DEFAULT_GENES,
        prediction=predictions,
        **labels,
    )


def make_expected_summaries(truth, predictions):
    return pd.DataFrame(
        {
            "row_index": truth.clean("test_inputs").keys,
            "n_genes": predictions.shape[1],
            "mean_prediction": predictions.mean(axis=1),
            "min_prediction": predictions.min(axis=1),
            "max_prediction": predictions.max(axis=1),
            "sum_squares": (predictions**2).sum(axis=1),
        }
    )


def test_training_set(spark, data_dir, truth):
    features = range(truth.x.shape[1])
    expected = to_long_form(
        "row_index",
        truth.pair_keys,
        "feature_index",
        features,
        value=truth.x,
        target=truth.y[:, [17302]],
    )
    assert_rows_equal(
        train.training_set(spark, data_dir), expected, ["row_index", "feature_index"]
    )


def test_fit_one_gene(spark, data_dir, truth):
    y = truth.y[:, 17302]
    weights = truth.weights[:, 17302]
    design = np.column_stack([np.ones(len(y)), truth.x])
    squared_error = ((y - design @ weights) ** 2).sum()
    expected = {
        "term": range(-1, len(weights) - 1),
        "coefficient": weights,
        "std_error": np.sqrt(
            np.linalg.inv(design.T @ design).diagonal()
            * squared_error
            / (len(y) - len(weights))
        ),
        "n_rows": len(y),
        "rmse": np.sqrt(squared_error / len(y)),
        "r2": 1 - squared_error / (len(y) * y.var()),
    }
    assert_rows_equal(
        train.fit_one_gene(spark, data_dir), pd.DataFrame(expected), ["term"]
    )


@pytest.mark.parametrize("gene", [-1, 17420])
def test_rejects_out_of_range_gene_index(spark, data_dir, gene):
    with pytest.raises(ValueError, match="positions from 0 to 17419"):
        train.fit_one_gene(spark, data_dir, gene=gene)


def test_fit_all_genes_upserts_by_gene(spark, data_dir, truth, tmp_path):
    subset_df = train.fit_all_genes(spark, data_dir, str(tmp_path), genes=[3, 17302])
    assert_rows_equal(
        subset_df, terms([3, 17302], truth.weights[:, [3, 17302]]), GENE_TERM_KEYS
    )
    expected = terms(range(truth.y.shape[1]), truth.weights)
    assert_rows_equal(
        train.fit_all_genes(spark, data_dir, str(tmp_path)), expected, GENE_TERM_KEYS
    )
    assert_rows_equal(
        train.fit_all_genes(spark, data_dir, str(tmp_path), genes=[5, 17304]),
        expected,
        GENE_TERM_KEYS,
    )
    with pytest.raises(ValueError, match="other parameters"):
        train.fit_all_genes(spark, data_dir, str(tmp_path), block_width=2000)


def test_fit_per_donor(spark, data_dir, truth):
    expected = []
    for donor in np.unique(truth.donors[~np.isnan(truth.donors)]):
        mask = truth.donors == donor
        weights = least_squares(truth.x[mask], truth.y[:, DEFAULT_GENES][mask]) * (
            1 if mask.sum() >= 10 else np.nan
        )
        expected.append(
            terms(DEFAULT_GENES, weights, donor_id=int(donor), n_rows=mask.sum())
        )
    assert_rows_equal(
        train.fit_genes_per_donor(spark, data_dir),
        pd.concat(expected),
        ["donor_id", *GENE_TERM_KEYS],
    )


def test_lasso_duality_gap_is_within_tolerance(spark, data_dir, truth):
    actual = train.lasso_on_peaks(spark, data_dir).toPandas().sort_values("col_index")
    x = truth.clean("train_inputs").values[truth.is_paired("train_inputs")]
    y = truth.y[:, 17302]
    weights = actual.coefficient.to_numpy()
    residual = y - predicted(x, weights)
    objective = (residual**2).mean() / 2 + 0.1 * np.abs(weights[1:]).sum()
    dual_point = (residual - residual.mean()) * min(
        1, 0.1 * len(y) / np.abs(x.T @ (residual - residual.mean())).max()
    )
    assert actual.col_index.tolist() == list(range(-1, x.shape[1])) and set(
        actual.n_rows
    ) == {len(y)}
    np.testing.assert_allclose(actual.objective, objective, atol=1e-9)
    assert objective <= 1.01 * (dual_point * (y - dual_point / 2)).mean()
    assert weights[1:].any() and not weights[1:][np.ptp(x, axis=0) == 0].any()


def test_holdout_gene_errors(spark, data_dir, truth):
    y = truth.y[truth.held_out]
    mse = ((truth.holdout_predictions - y) ** 2).mean(axis=0)
    expected = {
        "target_index": range(y.shape[1]),
        "n_rows": len(y),
        "rmse": np.sqrt(mse),
        "baseline_rmse": np.sqrt(
            ((y - truth.y[~truth.held_out].mean(axis=0)) ** 2).mean(axis=0)
        ),
        "r2": 1 - mse / np.where(np.ptp(y, axis=0) > 0, y.var(axis=0), np.nan),
    }
    assert_rows_equal(
        evaluate.holdout_gene_errors(spark, data_dir),
        pd.DataFrame(expected),
        ["target_index"],
    )


def test_holdout_cell_correlation(spark, data_dir, truth):
    y = truth.y[truth.held_out]
    predictions = truth.holdout_predictions
    expected = {
        "row_index": truth.pair_keys[truth.held_out],
        "correlation": [
            np.corrcoef(y_pred, y_true)[0, 1] if np.ptp(y_true) else np.nan
            for y_pred, y_true in zip(predictions, y)
        ],
        "rmse": np.sqrt(((predictions - y) ** 2).mean(axis=1)),
    }
    assert_rows_equal(
        evaluate.holdout_cell_correlation(spark, data_dir),
        pd.DataFrame(expected),
        ["row_index"],
    )


def test_cross_validation_by_donor(spark, data_dir, truth):
    expected, y = [], truth.y[:, DEFAULT_GENES]
    for donor in np.unique(truth.donors[~np.isnan(truth.donors)]):
        mask = truth.donors == donor
        errors = (
            predicted(truth.x[mask], least_squares(truth.x[~mask], y[~mask])) - y[mask]
        )
        measures = {
            "n_rows": mask.sum(),
            "bias": errors.mean(axis=0),
            "rmse": np.sqrt((errors**2).mean(axis=0)),
        }
        expected.append(
            to_long_form(
                "donor_id", [int(donor)], "target_index", DEFAULT_GENES, **measures
            )
        )
    assert_rows_equal(
        evaluate.cross_validate_by_donor(spark, data_dir),
        pd.concat(expected),
        ["donor_id", "target_index"],
    )


def test_ridge_penalty_search(spark, data_dir, truth, tmp_path):
    penalties = np.array([0.01, 0.1, 1, 10])
    sse = np.zeros((truth.y.shape[1], len(penalties)))
    for held_out in (truth.pair_keys % 5 == fold for fold in range(5)):
        x, y = truth.x[~held_out], truth.y[~held_out]
        for penalty_index, penalty in enumerate(penalties):
            errors = (
                predicted(truth.x[held_out], least_squares(x, y, penalty))
                - truth.y[held_out]
            )
            sse[:, penalty_index] += (errors**2).sum(axis=0)
    measures = {"penalty": penalties, "cv_mse": sse / len(truth.y)}
    expected = to_long_form(
        "target_index", range(len(sse)), "penalty_index", range(4), **measures
    )
    assert_rows_equal(
        evaluate.ridge_penalty_search(spark, data_dir, str(tmp_path)),
        expected,
        ["target_index", "penalty_index"],
    )
    best_penalties = column(
        Table(spark, f"{tmp_path}/ridge_search/best_penalties").read(),
        "penalty",
        "target_index",
    )
    np.testing.assert_array_equal(
        best_penalties, penalties[::-1][sse[:, ::-1].argmin(axis=1)]
    )


def test_nonlinear_models_match_or_beat_linear_on_holdout(
    spark, data_dir, truth, tmp_path
):
    actual = evaluate.nonlinear_gene_model(spark, data_dir, str(tmp_path))
    y = truth.y[:, DEFAULT_GENES][truth.held_out]
    linear_preds = truth.holdout_predictions[:, DEFAULT_GENES]
    predictions_df = load_network(
        Output(spark, f"{tmp_path}/nonlinear_models")
    ).predict(make_features(spark, truth.x[truth.held_out]))
    nonlinear_preds = (
        predictions_df.toPandas()
        .sort_values(CELL_GENE_KEYS)
        .prediction.to_numpy()
        .reshape(y.shape)
    )
    measures = {
        "target": y,
        "linear_prediction": linear_preds,
        "prediction": nonlinear_preds,
    }
    assert_rows_equal(
        actual,
        to_long_form(
            "row_index",
            truth.pair_keys[truth.held_out],
            "target_index",
            DEFAULT_GENES,
            **measures,
        ),
        CELL_GENE_KEYS,
    )
    assert ((nonlinear_preds - y) ** 2).sum() <= ((linear_preds - y) ** 2).sum()


def test_detection_models_beat_detection_rate_baseline(
    spark, data_dir, truth, tmp_path
):
    actual = evaluate.gene_detection_model(spark, data_dir, str(tmp_path))
    detected = truth.y[:, DEFAULT_GENES] != 0
    holdout_labels = detected[truth.held_out]
    network = load_network(Output(spark, f"{tmp_path}/detection_models"))
    probs_df = network.probabilities(make_features(spark, truth.x[truth.held_out]))
    probs = (
        probs_df.toPandas()
        .sort_values(CELL_GENE_KEYS)
        .probability.to_numpy()
        .reshape(holdout_labels.shape)
    )
    keys = truth.pair_keys[truth.held_out]
    assert_rows_equal(
        actual,
        to_long_form(
            "row_index",
            keys,
            "target_index",
            DEFAULT_GENES,
            detected=holdout_labels,
            probability=probs,
        ),
        CELL_GENE_KEYS,
    )

    def log_loss(prob):
        return -np.log(np.where(holdout_labels, prob, 1 - prob)).mean()

    assert log_loss(probs) <= 0.9 * log_loss(detected[~truth.held_out].mean(axis=0))
