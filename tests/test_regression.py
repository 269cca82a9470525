"""Test multi-target least-squares fitting, prediction and model evaluation."""

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.ml.regression import LinearRegression

from broadloom.cluster import BROADCAST_LIMIT_KEY
from broadloom.operators import evaluation, lasso, nonlinear, prediction
from broadloom.operators.moments import Moments, join_features_and_targets
from broadloom.operators.regression import (
    LinearModels,
    fit_linear,
    build_fit_report,
    to_weight_matrix,
)
from broadloom.sources.stored import as_mllib, store_prediction_chunks
from broadloom.sources.tables import Output
from tests.brute_force import least_squares, to_long_form, predicted
from tests.support import (
    assert_rows_equal,
    column,
    make_features,
    make_matrix,
    sparse_normal,
)


def make_pairs(spark, x, y, origin=None, positions=None):
    return join_features_and_targets(
        make_features(spark, x, origin), make_matrix(spark, y), positions
    )


def fitted(pairs):
    return to_weight_matrix(
        fit_linear(Moments.of(pairs)).table.toArrow().sort_by("target_index")
    )


def test_fits_linear_zero_constant_and_sparse_targets(spark):
    x = [[0, 0, 0], [5, 0, 1], [10, 5, 0], [0, 10, 2], [5, 5, 0], [15, 0, 3]]
    y = np.array([[1, 14, 16, -3, 6, 40], [0] * 6, [0.7] * 6, [0, 1, 0, 2, 0, 5]]).T
    weights = fitted(make_pairs(spark, x, y))
    np.testing.assert_allclose(
        weights[[0, 3]],
        [[1, 2, -1, 3], [-0.246154, 0.061538, -0.049231, 1.384615]],
        atol=1e-6,
    )
    assert weights[1:3].tolist() == [[0, 0, 0, 0], [0.7, 0, 0, 0]]


def test_collinear_features_share_weight_and_constant_features_get_zero(spark):
    x = np.arange(6.0)
    pairs = make_pairs(spark, np.c_[x, 2 * x, np.full(6, 0.3)], np.c_[5 * x + 1])
    np.testing.assert_allclose(fitted(pairs), [[1, 2.5, 1.25, 0]], atol=1e-12)
    report = build_fit_report(Moments.of(pairs)).collect()
    assert {(row.std_error, round(row.rmse, 12), row.r2) for row in report} == {
        (None, 0, 1)
    }


def test_coefficients_and_standard_errors_match_mllib(spark):
    pairs = make_pairs(
        spark, sparse_normal(1, 50, 3, 1), sparse_normal(2, 50, 4), positions=[2]
    )
    model = LinearRegression().fit(
        as_mllib(pairs.features).selectExpr("features", "nvl(get(vals, 0), 0) AS label")
    )
    report = build_fit_report(Moments.of(pairs)).toPandas().sort_values("term")
    np.testing.assert_allclose(
        report.coefficient, [model.intercept, *model.coefficients]
    )
    np.testing.assert_allclose(
        report.std_error, np.roll(model.summary.coefficientStandardErrors, 1)
    )


def test_fit_is_numerically_stable_with_large_feature_offset(spark):
    x = 1e8 + sparse_normal(3, 40, 2, 1)
    y = sparse_normal(4, 40, 3)
    np.testing.assert_allclose(
        fitted(make_pairs(spark, x, y, origin=(1e8, 1e8))),
        least_squares(x, y).T,
        rtol=1e-6,
    )


def test_batched_aggregation_of_wide_features_matches_reference(spark):
    x = sparse_normal(3, 200, 110, 1)
    y = sparse_normal(4, 200, 4)
    held_out = np.arange(200) % 5 == 0
    y[:, 1], y[:, 3] = 0.7, 0
    pairs = make_pairs(spark, x, y)
    np.testing.assert_allclose(fitted(pairs), least_squares(x, y).T, atol=1e-9)
    errors = (
        predicted(x[held_out], least_squares(x[~held_out], y[~held_out])) - y[held_out]
    )
    actual = column(
        evaluation.compute_holdout_errors(pairs, "row_index % 5 = 0"),
        "rmse",
        "target_index",
    )
    np.testing.assert_allclose(actual, np.sqrt((errors**2).mean(axis=0)), atol=1e-9)


def test_fit_raises_on_insufficient_or_non_finite_data(spark):
    pairs = make_pairs(spark, [[1], [2]], [[1], [np.nan]])
    for message, action in {
        "no rows to fit on": lambda: fitted(pairs.where("row_index > 5")),
        "must be finite": lambda: fitted(pairs),
        "held-out side need rows": evaluation.compute_holdout_errors(
            pairs.where("row_index = 0"), "row_index % 5 = 0"
        ).collect,
        "at least two folds": evaluation.cross_validate_ridge(
            pairs.where("row_index = 0"), [1.0], 5
        ).collect,
    }.items():
        with pytest.raises(PythonException, match=message):
            action()


def test_cross_validation_when_feature_varies_only_in_held_out_group(spark):
    x = sparse_normal(5, 30, 2, 1)
    y = sparse_normal(6, 30, 2, 0.6)
    held_out = np.arange(30) < 10
    x[~held_out, 1] = 0
    pairs = make_pairs(spark, x, y, origin=(0.9, 0.4))
    pairs = pairs.with_rows(
        pairs.rows.selectExpr("*", "if(row_index < 10, 1, NULL) AS donor")
    )
    errors = (
        predicted(x[held_out], least_squares(x[~held_out], y[~held_out])) - y[held_out]
    )
    np.testing.assert_allclose(
        column(
            evaluation.cross_validate_by_group(pairs, "donor"), "bias", "target_index"
        ),
        errors.mean(axis=0),
    )
    single_group_rows = evaluation.cross_validate_by_group(
        pairs.where("donor = 1"), "donor"
    ).collect()
    assert {(row.n_rows, row.bias, row.rmse) for row in single_group_rows} == {
        (10, None, None)
    }


@pytest.mark.parametrize("limit", [10**6, 150])
def test_all_prediction_formats_with_and_without_broadcast(spark, setting, limit):
    x = sparse_normal(7, 9, 3, 1)
    y = sparse_normal(8, 9, 8, 0.7)
    weights = sparse_normal(9, 8, 4, 1)
    weights[[1, 6]], y[4] = weights[3], 0
    expected = predicted(x, weights.T)
    features = make_features(spark, x)
    keys = ["row_index", "target_index"]
    expected_long = to_long_form(
        "row_index", range(9), "target_index", range(8), prediction=expected
    )
    with setting(BROADCAST_LIMIT_KEY, limit):
        models = LinearModels.from_weights(spark, range(8), 9, weights)
        assert models.paged.fits_broadcast == (limit > 150)
        assert_rows_equal(prediction.predict(features, models), expected_long, keys)
        np.testing.assert_allclose(
            column(prediction.predict_vectors(features, models).rows, "features"),
            expected,
        )
        chunks_df = prediction.predict_chunks(features, models)
        assert_rows_equal(
            prediction.look_up_predictions(chunks_df, [7, 2]),
            expected_long.query("target_index in (2, 7)"),
            keys,
        )
        np.testing.assert_allclose(
            column(prediction.summarise_chunks(chunks_df), "mean_prediction"),
            expected.mean(axis=1),
        )
        top_targets = np.argsort(-expected.round(9), axis=1, kind="stable")[:, :4]
        actual = prediction.predict_top_targets(features, models, 4).drop("prediction")
        assert_rows_equal(
            actual,
            to_long_form(
                "row_index", range(9), "rank", range(1, 5), target_index=top_targets
            ),
            ["row_index", "rank"],
        )
        requests = features.with_rows(
            features.rows.selectExpr("*", "int(row_index) AS target_index")
        )
        requested_preds = column(
            prediction.predict_requested_targets(requests, models, "row_index"),
            "prediction",
        )
        assert requested_preds.tolist() == [
            *map(pytest.approx, expected.diagonal()),
            None,
        ]
        correlations = column(
            evaluation.evaluate_row_predictions(make_pairs(spark, x, y), models),
            "correlation",
        )
        assert correlations.tolist() == [
            pytest.approx(np.corrcoef(a, b)[0, 1]) if b.any() else None
            for a, b in zip(expected, y)
        ]


def test_predict_rejects_feature_count_mismatch(spark):
    with pytest.raises(ValueError, match="fitted on 3 features, not on 1"):
        prediction.predict(
            make_features(spark, [[1]]),
            LinearModels.from_weights(spark, [0], 1, np.ones((1, 4))),
        )


def test_lasso_when_active_columns_exceed_working_set_size(spark, monkeypatch):
    monkeypatch.setattr(lasso, "WORKING_SET", 4)
    x = np.c_[sparse_normal(10, 200, 11), np.full(200, 3.0)]
    matrix = make_matrix(spark, x)
    train_df = matrix.rows.selectExpr(
        "*",
        "aggregate(zip_with(indices, vals, (i, v) -> if(i < 6, v, 0)), 2D, (a, b) -> a + b) AS target",
    )
    weights = column(
        lasso.fit_lasso(matrix.with_rows(train_df), 0.05, tolerance=0.01),
        "coefficient",
        "col_index",
    )
    np.testing.assert_allclose(weights[:7], [2] + [1] * 6, atol=0.15)
    assert not weights[7:].any()


def test_detection_network_handles_single_class_targets(spark):
    x = np.c_[sparse_normal(11, 60, 2, 1), np.ones(60)]
    pairs = make_pairs(
        spark, x, np.c_[np.zeros(60), np.ones(60), x[:, 0] > 1], positions=range(3)
    )
    actual = (
        nonlinear.fit_detection_network(pairs, units=4)
        .probabilities(make_features(spark, x))
        .toPandas()
    )
    neg_probs, pos_probs, mixed_probs = actual.pivot(
        index="target_index", columns="row_index", values="probability"
    ).to_numpy()
    assert (
        0 < neg_probs.min()
        and neg_probs.max() < 0.01
        and 0.99 < pos_probs.min()
        and pos_probs.max() < 1
    )
    assert ((mixed_probs > 0.5) == (x[:, 0] > 1)).mean() > 0.9


def test_constant_predictions_compress_on_disk(spark, tmp_path):
    columns = (
        "id AS row_index",
        "0 AS gene_block",
        "array_append(array_repeat(0D, 1023), id / 7) AS predictions",
    )
    chunks_df = spark.range(200, numPartitions=1).selectExpr(*columns)
    assert_rows_equal(
        store_prediction_chunks(Output.of(spark, str(tmp_path)), "runs", chunks_df),
        chunks_df.toArrow(),
        ["row_index"],
        tolerance=0,
    )
    assert sum(path.stat().st_size for path in tmp_path.rglob("*.parquet")) < 200 * 1024
