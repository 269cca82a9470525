"""Test the dimensionality reduction and diagnostic jobs against a dense NumPy reference."""

import numpy as np
import pandas as pd
import pytest

from broadloom.plans import diagnose, reduce
from broadloom.sources.stored import assemble_block_scores, load_axes, load_features
from broadloom.sources.tables import Table
from tests.brute_force import (
    BlockModel,
    to_long_form,
    normalise_signs,
    principal_components,
)
from tests.small_study import write_table
from tests.support import assert_rows_equal, column

FEATURE_KEYS = ["row_index", "feature_index"]
COMPONENT_KEYS = ["row_index", "component"]


def to_long_features(keys, scores):
    return to_long_form(
        "row_index", keys, "feature_index", range(scores.shape[1]), value=scores
    )


@pytest.mark.parametrize(
    "name, job",
    [
        ("train_inputs", reduce.reduce_train_inputs),
        ("train_targets", reduce.reduce_train_targets),
        ("test_inputs", reduce.reduce_test_inputs),
    ],
)
def test_matrix_is_projected_onto_its_own_principal_axes(
    spark, data_dir, truth, tmp_path, name, job
):
    clean = truth.clean(name)
    expected = to_long_features(clean.keys, truth.model(name).scores(clean.values))
    assert_rows_equal(job(spark, data_dir, str(tmp_path)), expected, FEATURE_KEYS)
    assert_rows_equal(
        assemble_block_scores(Table(spark, f"{tmp_path}/{name}/block_scores")).long(),
        expected,
        FEATURE_KEYS,
    )
    assert Table(spark, f"{tmp_path}/{name}/rejects/{name}").read().count() == len(
        truth.rows(name)
    ) - len(clean.keys)
    assert spark.read.parquet(f"{tmp_path}/{name}/features").count() == len(clean.keys)
    with pytest.raises(FileExistsError):
        job(spark, data_dir, str(tmp_path))


def test_interrupted_reduction_resumes_and_skips_completed_steps(
    spark, data_dir, truth, tmp_path, monkeypatch
):
    def interrupt_write(output, name, *_):
        partial_dir = tmp_path / output.folder / name / "version=000000-stopped"
        partial_dir.mkdir(parents=True)
        (partial_dir / "part-00000.parquet").write_bytes(b"PAR1")
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(reduce, "store_block_scores", interrupt_write)
        reduce.reduce_all_matrices(spark, data_dir, str(tmp_path))
    committed_dirs = Table(spark, f"{tmp_path}/train_targets/features").folders()

    expected = []
    for name, (block_width, n_components) in reduce.REDUCTIONS.items():
        n_rows, width = truth.clean(name).values.shape
        for block_id, eigenvalues in enumerate(truth.model(name).eigenvalues):
            start = block_id * block_width
            expected.append(
                (
                    name,
                    block_id + 1,
                    start,
                    min(start + block_width, width),
                    n_rows,
                    n_components,
                    eigenvalues.sum(),
                )
            )
    columns = [
        "dataset",
        "block_number",
        "col_start",
        "col_end",
        "n_rows",
        "n_scores",
        "score_variance",
    ]
    assert_rows_equal(
        reduce.reduce_all_matrices(spark, data_dir, str(tmp_path)),
        pd.DataFrame(expected, columns=columns),
        columns[:2],
    )
    assert (
        committed_dirs
        and Table(spark, f"{tmp_path}/train_targets/features").folders()
        == committed_dirs
    )


def test_saved_model_reports_loadings_and_projects_test_cells(
    spark, data_dir, truth, tmp_path
):
    model = truth.model("train_inputs")
    labels = truth.labels("peaks")
    block_ids = np.arange(len(labels)) // 4000
    expected = {
        "col_index": np.arange(len(labels)),
        "block_id": block_ids,
        "coordinate": labels,
        "loading": np.hstack(model.axes)[0],
        "eigenvalue": model.eigenvalues[block_ids, 0],
        "explained_variance": (model.eigenvalues[:, 0] / model.total_variances)[
            block_ids
        ],
    }
    assert_rows_equal(
        reduce.block_pca_model(spark, data_dir, str(tmp_path)),
        pd.DataFrame(expected),
        ["col_index"],
    )
    projected = to_long_features(
        truth.clean("test_inputs").keys, truth.features("test_inputs")
    )
    assert_rows_equal(
        reduce.project_test_inputs(spark, data_dir), projected, FEATURE_KEYS
    )
    assert_rows_equal(
        reduce.project_test_inputs(
            spark, data_dir, axes_dir=f"{tmp_path}/block_model/axes"
        ),
        projected,
        FEATURE_KEYS,
    )


def test_joint_features(spark, data_dir, truth):
    expression_scores = truth.model("train_targets").scores(truth.y)
    expected = to_long_features(
        truth.pair_keys, np.hstack([truth.x, expression_scores])
    )
    assert_rows_equal(reduce.joint_features(spark, data_dir), expected, FEATURE_KEYS)


def test_two_level_pca(spark, data_dir, truth):
    clean = truth.clean("train_targets")
    scores = truth.model("train_targets").scores(clean.values)
    eigenvalues, axes = principal_components(scores, 10)
    expected = to_long_form(
        "row_index",
        clean.keys,
        "component",
        range(10),
        eigenvalue=eigenvalues,
        score=scores @ axes.T,
    )
    assert_rows_equal(reduce.two_level_pca(spark, data_dir), expected, COMPONENT_KEYS)


def test_truncated_svd(spark, data_dir, truth, tmp_path, monkeypatch):
    clean, (eigenvalues, axes) = truth.clean("train_inputs"), truth.input_singular_pairs
    measures = {
        "singular_value": np.sqrt(eigenvalues[:10]),
        "score": clean.values @ axes[:10].T,
    }
    expected = to_long_form("row_index", clean.keys, "component", range(10), **measures)
    assert_rows_equal(
        reduce.truncated_svd(spark, data_dir, str(tmp_path)),
        expected,
        COMPONENT_KEYS,
        tolerance=1e-6,
    )
    monkeypatch.setattr(reduce.whole_matrix, "singular_axes", None)
    resumed_df = reduce.truncated_svd(spark, data_dir, str(tmp_path), mode="resume")
    assert_rows_equal(resumed_df, expected, COMPONENT_KEYS, tolerance=1e-6)


def test_approximate_svd(spark, data_dir, truth, tmp_path):
    actual = (
        reduce.approximate_svd(spark, data_dir, str(tmp_path))
        .toPandas()
        .sort_values("component")
    )
    np.testing.assert_allclose(
        actual.singular_value, np.sqrt(truth.input_singular_pairs[0]), rtol=0.08
    )
    assert set(actual.n_rows) == {len(truth.clean("train_inputs").keys)}
    axes = column(
        load_axes(Table(spark, f"{tmp_path}/approximate_svd/axes")).table,
        "loadings",
        "component",
    )
    np.testing.assert_allclose(axes @ axes.T, np.eye(58), atol=1e-9)
    scores = column(
        load_features(Table(spark, f"{tmp_path}/approximate_svd/features")).rows,
        "features",
    )
    np.testing.assert_allclose(
        scores, truth.clean("train_inputs").values @ axes.T, atol=1e-9
    )
    np.testing.assert_allclose(
        actual.singular_value, np.linalg.norm(scores, axis=0), rtol=1e-9
    )


def test_global_pca(spark, data_dir, truth):
    clean = truth.clean("train_targets")
    eigenvalues, axes = principal_components(clean.values, 10)
    ratios = eigenvalues / truth.model("train_targets").total_variances.sum()
    measures = {
        "eigenvalue": eigenvalues,
        "explained_variance": ratios,
        "score": clean.values @ axes.T,
    }
    expected = to_long_form("row_index", clean.keys, "component", range(10), **measures)
    assert_rows_equal(
        reduce.global_pca(spark, data_dir), expected, COMPONENT_KEYS, tolerance=1e-6
    )


def test_block_variance(spark, data_dir, truth):
    model = truth.model("train_targets")
    ratios = model.eigenvalues / model.total_variances[:, None]
    measures = {
        "eigenvalue": model.eigenvalues,
        "explained_variance": ratios,
        "cumulative": ratios.cumsum(axis=1),
    }
    expected = to_long_form(
        "block_id", range(len(ratios)), "component", range(25), **measures
    )
    assert_rows_equal(
        diagnose.block_pca_variance(spark, data_dir),
        expected,
        ["block_id", "component"],
    )


def test_reconstruction_error(spark, data_dir, truth):
    clean = truth.clean("train_targets")
    model = truth.model("train_targets")
    centred = clean.values - clean.values.mean(axis=0)
    total_ss = (centred**2).sum(axis=1)
    residual_ss = sum(
        ((centred[:, span] - centred[:, span] @ axes.T @ axes) ** 2).sum(axis=1)
        for span, axes in zip(model.spans, model.axes)
    )
    expected = pd.DataFrame(
        {
            "row_index": clean.keys,
            "total_ss": total_ss,
            "residual_ss": residual_ss,
            "lost_share": residual_ss / total_ss,
        }
    )
    assert_rows_equal(
        diagnose.block_reconstruction_error(spark, data_dir), expected, ["row_index"]
    )


def test_axis_agreement(spark, data_dir, truth):
    train_model = truth.model("train_inputs")
    test_model = truth.model("test_inputs")
    own_variance = test_model.eigenvalues[:, 0]
    shared_variance = truth.features("test_inputs").var(axis=0, ddof=1)
    expected = {
        "block_id": range(len(own_variance)),
        "cosine": [
            train_axes[0] @ test_axes[0]
            for train_axes, test_axes in zip(train_model.axes, test_model.axes)
        ],
        "own_variance": own_variance,
        "shared_variance": shared_variance,
        "kept_share": shared_variance / own_variance,
    }
    assert_rows_equal(
        diagnose.train_test_axis_agreement(spark, data_dir),
        pd.DataFrame(expected),
        ["block_id"],
    )


def test_width_sweep_with_nested_and_non_nested_widths(spark, data_dir, truth):
    widths, expected = (500, 1500, 2000, 4000), []
    for width in widths:
        model = BlockModel(truth.clean("train_inputs").values, width, 1)
        retained_var = model.eigenvalues.sum()
        total_var = model.total_variances.sum()
        expected.append(
            (width, len(model.spans), retained_var, total_var, retained_var / total_var)
        )
    columns = [
        "block_width",
        "n_features",
        "kept_variance",
        "total_variance",
        "kept_share",
    ]
    actual = diagnose.block_width_sweep(spark, data_dir, block_widths=widths)
    assert_rows_equal(actual, pd.DataFrame(expected, columns=columns), ["block_width"])


def test_feature_correlation(spark, data_dir, truth):
    x = truth.features("train_inputs")
    measures = {
        "n_rows": len(x),
        "covariance": np.cov(x.T),
        "correlation": np.corrcoef(x.T),
    }
    expected = to_long_form(
        "feature_a", range(x.shape[1]), "feature_b", range(x.shape[1]), **measures
    )
    actual = diagnose.feature_correlation(spark, data_dir)
    assert_rows_equal(
        actual, expected.query("feature_a <= feature_b"), ["feature_a", "feature_b"]
    )


def test_sampled_pca_retains_near_optimal_variance(spark, data_dir, truth):
    values = truth.clean("train_inputs").values
    model = truth.model("train_inputs")
    actual = (
        diagnose.block_pca_from_sample(spark, data_dir)
        .toPandas()
        .sort_values("col_index")
    )
    assert actual.col_index.tolist() == list(range(values.shape[1]))
    assert set(actual.sample_rows) == {
        min(len(values), max(1000, -(-len(values) // 10)))
    }
    for block_id, rows in actual.groupby("block_id"):
        axis = rows.loading.to_numpy()
        assert axis @ axis == pytest.approx(1) and axis.max() == np.abs(axis).max()
        np.testing.assert_allclose(
            rows.kept_variance, (values[:, model.spans[block_id]] @ axis).var(ddof=1)
        )
        assert (
            0.95
            <= rows.kept_variance.iloc[0] / model.eigenvalues[block_id, 0]
            <= 1 + 1e-12
        )


def test_sampled_pca_on_ten_percent_of_rows(spark, tmp_path):
    rng = np.random.default_rng(0)
    values = (
        rng.normal(size=(12_000, 1)) * rng.normal(size=40)
        + 2 * rng.normal(size=(12_000, 40))
    ).astype("f4")
    write_table(tmp_path / "peaks.parquet", [{"col_index": i} for i in range(40)])
    write_table(
        tmp_path / "train_inputs.parquet",
        [{"row_index": i, "vals": row} for i, row in enumerate(values)],
    )
    actual = diagnose.block_pca_from_sample(
        spark, str(tmp_path), block_width=20
    ).toPandas()
    ratios = (
        actual.groupby("block_id").kept_variance.first()
        / BlockModel(values.astype(float), 20, 1).eigenvalues[:, 0]
    )
    assert set(actual.sample_rows) == {1200} and ratios.between(0.95, 0.9999).all()


def test_cross_modal_axes(spark, data_dir, truth):
    x, y = truth.clean("train_inputs").values[truth.is_paired("train_inputs")], truth.y
    x, y = x[:, x.any(axis=0)], y[:, y.any(axis=0)]
    (q_x, r_x), (q_y, r_y) = (
        np.linalg.qr((matrix - matrix.mean(axis=0)).T) for matrix in (x, y)
    )
    u, singular_values, vt = np.linalg.svd(r_x @ r_y.T / (len(x) - 1))
    peak_axes = u.T[:8] @ q_x.T
    gene_axes = vt[:8] @ q_y.T
    signs = (normalise_signs(peak_axes) * peak_axes).sum(axis=1)
    measures = {
        "covariance": singular_values[:8],
        "input_score": x @ peak_axes.T * signs,
        "target_score": y @ gene_axes.T * signs,
    }
    expected = to_long_form(
        "row_index", truth.pair_keys, "component", range(8), **measures
    )
    assert_rows_equal(
        reduce.cross_modal_axes(spark, data_dir),
        expected,
        COMPONENT_KEYS,
        tolerance=1e-6,
    )
