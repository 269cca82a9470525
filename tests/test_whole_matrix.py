"""Tests for PCA and SVD over all columns of a matrix."""

import numpy as np
import pytest

from broadloom.cluster import BROADCAST_LIMIT_KEY
from broadloom.kernels.eigen import ConvergenceError, leading_eigenpairs
from broadloom.operators import passes
from broadloom.operators.whole_matrix import principal_axes, singular_axes, update_axes
from tests.brute_force import principal_components, singular_pairs
from tests.support import column, make_matrix, sparse_normal


@pytest.mark.parametrize("count, spare", [(1, 0), (5, 3)])
@pytest.mark.parametrize(
    "spectrum",
    [
        np.linspace(1, 0.9, 300),
        np.r_[3, 3, 3, np.ones(297)],
        np.r_[5, 2, np.zeros(298)],
    ],
)
def test_eigenpairs_of_flat_degenerate_and_low_rank_spectra(spectrum, count, spare):
    rotation = np.linalg.qr(sparse_normal(0, 300, 300, 1))[0]
    matrix = rotation * spectrum @ rotation.T
    eigenvalues, eigenvectors = leading_eigenpairs(
        lambda vectors: vectors @ matrix,
        300,
        count,
        tolerance=1e-11,
        max_steps=300,
        spare=spare,
    )
    np.testing.assert_allclose(eigenvalues, spectrum[:count], atol=1e-10)
    np.testing.assert_allclose(
        eigenvectors @ matrix, eigenvalues[:, None] * eigenvectors, atol=1e-10
    )
    np.testing.assert_allclose(eigenvectors @ eigenvectors.T, np.eye(count), atol=1e-12)


def test_sum_with_shuffle_aggregation_and_batched_broadcast(
    spark, setting, monkeypatch
):
    monkeypatch.setattr(passes, "COLLECT_BYTES", 0)
    monkeypatch.setattr(passes, "STRIPE", 7)
    dense = sparse_normal(1, 30, 10)
    vectors = sparse_normal(2, 5, 10, 1)
    with setting(BROADCAST_LIMIT_KEY, 160), passes.passes_over(
        make_matrix(spark, dense)
    ) as cached:
        actual = cached.sum(
            lambda batch, entries: entries.scatter_times(batch, dense.mean(axis=0)),
            vectors,
            10,
        )
    np.testing.assert_allclose(actual, vectors @ np.cov(dense.T) * 29)


def test_axes_beyond_the_rank_are_zero(spark):
    dense = np.vstack([sparse_normal(3, 3, 60)] * 2 + [np.zeros((1, 60))])
    axes_df, (eigenvalues, loadings) = singular_axes(
        make_matrix(spark, dense), 5
    ).table, singular_pairs(dense, 3)
    np.testing.assert_allclose(
        column(axes_df, "eigenvalue", "component"), np.r_[eigenvalues, 0, 0]
    )
    np.testing.assert_allclose(
        column(axes_df, "loadings", "component"),
        np.vstack([loadings, np.zeros((2, 60))]),
        atol=1e-9,
    )


def test_raises_when_solver_does_not_converge(spark):
    with pytest.raises(ConvergenceError):
        singular_axes(make_matrix(spark, sparse_normal(4, 80, 80)), 3, max_passes=2)


def test_pca_rejects_single_row_and_handles_identical_rows(spark):
    with pytest.raises(ValueError, match="at least two rows"):
        principal_axes(make_matrix(spark, [[1, 2]]), 1)
    (axis,) = principal_axes(make_matrix(spark, [[0.1, 0.2]] * 3), 1).table.collect()
    assert (axis.eigenvalue, axis.total_variance, axis.loadings) == (0, 0, [1, 0])


def test_incremental_pca_is_exact_without_truncation(spark):
    batches = [
        sparse_normal(5, 1, 6),
        np.zeros((0, 6)),
        10 + sparse_normal(6, 9, 6),
        sparse_normal(7, 20, 6),
    ]
    axes = None
    for batch in batches:
        axes = update_axes(axes, make_matrix(spark, batch), 6)
    expected_eigenvalues, expected_loadings = principal_components(
        np.vstack(batches), 6
    )
    np.testing.assert_allclose(
        column(axes.table, "loadings", "component"), expected_loadings, atol=1e-9
    )
    np.testing.assert_allclose(
        column(axes.table, "eigenvalue", "component"), expected_eigenvalues
    )
    np.testing.assert_allclose(
        column(axes.table, "total_variance", "component"), expected_eigenvalues.sum()
    )
