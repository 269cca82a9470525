"""Tests for block PCA: a hand-computed example, parity with MLlib, and edge cases."""

import tracemalloc

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.ml.feature import PCA

from broadloom.cluster import BROADCAST_LIMIT_KEY, TASK_BYTES_KEY
from broadloom.kernels import scatter
from broadloom.kernels.entries import SparseEntries
from broadloom.matrix import Blocking
from broadloom.operators import block_pca
from broadloom.operators.axes import (
    project,
    project_features,
    compute_reconstruction_error,
)
from broadloom.operators.block_pca import (
    BlockScatter,
    fit_block_axes,
    compute_leading_variances,
)
from broadloom.sources.stored import as_mllib
from tests.brute_force import BlockModel, normalise_signs, principal_components
from tests.support import column, make_features, make_matrix, sparse_normal

EXAMPLE_MATRIX = [
    [0, 0, 0, 0, 0],
    [3, 4, 0, 0, 1],
    [6, 8, 4, -3, 0],
    [0, 0, 8, -6, 2],
    [3, 4, 4, -3, 0],
    [9, 12, 0, 0, 3],
]


def collect_loadings(axes):
    return axes.table.toArrow().sort_by("feature_index")["loadings"].to_pylist()


def test_matches_hand_computed_example(spark):
    axes = fit_block_axes(make_matrix(spark, EXAMPLE_MATRIX), 2)
    np.testing.assert_allclose(
        np.concatenate(collect_loadings(axes)), [0.6, 0.8, 0.8, -0.6, 1]
    )
    np.testing.assert_allclose(
        column(axes.table, "eigenvalue", "block_id"), [205 / 6, 50 / 3, 1.6]
    )
    # New rows are projected onto the already fitted axes, without centring.
    new_matrix = make_matrix(
        spark, [[0, 0, 0, 0, 0], [4, -3, 3, 4, 1], [3, 4, 4, -3, 2]]
    )
    np.testing.assert_allclose(
        column(project(new_matrix, axes).rows, "features"),
        [[0, 0, 0], [0, 0, 1], [5, 5, 2]],
        atol=1e-12,
    )


def test_single_block_matches_mllib_pca(spark):
    dense = sparse_normal(1, 40, 9)
    expected = (
        PCA(k=3, inputCol="features")
        .fit(as_mllib(make_features(spark, dense)))
        .pc.toArray()
        .T
    )
    np.testing.assert_allclose(
        collect_loadings(fit_block_axes(make_matrix(spark, dense), 50, 3)),
        normalise_signs(expected),
        atol=1e-10,
    )


def test_sharded_blocks_and_paged_axes_match_reference(spark, setting, monkeypatch):
    monkeypatch.setattr(block_pca, "MERGE_FAN_IN", 4)
    dense = np.hstack(
        [sparse_normal(2, 120, 300, 0.5), sparse_normal(3, 120, 370, 0.02)]
    )
    matrix = make_matrix(spark, dense, partitions=7)
    expected = BlockModel(dense, 300, 2)
    with setting(TASK_BYTES_KEY, 1), setting(BROADCAST_LIMIT_KEY, 8000):
        axes = fit_block_axes(matrix, 300, 2)
        shards = block_pca._plan_shards_per_block(matrix, axes.blocking)
        assert (
            shards[0] > 2 * shards[1] > 2
            and axes.by_feature.pages > 1
            and axes.by_block.pages > 1
        )
        np.testing.assert_allclose(
            column(project(matrix, axes).rows, "features"),
            expected.scores(dense),
            atol=1e-9,
        )
        centred = dense - dense.mean(axis=0)
        residual_ss = (centred**2).sum(axis=1) - (expected.scores(centred) ** 2).sum(
            axis=1
        )
        np.testing.assert_allclose(
            column(compute_reconstruction_error(matrix, axes), "residual_ss"),
            residual_ss,
        )
        variances_df = compute_leading_variances(matrix, [150, 300]).where(
            "block_width = 150"
        )
        np.testing.assert_allclose(
            column(variances_df, "eigenvalue", "eigenvalue"),
            np.sort(BlockModel(dense, 150, 1).eigenvalues[:, 0]),
        )


@pytest.mark.parametrize("buffer_entries", [50, 10**6])
def test_summary_is_exact_regardless_of_buffer_size(monkeypatch, buffer_entries):
    monkeypatch.setattr(scatter, "BUFFER_ENTRIES", buffer_entries)
    dense = np.vstack(
        [
            sparse_normal(4, 90, 200, 0.02),
            sparse_normal(5, 10, 200, 0.6),
            np.zeros((10, 200)),
        ]
    )
    dense[:, 7] += 1e9
    chunks = (
        SparseEntries(
            np.count_nonzero(chunk, axis=1), np.nonzero(chunk)[1], chunk[chunk != 0]
        )
        for chunk in np.split(dense, 11)
    )
    actual, (eigenvalues, loadings) = scatter.BlockSummary(200, chunks).axes(
        1
    ), principal_components(dense, 1)
    np.testing.assert_allclose(actual.eigenvalues, eigenvalues)
    np.testing.assert_allclose(actual.loadings, loadings, atol=1e-7)


def test_summary_peak_memory_is_close_to_one_scatter_matrix():
    rng, width = np.random.default_rng(0), 4000

    def make_chunk():
        columns = np.arange(4) * 1000 + rng.integers(
            0, [2, 1000, 1000, 1000], (20_000, 4)
        )
        return SparseEntries(np.full(20_000, 4), columns.ravel(), rng.random(80_000))

    tracemalloc.start()
    try:
        assert (
            scatter.BlockSummary(width, (make_chunk() for _ in range(100)))
            .axes(1)
            .n_rows
            == 2_000_000
        )
        assert tracemalloc.get_traced_memory()[1] < 1.3 * 8 * width**2
    finally:
        tracemalloc.stop()


def make_rows_spanning_stripes(width):
    """Generate sparse rows that span a block's stripes and have one dominant principal component."""
    rng = np.random.default_rng(0)
    quarter = width // 4
    columns = np.arange(4) * quarter + rng.integers(
        0, [2, quarter, quarter, quarter], (5000, 4)
    )
    return SparseEntries(np.full(5000, 4), columns.ravel(), rng.random(20_000))


def measure_peak_memory(func):
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_scatter_accumulation_stores_only_lower_triangle():
    width = 4000
    result, peak_bytes = measure_peak_memory(
        lambda: scatter.BlockSummary(
            width, [make_rows_spanning_stripes(width)]
        ).scatter()
    )
    assert result.n_rows == 5000 and peak_bytes < 0.6 * 8 * width**2


def test_computes_axes_from_unordered_stripes_without_copying():
    width = 4000
    summary = scatter.BlockSummary(width, [make_rows_spanning_stripes(width)])
    expected = summary.axes(1)
    stripes = list(block_pca._serialize_stripes(0, summary.scatter()))
    actual, peak_bytes = measure_peak_memory(
        lambda: block_pca._deserialize_scatter(reversed(stripes)).axes(1)
    )
    assert actual.n_rows == 5000 and peak_bytes < 0.1 * 8 * width**2
    np.testing.assert_allclose(actual.means, expected.means)
    np.testing.assert_allclose(actual.loadings, expected.loadings, atol=1e-10)


@pytest.mark.parametrize(
    "start, end", [(0, 128), (128, 256), (5, 20), (120, 135), (100, 300)]
)
def test_scatter_submatrix_within_and_across_stripes(start, end):
    dense = sparse_normal(8, 60, 300)
    full_scatter = scatter.ScatterMatrix(300)
    dense[:, ::7] = 0
    full_scatter.add_dense(dense)
    actual, (eigenvalues, loadings) = full_scatter.narrowed(start, end).axes(
        2
    ), principal_components(dense[:, start:end], 2)
    np.testing.assert_allclose(actual.eigenvalues, eigenvalues)
    np.testing.assert_allclose(actual.loadings, loadings, atol=1e-9)


def test_packed_chunk_size_is_bounded_for_large_batches(spark):
    dense = sparse_normal(7, 3000, 40)
    matrix = make_matrix(spark, dense, partitions=1)
    chunks_df = block_pca._BlockPacker(matrix, Blocking(40, 20)).pieces(
        matrix, np.ones(2, int)
    )
    max_bytes, total_bytes = chunks_df.selectExpr(
        "max(length(numbers))", "sum(length(numbers))"
    ).first()
    assert max_bytes < 2000 and total_bytes == 8 * np.count_nonzero(dense)


def test_zero_variance_blocks_fall_back_to_first_columns(spark):
    dense = np.array([[0, 0, 0, 0.1, 0, 0.7, 5, x, 0] for x in (1, 2, 4)])
    axes = fit_block_axes(make_matrix(spark, dense), 3, 2)
    assert collect_loadings(axes) == [[1, 0, 0], [0, 1, 0]] * 2 + [[0, 1, 0], [1, 0, 0]]
    assert column(axes.table, "total_variance", "feature_index")[:4].tolist() == [0] * 4


def test_identical_rows_have_zero_reconstruction_error(spark):
    matrix = make_matrix(spark, [[0.1, 0, 0.3]] * 3)
    (errors,) = (
        compute_reconstruction_error(matrix, fit_block_axes(matrix, 2))
        .drop("row_index")
        .distinct()
        .collect()
    )
    assert tuple(errors) == (0, 0, None)


def test_sign_tie_is_broken_by_lowest_column_index(spark):
    axes = fit_block_axes(make_matrix(spark, [[1, -1], [2, -2], [5, -5]]), 2)
    np.testing.assert_allclose(collect_loadings(axes), [[0.5**0.5, -(0.5**0.5)]])


def test_dense_pca_is_numerically_stable_with_large_mean(spark):
    dense = 1e7 + sparse_normal(6, 50, 140, 1)
    features = make_features(spark, dense)
    scores = column(
        project_features(features, BlockScatter.of_features(features).axes(2)).rows,
        "features",
    )
    np.testing.assert_allclose(
        scores, dense @ principal_components(dense, 2)[1].T, rtol=1e-6
    )


@pytest.mark.parametrize("n_rows", [0, 1])
def test_rejects_fewer_than_two_rows(spark, n_rows):
    with pytest.raises(PythonException, match="at least two rows"):
        fit_block_axes(make_matrix(spark, np.ones((n_rows, 2))), 2).table.collect()


def test_rejects_incompatible_shapes(spark):
    matrix = make_matrix(spark, EXAMPLE_MATRIX)
    with pytest.raises(ValueError, match="block of 1 columns cannot have 2 axes"):
        fit_block_axes(matrix, 2, 2)
    with pytest.raises(ValueError, match="fitted on 5 columns, not on 2"):
        project(make_matrix(spark, [[1, 2]]), fit_block_axes(matrix, 2))
