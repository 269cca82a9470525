"""Tests for nearest neighbour search and clustering, including duplicate-heavy and very small inputs."""

from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from broadloom.cluster import TASK_BYTES_KEY
from broadloom.kernels.batches import matrix_to_list_array
from broadloom.operators import neighbours
from broadloom.operators.clustering import cluster
from tests.support import column, make_features, sparse_normal


def populations(seed: int, rows: int, size: int) -> np.ndarray:
    centres = np.random.default_rng(0).normal(0, 4, (200, size))
    rng = np.random.default_rng(seed)
    return 1e6 + rng.choice(centres, rows) + rng.normal(size=(rows, size))


def validate_and_measure_recall(spark, queries, points, count) -> float:
    actual = neighbours.find_nearest_neighbours(
        make_features(spark, queries), make_features(spark, points), count
    )
    actual = actual.toPandas().sort_values(["row_index", "distance", "neighbour"])
    count = min(count, len(points))
    distances = np.array([np.linalg.norm(points - query, axis=1) for query in queries])
    assert actual["rank"].tolist() == list(range(1, count + 1)) * len(queries)
    assert not actual.duplicated(["row_index", "neighbour"]).any()
    np.testing.assert_allclose(
        actual.distance, distances[actual.row_index, actual.neighbour], atol=1e-9
    )
    return (
        actual.distance <= np.sort(distances)[actual.row_index, count - 1] + 1e-9
    ).mean()


@pytest.mark.parametrize(
    "size, make", [(8, populations), (58, populations), (58, sparse_normal)]
)
def test_recall_generalises_beyond_calibration_queries(spark, size, make):
    assert (
        validate_and_measure_recall(spark, make(1, 1500, size), make(2, 3000, size), 15)
        >= 0.95
    )


def test_comparisons_scale_sublinearly_with_candidates(spark):
    def estimate_comparisons(rows: int) -> float:
        index = neighbours.InvertedFile.of(
            make_features(spark, populations(3, rows, 58)).rows, 58
        )
        probes = index.probes_for(
            make_features(spark, populations(4, 200, 58)).rows, 5, 0.97
        )
        return probes * np.average(index.sizes, weights=index.sizes)

    assert estimate_comparisons(32_000) < 8 * estimate_comparisons(2000)


@pytest.mark.parametrize("n_points", [900, 4])
def test_search_with_duplicate_rows_and_split_inverted_lists(
    spark, monkeypatch, n_points
):
    for name, value in {"TASK_CANDIDATES": 6, "TASK_QUERIES": 8}.items():
        monkeypatch.setattr(neighbours, name, value)
    points = sparse_normal(4, n_points, 3, 0.9)
    queries = sparse_normal(5, 90, 3, 0.9)
    points[::3] = queries[::3] = 0
    assert validate_and_measure_recall(spark, queries, points, 10) >= 0.97


@pytest.mark.parametrize("probes, count", [(200, 15), (1, 200)])
def test_routed_batch_size_is_bounded_when_probing_many_lists(probes, count):
    queries = sparse_normal(7, 1000, 58)
    centres = sparse_normal(8, 256, 58)
    input_batch = pa.record_batch(
        {
            "row_index": np.arange(len(queries)),
            "features": matrix_to_list_array(queries),
        }
    )
    stub_df = SimpleNamespace(mapInArrow=lambda func, schema: list(func([input_batch])))
    routed_batches = neighbours._route_to_centres(
        stub_df, centres, np.ones(len(centres)), probes, count
    )
    nearest_centres = [
        np.linalg.norm(centres - query, axis=1).argsort()[:200] for query in queries
    ]
    actual = pa.Table.from_batches(routed_batches)
    np.testing.assert_array_equal(
        actual["row_index"], np.repeat(np.arange(len(queries)), 200)
    )
    np.testing.assert_array_equal(actual["centre"], np.concatenate(nearest_centres))
    assert max(batch.nbytes for batch in routed_batches) < 10 << 20


def test_clusters_do_not_depend_on_partitions_or_row_order(spark, setting):
    features = make_features(spark, sparse_normal(6, 400, 4, 0.9))
    assignments = []
    for partitions, task_bytes in ((1, 1), (3, 1), (8, 1 << 30)):
        df = features.rows.repartition(partitions).sortWithinPartitions(
            "features", ascending=partitions == 3
        )
        with setting(TASK_BYTES_KEY, task_bytes):
            assignments.append(
                column(
                    cluster(features.with_rows(df), 4, seed=7).members, "cluster"
                ).tolist()
            )
    assert assignments[0] == assignments[1] == assignments[2]


@pytest.mark.parametrize("distinct", [1, 3, 5])
def test_all_clusters_are_used_unless_there_are_fewer_distinct_rows(spark, distinct):
    points = np.full((300, 2), 0.1)
    points[1:distinct, 0] = 100.0 ** np.arange(-1, distinct - 2)
    assignments_df = cluster(make_features(spark, points), 5).members
    assert column(assignments_df, "cluster").tolist() == list(range(distinct)) + [0] * (
        300 - distinct
    )
    np.testing.assert_allclose(
        column(assignments_df, "squared_distance"), 0, atol=1e-20
    )
