"""Approximate nearest neighbour search in feature space, using an inverted file (IVF) index.

Each candidate is assigned to the inverted list of its nearest coarse centre. Each query runs an exact search over
the lists of its nearest centres. The number of probes is tuned to reach the target recall against a brute-force
search on a sample of queries. Skewed lists are salted on both the query and candidate sides to split them over tasks.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, xxhash64

from broadloom.cluster import materialized, get_parallelism, run_concurrently
from broadloom.kernels.batches import slice_by_output_size, stacked
from broadloom.matrix import Features
from broadloom.operators.keyed import top_n_per_group

# Rows sampled per centre, and the cap on total sampled values, which also bounds the data sent to tasks.
SAMPLE_PER_CENTRE, SAMPLE_NUMBERS = 16, 1 << 23
KMEANS_STEPS = 6
# Number of queries searched by brute force to estimate recall.
TRIAL_QUERIES = 512
# Maximum number of candidates and queries compared in one call.
TASK_CANDIDATES, TASK_QUERIES = 1 << 15, 1 << 13

ROUTED_SCHEMA = "row_index bigint, features array<double>, centre int"
NEIGHBOURS_SCHEMA = "row_index bigint, neighbour bigint, distance double, centre int"


def _relative_distances(points: np.ndarray, references: np.ndarray) -> np.ndarray:
    """Return squared distances to ``references`` up to a per-point constant, which preserves their ranking."""
    references, points = references - references[0], points - references[0]
    return (references**2).sum(axis=1) - 2 * points @ references.T


def _sample_by_hash(rows: DataFrame, count: int) -> pa.Table:
    return rows.orderBy(xxhash64("row_index")).limit(count).toArrow()


def _fit_centres(candidates_df: DataFrame, size: int) -> np.ndarray:
    n_centres = max(
        min(
            2 * math.isqrt(candidates_df.count()),
            SAMPLE_NUMBERS // (SAMPLE_PER_CENTRE * size),
        ),
        1,
    )
    if not len(sample := _sample_by_hash(candidates_df, n_centres * SAMPLE_PER_CENTRE)):
        return np.zeros((1, size))
    points = stacked(sample["features"])
    centres = points[:n_centres]
    for _ in range(KMEANS_STEPS):
        chunks = np.array_split(points, 1 + len(points) * n_centres // 2**22)
        assignments = np.concatenate(
            [_relative_distances(chunk, centres).argmin(axis=1) for chunk in chunks]
        )
        _, assignments, cluster_sizes = np.unique(
            assignments, return_inverse=True, return_counts=True
        )
        centres = (
            np.column_stack([np.bincount(assignments, feature) for feature in points.T])
            / cluster_sizes[:, None]
        )
    return centres


def _route_to_centres(
    rows: DataFrame, centres: np.ndarray, sizes: np.ndarray, n_probes: int, count: int
) -> DataFrame:
    """Replicate each row to its ``n_probes`` nearest centres, adding more until their lists hold ``count`` rows."""

    def route(batches: Iterator[pa.RecordBatch]):
        for batch in slice_by_output_size(batches, len(centres)):
            distances = _relative_distances(stacked(batch["features"]), centres)
            order = (
                distances.argsort(axis=1, kind="stable")
                if count
                else distances.argmin(axis=1)[:, None]
            )
            preceding_counts = np.cumsum(sizes[order], axis=1) - sizes[order]
            row_indices, rank = np.nonzero(
                (np.arange(order.shape[1]) < n_probes) | (preceding_counts < count)
            )
            assignments = pa.record_batch(
                {
                    "who": row_indices,
                    "centre": order[row_indices, rank].astype(np.int32),
                }
            )
            for chunk in slice_by_output_size([assignments], centres.shape[1]):
                yield batch.take(chunk["who"]).append_column("centre", chunk["centre"])

    return rows.mapInArrow(route, ROUTED_SCHEMA)


def _search_candidates(count: int, queries: pa.Table, candidates: pa.Table) -> pa.Table:
    """Find each query's ``count`` nearest candidates by exact search."""
    if not len(queries) or not len(candidates):
        return pa.table({})
    candidates = candidates.sort_by("row_index")
    results = []
    candidate_vectors = stacked(candidates["features"])
    k = min(count, len(candidates))
    for batch in slice_by_output_size(
        queries.to_batches(), len(candidate_vectors) + k * candidate_vectors.shape[1]
    ):
        query_vectors = stacked(batch["features"])
        nearest = np.argpartition(
            _relative_distances(query_vectors, candidate_vectors), k - 1, axis=1
        )[:, :k]
        columns = {
            "row_index": np.repeat(batch["row_index"].to_numpy(), k),
            "neighbour": candidates["row_index"].take(nearest.ravel()),
            "distance": np.linalg.norm(
                candidate_vectors[nearest] - query_vectors[:, None], axis=2
            ).ravel(),
            "centre": candidates["centre"].take(nearest.ravel()),
        }
        results.append(pa.table(columns))
    return pa.concat_tables(results)


def _rank_neighbours(neighbours_df: DataFrame, count: int) -> DataFrame:
    return top_n_per_group(neighbours_df, "row_index", "distance, neighbour", count)


class InvertedFile(NamedTuple):
    """IVF index: the ``centres``, the candidates with their assigned ``centre``, and the inverted list ``sizes``."""

    centres: np.ndarray
    listed: DataFrame
    sizes: np.ndarray

    @staticmethod
    def of(candidates_df: DataFrame, size: int) -> "InvertedFile":
        centres = _fit_centres(candidates_df, size)
        assigned_df = materialized(
            _route_to_centres(candidates_df, centres, np.ones(len(centres)), 1, 0)
        )
        counts = assigned_df.groupBy("centre").count().toArrow()
        sizes = np.zeros(len(centres), int)
        sizes[counts["centre"].to_numpy()] = counts["count"].to_numpy()
        return InvertedFile(centres, assigned_df, sizes)

    def probes_for(self, queries_df: DataFrame, count: int, recall: float) -> int:
        """Estimate the number of probes per query needed to reach ``recall``, using a sample of the queries."""
        sample = _sample_by_hash(queries_df, TRIAL_QUERIES).sort_by("row_index")

        def search_brute_force(batches: Iterator[pa.RecordBatch]):
            for batch in batches:
                yield from _search_candidates(
                    count, sample, pa.table(batch)
                ).to_batches()

        if not len(
            ground_truth := _rank_neighbours(
                self.listed.mapInArrow(search_brute_force, NEIGHBOURS_SCHEMA), count
            ).toArrow()
        ):
            return 1
        order = _relative_distances(stacked(sample["features"]), self.centres).argsort(
            axis=1, kind="stable"
        )
        query_indices = np.searchsorted(
            sample["row_index"].to_numpy(), ground_truth["row_index"].to_numpy()
        )
        return 1 + int(
            np.quantile(
                order.argsort(axis=1)[query_indices, ground_truth["centre"].to_numpy()],
                recall,
                method="higher",
            )
        )

    def search(self, queries_df: DataFrame, count: int, n_probes: int) -> DataFrame:
        routed_df = _route_to_centres(
            queries_df, self.centres, self.sizes, n_probes, count
        )
        candidate_parts = -(-self.sizes // TASK_CANDIDATES)
        salt_counts = (
            routed_df.groupBy("centre")
            .agg(expr(f"ceil(count(1) / {TASK_QUERIES}) AS query_parts"))
            .toArrow()
        )
        salt_counts = salt_counts.append_column(
            "candidate_parts", [candidate_parts[salt_counts["centre"].to_numpy()]]
        )
        n_groups = int(
            salt_counts["query_parts"].to_numpy()
            @ salt_counts["candidate_parts"].to_numpy()
        )
        spark = queries_df.sparkSession
        keys = ("centre", "query_part", "candidate_part")
        salt_counts = broadcast(
            spark.createDataFrame(salt_counts).where("candidate_parts > 0")
        )

        def salt_and_group(rows: DataFrame, side: str, other_side: str):
            salted_df = rows.join(salt_counts, "centre").selectExpr(
                *rows.columns,
                f"pmod(hash(row_index), {side}_parts) AS {side}_part",
                f"explode(sequence(0, {other_side}_parts - 1)) AS {other_side}_part",
            )
            return salted_df.repartition(
                max(get_parallelism(spark), n_groups // 64), *keys
            ).groupBy(*keys)

        cogrouped = salt_and_group(routed_df, "query", "candidate").cogroup(
            salt_and_group(self.listed, "candidate", "query")
        )
        neighbours_df = cogrouped.applyInArrow(
            lambda queries, candidates: _search_candidates(count, queries, candidates),
            NEIGHBOURS_SCHEMA,
        )
        return _rank_neighbours(neighbours_df.drop("centre"), count)


def find_nearest_neighbours(
    queries: Features, candidates: Features, count: int, recall: float = 0.97
) -> DataFrame:
    """Find ``count`` approximate nearest neighbours for each query.

    Returns the query's ``row_index``, ``neighbour``, exact Euclidean ``distance`` and ``rank``. ``recall`` is the
    approximate fraction of results that are among the true ``count`` nearest. Ties are broken by the lower
    ``row_index``, so among identical candidates only the ``count`` with the lowest indices are searched.
    """
    if queries.size != candidates.size:
        raise ValueError(
            f"cannot compare {queries.size} features with {candidates.size}"
        )
    queries_df = queries.keeping("row_index").rows
    candidates_df = candidates.keeping("row_index").rows
    eligible_df = top_n_per_group(
        candidates_df, "xxhash64(features), features", "row_index", count
    ).drop("rank")
    queries_df, candidates_df = run_concurrently(
        queries_df.sparkSession,
        partial(materialized, queries_df),
        partial(materialized, eligible_df),
    )
    index = InvertedFile.of(candidates_df, candidates.size)
    return index.search(queries_df, count, index.probes_for(queries_df, count, recall))
