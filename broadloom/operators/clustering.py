"""k-means clustering of feature vectors, with a convergence check."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, desc, expr, lit, xxhash64

from broadloom.cluster import materialized, on_all_cores
from broadloom.functions import vectors
from broadloom.kernels.batches import (
    build_labelled_batch,
    matrix_to_list_array,
    slice_by_output_size,
    stacked,
)
from broadloom.kernels.eigen import ConvergenceError
from broadloom.matrix import Features

ASSIGNED_SCHEMA = (
    "row_index bigint, features array<double>, cluster int, squared_distance double"
)


class Clustering(NamedTuple):
    """``members`` has each row's ``cluster``, ``cluster_rows`` and ``squared_distance`` to that cluster's mean."""

    members: DataFrame
    means: DataFrame


class _ClusterAssignment(NamedTuple):
    """Result of assigning each row to its nearest centre. Non-empty clusters are ordered by lowest ``row_index``."""

    centres: np.ndarray
    used: np.ndarray
    sizes: np.ndarray
    means: np.ndarray
    cost_at_centres: float

    @property
    def cost_at_means(self) -> float:
        return self.cost_at_centres - self.sizes @ (
            (self.means - self.centres[self.used]) ** 2
        ).sum(axis=1)


def _assign_clusters(
    df: DataFrame, centres: np.ndarray, reference_points: np.ndarray
) -> DataFrame:
    """Assign each row to its nearest centre and compute its squared distance to that cluster's reference point."""

    def assign(batches):
        for batch in slice_by_output_size(batches, centres.size):
            points = stacked(batch["features"])
            nearest = (
                ((points[:, None] - centres) ** 2)
                .sum(axis=2)
                .argmin(axis=1)
                .astype(np.int32)
            )
            distances = ((points - reference_points[nearest]) ** 2).sum(axis=1)
            yield build_labelled_batch(
                batch,
                ["row_index", "features"],
                cluster=nearest,
                squared_distance=distances,
            )

    return df.mapInArrow(assign, ASSIGNED_SCHEMA)


def _summarise_clusters(df: DataFrame, centres: np.ndarray) -> _ClusterAssignment:
    mean_sql = ", ".join(f"avg(features[{i}])" for i in range(centres.shape[1]))
    aggs = [
        "min(row_index) AS first",
        "count(1) AS n",
        f"array({mean_sql}) AS mean",
        "sum(squared_distance) AS cost",
    ]
    stats = (
        _assign_clusters(df, centres, centres)
        .groupBy("cluster")
        .agg(*map(expr, aggs))
        .toArrow()
        .sort_by("first")
    )
    cluster_ids, sizes, costs = (
        stats[name].to_numpy() for name in ("cluster", "n", "cost")
    )
    return _ClusterAssignment(
        centres, cluster_ids, sizes, stacked(stats["mean"]), costs.sum()
    )


def _init_centres(df: DataFrame, count: int, seed: int) -> np.ndarray:
    """Choose initial centres with k-means++ (Arthur and Vassilvitskii, 2007), weighting rows by squared distance.

    Weighted sampling uses exponential variates derived from row key hashes, so it is independent of partitioning.
    """
    first_row = df.orderBy(xxhash64(lit(seed), "row_index")).first()
    if first_row is None:
        raise ValueError("there are no rows to group")
    centres = np.array([first_row["features"]])
    while len(centres) < count:
        uniform_expr = f"(shiftrightunsigned(xxhash64({seed}, {len(centres)}, row_index), 12) + 0.5D) / {2**52}D"
        candidates_df = _assign_clusters(df, centres, centres).where(
            "squared_distance > 0"
        )
        if (
            sampled_row := candidates_df.orderBy(
                expr(f"-ln({uniform_expr}) / squared_distance"), "row_index"
            ).first()
        ) is None:
            break
        centres = np.vstack([centres, sampled_row["features"]])
    return centres


def _run_kmeans(
    df: DataFrame, centres: np.ndarray, count: int, tolerance: float, max_steps: int
) -> _ClusterAssignment:
    """Iterate until the relative cost reduction is within ``tolerance``. Reseed empty clusters at the farthest row."""
    current = _summarise_clusters(df, centres)
    for _ in range(max_steps):
        if len(current.used) < count:
            farthest_df = _assign_clusters(df, current.means, current.means).orderBy(
                desc("squared_distance"), "row_index"
            )
            reseeded = _summarise_clusters(
                df, np.vstack([current.means, farthest_df.first()["features"]])
            )
            if len(reseeded.used) > len(current.used):
                current = reseeded
                continue
        updated = _summarise_clusters(df, current.means)
        rounding_margin = 1e-20 * current.sizes @ (current.means**2).sum(axis=1)
        if (
            updated.cost_at_centres + rounding_margin
            >= (1 - tolerance) * current.cost_at_means
        ):
            return current
        current = updated
    raise ConvergenceError(f"the clusters did not settle in {max_steps} further steps")


def cluster(
    features: Features,
    count: int,
    seed: int = 0,
    tolerance: float = 0.005,
    max_steps: int = 100,
) -> Clustering:
    """Group the rows into ``count`` clusters, numbered by their lowest ``row_index``.

    Initial centres are refined until no cluster is empty (unless there are fewer than ``count`` distinct rows) and
    reassigning every row to its nearest mean would reduce the sum of squared distances by at most the fraction
    ``tolerance``. The result depends on the rows and the seed, not on the storage layout or Spark cluster size.
    """
    spark = features.rows.sparkSession
    df = materialized(on_all_cores(features.keeping("row_index").rows))
    result = _run_kmeans(
        df, _init_centres(df, count, seed), count, tolerance, max_steps
    )

    reference_points = result.centres.copy()
    reference_points[result.used] = result.means
    cluster_id = (
        array_position(vectors.int_array_literal(result.used), col("cluster")) - 1
    ).cast("int")
    assigned_df = _assign_clusters(df, result.centres, reference_points).withColumn(
        "cluster", cluster_id
    )
    size_expr = (
        f"bigint(array({', '.join(map(str, result.sizes))})[cluster]) AS cluster_rows"
    )
    means = {
        "cluster": np.arange(len(result.used), dtype=np.int32),
        "cluster_rows": result.sizes,
        "mean": matrix_to_list_array(result.means),
    }
    members_df = assigned_df.selectExpr(
        "row_index", "cluster", size_expr, "squared_distance"
    )
    return Clustering(members_df, spark.createDataFrame(pa.table(means)))
