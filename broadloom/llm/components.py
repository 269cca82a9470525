"""Local and distributed connected components."""

import numpy as np
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, greatest, least

from broadloom.cluster import stage_as_parquet


def union_edges(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge edges into the union-find array ``roots``, which maps each node to the smallest node in its component."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, high, low, low, high) AS (node, other)")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``component`` (the smallest reachable node), omitting that smallest node itself.

    ``edges`` has two columns of node ids. Large-star and small-star steps (Kiveris et al., 2014) alternate
    until only stars remain, which takes a logarithmic number of steps in practice. Adjacency lists are never
    collected: each step is a partial aggregation and a join whose skewed partitions Spark can split.
    """
    src, dst = edges.columns
    graph = edges.select(greatest(src, dst).alias("high"), least(src, dst).alias("low"))
    graph = stage_as_parquet(graph.where("high > low").distinct())
    while True:
        nodes = (
            _symmetrize_edges(graph)
            .groupBy("node")
            .agg(F.min(least("node", "other")).alias("least"), count("*"))
        )
        observation = Observation()
        unconverged_count = expr("count_if(least < node AND degree > 1) AS unsettled")
        nodes = stage_as_parquet(
            nodes.toDF("node", "least", "degree").observe(
                observation, unconverged_count
            )
        )
        if not observation.get.get("unsettled"):
            return graph.toDF("node", "component")

        min_neighbours = nodes.selectExpr("node AS low", "least").hint("merge")
        rewired = stage_as_parquet(
            graph.join(min_neighbours, "low").selectExpr("high", "least AS low")
        )
        min_neighbours = stage_as_parquet(
            rewired.groupBy("high").agg(F.min("low").alias("least"))
        )
        rewired = rewired.join(min_neighbours.hint("merge"), "high")
        graph = stage_as_parquet(
            rewired.selectExpr(
                "if(low = least, high, low) AS high", "least AS low"
            ).distinct()
        )
