"""Tests for row numbering, joins, ranking and sampling by key, including code paths used only for large inputs."""

import numpy as np
import pyarrow as pa
import pytest

from broadloom.cluster import BROADCAST_LIMIT_KEY
from broadloom.operators import sampling
from broadloom.operators.keyed import join_lookup, top_n_per_group
from broadloom.operators.positions import with_positions, with_prefix_sum
from tests.support import column, get_physical_plan


@pytest.mark.parametrize("spread", [1, 10**5, 10**15])
def test_positions_are_contiguous_regardless_of_key_spread(spark, spread):
    keys = (np.random.default_rng(0).permutation(9000)[:3000] - 4500) * spread
    numbered_df, count = with_positions(
        spark.createDataFrame(pa.table({"key": keys})), "key", "position", start=5
    )
    assert count == 3000 and column(numbered_df, "position", "key").tolist() == list(
        range(5, 3005)
    )


def test_positions_on_empty_dataframe(spark):
    numbered_df, count = with_positions(spark.range(0), "id", "position")
    assert (count, numbered_df.collect()) == (0, [])


def test_prefix_sum_resets_per_group(spark):
    df = spark.range(200).selectExpr("id", "id % 2 AS side", "id * 5000 AS key")
    actual_df = with_prefix_sum(
        df, "key", range(10**6), "id", "before", within=["side"]
    )
    assert column(actual_df, "before", "id").tolist() == [
        sum(range(i % 2, i, 2)) for i in range(200)
    ]
    assert "SinglePartition" not in get_physical_plan(actual_df)


def test_large_lookup_uses_shuffle_join_without_hot_or_null_key_skew(spark, setting):
    df = spark.range(6000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN '0' WHEN 1 THEN string(id) END AS label"
    )
    lookup_df = spark.range(0, 6000, 2).selectExpr("string(id) AS label", "id AS found")
    with setting(BROADCAST_LIMIT_KEY, 1000), setting(
        "spark.sql.adaptive.enabled", "false"
    ):
        joined_df = join_lookup(df, lookup_df, "label", "id").selectExpr(
            "*", "spark_partition_id() AS task"
        )
        assert "SortMergeJoin" in get_physical_plan(joined_df)
        actual = joined_df.toArrow().sort_by("id")
    assert actual["found"].to_pylist() == [
        0 if i % 3 == 0 else i if i % 6 == 4 else None for i in range(6000)
    ]
    assert np.bincount(actual["task"]).max() < 0.3 * len(actual)


@pytest.mark.parametrize("threshold", [1000, 2])
def test_top_n_per_group_with_and_without_window_group_limit(spark, setting, threshold):
    with setting("spark.sql.optimizer.windowGroupLimitThreshold", threshold):
        top_df = top_n_per_group(
            spark.range(100).selectExpr("id", "id < 2 AS small"), "small", "id DESC", 3
        )
        assert sorted((row.id, row["rank"]) for row in top_df.collect()) == [
            (0, 2),
            (1, 1),
            (97, 3),
            (98, 2),
            (99, 1),
        ]
        assert ("3, Partial" in get_physical_plan(top_df)) == (threshold == 1000)


@pytest.mark.parametrize("size", [0, 7, 2500, 4000])
def test_sample_has_exact_size_and_ignores_row_order(spark, size):
    df = spark.range(4000)
    sampled = (
        sampling.sample(df, "id", size, 1, "place").toPandas().sort_values("place")
    )
    shuffled = sampling.sample(
        df.repartition(3), "id", size, 1, "place", in_draw_order=True
    )
    shuffled = shuffled.toPandas().sort_values("place")
    assert sampled.place.tolist() == shuffled.place.tolist() == list(range(size))
    assert sampled.id.tolist() == sorted(set(shuffled.id)) and (
        size == 0 or not shuffled.id.is_monotonic_increasing
    )


def test_samples_are_uniform_and_depend_on_the_seed(spark):
    first, second = (
        column(sampling.sample_axis(spark, 10**5, 1000, seed), "col_index", "new_col")
        for seed in (1, 2)
    )
    assert len(np.intersect1d(first, second)) < 30
    assert np.abs(np.bincount(first // 10**4) - 100).max() < 40


@pytest.mark.parametrize("size", [11, 5000])
def test_rejects_sample_larger_than_axis(spark, size):
    with pytest.raises(ValueError, match="there are fewer"):
        sampling.sample_axis(spark, 10, size, 1)


def test_smaller_sample_is_prefix_of_larger_sample(spark):
    sample_dfs = (
        sampling.sample(spark.range(5000), "id", size, 1, "turn", in_draw_order=True)
        for size in (1024, 1025, 4000)
    )
    small, medium, large = (
        [row.id for row in df.orderBy("turn").collect()] for df in sample_dfs
    )
    assert small == medium[:1024] and medium == large[:1025]
