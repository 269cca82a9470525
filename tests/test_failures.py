"""Fault tolerance tests that simulate executor loss: mid-task failures and lost cached partitions."""

import numpy as np
from pyspark import TaskContext

from broadloom.cluster import TASK_BYTES_KEY
from broadloom.operators.axes import project
from broadloom.operators.block_pca import fit_block_axes
from broadloom.operators.moments import Moments, join_features_and_targets
from broadloom.operators.passes import passes_over
from broadloom.operators.prediction import predict_vectors
from broadloom.operators.regression import fit_linear
from broadloom.sources.stored import store_features
from broadloom.sources.tables import Output
from tests.brute_force import BlockModel, least_squares, predicted
from tests.support import column, make_matrix, sparse_normal


def test_task_retries_after_emitting_rows_do_not_change_results(
    spark, setting, monkeypatch, tmp_path
):
    dataframe_cls = type(spark.range(0))
    original_map_in_arrow = dataframe_cls.mapInArrow

    def flaky_map_in_arrow(df, kernel, schema):
        def run_and_fail_once(batches):
            yield from kernel(batches)
            context = TaskContext.get()
            if context.partitionId() == context.attemptNumber() == 0:
                (tmp_path / f"died-{context.stageId()}").touch()
                raise ConnectionError("executor lost")

        return original_map_in_arrow(df, run_and_fail_once, schema)

    monkeypatch.setattr(dataframe_cls, "mapInArrow", flaky_map_in_arrow)
    x = sparse_normal(1, 80, 12)
    y = sparse_normal(2, 80, 3)
    with setting(TASK_BYTES_KEY, 1):
        features = project(
            make_matrix(spark, x), fit_block_axes(make_matrix(spark, x), 4)
        )
    models = fit_linear(
        Moments.of(join_features_and_targets(features, make_matrix(spark, y)))
    )
    stored = store_features(
        Output(spark, str(tmp_path)), "predictions", predict_vectors(features, models)
    )
    scores = BlockModel(x, 4, 1).scores(x)
    np.testing.assert_allclose(
        column(stored.rows, "features"),
        predicted(scores, least_squares(scores, y)),
        atol=1e-9,
    )
    assert len(list(tmp_path.glob("died-*"))) == 3


def test_passes_recompute_lost_partitions(spark):
    dense = sparse_normal(3, 40, 5)
    with passes_over(make_matrix(spark, dense)) as passes:
        for _ in range(2):
            actual = passes.total(
                lambda entries: entries.column_sums(entries.values, 5), 5
            )
            np.testing.assert_allclose(actual, dense.sum(axis=0))
            for cached_rdd in list(
                spark.sparkContext._jsc.getPersistentRDDs().values()
            ):
                cached_rdd.unpersist(True)
