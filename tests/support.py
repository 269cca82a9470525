"""Test helpers for building small inputs and comparing results."""

from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from broadloom import Features, Matrix


def make_matrix(spark: SparkSession, dense, partitions: int = 2, keys=None) -> Matrix:
    dense = np.asarray(dense, float)
    table = pa.table(
        {
            "row_index": pa.array(
                range(len(dense)) if keys is None else keys, pa.int64()
            ),
            "indices": pa.array(
                [np.flatnonzero(row).astype(np.int32) for row in dense],
                pa.list_(pa.int32()),
            ),
            "vals": pa.array([row[row != 0] for row in dense], pa.list_(pa.float64())),
        }
    )
    return Matrix(
        spark.createDataFrame(table).repartition(partitions, "row_index"),
        dense.shape[1],
    )


def make_features(spark: SparkSession, dense, origin=None) -> Features:
    dense = np.asarray(dense, float)
    table = pa.table(
        {
            "row_index": np.arange(len(dense)),
            "features": pa.array(list(dense), pa.list_(pa.float64())),
        }
    )
    return Features(spark.createDataFrame(table), dense.shape[1], origin)


def sparse_normal(
    seed: int, rows: int, columns: int, density: float = 0.3
) -> np.ndarray:
    rng = np.random.default_rng(seed)
    return (
        rng.normal(1, 2, (rows, columns)) * (rng.random((rows, columns)) < density)
        + 0.0
    )


def column(rows: DataFrame, name: str, order_by: str = "row_index") -> np.ndarray:
    """Collect one column as a NumPy array, sorted by ``order_by``."""
    return np.array(rows.toArrow().sort_by(order_by)[name].to_pylist())


def collect_dense(matrix: Matrix, order_by: str = "row_index") -> np.ndarray:
    rows = matrix.rows.toArrow().sort_by(order_by).to_pylist()
    dense = np.zeros((len(rows), matrix.width))
    for dense_row, row in zip(dense, rows):
        assert row["indices"] == sorted(set(row["indices"])) and all(row["vals"])
        dense_row[row["indices"]] = row["vals"]
    return dense


def get_physical_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


def assert_rows_equal(
    actual_df: DataFrame,
    expected: pd.DataFrame | pa.Table,
    keys: list[str],
    tolerance: float = 1e-9,
) -> None:
    """Assert that columns and rows match, with floats within ``tolerance``. NaN in a pandas frame is treated as null."""
    actual = actual_df.toArrow()
    if isinstance(expected, pd.DataFrame):
        expected = pa.Table.from_pandas(expected, preserve_index=False)
    assert sorted(actual.column_names) == sorted(expected.column_names)
    assert len(actual) == len(expected) > 0
    sort_keys = [(key, "ascending") for key in keys]
    actual = actual.sort_by(sort_keys)
    expected = expected.sort_by(sort_keys)
    for name in actual.column_names:
        left, right = actual[name], expected[name]
        if pa.types.is_list(left.type):
            assert (
                pc.list_value_length(left).to_pylist()
                == pc.list_value_length(right).to_pylist()
            ), name
            left = pc.list_flatten(left)
            right = pc.list_flatten(right)
        assert left.is_null().equals(right.is_null()), name
        if pa.types.is_floating(left.type):
            np.testing.assert_allclose(
                left.to_numpy(), right.to_numpy(), rtol=0, atol=tolerance, err_msg=name
            )
        else:
            assert left.equals(right.cast(left.type)), name


def run_sql(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(str(path)).create_view(path.stem)
        return conn.sql(query).to_arrow_table()
