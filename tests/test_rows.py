"""Test raw row validation and the expressions that read matrix rows."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from broadloom import RawMatrix
from broadloom.functions import sparse
from broadloom.kernels.entries import SparseEntries
from broadloom.operators import layout
from tests.brute_force import to_dense_row
from tests.small_study import NAN, EDGE_CASE_LISTS
from tests.support import column, collect_dense

WIDTH = 4
SCHEMA = "row_index bigint, indices array<int>, vals array<float>"

numbers = st.sampled_from(
    [0.0, -0.0, 1.5, -2.0, 0.25, NAN, float("inf"), float("-inf")]
)
sparse_rows = st.dictionaries(st.integers(0, WIDTH - 1), numbers).map(
    lambda row: (sorted(row), list(row.values()))
)
dense_rows = st.tuples(st.none(), st.lists(numbers, min_size=WIDTH, max_size=WIDTH))
any_rows = st.tuples(
    st.none() | st.lists(st.none() | st.integers(-1, WIDTH), max_size=3),
    st.none() | st.lists(st.none() | numbers, max_size=WIDTH),
)


def make_raw_matrix(spark, raw_rows, width=WIDTH):
    return RawMatrix(
        spark.createDataFrame(
            [(i, *row) for i, row in enumerate(raw_rows)], SCHEMA
        ).coalesce(1),
        width,
    )


def test_invalid_rows_get_first_matching_reject_reason(spark):
    raw = make_raw_matrix(spark, EDGE_CASE_LISTS, 5000)
    expected = (
        ["null"] * 4
        + ["length"] * 2
        + ["range"] * 2
        + ["order"] * 2
        + ["non_finite"] * 2
    )
    assert column(raw.rejects(), "reason").tolist() == expected
    assert column(raw.rejects(finite=False), "reason").tolist() == expected[:10]
    assert column(raw.clean().rows, "row_index").tolist() == [12, 13, 14]
    with pytest.raises(Exception, match="malformed matrix row: null"):
        raw.required_well_formed().rows.collect()


@settings(max_examples=3, deadline=None, database=None, derandomize=True)
@given(st.lists(sparse_rows | dense_rows | any_rows, min_size=60, max_size=60))
def test_all_matrix_views_return_same_values(spark, raw_rows):
    rows = {
        i: row
        for i, raw_row in enumerate(raw_rows)
        if (row := to_dense_row(*raw_row, WIDTH)) is not None
    }
    expected = np.array(list(rows.values()))
    matrix = make_raw_matrix(spark, raw_rows).well_formed()
    np.testing.assert_array_equal(collect_dense(matrix.compact()), expected)
    np.testing.assert_array_equal(
        collect_dense(layout.slice_columns(matrix, 1, 9).compact()), expected[:, 1:]
    )
    for view in (sparse.to_dense_array(WIDTH), sparse.select_values(range(WIDTH))):
        actual = column(matrix.rows.withColumn("view", view), "view")
        np.testing.assert_array_equal(actual, expected)
        assert not np.signbit(actual[actual == 0]).any()
    coordinates = sorted(
        (row.row_index, row.col_index) for row in matrix.entries().collect()
    )
    assert coordinates == [
        (row_index, col_index)
        for row_index, row in rows.items()
        for col_index in np.flatnonzero(row)
    ]


@settings(database=None)
@given(st.lists(sparse_rows | dense_rows), st.integers(0, 2))
def test_sparse_entries_decodes_dense_and_sparse_rows(raw_rows, offset):
    indices = [row[0] for row in raw_rows]
    vals = [row[1] for row in raw_rows]
    batch = pa.record_batch(
        {
            "indices": pa.array(indices, pa.list_(pa.int32())),
            "vals": pa.array(vals, pa.list_(pa.float32())),
        }
    )
    expected = np.array(
        [to_dense_row(*row, WIDTH) for row in raw_rows[offset:]]
    ).reshape(-1, WIDTH)
    np.testing.assert_array_equal(
        SparseEntries.of(batch[offset:]).dense(WIDTH), expected
    )
