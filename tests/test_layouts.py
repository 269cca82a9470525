"""Tests that layout conversions are lossless and malformed layouts are rejected."""

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import expr

from broadloom import Blocking
from broadloom.cluster import BROADCAST_LIMIT_KEY, materialized
from broadloom.operators import csc, layout, statistics
from tests.support import (
    column,
    collect_dense,
    make_features,
    make_matrix,
    sparse_normal,
)


def test_column_pointers_repeat_after_empty_column(spark):
    pointers_df = csc.compute_column_pointers(
        make_matrix(spark, [[1, 0, 2], [0, 0, 3]])
    )
    assert column(pointers_df, "col_ptr", "col_index").tolist() == [0, 1, 1, 3]


@pytest.mark.parametrize(
    "dense, expected",
    [
        (np.zeros((0, 1)), (0, 0, None, None, None, None)),
        ([[2]], (0, 1, 2, None, 2, 2)),
        ([[2], [0]], (0, 1, 1, 2, 0, 2)),
    ],
)
def test_column_profile_with_zero_to_two_rows(spark, dense, expected):
    assert [
        tuple(row)
        for row in statistics.profile_columns(make_matrix(spark, dense)).collect()
    ] == [expected]


def test_column_segments_span_row_ranges(spark):
    dense = sparse_normal(1, 60, 5, 0.6)
    keys = np.arange(60) ** 6
    dense[:, 2], dense[:, 3], dense[30] = 0, 1, 0
    actual = (
        csc.build_column_segments(make_matrix(spark, dense, keys=keys), 7)
        .orderBy("col_index", "segment")
        .collect()
    )
    expected = [
        (col_index, offset // 7, len(rows), keys[rows].tolist(), values[rows].tolist())
        for col_index, values in enumerate(dense.T)
        for offset in range(0, max(np.count_nonzero(values), 1), 7)
        for rows in [np.flatnonzero(values)[offset : offset + 7]]
    ]
    assert [tuple(row) for row in actual] == expected


@pytest.fixture(scope="module")
def tiled(spark):
    dense = sparse_normal(2, 11, 7, 0.8)
    dense[8:], dense[2, 1] = 0, np.nan
    matrix = make_matrix(spark, dense, keys=np.arange(11) * 700)
    renumbered, _ = layout.renumber_rows(
        matrix.with_rows(
            matrix.rows.selectExpr("*", "nullif(string(row_index), '700') AS cell_id")
        )
    )
    bands_df = csc.pack_labels(
        renumbered.rows,
        "new_row",
        4,
        "band",
        source_rows="row_index",
        cell_ids="cell_id",
    )
    return (
        dense,
        materialized(csc.encode_tiles(renumbered, 4, 3)),
        materialized(bands_df),
    )


def test_tile_encoding_round_trips(tiled):
    dense, tiles_df, bands_df = tiled
    decoded = csc.decode_tiles(tiles_df, bands_df, Blocking(7, 3))
    np.testing.assert_array_equal(collect_dense(decoded), dense)
    assert column(decoded.rows, "cell_id")[:3].tolist() == ["0", None, "1400"]
    assert tuple(tiles_df.where("band = 2 AND block_id = 2").first()) == (
        2,
        2,
        3,
        1,
        5600,
        7000,
        [0, 0],
        [],
        [],
    )


# Each case deliberately corrupts one tile: (column, replacement SQL expression, expected error message).
@pytest.mark.parametrize(
    "part, damaged, complaint",
    [
        ("col_ptrs", "reverse(col_ptrs)", "pointers"),
        ("row_indices", "transform(row_indices, r -> r + 1)", "row numbers"),
        ("row_indices", "transform(row_indices, r -> 0L)", "row numbers"),
        ("num_cols", "num_cols + 1", "shape"),
        ("values", "NULL", "nulls"),
        ("block_id", "1", "one tile for each block"),
    ],
)
def test_rejects_corrupt_tile(tiled, part, damaged, complaint):
    _, tiles_df, bands_df = tiled
    tiles_df = tiles_df.withColumn(
        part, expr(f"if(band = 0 AND block_id = 0, {damaged}, {part})")
    )
    with pytest.raises(PythonException, match=complaint):
        csc.decode_tiles(tiles_df, bands_df, Blocking(7, 3)).rows.collect()


def test_rejects_tile_exceeding_record_size_limit(spark):
    with pytest.raises(ValueError, match="a record can span"):
        csc.encode_tiles(make_matrix(spark, np.ones((1, 1000))), 10**6, 1000)


@pytest.mark.parametrize(
    "limit, chosen", [(10**6, [1, 2, 5, 8, 9]), (32, [1, 2, 5, 8, 9]), (10**6, [])]
)
def test_select_columns(spark, setting, limit, chosen):
    dense = sparse_normal(3, 12, 10)
    selection_df = spark.createDataFrame(
        list(enumerate(chosen)), "new_col bigint, col_index bigint"
    )
    with setting(BROADCAST_LIMIT_KEY, limit):
        np.testing.assert_array_equal(
            collect_dense(
                layout.select_columns(
                    make_matrix(spark, dense), selection_df, len(chosen)
                )
            ),
            dense[:, chosen],
        )


def test_assemble_scores_orders_blocks_numerically_and_drops_incomplete_rows(spark):
    dense = sparse_normal(4, 5, 24)
    scores_df = layout.split_scores(make_features(spark, dense), 2)
    scores_df = scores_df.where(
        "NOT (row_index = 0 AND block_number = 10)"
    ).repartition(3)
    np.testing.assert_array_equal(
        column(layout.assemble_scores(scores_df, 12, 2).rows, "features"), dense[1:]
    )


def test_rejects_out_of_range_slice_and_mismatched_stack_widths(spark):
    matrix = make_matrix(spark, [[1, 2]])
    with pytest.raises(ValueError, match="has none from 2"):
        layout.slice_columns(matrix, 2, 5)
    with pytest.raises(ValueError, match="cannot stack"):
        layout.stack({"narrow": matrix, "wide": make_matrix(spark, [[1, 2, 3]])})
