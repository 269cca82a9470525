"""Operators for slicing, selecting, stacking and reassembling matrices."""

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from broadloom.functions import vectors
from broadloom.kernels.batches import (
    build_labelled_batch,
    build_list_array,
    slice_by_output_size,
)
from broadloom.kernels.entries import SparseEntries
from broadloom.matrix import Blocking, Features, Matrix
from broadloom.operators.models import PagedModel, build_output_schema
from broadloom.operators.moments import select_target_values
from broadloom.operators.positions import with_positions


def slice_rows(matrix: Matrix, start: int, end: int) -> Matrix:
    """Return the rows with ``start <= row_index < end``. Predicate pushdown lets the scan skip other row groups."""
    return matrix.where(f"row_index >= {start} AND row_index < {end}")


def slice_columns(matrix: Matrix, start: int, end: int) -> Matrix:
    """Return the columns in ``[start, end)``, reindexed from 0. ``end`` is clamped to the matrix width."""
    end = min(end, matrix.width)
    if not 0 <= start < end:
        raise ValueError(
            f"a matrix of {matrix.width} columns has none from {start} up to {end}"
        )
    in_range_expr = f"filter(indices, i -> i >= {start} AND i < {end}) AS inside"
    sliced_df = matrix.rows.selectExpr("*", in_range_expr).selectExpr(
        *matrix.label_columns,
        f"transform(inside, i -> i - {start}) AS indices",
        f"""if(indices IS NULL, slice(vals, {start + 1}, {end - start}),
               slice(vals, int(coalesce(array_position(indices, get(inside, 0)), 1)), size(inside))) AS vals""",
    )
    return Matrix(sliced_df, end - start, matrix.is_compact)


def unpivot_columns(matrix: Matrix, positions: Iterable[int]) -> DataFrame:
    """Unpivot the given columns to long format (``row_index``, ``col_index``, ``value``), including zeros."""
    selected_df = select_target_values(matrix, matrix.checked_positions(positions))
    return selected_df.selectExpr(
        "row_index", "inline(arrays_zip(indices, vals)) AS (col_index, value)"
    )


def column_blocks(matrix: Matrix, block_width: int) -> DataFrame:
    """Split each row into sparse blocks with ``block_id``, ``size``, block-relative ``indices`` and ``values``."""
    labels = matrix.label_columns
    blocking = Blocking(matrix.width, block_width)
    blocks = np.arange(blocking.count, dtype=np.int32)
    sizes = np.array([blocking.size(block) for block in blocks], np.int32)

    def split_into_blocks(batches: Iterator[pa.RecordBatch]):
        for batch in slice_by_output_size(batches, len(blocks)):
            entries = SparseEntries.of(batch)
            block = entries.columns // block_width
            lengths = np.bincount(
                entries.rows() * len(blocks) + block, minlength=len(batch) * len(blocks)
            )
            yield build_labelled_batch(
                batch,
                labels,
                len(blocks),
                block_id=np.tile(blocks, len(batch)),
                size=np.tile(sizes, len(batch)),
                indices=build_list_array(
                    lengths, (entries.columns - block * block_width).astype(np.int32)
                ),
                values=build_list_array(lengths, entries.values),
            )

    block_schema = "block_id int, size int, indices array<int>, values array<double>"
    return matrix.rows.mapInArrow(
        split_into_blocks, build_output_schema(matrix.rows, labels, block_schema)
    )


def select_columns(matrix: Matrix, selection_df: DataFrame, count: int) -> Matrix:
    """Select and reindex columns. ``selection_df`` maps ``col_index`` to ``new_col``, 0 to ``count`` - 1 in order."""
    labels = matrix.label_columns
    value_type = matrix.value_type
    if not count:
        zero_width_df = matrix.rows.selectExpr(
            *labels, "array_repeat(0, 0) AS indices", "slice(vals, 1, 0) AS vals"
        )
        return Matrix(zero_width_df, 0, is_compact=True)

    def kernel(page: pa.Table, batches: Iterator[pa.RecordBatch]):
        columns = page["col_index"].to_numpy()
        offset = page["new_col"][0].as_py()
        for batch in batches:
            selected = SparseEntries.of(batch).among(columns)
            list_arrays = selected._replace(columns=selected.columns + offset).lists(
                value_type
            )
            yield build_labelled_batch(
                batch,
                labels,
                first_col=np.full(len(batch), offset, np.int32),
                **list_arrays,
            )

    mapping = PagedModel(
        selection_df.select("new_col", "col_index"), "new_col", range(count), 16
    )
    slices_df = mapping.apply(
        matrix.rows,
        kernel,
        build_output_schema(
            matrix.rows, labels, f"first_col int, {matrix.lists_schema}"
        ),
    )
    if mapping.pages > 1:
        concat_exprs = (
            vectors.concat_ordered("first_col", name).alias(name)
            for name in ("indices", "vals")
        )
        slices_df = slices_df.groupBy(*labels).agg(*concat_exprs)
    return Matrix(slices_df.drop("first_col"), count, is_compact=True)


def renumber_rows(matrix: Matrix, start: int = 0) -> tuple[Matrix, int]:
    """Add a consecutive ``new_row`` index from ``start`` in ``row_index`` order; return the matrix and row count."""
    matrix = matrix.compact()
    indexed_df, n_rows = with_positions(
        matrix.rows, "row_index", "new_row", start=start
    )
    return matrix.with_rows(indexed_df), n_rows


def stack(matrices: dict[str, Matrix]) -> Matrix:
    """Vertically stack matrices of equal width, adding each row's ``dataset`` name and ``new_row`` index."""
    widths = {matrix.width for matrix in matrices.values()}
    if len(widths) != 1:
        raise ValueError(f"cannot stack matrices of widths {sorted(widths)}")
    dfs, offset = [], 0
    for name, matrix in matrices.items():
        renumbered, n_rows = renumber_rows(matrix, offset)
        dfs.append(renumbered.rows.withColumn("dataset", lit(name)))
        offset += n_rows
    return Matrix(reduce(DataFrame.unionByName, dfs), widths.pop(), is_compact=True)


def row_batches(matrix: Matrix, batch_size: int) -> Matrix:
    """Add each row's batch ID (``subset``, the batch's 1-based start position) and its index within the batch."""
    if batch_size < 1:
        raise ValueError(f"batch size must be positive, not {batch_size}")
    subset_expr = f"row_index DIV {batch_size} * {batch_size} + 1 AS subset"
    return matrix.with_rows(
        matrix.rows.selectExpr(
            "*", subset_expr, f"row_index % {batch_size} AS dataset_row_index"
        )
    )


def split_scores(features: Features, per_block: int) -> DataFrame:
    """Explode feature vectors into one row per block, with ``row_index``, 1-based ``block_number`` and ``scores``."""
    exploded_df = features.rows.selectExpr(
        "*", f"explode(sequence(1, {features.size // per_block})) AS block_number"
    )
    scores_expr = (
        f"slice(features, (block_number - 1) * {per_block} + 1, {per_block}) AS scores"
    )
    return exploded_df.selectExpr("row_index", "block_number", scores_expr)


def assemble_scores(scores_df: DataFrame, n_blocks: int, per_block: int) -> Features:
    """Invert ``split_scores`` in one aggregation for any number of blocks, dropping rows with a missing block."""
    assembled_df = scores_df.groupBy("row_index").agg(
        vectors.concat_ordered("block_number", "scores").alias("features"),
        expr("count(1) AS blocks"),
    )
    return Features(
        assembled_df.where(f"blocks = {n_blocks}").drop("blocks"), n_blocks * per_block
    )


def concat_features(left: Features, right: Features) -> Features:
    """Inner-join on ``row_index`` and append the ``right`` features to the ``left`` features."""
    right_df = right.rows.selectExpr("row_index", "features AS more").hint("merge")
    df = left.rows.join(right_df, "row_index").selectExpr(
        *left.label_columns, "concat(features, more) AS features"
    )
    return Features(
        df,
        left.size + right.size,
        left.origin + right.origin if left.origin and right.origin else None,
    )
