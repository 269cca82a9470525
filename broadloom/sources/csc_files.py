"""Read and write matrices as compressed sparse column (CSC) records, with labels stored as ordered lists."""

from functools import partial, reduce

from pyspark.sql import DataFrame

from broadloom.cluster import materialized, run_concurrently
from broadloom.matrix import Blocking, Matrix
from broadloom.operators import csc
from broadloom.operators.keyed import join_lookup
from broadloom.operators.positions import with_positions
from broadloom.sources.tables import Output, Table


def write_columns(out: Output, name: str, segments: DataFrame) -> DataFrame:
    """Write sorted column segments partitioned by column range, and read them back."""
    bucketed_df = segments.selectExpr("*", f"col_index DIV {csc.TASK_COLUMNS} AS shelf")
    sorted_df = bucketed_df.sortWithinPartitions("shelf", "col_index", "segment")
    return out.store(
        name, sorted_df, {"shelf_columns": csc.TASK_COLUMNS}, partition_by=["shelf"]
    ).drop("shelf")


def read_column(table: Table, col_index: int) -> DataFrame:
    """Read the segments of one column from a table written by ``write_columns``."""
    bucket = col_index // table.properties["shelf_columns"]
    return (
        table.read()
        .where(f"shelf = {bucket} AND col_index = {col_index}")
        .drop("shelf")
    )


def write_tiles(
    out: Output,
    matrix: Matrix,
    column_labels: DataFrame,
    band_rows: int,
    block_width: int,
) -> DataFrame:
    """Write ``tiles``, each band's row indices and labels (``bands``) and each block's labels (``blocks``).

    ``column_labels`` has an index and a label for every column. Returns the tiles read back from storage.
    """
    # Number the rows by shuffling only their keys, so the wide rows are shuffled once if the mapping can be broadcast.
    keys, n_rows = with_positions(
        materialized(matrix.rows.select("row_index", "cell_id")), "row_index", "new_row"
    )
    df = matrix.keeping("row_index").rows
    indexed = matrix.with_rows(
        join_lookup(
            df, keys.drop("cell_id"), "row_index", "row_index", "inner", 24 * n_rows
        )
    )
    bands = csc.pack_labels(
        keys, "new_row", band_rows, "band", source_rows="row_index", cell_ids="cell_id"
    )
    columns = column_labels.toDF("col_index", "label")
    blocks = csc.pack_labels(
        columns, "col_index", block_width, "block_id", labels="label"
    )
    properties = {
        "width": matrix.width,
        "block_width": block_width,
        "band_rows": band_rows,
    }
    tiles, _, _ = run_concurrently(
        out.spark,
        lambda: out.store(
            "tiles", csc.encode_tiles(indexed, band_rows, block_width), properties
        ),
        lambda: out.write("bands", bands, properties),
        lambda: out.write(
            "blocks",
            blocks.selectExpr("int(block_id) AS block_id", "labels"),
            properties,
        ),
    )
    return tiles


def read_tiles(out: Output) -> Matrix:
    """Read the output of ``write_tiles`` as labelled sparse rows. A corrupt record fails the job that reads it."""
    properties = out.table("tiles").properties
    tiles = out.table("tiles").read(csc.TILE_SCHEMA)
    bands = out.table("bands").read(csc.BAND_SCHEMA)
    return csc.decode_tiles(
        tiles, bands, Blocking(properties["width"], properties["block_width"])
    )


def build_bundle_parts(
    sample: Matrix, n_rows: int, columns: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Encode a small matrix as three single-row DataFrames: its CSC record, ``row_labels`` and ``col_labels``.

    Both label DataFrames include the source indices. The ``n_rows`` rows need ``new_row``, ``row_index`` and
    ``cell_id``; ``columns`` needs ``new_col``, ``col_index`` and ``label``. A matrix too large for one record is
    rejected; store it as tiles instead.
    """
    sample = sample.with_rows(materialized(sample.rows.hint("rebalance")))
    rows = csc.pack_labels(
        sample.rows,
        "new_row",
        n_rows,
        "band",
        row_labels="cell_id",
        source_rows="row_index",
    )
    columns = csc.pack_labels(
        columns,
        "new_col",
        sample.width,
        "band",
        col_labels="label",
        source_cols="col_index",
    )
    record = csc.encode_tiles(sample, n_rows, sample.width).select(*csc.RECORD_COLUMNS)
    return record, rows.drop("band"), columns.drop("band")


def combine_single_rows(*dfs: DataFrame) -> DataFrame:
    """Combine single-row DataFrames with different columns into one row."""
    union_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
    )
    return union_df.selectExpr(
        *(f"any_value({name}, true) AS {name}" for name in union_df.columns)
    )


def write_bundle(
    out: Output,
    sample: Matrix,
    n_rows: int,
    columns: DataFrame,
    matrix_name: str,
    row_name: str,
    column_name: str,
) -> DataFrame:
    """Write the DataFrames from ``build_bundle_parts`` and read them back as one combined row.

    The tables are ``sparse_matrix(<matrix_name>)``, ``rows(<row_name>)`` and ``columns(<column_name>)``.
    """
    record, row_labels, column_labels = build_bundle_parts(sample, n_rows, columns)
    tables = {
        f"sparse_matrix({matrix_name})": record,
        f"rows({row_name})": row_labels.withColumnRenamed("row_labels", row_name),
        f"columns({column_name})": column_labels.withColumnRenamed(
            "col_labels", column_name
        ),
    }
    stored = run_concurrently(
        out.spark, *(partial(out.store, *item) for item in tables.items())
    )
    return combine_single_rows(*stored).select(
        *csc.RECORD_COLUMNS, row_name, column_name, "source_rows", "source_cols"
    )
