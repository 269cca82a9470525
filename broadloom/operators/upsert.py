"""Upsert each cell's latest measurement by ``measured_at``. Nulls sort oldest; the highest ``arrival_id`` breaks ties."""

from pyspark.sql import DataFrame

from broadloom.cluster import materialized
from broadloom.matrix import Matrix
from broadloom.operators.keyed import join_lookup, top_n_per_group
from broadloom.operators.positions import with_positions

_MEASUREMENT_COLUMNS = ("arrival_id", "measured_at", "indices", "vals")


def get_latest_per_cell(measurements_df: DataFrame) -> DataFrame:
    """Return the latest row for each non-null ``cell_id``.

    Can be applied incrementally: deduplicating a previous result together with new rows gives the latest overall.
    """
    labelled_df = measurements_df.where("cell_id IS NOT NULL")
    return top_n_per_group(
        labelled_df, "cell_id", "measured_at DESC NULLS LAST, arrival_id DESC", 1
    ).drop("rank")


def add_merge_columns(matrix: Matrix) -> Matrix:
    """Add the lineage columns that ``merge_measurements`` uses to track the source of each row's values."""
    default_exprs = (
        "'kept' AS origin",
        "bigint(NULL) AS arrival_id",
        "CAST(NULL AS TIMESTAMP_NTZ) AS measured_at",
    )
    compact = matrix.compact()
    return compact.with_rows(compact.rows.selectExpr("*", *default_exprs))


def merge_measurements(
    existing: Matrix, incoming: Matrix, next_row_index: int
) -> tuple[Matrix, int]:
    """Upsert ``incoming`` into ``existing`` by ``cell_id`` and return the result with the next free row index.

    ``existing`` must have the columns from ``add_merge_columns``. A cell's latest incoming measurement overwrites
    all of its rows unless they already hold a newer one, so the merge is idempotent and handles out-of-order data.
    New cells are appended from ``next_row_index`` by ascending ``arrival_id``.
    """
    if existing.width != incoming.width:
        raise ValueError(
            f"cannot merge rows of {incoming.width} columns into a matrix of {existing.width}"
        )
    latest_df = materialized(get_latest_per_cell(incoming.compact().rows))
    updates_df = latest_df.selectExpr(
        "cell_id", *(f"{name} AS new_{name}" for name in _MEASUREMENT_COLUMNS)
    )
    is_newer = """new_arrival_id IS NOT NULL
        AND (new_measured_at AS measured_at, new_arrival_id AS arrival_id) > (measured_at, arrival_id) AS replaced"""
    passthrough_cols = [
        name
        for name in existing.rows.columns
        if name not in (*_MEASUREMENT_COLUMNS, "origin")
    ]
    merged_df = (
        join_lookup(existing.rows, updates_df, "cell_id", "row_index")
        .selectExpr("*", is_newer)
        .selectExpr(
            *passthrough_cols,
            "if(replaced AND origin = 'kept', 'updated', origin) AS origin",
            *(
                f"if(replaced, new_{name}, {name}) AS {name}"
                for name in _MEASUREMENT_COLUMNS
            ),
        )
    )
    unmatched_df = latest_df.join(
        existing.rows.select("cell_id").distinct(), "cell_id", "left_anti"
    )
    indexed_df, n_inserted = with_positions(
        unmatched_df, "arrival_id", "row_index", start=next_row_index
    )
    inserted_df = indexed_df.selectExpr("*", "'inserted' AS origin").select(
        *existing.rows.columns
    )
    return (
        existing.with_rows(inserted_df.unionByName(merged_df)),
        next_row_index + n_inserted,
    )
