"""Row and column label operations. Labels match exactly, may be duplicated, and never match when null."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from broadloom.cluster import materialized
from broadloom.operators.keyed import join_lookup


def get_first_positions(df: DataFrame, label_col: str, position_col: str) -> DataFrame:
    """Return the minimum ``position_col`` for each non-null value of ``label_col``."""
    return (
        df.where(f"{label_col} IS NOT NULL")
        .groupBy(label_col)
        .agg(expr(f"min({position_col}) AS {position_col}"))
    )


def add_label_counts(labels_df: DataFrame) -> DataFrame:
    """Add each label's count (``copies``) and ``first_position`` to rows of ``axis``, ``position`` and ``label``.

    Most labels are unique and can use their own row's values, so the lookup contains only the duplicates.
    """
    grouped = labels_df.where("label IS NOT NULL").groupBy("label", "axis")
    duplicates_df = grouped.agg(
        expr("count(1) AS copies"), expr("min(position) AS lowest")
    ).where("copies > 1")
    return join_lookup(
        labels_df, materialized(duplicates_df), ["label", "axis"], "position"
    ).selectExpr(
        "axis",
        "position",
        "label",
        "nvl2(label, coalesce(copies, 1), NULL) AS copies",
        "nvl2(label, coalesce(lowest, position), NULL) AS first_position",
    )


def find_misaligned_rows(inputs_df: DataFrame, targets_df: DataFrame) -> DataFrame:
    """Return the positions where input and target cell IDs do not match, with the ``problem`` and both labels.

    ``found_at`` is the first position of the input's label in ``targets_df``, which helps diagnose swaps and shifts.
    """
    left = inputs_df.selectExpr(
        "row_index", "cell_id AS input_cell_id", "true AS has_input"
    )
    right = targets_df.selectExpr(
        "row_index", "cell_id AS target_cell_id", "true AS has_target"
    )
    problem = """
        CASE WHEN has_input IS NULL THEN 'missing_input'
             WHEN has_target IS NULL THEN 'missing_target'
             WHEN input_cell_id IS NULL OR target_cell_id IS NULL THEN 'null_label'
             WHEN input_cell_id != target_cell_id THEN 'label_mismatch'
        END AS problem
    """
    joined_df = left.join(right, "row_index", "full").selectExpr(
        "row_index", problem, "input_cell_id", "target_cell_id"
    )
    target_positions_df = get_first_positions(targets_df, "cell_id", "row_index").toDF(
        "input_cell_id", "found_at"
    )
    misaligned_df = materialized(joined_df.where("problem IS NOT NULL"))
    result_df = join_lookup(
        misaligned_df, materialized(target_positions_df), "input_cell_id", "row_index"
    )
    return result_df.select(*joined_df.columns, "found_at")
