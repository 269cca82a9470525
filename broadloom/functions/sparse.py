"""Column expressions on a matrix row, stored as ``indices`` and ``vals``. A row with null ``indices`` is dense.

Positions that are not stored are implicit zeros. A stored 0 or -0.0 is also zero; negatives, NaN and infinities are not.
"""

from bisect import bisect_left
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr

NON_ZEROS_SQL = "array_remove(vals, 0F)"
# Up to this many positions, one codegen lookup per position is faster than a single interpreted pass over the row.
MAX_SEARCH_POSITIONS = 8


def _usable(width: int, finite: bool) -> str:
    # A null, negative or non-increasing index pushes the accumulator out of range.
    last_index = f"aggregate(indices, -1, (last, i) -> if(i > last, i, {width}))"
    shape_check = f"if(indices IS NULL, size(vals) = {width}, size(vals) = size(indices) AND {last_index} < {width})"
    # array_contains returns null rather than false if there is no match and the array contains a null.
    if finite:
        value_check = " AND ".join(
            f"NOT array_contains(vals, float('{literal}'))"
            for literal in ("nan", "inf", "-inf")
        )
    else:
        value_check = "(NOT array_contains(vals, float('nan')) OR forall(vals, v -> v IS NOT NULL))"
    return f"({shape_check} AND {value_check}) IS TRUE"


def is_valid_row(width: int, finite: bool = True) -> Column:
    """Check that an input row is well-formed and, if ``finite`` is set, contains no NaN or infinite values.

    A row is well-formed if neither array contains a null, and either ``indices`` is null and ``vals`` has ``width``
    elements, or both have the same length and the indices are strictly increasing within ``[0, width)``.
    """
    return expr(_usable(width, finite))


def get_invalid_reason(width: int, finite: bool = True) -> Column:
    """Return the first failed check (``null``, ``length``, ``range``, ``order``, ``non_finite``), or null if valid."""
    return expr(f"""
        CASE WHEN {_usable(width, finite)} THEN NULL
             WHEN vals IS NULL OR exists(vals, v -> v IS NULL) OR exists(indices, i -> i IS NULL) THEN 'null'
             WHEN array_size(vals) != coalesce(array_size(indices), {width}) THEN 'length'
             WHEN exists(indices, i -> i < 0 OR i >= {width}) THEN 'range'
             WHEN indices != array_sort(array_distinct(indices)) THEN 'order'
             ELSE 'non_finite'
        END
        """)


def drop_explicit_zeros() -> dict[str, Column]:
    """Return ``indices`` and ``vals`` expressions with only the non-zero entries of a well-formed row."""
    indices_sql = """
        CASE WHEN indices IS NULL
               THEN array_remove(transform(vals, (v, i) -> if(v = 0F, -1, i)), -1)
             WHEN array_contains(vals, 0F)
               THEN array_remove(zip_with(vals, indices, (v, i) -> if(v = 0F, -1, i)), -1)
             ELSE indices
        END
    """
    return {"indices": expr(indices_sql), "vals": expr(NON_ZEROS_SQL)}


def _filter_entries_sql(positions: Sequence[int]) -> str:
    entries = "arrays_zip(coalesce(indices, sequence(0, size(vals) - 1)), vals)"
    return (
        f"filter({entries}, entry -> entry['0'] IN ({', '.join(map(str, positions))}))"
    )


def select_entries(positions: Sequence[int]) -> Column:
    """Return the entries stored at ``positions`` as a struct of ``indices`` and double ``vals``, in a single pass."""
    struct_sql = (
        "named_struct('indices', kept['0'], 'vals', CAST(kept.vals AS ARRAY<DOUBLE>))"
    )
    return expr(
        f"transform(array({_filter_entries_sql(positions)}), kept -> {struct_sql})[0]"
    )


def _densify_sql(indices: str, vals: str, width: int) -> str:
    """Densify using runs of zeros, so the lambda runs only once per stored value. Adding zero turns -0.0 into 0.0."""
    return f"""concat(
        flatten(transform({vals}, (v, i) ->
          array_append(array_repeat(0D, {indices}[i] - coalesce(get({indices}, i - 1), -1) - 1), v + 0D))),
        array_repeat(0D, {width} - coalesce(array_max({indices}), -1) - 1))"""


def select_values(positions: Sequence[int]) -> Column:
    """Return the row's values at the sorted ``positions`` as an array of doubles, including zeros."""
    if len(positions) <= MAX_SEARCH_POSITIONS:
        lookups = (
            f"coalesce(int(array_position(indices, {pos})) - 1, {pos})"
            for pos in positions
        )
        return expr(
            f"array({', '.join(f'coalesce(get(vals, {lookup}), 0D) + 0D' for lookup in lookups)})"
        )
    lookups = ",".join(
        str(bisect_left(positions, pos))
        for pos in range(positions[0], positions[-1] + 1)
    )
    index_map = f"CAST(split('{lookups}', ',') AS ARRAY<INT>)"
    reindexed = f"named_struct('at', transform(kept['0'], at -> {index_map}[at - {positions[0]}]), 'vals', kept.vals)"
    reindexed = (
        f"transform(array({_filter_entries_sql(positions)}), kept -> {reindexed})"
    )
    return expr(
        f"transform({reindexed}, row -> {_densify_sql('row.at', 'row.vals', len(positions))})[0]"
    )


def to_dense_array(width: int) -> Column:
    """Return the row as a dense array of ``width`` doubles."""
    return expr(
        f"if(indices IS NULL, transform(vals, v -> v + 0D), {_densify_sql('indices', 'vals', width)})"
    )
