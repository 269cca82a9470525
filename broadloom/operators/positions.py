"""Prefix sums and consecutive row numbers without a single-partition sort.

Rows are bucketed by the high bits of a unique integer key, so each bucket's size is bounded by its key range.
A recursive prefix sum over the bucket totals gives each bucket's offset. The results depend only on the keys,
so they are deterministic when a partition is recomputed.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from broadloom.cluster import materialized

# A window partition over narrow rows spans at most 2 ** WINDOW_BITS keys.
WINDOW_BITS = 16


def _add_bucket(df: DataFrame, key: str, bits: int) -> DataFrame:
    return df.withColumn("bucket", expr(f"shiftright(bigint({key}), {bits})"))


def _compute_bucket_totals(
    bucketed_df: DataFrame, weight: str, within: Sequence[str]
) -> DataFrame:
    totals_df = bucketed_df.groupBy(*within, "bucket").agg(
        expr(f"sum({weight}) AS bucket_total")
    )
    return totals_df.withColumnRenamed("bucket", "bucket_key")


def _with_bucket_offsets(
    df: DataFrame, totals_df: DataFrame, key_range: range, within: Sequence[str]
) -> DataFrame:
    offsets_df = with_prefix_sum(
        totals_df, "bucket_key", key_range, "bucket_total", "preceding", within
    )
    offsets_df = offsets_df.selectExpr(
        *within, "bucket_key AS bucket", "preceding AS bucket_start"
    )
    return df.join(offsets_df, [*within, "bucket"])


def with_prefix_sum(
    df: DataFrame,
    key: str,
    key_range: range,
    weight: str,
    output_col: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add ``output_col``, the exclusive prefix sum of ``weight`` in ``key`` order. Keys must be in ``key_range``."""
    bucketed_df = _add_bucket(df, f"{key} - ({key_range.start})", WINDOW_BITS)
    partition_by = ", ".join([*within, "bucket"])
    sum_expr = f"sum({weight}) OVER (PARTITION BY {partition_by} ORDER BY {key} ROWS UNBOUNDED PRECEDING) - {weight}"
    buckets = range(((key_range.stop - key_range.start - 1) >> WINDOW_BITS) + 1)
    if buckets.stop > 1:
        bucketed_df = _with_bucket_offsets(
            bucketed_df,
            _compute_bucket_totals(bucketed_df, weight, within),
            buckets,
            within,
        )
        sum_expr += " + bucket_start"
    return bucketed_df.selectExpr(*df.columns, f"{sum_expr} AS {output_col}")


def with_positions(
    df: DataFrame,
    key: str,
    output_col: str,
    *,
    start: int = 0,
    within: Sequence[str] = (),
    bucket_bits: int = 10,
) -> tuple[DataFrame, int]:
    """Number rows consecutively from ``start`` by ascending ``key``, and return them with the total row count.

    Numbering restarts for each group of the ``within`` columns, which must not be null. The rows are shuffled
    once, in buckets of at most ``2 ** bucket_bits`` rows.
    """
    bucketed_df = _add_bucket(df, key, bucket_bits)
    totals_df = materialized(_compute_bucket_totals(bucketed_df, "1", within))
    min_bucket, max_bucket, n_rows = totals_df.selectExpr(
        "min(bucket_key)", "max(bucket_key)", "sum(bucket_total)"
    ).first()
    with_offsets_df = _with_bucket_offsets(
        bucketed_df, totals_df, range(min_bucket or 0, (max_bucket or 0) + 1), within
    )
    rank_expr = f"row_number() OVER (PARTITION BY {', '.join([*within, 'bucket'])} ORDER BY {key})"
    return (
        with_offsets_df.selectExpr(
            f"bucket_start + {rank_expr} + ({start - 1}) AS {output_col}", *df.columns
        ),
        n_rows or 0,
    )
