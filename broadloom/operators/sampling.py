"""Exact-size uniform sampling that depends only on the seed and the keys.

Each key gets a seeded 64-bit hash, stored as ``lot``, and the keys with the lowest hashes form the sample. Distinct
integers have distinct hashes, so there are no ties. Once the hash threshold is known, sampling is a plain filter:
wide rows are not shuffled, and tables that share keys yield the same rows.
"""

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from broadloom.cluster import cached, coalesce_partitions, materialized
from broadloom.operators.keyed import top_n_per_group
from broadloom.operators.positions import with_positions

# Up to this sample size, merge each task's lowest hashes directly and collect the sampled keys to the driver.
MAX_COLLECT_ROWS = 1024
# For larger samples, each histogram pass narrows the search by this many bits of the hash.
HISTOGRAM_BITS = 12


def lot(key: str, seed: int) -> str:
    """Return the SQL for a row's hash. The key's name is hashed too, so rows and columns are sampled independently."""
    return f"xxhash64('{key}', bigint({seed}), bigint({key}))"


def _collect_lowest_hashes(hashes_df: DataFrame, count: int) -> list[Row]:
    lowest_hashes = coalesce_partitions(hashes_df).orderBy("lot").limit(count).collect()
    if len(lowest_hashes) < count:
        raise ValueError("cannot draw that many distinct positions: there are fewer")
    return lowest_hashes


def _find_hash_at_rank(
    hashes_df: DataFrame, rank: int, remaining_bits: int = 64
) -> int:
    """Return the ``rank``-th lowest hash."""
    if rank <= MAX_COLLECT_ROWS:
        return _collect_lowest_hashes(hashes_df, rank)[-1].lot
    remaining_bits = max(remaining_bits - HISTOGRAM_BITS, 0)
    prefix_expr = f"shiftright(lot, {remaining_bits})"
    for prefix, count in sorted(hashes_df.groupBy(expr(prefix_expr)).count().collect()):
        if rank <= count:
            return _find_hash_at_rank(
                hashes_df.where(f"{prefix_expr} = {prefix}"), rank, remaining_bits
            )
        rank -= count
    raise ValueError("cannot draw that many distinct positions: there are fewer")


def build_sample_predicate(rows: DataFrame, key: str, size: int, seed: int) -> str:
    """Return a SQL predicate that selects exactly ``size`` rows. ``key`` must be a unique integer column.

    Raises ``ValueError`` if there are fewer than ``size`` rows.
    """
    if size < 0:
        raise ValueError(f"cannot draw {size} rows")
    if size == 0:
        return "false"
    with cached(rows.selectExpr(f"{lot(key, seed)} AS lot")) as hashes_df:
        return f"{lot(key, seed)} <= {_find_hash_at_rank(hashes_df, size)}"


def sample(
    rows: DataFrame,
    key: str,
    size: int,
    seed: int,
    position: str,
    in_draw_order: bool = False,
) -> DataFrame:
    """Return the rows selected by ``build_sample_predicate``, with a zero-based ``position`` column.

    Positions are assigned by ascending ``key``, or by ascending hash if ``in_draw_order`` is set.
    """
    if 0 < size <= MAX_COLLECT_ROWS:
        sampled_keys = [
            row[key]
            for row in _collect_lowest_hashes(
                rows.selectExpr(key, f"{lot(key, seed)} AS lot"), size
            )
        ]
        keys_sql = ", ".join(
            f"{value}L"
            for value in (sampled_keys if in_draw_order else sorted(sampled_keys))
        )
        position_expr = (
            f"array_position(array({keys_sql}), bigint({key})) - 1 AS {position}"
        )
        return rows.where(f"{key} IN ({keys_sql})").selectExpr(position_expr, "*")
    sampled_df = materialized(rows.where(build_sample_predicate(rows, key, size, seed)))
    if not in_draw_order:
        return with_positions(sampled_df, key, position)[0]
    # Sampled hashes are uniformly distributed up to their maximum, so each bucket holds about a thousand rows.
    hashed_df = sampled_df.selectExpr("*", f"{lot(key, seed)} AS turn")
    hash_range = (hashed_df.agg(F.max("turn")).first()[0] or 0) + (1 << 63)
    bucket_bits = min((hash_range * MAX_COLLECT_ROWS // max(size, 1)).bit_length(), 63)
    return with_positions(hashed_df, "turn", position, bucket_bits=bucket_bits)[0].drop(
        "turn"
    )


def sample_axis(spark: SparkSession, length: int, size: int, seed: int) -> DataFrame:
    """Sample exactly ``size`` ``col_index`` values from 0 to ``length`` - 1, reindexed in order as ``new_col``."""
    return sample(
        spark.range(length).toDF("col_index"), "col_index", size, seed, "new_col"
    )


def sample_per_group(
    rows: DataFrame, group_col: str, key: str, size: int, seed: int
) -> DataFrame:
    """Sample ``size`` rows per group, keeping all rows of smaller groups.

    ``draw`` is the zero-based row number within each group, ordered by ascending ``key``.
    """
    sampled_df = top_n_per_group(rows, group_col, lot(key, seed), size, "draw")
    return sampled_df.withColumn(
        "draw", expr(f"row_number() OVER (PARTITION BY {group_col} ORDER BY {key}) - 1")
    )
