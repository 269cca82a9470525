"""Joins and top-N-per-group selection that handle skewed keys."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, expr
from pyspark.sql.types import ArrayType, BinaryType, StringType

from broadloom.cluster import get_broadcast_limit, get_parallelism

# A hash table uses several times the raw size of its rows.
HASH_TABLE_OVERHEAD = 4
# Salt at most this many of the most frequent keys, so no unsalted key holds more than 0.1% of the rows.
HOT_KEYS = 1000
# Salt buckets per core, divided among the hot keys in proportion to their row counts.
SALTS_PER_CORE = 16


def measure_size_bytes(df: DataFrame) -> int:
    """Scan a DataFrame of scalars and numeric arrays and return its uncompressed size in bytes."""
    size_exprs = [str(8 * len(df.columns) + 8)]
    for field in df.schema:
        if isinstance(field.dataType, StringType | BinaryType):
            size_exprs.append(f"coalesce(octet_length({field.name}), 0)")
        elif isinstance(field.dataType, ArrayType):
            size_exprs.append(f"8L * coalesce(array_size({field.name}), 0)")
    return df.selectExpr(f"coalesce(sum({' + '.join(size_exprs)}), 0)").first()[0]


def _compute_hot_key_salts(df: DataFrame, key: str) -> DataFrame:
    spark = df.sparkSession
    hot_keys = (
        df.where(f"{key} IS NOT NULL")
        .groupBy(key)
        .count()
        .orderBy(desc("count"))
        .limit(HOT_KEYS)
        .toArrow()
    )
    counts = hot_keys["count"].to_numpy()
    n_salts = np.minimum(
        counts,
        np.ceil(
            counts / max(counts.sum(), 1) * SALTS_PER_CORE * get_parallelism(spark)
        ),
    )
    return spark.createDataFrame(
        pa.table({key: hot_keys[key], "salts": n_salts.astype(np.int32)})
    )


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    salt_by: str,
    how: str = "left",
) -> DataFrame:
    """Run a left or inner shuffle join with salting to avoid skew.

    Rows whose first join key is null or frequent are distributed across tasks by the hash of ``salt_by``, and their
    lookup rows are replicated for each salt. ``df`` is scanned twice, so materialize it first if it is expensive.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    key = join_keys[0]
    hot_keys_df = broadcast(_compute_hot_key_salts(df, join_keys[0]))
    salt = expr(
        f"if({key} IS NULL, hash({salt_by}), pmod(hash({salt_by}), coalesce(salts, 1)))"
    )
    exploded_salts = expr("explode(sequence(0, coalesce(salts, 1) - 1))")
    salted_df = df.join(hot_keys_df, key, "left").withColumn("salt", salt).drop("salts")
    replicated_df = (
        lookup_df.join(hot_keys_df, key, "left")
        .withColumn("salt", exploded_salts)
        .drop("salts")
    )
    return salted_df.join(replicated_df.hint("merge"), [*join_keys, "salt"], how).drop(
        "salt"
    )


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    salt_by: str,
    how: str = "left",
    lookup_bytes: int | None = None,
) -> DataFrame:
    """Left- or inner-join ``df`` to ``lookup_df``, choosing the join strategy by lookup size.

    The lookup is broadcast if it fits the broadcast limit. Otherwise this uses ``salted_join``, or a plain
    sort-merge join if the join key is ``salt_by`` itself, which is assumed to distinguish the rows. Unless
    ``lookup_bytes`` is given, measuring the lookup takes an extra scan, so materialize it first if it is expensive.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    size_bytes = measure_size_bytes(lookup_df) if lookup_bytes is None else lookup_bytes
    if size_bytes * HASH_TABLE_OVERHEAD <= get_broadcast_limit(df.sparkSession):
        return df.join(broadcast(lookup_df), join_keys, how)
    if join_keys == [salt_by]:
        return df.join(lookup_df.hint("merge"), join_keys, how)
    return salted_join(df, lookup_df, join_keys, salt_by, how)


def top_n_per_group(
    df: DataFrame, group_by: str, order_by: str, count: int, rank_col: str = "rank"
) -> DataFrame:
    """Return the top ``count`` rows of each group, with a 1-based rank in ``rank_col``.

    ``group_by`` and ``order_by`` are comma-separated SQL expressions. Only each task's top rows are shuffled. Spark
    does this itself while ``count`` is within its window group limit threshold; above it, a salted ranking runs first.
    """
    spark = df.sparkSession

    def keep_top_n(candidates_df: DataFrame, partition_by: str) -> DataFrame:
        rank_expr = expr(
            f"row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by})"
        )
        return candidates_df.withColumn(rank_col, rank_expr).where(
            f"{rank_col} <= {count}"
        )

    if count > int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        df = keep_top_n(
            df,
            f"{group_by}, pmod(hash({', '.join(df.columns)}), {get_parallelism(spark)})",
        )
    return keep_top_n(df, group_by)
