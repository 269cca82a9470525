"""Cluster utilities: size estimates, partition counts, shared storage and reliable checkpoints."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from broadloom.files import FileSystem, escaped

BROADCAST_LIMIT_KEY = "spark.broadloom.broadcastLimitBytes"
TASK_BYTES_KEY = "spark.broadloom.taskBytes"
CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Stages in which each task emits a large partial result run TASKS_PER_CORE tasks per core. More are used if a task
# would otherwise exceed LARGE_TASK_FACTOR times the target size, which would make it too expensive to retry.
TASKS_PER_CORE = 4
LARGE_TASK_FACTOR = 16


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum broadcast size in bytes. Defaults to the smaller of 256 MB and an eighth of the heap."""
    max_heap_bytes = getattr(spark._jvm, "java.lang.Runtime").getRuntime().maxMemory()
    return int(
        spark.conf.get(BROADCAST_LIMIT_KEY, str(min(256 << 20, max_heap_bytes // 8)))
    )


def get_task_bytes(spark: SparkSession) -> int:
    """Return the target input size per task, in stored bytes."""
    return int(spark.conf.get(TASK_BYTES_KEY, str(128 << 20)))


def get_parallelism(spark: SparkSession) -> int:
    """Return the core count to plan for. With dynamic allocation, this is at least the shuffle partition count."""
    cores = spark.sparkContext.defaultParallelism
    if spark.conf.get("spark.dynamicAllocation.enabled", "false").lower() == "true":
        return max(cores, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return cores


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate. It drives task counts, which affect results only through rounding."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def full_size_tasks(rows: DataFrame) -> int:
    """Return the task count at ``get_task_bytes`` per task: at least one per core, capped against overestimates."""
    spark = rows.sparkSession
    cores = get_parallelism(spark)
    return min(
        max(cores, estimate_size_bytes(rows) // get_task_bytes(spark)), 100 * cores
    )


def on_all_cores(rows: DataFrame, key: str = "row_index") -> DataFrame:
    """Repartition an input that is too small to give every core a partition. Larger inputs are returned unchanged.

    Rows are hash-partitioned by their unique ``key``, so a recomputed partition contains the same rows.
    """
    spark = rows.sparkSession
    cores = get_parallelism(spark)
    return (
        rows.repartition(cores, key)
        if estimate_size_bytes(rows) * 16 < cores * get_task_bytes(spark)
        else rows
    )


def choose_partition_count(rows: DataFrame) -> int:
    """Return the partition count for a stage with a fixed per-task overhead."""
    spark = rows.sparkSession
    cores = get_parallelism(spark)
    return min(
        max(
            cores * TASKS_PER_CORE,
            estimate_size_bytes(rows) // (LARGE_TASK_FACTOR * get_task_bytes(spark)),
        ),
        100 * cores,
    )


def coalesce_partitions(rows: DataFrame) -> DataFrame:
    """Coalesce to at most ``choose_partition_count`` partitions, without a shuffle."""
    return rows.coalesce(choose_partition_count(rows))


def repartition_if_small(rows: DataFrame, key: str) -> DataFrame:
    """Rebalance a small table by ``key`` before a partitioned write to avoid producing many small files.

    Larger tables are returned unchanged, since the shuffle would write another copy to disk.
    """
    return (
        rows.hint("rebalance", key)
        if estimate_size_bytes(rows) * 4 < get_task_bytes(rows.sparkSession)
        else rows
    )


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        checkpoint_dir = f"file:{tempfile.gettempdir()}/broadloom-{uuid.uuid4().hex}"
        FileSystem(spark, checkpoint_dir).make_temporary_folder(checkpoint_dir)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def create_scratch_dir(spark: SparkSession) -> str:
    """Create a scratch directory under the checkpoint directory. It is deleted when the application exits."""
    scratch_dir = f"{get_checkpoint_dir(spark)}/broadloom-{uuid.uuid4().hex}"
    return FileSystem(spark, scratch_dir).make_temporary_folder(scratch_dir)


def materialized(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage so that the result survives executor loss."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Override a session config value and restore it on exit."""
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        (
            spark.conf.unset(key)
            if previous_value is None
            else spark.conf.set(key, previous_value)
        )


def stage_as_parquet(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch directory as Parquet and read them back.

    Prefer this to ``materialized`` for large tables: the copy is compressed, the optimizer knows its size, column
    pruning applies, and upstream shuffle files are cleaned up immediately.
    """
    spark = rows.sparkSession
    path = f"{create_scratch_dir(spark)}/rows"
    with session_setting(spark, SHUFFLE_CLEANUP_KEY, "true"):
        rows.write.parquet(path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(escaped(path))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` and unpersist on exit. Lineage is preserved, so lost partitions are recomputed."""
    rows.persist(StorageLevel.MEMORY_AND_DISK_DESER)
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def meanwhile(
    spark: SparkSession, *actions: Callable[[], Any]
) -> Iterator[list[Future]]:
    """Run independent actions as background Spark jobs. On exit, wait for them and propagate any failure."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        yield futures
        for future in futures:
            future.result()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent actions as concurrent Spark jobs and return their results in order."""
    with meanwhile(spark, *actions) as futures:
        return [future.result() for future in futures]
