"""Utilities for reading feeds and running streaming queries."""

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from broadloom.cluster import get_parallelism, session_setting
from broadloom.matrix import Features, Matrix, RawMatrix
from broadloom.operators.axes import Axes, project
from broadloom.sources.catalog import AXIS_BY_MATRIX, SCHEMAS, Catalog
from broadloom.sources.tables import Output, Table

# Deduplication state grows with every new id, so store it on disk. Session settings override these defaults.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class Pace:
    """Batch size, trigger and state partitioning settings for a streaming job.

    ``files_per_batch`` caps the micro-batch size regardless of backlog. With an ``interval`` such as ``"1 minute"``
    the job keeps polling for files; without one it stops once caught up. The number of state ``partitions`` is
    fixed on the first run, so it defaults to one per core rather than the shuffle setting for batch jobs.
    """

    files_per_batch: int = 1000
    interval: str | None = None
    partitions: int | None = None

    def read(self, spark: SparkSession, feed_dir: str, name: str) -> DataFrame:
        reader = spark.readStream.schema(SCHEMAS[name]).option(
            "maxFilesPerTrigger", self.files_per_batch
        )
        return reader.parquet(f"{feed_dir}/{name}")

    def read_matrix(self, catalog: Catalog, feed_dir: str, name: str) -> RawMatrix:
        return RawMatrix(
            self.read(catalog.spark, feed_dir, name),
            catalog.width(AXIS_BY_MATRIX[name]),
        )

    def run(self, out: Output, **writers: DataStreamWriter) -> None:
        """Run the queries concurrently, checkpointing each under its name. Stop all of them if one fails."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        queries = []
        try:
            with _override_state_settings(
                out.spark, self.partitions or get_parallelism(out.spark)
            ):
                for name, writer in writers.items():
                    checkpoint = f"{out.folder}/checkpoints/{name}"
                    queries.append(
                        writer.option("checkpointLocation", checkpoint)
                        .trigger(**trigger)
                        .start()
                    )
            while not all([query.awaitTermination(1) for query in queries]):
                pass
        finally:
            for query in queries:
                query.stop()


@contextmanager
def _override_state_settings(spark: SparkSession, partitions: int) -> Iterator[None]:
    """Temporarily apply state store settings. Queries copy them at startup, so they can be restored right after."""
    settings = {
        key: spark.conf.get(key, default) for key, default in STATE_SETTINGS.items()
    }
    settings["spark.sql.shuffle.partitions"] = str(partitions)
    with ExitStack() as stack:
        for key, value in settings.items():
            stack.enter_context(session_setting(spark, key, value))
        yield


def deduplicate_locally(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate within each Arrow batch before the shuffle, so a heavily repeated message cannot cause skew."""

    def deduplicate_batches(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            yield batch.take(np.unique(batch[key], return_index=True)[1])

    return df.mapInArrow(deduplicate_batches, df.schema)


def deduplicate_stream(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate by ``key`` without a watermark. The state stores only keys, and they never expire."""
    return deduplicate_locally(df, key).dropDuplicates([key])


def push_down_projection(
    stream: Matrix, axes: Axes
) -> tuple[DataFrame, Callable[[DataFrame], Features]]:
    """Return the input stream for stateful operators and a function that converts its batches to features.

    Features are much smaller than raw rows, so the stream is projected first. Axes too large to broadcast need a
    batch-only shuffle; in that case full rows are passed through and each micro-batch is projected instead.
    """
    if axes.by_feature.fits_broadcast:
        features = project(stream, axes)
        return features.rows, features.with_rows
    return stream.rows, lambda batch_df: project(stream.with_rows(batch_df), axes)


def build_update_writer(
    table: Table, df: DataFrame, process_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Build a writer that calls ``process_batch(batch_df, batch_id)`` for each batch not yet committed to ``table``.

    As its last step, ``process_batch`` must write ``table`` with that batch id.
    """

    def process_if_uncommitted(batch_df: DataFrame, batch_id: int) -> None:
        if table.includes(batch_id):
            # A replayed batch must still be fully consumed, or the streaming state would not advance.
            batch_df.write.format("noop").mode("append").save()
        else:
            process_batch(batch_df, batch_id)

    return df.writeStream.foreachBatch(process_if_uncommitted)


def build_append_writer(
    df: DataFrame, path: str, *partition_by: str
) -> DataStreamWriter:
    """Build a writer that appends Parquet through Spark's file sink, whose metadata log gives exactly-once output."""
    return (
        df.writeStream.format("parquet").option("path", path).partitionBy(*partition_by)
    )


def read_committed_rows(df: DataFrame, path: str) -> DataFrame:
    """Read the rows of the stream ``df`` committed so far by its ``build_append_writer`` sink."""
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
