"""A SparkSession tuned for these jobs. The library also works with any other session."""

from pyspark.sql import SparkSession

SETTINGS = {
    # A matrix row holds thousands of values, so decoding one megabyte on disk is already enough work for a task.
    "spark.sql.files.openCostInBytes": str(512 << 10),
    # The default of 4096 rows per batch would use gigabytes of memory for dense rows with 200,000 columns.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    # Python workers reuse buffers of this size; larger ones would need a new memory mapping for every batch.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(8 << 20),
    # Iterative fits and streams repeat their query plans; the default cache of 100 classes would force recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create the SparkSession. If ``master`` is omitted, the launcher's setting is used."""
    builder = SparkSession.builder.appName("broadloom").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
