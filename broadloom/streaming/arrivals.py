"""Streaming jobs that process newly measured cells.

Messages can be redelivered at any time and measurements can be arbitrarily late, so no watermark is used:
processed ids are kept in state, and tables are updated when late rows arrive.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when
from pyspark.sql.streaming import DataStreamWriter

from broadloom.functions import sparse
from broadloom.matrix import Features, Matrix
from broadloom.operators.axes import Axes, project
from broadloom.operators.keyed import join_lookup
from broadloom.operators.prediction import predict
from broadloom.operators.statistics import profile_features
from broadloom.operators.upsert import get_latest_per_cell
from broadloom.plans.study import DEFAULT_GENES, PEAK_BLOCK, Study
from broadloom.sources.tables import Output, Table, collect_bucket_ids
from broadloom.streaming.feeds import (
    Pace,
    read_committed_rows,
    build_append_writer,
    push_down_projection,
    build_update_writer,
    deduplicate_stream,
)

FEED = "cell_arrivals"
PREDICTIONS_SCHEMA = (
    "arrival_id bigint, target_index int, cell_id string, prediction double"
)
CELL_FEATURES_SCHEMA = "bucket bigint, arrival_id bigint, cell_id string, measured_at timestamp_ntz, features array<double>"
DAILY_SCHEMA = "day date, feature_index int, n_rows bigint, total double"


def _build_feature_update_writer(
    table: Table,
    arrivals: Matrix,
    axes: Axes,
    process_batch: Callable[[Features, int], None],
) -> DataStreamWriter:
    """Build a writer that deduplicates arrivals and calls ``process_batch`` with each batch's features and id."""
    stream_df, get_features = push_down_projection(arrivals, axes)
    deduped_df = deduplicate_stream(stream_df, "arrival_id")
    return build_update_writer(
        table,
        deduped_df,
        lambda df, batch_id: process_batch(get_features(df), batch_id),
    )


def ingest_arrivals(
    spark: SparkSession,
    data_dir: str,
    feed_dir: str,
    out_dir: str,
    *,
    pace: Pace = Pace(),
) -> DataFrame:
    """Validate arriving cells and append each exactly once, either to the sparse matrix or to the quarantine.

    Both are ``area`` partitions of one table, subpartitioned by ``received_day``, so a batch commits to both
    atomically. Valid rows are stored in sparse form; quarantined rows are unchanged and have a ``reason``.
    """
    out = Output.of(spark, out_dir, "ingested_arrivals", "resume")
    raw = pace.read_matrix(Study(spark, data_dir), feed_dir, FEED)
    is_valid = expr("reason IS NULL")
    sparse_cols = sparse.drop_explicit_zeros()
    status_sql = "CASE WHEN reason IS NULL THEN 'stored' WHEN reason = 'non_finite' THEN reason ELSE 'malformed' END"
    validated_df = raw.rows.withColumn(
        "reason", sparse.get_invalid_reason(raw.width)
    ).withColumns(
        {
            "indices": when(is_valid, sparse_cols["indices"]).otherwise(col("indices")),
            "vals": when(is_valid, sparse_cols["vals"]).otherwise(col("vals")),
            "status": expr(status_sql),
            "area": expr("if(reason IS NULL, 'matrix', 'quarantine')"),
            "received_day": expr("date(received_at)"),
        }
    )
    path = f"{out.folder}/rows"
    pace.run(
        out,
        rows=build_append_writer(
            deduplicate_stream(validated_df, "arrival_id"), path, "area", "received_day"
        ),
    )
    nnz_sql = "if(status = 'stored', size(indices), NULL) AS nnz"
    return read_committed_rows(validated_df, path).selectExpr(
        "arrival_id", "cell_id", "received_day", "status", nnz_sql
    )


def predict_arrivals(
    spark: SparkSession,
    data_dir: str,
    feed_dir: str,
    out_dir: str,
    *,
    genes: Sequence[int] = DEFAULT_GENES,
    block_width: int = PEAK_BLOCK,
    pace: Pace = Pace(),
) -> DataFrame:
    """Append predictions of the given genes for every valid arrival, using previously stored axes and models."""
    out = Output.of(spark, out_dir, "arrival_predictions", "resume")
    study = Study(spark, data_dir, block_width, out)
    models = study.models(genes)
    raw = pace.read_matrix(study, feed_dir, FEED)
    table = out.table("predictions")
    cells = raw.clean().keeping("arrival_id", "cell_id")

    def append_predictions(features: Features, batch_id: int) -> None:
        table.write(predict(features, models), number=batch_id, append=True)

    pace.run(
        out,
        predictions=_build_feature_update_writer(
            table, cells, study.axes, append_predictions
        ),
        rejects=build_append_writer(
            deduplicate_stream(raw.rejects(), "arrival_id"), f"{out.folder}/rejects"
        ),
    )
    return table.read_or_empty(PREDICTIONS_SCHEMA)


def upsert_features(
    spark: SparkSession,
    data_dir: str,
    feed_dir: str,
    out_dir: str,
    *,
    buckets: int = 64,
    block_width: int = PEAK_BLOCK,
    pace: Pace = Pace(),
) -> DataFrame:
    """Upsert each cell's latest valid measurement into a feature table.

    The table has one row per cell after every batch. It is hash-partitioned by ``cell_id`` into ``buckets``, and
    a batch rewrites only the affected buckets. The upsert is idempotent, so no deduplication state is needed.
    """
    out = Output.of(spark, out_dir, "current_features", "resume")
    study = Study(spark, data_dir, block_width, out)
    table = out.table("features")
    table.check_properties({"buckets": buckets})
    axes = study.axes
    cells = (
        pace.read_matrix(study, feed_dir, FEED)
        .clean()
        .keeping("arrival_id", "cell_id", "measured_at")
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        bucketed_df = batch_df.where("cell_id IS NOT NULL").withColumn(
            "bucket", expr(f"pmod(xxhash64(cell_id), {buckets})")
        )
        updates_df = project(cells.with_rows(bucketed_df), axes).rows
        bucket_ids = collect_bucket_ids(bucketed_df)
        latest_df = get_latest_per_cell(
            updates_df.unionByName(
                table.read_or_empty(CELL_FEATURES_SCHEMA, bucket_ids)
            )
        )
        table.write(
            latest_df,
            number=batch_id,
            buckets=bucket_ids,
            properties={"buckets": buckets},
        )

    pace.run(out, features=build_update_writer(table, cells.rows, upsert_batch))
    features_df = Features(table.read_or_empty(CELL_FEATURES_SCHEMA), axes.size).long()
    return features_df.select("cell_id", "feature_index", "arrival_id", "value")


def watch_drift(
    spark: SparkSession,
    data_dir: str,
    feed_dir: str,
    out_dir: str,
    *,
    block_width: int = PEAK_BLOCK,
    pace: Pace = Pace(),
) -> DataFrame:
    """Track daily feature means and their ``shift`` from the training mean, in training standard deviations.

    Rows are grouped by event time (``measured_at``), so a late row always updates the day it was measured.
    """
    out = Output.of(spark, out_dir, "feature_drift", "resume")
    study = Study(spark, data_dir, block_width, out)
    daily_table = out.table("daily")
    baseline_df = out.store(
        "training_profile", profile_features(study.features("train_inputs"))
    ).drop("n_rows")
    cells = pace.read_matrix(study, feed_dir, FEED).clean()
    timestamped_cells = cells.where("measured_at IS NOT NULL").keeping(
        "arrival_id", "measured_at"
    )

    def update_daily_totals(features: Features, batch_id: int) -> None:
        new_df = features.long().selectExpr(
            "date(measured_at) AS day",
            "feature_index",
            "1L AS n_rows",
            "value AS total",
        )
        grouped = new_df.unionByName(daily_table.read_or_empty(DAILY_SCHEMA)).groupBy(
            "day", "feature_index"
        )
        daily_table.write(
            grouped.agg(expr("sum(n_rows) AS n_rows"), expr("sum(total) AS total")),
            number=batch_id,
        )

    pace.run(
        out,
        daily=_build_feature_update_writer(
            daily_table, timestamped_cells, study.axes, update_daily_totals
        ),
    )
    daily_df = daily_table.read_or_empty(DAILY_SCHEMA)
    return join_lookup(
        daily_df, baseline_df, "feature_index", "day", lookup_bytes=32 * study.axes.size
    ).selectExpr(
        "day",
        "feature_index",
        "n_rows",
        "total / n_rows AS mean_value",
        "(total / n_rows - mean) / nullif(sqrt(variance), 0) AS shift",
    )
