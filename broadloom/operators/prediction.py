"""Apply linear models to feature rows. Predictions are never clipped.

The full rows-by-targets output can be far larger than any input, so each output format has its own operator,
which moves only the data that format needs.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, floor

from broadloom.functions import vectors
from broadloom.kernels.batches import (
    build_labelled_batch,
    build_list_array,
    slice_by_output_size,
    stacked,
)
from broadloom.matrix import Features
from broadloom.operators.axes import build_feature_batch, assemble_features
from broadloom.operators.keyed import join_lookup, top_n_per_group
from broadloom.operators.models import Kernel, build_output_schema
from broadloom.operators.regression import LinearModels, to_weight_matrix

LONG_SCHEMA = "target_index int, prediction double"
CHUNK_SCHEMA = "gene_block int, predictions array<double>"
SUMMARY_SCHEMA = "n int, total double, low double, high double, squares double"

# Round predictions to this many decimals when ranking, so that floating-point noise cannot break ties.
RANK_DECIMALS = 9
# Number of consecutive targets whose predictions are stored in one chunk.
TARGETS_PER_CHUNK = 1024


def _make_prediction_kernel(
    build_output: Callable[[pa.RecordBatch, np.ndarray, np.ndarray], pa.RecordBatch],
) -> Kernel:
    """Create a kernel that calls ``build_output`` with each batch, the page's targets and the prediction matrix."""

    def kernel(page: pa.Table, batches: Iterator[pa.RecordBatch]):
        targets = page["target_index"].to_numpy()
        weights = np.ascontiguousarray(to_weight_matrix(page).T)
        for batch in slice_by_output_size(batches, len(page)):
            yield build_output(
                batch,
                targets,
                np.column_stack([np.ones(len(batch)), stacked(batch["features"])])
                @ weights,
            )

    return kernel


def _apply_models(
    features: Features, models: LinearModels, build_output, extra_schema: str
) -> DataFrame:
    models.check_size(features.size)
    schema = build_output_schema(features.rows, features.label_columns, extra_schema)
    return models.paged.apply(
        features.rows, _make_prediction_kernel(build_output), schema
    )


def predict(features: Features, models: LinearModels) -> DataFrame:
    """Return one row per feature row and target, with the label columns, ``target_index`` and ``prediction``."""
    label_cols = features.label_columns

    def build_output(batch, targets, predictions):
        target_indices = np.tile(targets, len(batch))
        return build_labelled_batch(
            batch,
            label_cols,
            len(targets),
            target_index=target_indices,
            prediction=predictions.ravel(),
        )

    return _apply_models(features, models, build_output, LONG_SCHEMA)


def predict_vectors(features: Features, models: LinearModels) -> Features:
    """Replace each row's features with a vector of its predictions in target order."""
    models.check_size(features.size)
    label_cols = features.label_columns
    kernel = _make_prediction_kernel(
        lambda batch, targets, predictions: build_feature_batch(
            batch, label_cols, targets[0], predictions
        )
    )
    return Features(
        assemble_features(models.paged, features.rows, label_cols, kernel),
        len(models.targets),
    )


def to_summary_columns(first_target: int, predictions: np.ndarray) -> dict:
    """Summarise each row's predictions for consecutive targets into the ``SUMMARY_SCHEMA`` columns."""
    return {
        "n": np.full(len(predictions), predictions.shape[1], np.int32),
        "total": predictions.sum(axis=1),
        "low": predictions.min(axis=1),
        "high": predictions.max(axis=1),
        "squares": np.einsum("ij,ij->i", predictions, predictions),
    }


def predict_chunks(features: Features, models: LinearModels) -> DataFrame:
    """Return all predictions in chunks; ``predictions[i]`` is for target ``gene_block * TARGETS_PER_CHUNK + i``."""
    if tuple(models.targets) != tuple(range(len(models.targets))):
        raise ValueError("runs of predictions need all targets from 0 on")
    label_cols = features.label_columns

    def build_output(batch, targets, predictions):
        blocks, offsets, lengths = np.unique(
            targets // TARGETS_PER_CHUNK, return_index=True, return_counts=True
        )
        columns = {"first_target": targets[offsets], "gene_block": blocks}
        columns = {
            name: np.tile(values, len(batch)) for name, values in columns.items()
        }
        columns["predictions"] = build_list_array(
            np.tile(lengths, len(batch)), predictions.ravel()
        )
        return build_labelled_batch(batch, label_cols, len(blocks), **columns)

    chunks_df = _apply_models(
        features, models, build_output, f"first_target int, {CHUNK_SCHEMA}"
    )
    if models.paged.pages > 1:
        merged_predictions = vectors.concat_ordered(
            "first_target", "predictions"
        ).alias("predictions")
        chunks_df = chunks_df.groupBy(*label_cols, "gene_block").agg(merged_predictions)
    return chunks_df.drop("first_target")


def look_up_predictions(chunks_df: DataFrame, targets: Iterable[int]) -> DataFrame:
    """Return ``row_index``, ``target_index`` and ``prediction`` for ``targets``, reading only their chunks."""
    target_indices = sorted(set(map(int, targets)))
    chunk_targets = F.filter(
        vectors.int_array_literal(target_indices),
        lambda target: floor(target / TARGETS_PER_CHUNK) == col("gene_block"),
    )
    chunks_df = chunks_df.where(
        col("gene_block").isin(
            {target // TARGETS_PER_CHUNK for target in target_indices}
        )
    )
    exploded_df = chunks_df.withColumn("target_index", explode(chunk_targets))
    return exploded_df.selectExpr(
        "row_index",
        "target_index",
        f"predictions[target_index % {TARGETS_PER_CHUNK}] AS prediction",
    )


def summarise_chunks(chunks_df: DataFrame) -> DataFrame:
    """Summarise stored prediction chunks per row using ``merge_row_summaries``."""
    exploded_df = chunks_df.selectExpr("row_index", "explode(predictions) AS total")
    return merge_row_summaries(
        exploded_df.selectExpr(
            "*", "1 AS n", "total AS low", "total AS high", "total * total AS squares"
        )
    )


def merge_row_summaries(partials_df: DataFrame) -> DataFrame:
    """Merge partial ``SUMMARY_SCHEMA`` aggregates into each row's count, mean, min, max and sum of squares."""
    return partials_df.groupBy("row_index").agg(
        expr("int(sum(n)) AS n_genes"),
        expr("sum(total) / sum(n) AS mean_prediction"),
        expr("min(low) AS min_prediction"),
        expr("max(high) AS max_prediction"),
        expr("sum(squares) AS sum_squares"),
    )


def predict_top_targets(
    features: Features, models: LinearModels, count: int
) -> DataFrame:
    """Return each row's top ``count`` predictions with their ``rank``, breaking ties by the lower target index."""
    label_cols = features.label_columns

    def build_output(batch, targets, predictions):
        k = min(count, len(targets))
        thresholds = (
            np.partition(predictions, -k, axis=1)[:, -k] - 2 * 10.0**-RANK_DECIMALS
        )
        rows, cols = np.divmod(
            np.flatnonzero(predictions >= thresholds[:, None]), len(targets)
        )
        order = np.lexsort((cols, -predictions[rows, cols].round(RANK_DECIMALS), rows))
        top_indices = order[
            (
                np.searchsorted(rows, np.arange(len(batch)))[:, None] + np.arange(k)
            ).ravel()
        ]
        return build_labelled_batch(
            batch,
            label_cols,
            k,
            rank=np.tile(np.arange(1, k + 1, dtype=np.int32), len(batch)),
            target_index=targets[cols[top_indices]],
            prediction=predictions[rows[top_indices], cols[top_indices]],
        )

    top_per_page_df = _apply_models(
        features, models, build_output, f"rank int, {LONG_SCHEMA}"
    )
    if models.paged.pages == 1:
        return top_per_page_df
    order_by = f"round(prediction, {RANK_DECIMALS}) DESC, target_index"
    return top_n_per_group(top_per_page_df, ", ".join(label_cols), order_by, count)


def predict_requested_targets(
    features: Features, models: LinearModels, spread_by: str
) -> DataFrame:
    """Predict only the target in each row's ``target_index``, returning null if the features or model are missing."""
    models.check_size(features.size)
    models_df = models.table.select("target_index", "intercept", "coefficients")
    lookup_bytes = len(models.targets) * models.model_bytes
    joined_df = join_lookup(
        features.rows, models_df, "target_index", spread_by, lookup_bytes=lookup_bytes
    )
    prediction = col("intercept") + vectors.dot("features", "coefficients", models.size)
    return joined_df.select(*features.label_columns, prediction.alias("prediction"))


def preview_predictions(predictions_df: DataFrame, count: int = 20) -> DataFrame:
    """Return the first ``count`` predictions for each target by ``row_index``."""
    return top_n_per_group(predictions_df, "target_index", "row_index", count).drop(
        "rank"
    )
