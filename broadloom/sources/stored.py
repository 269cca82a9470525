"""Store and load matrices, features and models along with the metadata needed to reuse them."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, mode

from broadloom.cluster import repartition_if_small, coalesce_partitions, session_setting
from broadloom.functions import sparse, vectors
from broadloom.matrix import Blocking, Features, Matrix, RawMatrix
from broadloom.operators.axes import Axes
from broadloom.operators.layout import assemble_scores
from broadloom.operators.nonlinear import Network
from broadloom.operators.regression import LinearModels
from broadloom.sources.tables import Output, Table

# For rows of 100 KB or more. Small row groups keep writer and reader memory usage low.
LARGE_VALUE_PARQUET_OPTIONS = {
    "parquet.enable.dictionary": False,
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 2,
}


def store_matrix(out: Output, name: str, matrix: Matrix) -> Matrix:
    return Matrix(
        out.store(name, matrix.compact().rows, {"width": matrix.width}),
        matrix.width,
        is_compact=True,
    )


def load_matrix(table: Table) -> Matrix:
    return Matrix(table.read(), table.properties["width"], is_compact=True)


def axes_properties(blocking: Blocking, per_block: int) -> dict:
    return {
        "width": blocking.width,
        "block_width": blocking.block_width,
        "per_block": per_block,
    }


def store_axes(out: Output, name: str, axes: Axes) -> Axes:
    return axes.with_table(
        out.store(name, axes.table, axes_properties(axes.blocking, axes.per_block))
    )


def load_axes(table: Table) -> Axes:
    properties = table.properties
    return Axes(
        table.read(),
        Blocking(properties["width"], properties["block_width"]),
        properties["per_block"],
    )


def store_features(out: Output, name: str, features: Features) -> Features:
    """Store features, coalescing first to avoid small files since they are much smaller than the source matrix."""
    return features.with_rows(
        out.store(name, coalesce_partitions(features.rows), {"size": features.size})
    )


def load_features(table: Table) -> Features:
    return _validate_features(table.read(), table.path)


def read_features(
    spark: SparkSession, path: str, key: str = "row_index", vector_col: str = "features"
) -> Features:
    """Read features from a plain Parquet directory. ``vector_col`` may contain arrays or MLlib vectors."""
    df = spark.read.parquet(path)
    values = (
        vectors.from_mllib(vector_col)
        if isinstance(df.schema[vector_col].dataType, VectorUDT)
        else col(vector_col)
    )
    features_df = df.select(
        col(key).cast("bigint").alias("row_index"),
        values.cast("array<double>").alias("features"),
    )
    return _validate_features(features_df, path)


def unpack_vectors(df: DataFrame, size: int | None = None) -> Features:
    """Extract valid vectors from ``rowIndex`` and ``features``, a plain struct with the fields of an MLlib vector.

    Valid vectors are well-formed, finite and of length ``size``, which defaults to the most frequent length.
    """
    vectors_df = df.where(
        "features.type = 1 OR (features.type = 0 AND features.indices IS NOT NULL)"
    ).selectExpr(
        "rowIndex AS row_index",
        "if(features.type = 1, array_size(features.values), features.size) AS size",
        "if(features.type = 0, features.indices, NULL) AS indices",
        "features.values AS vals",
    )
    if not (
        size := size or vectors_df.agg(mode("size", deterministic=True)).first()[0]
    ):
        raise ValueError("there are no usable vectors")
    cleaned = RawMatrix(vectors_df.where(col("size") == size), size).clean()
    return Features(
        cleaned.rows.select("row_index", sparse.to_dense_array(size).alias("features")),
        size,
    )


def with_origin(features: Features) -> Features:
    """Use the first row as the origin for computing sums, since external features may be far from zero."""
    (first_vector,) = features.rows.selectExpr("min_by(features, row_index)").first()
    return replace(features, origin=tuple(first_vector or ()))


def _validate_features(df: DataFrame, path: str) -> Features:
    """Check that all vectors have the same nonzero length, and return features with the first row as the origin."""
    length_expr = "coalesce(array_size(features), 0)"
    agg_exprs = (
        f"min({length_expr})",
        f"max({length_expr})",
        "min_by(features, row_index)",
    )
    min_length, max_length, first_vector = df.selectExpr(*agg_exprs).first()
    if not min_length or min_length != max_length:
        raise ValueError(
            f"{path} must hold vectors of one length, but has lengths from {min_length} to {max_length}"
        )
    return Features(df, max_length, tuple(first_vector))


def as_mllib(features: Features) -> DataFrame:
    """Return the feature rows with ``features`` as an MLlib vector, for use with Spark ML estimators."""
    return features.rows.withColumn("features", vectors.to_mllib("features"))


def store_block_scores(
    out: Output, name: str, scores: DataFrame, n_blocks: int, per_block: int
) -> None:
    """Write scores partitioned by ``block_number``. A large block is split across several files."""
    properties = {"n_blocks": n_blocks, "per_block": per_block}
    out.write(
        name,
        repartition_if_small(scores, "block_number"),
        properties,
        partition_by=["block_number"],
    )


def assemble_block_scores(table: Table) -> Features:
    """Assemble stored block scores into one vector per row, keeping only rows present in every block."""
    return assemble_scores(table.read(), **table.properties)


def _to_ranges(indices: Sequence[int]) -> list[list[int]]:
    ranges = []
    for index in indices:
        if ranges and ranges[-1][1] == index:
            ranges[-1][1] += 1
        else:
            ranges.append([index, index + 1])
    return ranges


def model_properties(models: LinearModels) -> dict:
    return {"size": models.size, "targets": _to_ranges(models.targets)}


def store_models(out: Output, name: str, models: LinearModels) -> LinearModels:
    return models.with_table(out.store(name, models.table, model_properties(models)))


def load_models(table: Table) -> LinearModels:
    properties = table.properties
    targets = tuple(
        index for start, end in properties["targets"] for index in range(start, end)
    )
    return LinearModels(table.read(), targets, properties["size"])


def merge_models(table: Table, models: LinearModels) -> LinearModels:
    """Atomically upsert ``models`` into the table by target index."""
    if table.finished:
        existing = load_models(table)
        existing.check_size(models.size)
        replace_predicate = " OR ".join(
            f"target_index BETWEEN {start} AND {end - 1}"
            for start, end in _to_ranges(models.targets)
        )
        merged_df = existing.table.where(f"NOT ({replace_predicate})").unionByName(
            models.table
        )
        models = LinearModels(
            merged_df, sorted({*existing.targets, *models.targets}), models.size
        )
    table.write(models.table, properties=model_properties(models))
    return models.with_table(table.read())


def store_prediction_chunks(out: Output, name: str, chunks: DataFrame) -> DataFrame:
    """Store prediction chunks partitioned by ``gene_block``, without sorting. Constant genes compress well."""
    with session_setting(out.spark, "spark.sql.maxConcurrentOutputFileWriters", "32"):
        options = {"parquet.block.size": 4 << 20, "compression": "zstd"}
        return out.store(name, chunks, partition_by=["gene_block"], options=options)


def store_network(out: Output, network: Network) -> Network:
    hidden = store_models(out, "hidden_layer", network.hidden)
    return Network(
        hidden, store_models(out.after("hidden_layer"), "output_layer", network.output)
    )


def load_network(out: Output) -> Network:
    return Network(
        load_models(out.table("hidden_layer")), load_models(out.table("output_layer"))
    )
