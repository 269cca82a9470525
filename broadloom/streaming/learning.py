"""Streaming jobs that update models incrementally as training rows arrive, without rereading earlier batches.

Each job keeps running statistics in a table that is overwritten and tagged with the batch id. A batch replayed
after a restart is recognised by its id and is not counted twice.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from broadloom.cluster import cached
from broadloom.functions import sparse, vectors
from broadloom.matrix import Blocking, Features, Matrix
from broadloom.operators import regression
from broadloom.operators.axes import project
from broadloom.operators.block_pca import BlockScatter
from broadloom.operators.moments import Moments, Pairs
from broadloom.operators.statistics import profile_features
from broadloom.operators.whole_matrix import update_axes
from broadloom.plans.study import (
    GENE_AXES,
    GENE_BLOCK,
    DEFAULT_GENES,
    PEAK_BLOCK,
    Study,
)
from broadloom.sources.stored import (
    LARGE_VALUE_PARQUET_OPTIONS,
    axes_properties,
    load_axes,
    model_properties,
)
from broadloom.sources.tables import Output, collect_bucket_ids
from broadloom.streaming.feeds import Pace, build_update_writer

# Bucket pending rows by row index range, since feeds arrive mostly in order. Distant ranges can share a bucket.
PENDING_BUCKET_SQL = "pmod(shiftright(row_index, 14), 4096)"
PENDING_SCHEMA = "row_index bigint, features array<double>, expression array<double>"


def _read_clean_feed(study: Study, feed_dir: str, name: str, pace: Pace) -> Matrix:
    return pace.read_matrix(study, feed_dir, name).clean().keeping("row_index")


def track_block_axes(
    spark: SparkSession,
    data_dir: str,
    feed_dir: str,
    out_dir: str,
    *,
    name: str = "train_targets",
    block_width: int = GENE_BLOCK,
    per_block: int = GENE_AXES,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain each block's exact principal axes over all rows received, and return a summary of the latest axes."""
    out = Output.of(spark, out_dir, f"block_axes/{name}", "resume")
    feed = _read_clean_feed(Study(spark, data_dir), feed_dir, name, pace)
    scatter_table = out.table("scatter")
    axes_table = out.table("axes")
    properties = {"width": feed.width, "block_width": block_width}
    scatter_table.check_properties(properties)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        merged = BlockScatter.of(
            feed.with_rows(batch_df),
            block_width,
            scatter_table.read() if scatter_table.finished else None,
        )
        scatter_table.write(
            merged.stripes,
            number=batch_id,
            properties=properties,
            options=LARGE_VALUE_PARQUET_OPTIONS,
        )
        stripes_df = scatter_table.read()
        if axes_table.finished or not stripes_df.where("n_rows > 1").isEmpty():
            axes = BlockScatter(stripes_df, Blocking(feed.width, block_width)).axes(
                per_block
            )
            axes_table.write(
                axes.table,
                number=batch_id,
                properties=axes_properties(axes.blocking, axes.per_block),
            )

    pace.run(out, axes=build_update_writer(axes_table, feed.rows, process_batch))
    if not axes_table.finished:
        raise ValueError("principal axes need at least two rows")
    return axes_table.read().select(
        "block_id", "component", "n_rows", "eigenvalue", "mean_score"
    )


def track_global_axes(
    spark: SparkSession,
    data_dir: str,
    feed_dir: str,
    out_dir: str,
    *,
    name: str = "train_inputs",
    components: int = 8,
    reserve: int = 16,
    pace: Pace = Pace(),
) -> DataFrame:
    """Incrementally approximate the principal axes of the full-width matrix, then evaluate them on the full table.

    ``reserve`` extra axes are tracked so that a direction can accumulate variance before it becomes a top component.
    """
    study = Study(spark, data_dir)
    out = Output.of(spark, out_dir, f"global_axes/{name}", "resume")
    feed = _read_clean_feed(study, feed_dir, name, pace)
    axes_table = out.table("axes")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        prev_axes = load_axes(axes_table) if axes_table.finished else None
        axes = update_axes(
            prev_axes,
            feed.with_rows(batch_df),
            min(components + reserve, feed.width),
            seed=batch_id,
        )
        axes_table.write(
            axes.table,
            number=batch_id,
            properties=axes_properties(axes.blocking, axes.per_block),
        )

    pace.run(out, axes=build_update_writer(axes_table, feed.rows, process_batch))
    if not axes_table.finished or axes_table.read().where("n_rows > 1").isEmpty():
        raise ValueError("principal axes need at least two rows")
    profile_df = profile_features(
        project(study.clean(name), load_axes(axes_table).leading(components))
    )
    sorted_axes_sql = (
        "sort_array(collect_list(struct(variance, n_rows)), false) AS axes"
    )
    ranked_df = profile_df.selectExpr(sorted_axes_sql, "sum(variance) AS kept")
    components_df = ranked_df.selectExpr(
        "posexplode(axes) AS (component, axis)", "kept"
    )
    return components_df.selectExpr(
        "component", "axis.n_rows", "axis.variance", "kept AS kept_variance"
    )


def _merge_pending_pairs(
    features: Features, expression_df: DataFrame, pending_df: DataFrame
) -> DataFrame:
    """Merge new and pending rows by ``row_index``. ``features`` or ``expression`` is null until that side arrives."""
    combined_df = features.rows.unionByName(
        expression_df, allowMissingColumns=True
    ).unionByName(pending_df)
    agg_exprs = (
        expr(f"any_value({column}, true) AS {column}")
        for column in ("features", "expression")
    )
    return combined_df.groupBy("row_index").agg(*agg_exprs)


def track_gene_models(
    spark: SparkSession,
    data_dir: str,
    feed_dir: str,
    out_dir: str,
    *,
    genes: Sequence[int] = DEFAULT_GENES,
    block_width: int = PEAK_BLOCK,
    pace: Pace = Pace(),
) -> DataFrame:
    """Refit models for the given genes as inputs and targets arrive in separate feeds, joined on ``row_index``.

    An unmatched row is buffered indefinitely, storing only its features or selected gene values. Once matched, it
    is added to the running sums and evicted, so the state holds only unmatched rows. Each batch reads and rewrites
    only the pending rows in the affected row index buckets.
    """
    out = Output.of(spark, out_dir, "tracked_models", "resume")
    study = Study(spark, data_dir, block_width, out)
    inputs, targets = (
        _read_clean_feed(study, feed_dir, name, pace)
        for name in ("train_inputs", "train_targets")
    )
    gene_indices = targets.checked_positions(genes)
    axes = study.axes
    pending_table = out.table("waiting")
    sums_table = out.table("sums")
    models_table = out.table("models")
    properties = {"genes": list(gene_indices)}
    sums_table.check_properties(properties)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        features = project(
            inputs.with_rows(batch_df.where("expression IS NULL").drop("expression")),
            axes,
        )
        targets_df = batch_df.where("expression IS NOT NULL").select(
            "row_index", "expression"
        )
        is_matched = "features IS NOT NULL AND expression IS NOT NULL"
        bucket_ids = collect_bucket_ids(
            batch_df.withColumn("bucket", expr(PENDING_BUCKET_SQL))
        )
        with cached(
            _merge_pending_pairs(
                features,
                targets_df,
                pending_table.read_or_empty(PENDING_SCHEMA, bucket_ids),
            )
        ) as merged_df:
            target_cols = {
                "indices": vectors.int_array_literal(gene_indices),
                "vals": col("expression"),
            }
            moments = Moments.of(
                Pairs(
                    features.with_rows(
                        merged_df.where(is_matched).withColumns(target_cols)
                    ),
                    gene_indices,
                )
            )
            if sums_table.finished:
                moments = moments.with_table(
                    moments.table.unionByName(sums_table.read())
                ).merged()
            # Write the sums first: until the pending rows are also replaced, a replay produces the same pairs.
            sums_table.write(moments.table, number=batch_id, properties=properties)
            unmatched_df = merged_df.where(f"NOT ({is_matched})").withColumn(
                "bucket", expr(PENDING_BUCKET_SQL)
            )
            pending_table.write(unmatched_df, number=batch_id, buckets=bucket_ids)
        moments = moments.with_table(sums_table.read())
        if models_table.finished or not moments.table.isEmpty():
            models = regression.fit_linear(moments)
            models_table.write(
                models.table, number=batch_id, properties=model_properties(models)
            )

    expression_df = targets.rows.select(
        "row_index", sparse.select_values(gene_indices).alias("expression")
    )
    pace.run(
        out,
        models=build_update_writer(
            models_table,
            inputs.rows.unionByName(expression_df, allowMissingColumns=True),
            process_batch,
        ),
    )
    terms_df = regression.terms(models_table.read_or_empty(regression.MODEL_SCHEMA))
    return terms_df.select("target_index", "term", "n_rows", "coefficient")
