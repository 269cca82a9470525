"""Jobs that sample cells. Samples are deterministic for a given seed, regardless of partitioning or row order."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from broadloom.cluster import materialized, run_concurrently
from broadloom.matrix import Matrix
from broadloom.operators import sampling
from broadloom.operators.keyed import join_lookup
from broadloom.operators.positions import with_positions
from broadloom.plans.study import SEED, Study, build_job_output
from broadloom.sources.catalog import TRAINING_MATRICES
from broadloom.sources.stored import store_matrix


def sample_rows(
    spark: SparkSession,
    data_dir: str,
    *,
    name: str = "train_inputs",
    n_rows: int = 100,
    seed: int = SEED,
) -> DataFrame:
    """Sample exactly ``n_rows`` well-formed rows with all matrix columns, indexed in sampling order."""
    matrix = Study(spark, data_dir).matrix(name).well_formed().keeping("row_index")
    sampled_df = sampling.sample(
        matrix.rows, "row_index", n_rows, seed, "new_position", in_draw_order=True
    )
    return matrix.with_rows(sampled_df).sparse_vectors(
        "int(new_position) AS new_position", "row_index"
    )


def sample_paired_cells(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    one_in: int = 10,
    seed: int = SEED,
    mode: str = "error",
) -> DataFrame:
    """Sample ``1 / one_in`` of the clean pairs and store their inputs and targets with matching new row indices."""
    study = Study(spark, data_dir)
    out = build_job_output(
        spark,
        data_dir,
        out_dir,
        "paired_sample",
        mode,
        *TRAINING_MATRICES,
        one_in=one_in,
        seed=seed,
    )
    matrices = {name: study.matrix(name).clean() for name in TRAINING_MATRICES}
    inputs_df, targets_df = (
        matrix.rows.select("row_index") for matrix in matrices.values()
    )
    pair_keys_df = materialized(inputs_df.hint("merge").join(targets_df, "row_index"))
    n_pairs = pair_keys_df.count()
    is_sampled = sampling.build_sample_predicate(
        pair_keys_df, "row_index", -(-n_pairs // one_in), seed
    )
    positions_df, n_sampled = with_positions(
        pair_keys_df.where(is_sampled), "row_index", "new_row"
    )

    def store_sample(name: str, matrix: Matrix) -> DataFrame:
        sampled_df = join_lookup(
            matrix.rows.where(is_sampled),
            positions_df,
            "row_index",
            "row_index",
            "inner",
            24 * n_sampled,
        )
        return store_matrix(out, name, matrix.with_rows(sampled_df)).rows

    inputs_df, targets_df = run_concurrently(
        spark, *(partial(store_sample, *item) for item in matrices.items())
    )
    input_summary_df = inputs_df.selectExpr(
        "new_row",
        f"{n_pairs}L AS n_pairs",
        "row_index",
        "cell_id",
        "size(vals) AS input_nnz",
    )
    return input_summary_df.join(
        targets_df.selectExpr("new_row", "size(vals) AS target_nnz"), "new_row"
    )


def sample_rows_per_donor(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    per_donor: int = 20,
    seed: int = SEED,
    mode: str = "error",
) -> DataFrame:
    """Store a stratified sample of up to ``per_donor`` clean cells per donor, so that large donors do not dominate."""
    out = build_job_output(
        spark,
        data_dir,
        out_dir,
        "donor_sample",
        mode,
        "train_inputs",
        per_donor=per_donor,
        seed=seed,
    )
    matrix = Study(spark, data_dir).clean("train_inputs", "cell_id", "donor_id")
    keys_df = materialized(
        matrix.rows.select("donor_id", "row_index").where("donor_id IS NOT NULL")
    )
    donor_counts_df = keys_df.groupBy("donor_id").agg(expr("count(1) AS donor_rows"))
    sampled_keys_df = sampling.sample_per_group(
        keys_df, "donor_id", "row_index", per_donor, seed
    )
    sampled_keys_df = materialized(sampled_keys_df.join(donor_counts_df, "donor_id"))
    sampled_df = join_lookup(
        matrix.rows, sampled_keys_df.drop("donor_id"), "row_index", "row_index", "inner"
    ).hint("rebalance")
    stored_matrix = store_matrix(out, "train_inputs", matrix.with_rows(sampled_df))
    return stored_matrix.rows.select(
        "donor_id", "draw", "donor_rows", "row_index", "cell_id"
    )
