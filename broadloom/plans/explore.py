"""Exploratory analysis jobs: peak-gene correlations, marker genes, nearest neighbours and cell clustering."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from broadloom.cluster import materialized
from broadloom.operators.clustering import cluster
from broadloom.operators.keyed import join_lookup, top_n_per_group
from broadloom.operators.markers import find_top_markers
from broadloom.operators.neighbours import find_nearest_neighbours
from broadloom.operators.prediction import RANK_DECIMALS
from broadloom.operators.statistics import compute_column_correlations
from broadloom.plans.study import (
    DEFAULT_GENES,
    PEAK_BLOCK,
    SEED,
    Study,
    build_job_output,
)


def peak_gene_correlation(
    spark: SparkSession,
    data_dir: str,
    *,
    genes: Sequence[int] = DEFAULT_GENES,
    count: int = 20,
) -> DataFrame:
    """Find the peaks whose accessibility has the highest absolute correlation with each given gene."""
    study = Study(spark, data_dir)
    correlations_df = compute_column_correlations(
        study.clean("train_inputs"), study.clean("train_targets"), genes
    )
    top_peaks_df = top_n_per_group(
        correlations_df,
        "target_index",
        f"round(abs(correlation), {RANK_DECIMALS}) DESC, col_index",
        count,
    )
    labelled_df = study.with_labels(top_peaks_df, "peaks", "col_index", "target_index")
    return labelled_df.select(
        "target_index", "rank", "col_index", "coordinate", "correlation"
    )


def donor_marker_genes(
    spark: SparkSession, data_dir: str, *, count: int = 20
) -> DataFrame:
    """Find the top marker genes for each donor, to identify targets with a donor effect.

    ``auc`` is the probability that a training pair from this donor has higher expression of the gene than one from
    another donor; ties count as 0.5.
    """
    study = Study(spark, data_dir)
    donors_df = (
        study.clean("train_inputs", "donor_id")
        .rows.select("row_index", "donor_id")
        .dropna()
    )
    targets = study.clean("train_targets")
    joined_df = join_lookup(
        targets.rows, materialized(donors_df), "row_index", "row_index", "inner"
    )
    markers_df = find_top_markers(
        targets.with_rows(joined_df), "donor_id", count
    ).withColumnRenamed("col_index", "target_index")
    labelled_df = study.with_labels(
        materialized(markers_df), "genes", "target_index", "donor_id"
    )
    return labelled_df.select(
        "donor_id",
        "rank",
        "target_index",
        "gene_id",
        "n_rows",
        "auc",
        "mean_value",
        "other_mean",
    )


def nearest_train_cells(
    spark: SparkSession,
    data_dir: str,
    *,
    count: int = 15,
    gene: int = DEFAULT_GENES[0],
    recall: float = 0.97,
    block_width: int = PEAK_BLOCK,
) -> DataFrame:
    """Find each test cell's nearest training pairs in feature space, with their expression of one gene.

    The search is approximate: a trial run calibrates the search breadth needed to reach the target ``recall``.
    """
    study = Study(spark, data_dir, block_width)
    pairs = study.pairs([gene], with_zeros=True)
    pairs = pairs.with_rows(materialized(pairs.rows))
    neighbours_df = find_nearest_neighbours(
        study.features("test_inputs"), pairs.features, count, recall
    )
    expression_df = pairs.rows.selectExpr("row_index AS neighbour", "vals[0] AS target")
    joined_df = join_lookup(
        materialized(neighbours_df), expression_df, "neighbour", "row_index"
    )
    return joined_df.selectExpr(
        "row_index", "rank", "neighbour AS train_row_index", "distance", "target"
    )


def cluster_cells(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    clusters: int = 10,
    block_width: int = PEAK_BLOCK,
    seed: int = SEED,
    mode: str = "error",
) -> DataFrame:
    """Cluster the training cells by their features and save the centroids.

    The clusters show which cell populations the dimensionality reduction preserves.
    """
    output = build_job_output(
        spark,
        data_dir,
        out_dir,
        "clusters",
        mode,
        "train_inputs",
        fit=(clusters, block_width, seed),
    )
    clustering = cluster(
        Study(spark, data_dir, block_width).features("train_inputs"), clusters, seed
    )
    output.write("means", clustering.means)
    return clustering.members
