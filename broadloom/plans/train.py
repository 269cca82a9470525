"""Jobs that regress gene expression on accessibility.

A pair is a clean input row and a clean target row with the same ``row_index``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from broadloom.operators import regression
from broadloom.operators.lasso import fit_lasso
from broadloom.operators.layout import unpivot_columns
from broadloom.operators.moments import Moments
from broadloom.plans.study import DEFAULT_GENES, PEAK_BLOCK, Study, build_job_output
from broadloom.sources.catalog import TRAINING_MATRICES
from broadloom.sources.stored import merge_models, store_features
from broadloom.sources.tables import Output


def training_set(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    gene: int = DEFAULT_GENES[0],
    block_width: int = PEAK_BLOCK,
    mode: str = "error",
) -> DataFrame:
    """Write a model-agnostic training table of each pair's feature vector and one gene's expression."""
    out = build_job_output(
        spark,
        data_dir,
        out_dir,
        f"training_sets/gene_{gene}",
        mode,
        *TRAINING_MATRICES,
        block_width=block_width,
    )
    pairs = Study(spark, data_dir, block_width).pairs([gene], with_zeros=True)
    training_features = pairs.features.with_rows(
        pairs.rows.selectExpr("row_index", "features", "vals[0] AS target")
    )
    stored_features = store_features(out, "pairs", training_features)
    return stored_features.long().select(
        "row_index", "feature_index", "value", "target"
    )


def fit_one_gene(
    spark: SparkSession,
    data_dir: str,
    *,
    gene: int = DEFAULT_GENES[0],
    block_width: int = PEAK_BLOCK,
) -> DataFrame:
    """Fit a linear model for one gene and report its coefficients, standard errors and goodness of fit."""
    return regression.build_fit_report(
        Moments.of(Study(spark, data_dir, block_width).pairs([gene]))
    ).drop("target_index")


def fit_all_genes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    genes: Sequence[int] | None = None,
    block_width: int = PEAK_BLOCK,
) -> DataFrame:
    """Fit models for ``genes`` (all genes by default) and upsert them by gene into the table in ``out_dir``.

    The first run also stores the axes, and later runs reuse them so that all stored models share one basis. The
    upsert is atomic, so an interrupted run can safely be retried.
    """
    out = Output.of(spark, out_dir, "gene_models", "resume")
    fitted_models = regression.fit_linear(
        Moments.of(Study(spark, data_dir, block_width, out).pairs(genes))
    )
    return regression.terms(
        merge_models(out.table("models"), fitted_models).table
    ).select("target_index", "term", "coefficient")


def fit_genes_per_donor(
    spark: SparkSession,
    data_dir: str,
    *,
    genes: Sequence[int] = DEFAULT_GENES,
    min_rows: int = 10,
    block_width: int = PEAK_BLOCK,
) -> DataFrame:
    """Fit per-donor models for ``genes`` on shared axes.

    Coefficients are null for donors with fewer than ``min_rows`` pairs.
    """
    pairs = (
        Study(spark, data_dir, block_width)
        .pairs(genes, "donor_id")
        .where("donor_id IS NOT NULL")
    )
    return regression.terms(
        regression.fit_per_group(Moments.of(pairs, ["donor_id"]))
    ).selectExpr(
        "donor_id",
        "target_index",
        "term",
        "n_rows",
        f"if(n_rows < {min_rows}, NULL, coefficient) AS coefficient",
    )


def lasso_on_peaks(
    spark: SparkSession,
    data_dir: str,
    *,
    gene: int = DEFAULT_GENES[0],
    penalty: float = 0.1,
) -> DataFrame:
    """Fit a lasso model for one gene directly on all raw peaks to select the few peaks that predict it."""
    study = Study(spark, data_dir)
    inputs = study.clean("train_inputs")
    target_df = unpivot_columns(study.clean("train_targets"), [gene]).selectExpr(
        "row_index", "value AS target"
    )
    return fit_lasso(
        inputs.with_rows(inputs.rows.hint("merge").join(target_df, "row_index")),
        penalty,
    )
