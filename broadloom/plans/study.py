"""Default settings and the initial pipeline steps shared by most jobs."""

from collections.abc import Callable, Iterable
from contextlib import AbstractContextManager
from functools import cached_property, partial, reduce

from pyspark.sql import DataFrame, SparkSession

from broadloom.cluster import meanwhile, run_concurrently
from broadloom.matrix import Features, Matrix
from broadloom.operators.axes import Axes, project
from broadloom.operators.block_pca import fit_block_axes
from broadloom.operators.moments import Moments, Pairs, join_features_and_targets
from broadloom.operators.regression import LinearModels, fit_linear
from broadloom.sources.catalog import Catalog
from broadloom.sources.stored import store_axes, store_models
from broadloom.sources.tables import Output

# Block PCA defaults for peaks and genes: block width and number of principal axes per block.
PEAK_BLOCK, PEAK_AXES = 4000, 1
GENE_BLOCK, GENE_AXES = 500, 25
# Column indices of the genes modelled by default.
DEFAULT_GENES = (17302, 17303, 17304, 17305, 17306)
# Selects the pairs that evaluation jobs hold out from training.
HOLDOUT_PREDICATE = "row_index % 5 = 0"
SEED = 42


def build_job_output(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    name: str,
    mode: str,
    /,
    *inputs: str,
    **parameters,
) -> Output:
    """Build a job's output location. Resuming reuses its tables only if ``inputs`` and ``parameters`` are unchanged."""
    return (
        Catalog(spark, data_dir)
        .feeding(Output.of(spark, out_dir, name, mode), *inputs)
        .given(**parameters)
    )


class Study(Catalog):
    """A data catalog with the pipeline from raw rows to gene models: clean, fit axes, project, join targets, fit.

    If ``out`` is given, the axes and models are written there and read back before use.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        block_width: int = PEAK_BLOCK,
        out: Output | None = None,
        path_overrides: dict[str, str] | None = None,
    ):
        super().__init__(spark, data_dir, path_overrides)
        self._block_width = block_width
        self._out = out

    def clean(self, name: str, *label_columns: str) -> Matrix:
        """Return a matrix's clean rows with their ``row_index`` and the given label columns."""
        return self.matrix(name).clean().keeping("row_index", *label_columns)

    def setting_aside(
        self, out: Output, *names: str, finite: bool = True
    ) -> AbstractContextManager:
        """Write each matrix's rejected rows, with reasons, to ``rejects/<name>`` while the ``with`` block runs."""

        def write_rejects(name: str) -> None:
            out.write(
                f"rejects/{name}", self.matrix(name).rejects(finite).hint("rebalance")
            )

        return meanwhile(self.spark, *(partial(write_rejects, name) for name in names))

    def per_dataset(
        self, names: Iterable[str], build_report: Callable[[str], DataFrame]
    ) -> DataFrame:
        """Build a report for each table concurrently and union the results, with ``dataset`` as the first column."""

        def build_labelled_report(name: str) -> DataFrame:
            return build_report(name).selectExpr(f"'{name}' AS dataset", "*")

        return reduce(
            DataFrame.union,
            run_concurrently(
                self.spark, *(partial(build_labelled_report, name) for name in names)
            ),
        )

    @cached_property
    def axes(self) -> Axes:
        """The block PCA axes fitted on all clean training inputs."""
        fitted_axes = fit_block_axes(
            self.clean("train_inputs"), self._block_width, PEAK_AXES
        )
        return store_axes(self._out, "axes", fitted_axes) if self._out else fitted_axes

    def features(self, name: str, *label_columns: str) -> Features:
        """Project an input matrix's clean rows onto the training axes."""
        return project(self.clean(name, *label_columns), self.axes)

    def pairs(
        self,
        genes: Iterable[int] | None = None,
        *label_columns: str,
        where: str = "true",
        with_zeros: bool = False,
    ) -> Pairs:
        """Join the training features with the expression of ``genes`` (all genes by default) on ``row_index``.

        ``where`` is a predicate on ``row_index``, applied before the rows are projected onto the axes.
        """
        inputs = self.clean("train_inputs", *label_columns).where(where)
        targets = self.clean("train_targets").where(where)
        gene_indices = None if genes is None else targets.checked_positions(genes)
        return join_features_and_targets(
            project(inputs, self.axes), targets, gene_indices, with_zeros
        )

    def models(self, genes: Iterable[int] | None = None) -> LinearModels:
        """Fit least-squares models for ``genes`` (all genes by default) on all training pairs."""
        fitted_models = fit_linear(Moments.of(self.pairs(genes)))
        return (
            store_models(self._out.after("axes"), "models", fitted_models)
            if self._out
            else fitted_models
        )
