"""Catalog of the input tables in a data directory, read with explicit schemas."""

from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from broadloom.files import escaped, fingerprint_files
from broadloom.matrix import RawMatrix
from broadloom.operators.keyed import join_lookup
from broadloom.sources.tables import Output, Table

_SPARSE_FIELDS = "indices array<int>, vals array<float>"
_VECTOR_SCHEMA = "rowIndex bigint, features struct<type: tinyint, size: int, indices: array<int>, values: array<double>>"

# Timestamps are UTC stored as timestamp_ntz, so dates do not depend on the session time zone.
SCHEMAS = {
    "train_inputs": f"row_index bigint, cell_id string, donor_id bigint, {_SPARSE_FIELDS}",
    "test_inputs": f"row_index bigint, cell_id string, donor_id bigint, {_SPARSE_FIELDS}",
    "train_targets": f"row_index bigint, cell_id string, {_SPARSE_FIELDS}",
    "peaks": "col_index bigint, coordinate string",
    "genes": "col_index bigint, gene_id string",
    "cell_arrivals": (
        "arrival_id bigint, cell_id string, donor_id bigint, measured_at timestamp_ntz, "
        f"received_at timestamp_ntz, {_SPARSE_FIELDS}"
    ),
    "prediction_requests": "request_id bigint, cell_id string, gene_id string, requested_at timestamp_ntz",
    "train_vectors": _VECTOR_SCHEMA,
    "test_vectors": _VECTOR_SCHEMA,
}

TRAINING_MATRICES = ("train_inputs", "train_targets")
MATRICES = ("train_inputs", "train_targets", "test_inputs")
AXIS_BY_MATRIX = {
    "train_inputs": "peaks",
    "test_inputs": "peaks",
    "cell_arrivals": "peaks",
    "train_targets": "genes",
}
LABEL_COLUMN_BY_AXIS = {"peaks": "coordinate", "genes": "gene_id"}


class Catalog:
    """Resolves each input to ``<folder>/<name>.parquet`` or to the ingested table ``<folder>/<name>``.

    ``path_overrides`` maps input names to the paths of stored tables to read instead.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        path_overrides: dict[str, str] | None = None,
    ):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._elsewhere = path_overrides or {}
        self._tables: dict[str, DataFrame] = {}
        self._measures: dict[str, tuple[int, int]] = {}
        self._locks = {axis: Lock() for axis in LABEL_COLUMN_BY_AXIS}

    def _paths(self, name: str) -> list[str]:
        table = Table(self.spark, self._elsewhere.get(name, f"{self.folder}/{name}"))
        return list(map(escaped, table.folders() or [f"{table.path}.parquet"]))

    def feeding(self, out: Output, *names: str) -> Output:
        """Return ``out`` with a fingerprint of these inputs and their axes, so changes invalidate its tables."""
        if out.is_scratch:
            return out
        names = sorted(
            {
                *names,
                *(AXIS_BY_MATRIX[name] for name in names if name in AXIS_BY_MATRIX),
            }
        )
        fingerprint = fingerprint_files(
            self.spark, [path for name in names for path in self._paths(name)]
        )
        return out.given(**{f"input {' '.join(names)}": fingerprint})

    def table(self, name: str) -> DataFrame:
        """Return an input table. Files are listed once, so every pass reads the same snapshot even if more arrive."""
        if name not in self._tables:
            self._tables.setdefault(
                name, self.spark.read.schema(SCHEMAS[name]).parquet(*self._paths(name))
            )
        return self._tables[name]

    def check_schema(self, name: str) -> None:
        """Raise if a declared column is missing from the stored files or has a different type."""
        actual_types = dict(self.spark.read.parquet(*self._paths(name)).dtypes)
        expected_types = {
            field.name: field.dataType.simpleString()
            for field in StructType.fromDDL(SCHEMAS[name])
        }
        mismatches = [
            f"{column} is {actual_types.get(column, 'missing')}, expected {expected}"
            for column, expected in expected_types.items()
            if actual_types.get(column) != expected
        ]
        if mismatches:
            raise ValueError(f"{name}: {'; '.join(mismatches)}")

    def _measured(self, axis: str) -> tuple[int, int]:
        """Return an axis's width and size in bytes, computed once and cached across threads."""
        with self._locks[axis]:
            if axis not in self._measures:
                row_bytes = (
                    f"24 + coalesce(octet_length({LABEL_COLUMN_BY_AXIS[axis]}), 0)"
                )
                stats = (
                    self.table(axis)
                    .selectExpr("max(col_index) + 1", f"sum({row_bytes})")
                    .first()
                )
                self._measures[axis] = (stats[0] or 0, stats[1] or 0)
            return self._measures[axis]

    def width(self, axis: str) -> int:
        """Return the number of columns along ``peaks`` or ``genes``."""
        return self._measured(axis)[0]

    def axis_bytes(self, axis: str) -> int:
        """Return the byte size of an axis's indices and labels, an upper bound for any lookup built from them."""
        return self._measured(axis)[1]

    def matrix(self, name: str) -> RawMatrix:
        return RawMatrix(self.table(name), self.width(AXIS_BY_MATRIX[name]))

    def labels(self, axis: str, index_col: str = "col_index") -> DataFrame:
        """Return an axis as an integer ``index_col`` column and its label column."""
        return self.table(axis).selectExpr(
            f"int(col_index) AS {index_col}", LABEL_COLUMN_BY_AXIS[axis]
        )

    def with_labels(
        self, df: DataFrame, axis: str, index_col: str, spread_by: str = "row_index"
    ) -> DataFrame:
        """Join the axis labels to ``df`` on ``index_col``."""
        return join_lookup(
            df,
            self.labels(axis, index_col),
            index_col,
            spread_by,
            lookup_bytes=self.axis_bytes(axis),
        )
