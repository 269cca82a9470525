"""Column expressions on dense vectors (arrays of doubles), and conversions to and from MLlib vectors."""

from collections.abc import Iterable

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql.functions import array_size, coalesce, col, expr, from_json, unwrap_udt
from pyspark.sql.types import StructType


def total(vector: str) -> Column:
    """Return the sum of the elements, or 0 for an empty vector."""
    return expr(f"aggregate({vector}, 0D, (sum, v) -> sum + v)")


def norm(vector: str) -> Column:
    """Return the Euclidean (L2) norm."""
    return expr(f"sqrt(aggregate({vector}, 0D, (sum, v) -> sum + double(v) * v))")


def _balanced_sum_sql(terms: list[str]) -> str:
    # Pairwise summation keeps the expression tree shallow even for long vectors.
    if len(terms) == 1:
        return terms[0]
    mid = len(terms) // 2
    return f"({_balanced_sum_sql(terms[:mid])} + {_balanced_sum_sql(terms[mid:])})"


def dot(left: str, right: str, size: int) -> Column:
    """Return the dot product of two vectors of ``size`` elements, unrolled so that Spark can use codegen."""
    return expr(_balanced_sum_sql([f"{left}[{i}] * {right}[{i}]" for i in range(size)]))


def squared_distance(left: str, right: str, size: int) -> Column:
    """Return the squared Euclidean distance between two vectors of ``size`` elements."""
    return expr(
        _balanced_sum_sql(
            [
                f"({left}[{i}] - {right}[{i}]) * ({left}[{i}] - {right}[{i}])"
                for i in range(size)
            ]
        )
    )


def concat_ordered(sort_key: str, vector: str) -> Column:
    """Concatenate a group's vectors in ``sort_key`` order. Each group must hold the segments of a single row."""
    return expr(
        f"flatten(sort_array(collect_list(struct({sort_key}, {vector}))).{vector})"
    )


def int_array_literal(values: Iterable[int]) -> Column:
    """Build an integer array literal, parsed as a single expression regardless of its length."""
    return expr(f"array({', '.join(str(int(value)) for value in values)})")


def to_mllib(vector: str) -> Column:
    """Convert an array column to a dense MLlib vector."""
    return array_to_vector(col(vector))


def sparse_to_mllib() -> Column:
    """Build a sparse MLlib vector from the ``size``, ``indices`` and ``values`` columns."""
    # Spark cannot cast to VectorUDT, but from_json can build a vector without leaving the JVM.
    vector_json = expr(
        "to_json(named_struct('vector', struct(0Y AS type, size, indices, values)))"
    )
    return from_json(vector_json, StructType().add("vector", VectorUDT()))["vector"]


def from_mllib(vector: str) -> Column:
    """Convert a dense or sparse MLlib vector to an array."""
    return vector_to_array(col(vector))


def mllib_to_sparse_columns(vector: str) -> dict[str, Column]:
    """Unpack an MLlib vector into the ``size``, ``indices`` and ``vals`` of an input row, without densifying it."""
    vector_struct = unwrap_udt(vector)
    return {
        "size": coalesce(vector_struct["size"], array_size(vector_struct["values"])),
        "indices": vector_struct["indices"],
        "vals": vector_struct["values"],
    }
