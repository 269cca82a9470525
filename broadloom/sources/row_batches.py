"""Read and write a matrix as numbered batches of consecutive rows."""

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from broadloom.cluster import full_size_tasks
from broadloom.files import escaped
from broadloom.functions import vectors
from broadloom.matrix import Matrix, RawMatrix
from broadloom.operators.layout import row_batches
from broadloom.sources.tables import Output, Table

# Small row groups let a single-batch read skip most of the file.
ROW_GROUP_BYTES = 4 << 20

BATCH_SCHEMA = (
    "dataset_row_index bigint, size int, indices array<int>, values array<double>"
)
VECTOR_BATCH_SCHEMA = (
    StructType().add("dataset_row_index", "long").add("features", VectorUDT())
)


def write_row_batches(
    out: Output,
    name: str,
    matrix: Matrix,
    batch_size: int,
    folder_per_batch: bool = False,
) -> DataFrame:
    """Write the matrix with each batch's rows colocated and sorted, and read it back.

    One partition per batch would create too many small files, so unless ``folder_per_batch`` is set, batches are
    hashed into buckets, with the bucket count chosen to give well-sized files. Reading one batch still avoids a full
    scan: the batch number allows partition pruning, and the sort order allows row group skipping.
    """
    df = row_batches(matrix, batch_size).sparse_vectors(
        "row_index", "subset", "dataset_row_index"
    )
    out, table = out.given(
        batch_size=batch_size, folder_per_batch=folder_per_batch
    ), out.table(name)
    can_resume = out.mode == "resume" and table.finished and table.source == out.source
    n_buckets = (can_resume and table.properties["shelves"]) or full_size_tasks(
        matrix.rows
    )
    partition_expr = (
        "subset" if folder_per_batch else f"pmod(hash(subset), {n_buckets})"
    )
    partitioned_df = df.repartition(n_buckets, "subset").selectExpr(
        "*", f"{partition_expr} AS shelf"
    )
    properties = {
        "width": matrix.width,
        "batch_size": batch_size,
        "shelves": None if folder_per_batch else n_buckets,
    }
    sorted_df = partitioned_df.sortWithinPartitions("shelf", "row_index")
    options = {"parquet.block.size": ROW_GROUP_BYTES}
    return out.store(
        name, sorted_df, properties, partition_by=["shelf"], options=options
    ).drop("shelf")


def read_row_batch(table: Table, subset: int) -> DataFrame:
    """Read one batch written by ``write_row_batches``. ``subset`` is the 1-based position of its first row."""
    n_buckets = table.properties["shelves"]
    partition_expr = f"pmod(hash({subset}L), {n_buckets})" if n_buckets else subset
    return (
        table.read()
        .where(f"shelf = {partition_expr} AND subset = {subset}")
        .drop("shelf")
    )


def folder_rows(
    spark: SparkSession, root: str, inside: str = "", mllib_vectors: bool = False
) -> DataFrame:
    """Read the Parquet files under ``<root>/subset_<n>/<inside>``, adding ``subset`` and ``row_index`` columns.

    Files contain ``dataset_row_index``, an offset from row n - 1, and either ``size``, ``indices`` and ``values``
    or, with ``mllib_vectors``, a ``features`` vector.
    """
    schema = VECTOR_BATCH_SCHEMA if mllib_vectors else BATCH_SCHEMA
    reader = spark.read.option("recursiveFileLookup", "true").schema(schema)
    raw_df = reader.parquet(
        f"{escaped(root.rstrip('/'))}/subset_[0-9]*/{escaped(inside)}"
    )
    df = raw_df.selectExpr(
        "*",
        r"bigint(regexp_extract(_metadata.file_path, r'.*/subset_(\d+)/')) AS subset",
    )
    if mllib_vectors:
        df = (
            df.withColumns(vectors.mllib_to_sparse_columns("features"))
            .drop("features")
            .withColumnRenamed("vals", "values")
        )
    return df.selectExpr("subset - 1 + dataset_row_index AS row_index", "*")


def read_batches(
    spark: SparkSession, root: str, inside: str = "", mllib_vectors: bool = False
) -> Matrix:
    """Merge the batches under ``root`` into one matrix.

    Reads the ``rows`` table written by ``write_row_batches`` if it is committed, and falls back to ``folder_rows``.
    Fails on inconsistent row widths, malformed rows and duplicate row indices.
    """
    table = Table(spark, f"{root.rstrip('/')}/rows")
    df = (
        table.read()
        if table.finished
        else folder_rows(spark, root, inside, mllib_vectors)
    )
    df = df.selectExpr(
        "subset - 1 + dataset_row_index AS row_index",
        "size",
        "indices",
        "values AS vals",
    )
    stats = df.groupBy("row_index").agg(
        *map(expr, ["count(1) AS n", "min(size) AS low", "max(size) AS high"])
    )
    duplicate_index, min_width, max_width = stats.selectExpr(
        "min(if(n > 1, row_index, NULL))", "min(low)", "max(high)"
    ).first()
    if duplicate_index is not None:
        raise ValueError(
            f"several batches under {root} claim position {duplicate_index}"
        )
    if min_width != max_width:
        raise ValueError(
            f"the batches under {root} hold rows of {min_width} to {max_width} columns"
        )
    return RawMatrix(df.drop("size"), max_width or 0).required_well_formed()
