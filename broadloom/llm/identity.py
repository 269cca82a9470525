"""Assign surrogate ids to documents with null or duplicate ids.

Operators that split a text reassemble it by ``doc_id``. In a raw crawl that id can be null, or shared by duplicate
rows or by different texts. This module gives each distinct (id, text) pair a unique id: one text per id keeps the
original, and the rest get surrogate ids above all input ids, so they rank last wherever the smallest id is preferred.
If the ids are already unique and non-null, the only cost is one aggregation on that column, without reading the texts.
"""

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, xxhash64

from broadloom.cluster import stage_as_parquet
from broadloom.llm.text import select_texts, exclude_ids
from broadloom.operators.keyed import join_lookup, salted_join
from broadloom.operators.positions import with_positions

# Duplicate rows differ only in physical location, so salt by partition id to spread them across tasks.
PARTITION_ID_SQL = "spark_partition_id()"


def _has_unique_ids(documents: DataFrame) -> bool:
    return (
        documents.groupBy("doc_id")
        .count()
        .where("doc_id IS NULL OR count > 1")
        .isEmpty()
    )


def _build_id_aliases(rows: DataFrame) -> DataFrame:
    """Return ``digest``, ``id``, a unique ``alias`` and ``copies`` for each text with a null or duplicate id."""
    variants = stage_as_parquet(
        rows.groupBy("digest", "id", "given_id").agg(count("*").alias("copies"))
    )
    id_stats = variants.groupBy("given_id").agg(
        F.min("digest").alias("owner"), F.sum("copies").alias("rows")
    )
    ambiguous = join_lookup(
        variants,
        stage_as_parquet(id_stats.where("rows > 1").drop("rows")),
        "given_id",
        "digest",
    )
    ambiguous = stage_as_parquet(
        ambiguous.where("given_id IS NULL OR owner IS NOT NULL")
    )
    next_id = (variants.agg(F.max("id")).first()[0] or 0) + 1
    surrogates = ambiguous.where("NOT digest <=> owner")
    surrogates, _ = with_positions(
        surrogates, "digest", "alias", start=next_id, bucket_bits=48
    )
    owners = ambiguous.where("digest = owner").withColumn("alias", col("given_id"))
    return stage_as_parquet(
        owners.unionByName(surrogates).select("digest", "id", "alias", "copies")
    )


def _assign_surrogate_ids(documents: DataFrame) -> DataFrame:
    """Wrap each row in a ``document`` struct and add ``text``, ``given_id``, a new ``doc_id`` and ``copies``."""
    given_id = col("doc_id").cast("long")
    text = coalesce("text", lit(""))
    rows = documents.select(
        struct("*").alias("document"),
        text.alias("text"),
        given_id.alias("given_id"),
        coalesce(given_id, lit(0)).alias("id"),
        xxhash64(given_id, text).alias("digest"),
    )
    return join_lookup(
        rows, _build_id_aliases(rows), ["digest", "id"], PARTITION_ID_SQL
    ).selectExpr(
        "coalesce(alias, given_id) AS doc_id",
        "text",
        "given_id",
        "coalesce(copies, 1) AS copies",
        "document",
    )


def _deduplicate_by_id(rekeyed: DataFrame, *columns: str) -> DataFrame:
    """Return one row per ``doc_id``, shuffling only the duplicate rows."""
    unique_rows, duplicate_rows = (
        rekeyed.where(condition).select("doc_id", *columns)
        for condition in ("copies = 1", "copies > 1")
    )
    return unique_rows.union(duplicate_rows.dropDuplicates(["doc_id"]))


def per_input_row(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Wrap a one-row-per-``doc_id`` operator to return one row per input row, even with null or duplicate ids."""

    @wraps(operator)
    def wrapper(documents: DataFrame, *args, **kwargs) -> DataFrame:
        if _has_unique_ids(documents):
            return operator(documents, *args, **kwargs)
        rekeyed = _assign_surrogate_ids(documents)
        results = operator(_deduplicate_by_id(rekeyed, "text"), *args, **kwargs)
        joined = salted_join(
            stage_as_parquet(rekeyed.select("doc_id", "given_id")),
            results,
            "doc_id",
            PARTITION_ID_SQL,
            "inner",
        )
        return joined.withColumn("doc_id", col("given_id")).select(*results.columns)

    return wrapper


def drop_flagged_documents(
    documents: DataFrame,
    find_flagged: Callable[[DataFrame], DataFrame],
    once: bool = False,
) -> DataFrame:
    """Drop the rows whose ``doc_id`` is returned by ``find_flagged(texts)``, preserving all columns.

    A row is dropped only if its own text is flagged, never because it shares an id with a flagged row. If ``once`` is
    set, rows with the same id and text are also deduplicated.
    """
    if _has_unique_ids(documents):
        return exclude_ids(documents, find_flagged(select_texts(documents)))
    rekeyed = _assign_surrogate_ids(documents)
    unflagged = exclude_ids(rekeyed, find_flagged(_deduplicate_by_id(rekeyed, "text")))
    return (_deduplicate_by_id(unflagged, "document") if once else unflagged).select(
        "document.*"
    )
