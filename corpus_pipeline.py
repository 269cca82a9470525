"""Corpus preprocessing: quality filtering, near-deduplication, decontamination, secret redaction and tokenization.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``labels`` and ``benchmark`` tables.
All stages but the last preserve the columns of ``docs``. Empty input produces empty output, and each row with a
null or duplicate id is evaluated on its own text.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from broadloom.cluster import on_all_cores, stage_as_parquet
from broadloom.llm import decontamination, quality, secret_scan, simhash, tokenization
from broadloom.llm.identity import drop_flagged_documents


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base rules or those learned from the labels, including all null and empty texts."""
    docs = on_all_cores(docs, "doc_id")
    return quality.keep_quality(
        docs, quality.learn_rules(docs, _table(spark, sf_dir, "labels"))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one copy of the lowest-id document in each SimHash cluster. Null and empty texts form one cluster."""
    return drop_flagged_documents(
        docs,
        lambda df: simhash.near_duplicates(df).where("doc_id != component_id"),
        once=True,
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    return drop_flagged_documents(
        docs,
        lambda df: decontamination.find_leaks(df, _table(spark, sf_dir, "benchmark")),
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with placeholders and recompute ``n_chars`` if present. All rows and nulls are preserved."""
    redacted_df = secret_scan.redact_secrets(docs)
    return (
        redacted_df.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else redacted_df
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``token_ids``, ``round_trip`` and ``n_tokens``. Null and empty texts produce no tokens."""
    return tokenization.encode(docs, tokenization.load_model())


STAGES = [
    ("quality_rules", filter_by_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("secret_scans", redact_secrets),
    ("sentencepiece_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materialising each result in the shared directory."""
    docs = _table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stage_as_parquet(stage(spark, docs, sf_dir))
    return docs
