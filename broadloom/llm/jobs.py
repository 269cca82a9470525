"""Jobs that apply each operator to a full table in a data directory.

The directory contains ``documents``, ``labels``, ``benchmark`` and ``pages``, each stored as ``<name>.parquet``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, lower, lpad

from broadloom.cluster import on_all_cores
from broadloom.llm import (
    decontamination,
    language_model,
    pii,
    quality,
    secret_scan,
    simhash,
    substrings,
    tokenization,
    toxicity,
    wrappers,
)
from broadloom.llm.pii_kinds import BASE_KINDS
from broadloom.llm.text import in_fold


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return on_all_cores(_table(spark, data_dir, "documents"), "doc_id")


def _build_span_report(detections: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    """Return per-document counts and a digest of the ``base_kinds`` spans, plus all spans serialized as a string."""

    def serialize_spans_sql(spans_expr: str) -> str:
        return f"array_join(transform({spans_expr}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    base_spans_expr = (
        f"filter(spans, span -> span.kind IN ({', '.join(map(repr, base_kinds))}))"
    )
    return detections.selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(spans, span -> span.kind = '{kind}'))) AS n_{kind}"
            for kind in base_kinds
        ),
        f"sha2({serialize_spans_sql(base_spans_expr)}, 256) AS base_sha256",
        f"{serialize_spans_sql('spans')} AS spans",
    )


def extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page using per-host wrapper induction."""
    return wrappers.extract_main_text(
        on_all_cores(_table(spark, data_dir, "pages"), "page_id")
    )


def report_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and locate the personal data in each document, without repeating it."""
    return _build_span_report(
        pii.find_personal_data(_load_documents(spark, data_dir)), BASE_KINDS
    )


def score_language(
    spark: SparkSession, data_dir: str, held_out_fold: int = 1
) -> DataFrame:
    """Train a language model on four of five folds and compute the log probability of every document."""
    documents = _load_documents(spark, data_dir)
    held_out = in_fold(held_out_fold)
    model = language_model.fit_language_model(documents.where(~held_out))
    train_tokens = lit(model.chain.tokens).cast("long").alias("train_tokens")
    return language_model.score_texts(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that are exact or near duplicates of text in an earlier document."""
    return substrings.remove_repeats(_load_documents(spark, data_dir))


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and the smallest id in its near-duplicate group."""
    groups = simhash.near_duplicates(_load_documents(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def tokenize_documents(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Encode each document with a SentencePiece model and report whether the text round-trips."""
    return tokenization.encode(
        _load_documents(spark, data_dir), tokenization.load_model(model_path)
    )


def score_toxicity(
    spark: SparkSession, data_dir: str, held_out_fold: int = 0
) -> DataFrame:
    """Train a toxicity classifier on the labels from four of five folds and score every document."""
    documents = _load_documents(spark, data_dir)
    held_out = in_fold(held_out_fold)
    model = toxicity.fit_toxicity(
        documents, _table(spark, data_dir, "labels").where(~held_out)
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return toxicity.score_toxicity(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def flag_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains a benchmark item, verbatim or with different numbers and names."""
    return decontamination.flag_contamination(
        _load_documents(spark, data_dir), _table(spark, data_dir, "benchmark")
    )


def report_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report credential counts and offsets for each document, without exposing the matched values."""
    detections = secret_scan.find_secrets(_load_documents(spark, data_dir))
    return _build_span_report(
        detections, [detector.kind for detector in secret_scan.BASE_DETECTORS]
    )


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn quality rules from the labels, and report each document's statistics and classification."""
    documents = _load_documents(spark, data_dir)
    return quality.judge_quality(
        documents, quality.learn_rules(documents, _table(spark, data_dir, "labels"))
    )
