"""Helpers for building small test corpora. All texts, names and credentials in these tests are synthetic."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession

# Column names that the operators use internally, added to inputs to expose name collisions.
CONFLICTING_COLUMNS = "words spans kind score label count kept start seed cell node fingerprint cuts host salt id".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "ÄÖ İstanbul K \U0001f9f6\xa0\x00 end\n",
]


def make_df_with_conflicts(
    spark: SparkSession, columns: dict[str, pa.Array]
) -> DataFrame:
    nulls = pa.nulls(len(next(iter(columns.values()))), pa.string())
    return spark.createDataFrame(
        pa.table(columns | dict.fromkeys(CONFLICTING_COLUMNS, nulls))
    )


def make_documents(
    spark: SparkSession, texts: list, ids: list[int] | None = None
) -> DataFrame:
    ids = range(len(texts)) if ids is None else ids
    return make_df_with_conflicts(
        spark,
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())},
    )


def make_labels(spark: SparkSession, column: str, values: list) -> DataFrame:
    ids = pa.array(range(len(values)), pa.int64())
    return make_df_with_conflicts(
        spark, {"doc_id": ids, column: pa.array(values, pa.int32())}
    )


def collect_sorted(df: DataFrame, key: str = "doc_id") -> list[Row]:
    return sorted(df.collect(), key=lambda row: row[key])


def generate_text(seed: int, n_words: int) -> str:
    """Generate random pseudo-words. Independently generated texts are very unlikely to share a word trigram."""
    rng = random.Random(seed)
    syllables = "ba ke lu mo ni pa re su ti vo wa ze".split()
    return " ".join("".join(rng.choices(syllables, k=3)) for _ in range(n_words))


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(name in plan for name in ("Python", "Pandas", "InArrow"))
