"""The texts and password in this module are synthetic test data."""

import hashlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from broadloom.llm import jobs, tokenization
from tests.llm.support import collect_sorted, generate_text

TEXTS = [
    *(generate_text(n, 80) for n in range(6)),
    *(generate_text(n, 80).upper() for n in range(6, 12)),
    generate_text(0, 80),
    f"{generate_text(20, 60)} {generate_text(99, 20)}",
    f"{generate_text(21, 60)} password=made-up-value {generate_text(22, 5000)}",
    None,
    "",
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    nulls = pa.nulls(len(TEXTS), pa.string())
    tables = {
        "documents": {
            "doc_id": range(len(TEXTS)),
            "text": TEXTS,
            "kept": nulls,
            "n_chars": [len(t or "") for t in TEXTS],
        },
        "labels": {"doc_id": range(11), "quality": [1] * 6 + [0] * 5},
        "benchmark": {"item_id": [0], "text": [generate_text(99, 20)]},
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), path / f"{name}.parquet")
    return str(path)


def test_pipeline_applies_all_stages(spark, folder):
    encoded_df = corpus_pipeline.run(spark, folder)
    rows = collect_sorted(
        encoded_df.select(
            "doc_id",
            tokenization.decode_token_ids("token_ids", tokenization.load_model()),
        )
    )
    assert dict(rows) == dict(enumerate(TEXTS[:6])) | {
        14: TEXTS[14].replace("password=made-up-value", "[SECRET]")
    }


def test_stages_preserve_schema_and_handle_empty_input(spark, folder):
    empty_df = spark.read.parquet(f"{folder}/documents.parquet").where("doc_id < 0")
    results = [stage(spark, empty_df, folder) for _, stage in corpus_pipeline.STAGES]
    assert all(result.dtypes == empty_df.dtypes for result in results[:-1])
    assert all(result.collect() == [] for result in results)


def test_report_includes_spans_and_their_digest(spark, folder):
    rows = collect_sorted(jobs.report_secrets(spark, folder))
    assert tuple(rows[14]) == (
        14,
        1,
        0,
        0,
        hashlib.sha256(b"assign:420:442").hexdigest(),
        "assign:420:442",
    )
    assert tuple(rows[15]) == (15, 0, 0, 0, hashlib.sha256(b"").hexdigest(), "")
