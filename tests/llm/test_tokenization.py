from itertools import pairwise

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from broadloom.llm import tokenization
from broadloom.llm.pieces import (
    Chunk,
    PieceModel,
    max_plus_product,
    find_boundary_states,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    make_documents,
    generate_text,
)

TEXT_FRAGMENTS = [
    " ",
    " " * 9,
    "a",
    "aaaa",
    "the",
    "international",
    "ization",
    "=",
    "=" * 7,
    "\n",
    "é",
    "日本",
    "\U0001f9f6",
    "12",
]


@pytest.fixture(scope="module")
def proto():
    return tokenization.load_model()


@pytest.fixture(scope="module")
def model(proto):
    return PieceModel(proto)


@pytest.fixture(scope="module")
def library(proto):
    return sentencepiece.SentencePieceProcessor(model_proto=proto)


def split_into_chunks(model, text, size):
    bounds = [
        (max(low - model.longest, 0), low, min(low + size, len(text)))
        for low in range(0, len(text), size)
    ]
    return [
        Chunk(model, text[start : high + model.longest], low - start, high - start)
        for start, low, high in bounds
    ]


@given(
    text=st.lists(st.sampled_from(TEXT_FRAGMENTS), min_size=1, max_size=16).map(
        "".join
    ),
    size=st.integers(2, 30),
)
@settings(deadline=None, max_examples=150)
def test_scan_matches_sentencepiece_for_any_chunk_size(model, library, text, size):
    chunks = split_into_chunks(model, f" {text}", size)
    state_pairs = pairwise(find_boundary_states([chunk.transfer() for chunk in chunks]))
    assert [
        token_id
        for chunk, states in zip(chunks, state_pairs)
        for token_id in chunk.backtrace(*states)
    ] == library.encode(text)


def test_max_plus_product_is_associative(model):
    a, b, c = (
        chunk.transfer() for chunk in split_into_chunks(model, " " + "=" * 60, 11)[1:4]
    )
    assert len(b) > 1 and max_plus_product(
        max_plus_product(a, b), c
    ) == max_plus_product(a, max_plus_product(b, c))


def test_encoding_matches_sentencepiece_and_round_trips(spark, proto, library):
    texts = [
        *EDGE_CASE_TEXTS,
        "a▁b",
        "<s> </s> ",
        generate_text(0, 20_000),
        generate_text(1, 400).replace(" ", ""),
        "日本 ▁ " * 500,
    ]
    texts.append(texts[-1])
    encoded_df = tokenization.encode(
        make_documents(spark, texts, [*range(len(texts) - 1), len(texts) - 2]),
        proto,
        1000,
    )
    rows = collect_sorted(
        encoded_df.withColumn("text", tokenization.decode_token_ids("token_ids", proto))
    )
    for row, text in zip(rows, [text or "" for text in texts], strict=True):
        assert row.token_ids == library.encode(text) and row.n_tokens == len(
            row.token_ids
        )
        assert row.text == text.replace("▁", " ") and row.round_trip == (
            row.text == text
        )


def test_decoding_handles_special_and_null_ids(spark, proto, library):
    df = spark.sql(
        "SELECT * FROM VALUES (array(1, 264, 2, 0, 229, 264)), (NULL), (array(264, NULL)) AS t(ids)"
    )
    decoded = [
        row[0]
        for row in df.select(tokenization.decode_token_ids("ids", proto)).collect()
    ]
    assert decoded == [library.decode([1, 264, 2, 0, 229, 264]), "", "a"]


def test_empty_table(spark, proto):
    assert tokenization.encode(make_documents(spark, []), proto).collect() == []
