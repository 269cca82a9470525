import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from broadloom.cluster import BROADCAST_LIMIT_KEY
from broadloom.llm.text import (
    WORD_PATTERN,
    Words,
    alphanumeric,
    slice_by_text_bytes,
    exclude_ids,
)
from tests.llm.support import make_documents


@given(st.lists(st.text(" \t\n\x0b\x1c\xa0abß“\U0001f9f6")), st.integers(1, 9))
@settings(deadline=None)
def test_words_from_sliced_batches_match_regex(texts, slice_bytes):
    actual = []
    for batch in slice_by_text_bytes(
        [pa.record_batch({"text": pa.array(texts, pa.string())})], slice_bytes
    ):
        words = Words.of(batch["text"])
        strings = words.strings().to_pylist()
        actual += [
            strings[start:end] for start, end in zip(words.offsets, words.offsets[1:])
        ]
    assert actual == [re.findall(WORD_PATTERN, text) for text in texts]


@given(
    st.lists(
        st.tuples(st.integers(0, 40), st.text("ab\0ß", min_size=1, max_size=3)),
        max_size=60,
    )
)
@settings(deadline=None)
def test_hashes_are_equal_iff_words_are_equal(word_specs):
    words = ["a" * prefix_length + suffix for prefix_length, suffix in word_specs]
    hashes = Words.of(pa.array([" ".join(words), *words, ""])).hashes().tolist()
    assert (
        len(set(zip(words * 2, hashes, strict=True)))
        == len(set(words))
        == len(set(hashes))
    )


def test_non_ascii_punctuation_separates_words():
    words = Words.of(pa.array(["«Größe»—“naïve”。終 3,5"]), alphanumeric)
    assert words.strings().to_pylist() == ["Größe", "naïve", "終", "3", "5"]


def test_exclude_ids_with_and_without_broadcast(spark, setting):
    documents = make_documents(spark, ["a", None, "c"])
    for limit in (0, 1 << 20):
        with setting(BROADCAST_LIMIT_KEY, limit):
            filtered_df = exclude_ids(documents, documents.where("text = 'c'"))
        assert filtered_df.columns == documents.columns and sorted(
            row.doc_id for row in filtered_df.collect()
        ) == [0, 1]
