"""Tests for null ids, duplicate ids and duplicate rows. The email addresses, password and insult are synthetic."""

from collections import Counter
from functools import partial

import pytest

from broadloom.cluster import BROADCAST_LIMIT_KEY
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
)
from broadloom.llm.identity import drop_flagged_documents
from broadloom.llm.text import in_fold
from tests.llm.support import (
    collect_sorted,
    make_documents,
    generate_text,
    uses_python_udf,
)

BENCHMARK_ITEM = generate_text(99, 20)
ROWS = [
    (0, f"{generate_text(0, 300)} a@b.org"),
    (0, f"c@d.org {generate_text(1, 400)} {BENCHMARK_ITEM}"),
    (None, f"{generate_text(2, 350)} password=made-up-value e@f.org"),
    (None, f"{BENCHMARK_ITEM} you idiot {generate_text(3, 250)}"),
    (5, generate_text(4, 280)),
    (None, None),
]
# Indices into ROWS for the ``odd`` fixture. Repeated indices create duplicate rows.
SAMPLE_INDICES = [0, 1, 2, 2, 3, 4, 4, 4, 5]


def leaks(documents, _):
    benchmark_df = make_documents(
        documents.sparkSession, [BENCHMARK_ITEM]
    ).withColumnRenamed("doc_id", "item_id")
    return decontamination.flag_contamination(documents, benchmark_df)


OPERATORS = {
    "personal data": (
        pii.find_personal_data,
        lambda df: pii.fit_span_classifier(pii.find_candidates(df)),
    ),
    "language": (
        language_model.score_texts,
        partial(language_model.fit_language_model, burn_in=0, samples=1),
    ),
    "tokens": (
        lambda df, proto: tokenization.encode(df, proto, 500),
        lambda _: tokenization.load_model(),
    ),
    "toxicity": (
        toxicity.score_toxicity,
        lambda _: toxicity.ToxicityModel(toxicity.Lexicon.of(["idiot"])),
    ),
    "leaks": (leaks, lambda _: None),
    "secrets": (secret_scan.find_secrets, lambda _: secret_scan.DETECTORS),
    "quality": (quality.judge_quality, lambda _: quality.DecisionList()),
}


@pytest.fixture
def odd(spark):
    return make_documents(
        spark,
        [ROWS[i][1] for i in SAMPLE_INDICES],
        [ROWS[i][0] for i in SAMPLE_INDICES],
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_null_and_duplicate_ids_do_not_affect_results(spark, odd, name):
    (operator, fit), unique_ids_df = OPERATORS[name], make_documents(
        spark, [text for _, text in ROWS]
    )
    model = fit(unique_ids_df)
    baseline = collect_sorted(operator(unique_ids_df, model))
    expected = [(ROWS[i][0], *baseline[i][1:]) for i in SAMPLE_INDICES]
    assert sorted(repr(tuple(row)) for row in operator(odd, model).collect()) == sorted(
        map(repr, expected)
    )


def test_substring_dedup_keeps_passage_in_document_with_unique_id(spark):
    passage = generate_text(0, 70)
    unrelated_text = generate_text(1, 60)
    documents = make_documents(
        spark,
        [passage, f"a {passage}", f"b c {passage}", unrelated_text],
        [7, None, 9, 9],
    )
    actual = Counter(
        (row.doc_id, row.text) for row in substrings.remove_repeats(documents).collect()
    )
    assert actual == Counter(
        [(7, passage), (None, "a "), (9, "b c "), (9, unrelated_text)]
    )


def test_null_and_duplicate_ids_do_not_merge_simhash_clusters(odd):
    actual = simhash.near_duplicates(odd).collect()
    assert sorted(Counter(row.component_id for row in actual).values()) == [
        1,
        1,
        1,
        1,
        2,
        3,
    ]
    assert {row.component_id for row in actual} == {0, 5, 6, 7, 8, 9}


@pytest.mark.parametrize(
    ("limit", "once", "kept"),
    [(0, False, [0, 2, 2, 4, 4, 4, 5]), (1 << 26, True, [0, 2, 4, 5])],
)
def test_drops_flagged_rows_by_text_not_shared_id(odd, setting, limit, once, kept):
    with setting(BROADCAST_LIMIT_KEY, limit):
        result_df = drop_flagged_documents(
            odd, lambda df: df.where(df.text.contains(BENCHMARK_ITEM)), once
        )
    assert result_df.dtypes == odd.dtypes and not uses_python_udf(result_df)
    assert Counter((row.doc_id, row.text) for row in result_df.collect()) == Counter(
        ROWS[i] for i in kept
    )


def test_in_fold_is_false_for_null_ids(odd):
    assert {
        row[0] for row in odd.where("doc_id IS NULL").select(in_fold(1)).collect()
    } == {False}
