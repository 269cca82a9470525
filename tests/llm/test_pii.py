"""All names, addresses and numbers in this module are synthetic test data."""

import random
import re

import numpy as np

from broadloom.llm import pii
from broadloom.llm.pii_kinds import BASE_KINDS
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    make_documents,
    generate_text,
    uses_python_udf,
)

TEXT_FRAGMENTS = [
    "a",
    "_",
    "@",
    "b.c",
    ".",
    "-",
    " ",
    "+1",
    "(",
    "255",
    "256",
    "007",
    "1.2",
    "4111 1111 1111 1111",
    "\U0001f9f6",
]


def is_card(value: str) -> bool:
    digits = [
        int(digit) * (1 + pos % 2)
        for pos, digit in enumerate(re.findall("[0-9]", value[::-1]))
    ]
    return (
        13 <= len(digits) <= 19
        and sum(sum(divmod(digit, 10)) for digit in digits) % 10 == 0
    )


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(re.findall("[0-9]", value)) <= 15,
    ),
}


def test_base_spans_match_brute_force(spark):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f",
        *("".join(rng.choices(TEXT_FRAGMENTS, k=150)) for _ in range(400)),
    ]
    seen_kinds = set()
    for row, text in zip(
        collect_sorted(pii.find_personal_data(make_documents(spark, texts))),
        texts,
        strict=True,
    ):
        matches = [
            (kind, m)
            for kind, (pattern, _) in REFERENCE_DETECTORS.items()
            for m in re.finditer(pattern, text or "")
        ]
        expected = [
            (kind, *match.span())
            for kind, match in matches
            if REFERENCE_DETECTORS[kind][1](match[0])
        ]
        assert [span[:3] for span in row.spans if span.kind in BASE_KINDS] == expected
        seen_kinds.update(kind for kind, _, _ in expected)
    assert seen_kinds == set(BASE_KINDS)


def test_classifier_adds_spans_without_false_positives(spark):
    cases = {
        "Dear Jane Doe, please call (415) 555-0132 or ask Mr. Robert Quill.": [
            "Jane Doe",
            "Robert Quill",
            "(415) 555-0132",
        ],
        "SSN: 219-09-9999, born 1970-01-31, lives at 12 Made Up Road.": [
            "219-09-9999",
            "12 Made Up Road",
            "1970-01-31",
        ],
        "write to jd [at] example [dot] org or +1 (415) 555-0199": [
            "+1 (415) 555-0199",
            "jd [at] example [dot] org",
        ],
        "The Acme Widget Company shipped part 219-09-9999 on 2020-05-05 along the James River. Echo Echo": [],
        f"{'1' * 50_000} {'a.' * 50_000} {generate_text(0, 9000)} x@y.org": ["x@y.org"],
    }
    texts = list(cases) * 2
    documents = make_documents(spark, texts, [*range(len(cases))] * 2)
    pii_df = pii.find_personal_data(documents)
    assert not uses_python_udf(pii_df) and not uses_python_udf(
        pii.find_candidates(documents)
    )
    spans = [
        [texts[row.doc_id][span.start : span.end] for span in row.spans]
        for row in collect_sorted(pii_df)
    ]
    assert spans[::2] == spans[1::2] == list(cases.values())


def test_reliabilities_are_recovered_without_labels():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.6, 0.8, 0.7, 0.9])
    true_labels = np.where(rng.random((20_000, 1)) < 0.35, 1, -1)
    votes = (
        true_labels
        * np.where(rng.random((20_000, 5)) < accuracies, 1, -1)
        * (rng.random((20_000, 5)) < 0.7)
    )
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    priors, estimated_accuracies = pii.estimate_reliabilities(
        np.ones((len(counts), 1)), patterns, counts
    )
    np.testing.assert_allclose(
        np.append(priors, estimated_accuracies), [0.35, *accuracies], atol=0.02
    )


def test_empty_table(spark):
    assert pii.find_personal_data(make_documents(spark, [])).collect() == []
