"""Tests for benchmark decontamination. All questions are synthetic."""

import pytest

from broadloom.cluster import BROADCAST_LIMIT_KEY
from broadloom.llm.decontamination import flag_contamination
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    make_documents,
    generate_text,
)

QUESTION_TEMPLATE = "{} walks {} {} to the market and meets {} there. How many more {} must {} walk to reach {} in total?"
BENCHMARK_ITEMS = [
    QUESTION_TEMPLATE.format("Tom", 3, "miles", "Ann", "miles", "Tom", 10),
    "What colour is ripe barley?",
    None,
    "",
    "Why not?",
]
CASES = [
    (
        f"{generate_text(0, 40_000)} {BENCHMARK_ITEMS[0]} {generate_text(1, 9)}",
        (0, False),
    ),
    (BENCHMARK_ITEMS[0].lower(), (0, False)),
    (BENCHMARK_ITEMS[0].upper().replace(" ", "\n"), (0, False)),
    (
        QUESTION_TEMPLATE.format(
            "Mary Lou", "1,250.5", "km", "Zoë", "km", "Mary Lou", "twenty-one"
        ),
        (0, True),
    ),
    (f"{generate_text(2, 5)}: what colour is ripe barley", (1, False)),
    (QUESTION_TEMPLATE.format("Eve", 4, "feet", "Bob", "feet", "Bob", 9), None),
    (QUESTION_TEMPLATE.format("Eve", 4, "feet", "Eve", "hours", "Eve", 9), None),
    (f"Tom walks 3 miles to the market and {generate_text(3, 30)} Why not?", None),
    *((text, None) for text in EDGE_CASE_TEXTS),
]


def make_benchmark(spark, texts):
    return make_documents(spark, texts).withColumnRenamed("doc_id", "item_id")


@pytest.mark.parametrize("limit", [0, 1 << 26])
def test_flags_copies_and_consistently_reparameterised_items(spark, setting, limit):
    cases = [*CASES, CASES[-1]]
    documents = make_documents(
        spark, [text for text, _ in cases], [*range(len(CASES)), len(CASES) - 1]
    )
    with setting(BROADCAST_LIMIT_KEY, limit):
        actual = collect_sorted(
            flag_contamination(documents, make_benchmark(spark, BENCHMARK_ITEMS * 2))
        )
    assert [
        (row.item_id, row.reparameterised) if row.contaminated else None
        for row in actual
    ] == [c[1] for c in cases]
    assert all(row.coverage == row.n_items == row.contaminated for row in actual)


def test_mostly_numeric_items_match_by_value(spark):
    items = [
        "What is 48 / 6 + 7 * 3 - 12 + 5?",
        "Convert 3 hours 25 minutes 10 seconds to seconds.",
        "Find the median: 12, 15, 7, 22, 9, 31, 18, 4, 27, 11, 6, 40.",
        "Simplify 81/9+2*14-3",
        "17 + 26 + 35 = 78",
        "Tom wants the mean of 5, 81, 13, 2, 44, 19, 63, 8, 70, 21, 36, 90.",
    ]
    copies = [
        *items,
        *(
            f"{generate_text(n, 20)} 1 {item} 2 {generate_text(-n, 20)}"
            for n, item in enumerate(items)
        ),
    ]
    negatives = [
        "What is 50 / 2 + 9 * 4 - 11 + 8?",
        "Scores: 3, 1, 4, 15, 9, 2, 6, 5, 35, 8, 97, 93.",
        "1 + 2 + 3 = 6",
    ]
    documents = make_documents(
        spark, [*copies, items[5].replace("Tom", "Eve"), *negatives]
    )
    actual = collect_sorted(flag_contamination(documents, make_benchmark(spark, items)))
    expected = (
        [(n, 1, False) for n in range(len(items))] * 2
        + [(5, 1, True)]
        + [(None, 0, False)] * len(negatives)
    )
    assert [
        (row.item_id, row.coverage, row.reparameterised) for row in actual
    ] == expected


def test_empty_tables(spark):
    assert (
        flag_contamination(
            make_documents(spark, []), make_benchmark(spark, BENCHMARK_ITEMS)
        ).collect()
        == []
    )
    actual = flag_contamination(
        make_documents(spark, BENCHMARK_ITEMS), make_benchmark(spark, [])
    ).collect()
    assert [row.contaminated for row in actual] == [False] * len(BENCHMARK_ITEMS)
