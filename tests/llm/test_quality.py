import re
from collections import Counter

import numpy as np

from broadloom.llm import quality
from broadloom.llm.text import WORD_PATTERN
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    make_documents,
    make_labels,
    generate_text,
    uses_python_udf,
)


def compute_reference_metrics(text):
    words = re.findall(WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        pos + offset
        for pos, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols, failed = sum(map(text.count, "#*$%&|<>")), len(words) < 50 or 2 * len(
        repeated
    ) > len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
        failed,
    )


def test_metrics_match_brute_force(spark):
    half_repeated = (
        f"{generate_text(1, 25)} {generate_text(2, 50)} {generate_text(1, 25)}"
    )
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a a",
        "ab c d a bc d",
        "x\n \nx\n \nx\r\n<#&> a|b",
        half_repeated,
        generate_text(3, 49),
        generate_text(3, 50),
    ]
    texts += [f"{generate_text(4, 20_000)}\n" * 3, "a " * 50_000]
    quality_df = quality.judge_quality(
        make_documents(spark, texts), quality.DecisionList()
    )
    assert not uses_python_udf(quality_df)
    for row, text in zip(collect_sorted(quality_df), texts, strict=True):
        assert (
            tuple(row[1:7]) == compute_reference_metrics(text or "")
            and row.kept != row.base_failed
        )


def test_sequential_covering_learns_conjunctions_despite_label_noise():
    rng = np.random.default_rng(0)
    features = rng.random((6000, len(quality.RATIOS)))
    is_low_quality = (features[:, 0] > 0.8) | (
        (features[:, 2] > 0.5) & (features[:, 5] <= 0.3)
    )
    model = quality.cover(
        features[:3000], (is_low_quality ^ (rng.random(6000) < 0.02))[:3000], 0.9, 5
    )
    rejected = np.any(
        [quality._covers(rule, features[3000:]) for rule in model.rules], axis=0
    )
    assert (rejected == is_low_quality[3000:]).mean() > 0.98
    assert max(map(len, model.rules)) >= 2 and len(model.rules) <= 6


def test_learned_rules_reject_unlabelled_low_quality_documents(spark):
    transforms = [str, str, str.upper, lambda text: text.replace(" ", " | ")]
    texts = [transforms[n % 4](generate_text(n, 60 + n)) for n in range(80)]
    documents = make_documents(spark, [*texts, texts[0], None], [*range(80), 0, 80])
    rules = quality.learn_rules(
        documents,
        make_labels(spark, "quality", [int(n % 4 < 2) for n in range(40)] + [None]),
    )
    filtered_df = quality.keep_quality(documents, rules)
    assert filtered_df.columns == documents.columns
    assert [row.doc_id for row in collect_sorted(filtered_df)] == [
        0,
        *(n for n in range(80) if n % 4 < 2),
    ]


def test_empty_tables(spark):
    rules = quality.learn_rules(
        make_documents(spark, []), make_labels(spark, "quality", [])
    )
    assert (
        rules.rules == ()
        and quality.judge_quality(make_documents(spark, []), rules).collect() == []
    )


def test_prefers_two_wide_margin_rules_over_one_narrow_margin_rule():
    features = np.zeros((1000, len(quality.RATIOS)))
    features[:, 0] = np.r_[
        np.full(100, 3.0), np.full(100, 1.01), np.linspace(0.95, 1, 800)
    ]
    features[100:200, 1] = 1
    rules = quality.cover(features, np.arange(1000) < 200, 0.9, 3).rules
    assert sorted(condition.threshold for (condition,) in rules) == [0.5, 2]
