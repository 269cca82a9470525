"""The insults in this module are synthetic test data."""

from functools import cache
from itertools import islice, product
from string import ascii_lowercase

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from broadloom.cluster import BROADCAST_LIMIT_KEY
from broadloom.llm.levenshtein import LexiconAutomaton
from broadloom.llm.toxicity import fit_toxicity, learn_lexicon, score_toxicity
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    make_documents,
    make_labels,
    generate_text,
)


@cache
def distance(one: str, other: str) -> int:
    if not one or not other:
        return len(one + other)
    costs = [
        distance(one[1:], other) + 1,
        distance(one, other[1:]) + 1,
        distance(one[1:], other[1:]) + (one[0] != other[0]),
    ]
    is_transposition = len(one) > 1 and one[:2] == other[:2][::-1]
    return min(costs + [distance(one[2:], other[2:]) + 1] * is_transposition)


@given(
    st.dictionaries(st.text("abä", min_size=1, max_size=6), st.integers(0, 2)),
    st.lists(st.text("abäz", max_size=7)),
)
@settings(deadline=None, max_examples=300)
def test_automaton_matches_reference_edit_distance(terms, words):
    matches = zip(*LexiconAutomaton(terms).match(pa.array(words, pa.string())))
    for word, best_match in zip(words, matches, strict=True):
        candidates = [
            (distance(word, term), n)
            for n, term in enumerate(terms)
            if distance(word, term) <= terms[term]
        ]
        assert best_match == min(candidates, default=(-1, -1))


def test_distinguishes_abuse_from_quotation_without_labels(spark):
    abusive = [
        "You are an idiot.",
        "what an 1d10t",
        "shut up, IDOIT",
        f"{generate_text(0, 50_000)} you m*ron, you stupid m0ron",
    ]
    harmless = [
        "She never used the word idiot.",
        "The note read “what a moron” in red.",
        generate_text(1, 99),
        *EDGE_CASE_TEXTS,
    ]
    model = fit_toxicity(make_documents(spark, []), make_labels(spark, "toxic", []))
    scores = [
        row.score
        for row in collect_sorted(
            score_toxicity(make_documents(spark, abusive + harmless), model)
        )
    ]
    assert [score >= 0.5 for score in scores] == [True] * len(abusive) + [False] * len(
        harmless
    )
    assert (
        all(0 < score < 1 for score in scores)
        and score_toxicity(make_documents(spark, []), model).collect() == []
    )


def make_labelled_documents(spark, toxic, clean):
    return make_documents(spark, toxic + clean).selectExpr(
        "doc_id", "text", f"doc_id < {len(toxic)} AS label"
    )


def test_large_lexicon_is_not_truncated(spark):
    terms = list(
        map("".join, islice(product("ba ke lu mo ni pa re".split(), repeat=4), 2100))
    )
    neighbours = [
        [word for letter in ascii_lowercase for word in (letter + term, term + letter)]
        for term in terms
    ]
    toxic = [f"a{n} {term} b{n}" for term in terms for n in range(6)]
    lexicon = learn_lexicon(
        make_labelled_documents(
            spark, toxic, [" ".join(words * 2) for words in neighbours]
        )
    )
    assert len(set(terms) - set(lexicon.terms)) == 0
    assert len(lexicon.harmless) == sum(map(len, neighbours)) == 109_200


@pytest.mark.parametrize(
    "toxic, what",
    [([f"a{n} grobnick b{n}" for n in range(6)], "1 terms"), ([], "1 harmless")],
)
def test_lexicon_exceeding_broadcast_limit_raises(spark, setting, toxic, what):
    with setting(BROADCAST_LIMIT_KEY, 10), pytest.raises(ValueError, match=what):
        learn_lexicon(
            make_labelled_documents(
                spark, toxic, [f"idiom {generate_text(0, 500)} idiom"]
            )
        )


def test_learned_terms_generalize_to_held_out_texts(spark):
    insults = ["grobnick", "schnörfel", "quaxxle"]
    texts = [
        f"{generate_text(n, 30)} {insults[n % 3] if n % 8 == 0 else 'idiom'} {generate_text(-n - 1, 30)}"
        for n in range(400)
    ]
    labels = [int(n % 8 == 0) for n in range(300)] + [None] * 100 + [1] * 20
    documents = make_documents(spark, texts + [texts[0]] * 21, [*range(420), 419])
    model = fit_toxicity(documents, make_labels(spark, "toxic", labels))
    assert (
        set(insults) <= set(model.lexicon.terms) and "idiom" in model.lexicon.harmless
    )
    assert set(texts[0].split()) & set(model.lexicon.terms) == {"grobnick"}
    predictions = [
        row.score >= 0.5 for row in collect_sorted(score_toxicity(documents, model))
    ]
    assert predictions == [n % 8 == 0 for n in range(400)] + [True] * 21
    misspelled_df = make_documents(
        spark,
        [
            f"{generate_text(900, 30)} {word}"
            for word in ("grobnik", "schnöfrel", "qu4xxle")
        ],
    )
    assert all(
        row.score >= 0.5 for row in score_toxicity(misspelled_df, model).collect()
    )
