import random
from difflib import SequenceMatcher

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from broadloom.cluster import BROADCAST_LIMIT_KEY
from broadloom.llm.chaining import (
    GAP_COST,
    align_chain,
    score_chains,
    extend_matches,
    find_matching_blocks,
    find_similar_spans,
)
from broadloom.llm.substrings import remove_repeats
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    make_documents,
    generate_text,
)


@given(
    st.lists(
        st.tuples(st.integers(0, 150), st.integers(0, 150), st.integers(1, 12)),
        max_size=25,
    ).map(sorted)
)
@settings(deadline=None)
def test_fenwick_chaining_matches_quadratic_recurrence(matches):
    scores = []
    for x, y, n in matches:
        predecessors = [
            (score, a + m, b + m)
            for score, (a, b, m) in zip(scores, matches)
            if a + m <= x and b + m <= y
        ]
        scores.append(
            n
            + max(
                [
                    0,
                    *(
                        score - GAP_COST * (x - a + y - b)
                        for score, a, b in predecessors
                    ),
                ]
            )
        )
    assert score_chains(matches)[0] == pytest.approx(scores)


@given(*[st.lists(st.tuples(st.integers(0, 4), st.integers(1, 9)), max_size=20)] * 2)
@settings(deadline=None)
def test_matching_blocks_agree_with_difflib(left, right):
    left, right = (
        [word for word, count in runs for _ in range(count)] for runs in (left, right)
    )
    expected = SequenceMatcher(None, left, right, autojunk=False).get_matching_blocks()[
        :-1
    ]
    assert (
        find_matching_blocks(np.array(left, np.uint32), np.array(right, np.uint32))
        == expected
    )


def test_match_is_isolated_iff_alignment_only_extends_it():
    rng = np.random.default_rng(0)
    texts = [
        np.repeat(rng.integers(1, 12, 5), rng.integers(1, 80, 5)).astype(np.uint32)
        for _ in range(600)
    ]
    texts += [
        np.repeat(rng.integers(1, 5, 20), rng.integers(1, 20, 20)).astype(np.uint32)
        for _ in range(300)
    ]
    pairs = [
        (left, right)
        for left, right in zip(texts, texts[1:])
        if np.isin(left, right).any()
    ]
    matches = np.array(
        [(*rng.choice(np.argwhere(left[:, None] == right)), 1) for left, right in pairs]
    )
    extended = extend_matches(
        *([text.tobytes() for text in side] for side in zip(*pairs)), matches
    )
    assert 0.2 < extended[2].mean() < 0.8
    for pair, (x, y, n), start, end, is_isolated in zip(
        pairs, matches.tolist(), *extended
    ):
        aligned = [
            (a + offset, b + offset)
            for a, b, size in align_chain(*pair, [(x, y, n)])
            for offset in range(size)
        ]
        assert is_isolated == (
            aligned == [(pos, pos - x + y) for pos in range(start, end)]
        )


def test_similar_spans_exclude_unique_text_between_long_matches():
    blocks = [
        (0, 0, 2),
        (5, 5, 900),
        (906, 905, 100),
        (1040, 1040, 900),
        (1945, 1945, 1),
    ]
    assert list(find_similar_spans(blocks, 0.8)) == [
        (0, 2),
        (5, 1006),
        (1040, 1940),
        (1945, 1946),
    ]


def test_removes_exact_and_near_duplicate_passages(spark):
    passage = generate_text(0, 120)
    long_text = generate_text(1, 30_000)
    words = passage.split()
    edited = " ".join(
        [
            *words[:20],
            "changed",
            *words[21:45],
            "two",
            "more",
            *words[45:70],
            *words[71:95],
            *words[96:],
        ]
    )
    texts = [
        f"{generate_text(2, 9)} {passage}",
        f"Über\n{passage.upper()}  end",
        f"a {edited}",
        " ".join(words[:49]),
        long_text,
        long_text,
    ]
    texts += [f"{generate_text(3, 60)} {generate_text(3, 60)}", *EDGE_CASE_TEXTS]
    rows = collect_sorted(
        remove_repeats(
            make_documents(spark, [*texts, texts[1]], [*range(len(texts)), 1])
        )
    )
    assert rows.pop(1) == rows[1]
    assert [row.text for row in rows] == [
        texts[0],
        "Über\nend",
        "a ",
        texts[3],
        long_text,
        "",
        *(t or "" for t in texts[6:]),
    ]
    assert [row.doc_id for row in rows if row.repeated] == [0, 1, 2, 4, 5]
    assert (
        rows[1].spans,
        rows[1].source_ids,
        rows[1].removed_words,
        rows[1].n_words,
    ) == ([(1, 121)], [0], 120, 122)


def make_edited_pairs(trials: int) -> list[tuple[str, str]]:
    """Generate synthetic (passage, copy) pairs with 10-20% of words edited at evenly spaced or random positions."""
    rng, edit_plans, pairs = random.Random(0), [], []
    for length in (50, 60, 100):
        edit_plans += [
            (length, dict.fromkeys(range(2, length - 1, step), "new"))
            for step in (5, 6, 8, 10)
        ]
        edit_templates = ["new", "{} new", ""] if length == 100 else ["new", "{} new"]
        for percent in (10, 15, 20) * trials:
            positions = rng.sample(range(1, length - 1), length * percent // 100)
            edit_plans.append(
                (length, {pos: rng.choice(edit_templates) for pos in positions})
            )
    for n, (length, edits) in enumerate(edit_plans):
        passage = generate_text(n, length)
        pairs.append(
            (
                passage,
                " ".join(
                    edits.get(pos, "{}").format(word)
                    for pos, word in enumerate(passage.split())
                ),
            )
        )
    return pairs


def test_removes_passages_with_up_to_20_percent_edits(spark):
    sources, copies = zip(*make_edited_pairs(10))
    dissimilar = " ".join(
        "new" if pos % 8 > 4 else word for pos, word in enumerate(sources[-1].split())
    )
    texts = [
        f"{generate_text(5000 + n, 30)} {t} {generate_text(9000 + n, 30)}"
        for n, t in enumerate([*sources, *copies, dissimilar])
    ]
    rows = collect_sorted(remove_repeats(make_documents(spark, texts)))
    assert [row.source_ids for row in rows] == [[]] * len(sources) + [
        [n] for n in range(len(copies))
    ] + [[]]
    assert all(row.removed_words >= 50 for row in rows[len(sources) : -1])


def test_finds_source_when_its_ngrams_appear_in_earlier_documents(spark):
    words = generate_text(0, 60).split()
    ngrams = [" ".join(words[pos : pos + 4]) for pos in range(57)]
    edited = " ".join(
        "new" if pos % 10 == 5 else word for pos, word in enumerate(words)
    )
    rows = collect_sorted(
        remove_repeats(make_documents(spark, [*ngrams, " ".join(words), edited]))
    )
    assert (rows[-1].text, rows[-1].source_ids) == ("", [57])


def test_exact_repeats_across_multiple_sources_match_brute_force(spark, setting):
    rng = random.Random(0)
    lines = [generate_text(n, 9 + 3 * n) for n in range(5)] + ["la " * 30]
    texts = [" ".join(rng.choices(lines, k=8)) for _ in range(80)]
    with setting(BROADCAST_LIMIT_KEY, 0):
        rows = collect_sorted(
            remove_repeats(make_documents(spark, texts), similarity=1.0)
        )
    seen = set()
    for row, words in zip(rows, map(str.split, texts), strict=True):
        windows = [tuple(words[pos : pos + 50]) for pos in range(len(words) - 49)]
        expected = {
            pos + offset
            for pos, window in enumerate(windows)
            if window in seen
            for offset in range(50)
        }
        assert {pos for span in row.spans for pos in range(*span)} == expected
        seen.update(windows)


def test_empty_table(spark):
    assert remove_repeats(make_documents(spark, [])).collect() == []
