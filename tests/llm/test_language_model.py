import math
import random
from collections import Counter

import numpy as np
import pytest

from broadloom.llm import seating
from broadloom.llm.bigrams import (
    factorize_hashes,
    pack,
    lookup_unsorted_indices,
    unpack,
)
from broadloom.llm.language_model import fit_language_model, score_texts
from tests.llm.support import EDGE_CASE_TEXTS, collect_sorted, make_documents

KEYS = np.arange(40_000, dtype=np.uint64)


def tokens_of(text: str | None) -> list[bytes]:
    return [*(text or "").encode().lower().split(), b""]


def extract_bigrams(text: str | None) -> list[tuple[bytes, bytes]]:
    return list(zip([b"", *tokens_of(text)], tokens_of(text)))


def generate_random_walk_text(seed: int, length: int) -> str:
    rng, word_ids = random.Random(seed), [0]
    while len(word_ids) < length:
        word_ids.append(
            (3 * word_ids[-1] + rng.choice([1, 1, 1, 2, rng.randrange(25)])) % 25
        )
    return " ".join(f"w{word_id}" for word_id in word_ids)


class ChineseRestaurantSampler:
    """Reference Chinese restaurant process sampler that updates one customer at a time."""

    def __init__(self, parent, draw, discount=0.8, strength=10.0):
        self.parent = parent
        self.draw = draw
        self.discount = discount
        self.strength = strength
        self.tables = {}

    def weights(self, word):
        parent_prob = (
            self.parent if isinstance(self.parent, float) else self.parent.chance(word)
        )
        new_table_weight = (
            self.strength + self.discount * sum(map(len, self.tables.values()))
        ) * parent_prob
        return [
            *(size - self.discount for size in self.tables.get(word, [])),
            new_table_weight,
        ]

    def chance(self, word):
        return sum(self.weights(word)) / (
            self.strength + sum(map(sum, self.tables.values()))
        )

    def change(self, word, delta):
        weights = self.weights(word)
        tables = self.tables.setdefault(word, [])
        tables.append(0)
        (table_idx,) = self.draw.choices(
            range(len(tables)), weights if delta > 0 else tables
        )
        tables[table_idx] += delta
        if tables[table_idx] == (delta > 0) and not isinstance(self.parent, float):
            self.parent.change(word, delta)
        tables[:] = filter(None, tables)


def compute_reference_scores(
    train_texts: list, texts: list, sweeps: int = 25
) -> list[float]:
    rng = random.Random(0)
    train_bigrams = [bigram for text in train_texts for bigram in extract_bigrams(text)]
    root = ChineseRestaurantSampler(
        1 / (len({word for _, word in train_bigrams}) + 1), rng
    )
    probs = {bigram: 0.0 for text in texts for bigram in extract_bigrams(text)}
    samplers = {context: ChineseRestaurantSampler(root, rng) for context, _ in probs}
    for sweep in range(-5, sweeps):
        for context, word in train_bigrams:
            for delta in (-1, 1)[sweep == -5 :]:
                samplers[context].change(word, delta)
        for context, word in probs if sweep >= 0 else ():
            probs[context, word] += samplers[context].chance(word) / sweeps
    return [
        sum(math.log10(probs[bigram]) for bigram in extract_bigrams(text))
        for text in texts
    ]


@pytest.mark.parametrize(
    "numbers",
    [
        np.array([], int),
        np.array([5, 0, 2**40]),
        np.array([2**64 - 1, 0, 7], np.uint64),
    ],
)
def test_pack_unpack_round_trip(numbers):
    assert unpack(pack(numbers)).tolist() == numbers.tolist()


@pytest.mark.parametrize(
    "hashes", [[], [2**63, 0, 2**40, 2**63], [2**63 + 1, 2**63, 2**63 + 1, 0]]
)
def test_factorize_hashes_sorts_even_if_only_low_bits_differ(hashes):
    distinct, indices = factorize_hashes(np.array(hashes, np.uint64))
    assert (
        distinct.tolist() == sorted(set(hashes))
        and distinct[indices].tolist() == hashes
    )


@pytest.mark.parametrize(
    "wanted", [[], [9, -1, 0, 4, 9], [2**62 + 1, 9, 2**62, -1, 2**62 + 2, 0]]
)
def test_lookup_unsorted_indices_handles_large_keys(wanted):
    sorted_keys = [0, 9, 2**62, 2**62 + 1]
    indices = lookup_unsorted_indices(np.array(sorted_keys), np.array(wanted, np.int64))
    assert indices.tolist() == [
        sorted_keys.index(key) if key in sorted_keys else -1 for key in wanted
    ]


@pytest.mark.parametrize("shape", [0.3, 1.0, 40.0])
def test_gamma_samples_have_expected_mean_and_variance(shape):
    samples = np.exp(seating.sample_log_gamma(np.full(len(KEYS), shape), KEYS))
    np.testing.assert_allclose([samples.mean(), samples.var()], shape, rtol=0.06)


def test_table_counts_follow_expected_distribution():
    weights = np.array([0.5 * 1.5, 3 * 0.5 * 2, 2 * 2])
    samples = seating.sample_table_counts(
        np.full(len(KEYS), 3), np.full(len(KEYS), math.log(2)), 0.5, KEYS
    )
    np.testing.assert_allclose(
        np.bincount(samples)[1:] / len(KEYS), weights / weights.sum(), atol=0.01
    )


@pytest.mark.parametrize("rate", [0.5, 10, 500])
def test_approximation_matches_exact_sampler_at_tabulation_limit(rate):
    exact, approximate = (
        seating.sample_table_counts(
            np.full(5000, seating.MAX_TABULATED_CUSTOMERS + offset),
            np.full(5000, math.log(rate)),
            0.8,
            KEYS[:5000],
        )
        for offset in (0, 1)
    )
    assert (
        abs(exact.mean() - approximate.mean()) < 1.5
        and abs(exact.std() - approximate.std()) < 0.5
    )


def test_scores_match_unigram_counts_and_reference_sampler(spark):
    train_texts = [
        *EDGE_CASE_TEXTS,
        *(generate_random_walk_text(seed, 60) for seed in range(20)),
        "HO ho " * 80,
    ]
    texts = [
        *train_texts,
        generate_random_walk_text(98, 80),
        f"{generate_random_walk_text(99, 30_000)} unheard of",
    ]
    documents = make_documents(spark, texts)
    model = fit_language_model(documents.where(f"doc_id < {len(train_texts)}"), side=3)
    rows = collect_sorted(score_texts(documents, model))

    counts = Counter(token for text in train_texts for token in tokens_of(text))
    assert (model.chain.tokens, model.chain.types) == (counts.total(), len(counts))
    for row, tokens, score in zip(
        rows,
        map(tokens_of, texts),
        compute_reference_scores(train_texts, texts),
        strict=True,
    ):
        base_score = sum(
            math.log10(
                (counts[token] + 0.5) / (counts.total() + 0.5 * (len(counts) + 1))
            )
            for token in tokens
        )
        assert (row.n_tokens, row.n_known) == (
            len(tokens),
            sum(token in counts for token in tokens),
        )
        assert row.base_score == pytest.approx(base_score, rel=1e-8)
        assert row.score == pytest.approx(score, rel=0.02, abs=0.7)
    assert rows[-1].score > 0.7 * rows[-1].base_score


def test_scores_are_independent_of_grid_size_and_partitioning(spark):
    documents = make_documents(
        spark,
        [generate_random_walk_text(seed, 50) for seed in (0, 1, 2, 3, 3)],
        [-(2**62), 7, 2**62, 0, 0],
    )
    results = [
        collect_sorted(
            score_texts(
                df, fit_language_model(df, burn_in=0, samples=1, side=grid_size)
            )
        )
        for df, grid_size in ((documents.coalesce(1), 1), (documents.repartition(3), 9))
    ]
    assert results[0] == results[1] and [row.n_tokens for row in results[0]] == [51] * 5


def test_empty_tables(spark):
    model = fit_language_model(make_documents(spark, []), burn_in=0, samples=1)
    assert score_texts(make_documents(spark, []), model).collect() == []
    assert tuple(score_texts(make_documents(spark, ["a b"]), model).first()) == (
        0,
        3,
        0,
        0.0,
        0.0,
        1.0,
    )
