"""Toxicity scoring using fuzzy lexicon matching and the context of each match.

The lexicon is seeded with a few insults and learns further terms, in any language, from word counts over all labelled
documents. Terms are matched using Levenshtein automata over the lexicon's trie. A context window classifies each match
as quoted or reported speech, or as addressed to the reader, and logistic regression weights each type of match.
"""

import math
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    exp,
    expr,
    least,
    struct,
)

from broadloom.cluster import BROADCAST_LIMIT_KEY, get_broadcast_limit, stage_as_parquet
from broadloom.llm.levenshtein import LexiconAutomaton
from broadloom.llm.logistic import fit_logistic
from broadloom.llm.text import (
    Words,
    alphanumeric,
    to_binary_labels,
    sample_labelled_documents,
    slice_by_text_bytes,
    hash_strings,
    select_texts,
)
from broadloom.operators.keyed import (
    HASH_TABLE_OVERHEAD,
    join_lookup,
    measure_size_bytes,
)

# English insults included in the lexicon unless the labels show them to be harmless.
SEED_TERMS = (
    "asshole",
    "bastard",
    "cretin",
    "dumbass",
    "idiot",
    "imbecile",
    "jackass",
    "moron",
    "scumbag",
    "stupid",
)
# Minimum term lengths for allowing an edit distance of one and two, respectively.
EDIT_LENGTH_THRESHOLDS = (5, 9)
# A term is marked ``crowded`` if clean documents have at least this many distinct words within its edit distance.
NEIGHBOUR_THRESHOLD = 3

WINDOW_BYTES, BURST_WORDS = 80, 50
OPEN_QUOTE_PATTERN = re.compile(r"""(?:^|[\s(:])["“„«‘'][^"”»\n]*$""")
CLOSE_QUOTE_PATTERN = re.compile(r"""[^"“«\n]*["”“»’'](?!\w)""")
REPORTED_SPEECH_PATTERN = re.compile(
    r"\b(?:said|says|wrote|called|calling|quoted?|word|term|slur|insult)(?:[^\w.!?]+\w+){0,3}[^\w.!?]*$"
)
SECOND_PERSON_PATTERN = re.compile(
    r"\b(?:you|your|yourself|dich|dir|toi|vous|tu|tú|eres|usted)\b"
)

# Feature names and their prior weights, before training on any labels.
PRIOR_WEIGHTS = {
    "bias": -3.0,
    "any_sure_hit": 3.0,
    "exact": 1.0,
    "misspelled_terms": 0.5,
    "misspelled_crowded_terms": 1.0,
    "quoted": 0.5,
    "addressed": 1.5,
    "burst": 0.5,
    "length": 0.0,
}


@dataclass(frozen=True)
class Lexicon:
    """Terms mapped to their maximum edit distance, with an allowlist of ``harmless`` words within that distance.

    ``crowded`` holds the indices of terms with several harmless neighbours. Their fuzzy matches are weaker evidence.
    """

    terms: dict[str, int]
    harmless: frozenset[str] = frozenset()
    crowded: tuple[int, ...] = ()

    @staticmethod
    def of(terms: Sequence[str]) -> "Lexicon":
        return Lexicon(
            {
                term: sum(len(term) >= length for length in EDIT_LENGTH_THRESHOLDS)
                for term in terms
            }
        )


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Lexicon
    weights: tuple[float, ...] = tuple(PRIOR_WEIGHTS.values())


def _is_word_char(data: np.ndarray) -> np.ndarray:
    """Return a mask of alphanumeric bytes, plus letter substitutes (``$@!*``) between two such bytes."""
    mask = alphanumeric(data)
    mask[1:-1] |= np.isin(data[1:-1], list(b"$@!*")) & mask[:-2] & mask[2:]
    return mask


def _tokenize_lowercase(texts: pa.Array) -> tuple[Words, pa.Array, np.ndarray]:
    words = Words.of(texts, _is_word_char)
    vocab, codes = words.encoded()
    return words, pc.utf8_lower(vocab).cast(pa.string()), codes


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_by_text_bytes(batches):
        words, vocab, codes = _tokenize_lowercase(batch["text"])
        toxic_counts = np.bincount(
            codes[np.repeat(np.asarray(batch["label"]), words.counts)],
            minlength=len(vocab),
        )
        yield pa.record_batch(
            {
                "word": vocab,
                "toxic": toxic_counts,
                "clean": np.bincount(codes) - toxic_counts,
            }
        )


def _list_word_occurrences(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in slice_by_text_bytes(batches):
        words, vocab, codes = _tokenize_lowercase(batch["text"])
        hashes = hash_strings(vocab).view(np.int64)[codes]
        rows = np.repeat(np.arange(len(batch)), words.counts)
        prev_hash = np.roll(hashes, 1) * (np.diff(rows, prepend=-1) == 0)
        next_hash = np.roll(hashes, -1) * (np.diff(rows, append=-1) == 0)
        doc_ids = batch["doc_id"].take(rows)
        yield pa.record_batch(
            {
                "doc_id": doc_ids,
                "word": vocab.take(codes),
                "before": prev_hash,
                "after": next_hash,
            }
        )


def _find_fuzzy_matches(
    lexicon: Lexicon, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    automaton = LexiconAutomaton(lexicon.terms)
    for batch in batches:
        distances, term_ids = automaton.match(batch["word"])
        yield batch.append_column("term", pa.array(term_ids)).filter(distances > 0)


def _check_broadcast_size(words: DataFrame, description: str) -> None:
    """Raise ``ValueError`` if the estimated size of the words exceeds the broadcast limit."""
    size = measure_size_bytes(words.select("word")) * HASH_TABLE_OVERHEAD
    limit = get_broadcast_limit(words.sparkSession)
    if size > limit:
        raise ValueError(
            f"the lexicon's {words.count()} {description} need {size} bytes, but {BROADCAST_LIMIT_KEY} is {limit}"
        )


def _learn_toxic_terms(labelled_docs: DataFrame, word_counts: DataFrame) -> list[str]:
    """Return the words that predict toxic documents, in descending order of evidence.

    Evidence is based on distinct adjacent words rather than occurrences, so duplicate texts cannot inflate it. A word
    must also be the top-scoring term in enough toxic documents to outweigh its occurrences in clean ones.
    """
    n_toxic, n_clean, vocab_size = word_counts.agg(
        F.sum("toxic"), F.sum("clean"), count("*")
    ).first()
    if not n_toxic or not n_clean:
        return []
    base_rate = n_toxic / (n_toxic + n_clean)
    min_evidence = max(math.log(vocab_size) - 3, 4)
    candidates = word_counts.where(
        f"toxic >= 3 AND toxic * {1 - base_rate}D >= 10 * clean * {base_rate}D"
    ).select("word", "clean")
    occurrences = labelled_docs.where("label").mapInArrow(
        _list_word_occurrences, "doc_id long, word string, before long, after long"
    )
    occurrences = stage_as_parquet(
        join_lookup(occurrences, candidates, "word", "doc_id", "inner")
    )

    context_counts = occurrences.groupBy("word", "clean").agg(
        least(
            count_distinct("before"),
            count_distinct("after"),
            3 * count_distinct("doc_id"),
        ).alias("toxic")
    )
    evidence_sql = f"""toxic * ln(toxic / (toxic + clean) / {base_rate}D)
        + clean * ln(greatest(clean, 1) / (toxic + clean) / {1 - base_rate}D)"""
    scored = stage_as_parquet(
        context_counts.withColumn("evidence", expr(evidence_sql)).where(
            f"evidence >= {min_evidence}D AND toxic > clean"
        )
    )
    top_term_counts = (
        join_lookup(
            occurrences.select("doc_id", "word"), scored, "word", "doc_id", "inner"
        )
        .groupBy("doc_id")
        .agg(F.max(struct("evidence", "word"))["word"].alias("word"))
        .groupBy("word")
        .agg(count("*").alias("explained"))
    )
    terms = scored.join(top_term_counts, "word", "left").fillna(0, "explained")
    terms = stage_as_parquet(
        terms.where(
            f"2 * explained >= clean AND (explained > 0 OR evidence >= {2 * min_evidence}D)"
        )
    )
    _check_broadcast_size(terms, "terms")
    return [
        row.word
        for row in terms.select("word", "evidence")
        .orderBy(desc("evidence"), "word")
        .collect()
    ]


def learn_lexicon(
    labelled_docs: DataFrame, seeds: Sequence[str] = SEED_TERMS
) -> Lexicon:
    """Learn a lexicon from all rows of ``doc_id``, ``text`` and a boolean ``label``.

    Includes every qualifying term and harmless neighbour. Raises if either list exceeds the broadcast limit.
    """
    word_counts = labelled_docs.mapInArrow(
        _count_words, "word string, toxic long, clean long"
    ).groupBy("word")
    word_counts = stage_as_parquet(
        word_counts.agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    )
    clean_words = word_counts.where("clean > toxic").select("word", "clean")
    rejected_seeds = {
        row.word
        for row in clean_words.where("clean >= 2")
        .where(col("word").isin(*seeds))
        .collect()
    }
    lexicon = Lexicon.of(
        [
            *_learn_toxic_terms(labelled_docs, word_counts),
            *(s for s in seeds if s not in rejected_seeds),
        ]
    )
    fuzzy_matches = stage_as_parquet(
        clean_words.mapInArrow(
            partial(_find_fuzzy_matches, lexicon), "word string, clean long, term long"
        )
    )
    harmless = fuzzy_matches.where("clean >= 2").select("word")
    _check_broadcast_size(harmless, "harmless neighbours")
    (crowded_ids,) = (
        fuzzy_matches.groupBy("term")
        .count()
        .where(col("count") >= NEIGHBOUR_THRESHOLD)
        .agg(collect_list("term"))
        .first()
    )
    return Lexicon(
        lexicon.terms,
        frozenset(row.word for row in harmless.collect()),
        tuple(sorted(crowded_ids)),
    )


def _classify_context(words: Words, row: int, position: int) -> tuple[bool, bool]:
    """Return whether a word is quoted or reported, and whether it addresses someone, based on its context window."""
    start = words.starts[position]
    end = words.ends[position]
    before = words.data[max(start - WINDOW_BYTES, words.bounds[row]) : start]
    after = words.data[end : min(end + WINDOW_BYTES, words.bounds[row + 1])]
    before, after = (
        window.tobytes().decode(errors="ignore").lower() for window in (before, after)
    )
    is_quoted = bool(
        REPORTED_SPEECH_PATTERN.search(before)
        or (CLOSE_QUOTE_PATTERN.match(after) and OPEN_QUOTE_PATTERN.search(before))
    )
    return is_quoted, not is_quoted and bool(
        SECOND_PERSON_PATTERN.search(f"{before} {after}")
    )


def _extract_features(
    lexicon: Lexicon, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace the ``text`` column with a ``features`` array, in the order of ``PRIOR_WEIGHTS``."""
    automaton = LexiconAutomaton(lexicon.terms)
    harmless = pa.array(lexicon.harmless, pa.string())
    for batch in slice_by_text_bytes(batches):
        words, vocab, codes = _tokenize_lowercase(batch["text"])
        distances, term_ids = automaton.match(vocab)
        matches = np.flatnonzero(
            ((distances >= 0) & ~np.asarray(pc.is_in(vocab, harmless)))[codes]
        )
        rows, is_exact, term_ids = (
            words.rows_of(matches),
            distances[codes[matches]] == 0,
            term_ids[codes[matches]],
        )
        is_quoted, is_addressed = (
            np.array(
                [_classify_context(words, *match) for match in zip(rows, matches)], bool
            )
            .reshape(-1, 2)
            .T
        )

        count_per_doc = partial(np.bincount, minlength=len(batch))
        fuzzy_rows, fuzzy_term_ids = np.unique(
            np.column_stack([rows, term_ids])[~is_exact & ~is_quoted], axis=0
        ).T
        is_crowded = np.isin(fuzzy_term_ids, lexicon.crowded)
        positions = (matches + rows * BURST_WORDS)[~is_quoted]
        burst = np.zeros(len(batch), int)
        np.maximum.at(
            burst,
            rows[~is_quoted],
            np.searchsorted(positions, positions + BURST_WORDS)
            - np.arange(len(positions))
            - 1,
        )
        n_exact = count_per_doc(rows[is_exact & ~is_quoted])
        n_fuzzy = count_per_doc(fuzzy_rows[~is_crowded])
        counts = [
            n_exact,
            n_fuzzy,
            *map(
                count_per_doc,
                (fuzzy_rows[is_crowded], rows[is_quoted], rows[is_addressed]),
            ),
            burst,
        ]
        indicators = [np.ones(len(batch)), n_exact + n_fuzzy > 0]
        features = np.column_stack(
            [*indicators, *np.log1p([*counts, words.counts / 1000])]
        )
        feature_arrays = pa.ListArray.from_arrays(
            np.arange(len(batch) + 1) * len(PRIOR_WEIGHTS), features.ravel()
        )
        yield batch.drop_columns("text").append_column("features", feature_arrays)


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, sample_size: int = 50_000
) -> ToxicityModel:
    """Learn the lexicon from all documents with a non-null ``labels.toxic``, and weights from ``sample_size`` of them.

    Rows with the same id count as one example. Without any labels, the model uses the seed terms and prior weights.
    """
    labels = stage_as_parquet(to_binary_labels(labels, "toxic"))
    lexicon = learn_lexicon(
        join_lookup(select_texts(documents), labels, "doc_id", "doc_id", "inner")
    )
    sample = sample_labelled_documents(documents, labels, sample_size)
    sample = sample.mapInArrow(
        partial(_extract_features, lexicon),
        "doc_id long, label boolean, features array<double>",
    )
    sample = (
        sample.groupBy("doc_id", "label")
        .agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    features = (
        pc.list_flatten(sample["features"]).to_numpy().reshape(-1, len(PRIOR_WEIGHTS))
    )
    targets = sample["label"].to_numpy().astype(float)
    prior = np.array([*PRIOR_WEIGHTS.values()])
    return ToxicityModel(
        lexicon,
        tuple(fit_logistic(features, targets, np.ones(len(targets)), prior).tolist()),
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and a ``score`` from 0 to 1 for each input row, based solely on its full text.

    Null or empty text has no matches and gets the model's base rate. Requires no shuffle.
    """
    features_df = select_texts(documents).mapInArrow(
        partial(_extract_features, model.lexicon), "doc_id long, features array<double>"
    )
    logit = sum(col("features")[i] * weight for i, weight in enumerate(model.weights))
    return features_df.select("doc_id", (1 / (1 + exp(-logit))).alias("score"))
