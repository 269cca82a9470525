"""Finding personal data by weak supervision, with Spark's own functions only.

Patterns propose candidate spans. Regex, gazetteer and context labelers vote on each, or abstain. Expectation-
maximisation (Dawid and Skene, 1979) estimates from their agreement how reliable each labeler is, and the resulting soft
labels train a span classifier (Ratner and others, 2016). Both fits cover every candidate of the corpus, yet need only
the count of each combination of votes and traits: a table of at most ``len(KINDS) * 3**5 * 2**4`` rows.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_set,
    desc,
    exp,
    explode,
    greatest,
    inline,
    length,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    when,
)

from broadloom.cluster import stage_as_parquet
from broadloom.llm.identity import per_input_row
from broadloom.llm.logistic import fit_logistic, sigmoid
from broadloom.llm.pii_kinds import PII_KINDS, PiiKind
from broadloom.llm.text import select_texts

CONTEXT_CHARS = 40

# Prior pseudo-counts: a labeler is correct in 18 of 20 votes, and 3 of 10 candidates of each kind are real PII.
ACCURACY_PRIOR, SHARE_PRIOR = (18, 20), (3, 10)
# These bounds keep each labeler better than chance but never conclusive alone, and reject candidates with no votes.
ACCURACY_RANGE = (0.55, 0.97)
SHARE_RANGE = (0.15, 0.45)
# Relative weight of augmented examples with one labeler masked, so the classifier learns from the context features.
VOTE_DROPOUT_RATE = 0.05


def _matches_pattern(column: str, pattern: str | None) -> Column:
    return col(column).rlike(pattern) if pattern else lit(False)


def _vote(is_positive: Column, is_negative: Column) -> Column:
    return when(is_negative, -1).when(is_positive, 1).otherwise(0)


def _format_vote(kind: PiiKind) -> Column:
    well_formed = (
        _matches_pattern("value", kind.well_formed)
        if kind.well_formed
        else col("valid")
    )
    return _vote(
        well_formed, _matches_pattern("value", kind.ill_formed) | ~col("valid")
    )


LABELING_FUNCTIONS: dict[str, Callable[[PiiKind], Column]] = {
    "format": _format_vote,
    "gazetteer_start": lambda kind: _matches_pattern("value", kind.known_start).cast(
        "int"
    ),
    "gazetteer_end": lambda kind: _vote(
        _matches_pattern("value", kind.known_end),
        _matches_pattern("value", kind.foreign_end),
    ),
    "cue": lambda kind: _matches_pattern(
        "before", rf"(?iU)\b({kind.cues})(\W+\w+){{0,2}}\W*$"
    ).cast("int"),
    "counter_cue": lambda kind: -_matches_pattern(
        "before", rf"(?iU)\b({kind.counter_cues})( no| number)?[ .:#]+$"
    ).cast("int"),
}
# Context features the classifier uses alongside the votes, as (column, pattern) pairs.
FEATURE_PATTERNS = {
    "after_colon": ("before", r"[:=]\s*$"),
    "starts_sentence": ("before", r"(^|[.!?]\s|\n)$"),
    "enclosed": ("after", r"^[>)\]\"]"),
    "ends_clause": ("after", r"^([,;.\n]|$)"),
}


def _dispatch_by_kind(build_expr: Callable[[PiiKind], Column]) -> Column:
    return coalesce(
        *(
            when(col("kind") == index, build_expr(kind))
            for index, kind in enumerate(PII_KINDS)
        )
    )


def find_candidates(documents: DataFrame) -> DataFrame:
    """Return candidate spans with ``doc_id``, ``kind``, ``start``, ``end``, ``valid``, votes and context features.

    ``kind`` is an index into ``PII_KINDS``. Splitting a text on a pattern yields the gaps between matches, which supply
    the context, and a running sum of lengths gives the offsets. Neither texts nor matched values are shuffled.
    """
    text = col("text")
    prefilters = sorted({kind.needs for kind in PII_KINDS})
    texts_df = select_texts(documents).withColumn(
        "has", explode(array(array(*map(text.rlike, prefilters))))
    )

    def extract_matches(kind: PiiKind) -> Column:
        return when(
            col("has")[prefilters.index(kind.needs)],
            regexp_extract_all(text, lit(kind.pattern), 0),
        )

    def pack_matches(kind_index: int, kind: PiiKind) -> Column:
        values = col(kind.name).alias("values")
        gaps = split(text, kind.pattern).alias("gaps")
        return when(
            size(kind.name) > 0, struct(lit(kind_index).alias("kind"), values, gaps)
        )

    matches_df = texts_df.withColumns(
        {kind.name: extract_matches(kind) for kind in PII_KINDS}
    )
    by_kind_df = matches_df.select(
        "doc_id",
        inline(
            array_compact(array(*map(pack_matches, range(len(PII_KINDS)), PII_KINDS)))
        ),
    )
    context_sql = (
        "arrays_zip(slice(gaps, 1, size(values)), values, slice(gaps, 2, size(values)))"
    )
    candidates_df = by_kind_df.selectExpr(
        "doc_id", "kind", f"posexplode({context_sql}) AS (place, around)"
    ).selectExpr(
        "doc_id",
        "kind",
        "place",
        "around.values AS value",
        "length(around['0']) AS skipped",
        f"right(around['0'], {CONTEXT_CHARS}) AS before",
        "left(around['2'], 1) AS after",
    )
    is_valid = _dispatch_by_kind(
        lambda kind: (
            kind.is_valid(col("value")) if kind.is_valid else lit(None).cast("boolean")
        )
    )
    votes_df = candidates_df.withColumn("valid", is_valid).select(
        *(
            "doc_id",
            "kind",
            "place",
            "skipped",
            "valid",
            length("value").alias("length"),
        ),
        *(
            _dispatch_by_kind(labeler).alias(name)
            for name, labeler in LABELING_FUNCTIONS.items()
        ),
        *(
            _matches_pattern(*spec).cast("int").alias(name)
            for name, spec in FEATURE_PATTERNS.items()
        ),
    )
    end = F.sum(col("skipped") + col("length")).over(
        Window.partitionBy("doc_id", "kind").orderBy("place")
    )
    spans_df = votes_df.repartition("doc_id", "kind").distinct().withColumn("end", end)
    spans_df = spans_df.withColumn("start", col("end") - col("length"))
    return spans_df.select(
        "doc_id",
        "kind",
        "start",
        "end",
        "valid",
        *LABELING_FUNCTIONS,
        *FEATURE_PATTERNS,
    )


def _log_odds(probabilities: np.ndarray) -> np.ndarray:
    return np.log(probabilities / (1 - probabilities))


def estimate_reliabilities(
    kinds: np.ndarray, votes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate the positive rate of each kind and the accuracy of each labeler by expectation-maximisation.

    Each row represents ``counts`` candidates. ``kinds`` is one-hot encoded and ``votes`` are -1, 0 or 1.
    """
    positive_rates = np.full(kinds.shape[1], np.divide(*SHARE_PRIOR))
    accuracies = np.full(votes.shape[1], np.divide(*ACCURACY_PRIOR))
    for _ in range(500):
        positives = counts * sigmoid(
            kinds @ _log_odds(positive_rates) + votes @ _log_odds(accuracies)
        )
        correct = positives @ (votes > 0) + (counts - positives) @ (votes < 0)
        previous = np.append(positive_rates, accuracies)
        positive_rates = np.clip(
            (positives @ kinds + SHARE_PRIOR[0]) / (counts @ kinds + SHARE_PRIOR[1]),
            *SHARE_RANGE,
        )
        accuracies = np.clip(
            (correct + ACCURACY_PRIOR[0]) / (counts @ (votes != 0) + ACCURACY_PRIOR[1]),
            *ACCURACY_RANGE,
        )
        if np.abs(np.append(positive_rates, accuracies) - previous).max() < 1e-9:
            break
    return positive_rates, accuracies


@dataclass(frozen=True)
class SpanClassifier:
    """A logistic regression model with one bias per kind, plus the labeler ``accuracies`` estimated during training."""

    biases: list[float]
    weights: dict[str, float]
    accuracies: dict[str, float]

    def probability(self) -> Column:
        logit = sum(
            (col(name) * weight for name, weight in self.weights.items()),
            lit(self.biases)[col("kind")],
        )
        return 1 / (1 + exp(-logit))


def fit_span_classifier(candidates_df: DataFrame) -> SpanClassifier:
    """Fit a classifier on the unlabelled output of ``find_candidates``. Empty input falls back to the priors."""
    feature_cols = [*LABELING_FUNCTIONS, *FEATURE_PATTERNS]
    table = np.array(
        sorted(candidates_df.groupBy("kind", *feature_cols).count().collect()), int
    ).reshape(-1, len(feature_cols) + 2)
    kinds = np.eye(len(PII_KINDS))[table[:, 0]]
    votes = table[:, 1 : 1 + len(LABELING_FUNCTIONS)]
    counts = table[:, -1]
    positive_rates, accuracies = estimate_reliabilities(kinds, votes, counts)

    prior = np.concatenate(
        [
            _log_odds(positive_rates),
            _log_odds(accuracies),
            np.zeros(len(FEATURE_PATTERNS)),
        ]
    )
    features = np.hstack([kinds, table[:, 1:-1]])
    sample_weights = counts * votes.any(axis=1)
    masked_features = [
        features * (np.arange(len(prior)) != len(PII_KINDS) + i)
        for i in range(len(LABELING_FUNCTIONS))
    ]
    weights = fit_logistic(
        np.vstack([features, *masked_features]),
        np.tile(sigmoid(features @ prior), 1 + len(masked_features)),
        np.concatenate(
            [
                sample_weights,
                np.tile(sample_weights * VOTE_DROPOUT_RATE, len(masked_features)),
            ]
        ),
        prior,
    ).tolist()
    biases = weights[: len(PII_KINDS)]
    weights = weights[len(PII_KINDS) :]
    return SpanClassifier(
        biases,
        dict(zip(feature_cols, weights)),
        dict(zip(LABELING_FUNCTIONS, accuracies.tolist())),
    )


@per_input_row
def find_personal_data(
    documents: DataFrame, classifier: SpanClassifier | None = None
) -> DataFrame:
    """Return ``doc_id`` and PII ``spans`` (``kind``, ``start``, ``end``, ``probability``) for each input row.

    Valid candidates of the base kinds are always included. Other kinds need a positive labeler vote, acceptance by the
    classifier and no overlap with a base span. If ``classifier`` is omitted, one is fitted on ``documents``.
    Spans are sorted in ``PII_KINDS`` order, then by start; offsets are in code points and ends are exclusive. Texts
    are never truncated, null or empty texts have no spans, and duplicate rows each get the same spans.
    A row with a null or duplicate id gets the spans of its own text.
    """
    candidates_df = stage_as_parquet(find_candidates(documents))
    scored_df = candidates_df.withColumn(
        "probability", (classifier or fit_span_classifier(candidates_df)).probability()
    )
    is_accepted = (greatest(*LABELING_FUNCTIONS) > 0) & (col("probability") >= 0.5)
    spans_df = scored_df.where(coalesce("valid", is_accepted))

    doc_window = Window.partitionBy("doc_id")
    max_base_end = F.max(when(col("valid"), col("end"))).over(
        doc_window.orderBy("start")
    )
    next_base_start = F.min(when(col("valid"), col("start"))).over(
        doc_window.orderBy(desc("start"))
    )
    overlaps_base = (max_base_end > col("start")) | (next_base_start < col("end"))
    spans_df = spans_df.withColumn(
        "stays", coalesce("valid", ~overlaps_base, lit(True))
    ).where("stays")

    kind_name = lit([kind.name for kind in PII_KINDS])[col("kind")]
    span = struct(
        "kind",
        "start",
        struct(kind_name.alias("kind"), "start", "end", "probability").alias("span"),
    )
    doc_spans_df = spans_df.groupBy("doc_id").agg(
        sort_array(collect_set(span))["span"].alias("spans")
    )
    result_df = documents.select("doc_id").join(
        doc_spans_df.hint("merge"), "doc_id", "left"
    )
    return result_df.withColumn("spans", coalesce("spans", array()))
