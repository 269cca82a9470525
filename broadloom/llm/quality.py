"""Document quality filtering with a learned decision list.

Spark expressions compute statistics for each text. Sequential covering, based on IREP (Fürnkranz and Widmer, 1994) and
RIPPER (Cohen, 1995), learns threshold rules from the statistics of a labelled sample. The rules compile to a single
``CASE WHEN``, so evaluating a corpus takes one scan with no shuffle and no Python on the executors.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    arrays_zip,
    coalesce,
    col,
    expr,
    flatten,
    greatest,
    inline,
    lit,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
)

from broadloom.llm.text import (
    WORD_PATTERN,
    to_binary_labels,
    sample_labelled_documents,
    select_texts,
)

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
REPORTED_COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)

# Features available to the rules, as (numerator, denominator) column pairs.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "stutter_share": ("n_stutters", "n_words"),
    "upper_case_share": ("n_upper", "word_chars"),
    "letter_share": ("n_letters", "word_chars"),
    "words_per_line": ("n_words", "n_lines"),
}
# Try rules with a 10% margin from the good examples first, since they are least likely to reject unseen good texts.
CLEARANCES = (0.1, 0.0)


@dataclass(frozen=True)
class Condition:
    statistic: str
    above: bool
    threshold: float

    def holds(self, features: np.ndarray) -> np.ndarray:
        return (
            features[:, list(RATIOS).index(self.statistic)] > self.threshold
        ) == self.above

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold!r}D"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class DecisionList:
    """Ordered rejection rules. The first whose conditions all hold rejects a document; unmatched documents are kept."""

    rules: tuple[Rule, ...] = ()

    def sql(self) -> str:
        """Build a SQL expression over ``RATIOS`` that returns the text of the first matching rule, or null."""
        predicates = [" AND ".join(map(str, rule)) for rule in self.rules]
        branches = " ".join(
            f"WHEN {predicate} THEN '{predicate}'" for predicate in predicates
        )
        return f"CASE {branches} END" if predicates else "CAST(NULL AS STRING)"


def _from(items: Column, offset: int, num_dropped: int) -> Column:
    return F.slice(items, offset + 1, greatest(size(items) - num_dropped, lit(0)))


def _characters_of(text: Column, character_class: str) -> Column:
    return F.length(regexp_replace(text, f"[^{character_class}]+", ""))


def _evaluated(rows: DataFrame, kept: list[str], **columns: Column) -> DataFrame:
    """Select ``kept`` and add ``columns`` via a generator so the optimizer cannot inline them at every reference."""
    return rows.select(
        *kept,
        inline(array(struct(*(value.alias(name) for name, value in columns.items())))),
    )


def text_statistics(rows: DataFrame, passthrough_cols: list[str]) -> DataFrame:
    """Return ``passthrough_cols`` plus ``REPORTED_COUNTS``, ``RATIOS`` and ``base_failed`` for a non-null ``text``.

    Repeated word trigrams are found by sorting their 64-bit hashes, so a long text takes ``O(n log n)`` time.
    """
    text, words, lines, windows = map(col, ("text", "words", "lines", "windows"))
    rows = _evaluated(
        rows,
        [*passthrough_cols, "text"],
        words=regexp_extract_all(text, lit(WORD_PATTERN), 0),
        lines=F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
    )
    trigrams = arrays_zip(*(_from(words, offset, 2) for offset in range(3)))
    hashes = transform(
        trigrams,
        lambda trigram, pos: struct(xxhash64(trigram).alias("hash"), pos.alias("at")),
    )
    rows = _evaluated(rows, rows.columns, windows=sort_array(hashes))

    adjacent_hashes = arrays_zip(
        _from(windows, 0, 1).alias("one"), _from(windows, 1, 1).alias("other")
    )
    duplicates = F.filter(
        adjacent_hashes, lambda pair: pair["one"]["hash"] == pair["other"]["hash"]
    )
    repeated_positions = transform(
        duplicates,
        lambda pair: array(
            *(pair[side]["at"] + i for side in ("one", "other") for i in range(3))
        ),
    )
    bigrams = arrays_zip(
        _from(words, 0, 1).alias("one"), _from(words, 1, 1).alias("other")
    )
    counts = {
        "n_words": size(words),
        "word_chars": F.length(array_join(words, "")),
        "n_symbols": _characters_of(text, r"#*$%&|<>"),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": size(array_distinct(flatten(repeated_positions))),
        "n_stutters": size(
            F.filter(bigrams, lambda pair: pair["one"] == pair["other"])
        ),
        "n_upper": _characters_of(text, r"\p{Lu}"),
        "n_letters": _characters_of(text, r"\p{L}"),
    }
    return _evaluated(
        rows,
        passthrough_cols,
        **{name: count.cast("long") for name, count in counts.items()},
    ).select(
        *passthrough_cols,
        *REPORTED_COUNTS,
        *(
            expr(f"{num} / greatest({denom}, 1)").alias(name)
            for name, (num, denom) in RATIOS.items()
        ),
        expr(
            f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
        ).alias("base_failed"),
    )


def _covers(rule: Rule, features: np.ndarray) -> np.ndarray:
    return np.all([condition.holds(features) for condition in rule], axis=0)


def _round_between(low: float, high: float) -> float:
    """Return the shortest decimal near the midpoint of ``low`` and ``high``."""
    midpoint = (low + high) / 2
    rounded = (float(f"{midpoint:.{digits}g}") for digits in range(1, 16))
    return next(
        (
            value
            for value in rounded
            if abs(value - midpoint) <= (high - low) / 10 and value < high
        ),
        low,
    )


def _best_condition(
    features: np.ndarray, is_bad: np.ndarray, margin: float
) -> Condition | None:
    """Return the threshold condition with the highest FOIL gain, breaking ties by the widest relative gap.

    A good row within the relative ``margin`` of the threshold counts as a false positive even if it does not match.
    """
    best, best_score = None, (1e-9, 0.0)
    for name, values in zip(RATIOS, features.T):
        unique_values = np.unique(values)
        bad_values = np.sort(values[is_bad])
        good_values = np.sort(values[~is_bad])
        if len(unique_values) < 2:
            continue
        splits = (unique_values[1:] + unique_values[:-1]) / 2
        gaps = np.diff(unique_values) / splits
        bad_below = np.searchsorted(bad_values, splits)
        below = False, bad_below, np.searchsorted(good_values, splits * (1 + margin))
        above = (
            True,
            len(bad_values) - bad_below,
            len(good_values) - np.searchsorted(good_values, splits / (1 + margin)),
        )
        for is_above, true_pos, false_pos in (below, above):
            gains = true_pos * np.log2(
                np.maximum(true_pos, 1)
                / np.maximum(true_pos + false_pos, 1)
                / is_bad.mean()
            )
            idx = np.lexsort((gaps, gains))[-1]
            if (gains[idx], gaps[idx]) > best_score:
                best_score = (gains[idx], gaps[idx])
                best = Condition(
                    name,
                    is_above,
                    _round_between(
                        float(unique_values[idx]), float(unique_values[idx + 1])
                    ),
                )
    return best


def _grown(features: np.ndarray, is_bad: np.ndarray, margin: float) -> Rule:
    """Grow a rule by adding conditions until it covers no good rows or no condition improves it."""
    rule = ()
    while (
        is_bad.any()
        and not is_bad.all()
        and (condition := _best_condition(features, is_bad, margin))
    ):
        rule += (condition,)
        covered = condition.holds(features)
        features = features[covered]
        is_bad = is_bad[covered]
    return rule


def _pruned(
    rule: Rule, features: np.ndarray, is_bad: np.ndarray, false_positive_cost: float
) -> Rule:
    """Prune a rule to the shortest prefix that scores best on held-out rows, dropping redundant conditions."""
    row_scores = np.where(is_bad, 1, -false_positive_cost)
    prefixes = [rule[:length] for length in range(1, len(rule) + 1)]
    best_prefix = max(
        prefixes, key=lambda prefix: row_scores[_covers(prefix, features)].sum()
    )
    return tuple(
        {
            (condition.statistic, condition.above): condition
            for condition in best_prefix
        }.values()
    )


def cover(
    features: np.ndarray, is_bad: np.ndarray, min_precision: float, min_support: int
) -> DecisionList:
    """Learn a decision list by sequential covering, fitting each rule on the rows not covered by earlier rules.

    Two thirds of those rows are used to grow a rule and the rest to prune it. A rule must reject at least
    ``min_support`` bad rows and meet ``min_precision``. Rules made redundant by later ones are dropped at the end.
    """

    def get_uncovered(rules: list[Rule]) -> tuple[np.ndarray, np.ndarray]:
        uncovered = ~np.any(
            [np.zeros_like(is_bad), *(_covers(rule, features) for rule in rules)],
            axis=0,
        )
        return features[uncovered], is_bad[uncovered]

    def learn_next_rule(
        rows: np.ndarray, row_is_bad: np.ndarray, margin: float
    ) -> Rule:
        grow_mask = (
            np.where(row_is_bad, np.cumsum(row_is_bad), np.cumsum(~row_is_bad)) % 3 != 0
        )
        if not (rule := _grown(rows[grow_mask], row_is_bad[grow_mask], margin)):
            return ()
        rule = _pruned(
            rule,
            rows[~grow_mask],
            row_is_bad[~grow_mask],
            min_precision / max(1 - min_precision, 1e-9),
        )
        covered = _covers(rule, rows)
        return (
            rule
            if row_is_bad[covered].sum()
            >= max(min_support, min_precision * covered.sum())
            else ()
        )

    rules = []
    for margin in CLEARANCES:
        while rule := learn_next_rule(*get_uncovered(rules), margin):
            rules.append(rule)
    for rule in list(rules):
        rows, row_is_bad = get_uncovered([other for other in rules if other != rule])
        if not row_is_bad[_covers(rule, rows)].any():
            rules.remove(rule)
    return DecisionList(tuple(rules))


def learn_rules(
    documents: DataFrame,
    labels: DataFrame,
    sample_size: int = 20_000,
    min_precision: float = 0.9,
    min_support: int = 3,
) -> DecisionList:
    """Learn rules that reject documents whose ``labels.quality`` is 0, using at most ``sample_size`` labels.

    Examples are deduplicated, with at most one per id. Texts under ``MIN_WORDS`` words are excluded because they always
    fail and their ratios are noisy. Null labels are ignored, and the list is empty unless both classes are present.
    """
    sample_df = sample_labelled_documents(
        documents, to_binary_labels(labels, "quality"), sample_size
    )
    sample_df = text_statistics(
        sample_df.withColumn("digest", xxhash64("text")), ["doc_id", "digest", "label"]
    )
    first_example = F.min(struct("digest", "label", "n_words", *RATIOS)).alias(
        "example"
    )
    sample_df = (
        sample_df.groupBy("doc_id").agg(first_example).select("example.*").distinct()
    )
    examples_df = sample_df.where(col("n_words") >= MIN_WORDS).select(
        *RATIOS, col("label").cast("double")
    )
    training_data = np.array(sorted(examples_df.collect()), float).reshape(
        -1, len(RATIOS) + 1
    )
    training_data = np.random.default_rng(0).permutation(training_data)
    return cover(
        training_data[:, :-1], training_data[:, -1] == 0, min_precision, min_support
    )


def _judged(rows: DataFrame, passthrough_col: str, rules: DecisionList) -> DataFrame:
    rule = expr(rules.sql())
    kept = ~col("base_failed") & rule.isNull()
    stats_df = text_statistics(rows, [passthrough_col])
    return stats_df.select(
        passthrough_col,
        *REPORTED_COUNTS,
        "base_failed",
        kept.alias("kept"),
        rule.alias("rule"),
    )


def judge_quality(documents: DataFrame, rules: DecisionList) -> DataFrame:
    """Return ``doc_id``, ``REPORTED_COUNTS``, ``base_failed``, ``kept`` and the rejecting ``rule`` for each input row.

    Regardless of the rules, a text fails if it has fewer than 50 words or more than half of its words are in repeated
    trigrams. Null and empty texts have no words and therefore fail. Texts are never truncated.
    """
    return _judged(select_texts(documents), "doc_id", rules)


def keep_quality(documents: DataFrame, rules: DecisionList) -> DataFrame:
    """Filter to the rows that pass ``judge_quality``, preserving all input columns."""
    rows = documents.select(
        struct("*").alias("document"), coalesce("text", lit("")).alias("text")
    )
    return _judged(rows, "document", rules).where("kept").select("document.*")
