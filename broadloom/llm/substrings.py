"""Remove exact and near-duplicate passages that occur in an earlier document, using collinear chaining.

1. Every word k-mer of each text is a seed, with k small enough that some seeds survive the edits in a similar passage.
   Each seed is joined only to its first occurrence in the corpus. Since that may be in an unrelated text, longer seeds
   built from consecutive shared short seeds are also joined to their first occurrences.
2. Matches between a document and a source are chained with gap costs, and each chain is aligned at the word level.
3. A passage's seeds can map to several sources that each contain only part of it. Where shared seeds are dense but
   not covered by a single match, every window of the minimum passage length is joined as well. This guarantees that
   all exact duplicates are removed.
"""

from collections.abc import Iterator
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, sort_array

from broadloom.cluster import stage_as_parquet
from broadloom.llm.chaining import (
    MARGIN_WORDS,
    align_chain,
    split_into_chains,
    extend_matches,
    find_similar_passages,
)
from broadloom.llm.first_uses import Seeds, flatten_occurrences, find_shared_occurrences
from broadloom.llm.identity import per_input_row
from broadloom.llm.text import (
    Words,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    slice_by_text_bytes,
    select_texts,
    window_hashes,
)
from broadloom.operators.keyed import join_lookup, salted_join

# Typical word size including the separator, used to estimate word counts for partitioning before tokenization.
WORD_BYTES = 6

# A candidate is either a chain of matches with a source or, if it has no source, a span whose windows will be joined.
CANDIDATE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int32(),
        "end": pa.int32(),
        "source_id": pa.int64(),
    }
    | {"chain": pa.list_(pa.list_(pa.int32()))}
)
PASSAGE_SCHEMA = "doc_id long, start int, end int, source_id long"
DEDUPLICATED_TEXT_SCHEMA = """doc_id long, repeated boolean, source_ids array<long>, cuts array<int>, n_words long,
    removed_words long, text string"""


def _compute_sum(df: DataFrame, expr: str) -> int:
    return df.selectExpr(f"sum({expr})").first()[0] or 0


def _choose_short_seed_length(
    min_words: int, similarity: float, seed_words: int
) -> int:
    """Return the largest k for which every similar passage preserves as many k-mers as ``seed_words`` words contain.

    An edit affects at most ``k`` k-mers (the q-gram lemma; Jokinen and Ukkonen, 1991).
    """
    valid_lengths = (
        k
        for k in range(1, seed_words + 1)
        if min_words * (1 - k * (1 - similarity)) >= seed_words
    )
    return max(valid_lengths, default=1)


def _generate_short_seeds(k: int, batches: Iterator[pa.RecordBatch]) -> Iterator[Seeds]:
    for batch in slice_by_text_bytes(batches):
        words = Words.of(pc.ascii_lower(batch["text"]))
        hashes = window_hashes(words.hashes(), k)
        positions = words.windows(k)
        rows = np.repeat(np.arange(len(batch)), np.maximum(words.counts - k + 1, 0))
        yield hashes[positions], batch["doc_id"].to_numpy()[
            rows
        ], positions - words.offsets[rows]


def _generate_long_seeds(
    parts: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Seeds]:
    """Yield a long seed for every window of ``parts`` consecutive shared seeds.

    Shared seeds are identified by their first occurrence, so the text does not need to be read again.
    """
    for ids, pos, source_id, source_pos in flatten_occurrences(batches):
        hashes = window_hashes(
            mix64(mix64(source_id.astype(np.uint64)) + source_pos.astype(np.uint64)),
            parts,
        )
        starts = np.arange(len(hashes))
        starts = starts[
            (ids[starts + parts - 1] == ids[starts])
            & (pos[starts + parts - 1] == pos[starts] + parts - 1)
        ]
        yield hashes[starts], ids[starts], pos[starts]


def _merge_seed_runs(
    positions: np.ndarray, k: int, *keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent seeds with equal keys, returning each run's first seed index and length in words.

    Seeds must be in text order. Consecutive seeds are merged first to reduce the size of the sort.
    """

    def merge_adjacent(
        first: np.ndarray, last: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        prev_idx, next_idx = last[:-1], first[1:]
        is_boundary = np.any(
            [
                positions[next_idx] - positions[prev_idx] > k,
                *(key[next_idx] != key[prev_idx] for key in keys),
            ],
            axis=0,
        )
        return first[np.append(True, is_boundary)], last[np.append(is_boundary, True)]

    first, last = merge_adjacent(np.arange(len(positions)), np.arange(len(positions)))
    order = np.lexsort([column[first] for column in (positions, *keys[::-1])])
    first, last = merge_adjacent(first[order], last[order])
    return first, positions[last] - positions[first] + k


def _drop_isolated_short_matches(
    matches: np.ndarray, seed_words: int, min_words: int
) -> np.ndarray:
    """Drop matches shorter than ``seed_words`` that have no nearby match with the same source.

    ``_choose_short_seed_length`` guarantees that a similar passage shares more than such a match with its source.
    """
    ids, source_id, pos, source_pos, lengths = matches.T
    group_ids = np.cumsum(
        (ids != np.roll(ids, 1)) | (source_id != np.roll(source_id, 1))
    )
    for sort_key in (pos - source_pos, pos):
        order = np.lexsort((sort_key, group_ids))
        is_boundary = (np.diff(group_ids[order], prepend=0) != 0) | (
            np.diff(sort_key[order], prepend=0) > min_words
        )
        group_ids[order] = np.cumsum(is_boundary)
    return matches[(lengths >= seed_words) | (np.bincount(group_ids)[group_ids] > 1)]


def _find_uncovered_spans(
    start: int, end: int, covered_spans: list[tuple[int, int]], min_words: int
) -> Iterator[tuple[int, int]]:
    """Yield spans containing every window from ``start`` to ``end`` that no single covered span contains.

    ``covered_spans`` must be sorted.
    """
    for covered_start, covered_end in covered_spans:
        if covered_start < end and covered_end > start:
            if covered_start > start:
                yield start, covered_start + min_words - 1
            start = max(start, covered_end - min_words + 1)
    if end - start >= min_words:
        yield start, end


def _find_candidates(
    k: int, seed_words: int, min_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for ids, pos, source_id, source_pos in flatten_occurrences(batches):
        first, lengths = _merge_seed_runs(pos, k, ids, source_id, pos - source_pos)
        matches = np.column_stack(
            [ids[first], source_id[first], pos[first], source_pos[first], lengths]
        )
        matches = _drop_isolated_short_matches(
            matches[matches[:, 0] != matches[:, 1]], seed_words, min_words
        )
        candidates, covered_spans = [], {}
        for (doc_id, source), rows in groupby(matches.tolist(), lambda row: row[:2]):
            pair_matches = [tuple(row[2:]) for row in rows]
            covered_spans.setdefault(doc_id, []).extend(
                (x, x + n) for x, _, n in pair_matches if n >= min_words
            )
            candidates += [
                (doc_id, chain[0][0], chain[-1][0] + chain[-1][2], source, chain)
                for chain in split_into_chains(pair_matches)
            ]

        if k == seed_words:
            first, lengths = _merge_seed_runs(pos, k, ids)
            for doc_id, start, length in zip(
                ids[first].tolist(), pos[first].tolist(), lengths.tolist()
            ):
                uncovered_spans = _find_uncovered_spans(
                    start,
                    start + length,
                    sorted(covered_spans.get(doc_id, ())),
                    min_words,
                )
                candidates += [(doc_id, *span, None, None) for span in uncovered_spans]
        if candidates:
            yield pa.record_batch(
                list(map(list, zip(*candidates))), schema=CANDIDATE_SCHEMA
            )


def _encode_excerpt_range(start: str, end: str) -> Column:
    """Pack the bounds of a range covering the words from ``start`` to ``end`` into one integer.

    Bounds are rounded outward to limit the number of distinct excerpts per text.
    """
    step = f"shiftleft(1, greatest(int(log2({end} - ({start}))) - 3, 4))"
    low = f"greatest({start}, 0) div {step} * {step}"
    high = f"(({end}) div {step} + 1) * {step}"
    return F.expr(f"shiftleft({low}, 32) + {high}")


def _decode_excerpt_range(excerpt: int) -> tuple[int, int]:
    return divmod(excerpt, 1 << 32)


def _extract_excerpts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_by_text_bytes(batches):
        words = Words.of(pc.ascii_lower(batch["text"]))
        word_hashes = np.split(words.hashes().astype(np.uint32), words.offsets[1:-1])
        excerpts, rows = batch["excerpts"].flatten(), np.repeat(
            range(len(batch)), batch["excerpts"].value_lengths()
        )
        excerpt_words = [
            word_hashes[row][slice(*_decode_excerpt_range(excerpt))].tobytes()
            for row, excerpt in zip(rows, excerpts.to_pylist())
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(rows),
                "excerpt": excerpts,
                "words": excerpt_words,
            }
        )


def _align_candidates(
    min_words: int, similarity: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    column_names = (
        "doc_id",
        "source_id",
        "excerpt",
        "source_excerpt",
        "words",
        "source_words",
    )
    for batch in (
        input_batch.slice(offset, 1024)
        for input_batch in batches
        for offset in range(0, len(input_batch), 1024)
    ):
        ids, source_ids, *excerpts, words, source_words = (
            batch[name].to_numpy(False) for name in column_names
        )
        excerpt_starts = np.column_stack(
            [_decode_excerpt_range(excerpt)[0] for excerpt in excerpts]
        )
        match_counts = batch["chain"].value_lengths()
        matches = (
            batch["chain"]
            .flatten()
            .flatten()
            .to_numpy()
            .reshape(-1, 3)
            .astype(np.int64)
        )
        matches[:, :2] -= np.repeat(excerpt_starts, match_counts, axis=0)
        offsets = lengths_to_offsets(match_counts.to_numpy())
        starts, ends, is_isolated = extend_matches(
            words, source_words, matches[offsets[:-1]]
        )
        is_isolated &= match_counts.to_numpy() == 1
        extended_matches = np.column_stack(
            [
                ids,
                excerpt_starts[:, 0] + starts,
                excerpt_starts[:, 0] + ends,
                source_ids,
            ]
        )
        passages = extended_matches[is_isolated & (ends - starts >= min_words)].tolist()
        for row in np.flatnonzero(~is_isolated).tolist():
            target = np.frombuffer(words[row], np.uint32)
            source = np.frombuffer(source_words[row], np.uint32)
            runs = align_chain(
                target, source, matches[offsets[row] : offsets[row + 1]].tolist()
            )
            for start, end in find_similar_passages(runs, similarity, min_words):
                passages.append(
                    (
                        ids[row],
                        excerpt_starts[row, 0] + start,
                        excerpt_starts[row, 0] + end,
                        source_ids[row],
                    )
                )
        if passages:
            yield pa.record_batch(
                list(map(list, zip(*passages))), schema=CANDIDATE_SCHEMA.remove(4)
            )


def _generate_window_seeds(
    min_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Seeds]:
    for batch in (
        input_batch.slice(offset, 256)
        for input_batch in batches
        for offset in range(0, len(input_batch), 256)
    ):
        span_words = []
        for row in batch.to_pylist():
            excerpt_start, _ = _decode_excerpt_range(row["excerpt"])
            span_words.append(
                np.frombuffer(row["words"], np.uint32)[
                    row["start"] - excerpt_start : row["end"] - excerpt_start
                ]
            )
        lengths = np.array(list(map(len, span_words)))
        window_counts = np.maximum(lengths - min_words + 1, 0)
        seeds = window_hashes(np.concatenate(span_words), min_words)[
            concat_ranges(lengths_to_offsets(lengths)[:-1], window_counts)
        ]
        ids = batch["doc_id"].to_numpy()
        starts = batch["start"].to_numpy()
        yield seeds, np.repeat(ids, window_counts), concat_ranges(starts, window_counts)


def _merge_repeated_windows(
    min_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for ids, pos, source_id, source_pos in flatten_occurrences(batches):
        first, lengths = _merge_seed_runs(
            pos, min_words, ids, source_id, pos - source_pos
        )
        passages = [ids[first], pos[first], pos[first] + lengths, source_id[first]]
        yield pa.record_batch(passages, schema=CANDIDATE_SCHEMA.remove(4)).filter(
            source_id[first] < ids[first]
        )


def find_repeated_passages(
    documents: DataFrame,
    min_words: int = 50,
    similarity: float = 0.8,
    seed_words: int = 8,
) -> DataFrame:
    """Return passages (``doc_id``, ``start``, ``end``, ``source_id``) that also occur in a document with a smaller id.

    Offsets are in words, and comparison ignores ASCII case. A passage has at least ``min_words`` words and an
    alignment identity of at least ``similarity``. Passages may overlap; together they cover every exact duplicate.
    A near-duplicate always shares seeds with its source, and is aligned with it if the source has the first occurrence
    of one run of ``seed_words`` words, or of two nearby shorter matches. Ids must be unique and non-null.
    """
    if not 0 < 3 * seed_words <= min_words:
        raise ValueError("a passage must be at least three seeds long")
    texts = select_texts(documents)
    k = _choose_short_seed_length(min_words, similarity, seed_words)
    schema = f"{PASSAGE_SCHEMA}, chain array<array<int>>"
    num_words = _compute_sum(texts, "octet_length(text)") // WORD_BYTES
    occurrences = stage_as_parquet(
        find_shared_occurrences(
            texts.sortWithinPartitions("doc_id"),
            partial(_generate_short_seeds, k),
            num_words,
        )
    )
    candidates = occurrences.mapInArrow(
        partial(_find_candidates, k, seed_words, min_words), schema
    )
    if k < seed_words:
        occurrences = stage_as_parquet(
            find_shared_occurrences(
                occurrences,
                partial(_generate_long_seeds, seed_words - k + 1),
                _compute_sum(occurrences, "n_uses"),
            )
        )
        candidates = candidates.union(
            occurrences.mapInArrow(
                partial(_find_candidates, seed_words, seed_words, min_words), schema
            )
        ).distinct()
    margin = f"if(chain IS NULL, 0, {MARGIN_WORDS})"
    source_end = "element_at(chain, -1)[1] + element_at(chain, -1)[2]"
    candidates = candidates.withColumn(
        "excerpt", _encode_excerpt_range(f"start - {margin}", f"`end` + {margin}")
    )
    candidates = stage_as_parquet(
        candidates.withColumn(
            "source_excerpt",
            _encode_excerpt_range(
                f"chain[0][1] - {MARGIN_WORDS}", f"{source_end} + {MARGIN_WORDS}"
            ),
        )
    )

    excerpt_ranges = candidates.selectExpr(
        "stack(2, doc_id, excerpt, source_id, source_excerpt) AS (doc_id, excerpt)"
    ).dropna()
    excerpt_ranges = stage_as_parquet(
        excerpt_ranges.groupBy("doc_id").agg(collect_set("excerpt").alias("excerpts"))
    )
    excerpts = join_lookup(texts, excerpt_ranges, "doc_id", "doc_id", "inner")
    excerpts = stage_as_parquet(
        excerpts.mapInArrow(
            _extract_excerpts, "doc_id long, excerpt long, words binary"
        )
    )

    source_excerpts = excerpts.toDF("source_id", "source_excerpt", "source_words")
    chains = salted_join(
        candidates.where("chain IS NOT NULL"),
        source_excerpts,
        source_excerpts.columns[:2],
        "doc_id",
        "inner",
    )
    chains = chains.join(excerpts.hint("merge"), ["doc_id", "excerpt"])
    passages = stage_as_parquet(
        chains.mapInArrow(
            partial(_align_candidates, min_words, similarity), PASSAGE_SCHEMA
        )
    )

    uncovered_spans = candidates.where("chain IS NULL").select(
        "doc_id", "start", "end", "excerpt"
    )
    num_words = _compute_sum(uncovered_spans, "`end` - start")
    uncovered_spans = uncovered_spans.join(
        excerpts.hint("merge"), ["doc_id", "excerpt"]
    ).repartition("doc_id")
    windows = find_shared_occurrences(
        uncovered_spans.sortWithinPartitions("doc_id", "start"),
        partial(_generate_window_seeds, min_words),
        num_words,
    )
    return passages.union(
        stage_as_parquet(windows).mapInArrow(
            partial(_merge_repeated_windows, min_words), PASSAGE_SCHEMA
        )
    )


def _remove_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_by_text_bytes(batches):
        words, texts = Words.of(batch["text"]), batch["text"].to_pylist()
        removed_counts = np.zeros(len(batch), np.int64)
        for row in np.flatnonzero(batch["cuts"].value_lengths().fill_null(0)):
            start, end = (
                batch["cuts"][row].values.to_numpy().reshape(-1, 2).T
                + words.offsets[row]
            )
            removed_counts[row] = (end - start).sum()
            resume_offsets = np.where(
                end < words.offsets[row + 1],
                words.starts.take(end, mode="clip"),
                words.bounds[row + 1],
            )
            retained_ranges = zip(
                [words.bounds[row], *resume_offsets],
                [*words.starts[start], words.bounds[row + 1]],
            )
            texts[row] = b"".join(
                words.data[low:high].tobytes() for low, high in retained_ranges
            ).decode()
        result_columns = {
            "n_words": words.counts,
            "removed_words": removed_counts,
            "text": pa.array(texts, pa.string()),
        }
        yield pa.record_batch(
            {name: batch[name] for name in ("doc_id", "repeated", "source_ids", "cuts")}
            | result_columns
        )


@per_input_row
def remove_repeats(documents: DataFrame, **options) -> DataFrame:
    """Remove the passages found by ``find_repeated_passages`` from ``text``, returning one row per input row.

    A passage is kept in the document with the smallest id, so one of a set of exact duplicates stays intact.
    ``repeated`` is true if a passage was removed from the document or the document is the source of one. ``spans``
    holds the removed word ranges and ``source_ids`` their source documents. ``n_words`` and ``removed_words`` are
    counted on the original text. Repeats within a single document are not removed.

    Null texts become empty strings, texts are never truncated, and duplicate rows get identical results. A text whose
    id is null or already used by a different text ranks last and appears in ``source_ids`` under its surrogate id.
    """
    passages = find_repeated_passages(documents, **options)
    # Merge overlapping or adjacent spans into a flat array of alternating start and end offsets.
    merge_spans_sql = """aggregate(
        sort_array(collect_list(if(start IS NULL, NULL, struct(start, `end`)))), cast(array() AS array<int>),
        (cuts, span) -> if(span.start <= try_element_at(cuts, -1),
            array_append(slice(cuts, 1, size(cuts) - 1), greatest(span.`end`, element_at(cuts, -1))),
            concat(cuts, array(span.start, span.`end`))))"""
    passages_and_sources = passages.unionByName(
        passages.selectExpr("source_id AS doc_id").distinct(), allowMissingColumns=True
    )
    merged_spans = passages_and_sources.groupBy("doc_id").agg(
        sort_array(collect_set("source_id")).alias("source_ids"),
        F.expr(merge_spans_sql),
    )
    texts = join_lookup(
        select_texts(documents),
        stage_as_parquet(merged_spans.toDF("doc_id", "source_ids", "cuts")),
        "doc_id",
        "doc_id",
    )
    deduplicated = texts.withColumn("repeated", col("cuts").isNotNull()).mapInArrow(
        _remove_passages, DEDUPLICATED_TEXT_SCHEMA
    )
    spans_sql = "transform(filter(cuts, (cut, i) -> i % 2 = 0), (cut, i) -> struct(cut AS start, cuts[2 * i + 1] AS `end`))"
    return deduplicated.selectExpr(
        *("doc_id", "repeated", "n_words", "removed_words"),
        *(
            f"coalesce({spans_sql}, array()) AS spans",
            "coalesce(source_ids, array()) AS source_ids",
            "text",
        ),
    )
