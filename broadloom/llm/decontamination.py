"""Detect benchmark items in documents, including copies with changed numbers, names and units.

Each text is normalised to a template by replacing numbers, names and units with typed placeholders (slots). Template
windows from documents and items are hash-joined. Matches at the same relative offset form an occurrence, which counts
if its slots are filled consistently: a value repeated in the item is repeated in the document, and distinct names stay
distinct. Texts are also compared with names treated as literals, to detect copies with different capitalisation. A
window of mostly slots has too generic a template and is compared by value. A final word-by-word comparison detects
copies whose numbers merge with each other or with the surrounding text.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, inline, size, struct

from broadloom.cluster import stage_as_parquet
from broadloom.llm.identity import per_input_row
from broadloom.llm.text import (
    Words,
    alphanumeric,
    lengths_to_offsets,
    concat_ranges,
    slice_by_text_bytes,
    hash_strings,
    select_texts,
    window_hashes,
)
from broadloom.operators.keyed import join_lookup

LITERAL, NUMBER, UNIT, NAME = range(4)
NAMES_AS_SLOTS, NAMES_AS_WORDS, WORD_BY_WORD = range(3)

# Words treated as slot values.
NUMBER_WORDS = """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen
    seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion
    dozen""".split()
UNIT_WORDS = """millimeter millimetre centimeter centimetre meter metre kilometer kilometre inch inches foot feet yard
    mile acre hectare milligram gram kilogram ton tonne ounce pound milliliter millilitre liter litre gallon pint quart
    cup second minute hour day week month year dollar cent euro yen rupee percent degree watt volt joule byte mm cm km
    ft mg kg lb oz ml sec min hr mph kph kb mb gb""".split()
# Stop words that are never treated as names, even when capitalised.
COMMON_WORDS = """a an the this that these those each every all some any no i you he she it we they his her its their
    what which who whom whose when where why how if then and or but so as at by for from in of on to with after before
    there is are was were do does did can will has have find calculate compute solve given suppose let""".split()

# Windows with a lower ratio of literal tokens match only if their slot values are also equal.
MIN_LITERAL_RATIO = 0.35
# Items with fewer tokens are too generic to match and are skipped.
MIN_ITEM_TOKENS = 4
# Minimum and maximum size in bits of the Bloom filter applied before the join, capping it at 16 MB.
BLOOM_FILTER_BITS = (1 << 22, 1 << 27)

WINDOW_SCHEMA = "window long, view tinyint, at int, n_tokens int, kinds array<tinyint>, values array<long>"


@dataclass(frozen=True)
class Templates:
    """The concatenated tokens of a batch of texts, with each token's kind and hashed value."""

    kinds: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    @staticmethod
    def views(texts: pa.Array) -> Iterator[tuple[int, "Templates"]]:
        """Yield three views of the texts: names as slots, names as literals, and unmerged words."""
        words = Words.of(texts, alphanumeric)
        distinct, codes = words.encoded()
        lower = pc.utf8_lower(distinct)

        def is_in(vocabulary: list[str]) -> np.ndarray:
            return np.asarray(pc.is_in(lower, pa.array(vocabulary, lower.type)))

        kinds = np.zeros(len(distinct), np.int8)
        kinds[np.asarray(pc.utf8_is_title(distinct)) & ~is_in(COMMON_WORDS)] = NAME
        kinds[is_in(UNIT_WORDS + [f"{unit}s" for unit in UNIT_WORDS])] = UNIT
        kinds[
            np.asarray(pc.utf8_is_digit(pc.utf8_slice_codeunits(lower, 0, 1)))
            | is_in(NUMBER_WORDS)
        ] = NUMBER
        kinds = kinds[codes]
        values = hash_strings(lower)[codes]
        yield NAMES_AS_SLOTS, Templates._merged(words, kinds, values)
        kinds = np.where(kinds == NAME, LITERAL, kinds)
        yield NAMES_AS_WORDS, Templates._merged(words, kinds, values)
        yield WORD_BY_WORD, Templates(kinds, values, words.offsets)

    @staticmethod
    def _merged(words: Words, kinds: np.ndarray, values: np.ndarray) -> "Templates":
        """Merge adjacent slots of the same kind, such as "Mary Ann", "twenty-one" or "1,250.50", into one."""
        tails = np.flatnonzero((kinds[1:] == kinds[:-1]) & (kinds[1:] != LITERAL)) + 1
        tails = tails[
            (words.starts[tails] - words.ends[tails - 1] == 1)
            & ~np.isin(tails, words.offsets)
        ]
        tails = tails[words.data[words.ends[tails - 1]] != ord("\n")]
        token_starts = np.delete(np.arange(len(kinds)), tails)
        values = values.copy()
        heads = token_starts[np.searchsorted(token_starts, tails) - 1]
        np.add.at(
            values, heads, (2 * (tails - heads) + 1).astype(np.uint64) * values[tails]
        )
        return Templates(
            kinds[token_starts],
            values[token_starts],
            np.searchsorted(token_starts, words.offsets),
        )

    def window_hashes(self, length: int, view: int) -> np.ndarray:
        """Hash each window by its template if it has enough literal tokens, and by its values otherwise."""
        hashes = window_hashes(self.values, length)
        if view != WORD_BY_WORD:
            literal = self.kinds == LITERAL
            canonical = np.where(literal, self.values, self.kinds.astype(np.uint64))
            cumsum = lengths_to_offsets(literal)
            use_template = (
                cumsum[length:] - cumsum[:-length] >= MIN_LITERAL_RATIO * length
            )
            hashes = np.where(use_template, window_hashes(canonical, length), hashes)
        return hashes.view(np.int64) ^ view

    def windows(
        self,
        ids: pa.Array,
        starts: np.ndarray,
        hashes: np.ndarray,
        length: int,
        view: int,
    ) -> pa.RecordBatch:
        """Build ``WINDOW_SCHEMA`` rows for the windows at ``starts``, dropping any that cross a text boundary."""
        rows = np.searchsorted(self.offsets, starts, "right") - 1
        tokens = starts[:, None] + np.arange(length)
        in_bounds = starts + length <= self.offsets[rows + 1]
        rows = rows[in_bounds]
        starts = starts[in_bounds]
        tokens = tokens[in_bounds].ravel()
        list_offsets = pa.array(np.arange(len(rows) + 1) * length, pa.int32())
        columns = {
            "id": ids.take(rows),
            "window": hashes[starts],
            "view": np.full(len(rows), view, np.int8),
            "at": (starts - self.offsets[rows]).astype(np.int32),
            "n_tokens": np.diff(self.offsets)[rows].astype(np.int32),
            "kinds": pa.ListArray.from_arrays(list_offsets, self.kinds[tokens]),
            "values": pa.ListArray.from_arrays(
                list_offsets, self.values[tokens].view(np.int64)
            ),
        }
        return pa.record_batch(columns)


def _generate_item_windows(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield all windows of the benchmark items. An item shorter than ``window`` forms a single window."""
    for batch in slice_by_text_bytes(batches, 1 << 18):
        for view, templates in Templates.views(batch["text"]):
            counts = np.diff(templates.offsets)
            lengths = np.minimum(counts, window)
            for length in np.unique(lengths[counts >= MIN_ITEM_TOKENS]).tolist():
                starts = concat_ranges(
                    templates.offsets[:-1],
                    np.where(lengths == length, counts - length + 1, 0),
                )
                yield templates.windows(
                    batch["item_id"],
                    starts,
                    templates.window_hashes(length, view),
                    length,
                    view,
                )


def _generate_document_windows(
    lengths: list[int], bits: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the document windows that pass the Bloom filter of item windows, which has no false negatives."""
    bloom_filter = bits.value
    for batch in slice_by_text_bytes(batches):
        for view, templates in Templates.views(batch["text"]):
            for length in lengths:
                hashes = templates.window_hashes(length, view)
                blocks = bloom_filter[(hashes >> 12) & (len(bloom_filter) - 1)]
                starts = np.flatnonzero(
                    (blocks >> (hashes & 63)) & (blocks >> ((hashes >> 6) & 63)) & 1
                )
                yield templates.windows(batch["doc_id"], starts, hashes, length, view)


def _build_bloom_filter(index: DataFrame, count: int) -> np.ndarray:
    """Build a blocked Bloom filter in which each window sets two bits of one 64-bit block."""
    n_blocks = int(np.clip(1 << (64 * count).bit_length(), *BLOOM_FILTER_BITS)) // 64
    blocks = index.groupBy(
        F.expr(f"shiftright(window, 12) & {n_blocks - 1} AS cell")
    ).agg(
        F.expr(
            "bit_or(shiftleft(1L, int(window & 63)) | shiftleft(1L, int(shiftright(window, 6) & 63))) AS bits"
        )
    )
    bloom_filter = np.zeros(n_blocks, np.int64)
    blocks = blocks.toArrow()
    bloom_filter[blocks["cell"].to_numpy()] = blocks["bits"].to_numpy()
    return bloom_filter


def _aggregate_occurrences(matches: DataFrame) -> DataFrame:
    """Collect matched ``tokens`` per document, item, view and offset, then score slot consistency and flag changes."""
    exploded = "explode(transform(kinds, (kind, i) -> struct(at + i AS at, kind, values[i] AS old, found[i] AS new)))"
    tokens = matches.selectExpr(
        "doc_id",
        "item_id",
        "view",
        "n_tokens",
        "found_at - at AS shift",
        f"{exploded} AS token",
    )
    occurrences = tokens.groupBy("doc_id", "item_id", "view", "n_tokens", "shift").agg(
        collect_set("token").alias("tokens")
    )

    def n_distinct(expr: str, predicate: str) -> str:
        return f"size(array_distinct(transform(filter(tokens, t -> {predicate}), t -> {expr})))"

    is_slot = f"t.kind != {LITERAL}"
    is_name = f"t.kind = {NAME}"
    pair_hash = "xxhash64(t.old, t.new)"
    split_values = f"{n_distinct(pair_hash, is_slot)} - {n_distinct('t.old', is_slot)}"
    merged_names = f"{n_distinct(pair_hash, is_name)} - {n_distinct('t.new', is_name)}"
    return occurrences.withColumns(
        {
            "consistency": F.expr(
                f"1 - ({split_values} + {merged_names}) / greatest({n_distinct('t.at', is_slot)}, 1)"
            ),
            "changed": F.expr("exists(tokens, t -> t.old != t.new)"),
        }
    )


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 8,
    min_coverage: float = 0.6,
    min_tokens: int = 13,
    min_consistency: float = 0.9,
) -> DataFrame:
    """Return one row per document and leaked item: ``doc_id``, ``item_id``, ``coverage`` and ``reparameterised``.

    ``benchmark`` has ``item_id`` and ``text`` columns. An item has leaked if consistent occurrences cover at least
    ``min_coverage`` of its tokens, or ``min_tokens`` of its literal tokens. An occurrence is consistent if its fraction
    of non-conflicting slots is at least ``min_consistency``. Case and punctuation are ignored. Null and empty texts,
    and items shorter than four words, never match; a verbatim copy of any other item is always found. A window whose
    ratio of literal tokens is below ``MIN_LITERAL_RATIO`` matches only with the item's original numbers, units and
    names. Items are deduplicated by text, keeping the lowest id.
    """
    items = (
        benchmark.where("text IS NOT NULL")
        .groupBy("text")
        .agg(F.min("item_id").cast("long").alias("item_id"))
    )
    index = stage_as_parquet(
        items.mapInArrow(
            partial(_generate_item_windows, window), f"id long, {WINDOW_SCHEMA}"
        )
    )
    count, lengths = index.agg(F.count("*"), collect_set(size("kinds"))).first()
    bits = documents.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(index, count)
    )

    candidates = select_texts(documents).mapInArrow(
        partial(_generate_document_windows, lengths, bits), f"id long, {WINDOW_SCHEMA}"
    )
    candidates = stage_as_parquet(
        candidates.selectExpr(
            "id AS doc_id", "window", "at AS found_at", "values AS found"
        )
    )
    matches = join_lookup(
        candidates,
        index.withColumnRenamed("id", "item_id"),
        "window",
        "doc_id",
        "inner",
    )

    consistent = _aggregate_occurrences(matches).where(
        col("consistency") >= min_consistency
    )
    tokens = consistent.select(
        "doc_id", "item_id", "view", "n_tokens", "changed", inline("tokens")
    )
    view_stats = tokens.groupBy("doc_id", "item_id", "view", "n_tokens").agg(
        F.expr("size(collect_set(at)) / n_tokens AS coverage"),
        F.expr(f"size(collect_set(if(kind = {LITERAL}, at, NULL))) AS literals"),
        F.expr("bool_and(NOT changed) AS verbatim"),
    )
    leaks = view_stats.where(
        (col("coverage") >= min_coverage) | (col("literals") >= min_tokens)
    )
    best_matches = leaks.groupBy("doc_id", "item_id").agg(
        F.max(struct("coverage", "verbatim")).alias("best")
    )
    return best_matches.selectExpr(
        "doc_id", "item_id", "best.coverage", "NOT best.verbatim AS reparameterised"
    )


@per_input_row
def flag_contamination(
    documents: DataFrame, benchmark: DataFrame, **options
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and the best ``find_leaks`` match for each input row.

    The best match has the highest coverage, with ties broken by the lowest ``item_id``. A clean document has a null
    ``item_id`` and a ``coverage`` of 0; with an empty benchmark, all documents are clean. Duplicate rows, and rows
    with a null or duplicate id, are each evaluated on their own text.
    """
    best = F.expr("min(struct(-coverage AS rank, item_id, reparameterised)) AS best")
    leaks = (
        find_leaks(documents, benchmark, **options)
        .groupBy("doc_id")
        .agg(F.count("*").alias("n_items"), best)
    )
    return (
        documents.select("doc_id")
        .join(leaks.hint("merge"), "doc_id", "left")
        .selectExpr(
            "doc_id",
            "n_items IS NOT NULL AS contaminated",
            "coalesce(n_items, 0) AS n_items",
            "best.item_id",
            "coalesce(-best.rank, 0) AS coverage",
            "coalesce(best.reparameterised, false) AS reparameterised",
        )
    )
