"""Distributed training and scoring for a hierarchical Pitman-Yor bigram language model (Teh, 2006).

In Chinese restaurant process terms, each context is a restaurant whose customers are the tokens that follow it. Each
table adds a customer to a shared parent restaurant, whose base distribution is uniform over the vocabulary plus one
unknown word. A Gibbs sweep resamples the seating of all contexts, per cell of the bigram matrix, and then of the
parent, per vocabulary shard. A token's probability is its mean predictive probability over the last few samples.

Only per-word table totals are stored. Per-bigram table counts are determined by those totals and the bigram's hash,
and are recomputed at scoring time. Each sweep collects only a few scalars to the driver, and no broadcast grows with
the corpus.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, expr, floor, lit, octet_length
from pyspark.sql.pandas.types import from_arrow_schema

from broadloom.cluster import stage_as_parquet
from broadloom.llm.bigrams import (
    BigramCounts,
    count_bigrams,
    list_bigrams,
    pack,
    lookup_indices,
    lookup_unsorted_indices,
    rows_of,
    sorted_union,
    unpack,
)
from broadloom.llm.identity import per_input_row
from broadloom.llm.seating import sample_table_counts, derive_keys, sample_log_gamma
from broadloom.llm.text import lengths_to_offsets, select_texts
from broadloom.operators.keyed import HOT_KEYS

# Maximum bytes of training text per grid cell, and minimum cells per grid side to ensure parallelism.
CELL_BYTES, MIN_SIDE = 24 << 20, 6
# Fixed-point unit for log probabilities. Summing integers makes the result independent of summation order.
LOG_UNIT = 2.0**-30

RATE, WEIGHT, TABLES, PARENT_RATE, PARENT_TABLES = range(5)

MARGINALS_SCHEMA = (
    "shard long, as_context boolean, ids binary, tables binary, counts binary"
)
PACKED_TYPE = pa.binary()
VOCABULARY_TYPE = pa.struct(
    {
        "ids": PACKED_TYPE,
        "counts": PACKED_TYPE,
        "least": pa.list_(PACKED_TYPE),
        "seatings": pa.list_(pa.list_(PACKED_TYPE)),
    }
)
SHARD_SCHEMA = pa.schema(
    dict.fromkeys(("shard", "types", "customers", "tables"), pa.int64())
    | {"singles": PACKED_TYPE, "vocabulary": VOCABULARY_TYPE}
)
SCORE_SUMS_SCHEMA = pa.schema(
    dict.fromkeys(("doc_id", "n_tokens", "n_unknown", "base_cost", "cost"), pa.int64())
)


@dataclass(frozen=True)
class GibbsChain:
    """Sampler settings, corpus size, and the parent's customer and table totals after each sweep."""

    discount: float
    strength: float
    seed: int
    samples: int
    side: int
    tokens: int = 0
    types: int = 0
    totals: tuple[tuple[int, int], ...] = ()

    def _log_rates(self, tables: np.ndarray, keys: np.ndarray) -> np.ndarray:
        return math.log(self.discount) + sample_log_gamma(
            self.strength / self.discount + tables, keys
        )

    def parent_weights(
        self, sweep: int, customers: np.ndarray, tables: np.ndarray
    ) -> tuple[np.ndarray, float]:
        """Return the parent's predictive weights for the given per-word counts, and the normalizing constant."""
        total_customers, total_tables = self.totals[sweep]
        base_weight = (self.strength + self.discount * total_tables) / (self.types + 1)
        return (
            customers - self.discount * tables + base_weight,
            self.strength + total_customers,
        )

    def seat_contexts(
        self, sweep: int, cell: BigramCounts, contexts: "Shard", words: "Shard"
    ) -> np.ndarray:
        """Sample table counts for a cell's repeated bigrams in ``sweep``, given the previous sweep's seating.

        The parent's probabilities are a Dirichlet draw, computed as gamma variates divided by their expected sum.
        """
        prev_sweep = sweep - 1 - len(self.totals)
        stream = (self.seed, sweep)
        context_tables, _, _ = contexts.seatings[prev_sweep][
            :, contexts.places(cell.contexts)
        ]
        _, customers, tables = words.seatings[prev_sweep][:, words.places(cell.words)]
        weights, total_weight = self.parent_weights(prev_sweep, customers, tables)
        log_rates = self._log_rates(
            context_tables, derive_keys(cell.contexts, *stream, RATE)
        )
        log_probs = sample_log_gamma(
            weights, derive_keys(cell.words, *stream, WEIGHT)
        ) - math.log(total_weight)
        keys = (
            derive_keys(cell.contexts, *stream, TABLES)[cell.context_of]
            ^ cell.words[cell.word_of]
        )
        return sample_table_counts(
            cell.counts,
            log_rates[cell.context_of] + log_probs[cell.word_of],
            self.discount,
            keys,
        )

    def seat_parent(self, ids: np.ndarray, customers: np.ndarray) -> np.ndarray:
        """Sample the parent's table counts for the given words in the current sweep."""
        stream = (self.seed, len(self.totals))
        log_rate = self._log_rates(
            np.array(self.totals[-1][1:]),
            derive_keys(np.zeros(1, np.uint64), *stream, PARENT_RATE),
        )
        log_rates = np.repeat(log_rate - math.log(self.types + 1), len(ids))
        return sample_table_counts(
            customers,
            log_rates,
            self.discount,
            derive_keys(ids, *stream, PARENT_TABLES),
        )


class Shard:
    """A vocabulary shard, unpacked for use within a task.

    ``ids`` holds the words that occur more than once. Each seating has three rows: the word's table count as a context,
    and its customer and table counts in the parent. Two extra columns represent singletons and unknown words.
    """

    def __init__(self, row: dict):
        vocabulary = row["vocabulary"]
        self.ids = unpack(vocabulary["ids"])
        self.counts = np.append(unpack(vocabulary["counts"]), [1, 0])
        self.seatings = [
            np.array([np.append(unpack(part), [1, 0]) for part in seating])
            for seating in vocabulary["seatings"]
        ]
        self._singles = unpack(row["singles"]) if row.get("singles") else self.ids[:0]

    def places(self, ids: np.ndarray) -> np.ndarray:
        indices = lookup_indices(self.ids, ids)
        unmatched = np.flatnonzero(indices < 0)
        indices[unmatched] -= lookup_indices(self._singles, ids[unmatched]) >= 0
        return indices

    def finder(
        self, sorted_ids: np.ndarray
    ) -> Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]:
        """Return a function that maps ids to their indices in ``sorted_ids`` and in this shard.

        Only ids missing from ``sorted_ids`` need a second lookup.
        """
        cached_indices = np.append(self.places(sorted_ids), -1)

        def lookup(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            match_indices = lookup_indices(sorted_ids, ids)
            shard_indices = cached_indices[match_indices]
            shard_indices[match_indices < 0] = self.places(ids[match_indices < 0])
            return match_indices, shard_indices

        return lookup


def _compute_marginals(
    side: int, cell_id: int, cell: BigramCounts, tables: np.ndarray
) -> pa.Table:
    """Sum a cell's ``tables`` and counts by context and by word, keying each result by its target shard."""
    axes = (
        (cell_id // side, True, cell.contexts, cell.context_of),
        (cell_id % side, False, cell.words, cell.word_of),
    )
    rows = [
        {"shard": shard, "as_context": as_context, "ids": pack(ids)}
        | {
            name: pack(np.bincount(indices, values))
            for name, values in (("tables", tables), ("counts", cell.counts))
        }
        for shard, as_context, ids, indices in axes
    ]
    return pa.Table.from_pylist(rows)


def _sum_marginals(tallies: pa.Table, ids: np.ndarray, column: str) -> np.ndarray:
    """Sum ``column`` for each of ``ids``, returning context totals in row 0 and word totals in row 1."""
    totals = np.zeros((2, len(ids)), np.int64)
    for row in rows_of(tallies):
        totals[
            0 if row["as_context"] else 1, np.searchsorted(ids, unpack(row["ids"]))
        ] += unpack(row[column])
    return totals


def _initialize_shard(tallies: pa.Table) -> pa.Table:
    """Initialize a shard with one table per bigram and one parent table per word."""
    ids = sorted_union([unpack(packed.as_py()) for packed in tallies["ids"]])
    (counts, _), min_tables = _sum_marginals(tallies, ids, "counts"), _sum_marginals(
        tallies, ids, "tables"
    )
    is_repeated = counts > 1
    packed_min_tables = list(map(pack, min_tables[:, is_repeated]))
    shard = {
        "shard": tallies["shard"][0].as_py(),
        "types": len(ids),
        "customers": int(min_tables[1].sum()),
        "tables": len(ids),
        "singles": pack(ids[~is_repeated]),
        "vocabulary": {
            "ids": pack(ids[is_repeated]),
            "counts": pack(counts[is_repeated]),
            "least": packed_min_tables,
            "seatings": [[*packed_min_tables, pack(np.ones(is_repeated.sum(), int))]],
        },
    }
    return pa.Table.from_pylist([shard], SHARD_SCHEMA)


def _replicate_shards_to_cells(shards: DataFrame, side: int) -> DataFrame:
    """Replicate each shard to the cells in its grid row as ``contexts`` and in its grid column as ``words``."""
    stack_expr = f"stack(2, 'contexts', shard * {side} + other, 'words', other * {side} + shard) AS (part, cell)"
    return (
        shards.withColumn("other", expr(f"explode(sequence(0, {side - 1}))"))
        .selectExpr("*", stack_expr)
        .drop("other")
    )


def _run_gibbs_sweep(
    chain: GibbsChain, cells: DataFrame, shards: DataFrame
) -> DataFrame:
    """Run one Gibbs sweep and return the updated shards. Singleton bigrams always have one table and are skipped."""

    def resample_contexts(bigram_counts: pa.Table, vocabulary: pa.Table) -> pa.Table:
        if not len(bigram_counts):
            return pa.table({})
        (row,), parts = rows_of(bigram_counts), {
            row["part"]: Shard(row) for row in rows_of(vocabulary)
        }
        cell = BigramCounts(row["repeated"])
        return _compute_marginals(
            chain.side,
            row["cell"],
            cell,
            chain.seat_contexts(len(chain.totals), cell, **parts) - 1,
        )

    def resample_parent(prev_shard: pa.Table, tallies: pa.Table) -> pa.Table:
        (shard,) = rows_of(prev_shard)
        vocabulary = shard["vocabulary"]
        ids, (_, prev_customers, prev_tables) = unpack(vocabulary["ids"]), map(
            unpack, vocabulary["seatings"][-1]
        )
        context_tables, customers = _sum_marginals(tallies, ids, "tables") + list(
            map(unpack, vocabulary["least"])
        )
        tables = chain.seat_parent(ids, customers)
        shard["customers"] += int((customers - prev_customers).sum())
        shard["tables"] += int((tables - prev_tables).sum())
        seating = list(map(pack, (context_tables, customers, tables)))
        vocabulary["seatings"] = [*vocabulary["seatings"][-chain.samples :], seating]
        return pa.Table.from_pylist([shard], prev_shard.schema)

    vocabularies = _replicate_shards_to_cells(
        shards.select("shard", "vocabulary"), chain.side
    ).groupBy("cell")
    repeated_bigrams = cells.select("cell", "repeated").groupBy("cell")
    marginals = repeated_bigrams.cogroup(vocabularies).applyInArrow(
        resample_contexts, MARGINALS_SCHEMA
    )
    return (
        shards.groupBy("shard")
        .cogroup(marginals.groupBy("shard"))
        .applyInArrow(resample_parent, shards.schema)
    )


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model, with bigram ``cells`` and vocabulary ``shards`` staged in shared storage."""

    chain: GibbsChain
    cells: DataFrame
    shards: DataFrame


def fit_language_model(
    documents: DataFrame,
    discount: float = 0.8,
    strength: float = 10.0,
    burn_in: int = 3,
    samples: int = 3,
    seed: int = 0,
    side: int | None = None,
) -> LanguageModel:
    """Fit the model on all tokens, retaining ``samples`` Gibbs samples after ``burn_in`` sweeps.

    Tokens are ASCII-lowercased words plus an end-of-text token, which is the only token in a null or empty text.
    Duplicate rows are counted each time. ``side`` is the number of cells per grid side; by default it scales with the
    corpus size, and it does not affect the results.
    """
    if not (0 < discount < 1 and strength > 0 and samples > 0):
        raise ValueError(
            "the discount must lie between 0 and 1, and strength and samples must be positive"
        )
    texts = select_texts(documents)
    if side is None:
        total_bytes = texts.agg(F.sum(octet_length("text") + 1)).first()[0] or 0
        side = max(MIN_SIDE, math.ceil(math.sqrt(total_bytes / CELL_BYTES)))
    cells = stage_as_parquet(count_bigrams(texts, side))

    def compute_initial_marginals(batches):
        for row in (row for batch in batches for row in rows_of(batch)):
            cell = BigramCounts(row["bigrams"])
            yield from _compute_marginals(
                side, row["cell"], cell, np.ones(len(cell.counts))
            ).to_batches()

    def sum_columns(df: DataFrame, *columns: str) -> tuple[int, ...]:
        return tuple(total or 0 for total in df.agg(*map(F.sum, columns)).first())

    marginals = cells.select("cell", "bigrams").mapInArrow(
        compute_initial_marginals, MARGINALS_SCHEMA
    )
    initial_shards = stage_as_parquet(
        marginals.groupBy("shard").applyInArrow(
            _initialize_shard, from_arrow_schema(SHARD_SCHEMA)
        )
    )
    chain = GibbsChain(
        discount,
        strength,
        seed,
        samples,
        side,
        *sum_columns(cells, "tokens"),
        *sum_columns(initial_shards, "types"),
    )
    shards = initial_shards.select("shard", "customers", "tables", "vocabulary")
    for sweep in range(1 + burn_in + samples):
        shards = (
            stage_as_parquet(_run_gibbs_sweep(chain, cells, shards))
            if sweep
            else shards
        )
        chain = replace(
            chain, totals=(*chain.totals, sum_columns(shards, "customers", "tables"))
        )
    shards = shards.select("shard", "vocabulary").join(
        initial_shards.select("shard", "singles").hint("merge"), "shard"
    )
    return LanguageModel(chain, cells, shards)


def _compute_discounted_counts(
    chain: GibbsChain, row: dict, contexts: Shard, words: Shard
) -> tuple[BigramCounts, np.ndarray]:
    """Return a cell's bigrams and ``count - discount * tables`` for each, averaged over the samples."""
    cell = BigramCounts(row["bigrams"])
    repeated_bigrams = BigramCounts(row["repeated"])
    sweeps = range(len(chain.totals))[-chain.samples :]
    tables = np.ones(len(cell.counts))
    tables[cell.counts > 1] = np.mean(
        [chain.seat_contexts(s, repeated_bigrams, contexts, words) for s in sweeps],
        axis=0,
    )
    return cell, np.append(cell.counts - chain.discount * tables, 0)


def _to_log_costs(probs: np.ndarray) -> np.ndarray:
    return np.rint(np.log10(probs) / -LOG_UNIT).astype(np.int64)


def _score_cell(chain: GibbsChain, doc_bigrams: pa.Table, model: pa.Table) -> pa.Table:
    """Score one cell's bigrams and return per-document sums as packed ``SCORE_SUMS_SCHEMA`` columns for each block."""
    if not len(doc_bigrams):
        return pa.table({})
    empty_ids = np.zeros(0, np.uint64)
    empty_counts = np.zeros(0, np.int64)
    empty_bigrams = BigramCounts.packed(
        empty_ids, empty_ids, empty_counts, empty_counts
    )
    empty_seatings = [[pack(empty_counts)] * 3]
    empty_vocabulary = {
        "ids": pack(empty_ids),
        "counts": pack(empty_counts),
        "seatings": empty_seatings * (chain.samples + 1),
    }
    empty_part = {
        "bigrams": empty_bigrams,
        "repeated": empty_bigrams,
        "vocabulary": empty_vocabulary,
    }
    parts = {row["part"]: row for row in rows_of(model)}
    contexts = Shard(parts.pop("contexts", empty_part))
    words = Shard(parts.pop("words", empty_part))
    cell, discounted_counts = _compute_discounted_counts(
        chain, parts.pop("cell", empty_part), contexts, words
    )

    sample_sweeps = range(-chain.samples, 0)
    backoff_weights = [
        chain.strength + chain.discount * contexts.seatings[sweep][0]
        for sweep in sample_sweeps
    ]
    parent_probs = [
        np.divide(*chain.parent_weights(sweep, *words.seatings[sweep][1:]))
        for sweep in sample_sweeps
    ]
    backoff_weights = np.column_stack(backoff_weights)
    parent_probs = np.column_stack(parent_probs)
    base_costs = _to_log_costs(
        (words.counts + 0.5) / (chain.tokens + 0.5 * (chain.types + 1))
    )

    sums = []
    lookup_contexts = contexts.finder(cell.contexts)
    lookup_words = words.finder(cell.words)
    for row in rows_of(doc_bigrams):
        *bigrams, doc_ids, run_lengths = row["arrays"]
        context_ids, context_indices, word_ids, word_indices = map(unpack, bigrams)
        cell_rows, shard_context_indices = (
            indices.take(context_indices) for indices in lookup_contexts(context_ids)
        )
        cell_cols, shard_word_indices = (
            indices.take(word_indices) for indices in lookup_words(word_ids)
        )
        pair_keys = np.where(
            (cell_rows < 0) | (cell_cols < 0),
            -1,
            cell_rows * len(cell.words) + cell_cols,
        )
        bigram_indices = lookup_unsorted_indices(cell.pairs, pair_keys)
        backoff_mass = np.einsum(
            "ij,ij->i",
            backoff_weights.take(shard_context_indices, axis=0),
            parent_probs.take(shard_word_indices, axis=0),
        )
        probs = (discounted_counts[bigram_indices] + backoff_mass / chain.samples) / (
            chain.strength + contexts.counts[shard_context_indices]
        )
        starts, terms = lengths_to_offsets(unpack(run_lengths))[:-1], (
            shard_word_indices == -1,
            base_costs[shard_word_indices],
            _to_log_costs(probs),
        )
        packed = (pack(np.add.reduceat(term, starts, dtype=np.int64)) for term in terms)
        sums.append({"block": row["block"], "sums": [doc_ids, run_lengths, *packed]})
    return pa.Table.from_pylist(sums)


def _sum_cell_scores(block: pa.Table) -> pa.Table:
    """Aggregate one block's per-document partial sums across all cells into ``SCORE_SUMS_SCHEMA`` rows.

    The number of partial sums is bounded by the block's token count.
    """
    cells = block["sums"].to_pylist()
    ids = sorted_union([unpack(doc_ids) for doc_ids, *_ in cells])
    totals = np.zeros((len(SCORE_SUMS_SCHEMA) - 1, len(ids)), np.int64)
    for doc_ids, *sums in cells:
        totals[:, np.searchsorted(ids, unpack(doc_ids))] += np.array(
            list(map(unpack, sums))
        )
    return pa.table([ids.view(np.int64), *totals], SCORE_SUMS_SCHEMA.names)


@per_input_row
def score_texts(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``perplexity`` for each input row.

    ``score`` is the log10 probability of the whole text, and ``base_score`` is the same under a unigram model with
    add-0.5 smoothing. A null or empty text is a single end-of-text token. Each row is scored on its own text, even if
    its id is null or duplicated. A model fitted on no documents contains only the unknown word, so every score is 0.
    """
    chain = model.chain
    model_parts = _replicate_shards_to_cells(model.shards, chain.side).drop("shard")
    model_parts = model_parts.unionByName(
        model.cells.withColumn("part", lit("cell")).drop("tokens"),
        allowMissingColumns=True,
    )
    # Salt cells skewed by a very frequent bigram so that several tasks score them, each with a copy of the model parts.
    salts = model.cells.select(
        "cell",
        floor(col("tokens") / max(chain.tokens, 1) * chain.side**2).alias("salts"),
    )
    salts = broadcast(
        salts.where("salts > 1").orderBy(desc("salts"), "cell").limit(HOT_KEYS)
    )
    model_parts = model_parts.join(salts, "cell", "left").withColumn(
        "salt", expr("explode(sequence(0, nvl(salts, 1) - 1))")
    )
    doc_bigrams = list_bigrams(select_texts(documents), chain.side).join(
        salts, "cell", "left"
    )
    doc_bigrams = doc_bigrams.withColumn(
        "salt", expr("pmod(xxhash64(block), nvl(salts, 1))")
    )

    grouped = (
        doc_bigrams.drop("salts")
        .groupBy("cell", "salt")
        .cogroup(model_parts.drop("salts").groupBy("cell", "salt"))
    )
    sums = grouped.applyInArrow(
        lambda bigrams, cell_model: _score_cell(chain, bigrams, cell_model),
        "block long, sums array<binary>",
    )
    sums = sums.groupBy("block").applyInArrow(
        _sum_cell_scores, from_arrow_schema(SCORE_SUMS_SCHEMA)
    )
    # A retried task may produce different block boundaries, splitting a document across two blocks.
    scores = sums.groupBy("doc_id").agg(
        F.sum("n_tokens").alias("n_tokens"),
        (F.sum("n_tokens") - F.sum("n_unknown")).alias("n_known"),
        (-F.sum("base_cost") * LOG_UNIT).alias("base_score"),
        (-F.sum("cost") * LOG_UNIT).alias("score"),
    )
    return scores.withColumn("perplexity", F.pow(10, -col("score") / col("n_tokens")))
