"""Represent a corpus as a sparse context-by-word matrix, partitioned into a grid of cells compressed for the shuffle.

Each token is represented by its 64-bit hash, and the hash range is split into shards. Cell ``i * side + j`` holds the
bigrams from shard ``i`` to shard ``j``. A cell therefore needs only two shards of the vocabulary, which is never
broadcast, and the bigrams of even the most frequent word are spread over a whole row and column of cells.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from broadloom.llm.text import Words, lengths_to_offsets, slice_by_text_bytes

# End-of-text token. Also the context of a text's first word, so each token occurs equally often as context and as word.
END = 0
# Number of tokens a task buffers before partitioning them by cell.
BLOCK_TOKENS = 3_000_000

# Sorted context and word hashes, with bigrams encoded as ``context_index * len(words) + word_index``, ascending.
COUNTS_TYPE = pa.struct(
    dict.fromkeys(("contexts", "words", "pairs", "counts"), pa.binary())
)
PARTIAL_COUNTS_SCHEMA = pa.schema({"cell": pa.int64(), "bigrams": COUNTS_TYPE})
CELL_SCHEMA = pa.schema(
    {
        "cell": pa.int64(),
        "tokens": pa.int64(),
        "bigrams": COUNTS_TYPE,
        "repeated": COUNTS_TYPE,
    }
)


def pack(numbers: np.ndarray) -> bytes:
    """Compress non-negative integers by byte plane. ``uint64`` input is delta-encoded and should be ascending."""
    delta_encoded = numbers.dtype == np.uint64
    numbers = (
        np.diff(numbers, prepend=np.uint64(0))
        if delta_encoded
        else np.ascontiguousarray(numbers, "<i8")
    )
    width = max((int(numbers.max(initial=0)).bit_length() + 7) // 8, 1)
    stream = zstandard.ZstdCompressor(1).compressobj(width * len(numbers))
    parts = [bytes([delta_encoded, width])]
    for plane in numbers.view(np.uint8).reshape(-1, 8).T[:width]:
        parts += [
            stream.compress(plane.copy()),
            stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK),
        ]
    return b"".join([*parts, stream.flush()])


def unpack(packed: bytes) -> np.ndarray:
    delta_encoded, width = packed[:2]
    planes = np.frombuffer(
        zstandard.decompress(memoryview(packed)[2:]), np.uint8
    ).reshape(width, -1)
    numbers = planes[0].astype("<u8")
    for i in range(1, width):
        numbers.view(np.uint8)[i::8] = planes[i]
    return np.cumsum(numbers, out=numbers) if delta_encoded else numbers.view("<i8")


def rows_of(table: pa.Table) -> Iterator[dict]:
    """Iterate over the rows lazily, copying only one out of Arrow at a time."""
    return (table.slice(i, 1).to_pylist()[0] for i in range(len(table)))


def lookup_indices(sorted_values: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Return the index of each query value in a sorted array, or -1 if it is missing."""
    if not len(sorted_values):
        return np.full(len(queries), -1)
    indices = np.searchsorted(sorted_values, queries)
    return np.where(sorted_values.take(indices, mode="clip") == queries, indices, -1)


def lookup_unsorted_indices(
    sorted_values: np.ndarray, queries: np.ndarray
) -> np.ndarray:
    """Run ``lookup_indices`` on many unsorted signed integers, sorting them first for cache locality."""
    position_bits = len(queries).bit_length()
    dropped_bits = max(int(queries.max(initial=0)).bit_length() + position_bits - 63, 0)
    order = (
        np.sort(queries >> dropped_bits << position_bits | np.arange(len(queries)))
        & (1 << position_bits) - 1
    )
    indices = np.empty(len(queries), np.int64)
    indices[order] = lookup_indices(sorted_values, queries.take(order))
    return indices


def _compact_dictionary(
    values: np.ndarray, places: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``values`` referenced by the indices in ``places``, and those indices remapped to the subset."""
    used = np.zeros(len(values), bool)
    used[places] = True
    return values.compress(used), np.cumsum(used).take(places) - 1


def sorted_union(arrays: list[np.ndarray]) -> np.ndarray:
    values = np.concatenate(arrays)
    values.sort()
    return np.concatenate([values[:1], values[1:].compress(values[1:] != values[:-1])])


def factorize_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct hashes and the index of each input hash among them.

    Sorting the hashes with their positions in the low bits is several times faster than an argsort, which
    is needed only as a fallback when two distinct hashes collide in all remaining bits.
    """
    position_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    keys = hashes & ~position_mask
    keys |= np.arange(len(hashes), dtype=np.uint64)
    keys.sort()
    order = np.bitwise_and(keys, position_mask, out=keys).view(np.int64)
    sorted_hashes = hashes.take(order)
    codes = np.zeros(len(hashes), np.int64)
    if (sorted_hashes[1:] < sorted_hashes[:-1]).any():
        return np.unique(hashes, return_inverse=True)
    is_new_value = sorted_hashes[1:] > sorted_hashes[:-1]
    codes[order[1:]] = np.cumsum(is_new_value)
    return (
        np.concatenate([sorted_hashes[:1], sorted_hashes[1:].compress(is_new_value)]),
        codes,
    )


class BigramCounts:
    """The distinct bigrams of one cell, with ``counts`` for each ``(contexts[context_of], words[word_of])`` pair."""

    def __init__(self, packed: dict):
        self.contexts, self.words, self.counts = (
            unpack(packed[name]) for name in ("contexts", "words", "counts")
        )
        self.pairs = unpack(packed["pairs"]).view(np.int64)
        self.context_of = self.pairs // max(len(self.words), 1)
        self.word_of = self.pairs - self.context_of * len(self.words)

    @staticmethod
    def packed(
        contexts: np.ndarray, words: np.ndarray, pairs: np.ndarray, counts: np.ndarray
    ) -> dict:
        arrays = {
            "contexts": contexts,
            "words": words,
            "pairs": pairs.view(np.uint64),
            "counts": counts,
        }
        return {name: pack(numbers) for name, numbers in arrays.items()}


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """Yield document ids, per-document token counts and tokens in blocks of about ``BLOCK_TOKENS`` tokens."""
    parts = []
    for batch in slice_by_text_bytes(batches, 1 << 18):
        words = Words.of(pc.ascii_lower(batch["text"]))
        tokens = np.insert(words.hashes(), words.offsets[1:], END)
        parts.append((batch["doc_id"].to_numpy().copy(), words.counts + 1, tokens))
        if sum(len(part[2]) for part in parts) >= BLOCK_TOKENS:
            block, parts = list(map(np.concatenate, zip(*parts))), []
            yield block
    if parts:
        yield list(map(np.concatenate, zip(*parts)))


def _group_by_cell(tokens: np.ndarray, side: int) -> Iterator[tuple]:
    """Yield each cell with its bigram positions and its factorized context and word hashes."""
    shards = ((tokens >> 32) * side >> 32).astype(np.min_scalar_type(side * side))
    cells = np.roll(shards, 1) * side + shards
    order = np.argsort(cells, kind="stable")
    sorted_cells = cells.take(order)
    for positions in np.split(
        order, np.flatnonzero(sorted_cells[1:] != sorted_cells[:-1]) + 1
    ):
        factorized = (
            factorize_hashes(tokens.take(indices))
            for indices in (positions - 1, positions)
        )
        yield int(cells[positions[0]]), positions, *factorized


def _count_block_bigrams(
    side: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for _, _, tokens in _blocks(batches):
        rows = []
        for cell, _, (contexts, context_codes), (words, word_codes) in _group_by_cell(
            tokens, side
        ):
            pairs, counts = np.unique(
                context_codes * len(words) + word_codes, return_counts=True
            )
            rows.append(
                {
                    "cell": cell,
                    "bigrams": BigramCounts.packed(contexts, words, pairs, counts),
                }
            )
        yield pa.RecordBatch.from_pylist(rows, PARTIAL_COUNTS_SCHEMA)


def _merge_counts(table: pa.Table) -> pa.Table:
    parts = table["bigrams"].to_pylist()
    contexts, words = (
        sorted_union([unpack(part[name]) for part in parts])
        for name in ("contexts", "words")
    )
    remapped_pairs = [
        np.searchsorted(contexts, part.contexts)[part.context_of] * len(words)
        + np.searchsorted(words, part.words)[part.word_of]
        for part in map(BigramCounts, parts)
    ]
    pairs = sorted_union(remapped_pairs)
    counts = np.zeros(len(pairs), np.int64)
    for part, part_pairs in zip(parts, remapped_pairs):
        counts[np.searchsorted(pairs, part_pairs)] += unpack(part["counts"])

    repeated = np.flatnonzero(counts > 1)
    (rows, row_codes), (cols, col_codes) = map(
        _compact_dictionary, (contexts, words), np.divmod(pairs[repeated], len(words))
    )
    merged = {
        "cell": table["cell"][0].as_py(),
        "tokens": int(counts.sum()),
        "bigrams": BigramCounts.packed(contexts, words, pairs, counts),
        "repeated": BigramCounts.packed(
            rows, cols, row_codes * len(cols) + col_codes, counts[repeated]
        ),
    }
    return pa.Table.from_pylist([merged], CELL_SCHEMA)


def count_bigrams(texts: DataFrame, side: int) -> DataFrame:
    """Return one row per non-empty ``cell`` with its ``tokens`` count, ``bigrams`` and their ``repeated`` subset."""
    partial_counts = texts.mapInArrow(
        partial(_count_block_bigrams, side), from_arrow_schema(PARTIAL_COUNTS_SCHEMA)
    )
    return partial_counts.groupBy("cell").applyInArrow(
        _merge_counts, from_arrow_schema(CELL_SCHEMA)
    )


def _list_block_bigrams(
    side: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for ids, lengths, tokens in _blocks(batches):
        rows, offsets = [], lengths_to_offsets(lengths)
        for (
            cell,
            positions,
            (contexts, context_codes),
            (words, word_codes),
        ) in _group_by_cell(tokens, side):
            counts = np.diff(np.searchsorted(positions, offsets))
            arrays = (
                contexts,
                context_codes,
                words,
                word_codes,
                ids[counts > 0].view(np.uint64),
                counts[counts > 0],
            )
            rows.append(
                {
                    "cell": cell,
                    "block": int(ids.min()),
                    "arrays": list(map(pack, arrays)),
                }
            )
        yield pa.RecordBatch.from_pylist(rows)


def list_bigrams(texts: DataFrame, side: int) -> DataFrame:
    """Return all bigram occurrences, with one row per ``cell`` and ``block`` of texts.

    The packed ``arrays`` hold the distinct contexts and each bigram's index into them, the same for the words, and
    the run-length encoded document ids (the ids, then the number of consecutive bigrams belonging to each).
    """
    return texts.mapInArrow(
        partial(_list_block_bigrams, side),
        "cell long, block long, arrays array<binary>",
    )
