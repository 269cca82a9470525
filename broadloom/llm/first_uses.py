"""Join every occurrence of a seed to its first occurrence in the corpus, without materializing a row per seed.

Each task groups whole documents into blocks, deduplicates each block's seeds, and shuffles them as packed cells to
buckets partitioned by hash range. Each bucket returns the first occurrence of the seeds shared by multiple documents,
and the block propagates it to their other occurrences. This limits skew: even the most frequent seed is sent to its
bucket only once per block.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from broadloom.cluster import get_parallelism
from broadloom.llm.bigrams import pack, lookup_unsorted_indices, rows_of, unpack

# Target seeds per block (and roughly per bucket) and per cell. Blocks and buckets grow with the square root of the
# corpus size when cells would otherwise be too small.
BLOCK_SEEDS, CELL_SEEDS = 1 << 20, 1 << 12
# Approximate number of occurrences per output row.
OCCURRENCES_PER_SLICE = 1 << 19

# The ``is_own`` cell holds block-local data that buckets pass through: document ids and later occurrences of seeds.
CELL_SCHEMA = pa.schema(
    {
        "bucket": pa.int32(),
        "block": pa.int64(),
        "is_own": pa.bool_(),
        "packed": pa.list_(pa.binary()),
    }
)
OCCURRENCE_SCHEMA = pa.schema({"n_uses": pa.int64(), "packed": pa.list_(pa.binary())})

# Parallel arrays: the unsigned 64-bit hash, ``doc_id`` and position of each occurrence.
Seeds = tuple[np.ndarray, np.ndarray, np.ndarray]
SeedGenerator = Callable[[Iterator[pa.RecordBatch]], Iterator[Seeds]]


def _concat_parts(parts: list[tuple[np.ndarray, ...]]) -> list[np.ndarray]:
    """Concatenate ``parts`` into one array per column. Clears the list so only one column is in memory twice."""
    columns = list(zip(*parts))
    parts.clear()
    return [np.concatenate(columns.pop(0)) for _ in range(len(columns))]


def _find_equal_runs(sorted_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    is_boundary = np.ones(len(sorted_values) + 1, bool)
    is_boundary[1:-1] = sorted_values[1:] != sorted_values[:-1]
    boundaries = np.flatnonzero(is_boundary).astype(np.int32)
    return boundaries[:-1], np.diff(boundaries)


def _pack_positions(ids: np.ndarray, at: np.ndarray) -> list[bytes]:
    unique_ids, doc_indices = np.unique(ids, return_inverse=True)
    return [pack(unique_ids.view(np.uint64)), pack(doc_indices), pack(at)]


def _unpack_positions(packed: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    unique_ids, doc_indices, positions = map(unpack, packed)
    return unique_ids.view(np.int64)[doc_indices], positions.astype(np.int32)


def _unpack_occurrences(packed: list[bytes]) -> tuple[np.ndarray, ...]:
    return *_unpack_positions(packed[:3]), *_unpack_positions(packed[3:])


def _build_record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], schema
    )


def _blocks(parts: Iterator[Seeds], size: int) -> Iterator[list[Seeds]]:
    block, seed_count = [], 0
    for seeds, ids, positions in parts:
        if len(seeds):
            if seed_count >= size and ids[0] != block[-1][1][-1]:
                yield block
                block, seed_count = [], 0
            block.append((seeds, ids, positions.astype(np.int32)))
            seed_count += len(seeds)
    if block:
        yield block


def _cells(buckets: int, parts: list[Seeds]) -> pa.RecordBatch:
    seeds, ids, positions = _concat_parts(parts)
    if (ids[1:] < ids[:-1]).any():
        order = np.argsort(ids, kind="stable")
        seeds = seeds[order]
        ids = ids[order]
        positions = positions[order]
    order = np.argsort(seeds).astype(np.int32)
    seeds = seeds[order]
    starts, counts = _find_equal_runs(seeds)
    seeds = seeds[starts]
    first_indices = np.minimum.reduceat(order, starts)
    source_indices = np.empty(len(order), np.int32)
    source_indices[order] = np.repeat(first_indices, counts)
    later_indices = np.flatnonzero(
        source_indices != np.arange(len(order), dtype=np.int32)
    )
    is_shared = np.zeros(len(order), bool)
    source_indices = source_indices[later_indices]
    is_shared[source_indices[ids[source_indices] != ids[later_indices]]] = True

    block_id = int(ids[0])
    unique_ids = ids[_find_equal_runs(ids)[0]].view(np.uint64)
    local_data = [
        pack(unique_ids),
        *_pack_positions(ids[later_indices], positions[later_indices]),
        *_pack_positions(ids[source_indices], positions[source_indices]),
    ]
    cells = [(int(seeds[0]) % buckets, block_id, True, local_data)]
    bucket_ids = (seeds >> 32) * np.uint64(buckets) >> 32
    for start, count in zip(*_find_equal_runs(bucket_ids)):
        indices = first_indices[start : start + count]
        packed = [
            pack(seeds[start : start + count]),
            pack(is_shared[indices]),
            *_pack_positions(ids[indices], positions[indices]),
        ]
        cells.append((int(bucket_ids[start]), block_id, False, packed))
    return _build_record_batch(cells, CELL_SCHEMA)


def _bucket_seeds(
    seeds_of: SeedGenerator, size: int, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    return (_cells(buckets, block) for block in _blocks(seeds_of(batches), size))


def _find_first_occurrences(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """For each block, yield the corpus-wide first occurrences of its shared seeds in this bucket."""
    block_ids, parts = [], []
    for batch in batches:
        yield batch.filter(batch["is_own"])
        for cell in rows_of(batch):
            if not cell["is_own"]:
                seeds, is_shared, *packed_positions = cell["packed"]
                block_ids.append(cell["block"])
                parts.append(
                    (
                        unpack(seeds),
                        unpack(is_shared) > 0,
                        *_unpack_positions(packed_positions),
                    )
                )
    if not parts:
        return
    cell_indices = np.repeat(
        np.arange(len(parts), dtype=np.int32), [len(part[0]) for part in parts]
    )
    seeds, is_shared, ids, positions = _concat_parts(parts)
    order = np.argsort(seeds).astype(np.int32)
    _, counts = _find_equal_runs(seeds[order])
    order = order[np.repeat(counts > 1, counts) | is_shared[order]]
    starts, counts = _find_equal_runs(seeds[order])
    first_indices = order[
        ids[order] == np.repeat(np.minimum.reduceat(ids[order], starts), counts)
    ]
    source_indices = np.full(len(seeds), -1, np.int32)
    source_indices[order] = np.repeat(first_indices, counts)

    shared_indices = np.flatnonzero(source_indices >= 0)
    cells = []
    for start, count in zip(*_find_equal_runs(cell_indices[shared_indices])):
        indices = shared_indices[start : start + count]
        packed = [
            *_pack_positions(ids[indices], positions[indices]),
            *_pack_positions(
                ids[source_indices[indices]], positions[source_indices[indices]]
            ),
        ]
        cells.append((None, block_ids[cell_indices[indices[0]]], False, packed))
    yield _build_record_batch(cells, CELL_SCHEMA)


def _propagate_first_occurrences(cells: pa.Table) -> pa.Table:
    """Propagate the bucket result for each shared seed's first occurrence in a block to its other occurrences."""
    (unique_ids, *local_data), *bucket_results = cells.sort_by(
        [("is_own", "descending")]
    )["packed"].to_pylist()
    if not bucket_results:
        return OCCURRENCE_SCHEMA.empty_table()
    ids, positions, source_ids, source_positions = _concat_parts(
        list(map(_unpack_occurrences, bucket_results))
    )
    later_ids, later_positions, first_ids, first_positions = _unpack_occurrences(
        local_data
    )
    unique_ids, stride = (
        unpack(unique_ids).view(np.int64),
        int(np.concatenate([positions, later_positions, first_positions]).max()) + 1,
    )
    keys, later_keys, first_keys = (
        np.searchsorted(unique_ids, doc_ids) * stride + doc_positions
        for doc_ids, doc_positions in (
            (ids, positions),
            (later_ids, later_positions),
            (first_ids, first_positions),
        )
    )
    order = np.argsort(keys)
    match_indices = lookup_unsorted_indices(keys[order], first_keys)
    keys = np.append(keys[order], later_keys[match_indices >= 0])
    result_indices = np.append(order, order[match_indices[match_indices >= 0]])
    order = np.argsort(keys, kind="stable")
    (doc_indices, positions), result_indices = (
        np.divmod(keys[order], stride),
        result_indices[order],
    )

    doc_starts = _find_equal_runs(doc_indices)[0]
    slices = []
    for start, end in pairwise(
        [
            *doc_starts[_find_equal_runs(doc_starts // OCCURRENCES_PER_SLICE)[0]],
            len(doc_indices),
        ]
    ):
        packed_sources = _pack_positions(
            source_ids[result_indices[start:end]],
            source_positions[result_indices[start:end]],
        )
        slices.append(
            (
                int(end - start),
                [
                    *_pack_positions(
                        unique_ids[doc_indices[start:end]], positions[start:end]
                    ),
                    *packed_sources,
                ],
            )
        )
    return pa.table(_build_record_batch(slices, OCCURRENCE_SCHEMA))


def find_shared_occurrences(
    rows: DataFrame, seeds_of: SeedGenerator, expected_seeds: int
) -> DataFrame:
    """Return all occurrences of seeds shared by multiple documents, each paired with the seed's first occurrence.

    The result is packed; read it with ``flatten_occurrences``. ``seeds_of`` must yield each document's seeds
    contiguously, in ascending position order. Each partition of ``rows`` must have a deterministic order, so that a
    retried task produces the same blocks. ``expected_seeds`` only affects partitioning.
    """
    block_size = max(BLOCK_SEEDS, isqrt(expected_seeds * CELL_SEEDS))
    num_buckets = max(
        get_parallelism(rows.sparkSession), -(-expected_seeds // block_size)
    )
    cells = rows.mapInArrow(
        partial(_bucket_seeds, seeds_of, block_size, num_buckets),
        from_arrow_schema(CELL_SCHEMA),
    )
    bucket_results = cells.repartitionById(num_buckets, "bucket").mapInArrow(
        _find_first_occurrences, cells.schema
    )
    return (
        bucket_results.repartition(num_buckets, "block")
        .groupBy("block")
        .applyInArrow(
            _propagate_first_occurrences, from_arrow_schema(OCCURRENCE_SCHEMA)
        )
    )


def flatten_occurrences(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, ...]]:
    """Unpack the output of ``find_shared_occurrences`` into ``(doc_id, at, source_id, source_at)`` arrays.

    Each tuple covers whole documents and is sorted by document and position.
    """
    return (
        _unpack_occurrences(row["packed"])
        for batch in batches
        for row in rows_of(batch)
    )
