import numpy as np
import pyarrow as pa
import pytest

from broadloom.llm import first_uses
from broadloom.llm.text import mix64


@pytest.mark.parametrize("block_seeds", [150, 10**6])
def test_shared_occurrences_match_brute_force_for_any_block_size(
    spark, monkeypatch, block_seeds
):
    monkeypatch.setattr(first_uses, "BLOCK_SEEDS", block_seeds)
    monkeypatch.setattr(first_uses, "CELL_SEEDS", 1)
    ids = np.repeat([-(2**63), *range(-19, 19), 2**63 - 1], 60)
    offsets = np.tile(np.arange(60) * 5000, 40)
    seeds = mix64(np.random.default_rng(0).zipf(1.2, len(ids)).astype(np.uint64)).view(
        np.int64
    )
    df = spark.createDataFrame(
        pa.table({"seed": seeds, "doc_id": ids, "at": offsets})
    ).repartition(3, "doc_id")

    def extract_seeds(batches):
        for chunk in (
            batch.slice(start, 90)
            for batch in batches
            for start in range(0, len(batch), 90)
        ):
            yield chunk["seed"].to_numpy().view(np.uint64), chunk[
                "doc_id"
            ].to_numpy(), chunk["at"].to_numpy()

    shared_df = first_uses.find_shared_occurrences(
        df.sortWithinPartitions(df.doc_id.desc(), "at"), extract_seeds, len(ids)
    )
    actual = [
        row
        for columns in first_uses.flatten_occurrences(shared_df.toArrow().to_batches())
        for row in zip(*columns)
    ]
    seed_groups = [
        sorted(zip(ids[seeds == seed], offsets[seeds == seed])) for seed in set(seeds)
    ]
    assert sorted(actual) == sorted(
        (*occurrence, *group[0])
        for group in seed_groups
        if group[0][0] != group[-1][0]
        for occurrence in group
    )


def test_seeds_are_packed_compactly_and_deduplicated_per_block():
    seeds = mix64(np.arange(200_000, dtype=np.uint64))
    ids, offsets = np.divmod(np.arange(len(seeds)), 500)
    assert first_uses._cells(8, [(seeds, ids, offsets)]).nbytes < 10 * len(seeds)
    single_seed_cells = first_uses._cells(
        8, [(np.ones_like(seeds), ids, offsets)]
    ).to_pylist()
    assert (
        sum(
            len(part)
            for cell in single_seed_cells
            if not cell["is_own"]
            for part in cell["packed"]
        )
        < 200
    )
