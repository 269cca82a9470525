import re

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from broadloom.llm import simhash
from broadloom.llm.components import connected_components
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    make_documents,
    generate_text,
)


def fingerprint(text: str) -> int:
    words = re.findall(rb"[^\x20\x09-\x0D]+", text.encode().lower())
    shingles = (
        [words[pos : pos + 4] for pos in range(max(len(words) - 3, 1))] if words else []
    )
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_connected_components(fingerprints: np.ndarray) -> list[int]:
    adjacency = np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= 4
    labels = np.arange(len(fingerprints))
    while (
        (new_labels := np.where(adjacency, labels, len(fingerprints)).min(axis=1))
        < labels
    ).any():
        labels = new_labels
    return labels.tolist()


def make_clustered_fingerprints(count: int) -> np.ndarray:
    rng = np.random.default_rng(0)
    fingerprints = rng.choice(rng.integers(2**64, size=4, dtype=np.uint64), count)
    for _ in range(4):
        fingerprints ^= np.uint64(1) << rng.integers(64, size=count, dtype=np.uint64)
    return fingerprints


@pytest.mark.parametrize("budget", [0, 2, 4, 6])
def test_trie_join_finds_each_pair_within_hamming_distance_once(budget):
    keys = np.unique(make_clustered_fingerprints(600))
    root = np.zeros(1, int)
    batches = simhash.PatriciaForest(keys, np.array([0, len(keys)])).join(
        root, root, budget
    )
    pairs = sorted(
        sorted(pair)
        for left, right in batches
        for pair in zip(left.tolist(), right.tolist())
    )
    assert (
        pairs
        == np.argwhere(
            np.triu(np.bitwise_count(keys[:, None] ^ keys) <= budget, 1)
        ).tolist()
    )


def test_near_duplicate_components_match_brute_force(spark):
    long_text = generate_text(0, 5000)
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c d e",
        "A  b\nc D e",
        long_text,
        f"{long_text} more",
        long_text[9:],
        generate_text(1, 50),
        generate_text(1, 50),
    ]
    fingerprints = np.array([fingerprint(text or "") for text in texts], np.uint64)
    rows = collect_sorted(
        simhash.near_duplicates(
            make_documents(
                spark, [*texts, texts[-1]], [*range(len(texts)), len(texts) - 1]
            )
        )
    )
    assert rows.pop() == rows[-1]
    assert [row.fingerprint for row in rows] == fingerprints.view(np.int64).tolist()
    assert (
        [row.component_id for row in rows]
        == find_connected_components(fingerprints)
        == [0, 0, 0, 3, 4, 5, 5, 7, 7, 7, 10, 10]
    )


def test_oversized_nodes_are_split_without_losing_edges(spark):
    fingerprints = make_clustered_fingerprints(500)
    df = spark.createDataFrame(
        pa.table(
            {
                "doc_id": np.arange(len(fingerprints)),
                "fingerprint": fingerprints.view(np.int64),
            }
        )
    )
    rows = collect_sorted(simhash.assign_component_ids(df, node_size=40))
    assert [row.component_id for row in rows] == find_connected_components(fingerprints)


def test_long_path_forms_single_component(spark):
    nodes = np.random.default_rng(0).permutation(40) - 20
    edges = spark.createDataFrame(pa.table({"one": nodes[1:], "other": nodes[:-1]}))
    assert sorted(map(tuple, connected_components(edges).collect())) == [
        (node, -20) for node in range(-19, 20)
    ]


def test_empty_table(spark):
    assert simhash.near_duplicates(make_documents(spark, [])).collect() == []
