"""Near-duplicate detection using SimHash (Charikar, 2002) and a self-join on a binary trie of the fingerprints.

The join traverses pairs of trie nodes and prunes a pair once its prefixes exceed the maximum Hamming distance. Two
fingerprints within distance ``d`` are equal in at least one of ``d + 1`` blocks, so there is one trie per block, with
keys rotated to start at that block, which must match exactly. Spark expands the upper levels of the tries until every
node fits in a task; the remaining levels are traversed within tasks.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat_ws,
    expr,
    least,
    lit,
    struct,
)

from broadloom.cluster import stage_as_parquet
from broadloom.llm.components import connected_components, union_edges
from broadloom.llm.identity import per_input_row
from broadloom.llm.text import (
    Words,
    lengths_to_offsets,
    concat_ranges,
    slice_by_text_bytes,
    get_utf8_buffers,
    select_texts,
)
from broadloom.operators.keyed import join_lookup, salted_join

HASH_SEED = 42
# Number of prefix bits added when splitting a node that is too large for one task.
SPLIT_BITS = 4
# Number of node pairs a task processes at once. Chunks are traversed depth first to bound memory usage.
PAIRS_PER_CHUNK = 1 << 16


def _simhash_texts(texts: pa.Array, shingle_words: int) -> np.ndarray:
    words = Words.of(pc.ascii_lower(texts))
    empty, space = pa.array(["", " "], pa.large_string())
    word_bytes, byte_offsets = get_utf8_buffers(
        pc.binary_join_element_wise(words.strings(), empty, space)
    )
    shingle_counts = np.where(
        words.counts > 0, np.maximum(words.counts - shingle_words + 1, 1), 0
    )
    rows = np.repeat(np.arange(len(texts)), shingle_counts)
    start_word = concat_ranges(words.offsets[:-1], shingle_counts)
    end_word = np.minimum(start_word + shingle_words, words.offsets[rows + 1])
    data = word_bytes.tobytes()
    digest = xxhash.xxh64_intdigest
    spans = zip(
        byte_offsets[start_word].tolist(), (byte_offsets[end_word] - 1).tolist()
    )
    hashes = np.array(
        [digest(data[start:end], HASH_SEED) for start, end in spans], np.uint64
    )

    fingerprints = np.zeros(len(texts), np.uint64)
    has_shingles = shingle_counts > 0
    starts = lengths_to_offsets(shingle_counts)[:-1][has_shingles]
    for bit in range(64):
        set_bit_counts = np.add.reduceat((hashes >> bit) & 1, starts)
        fingerprints[has_shingles] |= (
            2 * set_bit_counts > shingle_counts[has_shingles]
        ).astype(np.uint64) << bit
    return fingerprints.view(np.int64)


def compute_fingerprints(documents: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Return ``doc_id`` and a 64-bit SimHash ``fingerprint`` for each document.

    A bit is set if it is set in more than half of the text's shingle hashes. Only ASCII letters are lowercased.
    A text with fewer than ``shingle_words`` words is treated as one shingle; a text with no words has fingerprint 0.
    """

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_by_text_bytes(batches, 1 << 18):
            fingerprints = _simhash_texts(batch["text"], shingle_words)
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "fingerprint": fingerprints}
            )

    return select_texts(documents).mapInArrow(
        fingerprint_batches, "doc_id long, fingerprint long"
    )


class PatriciaForest:
    """Path-compressed binary tries over runs of sorted, distinct keys. Node ``i`` is the root of run ``i``.

    For each node, ``first`` is the index of its first key, ``mask`` selects the common prefix of its keys, and
    ``child`` is the index of the first of its two adjacent children, or -1 for a leaf.
    """

    def __init__(self, keys: np.ndarray, offsets: np.ndarray):
        self.keys = keys
        levels = []
        low = offsets[:-1]
        high = offsets[1:] - 1
        num_nodes = len(offsets) - 1
        while len(low):
            suffix_mask = keys[low] ^ keys[high]
            for shift in (1, 2, 4, 8, 16, 32):
                suffix_mask |= suffix_mask >> shift
            is_internal = low < high
            levels.append(
                (
                    low,
                    ~suffix_mask,
                    np.where(
                        is_internal, num_nodes + 2 * (np.cumsum(is_internal) - 1), -1
                    ),
                )
            )
            low = low[is_internal]
            high = high[is_internal]
            split_bit = (suffix_mask[is_internal] >> 1) + 1
            last_zero, first_one = low, high
            while (first_one - last_zero > 1).any():
                middle = (last_zero + first_one) // 2
                is_one = keys[middle] & split_bit > 0
                last_zero = np.where(is_one, last_zero, middle)
                first_one = np.where(is_one, middle, first_one)
            low = np.column_stack([low, first_one]).ravel()
            high = np.column_stack([last_zero, high]).ravel()
            num_nodes += len(low)
        self.first, self.mask, self.child = map(np.concatenate, zip(*levels))

    def join(
        self, left: np.ndarray, right: np.ndarray, budget: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the indices of all key pairs under the given node pairs with Hamming distance at most ``budget``."""
        prefix = self.keys[self.first]
        stack = [(left, right)]
        while stack:
            left, right = stack.pop()
            left_mask = self.mask[left]
            right_mask = self.mask[right]
            within_distance = (
                np.bitwise_count(
                    (prefix[left] ^ prefix[right]) & left_mask & right_mask
                )
                <= budget
            )
            # Expand the node with the shorter prefix. If that node is a leaf, both nodes are leaves.
            left = left[within_distance]
            right = right[within_distance]
            should_swap = (left_mask > right_mask)[within_distance]
            shallow = np.where(should_swap, right, left)
            deep = np.where(should_swap, left, right)
            child = self.child[shallow]
            is_self_pair = shallow == deep
            is_leaf_pair = (child < 0) & ~is_self_pair
            yield self.first[shallow[is_leaf_pair]], self.first[deep[is_leaf_pair]]

            is_expandable_pair = (child >= 0) & ~is_self_pair
            self_child = child[(child >= 0) & is_self_pair]
            child = child[is_expandable_pair]
            deep = deep[is_expandable_pair]
            left = np.concatenate(
                [child, child + 1, self_child, self_child, self_child + 1]
            )
            right = np.concatenate(
                [deep, deep, self_child, self_child + 1, self_child + 1]
            )
            for start in range(0, len(left), PAIRS_PER_CHUNK):
                stack.append(
                    (
                        left[start : start + PAIRS_PER_CHUNK],
                        right[start : start + PAIRS_PER_CHUNK],
                    )
                )


def _link_nodes(
    budget: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Join pairs of small nodes and emit a spanning forest of the matches rather than every matching pair."""
    for batch in filter(len, batches):
        has_other_keys = batch["other_keys"].is_valid().to_numpy(zero_copy_only=False)
        key_lists = pa.concat_arrays(
            [batch["keys"], batch["other_keys"].drop_null().cast(batch["keys"].type)]
        )
        keys = key_lists.flatten().to_numpy().view(np.uint64)
        lengths = key_lists.value_lengths().to_numpy()
        keys = keys[np.lexsort((keys, np.repeat(np.arange(len(key_lists)), lengths)))]
        left = np.arange(len(batch))
        right = np.where(
            has_other_keys, len(batch) + np.cumsum(has_other_keys) - 1, left
        )

        rotations = batch["turn"].to_numpy().astype(np.uint64)
        rotations = np.repeat(
            np.concatenate([rotations, rotations[has_other_keys]]), lengths
        )
        fingerprints, fingerprint_idx = np.unique(
            (keys >> rotations) | (keys << ((64 - rotations) % 64)), return_inverse=True
        )
        roots = np.arange(len(fingerprints))
        for left_idx, right_idx in PatriciaForest(
            keys, lengths_to_offsets(lengths)
        ).join(left, right, budget):
            union_edges(roots, fingerprint_idx[left_idx], fingerprint_idx[right_idx])
        non_root_idx = np.flatnonzero(roots != np.arange(len(fingerprints)))
        fingerprints = fingerprints.view(np.int64)
        yield pa.record_batch(
            {
                "one": fingerprints[non_root_idx],
                "other": fingerprints[roots[non_root_idx]],
            }
        )


def _prefix_sql(bits: str, depth: str) -> str:
    """Return a SQL expression that clears all but the ``depth`` most significant bits of ``bits``."""
    return f"({bits}) & shiftleft(-1L, 64 - {depth})"


def _assign_nodes(node_keys: DataFrame, depth: Column) -> DataFrame:
    """Assign each key to the trie node identified by its first ``depth`` bits."""
    node_keys = node_keys.withColumn("depth", depth).withColumn(
        "prefix", expr(_prefix_sql("key", "depth"))
    )
    return node_keys.withColumn(
        "node", concat_ws(":", "turn", "depth", F.hex("prefix"))
    )


def _expand_node_pairs(pairs: DataFrame, children: DataFrame, budget: int) -> DataFrame:
    """Replace split nodes with their children and keep pairs whose prefixes differ in at most ``budget`` bits."""
    pairs = pairs.withColumn("same", expr("one.node = other.node"))
    for side in ("one", "other"):
        pairs = pairs.withColumn("parent", col(f"{side}.node")).join(
            children.hint("merge"), "parent", "left"
        )
        pairs = pairs.withColumn(side, coalesce("child", side)).drop("parent", "child")
    prefix_diff_sql = _prefix_sql(
        "one.prefix ^ other.prefix", "least(one.depth, other.depth)"
    )
    return pairs.where(
        f"bit_count({prefix_diff_sql}) <= {budget} AND (NOT same OR one.node <= other.node)"
    ).drop("same")


def link_similar_fingerprints(
    distinct_fingerprints: DataFrame, max_distance: int = 4, node_size: int = 1 << 16
) -> DataFrame:
    """Return edges (``one``, ``other``) that connect all distinct ``fingerprint`` values within ``max_distance`` bits.

    Tasks process nodes of at most ``node_size`` fingerprints. This limit affects the query plan but not the resulting
    connected components.
    """
    if not 0 <= max_distance < 64 or node_size < 1:
        raise ValueError("max_distance must be from 0 to 63, and node_size positive")
    block_bits = 64 // (max_distance + 1)
    node_keys = distinct_fingerprints.selectExpr(
        "fingerprint",
        f"explode(sequence(0, {max_distance * block_bits}, {block_bits})) AS turn",
    )
    node_keys = node_keys.selectExpr(
        "turn",
        "shiftleft(fingerprint, turn) | shiftrightunsigned(fingerprint, -turn) AS key",
    )
    node_keys = _assign_nodes(node_keys, lit(block_bits))
    node_struct = struct("node", "turn", "depth", "prefix")
    nodes = stage_as_parquet(node_keys.groupBy(node_struct.alias("child")).count())
    pairs = nodes.selectExpr("child AS one", "child AS other")
    leaf_key_dfs = []

    while not (
        oversized_nodes := nodes.where(col("count") > node_size).select(
            "child.node", "count"
        )
    ).isEmpty():
        node_keys = stage_as_parquet(
            join_lookup(node_keys, oversized_nodes, "node", "key")
        )
        leaf_key_dfs.append(node_keys.where("count IS NULL").select("node", "key"))
        node_keys = node_keys.where("count IS NOT NULL").selectExpr(
            "turn", "key", "depth", "node AS parent"
        )
        node_keys = _assign_nodes(node_keys, least(col("depth") + SPLIT_BITS, lit(64)))
        nodes = stage_as_parquet(
            node_keys.groupBy("parent", node_struct.alias("child")).count()
        )
        pairs = stage_as_parquet(
            _expand_node_pairs(pairs, nodes.drop("count"), max_distance)
        )

    node_keys = node_keys.select("node", "key")
    for leaf_keys in leaf_key_dfs:
        node_keys = node_keys.union(leaf_keys)
    leaves = stage_as_parquet(
        node_keys.groupBy("node").agg(collect_list("key").alias("keys"))
    ).hint("merge")
    leaf_pairs = pairs.selectExpr("one.turn", "one.node", "other.node AS other").join(
        leaves, "node"
    )
    leaf_pairs = leaf_pairs.join(leaves.toDF("other", "other_keys"), "other")
    leaf_pairs = leaf_pairs.selectExpr(
        "turn", "keys", "if(node = other, NULL, other_keys) AS other_keys"
    )
    return leaf_pairs.mapInArrow(
        partial(_link_nodes, max_distance), "one long, other long"
    )


def assign_component_ids(
    fingerprints: DataFrame, max_distance: int = 4, node_size: int = 1 << 16
) -> DataFrame:
    """Add ``component_id``, the smallest ``doc_id`` in each row's connected component.

    The input should be a materialized DataFrame of ``doc_id`` and ``fingerprint``.
    """
    distinct_fingerprints = stage_as_parquet(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    )
    edges = stage_as_parquet(
        link_similar_fingerprints(
            distinct_fingerprints, max_distance, node_size
        ).distinct()
    )
    for side in ("one", "other"):
        edges = edges.join(
            distinct_fingerprints.toDF(side, f"{side}_id").hint("merge"), side
        ).drop(side)
    components = distinct_fingerprints.join(
        connected_components(edges).hint("merge"), "node", "left"
    )
    components = components.select(
        "fingerprint", coalesce("component", "node").alias("component_id")
    )
    return salted_join(fingerprints, components, "fingerprint", "doc_id").select(
        "doc_id", "fingerprint", "component_id"
    )


@per_input_row
def near_duplicates(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``fingerprint`` and ``component_id`` for each input row.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits, and ``component_id`` is the
    smallest id in the connected component. Fingerprints are deduplicated before the join. Null and empty texts have
    fingerprint 0 and are clustered like any other text. A bit set in exactly half of the shingle hashes is 0.
    Sharing an id does not link documents. A component in which no text has its own id gets a surrogate id greater
    than all input ids.
    """
    return assign_component_ids(
        stage_as_parquet(compute_fingerprints(documents, shingle_words)), max_distance
    )
