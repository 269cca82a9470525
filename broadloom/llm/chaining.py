"""Chain and align exact matches between two texts within a single task. All positions are word offsets."""

from bisect import bisect_right
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import pairwise

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# A run of matching words: (target start, source start, length).
Match = tuple[int, int, int]

# Penalty for each word a chain skips in either text. A matched word scores 1.
GAP_COST = 0.1
# Alignment extends this far past both ends of a chain. Chains are split at gaps of more than twice this length.
MARGIN_WORDS = 64
# Maximum number of consecutive unmatched words within a passage.
MAX_UNMATCHED = 16
# Masks selecting the first 0 to MARGIN_WORDS words of a margin.
PREFIX_MASKS = np.tri(MARGIN_WORDS + 1, MARGIN_WORDS, -1, bool)


class MaxFenwickTree:
    """A Fenwick tree for inclusive prefix-maximum queries. Indices are 1-based."""

    def __init__(self, size: int, min_value: tuple):
        self._tree = [min_value] * (size + 1)

    def offer(self, index: int, value: tuple) -> None:
        while index < len(self._tree):
            self._tree[index] = max(self._tree[index], value)
            index += index & -index

    def up_to(self, index: int) -> tuple:
        best = self._tree[0]
        while index:
            best = max(best, self._tree[index])
            index -= index & -index
        return best


def score_chains(matches: list[Match]) -> tuple[list[float], list[int]]:
    """Return the score of the best chain ending at each match, and the match's predecessor in it (-1 if none).

    The gap cost decomposes into one term per endpoint, so a sweep over the target can index completed matches by
    their source end in a Fenwick tree and run in ``O(n log n)`` (Abouelhoda and Ohlebusch, 2005).
    """
    source_ends = sorted({y + n for _, y, n in matches})
    tree = MaxFenwickTree(len(source_ends), (-np.inf, -1))
    scores = [0.0] * len(matches)
    predecessors = [-1] * len(matches)
    events = [
        (pos, is_start, i)
        for i, (x, _, n) in enumerate(matches)
        for pos, is_start in ((x, True), (x + n, False))
    ]
    for _, is_start, i in sorted(events):
        x, y, n = matches[i]
        if is_start:
            prefix_max, predecessor = tree.up_to(bisect_right(source_ends, y))
            gain = prefix_max - GAP_COST * (x + y)
            scores[i], predecessors[i] = (
                (n + gain, predecessor) if gain > 0 else (n, -1)
            )
        else:
            tree.offer(
                bisect_right(source_ends, y + n),
                (scores[i] + GAP_COST * (x + y + 2 * n), i),
            )
    return scores, predecessors


def split_into_chains(matches: list[Match]) -> Iterator[list[Match]]:
    """Split the matches into collinear chains (ascending in both texts), starting with the highest-scoring one."""
    scores, predecessors = score_chains(matches)
    visited = {-1}
    for i in sorted(range(len(matches)), key=lambda i: -scores[i]):
        chain = []
        while i not in visited:
            x, y, n = matches[i]
            if chain and max(chain[-1][0] - x, chain[-1][1] - y) - n > 2 * MARGIN_WORDS:
                break
            chain.append(matches[i])
            visited.add(i)
            i = predecessors[i]
        if chain:
            yield chain[::-1]


def find_matching_blocks(target: np.ndarray, source: np.ndarray) -> list[Match]:
    """Find the earliest longest common run, then repeat on either side of it, as ``difflib`` does.

    The word equality matrix is packed into one integer, so a bit shift advances all diagonals at once. A text that
    repeats a single word, and so produces a dense matrix, costs no more than any other.
    """
    matrix = np.zeros((len(target), len(source) // 8 * 8 + 8), bool)
    matrix[:, : len(source)] = target[:, None] == source
    width = matrix.shape[1]
    bitset = int.from_bytes(np.packbits(matrix, bitorder="little").tobytes(), "little")
    first_column = int.from_bytes(
        (1).to_bytes(width // 8, "little") * len(target), "little"
    )
    blocks, regions = [], [bitset]
    for region in filter(None, regions):
        starts, length = region, 1
        while longer_starts := starts & starts >> length * (width + 1):
            starts, length = longer_starts, 2 * length
        step = length
        while step := step // 2:
            if longer_starts := starts & starts >> step * (width + 1):
                starts, length = longer_starts, length + step
        x, y = divmod((starts & -starts).bit_length() - 1, width)
        blocks.append((x, y, length))
        left = (first_column << y) - first_column
        right = (first_column << width) - (first_column << y + length)
        regions += [
            region & left & (1 << x * width) - 1,
            region & right << (x + length) * width,
        ]
    return sorted(blocks)


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    return ((left[: len(right)] == right[: len(left)]).tobytes() + b"\0").index(0)


@lru_cache(maxsize=1 << 12)
def _find_gap_matches(
    target: bytes, source: bytes, follows_match: bool, precedes_match: bool
) -> tuple[list[Match], int]:
    """Return a gap's matches and how far the next match extends back. Cached, as gaps recur in repetitive texts."""
    tgt = np.frombuffer(target, np.uint32)
    src = np.frombuffer(source, np.uint32)
    prefix_len = _common_prefix_length(tgt, src) if follows_match else 0
    suffix_len = (
        _common_prefix_length(tgt[prefix_len:][::-1], src[prefix_len:][::-1])
        if precedes_match
        else 0
    )
    tgt = tgt[prefix_len : len(tgt) - suffix_len]
    src = src[prefix_len : len(src) - suffix_len]
    inner_matches = find_matching_blocks(tgt, src) if len(tgt) and len(src) else []
    return [
        (0, 0, prefix_len),
        *((prefix_len + x, prefix_len + y, n) for x, y, n in inner_matches),
    ], suffix_len


def align_chain(
    target: np.ndarray, source: np.ndarray, chain: list[Match]
) -> list[Match]:
    """Return the chain's matches plus those found by aligning the 32-bit word hashes in its gaps and margins."""
    (first_x, first_y, _), (last_x, last_y, length) = chain[0], chain[-1]
    start = (max(first_x - MARGIN_WORDS, 0), max(first_y - MARGIN_WORDS, 0), 0)
    end = (last_x + length + MARGIN_WORDS, last_y + length + MARGIN_WORDS, 0)
    runs = []
    for (x, y, n), next_match in pairwise([start, *chain, end]):
        x, y = x + n, y + n
        target_gap = target[x : next_match[0]].tobytes()
        source_gap = source[y : next_match[1]].tobytes()
        gap_matches, suffix_len = _find_gap_matches(
            target_gap, source_gap, n > 0, next_match[2] > 0
        )
        runs += [(x + dx, y + dy, size) for dx, dy, size in gap_matches]
        runs.append(
            (
                next_match[0] - suffix_len,
                next_match[1] - suffix_len,
                next_match[2] + suffix_len,
            )
        )
    return [run for run in runs if run[2]]


def _iter_margins(
    texts: Sequence[bytes], starts: np.ndarray, ends: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the margins before ``starts`` (reversed), then those after ``ends``, each with a validity mask."""
    lengths = np.fromiter(map(len, texts), int, len(texts)) // 4
    padding = bytes(4 * MARGIN_WORDS)
    windows = sliding_window_view(
        np.frombuffer(b"".join([padding, *texts, padding]), np.uint32), MARGIN_WORDS
    )
    offsets = np.cumsum(lengths) - lengths
    yield windows[:, ::-1][offsets + starts], PREFIX_MASKS.take(
        starts, axis=0, mode="clip"
    )
    yield windows[offsets + ends + MARGIN_WORDS], PREFIX_MASKS.take(
        lengths - ends, axis=0, mode="clip"
    )


def extend_matches(
    targets: Sequence[bytes], sources: Sequence[bytes], matches: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Extend one match per text pair over adjacent equal words. Return its start, end and whether it is isolated.

    A match is isolated if the rest of its margins have no word in common, so ``align_chain`` would add nothing.
    """
    x, y, n = matches.T
    extensions = []
    is_isolated = np.ones(len(matches), bool)
    for (tgt, tgt_mask), (src, src_mask) in zip(
        _iter_margins(targets, x, x + n), _iter_margins(sources, y, y + n)
    ):
        equal = (tgt == src) & tgt_mask & src_mask
        extensions.append(
            np.where(equal.all(axis=1), MARGIN_WORDS, equal.argmin(axis=1))
        )
        remaining = ~PREFIX_MASKS[extensions[-1]]
        # Tag each word's origin in the lowest bit, so a shared word sorts into neighbours differing only in that bit.
        tagged = np.hstack(
            [
                (tgt << 1) * (remaining & tgt_mask),
                (src << 1 | 1) * (remaining & src_mask),
            ]
        )
        tagged.sort(axis=1)
        is_isolated &= (tagged[:, 1:] ^ tagged[:, :-1] != 1).all(axis=1)
    return x - extensions[0], x + n + extensions[1], is_isolated


def _count_gap_edits(run: Match, next_run: Match) -> int:
    return max(next_run[0] - run[0], next_run[1] - run[1]) - run[2]


def find_similar_spans(
    runs: list[Match], similarity: float
) -> Iterator[tuple[int, int]]:
    """Yield the target spans of the best local alignments with a match ratio of at least ``similarity``."""
    first = 0
    while first < len(runs):
        best_score = score = runs[first][2] * (1 - similarity)
        last = first
        for i in range(first + 1, len(runs)):
            edits = _count_gap_edits(runs[i - 1], runs[i])
            if edits > MAX_UNMATCHED or score < best_score - MAX_UNMATCHED:
                break
            score += runs[i][2] * (1 - similarity) - edits * similarity
            if score < runs[i][2] * (1 - similarity) - 1e-9:
                break
            if score >= best_score - 1e-9:
                best_score, last = score, i
        yield runs[first][0], runs[last][0] + runs[last][2]
        first = last + 1


def find_similar_passages(
    runs: list[Match], similarity: float, min_words: int
) -> Iterator[tuple[int, int]]:
    """Yield similar spans of at least ``min_words`` words.

    Spans from ``find_similar_spans`` come first, followed by spans between them that reach the minimum length only
    by including lower-scoring regions.
    """
    spans = [
        (start, end)
        for start, end in find_similar_spans(runs, similarity)
        if end - start >= min_words
    ]
    yield from spans
    runs, first = [
        run for run in runs if not any(start <= run[0] < end for start, end in spans)
    ], 0
    while first < len(runs):
        score = runs[first][2] * (1 - similarity)
        last = first
        for i in range(first + 1, len(runs)):
            edits = _count_gap_edits(runs[i - 1], runs[i])
            if edits > MAX_UNMATCHED or score < -MAX_UNMATCHED:
                break
            score += runs[i][2] * (1 - similarity) - edits * similarity
            if score >= -1e-9:
                last = i
        start, end = runs[first][0], runs[last][0] + runs[last][2]
        if end - start >= min_words:
            yield start, end
            first = last
        first += 1
