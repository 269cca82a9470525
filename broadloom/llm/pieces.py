"""Executor-side SentencePiece vocabulary and the tokenization lattice for one chunk of text.

A piece sequence is the BPE encoding of a text if and only if each adjacent pair is the encoding of its concatenation
(Berglund and van der Merwe, 2023). A lattice transition therefore has weight -1 for such a pair and negative infinity
otherwise, so the best max-plus path matches the model's own encoding.
"""

from collections import defaultdict
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

from broadloom.llm.text import lengths_to_offsets, get_utf8_buffers

SPACE_MARK = "▁"
PROBE_TEXT = "  Tokenizers don't   split ﬁne 12,345 \U0001f9f6 unbelievably\n\t "

# The (start, end) offsets of a piece. Relative to a chunk boundary it reaches or crosses, this is the boundary state.
Piece = tuple[int, int]
BOUNDARY_STATE: Piece = (0, 0)
# A sparse max-plus matrix: the best path weight from a state at one boundary to a state at a later one.
TransferMatrix = dict[tuple[Piece, Piece], int]


class PieceModel:
    """A BPE model with byte fallback and no normalisation except a leading space. Pieces use literal spaces."""

    def __init__(self, model_proto: bytes):
        self._processor = processor = sentencepiece.SentencePieceProcessor(
            model_proto=model_proto
        )
        self.ids, self._byte_ids, token_bytes = {}, {}, []
        for token_id in range(len(processor)):
            piece = processor.id_to_piece(token_id).replace(SPACE_MARK, " ")
            if processor.is_byte(token_id):
                self._byte_ids[int(piece[1:-1], 16)] = token_id
                token_bytes.append(bytes([int(piece[1:-1], 16)]))
            elif processor.is_control(token_id) or processor.is_unknown(token_id):
                token_bytes.append(processor.decode([token_id]).encode())
            else:
                self.ids[piece] = token_id
                token_bytes.append(piece.encode())
        self._spellings = pa.array(token_bytes, pa.large_binary())
        self.longest = max(map(len, self.ids))
        self.can_follow = lru_cache(1 << 16)(self._can_follow)
        if len(self._byte_ids) < 256 or self.ids_of(
            self._merged(f" {PROBE_TEXT}")
        ) != processor.encode(PROBE_TEXT):
            raise ValueError(
                "only BPE models with byte fallback and without text normalisation are supported"
            )

    def _merged(self, text: str) -> list[str]:
        pieces = list(text)
        while merges := [
            (-self._processor.get_score(self.ids[left + right]), index)
            for index, (left, right) in enumerate(pairwise(pieces))
            if left + right in self.ids
        ]:
            _, index = min(merges)
            pieces[index : index + 2] = [pieces[index] + pieces[index + 1]]
        return pieces

    def _can_follow(self, previous: str, piece: str) -> bool:
        return self._merged(previous + piece) == (
            [previous, piece] if previous else [piece]
        )

    def ids_of(self, pieces: list[str]) -> list[int]:
        """Convert pieces to token ids, using byte fallback for out-of-vocabulary characters."""
        id_lists = (
            (
                [self.ids[p]]
                if p in self.ids
                else [self._byte_ids[byte] for byte in p.encode()]
            )
            for p in pieces
        )
        return list(chain.from_iterable(id_lists))

    def encode_words(self, texts: pa.Array) -> pa.ListArray:
        """Encode texts as token ids. Each text must be empty or start with a space.

        No piece spans a word and its trailing spaces, so all paths converge at word boundaries and a word's transfer
        matrix is a scalar. Each distinct word is therefore encoded once, directly by SentencePiece.
        """
        data, text_offsets = get_utf8_buffers(texts)
        is_space = data == 0x20
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = is_space[1:] > is_space[:-1]
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = pa.LargeStringArray.from_buffers(
            len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
        )
        words = words.dictionary_encode()
        unprefixed_words = (
            pc.utf8_slice_codeunits(words.dictionary, 1)
            .to_numpy(zero_copy_only=False)
            .tolist()
        )
        encoded = (
            self._processor.encode(unprefixed_words, num_threads=1)
            if unprefixed_words
            else []
        )
        ids = pa.array(
            [word_ids or [self.ids[" "]] for word_ids in encoded], pa.list_(pa.int32())
        ).take(words.indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(np.searchsorted(word_offsets, text_offsets)), ids.values
        )

    def spell(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes. Null ids decode to empty bytes."""
        token_bytes = self._spellings.take(ids.flatten())
        empty = pa.scalar(b"", pa.large_binary())
        offsets = lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        return pc.binary_join(
            pa.LargeListArray.from_arrays(offsets, token_bytes.fill_null(empty)), empty
        )


@dataclass(frozen=True)
class Chunk:
    """The slice of ``text`` from ``low`` to ``high``. A piece belongs to the chunk it starts in.

    ``text`` includes context as long as the longest piece on each side, truncated at the document boundaries.
    """

    model: PieceModel
    text: str
    low: int
    high: int

    def _pieces_at(self, start: int) -> list[Piece]:
        ends = range(start + 2, min(start + self.model.longest, len(self.text)) + 1)
        return [
            (start, start + 1),
            *((start, end) for end in ends if self.text[start:end] in self.model.ids),
        ]

    def _paths(
        self, entry: Piece, boundary: int
    ) -> dict[Piece, tuple[int, Piece | None]]:
        """Return the best weight and backpointer for each piece reachable from ``entry`` before ``boundary``."""
        best = {entry: (0, None)}
        pieces_by_end = defaultdict(list, {entry[1]: [entry]})
        for start in range(entry[1], boundary):
            incoming = pieces_by_end.pop(start, ())
            for piece in self._pieces_at(start) if incoming else ():
                token = self.text[slice(*piece)]
                edges = [
                    (best[p][0] - 1, p)
                    for p in incoming
                    if self.model.can_follow(self.text[slice(*p)], token)
                ]
                if edges:
                    best[piece] = max(edges)
                    pieces_by_end[piece[1]].append(piece)
        return best

    def _exits(self, entry: Piece, boundary: int) -> dict[Piece, int]:
        paths = self._paths(entry, boundary).items()
        return {
            (start - boundary, end - boundary): weight
            for (start, end), (weight, _) in paths
            if end >= boundary
        }

    def _whole_words(self) -> tuple[int, int] | None:
        """Return the chunk's first and last word boundaries, where all paths converge, or None if it has none."""

        def is_boundary(pos: int) -> bool:
            return pos == 0 or self.text[pos] == " " != self.text[pos - 1]

        first = next(filter(is_boundary, range(self.low, self.high)), None)
        return (
            None
            if first is None
            else (first, next(filter(is_boundary, range(self.high - 1, first - 1, -1))))
        )

    def transfer(self) -> TransferMatrix:
        """Compute the transfer matrix from ``low`` to ``high``, omitting the whole-word weight common to all paths."""
        low, word_bounds = self.low, self._whole_words()
        entries = [
            piece
            for start in range(low)
            for piece in self._pieces_at(start)
            if piece[1] >= low
        ] or [BOUNDARY_STATE]
        tail_exits = (
            self._exits((word_bounds[1], word_bounds[1]), self.high)
            if word_bounds
            else {}
        )
        matrix = {}
        for start, end in entries:
            exits = self._exits(
                (start, end), word_bounds[0] if word_bounds else self.high
            )
            if word_bounds and exits:
                exits = {
                    state: max(exits.values()) + weight
                    for state, weight in tail_exits.items()
                }
            matrix |= {
                ((start - low, end - low), state): weight
                for state, weight in exits.items()
            }
        return matrix

    def _traced(
        self, entry: Piece, boundary: int, last: Piece | None = None
    ) -> list[int]:
        paths, pieces = self._paths(entry, boundary), []
        last = last or max(
            (piece for piece in paths if piece[1] >= boundary),
            key=lambda piece: paths[piece][0],
        )
        while last != entry:
            pieces.append(self.text[slice(*last)])
            last = paths[last][1]
        return self.model.ids_of(pieces[::-1])

    def backtrace(self, initial: Piece, final: Piece) -> list[int]:
        """Return the chunk's token ids along the best path between its ``initial`` and ``final`` boundary states."""
        entry = (self.low + initial[0], self.low + initial[1])
        last = (self.high + final[0], self.high + final[1])
        if not (word_bounds := self._whole_words()):
            return self._traced(entry, self.high, last)
        middle_ids = (
            self.model.encode_words(pa.array([self.text[slice(*word_bounds)]]))
            .flatten()
            .to_numpy()
            .tolist()
        )
        return (
            self._traced(entry, word_bounds[0])
            + middle_ids
            + self._traced((word_bounds[1], word_bounds[1]), self.high, last)
        )


def max_plus_product(left: TransferMatrix, right: TransferMatrix) -> TransferMatrix:
    """Multiply the transfer matrices of two consecutive chunks. The product is associative."""
    right_rows, product = defaultdict(list), {}
    for (middle, last), weight in right.items():
        right_rows[middle].append((last, weight))
    for (first, middle), weight in left.items():
        for last, right_weight in right_rows[middle]:
            product[first, last] = max(
                product.get((first, last), weight + right_weight), weight + right_weight
            )
    return product


def find_boundary_states(matrices: list[TransferMatrix]) -> list[Piece]:
    """Return the best path's state at every chunk boundary, including both ends of the text.

    Tree-reduce adjacent matrices, then recover each product's intermediate state as the recursion unwinds.
    """
    if len(matrices) == 1:
        return list(max(matrices[0], key=matrices[0].get))
    pairs = list(zip(matrices[::2], matrices[1::2]))
    outer_states = find_boundary_states(
        [max_plus_product(*pair) for pair in pairs] + matrices[2 * len(pairs) :]
    )
    states = []
    for (left, right), (first, last) in zip(pairs, pairwise(outer_states)):
        candidates = [
            (w + right[mid, last], mid)
            for (start, mid), w in left.items()
            if start == first and (mid, last) in right
        ]
        states += [first, max(candidates)[1]]
    return states + outer_states[len(pairs) :]
