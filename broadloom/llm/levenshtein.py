"""Batch fuzzy matching against a lexicon, using a Levenshtein automaton intersected with the lexicon's trie."""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from broadloom.llm.text import lengths_to_offsets, get_utf8_buffers

# Leetspeak substitutions used to evade filters. They do not count toward the edit distance.
LEET_SUBSTITUTIONS = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "$": "s",
    "@": "a",
    "!": "i",
}
# The DFA state cache is cleared once it holds more than this many NFA states in total.
MAX_NFA_STATES = 2_000_000

DEAD, START = 0, 1
# (trie node, edits used to reach it, letter required next to complete a transposition or 0 if none).
NfaState = tuple[int, int, int]


class LexiconAutomaton:
    """Matches words within each term's edit limit: insertions, deletions, substitutions and adjacent transpositions.

    Each DFA state is the set of trie nodes reachable from the input prefix, with their edit counts (Schulz and Mihov,
    2002). States are built lazily and cached, after which each letter costs one transition table lookup.
    """

    def __init__(self, allowed_edits: Mapping[str, int]):
        self._allowed = list(allowed_edits.values())
        terms = [
            term.translate(str.maketrans(LEET_SUBSTITUTIONS)) for term in allowed_edits
        ]
        alphabet = {
            letter: letter_id
            for letter_id, letter in enumerate(sorted(set("".join(terms))), 1)
        }
        self._letter_count = len(alphabet) + 1
        self._letter_of = np.zeros(
            max(map(ord, [*alphabet, *LEET_SUBSTITUTIONS])) + 2, np.int32
        )
        for character in (*alphabet, *LEET_SUBSTITUTIONS):
            self._letter_of[ord(character)] = alphabet.get(
                LEET_SUBSTITUTIONS.get(character, character), 0
            )

        self._children, self._budget, self._term_at = (
            [{}],
            [max(self._allowed, default=0)],
            {},
        )
        for term_index, term in enumerate(terms):
            node = 0
            for letter in map(alphabet.get, term):
                node = self._children[node].setdefault(letter, len(self._children))
                if node == len(self._children):
                    self._children.append({})
                    self._budget.append(0)
                self._budget[node] = max(self._budget[node], self._allowed[term_index])
            self._term_at.setdefault(node, term_index)
        self._forget()

    def _forget(self) -> None:
        self._states, self._numbers, self._best, self._threads = [], {}, [], 0
        self._next = np.full((1024, self._letter_count), -1, np.int32)
        self._state_of([])
        self._state_of([(0, 0, 0)])

    def _state_of(self, nfa_states: list[NfaState]) -> int:
        """Return the DFA state id for the epsilon closure of ``nfa_states``, where epsilon moves skip term letters."""
        min_edits = {}
        while nfa_states:
            node, edits, pending_letter = nfa_states.pop()
            if edits <= self._budget[node] and edits < min_edits.get(
                (node, pending_letter), edits + 1
            ):
                min_edits[node, pending_letter] = edits
                if not pending_letter and edits < self._budget[node]:
                    nfa_states += [
                        (child, edits + 1, 0) for child in self._children[node].values()
                    ]
        state = frozenset(
            (node, edits, pending_letter)
            for (node, pending_letter), edits in min_edits.items()
        )
        if state not in self._numbers:
            candidates = [
                (edits, self._term_at[node])
                for node, edits, pending_letter in state
                if not pending_letter and node in self._term_at
            ]
            self._best.append(
                min(
                    (
                        candidate
                        for candidate in candidates
                        if candidate[0] <= self._allowed[candidate[1]]
                    ),
                    default=(-1, -1),
                )
            )
            self._numbers[state] = len(self._states)
            self._states.append(state)
            self._threads += len(state)
            if len(self._states) > len(self._next):
                self._next = np.vstack([self._next, np.full_like(self._next, -1)])
        return self._numbers[state]

    def _step(self, state: int, letter: int) -> int:
        nfa_states = []
        for node, edits, pending_letter in self._states[state]:
            children = self._children[node]
            if pending_letter:
                nfa_states += [(node, edits, 0)] * (pending_letter == letter)
                continue
            if letter in children:
                nfa_states.append((children[letter], edits, 0))
            if edits < self._budget[node]:
                nfa_states.append((node, edits + 1, 0))
                for expected_letter, child in children.items():
                    nfa_states.append((child, edits + 1, 0))
                    if letter in self._children[child]:
                        nfa_states.append(
                            (self._children[child][letter], edits + 1, expected_letter)
                        )
        return self._state_of(nfa_states)

    def _run(self, words: pa.Array) -> np.ndarray:
        if self._threads > MAX_NFA_STATES:
            self._forget()
        code_points = np.frombuffer(
            get_utf8_buffers(words)[0].tobytes().decode().encode("utf-32-le"), np.uint32
        )
        letters = self._letter_of.take(code_points, mode="clip")
        offsets = lengths_to_offsets(pc.utf8_length(words).to_numpy())
        states = np.full(len(words), START)
        active = np.arange(len(words))
        depth = 0
        while len(
            active := active[
                (states[active] != DEAD)
                & (offsets[active] + depth < offsets[active + 1])
            ]
        ):
            transitions = (
                states[active] * self._letter_count + letters[offsets[active] + depth]
            )
            for transition in np.unique(
                transitions[self._next.take(transitions) < 0]
            ).tolist():
                next_state = self._step(*divmod(transition, self._letter_count))
                self._next.flat[transition] = next_state
            states[active], depth = self._next.take(transitions), depth + 1
        unique_states, inverse = np.unique(states, return_inverse=True)
        return np.array([self._best[state] for state in unique_states.tolist()])[
            inverse
        ]

    def match(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's edit distance to its closest term and that term's index.

        Ties resolve to the first term. Both values are -1 if no term matches.
        """
        matches = [
            self._run(words.slice(start, 1 << 14))
            for start in range(0, len(words), 1 << 14)
        ]
        edits, term_indices = np.concatenate([np.empty((0, 2), int), *matches]).T
        return edits, term_indices
