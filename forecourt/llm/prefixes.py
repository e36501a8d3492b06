"""A pre-token trie and an automaton that matches the vocabulary pieces ending at each node.

Both tokenizers use dynamic programming over prefixes. The trie lets them compute each shared prefix
once and vectorize the computation across all nodes at the same depth.
"""

from collections.abc import Callable, Iterator, Mapping

import numpy as np

from forecourt.llm.arrays import GOLDEN_GAMMA
from forecourt.llm.texts import code_points

NO_PIECE = -1

# Bytes of input text per trie. A larger value shares more prefixes but uses more memory.
TRIE_TEXT_BYTES = 1 << 20

_MEMO_BITS = 19


class PairMemo:
    """Applies a function of two integers element-wise, memoizing results in a fixed-size cache."""

    def __init__(self, function: Callable[[int, int], int]):
        self._function = function
        self._keys = None
        self._results = None

    def __call__(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        if self._keys is None:
            self._keys = np.full(1 << _MEMO_BITS, -1)
            self._results = np.zeros(1 << _MEMO_BITS, np.int32)
        keys = first.astype(np.int64) << 32 | second
        slots = self._slots(keys)
        results = self._results[slots]
        misses = np.flatnonzero(self._keys[slots] != keys)
        new_keys, inverse = np.unique(keys[misses], return_inverse=True)
        values = np.array(
            [self._function(*divmod(key, 1 << 32)) for key in new_keys.tolist()],
            np.int32,
        )
        results[misses] = values[inverse]
        slots, first_indices = np.unique(self._slots(new_keys), return_index=True)
        self._keys[slots], self._results[slots] = (
            new_keys[first_indices],
            values[first_indices],
        )
        return results

    @staticmethod
    def _slots(keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) * GOLDEN_GAMMA >> (64 - _MEMO_BITS)).view(np.int64)


class PieceAutomaton:
    """An Aho-Corasick automaton with lazily computed transitions.

    A state is the longest suffix of the input so far that is a prefix of some piece; state 0 is the
    empty string. To list the matches at a state, start at `longest[state]` and follow `shorter`.
    """

    def __init__(self, ids: Mapping[str, int]):
        self._prefixes = sorted(
            {piece[:end] for piece in ids for end in range(len(piece) + 1)}
        )
        self._states = {prefix: state for state, prefix in enumerate(self._prefixes)}

        def find_longest_suffix(text: str) -> int:
            return next(
                (ids[text[n:]] for n in range(len(text)) if text[n:] in ids), NO_PIECE
            )

        self.longest = np.array(
            [find_longest_suffix(prefix) for prefix in self._prefixes]
        )
        self.shorter, self.lengths = np.zeros((2, max(ids.values()) + 1), np.int64)
        for piece, token in ids.items():
            self.shorter[token], self.lengths[token] = find_longest_suffix(
                piece[1:]
            ), len(piece)
        self.steps = PairMemo(self._step)

    def matches(self, text: str) -> Iterator[list[tuple[int, int]]]:
        """For each character of `text`, yield the (id, length) of all pieces ending there."""
        state, transitions = 0, {}
        for code_point in map(ord, text):
            if (state, code_point) not in transitions:
                next_state = self._step(state, code_point)
                pieces = []
                token = self.longest[next_state]
                while token != NO_PIECE:
                    pieces.append((int(token), int(self.lengths[token])))
                    token = self.shorter[token]
                transitions[state, code_point] = next_state, pieces
            state, pieces = transitions[state, code_point]
            yield pieces

    def _step(self, state: int, code_point: int) -> int:
        suffix = self._prefixes[state] + chr(code_point)
        while suffix not in self._states:
            suffix = suffix[1:]
        return self._states[suffix]


class PrefixTrie:
    """A trie of `words`. The root is node 0, and `terminals` holds each word's final node."""

    def __init__(self, words: list[str]):
        chars, offsets = code_points(words)
        # Insert a sentinel before each word to represent the root.
        self._points = np.insert(chars, offsets[:-1], 0)
        self._node_at = np.zeros(len(self._points), np.int32)
        positions = offsets[:-1] + np.arange(len(words))
        ends = terminal_positions = positions + np.diff(offsets)

        self.size = 1
        self._levels = []
        node_positions = [np.zeros(1, np.int64)]
        while (active := positions < ends).any():
            positions = positions[active] + 1
            ends = ends[active]
            edges = (
                self._node_at[positions - 1].astype(np.int64) << 32
                | self._points[positions]
            )
            unique_edges, children = np.unique(edges, return_inverse=True)
            self._node_at[positions] = self.size + children
            node_positions.append(np.empty_like(unique_edges))
            node_positions[-1][children] = positions
            self._levels.append(self.size + np.arange(len(unique_edges)))
            self.size += len(unique_edges)
        self._example_places = np.concatenate(node_positions)
        self.terminals = self._node_at[terminal_positions]

    def ancestors(self, nodes: np.ndarray, distances: np.ndarray | int) -> np.ndarray:
        """Return the ancestor `distances` levels above each node."""
        return self._node_at[self._example_places[nodes] - distances]

    def levels(
        self, automaton: PieceAutomaton
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each level's nodes, breadth-first, with the longest piece ending at each node."""
        states = np.zeros(self.size, np.int32)
        for nodes in self._levels:
            chars = self._points[self._example_places[nodes]]
            states[nodes] = automaton.steps(states[self.ancestors(nodes, 1)], chars)
            yield nodes, automaton.longest[states[nodes]]
