"""Build lattices of all segmentations of words into vocabulary pieces, using an Aho-Corasick automaton.

Words are processed in lockstep, so that each step is a single vectorized operation.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from starcast.llm.arrays import iter_block_slices, to_list_array, run_offsets

NO_PIECE = -1

# Precedes each word. This byte never occurs in valid UTF-8, so no piece can span it.
_SEPARATOR = b"\xff"

_LATTICE_BYTES = 256 << 10
_LANE_BYTES = 128


@dataclass(frozen=True)
class PieceTrie:
    """A trie over the UTF-8 bytes of pieces, ordered by depth. ``ends[i]`` is the terminal node of piece ``i``."""

    parents: np.ndarray
    last_bytes: np.ndarray
    depths: np.ndarray
    ends: np.ndarray
    n_characters: np.ndarray

    @classmethod
    def of(cls, pieces: Sequence[str]) -> Self:
        """Build a trie from distinct, non-empty pieces."""
        encoded = [piece.encode() for piece in pieces]
        unique_prefixes = {
            piece[:end] for piece in encoded for end in range(len(piece) + 1)
        }
        prefixes = sorted(unique_prefixes, key=lambda prefix: (len(prefix), prefix))
        node_ids = {prefix: node for node, prefix in enumerate(prefixes)}
        return cls(
            np.array([node_ids[prefix[:-1]] for prefix in prefixes], np.int32),
            np.array([prefix[-1] if prefix else 0 for prefix in prefixes], np.uint8),
            np.array([len(prefix) for prefix in prefixes], np.int16),
            np.array([node_ids[piece] for piece in encoded], np.int32),
            np.array([len(piece) for piece in pieces], np.int16),
        )


class PieceAutomaton:
    """An Aho-Corasick automaton with its failure links compiled into a transition table.

    An extra piece with the last id represents any out-of-vocabulary character. ``output_links`` maps each piece
    to the next shorter piece that ends at the same position.
    """

    def __init__(self, trie: PieceTrie):
        n_states = len(trie.parents)
        self.other = len(trie.ends)
        self.lengths = np.append(trie.n_characters, 1)
        self._memory = int(trie.depths[-1])
        self._moves = np.zeros((n_states, 256), np.min_scalar_type(n_states))
        self._longest = np.full(n_states, self.other)
        self._longest[trie.ends] = np.arange(self.other)
        failure_links = np.zeros(n_states, np.int64)
        for start, end in pairwise(run_offsets(trie.depths)[1:]):
            states = np.arange(start, end)
            parents = trie.parents[start:end]
            last_bytes = trie.last_bytes[start:end]
            failure_links[states] = self._moves[failure_links[parents], last_bytes]
            self._moves[parents, last_bytes] = states
            self._moves[states] = self._moves[failure_links[states]]
            non_terminal = states[self._longest[states] == self.other]
            self._longest[non_terminal] = self._longest[failure_links[non_terminal]]
        suffix_pieces = np.append(self._longest[failure_links[trie.ends]], NO_PIECE)
        self.output_links = np.where(self.lengths > 1, suffix_pieces, NO_PIECE)

    def lattices(self, words: pa.Array) -> Iterator[tuple[slice, "Lattice"]]:
        """Split the words into blocks of bounded size and yield each block's slice and lattice."""
        for word_slice in iter_block_slices(words, _LATTICE_BYTES):
            encoded = words[word_slice].cast(pa.binary())
            joined = pc.binary_join(
                to_list_array([0, len(encoded)], encoded), _SEPARATOR
            )[0].as_py()
            text = np.frombuffer(_SEPARATOR + joined, np.uint8)
            is_char_end = np.append(text[1:] & 0xC0 != 0x80, True)
            offsets = np.flatnonzero(
                np.append(text[is_char_end] == _SEPARATOR[0], True)
            )
            yield word_slice, Lattice(
                self, offsets, self._longest[self._states(text)[is_char_end]]
            )

    def _states(self, text: np.ndarray) -> np.ndarray:
        """Return the automaton state after each byte.

        A state depends on no more bytes than the longest piece has, so parallel lanes that overlap by that many
        bytes give the same result as a sequential scan.
        """
        padded = np.pad(
            text,
            (self._memory, -len(text) % _LANE_BYTES),
            constant_values=_SEPARATOR[0],
        )
        lanes = sliding_window_view(padded, self._memory + _LANE_BYTES)[::_LANE_BYTES]
        states = np.zeros((lanes.shape[1] + 1, len(lanes)), self._moves.dtype)
        for step, column in enumerate(lanes.T):
            states[step + 1] = self._moves[states[step], column]
        return states[self._memory + 1 :].T.ravel()[: len(text)]


@dataclass(frozen=True)
class Lattice:
    """The segmentation lattice for a block of words.

    Word ``i`` has a start node at ``offsets[i]`` and one node after each character. ``longest`` holds the longest
    piece that ends at each node.
    """

    automaton: PieceAutomaton
    offsets: np.ndarray
    longest: np.ndarray

    @property
    def origins(self) -> np.ndarray:
        """The first node of each word."""
        return self.offsets[:-1]

    @property
    def finals(self) -> np.ndarray:
        """The last node of each word."""
        return self.offsets[1:] - 1

    def edges(
        self, words: np.ndarray | slice = slice(None)
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the selected words' edges left to right as (starts, ends, pieces), at most one per word at a time."""
        nodes = self.origins[words]
        finals = self.finals[words]
        while (is_active := nodes < finals).any():
            nodes = nodes[is_active] + 1
            finals = finals[is_active]
            ends, pieces = nodes, self.longest[nodes]
            while len(ends):
                yield ends - self.automaton.lengths[pieces], ends, pieces
                pieces = self.automaton.output_links[pieces]
                linked = np.flatnonzero(pieces != NO_PIECE)
                ends, pieces = ends[linked], pieces[linked]
