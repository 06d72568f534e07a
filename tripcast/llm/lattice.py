"""Vectorised forward-backward algorithm over all subword segmentations of a batch of words."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd


class Lattice(NamedTuple):
    """Segmentation lattice with a node per byte boundary of a word and an edge per piece match."""

    first_node: np.ndarray
    last_node: np.ndarray
    word: np.ndarray
    piece: np.ndarray
    source: np.ndarray
    target: np.ndarray

    def _path_sums(self, log_probs: np.ndarray, backward: bool = False) -> np.ndarray:
        """Return each node's forward (from word start) or backward (to word end) log probability."""
        if backward:
            src = self.target
            dst = self.source
            depth = self.last_node[self.word] - self.source
        else:
            src = self.source
            dst = self.target
            depth = self.target - self.first_node[self.word]
        n_nodes = self.last_node[-1] + 1
        order = np.argsort(depth * n_nodes + dst, kind="stable")
        src = src[order]
        dst = dst[order]
        piece_ids = self.piece[order]
        node_starts = np.flatnonzero(np.diff(dst, prepend=-1, append=-1))
        depth_offsets = np.flatnonzero(
            np.diff(depth[order[node_starts[:-1]]], prepend=0, append=0)
        )
        log_sums = np.zeros((n_nodes, *log_probs.shape[1:]))
        # Each iteration computes all nodes at the same depth, across all words.
        for start, end in zip(depth_offsets[:-1], depth_offsets[1:]):
            offsets = node_starts[start:end]
            edges = slice(node_starts[start], node_starts[end])
            path_log_probs = log_sums[src[edges]] + log_probs[piece_ids[edges]]
            log_sums[dst[offsets]] = np.logaddexp.reduceat(
                path_log_probs, offsets - offsets[0]
            )
        return log_sums

    def log_likelihoods(self, log_probs: np.ndarray) -> np.ndarray:
        """Return each word's log likelihood per column of ``log_probs`` (forward algorithm)."""
        return self._path_sums(log_probs)[self.last_node]

    def expected_uses(
        self, log_probs: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return the expected count of each piece, weighting segmentations by their probability."""
        forward = self._path_sums(log_probs)
        backward = self._path_sums(log_probs, backward=True)
        log_joint = forward[self.source] + log_probs[self.piece] + backward[self.target]
        counts = (
            np.exp(log_joint - forward[self.last_node][self.word])
            * word_counts[self.word]
        )
        return np.bincount(self.piece, counts, minlength=len(log_probs))


class PieceTrie:
    """Trie of unique pieces, which must include all single bytes so any word can be segmented."""

    def __init__(self, pieces: Sequence[bytes]):
        states = {b"": 0}
        for piece in pieces:
            for length in range(1, len(piece) + 1):
                states.setdefault(piece[:length], len(states))
        # Transition table: the position of the key (parent state, input byte) is the next state.
        self._moves = pd.Index(
            [states[s[:-1]] << 8 | s[-1] if s else -1 for s in states]
        )
        self._piece = np.full(len(states), -1)
        self._piece[[states[piece] for piece in pieces]] = np.arange(len(pieces))

    def lattice(self, data: np.ndarray, offsets: np.ndarray) -> Lattice:
        """Build the lattice for the non-empty words delimited by ``offsets``.

        The trie is traversed from all byte positions at once.
        """
        word_ids = np.arange(len(offsets) - 1)
        byte_to_word = np.repeat(word_ids, np.diff(offsets))
        word_ends = offsets[1:][byte_to_word]
        start = np.arange(len(data))
        state = np.zeros(len(data), np.int64)
        length = 0
        edges = []
        while len(start):
            state = self._moves.get_indexer(state << 8 | data[start + length])
            start = start[state >= 0]
            state = state[state >= 0]
            length = length + 1
            piece = self._piece[state]
            edges.append(np.stack([piece, start, start + length])[:, piece >= 0])
            has_next_byte = start + length < word_ends[start]
            start = start[has_next_byte]
            state = state[has_next_byte]
        piece, start, end = np.hstack(edges)
        word = byte_to_word[start]
        boundary_nodes = offsets[:-1] + word_ids, offsets[1:] + word_ids
        return Lattice(*boundary_nodes, word, piece, start + word, end + word)
