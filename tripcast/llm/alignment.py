"""Winnowed fingerprints (Schleimer et al., 2003) and banded local alignment."""

from collections.abc import Sequence

import numpy as np

GRAM_BYTES = 8
WINDOW = 8

_MATCH, _MISMATCH, _GAP = 2, -1, -1

# Fibonacci hashing: multiply by this odd constant (2**64 / golden ratio) and keep the high bits.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def winnow(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and hashes of the n-grams with the minimum hash in each sliding window.

    Inputs that share ``GRAM_BYTES + WINDOW - 1`` consecutive bytes share at least one fingerprint.
    """
    num_grams = len(data) - GRAM_BYTES + 1
    if num_grams < WINDOW:
        return np.zeros(0, np.int64), np.zeros(0, np.uint32)
    grams = np.ndarray(num_grams, "<u8", data, strides=1)
    hashes = (grams * _HASH_MULTIPLIER >> np.uint64(32)).astype(np.uint32)
    shifted_views = [
        hashes[offset : num_grams - WINDOW + 1 + offset] for offset in range(WINDOW)
    ]
    window_mins = shifted_views[0].copy()
    for view in shifted_views[1:]:
        np.minimum(window_mins, view, out=window_mins)
    selected = np.zeros(num_grams, bool)
    for offset, view in enumerate(shifted_views):
        selected[offset : offset + len(window_mins)] |= view == window_mins
    positions = np.flatnonzero(selected)
    return positions, hashes[positions]


def align(
    template: Sequence, words: Sequence, low: int, high: int
) -> tuple[int, dict[int, int]]:
    """Find the best Smith-Waterman alignment within the diagonal band from ``low`` to ``high``.

    A diagonal is an index in ``words`` minus an index in ``template``. Returns the score and a
    mapping from each matched template index to the corresponding index in ``words``.
    """
    empty_cell = (0, None)
    best, prev_row = empty_cell, {}
    for row, template_word in enumerate(template):
        # Each cell stores its score and a linked list of its path's matches, last match first.
        curr_row = {}
        for column in range(max(row + low, 0), min(row + high + 1, len(words))):
            score, path = prev_row.get(column - 1, empty_cell)
            if words[column] == template_word:
                score, path = score + _MATCH, (row, column, path)
            else:
                score += _MISMATCH
            gap_cells = prev_row.get(column, empty_cell), curr_row.get(
                column - 1, empty_cell
            )
            for other_score, other_path in gap_cells:
                if other_score + _GAP > score:
                    score, path = other_score + _GAP, other_path
            if score > 0:
                curr_row[column] = score, path
                if score > best[0]:
                    best = curr_row[column]
        prev_row = curr_row
    (score, path), matches = best, {}
    while path:
        row, matches[row], path = path
    return score, matches
