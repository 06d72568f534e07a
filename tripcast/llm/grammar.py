"""Re-Pair grammar compression of one shard of token ids (Larsson and Moffat, 1999)."""

from typing import NamedTuple

import numpy as np
import pandas as pd

# A rule costs three symbols of storage, so replacing rarer pairs saves no space.
MIN_PAIR_COUNT = 4

# Odd Fibonacci hashing multiplier (2**64 / golden ratio), which spreads out nearby integers.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Grammar(NamedTuple):
    """Token ids compressed to a ``sequence`` of grammar symbols.

    The lowest symbols are terminals that map to the ids in ``alphabet``. Each nonterminal has a
    rule that expands to its ``left`` and ``right`` symbols, giving ``lengths`` ids in total.
    """

    alphabet: np.ndarray
    left: np.ndarray
    right: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray

    def expand(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Decompress ``ids[start:stop]``, using rule lengths to expand only overlapping symbols."""
        n_terminals = len(self.alphabet)
        lengths = np.concatenate(
            [np.ones(n_terminals, np.int32), self.lengths], dtype=np.int32
        )
        ends = np.cumsum(lengths.take(self.sequence), dtype=np.int32)
        start, stop, _ = slice(start, stop).indices(int(ends[-1]) if len(ends) else 0)
        first, last = np.searchsorted(ends, [start, stop - 1], "right")
        symbols = self.sequence[first : last + 1].astype(np.int32)
        offsets = ends[first : last + 1] - lengths.take(symbols) - start
        ids = np.empty(max(stop - start, 0), np.uint32)
        while len(symbols):
            in_range = (offsets < len(ids)) & (offsets + lengths.take(symbols) > 0)
            terminal_idx = np.flatnonzero(in_range & (symbols < n_terminals))
            ids[offsets.take(terminal_idx)] = self.alphabet.take(
                symbols.take(terminal_idx)
            )
            nonterminal_idx = np.flatnonzero(in_range & (symbols >= n_terminals))
            rule_ids = symbols.take(nonterminal_idx) - n_terminals
            offsets = offsets.take(nonterminal_idx)
            left = self.left.take(rule_ids)
            right = self.right.take(rule_ids)
            symbols = np.concatenate([left, right], dtype=np.int32)
            offsets = np.concatenate([offsets, offsets + lengths.take(left)])
        return ids


def _select_non_overlapping_pairs(
    n_symbols: int, positions: np.ndarray, priority: np.ndarray
) -> np.ndarray:
    """Return a mask of the pairs at ``positions`` that rank above both overlapping neighbours.

    In a run of one repeated symbol, where priorities tie, every second pair is selected.
    """
    ranks = np.zeros(n_symbols + 1, np.int64)
    ranks[1:][positions] = 2 * priority + (positions & 1)
    pair_ranks = ranks[1:-1]
    return ((pair_ranks > ranks[:-2]) & (pair_ranks > ranks[2:])).take(positions)


def _find_frequent_pair_positions(symbols: np.ndarray) -> np.ndarray:
    sorted_keys = np.sort(keys := symbols[:-1] << 32 | symbols[1:])
    shifted_keys = sorted_keys[MIN_PAIR_COUNT - 1 :]
    return np.flatnonzero(
        pd.Index(keys).isin(
            shifted_keys[shifted_keys == sorted_keys[: len(shifted_keys)]]
        )
    )


def compress(ids: np.ndarray) -> Grammar:
    """Replace frequent symbol pairs with new symbols until none occurs ``MIN_PAIR_COUNT`` times.

    Instead of one pair at a time, each pass replaces every occurrence that is more frequent than
    its two overlapping neighbours, i.e. those the sequential algorithm would reach first. The next
    pass recounts only frequent or changed pairs, and a full recount confirms convergence.
    """
    symbols, alphabet = pd.factorize(ids, size_hint=len(ids) // 64)
    lengths = np.ones(len(alphabet), np.int64)
    rules = pd.Index([], dtype=np.int64)
    rule_counts = np.zeros(0, np.int64)
    positions = np.arange(len(symbols) - 1)
    is_full_scan = True
    while True:
        keys = symbols.take(positions) << 32 | symbols[1:].take(positions)
        codes, pairs = pd.factorize(keys, size_hint=len(keys) // 8)
        rule_ids = rules.get_indexer(pairs)
        counts = np.bincount(codes)
        counts[rule_ids >= 0] = rule_counts[rule_ids[rule_ids >= 0]]
        frequent_idx = np.flatnonzero((counts >= MIN_PAIR_COUNT).take(codes))
        positions = positions.take(frequent_idx)
        codes = codes.take(frequent_idx)

        # Break ties by hash, so that a long repeat shrinks along its whole length in each pass.
        priority = counts << 30 | (
            pairs.view(np.uint64) * _HASH_MULTIPLIER >> np.uint64(34)
        ).view(np.int64)
        selected_idx = np.flatnonzero(
            _select_non_overlapping_pairs(len(symbols), positions, priority.take(codes))
        )
        merge_positions = positions.take(selected_idx)
        codes = codes.take(selected_idx)
        new_codes = np.flatnonzero(
            (np.bincount(codes, minlength=len(pairs)) > 1) & (rule_ids < 0)
        )
        rule_ids[new_codes] = len(rules) + np.arange(len(new_codes))
        rules = rules.append(pd.Index(pairs[new_codes]))
        rule_counts = np.append(rule_counts, counts[new_codes])
        lengths = np.append(
            lengths,
            lengths[pairs[new_codes] >> 32] + lengths[pairs[new_codes] & 0xFFFFFFFF],
        )

        rule_ids = rule_ids.take(codes)
        merge_positions = merge_positions[rule_ids >= 0]
        if not len(merge_positions):
            if is_full_scan:
                break
            positions = _find_frequent_pair_positions(symbols)
            is_full_scan = True
            continue
        is_full_scan = False
        symbols[merge_positions] = len(alphabet) + rule_ids[rule_ids >= 0]
        recount_mask = np.zeros(len(symbols), bool)
        keep_mask = np.ones(len(symbols), bool)
        recount_mask[positions] = recount_mask[merge_positions - 1] = True
        keep_mask[merge_positions + 1] = False
        keep_idx = np.flatnonzero(keep_mask)
        symbols = symbols.take(keep_idx)
        positions = np.flatnonzero(recount_mask.take(keep_idx[:-1]))
    pairs = rules.to_numpy()
    return Grammar(
        alphabet, pairs >> 32, pairs & 0xFFFFFFFF, lengths[len(alphabet) :], symbols
    )
