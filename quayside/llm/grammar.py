"""Re-Pair grammar compression (Larsson and Moffat, 1999), which replaces frequent symbol pairs with rules."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from quayside.llm.arrays import lengths_to_offsets, mix64, drop_overlapping_pairs
from quayside.llm.tokens import ID_TYPE

# A rule is stored as two symbols and a length, so it only saves space if used at least four times.
MIN_PAIR_COUNT = 4

# Stop compressing after the first pass that shortens the sequence by less than this fraction.
MIN_GAIN = 0.05


@dataclass
class Grammar:
    """A compressed token sequence. Symbols below ``first_rule`` are token ids. Symbol ``first_rule + r``
    expands to ``lefts[r]`` followed by ``rights[r]``, for a total of ``lengths[r]`` ids.
    """

    first_rule: int
    lefts: np.ndarray
    rights: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray

    @cached_property
    def _symbol_lengths(self) -> np.ndarray:
        return np.concatenate([np.ones(self.first_rule, np.int64), self.lengths])

    @cached_property
    def _offsets(self) -> np.ndarray:
        return lengths_to_offsets(self._symbol_lengths.take(self.sequence))

    def read(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in ``[start, stop)``, expanding only the symbols that overlap that range."""
        first = np.searchsorted(self._offsets, start, "right") - 1
        last = np.searchsorted(self._offsets, stop)
        base_offset = self._offsets[first]
        symbols = self.sequence[first:last]
        positions = self._offsets[first:last] - base_offset
        ids = np.empty(self._offsets[last] - base_offset, ID_TYPE)
        while len(symbols):
            ids[positions] = symbols
            nonterminal_idx = np.flatnonzero(symbols >= self.first_rule)
            rules = symbols.take(nonterminal_idx) - self.first_rule
            positions = positions.take(nonterminal_idx)
            left_symbols = self.lefts.take(rules)
            symbols = np.concatenate([left_symbols, self.rights.take(rules)])
            positions = np.concatenate(
                [positions, positions + self._symbol_lengths.take(left_symbols)]
            )
        return ids[start - base_offset : stop - base_offset]


def _find_frequent_pairs(
    sequence: np.ndarray, num_symbols: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the frequent pairs by ascending count, and the index of the pair at each position (-1 if infrequent)."""
    pos_bits = len(sequence).bit_length()
    packed_keys = np.sort(
        (sequence[:-1] * num_symbols + sequence[1:]) << pos_bits
        | np.arange(len(sequence) - 1)
    )
    pairs = packed_keys >> pos_bits
    in_frequent_run = np.pad(
        pairs[MIN_PAIR_COUNT - 1 :] == pairs[: 1 - MIN_PAIR_COUNT], 1
    )
    starts, stops = (
        np.flatnonzero(in_frequent_run[1:] != in_frequent_run[:-1]).reshape(-1, 2).T
    )
    counts = stops - starts + MIN_PAIR_COUNT - 1

    # Break ties by hash. With a regular ordering, each pass might replace only one pair of a repeated span.
    order = np.lexsort([mix64(starts.astype(np.uint64)), counts])
    starts, counts = starts[order], counts[order]
    key_idx = np.repeat(starts - lengths_to_offsets(counts)[:-1], counts) + np.arange(
        counts.sum()
    )
    positions = packed_keys.take(key_idx) & ((1 << pos_bits) - 1)
    pair_idx = np.full(len(pairs), -1, np.int32)
    pair_idx[positions] = np.repeat(np.arange(len(counts), dtype=np.int32), counts)
    return np.column_stack(np.divmod(pairs[starts], num_symbols)), pair_idx


def _replace_pairs(
    sequence: np.ndarray, num_symbols: int
) -> tuple[np.ndarray, np.ndarray]:
    """Replace frequent pairs with new symbols, and return the shortened sequence and the replaced pairs.

    When two pairs overlap, the more frequent one takes precedence, as if pairs were replaced sequentially.
    """
    pairs, pair_idx = _find_frequent_pairs(sequence, num_symbols)
    padded = np.pad(pair_idx, 1)
    pos = drop_overlapping_pairs(
        np.flatnonzero(
            (pair_idx >= 0) & (pair_idx >= padded[:-2]) & (pair_idx >= padded[2:])
        )
    )
    pair_idx = pair_idx.take(pos)
    is_frequent = np.bincount(pair_idx, minlength=len(pairs)) >= MIN_PAIR_COUNT
    selected = np.flatnonzero(is_frequent.take(pair_idx))
    pos = pos.take(selected)
    sequence = sequence.copy()
    sequence[pos], sequence[pos + 1] = (num_symbols + np.cumsum(is_frequent) - 1).take(
        pair_idx.take(selected)
    ), -1
    return sequence.take(np.flatnonzero(sequence >= 0)), pairs[is_frequent]


def compress(ids: np.ndarray) -> Grammar:
    """Compress ``ids`` iteratively, replacing all non-overlapping frequent pairs with rules in each pass."""
    sequence = ids.astype(np.int64)
    first_rule = int(ids.max(initial=0)) + 1
    rules = np.empty((0, 2), np.int64)
    lengths = np.ones(first_rule, np.int64)
    gain = 1.0
    # Each pair and its position are packed into one int64 sort key, which must not overflow.
    while (
        gain >= MIN_GAIN
        and len(sequence) > MIN_PAIR_COUNT
        and len(lengths) ** 2 * len(sequence) < 1 << 62
    ):
        compressed, pairs = _replace_pairs(sequence, len(lengths))
        sequence, gain = compressed, 1 - len(compressed) / len(sequence)
        rules = np.concatenate([rules, pairs])
        lengths = np.concatenate([lengths, lengths[pairs].sum(axis=1)])
    return Grammar(first_rule, rules[:, 0], rules[:, 1], lengths[first_rule:], sequence)
