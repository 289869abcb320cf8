"""Plan which combinations of chunk sizes to pack, and how often, using only a size histogram.

This is the non-negative least squares packing of Krell et al., "Efficient Sequence Packing without
Cross-contamination" (2021). Its cost depends on the number of sizes, not on the number of chunks.
"""

from __future__ import annotations

from collections import Counter
from typing import NamedTuple

import numpy as np

# A combination has three entries. The first may be repeated, so that short chunks can still fill a sequence.
MAX_REPEATS = 16

# The fit stops when no combination could place more than this fraction of an additional chunk.
_TOLERANCE = 0.01
_STEPS_PER_SIZE = 6


class PackingStrategy(NamedTuple):
    """A layout shared by ``sequences`` sequences, each holding ``pieces[size]`` chunks of each size."""

    pieces: Counter[int]
    sequences: int


def enumerate_full_combinations(capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sizes and repeat counts of every three-entry combination that exactly fills ``capacity``.

    Size 0 marks an unused entry.
    """
    repeats, first, second = np.ogrid[: MAX_REPEATS + 1, : capacity + 1, : capacity + 1]
    third = capacity - repeats * first - second
    # Deduplicate with a canonical order: the most repeated size comes first, and ties go to the largest size.
    second_repeats = np.where(second == 0, 0, 1 + (second == third))
    is_ordered = (repeats > second_repeats) | (
        (repeats == second_repeats) & (first > second)
    )
    is_canonical = is_ordered & (first != second) & (first != third)
    repeats, first, second = np.nonzero(
        is_canonical & (first > 0) & (third >= 0) & (second >= third)
    )
    sizes = np.column_stack([first, second, capacity - repeats * first - second])
    return sizes, np.column_stack([repeats, sizes[:, 1:] > 0])


def fit_counts(
    sizes: np.ndarray, repeats: np.ndarray, histogram: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the combination indices and positive counts that minimize the squared error against the histogram.

    Lawson and Hanson's active-set method uses no more combinations than there are sizes, so rounding error is small.
    """
    directions = repeats / np.linalg.norm(repeats, axis=1, keepdims=True)
    selected = np.empty(0, int)
    counts = np.empty(0)
    columns = np.empty((0, len(histogram)))
    for _ in range(_STEPS_PER_SIZE * len(histogram)):
        gains = np.einsum(
            "ij,ij->i", (histogram - counts @ columns).take(sizes), directions
        )
        best = gains.argmax()
        if gains[best] <= max(_TOLERANCE, 1e-9 * histogram.max()):
            break
        selected = np.append(selected, best)
        counts = np.append(counts, 0)
        columns = np.vstack(
            [columns, np.bincount(sizes[best], repeats[best], len(histogram))]
        )
        while (
            (target := np.linalg.solve(columns @ columns.T, columns @ histogram)) < 0
        ).any():
            # Move towards the unconstrained optimum until a count reaches zero, then drop that combination.
            steps = np.divide(
                counts,
                counts - target,
                out=np.full(len(counts), np.inf),
                where=target < 0,
            )
            keep = np.arange(len(counts)) != steps.argmin()
            selected = selected[keep]
            counts = (counts + steps.min() * (target - counts))[keep]
            columns = columns[keep]
        counts = target
    return selected, counts


def _allocate_chunks(
    chunk_counts: Counter[int], max_sequences: int, remaining: np.ndarray
) -> PackingStrategy:
    """Use a combination up to ``max_sequences`` times, as ``remaining`` allows, and decrement ``remaining`` in place."""
    n_sequences = int(
        min(
            max_sequences,
            *(remaining[size] // repeats for size, repeats in chunk_counts.items()),
        )
    )
    for size, repeats in chunk_counts.items():
        remaining[size] -= n_sequences * repeats
    return PackingStrategy(chunk_counts, n_sequences)


def _fill_largest_first(remaining: np.ndarray) -> Counter[int]:
    """Fill one sequence greedily, always taking the largest chunk that still fits."""
    chunk_counts = Counter()
    free_capacity = len(remaining) - 1
    for size in np.flatnonzero(remaining)[::-1].tolist():
        if repeats := min(free_capacity // size, int(remaining[size])):
            chunk_counts[size] = repeats
            free_capacity -= repeats * size
    return chunk_counts


def plan_packing_strategies(histogram: np.ndarray) -> list[PackingStrategy]:
    """Return strategies that pack exactly ``histogram[size]`` chunks of each size. The largest size fills a sequence."""
    remaining = histogram.astype(np.int64)
    sizes, repeats = enumerate_full_combinations(len(histogram) - 1)
    selected, counts = fit_counts(sizes, repeats, histogram.astype(float))
    strategies = []
    for count, combination in sorted(zip(counts, selected, strict=True), reverse=True):
        chunk_counts = Counter(
            np.repeat(sizes[combination], repeats[combination]).tolist()
        )
        strategies.append(_allocate_chunks(chunk_counts, round(count), remaining))
    while remaining.any():
        strategies.append(
            _allocate_chunks(_fill_largest_first(remaining), remaining.max(), remaining)
        )
    return [strategy for strategy in strategies if strategy.sequences]
