"""Bin packing on a histogram of lengths: dominance reduction, then best fit decreasing.

The reduction follows Martello and Toth, "Lower bounds and reduction procedures for the bin packing problem"
(1990). Items of equal length are interchangeable, so each step assigns them in bulk. Time and memory therefore
depend only on the capacity, not on the number of items.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np


class BinPattern(NamedTuple):
    """A group of `n_bins` bins with identical `contents`, given as (length, count) pairs."""

    contents: tuple[tuple[int, int], ...]
    n_bins: int


def plan_bins(
    histogram: Mapping[int, int], capacity: int
) -> tuple[list[BinPattern], list[BinPattern]]:
    """Pack a length histogram, returning the patterns fixed by dominance and the best-fit patterns for the rest."""
    counts = np.zeros(capacity + 1, np.int64)
    counts[list(histogram)] = list(histogram.values())
    dominant_patterns, remaining_counts = reduce_by_dominance(counts)
    return dominant_patterns, best_fit_decreasing(remaining_counts)


def reduce_by_dominance(counts: np.ndarray) -> tuple[list[BinPattern], np.ndarray]:
    """Extract bins that belong to an optimal packing until no more are found. Return them and the remaining counts.

    `counts[n]` is the number of items of length `n`. A dominant set stays dominant as items are removed, so each
    pattern is applied as many times as the counts allow.
    """
    counts, patterns = counts.copy(), []
    while True:
        n_patterns_before = len(patterns)
        for length in np.flatnonzero(counts)[::-1].tolist():
            while (
                counts[length]
                and (completion := _find_dominant_completion(counts, length))
                is not None
            ):
                contents = Counter((length, *completion))
                n_bins = min(
                    int(counts[item_length]) // n_per_bin
                    for item_length, n_per_bin in contents.items()
                )
                for item_length, n_per_bin in contents.items():
                    counts[item_length] -= n_per_bin * n_bins
                patterns.append(BinPattern(tuple(contents.items()), n_bins))
        if len(patterns) == n_patterns_before:
            return patterns, counts


def _find_dominant_completion(
    counts: np.ndarray, length: int
) -> tuple[int, ...] | None:
    """Return up to two item lengths that dominate all other completions of a bin holding `length`, or None if unproven."""
    free_space = len(counts) - 1 - length
    sizes = np.arange(free_space + 1)
    candidates = np.repeat(sizes, np.minimum(counts[sizes] - (sizes == length), 3))
    if not len(candidates):
        return ()
    largest = int(candidates[-1])
    if largest == free_space:
        return (largest,)
    if len(candidates) >= 3 and candidates[:3].sum() <= free_space:
        return None
    # No three items fit, so only pairs need checking: pair each item with the largest preceding one that still fits.
    pair_indices = (
        np.minimum(
            np.searchsorted(candidates, free_space - candidates, "right"),
            np.arange(len(candidates)),
        )
        - 1
    )
    is_paired = pair_indices >= 0
    longer = candidates[is_paired]
    shorter = candidates[pair_indices[is_paired]]
    if np.all(longer + shorter <= largest):
        return (largest,)
    if is_paired[-1] and shorter[-1] == shorter.max():
        return largest, int(shorter[-1])
    return None


def best_fit_decreasing(counts: np.ndarray) -> list[BinPattern]:
    """Assign each item, longest first, to the fullest bin with enough free space."""
    capacity = len(counts) - 1
    open_bins = [(capacity, BinPattern((), int(counts.sum())))]
    for length in np.flatnonzero(counts)[::-1].tolist():
        n_remaining = int(counts[length])
        while n_remaining:
            free_space, (contents, n_bins) = open_bins.pop(
                bisect_left(open_bins, (length,))
            )
            # The selected bin remains the best fit for items of this length until no more fit.
            n_per_bin = min(free_space // length, n_remaining)
            n_filled = min(n_bins, n_remaining // n_per_bin)
            n_remaining -= n_filled * n_per_bin
            insort(
                open_bins,
                (
                    free_space - n_per_bin * length,
                    BinPattern((*contents, (length, n_per_bin)), n_filled),
                ),
            )
            if n_filled < n_bins:
                insort(open_bins, (free_space, BinPattern(contents, n_bins - n_filled)))
    return [pattern for _, pattern in open_bins if pattern.contents]
