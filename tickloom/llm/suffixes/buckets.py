"""Find repeated windows by sorting suffixes within buckets of contexts that share a seed."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable

import numpy as np

from tickloom.llm.suffixes.sorting import deep_shallow_sort


def find_repeated_ranges(
    contexts: list[bytes],
    seed_offsets: np.ndarray,
    occurrences: np.ndarray,
    window_length: int,
    seed_length: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end byte offsets covered by each distinct context's repeated windows; end is 0 if none.

    Every window of a context contains its seed, so the covered range is contiguous. The suffixes after the seeds and
    the reversed prefixes before them are sorted. Two windows that start `n` bytes before their seeds are then equal
    if and only if they fall in the same run of sufficiently long common prefixes in both arrays. A context with
    multiple `occurrences` is repeated over its full length.
    """
    buckets = defaultdict(list)
    prefixes = []
    suffixes = []
    for index, (context, seed_offset) in enumerate(
        zip(contexts, seed_offsets.tolist())
    ):
        buckets[context[seed_offset : seed_offset + seed_length]].append(index)
        prefixes.append(context[:seed_offset][::-1])
        suffixes.append(context[seed_offset + seed_length :])
    backward = _SuffixArray(prefixes, buckets.values())
    forward = _SuffixArray(suffixes, buckets.values())

    lengths = np.fromiter(map(len, contexts), np.int64, len(contexts))
    starts = np.where(occurrences > 1, 0, lengths)
    ends = np.where(occurrences > 1, lengths, 0)
    for n_before in range(window_length - seed_length + 1):
        group_keys = backward.runs(n_before) * (len(contexts) + 1) + forward.runs(
            window_length - seed_length - n_before
        )
        _, group_indices, group_sizes = np.unique(
            group_keys, return_inverse=True, return_counts=True
        )
        is_repeated = group_sizes[group_indices] > 1
        np.minimum(starts, seed_offsets - n_before, out=starts, where=is_repeated)
        np.maximum(
            ends, seed_offsets - n_before + window_length, out=ends, where=is_repeated
        )
    return starts, ends


class _SuffixArray:
    """Ranks and longest common prefix (LCP) lengths of strings sorted within each bucket."""

    def __init__(self, strings: list[bytes], buckets: Iterable[list[int]]) -> None:
        order, lcp_lengths = [], []
        for members in buckets:
            for index, lcp_length in deep_shallow_sort(
                [strings[member] for member in members]
            ):
                order.append(members[index])
                lcp_lengths.append(lcp_length)
        self._ranks = np.argsort(order)
        self._shared = np.array(lcp_lengths)

    def runs(self, prefix_length: int) -> np.ndarray:
        """Return a run id per string, equal for strings in one bucket that share their first `prefix_length` bytes."""
        return np.cumsum(self._shared < prefix_length)[self._ranks]
