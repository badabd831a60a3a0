"""Select which suffixes to sort using minimizers, without missing any repeated substring.

A *window* is any substring of the minimum repeat length. Its *seed* (minimizer) is its lowest-hashing substring of a
fixed, smaller length, taking the leftmost on ties, and its *anchor* is the seed's position. Equal windows therefore
have equal seeds at equal offsets. Adjacent windows usually share an anchor and together form its *context*.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

ANCHOR_COLUMNS = ("seed", "start", "lead", "length", "stretch")

_BLOCK_WINDOWS = 1 << 15
_HASH_BASE = 0x9E3779B97F4A7C15


class AnchorFinder:
    def __init__(self, window_length: int, seed_length: int) -> None:
        self._window = window_length
        self._seed_length = seed_length
        size = _BLOCK_WINDOWS + window_length
        self._places = np.arange(size, dtype=np.uint64)
        self._place_mask = np.uint64((1 << size.bit_length()) - 1)
        self._powers = np.uint64(_HASH_BASE) ** (self._places + 1)
        self._inverse_powers = np.uint64(pow(_HASH_BASE, -1, 1 << 64)) ** self._places

    def anchors(self, text: bytes) -> Iterator[np.ndarray]:
        """Yield matrices with one column per anchor and `ANCHOR_COLUMNS` as rows. Each window belongs to one context.

        `seed` is the seed's hash. The context spans `length` bytes from `start`, with the seed at offset `lead`. In
        periodic text, one anchor represents a run of identical contexts, the last starting `stretch` bytes later.
        """
        for offset in range(0, len(text) - self._window + 1, _BLOCK_WINDOWS):
            block = text[offset : offset + _BLOCK_WINDOWS + self._window - 1]
            hashes = self._seed_hashes(block)
            minimizers = self._lowest_per_window(hashes)
            bounds = np.concatenate(
                (
                    [0],
                    np.flatnonzero(minimizers[1:] != minimizers[:-1]) + 1,
                    [len(minimizers)],
                )
            )
            starts = bounds[:-1]
            ends = bounds[1:] + (self._window - 1)
            positions = (minimizers[starts] & self._place_mask).view(np.int64)
            seeds = hashes[positions].view(np.int64)

            is_run_start = np.ones(len(bounds), bool)
            for i in np.flatnonzero(seeds[1:] == seeds[:-1]).tolist():
                is_run_start[i + 1] = (
                    block[starts[i] : ends[i]] != block[starts[i + 1] : ends[i + 1]]
                )
            anchor_matrix = np.array(
                [seeds, starts + offset, positions - starts, ends - starts]
            )[:, is_run_start[:-1]]
            yield np.vstack(
                (anchor_matrix, starts[is_run_start[1:]] - starts[is_run_start[:-1]])
            )

    def _seed_hashes(self, block: bytes) -> np.ndarray:
        """Compute a polynomial rolling hash of the seed at each position using prefix sums."""
        prefix_sums = np.zeros(len(block) + 1, np.uint64)
        np.cumsum(
            np.frombuffer(block, np.uint8) * self._powers[: len(block)],
            out=prefix_sums[1:],
        )
        shifted = prefix_sums[self._seed_length :] - prefix_sums[: -self._seed_length]
        return shifted * self._inverse_powers[: len(shifted)]

    def _lowest_per_window(self, hashes: np.ndarray) -> np.ndarray:
        """Return each window's minimum hash, with its position packed into the low bits, which also breaks ties."""
        minimizers = hashes & ~self._place_mask | self._places[: len(hashes)]
        n_covered = 1
        n_seeds = self._window - self._seed_length + 1
        while n_covered < n_seeds:
            step = min(n_covered, n_seeds - n_covered)
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            n_covered += step
        return minimizers
