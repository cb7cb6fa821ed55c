"""Sort selected suffixes of a byte block using hash comparisons.

The longest common prefix (LCP) of two suffixes is found by binary search over prefix hashes, and the next byte
determines their order. This comparison drives a merge sort. Hashes can collide, so the final order is verified
against the actual bytes.
"""

from collections.abc import Callable

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from axlewise.functions.arrays import concat_ranges
from axlewise.llm.blocks import HASH_BASE, PrefixHashes

Extension = Callable[[np.ndarray, np.ndarray], np.ndarray]


class Suffixes:
    """Suffixes of ``data`` that begin at ``starts`` and are truncated to ``lengths`` bytes, identified by index."""

    def __init__(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        base: int = HASH_BASE,
    ):
        self._starts, self._lengths = starts, lengths
        self._hashes = PrefixHashes(data, base)
        width = int(lengths.max(initial=0)) + 1
        self._bytes_from = sliding_window_view(
            np.append(data, np.zeros(width, np.uint8)), width
        )

    def sort(self, group_offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sort each group of consecutive indices and return the suffix array and LCP array.

        The sort is stable, and the first entry of each group has an LCP of 0. If a hash collision corrupts the
        result, the block is sorted again using exact byte comparison.
        """
        successors = concat_ranges(group_offsets[:-1] + 1, np.diff(group_offsets) - 1)
        for lcp_fn in (self.hashed_extension, self.exact_extension):
            order = self._mergesort(group_offsets, lcp_fn)
            previous = order[successors - 1]
            current = order[successors]
            lcp = lcp_fn(previous, current)
            is_sorted = not self._precedes(current, previous, lcp).any()
            if is_sorted and np.array_equal(
                lcp, self.exact_extension(previous, current)
            ):
                break
        lcp_array = np.zeros(len(order), np.int64)
        lcp_array[successors] = lcp
        return order, lcp_array

    def hashed_extension(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the LCP length of each suffix pair using hashes. A collision can make the result incorrect."""

        def hashes_match(
            left_starts: np.ndarray, right_starts: np.ndarray, length: np.ndarray
        ) -> np.ndarray:
            return self._hashes.of(
                left_starts, left_starts + length
            ) == self._hashes.of(right_starts, right_starts + length)

        lcp = np.minimum(self._lengths[left], self._lengths[right])
        mismatches = np.flatnonzero(
            ~hashes_match(self._starts[left], self._starts[right], lcp)
        )
        left_starts = self._starts[left[mismatches]]
        right_starts = self._starts[right[mismatches]]
        low = np.zeros(len(mismatches), np.int64)
        high = lcp[mismatches]
        for _ in range(int(high.max(initial=0)).bit_length()):
            middle = (low + high) >> 1
            is_match = hashes_match(left_starts, right_starts, middle)
            low = np.where(is_match, middle, low)
            high = np.where(is_match, high, middle)
        lcp[mismatches] = low
        return lcp

    def exact_extension(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the exact LCP length of each suffix pair by comparing bytes."""
        is_mismatch = (
            self._bytes_from[self._starts[left]]
            != self._bytes_from[self._starts[right]]
        )
        is_mismatch[:, -1] = True
        return np.minimum(
            is_mismatch.argmax(axis=1),
            np.minimum(self._lengths[left], self._lengths[right]),
        )

    def _precedes(
        self, left: np.ndarray, right: np.ndarray, lcp: np.ndarray
    ) -> np.ndarray:
        def next_byte(suffixes: np.ndarray) -> np.ndarray:
            byte = self._bytes_from[self._starts[suffixes], lcp].astype(np.int16)
            return np.where(lcp < self._lengths[suffixes], byte, -1)

        return next_byte(left) < next_byte(right)

    def _mergesort(self, group_offsets: np.ndarray, lcp_fn: Extension) -> np.ndarray:
        """Run a vectorized bottom-up merge sort, binary searching the left run for each right-run suffix's position."""
        sizes = np.diff(group_offsets)
        order = np.arange(group_offsets[-1])
        index_in_group = concat_ranges(0, sizes)
        for level in range(int(sizes.max(initial=1) - 1).bit_length()):
            width = 1 << level
            is_right = index_in_group & width > 0
            right_indices = np.flatnonzero(is_right)
            index_in_run = index_in_group[right_indices] % width
            low = right_indices - index_in_run - width
            high = right_indices - index_in_run
            while len(active := np.flatnonzero(low < high)):
                middle = (low[active] + high[active]) >> 1
                targets = order[right_indices[active]]
                pivots = order[middle]
                precedes = self._precedes(targets, pivots, lcp_fn(targets, pivots))
                high[active[precedes]], low[active[~precedes]] = (
                    middle[precedes],
                    middle[~precedes] + 1,
                )
            # The running maximum keeps the result a valid permutation even if a hash collision corrupts a search.
            is_right_dest = np.zeros(len(order), bool)
            is_right_dest[np.maximum.accumulate(low) + index_in_run] = True
            order[is_right_dest], order[~is_right_dest] = (
                order[is_right],
                order[~is_right],
            )
        return order
