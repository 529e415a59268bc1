"""Suffix sorting for selected positions of a text, using hash comparisons instead of byte comparisons."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np

from siloscope.llm.kernels.arrays import concat_ranges, run_start_mask

_MERSENNE_PRIME = (1 << 31) - 1


class PrefixHashes:
    """Polynomial hashes of all prefixes of a text, for constant-time probabilistic substring comparison."""

    def __init__(self, text: np.ndarray, base: int, modulus: int):
        self._modulus = modulus
        powers = np.ones(1, np.int64)
        while len(powers) <= len(text):
            n_missing = len(text) + 1 - len(powers)
            powers = np.concatenate(
                (powers, powers[:n_missing] * pow(base, len(powers), modulus) % modulus)
            )
        self._powers = powers
        self._sums = np.concatenate(([0], np.cumsum(text * powers[:-1] % modulus)))

    def common_extension(
        self, left: np.ndarray, right: np.ndarray, limit: np.ndarray
    ) -> np.ndarray:
        """Binary search for the common prefix length of each pair of positions, up to ``limit`` bytes."""
        low, high = np.zeros_like(limit), limit
        for _ in range(int(limit.max(initial=0)).bit_length()):
            middle = (low + high + 1) >> 1
            equal = self._scaled(left, middle, right) == self._scaled(
                right, middle, left
            )
            low = np.where(equal, middle, low)
            high = np.where(equal, high, middle - 1)
        return low

    def _scaled(
        self, start: np.ndarray, length: np.ndarray, other_start: np.ndarray
    ) -> np.ndarray:
        """Return a substring's hash times ``base ** other_start``, so hashes at the two positions are comparable."""
        return (
            (self._sums[start + length] - self._sums[start])
            % self._modulus
            * self._powers[other_start]
            % self._modulus
        )


def random_hash_functions() -> Iterator[tuple[int, int]]:
    """Yield an infinite, deterministic sequence of (base, modulus) pairs."""
    for attempt in count():
        yield int(
            np.random.default_rng(attempt).integers(256, _MERSENNE_PRIME)
        ), _MERSENNE_PRIME


def sort_suffixes(
    text: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    groups: np.ndarray,
    hash_functions: Iterable[tuple[int, int]] | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes ``text[start:end]`` within each run of equal ``groups``.

    Returns the suffix array, as indexes into ``starts``, and the longest common prefix (LCP) array, in bytes, with
    -1 for the first entry of each group. The result is verified against the raw bytes and the sort is retried with
    the next hash function if a collision corrupted it, so the output is always exact.
    """
    for base, modulus in hash_functions or random_hash_functions():
        suffixes = _Suffixes(
            text, starts, ends - starts, PrefixHashes(text, base, modulus)
        )
        order = _merge_sort(suffixes, groups)
        non_first_indexes = np.flatnonzero(~run_start_mask(groups))
        previous = order[non_first_indexes - 1]
        current = order[non_first_indexes]
        prefix_lengths, in_order = suffixes.compare(previous, current)
        if in_order.all() and suffixes.share_exactly(previous, current, prefix_lengths):
            lcp = np.full(len(order), -1)
            lcp[non_first_indexes] = prefix_lengths
            return order, lcp
    raise ValueError("every hash function collided")


class _Suffixes:
    def __init__(
        self,
        text: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        hashes: PrefixHashes,
    ):
        self._text = np.append(text, np.uint8(0))
        self._starts = starts
        self._lengths = lengths
        self._hashes = hashes

    def compare(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each pair's common prefix length and whether the left suffix sorts at or before the right one."""
        limit = np.minimum(self._lengths[left], self._lengths[right])
        prefix_lengths = self._hashes.common_extension(
            self._starts[left], self._starts[right], limit
        )
        return prefix_lengths, self._byte(left, prefix_lengths) <= self._byte(
            right, prefix_lengths
        )

    def share_exactly(
        self, left: np.ndarray, right: np.ndarray, prefix_lengths: np.ndarray
    ) -> bool:
        """Check that prefixes with equal hashes match byte for byte. Unequal hashes need no verification."""
        return np.array_equal(
            *(
                self._text[concat_ranges(self._starts[side], prefix_lengths)]
                for side in (left, right)
            )
        )

    def _byte(self, suffixes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        byte_values = self._text[self._starts[suffixes] + offsets].astype(np.int16)
        return np.where(offsets < self._lengths[suffixes], byte_values, -1)


def _merge_sort(suffixes: _Suffixes, groups: np.ndarray) -> np.ndarray:
    """Merge sort all groups at once, bottom-up, inserting right-run entries into the left run by binary search."""
    indexes = np.arange(len(groups))
    rank_in_group = indexes - np.maximum.accumulate(
        np.where(run_start_mask(groups), indexes, 0)
    )
    order, width = indexes.copy(), 1
    while len(right := np.flatnonzero(rank_in_group & width)):
        rank_in_run = rank_in_group[right] & (width - 1)
        high = right - rank_in_run
        low = high - width
        while len(active := np.flatnonzero(low < high)):
            middle = (low[active] + high[active]) >> 1
            _, in_order = suffixes.compare(order[middle], order[right[active]])
            low[active[in_order]] = middle[in_order] + 1
            high[active[~in_order]] = middle[~in_order]
        # Insertion points are monotonic unless hashes collide; the running max keeps the result a permutation even then.
        destinations = np.maximum.accumulate(low) + rank_in_run
        merged = np.full(len(order), -1)
        merged[destinations] = order[right]
        merged[merged < 0] = np.delete(order, right)
        order, width = merged, 2 * width
    return order
