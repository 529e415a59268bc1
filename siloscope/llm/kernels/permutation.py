"""Pseudorandom permutations computed per index, without materializing the full permutation."""

from __future__ import annotations

import numpy as np

from siloscope.llm.kernels.arrays import extend_hash

_FEISTEL_PASSES = 4


def permute(indexes: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each index through a keyed permutation of ``range(size)``. Out-of-range indexes are returned unchanged.

    A Feistel network permutes a domain whose size is rounded up to a power of four. Out-of-range outputs are permuted
    again until they are in range (cycle walking), which keeps the mapping bijective.
    """
    half_bits = ((np.frexp(np.maximum(sizes - 1, 1))[1] + 1) // 2).astype(np.uint64)
    values = indexes.astype(np.uint64)
    limits = sizes.astype(np.uint64)
    pending = np.flatnonzero(values < limits)
    while len(pending):
        bits = half_bits[pending]
        mask = (np.uint64(1) << bits) - np.uint64(1)
        left = values[pending] >> bits
        right = values[pending] & mask
        for round_index in range(_FEISTEL_PASSES):
            left, right = right, left ^ (
                extend_hash(keys[pending] + np.uint64(round_index), right) & mask
            )
        values[pending] = left << bits | right
        pending = pending[values[pending] >= limits[pending]]
    return values.astype(np.int64)
