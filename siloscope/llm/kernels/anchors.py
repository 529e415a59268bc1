"""Content-defined anchoring of fixed-length byte windows, and detection of unique windows."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import xxhash

from siloscope.llm.kernels.arrays import run_start_mask, find_true_runs
from siloscope.llm.kernels.suffix_sort import sort_suffixes

_HASH_BASE = 0x9E3779B5
_WINDOWS_PER_BATCH = 1 << 16


@dataclass(frozen=True)
class AnchoredRuns:
    """Runs of consecutive windows that share an anchor, each with a hash of the anchor's bytes."""

    starts: np.ndarray
    n_windows: np.ndarray
    anchors: np.ndarray
    fingerprints: np.ndarray


def find_anchored_runs(
    data: bytes, offsets: np.ndarray, window: int, anchor_length: int
) -> AnchoredRuns:
    """Group the sliding windows of concatenated texts into runs that share an anchor.

    A window's anchor is its minimizer: the leftmost substring of ``anchor_length`` bytes with the minimum hash. It
    depends only on the window's bytes, so identical windows always have the same anchor at the same relative offset.
    """
    minimizers = _find_minimizers(np.frombuffer(data, np.uint8), window, anchor_length)
    n_windows = np.maximum(np.diff(offsets) - window, 0)
    mask_run_lengths = np.column_stack(
        (n_windows, np.diff(offsets) - n_windows)
    ).ravel()
    minimizers[np.repeat(np.tile([False, True], len(n_windows)), mask_run_lengths)] = -1
    run_starts = np.flatnonzero(run_start_mask(minimizers))
    is_valid = minimizers[run_starts] >= 0
    anchors = minimizers[run_starts[is_valid]]
    hashes = (
        xxhash.xxh3_64_intdigest(data[anchor : anchor + anchor_length])
        for anchor in anchors.tolist()
    )
    return AnchoredRuns(
        run_starts[is_valid],
        np.diff(run_starts, append=len(data))[is_valid],
        anchors,
        np.fromiter(hashes, np.uint64),
    )


def find_unique_windows(
    data: bytes,
    offsets: np.ndarray,
    anchors: np.ndarray,
    groups: np.ndarray,
    window: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find the windows of concatenated excerpts that occur in no other excerpt of the same group.

    Every window of an excerpt contains its anchor, whose byte offset in the excerpt is given by ``anchors``. Two
    excerpts share the window starting d bytes before the anchor if they match for d bytes backward and ``window - d``
    bytes forward. Such excerpts fall in a contiguous range of both the reversed and the forward suffix array, which
    avoids pairwise comparison. Returns runs of windows as (excerpt, offset of the first window, number of windows).
    """
    text = np.frombuffer(data, np.uint8)
    starts = offsets[:-1]
    ends = offsets[1:] - 1
    forward = _SuffixArrayIndex(*sort_suffixes(text, starts + anchors, ends, groups))
    backward = _SuffixArrayIndex(
        *sort_suffixes(
            text[::-1], len(text) - starts - anchors, len(text) - starts, groups
        )
    )

    n_windows = ends - starts - window + 1
    is_unique = np.arange(n_windows.max() + 1) < n_windows[:, None]
    for n_before in range(anchors.max() + 1):
        candidates = np.flatnonzero(
            (backward.longest >= n_before) & (forward.longest >= window - n_before)
        )
        if len(candidates) > 1:
            class_ids = backward.classes(n_before, candidates) * len(
                anchors
            ) + forward.classes(window - n_before, candidates)
            _, inverse, class_sizes = np.unique(
                class_ids, return_inverse=True, return_counts=True
            )
            duplicates = candidates[class_sizes[inverse] > 1]
            is_unique[duplicates, anchors[duplicates] - n_before] = False
    run_starts, run_ends = find_true_runs(is_unique.ravel())
    return *np.divmod(run_starts, is_unique.shape[1]), run_ends - run_starts


class _SuffixArrayIndex:
    """A suffix array and its longest common prefix (LCP) array, indexed by excerpt."""

    def __init__(self, order: np.ndarray, lcp: np.ndarray):
        self._common = lcp
        self._places = np.argsort(order)
        self.longest = np.maximum(lcp, np.append(lcp[1:], -1))[self._places]

    def classes(self, length: int, excerpts: np.ndarray) -> np.ndarray:
        """Return class ids that are equal for excerpts whose suffixes share their first ``length`` bytes."""
        return np.cumsum(self._common < length)[self._places[excerpts]] - 1


def _find_minimizers(text: np.ndarray, window: int, anchor_length: int) -> np.ndarray:
    """Return the start of the minimizer for the window at each position, or -1 where a full window does not fit."""
    minimizers = np.full(len(text), -1, np.int32)
    chunk_size = min(len(text), _WINDOWS_PER_BATCH + window - 1)
    powers, inverse_powers = (
        np.cumprod(np.full(chunk_size, base, np.uint32), dtype=np.uint32)
        for base in (_HASH_BASE, pow(_HASH_BASE, -1, 1 << 32))
    )
    offsets = np.arange(chunk_size, dtype=np.int64)
    for start in range(0, len(text) - window + 1, _WINDOWS_PER_BATCH):
        chunk = text[start : start + chunk_size]
        sums = np.zeros(len(chunk) + 1, np.uint32)
        np.cumsum(chunk * inverse_powers[: len(chunk)], out=sums[1:])
        hashes = (
            (sums[anchor_length:] - sums[:-anchor_length])
            * powers[anchor_length - 1 : len(chunk)]
            * np.uint32(_HASH_BASE)
        )
        rolling_min = hashes.astype(np.int64) << 31 | offsets[: len(hashes)]
        width = 1
        while step := min(width, window - anchor_length + 1 - width):
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            width += step
        minimizers[start : start + len(rolling_min)] = start + (
            rolling_min & ((1 << 31) - 1)
        )
    return minimizers
