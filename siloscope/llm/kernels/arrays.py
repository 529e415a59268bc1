"""Vectorized utilities for ragged arrays."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# The golden-ratio increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * _FIRST_MULTIPLIER
    values = (values ^ (values >> np.uint64(27))) * _SECOND_MULTIPLIER
    return values ^ (values >> np.uint64(31))


def extend_hash(hashes: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """Return the hash of each sequence after appending one token."""
    return mix64(hashes * GOLDEN_RATIO_64 + tokens)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the end offset of the last run."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def sizes_to_run_ids(sizes: np.ndarray) -> np.ndarray:
    """Return the run index of each element, given the sizes of consecutive runs."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for every (start, size) pair."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and every row where any column differs from the previous row."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and exclusive ends of the maximal runs of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def as_lists(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.ListArray:
    """Convert consecutive runs of values to an Arrow list column."""
    return pa.ListArray.from_arrays(sizes_to_offsets(sizes).astype(np.int32), values)


def as_binary(rows: np.ndarray, run_starts: np.ndarray) -> pa.Array:
    """Serialize each consecutive run of ``rows`` as one binary value, since Spark copies lists element by element."""
    offsets = np.append(run_starts * rows[:1].nbytes, rows.nbytes)
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(rows.reshape(-1).view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(run_starts), buffers).cast(
        pa.binary()
    )


def from_binary(column: pa.ChunkedArray, dtype: np.dtype) -> np.ndarray:
    """Deserialize a column produced by ``as_binary`` into a flat array, preserving order."""
    return np.frombuffer(bytearray().join(column.to_pylist()), dtype)
