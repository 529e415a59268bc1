"""Vectorized tokenization of texts into hashed words.

A word is a maximal run of bytes other than ASCII whitespace. Words and n-grams are identified by 64-bit hashes,
so the collision probability for a given pair is about 1 in 2e19.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from siloscope.llm.kernels.arrays import (
    GOLDEN_RATIO_64,
    extend_hash,
    mix64,
    concat_ranges,
    find_true_runs,
)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 32


def is_space(codes: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes or code points that are ASCII whitespace."""
    return (codes == 0x20) | ((codes >= 0x09) & (codes <= 0x0D))


def concatenate(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated texts, each newline-terminated, and their byte offsets. Nulls are treated as empty."""
    empty, line_feed = (pa.scalar(value, pa.large_binary()) for value in (b"", b"\n"))
    terminated = pc.binary_join_element_wise(
        texts.cast(pa.large_binary()).fill_null(empty), empty, line_feed
    )
    offsets = np.frombuffer(terminated.buffers()[1], np.int64, len(terminated) + 1)
    return terminated.buffers()[2].slice(0, offsets[-1]).to_pybytes(), offsets


def hashed_words(
    texts: pa.Array, fold_case: bool = True
) -> tuple[np.ndarray, np.ndarray]:
    """Return all word hashes in order and the word count of each text. Case folding applies only to A-Z."""
    data, offsets = concatenate(texts)
    data = data.lower() if fold_case else data
    starts, ends = find_true_runs(~is_space(np.frombuffer(data, np.uint8)))
    return _hash_slices(data, starts, ends - starts), np.diff(
        np.searchsorted(starts, offsets)
    )


def hashed_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Like ``hashed_words``, for shingles of ``width`` words. A shorter text yields one shingle if it has any words."""
    words, n_words = hashed_words(texts)
    n_shingles = np.maximum(n_words - width + 1, np.minimum(n_words, 1))
    starts = concat_ranges(np.cumsum(n_words) - n_words, n_shingles)
    words_in_text = np.repeat(n_words, n_shingles)
    hashes = words[starts]
    for offset in range(1, width):
        hashes = np.where(
            offset < words_in_text,
            extend_hash(hashes, words.take(starts + offset, mode="clip")),
            hashes,
        )
    return hashes, n_shingles


def _hash_slices(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash all slices in vectorized 8-byte chunks. Long slices are rare and are hashed individually."""
    uint64_view = np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))

    def read_chunk(indexes: np.ndarray | slice, offset: int) -> np.ndarray:
        return (
            uint64_view[starts[indexes] + offset]
            & _LOW_BYTE_MASKS[np.minimum(lengths[indexes] - offset, 8)]
        )

    hashes = mix64(
        lengths.astype(np.uint64) * GOLDEN_RATIO_64 + read_chunk(slice(None), 0)
    )
    for offset in range(8, _LONG_WORD_BYTES, 8):
        active = np.flatnonzero(lengths > offset)
        hashes[active] = extend_hash(hashes[active], read_chunk(active, offset))
    for index in np.flatnonzero(lengths > _LONG_WORD_BYTES):
        hashes[index] = xxhash.xxh3_64_intdigest(
            data[starts[index] : starts[index] + lengths[index]]
        )
    return hashes
