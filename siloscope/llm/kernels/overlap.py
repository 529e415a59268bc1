"""Frequency-ordered token sets, and filters that prune candidate pairs before exact verification."""

from __future__ import annotations

from dataclasses import dataclass, replace
from fractions import Fraction

import numpy as np

from siloscope.llm.kernels.arrays import sizes_to_run_ids, concat_ranges, run_start_mask

_LOW_32_MASK = (1 << 32) - 1
_INITIAL_STRIDE = 8
_PAIRS_PER_BATCH = 1 << 18


@dataclass(frozen=True)
class TokenSets:
    """Token sets stored as a ragged array. ``tokens`` are indexes into ``vocabulary``, which holds ascending hashes."""

    vocabulary: np.ndarray
    tokens: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(
        cls, hashes: np.ndarray, lengths: np.ndarray, counts: np.ndarray | None = None
    ) -> TokenSets:
        """Build a set of distinct hashes for each of the concatenated sequences.

        Tokens are sorted by corpus ``counts``, if given, then by hash, so the ordering is consistent across blocks.
        """
        vocabulary, doc_frequencies, set_ids = build_inverted_index(hashes, lengths)
        sort_order = (
            np.arange(len(vocabulary))
            if counts is None
            else np.argsort(counts, kind="stable")
        )
        ranks = np.empty_like(sort_order)
        ranks[sort_order] = np.arange(len(ranks))
        packed_keys = np.sort(set_ids << 32 | np.repeat(ranks, doc_frequencies))
        return cls(
            vocabulary,
            sort_order[packed_keys & _LOW_32_MASK],
            np.bincount(set_ids, minlength=len(lengths)),
        )

    def sums(self, values: np.ndarray, lengths: np.ndarray | None = None) -> np.ndarray:
        """Sum per-token values over each set, or over its first ``lengths`` tokens."""
        prefix_sums = np.cumsum(values)
        prefix_sums = np.concatenate((np.zeros(1, prefix_sums.dtype), prefix_sums))
        starts = np.cumsum(self.sizes) - self.sizes
        return (
            prefix_sums[starts + (self.sizes if lengths is None else lengths)]
            - prefix_sums[starts]
        )

    def parity_sketches(self, token_mask: np.ndarray, n_words: int) -> np.ndarray:
        """Build an XOR sketch of ``n_words`` 64-bit words per set, flipping one bit for each token in ``token_mask``.

        The Hamming distance between two sketches is a lower bound on the size of the sets' symmetric difference.
        """
        bits = (self.vocabulary % np.uint64(64 * n_words)).astype(np.int64)[
            self.tokens[token_mask]
        ]
        sketches = np.zeros(len(self.sizes) * n_words, np.int64)
        np.bitwise_xor.at(
            sketches,
            sizes_to_run_ids(self.sizes)[token_mask] * n_words + (bits >> 6),
            1 << (bits & 63),
        )
        return sketches.reshape(-1, n_words)


def build_inverted_index(
    hashes: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Index concatenated sequences, returning (sorted distinct hashes, posting list sizes, sequence ids)."""
    # Packing each index into the low bits of its hash and sorting is several times faster than ``argsort``.
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    order = (
        np.sort(hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64))
        & index_mask
    ).view(np.int64)
    hashes = hashes[order]
    if (hashes[1:] < hashes[:-1]).any():
        full_hash_order = np.argsort(hashes, kind="stable")
        hashes = hashes[full_hash_order]
        order = order[full_hash_order]
    sequence_ids = sizes_to_run_ids(lengths)[order]
    distinct = np.flatnonzero(run_start_mask(hashes, sequence_ids))
    hashes = hashes[distinct]
    sequence_ids = sequence_ids[distinct]
    run_starts = np.flatnonzero(run_start_mask(hashes))
    return hashes[run_starts], np.diff(run_starts, append=len(hashes)), sequence_ids


def min_overlap(sizes: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return the minimum overlap each set needs to meet ``threshold``, which is also the minimum size of a match."""
    return -(-sizes * threshold.numerator // threshold.denominator)


def prefix_lengths(
    sizes: np.ndarray, threshold: Fraction, n_matches: np.ndarray | int
) -> np.ndarray:
    """Return the rarest-first prefix length guaranteed to contain the first ``n_matches`` tokens shared with any match."""
    return np.minimum(sizes - min_overlap(sizes, threshold) + n_matches, sizes)


@dataclass(frozen=True)
class Postings:
    """Inverted index entries, sorted by ``bucket`` and ``size``.

    ``reach`` is the upper bound on overlap, given the indexed token's position in the set. ``loners`` counts the tokens
    unique to the set, and ``sketch`` covers the remaining tokens. Sets are ordered by ``rank``, then ``tie``.
    """

    bucket: np.ndarray
    size: np.ndarray
    reach: np.ndarray
    loners: np.ndarray
    rank: np.ndarray
    tie: np.ndarray
    sketch: np.ndarray

    def later_first(self) -> Postings:
        """Return the same postings with the (rank, tie) ordering reversed."""
        return replace(self, rank=~self.rank, tie=~self.tie)


def find_candidate_pairs(
    postings: Postings,
    probes: np.ndarray,
    targets: np.ndarray,
    threshold: Fraction,
    best_only: bool,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pair each posting in ``probes`` with the ``targets`` in its bucket that rank earlier and pass all filters.

    With ``best_only``, a probe stops scanning its bucket after the first stride that yields a candidate and keeps only
    the most similar one. Returns the matched probes, their candidates, and the probes that may have further candidates.
    """
    sizes = postings.size[probes]
    bucket_keys = postings.bucket[probes] << 32
    # The length filter and the probe side of the positional filter restrict targets to one contiguous size range.
    max_sizes = (
        postings.reach[probes]
        * (threshold.numerator + threshold.denominator)
        // threshold.numerator
        - sizes
    )
    target_keys = postings.bucket[targets] << 32 | postings.size[targets]
    cursor = np.searchsorted(target_keys, bucket_keys | min_overlap(sizes, threshold))
    end = np.searchsorted(
        target_keys, bucket_keys | np.clip(max_sizes, 0, _LOW_32_MASK), "right"
    )

    pair_batches = [np.empty((3, 0), np.int64)]
    hit_counts = np.zeros(len(postings.size), np.int64)
    active = np.flatnonzero(cursor < end)
    stride = _INITIAL_STRIDE
    while len(active):
        steps = np.minimum(end[active] - cursor[active], stride)
        split_points = np.flatnonzero(
            run_start_mask(np.cumsum(steps) // _PAIRS_PER_BATCH)
        )[1:]
        for batch, batch_steps in zip(
            np.split(active, split_points), np.split(steps, split_points)
        ):
            left = np.repeat(probes[batch], batch_steps)
            right = targets[concat_ranges(cursor[batch], batch_steps)]
            pair_batches.append(
                _filter_candidate_pairs(postings, left, right, threshold)
            )
            np.add.at(hit_counts, pair_batches[-1][0], 1)
        cursor[active] += steps
        active = active[cursor[active] < end[active]]
        stride = 2 * stride
        if best_only:
            active = active[hit_counts[probes[active]] == 0]

    left, right, margin = np.concatenate(pair_batches, axis=1)
    if not best_only:
        return left, right, probes[:0]
    sort_order = np.lexsort((postings.tie[right], -margin, left))
    best = sort_order[run_start_mask(left[sort_order])]
    return left[best], right[best], probes[(cursor < end) | (hit_counts[probes] > 1)]


def _filter_candidate_pairs(
    postings: Postings, left: np.ndarray, right: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return the pairs that may meet the threshold, as stacked rows of left, right and margin (unused mismatch budget)."""
    left_rank = postings.rank[left]
    right_rank = postings.rank[right]
    is_earlier = (right_rank < left_rank) | (
        (right_rank == left_rank) & (postings.tie[right] < postings.tie[left])
    )
    total_size = postings.size[left] + postings.size[right]
    required_overlap = -(
        -total_size
        * threshold.numerator
        // (threshold.numerator + threshold.denominator)
    )
    passing = np.flatnonzero(is_earlier & (postings.reach[right] >= required_overlap))
    left, right = left[passing], right[passing]
    margin = (
        (total_size - 2 * required_overlap)[passing]
        - postings.loners[left]
        - postings.loners[right]
    )
    for word in postings.sketch.T:
        margin -= np.bitwise_count(word[left] ^ word[right])
        passing = np.flatnonzero(margin >= 0)
        left = left[passing]
        right = right[passing]
        margin = margin[passing]
    return np.stack((left, right, margin))
