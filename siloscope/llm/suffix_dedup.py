"""Exact substring deduplication of a corpus using sparse suffix arrays.

Sorting all suffixes would shuffle many times the corpus size. Instead, each window of ``min_bytes`` is assigned a
content-defined anchor, and only the suffixes starting at anchors are sorted:

1. Count anchors across the corpus. A window whose anchor occurs once is unique, which rules out most text.
2. Extract the remaining windows as *excerpts*, one per anchor. Identical excerpts are deduplicated before the
   shuffle, so a passage with a million copies costs no more to sort than one with two.
3. Group excerpts by anchor and sort their suffixes with a mergesort that compares hashes. An anchor with too many
   distinct excerpts for one task is first subdivided by longer anchors, and ultimately by whole windows.

Hashes are only used to find candidates. Every removal is verified by comparing the actual bytes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod

from siloscope.llm.blocks import (
    Columns,
    TextBlocks,
    encode_addresses,
    decode_corpus_counts,
    decode_block_id,
    split_batches_by_size,
    decode_indexes,
    make_table_builder,
)
from siloscope.llm.columns import text_or_empty
from siloscope.llm.kernels.anchors import (
    AnchoredRuns,
    find_anchored_runs,
    find_unique_windows,
)
from siloscope.llm.kernels.arrays import as_lists, sizes_to_offsets, find_true_runs
from siloscope.llm.kernels.words import concatenate
from siloscope.llm.steps import compute_group_count, stored, materialize_result
from siloscope.operators.skew import salted_join
from siloscope.session import union_all

_EXCERPTS_SCHEMA = "address long, n_windows int, fingerprint long, anchor int, copies long, excerpt binary"
_WINDOW_RUNS_SCHEMA = "address long, n_windows int"
_RESULT_SCHEMA = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"

_SPLIT_BATCH_BYTES = 1 << 18


def remove_repeated_passages(
    docs: DataFrame, min_bytes: int = 400, excerpts_per_sort: int = 4096
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` that occurs more than once in ``docs`` (doc_id, text).

    Texts are compared as UTF-8 bytes. A match never spans documents, but its occurrences may share a document and
    overlap. All occurrences are removed, including the first. Returns per row ``doc_id``, ``n_bytes``, the maximal
    removed ``spans`` as half-open byte ranges, and the ``kept`` bytes, which can begin or end mid-character.

    Null texts are treated as empty, and texts shorter than ``min_bytes`` are unchanged. Ids are passed through, so
    they may be null or repeated; duplicate rows count as ordinary copies. Other columns are ignored, and empty
    input gives an empty result. ``excerpts_per_sort`` bounds per-task memory and never affects the result.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be at least 1")
    blocks = TextBlocks.write(
        docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    )
    marks = materialize_result(
        docs.sparkSession,
        lambda: _mark_duplicate_windows(blocks, min_bytes, excerpts_per_sort),
    )
    return blocks.map_with(
        marks,
        lambda _, batch, block_marks: _remove_marked_spans(
            batch, block_marks, min_bytes
        ),
        _RESULT_SCHEMA,
    )


def _mark_duplicate_windows(
    blocks: TextBlocks, window_size: int, excerpts_per_sort: int
) -> DataFrame:
    """Emit runs of candidate duplicate windows with sign 1, and offsetting runs with sign -1 for those found unique."""
    anchor_lengths = sorted(
        {max(1, window_size // 4), max(1, window_size * 7 // 8), window_size}
    )
    excerpts = stored(_find_candidate_excerpts(blocks, window_size, anchor_lengths[0]))
    marks = [excerpts.select("address", "n_windows", lit(1).alias("sign"))]

    for next_anchor_length in [*anchor_lengths[1:], None]:
        distinct_excerpts = stored(_deduplicate_excerpts(excerpts))
        groups = distinct_excerpts.groupBy("fingerprint").agg(
            count("*").alias("members"), F.min("copies").alias("fewest")
        )
        unresolved = stored(groups.filter("fewest = 1").drop("fewest"))
        n_excerpts, max_group_size = unresolved.agg(
            F.sum("members"), F.max("members")
        ).first()
        if not n_excerpts:
            break
        fits_in_task = col("members") <= (
            excerpts_per_sort if next_anchor_length else max_group_size
        )
        sortable, oversized = (
            salted_join(
                distinct_excerpts,
                unresolved.filter(condition),
                "fingerprint",
                "address",
            )
            for condition in (fits_in_task, ~fits_in_task)
        )
        n_shards = compute_group_count(
            distinct_excerpts.sparkSession, n_excerpts, excerpts_per_sort
        )
        marks.append(
            stored(_find_unique_runs(sortable, window_size, n_shards)).withColumn(
                "sign", lit(-1)
            )
        )
        if max_group_size <= excerpts_per_sort or not next_anchor_length:
            break
        excerpts = _split_excerpts(oversized, window_size, next_anchor_length)
    return union_all(marks).select("*", decode_block_id("address"))


def _find_candidate_excerpts(
    blocks: TextBlocks, window_size: int, anchor_length: int
) -> DataFrame:
    """Extract the excerpts around all anchors that occur more than once in the corpus."""

    def count_anchors(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        runs = find_anchored_runs(
            *concatenate(batch["text"]), window_size, anchor_length
        )
        return np.unique(runs.fingerprints, return_counts=True)

    def extract_candidates(
        block_id: int, batch: pa.RecordBatch, corpus_counts: pa.Table
    ) -> Columns:
        data, bounds = concatenate(batch["text"])
        runs = find_anchored_runs(data, bounds, window_size, anchor_length)
        is_repeated = (
            decode_corpus_counts(corpus_counts)[
                np.unique(runs.fingerprints, return_inverse=True)[1]
            ]
            > 1
        )
        return _build_excerpts(
            data,
            runs,
            window_size,
            encode_addresses(block_id, runs.starts),
            is_repeated.astype(np.int64),
        )

    return blocks.map_with(
        blocks.corpus_counts(count_anchors), extract_candidates, _EXCERPTS_SCHEMA
    )


def _split_excerpts(
    excerpts: DataFrame, window_size: int, anchor_length: int
) -> DataFrame:
    """Split each excerpt by reassigning its windows to longer anchors."""
    build_table = make_table_builder(_EXCERPTS_SCHEMA)

    def split(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, _SPLIT_BATCH_BYTES, "excerpt"):
            data, bounds = concatenate(batch["excerpt"])
            runs = find_anchored_runs(data, bounds, window_size, anchor_length)
            parent_rows = np.searchsorted(bounds, runs.starts, "right") - 1
            addresses = (
                batch["address"].to_numpy()[parent_rows]
                + runs.starts
                - bounds[parent_rows]
            )
            yield from build_table(
                _build_excerpts(
                    data,
                    runs,
                    window_size,
                    addresses,
                    batch["copies"].to_numpy()[parent_rows],
                )
            ).to_batches()

    return excerpts.select("address", "copies", "excerpt").mapInArrow(
        split, _EXCERPTS_SCHEMA
    )


def _build_excerpts(
    data: bytes,
    runs: AnchoredRuns,
    window_size: int,
    addresses: np.ndarray,
    copy_counts: np.ndarray,
) -> Columns:
    """Build one excerpt row for each run with a nonzero copy count.

    Among identical excerpts, only the first stores the bytes and the total copy count. Text with a short period has
    an anchor every few bytes and would otherwise grow a hundredfold.
    """
    selected = np.flatnonzero(copy_counts)
    first_row_by_excerpt: dict[bytes, int] = {}
    spans = zip(
        runs.starts[selected].tolist(),
        (runs.starts + runs.n_windows + window_size - 1)[selected].tolist(),
    )
    canonical_rows = np.array(
        [
            first_row_by_excerpt.setdefault(data[start:end], row)
            for row, (start, end) in enumerate(spans)
        ],
        np.int64,
    )
    contents = [None] * len(selected)
    for excerpt, row in first_row_by_excerpt.items():
        contents[row] = excerpt
    return {
        "address": addresses[selected],
        "n_windows": runs.n_windows[selected],
        "fingerprint": runs.fingerprints[selected].view(np.int64),
        "anchor": (runs.anchors - runs.starts)[selected],
        "copies": np.bincount(
            canonical_rows, copy_counts[selected], len(selected)
        ).astype(np.int64),
        "excerpt": contents,
    }


def _deduplicate_excerpts(excerpts: DataFrame) -> DataFrame:
    """Deduplicate excerpts and sum their copy counts. Identical bytes imply the same fingerprint and anchor."""
    min_exprs = (
        F.min(name).alias(name) for name in ("address", "fingerprint", "anchor")
    )
    return (
        excerpts.filter("excerpt IS NOT NULL")
        .groupBy("excerpt")
        .agg(*min_exprs, F.sum("copies").alias("copies"))
    )


def _find_unique_runs(
    excerpts: DataFrame, window_size: int, n_shards: int
) -> DataFrame:
    """Sort the excerpts of each anchor and return the runs of windows that occur exactly once."""
    build_table = make_table_builder(_WINDOW_RUNS_SCHEMA)

    def process_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("fingerprint")
        data, bounds = concatenate(shard["excerpt"].combine_chunks())
        anchors = shard["anchor"].to_numpy()
        fingerprints = shard["fingerprint"].to_numpy()
        row_indexes, offsets, n_windows = find_unique_windows(
            data, bounds, anchors, fingerprints, window_size
        )
        is_unique = shard["copies"].to_numpy()[row_indexes] == 1
        addresses = shard["address"].to_numpy()[row_indexes] + offsets
        return build_table(
            {"address": addresses[is_unique], "n_windows": n_windows[is_unique]}
        )

    sharded = excerpts.drop("members").withColumn(
        "shard", pmod("fingerprint", n_shards)
    )
    return sharded.groupBy("shard").applyInArrow(process_shard, _WINDOW_RUNS_SCHEMA)


def _remove_marked_spans(
    batch: pa.RecordBatch, marks: pa.Table, window_size: int
) -> Columns:
    data, bounds = concatenate(batch["text"])
    run_starts = decode_indexes(marks["address"])
    is_repeated = _coverage_mask(
        len(data),
        run_starts,
        run_starts + marks["n_windows"].to_numpy(),
        marks["sign"].to_numpy(),
    )
    starts, ends = find_true_runs(is_repeated)
    is_removed = _coverage_mask(len(data), starts, ends + window_size - 1, np.int32(1))

    starts, ends = find_true_runs(is_removed)
    row_indexes = np.searchsorted(bounds, starts, "right") - 1
    spans = pa.StructArray.from_arrays(
        [starts - bounds[row_indexes], ends - bounds[row_indexes]], ["start", "end"]
    )
    n_bytes = np.diff(bounds) - 1
    kept_bounds = sizes_to_offsets(
        n_bytes - np.bincount(row_indexes, ends - starts, len(batch)).astype(np.int64)
    ).tolist()
    is_removed[bounds[1:] - 1] = True
    kept_bytes = np.frombuffer(data, np.uint8)[~is_removed].tobytes()
    return {
        "doc_id": batch["doc_id"],
        "n_bytes": n_bytes,
        "spans": as_lists(spans, np.bincount(row_indexes, minlength=len(batch))),
        "kept": [
            kept_bytes[start:end] for start, end in zip(kept_bounds, kept_bounds[1:])
        ],
    }


def _coverage_mask(
    size: int, starts: np.ndarray, ends: np.ndarray, signs: np.ndarray
) -> np.ndarray:
    """Return a mask of the positions where the signs of all covering ranges sum to more than zero."""
    deltas = np.zeros(size, np.int32)
    np.add.at(deltas, starts, signs)
    np.subtract.at(deltas, ends, signs)
    return np.cumsum(deltas, out=deltas) > 0
