"""Weighted mixing of sources into shards of fixed-length word blocks.

Each source's documents are concatenated in pseudorandom order and split into blocks. Each output shard samples its
per-source block counts from a multinomial distribution. A source's slots are numbered across shards, mapped through
a pseudorandom permutation of its blocks (a new one per epoch), and joined to the blocks by index. As a result, no
block repeats until all of its source's blocks are used, and the same seed produces the same mix on any cluster.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    crc32,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    pmod,
    row_number,
    rtrim,
    sort_array,
    struct,
    when,
    xxhash64,
)

from siloscope.llm.blocks import make_table_builder
from siloscope.llm.columns import (
    WORD_PATTERN,
    count_matches,
    text_or_empty,
    extract_words,
)
from siloscope.llm.kernels.arrays import extend_hash, sizes_to_run_ids, concat_ranges
from siloscope.llm.kernels.permutation import permute
from siloscope.llm.steps import stored
from siloscope.session import create_small_dataframe

Weights = Mapping[str | None, float] | Callable[[Sequence[str | None]], Sequence[float]]

MAX_SOURCES = 100_000

# Each source is hashed into buckets (the "lane" column), grouped into bands, so no task processes a whole large source.
_NUM_BUCKETS = 16_384
_BUCKETS_PER_BAND = 128
_WORD_WITH_SPACING_PATTERN = WORD_PATTERN + r"[\x20\x09-\x0D]*"
_DRAWS_SCHEMA = "shard long, source_no int, drawn long"
_SLOTS_SCHEMA = "shard long, slot int, source_no int, block long, block_words long"


@dataclass(frozen=True)
class MixSettings:
    """``budget`` is the mix's size as a multiple of the corpus. No word is used more than ``max_repeats`` times."""

    budget: float = 1.0
    max_repeats: int = 1
    block_words: int = 1024
    shard_blocks: int = 4096
    seed: int = 0


def allocate_capped_targets(
    sizes: Sequence[int], weights: Sequence[float], budget: float, max_repeats: int
) -> list[Fraction]:
    """Allocate ``budget`` times the total size by weight, redistributing any excess over a source's repeat cap."""
    if any(weight < 0 for weight in weights):
        raise ValueError("weights must not be negative")
    exact_weights = [Fraction(weight) for weight in weights]
    remaining_words = Fraction(budget) * sum(sizes)
    remaining_weight = sum(exact_weights)
    targets = [Fraction(0)] * len(sizes)
    for source in sorted(
        (i for i, weight in enumerate(exact_weights) if weight),
        key=lambda i: sizes[i] / exact_weights[i],
    ):
        targets[source] = min(
            remaining_words * exact_weights[source] / remaining_weight,
            Fraction(max_repeats * sizes[source]),
        )
        remaining_words = remaining_words - targets[source]
        remaining_weight = remaining_weight - exact_weights[source]
    return targets


class SourceMix:
    """A mix of ``docs`` (doc_id, text, source) in which each source contributes its rounded target word count.

    ``weights`` is either a mapping from source to weight, defaulting to 0, or a function from the sorted sources (by
    code point, null last) to their weights. Up to ``MAX_SOURCES`` sources are supported.

    Null is treated as a regular source. A text that is null or has no words has size 0 and is never sampled. A long
    text spans multiple blocks. IDs may be null or duplicated, and each row is a separate document. Other columns are
    ignored, and empty input produces an empty mix.
    """

    def __init__(
        self, docs: DataFrame, weights: Weights, settings: MixSettings = MixSettings()
    ):
        self.settings = settings
        digests = xxhash64(text_or_empty()).alias("hash"), crc32(text_or_empty()).alias(
            "checksum"
        )
        sized_docs = docs.select(
            "doc_id",
            struct("doc_id", *digests).alias("text_key"),
            coalesce(concat(lit("0"), col("source").cast("string")), lit("1")).alias(
                "source_key"
            ),
            pmod(
                xxhash64("doc_id", text_or_empty(), lit(settings.seed)), _NUM_BUCKETS
            ).alias("lane"),
            count_matches(text_or_empty(), WORD_PATTERN).alias("size"),
            text_or_empty().alias("text"),
        )
        bucket_sizes = stored(
            sized_docs.groupBy("source_key", "lane").agg(
                F.sum("size").alias("lane_size")
            )
        )
        sources, sizes, quotas = _plan_source_targets(bucket_sizes, weights, settings)
        self._texts = sized_docs.select("text_key", "text").dropDuplicates(["text_key"])
        self._layout = _assign_word_offsets(sized_docs, bucket_sizes, sources).drop(
            "text"
        )
        self._slots = _slots(docs.sparkSession, sizes, quotas, settings)

    def usage(self) -> DataFrame:
        """Return per-document usage: doc_id, size, source_size, the source's target, words ``taken``, and source."""
        doc_columns = ("doc_id", "size", "source_size", "target")
        sampled_words = coalesce(F.sum("n_words"), lit(0)).alias("taken")
        assigned_segments = self._placed(self._pieces(self._layout), "left")
        return (
            assigned_segments.groupBy("source", "lane", "place", *doc_columns)
            .agg(sampled_words)
            .select(*doc_columns, "taken", "source")
        )

    def blocks(self) -> DataFrame:
        """Return the mixed blocks, sorted within each shard: shard, slot, source, doc_ids, n_words and text.

        A block has ``block_words`` words, or fewer at the end of a source or of its target, with their original
        spacing. Documents within a block are separated by a blank line.
        """
        # Segments are computed from sizes alone, so text is shuffled only to join them and to repartition by shard.
        doc_segments = (
            self._placed(self._pieces(self._layout), "inner")
            .filter("n_words > 0")
            .groupBy("text_key", "source", "place")
            .agg(
                collect_list(
                    struct("shard", "slot", "offset", "first_word", "n_words")
                ).alias("cuts")
            )
        )
        spaced_words = explode(
            array(extract_words(col("text"), _WORD_WITH_SPACING_PATTERN))
        )
        sorted_segments = sort_array(collect_list(struct("offset", "doc_id", "text")))
        return (
            self._texts.join(doc_segments.hint("merge"), "text_key")
            .withColumn("words", spaced_words)
            .select("text_key.doc_id", "source", "words", inline("cuts"))
            .withColumn(
                "text",
                _join_word_slice(col("words"), col("first_word"), col("n_words")),
            )
            .drop("words")
            .repartition("shard")
            .groupBy("shard", "slot", "source")
            .agg(sorted_segments.alias("parts"), F.sum("n_words").alias("n_words"))
            .withColumns(
                {
                    "doc_ids": col("parts.doc_id"),
                    "text": array_join("parts.text", "\n\n"),
                }
            )
            .select("shard", "slot", "source", "doc_ids", "n_words", "text")
            .sortWithinPartitions("shard", "slot")
        )

    def _pieces(self, layout: DataFrame) -> DataFrame:
        """Split each document into one segment per block it overlaps, with offsets into the document and the block."""
        block_size = self.settings.block_words
        start = col("start")
        end = col("start") + col("size")
        overlapping_blocks = expr(
            f"sequence(start DIV {block_size}, greatest(start, start + size - 1) DIV {block_size})"
        )
        # Documents without words share a few offsets, so salt them with negative block numbers to avoid skew.
        blocks = when(col("size") > 0, overlapping_blocks).otherwise(
            array(-1 - col("lane"))
        )
        segment_start = greatest(start, col("block") * block_size)
        return layout.withColumn("block", explode(blocks)).withColumns(
            {
                "first_word": segment_start - start,
                "offset": segment_start - col("block") * block_size,
                "piece_words": greatest(
                    least(end, (col("block") + 1) * block_size) - segment_start, lit(0)
                ),
            }
        )

    def _placed(self, segments: DataFrame, how: str) -> DataFrame:
        remaining_words = greatest(col("block_words") - col("offset"), lit(0))
        # Force a sort-merge join: slots grow with the corpus, but Spark sizes them from the shard list and would broadcast.
        assigned_segments = segments.join(
            self._slots.hint("merge"), ["source_no", "block"], how
        )
        return assigned_segments.withColumn(
            "n_words", least("piece_words", remaining_words)
        )


def _join_word_slice(spaced_words: Column, start: Column, count: Column) -> Column:
    joined = array_join(
        F.slice(spaced_words, (start + 1).cast("int"), count.cast("int")), ""
    )
    return rtrim(joined, lit(" \t\n\v\f\r"))


def _plan_source_targets(
    bucket_sizes: DataFrame, weights: Weights, settings: MixSettings
) -> tuple[DataFrame, np.ndarray, np.ndarray]:
    """Return the sources DataFrame and, in the same order, each source's size and integer word quota."""
    totals = (
        bucket_sizes.groupBy("source_key")
        .agg(F.sum("lane_size"))
        .orderBy("source_key")
        .take(MAX_SOURCES + 1)
    )
    if len(totals) > MAX_SOURCES:
        raise ValueError(f"a mix may have up to {MAX_SOURCES} sources")
    keys = [key for key, _ in totals]
    sizes = [size for _, size in totals]
    names = [key[1:] if key.startswith("0") else None for key in keys]
    source_weights = (
        list(weights(names))
        if callable(weights)
        else [weights.get(name, 0) for name in names]
    )
    targets = allocate_capped_targets(
        sizes, source_weights, settings.budget, settings.max_repeats
    )
    rows = zip(keys, range(len(keys)), names, sizes, map(float, targets))
    schema = "source_key string, source_no int, source string, source_size long, target double"
    quotas = np.array([round(target) for target in targets], np.int64)
    return (
        create_small_dataframe(bucket_sizes.sparkSession, rows, schema),
        np.array(sizes, np.int64),
        quotas,
    )


def _assign_word_offsets(
    sized_docs: DataFrame, bucket_sizes: DataFrame, sources: DataFrame
) -> DataFrame:
    """Add each document's ``start`` word offset within its source, using prefix sums over bands, buckets and rows."""

    def sum_preceding(size_column: str, window: WindowSpec) -> Column:
        return F.sum(size_column).over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ) - col(size_column)

    source_window = Window.partitionBy("source_key")
    band_window = Window.partitionBy("source_key", "band")
    bucket_window = Window.partitionBy("source_key", "lane").orderBy(
        "doc_id", "text_hash"
    )
    banded_buckets = bucket_sizes.withColumn(
        "band", expr(f"lane DIV {_BUCKETS_PER_BAND}")
    )
    band_sizes = banded_buckets.groupBy("source_key", "band").agg(
        F.sum("lane_size").alias("band_size")
    )
    band_starts = band_sizes.withColumn(
        "band_start", sum_preceding("band_size", source_window.orderBy("band"))
    )
    # Each window needs the same shuffle as the join before it, so broadcasting would save nothing.
    bucket_starts = banded_buckets.join(
        band_starts.join(sources, "source_key").hint("merge"), ["source_key", "band"]
    )
    bucket_starts = bucket_starts.withColumn(
        "start",
        col("band_start") + sum_preceding("lane_size", band_window.orderBy("lane")),
    )
    return (
        sized_docs.withColumn("text_hash", xxhash64("text"))
        .join(bucket_starts.hint("merge"), ["source_key", "lane"])
        .withColumns(
            {
                "place": row_number().over(bucket_window),
                "start": col("start") + sum_preceding("size", bucket_window),
            }
        )
    )


def _slots(
    spark: SparkSession, sizes: np.ndarray, quotas: np.ndarray, settings: MixSettings
) -> DataFrame:
    """Assign a source block to every slot of every shard, along with the number of words to use from it."""
    block_size = settings.block_words
    seed = settings.seed
    blocks_per_epoch = -(-sizes // block_size)
    full_epochs, remaining_words = np.divmod(quotas, np.maximum(sizes, 1))
    n_slots = full_epochs * blocks_per_epoch - (-remaining_words // block_size)
    n_shards = -(-int(n_slots.sum()) // settings.shard_blocks)
    build_draws_table = make_table_builder(_DRAWS_SCHEMA)
    build_slots_table = make_table_builder(_SLOTS_SCHEMA)

    def sample_block_counts(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
            counts = np.random.default_rng([seed, shard, 0]).multinomial(
                settings.shard_blocks, n_slots / n_slots.sum()
            )
            # The last shard takes all remaining blocks, so sampling affects block placement but not per-source totals.
            requested_counts = n_slots if shard == n_shards - 1 else counts
            sources = np.flatnonzero(requested_counts)
            columns = {
                "shard": np.full(len(sources), shard),
                "source_no": sources,
                "drawn": requested_counts[sources],
            }
            yield from build_draws_table(columns).to_batches()

    def assign_slots(draws: pa.Table) -> pa.Table:
        draws = draws.sort_by("source_no")
        shard = draws["shard"][0].as_py()
        sources = draws["source_no"].to_numpy()
        ends = draws["until"].to_numpy()
        starts = ends - draws["drawn"].to_numpy()
        counts = np.maximum(np.minimum(ends, n_slots[sources]) - starts, 0)
        slot_sources = sources[sizes_to_run_ids(counts)]
        epochs, index_in_epoch = np.divmod(
            concat_ranges(starts, counts), blocks_per_epoch[slot_sources]
        )
        permutation_keys = extend_hash(
            extend_hash(slot_sources.astype(np.uint64), np.uint64(seed)),
            epochs.astype(np.uint64),
        )
        # A source's partial final block stays last in every epoch, so each slot's word offset can be computed directly.
        word_offsets = epochs * sizes[slot_sources] + index_in_epoch * block_size
        return build_slots_table(
            {
                "shard": np.full(len(slot_sources), shard),
                "slot": np.random.default_rng([seed, shard, 1]).permutation(
                    len(slot_sources)
                ),
                "source_no": slot_sources,
                "block": permute(
                    index_in_epoch, sizes[slot_sources] // block_size, permutation_keys
                ),
                "block_words": np.minimum(
                    quotas[slot_sources] - word_offsets, block_size
                ),
            }
        )

    cumulative_draws = F.sum("drawn").over(
        Window.partitionBy("source_no").orderBy("shard")
    )
    draws = (
        spark.range(n_shards)
        .mapInArrow(sample_block_counts, _DRAWS_SCHEMA)
        .withColumn("until", cumulative_draws)
    )
    return draws.groupBy("shard").applyInArrow(assign_slots, _SLOTS_SCHEMA)
