"""Stages of an exact Jaccard self-join with prefix filtering, shared by the line-level and document-level joins.

Tokens are ordered by exact corpus frequency. Two sets that meet the threshold must share one of their rarest tokens,
so only those are added to the inverted index. Within a posting list, pairs are pruned by length, by token position
(Xiao et al., 2008) and by a parity sketch (Sandes et al., 2020). None of the filters produces false negatives.

A cluster of n near-duplicates has O(n^2) matching pairs, and few callers need them all, so the join has two phases.
``find_initial_candidates`` picks one likely partner per posting, which resolves nearly all of such a cluster at
linear cost. ``find_all_candidates`` then runs an exhaustive search for the sets that remain unresolved.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_union,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    inline,
    lit,
    log2,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from siloscope.llm.blocks import (
    Columns,
    TextBlocks,
    encode_addresses,
    decode_corpus_counts,
    decode_block_id,
    decode_indexes,
    make_table_builder,
)
from siloscope.llm.kernels.arrays import (
    as_binary,
    as_lists,
    from_binary,
    mix64,
    sizes_to_run_ids,
    concat_ranges,
    run_start_mask,
)
from siloscope.llm.kernels.overlap import (
    Postings,
    TokenSets,
    build_inverted_index,
    find_candidate_pairs,
    prefix_lengths,
)
from siloscope.llm.steps import compute_group_count, stored
from siloscope.operators.skew import lookup_join, salted_join

TILE_POSTINGS_SETTING = "spark.siloscope.tilePostings"
_DEFAULT_TILE_POSTINGS = 4096
_POSTINGS_PER_SHARD = 50_000
_PACK_BATCH_BYTES = 16 << 20

_PROFILES_SCHEMA = (
    "item long, doc_id long, digest_a long, digest_b long, size int, loners int, matches int, n_rare int, "
    "prefix array<long>, sketch binary"
)
DIGEST_COLUMNS = ("digest_a", "digest_b")
NULL_ID_RANK = (1 << 63) - 1
_SIGNATURE_COLUMNS = ("size", "loners", "matches", "n_rare", "prefix", "sketch")


def as_threshold(similarity: float) -> Fraction:
    """Convert a similarity to an exact fraction so that rounding never drops a pair exactly at the threshold."""
    threshold = Fraction(similarity).limit_denominator(10_000)
    if not 0 < threshold <= 1:
        raise ValueError("the similarity must be above 0 and at most 1")
    return threshold


def one_match(
    sets: TokenSets, frequencies: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Require one shared prefix token for every set, as in standard prefix filtering."""
    return np.ones(len(sets.sizes), np.int64)


@dataclass(frozen=True)
class SetJoin:
    """Configuration for a set similarity join.

    ``items(rows)`` returns the texts to compare in a block and the doc_id of each. ``tokenize(texts)`` returns
    their token hashes and per-text token counts. ``choose_matches(sets, frequencies, threshold)`` returns the
    required prefix overlap for each set.
    """

    items: Callable[[pa.RecordBatch], tuple[pa.Array, pa.Array]]
    tokenize: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]
    threshold: Fraction
    sketch_words: int
    choose_matches: Callable[[TokenSets, np.ndarray, Fraction], np.ndarray] = one_match


def profile_items(join: SetJoin, blocks: TextBlocks) -> DataFrame:
    """Compute each item's address, doc_id, 128-bit set digest (``DIGEST_COLUMNS``) and ``build_postings`` inputs."""
    postings_per_tile = _get_postings_per_tile(blocks.table)

    def count_tokens(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        vocabulary, item_counts, _ = build_inverted_index(
            *join.tokenize(join.items(batch)[0])
        )
        return vocabulary, item_counts

    def profile_block(
        block_id: int, batch: pa.RecordBatch, corpus_counts: pa.Table
    ) -> Columns:
        (texts, doc_ids), counts = join.items(batch), decode_corpus_counts(
            corpus_counts
        )
        sets = TokenSets.of(*join.tokenize(texts), counts)
        hashes = sets.vocabulary[sets.tokens]
        frequencies = counts[sets.tokens]
        matches = join.choose_matches(sets, frequencies, join.threshold)
        n_singletons = sets.sums(frequencies == 1)
        # Tokens unique to one set sort first. They count toward the prefix length but need no postings.
        can_match = n_singletons < prefix_lengths(sets.sizes, join.threshold, 1)
        n_postings = np.where(
            can_match,
            prefix_lengths(sets.sizes, join.threshold, matches) - n_singletons,
            0,
        )
        prefix_indexes = concat_ranges(
            np.cumsum(sets.sizes) - sets.sizes + n_singletons, n_postings
        )
        sketches = sets.parity_sketches(
            (frequencies > 1) & np.repeat(can_match, sets.sizes), join.sketch_words
        )
        return {
            "item": encode_addresses(block_id, np.arange(len(texts))),
            "doc_id": doc_ids,
            "digest_a": sets.sums(hashes).view(np.int64),
            "digest_b": sets.sums(mix64(sets.vocabulary)[sets.tokens]).view(np.int64),
            "size": sets.sizes,
            "loners": n_singletons,
            "matches": matches,
            "n_rare": sets.sums(frequencies <= postings_per_tile) - n_singletons,
            "prefix": as_lists(hashes[prefix_indexes].view(np.int64), n_postings),
            "sketch": [
                sketch.tobytes() if is_eligible else b""
                for sketch, is_eligible in zip(sketches, can_match)
            ],
        }

    return blocks.map_with(
        blocks.corpus_counts(count_tokens), profile_block, _PROFILES_SCHEMA
    )


def find_initial_candidates(
    join: SetJoin, sets: DataFrame, rank: Column, tiebreaker: Column, n_passes: int = 1
) -> list[DataFrame]:
    """Run a bounded search for the most likely earlier ``partner`` of each posting of ``sets``.

    ``required`` is the number of posting lists the pair must share, and ``unfinished`` flags postings that may
    have more partners. Returns the postings that have a partner, are unfinished, or could match an unfinished one.
    Long posting lists are tiled by two independent hashes so that candidates found within tiles still connect the
    whole list; their postings are returned twice. Posting lists are independent, so they are partitioned into
    ``n_passes`` DataFrames that can be computed sequentially.
    """
    n_postings = sets.agg(F.sum(size("prefix"))).first()[0] or 0
    n_shards = compute_group_count(
        sets.sparkSession, n_postings // n_passes, _POSTINGS_PER_SHARD
    )
    hot_postings = build_postings(
        stored(sets.filter("size(prefix) > n_rare")), rank, tiebreaker
    ).filter("crowded")
    ranked = sets.select(
        "item", tiebreaker.alias("tie"), rank.alias("rank"), *_SIGNATURE_COLUMNS
    ).filter("size(prefix) > 0")
    candidate_fields = StructType.fromDDL(
        "partner long, required int, unfinished boolean"
    )
    schema = StructType([*hot_postings.schema.toNullable(), *candidate_fields])
    posting_dtype = _pack_rare_postings(join.sketch_words)
    build_table = make_table_builder(schema)

    def find_best_candidates(shard: pa.Table, postings: Postings) -> Columns:
        all_rows = np.arange(len(shard))
        probes, candidates, truncated = find_candidate_pairs(
            postings, all_rows, all_rows, join.threshold, best_only=True
        )
        partners = np.full(len(shard), -1)
        partners[probes] = candidates
        unfinished = shard["tile"].to_numpy() > 0
        unfinished[truncated] = True
        finished_rows = np.flatnonzero(~unfinished)
        unfinished_rows = np.flatnonzero(unfinished)
        reverse_matches, _, _ = find_candidate_pairs(
            postings.later_first(),
            finished_rows,
            unfinished_rows,
            join.threshold,
            best_only=True,
        )
        selected = np.union1d(
            np.flatnonzero((partners >= 0) | unfinished), reverse_matches
        )
        output = shard.drop_columns(["tile", "shard"]).take(selected)
        partner_table = shard.select(["item", "matches"]).take(
            pa.array(partners[selected], mask=partners[selected] < 0)
        )
        return {
            **dict(zip(output.column_names, output.columns)),
            "partner": partner_table["item"],
            "required": pc.min_element_wise(
                output["matches"], partner_table["matches"]
            ),
            "unfinished": unfinished[selected],
        }

    def process_shard(packets: pa.Table, tiles: pa.Table) -> pa.Table:
        return build_table(
            find_best_candidates(
                *_sort_postings(
                    pa.concat_tables(
                        [_unpack_postings(packets, posting_dtype, tiles.schema), tiles]
                    )
                )
            )
        )

    def build_pass(pass_index: int) -> DataFrame:
        packets = _pack_rare_postings_for_pass(
            ranked, posting_dtype, n_shards, pass_index, n_passes
        )
        tiles = _with_shard(
            _assign_tiles(hot_postings.filter(pmod("token", n_passes) == pass_index)),
            n_shards,
        )
        return (
            packets.groupBy("shard")
            .cogroup(tiles.groupBy("shard"))
            .applyInArrow(process_shard, schema)
        )

    return [build_pass(pass_index) for pass_index in range(n_passes)]


def find_all_candidates(join: SetJoin, postings_df: DataFrame) -> DataFrame:
    """Return (item, partner) for every earlier partner that passes the filters, for postings where ``seeks`` is true.

    Long posting lists are split into bounded tiles so that each probe posting is compared with every other
    posting exactly once. ``postings_df`` is scanned several times.
    """
    list_stats = postings_df.groupBy("token").agg(
        count("*").alias("n_offers"), count_if("seeks").alias("n_seekers")
    )
    list_stats = stored(
        list_stats.filter("n_seekers > 0 AND n_offers > 1").withColumns(
            {
                "offer_lanes": _salt_bucket_count(col("n_offers"), postings_df),
                "seeker_lanes": _salt_bucket_count(col("n_seekers"), postings_df),
            }
        )
    )
    n_postings = (
        list_stats.agg(
            F.sum(expr("n_offers * seeker_lanes + n_seekers * offer_lanes"))
        ).first()[0]
        or 0
    )

    def compute_tile_id(probe_bucket: Column, build_bucket: Column) -> Column:
        return probe_bucket * col("offer_lanes") + build_bucket

    def list_buckets(bucket_count_column: str) -> Column:
        return sequence(lit(0), col(bucket_count_column) - 1)

    build_tiles = transform(
        list_buckets("seeker_lanes"),
        lambda bucket: compute_tile_id(bucket, _salt_bucket("offer_lanes", 0)),
    )
    probe_tiles = transform(
        list_buckets("offer_lanes"),
        lambda bucket: compute_tile_id(_salt_bucket("seeker_lanes", 1), bucket),
    )
    tiled = (
        salted_join(
            postings_df,
            list_stats.select("token", "offer_lanes", "seeker_lanes"),
            "token",
            "item",
        )
        .withColumn(
            "tile",
            explode(
                when(col("seeks"), array_union(build_tiles, probe_tiles)).otherwise(
                    build_tiles
                )
            ),
        )
        .withColumn(
            "offers", col("tile") % col("offer_lanes") == _salt_bucket("offer_lanes", 0)
        )
        .withColumn(
            "seeks",
            col("seeks")
            & (expr("tile DIV offer_lanes") == _salt_bucket("seeker_lanes", 1)),
        )
        .drop("offer_lanes", "seeker_lanes")
    )

    def search_shard(shard: pa.Table, postings: Postings) -> Columns:
        probe_rows, build_rows = (
            np.flatnonzero(shard[role].to_numpy()) for role in ("seeks", "offers")
        )
        left, right, _ = find_candidate_pairs(
            postings, probe_rows, build_rows, join.threshold, best_only=False
        )
        items = shard["item"].to_numpy()
        matches = shard["matches"].to_numpy()
        probe_order = np.argsort(left)
        partner_fields = [
            items[right[probe_order]],
            np.minimum(matches[left], matches[right])[probe_order],
        ]
        partners = pa.StructArray.from_arrays(partner_fields, ["partner", "required"])
        matched_probes, n_partners = np.unique(left, return_counts=True)
        return {
            "item": items[matched_probes],
            "partners": as_lists(partners, n_partners),
        }

    n_shards = compute_group_count(
        postings_df.sparkSession, n_postings, _POSTINGS_PER_SHARD
    )
    candidates = _apply_by_tile(
        tiled,
        n_shards,
        search_shard,
        "item long, partners array<struct<partner: long, required: int>>",
    )
    return filter_by_prefix_matches(candidates.select("item", inline("partners")))


def verified(join: SetJoin, blocks: TextBlocks, pairs: DataFrame) -> DataFrame:
    """Keep the ``pairs`` (item, partner) whose full sets meet the threshold. Only candidate texts are retokenized."""
    pairs = stored(pairs.select("item", "partner"))
    if pairs.isEmpty():
        return pairs

    def tokenize_items(
        block_id: int, batch: pa.RecordBatch, block_items: pa.Table
    ) -> Columns | None:
        indexes = decode_indexes(block_items["item"])
        if not len(indexes):
            return None
        sets = TokenSets.of(*join.tokenize(join.items(batch)[0].take(indexes)))
        return {
            "item": block_items["item"],
            "tokens": as_lists(sets.vocabulary[sets.tokens].view(np.int64), sets.sizes),
        }

    items = pairs.select(explode(array("item", "partner")).alias("item")).distinct()
    sets = stored(
        blocks.map_with(
            items.select("item", decode_block_id("item")),
            tokenize_items,
            "item long, tokens array<long>",
        )
    )
    joined = lookup_join(
        lookup_join(pairs, sets.toDF("partner", "others"), "partner", "inner"),
        sets,
        "item",
        "inner",
    )
    numerator, denominator = join.threshold.as_integer_ratio()
    overlap = size(array_intersect("tokens", "others")).cast("long")
    total_size = size("tokens").cast("long") + size("others")
    return stored(
        joined.filter(
            overlap * (numerator + denominator) >= total_size * numerator
        ).select("item", "partner")
    )


def deduplicate_sets(profiles: DataFrame) -> DataFrame:
    """Keep one item per distinct non-empty set, choosing the lowest ``rank`` and breaking ties by address.

    The rank is the doc_id, or ``NULL_ID_RANK`` if it is null. Duplicates are combined map-side before the shuffle.
    """
    candidate = struct(
        coalesce("doc_id", lit(NULL_ID_RANK)).alias("rank"), "item", *_SIGNATURE_COLUMNS
    )
    return (
        profiles.filter("size > 0")
        .groupBy(*DIGEST_COLUMNS)
        .agg(F.min(candidate).alias("first"))
        .select(*DIGEST_COLUMNS, "first.*")
    )


def build_postings(sets: DataFrame, rank: Column, tiebreaker: Column) -> DataFrame:
    """Explode profiled ``sets`` into one row per prefix token. Sets with equal rank and tiebreaker are never paired.

    ``crowded`` flags hot tokens, whose corpus frequency does not guarantee that their posting list fits in one tile.
    """
    position = col("position")
    n_skipped = greatest(position - col("matches") + 1, lit(0))
    return sets.select("*", posexplode("prefix").alias("position", "token")).select(
        "token",
        "item",
        tiebreaker.alias("tie"),
        rank.alias("rank"),
        "size",
        (col("size") - col("loners") - n_skipped).alias("reach"),
        "loners",
        "matches",
        (position >= col("n_rare")).alias("crowded"),
        "sketch",
    )


def filter_by_prefix_matches(prefix_matches: DataFrame) -> DataFrame:
    """Return the distinct (item, partner) pairs that matched in at least ``required`` posting lists."""
    pair_counts = (
        prefix_matches.filter("partner IS NOT NULL")
        .groupBy("item", "partner", "required")
        .count()
    )
    return pair_counts.filter("count >= required").select("item", "partner")


def _get_postings_per_tile(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(TILE_POSTINGS_SETTING, str(_DEFAULT_TILE_POSTINGS))
    )


def _salt_bucket_count(n_postings: Column, df: DataFrame) -> Column:
    """Return a power-of-two bucket count, so a near-duplicate cluster's similarly sized lists split the same way."""
    return F.pow(
        2, ceil(log2(greatest(n_postings / _get_postings_per_tile(df), lit(1))))
    ).cast("long")


def _salt_bucket(bucket_count_column: str, seed: int) -> Column:
    return pmod(xxhash64("item", lit(seed)), col(bucket_count_column))


def _assign_tiles(hot_postings: DataFrame) -> DataFrame:
    """Assign each posting to two tiles, or to tile 0 if its entire posting list fits in one."""
    bucket_counts = hot_postings.groupBy("token").agg(
        _salt_bucket_count(count("*"), hot_postings).alias("lanes")
    )
    salted_tiles = array(
        *(1 + 2 * _salt_bucket("lanes", seed) + seed for seed in (0, 1))
    )
    tiles = when(col("lanes") == 1, array(lit(0))).otherwise(salted_tiles)
    return (
        salted_join(hot_postings, bucket_counts, "token", "item")
        .withColumn("tile", explode(tiles))
        .drop("lanes")
    )


def _pack_rare_postings(sketch_words: int) -> np.dtype:
    long_columns = ("token", "item", "tie", "rank")
    int_columns = ("size", "reach", "loners", "matches")
    numeric_fields = [(name, "<i8") for name in long_columns] + [
        (name, "<i4") for name in int_columns
    ]
    return np.dtype([*numeric_fields, ("sketch", "<u8", (sketch_words,))])


def _pack_rare_postings_for_pass(
    sets: DataFrame,
    posting_dtype: np.dtype,
    n_shards: int,
    pass_index: int,
    n_passes: int,
) -> DataFrame:
    """Pack one pass's rare-token postings into binary packets to reduce per-row shuffle overhead."""

    def pack_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        lengths = pc.list_value_length(batch["prefix"]).to_numpy()
        tokens = batch["prefix"].flatten().to_numpy()
        row_indexes = sizes_to_run_ids(lengths)
        positions = concat_ranges(0, lengths)
        selected = np.flatnonzero(
            (positions < batch["n_rare"].to_numpy()[row_indexes])
            & (tokens % n_passes == pass_index)
        )
        sort_keys = np.sort(tokens[selected] // n_passes % n_shards << 32 | selected)
        shard_ids, selected = np.divmod(sort_keys, 1 << 32)
        row_indexes = row_indexes[selected]
        postings = np.empty(len(selected), posting_dtype)
        for name in ("item", "tie", "rank", "size", "loners", "matches"):
            postings[name] = batch[name].to_numpy()[row_indexes]
        postings["token"], postings["sketch"] = tokens[selected], _decode_sketches(
            batch["sketch"]
        ).take(row_indexes, axis=0)
        postings["reach"] = (
            postings["size"]
            - postings["loners"]
            - np.maximum(positions[selected] - postings["matches"] + 1, 0)
        )
        shard_starts = np.flatnonzero(run_start_mask(shard_ids))
        return pa.record_batch(
            {
                "shard": shard_ids[shard_starts].astype(np.int32),
                "packet": as_binary(postings, shard_starts),
            }
        )

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for batch in filter(len, batches):
            buffer.append(batch)
            buffered_bytes += (
                len(batch["prefix"].flatten()) * posting_dtype.itemsize // n_passes
            )
            if buffered_bytes >= _PACK_BATCH_BYTES:
                yield pack_batch(pa.concat_batches(buffer))
                buffer, buffered_bytes = [], 0
        if buffer:
            yield pack_batch(pa.concat_batches(buffer))

    return sets.mapInArrow(pack_partition, "shard int, packet binary")


def _unpack_postings(
    packets: pa.Table, posting_dtype: np.dtype, schema: pa.Schema
) -> pa.Table:
    """Unpack ``packets`` into one row per posting. Each posting list forms a single tile."""
    postings = from_binary(packets["packet"], posting_dtype)
    sizes = pc.binary_length(packets["packet"]).to_numpy() // posting_dtype.itemsize
    columns = {
        **{name: postings[name] for name in posting_dtype.names},
        "sketch": as_binary(
            np.ascontiguousarray(postings["sketch"]), np.arange(len(postings))
        ),
        "crowded": np.zeros(len(postings), bool),
        "tile": np.zeros(len(postings), np.int64),
        "shard": np.repeat(packets["shard"].to_numpy(), sizes),
    }
    return pa.table(columns, schema)


def _decode_sketches(sketches: pa.Array) -> np.ndarray:
    words = np.frombuffer(
        sketches.buffers()[2], np.uint64, sketches.total_values_length // 8
    )
    return words.reshape(len(sketches), -1)


def _with_shard(tiled: DataFrame, n_shards: int) -> DataFrame:
    return tiled.withColumn(
        "shard", pmod(xxhash64("token", "tile"), n_shards).cast("int")
    )


def _sort_postings(shard: pa.Table) -> tuple[pa.Table, Postings]:
    """Sort a shard by token, tile, size and item, and return it with the corresponding ``Postings``."""
    shard = shard.take(
        np.lexsort(
            [shard[name].to_numpy() for name in ("item", "size", "tile", "token")]
        )
    )
    bucket_ids = np.cumsum(
        run_start_mask(shard["token"].to_numpy(), shard["tile"].to_numpy())
    )
    numeric_columns = (
        shard[name].to_numpy().astype(np.int64)
        for name in ("size", "reach", "loners", "rank", "tie")
    )
    return shard, Postings(
        bucket_ids, *numeric_columns, _decode_sketches(shard["sketch"].combine_chunks())
    )


def _apply_by_tile(
    tiled: DataFrame,
    n_shards: int,
    func: Callable[[pa.Table, Postings], Columns],
    schema: str | StructType,
) -> DataFrame:
    """Hash-partition whole tiles into ``n_shards`` shards and apply ``func`` to each shard's sorted postings."""
    build_table = make_table_builder(schema)
    sharded = _with_shard(tiled, n_shards).groupBy("shard")
    return sharded.applyInArrow(
        lambda shard: build_table(func(*_sort_postings(shard))), schema
    )
