"""Corpus-wide removal of near-duplicate lines using an exact set-similarity join."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit
from pyspark.sql.types import LongType, StructField, StructType

from siloscope.llm.blocks import (
    Columns,
    TextBlocks,
    decode_block_id,
    decode_indexes,
    with_positional_names,
)
from siloscope.llm.columns import WORD_PATTERN
from siloscope.llm.kernels.arrays import as_lists
from siloscope.llm.kernels.words import hashed_words
from siloscope.llm.set_join import (
    DIGEST_COLUMNS,
    SetJoin,
    find_all_candidates,
    as_threshold,
    find_initial_candidates,
    deduplicate_sets,
    filter_by_prefix_matches,
    profile_items,
    verified,
)
from siloscope.llm.steps import stored, materialize_result
from siloscope.session import union_all

_COUNT_COLUMNS = ("n_lines", "n_removed")
_SKETCH_WORDS = 3

# The posting lists are larger than the corpus but independent, so only one pass's lists are on disk at a time.
_NUM_PASSES = 2


def remove_similar_lines(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Remove each line of ``docs`` (doc_id, text) that is a near-duplicate of an earlier line.

    Lines are split on line feeds and compared as sets of words with A-Z lowercased. A line is removed if its Jaccard
    similarity to an earlier line is at least ``similarity``, even if that line is also removed. Lines are ordered by
    doc_id, then by position in the document. Returns every row with the remaining lines as ``text``, its other columns
    unchanged, and the counts ``n_lines`` and ``n_removed``, which replace any existing columns with those names.

    Lines without words are always kept. A null text stays null and has no lines; a text with all lines removed becomes
    empty. Null IDs sort last. Ties on doc_id are broken by input order, so only the first of any duplicate rows keeps
    its lines. Empty input produces an empty result.
    """
    docs = docs.drop(*_COUNT_COLUMNS)
    renamed = with_positional_names(docs)
    blocks = TextBlocks.write(renamed)
    join = SetJoin(
        _get_lines_with_doc_ids, hashed_words, as_threshold(similarity), _SKETCH_WORDS
    )
    match_flags = materialize_result(
        docs.sparkSession, lambda: _flag_similar_lines(blocks, join)
    )
    schema = StructType(
        [
            *renamed.schema.toNullable(),
            *(StructField(name, LongType()) for name in _COUNT_COLUMNS),
        ]
    )
    return blocks.map_with(
        match_flags,
        lambda _, rows, block_flags: _rebuild_documents(rows, block_flags),
        schema,
    ).toDF(*docs.columns, *_COUNT_COLUMNS)


def drop_similar_lines(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Like ``remove_similar_lines``, but return only the input columns and drop rows whose words were all removed."""
    deduplicated = remove_similar_lines(with_positional_names(docs), similarity)
    return (
        deduplicated.filter((col("n_removed") == 0) | col("text").rlike(WORD_PATTERN))
        .drop(*_COUNT_COLUMNS)
        .toDF(*docs.columns)
    )


def _flag_similar_lines(blocks: TextBlocks, join: SetJoin) -> DataFrame:
    """Return a row for the first line with each word set, plus a ``matched`` row if it is similar to an earlier line."""
    spark = blocks.table.sparkSession
    distinct_lines = materialize_result(
        spark,
        lambda: deduplicate_sets(stored(profile_items(join, blocks))).drop(
            *DIGEST_COLUMNS
        ),
    )
    initial_candidates = union_all(
        [
            stored(pass_candidates)
            for pass_candidates in find_initial_candidates(
                join, distinct_lines, col("rank"), col("item"), _NUM_PASSES
            )
        ]
    )
    initial_matches = (
        verified(join, blocks, filter_by_prefix_matches(initial_candidates))
        .select("item", lit(True).alias("matched"))
        .distinct()
    )

    search_state = initial_candidates.drop("partner").join(
        initial_matches, "item", "left"
    )
    search_state = search_state.withColumn(
        "seeks", col("unfinished") & isnull("matched")
    ).drop("unfinished", "matched")
    remaining_candidates = find_all_candidates(join, stored(search_state))
    remaining_matches = (
        verified(join, blocks, remaining_candidates)
        .select("item", lit(True).alias("matched"))
        .distinct()
    )

    match_flags = (
        distinct_lines.select("item", lit(False).alias("matched"))
        .union(initial_matches)
        .union(remaining_matches)
    )
    return match_flags.select("*", decode_block_id("item"))


def _split_lines(rows: pa.RecordBatch) -> tuple[pa.Array, np.ndarray]:
    """Return all lines in a block and the row index of each line."""
    lines = pc.split_pattern(rows["text"], "\n")
    return lines.flatten(), pc.list_parent_indices(lines).to_numpy()


def _get_lines_with_doc_ids(rows: pa.RecordBatch) -> tuple[pa.Array, pa.Array]:
    lines, row_indexes = _split_lines(rows)
    return lines, rows["doc_id"].take(row_indexes)


def _rebuild_documents(rows: pa.RecordBatch, match_flags: pa.Table) -> Columns:
    lines, row_indexes = _split_lines(rows)
    keep_mask = ~pc.match_substring_regex(
        lines.cast(pa.large_binary()), WORD_PATTERN
    ).to_numpy(zero_copy_only=False)
    line_indexes = decode_indexes(match_flags["item"])
    keep_mask[line_indexes] = True
    keep_mask[line_indexes[match_flags["matched"].to_numpy().astype(bool)]] = False

    n_lines, n_kept = (
        np.bincount(indexes, minlength=len(rows))
        for indexes in (row_indexes, row_indexes[keep_mask])
    )
    rebuilt_texts = pc.binary_join(
        as_lists(lines.filter(keep_mask), n_kept), pa.scalar("\n", lines.type)
    )
    return {
        **dict(zip(rows.schema.names, rows.columns)),
        "text": pc.if_else(rows["text"].is_valid(), rebuilt_texts, None),
        "n_lines": n_lines,
        "n_removed": n_lines - n_kept,
    }
