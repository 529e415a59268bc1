"""Near-duplicate detection using an exact Jaccard join with adaptive prefix filtering (Wang, Li and Feng, 2012).

Extending the standard prefix by k - 1 tokens means a candidate must share k prefix tokens instead of one. This adds
postings but leaves fewer pairs to verify. k is chosen per document from the corpus frequencies of its rarest
shingles: a document whose prefix contains boilerplate gets a longer prefix than one whose shingles are all rare.
"""

from __future__ import annotations

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, nullif, struct, when

from siloscope.llm.blocks import (
    Columns,
    TextBlocks,
    decode_block_id,
    decode_indexes,
    with_positional_names,
)
from siloscope.llm.columns import text_or_empty
from siloscope.llm.kernels.overlap import TokenSets, min_overlap, prefix_lengths
from siloscope.llm.kernels.words import hashed_shingles
from siloscope.llm.set_join import (
    DIGEST_COLUMNS,
    NULL_ID_RANK,
    SetJoin,
    find_all_candidates,
    as_threshold,
    find_initial_candidates,
    deduplicate_sets,
    filter_by_prefix_matches,
    build_postings,
    profile_items,
    verified,
)
from siloscope.llm.steps import stored, materialize_result
from siloscope.operators.components import connected_components
from siloscope.operators.skew import lookup_join, salted_join

_MAX_PREFIX_MATCHES = 8
_SKETCH_WORDS = 16


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Assign each row of ``docs`` (doc_id, text) to a connected component of near-duplicate documents.

    Each document is represented as a set of shingles of ``shingle_words`` words, with A-Z lowercased; a shorter text
    forms a single shingle. Two documents are connected if their Jaccard similarity is at least ``similarity``. Returns
    ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the component) and ``class_id`` (the smallest id
    with an identical shingle set) for each row.

    A text that is null or has no words has no shingles and matches nothing. Ids may be null or duplicated: rows are
    matched on text only, and a group's id is null only if all its ids are null. Other columns are ignored, and empty
    input produces an empty result.
    """

    def compute_groups() -> DataFrame:
        corpus = _ProfiledCorpus(_write_text_blocks(docs), shingle_words, similarity)
        classes = corpus.classes_with_roots()
        components = classes.groupBy("root").agg(F.min("rank").alias("component_rank"))
        labeled_classes = salted_join(classes, components, "root", "item")
        return corpus.members(
            labeled_classes, component_id="component_rank", class_id="rank"
        )

    return materialize_result(docs.sparkSession, compute_groups)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Deduplicate ``docs`` to one row per ``near_duplicate_groups`` group, preserving all columns.

    Keeps the row with the smallest doc_id, with nulls last and ties broken by input order. Rows without words are
    singleton groups, so they are always kept.
    """
    renamed = with_positional_names(docs)
    blocks = TextBlocks.write(renamed)

    def find_representatives() -> DataFrame:
        corpus = _ProfiledCorpus(blocks, shingle_words, similarity)
        first_per_component = (
            corpus.classes_with_roots()
            .groupBy("root")
            .agg(F.min(struct("rank", "item")).alias("first"))
        )
        items = first_per_component.select("first.item").union(
            corpus.profiles.filter("size = 0").select("item")
        )
        return items.select("item", decode_block_id("item"))

    def take_rows(_: int, batch: pa.RecordBatch, selection: pa.Table) -> Columns:
        return dict(
            zip(
                batch.schema.names,
                batch.take(np.sort(decode_indexes(selection["item"]))).columns,
            )
        )

    representatives = materialize_result(docs.sparkSession, find_representatives)
    return blocks.map_with(
        representatives, take_rows, renamed.schema.toNullable()
    ).toDF(*docs.columns)


def find_similar_pairs(
    docs: DataFrame, shingle_words: int = 5, similarity: float = 0.8
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs and the class membership, using the matching rules of ``near_duplicate_groups``.

    Documents with identical shingle sets form an equivalence class. Each pair (class_id, other_id) holds two distinct
    classes, smaller id first. Membership has doc_id, n_shingles and class_id for every row. Unlike the grouped output,
    the number of pairs can grow as O(n^2) for n near-duplicates.
    """
    corpus = _ProfiledCorpus(_write_text_blocks(docs), shingle_words, similarity)
    postings = build_postings(corpus.classes, col("rank"), col("item")).withColumn(
        "seeks", lit(True)
    )
    pairs = verified(
        corpus.join, corpus.blocks, find_all_candidates(corpus.join, postings)
    )
    for join_key, id_column in (("partner", "class_id"), ("item", "other_id")):
        pairs = lookup_join(
            pairs,
            corpus.classes.select(
                col("item").alias(join_key), _rank_to_doc_id("rank").alias(id_column)
            ),
            join_key,
        )
    return pairs.select("class_id", "other_id"), corpus.members(
        corpus.classes, class_id="rank"
    )


def cheapest_matches(
    sets: TokenSets, frequencies: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return the number of required prefix matches that minimizes the estimated cost for each set.

    Probing a prefix costs one unit per entry in its posting lists. A candidate must appear in k of those lists, which
    bounds the candidate count, and verifying a candidate costs one unit per token in the set.
    """
    match_counts = np.arange(1, _MAX_PREFIX_MATCHES + 1)[:, None]
    probe_costs = np.stack(
        [
            sets.sums(frequencies - 1, length)
            for length in prefix_lengths(sets.sizes, threshold, match_counts)
        ]
    )
    max_candidates = np.minimum(probe_costs // match_counts, probe_costs[0])
    is_feasible = match_counts <= np.maximum(min_overlap(sets.sizes, threshold), 1)
    return (
        np.where(
            is_feasible, probe_costs + max_candidates * sets.sizes.astype(float), np.inf
        ).argmin(axis=0)
        + 1
    )


def _write_text_blocks(docs: DataFrame) -> TextBlocks:
    return TextBlocks.write(
        docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    )


def _rank_to_doc_id(rank_column: str) -> Column:
    return nullif(col(rank_column), lit(NULL_ID_RANK))


class _ProfiledCorpus:
    """Materialized document profiles, plus one representative per equivalence class of identical shingle sets."""

    def __init__(self, blocks: TextBlocks, shingle_words: int, similarity: float):
        if shingle_words < 1:
            raise ValueError("a shingle must have at least one word")
        self.blocks = blocks
        self.join = SetJoin(
            items=lambda batch: (batch["text"], batch["doc_id"]),
            tokenize=partial(hashed_shingles, width=shingle_words),
            threshold=as_threshold(similarity),
            sketch_words=_SKETCH_WORDS,
            choose_matches=cheapest_matches,
        )
        self.profiles = materialize_result(
            blocks.table.sparkSession, lambda: profile_items(self.join, blocks)
        )
        self.classes = stored(deduplicate_sets(self.profiles))

    def classes_with_roots(self) -> DataFrame:
        """Return each class with the ``root`` of its connected component, skipping already connected pairs."""
        (initial_candidates,) = find_initial_candidates(
            self.join, self.classes, lit(0), col("item")
        )
        components = connected_components(
            verified(
                self.join, self.blocks, filter_by_prefix_matches(initial_candidates)
            )
        )
        missed_pairs = verified(
            self.join,
            self.blocks,
            find_all_candidates(self.join, self._postings_by_component(components)),
        )
        if not missed_pairs.isEmpty():
            components = connected_components(components.union(missed_pairs))
        return stored(
            self._with_roots(components).select(*DIGEST_COLUMNS, "rank", "item", "root")
        )

    def members(self, classes: DataFrame, **rank_columns: str) -> DataFrame:
        """Label each document with ids from its class's ``rank_columns``, or with its own id if it has no class."""
        documents = self.profiles.select(
            "item",
            "doc_id",
            col("size").cast("long").alias("n_shingles"),
            *DIGEST_COLUMNS,
        )
        joined = salted_join(
            documents,
            classes.select(*DIGEST_COLUMNS, *rank_columns.values()),
            DIGEST_COLUMNS,
            "item",
            "left",
        )
        has_class = col("n_shingles") > 0
        ids = (
            when(has_class, _rank_to_doc_id(rank)).otherwise(col("doc_id")).alias(name)
            for name, rank in rank_columns.items()
        )
        return joined.select("doc_id", "n_shingles", *ids)

    def _with_roots(self, components: DataFrame) -> DataFrame:
        joined = self.classes.join(
            components.withColumnRenamed("node", "item"), "item", "left"
        )
        return joined.withColumn("root", coalesce("root", "item"))

    def _postings_by_component(self, components: DataFrame) -> DataFrame:
        """Build postings ranked by descending component size, so the largest component in each list can skip probing."""
        sizes = components.groupBy("root").agg(count("*").alias("members"))
        sized_classes = self._with_roots(
            salted_join(components, sizes, "root", "node").unionByName(_as_nodes(sizes))
        )
        postings = build_postings(
            stored(sized_classes.filter("size(prefix) > 0")),
            -coalesce("members", lit(0)),
            col("root"),
        )
        token_stats = postings.groupBy("token").agg(
            F.min(struct("rank", "tie")).alias("leader"), *_min_max("tie")
        )
        cross_component_tokens = token_stats.filter("lowest < highest").select(
            "token", col("leader.tie").alias("leader")
        )
        joined = salted_join(postings, cross_component_tokens, "token", "item")
        return stored(
            joined.withColumn("seeks", col("tie") != col("leader")).drop("leader")
        )


def _as_nodes(roots: DataFrame) -> DataFrame:
    return roots.withColumn("node", col("root"))


def _min_max(column: str) -> tuple[Column, Column]:
    return F.min(column).alias("lowest"), F.max(column).alias("highest")
