"""Text scoring with an n-gram language model trained on the corpus itself.

The model is a weighted automaton with failure arcs. It grows with the corpus, so it is never materialized on one
machine; its n-gram counts are hash-partitioned into shards. Each block of texts looks up the counts of its own
n-grams, builds only the reachable states and arcs, and scores its texts in a single left-to-right pass.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from siloscope.llm.blocks import Columns, TextBlocks, decode_corpus_counts
from siloscope.llm.columns import text_or_empty
from siloscope.llm.kernels.automaton import TokenStream, build_reachable_automaton
from siloscope.session import union_all

_SCORES_SCHEMA = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


@dataclass(frozen=True)
class Smoothing:
    """Interpolation with the next shorter history h': P(w | h) = (c(hw) + a P(w | h')) / (c(h) + a).

    The prior ``a = strength * c(h) ** growth`` grows like the number of distinct words that follow a history
    (Heaps' law), which approximates Witten-Bell smoothing using only n-gram counts.
    """

    strength: float = 4.0
    growth: float = 0.8

    def prior(self, history_counts: np.ndarray) -> np.ndarray:
        return self.strength * np.maximum(history_counts, 1) ** self.growth


def score_texts(
    docs: DataFrame,
    learn_from: Column,
    order: int = 3,
    smoothing: Smoothing = Smoothing(),
) -> DataFrame:
    """Score every row of ``docs`` (doc_id, text) with a model trained on the rows where ``learn_from`` is true.

    Tokens are the words, with A-Z lowercased, plus one end-of-text token. N-grams are not pruned. Returns per row:

    - ``doc_id``, and ``held_out``, which is true if the row was excluded from training;
    - ``n_tokens``, of which ``n_known`` are in the vocabulary, and ``train_tokens``, the training token count;
    - ``base_score``, the log10 probability under add-one smoothed unigrams with one extra entry for unknown words;
    - ``score``, the log10 probability under the full model, and per-token ``perplexity``.

    A null or empty text has only the end-of-text token. A null ``learn_from`` is treated as false. IDs are passed
    through, so they may be null or duplicated, and every duplicate row is counted and scored. With no training rows,
    both scores are 0. Other columns are ignored, and empty input produces an empty result.
    """
    if order < 1:
        raise ValueError("order must be at least 1")
    is_training = coalesce(learn_from, lit(False)).alias("learns")
    blocks = TextBlocks.write(
        docs.select(
            col("doc_id").cast("long"), text_or_empty().alias("text"), is_training
        )
    )
    counts_by_order = [
        blocks.corpus_counts(partial(_count_ngrams, order=length)).withColumn(
            "order", lit(length)
        )
        for length in range(1, order + 1)
    ]
    shard_stats = counts_by_order[0].select("shard", "total", "present").distinct()
    train_tokens, vocab_size = (
        value or 0
        for value in shard_stats.agg(F.sum("total"), F.sum("present")).first()
    )

    def score_block(_: int, rows: pa.RecordBatch, block_counts: pa.Table) -> Columns:
        stream = TokenStream.of(rows["text"])
        counts = [
            decode_corpus_counts(
                block_counts.filter(pc.equal(block_counts["order"], length))
            )
            for length in range(1, order + 1)
        ]
        automaton, labels = build_reachable_automaton(
            stream, counts, train_tokens + vocab_size + 1, smoothing.prior
        )
        return {
            "doc_id": rows["doc_id"],
            "held_out": pc.invert(rows["learns"]),
            "n_tokens": stream.sizes,
            "n_known": stream.sum_by_text(np.minimum(counts[0], 1)[labels]),
            "train_tokens": np.full(len(rows), train_tokens),
            "base_score": stream.sum_by_text(automaton.arc_weights[labels]),
            "score": stream.sum_by_text(automaton.traverse(labels)),
        }

    scores = blocks.map_with(
        union_all(counts_by_order).select("block", "order", "shard", "counts"),
        score_block,
        _SCORES_SCHEMA,
    )
    return scores.withColumn("perplexity", F.pow(10.0, -col("score") / col("n_tokens")))


def _count_ngrams(rows: pa.RecordBatch, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return all distinct n-gram hashes in a block and their occurrence counts in its training rows."""
    stream = TokenStream.of(rows["text"])
    hashes, positions = stream.grams(order)
    keys, key_indexes = np.unique(hashes[positions], return_inverse=True)
    is_training = np.repeat(
        rows["learns"].to_numpy(zero_copy_only=False), stream.sizes
    )[positions]
    return keys, np.bincount(key_indexes[is_training], minlength=len(keys))
