"""Document filtering by text statistics: two fixed rules, followed by a decision list learned from labels.

Statistics and filter decisions use built-in Spark expressions, evaluated per row without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    col,
    concat_ws,
    flatten,
    get,
    greatest,
    inline,
    isnull,
    length,
    lit,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from siloscope.llm.columns import (
    WORD_PATTERN,
    count_matches,
    bind_once,
    map_sliding_windows,
    text_or_empty,
    extract_words,
)
from siloscope.llm.decision_list import DecisionList
from siloscope.llm.steps import sample_labelled_documents

_REPEAT_WORDS = 3

# Features available to the learned rules. Each is a ratio of two counts, so it is comparable across text lengths.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "punctuation_per_word": ("n_punctuation", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "repeat_share": ("n_repeat_words", "n_words"),
    "distinct_share": ("n_distinct_words", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
}


@dataclass(frozen=True)
class QualityRules:
    """The fixed rules reject texts with fewer than ``min_words`` words or over ``max_repeat_percent`` repeated words."""

    learned: DecisionList = DecisionList()
    min_words: int = 50
    max_repeat_percent: int = 50

    def fit(
        self, docs: DataFrame, labels: DataFrame, max_rows: int = 10_000
    ) -> QualityRules:
        """Train the decision list on at most ``max_rows`` of ``docs`` (doc_id, text) with ``labels`` (doc_id, label).

        Label 0 is bad and 1 is good; others are ignored. Only the sample's statistics are collected to the driver.
        Texts that fail the fixed rules are excluded. Without enough examples of both classes, no rule is learned.
        """
        sample = sample_labelled_documents(
            docs, labels.filter("label IN (0, 1)"), max_rows
        )
        features = (
            self._measured(sample, "draw", "label")
            .filter("NOT base_failed")
            .select("draw", "label", *RATIOS)
        )
        training_data = np.array(
            [row[1:] for row in sorted(features.collect())], float
        ).reshape(-1, 1 + len(RATIOS))
        decision_list = DecisionList.learn(
            dict(zip(RATIOS, training_data.T[1:])), training_data[:, 0] == 0
        )
        return QualityRules(decision_list, self.min_words, self.max_repeat_percent)

    def judge(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, text statistics, ``RATIOS`` and the filter decision for each row of ``docs`` (doc_id, text).

        The statistics come from ``compute_text_statistics``. The decision columns are ``base_failed``, ``rejected_by``
        (the learned rule that rejected the row, if any) and ``kept``. A null or empty text has all counts 0 and fails
        the fixed rules. IDs may be null or duplicated, and each row is evaluated independently. Other columns are
        ignored, and empty input produces an empty result.
        """
        return self._judged(docs, "doc_id")

    def filter(self, docs: DataFrame) -> DataFrame:
        """Return the rows of ``docs`` that ``judge`` marks as kept, with all their columns."""
        return (
            self._judged(docs.select(struct("*").alias("row"), "text"), "row")
            .filter("kept")
            .select("row.*")
        )

    def _judged(self, docs: DataFrame, passthrough_column: str) -> DataFrame:
        evaluated = self._measured(docs, passthrough_column).withColumn(
            "rejected_by", self.learned.rejected_by()
        )
        return evaluated.withColumn("kept", ~col("base_failed") & isnull("rejected_by"))

    def _measured(self, docs: DataFrame, *passthrough_columns: str) -> DataFrame:
        # Unpacking through a generator stops Spark from duplicating the statistics expression in each filter that uses it.
        counts = docs.select(
            *passthrough_columns,
            inline(array(compute_text_statistics(text_or_empty()))),
        )
        ratios = {
            name: col(numerator) / greatest(denominator, lit(1))
            for name, (numerator, denominator) in RATIOS.items()
        }
        is_repetitive = 100 * col("n_repeat_words") > self.max_repeat_percent * col(
            "n_words"
        )
        return counts.withColumns(
            {**ratios, "base_failed": (col("n_words") < self.min_words) | is_repetitive}
        )


def compute_text_statistics(text: Column) -> Column:
    """Return a struct of word, line and character counts for the full text.

    ``word_chars`` counts the code points in words. Lines are split on line feeds and counted only if they contain a
    word; ``n_dup_lines`` counts duplicates of an earlier line. ``n_repeat_words`` counts the words covered by a word
    trigram that occurs more than once, including its first occurrence.
    """

    def build_counts(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": count_matches(text, r"[#*$%&|<>]"),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": bind_once(
                map_sliding_windows(words, _REPEAT_WORDS, partial(concat_ws, " ")),
                _count_words_in_repeats,
            ),
            "n_lines": size(lines),
            "n_distinct_words": size(array_distinct(words)),
            "n_punctuation": count_matches(text, r"[.,;:!?]"),
            "n_capitals": count_matches(text, r"\p{Lu}"),
            "n_digits": count_matches(text, "[0-9]"),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    lines_with_words = F.filter(
        split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return bind_once(
        extract_words(text),
        lambda words: bind_once(
            lines_with_words, lambda lines: build_counts(words, lines)
        ),
    )


def _count_words_in_repeats(runs: Column) -> Column:
    """Count the words in repeated n-grams. Sorting makes duplicates adjacent, so the cost is O(n log n) for any text."""

    def count_covered_words(sorted_ngrams: Column) -> Column:
        def is_repeated(entry: Column, index: Column) -> Column:
            return (entry["run"] == get(sorted_ngrams, index - 1)["run"]) | (
                entry["run"] == get(sorted_ngrams, index + 1)["run"]
            )

        def get_word_positions(entry: Column) -> Column:
            return array(
                *(entry["position"] + offset for offset in range(_REPEAT_WORDS))
            )

        return size(
            array_distinct(
                flatten(
                    transform(F.filter(sorted_ngrams, is_repeated), get_word_positions)
                )
            )
        )

    indexed_ngrams = transform(
        runs,
        lambda ngram, position: struct(ngram.alias("run"), position.alias("position")),
    )
    return when(size(array_distinct(runs)) == size(runs), 0).otherwise(
        bind_once(sort_array(indexed_ngrams), count_covered_words)
    )
