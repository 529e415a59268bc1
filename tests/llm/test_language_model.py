"""Test the n-gram automaton's probabilities against a direct implementation of the smoothing formula."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, pmod

from siloscope.llm.language_model import Smoothing, score_texts
from tests.llm.corpora import lower_ascii, table, split_words

START, END = " start", " end"


def tokenize(text):
    return [START, *split_words(lower_ascii(text)), END]


def reference_ngram_scores(rows, is_training_doc, order):
    ngram_counts = Counter()
    context_counts = Counter()
    for tokens in (
        tokenize(text) for doc_id, text, _ in rows if is_training_doc(doc_id)
    ):
        for end in range(2, len(tokens) + 1):
            for start in range(max(0, end - order), end):
                ngram_counts[tuple(tokens[start:end])] += 1
                context_counts[tuple(tokens[start : end - 1])] += 1
    unigram_denominator = (
        context_counts[()] + sum(len(ngram) == 1 for ngram in ngram_counts) + 1
    )

    def probability(ngram):
        if len(ngram) == 1:
            return (ngram_counts[ngram] + 1) / unigram_denominator
        prior_weight = (
            Smoothing.strength * max(context_counts[ngram[:-1]], 1) ** Smoothing.growth
        )
        return (ngram_counts[ngram] + prior_weight * probability(ngram[1:])) / (
            context_counts[ngram[:-1]] + prior_weight
        )

    for doc_id, text, _ in rows:
        tokens = tokenize(text)
        ends = range(2, len(tokens) + 1)
        unigram_score, ngram_score = (
            sum(math.log10(probability(tuple(tokens[max(0, e - n) : e]))) for e in ends)
            for n in (1, order)
        )
        n_in_vocabulary = sum(ngram_counts[(token,)] > 0 for token in tokens[1:])
        yield doc_id, not is_training_doc(doc_id), len(
            ends
        ), n_in_vocabulary, context_counts[()], unigram_score, ngram_score


@pytest.mark.parametrize("order", [1, 3, 4])
def test_scores_match_reference_on_edge_cases(docs, rows, order):
    actual = (
        score_texts(docs, pmod("doc_id", 3) > 0, order).drop("perplexity").collect()
    )
    expected = reference_ngram_scores(
        rows, lambda doc_id: doc_id is not None and doc_id % 3 > 0, order
    )
    for actual_row, expected_row in zip(
        *(
            sorted(results, key=lambda row: str(row[:4]))
            for results in (actual, expected)
        ),
        strict=True,
    ):
        assert actual_row[:5] == expected_row[:5] and actual_row[5:] == pytest.approx(
            expected_row[5:], rel=1e-9
        )


def test_word_order_affects_held_out_scores(large):
    rng = random.Random(1)
    sentences = [
        " ".join(f"w{(start + offset) % 50}" for offset in range(20))
        for start in rng.choices(range(50), k=200)
    ]
    words = sentences[0].split()
    held_out = [
        (-1, " ".join(words), None),
        (-2, " ".join(rng.sample(words, len(words))), None),
    ]
    corpus = table(
        large, [*((n, text, None) for n, text in enumerate(sentences)), *held_out]
    )
    shuffled, ordered = sorted(
        score_texts(corpus, col("doc_id") >= 0).filter("held_out").collect()
    )
    assert shuffled.score < shuffled.base_score == pytest.approx(ordered.base_score)
    assert ordered.score > ordered.base_score


def test_scores_are_zero_without_training_data(large):
    (row,) = score_texts(table(large, [(1, "a b", None)]), lit(False)).collect()
    assert tuple(row) == (1, True, 3, 0, 0, 0.0, 0.0, 1.0)


def test_empty_input_returns_no_scores(no_docs):
    assert score_texts(no_docs, lit(True)).collect() == []
