"""Test that the quality classifier and learned rules identify low-quality text in held-out documents."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from siloscope.llm.decision_list import DecisionList
from siloscope.llm.quality_classifier import ClassifierSettings, SubwordClassifier
from siloscope.llm.quality_rules import QualityRules
from siloscope.llm.steps import sample_labelled_documents
from siloscope.session import create_small_dataframe
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    to_multiset,
    generate_text,
    uses_python_udf,
    table,
    split_words,
)

LABELS_SCHEMA = "doc_id long, label int"


@pytest.fixture(scope="module")
def graded():
    """Return synthetic documents, a third of them deliberately corrupted with symbols or uppercasing."""
    rng = random.Random(5)
    transforms = [lambda text: text.replace(" ", "$$ "), str.upper, *[str] * 4]
    return [
        (n, transforms[n % 6](generate_text(rng, rng.randrange(60, 120))), None)
        for n in range(600)
    ]


@pytest.fixture(scope="module")
def labels(spark):
    """Return labels for the first two thirds of the documents, with 2% label noise and some invalid rows."""
    noisy_labels = [(n, int((n % 6 >= 2) != (n % 50 == 7))) for n in range(400)]
    return create_small_dataframe(
        spark,
        [*noisy_labels, noisy_labels[0], (None, 1), (400, None), (401, 7), (9999, 0)],
        LABELS_SCHEMA,
    )


def test_classifier_accuracy_on_held_out_documents(spark, graded, labels):
    docs = table(spark, graded)
    scores = (
        SubwordClassifier.fit(docs, labels)
        .predict(docs)
        .filter("doc_id >= 400")
        .collect()
    )
    assert (
        np.mean(
            [(row.probabilities[1] >= 0.7) == (row.doc_id % 6 >= 2) for row in scores]
        )
        >= 0.98
    )


def test_oversized_document_does_not_exhaust_sample_budget(spark, graded, labels):
    settings = ClassifierSettings(max_bytes=400_000)
    first_sampled_id = (
        sample_labelled_documents(table(spark, graded[:400]), labels, 1_000)
        .orderBy("draw")
        .first()
        .doc_id
    )
    docs = table(
        spark,
        [
            (n, "w " * 200_000 if n == first_sampled_id else text, None)
            for n, text, _ in graded
        ],
    )
    scores = (
        SubwordClassifier.fit(docs, labels, settings)
        .predict(docs)
        .filter("doc_id >= 400")
        .collect()
    )
    assert (
        np.mean(
            [(row.probabilities[1] >= 0.7) == (row.doc_id % 6 >= 2) for row in scores]
        )
        >= 0.98
    )


def test_score_is_softmax_of_mean_document_embedding(large, docs, rows):
    labels = create_small_dataframe(
        large, [(doc_id, n % 2) for n, (doc_id, _, _) in enumerate(rows)], LABELS_SCHEMA
    )
    model = SubwordClassifier.fit(docs, labels, ClassifierSettings(max_bytes=50_000))

    def reference_score(text):
        buckets = np.concatenate(
            [
                bucket_ids
                for bucket_ids, _ in model.settings.features(pa.array([text or ""]))
            ]
        )
        mean_embedding = model.embeddings[buckets].sum(axis=0, dtype=float) / max(
            len(buckets), 1
        )
        exp_logits = np.exp(mean_embedding @ model.output + model.bias)
        return exp_logits[1] / exp_logits.sum()

    actual = sorted(
        (str(row.doc_id), row.probabilities[1]) for row in model.predict(docs).collect()
    )
    expected = sorted((str(doc_id), reference_score(text)) for doc_id, text, _ in rows)
    assert actual == [
        (doc_id, pytest.approx(score, abs=1e-4)) for doc_id, score in expected
    ]
    refitted = SubwordClassifier.fit(docs.repartition(5), labels, model.settings)
    assert np.array_equal(refitted.embeddings, model.embeddings)


def test_bigrams_stay_within_documents_and_char_ngrams_within_words():
    counts = [
        np.diff(offsets).tolist()
        for _, offsets in ClassifierSettings().features(pa.array(["aé\tb", "", "abc"]))
    ]
    assert counts == [[2, 0, 1], [1, 0, 0], [3, 0, 3], [1, 0, 2], [0, 0, 1]]


def test_probabilities_are_uniform_without_training_data(large, no_docs):
    model = SubwordClassifier.fit(
        no_docs, create_small_dataframe(large, [], LABELS_SCHEMA)
    )
    assert model.predict(no_docs).collect() == []
    assert model.predict(table(large, [(1, "text", None)])).first().probabilities == [
        0.5,
        0.5,
    ]


def reference_quality_metrics(doc_id, text):
    tokens = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    n_repeated = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    base_failed = len(tokens) < 50 or 100 * n_repeated > 50 * len(tokens)
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        doc_id,
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        base_failed,
    )


def test_quality_metrics_match_reference_on_edge_cases(large, rows):
    half_repeated = " ".join(f"w{n}" for n in [*range(15), *range(45)])
    rows = [
        *rows,
        (1, "a#\n \na#\n \na#\r\n<|>", None),
        (2, half_repeated, None),
        (3, half_repeated[:-4], None),
    ]
    verdicts_df = QualityRules().judge(table(large, rows))
    expected = [reference_quality_metrics(doc_id, text) for doc_id, text, _ in rows]
    assert to_multiset(
        (*row[:6], row.base_failed) for row in verdicts_df.collect()
    ) == to_multiset(expected)
    assert [metrics[-1] for metrics in expected[-2:]] == [
        False,
        True,
    ] and not uses_python_udf(verdicts_df)
    passing_rows = [
        (*row, *CONFLICTING_COLUMN_NAMES)
        for row, metrics in zip(rows, expected)
        if not metrics[-1]
    ]
    assert to_multiset(
        QualityRules().filter(table(large, rows)).collect()
    ) == to_multiset(passing_rows)


def test_learned_rules_accuracy_on_held_out_documents(spark, graded, labels):
    rules = QualityRules().fit(table(spark, graded), labels)
    verdicts = rules.judge(table(spark, graded[400:])).collect()
    assert np.mean([row.kept == (row.doc_id % 6 >= 2) for row in verdicts]) >= 0.98
    assert 2 <= len(rules.learned.rules) <= 3 and all(
        row.kept == (row.rejected_by is None) for row in verdicts
    )


def test_decision_list_learns_conjunction_and_prunes_noise():
    rng = np.random.default_rng(0)
    features = {name: rng.random(3000) for name in "xyz"}
    is_low_quality = ((features["x"] > 0.6) & (features["y"] <= 0.3)) ^ (
        rng.random(3000) < 0.02
    )
    first_rule = DecisionList.learn(features, is_low_quality).rules[0]
    thresholds = {
        (condition.statistic, condition.above, round(condition.value, 1))
        for condition in first_rule
    }
    assert thresholds == {("x", True, 0.6), ("y", False, 0.3)}
    assert DecisionList.learn(features, rng.random(3000) < 0.1).rules == ()


def test_no_rules_are_learned_without_training_data(large, no_docs):
    rules = QualityRules().fit(
        no_docs, create_small_dataframe(large, [], LABELS_SCHEMA)
    )
    assert rules.learned.rules == () and rules.judge(no_docs).collect() == []
