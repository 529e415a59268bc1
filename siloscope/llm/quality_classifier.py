"""A fastText-style classifier using learned embeddings of word and character n-grams (Joulin et al., 2017).

Features are hashed into a fixed-size embedding table. A document is represented by its mean feature embedding, which
a softmax layer converts to class probabilities. The model is trained by stochastic gradient descent on a bounded
sample of labelled documents, and then scores the whole corpus in one pass without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, octet_length

from siloscope.llm.blocks import split_batches_by_size
from siloscope.llm.columns import text_or_empty
from siloscope.llm.kernels.arrays import (
    as_lists,
    sizes_to_offsets,
    mix64,
    concat_ranges,
)
from siloscope.llm.kernels.words import hashed_words, is_space
from siloscope.llm.steps import sample_labelled_documents, stored
from siloscope.session import create_small_dataframe
from siloscope.sources.scratch import scratch_scope

# Multipliers of the FNV-1a and Fibonacci hashes.
_FNV_PRIME = np.uint32(0x01000193)
_FIBONACCI_MULTIPLIER = np.uint32(0x9E3779B1)

_BYTES_PER_BATCH = 1 << 18

# Texts larger than this fraction of the sample's byte budget are considered last.
_OUTSIZED_SHARE = 0.02


@dataclass(frozen=True)
class ClassifierSettings:
    """The model has ``2 ** bucket_bits`` embeddings of size ``dimensions``, regardless of corpus size.

    It is trained on at most ``max_rows`` untruncated labelled documents, totalling at most ``max_bytes`` of text.
    Very long texts only use the leftover byte budget, so a few of them cannot dominate the sample.
    """

    classes: int = 2
    bucket_bits: int = 19
    dimensions: int = 8
    gram_lengths: range = range(3, 6)
    epochs: int = 5
    learning_rate: float = 0.1
    max_rows: int = 4_000
    max_bytes: int = 12 << 20
    seed: int = 0

    def features(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the hash buckets and per-text offsets for words, word bigrams and each character n-gram length.

        A bigram is hashed by the difference of its word hashes, so all immediately repeated words share one embedding;
        a mean of unigrams could not capture that repetition. A character n-gram stays within one word and may include
        the space on either side. Case is preserved because it is a strong quality signal.
        """
        words, n_words = hashed_words(texts, fold_case=False)
        n_bigrams = np.maximum(n_words - 1, 0)
        bigrams = mix64(
            np.diff(words)[concat_ranges(sizes_to_offsets(n_words)[:-1], n_bigrams)]
        )
        for hashes, counts in ((words, n_words), (bigrams, n_bigrams)):
            yield (hashes >> np.uint64(64 - self.bucket_bits)).astype(
                np.uint32
            ), sizes_to_offsets(counts)

        padded = [
            f" {text.decode(errors='replace')} "
            for text in texts.cast(pa.binary()).to_pylist()
        ]
        starts = sizes_to_offsets([len(text) for text in padded])
        codes = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
        in_word = ~is_space(codes)
        codes = np.where(in_word, codes, np.uint32(0x20))
        hashes = codes * _FIBONACCI_MULTIPLIER
        is_valid = np.ones(len(codes), bool)
        for length in range(2, self.gram_lengths.stop):
            hashes = hashes[:-1] * _FNV_PRIME ^ codes[length - 1 :]
            is_valid = is_valid[:-1] & (
                in_word[length - 2 : -1] if length > 2 else in_word[:-1] | in_word[1:]
            )
            if length in self.gram_lengths:
                positions = np.flatnonzero(is_valid)
                yield hashes[positions] * _FIBONACCI_MULTIPLIER >> np.uint32(
                    32 - self.bucket_bits
                ), np.searchsorted(positions, starts)


@dataclass(frozen=True)
class SubwordClassifier:
    settings: ClassifierSettings
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        settings: ClassifierSettings = ClassifierSettings(),
    ) -> SubwordClassifier:
        """Train a classifier on ``docs`` (doc_id, text) and zero-based ``labels`` (doc_id, label).

        Null and out-of-range labels are ignored. With no valid labels, all classes are equally likely.
        """
        valid_labels = labels.filter(col("label").between(0, settings.classes - 1))
        return _train_sgd(
            list(
                _build_training_examples(
                    sample_labelled_documents(docs, valid_labels, settings.max_rows),
                    settings,
                )
            ),
            settings,
        )

    def predict(self, docs: DataFrame) -> DataFrame:
        """Return the ``doc_id`` and class ``probabilities`` for each row of ``docs`` (doc_id, text).

        Predictions use the full text and no other input. A text that is null or has no words is scored from the bias
        alone. IDs may be null or duplicated, other columns are ignored, and empty input produces an empty result.
        """
        settings, bias = self.settings, self.bias
        # The output layer is linear, so it can be applied to each embedding before averaging.
        broadcast_logits = docs.sparkSession.sparkContext.broadcast(
            np.ascontiguousarray((self.embeddings @ self.output).T)
        )

        def classify(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in split_batches_by_size(batches, _BYTES_PER_BATCH):
                logit_sums = np.zeros((settings.classes, len(batch)))
                feature_counts = np.zeros(len(batch))
                for buckets, offsets in settings.features(batch["text"]):
                    feature_counts += np.diff(offsets)
                    nonempty_rows = np.flatnonzero(np.diff(offsets))
                    for class_sums, logits in zip(logit_sums, broadcast_logits.value):
                        class_sums[nonempty_rows] += np.add.reduceat(
                            logits.take(buckets),
                            offsets[nonempty_rows],
                            dtype=np.float64,
                        )
                probabilities = _softmax(
                    (logit_sums / np.maximum(feature_counts, 1)).T + bias
                )
                probability_lists = as_lists(
                    probabilities.ravel(), np.full(len(batch), settings.classes)
                )
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"], "probabilities": probability_lists}
                )

        texts = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
        return texts.mapInArrow(classify, "doc_id long, probabilities array<double>")


Example = tuple[np.ndarray, np.ndarray, int]


def _build_training_examples(
    sample: DataFrame, settings: ClassifierSettings
) -> Iterator[Example]:
    """Yield (distinct buckets, relative frequencies, label) for each sampled document that fits the byte budget."""
    with scratch_scope():
        sample = stored(sample.withColumn("text", text_or_empty()))
        selected_keys, remaining_bytes = [], settings.max_bytes
        is_oversized = octet_length("text") > _OUTSIZED_SHARE * settings.max_bytes
        for _, sample_key, size in sorted(
            sample.select(is_oversized, "draw", octet_length("text")).collect()
        ):
            if size <= remaining_bytes:
                selected_keys.append((sample_key,))
                remaining_bytes -= size
        selected_docs = sample.join(
            broadcast(
                create_small_dataframe(sample.sparkSession, selected_keys, "draw long")
            ),
            "draw",
            "left_semi",
        )
        table = selected_docs.toArrow().sort_by("draw").combine_chunks()
    for row, label in enumerate(table["label"].to_pylist()):
        all_buckets = np.concatenate(
            [
                buckets
                for buckets, _ in settings.features(
                    table["text"].chunk(0).slice(row, 1)
                )
            ]
        )
        buckets, counts = np.unique(all_buckets, return_counts=True)
        yield buckets, (counts / max(len(all_buckets), 1)).astype(np.float32), label


def _train_sgd(
    examples: Sequence[Example], settings: ClassifierSettings
) -> SubwordClassifier:
    """Train with SGD, one document per step, decaying the learning rate linearly to zero."""
    rng = np.random.default_rng(settings.seed)
    embeddings = np.zeros((1 << settings.bucket_bits, settings.dimensions), np.float32)
    output_weights = rng.normal(
        0, settings.dimensions**-0.5, (settings.dimensions, settings.classes)
    ).astype(np.float32)
    bias = np.zeros(settings.classes, np.float32)
    # Averaging thousands of embeddings dilutes each update, so rescale to move a typical document vector a full step.
    update_scale = 1 / np.median(
        [
            frequencies @ frequencies
            for _, frequencies, _ in examples
            if len(frequencies)
        ]
        or [1.0]
    )
    example_order = np.concatenate(
        [rng.permutation(len(examples)) for _ in range(settings.epochs)]
    )
    for step, example_index in enumerate(example_order):
        buckets, frequencies, label = examples[example_index]
        vectors = embeddings.take(buckets, axis=0)
        doc_vector = frequencies @ vectors
        error = _softmax(doc_vector @ output_weights + bias)
        error[label] -= 1
        error *= settings.learning_rate * (1 - step / len(example_order))
        embeddings[buckets] = vectors - np.outer(
            frequencies, np.float32(update_scale) * (output_weights @ error)
        )
        output_weights -= np.outer(doc_vector, error)
        bias -= error
    return SubwordClassifier(settings, embeddings, output_weights, bias)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
