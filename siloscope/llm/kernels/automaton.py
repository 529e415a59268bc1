"""An n-gram model as a weighted automaton with failure arcs (Allauzen, Mohri and Roark, 2003)."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from siloscope.llm.kernels.arrays import GOLDEN_RATIO_64, extend_hash, concat_ranges
from siloscope.llm.kernels.words import hashed_words

_BOUNDARY_TOKEN = GOLDEN_RATIO_64
_ROOT_STATE = 0
_LANE_TOKENS = 128


@dataclass(frozen=True)
class TokenStream:
    """Concatenated tokenized texts. Each ends with a boundary token, the only history for the next text's first token."""

    tokens: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenStream:
        words, n_words = hashed_words(texts)
        return cls(np.insert(words, np.cumsum(n_words), _BOUNDARY_TOKEN), n_words + 1)

    def grams(self, order: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash of the n-gram ending at each token, and the positions with enough history for a full n-gram."""
        hashes = self.tokens
        for _ in range(order - 1):
            hashes = extend_hash(np.roll(hashes, 1), self.tokens)
        return hashes, np.flatnonzero(concat_ranges(1, self.sizes) >= order - 1)

    def sum_by_text(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, np.cumsum(self.sizes) - self.sizes)


@dataclass(frozen=True)
class BackoffAutomaton:
    """A backoff automaton whose states are n-gram histories. State 0 is the empty history and has an arc for every token.

    Arcs are sorted by ``state * vocabulary + token``. A state with no arc for the next token backs off along its
    failure arc to the history that is one word shorter. Weights are log10 probabilities.
    """

    order: int
    vocabulary: int
    arc_keys: np.ndarray
    arc_weights: np.ndarray
    arc_targets: np.ndarray
    failure_weights: np.ndarray
    failure_targets: np.ndarray

    def traverse(self, labels: np.ndarray) -> np.ndarray:
        """Run the automaton over ``labels`` and return the log10 probability of each token.

        The stream is split into lanes that advance in lockstep, so each step is vectorized. Each lane first consumes
        the preceding ``order - 1`` tokens, which puts it in the same state that a sequential scan would reach.
        """
        lane_starts = np.arange(0, len(labels), _LANE_TOKENS)
        states = np.full(len(lane_starts), _ROOT_STATE)
        weights = np.empty((len(lane_starts), _LANE_TOKENS))
        for step in range(1 - self.order, _LANE_TOKENS):
            states, step_weights = self.step(
                states, labels.take(lane_starts + step, mode="wrap")
            )
            if step >= 0:
                weights[:, step] = step_weights
        return weights.ravel()[: len(labels)]

    def step(
        self, states: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Follow failure arcs until an arc matches each label. Return the next states and the accumulated weights."""
        backoff_weights = np.zeros(len(states))
        arcs = labels.copy()
        pending = np.flatnonzero(states != _ROOT_STATE)
        states = states[pending]
        while len(pending):
            lookup_keys = states * self.vocabulary + labels[pending]
            arc_indexes = np.searchsorted(self.arc_keys, lookup_keys)
            has_arc = self.arc_keys.take(arc_indexes, mode="clip") == lookup_keys
            arcs[pending[has_arc]] = arc_indexes[has_arc]
            pending = pending[~has_arc]
            states = states[~has_arc]
            backoff_weights[pending] += self.failure_weights[states]
            states = self.failure_targets[states]
            pending = pending[states != _ROOT_STATE]
            states = states[states != _ROOT_STATE]
        return self.arc_targets[arcs], backoff_weights + self.arc_weights[arcs]


def build_reachable_automaton(
    stream: TokenStream,
    counts: Sequence[np.ndarray],
    unigram_mass: int,
    prior: Callable[[np.ndarray], np.ndarray],
) -> tuple[BackoffAutomaton, np.ndarray]:
    """Return the part of the corpus-wide automaton reachable from ``stream``, and the stream encoded as arc labels.

    ``counts[n - 1]`` holds the training counts of the stream's distinct n-grams, sorted by hash.
    """
    vocabulary, labels = np.unique(stream.tokens, return_inverse=True)
    vocab_size = len(vocabulary)
    boundary_label = labels[-1]
    # For each order below the highest, n-grams get consecutive state ids starting at ``state_offset``.
    gram_ids = labels
    probabilities = (counts[0] + 1) / unigram_mass
    state_offset = 1
    keys, weights, targets = (
        [np.arange(vocab_size)],
        [np.log10(probabilities)],
        [state_offset + np.arange(vocab_size)],
    )
    failure_weights = [np.zeros(1)]
    failure_targets = [np.full(1 + vocab_size, _ROOT_STATE)]
    if len(counts) == 1:
        targets = [np.full(vocab_size, _ROOT_STATE)]

    for order, (history_counts, gram_counts) in enumerate(
        zip(counts, counts[1:]), start=2
    ):
        prior_mass = prior(history_counts)
        failure_weights.append(np.log10(prior_mass / (history_counts + prior_mass)))

        hashes, positions = stream.grams(order)
        _, inverse = np.unique(hashes[positions], return_inverse=True)
        gram_positions = np.empty(len(gram_counts), np.int64)
        gram_positions[inverse] = positions
        history = gram_ids[gram_positions - 1]
        suffix = gram_ids[gram_positions]
        label = labels[gram_positions]
        probabilities = (gram_counts + prior_mass[history] * probabilities[suffix]) / (
            history_counts + prior_mass
        )[history]

        next_state_offset = state_offset + len(history_counts)
        target = (
            state_offset + suffix
            if order == len(counts)
            else next_state_offset + np.arange(len(gram_counts))
        )
        observed = np.flatnonzero(gram_counts)
        keys.append(((state_offset + history) * vocab_size + label)[observed])
        weights.append(np.log10(probabilities[observed]))
        targets.append(
            np.where(label == boundary_label, 1 + boundary_label, target)[observed]
        )
        failure_targets.append(state_offset + suffix)

        gram_ids = np.zeros(len(labels), np.int64)
        state_offset = next_state_offset
        gram_ids[positions] = inverse

    sort_order = np.argsort(np.concatenate(keys))
    arcs = (np.concatenate(column)[sort_order] for column in (keys, weights, targets))
    failure_arcs = (
        np.concatenate(column) for column in (failure_weights, failure_targets)
    )
    return BackoffAutomaton(len(counts), vocab_size, *arcs, *failure_arcs), labels
