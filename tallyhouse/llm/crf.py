"""A linear-chain conditional random field (Lafferty, McCallum and Pereira, ICML 2001) over batches of texts.

Scores are matrices with a row per label and a column per word. Computation is vectorised across the batch, so NumPy is
called once per time step rather than once per word.
"""

from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from tallyhouse.llm.batches import (
    sizes_to_offsets,
    sizes_to_group_indices,
    concat_ranges,
)

# Long texts are decoded in windows of STRETCH words, each with MARGIN extra words of context on both sides.
STRETCH, MARGIN = 512, 24


class Features(NamedTuple):
    """Sparse binary features, shared by words with the same `form`. `ids[i]` is a feature of form `owner[i]`."""

    form: np.ndarray
    n_forms: int
    owner: np.ndarray
    ids: np.ndarray


class CRFWeights(NamedTuple):
    """Emission weights indexed by (label, feature) and transition weights indexed by (label, next label)."""

    weights: np.ndarray
    transitions: np.ndarray

    def probabilities(
        self, features: Sequence[Features], words_per_text: np.ndarray
    ) -> np.ndarray:
        """Compute the marginal probability of each label for each word with the forward-backward algorithm."""
        packed = _PackedSequences(words_per_text)
        marginals, _ = _forward_backward(
            packed, _compute_emissions(self.weights, features, packed), self.transitions
        )
        return marginals.take(packed.column_of_word, axis=1)

    def best_labels(
        self, features: Sequence[Features], words_per_text: np.ndarray
    ) -> np.ndarray:
        """Return each word's label on the most probable path, using Viterbi decoding."""
        packed = _PackedSequences(words_per_text)
        return _viterbi(
            packed, _compute_emissions(self.weights, features, packed), self.transitions
        )[packed.column_of_word]


def fit(
    features: Sequence[Features],
    labels: np.ndarray,
    words_per_text: np.ndarray,
    shape: tuple[int, int],
    *,
    passes: int,
    penalty: float,
    learning_rate: float = 0.1,
) -> CRFWeights:
    """Maximise the log-likelihood of `labels` with Adam and an L2 `penalty`. `shape` is (n_labels, n_features)."""
    packed = _PackedSequences(words_per_text)
    n_labels = shape[0]
    active_ids = np.unique(np.concatenate([group.ids for group in features]))
    features = [
        group._replace(ids=np.searchsorted(active_ids, group.ids)) for group in features
    ]
    one_hot = np.eye(n_labels, dtype=np.float32)[:, labels[packed.word]]
    observed_transitions = sum(
        one_hot[:, prev] @ one_hot[:, curr].T for prev, curr in packed.links
    )

    parameters = np.zeros((n_labels, len(active_ids) + n_labels), np.float32)
    weights = parameters[:, : len(active_ids)]
    transitions = parameters[:, len(active_ids) :]
    first_moment = np.zeros_like(parameters)
    second_moment = np.zeros_like(parameters)
    for step in range(1, passes + 1):
        marginals, expected_transitions = _forward_backward(
            packed, _compute_emissions(weights, features, packed), transitions
        )
        emission_gradient = _sum_by_feature(
            marginals - one_hot, features, packed, len(active_ids)
        )
        gradient = (
            np.hstack([emission_gradient, expected_transitions - observed_transitions])
            + penalty * parameters
        )
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.1 * (gradient**2 - second_moment)
        parameters -= (
            learning_rate
            * first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.9**step)) + 1)
        )
    all_weights = np.zeros(shape, np.float32)
    all_weights[:, active_ids] = weights
    return CRFWeights(all_weights, transitions.copy())


class _PackedSequences:
    """A batch's windows, sorted longest first and packed in time-major order: all first words, all second words, ..."""

    def __init__(self, words_per_text: np.ndarray):
        n_windows = -(-words_per_text // STRETCH)
        text_idx = sizes_to_group_indices(n_windows)
        text_offsets = sizes_to_offsets(words_per_text)
        core_starts = text_offsets[text_idx] + STRETCH * concat_ranges(0, n_windows)
        window_starts = np.maximum(core_starts - MARGIN, text_offsets[text_idx])
        window_sizes = (
            np.minimum(core_starts + STRETCH + MARGIN, text_offsets[text_idx + 1])
            - window_starts
        )
        batch_sizes = np.cumsum(np.bincount(window_sizes, minlength=1)[:0:-1])[::-1]
        window_idx = np.argsort(-window_sizes, kind="stable")[
            concat_ranges(0, batch_sizes)
        ]

        self.word = window_starts[window_idx] + sizes_to_group_indices(batch_sizes)
        self.steps = [
            slice(start, end)
            for start, end in pairwise(sizes_to_offsets(batch_sizes).tolist())
        ]
        # Aligned (previous word, current word) column slices for each time step after the first.
        self.links = [
            (slice(prev.start, prev.start + curr.stop - curr.start), curr)
            for prev, curr in pairwise(self.steps)
        ]
        core_columns = np.flatnonzero(
            (self.word - core_starts[window_idx]) // STRETCH == 0
        )
        self.column_of_word = np.empty(text_offsets[-1], np.int64)
        self.column_of_word[self.word[core_columns]] = core_columns


def _compute_emissions(
    weights: np.ndarray, features: Sequence[Features], packed: _PackedSequences
) -> np.ndarray:
    scores = np.zeros((len(weights), len(packed.word)), np.float32)
    for group in features:
        form_ids = group.form[packed.word].astype(np.intp)
        for label_scores, label_weights in zip(scores, weights):
            label_scores += np.bincount(
                group.owner, label_weights[group.ids], group.n_forms
            ).astype(np.float32)[form_ids]
    return scores


def _sum_by_feature(
    values: np.ndarray,
    features: Sequence[Features],
    packed: _PackedSequences,
    n_features: int,
) -> np.ndarray:
    """For each label and feature, sum `values` over the words that have the feature."""
    totals = np.zeros((len(values), n_features))
    for group in features:
        form_ids = group.form[packed.word]
        for label_totals, label_values in zip(totals, values):
            form_totals = np.bincount(form_ids, label_values, group.n_forms)
            label_totals += np.bincount(group.ids, form_totals[group.owner], n_features)
    return totals


def _forward_backward(
    packed: _PackedSequences, emissions: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the marginal label probabilities for each column and the expected count of each transition."""
    potentials = np.exp(np.maximum(emissions - emissions.max(axis=0), -30))
    transition_potentials = np.exp(transitions - transitions.max())
    forward = potentials / potentials.sum(axis=0)
    for prev, curr in packed.links:
        unnormalized = potentials[:, curr] * (
            transition_potentials.T @ forward[:, prev]
        )
        forward[:, curr] = unnormalized / unnormalized.sum(axis=0)
    backward = np.ones_like(forward)
    counts = np.zeros_like(transition_potentials)
    for prev, curr in reversed(packed.links):
        message = potentials[:, curr] * backward[:, curr]
        message /= (forward[:, prev] * (transition_potentials @ message)).sum(axis=0)
        backward[:, prev] = transition_potentials @ message
        counts += forward[:, prev] @ message.T
    return forward * backward, counts * transition_potentials


def _viterbi(
    packed: _PackedSequences, scores: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Decode each column's label. Overwrites the emissions in `scores` with each cell's relative best-path score."""
    for prev, curr in packed.links:
        scores[:, prev] -= scores[:, prev].max(axis=0)
        scores[:, curr] += (scores[:, None, prev] + transitions[:, :, None]).max(axis=0)
    labels = scores.argmax(axis=0)
    for prev, curr in reversed(packed.links):
        labels[prev] = (scores[:, prev] + transitions[:, labels[curr]]).argmax(axis=0)
    return labels
