from itertools import pairwise, product

import numpy as np
import pytest

from tallyhouse.llm import crf


def make_random_crf(n_words):
    """Return a CRF with random weights and a feature set with one unique feature per word."""
    rng = np.random.default_rng(0)
    word_indices = np.arange(n_words)
    model = crf.CRFWeights(
        *(rng.normal(size=(3, n)).astype(np.float32) for n in (n_words, 3))
    )
    return model, [crf.Features(word_indices, n_words, word_indices, word_indices)]


def test_decoding_matches_brute_force():
    sizes = np.array([4, 0, 1, 6, 2, 6])
    model, features = make_random_crf(sizes.sum())
    probabilities = model.probabilities(features, sizes)
    best_labels = model.best_labels(features, sizes)
    for start, end in pairwise([0, *np.unique(np.cumsum(sizes))]):
        paths = np.array(list(product(range(3), repeat=end - start)))
        scores = model.weights[paths, range(start, end)].sum(1) + model.transitions[
            paths[:, :-1], paths[:, 1:]
        ].sum(1)
        path_probs = np.exp(scores) / np.exp(scores).sum()
        assert best_labels[start:end].tolist() == paths[scores.argmax()].tolist()
        for label in range(3):
            assert probabilities[label, start:end] == pytest.approx(
                path_probs @ (paths == label), abs=1e-5
            )


def test_decoding_overlapping_chunks_matches_full_sequence(monkeypatch):
    sizes = np.array([3000, 512, 513])
    model, features = make_random_crf(sizes.sum())
    probabilities = model.probabilities(features, sizes)
    best_labels = model.best_labels(features, sizes)
    monkeypatch.setattr(crf, "STRETCH", 10**6)
    assert np.allclose(probabilities, model.probabilities(features, sizes), atol=1e-5)
    assert np.array_equal(best_labels, model.best_labels(features, sizes))


def test_learns_transitions_when_features_are_uninformative():
    sizes = np.full(20, 6)
    labels = np.tile([0, 1, 2], 40)
    first_word_features = [
        crf.Features(np.tile([1, 0, 0, 0, 0, 0], 20), 2, np.array([1]), np.array([0]))
    ]
    model = crf.fit(first_word_features, labels, sizes, (3, 1), passes=30, penalty=0.1)
    assert np.array_equal(model.best_labels(first_word_features, sizes), labels)
