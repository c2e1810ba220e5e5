from itertools import pairwise, product

import numpy as np
import pytest

from shelfwatch.llm import crf

OFFSETS = np.array([0, 3, 3, 4, 9, 12, 12])


@pytest.mark.parametrize("seed", range(3))
def test_inference_matches_brute_force_enumeration(seed):
    rng = np.random.default_rng(seed)
    emissions = 2 * rng.normal(size=(12, 3))
    transitions = 2 * rng.normal(size=(3, 3))
    marginals = np.zeros((12, 3))
    transition_counts = np.zeros((3, 3))
    best_labels = []
    for start, stop in pairwise(OFFSETS):
        positions = np.arange(start, stop)
        paths = [np.array(path, int) for path in product(range(3), repeat=stop - start)]
        scores = [
            emissions[positions, p].sum() + transitions[p[:-1], p[1:]].sum()
            for p in paths
        ]
        potentials = np.exp(scores)
        for path, probability in zip(paths, potentials / potentials.sum()):
            marginals[positions, path] += probability
            np.add.at(transition_counts, (path[:-1], path[1:]), probability)
        best_labels += paths[potentials.argmax()].tolist()
    batch = crf.SequenceBatch(OFFSETS)
    assert batch.marginals(emissions, transitions) == pytest.approx(marginals)
    assert batch.expectations(emissions, transitions)[1] == pytest.approx(
        transition_counts
    )
    assert batch.viterbi(emissions, transitions).tolist() == best_labels


def test_marginals_are_numerically_stable_on_long_sequences():
    emissions = np.random.default_rng(0).normal(0, 60, (20_000, 3)).astype(np.float32)
    marginals = crf.SequenceBatch(np.array([0, 20_000])).marginals(
        emissions, 8 * np.eye(3)
    )
    assert marginals.sum(axis=1) == pytest.approx(1, abs=1e-3)


def test_fit_learns_transitions_and_preserves_prior_for_unseen_features():
    features = crf.SparseFeatures(np.array([0]), np.array([0, 1]))
    alternating = crf.Examples(
        np.zeros(200, int), np.arange(200) % 2, np.array([0, 100, 200])
    )
    weights, transitions = crf.fit(features, alternating, (np.eye(2), np.zeros((2, 2))))
    assert (
        transitions[0, 1] > transitions[0, 0] + 2
        and transitions[1, 0] > transitions[1, 1] + 2
    )
    assert weights[1].tolist() == [0, 1]


def test_splicing_preserves_item_label_alignment():
    spliced = crf.Examples(np.arange(12), np.arange(12) // 4, OFFSETS).spliced(
        (2, 3), 2
    )
    assert sorted(zip(spliced.items, spliced.labels)) == [
        (n, n // 4) for n in range(12)
    ]
    assert spliced.offsets[0] == 0 and spliced.offsets[-1] == 12


@pytest.mark.parametrize("block", [1, 2, 7, 50, 99])
def test_blockwise_marginals_match_full_sequence_marginals(block):
    rng = np.random.default_rng(block)
    emissions = 9 * rng.normal(size=(50, 5))
    transitions = 4 * rng.normal(size=(5, 5))
    actual = np.zeros_like(emissions)
    blocks = crf.blockwise_marginals(
        lambda rows: emissions[rows].copy(), 50, block, transitions
    )
    for rows, block_marginals in blocks:
        actual[rows] = block_marginals
    assert actual == pytest.approx(
        crf.SequenceBatch(np.array([0, 50])).marginals(emissions, transitions)
    )


def test_scores_are_unchanged_when_weights_are_gathered_in_chunks(monkeypatch):
    weights = np.arange(24.0).reshape(12, 2)
    features = crf.SparseFeatures(np.arange(12), OFFSETS)
    monkeypatch.setattr(crf, "_GATHERED_WEIGHTS", 10)
    expected = [weights[start:end].sum(axis=0) for start, end in pairwise(OFFSETS)]
    assert np.array_equal(features.scores(weights), expected)
