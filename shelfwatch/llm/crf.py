"""Linear-chain conditional random fields, vectorized over batches of sequences.

The score of a label sequence is the sum of the emission scores at each position and the transition
scores between adjacent labels (Lafferty, McCallum and Pereira, 2001).
"""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np

from shelfwatch.llm.batches import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    sum_segments,
)

# Gather weights in chunks to bound memory, since one item can have any number of features.
_GATHERED_WEIGHTS = 1 << 22


class SparseFeatures(NamedTuple):
    """Active features per item in CSR layout: feature ``indices`` segmented by ``offsets``."""

    indices: np.ndarray
    offsets: np.ndarray

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Compute each item's emission scores from a weight matrix with one row per feature."""
        sums = np.zeros((len(self.offsets) - 1, weights.shape[1]), weights.dtype)
        chunk_size = _GATHERED_WEIGHTS // weights.shape[1]
        for start in range(0, len(self.indices), chunk_size):
            chunk_weights = weights.take(
                self.indices[start : start + chunk_size], axis=0
            )
            sums += sum_segments(
                chunk_weights, (self.offsets - start).clip(0, chunk_size), weights.dtype
            )
        return sums

    def gradient(self, errors: np.ndarray, num_features: int) -> np.ndarray:
        """Compute each feature's gradient by summing the errors of the items that have it."""
        return sum_by_key(
            self.indices, errors.repeat(np.diff(self.offsets), axis=0), num_features
        )


def sum_by_key(keys: np.ndarray, rows: np.ndarray, size: int) -> np.ndarray:
    """Sum ``rows`` by key, returning one row for each key in ``range(size)``."""
    return np.column_stack([np.bincount(keys, column, size) for column in rows.T])


class SequenceBatch:
    """A batch of concatenated sequences, processed with one array operation per time step.

    Positions are stored in time-major order: by step, then by descending sequence length. The
    sequences that continue to the next step are therefore always a prefix of the current step.
    """

    def __init__(self, offsets: np.ndarray):
        lengths = np.diff(offsets)
        active_counts = np.cumsum(np.bincount(lengths)[::-1])[::-1][1:]
        step_offsets = lengths_to_offsets(active_counts)
        length_ranks = np.argsort(np.argsort(-lengths, kind="stable"))
        steps = np.arange(offsets[-1]) - offsets[:-1].repeat(lengths)
        self._places = step_offsets[steps] + length_ranks.repeat(lengths)
        self._starts = step_offsets

    def marginals(self, emissions: np.ndarray, transitions: np.ndarray) -> np.ndarray:
        """Compute the label probabilities at each position with the forward-backward algorithm."""
        return self._forward_backward(emissions, transitions, None)

    def expectations(
        self, emissions: np.ndarray, transitions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the marginals and the expected count of each transition."""
        transition_counts = np.zeros(transitions.shape)
        return (
            self._forward_backward(emissions, transitions, transition_counts),
            transition_counts,
        )

    def viterbi(self, emissions: np.ndarray, transitions: np.ndarray) -> np.ndarray:
        """Decode the highest-scoring labels for each sequence. Ties go to the lower label."""
        best_scores = self._by_step(emissions)
        backpointers = np.zeros(best_scores.shape, np.intp)
        for prev, curr in self._moves():
            path_scores = best_scores[prev, :, None] + transitions
            backpointers[curr] = path_scores.argmax(axis=1)
            best_scores[curr] += path_scores.max(axis=1)
        labels = best_scores.argmax(axis=1)
        for prev, curr in self._moves(backwards=True):
            labels[prev] = backpointers[np.arange(curr.start, curr.stop), labels[curr]]
        return labels[self._places]

    def filtered(self, emissions: np.ndarray, transitions: np.ndarray) -> np.ndarray:
        """Compute the label probabilities at each position given only the sequence up to it."""
        return self._forward(emissions, transitions)[0].take(self._places, axis=0)

    def _forward(
        self, emissions: np.ndarray, transitions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the normalized forward beliefs in time-major order and the transition factors."""
        beliefs = self._by_step(emissions)
        beliefs -= beliefs.max(axis=1, keepdims=True)
        np.exp(beliefs, out=beliefs)
        transition_factors = np.exp(transitions - transitions.max()).astype(
            beliefs.dtype
        )
        ones = np.ones((len(transition_factors), 1), beliefs.dtype)
        beliefs /= beliefs @ ones
        for prev, curr in self._moves():
            step_beliefs = beliefs[curr]
            step_beliefs *= beliefs[prev] @ transition_factors
            step_beliefs /= step_beliefs @ ones
        return beliefs, transition_factors

    def _forward_backward(
        self,
        emissions: np.ndarray,
        transitions: np.ndarray,
        transition_counts: np.ndarray | None,
    ) -> np.ndarray:
        """Run forward filtering, then backward smoothing in place."""
        beliefs, transition_factors = self._forward(emissions, transitions)
        for prev, curr in self._moves(backwards=True):
            filtered = beliefs[prev]
            smoothing_ratio = beliefs[curr] / (filtered @ transition_factors)
            if transition_counts is not None:
                transition_counts += transition_factors * (filtered.T @ smoothing_ratio)
            filtered *= smoothing_ratio @ transition_factors.T
        return beliefs.take(self._places, axis=0)

    def _moves(self, backwards: bool = False) -> Iterator[tuple[slice, slice]]:
        """Yield aligned (previous, current) position slices for every step after the first."""
        steps = range(1, len(self._starts) - 1)
        for step in reversed(steps) if backwards else steps:
            prev_start, start, stop = self._starts[step - 1 : step + 2].tolist()
            yield slice(prev_start, prev_start + stop - start), slice(start, stop)

    def _by_step(self, rows: np.ndarray) -> np.ndarray:
        time_major = np.empty_like(rows)
        time_major[self._places] = rows
        return time_major


def blockwise_marginals(
    get_emissions: Callable[[slice], np.ndarray],
    length: int,
    block_size: int,
    transitions: np.ndarray,
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield the exact marginals of one long sequence block by block, in reverse order.

    A block depends on the rest of the sequence only through one message at each boundary, which is
    added to its first or last emissions. The forward pass stores only these messages, and the
    backward pass recomputes each block. ``get_emissions`` must return a new array on every call.
    """
    blocks = [
        slice(start, min(start + block_size, length))
        for start in range(0, length, block_size)
    ]
    transition_factors = np.exp(transitions.astype(np.float64) - transitions.max())

    def infer_block(
        method: Callable,
        rows: slice,
        left_message: np.ndarray,
        right_message: np.ndarray,
    ) -> np.ndarray:
        emissions = get_emissions(rows)
        emissions[0] += np.log(left_message)
        emissions[-1] += np.log(right_message)
        return method(
            SequenceBatch(np.array([0, len(emissions)])), emissions, transitions
        )

    backward_message = np.ones(len(transition_factors))
    forward_messages = [backward_message]
    for rows in blocks[:-1]:
        forward_messages.append(
            infer_block(
                SequenceBatch.filtered, rows, forward_messages[-1], backward_message
            )[-1]
            @ transition_factors
        )
    for rows, forward_message in zip(reversed(blocks), reversed(forward_messages)):
        marginals = infer_block(
            SequenceBatch.marginals, rows, forward_message, backward_message
        )
        backward_message = transition_factors @ (marginals[0] / forward_message)
        yield rows, marginals


class Examples(NamedTuple):
    """Concatenated training sequences: each position's item and label, and sequence offsets."""

    items: np.ndarray
    labels: np.ndarray
    offsets: np.ndarray

    def spliced(self, run_lengths: Sequence[int], runs_per_sequence: int) -> "Examples":
        """Split into runs with lengths sampled from ``run_lengths`` and shuffle into new sequences.

        Single-label sequences contain no label changes to learn from. Splicing introduces them.
        """
        rng = np.random.default_rng(0)
        size = len(self.items)
        split_points = np.cumsum(rng.choice(run_lengths, size))
        bounds = np.union1d(self.offsets, split_points[split_points < size])
        order = rng.permutation(len(bounds) - 1)
        lengths = np.diff(bounds)[order]
        run_offsets = lengths_to_offsets(lengths)
        positions = np.arange(size) + (bounds[order] - run_offsets[:-1]).repeat(lengths)
        offsets = np.append(run_offsets[:-1:runs_per_sequence], size)
        return Examples(self.items[positions], self.labels[positions], offsets)


def fit(
    features: SparseFeatures,
    examples: Examples,
    prior: tuple[np.ndarray, np.ndarray],
    penalty: float = 1.0,
    num_steps: int = 40,
    learning_rate: float = 0.1,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and transitions by maximizing conditional likelihood with full-batch Adam.

    Parameters are initialized to ``prior`` and regularized towards it by an L2 ``penalty``, so
    those the examples carry no information about keep their prior values.
    """
    items, labels, offsets = examples
    batch = SequenceBatch(offsets)
    sequence_ids = offsets_to_segment_ids(offsets)
    transition_starts = np.flatnonzero(sequence_ids[1:] == sequence_ids[:-1])
    observed_counts = np.zeros(prior[1].shape)
    np.add.at(
        observed_counts, (labels[transition_starts], labels[transition_starts + 1]), 1
    )

    active_features, indices = np.unique(features.indices, return_inverse=True)
    features = SparseFeatures(indices, features.offsets)
    prior_params = np.vstack([prior[0][active_features], prior[1]])
    params = prior_params.astype(np.float32)
    moment1 = 0.0
    moment2 = 0.0
    weights, transitions = np.split(params, [len(active_features)])
    for step in range(1, num_steps + 1):
        errors, expected_counts = batch.expectations(
            features.scores(weights)[items], transitions
        )
        errors[np.arange(len(labels)), labels] -= 1
        item_errors = sum_by_key(items, errors, len(features.offsets) - 1)
        gradient = np.vstack(
            [
                features.gradient(item_errors, len(active_features)),
                expected_counts - observed_counts,
            ]
        )
        gradient += penalty * (params - prior_params)
        moment1 = 0.8 * moment1 + 0.2 * gradient
        moment2 = 0.9 * moment2 + 0.1 * gradient**2
        params -= (
            learning_rate
            * moment1
            / (1 - 0.8**step)
            / (np.sqrt(moment2 / (1 - 0.9**step)) + 1.0)
        )
    all_weights = prior[0].astype(np.float32)
    all_weights[active_features] = weights
    return all_weights, transitions.copy()
