"""A tree index of 64-bit fingerprints in Gray code order, for Hamming distance search.

Adjacent fingerprints in Gray order share most of their leading bits. Each node covers a contiguous
range of that order and stores, as a mask and a pattern, the bits common to all its members that no
ancestor has already stored. A search accumulates the query's Hamming distance as it descends and
prunes a subtree as soon as the distance exceeds the threshold.

Based on Tang et al., "Efficient Processing of Hamming-Distance-Based Similarity-Search Queries Over
MapReduce" (2015).
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Maximum number of (query, node) pairs compared per step. This bounds a search's memory usage.
FRONTIER = 1 << 16

_PREFIX_XOR_SHIFTS = (1, 2, 4, 8, 16, 32)


class _TreeLevel(NamedTuple):
    """Nodes at one depth: first member index, mask, pattern and left child (-1 for a leaf)."""

    first: np.ndarray
    mask: np.ndarray
    pattern: np.ndarray
    child: np.ndarray


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Return the rank of each unsigned code in the reflected binary Gray code sequence."""
    for shift in _PREFIX_XOR_SHIFTS:
        codes = codes ^ codes >> shift
    return codes


class GrayIndex:
    """An index of one or more distinct unsigned fingerprints, with ``members`` in Gray order."""

    def __init__(self, fingerprints: np.ndarray):
        ranks = np.sort(gray_rank(fingerprints))
        self.members = ranks ^ ranks >> 1
        adjacent_diffs = np.append(self.members[:-1] ^ self.members[1:], np.uint64(0))
        self._levels: list[_TreeLevel] = []
        first = np.array([0])
        last = np.array([len(ranks) - 1])
        ancestor_bits = np.zeros(1, np.uint64)
        while len(first):
            is_internal = first < last
            varying_bits = np.bitwise_or.reduceat(
                adjacent_diffs, _interleave(first, last)
            )[::2]
            shared_bits = ~np.where(is_internal, varying_bits, np.uint64(0))
            mask = shared_bits & ~ancestor_bits
            child = np.where(is_internal, 2 * np.cumsum(is_internal) - 2, -1)
            self._levels.append(
                _TreeLevel(first, mask, self.members[first] & mask, child)
            )

            first = first[is_internal]
            last = last[is_internal]
            split_indices = np.searchsorted(
                ranks, _split_boundary(ranks[first], ranks[last])
            )
            first = _interleave(first, split_indices)
            last = _interleave(split_indices - 1, last)
            ancestor_bits = np.repeat(shared_bits[is_internal], 2)

    def links(self, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (later, earlier) index pairs for members within ``max_distance``."""
        queries = np.arange(len(self.members))
        stack = [(0, queries, np.zeros_like(queries), np.zeros(len(queries), np.uint8))]
        while stack:
            depth, *frontier = stack.pop()
            if len(frontier[0]) > FRONTIER:
                stack.append((depth, *(array[FRONTIER:] for array in frontier)))
            queries, nodes, distances = (array[:FRONTIER] for array in frontier)
            level = self._levels[depth]
            differing_bits = (
                self.members[queries] & level.mask[nodes] ^ level.pattern[nodes]
            )
            distances = distances + np.bitwise_count(differing_bits)
            is_candidate = (distances <= max_distance) & (level.first[nodes] < queries)
            children = level.child[nodes]
            is_match = is_candidate & (children < 0)
            to_expand = np.flatnonzero(is_candidate & (children >= 0))
            if is_match.any():
                yield queries[is_match], level.first[nodes[is_match]]
            if len(to_expand):
                child_nodes = _interleave(children[to_expand], children[to_expand] + 1)
                parent_indices = to_expand.repeat(2)
                stack.append(
                    (
                        depth + 1,
                        queries[parent_indices],
                        child_nodes,
                        distances[parent_indices],
                    )
                )

    def groups(self, max_distance: int) -> np.ndarray:
        """Label each member with the lowest index in its connected component, using union-find."""
        roots = np.arange(len(self.members))
        for later, earlier in self.links(max_distance):
            while (roots[later] != roots[earlier]).any():
                edge_roots = roots[later], roots[earlier]
                np.minimum.at(roots, np.maximum(*edge_roots), np.minimum(*edge_roots))
                while (roots[roots] != roots).any():
                    roots = roots[roots]
        return roots


def _interleave(even: np.ndarray, odd: np.ndarray) -> np.ndarray:
    return np.column_stack([even, odd]).ravel()


def _split_boundary(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Clear the bits of ``high`` below the most significant bit where it differs from ``low``."""
    suffix_mask = (low ^ high) >> 1
    for shift in _PREFIX_XOR_SHIFTS:
        suffix_mask |= suffix_mask >> shift
    return high & ~suffix_mask
