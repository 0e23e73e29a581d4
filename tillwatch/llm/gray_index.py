"""A hierarchical Hamming-distance index over one page of fingerprints in Gray order.

Based on Tang et al., "Efficient Processing of Hamming-Distance-Based Similarity-Search Queries Over
MapReduce" (2015). Adjacent fingerprints in Gray order share many bits. Each node stores the bits
common to its whole subtree, excluding those stored by an ancestor. A search accumulates the
Hamming distance as it descends and prunes a subtree once the distance exceeds the limit.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_FANOUT = 4
_FRONTIER = 1 << 15


class Nodes(NamedTuple):
    """One tree level: each node's mask of fixed bits and the values of those bits."""

    masks: np.ndarray
    patterns: np.ndarray


def build_parent_nodes(nodes: Nodes, run_starts: np.ndarray) -> Nodes:
    """Build one parent per run of nodes, storing the bits common to all its children."""
    always_set = np.bitwise_and.reduceat(nodes.patterns, run_starts)
    maybe_set = np.bitwise_or.reduceat(nodes.patterns | ~nodes.masks, run_starts)
    return Nodes(always_set | ~maybe_set, always_set)


def build_leaf_nodes(codes: np.ndarray) -> Nodes:
    return Nodes(~np.zeros_like(codes), codes)


class GrayIndex:
    """Search tree over a non-empty array of unsigned 64-bit codes sorted by Gray rank."""

    def __init__(self, codes: np.ndarray):
        self._levels, nodes = [], build_leaf_nodes(codes)
        while len(nodes.masks) > 1:
            indices = np.arange(len(nodes.masks))
            parents = build_parent_nodes(nodes, indices[::_FANOUT])
            residual_masks = nodes.masks & ~parents.masks[indices // _FANOUT]
            self._levels.insert(0, Nodes(residual_masks, nodes.patterns))
            nodes = parents
        self._levels.insert(0, nodes)

    def search(
        self, queries: np.ndarray, max_distance: int, exact_match_mask: int = 0
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield all (query index, code index) pairs within ``max_distance``, in bounded batches.

        Only codes that match the query on every bit in ``exact_match_mask`` are considered.
        """
        num_queries = len(queries)
        stack = [
            (
                0,
                np.arange(num_queries),
                np.zeros(num_queries, np.int64),
                np.zeros(num_queries, np.uint8),
            )
        ]
        while stack:
            depth, *frontier = stack.pop()
            if len(frontier[0]) > _FRONTIER:
                stack.append((depth, *(array[_FRONTIER:] for array in frontier)))
            query_ids, node_ids, distances = (array[:_FRONTIER] for array in frontier)
            masks, patterns = self._levels[depth]
            diff_bits = (queries[query_ids] ^ patterns[node_ids]) & masks[node_ids]
            distances = distances + np.bitwise_count(diff_bits)
            is_candidate = (distances <= max_distance) & (
                diff_bits & np.uint64(exact_match_mask) == 0
            )
            query_ids = query_ids[is_candidate]
            node_ids = node_ids[is_candidate]
            distances = distances[is_candidate]
            if depth + 1 == len(self._levels):
                yield query_ids, node_ids
            elif len(query_ids):
                child_ids = (node_ids[:, None] * _FANOUT + np.arange(_FANOUT)).ravel()
                in_bounds = child_ids < len(self._levels[depth + 1].masks)
                next_frontier = (
                    query_ids.repeat(_FANOUT),
                    child_ids,
                    distances.repeat(_FANOUT),
                )
                stack.append(
                    (depth + 1, *(array[in_bounds] for array in next_frontier))
                )


class UnionFind:
    """Vectorized union-find over the integers in ``range(size)``."""

    def __init__(self, size: int):
        self._parents = np.arange(size)

    def roots(self, members: np.ndarray) -> np.ndarray:
        current = members
        while not np.array_equal(parents := self._parents[current], current):
            # Path halving speeds up later lookups.
            self._parents[current] = self._parents[parents]
            current = self._parents[current]
        self._parents[members] = current
        return current

    def join(self, left: np.ndarray, right: np.ndarray) -> None:
        while len(left):
            left, right = self.roots(left), self.roots(right)
            is_disjoint = left != right
            left = left[is_disjoint]
            right = right[is_disjoint]
            np.minimum.at(
                self._parents, np.maximum(left, right), np.minimum(left, right)
            )
