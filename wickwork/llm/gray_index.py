"""A hierarchical index for Hamming distance over fingerprints in Gray order (Tang et al. 2015).

Neighbours in Gray order share many bits. Each tree node covers a contiguous range of fingerprints
and stores their common bits, except those already stored by an ancestor. A search accumulates the
Hamming distance over those bits as it descends, and prunes a subtree once it exceeds the limit.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from wickwork.llm.arrays import run_start_mask, concat_ranges
from wickwork.llm.components import union_edges

_FANOUT = 4
# Queries per batch, and the maximum number of (query, node) pairs processed at once.
_BLOCK_QUERIES, _FRONTIER = 2048, 1 << 16


def gray_rank(fingerprints: np.ndarray) -> np.ndarray:
    """Return the rank of each unsigned 64-bit value in the reflected Gray code."""
    ranks = fingerprints.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        ranks ^= ranks >> shift
    return ranks


@dataclass
class _TreeLevel:
    members: np.ndarray  # offsets of each node's range of fingerprints
    children: np.ndarray  # offsets of each node's children in the level below
    patterns: np.ndarray
    masks: np.ndarray  # the pattern bits stored at each node


class GrayIndex:
    """One tree per cell, built and searched together. Edges never cross cells."""

    def __init__(self, cells: np.ndarray, fingerprints: np.ndarray) -> None:
        order = np.lexsort((gray_rank(fingerprints), cells))
        cells = cells[order]
        self.fingerprints = fingerprints[order]
        self.visited = 0

        offsets = np.arange(len(order) + 1)
        level = _TreeLevel(
            offsets, offsets, self.fingerprints, ~np.zeros_like(self.fingerprints)
        )
        self._levels = [level]
        self._tree_of = np.cumsum(run_start_mask(cells)) - 1
        while not (is_first := run_start_mask(cells)).all():
            nodes = np.arange(len(cells))
            index_in_cell = nodes - np.maximum.accumulate(nodes * is_first)
            starts = np.flatnonzero(index_in_cell % _FANOUT == 0)
            children = np.append(starts, len(cells))
            patterns = level.patterns[starts]
            matching_bits = ~(level.patterns ^ np.repeat(patterns, np.diff(children)))
            shared_bits = np.bitwise_and.reduceat(level.masks & matching_bits, starts)
            level.masks &= ~np.repeat(shared_bits, np.diff(children))
            level = _TreeLevel(level.members[children], children, patterns, shared_bits)
            self._levels.append(level)
            cells = cells[starts]

    def components(self, max_distance: int) -> np.ndarray:
        """Return, for each of ``fingerprints``, the smallest index in its connected component."""
        roots = np.arange(len(self.fingerprints))
        for start in range(0, len(roots), _BLOCK_QUERIES):
            queries = np.arange(start, min(start + _BLOCK_QUERIES, len(roots)))
            for left, right in self._new_links(queries, max_distance, roots.copy()):
                union_edges(roots, left, right)
        return roots

    def _new_links(
        self, queries: np.ndarray, max_distance: int, roots: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield edges to later fingerprints, skipping subtrees already in the query's component."""
        run_ids = np.cumsum(run_start_mask(roots))
        top = len(self._levels) - 1
        stack = [
            (top, queries, self._tree_of[queries], np.zeros(len(queries), np.uint8))
        ]
        while stack:
            height, queries, nodes, distances = stack.pop()
            level = self._levels[height]
            self.visited += len(nodes)
            diff_bits = (
                self.fingerprints[queries] ^ level.patterns[nodes]
            ) & level.masks[nodes]
            distances = distances + np.bitwise_count(diff_bits)
            first = level.members[nodes]
            last = level.members[nodes + 1] - 1
            is_connected = (run_ids[first] == run_ids[last]) & (
                roots[first] == roots[queries]
            )
            is_candidate = (
                (distances <= max_distance) & (last > queries) & ~is_connected
            )
            queries = queries[is_candidate]
            nodes = nodes[is_candidate]
            distances = distances[is_candidate]
            if height == 0:
                yield queries, nodes
                continue
            counts = level.children[nodes + 1] - level.children[nodes]
            children = concat_ranges(level.children[nodes], counts)
            frontier = queries.repeat(counts), children, distances.repeat(counts)
            for start in range(0, len(children), _FRONTIER):
                stack.append(
                    (
                        height - 1,
                        *(part[start : start + _FRONTIER] for part in frontier),
                    )
                )
