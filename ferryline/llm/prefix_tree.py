"""A prefix tree of ordered sets for batched set-similarity search."""

from __future__ import annotations

import itertools
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np

# Probes are batched so that the element-by-probe weight matrix has at most roughly this many cells.
MAX_TABLE_CELLS = 2**22


@dataclass
class _Node:
    """A tree node. ``run`` holds the elements on its incoming edge, and ``ending`` the sets that end here."""

    run: np.ndarray
    least_size: int
    most_remaining: int
    ending: list[int]
    children: list[_Node] = field(default_factory=list)


class PrefixTree:
    """An index of weighted sets in which sets with a common prefix share a path.

    Each element is represented by its rank in the global order, and each set by an ascending array. ``sizes``
    holds each set's total weight, which may include elements that were dropped because no other set has them.
    """

    def __init__(
        self,
        sets: Sequence[np.ndarray],
        sizes: np.ndarray,
        weights: np.ndarray,
        stored: Sequence[int],
    ):
        self.sets = sets
        self.sizes = sizes
        self.weights = weights
        self.nodes_visited = 0
        self._roots: list[_Node] = []
        stack = [
            (self._roots, sorted(stored, key=lambda set_id: sets[set_id].tolist()), 0)
        ]
        while stack:
            siblings, set_ids, depth = stack.pop()
            for _, group in itertools.groupby(
                set_ids, lambda set_id: sets[set_id][depth]
            ):
                subtree_ids = list(group)
                # The sets are sorted, so the common prefix of the first and last is common to all.
                first = sets[subtree_ids[0]]
                last = sets[subtree_ids[-1]]
                min_len = min(len(first), len(last))
                prefix_len = (
                    depth
                    + np.append(
                        first[depth:min_len] != last[depth:min_len], True
                    ).argmax()
                )
                node = _Node(
                    run=first[depth:prefix_len],
                    least_size=sizes[subtree_ids].min(),
                    most_remaining=sizes[subtree_ids].max()
                    - weights[first[:prefix_len]].sum(),
                    ending=[
                        set_id
                        for set_id in subtree_ids
                        if len(sets[set_id]) == prefix_len
                    ],
                )
                siblings.append(node)
                stack.append(
                    (node.children, subtree_ids[len(node.ending) :], prefix_len)
                )

    def matches(
        self, probes: np.ndarray, threshold_percent: int, pivot_mask: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield indexed sets, each with the probes whose Jaccard similarity to it is at least ``threshold_percent``.

        ``pivot_mask`` is a boolean mask over elements. A pair is emitted only if its first common element is a pivot.
        """
        batch_size = max(1, MAX_TABLE_CELLS // len(self.weights))
        for start in range(0, len(probes), batch_size):
            yield from self._traverse(
                probes[start : start + batch_size], threshold_percent, pivot_mask
            )

    def _traverse(
        self, probes: np.ndarray, threshold_percent: int, pivot_mask: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        probe_weights = np.zeros((len(self.weights), len(probes)), np.int32)
        for column, probe in enumerate(probes):
            probe_weights[self.sets[probe], column] = self.weights[self.sets[probe]]
        suffix_weights = probe_weights.sum(
            axis=0, dtype=np.int32
        ) - probe_weights.cumsum(axis=0, dtype=np.int32)
        sizes = self.sizes[probes]

        def meets_threshold(
            overlap: np.ndarray, size: np.ndarray, other_size: int
        ) -> np.ndarray:
            return (100 + threshold_percent) * overlap >= threshold_percent * (
                size + other_size
            )

        # The overlap with each prefix is computed once, for all sets in its subtree and all active probes.
        stack = [
            (root, np.arange(len(probes)), np.zeros(len(probes), np.int64))
            for root in self._roots
        ]
        while stack:
            node, active, overlap = stack.pop()
            self.nodes_visited += 1
            shared_weights = probe_weights[node.run].take(active, axis=1)
            edge_overlap = shared_weights.sum(axis=0)
            misses_pivot = (
                (overlap == 0)
                & (edge_overlap > 0)
                & ~pivot_mask[node.run[(shared_weights > 0).argmax(axis=0)]]
            )
            overlap = overlap + edge_overlap
            upper_bound = overlap + np.minimum(
                suffix_weights[node.run[-1], active], node.most_remaining
            )
            can_match = (
                meets_threshold(upper_bound, sizes[active], node.least_size)
                & ~misses_pivot
            )
            active, overlap = active[can_match], overlap[can_match]
            if len(active):
                stack += [(child, active, overlap) for child in node.children]
                for set_id in node.ending:
                    yield set_id, probes[
                        active[
                            meets_threshold(overlap, sizes[active], self.sizes[set_id])
                        ]
                    ]
