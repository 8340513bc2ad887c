"""A BK-tree over 64-bit fingerprints (Burkhard and Keller, 1973), built and searched breadth-first."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_N_DISTANCES = 65


def _hamming_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.intp)


@dataclass(frozen=True)
class BKTree:
    """A BK-tree stored as distinct ``nodes``, root first, and the indices of their ``parents``.

    A parent has at most one child per distance.
    """

    nodes: np.ndarray
    parents: np.ndarray

    @classmethod
    def build(cls, nodes: np.ndarray) -> "BKTree":
        """Build the same tree as inserting the nodes sequentially would."""
        parents = np.zeros(len(nodes), np.int32)
        pending = np.arange(1, len(nodes))
        while len(pending):
            parent_indices = parents[pending]
            edges = parent_indices * np.int64(_N_DISTANCES) + _hamming_distances(
                nodes[pending], nodes[parent_indices]
            )
            _, first_indices, inverse_indices = np.unique(
                edges, return_index=True, return_inverse=True
            )
            children = pending[first_indices[inverse_indices]]
            is_pending = children != pending
            pending = pending[is_pending]
            parents[pending] = children[is_pending]
        return cls(nodes, parents)

    def within(
        self, queries: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield, for each tree level, the query and node indices of the pairs within Hamming distance ``radius``.

        By the triangle inequality, a subtree can only contain a match if its edge distance is within ``radius`` of
        the query's distance to the parent.
        """
        children = np.zeros((len(self.nodes), _N_DISTANCES + 2 * radius), np.int32)
        edge_distances = _hamming_distances(self.nodes, self.nodes[self.parents])
        children[self.parents, radius + edge_distances] = np.arange(len(self.nodes))
        query_indices = np.arange(len(queries))
        node_indices = np.zeros(len(queries), np.int32)
        while len(query_indices):
            distances = _hamming_distances(
                queries[query_indices], self.nodes[node_indices]
            )
            yield query_indices[distances <= radius], node_indices[distances <= radius]
            candidates = children[
                node_indices[:, None], distances[:, None] + np.arange(2 * radius + 1)
            ]
            query_indices = query_indices[np.nonzero(candidates)[0]]
            node_indices = candidates[candidates > 0]
