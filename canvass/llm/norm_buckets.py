"""Exact top-k inner product search over sparse, non-negative integer vectors, bucketed by norm.

Based on Teflioudi, Gemulla and Mykytiuk, "LEMP: Fast Retrieval of Large Entries in a Matrix Product" (2015). Runs
within a single task. Upper bounds are floating-point values that never underestimate; scores are integers.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from canvass.llm.arrays import (
    batched_slices,
    lengths_to_offsets,
    positions_in_runs,
    concat_ranges,
)

# The first bucket is small because there is no threshold to prune it with yet. Sizes then double up to the maximum.
FIRST_BUCKET_ROWS, MAX_BUCKET_ROWS = 32, 1024
# Total number of coordinates in each batch of queries compared against a bucket.
_COORDINATES_PER_BATCH = 2048
_PRODUCTS_PER_BATCH = 1_000_000
# A query's non-focus coordinates together contribute less than this fraction of its threshold.
_MAX_NON_FOCUS_SHARE = 0.5
# Safety margin, well above the floating-point rounding error of any bound.
_TOLERANCE_FACTOR = 1 + 1e-6


@dataclass(frozen=True)
class SparseRows:
    """Sparse vectors in a CSR-like layout: coordinate counts per vector, and flat ``terms`` and ``weights`` arrays."""

    sizes: np.ndarray
    terms: np.ndarray
    weights: np.ndarray

    @cached_property
    def starts(self) -> np.ndarray:
        """The start offset of each vector, followed by the end offset of the last."""
        return lengths_to_offsets(self.sizes)

    @cached_property
    def row_of(self) -> np.ndarray:
        """The row index of each coordinate."""
        return np.repeat(np.arange(len(self.sizes)), self.sizes)

    @cached_property
    def norms(self) -> np.ndarray:
        """The L2 norm of each vector."""
        return np.sqrt(self.sums(self.weights.astype(float) ** 2))

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-coordinate ``values`` within each vector."""
        return np.bincount(self.row_of, values, len(self.sizes))

    def tail_sums(self, values: np.ndarray) -> np.ndarray:
        """Return inclusive suffix sums of the per-coordinate integer ``values`` within each vector."""
        prefix_sums = lengths_to_offsets(values)
        return prefix_sums[self.starts[1:]][self.row_of] - prefix_sums[:-1]

    def take(self, rows: np.ndarray) -> "SparseRows":
        """Select vectors by row index, in the given order."""
        positions = concat_ranges(self.starts[rows], self.sizes[rows])
        return SparseRows(
            self.sizes[rows], self.terms[positions], self.weights[positions]
        )


class Bucket:
    """Inverted index over vectors with similar norms."""

    def __init__(self, vectors: SparseRows):
        self.n_rows = len(vectors.sizes)
        self.norms = vectors.norms
        keys = vectors.terms.astype(np.int64) * self.n_rows + vectors.row_of
        order = np.argsort(keys)
        self._keys = keys[order]
        self._weights = vectors.weights[order].astype(np.int64)
        self._terms, self._starts, self._sizes = np.unique(
            vectors.terms[order], return_index=True, return_counts=True
        )
        self._highest = np.maximum.reduceat(self._weights, self._starts)

    def survivors(
        self, queries: SparseRows, thresholds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return candidate (query, row) pairs whose inner product may reach the query's (positive) threshold.

        A query's *focus* is the shortest prefix of its coordinates such that the rest stay well below the threshold.
        The inner product over the focus is computed exactly. The remainder is bounded by the sum of each coordinate's
        maximum contribution in the bucket and, by Cauchy-Schwarz, by the product of both vectors' non-focus norms.
        """
        list_ids = np.searchsorted(self._terms[:-1], queries.terms)
        weights = queries.weights * (self._terms[list_ids] == queries.terms)
        term_bounds = weights * self._highest[list_ids]
        squares = weights * weights
        tail_bounds = np.minimum(
            queries.tail_sums(term_bounds),
            np.sqrt(queries.tail_sums(squares)) * self.norms.max(),
        )
        in_focus = (
            tail_bounds >= _MAX_NON_FOCUS_SHARE * thresholds[queries.row_of]
        ) & (weights > 0)

        sizes = self._sizes[list_ids[in_focus]]
        positions = concat_ranges(self._starts[list_ids[in_focus]], sizes)
        coords = np.repeat(np.flatnonzero(in_focus), sizes)
        pair_keys = (
            queries.row_of[coords] * self.n_rows + self._keys[positions] % self.n_rows
        )
        values = self._weights[positions]
        focus_dot = np.bincount(pair_keys, values * weights[coords])
        focus_sq = np.bincount(pair_keys, values * values)
        pairs = np.flatnonzero(focus_dot)
        query_idx, row_idx = np.divmod(pairs, self.n_rows)
        non_focus_sq = self.norms[row_idx] ** 2 * _TOLERANCE_FACTOR - focus_sq[pairs]
        norm_bounds = np.sqrt(
            queries.sums(squares * ~in_focus)[query_idx] * non_focus_sq
        )
        bounds = focus_dot[pairs] + np.minimum(
            queries.sums(term_bounds * ~in_focus)[query_idx], norm_bounds
        )
        is_candidate = bounds * _TOLERANCE_FACTOR >= thresholds[query_idx]
        return query_idx[is_candidate], row_idx[is_candidate]

    def products(self, queries: SparseRows, rows: np.ndarray) -> np.ndarray:
        """Return the exact inner product of each query with the corresponding row in ``rows``."""
        keys = queries.terms.astype(np.int64) * self.n_rows + rows[queries.row_of]
        positions = np.searchsorted(self._keys[:-1], keys)
        term_products = (
            queries.weights * self._weights[positions] * (self._keys[positions] == keys)
        )
        return np.diff(lengths_to_offsets(term_products)[queries.starts])


def _bucket_by_descending_norm(vectors: SparseRows) -> Iterator[np.ndarray]:
    """Yield the row indices of each bucket in descending norm order, excluding zero vectors."""
    rows = np.argsort(-vectors.norms)[: np.count_nonzero(vectors.norms)]
    size = FIRST_BUCKET_ROWS
    while len(rows):
        yield rows[:size]
        rows = rows[size:]
        size = min(2 * size, MAX_BUCKET_ROWS)


class TopKHits:
    """Running top ``k`` positive inner products for each query, with ties broken by ascending id.

    Attributes:
        ids, scores: one row per query, best hit first. Unfilled slots have a score of 0.
        n_scored: number of pairs that were not pruned and had to be scored exactly.
    """

    def __init__(self, queries: SparseRows, k: int):
        # Sort each query's coordinates by descending weight to minimize the size of its focus.
        order = np.lexsort((-queries.weights, queries.row_of))
        self._queries = SparseRows(
            queries.sizes, queries.terms[order], queries.weights[order].astype(np.int64)
        )
        self.ids, self.scores = np.zeros((2, len(queries.sizes), k), np.int64)
        self.n_scored = 0

    def search(self, ids: np.ndarray, vectors: SparseRows) -> None:
        """Update the top-k with more vectors. A query stops once a bucket's norm bound falls below its threshold."""
        for rows in _bucket_by_descending_norm(vectors):
            thresholds = np.maximum(self.scores[:, -1], 1)
            active = np.flatnonzero(
                self._queries.norms * vectors.norms[rows[0]] * _TOLERANCE_FACTOR
                >= thresholds
            )
            if not len(active):
                return
            bucket = Bucket(vectors.take(rows))
            for query_batch in batched_slices(
                self._queries.sizes[active], _COORDINATES_PER_BATCH
            ):
                queries = self._queries.take(active[query_batch])
                query_idx, row_idx = bucket.survivors(
                    queries, thresholds[active[query_batch]]
                )
                for pair_batch in batched_slices(
                    queries.sizes[query_idx], _PRODUCTS_PER_BATCH
                ):
                    scores = bucket.products(
                        queries.take(query_idx[pair_batch]), row_idx[pair_batch]
                    )
                    self._admit(
                        active[query_batch][query_idx[pair_batch]],
                        ids[rows[row_idx[pair_batch]]],
                        scores,
                    )

    def _admit(
        self, query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        self.n_scored += len(scores)
        eligible = scores >= self.scores[query_idx, -1]
        k = self.scores.shape[1]
        affected = np.unique(query_idx[eligible])
        query_idx = np.append(np.repeat(affected, k), query_idx[eligible])
        ids = np.append(self.ids[affected], ids[eligible])
        scores = np.append(self.scores[affected], scores[eligible])
        order = np.lexsort((ids, -scores, query_idx))
        top_k = order[
            positions_in_runs(np.unique_counts(query_idx).counts) < k
        ].reshape(-1, k)
        self.ids[affected], self.scores[affected] = ids[top_k], scores[top_k]
