"""Exact top-k inner product search over inverted indexes, with MaxScore pruning.

Based on Turtle and Flood, "Query Evaluation: Strategies and Optimizations" (1995), extended to negative weights.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    raise_error,
    struct,
    transform,
    when,
)

from canvass.llm.frames import stage
from canvass.llm.sharded_search import (
    QUERIES_PER_BLOCK,
    SHARD_ROWS,
    is_finite,
    deduplicate_vectors,
    search_shards,
)

# The threshold is updated each time the number of traversed terms grows by this factor.
_STRIDE = 4
# With this many candidates or fewer, probing all remaining posting lists at once is cheaper than pruning after each.
_SMALL_ROW_COUNT = 16
_WIDE_SCORE_TYPE = pa.decimal128(20)


class InvertedIndex:
    """Inverted index for one shard, mapping each term to a posting list of rows and weights.

    Posting lists that cover more than half the rows are zero-padded to dense form, so lookups need no binary search.
    """

    def __init__(self, vectors: pa.ListArray):
        self.n_rows = len(vectors)
        terms, weights = (field.to_numpy() for field in vectors.flatten().flatten())
        self._terms, list_ids, n_postings = np.unique(
            terms, return_inverse=True, return_counts=True
        )
        self._is_full = 2 * n_postings > self.n_rows
        keys = list_ids * self.n_rows + vectors.value_parent_indices().to_numpy()
        padding_keys = np.add.outer(
            np.flatnonzero(self._is_full) * self.n_rows, np.arange(self.n_rows)
        )
        self._keys, positions = np.unique(
            np.append(keys, padding_keys), return_inverse=True
        )
        self._rows = self._keys % self.n_rows
        self._weights = np.zeros(len(self._keys), np.int64)
        np.add.at(self._weights, positions[: len(keys)], weights)
        self._starts = np.searchsorted(
            self._keys, np.arange(len(self._terms) + 1) * self.n_rows
        )
        # The bounds must include 0, the implicit weight of a row that lacks the term.
        self._lowest = np.minimum.reduceat(self._weights, self._starts[:-1]).clip(max=0)
        self._highest = np.maximum.reduceat(self._weights, self._starts[:-1]).clip(
            min=0
        )

    def _traverse(self, list_id: int) -> tuple[np.ndarray | slice, np.ndarray]:
        postings = slice(self._starts[list_id], self._starts[list_id + 1])
        return (
            slice(None) if self._is_full[list_id] else self._rows[postings]
        ), self._weights[postings]

    def _probe(self, list_ids: np.ndarray, rows: np.ndarray) -> np.ndarray:
        if self._is_full[list_ids].all():
            return self._weights[self._starts[list_ids, None] + rows]
        keys = np.add.outer(list_ids * self.n_rows, rows)
        positions = np.searchsorted(self._keys[:-1], keys)
        return self._weights[positions] * (self._keys[positions] == keys)

    def _by_bound(
        self, terms: np.ndarray, weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a query's posting list ids and weights by descending upper bound, and the bounds' suffix sums.

        Weights are cast to arbitrary-precision Python integers if a sum could overflow 64 bits.
        """
        list_ids = np.searchsorted(self._terms, terms)
        is_indexed = np.searchsorted(self._terms, terms, side="right") > list_ids
        list_ids = list_ids[is_indexed]
        weights = weights[is_indexed]
        min_weights = self._lowest[list_ids]
        max_weights = self._highest[list_ids]
        if (
            np.abs(weights.astype(float))
            @ np.maximum(max_weights, -min_weights.astype(float))
            >= 2.0**61
        ):
            weights = weights.astype(object)
        bounds = np.maximum(weights * min_weights, weights * max_weights)
        order = np.argsort(bounds)
        return (
            list_ids[order[::-1]],
            weights[order[::-1]],
            np.append(np.cumsum(bounds[order])[::-1], 0),
        )

    def search(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return candidate rows and their scores, including every row that ties or beats the ``k``-th best score.

        The threshold is a lower bound on the ``k``-th best score. Terms whose upper bounds sum to less than it are
        non-essential: their posting lists are not traversed, only probed for rows that can still reach the threshold.
        """
        list_ids, weights, suffix_bounds = self._by_bound(terms, weights)
        scores = np.zeros(self.n_rows, weights.dtype)
        threshold = -math.inf
        n_traversed = 0
        while n_traversed < (
            n_essential := np.count_nonzero(suffix_bounds[:-1] >= threshold)
        ):
            step = slice(n_traversed, min(n_essential, _STRIDE * max(n_traversed, 1)))
            for list_id, weight in zip(list_ids[step], weights[step]):
                rows, row_weights = self._traverse(list_id)
                scores[rows] += weight * row_weights.astype(scores.dtype, copy=False)
            n_traversed = step.stop
            top_rows = np.argpartition(scores, -k)[-k:]
            full_scores = scores[top_rows] + weights[n_traversed:] @ self._probe(
                list_ids[n_traversed:], top_rows
            )
            threshold = max(threshold, full_scores.min())

        rows = np.flatnonzero(scores + suffix_bounds[n_traversed] >= threshold)
        scores = scores[rows]
        cursor = n_traversed
        while cursor < len(list_ids) and len(rows) > _SMALL_ROW_COUNT:
            scores += weights[cursor : cursor + 1] * self._probe(list_ids[cursor], rows)
            cursor += 1
            candidates = np.flatnonzero(scores >= threshold - suffix_bounds[cursor])
            rows = rows[candidates]
            scores = scores[candidates]
        return rows, scores + weights[cursor:] @ self._probe(list_ids[cursor:], rows)


def _search_shard(
    shard: pa.Table, queries: pa.Table, k: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    index = InvertedIndex(shard["vector"].combine_chunks())
    for query in queries["vector"]:
        terms, weights = query.values.flatten()
        rows, scores = index.search(terms.to_numpy(), weights.to_numpy(), k)
        # Clipping is safe because a score that overflows 64 bits can never be returned anyway.
        yield rows, scores.clip(-(2**64), 2**64) if scores.dtype == object else scores


def quantized_terms(vector: Column, scale: int) -> Column:
    """Convert a dense vector to one term per position, weighted ``floor(scale * x)``. Null unless it is finite."""

    def to_term(x: Column, position: Column) -> Column:
        return struct(
            position.alias("term"), floor(x.cast("double") * scale).alias("weight")
        )

    return when(is_finite(vector), transform(vector, to_term))


def top_inner_products(
    corpus: DataFrame,
    queries: DataFrame,
    k: int,
    id_column: str = "vec_id",
    terms_column: str = "terms",
    skip_own_id: bool = True,
    shard_rows: int = SHARD_ROWS,
    queries_per_block: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """Return the exact top ``k`` rows by inner product for each query, or all rows if there are fewer.

    Both DataFrames need an integer id and an ``array<struct<term, weight>>`` of integers; other columns are
    ignored. Rows with a null id or array are dropped. Entries containing a null are skipped, and the weights of
    duplicate terms are summed. A row that shares no term with a query, including an empty row, scores 0. Rows are
    deduplicated by id, keeping the greatest array. If either input is empty, the result is empty. Intermediate sums
    are exact beyond 64 bits, but the job fails if a returned score overflows 64 bits.

    Returns:
        ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``. Ties are broken by ascending id.
    """
    entries = col(terms_column).cast("array<struct<term: long, weight: long>>")
    terms = F.filter(
        entries, lambda entry: entry.term.isNotNull() & (entry.weight != 0)
    )
    corpus, queries = (
        stage(deduplicate_vectors(df, id_column, terms)) for df in (corpus, queries)
    )
    hits = search_shards(
        corpus,
        queries,
        _search_shard,
        _WIDE_SCORE_TYPE,
        k,
        skip_own_id,
        shard_rows,
        queries_per_block,
    )
    score = coalesce(
        col("score").try_cast("long"), raise_error("a score exceeds 64 bits")
    )
    return hits.withColumn("score", score)
