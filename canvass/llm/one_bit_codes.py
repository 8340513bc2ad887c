"""Approximate nearest neighbour search by cosine similarity, using randomly rotated one-bit codes with error bounds.

Based on Gao and Long, "RaBitQ: Quantizing High-Dimensional Vectors with a Theoretical Error Bound" (2024).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    avg,
    col,
    exists,
    hypot,
    lit,
    posexplode,
    size,
    zip_with,
)

from canvass.llm.arrays import list_array, positions_in_runs
from canvass.llm.frames import stage, staged
from canvass.llm.sharded_search import (
    QUERIES_PER_BLOCK,
    SHARD_ROWS,
    is_finite,
    deduplicate_vectors,
    search_shards,
)
from canvass.llm.tasks import Batches, map_batches

# Estimation error scales with 1 / sqrt(code length), so low-dimensional vectors are rotated into more dimensions.
MIN_CODE_BITS = 256
# The width of the error bound, in standard deviations of the estimate.
CONFIDENCE = 2.5
QUERY_BITS = 4
# The top (factor * k) estimates are scored exactly first, to set the pruning threshold for the remaining rows.
_INITIAL_RERANK_FACTOR = 4

_CODES_SCHEMA = "id long, vector array<double>, code array<long>, scale double, error double, along_centre double"


@lru_cache(maxsize=2)
def _random_rotation(dimensions: int, code_bits: int, seed: int) -> np.ndarray:
    """Return a random matrix with orthonormal rows."""
    return np.linalg.qr(
        np.random.default_rng(seed).standard_normal((code_bits, dimensions))
    )[0].T


def _to_scaled_matrix(vectors: pa.ListArray, min_width: int) -> np.ndarray:
    """Stack vectors into a zero-padded matrix. Each row is scaled by a power of two, which keeps cosines bit-exact."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=min_width)))
    matrix[np.repeat(np.arange(len(vectors)), lengths), positions_in_runs(lengths)] = (
        vectors.flatten().to_numpy()
    )
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _norms(matrix: np.ndarray) -> np.ndarray:
    return np.sqrt((matrix * matrix).sum(axis=1))


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(np.packbits(bits, axis=1)).view(np.uint64)


@dataclass(frozen=True)
class Quantizer:
    """Encodes unit vectors relative to their centroid ``centre``, and estimates cosine similarity from the codes."""

    centre: np.ndarray
    code_bits: int
    seed: int

    def _rotated(self, matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each normalized row's rotated residual, and the residual's inner product with the centroid."""
        residuals = (matrix / _norms(matrix)[:, None])[
            :, : len(self.centre)
        ] - self.centre
        return (
            residuals @ _random_rotation(len(self.centre), self.code_bits, self.seed),
            residuals @ self.centre,
        )

    def encode(self, batches: Batches) -> Batches:
        """Add columns for the packed sign bits, the estimate's correction factors and its error bound."""
        for batch in batches:
            rotated, centroid_dot = self._rotated(
                _to_scaled_matrix(batch["vector"], len(self.centre))
            )
            sq_norms = (rotated * rotated).sum(axis=1)
            l1_norms = np.abs(rotated).sum(axis=1)
            scale = np.divide(
                sq_norms, l1_norms, out=np.zeros(len(batch)), where=l1_norms > 0
            )
            error = np.sqrt(
                (scale * scale * self.code_bits - sq_norms).clip(min=0)
                / (self.code_bits - 1)
            )
            words = _pack_bits(rotated > 0).view(np.int64)
            code = list_array(words.ravel(), np.arange(len(batch) + 1) * words.shape[1])
            scalars = {"scale": scale, "error": error, "along_centre": centroid_dot}
            yield pa.record_batch(
                {"id": batch["id"], "vector": batch["vector"], "code": code, **scalars}
            )

    def estimate(
        self, shard: pa.Table, queries: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each query, yield the estimated cosine similarity and its standard deviation for every row in the shard.

        The query is quantized to a few bit planes, so its inner product with a code reduces to AND and popcount.
        """
        words = shard["code"].combine_chunks().flatten().to_numpy().view(np.uint64)
        codes = np.ascontiguousarray(words.reshape(len(shard), -1).T)
        popcounts = np.bitwise_count(codes).sum(axis=0)
        scale, error, centroid_dot = (
            shard[name].to_numpy() for name in ("scale", "error", "along_centre")
        )
        plane_values = 1 << np.arange(QUERY_BITS)
        for query, query_centroid_dot in zip(*self._rotated(queries)):
            min_value = query.min()
            step = np.ptp(query) / plane_values.sum()
            levels = np.rint((query - min_value) / (step or 1)).astype(np.int64)
            planes = _pack_bits((levels & plane_values[:, None]) > 0)
            level_dot = plane_values @ np.bitwise_count(codes & planes[:, :, None]).sum(
                axis=1, dtype=np.int32
            )
            sign_dot = (
                2 * (min_value * popcounts + step * level_dot)
                - (min_value + step * levels).sum()
            )
            bias = query_centroid_dot + self.centre @ self.centre
            yield scale * sign_dot + centroid_dot + bias, error * np.linalg.norm(query)


def _search_shard(
    shard: pa.Table, block: pa.Table, k: int, quantizer: Quantizer, confidence: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    vectors, queries = (
        _to_scaled_matrix(table["vector"].combine_chunks(), len(quantizer.centre))
        for table in (shard, block)
    )
    norms = _norms(vectors)

    def compute_cosines(rows: np.ndarray, query: np.ndarray) -> np.ndarray:
        # Unlike a matrix product, a row-wise sum gives identical vectors the same score regardless of row position.
        return (vectors[rows] * query[: vectors.shape[1]]).sum(axis=1) / (
            norms[rows] * _norms(query[None])
        )

    n_initial = min(_INITIAL_RERANK_FACTOR * k, len(shard))
    for query, (estimates, std_devs) in zip(
        queries, quantizer.estimate(shard, queries)
    ):
        initial_rows = np.argpartition(estimates, -n_initial)[-n_initial:]
        is_candidate = (
            estimates + confidence * std_devs
            >= np.sort(compute_cosines(initial_rows, query))[-k] - 1e-9
        )
        is_candidate[initial_rows] = True
        candidates = np.flatnonzero(is_candidate)
        yield candidates, compute_cosines(candidates, query)


def _select_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    vector = col(vector_column).cast("array<double>")
    return deduplicate_vectors(
        df.filter(is_finite(vector) & exists(vector, lambda x: x != 0)),
        id_column,
        vector,
    )


@dataclass(frozen=True)
class OneBitIndex:
    """Materialized table of one-bit codes, stored alongside the original vectors for reranking.

    In both the corpus and the queries, rows are dropped if the id is null or the vector is null, empty, all zeros
    or has a null or non-finite component. Shorter vectors are zero-padded. Rows are deduplicated by id, keeping
    the greatest vector. Other columns are ignored. If either input is empty, there are no hits.
    """

    codes: DataFrame
    quantizer: Quantizer

    @classmethod
    def build(
        cls,
        corpus: DataFrame,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
        min_code_bits: int = MIN_CODE_BITS,
        seed: int = 0,
    ) -> "OneBitIndex":
        """Build the index. Only the centroid, one value per dimension, is collected to the driver."""
        with staged(_select_valid_vectors(corpus, id_column, vector_column)) as vectors:
            norm = aggregate("vector", lit(0.0), hypot)
            unit_vector = zip_with(
                "vector",
                array_repeat(norm, size("vector")),
                lambda x, l2_norm: x / l2_norm,
            )
            means = (
                vectors.select(posexplode(unit_vector))
                .groupBy("pos")
                .agg(avg("col"))
                .collect()
            )
            # Round away floating-point differences caused by the order in which partial sums are merged.
            centroid = np.round([mean for _, mean in sorted(means)] or [0.0], 6)
            quantizer = Quantizer(
                centroid, 64 * math.ceil(max(len(centroid), min_code_bits) / 64), seed
            )
            return cls(
                stage(map_batches(vectors, quantizer.encode, _CODES_SCHEMA)), quantizer
            )

    def nearest(
        self,
        queries: DataFrame,
        k: int,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
        skip_own_id: bool = True,
        confidence: float = CONFIDENCE,
        shard_rows: int = SHARD_ROWS,
        queries_per_block: int = QUERIES_PER_BLOCK,
    ) -> DataFrame:
        """Return the approximate ``k`` nearest neighbours of each query, or all rows if there are fewer.

        Every row whose estimate plus error bound reaches the ``k``-th exact cosine is reranked, with no candidate cap.

        Returns:
            ``query_id``, 1-based ``rank``, ``vec_id`` and the exact cosine similarity as ``score``. Ties are broken
            by ascending id.
        """
        queries = stage(_select_valid_vectors(queries, id_column, vector_column))
        search = partial(_search_shard, quantizer=self.quantizer, confidence=confidence)
        return search_shards(
            self.codes,
            queries,
            search,
            pa.float64(),
            k,
            skip_own_id,
            shard_rows,
            queries_per_block,
        )
