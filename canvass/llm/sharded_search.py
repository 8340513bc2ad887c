"""Top-k search over a sharded table: run the queries against each shard and merge the results."""

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    forall,
    lit,
    pmod,
    size,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from canvass.llm.frames import stage
from canvass.llm.tasks import Batches, map_batches
from canvass.operators.ordering import top_k_per_group
from canvass.operators.reshape import union_all

SHARD_ROWS = 10_000
# Approximate limits per query block, in queries and in vector components (up to 16 bytes each). The tighter applies.
QUERIES_PER_BLOCK = 2**16
COMPONENTS_PER_BLOCK = 2**22

# Takes a shard, a query block and a hit count k. For each query, yields candidate row indices in the shard and their
# exact scores. The candidates must include the top k hits and all ties.
ShardSearch = Callable[
    [pa.Table, pa.Table, int], Iterator[tuple[np.ndarray, np.ndarray]]
]


def is_finite(vector: Column) -> Column:
    """Return whether a vector is non-null and all its components are finite."""
    return coalesce(
        forall(vector, lambda x: F.abs(x.cast("double")) < float("inf")), lit(False)
    )


def deduplicate_vectors(rows: DataFrame, id_column: str, vector: Column) -> DataFrame:
    """Return one ``vector`` per ``id``, keeping the maximum. Rows with a null id or vector are dropped."""
    non_null = rows.select(
        col(id_column).cast("long").alias("id"), vector.alias("vector")
    ).dropna()
    return non_null.groupBy("id").agg(F.max("vector").alias("vector"))


def _search_partition(
    batches: Batches,
    block: Broadcast,
    search: ShardSearch,
    hits: pa.Schema,
    k: int,
    skip_own_id: bool,
    shard_rows: int,
) -> Batches:
    """Yield the top ``k`` hits per query for each shard of a partition."""
    for shard in (
        batch[start : start + shard_rows]
        for batch in batches
        for start in range(0, len(batch), shard_rows)
    ):
        ids = shard["id"].to_numpy()
        columns = {name: [] for name in hits.names}
        candidates = (
            search(pa.table(shard), block.value, min(k + skip_own_id, len(ids)))
            if len(block.value)
            else ()
        )
        for query_id, (rows, scores) in zip(block.value["id"].to_pylist(), candidates):
            id_order = np.argsort(ids[rows])
            ranked = id_order[np.argsort(-scores[id_order], kind="stable")]
            top_k = (ranked[ids[rows[ranked]] != query_id] if skip_own_id else ranked)[
                :k
            ]
            columns["query_id"] += [query_id] * len(top_k)
            columns["vec_id"] += ids[rows[top_k]].tolist()
            columns["score"] += scores[top_k].tolist()
        yield pa.record_batch(columns, hits)


def search_shards(
    corpus: DataFrame,
    queries: DataFrame,
    search: ShardSearch,
    score_type: pa.DataType,
    k: int,
    skip_own_id: bool,
    shard_rows: int,
    queries_per_block: int,
) -> DataFrame:
    """Return the top ``k`` hits per query as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Ties go to the smaller id. The materialized corpus is neither copied nor shuffled. The materialized queries are
    broadcast one block at a time, with each block bounded in both rows and bytes. Each ``search`` call receives one
    shard of a partition and one block, and each task emits only ``k`` hits per query.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    n_queries, n_components = queries.agg(
        count("*"), zeroifnull(F.sum(size("vector")))
    ).first()
    n_blocks = max(
        1,
        math.ceil(n_queries / queries_per_block),
        math.ceil(n_components / COMPONENTS_PER_BLOCK),
    )
    hit_schema = pa.schema(
        {"query_id": pa.int64(), "vec_id": pa.int64(), "score": score_type}
    )
    search_task = partial(
        _search_partition,
        search=search,
        hits=hit_schema,
        k=k,
        skip_own_id=skip_own_id,
        shard_rows=shard_rows,
    )

    def search_block(block_index: int) -> DataFrame:
        block_queries = queries.filter(
            pmod(xxhash64("id"), lit(n_blocks)) == block_index
        )
        block = corpus.sparkSession.sparkContext.broadcast(block_queries.toArrow())
        shard_hits = map_batches(
            corpus,
            partial(search_task, block=block),
            from_arrow_schema(hit_schema).toDDL(),
        )
        merged = stage(
            top_k_per_group(shard_hits, ["query_id"], [desc("score"), "vec_id"], k)
        )
        block.unpersist()
        return merged.select(
            "query_id", col("standing").alias("rank"), "vec_id", "score"
        )

    return union_all(map(search_block, range(n_blocks)))
