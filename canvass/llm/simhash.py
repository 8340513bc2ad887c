"""Near-duplicate detection with SimHash (Charikar, 2002) and sharded BK-trees.

Probing every shard with every fingerprint would be quadratic in the corpus size. Instead, fingerprints are bucketed
by subsets of their bits, chosen so that any two within the Hamming radius share a bucket, and shards are built from
these buckets. See Manku et al., "Detecting Near-Duplicates for Web Crawling" (2007).
"""

import math
from contextlib import ExitStack
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bool_and,
    broadcast,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
)

from canvass.llm.bk_tree import BKTree
from canvass.llm.frames import get_shuffle_partitions, stage, staged
from canvass.llm.tasks import (
    Batches,
    make_arrow_udf,
    map_batches,
    map_texts,
    utf8_bytes,
)
from canvass.operators.graphs import component_roots
from canvass.operators.joins import MAX_BROADCAST_BYTES, salted_join
from canvass.operators.numerics import label_connected_components
from canvass.operators.reshape import union_all

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42

MAX_TREE_NODES = 4096
PROBES_PER_BATCH = 512
EDGES_PER_TASK = 1_000_000
_NODE_BYTES = 12


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[start:] for start in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
    ).astype(">u8")
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(np.packbits(bit_counts > len(hashes) // 2), signed=True)


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's SimHash: the bits set in over half the XXH64 hashes of all its word shingles, repeats included.

    Only A to Z are lowercased, and words are split on ASCII whitespace. A text shorter than ``shingle_words`` forms
    a single shingle. Null texts and texts without words have fingerprint 0.
    """

    def compute_fingerprints(texts: list[bytes]) -> pa.Array:
        return pa.array(
            [_fingerprint(text, shingle_words) for text in texts], pa.int64()
        )

    return map_texts(compute_fingerprints, "long", text)


def refine_masks(mask: int, radius: int) -> list[int]:
    """Return wider masks such that fingerprints within ``radius`` that match under ``mask`` match under at least one.

    The unmasked bits are split round-robin into ``radius + 2`` parts, so at least two parts contain no differing bit.
    Each returned mask adds one pair of parts to ``mask``.
    """
    free_bits = [
        bit for bit in (*(1 << n for n in range(63)), -1 << 63) if not mask & bit
    ]
    parts = [sum(free_bits[offset :: radius + 2]) for offset in range(radius + 2)]
    return sorted({mask | left | right for left, right in combinations(parts, 2)})


def _assign_buckets(
    fingerprints: DataFrame, radius: int, max_size: int, exit_stack: ExitStack
) -> DataFrame:
    """Return ``bucket`` and ``fingerprint`` for non-singleton buckets, repeatedly splitting any above ``max_size``."""
    initial_masks = lit(refine_masks(0, radius)).cast("array<long>")
    entries = fingerprints.withColumn("mask", explode(initial_masks))
    finalized = []
    while True:
        entries = entries.withColumn(
            "bucket", xxhash64("mask", col("fingerprint").bitwiseAND(col("mask")))
        )
        bucket_sizes = entries.groupBy("bucket").count().filter("count > 1")
        members = exit_stack.enter_context(
            staged(salted_join(entries, bucket_sizes, "bucket", ["fingerprint"]))
        )
        # A mask with fewer than radius + 2 free bits already bounds its bucket size, so it needs no further split.
        is_oversized = (col("count") > max_size) & (
            bit_count("mask") <= 64 - (radius + 2)
        )
        finalized.append(members.filter(~is_oversized).select("bucket", "fingerprint"))
        oversized = members.filter(is_oversized).select("fingerprint", "mask")
        if not (
            masks := [row.mask for row in oversized.select("mask").distinct().collect()]
        ):
            return union_all(finalized)
        mask_lookup = pa.table(
            {"mask": masks, "finer": [refine_masks(mask, radius) for mask in masks]}
        )
        refined = oversized.join(
            broadcast(oversized.sparkSession.createDataFrame(mask_lookup)), "mask"
        )
        entries = refined.select(
            "fingerprint", explode("finer").alias("mask")
        ).distinct()


def _build_tree_parents(shards: pa.Array) -> pa.Array:
    return pa.array(
        [BKTree.build(nodes.values.to_numpy()).parents for nodes in shards],
        pa.list_(pa.int32()),
    )


def _probe(batches: Batches, radius: int) -> Batches:
    """Search each row's BK-tree for its probes, emitting the matches as a spanning forest rather than all pairs."""
    for batch in batches:
        for row in zip(batch["probes"], batch["nodes"], batch["parents"]):
            probes, nodes, parents = (values.values.to_numpy() for values in row)
            probe_nodes = np.searchsorted(nodes, probes)
            roots = np.arange(len(nodes))
            for probe_indices, matches in BKTree(nodes, parents).within(probes, radius):
                roots = label_connected_components(
                    len(nodes), roots[probe_nodes[probe_indices]], roots[matches]
                )[roots]
            non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
            yield pa.record_batch(
                {"fingerprint": nodes[non_roots], "linked_to": nodes[roots[non_roots]]}
            )


def cluster_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    tree_nodes: int = MAX_TREE_NODES,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Map each distinct ``fingerprint`` connected to a smaller one to its ``group``, the smallest in its component.

    Only fingerprints that share a bucket are indexed in a tree. The trees are broadcast if they fit within
    ``max_broadcast_bytes``; otherwise each is shuffled to the tasks that probe it.
    """
    with ExitStack() as exit_stack:
        members = _assign_buckets(
            fingerprints.select("fingerprint"), max_distance, tree_nodes, exit_stack
        )
        n_members = members.count()
        shard = pmod("bucket", lit(max(1, math.ceil(n_members / tree_nodes)))).alias(
            "shard"
        )
        shards = members.groupBy(shard).agg(
            sort_array(collect_set("fingerprint")).alias("nodes")
        )
        parents = make_arrow_udf(_build_tree_parents, "array<int>")("nodes")
        trees = exit_stack.enter_context(staged(shards.withColumn("parents", parents)))

        batch_starts = explode(
            sequence(lit(1), size("nodes"), lit(PROBES_PER_BATCH))
        ).alias("first")
        probes = trees.select("*", batch_starts).select(
            "shard", F.slice("nodes", "first", PROBES_PER_BATCH).alias("probes")
        )
        n_partitions = get_shuffle_partitions(fingerprints.sparkSession)
        if n_members * _NODE_BYTES <= max_broadcast_bytes:
            probes_with_trees = probes.repartition(n_partitions, "probes").join(
                broadcast(trees), "shard"
            )
        else:
            probes_with_trees = probes.repartition(n_partitions, "shard").join(
                trees.hint("merge"), "shard"
            )
        edges = map_batches(
            probes_with_trees,
            partial(_probe, radius=max_distance),
            "fingerprint long, linked_to long",
        )
        return component_roots(edges, EDGES_PER_TASK).toDF("fingerprint", "group")


def near_duplicate_components(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in the near-duplicate component.

    Fingerprints are deduplicated before the search, and no pair within ``max_distance`` is missed. Returns one row
    per input row, including duplicates. Texts without words are matched like any other. A row with a null id is
    assigned to its component but never supplies the ``component_id``. Other columns are ignored.
    """
    fingerprinted = stage(
        docs.select("doc_id", fingerprint("text", shingle_words).alias("fingerprint"))
    )
    distinct = stage(
        fingerprinted.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    grouped = distinct.join(
        cluster_fingerprints(distinct, max_distance).hint("merge"),
        "fingerprint",
        "left",
    )
    grouped = stage(grouped.withColumn("group", coalesce("group", "fingerprint")))
    component_ids = grouped.groupBy("group").agg(
        F.min("first_id").alias("component_id")
    )
    component_lookup = salted_join(
        grouped, component_ids, "group", ["fingerprint"]
    ).select("fingerprint", "component_id")
    components = salted_join(fingerprinted, component_lookup, "fingerprint", ["doc_id"])
    return components.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    keep_repeated_rows: bool = True,
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate component, with all its columns.

    Rows that share an id are kept or dropped together, and are dropped only if that id is not the smallest in any of
    their components. Rows with a null id are kept. If ``keep_repeated_rows`` is false, rows with the same id and text
    are deduplicated to one arbitrary row.
    """
    components = near_duplicate_components(docs, shingle_words, max_distance)
    is_duplicate = bool_and(col("doc_id") != col("component_id")).alias("is_copy")
    duplicate_ids = (
        components.groupBy("doc_id")
        .agg(is_duplicate)
        .filter("is_copy")
        .select("doc_id")
    )
    rows = docs.select("doc_id", struct("*").alias("row"))
    deduplicated = rows.join(duplicate_ids, "doc_id", "left_anti")
    if not keep_repeated_rows:
        deduplicated = deduplicated.withColumn(
            "version", xxhash64(utf8_bytes("row.text"))
        ).dropDuplicates(["doc_id", "version"])
    return deduplicated.select("row.*")
