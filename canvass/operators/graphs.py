"""Connected components and shortest paths over edge lists.

Both need far fewer iterations than the graph's diameter. Each iteration is checkpointed to storage, so losing
an executor costs at most one iteration.
"""

import math
from collections.abc import Iterator, Sequence
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    expr,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from canvass.operators import numerics
from canvass.operators.joins import lookup_join, salted_join
from canvass.sources.files import create_scratch_folder
from canvass.sources.tables import (
    IterationState,
    to_ddl,
    materialize,
    single_row_df,
    read_table,
)

EDGES_PER_BLOCK = 100_000

# After this many iterations, the search tries to double its stride on every iteration.
SINGLE_HOP_ITERATIONS = 8
# Path doubling may produce up to this many paths, or twice the number of edges if that is larger.
MAX_PATHS = 4_000_000


def _contract_edges_locally(edges: DataFrame, edges_per_block: int) -> DataFrame:
    """Replace each block of edges with edges from each node to the smallest node of its component in that block."""

    def contract_block(block: pa.Table) -> pa.RecordBatch:
        endpoints = pa.chunked_array(block["node"].chunks + block["root"].chunks)
        nodes = endpoints.unique().sort()
        roots = numerics.label_connected_components(
            len(nodes), *pc.index_in(endpoints, nodes).to_numpy().reshape(2, -1)
        )
        non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
        return pa.record_batch(
            {"node": nodes.take(non_roots), "root": nodes.take(roots[non_roots])}
        )

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        block = []
        for batch in batches:
            for start in range(0, len(batch), edges_per_block):
                block.append(batch.slice(start, edges_per_block))
                if sum(map(len, block)) >= edges_per_block:
                    yield contract_block(pa.Table.from_batches(block))
                    block = []
        if block:
            yield contract_block(pa.Table.from_batches(block))

    return edges.mapInArrow(contract_partition, to_ddl(dict(edges.dtypes)))


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    forward = struct(col("node").alias("centre"), col("root").alias("neighbour"))
    reverse = struct(col("root").alias("centre"), col("node").alias("neighbour"))
    return edges.select(inline(array(forward, reverse)))


def _with_group_min(rows: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Add the minimum ``value`` of each row's group as ``smallest``, using a salted join to handle skew."""
    return salted_join(
        rows, rows.groupBy(*keys).agg(F.min(value).alias("smallest")), keys, [value]
    )


def _run_large_small_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours, and then its smaller ones, to the minimum of its neighbourhood."""
    large_star = (
        _with_group_min(_symmetrize_edges(edges), ["centre"], "neighbour")
        .filter(col("neighbour") > col("centre"))
        .select(
            col("neighbour").alias("node"), least("smallest", "centre").alias("root")
        )
    )
    relinked_node = when(col("root") == col("smallest"), col("node")).otherwise(
        col("root")
    )
    with_min_root = _with_group_min(large_star.distinct(), ["node"], "root")
    return with_min_root.select(
        relinked_node.alias("node"), col("smallest").alias("root")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a root has no other edge."""
    has_root = bool_or(col("neighbour") < col("centre"))
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("centre")
        .agg((has_root & (F.count("*") > 1)).alias("is_unsettled"))
    )
    return nodes.filter("is_unsettled").isEmpty()


def component_roots(
    edges: DataFrame, edges_per_block: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Map each non-root ``node`` of the two-column ``edges`` to its ``root``, the smallest node in its component.

    Follows the alternating large-star and small-star method of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). The neighbours of a high-degree node are never collected; only their minimum is.
    """
    state = IterationState()
    current_edges = state.store(edges.toDF("node", "root").dropna())
    while (n_blocks := math.ceil(current_edges.count() / edges_per_block)) > 1:
        current_edges = state.store(
            _contract_edges_locally(
                current_edges.coalesce(n_blocks), edges_per_block
            ).distinct()
        )
        if _is_star_forest(current_edges):
            return current_edges
        current_edges = state.store(_run_large_small_star(current_edges))
    return state.store(
        _contract_edges_locally(current_edges.coalesce(1), edges_per_block)
    )


def with_connected_component(
    rows: DataFrame, node: str, edges: DataFrame, edges_per_block: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Add ``component``: the smallest node connected to ``node`` by the two-column ``edges``."""
    joined = rows.join(
        component_roots(edges, edges_per_block).toDF(node, "component"), node, "left"
    )
    return joined.withColumn("component", coalesce("component", node))


def _index_shared_vertices(
    pairs: DataFrame, side: str, degree_column: str
) -> DataFrame:
    """Return the ``side`` vertices of degree two or more, with their degree and a ``number`` materialized to be stable."""
    degrees = (
        pairs.groupBy(side)
        .agg(F.count("*").alias(degree_column))
        .filter(col(degree_column) > 1)
    )
    return materialize(
        degrees.withColumn("number", monotonically_increasing_id()), dense=True
    )


def index_members(memberships: DataFrame) -> DataFrame:
    """Return each ``member`` that has two or more items, with its ``n_items`` and an arbitrary unique ``number``."""
    return _index_shared_vertices(
        memberships.toDF("member", "item"), "member", "n_items"
    )


def link_members_sharing_two_items(
    memberships: DataFrame, member_index: DataFrame | None = None
) -> DataFrame:
    """Return edges that give the same components as linking all members that share at least two items.

    The input holds distinct (member, item) pairs. Two members and their two shared items form a 4-cycle, which
    is found from its highest-degree vertex (Chiba and Nishizeki, 1985). This avoids enumerating all pairs of
    a popular item's members or of a large member's items. Both are paired by numeric ID,
    so the cost does not depend on the length of their names.

    Args:
        member_index: the result of :func:`index_members`. If given, the edges hold its numbers instead of names.
    """
    pairs = memberships.toDF("member", "item")
    members = index_members(pairs) if member_index is None else member_index
    items = _index_shared_vertices(pairs, "item", "n_members")
    for side, other_side, vertex_index in (
        ("member", "item", members),
        ("item", "member", items),
    ):
        pairs = (
            lookup_join(pairs, vertex_index, side, [other_side])
            .drop(side)
            .withColumnRenamed("number", side)
        )
    pairs = materialize(pairs)

    other_items = pairs.selectExpr("member", "struct(n_members, item) AS other")
    item_pairs = (
        salted_join(
            pairs.filter("n_members >= n_items"), other_items, "member", ["item"]
        )
        .filter("other < struct(n_members, item) AND other.n_members > 1")
        .selectExpr("item", "other.item AS other_item", "member")
    )
    edges_via_items = _with_group_min(
        materialize(item_pairs), ["item", "other_item"], "member"
    )

    other_members = pairs.selectExpr("item", "struct(n_items, member) AS other")
    edges_via_members = (
        salted_join(
            pairs.filter("n_items > n_members"), other_members, "item", ["member"]
        )
        .filter("other < struct(n_items, member)")
        .groupBy("member", col("other.member").alias("partner"))
        .count()
        .filter("count > 1")
    )
    edges = (
        edges_via_items.select("member", "smallest")
        .union(edges_via_members.drop("count"))
        .toDF("member", "other")
    )
    edges = edges.filter("member != other").distinct()
    if member_index is not None:
        return edges
    edges = materialize(edges)
    for endpoint, other_endpoint in (("member", "other"), ("other", "member")):
        names = members.selectExpr(f"number AS {endpoint}", "member AS name")
        edges = (
            lookup_join(edges, names, endpoint, [other_endpoint])
            .drop(endpoint)
            .withColumnRenamed("name", endpoint)
        )
    return edges.select("member", "other")


def _double_shortest_paths(
    paths: DataFrame, stride: int, max_paths: int
) -> DataFrame | None:
    """Extend shortest paths of up to ``stride`` hops to twice that, or return None if they may exceed ``max_paths``."""
    endpoints = array(
        struct(
            col("source").alias("node"),
            lit(0).alias("arriving"),
            lit(1).alias("leaving"),
        ),
        struct(
            "node",
            (col("hops") == stride).cast("int").alias("arriving"),
            lit(0).alias("leaving"),
        ),
    )
    path_estimates = (
        paths.select(inline(endpoints))
        .groupBy("node")
        .agg(expr("(sum(arriving) + 1D) * sum(leaving) AS n"))
    )
    if (path_estimates.agg(F.sum("n")).first()[0] or 0) > max_paths:
        return None
    prefixes = paths.filter(col("hops") == stride).selectExpr(
        "source AS origin", "node AS source"
    )
    extended_paths = salted_join(prefixes, paths, "source", ["origin"]).selectExpr(
        "origin", "node", f"hops + {stride}"
    )
    return (
        paths.union(extended_paths)
        .groupBy("source", "node")
        .agg(F.min("hops").alias("hops"))
    )


def compute_hop_counts(
    edges: DataFrame, start: str, max_paths: int = MAX_PATHS
) -> DataFrame:
    """Return ``node`` and ``depth`` for every node reachable from ``start`` over the directed two-column ``edges``.

    Each breadth-first iteration joins the frontier to the stored edges and writes only newly visited nodes. A deep
    search switches to stored paths of 2, 4, 8 and more hops while their count stays within the limit, so a long
    chain takes only a few iterations.
    """
    spark = edges.sparkSession
    state = IterationState()
    paths = state.store(
        edges.toDF("source", "node").dropna().distinct().withColumn("hops", lit(1))
    )
    scratch_path = create_scratch_folder(spark)
    depth = 0
    stride = 1
    can_double = True
    new_nodes = single_row_df(spark, lit(start).alias("node"), lit(0).alias("depth"))
    for pass_no in count():
        new_nodes.write.parquet(f"{scratch_path}/pass_no={pass_no}")
        visited = read_table(spark, scratch_path, "node string, depth int, pass_no int")
        frontier = visited.filter(f"pass_no = {pass_no} AND depth = {depth}").select(
            col("node").alias("source")
        )
        if frontier.isEmpty():
            state.release()
            return visited.drop("pass_no")
        if pass_no == SINGLE_HOP_ITERATIONS:
            max_paths = max(max_paths, 2 * paths.count())
            paths = state.store(
                lookup_join(
                    paths, visited.select("node"), "node", ["source"], "left_anti"
                )
            )
        if pass_no >= SINGLE_HOP_ITERATIONS and can_double:
            doubled_paths = _double_shortest_paths(
                paths.select("source", "node", "hops"), stride, max_paths
            )
            if can_double := doubled_paths is not None:
                paths = state.store(doubled_paths)
                stride = 2 * stride
        frontier_paths = lookup_join(paths, frontier, "source", ["node"], "left_semi")
        new_nodes = (
            frontier_paths.groupBy("node")
            .agg((F.min("hops") + depth).alias("depth"))
            .join(visited, "node", "left_anti")
        )
        depth += stride
