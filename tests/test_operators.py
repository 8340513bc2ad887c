"""Test the generic operators against brute-force results on multi-partition data."""

import math
import random
from fractions import Fraction
from hashlib import md5
from itertools import combinations, groupby
from pathlib import Path
from statistics import median

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, spark_partition_id, when

from canvass.functions.text import trigrams
from canvass.operators import (
    cells,
    graphs,
    joins,
    numerics,
    ordering,
    reshape,
    similarity,
)
from canvass.operators.constraints import TableSpec, check_constraints
from tests.support.tables import (
    disable_coalescing_and_broadcast,
    assert_same_rows,
    final_plan,
    collect_rows,
    settings,
    table,
)

CELLS_SCHEMA = (
    "meta_id string, table_no bigint, row_no bigint, variable string, value string"
)


@pytest.fixture(autouse=True)
def spread_out(spark):
    with disable_coalescing_and_broadcast(spark):
        yield


@pytest.fixture
def chance():
    return random.Random(7)


def largest_task_share(df) -> float:
    sizes = [n for _, n in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def reference_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return {node: min(members) for node, members in components.items()}


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(row[j] + 1, prev_row[j + 1] + 1, prev_row[j] + (x != y)))
    return row[-1]


def misspell(rng, text: str, n_edits: int) -> str:
    for _ in range(n_edits):
        pos = rng.randint(0, len(text))
        text = (
            text[:pos]
            + rng.choice(["", "a", "ő", "😀"])
            + text[pos + rng.randint(0, 1) :]
        )
    return text


def test_labelling_one_large_table_is_distributed_across_tasks(spark):
    rows = [(f"list {n}", str(n)) for n in range(1, 100 * cells.ROWS_PER_BLOCK)]
    cells_df = spark.createDataFrame(
        table("page", 0, "01", ("Name", "Votes"), *rows) * 2, CELLS_SCHEMA
    )
    labelled_df = cells.lift_labels(cells.promote_headers(cells_df), {"name": "Name"})
    assert_same_rows(
        labelled_df.select("variable", "name", "value"),
        [("Votes", *row) for row in rows],
    )
    assert largest_task_share(labelled_df) < 0.25


def test_lift_labels_by_value_drops_cells_equal_to_a_label(spark):
    rows = table(
        "page",
        0,
        ("No", "Who", "For", "Votes"),
        ("3", "Ann", "Red", "3"),
        ("4", "Same", "Same", "9"),
    )
    blocks_df = cells.group_into_blocks(spark.createDataFrame(rows, CELLS_SCHEMA))
    labelled_df = cells.lift_labels_by_value(
        blocks_df, {"no": "No", "who": "Who", "org": "For"}
    )
    assert_same_rows(labelled_df.select("who", "org", "value"), [("Same", None, "9")])


def test_group_aggregates_use_skew_join_for_hot_key(spark):
    group_key = when(col("id") % 3 > 0, col("id") % 1000)
    df = spark.range(0, 30_000, 1, 8).select(
        "id", group_key.alias("group"), F.md5(col("id").cast("string"))
    )
    low_thresholds = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with settings(spark, low_thresholds):
        counts_df = joins.with_group_aggregates(df, ["group"], size=count("*"))
        assert "skew=true" in final_plan(counts_df)
        assert collect_rows(
            counts_df.filter("group IS NULL").groupBy("size").count()
        ) == [(10_000, 10_000)]


def test_group_aggregates_distribute_hot_null_key_without_aqe(spark):
    df = spark.range(600_000).selectExpr(
        "id", "if(id % 6 = 0, id, NULL) AS group", "string(NULL) AS part"
    )
    with settings(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        counts_df = joins.with_group_aggregates(
            df, ["group", "part"], spread_by=["id"], size=count("*")
        )
        partition_stats = collect_rows(
            counts_df.groupBy(spark_partition_id()).agg(count("*"), F.sum("size"))
        )
    _, row_counts, size_sums = zip(*partition_stats)
    assert counts_df.columns == ["id", "group", "part", "size"]
    assert sum(row_counts) == 600_000 and max(row_counts) < 200_000
    assert sum(size_sums) == 500_000**2 + 100_000


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_distributes_hot_key_and_matches_unsalted_join(spark, how):
    left_df = spark.range(3000).select(
        "id", when(col("id") < 2000, 0).otherwise(col("id") % 50).alias("key")
    )
    right_df = spark.range(60).select(
        (col("id") % 40).alias("key"), col("id").alias("other")
    )
    joined_df = joins.salted_join(
        left_df, right_df, "key", ["id"], rows_per_salt=20, how=how
    ).select("key", "id", "other")
    assert_same_rows(joined_df, collect_rows(left_df.join(right_df, "key", how)))
    assert largest_task_share(joined_df) < 0.25


@pytest.mark.parametrize("keep", [True, False])
@pytest.mark.parametrize("max_bytes, is_shuffled", [(1000, False), (0, True)])
def test_lookup_join_broadcasts_only_small_tables(
    spark, monkeypatch, keep, max_bytes, is_shuffled
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", max_bytes)
    df = spark.range(30_000).selectExpr(
        "string(if(id < 25000, 0, id % 3)) AS key", "id"
    )
    lookup_df = spark.createDataFrame(["0", "2", "2", "absent"], "string").toDF("key")
    filtered_df = joins.lookup_join(
        df, lookup_df, "key", ["id"], "left_semi" if keep else "left_anti"
    )
    assert ("SortMergeJoin" in final_plan(filtered_df)) == is_shuffled
    assert_same_rows(
        filtered_df, [row for row in collect_rows(df) if (row[0] != "1") == keep]
    )


@pytest.mark.parametrize("n_letters, is_shuffled", [(1, False), (2000, True)])
def test_lookup_join_estimates_struct_key_size_and_matches_null_fields(
    spark, monkeypatch, n_letters, is_shuffled
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 1000)
    key_expr = (
        f"struct(repeat('x', {n_letters}) AS name, nullif(id % 2, 0) AS part) AS key"
    )
    df = spark.range(6).selectExpr(key_expr, "id")
    lookup_df = spark.range(2).selectExpr(key_expr, "id AS number")
    joined_df = joins.lookup_join(df, lookup_df, "key", ["id"]).select("id", "number")
    assert ("SortMergeJoin" in final_plan(joined_df)) == is_shuffled
    assert_same_rows(joined_df, [(n, n % 2) for n in range(6)])


def test_row_numbers_are_contiguous_across_partitions(spark, chance):
    rows = [
        (chance.choice(["hot", "hot", "é", "z", "😀", "～"]), chance.randrange(300))
        for _ in range(1000)
    ]
    numbered_df = ordering.with_row_number(
        spark.createDataFrame(rows, "a string, b int"), ["a", "b"], start=5
    )
    assert_same_rows(
        numbered_df,
        [(*row, number) for number, row in enumerate(sorted(rows), start=5)],
    )


def test_collapse_runs_merges_runs_across_partitions(spark, chance):
    states = {
        "steady": "a" * 300,
        "busy": [chance.choice("aaab") for _ in range(400)],
        "once": "b",
    }
    rows = [
        (key, time, state)
        for key, history in states.items()
        for time, state in enumerate(history)
    ]
    expected = []
    for key, history in states.items():
        start = 0
        for run_no, (state, run) in enumerate(groupby(history), start=1):
            end = start + len(list(run))
            expected.append(
                (
                    key,
                    run_no,
                    state,
                    end - start,
                    start,
                    end if end < len(history) else None,
                )
            )
            start = end
    df = spark.createDataFrame(rows, "key string, time int, state string")
    assert_same_rows(ordering.collapse_runs(df, "key", ["time"], "state"), expected)


def test_median_is_exact(spark, chance):
    groups = {
        f"size {n}": [chance.random() for _ in range(n)] for n in (1, 2, 3, 10, 120_000)
    }
    groups |= {
        "ties": [1.0] * 50 + [2.0] * 50,
        "constant": [-3.0] * 9,
        None: [1.0, 4.0],
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    medians_df = ordering.exact_median(
        spark.createDataFrame(rows, "name string, x double"), ["name"], "x"
    )
    assert_same_rows(
        medians_df, [(name, median(values)) for name, values in groups.items()]
    )


def test_each_group_is_sampled_in_hash_order(spark):
    sizes = {"one": 1, "seven": 7, "eight": 8, "many": 20_000}
    hashes = {
        name: sorted(md5(f"{name}{n}".encode()).hexdigest() for n in range(sizes[name]))
        for name in sizes
    }
    df = spark.createDataFrame(
        [(name, h) for name in hashes for h in hashes[name]],
        "name string, ticket string",
    )
    expected = [
        (name, digest, rank, size)
        for name, size in sizes.items()
        for rank, digest in enumerate(hashes[name][: math.ceil(size / 7)], start=1)
    ]
    assert_same_rows(
        ordering.sample_groups_by_hash(df, ["name"], ["ticket"], one_in=7), expected
    )


@pytest.mark.parametrize("edges_per_block", [150, graphs.EDGES_PER_BLOCK])
def test_connected_components_of_path_star_and_isolated_nodes(
    spark, chance, edges_per_block
):
    nodes = [f"n{n}" for n in range(900)]
    chance.shuffle(nodes)
    edges = [
        *zip(nodes[:300], nodes[1:300]),
        *((nodes[300], node) for node in nodes[300:600]),
    ]
    edges += [tuple(chance.sample(nodes[600:], 2)) for _ in range(120)]
    chance.shuffle(edges)
    edges_df = spark.createDataFrame(edges * 2, "a string, b string")
    actual_df = graphs.with_connected_component(
        spark.createDataFrame(nodes, "string"), "value", edges_df, edges_per_block
    )
    assert_same_rows(actual_df, reference_components(nodes, edges).items())


def test_members_with_two_shared_items_are_connected(spark, chance):
    items = {
        f"m{n}": {0, *chance.sample(range(1, 400), chance.randint(0, 3))}
        for n in range(150)
    }
    items |= {
        "large": set(range(1, 400, 2)),
        "larger": set(range(396, 700)),
        "apart": set(range(699, 900)),
    }
    memberships_df = spark.createDataFrame(
        [(member, item) for member in items for item in items[member]]
    )
    expected = {(a, b) for a in items for b in items if len(items[a] & items[b]) > 1}
    edges = collect_rows(graphs.link_members_sharing_two_items(memberships_df))
    assert set(edges) <= expected and reference_components(
        items, edges
    ) == reference_components(items, expected)


@pytest.mark.parametrize(
    "n_nodes, max_paths, most_passes", [(1000, graphs.MAX_PATHS, 20), (14, 0, 16)]
)
def test_hop_counts_use_shortest_paths_and_persist_only_depths(
    spark, chance, n_nodes, max_paths, most_passes
):
    edges = [(str(n), str(n + step)) for n in range(n_nodes) for step in (1, -1)] + [
        ("island", "0"),
        ("9", "0"),
    ]
    edges += [(str(n), str(n + chance.randrange(4))) for n in range(0, n_nodes, 7)]
    depths, frontier, depth = {}, {"0"}, 0
    while frontier := frontier - depths.keys():
        depths |= dict.fromkeys(frontier, depth)
        frontier, depth = {b for a, b in edges if a in frontier}, depth + 1

    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_paths = set(checkpoint_dir.iterdir())
    actual_df = graphs.compute_hop_counts(
        spark.createDataFrame(edges, "a string, b string"), "0", max_paths
    )
    assert_same_rows(actual_df, depths.items())
    (depths_dir,) = set(checkpoint_dir.iterdir()) - existing_paths
    assert len(list(depths_dir.glob("pass_no=*"))) <= most_passes


@pytest.mark.parametrize("threshold", [Fraction(7, 10), Fraction(1, 2)])
def test_jaccard_pairs_are_complete_for_all_lengths(spark, chance, threshold):
    lengths = [0, 2, 3, 4, 5, 9, 14, 20, 33, 35, 37, 128, 133, 400]
    originals = [
        "".join(chance.choices("abcdefghijklmnő ", k=length)) for length in lengths
    ]
    texts = {
        misspell(chance, text, edits % 4) for text in originals for edits in range(10)
    }
    texts |= {text.upper() for text in originals} | {
        text[: len(text) * 3 // 4] for text in originals
    }
    tokens = {
        text: {text.lower()[n : n + 3] for n in range(len(text) - 2)} for text in texts
    }
    scores = {
        (a, b): Fraction(len(tokens[a] & tokens[b]), len(tokens[a] | tokens[b]) or 1)
        for a, b in combinations(sorted(texts), 2)
    }
    actual_df = similarity.find_jaccard_pairs(
        spark.createDataFrame(sorted(texts), "string"), trigrams, threshold, 3
    )
    assert_same_rows(
        actual_df,
        [(*pair, float(score)) for pair, score in scores.items() if score >= threshold],
    )


@pytest.mark.parametrize("crowd_size", [10**6, 4])
def test_link_within_two_edits_preserves_connected_components(
    spark, chance, crowd_size
):
    originals = [
        "".join(chance.choices("abcdő", k=chance.randint(0, 24))) for _ in range(70)
    ]
    texts = {
        misspell(chance, text, edits) for text in originals for edits in (0, 2, 2, 3)
    }
    texts = sorted(
        texts
        | {
            f"list number {chance.randrange(10**4)}{suffix}"
            for suffix in ("", " of ours") * 25
        }
    )
    expected = {
        (a, b)
        for a, b in combinations(texts, 2)
        if abs(len(a) - len(b)) <= 2 and edit_distance(a, b) <= 2
    }

    edges = collect_rows(
        similarity.link_within_two_edits(
            spark.createDataFrame(texts, "string"), crowd_size
        )
    )
    pairs = {tuple(sorted(edge)) for edge in edges}
    assert pairs <= expected and reference_components(
        texts, pairs
    ) == reference_components(texts, expected)
    assert pairs == expected or crowd_size < len(texts)


def test_numbered_names_are_linked_without_pairwise_comparison(spark):
    names = [
        f"Independent Association of the Residents of Ward No. {n:03}"
        for n in range(1000)
    ]
    edges = collect_rows(
        similarity.link_within_two_edits(spark.createDataFrame(names, "string"))
    )
    assert len(set(reference_components(names, edges).values())) == 1 and len(
        edges
    ) < 20 * len(names)


def test_typo_signatures_match_for_one_typo_at_any_length(spark, chance):
    long_text = "".join(chance.choices("abcdő😀", k=20_000))
    expected = [
        ("party", "party"),
        ("party", "paty"),
        ("party", "patry"),
        ("party", "pärty"),
        ("", ""),
    ]
    expected += [
        (long_text, long_text[:777] + long_text[778:]),
        (long_text, long_text[1:] + long_text[0]),
    ]
    pairs = [*expected, ("party", "pay"), ("abc", "abd"), (long_text, long_text[2:])]
    texts_df = spark.createDataFrame(
        enumerate(text for pair in pairs for text in pair), "n int, text string"
    )
    counts_df = (
        similarity.typo_signatures(texts_df, "n", "text", 4)
        .groupBy(expr("n DIV 2"), "signature")
        .count()
    )
    assert {
        pairs[n] for n, _, n_texts in collect_rows(counts_df) if n_texts == 2
    } == set(expected)


def test_find_contained_texts_returns_proper_substrings(spark, chance):
    text = "".join(chance.choices("abcdő😀\n", k=20_000))
    substrings = [
        "GREEN",
        "N P",
        "ÉR",
        text[5:68],
        text[5:69],
        text[-65:],
        text[:-1],
        "x" * 63,
    ]
    patterns_df = spark.createDataFrame(
        [*substrings, "RED", "BLUE.", text, text[:99] + "?", "x" * 64], "string"
    )
    texts_df = spark.createDataFrame(
        ["RED", "GREEN PARTY", "BLUE", "FEHÉR", text, "x" * 64], "string"
    )
    assert_same_rows(
        similarity.find_contained_texts(patterns_df, texts_df), zip(substrings)
    )


def test_least_squares_solver_raises_on_non_convergence():
    with pytest.raises(ArithmeticError, match="did not converge"):
        numerics.solve_row_stochastic_least_squares(
            np.array([[2.0, 1.9], [1.9, 2.0]]), np.eye(2) / 50, 1e-12, steps=2
        )


def test_pivot_and_unpivot_round_trip(spark):
    long_df = spark.createDataFrame(
        [(1, "a.b", 1), (1, "a.b", 2), (1, "x", 9), (2, "c", 5)],
        "k int, name string, n int",
    )
    wide_df = reshape.pivot_mean(
        long_df, ["k"], "name", "n", {"a.b": "a.b", "`c`": "c", "absent": "absent"}
    )
    assert_same_rows(wide_df, [(1, 1.5, None, None), (2, None, 5.0, None)])
    assert_same_rows(
        reshape.unpivot_non_null(wide_df, ["k"], "name", "n"),
        [(1, "a.b", 1.5), (2, "`c`", 5.0)],
    )


def test_split_by_column_presence_keeps_non_null_columns_of_each_split(spark):
    wide_df = spark.createDataFrame(
        [(None, None, 3), (1, 2, None)], "k int, `a.1` int, b int"
    )
    splits = reshape.split_by_column_presence(wide_df, "k")
    assert [
        (is_present, df.columns, collect_rows(df)) for is_present, df in splits.items()
    ] == [
        (True, ["k", "a.1"], [(1, 2)]),
        (False, ["b"], [(3,)]),
    ]
    assert list(reshape.split_by_column_presence(wide_df.dropna(subset="k"), "k")) == [
        True
    ]


def test_check_constraints_counts_each_violation_type(spark):
    specs = {
        "owner": TableSpec(
            {"id": "string", "note": "string"}, key="id", optional=("note",)
        ),
        "pet": TableSpec({"owner_id": "string"}, foreign_keys={"owner_id": "owner"}),
    }
    owners = [(key, None) for key in ("a", "a", "a", "", None, None)]
    tables = {
        "owner": spark.createDataFrame(owners, "id string, note string"),
        "pet": spark.createDataFrame(["a", "", "A", "A", None], "string").toDF(
            "owner_id"
        ),
    }
    expected = [
        ("owner", "id", "duplicate_key", 1),
        ("owner", "id", "null_value", 2),
        ("pet", "owner_id", "null_value", 1),
        ("pet", "owner_id", "orphan", 2),
    ]
    assert_same_rows(check_constraints(tables, specs), expected)
