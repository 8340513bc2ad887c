"""Tests for exact and approximate vector search against a brute-force reference."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from canvass.llm import definitions, maxscore, queries, sharded_search
from canvass.llm.one_bit_codes import OneBitIndex, Quantizer
from tests.llm.support import make_df, read_columns, query_duckdb, with_extra_columns
from tests.support.tables import assert_same_rows, final_plan, collect_rows

TERMS_TYPE = pa.list_(pa.struct({"term": pa.int64(), "weight": pa.int64()}))
INVALID_EMBEDDINGS = [
    (900, None),
    (901, [1.0, None]),
    (902, [math.nan, 1.0]),
    (903, [math.inf, 1.0]),
    (None, [1.0, 1.0]),
]

sparse_vectors = st.lists(
    st.tuples(st.integers(0, 12), st.integers(-9, 9)), max_size=10
)


def product(left: list[tuple], right: list[tuple]) -> int:
    return sum(
        a * b
        for left_term, a in left
        for right_term, b in right
        if left_term == right_term
    )


def reference_top_k(corpus: dict, query_vectors: dict, score_fn, k: int) -> list[tuple]:
    hits = []
    for query_id, query in query_vectors.items():
        ranked = sorted(
            (-score_fn(query, vector), vec_id)
            for vec_id, vector in corpus.items()
            if vec_id != query_id
        )
        hits += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], start=1)
        ]
    return hits


def cosine(left: list[float], right: list[float]) -> float:
    left, right = (np.array(vector) / math.hypot(*vector) for vector in (left, right))
    return math.fsum(left[: len(right)] * right[: len(left)])


def make_embeddings_df(spark, rows):
    return make_df(spark, rows, vec_id=pa.int64(), embedding=pa.list_(pa.float64()))


@settings(deadline=None, max_examples=300)
@given(
    st.lists(sparse_vectors, min_size=1, max_size=25),
    st.integers(1, 9),
    sparse_vectors,
    st.integers(1, 6),
)
def test_pruning_keeps_top_k_including_ties(vectors, n_copies, query, k):
    vectors = vectors * n_copies
    k, scores = min(k, len(vectors)), [product(vector, query) for vector in vectors]
    terms, weights = np.array(query, np.int64).reshape(-1, 2).T
    hits = dict(
        zip(
            *maxscore.InvertedIndex(pa.array(vectors, TERMS_TYPE)).search(
                terms, weights, k
            )
        )
    )
    assert all(scores[row] == score for row, score in hits.items())
    assert {
        row for row, score in enumerate(scores) if score >= sorted(scores)[-k]
    } <= hits.keys()


def test_non_essential_posting_lists_are_probed_not_traversed(monkeypatch):
    common_terms = [(term, 1) for term in range(10, 30)]
    index = maxscore.InvertedIndex(
        pa.array(
            [[(n, 50), *common_terms] if n < 4 else common_terms for n in range(2000)],
            TERMS_TYPE,
        )
    )
    traversed, original_traverse = [], index._traverse
    monkeypatch.setattr(
        index,
        "_traverse",
        lambda list_idx: traversed.append(list_idx) or original_traverse(list_idx),
    )
    rows, scores = index.search(np.arange(30), np.ones(30, np.int64), 3)
    assert (sorted(traversed), list(rows), list(scores)) == (
        [0, 1, 2, 3],
        [0, 1, 2, 3],
        [70] * 4,
    )


def test_int64_overflow_raises_only_for_returned_scores(spark):
    corpus = {
        0: [(0, 2**40), (1, 2**40)],
        1: [(0, 2**62), (1, 1 - 2**62)],
        2: [(0, -(2**62))],
    }
    corpus |= {n: [(0, n), (1, -n % 7)] for n in range(3, 60)}
    vectors_df = make_df(spark, corpus.items(), vec_id=pa.int64(), terms=TERMS_TYPE)
    for k in (2, 58):
        hits_df = maxscore.top_inner_products(
            vectors_df, vectors_df.filter("vec_id = 0"), k
        )
        assert_same_rows(hits_df, reference_top_k(corpus, {0: corpus[0]}, product, k))
    with pytest.raises(Exception, match="exceeds 64 bits"):
        maxscore.top_inner_products(
            vectors_df, vectors_df.filter("vec_id = 0"), 1, skip_own_id=False
        ).collect()


def test_results_are_exact_across_shards_and_query_blocks(spark):
    rng = random.Random(1)
    corpus = {
        n: [(rng.randrange(15), rng.randint(-3, 3)) for _ in range(n % 7)]
        for n in range(150)
    }
    corpus |= dict.fromkeys(range(150, 220), [(1, 3), (2, 3)])
    edge_case_rows = [
        (0, corpus[0]),
        (300, None),
        (None, [(1, 99)]),
        (301, [(1, None), (None, 5), None, (2, 9)]),
    ]
    vectors_df = make_df(
        spark, [*corpus.items(), *edge_case_rows], vec_id=pa.int64(), terms=TERMS_TYPE
    )
    vectors_df = with_extra_columns(
        vectors_df, "id", "vector", "shard", "block", "score", "rank"
    )
    corpus[301] = [(2, 9)]

    hits_df = maxscore.top_inner_products(
        vectors_df,
        vectors_df.filter("vec_id % 10 = 0"),
        4,
        shard_rows=40,
        queries_per_block=8,
    )
    assert_same_rows(
        hits_df,
        reference_top_k(corpus, {n: corpus[n] for n in range(0, 220, 10)}, product, 4),
    )


def test_only_finite_vectors_are_quantized(spark):
    vectors_df = make_embeddings_df(
        spark, [(0, [0.999, -0.001]), (1, []), *INVALID_EMBEDDINGS[:4]]
    )
    weights_df = vectors_df.select(
        "vec_id", maxscore.quantized_terms(col("embedding"), 256)["weight"].alias("w")
    ).dropna()
    assert_same_rows(weights_df, [(0, [255, -1]), (1, [])])


def test_top_inner_products_match_sql_reference(spark, sample):
    expected = query_duckdb(sample, "embeddings", definitions.TOP_INNER_PRODUCTS)
    assert_same_rows(queries.top_inner_products(spark, sample), expected)


def test_estimates_are_unbiased_and_within_error_bounds():
    vectors = np.random.default_rng(0).standard_normal((2000, 48)) + 0.4
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    quantizer = Quantizer(unit_vectors.mean(axis=0), 256, seed=1)
    shard = pa.Table.from_batches(
        quantizer.encode(
            [pa.record_batch({"id": range(2000), "vector": list(vectors)})]
        )
    )
    estimates, deviations = np.array(
        list(quantizer.estimate(shard, vectors[:20]))
    ).transpose(1, 0, 2)
    errors = estimates - unit_vectors[:20] @ unit_vectors.T
    assert abs(errors.mean()) < 0.005 and deviations.max() < 0.06
    assert (np.abs(errors) <= 2.5 * deviations).mean() > 0.98


def test_recall_on_sample(spark, samples):
    folder = str(samples / "sf0.1")
    corpus = dict(read_columns(folder, "embeddings", "vec_id", "embedding"))
    expected = reference_top_k(
        corpus, {n: vector for n, vector in corpus.items() if n % 50 == 0}, cosine, 5
    )
    actual = collect_rows(queries.nearest_neighbours(spark, folder))
    assert sorted(row[:2] for row in actual) == sorted(row[:2] for row in expected)
    assert len(
        {row[::2] for row in actual} & {row[::2] for row in expected}
    ) >= 0.98 * len(expected)
    assert all(
        score == pytest.approx(cosine(corpus[a], corpus[b]), abs=1e-14)
        for a, _, b, score in actual
    )


def test_search_shuffles_hits_but_not_index(spark, sample, monkeypatch):
    vectors_df = queries.read(spark, sample, "embeddings")
    plans = []
    original_stage = sharded_search.stage
    monkeypatch.setattr(
        sharded_search,
        "stage",
        lambda df: plans.append(final_plan(df)) or original_stage(df),
    )
    OneBitIndex.build(vectors_df).nearest(
        vectors_df.filter("vec_id < 8"), 5, queries_per_block=4
    )
    assert len(plans) == 2
    for plan in plans:
        hits_plan, index_plan = plan.split("MapInArrow")
        assert (
            hits_plan.count("Exchange") == 1
            and "vector" not in hits_plan
            and "Exchange" not in index_plan
        )


def test_nearest_neighbours_with_ties_and_edge_case_vectors(spark):
    rng = random.Random(2)
    corpus = {n: [rng.gauss(0, 1) for _ in range(6)] for n in range(60)}
    corpus |= dict.fromkeys(range(60, 100), corpus[10]) | {
        100: [1e200, 2e200],
        101: [3e-200, 1e-200, 1e-201],
    }
    vectors_df = make_embeddings_df(
        spark,
        [
            *corpus.items(),
            (20, corpus[20]),
            (910, [0.0, 0.0]),
            (920, []),
            *INVALID_EMBEDDINGS,
        ],
    )
    vectors_df = with_extra_columns(vectors_df, "id", "vector", "code", "score")
    hits_df = OneBitIndex.build(vectors_df).nearest(
        vectors_df.filter("vec_id % 10 = 0"), 5, shard_rows=30, queries_per_block=4
    )
    assert_same_rows(
        hits_df,
        reference_top_k(corpus, {n: corpus[n] for n in range(0, 101, 10)}, cosine, 5),
    )


@pytest.mark.parametrize("n_rows", [0, 2])
def test_handles_fewer_than_k_rows(spark, n_rows):
    vectors_df = make_embeddings_df(spark, [(n, [1.0, 0.0]) for n in range(n_rows)])
    terms_df = vectors_df.withColumn(
        "terms", maxscore.quantized_terms(col("embedding"), 2)
    )
    expected = [(0, 1, 1), (1, 1, 0)][:n_rows]
    assert_same_rows(
        OneBitIndex.build(vectors_df).nearest(vectors_df, 5),
        [(*hit, 1.0) for hit in expected],
    )
    assert_same_rows(
        maxscore.top_inner_products(terms_df, terms_df, 5),
        [(*hit, 4) for hit in expected],
    )
