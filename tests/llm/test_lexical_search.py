"""Tests for ranked search against a brute-force reference that scores every document for every query."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from canvass.llm import definitions, norm_buckets, queries
from canvass.llm.lexical_search import Bm25, rank_documents
from canvass.llm.norm_buckets import TopKHits, SparseRows
from tests.llm.support import (
    EDGE_CASE_DOCS,
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_df,
    random_text,
    run_jobs_concurrently,
    query_duckdb,
    with_extra_columns,
)
from tests.support.tables import assert_same_rows, collect_rows

sparse_vectors = st.lists(
    st.dictionaries(st.integers(0, 12), st.integers(0, 9), max_size=8),
    min_size=1,
    max_size=30,
)


def to_sparse_rows(vectors: list[dict[int, int]]) -> SparseRows:
    terms, weights = (
        np.array([entry for vector in vectors for entry in vector.items()], np.int64)
        .reshape(-1, 2)
        .T
    )
    return SparseRows(np.array(list(map(len, vectors))), terms, weights)


def reference_term_counts(text: str | None) -> Counter:
    return Counter(
        re.findall(
            rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode().lower()
        )
    )


def reference_ranking(
    docs: list[tuple], query_rows: list[tuple], k: int, k1: int = 8, b: int = 90
) -> list[tuple]:
    corpus = [
        (doc_id, terms)
        for doc_id, text in docs
        if doc_id is not None and (terms := reference_term_counts(text))
    ]
    doc_freqs = Counter(term for _, terms in corpus for term in terms)
    idf = {
        term: math.floor(1000 * math.log((2 * len(corpus) + 2) / (2 * n + 1)))
        for term, n in doc_freqs.items()
    }
    query_terms = defaultdict(set)
    total_terms = sum(terms.total() for _, terms in corpus)
    for item_id, text in query_rows:
        query_terms[item_id] |= reference_term_counts(text).keys()

    def score(query: set, terms: Counter) -> int:
        length_factor = 100 - b + b * terms.total() * len(corpus) // total_terms
        matches = [(idf[term], terms[term]) for term in query & terms.keys()]
        return sum(
            weight * (10**9 * tf // (1000 * tf + k1 * length_factor))
            for weight, tf in matches
        )

    hits = []
    for item_id in query_terms.keys() - {None}:
        ranked = sorted(
            (-score(query_terms[item_id], terms), doc_id) for doc_id, terms in corpus
        )[:k]
        hits += [
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in enumerate(ranked, start=1)
            if neg_score
        ]
    return hits


@settings(deadline=None, max_examples=300)
@given(
    sparse_vectors,
    st.integers(1, 9),
    sparse_vectors,
    st.integers(1, 5),
    st.sampled_from([1, 10**6]),
)
def test_pruning_preserves_top_k_hits_and_ties(
    vectors, n_copies, query_vectors, k, scale
):
    vectors = [
        {term: weight * scale for term, weight in vector.items()} for vector in vectors
    ] * n_copies
    ids = np.arange(len(vectors))[::-1] - 3
    top_k = TopKHits(to_sparse_rows(query_vectors), k)
    half = len(vectors) // 2 + 1
    for shard in filter(vectors.__getitem__, (slice(half), slice(half, None))):
        top_k.search(ids[shard], to_sparse_rows(vectors[shard]))
    for query, hit_ids, scores in zip(query_vectors, top_k.ids, top_k.scores):
        products = (
            sum(weight * vector.get(term, 0) for term, weight in query.items())
            for vector in vectors
        )
        expected = sorted(
            (-product, vec_id) for product, vec_id in zip(products, ids) if product
        )[:k]
        assert [
            (-score, vec_id) for score, vec_id in zip(scores, hit_ids) if score
        ] == expected


def test_search_skips_low_norm_buckets_and_prunes_most_rows(monkeypatch):
    rng = random.Random(1)
    bucket_sizes = []
    bucket_cls = norm_buckets.Bucket
    monkeypatch.setattr(
        norm_buckets,
        "Bucket",
        lambda rows: bucket_sizes.append(len(rows.sizes)) or bucket_cls(rows),
    )
    high_norm = [
        {term: rng.randint(500, 1000) for term in rng.sample(range(200), 20)}
        for _ in range(3000)
    ]
    vectors = [*({term: 1 for term in vector} for vector in high_norm * 3), *high_norm]
    top_k = TopKHits(to_sparse_rows([{term: 10 * term + 1 for term in range(12)}]), 5)
    top_k.search(np.arange(len(vectors)), to_sparse_rows(vectors))
    assert (
        sum(bucket_sizes) < len(high_norm) + norm_buckets.MAX_BUCKET_ROWS
        and top_k.n_scored < len(high_norm) / 5
    )


def make_corpus() -> list[tuple]:
    rng = random.Random(2)
    texts = [random_text(rng, rng.choice([3, 30, 300])) for _ in range(200)]
    return [*EDGE_CASE_DOCS, *enumerate(texts + texts[:1] * 100, 100)]


def items() -> list[tuple]:
    rng = random.Random(3)
    texts = [
        *EDGE_CASE_TEXTS,
        make_corpus()[-1][1],
        "unheard of",
        "THE the, οδος",
        *(random_text(rng, 8) for _ in range(20)),
    ]
    return [*enumerate(texts), (4, EDGE_CASE_TEXTS[4]), (4, "another"), (None, "word")]


@pytest.fixture(scope="module")
def outcomes(spark, sample):
    def make_ranking_job(docs, query_items, *args, **kwargs):
        query_items = with_extra_columns(
            make_df(spark, query_items, item_id=pa.int64(), text=pa.string()),
            "doc_id",
            "term",
        )
        docs = with_extra_columns(
            make_documents_df(spark, docs),
            "item_id",
            "terms",
            "n_terms",
            "score",
            "rank",
        )
        return lambda: collect_rows(rank_documents(docs, query_items, *args, **kwargs))

    jobs = {
        "sample": lambda: collect_rows(queries.benchmark_matches(spark, sample)),
        "odd": make_ranking_job(make_corpus(), items(), 10),
        "in blocks": make_ranking_job(
            make_corpus(), items(), 3, Bm25(12, 100), block_bytes=20_000, shard_bytes=1
        ),
        "no documents": make_ranking_job([], items(), 10),
        "no terms": make_ranking_job([(1, "?!")], items(), 10),
        "no queries": make_ranking_job(make_corpus(), [], 10),
    }
    return run_jobs_concurrently(jobs)


def test_ranking_matches_reference_on_edge_cases(outcomes):
    assert_same_rows(
        outcomes["odd"].result(), reference_ranking(make_corpus(), items(), 10)
    )


def test_ranking_matches_reference_with_query_blocks_and_custom_parameters(outcomes):
    assert_same_rows(
        outcomes["in blocks"].result(),
        reference_ranking(make_corpus(), items(), 3, k1=12, b=100),
    )


@pytest.mark.parametrize("name", ["no documents", "no terms", "no queries"])
def test_empty_input_returns_no_hits(outcomes, name):
    assert outcomes[name].result() == []


def test_sample_ranking_matches_sql_and_python_reference(sample, outcomes):
    rows = outcomes["sample"].result()
    assert_same_rows(
        rows, query_duckdb(sample, "documents benchmark", definitions.BENCHMARK_MATCHES)
    )
    docs, query_rows = (
        query_duckdb(sample, table, f"SELECT #1, text FROM {table}")
        for table in ("documents", "benchmark")
    )
    assert_same_rows(rows, reference_ranking(docs, query_rows, 10))


def test_length_factor_is_exact_when_product_overflows_int64(spark):
    n_terms = 10**8 + 1
    n_docs = 10**11 + 7
    total_terms = 3 * 10**13 + 1
    factor = Bm25().length_factor(lit(n_terms), n_docs, total_terms)
    assert collect_rows(spark.range(1).select(factor)) == [
        (10 + 90 * n_terms * n_docs // total_terms,)
    ]
