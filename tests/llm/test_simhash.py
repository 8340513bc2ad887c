"""Tests for SimHash fingerprints, BK-trees and near-duplicate clustering against brute-force references."""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from canvass.llm import queries, simhash
from canvass.llm.bk_tree import BKTree
from tests.llm.support import (
    EDGE_CASE_DOCS,
    make_documents_df,
    make_df,
    random_text,
    read_columns,
    run_jobs_concurrently,
    with_extra_columns,
)
from tests.support.tables import assert_same_rows, collect_rows

ORIGINAL_TEXT = random_text(random.Random(5), 3000)
DOCS = [
    *EDGE_CASE_DOCS,
    (50, ORIGINAL_TEXT),
    (40, ORIGINAL_TEXT.replace("the", "THE").replace(" ", "\n ")),
    (60, ORIGINAL_TEXT + " end"),
]


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[n : n + 3]) for n in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def reference_cluster_labels(fingerprints: list[int], ids: list, radius: int) -> list:
    """Return the smallest ID in each fingerprint's connected component, linking pairs within the Hamming radius."""
    values = np.array([value % 2**64 for value in fingerprints], np.uint64)
    adjacency, labels = np.bitwise_count(values[:, None] ^ values) <= radius, np.arange(
        len(values)
    )
    while not np.array_equal(
        new_labels := np.where(adjacency, labels, len(values)).min(axis=1), labels
    ):
        labels = new_labels
    clusters = ([ids[n] for n in np.flatnonzero(labels == label)] for label in labels)
    return [
        min((member_id for member_id in cluster if member_id is not None), default=None)
        for cluster in clusters
    ]


def make_clustered_fingerprints(n_random: int, n_clustered: int) -> list[int]:
    """Generate random fingerprints plus a dense cluster within a few bits of one of them."""
    rng = random.Random(6)
    random_values = [rng.getrandbits(64) for _ in range(n_random)]
    cluster = [
        random_values[0] ^ sum(1 << bit for bit in rng.sample(range(44, 64), 4))
        for _ in range(n_clustered)
    ]
    return sorted(
        {
            value - 2**63
            for value in (
                *random_values,
                *cluster,
                random_values[1] ^ 1 << 63,
                random_values[2] ^ 7,
            )
        }
    )


CLUSTERED_FINGERPRINTS = make_clustered_fingerprints(200, 250)


@pytest.fixture(scope="module")
def outcomes(spark, sample):
    docs_df = with_extra_columns(
        make_documents_df(spark, DOCS), "fingerprint", "component_id", "row", "group"
    )
    fingerprints_df = make_df(
        spark, zip(CLUSTERED_FINGERPRINTS), fingerprint=pa.int64()
    )
    jobs = {
        "sample": lambda: collect_rows(queries.near_duplicates(spark, sample)),
        "odd": lambda: collect_rows(simhash.near_duplicate_components(docs_df)),
        "kept": lambda: collect_rows(simhash.drop_near_duplicates(docs_df)),
        "empty": lambda: collect_rows(
            simhash.drop_near_duplicates(make_documents_df(spark, []))
        ),
        2: lambda: collect_rows(
            simhash.cluster_fingerprints(
                fingerprints_df, 2, tree_nodes=16, max_broadcast_bytes=0
            )
        ),
        3: lambda: collect_rows(simhash.cluster_fingerprints(fingerprints_df, 3)),
    }
    return run_jobs_concurrently(jobs)


@pytest.mark.parametrize("radius", [0, 2, 5])
def test_bk_tree_radius_search_matches_brute_force(radius):
    nodes = np.array(CLUSTERED_FINGERPRINTS)
    tree = BKTree.build(nodes)
    distances = np.bitwise_count((nodes[:, None] ^ nodes).view(np.uint64))
    edges = [
        (parent, distances[child, parent])
        for child, parent in enumerate(tree.parents)
        if child
    ]
    assert len(set(edges)) == len(edges)
    matches = [
        [probe, node]
        for level in tree.within(nodes, radius)
        for probe, node in zip(*level)
    ]
    assert sorted(matches) == np.argwhere(distances <= radius).tolist()


def test_every_bit_pair_is_disjoint_from_some_refined_mask():
    for mask in (0, *simhash.refine_masks(0, 2)):
        refined_masks = simhash.refine_masks(mask, 2)
        for bit_a, bit_b in combinations(
            [1 << bit for bit in range(64) if not mask >> bit & 1], 2
        ):
            assert any(not candidate & (bit_a | bit_b) for candidate in refined_masks)


@pytest.mark.parametrize("radius", [2, 3])
def test_clusters_skewed_buckets_with_and_without_broadcast(outcomes, radius):
    assignments = zip(
        CLUSTERED_FINGERPRINTS,
        reference_cluster_labels(
            CLUSTERED_FINGERPRINTS, CLUSTERED_FINGERPRINTS, radius
        ),
    )
    assert_same_rows(
        outcomes[radius].result(),
        [(value, label) for value, label in assignments if value != label],
    )


def test_sample_clusters_match_reference(sample, outcomes):
    doc_ids, texts = zip(*read_columns(sample, "documents", "doc_id", "text"))
    fingerprints = list(map(plain_fingerprint, texts))
    expected = zip(
        doc_ids,
        (f"{value:016x}" for value in fingerprints),
        reference_cluster_labels(fingerprints, doc_ids, 2),
    )
    assert_same_rows(outcomes["sample"].result(), expected)


def test_edge_case_document_clusters_match_reference(outcomes):
    doc_ids = [doc_id for doc_id, _ in DOCS]
    fingerprints = [plain_fingerprint(text) for _, text in DOCS]
    actual = [
        (doc_id, value % 2**64, component)
        for doc_id, value, component in outcomes["odd"].result()
    ]
    assert_same_rows(
        actual,
        zip(doc_ids, fingerprints, reference_cluster_labels(fingerprints, doc_ids, 2)),
    )


def test_keeps_first_document_per_cluster_and_preserves_columns(outcomes):
    expected = [
        (*row, "fingerprint", "component_id", "row", "group")
        for row in DOCS
        if row[0] not in (1, 2, 50, 60)
    ]
    assert_same_rows(outcomes["kept"].result(), expected)
    assert outcomes["empty"].result() == []
