"""Tests for passage deduplication against a brute-force sliding-window reference."""

import random
import re
from collections import Counter
from itertools import groupby

import pytest

from canvass.llm import passages, queries
from tests.llm.support import (
    EDGE_CASE_DOCS,
    make_documents_df,
    random_text,
    read_columns,
    run_jobs_concurrently,
    with_extra_columns,
)
from tests.support.tables import assert_same_rows, collect_rows

EXTRA_COLUMNS = ("spans", "row", "version", "cut")


def reference_passage_dedup(
    docs: list[tuple], min_words: int, within_documents: bool = False
) -> list[tuple]:
    """Return the ID, deduplicated text and removed word spans of each document."""
    matches_by_doc = [
        list(re.finditer(r"(\S+)\s*", text or "", re.ASCII)) for _, text in docs
    ]
    windows_by_doc, first_occurrence = [], {}
    for (doc_id, _), matches in zip(docs, matches_by_doc):
        words = [match[1] for match in matches] if doc_id is not None else []
        starts = range(len(words) - min_words + 1)
        windows_by_doc.append(
            [
                (hash(tuple(words[n : n + min_words])), (doc_id, n * within_documents))
                for n in starts
            ]
        )
        for window_hash, position in windows_by_doc[-1]:
            first_occurrence[window_hash] = min(
                position, first_occurrence.get(window_hash, position)
            )

    results = []
    for (doc_id, text), matches, windows in zip(docs, matches_by_doc, windows_by_doc):
        is_duplicate = [False] * len(matches)
        for start, (window_hash, position) in enumerate(windows):
            if position > first_occurrence[window_hash]:
                is_duplicate[start : start + min_words] = [True] * min_words
        runs = [
            list(run)
            for duplicate, run in groupby(range(len(matches)), is_duplicate.__getitem__)
            if duplicate
        ]
        for run in reversed(runs):
            text = text[: matches[run[0]].start()] + text[matches[run[-1]].end() :]
        results.append(
            (doc_id, text, [{"start": run[0], "end": run[-1] + 1} for run in runs])
        )
    return results


def make_docs_with_duplicate_passages() -> list[tuple]:
    rng = random.Random(7)
    exact = random_text(rng, 50)
    short = random_text(rng, 49)
    long = random_text(rng, 400)
    shared = [exact, short, long] * 2
    texts = [
        f"{random_text(rng, 30)} x{n} {passage} y{n} {random_text(rng, 9)}"
        for n, passage in enumerate(shared)
    ]
    texts += [
        long.replace(" ", "\n\t"),
        f"  {exact}\n",
        long.upper(),
        EDGE_CASE_DOCS[9][1],
        "ha " * 200,
        "ha " * 60,
    ]
    return [
        *EDGE_CASE_DOCS,
        *enumerate(texts, 100),
        (103, texts[3]),
        (103, f"other text {exact}"),
        (None, long),
    ]


def make_small_vocabulary_docs() -> list[tuple]:
    """Build documents from a tiny vocabulary so that windows and their anchors collide in every possible way."""
    rng = random.Random(8)
    texts = [
        " ".join(rng.choices(["a", "a\x01", "b"], [6, 1, 5], k=rng.randrange(80)))
        for _ in range(70)
    ]
    return list(enumerate(texts + texts[:5], -20))


def make_docs_with_shared_passage() -> list[tuple]:
    """Build documents that all contain one passage. The first contains it twice and shares its ID with the second."""
    rng = random.Random(10)
    passage = random_text(rng, 200)
    texts = [
        f"{random_text(rng, 20)} {passage} {random_text(rng, 20)}" for _ in range(300)
    ]
    return [(0, f"{passage} and {passage}"), *enumerate(texts)]


def make_near_duplicate_docs() -> list[tuple]:
    """Build copies of one text with two word substitutions each, drawn from a pool small enough that some repeat."""
    rng = random.Random(11)
    words, texts = random_text(rng, 130).split(), []
    for _ in range(4000):
        substitutions = {
            index: f"x{rng.randrange(150)}"
            for index in rng.sample(range(len(words)), 2)
        }
        texts.append(
            " ".join(substitutions.get(index, word) for index, word in enumerate(words))
        )
    return list(enumerate(texts))


OPTIONS = {
    "sorted": {"min_words": 9, "max_group": 10**6},
    "crowded": {"min_words": 9, "max_group": 20},
    "in tiny slices": {"min_words": 14, "max_group": 4},
    "within": {"min_words": 12, "max_group": 20, "within_documents": True},
    "single words": {"min_words": 1},
}


@pytest.fixture(scope="module")
def outcomes(spark, sample):
    def make_dedup_job(rows, *extra_columns, **options):
        docs_df = with_extra_columns(make_documents_df(spark, rows), *extra_columns)
        return lambda: collect_rows(
            passages.remove_repeated_passages(docs_df, **options)
        )

    jobs = {
        "sample": lambda: collect_rows(queries.repeated_passages(spark, sample)),
        "planted": make_dedup_job(
            make_docs_with_duplicate_passages(), "removed_passages", *EXTRA_COLUMNS
        ),
        "empty": make_dedup_job([]),
        "quoted": make_dedup_job(make_docs_with_shared_passage(), max_group=100),
        "near copies": make_dedup_job(make_near_duplicate_docs()),
        "periodic": make_dedup_job(
            [(1, "ha " * 10**6), (2, "so " + "ha " * 10**6 + "there")]
        ),
        **{
            name: make_dedup_job(make_small_vocabulary_docs(), **options)
            for name, options in OPTIONS.items()
        },
    }
    return run_jobs_concurrently(jobs)


def test_anchors_are_sparse_and_cover_every_window_once():
    (anchors,) = passages._extract_anchors(
        [random_text(random.Random(9), 20_000).encode()], 50
    ).to_pylist()
    starts = [
        range(a["place"] - a["n_before"], a["place"] + a["n_from"] - 49)
        for a in anchors
    ]
    assert [start for run in starts for start in run] == list(range(20_000 - 49))
    assert len(anchors) < 20_000 / 15


@pytest.mark.parametrize("name", OPTIONS)
def test_removes_exactly_the_duplicate_windows(outcomes, name):
    options = OPTIONS[name]
    expected = reference_passage_dedup(
        make_small_vocabulary_docs(),
        options["min_words"],
        options.get("within_documents", False),
    )
    assert any(removed_spans for *_, removed_spans in expected)
    assert_same_rows(outcomes[name].result(), expected)


def test_removes_injected_duplicates_among_edge_case_documents(outcomes):
    rows = outcomes["planted"].result()
    assert_same_rows(
        rows,
        [
            (*row, *EXTRA_COLUMNS)
            for row in reference_passage_dedup(make_docs_with_duplicate_passages(), 50)
        ],
    )
    assert {doc_id for doc_id, _, removed_spans, *_ in rows if removed_spans} == {
        103,
        105,
        106,
        107,
        109,
        111,
    }
    assert outcomes["empty"].result() == []


def test_shared_passage_is_kept_in_all_rows_with_lowest_doc_id(outcomes):
    rows = outcomes["quoted"].result()
    assert_same_rows(rows, reference_passage_dedup(make_docs_with_shared_passage(), 50))
    assert [doc_id for doc_id, _, removed_spans in rows if not removed_spans] == [0, 0]


def test_deduplicates_near_duplicates_exceeding_max_group_size(outcomes):
    anchors = (
        passages._extract_anchors(
            [text.encode() for _, text in make_near_duplicate_docs()], 50
        )
        .flatten()
        .to_pylist()
    )
    context_counts = Counter(
        gram for gram, _ in {(anchor["gram"], anchor["digest"]) for anchor in anchors}
    )
    assert max(context_counts.values()) > passages.MAX_GROUP_SIZE
    assert_same_rows(
        outcomes["near copies"].result(),
        reference_passage_dedup(make_near_duplicate_docs(), 50),
    )


def test_periodic_text_produces_single_anchor(outcomes):
    assert len(passages._extract_anchors([b"ha " * 10**6], 50).flatten()) == 1
    deduplicated_row = (2, "so there", [{"start": 1, "end": 10**6 + 1}])
    assert sorted(outcomes["periodic"].result()) == [
        (1, "ha " * 10**6, []),
        deduplicated_row,
    ]


def test_sample_passages_match_reference(sample, outcomes):
    expected = reference_passage_dedup(
        read_columns(sample, "documents", "doc_id", "text"), 50
    )
    expected_with_counts = [
        (*row, sum(span["end"] - span["start"] for span in row[2])) for row in expected
    ]
    assert_same_rows(outcomes["sample"].result(), expected_with_counts)
