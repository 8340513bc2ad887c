"""Tests for the corpus pipeline, running each stage on the previous stage's output."""

import random
from pathlib import Path
from statistics import fmean

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext

import corpus_pipeline
from canvass.llm import queries
from canvass.llm.frames import stage
from canvass.sources import files
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    read_columns,
    run_jobs_concurrently,
    with_extra_columns,
)
from tests.llm.test_packing import expected_pieces, validate_sequence_lengths
from tests.llm.test_passages import reference_passage_dedup
from tests.llm.test_simhash import plain_fingerprint, reference_cluster_labels
from tests.support.tables import assert_same_rows, collect_rows

COPY, QUOTING, EXCERPT = 10_000, 10_001, 10_002


@pytest.fixture(scope="module")
def folder(sample, tmp_path_factory):
    """Write the sample corpus plus edge-case texts and a copy, a quotation and an excerpt of one high-quality document."""
    docs = pq.read_table(f"{sample}/documents.parquet")
    high_quality_ids = {
        doc_id
        for doc_id, label in read_columns(sample, "labels", "doc_id", "quality")
        if label
    }
    texts = [
        text
        for doc_id, text in sorted(read_columns(sample, "documents", "doc_id", "text"))
        if doc_id in high_quality_ids
    ]
    words = max(texts, key=len).split()
    filler_words = random.Random(13).sample(words, 200)
    extra_texts = [
        " ".join(part)
        for part in (words, filler_words + words[100:160], words[300:400])
    ] + EDGE_CASE_TEXTS
    rows = [
        {"doc_id": doc_id, "text": text}
        for doc_id, text in enumerate(extra_texts, COPY)
    ]
    path = tmp_path_factory.mktemp("corpus")
    pq.write_table(
        pa.concat_tables([docs, pa.Table.from_pylist(rows, docs.schema)]),
        path / "documents.parquet",
    )
    pq.write_table(pq.read_table(f"{sample}/labels.parquet"), path / "labels.parquet")
    return str(path)


@pytest.fixture(scope="module")
def outcomes(spark, folder, tmp_path_factory):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("failure made up for the test")

    def run_stages_with_task_failures():
        docs_df = queries.read(spark, folder, "documents")
        results = []
        for _, transform in corpus_pipeline.STAGES:
            docs_df = stage(
                transform(
                    spark,
                    docs_df.mapInArrow(fail_first_attempt, docs_df.schema),
                    folder,
                )
            )
            results.append((docs_df.dtypes, collect_rows(docs_df)))
        return results

    empty_dir = tmp_path_factory.mktemp("empty")
    for name in ("documents.parquet", "labels.parquet"):
        pq.write_table(pq.read_table(f"{folder}/{name}").slice(0, 0), empty_dir / name)
    jobs = {
        "stages": run_stages_with_task_failures,
        "whole": lambda: collect_rows(corpus_pipeline.run(spark, folder)),
        "empty": lambda: collect_rows(corpus_pipeline.run(spark, str(empty_dir))),
    }
    return run_jobs_concurrently(jobs)


@pytest.fixture
def kept(outcomes):
    return [rows for _, rows in outcomes["stages"].result()]


def test_intermediate_stages_preserve_document_schema(spark, folder, outcomes):
    expected = queries.read(spark, folder, "documents").dtypes
    assert [dtypes for dtypes, _ in outcomes["stages"].result()[:-1]] == [expected] * 3


def test_quality_filter_agrees_with_labels(folder, kept):
    doc_ids = {row[0] for row in kept[0]}
    labels = read_columns(folder, "labels", "doc_id", "quality")
    for label in (0, 1):
        assert (
            fmean(
                (doc_id in doc_ids) == label
                for doc_id, quality in labels
                if quality == label
            )
            >= 0.97
        )


def test_keeps_one_document_per_near_duplicate_cluster(kept):
    cluster_ids = reference_cluster_labels(
        [plain_fingerprint(row[1]) for row in kept[0]], [row[0] for row in kept[0]], 2
    )
    assert_same_rows(
        kept[1],
        [row for row, cluster_id in zip(kept[0], cluster_ids) if row[0] == cluster_id],
    )
    assert COPY in {row[0] for row in kept[0]} - {row[0] for row in kept[1]}


def test_removes_repeated_passages_and_drops_emptied_documents(kept):
    deduplicated = reference_passage_dedup([row[:2] for row in kept[1]], 50)
    remaining = [
        (doc_id, text)
        for doc_id, text, removed_spans in deduplicated
        if not removed_spans or text.strip()
    ]
    assert_same_rows([row[:2] for row in kept[2]], remaining)
    assert all(
        n_chars == (None if text is None else len(text))
        for _, text, *_, n_chars in kept[2]
    )
    assert {QUOTING, EXCERPT} <= {
        doc_id for doc_id, _, removed_spans in deduplicated if removed_spans
    }
    assert {QUOTING, EXCERPT} & dict(remaining).keys() == {QUOTING}


def test_packs_remaining_documents(kept, tokenizer_folder):
    pieces = expected_pieces(
        tokenizer_folder / queries.PACKING_TOKENIZER, [row[:2] for row in kept[2]], 1024
    )
    assert_same_rows([row[:5] for row in kept[3]], pieces)
    assert validate_sequence_lengths([(*row[6:], row[3]) for row in kept[3]], 1024)


def test_pipeline_is_retry_safe_and_handles_empty_input(outcomes, kept):
    assert_same_rows(outcomes["whole"].result(), kept[3])
    assert outcomes["empty"].result() == []


def test_stages_handle_duplicate_rows_null_ids_and_column_name_collisions(
    spark, folder, tokenizer_folder
):
    extra_columns = (
        "row",
        "version",
        "score",
        "fingerprint",
        "component_id",
        "passages",
        "kept",
        "piece",
        "length",
        "ids",
    )
    text, other_text = (" ".join(f"{letter}{n}" for n in range(60)) for letter in "ab")
    rows = [
        (COPY, text),
        (COPY, text),
        (COPY, "other"),
        (None, text),
        (QUOTING, f"{text} {other_text}"),
        (EXCERPT, None),
    ]
    docs_df = with_extra_columns(make_documents_df(spark, rows), *extra_columns)
    jobs = {
        name: lambda transform=transform: collect_rows(
            transform(spark, docs_df, folder)
        )
        for name, transform in corpus_pipeline.STAGES
    }
    filtered, doc_deduped, passage_deduped, packed = (
        future.result() for future in run_jobs_concurrently(jobs).values()
    )

    # None of these documents is labeled, so the quality classifier has no basis for dropping any.
    for actual, expected in (
        (filtered, rows),
        (doc_deduped, rows[1:]),
        (passage_deduped, [*rows[:4], (QUOTING, other_text), rows[5]]),
    ):
        assert_same_rows(actual, [(*row, *extra_columns) for row in expected])
    pieces = expected_pieces(tokenizer_folder / queries.PACKING_TOKENIZER, rows, 1024)
    assert_same_rows([row[:5] for row in packed], pieces)


def test_cleans_up_intermediate_document_files(spark, folder, tmp_path, monkeypatch):
    monkeypatch.setattr(files, "shared_folder", lambda session: str(tmp_path))
    result_df = corpus_pipeline.run(spark, folder)
    document_dirs = {
        path.parent.name
        for path in tmp_path.rglob("*.parquet")
        if "doc_id" in pq.read_schema(path).names
    }
    assert document_dirs == {Path(path).parent.name for path in result_df.inputFiles()}
