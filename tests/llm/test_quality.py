"""Tests for the quality classifier: solver convergence, held-out accuracy and edge cases."""

import math
import random
import re
import zlib
from collections import Counter
from functools import reduce
from statistics import fmean

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import xxhash

from canvass.llm import quality, queries
from canvass.llm.arrays import HASH_MULTIPLIER
from canvass.llm.quality import QualityModel
from tests.llm.support import (
    EDGE_CASE_DOCS,
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_df,
    random_text,
    read_columns,
    with_extra_columns,
)
from tests.support.tables import assert_same_rows, collect_rows


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def labels(spark, rows):
    return make_df(spark, rows, doc_id=pa.int64(), quality=pa.int32())


@pytest.fixture(scope="module")
def scores(spark, sample):
    return collect_rows(queries.quality_scores(spark, sample))


def test_linear_svm_minimizes_regularized_hinge_loss(monkeypatch):
    monkeypatch.setattr(quality, "TOLERANCE", 1e-6)
    rng = np.random.default_rng(0)
    ratios = rng.normal(size=8)
    indicators = rng.random((60, 8)) < 0.4
    signs = rng.choice([-1.0, 1.0], 60)
    scaled = indicators * ratios
    inputs = np.column_stack(
        [
            scaled / np.linalg.norm(scaled, axis=1, keepdims=True).clip(min=1e-12),
            np.ones(60),
        ]
    )

    def objective(weights):
        return (
            weights @ weights / 2
            + 2.0 * np.maximum(1 - signs * (inputs @ weights), 0).sum()
        )

    weights, bias = quality.fit_linear_svm(
        [np.flatnonzero(row) for row in indicators], signs, ratios, cost=2.0
    )
    fitted = np.append(weights, bias)
    assert all(
        objective(fitted) <= objective(fitted + step) + 1e-5
        for step in rng.normal(0, 0.01, (500, 9))
    )


def test_predicts_held_out_labels(sample, scores):
    true_labels = dict(read_columns(sample, "labels", "doc_id", "quality"))
    assert sorted(row[:1] for row in scores) == sorted(
        read_columns(sample, "documents", "doc_id")
    )
    for doc_id, held_out, score, predicted in scores:
        assert 0 <= score <= 1 and (held_out, predicted) == (
            is_held_out(doc_id),
            score >= 0.3,
        )
    for label in (0, 1):
        assert (
            fmean(
                row[3] == label
                for row in scores
                if row[1] and true_labels.get(row[0]) == label
            )
            >= 0.9
        )


def test_held_out_labels_and_other_columns_do_not_leak_into_scores(
    spark, sample, scores, tmp_path
):
    doc_ids, true_labels = zip(*read_columns(sample, "labels", "doc_id", "quality"))
    flipped = [
        1 - label if is_held_out(doc_id) else label
        for doc_id, label in zip(doc_ids, true_labels)
    ]
    pq.write_table(
        pa.table({"doc_id": doc_ids, "quality": flipped}), tmp_path / "labels.parquet"
    )
    texts = pq.read_table(
        f"{sample}/documents.parquet", columns=["doc_id", "text"]
    ).sort_by("text")
    pq.write_table(texts, tmp_path / "documents.parquet")
    assert_same_rows(queries.quality_scores(spark, str(tmp_path)), scores)


def test_fits_small_sample_with_edge_case_documents_and_labels(spark):
    # The low-quality examples are synthetic: uppercase text with exclamation marks.
    rng = random.Random(3)
    texts = {
        100
        + n: (
            random_text(rng, 40)
            if n % 2
            else random_text(rng, 40).upper().replace(" ", "!! ")
        )
        for n in range(80)
    }
    docs_df = with_extra_columns(
        make_documents_df(spark, [*EDGE_CASE_DOCS, *texts.items()]),
        "quality",
        "is_good",
        "ngrams",
        "ticket",
    )
    label_rows = [(n, n % 2) for n in range(100, 160)] + [
        (0, 0),
        (4, 1),
        (4, 1),
        (3, None),
        (None, 1),
        (2, 7),
        (999, 0),
    ]
    model = QualityModel.fit(
        docs_df,
        with_extra_columns(labels(spark, label_rows), "text"),
        max_rows=40,
        max_ngrams=3000,
    )

    scored = collect_rows(docs_df.select("doc_id", model.score("text")))
    scores_by_id = dict(scored)
    assert len(scored) == len(EDGE_CASE_DOCS) + len(texts) and all(
        0 <= score <= 1 for _, score in scored
    )
    assert scores_by_id[0] == scores_by_id[1]
    assert all((scores_by_id[n] >= 0.5) == n % 2 for n in range(160, 180))


def plain_ngrams(text: str | None) -> set[int]:
    hashes, shapes, last_word = [], [], None
    for match in re.finditer(
        rb"([A-Za-z0-9\x80-\xff]+)|\n+|[^A-Za-z0-9\x80-\xff\x00-\x20]+",
        (text or "").encode(),
    ):
        hashes.append(xxhash.xxh3_64_intdigest(match[0]))
        if word := match[1]:
            shape_flags = [
                *(
                    bool(re.search(pattern, word))
                    for pattern in (b"[a-z]", b"[A-Z]", b"[0-9]")
                ),
                word == last_word,
            ]
            shapes.append(
                sum(flag << bit for bit, flag in enumerate(shape_flags))
                * int(HASH_MULTIPLIER)
            )
            last_word = word
        else:
            shapes.append(hashes[-1])
    return {
        reduce(
            lambda acc, value: (acc + value) * int(HASH_MULTIPLIER) % 2**64,
            values[start : start + size],
            size,
        )
        >> 44
        for values, sizes in (
            (hashes, quality.WORD_NGRAM_SIZES),
            (shapes, quality.SHAPE_NGRAM_SIZES),
        )
        for size in sizes
        for start in range(len(values) - size + 1)
    }


def test_ngrams_ratios_and_scores_match_python_reference(spark):
    rng = random.Random(5)
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            random_text(rng, 30) if n % 2 else random_text(rng, 30).title() + " $9!\n"
            for n in range(40)
        ),
    ]
    ngrams = list(map(plain_ngrams, texts))
    assert (
        list(
            map(
                set,
                quality._extract_ngrams(
                    [(text or "").encode() for text in texts]
                ).to_pylist(),
            )
        )
        == ngrams
    )

    docs_df = make_documents_df(spark, enumerate(texts))
    model = QualityModel.fit(docs_df, labels(spark, [(n, n % 2) for n in range(40)]))
    neg_counts, pos_counts = (
        Counter(feature for features in ngrams[label:40:2] for feature in features)
        for label in (0, 1)
    )
    vocabulary = neg_counts + pos_counts
    log_normalizer = math.log(
        (neg_counts.total() + len(vocabulary)) / (pos_counts.total() + len(vocabulary))
    )
    ratios = {
        feature: math.log((pos_counts[feature] + 1) / (neg_counts[feature] + 1))
        + log_normalizer
        for feature in vocabulary
    }
    assert {
        feature: model.ratios[feature] for feature in np.flatnonzero(model.ratios)
    } == pytest.approx(ratios)

    def reference_score(features: set[int]) -> float:
        norm = math.hypot(*(ratios.get(feature, 0) for feature in features)) or 1
        margin = (
            sum(
                ratios.get(feature, 0) * float(model.weights[feature])
                for feature in features
            )
            / norm
        )
        return 1 / (
            1 + math.exp(-model.slope * (margin + model.bias) - model.intercept)
        )

    actual = [
        value
        for _, value in sorted(
            collect_rows(docs_df.select("doc_id", model.score("text")))
        )
    ]
    assert model.slope > 0 and actual == pytest.approx(
        list(map(reference_score, ngrams)), abs=1e-5
    )


def test_held_out_scores_are_calibrated_under_label_noise(spark, samples):
    folder = str(samples / "sf0.1")
    rng = random.Random(6)
    noisy_labels = {
        n: label ^ (rng.random() < 0.2)
        for n, label in read_columns(folder, "labels", "doc_id", "quality")
    }
    docs_df = queries.read(spark, folder, "documents")
    model = QualityModel.fit(
        docs_df,
        labels(spark, [row for row in noisy_labels.items() if not is_held_out(row[0])]),
    )
    scored = collect_rows(docs_df.select(model.score("text"), "doc_id"))
    held_out = np.array(
        sorted(
            (score, noisy_labels[n])
            for score, n in scored
            if n in noisy_labels and is_held_out(n)
        )
    )
    for quartile in np.array_split(held_out, 4):
        assert quartile[:, 0].mean() == pytest.approx(quartile[:, 1].mean(), abs=0.1)


def test_ngram_extraction_does_not_truncate_long_text():
    text = random_text(random.Random(4), 200_000).encode()
    original_ngrams, extended_ngrams = quality._extract_ngrams(
        [text, text + b" !!! ???"]
    ).to_pylist()
    assert set(original_ngrams) < set(extended_ngrams)


def test_fits_with_no_labels_or_single_class(spark):
    docs_df = make_documents_df(spark, [(1, "some text"), (2, None)])
    assert (
        collect_rows(
            docs_df.select(
                QualityModel.fit(docs_df.limit(0), labels(spark, [])).score("text")
            )
        )
        == [(0.5,)] * 2
    )
    assert min(
        collect_rows(
            docs_df.select(
                QualityModel.fit(docs_df, labels(spark, [(1, 1)])).score("text")
            )
        )
    ) > (0.5,)
