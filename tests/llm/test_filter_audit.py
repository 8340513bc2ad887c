"""Tests for the filter audit against a brute-force reference that applies every permutation of the filters."""

import random
import re
from collections import Counter
from itertools import permutations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from canvass.llm import definitions, filter_audit, queries
from tests.llm.support import (
    EDGE_CASE_DOCS,
    make_documents_df,
    random_text,
    run_jobs_concurrently,
    query_duckdb,
)
from tests.support.tables import assert_same_rows, final_plan, collect_rows, settings

DOCUMENTS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
)
LABELS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
)
CONFLICTING_COLUMNS = ("part", "mask", "words", "digest", "cells", "n_docs")


def failed_filter_codes(doc_id: int | None, text: str, docs: list[tuple]) -> set[str]:
    words = text.encode().split()
    same_text_ids = [
        other_id
        for other_id, other_text, _ in docs
        if (other_text or "") == text and other_id is not None
    ]
    failures = {
        "A": len(words) < 50,
        "B": 100 * len(set(words)) < 65 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
        "D": re.search("[#$%&*|]", text),
        "E": doc_id is not None and min(same_text_ids) < doc_id,
    }
    return {code for code in failures if failures[code]}


def reference_audit(docs: list[tuple], labels: list[tuple]) -> list[tuple]:
    good_ids, toxic_ids = (
        {row[0] for row in labels if row[index] == 1} - {None} for index in (1, 2)
    )
    evaluated = [
        (source or "", doc_id, failed_filter_codes(doc_id, text or "", docs))
        for doc_id, text, source in docs
    ]
    rows, shapley = [], Counter()
    for part in {doc[0] for doc in evaluated}:
        part_docs = [doc[1:] for doc in evaluated if doc[0] == part]
        for order in map("".join, permutations("ABCDE")):
            remaining = part_docs
            for step, code in enumerate(order, start=1):
                removed = [doc_id for doc_id, failed in remaining if code in failed]
                remaining = [
                    (doc_id, failed)
                    for doc_id, failed in remaining
                    if code not in failed
                ]
                failing = [failed for _, failed in part_docs if code in failed]
                counts = (
                    len(remaining),
                    len(removed),
                    len(failing) - len(removed),
                    failing.count({code}),
                )
                rows.append(
                    (
                        part,
                        order,
                        step,
                        *counts,
                        *(
                            sum(n in ids for n in removed)
                            for ids in (good_ids, toxic_ids)
                        ),
                    )
                )
                shapley[part, code] += len(removed)
    return [(*row, shapley[row[0], row[1][row[2] - 1]]) for row in rows]


def make_corpus() -> list[tuple]:
    """Build synthetic documents just above and below each filter threshold, with duplicates across sources."""
    rng = random.Random(6)
    words = [f"w{n}" for n in range(100)]
    texts = [
        "\v".join(words[:49]),
        "\f".join(words[:50]),
        "\N{NO-BREAK SPACE}".join(words),
        "\x1c".join(words),
    ]
    texts += [" ".join(words[:n] + words[: 100 - n]) for n in (64, 65)] + [
        " ".join(words[:50] + ["W0"] * 27)
    ]
    texts += [
        "A" + "😀" * 18,
        "A" + "😀" * 19,
        "É" * 9,
        *(f"{random_text(rng, 60)} {symbol}" for symbol in "#$%&*|+"),
    ]
    texts += [
        random_text(rng, 55).upper() + " | so" * rng.randrange(40) for _ in range(10)
    ]
    return [
        (*doc, rng.choice(["web", "Web", "", None]))
        for doc in [*EDGE_CASE_DOCS, *enumerate(texts + texts[::2], 100)]
    ]


def make_labels() -> list[tuple]:
    return [
        *((n, n % 2, n % 3) for n in range(3, 140)),
        (4, 1, None),
        (5, 1, 1),
        (5, 1, 1),
        (None, 1, 1),
    ]


@pytest.fixture(scope="module")
def outcomes(spark, sample, tmp_path_factory):
    def make_audit_job(docs, labels):
        folder = tmp_path_factory.mktemp("corpus")
        for name, rows, schema in (
            ("documents", docs, DOCUMENTS_SCHEMA),
            ("labels", labels, LABELS_SCHEMA),
        ):
            table = pa.Table.from_pylist(
                [dict(zip(schema.names, row)) for row in rows], schema
            )
            for column in CONFLICTING_COLUMNS:
                table = table.append_column(column, pa.repeat(column, len(rows)))
            pq.write_table(table, folder / f"{name}.parquet")
        return lambda: collect_rows(queries.filter_interactions(spark, str(folder)))

    jobs = {
        "sample": lambda: collect_rows(queries.filter_interactions(spark, sample)),
        "odd": make_audit_job(make_corpus(), make_labels()),
        "no labels": make_audit_job(make_corpus(), []),
        "no documents": make_audit_job([], make_labels()),
    }
    return run_jobs_concurrently(jobs)


def test_audit_matches_reference_for_every_filter_order(outcomes):
    assert_same_rows(
        outcomes["odd"].result(), reference_audit(make_corpus(), make_labels())
    )
    assert_same_rows(outcomes["no labels"].result(), reference_audit(make_corpus(), []))
    assert outcomes["no documents"].result() == []


def test_sample_audit_matches_sql(sample, outcomes):
    assert_same_rows(
        outcomes["sample"].result(),
        query_duckdb(sample, "documents labels", definitions.FILTER_INTERACTIONS),
    )


def test_filter_orders_use_recursive_cte_unaffected_by_row_limit(spark):
    masks = spark.range(300).selectExpr(
        "id AS doc_id", "string(id) AS part", "int(id % 8) AS mask"
    )
    with settings(spark, {"spark.sql.cteRecursionRowLimit": "100"}):
        audit = filter_audit.audit_filter_orders(masks, "XYZ", masks, losses={})
        assert "UnionLoop" in final_plan(audit) and audit.count() == 300 * 6 * 3
    with pytest.raises(ValueError, match="different letters"):
        filter_audit.audit_filter_orders(masks, "XX", masks)


def test_failure_masks_treat_null_as_pass_and_accept_any_part_column(spark):
    docs = make_documents_df(spark, [(1, "7"), (2, "seven"), (3, "7")])
    masks = filter_audit.compute_failure_masks(
        docs, [col("text").try_cast("int") > 0], part_column="doc_id"
    )
    assert_same_rows(masks, [(1, "1", 0b01), (2, "2", 0b00), (3, "3", 0b11)])
