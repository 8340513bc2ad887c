"""Tests for splitting documents into pieces and packing them into training sequences."""

import math
import zlib
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, spark_partition_id

from canvass.llm import packing, queries
from tests.llm.support import (
    EDGE_CASE_DOCS,
    make_documents_df,
    make_df,
    reference_token_ids,
    read_columns,
    with_extra_columns,
)
from tests.support.tables import (
    disable_coalescing_and_broadcast,
    assert_same_rows,
    collect_rows,
)

length_counts = st.dictionaries(st.integers(1, 30), st.integers(1, 4), max_size=5)


def expected_pieces(tokenizer_path, docs: list[tuple], capacity: int) -> list[tuple]:
    pieces = []
    for (doc_id, _), ids in zip(
        docs, reference_token_ids(tokenizer_path, (text for _, text in docs))
    ):
        ends = range(len(ids) + 1, 0, -capacity)[::-1]
        for piece, (start, end) in enumerate(zip([0, *ends], ends)):
            pieces.append(
                (
                    doc_id,
                    piece,
                    start,
                    end - start,
                    np.array([*ids, 2][start:end], "<u4").tobytes(),
                )
            )
    return pieces


def validate_sequence_lengths(placements: list[tuple], capacity: int) -> list[int]:
    """Assert that (sequence_id, offset, length) rows are contiguous and within capacity; return the sequence lengths."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert (
        list(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values()) <= capacity
    )
    return list(sequence_lengths.values())


def make_lengths_df(spark, rows):
    return make_df(spark, rows, doc_id=pa.int64(), piece=pa.int32(), length=pa.int32())


@settings(deadline=None)
@given(length_counts, st.integers(0, 60))
def test_best_fit_combination_is_optimal(counts, capacity):
    sums = (
        np.dot(selected_counts, list(counts))
        for selected_counts in product(*(range(n + 1) for n in counts.values()))
    )
    combination = packing.find_best_fit_combination(counts, capacity)
    assert combination <= Counter(counts)
    assert sum(combination.elements()) == max(
        total for total in sums if total <= capacity
    )


@settings(deadline=None)
@given(length_counts, st.sampled_from([1, 10**12]))
def test_plan_assigns_each_piece_once_at_any_scale(counts, factor):
    counts, assigned_counts = {
        length: n * factor for length, n in counts.items()
    }, Counter()
    for combination, n_sequences in packing.plan_sequences(counts, 30):
        assert 0 < sum(combination.elements()) <= 30
        assigned_counts += {
            length: n * n_sequences for length, n in combination.items()
        }
    assert assigned_counts == counts


def test_minimum_slack_outperforms_best_fit_decreasing():
    # Best-fit decreasing packs 5 + 4 first and ends up needing three sequences.
    assert sum(n for _, n in packing.plan_sequences({5: 1, 4: 2, 3: 1, 2: 2}, 10)) == 2


def test_edge_case_documents_round_trip_through_packing(spark, tokenizer_folder):
    path = str(tokenizer_folder / queries.PACKING_TOKENIZER)
    pieces_df = packing.tokenize_into_pieces(
        with_extra_columns(make_documents_df(spark, EDGE_CASE_DOCS), "length", "ids"),
        path,
        512,
        2,
    )
    packed_df = packing.pack_pieces(
        with_extra_columns(pieces_df, "offset", "salt", "rank", "row"), 512
    )
    expected = expected_pieces(path, EDGE_CASE_DOCS, 512)
    assert_same_rows(
        packed_df.drop("sequence_id", "offset"),
        [(*piece, "salt", "rank", "row") for piece in expected],
    )

    unpacked, placements = [], []
    for sequence_id, ids, parts in packing.assemble_sequences(packed_df).collect():
        unpacked += [
            (part.doc_id, part.piece, bytes(ids[4 * part.offset :][: 4 * part.length]))
            for part in parts
        ]
        placements += [(sequence_id, part.offset, part.length) for part in parts]
    assert validate_sequence_lengths(placements, 512)
    assert_same_rows(
        unpacked, [(doc_id, piece, ids) for doc_id, piece, *_, ids in expected]
    )


def test_skewed_length_is_ranked_across_partitions(spark):
    with disable_coalescing_and_broadcast(spark):
        packed_df = packing.pack_pieces(
            make_lengths_df(spark, [(n, 0, 5 if n % 10 else 3) for n in range(3000)]),
            10,
        )
        placements = collect_rows(
            packed_df.select("sequence_id", "offset", "length", spark_partition_id())
        )
    assert (
        len(validate_sequence_lengths([placement[:3] for placement in placements], 10))
        == 1350 + 100
    )
    assert max(Counter(placement[3] for placement in placements).values()) < 1500


def test_handles_invalid_lengths_and_empty_input(spark):
    packed_df = packing.pack_pieces(
        make_lengths_df(spark, [(1, 0, None), (2, 0, 0), (3, None, 4)]), 4
    )
    assert_same_rows(
        packed_df, [(1, 0, None, None, None), (2, 0, 0, None, None), (3, None, 4, 0, 0)]
    )
    assert [
        row.sequence_id
        for row in packing.assemble_sequences(
            packed_df.withColumn("ids", lit(b""))
        ).collect()
    ] == [0]
    assert (
        packing.pack_pieces(
            queries.training_pieces(make_documents_df(spark, [])), 1024
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="longer than 4"):
        packing.pack_pieces(make_lengths_df(spark, [(1, 0, 9)]), 4)


def test_sample_packing_is_within_one_percent_of_lower_bound(
    spark, sample, tokenizer_folder
):
    docs = read_columns(sample, "documents", "doc_id", "text")
    expected = expected_pieces(tokenizer_folder / queries.PACKING_TOKENIZER, docs, 1024)
    rows = collect_rows(queries.packed_pieces(spark, sample))
    assert_same_rows(
        [row[:5] for row in rows],
        [(*piece, zlib.crc32(ids)) for *piece, ids in expected],
    )
    sequence_lengths = validate_sequence_lengths(
        [(*row[5:], row[3]) for row in rows], 1024
    )
    assert len(sequence_lengths) <= 1.01 * math.ceil(sum(sequence_lengths) / 1024)
