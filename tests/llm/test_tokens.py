"""Test splitting, counting, encoding and decoding against the ``tokenizers`` reference implementation."""

import json
import random
from functools import cache
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import countDistinct, input_file_name, regexp_extract
from tokenizers import Tokenizer

from canvass.llm import bpe, queries, token_counts
from canvass.llm.arrays import IntHashTable
from canvass.llm.frames import stage_in_buckets, with_round_robin_key
from canvass.llm.token_counts import CountingTransducer, compose_prefixes, count_tokens
from canvass.llm.tokenizer import BytePairTokenizer
from tests.llm.support import (
    EDGE_CASE_DOCS,
    make_documents_df,
    make_df,
    reference_token_ids,
    random_text,
    read_columns,
    with_extra_columns,
)
from tests.support.tables import assert_same_rows, final_plan
from tests.support.tables import settings as spark_settings

FRAGMENTS = [
    "'",
    "s",
    "ll",
    "re",
    " ",
    "  ",
    "\n",
    "1",
    "!",
    "the",
    "ING",
    "Σ",
    "<|endoftext|>",
    "a" * 60,
    "ab" * 70,
]
text_lists = st.lists(
    st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map("".join),
    min_size=1,
    max_size=6,
)


@cache
def tools(path: str) -> tuple[Tokenizer, BytePairTokenizer, CountingTransducer]:
    tokenizer = BytePairTokenizer(path)
    return Tokenizer.from_file(path), tokenizer, CountingTransducer(tokenizer)


def actual_token_ids(tokenizer: BytePairTokenizer, texts: list[str]) -> list[list[int]]:
    encodings = (
        tokenizer.encode_words(words.values)
        for words in tokenizer.split([text.encode() for text in texts])
    )
    return [
        np.frombuffer(b"".join(ids.to_pylist()), "<u4").tolist() for ids in encodings
    ]


@settings(deadline=None, max_examples=200)
@given(texts=text_lists)
def test_token_ids_and_counts_match_reference(tokenizer_path, texts):
    reference, tokenizer, transducer = tools(tokenizer_path)
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    assert actual_token_ids(tokenizer, texts) == expected
    assert transducer.count([text.encode() for text in texts]).to_pylist() == list(
        map(len, expected)
    )


def test_characters_bypassing_normalizer_match_reference(tokenizer_path):
    texts = [
        f"A{chr(code)}b {chr(code)}{chr(code)}1"
        for code in (*range(0x300), *range(0x2010, 0x2028))
    ]
    assert actual_token_ids(tools(tokenizer_path)[1], texts) == reference_token_ids(
        tokenizer_path, texts
    )


def test_rejects_unsupported_tokenizer(tokenizer_path, tmp_path):
    config = json.loads(Path(tokenizer_path).read_text()) | {
        "pre_tokenizer": {"type": "Whitespace"}
    }
    (tmp_path / "other.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="not a byte-level BPE"):
        BytePairTokenizer(str(tmp_path / "other.json"))


def test_int_hash_table_resizes_and_finds_only_inserted_keys():
    keys = np.random.default_rng(0).permutation(40_000) * 2**20
    table = IntHashTable()
    for batch in np.array_split(np.arange(30_000), 7):
        table.add(keys[batch], batch)
    assert table.get(keys).tolist() == [
        *range(30_000),
        *[IntHashTable.MISSING] * 10_000,
    ]


def test_prefix_scan_matches_sequential_transitions():
    successors, counts = np.random.default_rng(0).integers(0, 4, (2, 37, 4))
    composed = np.dstack(compose_prefixes(successors, counts))
    for start_state in range(4):
        state, total = start_state, 0
        for chunk in range(37):
            state, total = successors[chunk, state], total + counts[chunk, state]
            assert list(composed[chunk, start_state]) == [state, total]


def test_counts_are_exact_with_mispredicted_states_and_full_transition_table(
    tokenizer_path, monkeypatch
):
    for name, value in {
        "CHUNK_SYMBOLS": 3,
        "_LOOKBACK": 1,
        "MAX_TRANSITIONS": 50,
    }.items():
        monkeypatch.setattr(token_counts, name, value)
    transducer = CountingTransducer(tools(tokenizer_path)[1])
    texts = ["a" * 301, random_text(random.Random(1), 200), "=" * 500]
    counts = [transducer.count([text.encode()])[0].as_py() for text in texts]
    assert counts == list(map(len, reference_token_ids(tokenizer_path, texts)))


def test_transition_table_is_cleared_within_long_word(tokenizer_path, monkeypatch):
    for name, value in {"CHUNKS_PER_SCAN": 5, "MAX_TRANSITIONS": 300}.items():
        monkeypatch.setattr(token_counts, name, value)
    transducer = CountingTransducer(tools(tokenizer_path)[1])
    texts = [
        "".join(random.Random(2).choices("etaoinshrdlu", k=20_000)),
        "",
        random_text(random.Random(3), 500),
    ]
    counts = transducer.count([text.encode() for text in texts]).to_pylist()
    assert counts == list(map(len, reference_token_ids(tokenizer_path, texts)))
    assert transducer._transitions.size < 300 + 2 * 5 * token_counts.CHUNK_SYMBOLS


def test_blocks_are_evenly_distributed_across_buckets(spark):
    blocks_df = stage_in_buckets(
        with_round_robin_key(spark.range(0, 48, 1, 16), "block"), "block"
    )
    bucket = regexp_extract(input_file_name(), r"_(\d+)\.c000", 1)
    assert [
        n for _, n in blocks_df.groupBy(bucket).agg(countDistinct("block")).collect()
    ] == [6] * 8


@pytest.mark.parametrize("pattern", ["a", "=", "abcde", "漢字"])
def test_long_repetitive_word_avoids_sequential_chunk_scan(
    tokenizer_path, monkeypatch, pattern
):
    transducer = tools(tokenizer_path)[2]
    text = "x" + pattern * 60_000
    calls = []
    monkeypatch.setattr(
        transducer,
        "_run",
        lambda *args, run=transducer._run: calls.append(1) or run(*args),
    )
    assert transducer.count([text.encode()]).to_pylist() == list(
        map(len, reference_token_ids(tokenizer_path, [text]))
    )
    assert len(calls) < 60


def test_count_tokens_handles_edge_case_documents_split_into_parts(
    spark, tokenizer_path
):
    docs_df = with_extra_columns(
        make_documents_df(spark, EDGE_CASE_DOCS), "n_tokens", "n_bytes", "text_no"
    )
    encodings = reference_token_ids(
        tokenizer_path, (text for _, text in EDGE_CASE_DOCS)
    )
    expected = [
        (doc_id, len((text or "").encode()), len(ids))
        for (doc_id, text), ids in zip(EDGE_CASE_DOCS, encodings)
    ]
    assert_same_rows(count_tokens(docs_df, tokenizer_path, part_size=5), expected)
    assert count_tokens(make_documents_df(spark, []), tokenizer_path).collect() == []


def test_edge_case_documents_round_trip_across_blocks_and_batches(
    spark, tokenizer_path
):
    rows = [
        *EDGE_CASE_DOCS,
        *((100 + n, random_text(random.Random(n), 30)) for n in range(20)),
    ]
    docs_df = with_extra_columns(
        make_documents_df(spark, rows), "word", "ids", "block", "slot"
    )
    encodings = reference_token_ids(tokenizer_path, (text for _, text in rows))
    reference = tools(tokenizer_path)[0]
    with spark_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        encoded_df = bpe.encode(docs_df, tokenizer_path, block_bytes=1)
    expected = [
        (row[0], ids, reference.decode(ids, skip_special_tokens=False))
        for row, ids in zip(rows, encodings)
    ]
    assert_same_rows(
        bpe.decode(
            with_extra_columns(encoded_df, "text", "id", "piece"), tokenizer_path
        ),
        expected,
    )


def test_decode_skips_unknown_ids_and_avoids_shuffle(spark, tokenizer_path):
    id_lists = [None, [], [None], [10**6, 500, None, -3, 127], [300] * 450_000]
    encoded_df = spark.createDataFrame(
        pa.table({"doc_id": range(5), "ids": pa.array(id_lists, pa.list_(pa.int32()))})
    )
    decoded_df = bpe.decode(encoded_df, tokenizer_path)
    reference = tools(tokenizer_path)[0]
    texts = ["", "", "", reference.decode([500, 127]), reference.decode(id_lists[4])]
    assert_same_rows(decoded_df, zip(range(5), [ids or [] for ids in id_lists], texts))
    assert "Exchange hashpartitioning" not in final_plan(decoded_df.select("doc_id"))


def test_encode_and_decode_handle_empty_input(spark, tokenizer_path):
    empty_df = make_df(spark, [], doc_id=pa.int32(), text=pa.string())
    assert (
        bpe.decode(bpe.encode(empty_df, tokenizer_path), tokenizer_path).collect() == []
    )


def test_sample_counts_and_round_trip_match_reference(spark, sample, tokenizer_folder):
    path = str(tokenizer_folder / queries.WORD_TOKENIZER)
    docs = read_columns(sample, "documents", "doc_id", "text")
    counts, digests = [], []
    for (doc_id, text), ids in zip(
        docs, reference_token_ids(path, (text for _, text in docs))
    ):
        counts.append((doc_id, len(text.encode()), len(ids), len(ids) > 2048))
        hash_inputs = (
            " ".join(map(str, ids)),
            tools(path)[0].decode(ids, skip_special_tokens=False),
        )
        digests.append(
            (
                doc_id,
                len(ids),
                *(sha256(value.encode()).hexdigest() for value in hash_inputs),
            )
        )
    assert_same_rows(queries.token_counts(spark, sample), counts)
    assert_same_rows(queries.bpe_round_trip(spark, sample), digests)
