"""Tests for SentencePiece IDs, spans and decoding against the sentencepiece library. All texts are synthetic."""

import hashlib
import random
from itertools import pairwise
from types import SimpleNamespace

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from canvass.llm import piece_model, queries, sentence_pieces
from canvass.llm.piece_model import SentencePieceModel
from tests.llm.support import (
    EDGE_CASE_DOCS,
    make_documents_df,
    make_df,
    random_text,
    read_columns,
    with_extra_columns,
)
from tests.support.tables import assert_same_rows, final_plan, collect_rows

# Each model variant lists its normalization rule, add_dummy_prefix, remove_extra_whitespaces and any
# vocabulary changes.
VARIANTS = [
    ("identity", True, False),
    ("identity", False, True),
    ("nmt_nfkc", True, True),
    ("nmt_nfkc_cf", True, False),
    ("nfkc", False, False),
    ("identity", True, False, "symbols"),
    ("nmt_nfkc", True, True, "no bytes"),
    ("nmt_nfkc_cf", True, True, "no bytes", "symbols"),
]
# User-defined pieces that overlap, extend one another, start with a space, or would be normalized or merged.
SYMBOLS = ["<Turn>", "<Turn>\n", "\n", "aa", "ae", "▁▁", "▁the", "①", "ｶ"]

# Characters that merge, use byte fallback, or are expanded, composed, removed or mapped to spaces by normalization.
FRAGMENTS = [
    *"  ▁aaenth.\n\r\t\x00\x01\x7fÉ①ﬁ㍿ｶﾞ漢😀",
    *"΅̈̄​　각ﷺ�",
    *("the", " the", "tion", "<s>", "<0x41>", "    ", "<Turn>"),
]
texts = st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join) | st.text(
    max_size=20
)


@pytest.fixture(scope="module")
def model_path(tokenizer_folder) -> str:
    return str(tokenizer_folder / queries.PIECE_MODEL)


@pytest.fixture(scope="module", params=VARIANTS, ids=str)
def variant(request, tokenizer_folder, tmp_path_factory):
    """Build a model variant that pairs the public vocabulary with one of the library's built-in normalizers."""
    rule_name, add_dummy_prefix, remove_extra_whitespaces, *vocab_changes = (
        request.param
    )
    proto = ModelProto.FromString((tokenizer_folder / queries.PIECE_MODEL).read_bytes())
    if "no bytes" in vocab_changes:
        proto.trainer_spec.byte_fallback = False
        for piece in (piece for piece in proto.pieces if piece.type == piece.BYTE):
            piece.type = piece.CONTROL
    if "symbols" in vocab_changes:
        vocabulary = {piece.piece: piece for piece in proto.pieces}
        for piece in (
            vocabulary.get(symbol) or proto.pieces.add(piece=symbol)
            for symbol in SYMBOLS
        ):
            piece.type = piece.USER_DEFINED
    spec = proto.normalizer_spec
    spec.ParseFromString(
        SentencePieceNormalizer(rule_name=rule_name).serialized_normalizer_spec()
    )
    spec.add_dummy_prefix, spec.remove_extra_whitespaces, spec.escape_whitespaces = (
        add_dummy_prefix,
        remove_extra_whitespaces,
        True,
    )
    path = tmp_path_factory.mktemp("model") / "variant.model"
    path.write_bytes(proto.SerializeToString())
    return SimpleNamespace(
        path=str(path),
        value=SentencePieceModel(str(path)),
        library=SentencePieceProcessor(str(path)),
    )


def encode_texts(variant, input_texts: list[str]) -> list[dict]:
    batch = pa.record_batch(
        {
            "doc_id": range(len(input_texts)),
            "text": [text.encode() for text in input_texts],
        }
    )
    return pa.Table.from_batches(
        sentence_pieces._encode([batch], variant, block_bytes=10**6)
    ).to_pylist()


def reference_spans(processor: SentencePieceProcessor, text: str | None) -> list[tuple]:
    return [
        (piece.id, piece.begin, piece.end)
        for piece in processor.encode_as_proto((text or "").encode()).pieces
    ]


@settings(deadline=None, max_examples=250)
@given(st.lists(texts, min_size=1, max_size=4))
@example(["▁▁", "▁the", "ｶﾞ①<Turn>\n", "aaae 😀😀"])
def test_ids_and_spans_match_sentencepiece(variant, input_texts):
    for text, row in zip(input_texts, encode_texts(variant, input_texts), strict=True):
        spans = [
            (piece_id, *span)
            for piece_id, span in zip(row["ids"], pairwise(row["offsets"]), strict=True)
        ]
        assert spans == reference_spans(variant.library, text)


def test_long_and_short_word_merge_paths_match_sentencepiece(variant, monkeypatch):
    rng = random.Random(1)
    input_texts = [
        "".join(rng.choices(FRAGMENTS, k=40)) + random_text(rng, 30).replace(" ", "")
        for _ in range(40)
    ]
    input_texts += [" " * 333, "=" * 500]
    for limit in (0, 1000):
        monkeypatch.setattr(piece_model, "MAX_SHORT_WORD", limit)
        assert [
            row["ids"] for row in encode_texts(variant, input_texts)
        ] == variant.library.encode(input_texts)


# IDs for UNK, BOS and EOS, the bytes of a space and a euro sign, and the one- and two-space pieces.
special_ids = st.sampled_from(
    [0, 1, 2, *(3 + byte for byte in " €".encode()), 28705, 259]
)


@settings(deadline=None, max_examples=250)
@given(
    st.lists(
        st.lists(special_ids | st.integers(0, 31_999), max_size=12),
        min_size=1,
        max_size=4,
    )
)
def test_decoding_arbitrary_ids_matches_sentencepiece(variant, id_lists):
    decoded = sentence_pieces._decode(
        pa.array(id_lists, pa.list_(pa.int32())), variant.value
    )
    assert decoded.to_pylist() == [
        variant.library.decode(ids) if ids else "" for ids in id_lists
    ]


def test_edge_case_documents_round_trip_across_blocks(spark, variant):
    docs = [*EDGE_CASE_DOCS, (50, random_text(random.Random(2), 80_000))]
    docs_df = with_extra_columns(
        make_documents_df(spark, docs), "ids", "offsets", "place"
    )
    pieces_df = sentence_pieces.encode(docs_df, variant.path, block_bytes=1)
    processor = variant.library
    expected = [
        (doc_id, n, *span)
        for doc_id, text in docs
        for n, span in enumerate(reference_spans(processor, text))
    ]
    assert sorted(
        collect_rows(sentence_pieces.piece_spans(pieces_df)), key=hash
    ) == sorted(expected, key=hash)
    expected_texts = [
        (doc_id, processor.decode(processor.encode(text or "")) or "")
        for doc_id, text in docs
    ]
    for decoded_df in (
        sentence_pieces.decode(pieces_df, variant.path),
        sentence_pieces.round_trip(docs_df, variant.path),
    ):
        assert_same_rows(decoded_df.select("doc_id", "text"), expected_texts)


def test_handles_malformed_and_empty_input(spark, model_path):
    processor = SentencePieceProcessor(model_path)
    valid_id = processor.piece_to_id("▁the")
    rows = [(None, "old"), ([valid_id, None, -1, 32_000, 2**40, valid_id], "old")]
    ids_df = make_df(spark, rows, ids=pa.list_(pa.int64()), text=pa.string())
    assert_same_rows(
        sentence_pieces.decode(ids_df, model_path).select("text"), [("",), ("the the",)]
    )

    # Intentionally invalid UTF-8.
    malformed_df = spark.range(1).select(
        col("id").alias("doc_id"), lit(b"a\xffb").cast("string").alias("text")
    )
    assert_same_rows(
        sentence_pieces.encode(malformed_df, model_path).select("ids"),
        [(processor.encode("a�b"),)],
    )
    assert (
        sentence_pieces.decode(
            sentence_pieces.encode(make_documents_df(spark, []), model_path), model_path
        ).collect()
        == []
    )


def test_rejects_non_bpe_models(tokenizer_folder, tmp_path):
    proto = ModelProto.FromString((tokenizer_folder / queries.PIECE_MODEL).read_bytes())
    proto.trainer_spec.model_type = proto.trainer_spec.UNIGRAM
    (tmp_path / "unigram.model").write_bytes(proto.SerializeToString())
    with pytest.raises(ValueError, match="not a plain BPE model"):
        SentencePieceModel(str(tmp_path / "unigram.model"))


def test_sample_digests_match_reference_without_shuffle(spark, sample, model_path):
    def sha256_hex(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    processor = SentencePieceProcessor(model_path)
    expected = []
    for doc_id, text in read_columns(sample, "documents", "doc_id", "text"):
        ids = processor.encode(text or "")
        expected.append(
            (
                doc_id,
                len(ids),
                sha256_hex(",".join(map(str, ids))),
                sha256_hex(processor.decode(ids) or ""),
            )
        )
    digests_df = queries.sentencepiece_round_trip(spark, sample)
    assert_same_rows(digests_df, expected)
    assert "Exchange" not in final_plan(digests_df)
