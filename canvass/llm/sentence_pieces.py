"""SentencePiece encoding and decoding, with the byte span of each piece in the original text.

Normalization records the source offset of every byte. Pieces cover the normalized text without gaps or overlaps, so
looking up that alignment at piece boundaries gives offsets in the original. Every step is row-local, so there is no
shuffle. Only the model is broadcast, and its size is bounded by the vocabulary.
"""

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    make_valid_utf8,
    posexplode,
    size,
)

from canvass.llm.aligned_text import END, AlignedTexts
from canvass.llm.arrays import (
    batched_slices,
    unpack_binary_array,
    list_array,
    lengths_to_offsets,
    is_run_start,
)
from canvass.llm.piece_model import CONTROL, NORMAL, USER_DEFINED, SentencePieceModel
from canvass.llm.tasks import (
    Batches,
    make_arrow_udf,
    map_batches,
    iter_text_blocks,
    utf8_bytes,
)

# Each distinct word is encoded only once per block of this many bytes.
BLOCK_BYTES = 8 * 1024**2
_IDS_PER_BATCH = 250_000

_ENCODED_SCHEMA = "doc_id long, ids array<int>, offsets array<int>"

# Decoding with ``surrogateescape`` maps each invalid UTF-8 byte to one of these code points.
_SURROGATE_REPLACEMENTS = dict.fromkeys(
    range(0xDC80, 0xDD00), "\N{REPLACEMENT CHARACTER}"
)


def _align_to_original(
    texts: AlignedTexts, ids: np.ndarray, model: SentencePieceModel
) -> tuple[pa.ListArray, pa.ListArray]:
    """Split flat ids that cover all texts and their end markers into per-text ids and offsets in the original."""
    starts = lengths_to_offsets(model.sizes[ids])[:-1]
    is_end = texts.data[starts] == END
    if (is_unknown := (ids == model.unknown_id) & ~is_end).any():
        keep_mask = ~is_unknown | is_run_start(is_unknown)
        ids = ids[keep_mask]
        starts = starts[keep_mask]
        is_end = is_end[keep_mask]
    bounds = np.append(0, np.flatnonzero(is_end) + 1)
    return list_array(ids[~is_end], bounds - np.arange(len(bounds))), list_array(
        texts.sources[starts], bounds
    )


def _encode(batches: Batches, shared: Broadcast, block_bytes: int) -> Batches:
    model = shared.value
    for block in iter_text_blocks(batches, block_bytes):
        normalized = [
            model.normalizer.normalize(batch["text"].to_pylist()) for batch in block
        ]
        words = (
            pa.chunked_array([model.words(texts.data) for texts in normalized])
            .dictionary_encode()
            .chunks
        )
        ids_by_word = model.encode_words(words[-1].dictionary)
        for batch, texts, batch_words in zip(block, normalized, words):
            ids, offsets = _align_to_original(
                texts,
                unpack_binary_array(ids_by_word.take(batch_words.indices), "<i4")[0],
                model,
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "ids": ids, "offsets": offsets}
            )


def _select_utf8_texts(docs: DataFrame) -> DataFrame:
    return docs.select(
        col("doc_id").cast("long"), utf8_bytes(make_valid_utf8("text")).alias("text")
    )


def encode(
    docs: DataFrame, model_path: str, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Encode each full text, returning ``doc_id``, ``ids`` (without BOS or EOS) and ``len(ids) + 1`` ``offsets``.

    Piece n covers the original UTF-8 bytes from ``offsets[n]`` up to ``offsets[n + 1]``. If a character produces
    several pieces, the last gets its span and the others get empty spans. Characters removed by normalization belong
    to the preceding piece, or to no piece at either end of the text. A model without byte fallback emits one unknown
    piece per run of out-of-vocabulary characters. User-defined pieces are neither normalized nor merged.

    Returns one row per input row, including duplicates and rows with a null id, so empty input gives empty output.
    Null and empty texts have no ids. Invalid UTF-8 is first replaced with U+FFFD. Other columns are ignored.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        SentencePieceModel(model_path)
    )
    return map_batches(
        _select_utf8_texts(docs),
        partial(_encode, shared=broadcast_model, block_bytes=block_bytes),
        _ENCODED_SCHEMA,
    )


def piece_spans(encoded: DataFrame) -> DataFrame:
    """Explode :func:`encode` output to one row per piece: ``doc_id``, 0-based ``place``, ``id``, ``start``, ``end``."""
    n_ids = size("ids")
    spans = arrays_zip(
        "ids",
        F.slice("offsets", 1, n_ids).alias("start"),
        F.slice("offsets", 2, n_ids).alias("end"),
    )
    pieces = encoded.select("doc_id", posexplode(spans).alias("place", "span"))
    return pieces.select("doc_id", "place", "span.*").withColumnRenamed("ids", "id")


def _decode_utf8(raw_bytes: bytes) -> str:
    try:
        return raw_bytes.decode()
    except UnicodeDecodeError:
        return raw_bytes.decode(errors="surrogateescape").translate(
            _SURROGATE_REPLACEMENTS
        )


def _count_dummy_prefix_spaces(ids: np.ndarray, model: SentencePieceModel) -> int:
    """Count the leading spaces that the model treats as a dummy prefix and strips when decoding."""
    n_spaces, normalizer = 0, model.normalizer
    for piece_id in (n for n in ids if model.kinds[n] != CONTROL):
        surface = model.surfaces[piece_id].as_py()
        if model.kinds[piece_id] not in (
            NORMAL,
            USER_DEFINED,
        ) or not surface.startswith(b" "):
            break
        n_spaces += normalizer.dummy_prefix or normalizer.trims_spaces
        if surface != b" " or not normalizer.trims_spaces:
            break
    return n_spaces


def _decode(id_lists: pa.ListArray, model: SentencePieceModel) -> pa.Array:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    is_valid = (ids >= 0) & (ids < len(model.kinds))
    ids = ids[is_valid]
    bounds = lengths_to_offsets(is_valid)[
        lengths_to_offsets(id_lists.value_lengths().to_numpy())
    ]
    data, starts = unpack_binary_array(model.surfaces.take(ids))
    raw_bytes, texts = data.tobytes(), []
    for first, end in pairwise(bounds.tolist()):
        row_ids = ids[first:end]
        row_starts = starts[first : end + 1]
        start = row_starts[0] + _count_dummy_prefix_spaces(row_ids, model)
        # Control pieces emit no text, but the bytes on either side of one must not combine into a character.
        split_points = [
            start,
            *row_starts[:-1][model.kinds[row_ids] == CONTROL].clip(min=start),
            row_starts[-1],
        ]
        texts.append(
            "".join(_decode_utf8(raw_bytes[a:b]) for a, b in pairwise(split_points))
        )
    return pa.array(texts, pa.string())


def decode(encoded: DataFrame, model_path: str) -> DataFrame:
    """Add or replace a ``text`` column decoded from ``ids``, preserving all rows and all other columns.

    Control pieces, nulls and invalid ids produce no text, and a null array is treated as empty. Each byte piece
    that is not part of a valid character becomes U+FFFD.
    """
    broadcast_model = encoded.sparkSession.sparkContext.broadcast(
        SentencePieceModel(model_path)
    )

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        row_slices = batched_slices(
            id_lists.value_lengths().to_numpy() + 1, _IDS_PER_BATCH
        )
        return pa.concat_arrays(
            [
                _decode(id_lists[row_slice], broadcast_model.value)
                for row_slice in row_slices
            ]
        )

    ids = coalesce(col("ids").try_cast("array<int>"), array())
    return encoded.withColumn("text", make_arrow_udf(decode_batch, "string")(ids))


def round_trip(docs: DataFrame, model_path: str) -> DataFrame:
    """Apply :func:`encode` then :func:`decode` in one worker, so the ids are sent from Python to the JVM only once."""
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        SentencePieceModel(model_path)
    )

    def encode_and_decode(batches: Batches) -> Batches:
        for encoded in _encode(batches, broadcast_model, BLOCK_BYTES):
            yield encoded.append_column(
                "text", _decode(encoded["ids"], broadcast_model.value)
            )

    return map_batches(
        _select_utf8_texts(docs), encode_and_decode, f"{_ENCODED_SCHEMA}, text string"
    )
