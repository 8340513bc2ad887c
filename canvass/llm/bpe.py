"""BPE encoding via a lookup table of the corpus's distinct words, and decoding via a lookup table of pieces.

One row per word occurrence would shuffle many times the size of the corpus, so texts are grouped into blocks. Each
block stores its word sequence as compressed slots (indices into its distinct words), and only the distinct words are
joined. Even the most frequent word then has just one row per block, like many others, which avoids join key skew.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    get,
    greatest,
    lit,
    posexplode,
    sequence,
    size,
    transform,
)

from canvass.llm.arrays import (
    binary_array,
    unpack_binary_array,
    list_array,
    lengths_to_offsets,
    is_run_start,
)
from canvass.llm.frames import (
    get_shuffle_partitions,
    stage,
    stage_in_buckets,
    with_round_robin_key,
)
from canvass.llm.tasks import (
    Batches,
    make_arrow_udf,
    map_batches,
    iter_text_blocks,
    utf8_bytes,
    rebatch_by_group,
)
from canvass.llm.tokenizer import BytePairTokenizer

BLOCK_BYTES = 40 * 1024**2
# Token ids per row when decoding. Each needs its own join, but an extra row costs far more than a lookup.
TOKENS_PER_RUN = 12
_WORDS_PER_BATCH = 200_000
_TOKENS_PER_BATCH = 200_000
_ROWS_PER_BUNDLE_BATCH = 500_000


def _compress_arrays(*arrays: np.ndarray) -> bytes:
    """Compress arrays of 32-bit integers. Bytes are grouped by significance first, since most high bytes are 0."""
    values = np.concatenate(
        [[len(arrays), *map(len, arrays)], *arrays], dtype="<u4", casting="unsafe"
    )
    byte_planes = values.view(np.uint8).reshape(-1, 4).T.tobytes()
    return len(byte_planes).to_bytes(8) + pa.compress(byte_planes, "zstd", asbytes=True)


def _decompress_arrays(packed: bytes) -> list[np.ndarray]:
    byte_planes = np.frombuffer(
        pa.decompress(memoryview(packed)[8:], int.from_bytes(packed[:8]), "zstd"),
        np.uint8,
    )
    values = np.column_stack(list(byte_planes.reshape(4, -1))).view("<u4").ravel()
    lengths = values[1 : 1 + values[0]]
    return np.split(values[1 + len(lengths) :], lengths_to_offsets(lengths)[1:-1])


def _split_into_blocks(
    batches: Batches, tokenizer: Broadcast, block_bytes: int
) -> Batches:
    """Yield one row per block with its document ids, its distinct words, and the slot of the word at each position."""
    for block in iter_text_blocks(batches, block_bytes):
        words = tokenizer.value.index_words(batch["text"] for batch in block)
        doc_ids = pa.concat_arrays([batch["doc_id"] for batch in block])
        yield pa.record_batch(
            {
                "doc_ids": list_array(doc_ids, np.array([0, len(doc_ids)])),
                "words": list_array(words.distinct, np.array([0, len(words.distinct)])),
                "positions": pa.array([_compress_arrays(words.n_words, words.slots)]),
            }
        )


def _bundle_by_block(batches: Batches) -> Batches:
    """Group a task's encoded words by source block and compress each group into a bundle."""
    for chunk in rebatch_by_group(
        batches, lambda batch: np.ones(len(batch), bool), _ROWS_PER_BUNDLE_BATCH
    ):
        chunk = chunk.take(
            np.lexsort((chunk["slot"].to_numpy(), chunk["block"].to_numpy()))
        )
        blocks, slots = chunk["block"].to_numpy(), chunk["slot"].to_numpy()
        ids, offsets = unpack_binary_array(chunk["ids"].cast(pa.binary()), "<u4")
        boundaries = np.append(np.flatnonzero(is_run_start(blocks)), len(blocks))
        bundles = [
            _compress_arrays(
                np.diff(slots[a:b], prepend=0),
                np.diff(offsets[a : b + 1]),
                ids[offsets[a] : offsets[b]],
            )
            for a, b in zip(boundaries, boundaries[1:])
        ]
        yield pa.record_batch(
            {"block": blocks[boundaries[:-1]], "parcel": pa.array(bundles, pa.binary())}
        )


def _ids_by_slot(bundles: list[bytes]) -> pa.BinaryArray:
    slot_deltas, lengths, ids = zip(
        *map(_decompress_arrays, bundles or [_compress_arrays([], [], [])])
    )
    slots = np.concatenate([np.cumsum(deltas) for deltas in slot_deltas])
    return binary_array(
        np.concatenate(ids), lengths_to_offsets(np.concatenate(lengths))
    ).take(np.argsort(slots))


def _assemble_token_ids(batches: Batches) -> Batches:
    """Assemble each document's token ids from its block's word positions and encoded words."""
    for batch in batches:
        for doc_ids, positions, bundles in zip(
            batch["doc_ids"], batch["positions"], batch["parcels"]
        ):
            ids_by_slot, (n_words, slots) = _ids_by_slot(
                bundles.as_py()
            ), _decompress_arrays(positions.as_py())
            doc_offsets = lengths_to_offsets(n_words)
            boundaries = np.append(
                np.flatnonzero(is_run_start(doc_offsets[:-1] // _WORDS_PER_BATCH)),
                len(n_words),
            )
            for a, b in zip(boundaries, boundaries[1:]):
                ids, offsets = unpack_binary_array(
                    ids_by_slot.take(slots[doc_offsets[a] : doc_offsets[b]]), "<i4"
                )
                ids_per_doc = list_array(
                    ids, offsets[doc_offsets[a : b + 1] - doc_offsets[a]]
                )
                yield pa.record_batch(
                    {"doc_id": doc_ids.values[a:b], "ids": ids_per_doc}
                )


def encode(
    docs: DataFrame, tokenizer_path: str, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Tokenize each full text and return ``doc_id`` and the token ``ids``, without adding special tokens.

    Each distinct word in the corpus is encoded once. Every input row produces one output row, including
    duplicates and rows with a null id. Null and empty texts produce no tokens. Other columns are ignored, and
    an empty input produces no rows.
    """
    spark = docs.sparkSession
    tokenizer = spark.sparkContext.broadcast(BytePairTokenizer(tokenizer_path))

    def encode_words(words: pa.Array) -> pa.Array:
        return tokenizer.value.encode_words(words)

    texts = docs.select(col("doc_id").cast("long"), utf8_bytes("text").alias("text"))
    split = partial(_split_into_blocks, tokenizer=tokenizer, block_bytes=block_bytes)
    blocks = map_batches(
        texts, split, "doc_ids array<long>, words array<binary>, positions binary"
    )
    # Block membership depends on read order, so materialize the blocks to keep it stable across retries.
    blocks = stage_in_buckets(with_round_robin_key(blocks, "block"), "block")

    block_words = blocks.select("block", posexplode("words").alias("slot", "word"))
    encodings = (
        block_words.select("word")
        .distinct()
        .withColumn("ids", make_arrow_udf(encode_words, "binary")("word"))
    )
    word_table = stage_in_buckets(encodings, "word")
    encoded_block_words = block_words.join(word_table.hint("merge"), "word").select(
        "block", "slot", "ids"
    )
    bundles = map_batches(
        encoded_block_words, _bundle_by_block, "block long, parcel binary"
    )

    # Blocks are small but expensive to process, so adaptive query execution must not coalesce these partitions.
    grouped = bundles.repartition(get_shuffle_partitions(spark), "block").groupBy(
        "block"
    )
    bundles_by_block = grouped.agg(collect_list("parcel").alias("parcels"))
    blocks_with_bundles = blocks.drop("words").join(
        bundles_by_block.hint("merge"), "block", "left"
    )
    return map_batches(
        blocks_with_bundles, _assemble_token_ids, "doc_id long, ids array<int>"
    )


def _is_text_start(runs: pa.RecordBatch) -> np.ndarray:
    return runs["place"].to_numpy() == 0


def _concatenate_runs(batches: Batches, separator: bytes) -> Batches:
    """Concatenate each document's token runs into one row. The runs must be contiguous and in order."""
    for runs in rebatch_by_group(
        batches, _is_text_start, _TOKENS_PER_BATCH // TOKENS_PER_RUN
    ):
        boundaries = np.append(np.flatnonzero(_is_text_start(runs)), len(runs))
        text_bytes, run_offsets = unpack_binary_array(runs["spelled"].cast(pa.binary()))
        texts = binary_array(text_bytes, run_offsets[boundaries]).to_pylist()
        yield pa.record_batch(
            {
                "doc_id": runs["doc_id"].take(boundaries[:-1]),
                "ids": list_array(
                    runs["ids"].flatten(),
                    lengths_to_offsets(runs["ids"].value_lengths().to_numpy())[
                        boundaries
                    ],
                ),
                "text": pa.array(
                    [
                        text.removesuffix(separator).decode(errors="replace")
                        for text in texts
                    ]
                ),
            }
        )


def decode(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return ``doc_id``, ``ids`` and the decoded ``text``, including special tokens.

    Pieces are looked up with broadcast joins, whose size is bounded by the vocabulary. This preserves the token
    order of each row, so the text can be reassembled without a shuffle.

    Every input row produces one output row. Null and unknown token ids are skipped, a null array is treated as
    empty, and invalid UTF-8 is replaced with U+FFFD. Other columns are ignored.
    """
    tokenizer = BytePairTokenizer(tokenizer_path)
    pieces = encoded.sparkSession.createDataFrame(tokenizer.pieces())
    pieces = stage(
        pieces.select(
            "id", concat("piece", lit(tokenizer.piece_separator)).alias("piece")
        )
    )
    starts = sequence(lit(1), greatest(size("ids"), lit(1)), lit(TOKENS_PER_RUN))
    id_runs = transform(starts, lambda start: F.slice("ids", start, TOKENS_PER_RUN))
    ids = coalesce(col("ids").cast("array<int>"), array()).alias("ids")
    runs = encoded.select(col("doc_id").cast("long"), ids).select(
        "doc_id", posexplode(id_runs).alias("place", "ids")
    )
    for n in range(TOKENS_PER_RUN):
        runs = runs.join(
            broadcast(pieces.toDF(f"id_{n}", f"piece_{n}")),
            get("ids", n) == col(f"id_{n}"),
            "left",
        )
    run_bytes = concat(
        *(coalesce(f"piece_{n}", lit(b"")) for n in range(TOKENS_PER_RUN))
    )
    decoded_runs = runs.select("doc_id", "place", "ids", run_bytes.alias("spelled"))
    concatenate = partial(_concatenate_runs, separator=tokenizer.piece_separator)
    return map_batches(
        decoded_runs, concatenate, "doc_id long, ids array<int>, text string"
    )
