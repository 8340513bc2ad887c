"""Predefined corpus queries. Each takes a Spark session and the input folder, and processes a full table.

The input tables are ``documents`` (doc_id, text, source), ``labels`` (doc_id, quality, toxic), ``benchmark``
(item_id, text), ``embeddings`` (vec_id, embedding) and ``pages`` (page_id, url, html). Tokenizer files are loaded
from ``tokenizer_folder``, which defaults to the ``TOKENIZER_DIR`` environment variable.
"""

import os

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    col,
    concat_ws,
    crc32,
    format_string,
    lit,
    sha2,
    size,
)

from canvass.llm import (
    bpe,
    filter_audit,
    maxscore,
    packing,
    passages,
    sentence_pieces,
    simhash,
    url_filter,
    warc,
)
from canvass.llm.lexical_search import rank_documents
from canvass.llm.one_bit_codes import OneBitIndex
from canvass.llm.quality import QualityModel
from canvass.llm.token_counts import count_tokens
from canvass.sources import files
from canvass.sources.inputs import input_path

NEIGHBOURS = 5
QUERY_SAMPLE_INTERVAL = 50

HITS_PER_ITEM = 10

FOLDS = 5
MIN_QUALITY = 0.3

WORD_TOKENIZER = "word_bpe_49k.json"
TOKEN_LIMIT = 2048

PIECE_MODEL = "piece_bpe_32k.model"

PACKING_TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 1024
END_ID = 2

WARC_SEGMENT_BYTES = 16 * 1024

URL_RULES = (
    {"verdict": "block", "host": "net", "path": "/"},
    {"verdict": "allow", "host": "example.net", "path": "/en/"},
    {"verdict": "block", "host": "example.com", "path": "/de/"},
    {"verdict": "allow", "host": "org", "path": "/fr/"},
)


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read an input table from Parquet."""
    return spark.read.parquet(input_path(folder, table))


def _tokenizer_path(name: str, tokenizer_folder: str | None) -> str:
    if not (folder := tokenizer_folder or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(f"name the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(folder, name)


def _is_query_vector() -> Column:
    return col("vec_id") % QUERY_SAMPLE_INTERVAL == 0


def top_inner_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return the exact top 5 neighbours of every 50th embedding by inner product, quantizing in steps of 1/256."""
    terms = maxscore.quantized_terms(col("embedding"), 256)
    vectors = read(spark, folder, "embeddings").select("vec_id", terms.alias("terms"))
    return maxscore.top_inner_products(
        vectors, vectors.filter(_is_query_vector()), NEIGHBOURS
    )


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Return the approximate top 5 neighbours of every 50th embedding by cosine similarity."""
    vectors = read(spark, folder, "embeddings")
    return OneBitIndex.build(vectors).nearest(
        vectors.filter(_is_query_vector()), NEIGHBOURS
    )


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Return the exact top 10 documents by BM25 score for each benchmark item."""
    return rank_documents(
        read(spark, folder, "documents"),
        read(spark, folder, "benchmark"),
        HITS_PER_ITEM,
    )


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """Report per source what the length, repetition, uppercase, symbol and duplicate filters remove in every order."""
    filters = [
        filter_audit.has_fewer_words(50),
        filter_audit.has_few_distinct_words(percent=65),
        filter_audit.has_many_capitals(percent=5),
        filter_audit.has_any_of("#$%&*|"),
    ]
    masks = filter_audit.compute_failure_masks(
        read(spark, folder, "documents"), filters
    )
    return filter_audit.audit_filter_orders(
        masks, "ABCDE", read(spark, folder, "labels")
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's probability of being good, excluding the 20% ``held_out`` split from training."""
    docs = read(spark, folder, "documents")
    is_held_out = crc32(col("doc_id").cast("string")) % FOLDS == 0
    model = QualityModel.fit(docs, read(spark, folder, "labels").filter(~is_held_out))
    scored_docs = docs.select(
        "doc_id", is_held_out.alias("held_out"), model.score("text").alias("score")
    )
    return scored_docs.withColumn(
        "predicted", (col("score") >= MIN_QUALITY).cast("int")
    )


def warc_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write pages to WARC archives with payload deduplication, then read them back and return the payload index."""
    archive_path = f"{files.create_scratch_folder(spark)}/archives"
    warc.write_archives(
        read(spark, folder, "pages"),
        archive_path,
        segment_bytes=WARC_SEGMENT_BYTES,
        rename=False,
    )
    index = warc.build_payload_index(warc.read_archives(spark, archive_path))
    return index.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def token_counts(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds a 2,048-token context window."""
    counts = count_tokens(
        read(spark, folder, "documents"),
        _tokenizer_path(WORD_TOKENIZER, tokenizer_folder),
    )
    return counts.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)


def training_pieces(docs: DataFrame, tokenizer_folder: str | None = None) -> DataFrame:
    """Tokenize documents into pieces of at most 1,024 token ``ids``, each with a CRC32 checksum of its ids."""
    pieces = packing.tokenize_into_pieces(
        docs,
        _tokenizer_path(PACKING_TOKENIZER, tokenizer_folder),
        SEQUENCE_TOKENS,
        END_ID,
    )
    return pieces.withColumn("ids_crc32", crc32("ids"))


def packed_pieces(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Pack document pieces into 1,024-token training sequences and return each piece's position."""
    pieces = training_pieces(read(spark, folder, "documents"), tokenizer_folder)
    return packing.pack_pieces(pieces.drop("ids"), SEQUENCE_TOKENS)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages of 50 or more words that occur in an earlier document, and report the removed spans."""
    deduplicated_docs = passages.remove_repeated_passages(
        read(spark, folder, "documents").select("doc_id", "text")
    )
    n_removed = aggregate(
        "removed_passages",
        lit(0).cast("long"),
        lambda acc, span: acc + span.end - span.start,
    )
    return deduplicated_docs.withColumn("n_words_removed", n_removed)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash and the first document in its connected component (Hamming distance <= 2)."""
    components = simhash.near_duplicate_components(read(spark, folder, "documents"))
    return components.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def _compute_digests(decoded: DataFrame, separator: str) -> DataFrame:
    return decoded.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(separator, col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        sha2("text", 256).alias("decoded_sha256"),
    )


def bpe_round_trip(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Return each document's BPE token count and SHA-256 digests of its token ids and decoded text."""
    path = _tokenizer_path(WORD_TOKENIZER, tokenizer_folder)
    return _compute_digests(
        bpe.decode(bpe.encode(read(spark, folder, "documents"), path), path), " "
    )


def sentencepiece_round_trip(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token count and SHA-256 digests of its token ids and decoded text."""
    path = _tokenizer_path(PIECE_MODEL, tokenizer_folder)
    return _compute_digests(
        sentence_pieces.round_trip(read(spark, folder, "documents"), path), ","
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each page as allowed or blocked by URL rules, falling back to the ``blocked_urls`` table if present."""
    rules = spark.createDataFrame(pa.Table.from_pylist(list(URL_RULES)))
    blocklist = (
        read(spark, folder, "blocked_urls")
        if files.count(spark, input_path(folder, "blocked_urls"))
        else None
    )
    pages = read(spark, folder, "pages").select("page_id", "url")
    return url_filter.classify_urls(pages, rules, listed=blocklist).drop("url")
