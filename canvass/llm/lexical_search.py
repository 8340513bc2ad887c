"""Top-k document retrieval for a set of text queries, using integer BM25 scoring.

Documents are sparse vectors of term *impacts*, queries are sparse vectors of term weights, and the score is their
inner product. Queries are broadcast in size-bounded blocks, so texts and postings are never shuffled: each task
searches its own partition using norm buckets, and only the per-partition top-k hits are merged.
"""

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    count_if,
    desc,
    explode,
    floor,
    length,
    lit,
    ln,
    pmod,
    size,
    xxhash64,
    zeroifnull,
)

from canvass.llm.arrays import extract_words, join_texts, list_array, is_run_start
from canvass.llm.frames import stage, staged
from canvass.llm.norm_buckets import TopKHits, SparseRows
from canvass.llm.tasks import Batches, map_batches, map_texts, slice_texts, utf8_bytes
from canvass.operators.ordering import top_k_per_group
from canvass.operators.reshape import union_all

# Approximate size of the terms in one query block. Only one block is broadcast at a time.
QUERY_BLOCK_BYTES = 32 * 1024**2
# Overhead of each query term in a block, in addition to its text.
_TERM_BYTES = 32
# Size of the document vectors that a task buffers and sorts by norm at a time.
SHARD_BYTES = 32 * 1024**2

# Terms consist of ASCII letters, ASCII digits and any non-ASCII characters.
_TERM_CHARS = (string.ascii_letters + string.digits).encode() + bytes(
    range(0x80, 0x100)
)
_IS_TERM_BYTE = bytes(byte in _TERM_CHARS for byte in range(256))

_TERM_COUNTS_SCHEMA = "doc_id long, n_terms long, terms array<int>, counts array<int>"


@dataclass(frozen=True)
class Bm25:
    """BM25 scoring formula. Parameters are integers so that scores are reproducible across machines.

    Attributes:
        k1_tenths: term frequency saturation parameter ``k1``, in tenths.
        b_percent: document length normalization parameter ``b``, in percent.
    """

    k1_tenths: int = 8
    b_percent: int = 90

    def __post_init__(self) -> None:
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                "k1 must not be negative, and b must lie between 0 and 100 percent"
            )

    def weight(self, doc_freq: Column, n_docs: int) -> Column:
        """Return a term's inverse document frequency (IDF), in thousandths."""
        return floor(1000 * ln(float(2 * n_docs + 2) / (2 * doc_freq + 1)))

    def length_factor(self, n_terms: Column, n_docs: int, total_terms: int) -> Column:
        """Return the length normalization factor, in percent. Uses decimals, as the product may overflow 64 bits."""
        scaled = n_terms.cast("decimal(18, 0)") * lit(self.b_percent * n_docs).cast(
            "decimal(19, 0)"
        )
        return (
            100
            - self.b_percent
            + call_function("div", scaled, lit(max(total_terms, 1)))
        )

    def impacts(self, term_freqs: np.ndarray, length_factors: np.ndarray) -> np.ndarray:
        """Return the saturated, length-normalized term frequencies, in millionths."""
        return (
            10**9 * term_freqs // (1000 * term_freqs + self.k1_tenths * length_factors)
        )


def _terms(texts: list[bytes]) -> pa.ListArray:
    joined, text_offsets = join_texts(texts, b" ")
    in_term = np.frombuffer(joined.translate(_IS_TERM_BYTE), bool)
    return extract_words(
        np.frombuffer(joined.lower(), np.uint8),
        text_offsets,
        is_run_start(in_term),
        in_term,
    )


def _count_terms(batches: Batches, vocabulary: Broadcast) -> Batches:
    """Yield each document's total term count, and the ids and frequencies of its in-vocabulary terms."""
    for docs in (
        batch[rows] for batch in batches for rows in slice_texts(batch["text"])
    ):
        terms, lookup_id = _terms(docs["text"].to_pylist()), vocabulary.value.get
        encoded = terms.values.dictionary_encode()
        term_ids = np.array(
            [
                lookup_id(term, -1)
                for term in encoded.dictionary.to_numpy(zero_copy_only=False)
            ],
            int,
        )
        term_ids = term_ids[encoded.indices.to_numpy()]
        keys, counts = np.unique_counts(
            (terms.value_parent_indices().to_numpy() << 32 | term_ids)[term_ids >= 0]
        )
        offsets = np.searchsorted(keys >> 32, np.arange(len(docs) + 1))
        yield pa.record_batch(
            {
                "doc_id": docs["doc_id"],
                "n_terms": terms.value_lengths().cast(pa.int64()),
                "terms": list_array((keys & 0xFFFFFFFF).astype(np.int32), offsets),
                "counts": list_array(counts.astype(np.int32), offsets),
            }
        )


def _iter_shards(batches: Batches, shard_bytes: int) -> Batches:
    buffered = []
    for batch in batches:
        buffered.append(batch)
        if sum(batch.nbytes for batch in buffered) >= shard_bytes:
            yield pa.concat_batches(buffered)
            buffered = []
    if buffered:
        yield pa.concat_batches(buffered)


def _search_partition(
    batches: Batches, block: Broadcast, k: int, formula: Bm25, shard_bytes: int
) -> Batches:
    """Yield the top-k hits for each query within one partition of documents."""
    item_ids, queries = block.value
    top_k = TopKHits(queries, k)
    for shard in _iter_shards(batches, shard_bytes):
        sizes = shard["terms"].value_lengths().to_numpy()
        counts = shard["counts"].flatten().to_numpy()
        impacts = formula.impacts(
            counts.astype(np.int64), np.repeat(shard["length_factor"].to_numpy(), sizes)
        )
        top_k.search(
            shard["doc_id"].to_numpy(),
            SparseRows(sizes, shard["terms"].flatten().to_numpy(), impacts),
        )
    hits = np.nonzero(top_k.scores)
    yield pa.record_batch(
        {
            "item_id": item_ids[hits[0]],
            "doc_id": top_k.ids[hits],
            "score": top_k.scores[hits],
        }
    )


def _iter_query_blocks(queries: DataFrame, block_bytes: int) -> Iterator[pa.Table]:
    """Yield distinct (``item_id``, ``term``) pairs in blocks of whole queries, collecting one block at a time."""
    term_col = explode(map_texts(_terms, "array<binary>", "text")).alias("term")
    with staged(
        queries.select(col("item_id").cast("long"), term_col).dropna().distinct()
    ) as pairs:
        n_bytes = pairs.agg(F.sum(length("term") + _TERM_BYTES)).first()[0] or 1
        n_blocks = math.ceil(n_bytes / block_bytes)
        for block_id in range(n_blocks):
            yield pairs.filter(
                pmod(xxhash64("item_id"), lit(n_blocks)) == block_id
            ).toArrow().sort_by("item_id")


def _rank_for_block(
    texts: DataFrame, block: pa.Table, k: int, formula: Bm25, shard_bytes: int
) -> DataFrame:
    sc = texts.sparkSession.sparkContext
    terms = block["term"].combine_chunks().dictionary_encode()
    vocabulary = sc.broadcast(
        {term: term_id for term_id, term in enumerate(terms.dictionary.to_pylist())}
    )
    with staged(
        map_batches(
            texts, partial(_count_terms, vocabulary=vocabulary), _TERM_COUNTS_SCHEMA
        )
    ) as counts_df:
        n_docs, total_terms = counts_df.agg(
            count_if(col("n_terms") > 0), zeroifnull(F.sum("n_terms"))
        ).first()
        per_term = counts_df.select(explode("terms").alias("term")).groupBy("term")
        idf_table = per_term.agg(
            formula.weight(count("*"), n_docs).alias("weight")
        ).toArrow()
        weights = np.zeros(len(terms.dictionary), np.int64)
        term_ids = terms.indices.to_numpy()
        weights[idf_table["term"].to_numpy()] = idf_table["weight"].to_numpy()

        item_ids, sizes = np.unique_counts(block["item_id"].to_numpy())
        queries = sc.broadcast(
            (item_ids, SparseRows(sizes, term_ids, weights[term_ids]))
        )
        length_factor = formula.length_factor(col("n_terms"), n_docs, total_terms)
        vectors = counts_df.filter(size("terms") > 0).withColumn(
            "length_factor", length_factor
        )
        search = partial(
            _search_partition,
            block=queries,
            k=k,
            formula=formula,
            shard_bytes=shard_bytes,
        )
        hits = map_batches(vectors, search, "item_id long, doc_id long, score long")
        ranked = stage(top_k_per_group(hits, ["item_id"], [desc("score"), "doc_id"], k))
    for broadcast_var in (vocabulary, queries):
        broadcast_var.unpersist()
    return ranked.select("item_id", col("standing").alias("rank"), "doc_id", "score")


def rank_documents(
    docs: DataFrame,
    queries: DataFrame,
    k: int,
    formula: Bm25 = Bm25(),
    block_bytes: int = QUERY_BLOCK_BYTES,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return the exact top ``k`` documents with a positive score for each query, or all of them if there are fewer.

    ``docs`` needs ``doc_id`` and ``text`` columns, and ``queries`` needs ``item_id`` and ``text``. Other columns and
    rows with a null id are ignored. Texts are tokenized in full, without truncation: A to Z are lowercased, and any
    non-alphanumeric ASCII character is a delimiter. A null or empty text has no terms, so it never matches and is
    excluded from the document count. If either input is empty, the result is empty.

    Rows with the same ``item_id`` form one query, whose terms are deduplicated. ``docs`` is not deduplicated, so a
    duplicate row counts twice in the corpus statistics and can occupy two ranks.

    Returns:
        ``item_id``, 1-based ``rank``, ``doc_id`` and ``score``. Ties are broken by ascending id.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    texts = docs.select(
        col("doc_id").cast("long"), utf8_bytes("text").alias("text")
    ).dropna(subset="doc_id")
    blocks = _iter_query_blocks(queries, block_bytes)
    return union_all(
        _rank_for_block(texts, block, k, formula, shard_bytes) for block in blocks
    )
