"""Remove passages duplicated across documents, using a sparse word-level suffix array.

A *window* is any run of ``min_words`` words. A word is removed if and only if it lies in a window that also occurs
in an earlier document. Each window selects an *anchor* based only on its content: the start of its minimizer, the
n-gram with the smallest hash (Roberts et al., 2004). Identical windows select the same anchor, so only the suffixes
at anchors, about one in eighteen, need to be sorted. An anchor's *context* is the union of the windows that select
it. Matches are extended left and right up to the context boundaries, and overlapping matches from consecutive
anchors are merged into passages.

Suffixes are sorted in two passes. The first uses only digests to identify suffixes that have no possible match or
fully duplicate an earlier one. The second, in :mod:`canvass.llm.suffix_matching`, sorts the remainder (such as
suffixes at passage boundaries) by their words. The texts are bucketed once and intermediate results are joined
back to them, which avoids shuffling the texts again.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    crc32,
    inline,
    struct,
    when,
)

from canvass.llm.arrays import (
    HASH_MULTIPLIER,
    hash_ngrams,
    hash_words,
    list_array,
    lengths_to_offsets,
    is_run_start,
)
from canvass.llm.frames import get_shuffle_partitions, stage, stage_in_buckets, staged
from canvass.llm.suffix_matching import (
    ANCHOR_FIELDS,
    IS_WORD_BYTE,
    MAX_GROUP_SIZE,
    SUFFIX_FIELDS,
    SuffixMatcher,
    extract_context,
    split_words,
)
from canvass.llm.tasks import (
    Batches,
    make_arrow_udf,
    map_batches,
    map_texts,
    slice_texts,
    utf8_bytes,
)
from canvass.sources.tables import to_ddl

MIN_WORDS = 50

# Composite key that distinguishes documents even when different texts share an id.
_DOC_KEY_COLUMNS = ["doc_id", "version"]
_ANCHOR_POSITION_FIELDS = {
    name: dtype for name, dtype in ANCHOR_FIELDS.items() if name not in _DOC_KEY_COLUMNS
}
_ANCHORS_TYPE = f"array<struct<{to_ddl(_ANCHOR_POSITION_FIELDS)}, digest long>>"
_PASSAGES_TYPE = "array<struct<start: int, end: int>>"


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _hash_word_ranges(
    ngram_hashes: np.ndarray, starts: np.ndarray, lengths: np.ndarray, ngram_size: int
) -> np.ndarray:
    """Hash each word range by combining the hashes of the n-grams that cover it."""
    digests = lengths.astype(np.uint64)
    for offset in range(0, lengths.max(initial=0), ngram_size):
        digests = (digests ^ digests >> 29) * HASH_MULTIPLIER + ngram_hashes[
            starts + np.minimum(offset, lengths - ngram_size)
        ]
    return digests


def _find_first_occurrences(
    context_keys: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, pa.ListArray]:
    """Return the index of each context's first anchor and the relative offsets of its duplicates (null if none)."""
    _, unique_idx, inverse_idx = np.unique(
        context_keys, return_index=True, return_inverse=True
    )
    first_idx = unique_idx[inverse_idx]
    duplicate_idx = np.flatnonzero(first_idx != np.arange(len(context_keys)))
    duplicate_idx = duplicate_idx[np.argsort(first_idx[duplicate_idx], kind="stable")]
    unique_idx = np.sort(unique_idx)
    n_duplicates = np.bincount(first_idx[duplicate_idx], minlength=len(context_keys))[
        unique_idx
    ]
    distances = (positions[duplicate_idx] - positions[first_idx[duplicate_idx]]).astype(
        np.int32
    )
    return unique_idx, pa.ListArray.from_arrays(
        lengths_to_offsets(n_duplicates), distances, mask=pa.array(n_duplicates == 0)
    )


def _extract_anchors(
    texts: list[bytes], min_words: int, within_documents: bool = False
) -> pa.ListArray:
    """Extract each text's anchors.

    Unless ``within_documents`` is set, identical contexts in a text are kept or removed together and share one entry.
    """
    words = split_words(texts)
    ngram_size = SuffixMatcher(min_words).gram_words
    text_idx = words.value_parent_indices().to_numpy()
    text_offsets = words.offsets.to_numpy()
    ngram_hashes = hash_ngrams(hash_words(words.values), ngram_size)
    # Pack the position into the low bits so that hash ties resolve to the leftmost n-gram.
    minimizers = _sliding_minimum(
        ngram_hashes.view(np.int64) >> 32 << 32 | np.arange(len(ngram_hashes)),
        min_words - ngram_size + 1,
    )
    windows = np.flatnonzero(text_idx[: len(minimizers)] == text_idx[min_words - 1 :])
    window_anchors = minimizers[windows] & 0xFFFFFFFF
    is_first = is_run_start(window_anchors)
    anchors = window_anchors[is_first]
    starts = windows[is_first]
    ends = windows[np.roll(is_first, -1)] + min_words
    digests = _hash_word_ranges(ngram_hashes, starts, ends - starts, ngram_size).view(
        np.int64
    )

    unique_idx, duplicate_offsets = _find_first_occurrences(
        anchors if within_documents else digests + text_idx[anchors], anchors
    )
    extents = {
        "place": anchors - text_offsets[text_idx[anchors]],
        "n_before": anchors - starts,
        "n_from": ends - anchors,
    }
    fields = {
        name: values[unique_idx].astype(np.int32) for name, values in extents.items()
    }
    fields |= {
        "twins": duplicate_offsets,
        "gram": ngram_hashes[anchors[unique_idx]].view(np.int64),
        "digest": digests[unique_idx],
    }
    return list_array(
        pa.record_batch(fields).to_struct_array(),
        np.searchsorted(anchors[unique_idx], text_offsets),
    )


def _compare_digests(batches: Batches, matching: SuffixMatcher) -> Batches:
    """Filter sorted anchors to full-context duplicates (``is_repeat``) and those needing word-level comparison.

    Word-level comparison is needed when an n-gram has several contexts, or may have more in an adjacent batch.
    """
    for batch in batches:
        is_new_ngram = is_run_start(batch["gram"].to_numpy())
        is_new_context = is_new_ngram | is_run_start(batch["digest"].to_numpy())
        ngram_idx = np.cumsum(is_new_ngram) - 1
        order_keys = matching.ages(batch)
        is_repeat = (
            order_keys > order_keys[is_new_context][np.cumsum(is_new_context) - 1]
        )
        is_unresolved = np.bincount(ngram_idx, is_new_context) > 1
        is_unresolved[[0, -1]] = True
        yield batch.select(list(ANCHOR_FIELDS)).append_column(
            "is_repeat", is_repeat
        ).filter(is_repeat | is_unresolved[ngram_idx])


def _extract_suffixes(batches: Batches) -> Batches:
    """Explode each document's anchors into rows and attach their context words."""
    for docs in (
        batch[rows] for batch in batches for rows in slice_texts(batch["text"])
    ):
        anchors = pa.RecordBatch.from_struct_array(docs["anchors"].flatten())
        extents = zip(
            *(
                anchors[name].to_numpy().tolist()
                for name in ("place", "n_before", "n_from")
            )
        )
        contexts = []
        for text, n_anchors in zip(
            docs["text"].to_pylist(), docs["anchors"].value_lengths().to_pylist()
        ):
            words = text.split()
            contexts += [
                extract_context(words, *next(extents)) for _ in range(n_anchors)
            ]
        doc_keys = docs.select(_DOC_KEY_COLUMNS).take(
            docs["anchors"].value_parent_indices()
        )
        context_columns = [pa.array(side, pa.binary()) for side in zip(*contexts)]
        yield pa.record_batch(
            [*doc_keys.columns, *anchors.columns, *context_columns],
            names=list(SUFFIX_FIELDS),
        )


def _merge_repeats(repeats: pa.Array) -> pa.Array:
    """Merge the repeated ranges around each document's anchors and their duplicates into passages."""
    anchors = repeats.flatten()
    # Pack the row index into the high bits so that ranges from different documents never merge.
    positions = (
        repeats.value_parent_indices().to_numpy() << 32
        | anchors.field("place").to_numpy()
    )
    ranges = np.stack(
        [
            positions - anchors.field("n_before").to_numpy(),
            positions + anchors.field("n_from").to_numpy(),
        ]
    )
    duplicate_offsets = anchors.field("twins")
    anchor_idx = np.repeat(
        np.arange(len(duplicate_offsets)),
        duplicate_offsets.value_lengths().fill_null(0).to_numpy(),
    )
    starts, ends = np.sort(
        np.hstack(
            [ranges, ranges[:, anchor_idx] + duplicate_offsets.flatten().to_numpy()]
        )
    )
    is_passage_start = starts > np.append(-1, ends)[:-1]
    bounds = np.stack([starts[is_passage_start], ends[np.roll(is_passage_start, -1)]])
    passages = pa.StructArray.from_arrays(
        list((bounds & 0xFFFFFFFF).astype(np.int32)), ["start", "end"]
    )
    return list_array(
        passages, np.searchsorted(bounds[0] >> 32, np.arange(len(repeats) + 1))
    )


def _group_anchors_by_document(anchors: DataFrame) -> DataFrame:
    """Return one row per document with its distinct ``anchors``."""
    return anchors.groupBy(*_DOC_KEY_COLUMNS).agg(
        collect_set(struct(*_ANCHOR_POSITION_FIELDS)).alias("anchors")
    )


def _find_passages(texts: DataFrame, matching: SuffixMatcher) -> DataFrame:
    """Return the repeated ``passages`` of each document that has any."""
    extract_fn = partial(
        _extract_anchors,
        min_words=matching.min_words,
        within_documents=matching.within_documents,
    )
    sort_columns = ["gram", "digest", "doc_id", "place"]
    with staged(
        texts.select(
            *_DOC_KEY_COLUMNS, inline(map_texts(extract_fn, _ANCHORS_TYPE, "text"))
        )
    ) as anchors:
        sorted_anchors = anchors.repartitionByRange(*sort_columns).sortWithinPartitions(
            *sort_columns
        )
        compare_fn = partial(_compare_digests, matching=matching)
        candidates = stage(
            map_batches(
                sorted_anchors,
                compare_fn,
                f"{to_ddl(ANCHOR_FIELDS)}, is_repeat boolean",
            )
        )
    unresolved_docs = texts.join(
        _group_anchors_by_document(candidates.filter("NOT is_repeat")).hint(
            "shuffle_hash"
        ),
        _DOC_KEY_COLUMNS,
    )
    matches = matching.repeats(
        map_batches(unresolved_docs, _extract_suffixes, to_ddl(SUFFIX_FIELDS))
    )
    repeats = _group_anchors_by_document(
        candidates.filter("is_repeat").drop("is_repeat").unionByName(matches)
    )
    return repeats.select(
        *_DOC_KEY_COLUMNS,
        make_arrow_udf(_merge_repeats, _PASSAGES_TYPE)("anchors").alias("passages"),
    )


def _remove_passages(text: bytes, passages: pa.StructArray) -> bytes:
    in_word = np.frombuffer(text.translate(IS_WORD_BYTE), bool)
    word_starts = np.append(np.flatnonzero(in_word & is_run_start(in_word)), len(text))
    bounds = [0, *word_starts[np.column_stack(passages.flatten())].ravel(), len(text)]
    return b"".join(text[start:end] for start, end in zip(bounds[::2], bounds[1::2]))


def _remove_passages_batch(texts: pa.Array, passages: pa.Array) -> pa.Array:
    cleaned_texts = [
        _remove_passages(text.as_py(), spans.values) if spans.is_valid else None
        for text, spans in zip(texts, passages)
    ]
    return pa.array(cleaned_texts, pa.binary())


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    within_documents: bool = False,
    passages_column: str | None = "removed_passages",
    keep_emptied: bool = True,
    max_group: int = MAX_GROUP_SIZE,
) -> DataFrame:
    """Remove from ``text`` every passage of at least ``min_words`` words that also occurs under a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared exactly, ignoring the whitespace between them. Each passage
    is removed with its trailing whitespace, and all other bytes are preserved. With ``within_documents``, a
    passage is also removed if another occurrence starts earlier in the same document.

    All columns and rows are preserved, except that rows with every word removed are dropped when ``keep_emptied``
    is false. ``passages_column`` is added or replaced, and holds the ``start`` and exclusive ``end`` of each removed
    passage as zero-based word offsets. Null, empty and short texts, and rows with a null id, are unchanged. Rows
    that share an id count as one document, so duplicate rows get the same result. Empty input returns no rows.
    ``max_group`` limits the work per task and does not affect the result.
    """
    matcher = SuffixMatcher(min_words, within_documents, max_group)
    key_columns = [
        col("doc_id").cast("long").alias("doc_id"),
        crc32(utf8_bytes("text")).alias("version"),
    ]
    keyed_docs = docs.select(*key_columns, struct("*").alias("row"))
    bucketed_docs = stage_in_buckets(
        keyed_docs.repartition(
            get_shuffle_partitions(docs.sparkSession), *_DOC_KEY_COLUMNS
        ),
        *_DOC_KEY_COLUMNS,
    )
    texts = bucketed_docs.select(
        *_DOC_KEY_COLUMNS, col("row.text").cast("binary").alias("text")
    ).dropna()
    docs_with_passages = bucketed_docs.join(
        _find_passages(texts, matcher).hint("shuffle_hash"), _DOC_KEY_COLUMNS, "left"
    )
    cleaned_text = make_arrow_udf(_remove_passages_batch, "binary")(
        when(col("passages").isNotNull(), utf8_bytes("row.text")), "passages"
    )
    cleaned_docs = docs_with_passages.select(
        "row", "passages", cleaned_text.cast("string").alias("kept")
    )
    if not keep_emptied:
        cleaned_docs = cleaned_docs.filter(
            col("kept").isNull() | col("kept").rlike(r"\S")
        )
    row = col("row").withField("text", coalesce("kept", "row.text"))
    if passages_column:
        row = row.withField(passages_column, coalesce("passages", array()))
    return cleaned_docs.select(row.alias("row")).select("row.*")
