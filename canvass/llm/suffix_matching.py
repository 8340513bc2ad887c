"""Find repeated word windows by sorting suffixes, comparing neighbours and extending matches in both directions.

Suffixes can only match within a *group*, meaning those that start with the same n-gram. Large groups are range
partitioned and sorted across tasks. Each slice of the sorted suffixes fully resolves the groups it contains entirely.
For a group that crosses a slice boundary, the slice reports the repeats it can find and defers the remaining windows
to the next pass. That pass regroups them by a longer n-gram, shared by only a few consecutive windows. A skewed group
of distinct windows therefore splits up, while a group of identical windows shrinks to one window per slice. No pass
requires a join.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64, zeroifnull

from canvass.llm.arrays import (
    extract_words,
    join_texts,
    positions_in_runs,
    is_run_start,
)
from canvass.llm.frames import get_shuffle_partitions, stage
from canvass.llm.tasks import Batches, map_batches, rebatch_by_group
from canvass.operators.reshape import union_all
from canvass.sources.tables import to_ddl

# Groups with more suffixes than this are sorted across tasks.
MAX_GROUP_SIZE = 1000
# Slice size as a multiple of the maximum group size. Each pass also divides the windows per n-gram by this factor.
_GROWTH_FACTOR = 4

# An anchor's context has ``n_before`` words before its position (``place``) and ``n_from`` words starting there.
# ``twins`` lists the relative offsets at which the same context recurs in the text.
ANCHOR_FIELDS = {
    "doc_id": "long",
    "version": "long",
    "place": "int",
    "n_before": "int",
    "n_from": "int",
    "twins": "array<int>",
    "gram": "long",
}
SUFFIX_FIELDS = {**ANCHOR_FIELDS, "before": "binary", "suffix": "binary"}

IS_WORD_BYTE = bytes(not int.to_bytes(byte).isspace() for byte in range(256))


def split_words(texts: list[bytes]) -> pa.ListArray:
    """Split each text into words on ASCII whitespace."""
    joined, text_offsets = join_texts(texts, b" ")
    in_word = np.frombuffer(joined.translate(IS_WORD_BYTE), bool)
    return extract_words(
        np.frombuffer(joined, np.uint8), text_offsets, is_run_start(in_word), in_word
    )


def extract_context(
    words: list[bytes], position: int, n_before: int, n_from: int
) -> tuple[bytes, bytes]:
    """Return the ``n_before`` words before ``position`` in reverse order, and the ``n_from`` words starting there.

    Every word is followed by a space, so that texts with the same leading words are adjacent in byte order.
    """
    before = words[position - n_before : position][::-1]
    suffix = words[position : position + n_from]
    return b" ".join([*before, b""]), b" ".join([*suffix, b""])


def _common_prefix_lengths(texts: pa.Array, grams: np.ndarray) -> np.ndarray:
    """Return the number of leading words each text shares with the previous one, or -1 if their n-grams differ."""
    words = split_words(texts.to_pylist())
    lengths = words.value_lengths().to_numpy()
    # Padding values alternate between rows so that they never match.
    matrix = np.repeat(
        -1 - np.arange(len(texts), dtype=np.int32)[:, None] % 2,
        lengths.max() + 1,
        axis=1,
    )
    word_ids = words.values.dictionary_encode().indices.to_numpy()
    matrix[words.value_parent_indices().to_numpy(), positions_in_runs(lengths)] = (
        word_ids
    )
    return np.where(
        is_run_start(grams),
        -1,
        np.append(0, (matrix[1:] != matrix[:-1]).argmax(axis=1)),
    )


def _replace_columns(suffixes: pa.RecordBatch, **columns: object) -> pa.RecordBatch:
    replacements = {
        name: pa.array(column, suffixes[name].type) for name, column in columns.items()
    }
    return pa.record_batch(
        {name: replacements.get(name, suffixes[name]) for name in SUFFIX_FIELDS}
    )


@dataclass(frozen=True)
class SuffixMatcher:
    """Finds windows of ``min_words`` words that repeat an earlier window.

    A window is identified by its *reach*: the number of its words that precede its anchor.

    Attributes:
        within_documents: whether to also match windows that start earlier in the same document.
    """

    min_words: int
    within_documents: bool = False
    max_group: int = MAX_GROUP_SIZE

    def __post_init__(self) -> None:
        if self.min_words < 1 or self.max_group < _GROWTH_FACTOR:
            raise ValueError(
                f"min_words must be at least 1, and max_group at least {_GROWTH_FACTOR}"
            )

    @property
    def gram_words(self) -> int:
        """The length of the n-grams from which a window's anchor is selected."""
        return max(1, self.min_words // 3)

    @property
    def _n_reaches(self) -> int:
        return self.min_words - self.gram_words + 1

    def ages(self, anchors: pa.RecordBatch) -> np.ndarray:
        """Return order keys that are smaller for earlier anchors and equal for those that cannot repeat each other."""
        doc_ranks = np.unique_inverse(anchors["doc_id"].to_numpy()).inverse_indices
        return doc_ranks << 32 | anchors["place"].to_numpy() * self.within_documents

    def repeats(self, suffixes: DataFrame) -> DataFrame:
        """Return the anchors of suffixes that have repeated windows, with each context trimmed to those windows."""
        pending = stage(suffixes)
        matches = []
        n_sharing = self._n_reaches
        while True:
            n_suffixes, largest_group_size = self._sizes(pending)
            if largest_group_size <= self.max_group:
                matches.append(
                    self._sort_and_compare(pending.repartition("gram"), None)
                )
                return union_all(matches).select(*ANCHOR_FIELDS)
            n_sharing = math.ceil(n_sharing / _GROWTH_FACTOR)
            n_partitions = min(
                math.ceil(n_suffixes / (_GROWTH_FACTOR * self.max_group)),
                get_shuffle_partitions(pending.sparkSession),
            )
            partitioned = pending.repartitionByRange(
                n_partitions, "gram", "suffix", "before", "doc_id", "place"
            )
            compared = stage(self._sort_and_compare(partitioned, n_sharing))
            matches.append(compared.filter("suffix IS NULL"))
            pending = compared.filter("suffix IS NOT NULL")

    def _sizes(self, suffixes: DataFrame) -> tuple[int, int]:
        """Count the suffixes in total and in the largest group. Duplicates with the same order key count once."""
        order_columns = ["doc_id", "place"] if self.within_documents else ["doc_id"]
        group_sizes = (
            suffixes.select("gram", xxhash64(*order_columns, "before", "suffix"))
            .distinct()
            .groupBy("gram")
            .count()
        )
        return group_sizes.agg(
            zeroifnull(F.sum("count")), zeroifnull(F.max("count"))
        ).first()

    def _sort_and_compare(
        self, partitioned: DataFrame, n_sharing: int | None
    ) -> DataFrame:
        sorted_suffixes = partitioned.sortWithinPartitions("gram", "suffix", "before")
        return map_batches(
            sorted_suffixes,
            partial(self._compare, n_sharing=n_sharing),
            to_ddl(SUFFIX_FIELDS),
        )

    def _compare(self, batches: Batches, n_sharing: int | None) -> Batches:
        """Yield the matches, with null ``before`` and ``suffix``, and the suffixes deferred to the next pass.

        On the final pass (``n_sharing`` is None), groups must not be split across partitions.
        """
        n_rows = _GROWTH_FACTOR * self.max_group
        if n_sharing:
            rebatched = rebatch_by_group(
                batches, lambda batch: np.ones(len(batch), bool), n_rows
            )
            slices = (
                batch[start : start + n_rows]
                for batch in rebatched
                for start in range(0, len(batch), n_rows)
            )
        else:
            slices = rebatch_by_group(
                batches, lambda batch: is_run_start(batch["gram"].to_numpy()), n_rows
            )
        for suffixes in slices:
            is_repeat = self._extend_matches(suffixes)
            rows = np.flatnonzero(is_repeat.any(axis=1))
            n_before = self._n_reaches - 1 - is_repeat[rows, ::-1].argmax(axis=1)
            n_from = self.min_words - is_repeat[rows].argmax(axis=1)
            nulls = [None] * len(rows)
            yield _replace_columns(
                suffixes.take(rows),
                n_before=n_before,
                n_from=n_from,
                before=nulls,
                suffix=nulls,
            )
            if n_sharing:
                yield self._regrouped(suffixes, is_repeat, n_sharing)

    def _extend_matches(self, suffixes: pa.RecordBatch) -> np.ndarray:
        """Return a mask, indexed by sorted suffix and reach, of the windows that repeat one from an earlier suffix.

        Suffixes share a window if they fall in the same run of neighbours with enough common words to the right of
        the anchor and, when sorted by left context instead, in the same run with enough common words to the left.
        """
        grams = suffixes["gram"].to_numpy()
        order_keys = self.ages(suffixes)
        left_order = pc.sort_indices(
            suffixes, [("gram", "ascending"), ("before", "ascending")]
        ).to_numpy()
        lcp_right = _common_prefix_lengths(suffixes["suffix"], grams)
        lcp_left = _common_prefix_lengths(suffixes["before"].take(left_order), grams)
        rank_left = np.argsort(left_order)

        is_repeat = np.zeros((len(suffixes), self._n_reaches), bool)
        for reach in range(lcp_left.max() + 1):
            starts_right = lcp_right < self.min_words - reach
            starts_left = lcp_left < reach
            is_singleton = (
                starts_right & np.roll(starts_right, -1)
                | (starts_left & np.roll(starts_left, -1))[rank_left]
            )
            rows = np.flatnonzero(~is_singleton)
            run_keys = (
                np.cumsum(starts_right)[rows] << 32
                | np.cumsum(starts_left)[rank_left[rows]]
            )
            windows, window_indices = np.unique(run_keys, return_inverse=True)
            earliest = np.full(len(windows), order_keys.max())
            np.minimum.at(earliest, window_indices, order_keys[rows])
            is_repeat[rows, reach] = order_keys[rows] > earliest[window_indices]
        return is_repeat

    def _regrouped(
        self, suffixes: pa.RecordBatch, is_repeat: np.ndarray, n_sharing: int
    ) -> pa.RecordBatch:
        """Regroup the unresolved windows of a slice's first and last groups, one suffix per ``n_sharing`` reaches."""
        grams = suffixes["gram"].to_numpy()
        reaches = np.arange(self._n_reaches)
        n_before, n_from = (
            suffixes[name].to_numpy()[:, None] for name in ("n_before", "n_from")
        )
        is_window = (reaches <= n_before) & (self.min_words - reaches <= n_from)
        rows, reaches = np.nonzero(
            is_window & ~is_repeat & np.isin(grams, grams[[0, -1]])[:, None]
        )
        is_first = is_run_start(rows) | is_run_start(reaches // n_sharing)
        parents = suffixes.take(rows[is_first])
        min_reaches = reaches[is_first]
        max_reaches = reaches[np.roll(is_first, -1)]

        columns = {"gram": [], "before": [], "suffix": []}
        contexts = (parents[name].to_pylist() for name in ("before", "suffix"))
        for before, suffix, low, high in zip(
            *contexts, min_reaches.tolist(), max_reaches.tolist()
        ):
            words = before.split()[::-1] + suffix.split()
            position = before.count(b" ")
            base_reach = low - low % n_sharing
            shared_words = words[
                position
                - base_reach : position
                + self.min_words
                - min(base_reach + n_sharing, self._n_reaches)
                + 1
            ]
            gram = (
                xxhash.xxh3_64_intdigest(b" ".join(shared_words), seed=base_reach) >> 1
            )
            for column, value in zip(
                columns.values(),
                (gram, *extract_context(words, position, high, self.min_words - low)),
            ):
                column.append(value)
        return _replace_columns(
            parents,
            n_before=max_reaches,
            n_from=self.min_words - min_reaches,
            **columns,
        )
