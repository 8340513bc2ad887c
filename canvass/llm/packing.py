"""Packing of tokenized documents into fixed-capacity training sequences, using the minimum bin slack heuristic.

Based on Gupta and Ho, "A New Heuristic Algorithm for the One-dimensional Bin-packing Problem" (1999). Pieces of equal
length are interchangeable, so all sequences are planned from a histogram of piece lengths. The plan covers the
whole corpus, but its size depends only on the capacity.
"""

from collections import Counter
from collections.abc import Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    least,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from canvass.llm.arrays import (
    binary_array,
    unpack_binary_array,
    lengths_to_offsets,
    positions_in_runs,
)
from canvass.llm.frames import get_shuffle_partitions, stage
from canvass.llm.tasks import Batches, map_batches, iter_text_blocks, utf8_bytes
from canvass.llm.tokenizer import BytePairTokenizer

# Each distinct word is encoded only once per text block of this size.
BLOCK_BYTES = 24 * 1024**2

_PLAN_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "per_sequence",
    "first_sequence",
    "first_offset",
)


def _tokenize_and_split(
    batches: Batches, tokenizer: Broadcast, capacity: int, end_id: int
) -> Batches:
    for block in iter_text_blocks(batches, BLOCK_BYTES):
        words = tokenizer.value.index_words(batch["text"] for batch in block)
        word_tokens = tokenizer.value.encode_words(words.distinct)
        word_offsets = lengths_to_offsets(words.n_words)
        for batch, first_row in zip(
            block, lengths_to_offsets([len(batch) for batch in block])
        ):
            bounds = word_offsets[first_row : first_row + len(batch) + 1]
            token_ids, offsets = unpack_binary_array(
                word_tokens.take(words.slots[bounds[0] : bounds[-1]]), "<u4"
            )
            text_offsets = offsets[bounds - bounds[0]].astype(np.int64)
            token_ids = np.insert(token_ids, text_offsets[1:], end_id)
            n_tokens = np.diff(text_offsets) + 1

            n_pieces = -(-n_tokens // capacity)
            row_idx = np.repeat(np.arange(len(batch)), n_pieces)
            piece_idx = positions_in_runs(n_pieces)
            ends = n_tokens[row_idx] - (n_pieces[row_idx] - 1 - piece_idx) * capacity
            starts = np.maximum(ends - capacity, 0)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": starts,
                    "length": ends - starts,
                    "ids": binary_array(token_ids, lengths_to_offsets(ends - starts)),
                }
            )


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each text in full, append ``end_id``, and split only the documents that exceed ``capacity`` tokens.

    A document's first piece holds the remainder, and all later pieces are full. A null or empty text produces
    only ``end_id``. Duplicate rows and rows with a null id are processed like any other. Other columns are
    dropped, and an empty input produces no pieces.

    Returns:
        ``doc_id``, 0-based ``piece``, ``start`` offset within the document, ``length``, and the token ``ids`` as
        little-endian unsigned 32-bit integers.
    """
    tokenizer = docs.sparkSession.sparkContext.broadcast(
        BytePairTokenizer(tokenizer_path)
    )
    texts = docs.select(col("doc_id").cast("long"), utf8_bytes("text").alias("text"))
    tokenize = partial(
        _tokenize_and_split, tokenizer=tokenizer, capacity=capacity, end_id=end_id
    )
    return map_batches(
        texts, tokenize, "doc_id long, piece int, start long, length long, ids binary"
    )


def find_best_fit_combination(available: Mapping[int, int], capacity: int) -> Counter:
    """Return the piece counts per length that maximize the total length without exceeding ``capacity``.

    Solves bounded subset sum with a bitset, where bit ``n`` is set if the lengths seen so far can sum to ``n``.
    Ties favour the longest pieces, which saves the short ones for filling later gaps.
    """
    reachable = 1
    capacity_mask = (2 << capacity) - 1
    history = []
    for length in sorted(available):
        history.append((length, reachable))
        n_left = min(available[length], capacity // length)
        chunk_size = 1
        while n_left:
            chunk_size = min(chunk_size, n_left)
            reachable |= reachable << chunk_size * length & capacity_mask
            n_left = n_left - chunk_size
            chunk_size = 2 * chunk_size
    remaining = reachable.bit_length() - 1
    combination = Counter()
    for length, prev_reachable in reversed(history):
        if length <= remaining:
            n_selected = min(available[length], remaining // length)
            while not prev_reachable >> remaining - n_selected * length & 1:
                n_selected -= 1
            if n_selected:
                combination[length] = n_selected
                remaining -= n_selected * length
    return combination


def _pack_greedily(
    counts: Mapping[int, int], capacity: int, longest_first: bool
) -> Iterator[tuple[Counter, int]]:
    available = +Counter(counts)
    while available:
        seed = Counter([max(available)] if longest_first else [])
        remaining_capacity = capacity - sum(seed)
        candidates = {
            length: n - seed[length]
            for length, n in available.items()
            if length <= remaining_capacity
        }
        combination = seed + find_best_fit_combination(candidates, remaining_capacity)
        # The best-fit combination stays optimal until its pieces run out, so apply all its repetitions in one step.
        n_sequences = min(available[length] // n for length, n in combination.items())
        available -= {length: n * n_sequences for length, n in combination.items()}
        yield combination, n_sequences


def plan_sequences(
    counts: Mapping[int, int], capacity: int
) -> list[tuple[Counter, int]]:
    """Return a packing plan covering all pieces, as (length combination, number of sequences) pairs.

    Always choosing the best fit can exhaust the short pieces and leave long ones unpaired. A second plan therefore
    seeds each sequence with the longest remaining piece (Fleszar and Hindi, 2002), and the plan with fewer
    sequences is returned.
    """
    plans = [
        list(_pack_greedily(counts, capacity, longest_first))
        for longest_first in (True, False)
    ]
    return min(plans, key=lambda plan: sum(n_sequences for _, n_sequences in plan))


def _build_plan_table(counts: Mapping[int, int], capacity: int) -> pa.Table:
    """Build a lookup table that maps each piece length and rank range to its target sequences and offset."""
    rows = []
    n_assigned = Counter()
    first_sequence = 0
    for combination, n_sequences in plan_sequences(counts, capacity):
        offset = 0
        for length, n in combination.items():
            rows.append(
                (
                    length,
                    n_assigned[length],
                    n_assigned[length] + n * n_sequences,
                    n,
                    first_sequence,
                    offset,
                )
            )
            n_assigned[length] += n * n_sequences
            offset += n * length
        first_sequence += n_sequences
    return pa.table(
        dict(
            zip(
                _PLAN_COLUMNS,
                np.array(rows, np.int64).reshape(-1, len(_PLAN_COLUMNS)).T,
            )
        )
    )


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a 0-based ``sequence_id`` and an ``offset``, leaving no gaps within a sequence.

    ``pieces`` needs ``doc_id``, ``piece`` and ``length`` columns. Other columns are preserved, except that existing
    ``sequence_id`` and ``offset`` columns are overwritten. Duplicate rows are each assigned their own position. A
    piece with a null or non-positive length gets nulls; one longer than ``capacity`` raises ``ValueError``.

    Ranking within each length uses a salted key to avoid skew, since all full pieces have the same length.
    """
    spark = pieces.sparkSession
    staged_df = stage(pieces)
    salt = pmod(xxhash64("doc_id", "piece"), lit(get_shuffle_partitions(spark)))
    salted = staged_df.select(
        struct("*").alias("row"), col("length").cast("long"), salt.alias("salt")
    )
    group_counts = stage(salted.filter("length > 0").groupBy("length", "salt").count())
    counts = dict(
        group_counts.groupBy(least("length", lit(capacity + 1)))
        .agg(F.sum("count"))
        .collect()
    )
    if capacity + 1 in counts:
        raise ValueError(
            f"{counts[capacity + 1]} pieces are longer than {capacity} tokens"
        )
    plan = spark.createDataFrame(_build_plan_table(counts, capacity)).withColumnRenamed(
        "length", "planned_length"
    )

    group_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("salt")
    ) - col("count")
    rank_in_group = row_number().over(
        Window.partitionBy("length", "salt").orderBy("row.doc_id", "row.piece")
    )
    ranked = salted.join(
        group_counts.withColumn("n_before", group_offset), ["length", "salt"], "left"
    )
    ranked = ranked.withColumn("rank", col("n_before") + rank_in_group - 1)
    join_condition = expr(
        "length = planned_length AND rank >= first_rank AND rank < end_rank"
    )
    packed_row = (
        col("row")
        .withField(
            "sequence_id", expr("first_sequence + (rank - first_rank) DIV per_sequence")
        )
        .withField(
            "offset", expr("first_offset + (rank - first_rank) % per_sequence * length")
        )
    )
    return (
        ranked.join(broadcast(plan), join_condition, "left")
        .select(packed_row.alias("row"))
        .select("row.*")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated token ``ids`` and per-piece metadata in ``parts``.

    Pieces with a null ``sequence_id`` are dropped. Other columns are ignored.
    """
    parts = sort_array(
        collect_list(struct("offset", "length", "doc_id", "piece", "ids"))
    )
    sequences = (
        packed.dropna(subset="sequence_id")
        .groupBy("sequence_id")
        .agg(parts.alias("parts"))
    )
    token_ids = aggregate("parts.ids", lit(b""), lambda acc, part: concat(acc, part))
    part_metadata = transform("parts", lambda part: part.dropFields("ids"))
    return sequences.select(
        "sequence_id", token_ids.alias("ids"), part_metadata.alias("parts")
    )
