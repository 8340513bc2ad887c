"""Count BPE tokens with a deterministic transducer, without materializing the tokens.

A token boundary splits a BPE encoding into the encodings of its two sides. The leading tokens of a word are
therefore final once every possible continuation of the word has a boundary after them. The transducer's state is
the pending remainder of the word, and each transition emits the number of tokens it finalizes. See Berglund and
van der Merwe, "Formalizing BPE Tokenization" (2023).
"""

import zlib
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
)

from canvass.llm.arrays import (
    IntHashTable,
    unpack_binary_array,
    lengths_to_offsets,
    positions_in_runs,
)
from canvass.llm.frames import get_shuffle_partitions, stage
from canvass.llm.tasks import map_texts, utf8_bytes
from canvass.llm.tokenizer import BytePairTokenizer, is_special_token_marker

PART_SIZE = 64 * 1024
# Each part extends to the next space that follows a letter or a visible ASCII character.
_PART_PATTERN = r"(?s).{{1,{size}}}+(?:.*?(?<=[!-~\p{{L}}])(?= )|.*+)"

CHUNK_SYMBOLS = 96
# Number of chunks scanned at once. To bound memory, a worker that has compiled more than MAX_TRANSITIONS transitions
# clears its cache before the next scan, even in the middle of a word.
CHUNKS_PER_SCAN = 8192
MAX_TRANSITIONS = 1_250_000

# A symbol is a byte, a word-final byte, or no-op padding.
_WORD_END, _FILLER, _N_SYMBOLS = 256, 512, 513
_START_STATE = 0
_COUNT_BITS = 24
# This many preceding symbols are almost always enough to predict a chunk's entry state.
_LOOKBACK = 12
# State map entries are packed as chunk_index * _CHUNK + state.
_CHUNK = 2**32


class CountingTransducer:
    """A transducer compiled from a tokenizer's merges, whose transitions emit token counts.

    A large vocabulary has far more states than any corpus visits, so transitions are compiled lazily on first
    use. Each worker caches the transition table across tasks.
    """

    def __init__(self, tokenizer: BytePairTokenizer):
        self._tokenizer = tokenizer
        self._letters = tokenizer.spell(bytes(range(256)))
        self._reset()

    def _reset(self) -> None:
        self._transitions = IntHashTable()
        self._state_of = {"": _START_STATE}
        self._pending = [""]
        # Per state, one bitset for each possible start of the current token, marking the token boundaries up to it.
        self._readings = [(1,)]
        self._shared_readings: dict[tuple[int, ...], tuple[int, ...]] = {}

    def _reset_around(self, state: int) -> int:
        """Clear the cache, preserving only ``state``, and return its new id."""
        pending = self._pending[state]
        segmentations = self._readings[state]
        self._reset()
        if pending:
            self._add_state(pending, segmentations)
        return self._state_of[pending]

    def _add_state(self, pending: str, segmentations: tuple[int, ...]) -> None:
        self._state_of[pending] = len(self._pending)
        self._pending.append(pending)
        self._readings.append(
            self._shared_readings.setdefault(segmentations, segmentations)
        )

    @cached_property
    def _token_starts(self) -> set[str]:
        return {
            token[:end]
            for token in self._tokenizer.token_spellings()
            for end in range(1, len(token) + 1)
        }

    def _compile(self, state: int, symbol: int) -> tuple[int, int]:
        """Compile one transition, returning the next state and the number of tokens emitted."""
        if symbol == _FILLER:
            return state, 0
        chars = self._pending[state] + self._letters[symbol % _WORD_END]
        if symbol >= _WORD_END:
            return _START_STATE, len(
                self._tokenizer.token_lengths(chars, ends_word=True)
            )
        segmentations, common_boundaries = [], -1
        for boundaries in self._readings[state]:
            if chars[boundaries.bit_length() - 1 :] in self._token_starts:
                segmentations.append(boundaries)
                common_boundaries &= boundaries
        n_finalized = common_boundaries.bit_length() - 1
        pending = chars[n_finalized:]
        if pending not in self._state_of:
            ends = accumulate(
                self._tokenizer.token_lengths(pending, ends_word=False), initial=0
            )
            remaining = (
                *(boundaries >> n_finalized for boundaries in segmentations),
                sum(1 << end for end in ends),
            )
            self._add_state(pending, remaining)
        return self._state_of[pending], common_boundaries.bit_count() - 1

    def _run(
        self, states: np.ndarray, chunks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run all chunks in lockstep, each from its own state, and return the final states and token counts."""
        counts = np.zeros(len(chunks), np.int64)
        for symbols in np.ascontiguousarray(chunks.T):
            keys = states * _N_SYMBOLS + symbols
            transitions = self._transitions.get(keys)
            if len(missing := np.flatnonzero(transitions == IntHashTable.MISSING)):
                new_keys, inverse = np.unique(keys[missing], return_inverse=True)
                targets, emitted = np.array(
                    [
                        self._compile(*divmod(key, _N_SYMBOLS))
                        for key in new_keys.tolist()
                    ]
                ).T
                new_transitions = targets << _COUNT_BITS | emitted
                self._transitions.add(new_keys, new_transitions)
                transitions[missing] = new_transitions[inverse]
            states = transitions >> _COUNT_BITS
            counts += transitions & (1 << _COUNT_BITS) - 1
        return states, counts

    def _state_maps(
        self, chunks: np.ndarray, initial_state: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Map each possible entry state of each chunk to the next chunk's entry slot and the token count.

        Each chunk's map starts with one predicted entry state. Every exit state of the previous chunk is then added
        until none is missing, so the maps are exact even if the prediction is wrong. The last chunk has no successor,
        so its map holds exit states instead of slots.
        """
        predicted_states = np.append(
            initial_state,
            self._run(np.full(len(chunks), _START_STATE), chunks[:, -_LOOKBACK:])[0],
        )[:-1]
        entries = exits = counts = np.empty(0, np.int64)
        frontier = np.arange(len(chunks)) * _CHUNK + predicted_states
        checksums = np.array(list(map(zlib.crc32, chunks)))
        while len(frontier):
            rows, states = np.divmod(frontier, _CHUNK)
            states, emitted = self._run(states, chunks[rows])
            reached = (rows + 1) * _CHUNK + states
            entries = np.append(entries, frontier)
            exits = np.append(exits, reached)
            counts = np.append(counts, emitted)
            missing = np.setdiff1d(reached[rows + 1 < len(chunks)], entries)
            # In a long repetitive run a state would propagate one chunk at a time, so add it to all identical chunks.
            checksum_states = set(zip(checksums[missing // _CHUNK], missing % _CHUNK))
            propagated = (
                (np.flatnonzero(checksums[1:] == checksum) + 1) * _CHUNK + state
                for checksum, state in checksum_states
            )
            frontier = np.setdiff1d(np.concatenate([missing, *propagated]), entries)

        order = np.argsort(entries)
        rows = entries[order] // _CHUNK
        slots = positions_in_runs(np.bincount(rows))
        maps = np.zeros((2, len(chunks), slots.max(initial=0) + 1), np.int64)
        next_slots = slots.take(
            np.searchsorted(entries[order], exits[order]), mode="clip"
        )
        maps[:, rows, slots] = (
            np.where(rows + 1 < len(chunks), next_slots, exits[order] % _CHUNK),
            counts[order],
        )
        return maps[0], maps[1]

    def _chunks(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Convert texts to padded, fixed-width rows of symbols, and return them with each text's row offsets."""
        words = self._tokenizer.split(texts)
        data, word_offsets = unpack_binary_array(words.values)
        symbols = data.astype(np.int16)
        symbols[word_offsets[1:] - 1] += _WORD_END
        # A special token counts the same as a single-byte word.
        marker_offsets = word_offsets[:-1][
            is_special_token_marker(data, word_offsets[:-1])
        ]
        symbols[marker_offsets] = symbols[marker_offsets + 1] = _FILLER
        text_offsets = word_offsets[words.offsets.to_numpy()]
        chunk_offsets = lengths_to_offsets(-(-np.diff(text_offsets) // CHUNK_SYMBOLS))
        padded = np.full(chunk_offsets[-1] * CHUNK_SYMBOLS, _FILLER, np.int16)
        for start, text in zip(
            chunk_offsets * CHUNK_SYMBOLS, np.split(symbols, text_offsets[1:-1])
        ):
            padded[start : start + len(text)] = text
        return padded.reshape(-1, CHUNK_SYMBOLS), chunk_offsets

    def count(self, texts: list[bytes]) -> pa.Array:
        """Return the number of tokens in each text."""
        chunks, chunk_offsets = self._chunks(texts)
        totals = np.zeros(len(chunks) + 1, np.int64)
        state = _START_STATE
        for start in range(0, len(chunks), CHUNKS_PER_SCAN):
            if self._transitions.size > MAX_TRANSITIONS:
                state = self._reset_around(state)
            successors, counts = compose_prefixes(
                *self._state_maps(chunks[start : start + CHUNKS_PER_SCAN], state)
            )
            totals[start + 1 : start + 1 + len(counts)], state = (
                totals[start] + counts[:, 0],
                successors[-1, 0],
            )
        return pa.array(np.diff(totals[chunk_offsets]), pa.int64())


def compose_prefixes(
    successors: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run an inclusive prefix scan over per-chunk state maps, so that row n maps through chunks 0 to n.

    Map composition is associative, so each step doubles the span of every row at once (Hillis and Steele, 1986).
    """
    successors = successors.copy()
    counts = counts.copy()
    span = 1
    while span < len(counts):
        intermediate = successors[:-span]
        counts[span:] = counts[:-span] + np.take_along_axis(
            counts[span:], intermediate, axis=1
        )
        successors[span:] = np.take_along_axis(successors[span:], intermediate, axis=1)
        span *= 2
    return successors, counts


def count_tokens(
    docs: DataFrame, tokenizer_path: str, part_size: int = PART_SIZE
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for each full text, without adding special tokens.

    Most texts are counted without a shuffle. Longer texts are split into parts of about ``part_size`` characters,
    which are repartitioned across all tasks. Splits fall on word boundaries, where the transducer is in its start
    state, so the per-part counts can be summed.

    Returns one row per input row, including duplicates and rows with a null id. Null and empty texts have zero
    tokens. Other columns are ignored, and empty input gives empty output.
    """
    spark = docs.sparkSession
    tokenizer = BytePairTokenizer(tokenizer_path)
    transducer = spark.sparkContext.broadcast(CountingTransducer(tokenizer))

    def add_token_counts(df: DataFrame) -> DataFrame:
        return df.withColumn(
            "n_tokens",
            map_texts(lambda texts: transducer.value.count(texts), "long", "text"),
        )

    sized_docs = docs.select(
        "doc_id", length(utf8_bytes("text")).cast("long").alias("n_bytes"), "text"
    )
    is_long = (col("n_bytes") > part_size) & lit(tokenizer.allows_cuts)
    # The surrogate key distinguishes duplicate rows. It is materialized so that task retries see the same values.
    long_texts = stage(
        sized_docs.filter(is_long).withColumn("text_no", monotonically_increasing_id())
    )
    text_parts = regexp_extract_all(
        "text", lit(_PART_PATTERN.format(size=part_size)), 0
    )
    parts = long_texts.select(
        "text_no", "doc_id", "n_bytes", posexplode(text_parts).alias("part_no", "text")
    )
    part_counts = add_token_counts(
        parts.repartition(get_shuffle_partitions(spark), "text_no", "part_no")
    )
    long_text_counts = part_counts.groupBy("text_no", "doc_id", "n_bytes").agg(
        F.sum("n_tokens").alias("n_tokens")
    )
    return (
        add_token_counts(sized_docs.filter(~is_long))
        .drop("text")
        .unionByName(long_text_counts.drop("text_no"))
    )
