"""Small NumPy and Arrow helpers for the work inside a task."""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

# An odd 64-bit multiplier that spreads every input bit over the higher bits: 2**64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Where each of several adjoining runs starts, followed by the end of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def positions_in_runs(lengths: np.ndarray) -> np.ndarray:
    """For each element of adjoining runs, its place within its run."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All places of several ranges, one range after another."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it."""
    starts = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=starts[1:])
    return starts


def batched_slices(sizes: np.ndarray, limit: int) -> list[slice]:
    """Consecutive ranges of items whose sizes add up to about ``limit`` each. No item is cut."""
    cuts = np.flatnonzero(
        is_run_start(np.cumsum(sizes, dtype=np.int64) // limit)
    ).tolist()
    return [slice(start, end) for start, end in pairwise([*cuts, len(sizes)])]


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """The bytes of ``data`` between consecutive offsets, which count its elements."""
    byte_offsets = pa.array(offsets * data.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(data)]
    )


def unpack_binary_array(
    values: pa.BinaryArray, dtype: str = "u1"
) -> tuple[np.ndarray, np.ndarray]:
    """The ``data`` and ``offsets`` from which :func:`binary_array` would make these values."""
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int32, len(values) + 1, 4 * values.offset)
    elements = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return elements, (offsets - offsets[0]) // elements.itemsize


def list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """The lists of the values between consecutive offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def join_texts(texts: Sequence[bytes], ending: bytes) -> tuple[bytes, np.ndarray]:
    """The texts one after another, each followed by ``ending``, and their offsets."""
    return ending.join([*texts, b""]), lengths_to_offsets(
        [len(text) + len(ending) for text in texts]
    )


def extract_words(
    data: np.ndarray, text_offsets: np.ndarray, starts: np.ndarray, kept: np.ndarray
) -> pa.ListArray:
    """The words of each text, given for every byte whether a word starts at it and whether it belongs to one."""
    letters = data[kept]
    words = binary_array(letters, np.append(np.flatnonzero(starts[kept]), len(letters)))
    return list_array(
        words, np.searchsorted(np.flatnonzero(starts & kept), text_offsets)
    )


def hash_words(words: pa.BinaryArray) -> np.ndarray:
    """A 64-bit hash of each word that is the same in every task."""
    encoded = words.dictionary_encode()
    distinct = encoded.dictionary.to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
    )[encoded.indices.to_numpy()]


def hash_ngrams(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of every run of ``width`` consecutive hashes."""
    grams = np.full(max(len(hashes) - width + 1, 0), width, np.uint64)
    for place in range(width):
        grams += hashes[place : place + len(grams)]
        grams *= HASH_MULTIPLIER
    return grams


class IntHashTable:
    """A hash table from non-negative integers to non-negative integers that takes whole arrays of keys."""

    MISSING = -1

    def __init__(self) -> None:
        self.size = 0
        self._allocate(10)

    def _allocate(self, bits: int) -> None:
        self._bits = bits
        self._entries = np.full((1 << bits, 2), self.MISSING, np.int64)

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return (
            keys.view(np.uint64) * HASH_MULTIPLIER >> np.uint64(64 - self._bits)
        ).view(np.int64)

    def get(self, keys: np.ndarray) -> np.ndarray:
        """The value of each 64-bit key, or ``MISSING``."""
        slots = self._home(keys)
        stored, values = self._entries.take(slots, axis=0).T
        searching = np.flatnonzero((stored != keys) & (stored != self.MISSING))
        while len(searching):
            slots[searching] += 1
            stored, values[searching] = self._entries.take(
                slots[searching], axis=0, mode="wrap"
            ).T
            searching = searching[
                (stored != keys[searching]) & (stored != self.MISSING)
            ]
        return values

    def add(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Store values under distinct keys that the table doesn't hold yet."""
        self.size += len(keys)
        if 3 * self.size > len(self._entries):
            old_keys, old_values = self._entries[self._entries[:, 0] != self.MISSING].T
            keys = np.append(old_keys, keys)
            values = np.append(old_values, values)
            self._allocate((3 * self.size).bit_length())
        slots = self._home(keys)
        while len(keys):
            is_free = self._entries[slots, 0] == self.MISSING
            self._entries[slots[is_free], 0] = keys[is_free]
            placed = self._entries[slots, 0] == keys
            self._entries[slots[placed], 1] = values[placed]
            keys = keys[~placed]
            values = values[~placed]
            slots = (slots[~placed] + 1) % len(self._entries)
