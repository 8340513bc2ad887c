"""Load a SentencePiece BPE vocabulary and encode text by merging characters into pieces."""

import heapq
import re
import struct
from collections.abc import Collection, Iterator
from io import BytesIO
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from canvass.llm.aligned_text import (
    SPACE_MARKER,
    CharacterMap,
    Normalizer,
    is_char_start,
)
from canvass.llm.arrays import (
    IntHashTable,
    binary_array,
    unpack_binary_array,
    lengths_to_offsets,
    concat_ranges,
    is_run_start,
)

# Enum values for piece types and the model type in the SentencePiece protobuf schema.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
_BPE_MODEL_TYPE = 2

# Words up to this length use vectorized merging, one merge per word per pass. Longer words would need too many
# passes, so they use a heap.
MAX_SHORT_WORD = 96
_NO_MERGE = 2**31 - 1


def _read_varint(stream: BytesIO) -> int:
    value, shift = 0, 0
    while (byte := stream.read(1)[0]) & 0x80:
        value = value | (byte & 0x7F) << shift
        shift = shift + 7
    return value | byte << shift


def iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and raw value of each field in a protobuf message."""
    stream = BytesIO(message)
    while stream.tell() < len(message):
        field_number, wire_type = divmod(_read_varint(stream), 8)
        yield field_number, (
            stream.read({1: 8, 5: 4}.get(wire_type) or _read_varint(stream))
            if wire_type
            else _read_varint(stream)
        )


def _compile_longest_match_pattern(texts: Collection[bytes]) -> re.Pattern | None:
    return (
        re.compile(b"|".join(map(re.escape, sorted(texts, key=len, reverse=True))))
        if texts
        else None
    )


class SentencePieceModel:
    """A parsed ``.model`` file. Only BPE models with whitespace as a word prefix and no unused pieces are supported.

    Attributes:
        kinds: the piece type of each id.
        surfaces: the decoded bytes of each id, with space markers replaced by plain spaces.
        sizes: the number of bytes of normalized text that each id covers.
        unknown_id: the id emitted for each byte of an out-of-vocabulary character, unless the model has byte fallback.
    """

    def __init__(self, path: str):
        fields = list(iter_protobuf_fields(Path(path).read_bytes()))
        trainer_spec, normalizer_spec, denormalizer_spec = (
            dict(iter_protobuf_fields(dict(fields).get(n, b""))) for n in (2, 3, 5)
        )
        pieces = [
            dict(iter_protobuf_fields(piece))
            for field_number, piece in fields
            if field_number == 1
        ]
        self.kinds = np.array([piece.get(3, NORMAL) for piece in pieces])
        user_symbols = {
            pieces[piece_id][1]: piece_id
            for piece_id in np.flatnonzero(self.kinds == USER_DEFINED)
        }
        # The protobuf fields model_type, treat_whitespace_as_suffix and escape_whitespaces.
        settings = (
            trainer_spec.get(3),
            trainer_spec.get(24, 0),
            normalizer_spec.get(5, 1),
        )
        if (
            settings != (_BPE_MODEL_TYPE, 0, 1)
            or denormalizer_spec.get(2)
            or UNUSED in self.kinds
            or b" " in b"".join(user_symbols)
        ):
            raise ValueError(f"{path} is not a plain BPE model")

        character_map = (
            CharacterMap(normalizer_spec[2]) if normalizer_spec.get(2) else None
        )
        add_dummy_prefix = bool(normalizer_spec.get(3, 1))
        remove_extra_whitespaces = bool(normalizer_spec.get(4, 1))
        self.normalizer = Normalizer(
            character_map,
            add_dummy_prefix,
            remove_extra_whitespaces,
            _compile_longest_match_pattern(user_symbols),
        )
        special_surfaces = {
            UNKNOWN: trainer_spec.get(44, " \N{DOUBLE QUESTION MARK} ".encode()),
            CONTROL: b"",
        }
        surfaces = [
            (
                bytes([int(piece[1][1:-1], 16)])
                if kind == BYTE
                else special_surfaces.get(kind, piece[1].replace(SPACE_MARKER, b" "))
            )
            for piece, kind in zip(pieces, self.kinds)
        ]
        self.surfaces = pa.array(surfaces, pa.binary())
        self.sizes = np.array(list(map(len, surfaces)), np.int32)
        (self.unknown_id,) = np.flatnonzero(self.kinds == UNKNOWN)
        self.sizes[self.unknown_id] = 1
        byte_ids = sorted(np.flatnonzero(self.kinds == BYTE), key=surfaces.__getitem__)
        self._byte_ids = np.array(byte_ids or [self.unknown_id] * 256)
        self._symbol_ids = np.array(list(user_symbols.values()), np.int64)
        self._symbols = _compile_longest_match_pattern(
            [surfaces[piece_id] for piece_id in self._symbol_ids]
        )
        scores = np.array(
            [struct.unpack("<f", piece.get(2, bytes(4)))[0] for piece in pieces]
        )
        # The last entry is the rank of the sentinel id -1, which means "no piece".
        self._ranks = np.append(np.unique_inverse(-scores).inverse_indices, _NO_MERGE)
        self._index(
            {
                surfaces[piece_id].decode(): piece_id
                for piece_id in np.flatnonzero(self.kinds == NORMAL).tolist()
            }
        )

    def _index(self, ids: dict[str, int]) -> None:
        """Build the merge table and a lookup table of byte pairs that can be adjacent within a piece."""
        if not set("".join(ids)) <= ids.keys():
            raise ValueError("every character of a piece must be a piece itself")
        self._character_ids = {
            piece.encode(): piece_id
            for piece, piece_id in ids.items()
            if len(piece) == 1
        }
        splits = (
            (piece[:i], piece[i:], piece_id)
            for piece, piece_id in ids.items()
            for i in range(1, len(piece))
        )
        self._merged = {
            self._pair(ids[left], ids[right]): piece_id
            for left, right, piece_id in splits
            if left in ids and right in ids
        }
        self._merge_table = IntHashTable()
        self._merge_table.add(
            *np.array(list(self._merged.items()), np.int64).reshape(-1, 2).T.copy()
        )
        self._can_join = np.zeros((256, 256), bool)
        self._can_join[:, 0x80:0xC0] = True
        for first, second in {
            pair for piece in map(str.encode, ids) for pair in zip(piece, piece[1:])
        }:
            self._can_join[first, second] = True

    def _pair(self, left, right):
        return (left + 1) * len(self._ranks) + right + 1

    def words(self, data: np.ndarray) -> pa.BinaryArray:
        """Split normalized text at every boundary that no piece can span. Each user-defined piece is one word."""
        is_joinable = self._can_join.ravel()[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        is_boundary = np.concatenate([[True], ~is_joinable, [True]])
        for start, end in (
            map(re.Match.span, self._symbols.finditer(data.tobytes()))
            if self._symbols
            else ()
        ):
            is_boundary[start], is_boundary[start + 1 : end], is_boundary[end] = (
                True,
                False,
                True,
            )
        return binary_array(data, np.flatnonzero(is_boundary))

    def encode_words(self, words: pa.BinaryArray) -> pa.BinaryArray:
        """Encode each non-empty word as packed 32-bit ids. Out-of-vocabulary characters produce one id per byte."""
        data, word_offsets = unpack_binary_array(words)
        char_offsets = np.flatnonzero(is_char_start(data))
        characters = binary_array(
            data, np.append(char_offsets, len(data))
        ).dictionary_encode()
        dictionary_ids = [
            self._character_ids.get(character, -1)
            for character in characters.dictionary.to_pylist()
        ]
        ids = np.array(dictionary_ids, np.int64)[characters.indices.to_numpy()]
        word_starts = np.searchsorted(char_offsets, word_offsets)

        # For each byte, the id of the piece that starts there, or -1 inside a piece.
        ids_by_byte = self._byte_ids[data]
        word_lengths = np.diff(word_starts)
        for i in np.flatnonzero(word_lengths > MAX_SHORT_WORD):
            word_slice = slice(word_starts[i], word_starts[i + 1])
            self._place(
                ids_by_byte,
                char_offsets[word_slice],
                np.array(self._merge_by_heap(ids[word_slice].tolist())),
            )
        word_idx = np.repeat(np.arange(len(word_lengths)), word_lengths)
        is_short = word_lengths[word_idx] <= MAX_SHORT_WORD
        for merged_pieces in self._merge_side_by_side(
            char_offsets[is_short], ids[is_short], word_idx[is_short]
        ):
            self._place(ids_by_byte, *merged_pieces)
        if self._symbols:
            symbol_idx = (
                pc.index_in(words, self.surfaces.take(self._symbol_ids))
                .fill_null(-1)
                .to_numpy()
            )
            self._place(
                ids_by_byte,
                word_offsets[:-1],
                np.append(self._symbol_ids, -1)[symbol_idx],
            )
        return binary_array(
            ids_by_byte[ids_by_byte >= 0].astype("<i4"),
            lengths_to_offsets(ids_by_byte >= 0)[word_offsets],
        )

    def _place(
        self, ids_by_byte: np.ndarray, offsets: np.ndarray, ids: np.ndarray
    ) -> None:
        offsets, ids = offsets[ids >= 0], ids[ids >= 0]
        ids_by_byte[concat_ranges(offsets, self.sizes[ids])] = -1
        ids_by_byte[offsets] = ids

    def _merge_side_by_side(
        self, offsets: np.ndarray, ids: np.ndarray, word_idx: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Merge each word's leftmost best-scoring pair per pass, yielding the offsets and ids of fully merged words."""
        while len(ids):
            is_word_start = is_run_start(word_idx)
            merged_ids = np.append(
                self._merge_table.get(self._pair(ids[:-1], ids[1:])), -1
            )
            merged_ids[np.roll(is_word_start, -1)] = -1
            best_merges = np.minimum.reduceat(
                self._ranks[merged_ids] << 32 | np.arange(len(ids)),
                np.flatnonzero(is_word_start),
            )
            can_merge = best_merges >> 32 != _NO_MERGE
            is_active = can_merge[np.cumsum(is_word_start) - 1]
            left_idx = best_merges[can_merge] & 0xFFFFFFFF
            yield offsets[~is_active], ids[~is_active]
            ids[left_idx], is_active[left_idx + 1] = merged_ids[left_idx], False
            offsets = offsets[is_active]
            ids = ids[is_active]
            word_idx = word_idx[is_active]

    def _merge_by_heap(self, ids: list[int]) -> list[int]:
        """Apply BPE merges to one word using a heap. Each id is stored at its piece's first character, with -1 elsewhere."""
        ids, heap, get_rank = [*ids, -1], [], self._ranks.item
        prev_idx = list(range(-1, len(ids)))
        next_idx = list(range(1, len(ids) + 1))

        def push_candidate(left: int) -> None:
            if (
                merged_id := self._merged.get(
                    pair := self._pair(ids[left], ids[next_idx[left]])
                )
            ) is not None:
                heapq.heappush(heap, (get_rank(merged_id), left, pair, merged_id))

        for position in range(len(ids) - 1):
            push_candidate(position)
        while heap:
            _, left, pair, merged_id = heapq.heappop(heap)
            if pair == self._pair(ids[left], ids[right := next_idx[left]]):
                ids[left], ids[right], next_idx[left], prev_idx[next_idx[right]] = (
                    merged_id,
                    -1,
                    next_idx[right],
                    left,
                )
                push_candidate(left)
                if left:
                    push_candidate(prev_idx[left])
        return ids[:-1]
