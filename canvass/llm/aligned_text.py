"""Vectorized SentencePiece text normalization that tracks the source offset of every byte."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from canvass.llm.arrays import join_texts, lengths_to_offsets, concat_ranges

SPACE = ord(" ")
# SentencePiece pieces encode a space as this character. In input text it is equivalent to a space.
SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}".encode()
# Sentinel bytes that never occur in valid UTF-8: a text terminator and a temporary placeholder for deleted characters.
END, _GONE = 0xFF, 0xFE
_MAX_CHARACTER_BYTES = 4
# Sentinel value for a match that is left unchanged.
_NO_REPLACEMENT = -1


def is_char_start(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that start a UTF-8 character."""
    return data & 0xC0 != 0x80


@dataclass(frozen=True)
class AlignedTexts:
    """Concatenated texts, each terminated by ``END``, with their alignment to the original texts.

    Attributes:
        sources: for each byte of ``data``, the offset of the corresponding characters in the original text.
    """

    data: np.ndarray
    sources: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[bytes]) -> "AlignedTexts":
        """Build an instance from unmodified texts, aligning each byte with the start of its character."""
        joined, offsets = join_texts(texts, bytes([END]))
        data = np.frombuffer(joined, np.uint8)
        sources = np.arange(len(data), dtype=np.int32) - np.repeat(
            offsets[:-1].astype(np.int32), np.diff(offsets)
        )
        continuation_indices = np.flatnonzero(~is_char_start(data))
        for _ in range(_MAX_CHARACTER_BYTES - 1):
            sources[continuation_indices] = sources[continuation_indices - 1]
        return cls(data, sources)

    def without(self, drop_mask: np.ndarray) -> "AlignedTexts":
        """Return a copy without the bytes selected by ``drop_mask``."""
        return AlignedTexts(self.data[~drop_mask], self.sources[~drop_mask])

    def with_units(self, starts: np.ndarray, ends: np.ndarray) -> "AlignedTexts":
        """Align all bytes of each range with the start of that range, treating it as a single character."""
        sources = self.sources.copy()
        sources[concat_ranges(starts, ends - starts)] = np.repeat(
            sources[starts], ends - starts
        )
        return AlignedTexts(self.data, sources)


class CharacterMap:
    """SentencePiece's precompiled replacement rules: a double-array trie of the keys, followed by the values.

    Each trie unit stores its label in the low byte, an end-of-key flag in bit 8, and the offset of its children in
    bits 10 and up. Bit 9 scales that offset by 256. A key's value unit has the top bit set.
    """

    def __init__(self, compiled: bytes):
        trie_bytes = int.from_bytes(compiled[:4], "little")
        units = np.frombuffer(compiled, "<u4", trie_bytes // 4, 4).astype(np.int64)
        self._labels = units & 0x800000FF
        self._ends_key = (units >> 8 & 1).astype(bool)
        self._children = np.arange(len(units)) ^ units >> 10 << (units >> 6 & 8)
        self._value_starts = units & 0x7FFFFFFF
        self._values = np.frombuffer(compiled, np.uint8, offset=4 + trie_bytes)
        self._value_ends = np.flatnonzero(self._values == 0)

    def _longest_keys(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the end and value offsets of the longest key at each position, or 0 where no key matches.

        The trie traversal is vectorized over all positions.
        """
        ends, values = np.zeros((2, len(data)), np.int64)
        starts = np.flatnonzero(is_char_start(data))
        positions = starts
        nodes = np.zeros(len(starts), np.int64)
        while len(starts):
            nodes = self._children[nodes] ^ data[positions]
            is_active = self._labels[nodes] == data[positions]
            starts = starts[is_active]
            positions = positions[is_active] + 1
            nodes = nodes[is_active]
            found = self._ends_key[nodes]
            ends[starts[found]], values[starts[found]] = (
                positions[found],
                self._value_starts[self._children[nodes[found]]],
            )
        return ends, values

    def apply(self, texts: AlignedTexts, symbols: re.Pattern | None) -> AlignedTexts:
        """Replace the longest matching keys from left to right, aligning each replacement with the start of its key.

        A match of ``symbols`` takes precedence over any key at the same position and is left unchanged.
        """
        ends, values = self._longest_keys(texts.data)
        for match in (
            re.finditer(b"(?=(%b))" % symbols.pattern, texts.data.tobytes())
            if symbols
            else ()
        ):
            ends[match.start()], values[match.start()] = match.end(1), _NO_REPLACEMENT
        starts = np.flatnonzero(ends)
        if (starts[1:] < ends[starts[:-1]]).any():
            starts = starts[_select_non_overlapping(starts, ends[starts])]
        symbol_starts = starts[values[starts] == _NO_REPLACEMENT]
        starts = starts[values[starts] != _NO_REPLACEMENT]
        texts = texts.with_units(symbol_starts, ends[symbol_starts])
        ends = ends[starts]
        values = values[starts]
        sizes = self._value_ends[np.searchsorted(self._value_ends, values)] - values
        n_copies = np.ones(len(texts.data), np.int64)
        n_copies[concat_ranges(starts, ends - starts)] = 0
        n_copies[starts] = sizes.clip(min=1)
        data = np.repeat(texts.data, n_copies)
        new_starts = lengths_to_offsets(n_copies)[starts]
        data[new_starts] = _GONE
        data[concat_ranges(new_starts, sizes)] = self._values[
            concat_ranges(values, sizes)
        ]
        return AlignedTexts(data, np.repeat(texts.sources, n_copies))


def _select_non_overlapping(starts: np.ndarray, ends: np.ndarray) -> list[int]:
    """Return the indices of non-overlapping matches, selected greedily from left to right."""
    next_match = np.searchsorted(starts, ends).tolist()
    selected = [0]
    while next_match[selected[-1]] < len(starts):
        selected.append(next_match[selected[-1]])
    return selected


def _remove_spaces_after(
    texts: AlignedTexts, preceding_bytes: list[int]
) -> AlignedTexts:
    return texts.without(
        (texts.data == SPACE) & np.isin(np.roll(texts.data, 1), preceding_bytes)
    )


def _add_dummy_prefix(texts: AlignedTexts) -> AlignedTexts:
    """Prepend a space to each non-empty text."""
    starts = np.flatnonzero((np.roll(texts.data, 1) == END) & (texts.data != END))
    return AlignedTexts(
        np.insert(texts.data, starts, SPACE),
        np.insert(texts.sources, starts, texts.sources[starts]),
    )


def _strip_trailing_spaces(texts: AlignedTexts) -> AlignedTexts:
    """Strip trailing spaces by moving each text's terminator to its first trailing space."""
    non_space_indices = np.append(-1, np.flatnonzero(texts.data != SPACE))
    ends = np.flatnonzero(texts.data == END)
    new_ends = non_space_indices[np.searchsorted(non_space_indices, ends) - 1] + 1
    data = texts.data.copy()
    drop_mask = np.zeros(len(texts.data), bool)
    data[new_ends], drop_mask[concat_ranges(new_ends + 1, ends - new_ends)] = END, True
    return AlignedTexts(data, texts.sources).without(drop_mask)


def _replace_space_markers(texts: AlignedTexts) -> AlignedTexts:
    marker_starts = np.flatnonzero(texts.data == SPACE_MARKER[0])
    for offset in (1, 2):
        marker_starts = marker_starts[
            texts.data[marker_starts + offset] == SPACE_MARKER[offset]
        ]
    if not len(marker_starts):
        return texts
    data = texts.data.copy()
    drop_mask = np.zeros(len(texts.data), bool)
    data[marker_starts], drop_mask[marker_starts + 1], drop_mask[marker_starts + 2] = (
        SPACE,
        True,
        True,
    )
    return AlignedTexts(data, texts.sources).without(drop_mask)


@dataclass(frozen=True)
class Normalizer:
    """The normalization that a SentencePiece model applies before tokenization.

    Attributes:
        dummy_prefix: prepend a space to each text, so that its first word is tokenized like any other.
        trims_spaces: drop leading, trailing and repeated spaces.
        symbols: pattern matching the longest user-defined piece, which the character map leaves unchanged.
    """

    character_map: CharacterMap | None
    dummy_prefix: bool
    trims_spaces: bool
    symbols: re.Pattern | None = None

    def normalize(self, raw_texts: Sequence[bytes]) -> AlignedTexts:
        """Normalize texts, which must be valid UTF-8. The result uses plain spaces instead of ``SPACE_MARKER``."""
        texts = AlignedTexts.of(raw_texts)
        if self.character_map:
            texts = self.character_map.apply(texts, self.symbols)
        elif self.symbols:
            spans = [
                match.span() for match in self.symbols.finditer(texts.data.tobytes())
            ]
            texts = texts.with_units(*np.array(spans, np.int64).reshape(-1, 2).T)
        if self.dummy_prefix:
            texts = _add_dummy_prefix(
                _remove_spaces_after(texts, [SPACE, END])
                if self.trims_spaces
                else texts
            )
        if self.character_map:
            texts = texts.without(texts.data == _GONE)
        if not self.trims_spaces:
            return _replace_space_markers(texts)
        texts = _remove_spaces_after(
            texts, [SPACE] if self.dummy_prefix else [SPACE, END]
        )
        return _strip_trailing_spaces(_replace_space_markers(texts))
