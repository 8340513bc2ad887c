"""Vectorized byte-level BPE tokenization of text or word batches, using a ``tokenizers`` library tokenizer file.

The library takes about a microsecond per byte, mostly to track offsets, so pre-tokenization and merging run on
arrays here instead. Character classification and normalization of uncommon characters still use the library.
"""

import json
import re
from collections.abc import Iterable
from functools import cached_property
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from tokenizers import Regex, Tokenizer, pre_tokenizers

from canvass.llm.arrays import (
    IntHashTable,
    binary_array,
    unpack_binary_array,
    extract_words,
    join_texts,
    lengths_to_offsets,
    positions_in_runs,
    is_run_start,
)

# Two pre-tokenizers are supported: the library's byte-level one, which keeps whitespace, and this pattern.
_SPACELESS_SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Suffixes that both pre-tokenizers split off as a separate word after an apostrophe.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

_LETTER, _DIGIT, _SIGN, _SPACE, _MARK = range(1, 6)
_CLASS_PATTERNS = {_LETTER: r"\p{L}", _DIGIT: r"\p{N}", _SPACE: r"\s"}

# Surrogate code points never occur in valid text, so they are safe sentinels for special tokens and end of text.
_FIRST_MARK, _LAST_MARK = 0xD800, 0xDFFF
_TEXT_END_MARKER = chr(_LAST_MARK).encode(errors="surrogatepass")

# Latin letters and common punctuation are unaffected by NFC and lowercase identically in every Unicode version.
_UNCOMMON_CHAR_PATTERN = re.compile(r"[^\x00-\u02ff\u2010-\u2027]")

# In the vocabulary, printable Latin-1 bytes map to themselves and all other bytes map to code points from U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NON_PRINTABLE_BYTES = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
_BYTE_ALPHABET = "".join(
    chr(byte if byte in _PRINTABLE_BYTES else 0x100 + _NON_PRINTABLE_BYTES.index(byte))
    for byte in range(256)
)

# Vectorized merging is quadratic in word length, so longer words fall back to the library.
_MAX_VECTORIZED_WORD_LENGTH = 48
_WORDS_PER_BATCH = 50_000
_NO_MERGE = np.iinfo(np.uint32).max


class IndexedWords(NamedTuple):
    """Dictionary-encoded words: the distinct words, each occurrence's index into them, and the word count per text."""

    distinct: pa.BinaryArray
    slots: np.ndarray
    n_words: np.ndarray


def is_special_token_marker(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return a mask of the positions at which a three-byte special token marker starts."""
    return (data[positions] == 0xED) & (data.take(positions + 1, mode="clip") >= 0xA0)


def _get_pipeline_steps(component: dict | None, steps_key: str) -> list[dict]:
    return component.get(steps_key, [component]) if component else []


class BytePairTokenizer:
    """BPE tokenizer that matches the library's output with no added special tokens, truncation or padding.

    Special token strings within a text are encoded as those tokens. Only the tokenizer file's contents are
    serialized to the executors, which build the lookup tables lazily.
    """

    def __init__(self, path: str):
        self._source = Path(path).read_text(encoding="utf-8")
        config = json.loads(self._source)
        model = config["model"]
        added_tokens = config["added_tokens"]
        *split_steps, byte_level = _get_pipeline_steps(
            config["pre_tokenizer"], "pretokenizers"
        ) or [{}]
        self._keeps_spaces = byte_level.get("use_regex", True)
        spaceless_step = {
            "type": "Split",
            "pattern": {"Regex": _SPACELESS_SPLIT_PATTERN},
            "behavior": "Removed",
            "invert": True,
        }
        self._word_end = model.get("end_of_word_suffix") or ""
        if (
            (byte_level.get("type"), byte_level.get("add_prefix_space"))
            != ("ByteLevel", False)
            or split_steps != ([] if self._keeps_spaces else [spaceless_step])
            or (config["decoder"] or byte_level)["type"] != "ByteLevel"
            or "merges" not in model
            or any(
                model.get(option)
                for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
            )
            or any(
                char + suffix not in model["vocab"]
                for char in _BYTE_ALPHABET
                for suffix in ("", self._word_end)
            )
            or any(
                token[option]
                for token in added_tokens
                for option in ("single_word", "lstrip", "rstrip", "normalized")
            )
            or len(added_tokens) > _LAST_MARK - _FIRST_MARK
        ):
            raise ValueError(
                f"{path} is not a byte-level BPE tokenizer with a supported way of splitting"
            )

        self.piece_separator = b"" if config["decoder"] else b" "
        self._special_ids = [token["id"] for token in added_tokens]
        self._marks = {
            token["content"]: chr(_FIRST_MARK + i)
            for i, token in enumerate(added_tokens)
        }
        self._specials = re.compile(
            f"({'|'.join(map(re.escape, sorted(self._marks, reverse=True))) or '(?!)'})"
        )

        steps = _get_pipeline_steps(config["normalizer"], "normalizers")
        whitespace_steps = (
            []
            if self._keeps_spaces
            else [{"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}]
        )
        self._normalizes = bool(steps)
        self._lowers = {"type": "Lowercase"} in steps
        self._has_plain_steps = all(
            step in [{"type": "NFC"}, {"type": "Lowercase"}, *whitespace_steps]
            for step in steps
        )

    @property
    def allows_cuts(self) -> bool:
        """Whether a text can be split between a word and a following space without changing its tokens."""
        return self._has_plain_steps and not any(
            " " in special_token for special_token in self._marks
        )

    @cached_property
    def _library(self) -> Tokenizer:
        return Tokenizer.from_str(self._source)

    def _normalize(self, text: str) -> str:
        if self._normalizes and not (
            self._has_plain_steps
            and (text.isascii() or not _UNCOMMON_CHAR_PATTERN.search(text))
        ):
            return self._library.normalizer.normalize_str(text)
        return text.lower() if self._lowers else text

    def _prepare(self, text: bytes) -> bytes:
        parts = self._specials.split(text.decode(errors="replace"))
        parts[::2] = map(self._normalize, parts[::2])
        parts[1::2] = map(self._marks.get, parts[1::2])
        return "".join(parts).encode(errors="surrogatepass")

    @cached_property
    def _known_classes(self) -> np.ndarray:
        classes = np.zeros(0x110000, np.uint8)
        classes[_FIRST_MARK : _LAST_MARK + 1] = _MARK
        return classes

    def _classes(self, code_points: np.ndarray) -> np.ndarray:
        cache = self._known_classes
        if len(uncached := np.unique(code_points[cache[code_points] == 0])):
            cache[uncached] = _SIGN
            for char_class, pattern in _CLASS_PATTERNS.items():
                matcher = pre_tokenizers.Split(Regex(pattern), "removed", invert=True)
                for char, _ in matcher.pre_tokenize_str("".join(map(chr, uncached))):
                    cache[ord(char)] = char_class
        return cache[code_points]

    def _byte_classes(self, joined: bytes) -> np.ndarray:
        """Return, for each byte, the class of the character it belongs to."""
        data = np.frombuffer(joined, np.uint8)
        classes = np.frombuffer(
            joined.translate(self._classes(np.arange(256)).tobytes()), np.uint8
        ).copy()
        non_ascii = np.flatnonzero(data >= 0x80)
        utf32_bytes = (
            data[non_ascii]
            .tobytes()
            .decode(errors="surrogatepass")
            .encode("utf-32-le", "surrogatepass")
        )
        classes[non_ascii] = self._classes(np.frombuffer(utf32_bytes, "<u4"))[
            np.cumsum(data[non_ascii] >= 0xC0) - 1
        ]
        return classes

    def split(self, texts: list[bytes]) -> pa.ListArray:
        """Normalize each text and pre-tokenize it into words. Tokens never cross word boundaries."""
        joined, text_offsets = join_texts(
            [self._prepare(text) for text in texts], _TEXT_END_MARKER
        )
        data = np.frombuffer(joined, np.uint8)
        classes = self._byte_classes(joined)
        is_char_start = (data & 0xC0) != 0x80
        is_word_start = is_run_start(classes) | is_char_start & (classes == _MARK)
        if self._keeps_spaces:
            # Split off the last whitespace character before a word; a plain space becomes that word's prefix.
            last_spaces = np.flatnonzero(
                (classes[:-1] == _SPACE) & (classes[1:] < _SPACE)
            )
            is_word_start[last_spaces + 1] = data[last_spaces] != ord(" ")
            while not (is_aligned := is_char_start[last_spaces]).all():
                last_spaces -= ~is_aligned
            is_word_start[last_spaces] = True
            keep_mask = np.ones(len(data), bool)
        else:
            is_word_start |= is_char_start & (classes == _DIGIT)
            keep_mask = classes != _SPACE
        apostrophes = np.flatnonzero(is_word_start & (data == ord("'")))
        for contraction in _CONTRACTIONS:
            matches = apostrophes
            for offset, byte in enumerate(contraction, 1):
                matches = matches[data[matches + offset] == byte]
            (
                is_word_start[matches + 1],
                is_word_start[matches + 1 + len(contraction)],
            ) = (False, True)
        keep_mask[text_offsets[1:, None] - 1 - np.arange(len(_TEXT_END_MARKER))] = False
        return extract_words(data, text_offsets, is_word_start, keep_mask)

    def index_words(self, text_batches: Iterable[pa.Array]) -> IndexedWords:
        """Split batches of texts into words and dictionary-encode them in descending order of frequency."""
        chunks, n_words = [], []
        for texts in text_batches:
            words = self.split(texts.to_pylist())
            chunks.append(words.values.dictionary_encode())
            n_words.append(words.value_lengths().to_numpy())
        merged = pa.concat_arrays(
            [chunk.dictionary for chunk in chunks]
        ).dictionary_encode()
        counts = np.concatenate(
            [np.bincount(chunk.indices.to_numpy()) for chunk in chunks]
        )
        frequency_order = np.argsort(
            -np.bincount(merged.indices.to_numpy(), counts), kind="stable"
        )
        index_map = np.argsort(frequency_order).astype(np.int32)[
            merged.indices.to_numpy()
        ]
        offsets = lengths_to_offsets([len(chunk.dictionary) for chunk in chunks])
        indices = [
            index_map[offset:].take(chunk.indices.to_numpy())
            for offset, chunk in zip(offsets, chunks)
        ]
        return IndexedWords(
            merged.dictionary.take(frequency_order),
            np.concatenate(indices),
            np.concatenate(n_words),
        )

    @cached_property
    def _merges(self) -> tuple[np.ndarray, IntHashTable, np.ndarray]:
        """Lookup tables for byte token ids (word-internal and word-final), merge rank by pair, and merged id by rank."""
        model = json.loads(self._source)["model"]
        vocab = model["vocab"]
        byte_ids = np.array(
            [
                [vocab[char + suffix] for char in _BYTE_ALPHABET]
                for suffix in ("", self._word_end)
            ],
            "<u4",
        )
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        rank_by_pair = {
            vocab[left] << 32 | vocab[right]: rank
            for rank, (left, right) in enumerate(pairs)
        }
        ranks = IntHashTable()
        ranks.add(
            np.fromiter(rank_by_pair, np.int64),
            np.fromiter(rank_by_pair.values(), np.int64),
        )
        return (
            byte_ids,
            ranks,
            np.array([vocab[left + right] for left, right in pairs], "<u4"),
        )

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left.astype(np.int64) << 32 | right
        return self._merges[1].get(pairs.ravel()).astype(np.uint32).reshape(pairs.shape)

    def _merge(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Apply BPE merges to each word's symbols in place and return the token count per word.

        Words of equal length are processed as one matrix, longest first. Each word merges its lowest-ranked pair
        and carries over to the next iteration, along with the words that are one symbol shorter.
        """
        n_tokens = lengths.copy()
        max_length = lengths.max(initial=0)
        words = np.empty(0, np.intp)
        ids = np.empty((0, max_length), "<u4")
        ranks = np.empty((0, max_length), np.uint32)
        for width in range(max_length, 0, -1):
            new_words = np.flatnonzero(lengths == width)
            new_ids = symbols[starts[new_words, None] + np.arange(width)]
            new_ranks = np.full(new_ids.shape, _NO_MERGE, np.uint32)
            new_ranks[:, :-1] = self._rank(new_ids[:, :-1], new_ids[:, 1:])
            words = np.append(words, new_words)
            ids = np.vstack([ids, new_ids])
            ranks = np.vstack([ranks, new_ranks])

            merge_cols = ranks.argmin(axis=1)
            can_merge = ranks[np.arange(len(words)), merge_cols] != _NO_MERGE
            finished = words[~can_merge]
            symbols[starts[finished, None] + np.arange(width)], n_tokens[finished] = (
                ids[~can_merge],
                width,
            )

            rows = np.flatnonzero(can_merge)
            words, merge_cols = words[rows], merge_cols[rows]
            ids[rows, merge_cols] = self._merges[2][ranks[rows, merge_cols]]
            keep_mask = np.repeat(can_merge[:, None], width, axis=1)
            keep_mask[rows, merge_cols + 1] = False
            ids, ranks = ids[keep_mask], ranks[keep_mask]
            merged_positions = np.arange(len(words)) * (width - 1) + merge_cols
            ranks[merged_positions] = _NO_MERGE
            stale_pairs = np.append(
                merged_positions[merge_cols > 0] - 1,
                merged_positions[merge_cols < width - 2],
            )
            ranks[stale_pairs] = self._rank(ids[stale_pairs], ids[stale_pairs + 1])
            ids = ids.reshape(len(words), width - 1)
            ranks = ranks.reshape(len(words), width - 1)
        return n_tokens

    def _encode(self, words: pa.BinaryArray) -> pa.BinaryArray:
        data, offsets = unpack_binary_array(words)
        starts = offsets[:-1]
        last_positions = offsets[1:] - 1
        lengths = np.diff(offsets)
        inner_ids, final_ids = self._merges[0]
        symbols = inner_ids[data]
        symbols[last_positions] = final_ids[data[last_positions]]
        is_special = is_special_token_marker(data, starts)
        needs_fallback = is_special | (lengths > _MAX_VECTORIZED_WORD_LENGTH)
        n_tokens = self._merge(symbols, starts, np.where(needs_fallback, 0, lengths))
        for i in np.flatnonzero(needs_fallback):
            word = words[i].as_py()
            if is_special[i]:
                ids = [
                    self._special_ids[
                        ord(word.decode(errors="surrogatepass")) - _FIRST_MARK
                    ]
                ]
            else:
                ids = [
                    token.id for token in self._library.model.tokenize(self.spell(word))
                ]
            symbols[starts[i] : starts[i] + len(ids)], n_tokens[i] = ids, len(ids)
        return binary_array(
            symbols[np.repeat(starts, n_tokens) + positions_in_runs(n_tokens)],
            lengths_to_offsets(n_tokens),
        )

    def encode_words(self, words: pa.Array) -> pa.BinaryArray:
        """Encode each word from :meth:`split` as token ids, packed as little-endian uint32 values."""
        words = words.cast(pa.binary())
        chunks = [
            self._encode(words.slice(start, _WORDS_PER_BATCH))
            for start in range(0, len(words), _WORDS_PER_BATCH)
        ]
        return pa.concat_arrays(chunks) if chunks else words

    @staticmethod
    def spell(word: bytes) -> str:
        """Map raw bytes to the vocabulary's byte-level alphabet."""
        return word.decode("latin-1").translate(_BYTE_ALPHABET)

    def token_lengths(self, chars: str, ends_word: bool) -> list[int]:
        """Return the token lengths of a word or word prefix given in the byte-level alphabet."""
        # A space is not in the byte-level alphabet, so it absorbs the end-of-word suffix and is then dropped.
        tokens = self._library.model.tokenize(chars if ends_word else chars + " ")
        return [len(token.value.removesuffix(self._word_end)) for token in tokens]

    def token_spellings(self) -> set[str]:
        """Return every token string that BPE merging can produce, without the end-of-word suffix."""
        return {
            token.removesuffix(self._word_end)
            for token in self._library.get_vocab(with_added_tokens=False)
        }

    def pieces(self) -> pa.Table:
        """Return a table of each token ``id`` and the bytes it decodes to (``piece``)."""
        char_to_byte = {char: byte for byte, char in enumerate(_BYTE_ALPHABET)}

        def decode_token(token: str) -> bytes:
            is_byte_level = not self.piece_separator and all(
                char in char_to_byte for char in token
            )
            return (
                bytes(map(char_to_byte.get, token)) if is_byte_level else token.encode()
            )

        vocab = self._library.get_vocab()
        return pa.table(
            {
                "id": pa.array(vocab.values(), pa.int32()),
                "piece": pa.array(map(decode_token, vocab), pa.binary()),
            }
        )
