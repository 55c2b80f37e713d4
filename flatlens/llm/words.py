"""Represent the characters, words and shingles of a batch of texts as flat arrays."""

import sys
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from flatlens.operators.batches import (
    sizes_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    mix64,
    sums,
)

_HASH_BASE = 0x9E3779B97F4A7C15

# Scripts that are written without spaces; each of their characters counts as a word.
_UNSPACED_SCRIPT_PATTERN = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"
)
_WORD_CHAR_PATTERN = r"[\p{L}\p{N}\p{M}]"


@cache
def _class_table(patterns: tuple[str, ...]) -> np.ndarray:
    """Map each code point to its first matching pattern's index, or ``len(patterns)`` if none."""
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    characters = code_points.tobytes().decode("utf-32-le", "surrogatepass")
    table = np.full(len(code_points), len(patterns), np.uint8)
    for index, pattern in reversed(list(enumerate(patterns))):
        for match in regex.finditer(f"{pattern}+", characters):
            table[match.start() : match.end()] = index
    return table


def _code_points(texts: pa.Array, separator: str = "") -> tuple[np.ndarray, np.ndarray]:
    """Return flattened code points and text offsets, with ``separator`` appended to each text."""
    strings = texts.to_pylist()
    code_points = np.frombuffer(
        separator.join([*strings, ""]).encode("utf-32-le"), "<u4"
    )
    return code_points, sizes_to_offsets(
        [len(text) + len(separator) for text in strings]
    )


def to_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and their offsets."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = sizes_to_offsets(pc.binary_length(values).to_numpy())
    if not offsets[-1]:
        return np.zeros(0, np.uint8), offsets
    start_offset = np.frombuffer(offsets_buffer, np.int64, 1, 8 * values.offset)[0]
    return np.frombuffer(data_buffer, np.uint8, offsets[-1], start_offset), offsets


def count_char_classes(texts: pa.Array, patterns: tuple[str, ...]) -> np.ndarray:
    """Count each text's characters by first matching pattern.

    Returns one row per text, with a column per pattern and a final one for unmatched characters.
    """
    code_points, offsets = _code_points(texts)
    num_classes = len(patterns) + 1
    bin_indices = np.repeat(np.arange(len(texts)) * num_classes, np.diff(offsets))
    bin_indices += _class_table(patterns).take(code_points)
    return np.bincount(bin_indices, minlength=len(texts) * num_classes).reshape(
        -1, num_classes
    )


def shingle_hashes(words: np.ndarray, shingle_size: int) -> np.ndarray:
    """Hash each window of ``shingle_size`` word hashes, indexed by start position."""
    num_shingles = max(len(words) - shingle_size + 1, 0)
    hashes = np.zeros(num_shingles, np.uint64)
    for position in range(shingle_size):
        hashes *= np.uint64(_HASH_BASE)
        hashes += words[position : position + num_shingles]
    return mix64(hashes)


def value_counts(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the list index and frequency of each distinct 32-bit value within each list."""
    keys, counts = np.unique(
        offsets_to_parent_indices(offsets) << 32 | values, return_counts=True
    )
    return keys >> 32, counts


@dataclass(frozen=True)
class Parts:
    """Dictionary-encoded words or lines for a batch of texts.

    The parts of text ``n`` are ``distinct[codes[offsets[n]:offsets[n + 1]]]``.
    """

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def words(cls, texts: pa.Array) -> "Parts":
        """Split texts on ASCII whitespace, dropping empty strings."""
        parts = pc.ascii_split_whitespace(texts)
        return cls._keeping(parts, pc.not_equal(parts.flatten(), ""))

    @classmethod
    def lines(cls, texts: pa.Array) -> "Parts":
        """Split texts on line feeds, dropping blank lines."""
        parts = pc.split_pattern(texts, "\n")
        return cls._keeping(
            parts, pc.not_equal(pc.ascii_trim_whitespace(parts.flatten()), "")
        )

    @classmethod
    def _keeping(cls, parts: pa.ListArray, mask: pa.Array) -> "Parts":
        encoded = parts.flatten().filter(mask).dictionary_encode()
        offsets = sizes_to_offsets(mask.to_numpy(zero_copy_only=False))[
            parts.offsets.to_numpy()
        ]
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    def counts(self) -> np.ndarray:
        """Return the number of parts in each text."""
        return np.diff(self.offsets)

    def total(self, values: pa.Array) -> np.ndarray:
        """Sum ``values`` over each text's parts, given one count or flag per distinct part."""
        return sums(values.to_numpy(zero_copy_only=False)[self.codes], self.offsets)

    def repeats(self) -> np.ndarray:
        """Count the duplicate parts in each text, excluding first occurrences."""
        text_indices, _ = value_counts(self.codes, self.offsets)
        return self.counts() - np.bincount(
            text_indices, minlength=len(self.offsets) - 1
        )

    def in_repeated_runs(self, n: int) -> np.ndarray:
        """Count the parts of each text covered by an n-gram that repeats within that text."""
        text_indices = offsets_to_parent_indices(self.offsets)
        starts = np.flatnonzero(
            np.arange(len(text_indices)) + n <= self.offsets[text_indices + 1]
        )
        group_ids = text_indices[starts]
        for position in range(n):
            prefix_keys = group_ids << 32 | self.codes[starts + position]
            _, group_ids, counts = np.unique(
                prefix_keys, return_inverse=True, return_counts=True
            )
            is_repeated = counts[group_ids] > 1
            starts = starts[is_repeated]
            group_ids = group_ids[is_repeated]
        is_covered = np.zeros(len(text_indices), bool)
        is_covered[starts[:, None] + np.arange(n)] = True
        return sums(is_covered, self.offsets)


@cache
def _char_hash_table() -> np.ndarray:
    """Build a lookup table of case-insensitive hashes, indexed by code point."""
    folded = np.arange(sys.maxunicode + 1, dtype=np.uint64)
    for code_point in np.flatnonzero(_class_table((r"\p{Cased}",)) == 0):
        letter = chr(code_point)
        folded[code_point] = ord(min(letter.casefold(), letter.lower(), key=len)[0])
    return mix64(folded)


@dataclass(frozen=True)
class FoldedWords:
    """Hashes of alphanumeric words, ignoring case, punctuation and whitespace.

    The words of text ``n`` span ``offsets[n]:offsets[n + 1]``. ``owners`` holds each word's text
    index, and ``begins`` and ``ends`` hold its code point offsets within that text.
    """

    hashes: np.ndarray
    offsets: np.ndarray
    owners: np.ndarray
    begins: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "FoldedWords":
        """Split texts into words and hash each word. ``texts`` must not contain nulls."""
        code_points, text_offsets = _code_points(texts, separator=" ")
        char_classes = _class_table(
            (_UNSPACED_SCRIPT_PATTERN, _WORD_CHAR_PATTERN)
        ).take(code_points)
        in_word = char_classes < 2
        in_spaced_word = char_classes == 1
        continues_word = np.concatenate(
            [[False], in_spaced_word[:-1] & in_spaced_word[1:], [False]]
        )
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1

        sizes = ends - starts
        char_positions = concat_ranges(np.zeros_like(sizes), sizes)
        weights = mix64(
            np.arange(1, sizes.max(initial=0) + 1, dtype=np.uint64)
        ) | np.uint64(1)
        terms = _char_hash_table().take(code_points[in_word]) * weights.take(
            char_positions
        )
        hashes = mix64(np.add.reduceat(terms, sizes_to_offsets(sizes)[:-1]))

        offsets = np.searchsorted(starts, text_offsets)
        text_indices = offsets_to_parent_indices(offsets)
        text_starts = text_offsets[text_indices]
        return cls(
            hashes, offsets, text_indices, starts - text_starts, ends - text_starts
        )

    def of_text(self, text_index: int) -> slice:
        """Return the slice that selects the words of the given text."""
        return slice(self.offsets[text_index], self.offsets[text_index + 1])
