"""Memoize an expensive per-word function using a vectorised hash table."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import chain
from operator import or_

import numpy as np
import pyarrow as pa

from flatlens.llm.words import Parts, to_bytes_and_offsets
from flatlens.operators.batches import sizes_to_offsets, concat_ranges, mix64

# The cache uses up to 64 bytes per word.
MAX_WORDS = 1 << 21
_VALUES_PER_WORD = 6

# Keys are a word's bytes padded with 0xFF, which never occurs in UTF-8. Words too long for a key
# rarely repeat and are not cached.
_KEY_PARTS = 3
_PADDING_MASKS = np.array([2**64 - 256**num_bytes for num_bytes in range(9)], np.uint64)


@dataclass(frozen=True)
class Tokens:
    """A ragged array of 32-bit IDs. Text ``n`` maps to ``ids[offsets[n]:offsets[n + 1]]``."""

    ids: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, sequences: Sequence[Sequence[int]]) -> "Tokens":
        """Flatten Python sequences into IDs and offsets."""
        sizes = np.fromiter(map(len, sequences), np.int64, len(sequences))
        return cls(
            np.fromiter(chain.from_iterable(sequences), "<i4"), sizes_to_offsets(sizes)
        )

    def take(self, indices: np.ndarray) -> "Tokens":
        """Return the sequences at the given indices."""
        starts = self.offsets.take(indices)
        sizes = self.offsets[1:].take(indices) - starts
        return Tokens(
            self.ids.take(concat_ranges(starts, sizes)), sizes_to_offsets(sizes)
        )

    def followed_by(self, other: "Tokens") -> "Tokens":
        """Concatenate this batch of sequences with ``other``."""
        offsets = np.append(self.offsets, other.offsets[1:] + len(self.ids))
        return Tokens(np.append(self.ids, other.ids), offsets)

    def ended_by(self, end_id: int) -> "Tokens":
        """Return a copy with ``end_id`` appended to each sequence."""
        ids = np.insert(self.ids, self.offsets[1:], end_id)
        return Tokens(ids, self.offsets + np.arange(len(self.offsets)))


class WordCache:
    """A per-word cache that calls ``compute`` only on misses and evicts all entries when full.

    Lookups use linear probing and compare full keys, so hash collisions cannot cause false hits.
    Entry indices start at 1; 0 marks an empty slot.
    """

    def __init__(
        self,
        compute: Callable[[list[str]], Sequence[Sequence[int]]],
        max_words: int = MAX_WORDS,
    ) -> None:
        self._compute = compute
        self._max_words = max_words
        self._size = 0
        self._slots = np.zeros(2 * max_words, np.int32)
        self._keys = np.zeros((max_words + 1, _KEY_PARTS), np.uint64)
        id_buffer = np.zeros(_VALUES_PER_WORD * max_words, "<i4")
        self._known = Tokens(id_buffer, np.zeros(max_words + 2, np.int64))

    def apply(self, words: Parts) -> Tokens:
        """Return the concatenated IDs of each text's words, computing any that are not cached."""
        keys, is_cacheable = _build_keys(words.distinct)
        entries = self._find(keys) * is_cacheable
        misses = np.flatnonzero(entries == 0)
        uncached_words = (
            words.distinct.take(misses).to_numpy(zero_copy_only=False).tolist()
        )
        computed = Tokens.of(self._compute(uncached_words) if uncached_words else [])

        indices = np.arange(len(entries))
        indices[misses] = len(entries) + np.arange(len(misses))
        tokens = (
            self._known.take(entries)
            .followed_by(computed)
            .take(indices.take(words.codes))
        )
        cacheable_indices = np.flatnonzero(is_cacheable[misses])
        self._add(keys[misses[cacheable_indices]], computed.take(cacheable_indices))
        return Tokens(tokens.ids, tokens.offsets[words.offsets])

    def _home(self, keys: np.ndarray) -> np.ndarray:
        hashes = np.zeros(len(keys), np.uint64)
        for part in keys.T:
            hashes = mix64(hashes ^ part)
        return (hashes % len(self._slots)).astype(np.intp)

    def _find(self, keys: np.ndarray) -> np.ndarray:
        """Return the entry index for each key, or 0 on a cache miss."""
        result = np.zeros(len(keys), np.intp)
        pending = np.arange(len(keys))
        slots = self._home(keys)
        while len(pending):
            result[pending] = entries = self._slots.take(slots)
            differences = self._keys.take(entries, axis=0) ^ keys.take(pending, axis=0)
            collided = (entries > 0) & (reduce(or_, differences.T) > 0)
            pending = pending[collided]
            slots = (slots[collided] + 1) % len(self._slots)
        return result

    def _add(self, keys: np.ndarray, tokens: Tokens) -> None:
        def has_capacity(cache_size: int) -> bool:
            end = self._known.offsets[cache_size + 1] + len(tokens.ids)
            return cache_size + len(keys) <= self._max_words and end <= len(
                self._known.ids
            )

        if not has_capacity(0):
            return
        if not has_capacity(self._size):
            self._slots[:], self._size = 0, 0
        entries = self._size + 1 + np.arange(len(keys))
        start = self._known.offsets[self._size + 1]
        self._keys[entries], self._known.offsets[entries + 1] = (
            keys,
            start + tokens.offsets[1:],
        )
        self._known.ids[start : start + len(tokens.ids)] = tokens.ids
        self._size += len(keys)

        slots = self._home(keys)
        while len(entries):
            is_free = self._slots[slots] == 0
            self._slots[slots[is_free]] = entries[is_free]
            collided = self._slots[slots] != entries
            entries = entries[collided]
            slots = (slots[collided] + 1) % len(self._slots)


def _build_keys(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a fixed-width key per word and a mask of the words that fit without truncation."""
    data, offsets = to_bytes_and_offsets(words)
    padded = np.append(data, np.zeros(8 * _KEY_PARTS, np.uint8))
    sizes = np.diff(offsets)
    sliding_view = np.ndarray(len(padded) - 7, "<u8", padded, strides=1)
    part_offsets = 8 * np.arange(_KEY_PARTS)
    padding = _PADDING_MASKS.take(sizes[:, None] - part_offsets, mode="clip")
    return (
        sliding_view[offsets[:-1, None] + part_offsets] | padding,
        sizes <= 8 * _KEY_PARTS,
    )
