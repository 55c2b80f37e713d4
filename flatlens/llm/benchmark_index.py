"""Search texts for a batch of benchmark items using the SimHash of item-length sliding windows.

Window lengths are bucketed so that items of similar length share one scan of a text. Each item is
indexed by all its windows of the largest bucketed length that fits at every stride offset, which
guarantees that a verbatim copy produces an identical fingerprint.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from flatlens.llm.words import FoldedWords, shingle_hashes
from flatlens.operators.batches import sizes_to_offsets, concat_ranges

_NUM_BLOCKS = 4
_BLOCK_VALUES = 1 << 16
_WINDOW_BATCH_SIZE = 1 << 14


@dataclass(frozen=True)
class MatchConfig:
    """Criteria for matching a passage to a benchmark item.

    Windows are fingerprinted from their n-grams of ``fingerprint_words`` words. Any window within
    Hamming distance ``radius`` of an item's window is a candidate. A candidate is confirmed if it
    contains at least ``min_similarity``, by weight, of the item's ``shingle_words``-word shingles.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    fingerprint_words: int = 2
    radius: int = 11


class BenchmarkItem(NamedTuple):
    """The word hashes of a benchmark item, and its sorted distinct shingles with their weights."""

    item_id: int
    words: np.ndarray
    shingles: np.ndarray
    weights: np.ndarray


class Match(NamedTuple):
    """A verified match, with the index of the text and the passage's offsets in code points."""

    text: int
    item_id: int
    start: int
    end: int
    similarity: float


class HammingIndex:
    """Finds all indexed fingerprints within a Hamming radius using multi-index hashing.

    If two 64-bit fingerprints differ in at most ``radius`` bits, one of their four blocks differs
    in at most ``radius // 4``. Each block is indexed under all values within that distance, so a
    search takes four lookups.
    See Norouzi, Punjani and Fleet, "Fast Search in Hamming Space with Multi-Index Hashing" (2012).
    """

    def __init__(self, fingerprints: np.ndarray, radius: int) -> None:
        self._fingerprints = fingerprints
        self._radius = radius
        values = np.arange(_BLOCK_VALUES, dtype=np.uint16)
        flip_masks = values[np.bitwise_count(values) <= radius // _NUM_BLOCKS]
        self._tables = []
        for block in _split_fingerprints(fingerprints):
            keys = (block[:, None] ^ flip_masks).ravel()
            sizes = np.bincount(keys, minlength=_BLOCK_VALUES)
            entries = (np.argsort(keys, kind="stable") // len(flip_masks)).astype(
                np.int32
            )
            self._tables.append(
                (sizes > 0, sizes_to_offsets(sizes).astype(np.int32), entries)
            )

    def search(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and fingerprint indices of every pair within the radius."""
        pairs = []
        for block, (is_occupied, offsets, entries) in zip(
            _split_fingerprints(queries), self._tables
        ):
            query_idx = np.flatnonzero(is_occupied.take(block))
            keys = block.take(query_idx).astype(np.intp)
            starts = offsets.take(keys)
            sizes = offsets[1:].take(keys) - starts
            query_idx = np.repeat(query_idx, sizes)
            candidate_idx = entries.take(concat_ranges(starts, sizes))
            distances = np.bitwise_count(
                queries.take(query_idx) ^ self._fingerprints.take(candidate_idx)
            )
            hits = np.flatnonzero(distances <= self._radius)
            pairs.append(
                query_idx[hits] * len(self._fingerprints) + candidate_idx[hits]
            )
        return np.divmod(np.unique(np.concatenate(pairs)), len(self._fingerprints))


def _split_fingerprints(fingerprints: np.ndarray) -> np.ndarray:
    return fingerprints.view(np.uint16).reshape(-1, _NUM_BLOCKS).T


class _Sweep(NamedTuple):
    """A sliding window of ``length`` shingles of ``width`` words, advancing by ``stride`` words."""

    width: int
    length: int

    @property
    def stride(self) -> int:
        return max(self.length // 6, 1)

    @classmethod
    def for_item(cls, num_words: int, width: int) -> "_Sweep":
        sweep = cls(min(width, num_words), 1)
        while True:
            next_sweep = cls(sweep.width, sweep.length + max(sweep.length // 4, 1))
            if next_sweep.width + next_sweep.length + next_sweep.stride - 2 > num_words:
                return sweep
            sweep = next_sweep


class SimHashPrefixSums:
    """Per-bit prefix sums of hashes, which give any window's SimHash with one subtraction.

    Counters use the smallest dtype that fits ``max_length`` and are summed 64 bits at a time.
    Carries between adjacent counters cancel out in the subtraction.
    """

    def __init__(self, hashes: np.ndarray, max_length: int) -> None:
        self._counter = np.min_scalar_type(max_length)
        bits = np.unpackbits(np.append(np.uint64(0), hashes).view(np.uint8)).reshape(
            -1, 64
        )
        self._totals = (
            bits.astype(self._counter, copy=False).view(np.uint64).cumsum(axis=0)
        )

    def fingerprints(self, starts: range, length: int) -> np.ndarray:
        """Return the SimHash of the window at each start position, skipping incomplete windows."""
        end_sums = self._totals[
            starts.start + length : starts.stop + length : starts.step
        ]
        bit_counts = (
            end_sums - self._totals[starts.start :: starts.step][: len(end_sums)]
        )
        return np.packbits(bit_counts.view(self._counter) > length // 2).view(np.uint64)


class BenchmarkIndex:
    """Fingerprints of a batch of benchmark items, with one Hamming index per window length."""

    def __init__(self, items: Sequence[BenchmarkItem], config: MatchConfig) -> None:
        self._items, self._matching = items, config
        windows: dict[_Sweep, list] = {}
        for item_idx, item in enumerate(items):
            sweep = _Sweep.for_item(len(item.words), config.fingerprint_words)
            prefix_sums = SimHashPrefixSums(
                shingle_hashes(item.words, sweep.width), sweep.length
            )
            simhashes = prefix_sums.fingerprints(range(len(item.words)), sweep.length)
            entry = (
                simhashes,
                np.full(len(simhashes), item_idx),
                np.arange(len(simhashes)),
            )
            windows.setdefault(sweep, []).append(entry)
        self._sweeps = {}
        for sweep, entries in windows.items():
            fingerprints, item_indices, offsets = map(np.concatenate, zip(*entries))
            self._sweeps[sweep] = (
                HammingIndex(fingerprints, config.radius),
                item_indices,
                offsets,
            )

    def matches(self, words: FoldedWords) -> list[Match]:
        """Return the most similar match per text and item, breaking ties by earliest position."""
        best_matches: dict[tuple[int, int], Match] = {}
        for text_idx, item_idx, start in sorted(set(self._candidates(words))):
            match = self._verify(words, text_idx, self._items[item_idx], start)
            current_best = best_matches.get((text_idx, item_idx))
            if match and not (
                current_best and current_best.similarity >= match.similarity
            ):
                best_matches[text_idx, item_idx] = match
        return list(best_matches.values())

    def _candidates(self, words: FoldedWords) -> Iterator[tuple[int, int, int]]:
        """Yield (text index, item index, implied start word) for each window within the radius."""
        max_length = max(sweep.length for sweep in self._sweeps)
        for batch_start in range(0, len(words.hashes), _WINDOW_BATCH_SIZE):
            batch_end = (
                batch_start
                + _WINDOW_BATCH_SIZE
                + max_length
                + self._matching.fingerprint_words
            )
            prefix_sums = {
                width: SimHashPrefixSums(
                    shingle_hashes(words.hashes[batch_start:batch_end], width),
                    max_length,
                )
                for width in {sweep.width for sweep in self._sweeps}
            }
            for sweep, (index, item_indices, offsets) in self._sweeps.items():
                starts = range(
                    -batch_start % sweep.stride, _WINDOW_BATCH_SIZE, sweep.stride
                )
                query_idx, hit_idx = index.search(
                    prefix_sums[sweep.width].fingerprints(starts, sweep.length)
                )
                window_starts = batch_start + starts.start + query_idx * sweep.stride
                yield from zip(
                    words.owners[window_starts],
                    item_indices[hit_idx],
                    window_starts - offsets[hit_idx],
                )

    def _verify(
        self, words: FoldedWords, text_idx: int, item: BenchmarkItem, start: int
    ) -> Match | None:
        """Compare an item with the words at ``start``, padding the range to allow for insertions."""
        text_range = words.of_text(text_idx)
        padding = len(item.words) // 8
        first = max(start - padding, text_range.start)
        stop = min(start + len(item.words) + padding, text_range.stop)
        width = min(self._matching.shingle_words, len(item.words))
        shingles = shingle_hashes(words.hashes[first:stop], width)
        shingle_idx = np.searchsorted(item.shingles, shingles) % len(item.shingles)
        matched_pos = np.flatnonzero(item.shingles[shingle_idx] == shingles)
        matched_weight = item.weights[np.unique(shingle_idx[matched_pos])].sum()
        similarity = round(matched_weight / item.weights.sum(), 9)
        if not len(matched_pos) or similarity < self._matching.min_similarity:
            return None
        char_start = words.begins[first + matched_pos[0]]
        char_end = words.ends[first + matched_pos[-1] + width - 1]
        return Match(text_idx, item.item_id, char_start, char_end, similarity)
