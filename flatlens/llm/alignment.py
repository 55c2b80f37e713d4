"""Vectorized search for similar spans across many pairs of excerpts.

Each excerpt is hashed once, regardless of how many pairs it is in. Each pair is reduced to runs of
shingles that are consecutive in both excerpts, and the spans of all pairs are split in bulk.
"""

from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa

from flatlens.llm.compact_windows import PassageDedupConfig
from flatlens.llm.words import shingle_hashes
from flatlens.operators.batches import (
    sizes_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    sums,
)

# Parallel arrays of each span's first shingle, last shingle, source index and similarity.
Spans = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]

_SHINGLES_AT_ONCE = 1 << 18

# Sentinel position for a shingle missing from the source. Not -1, which is adjacent to position 0.
_MISSING_CODE = -2


class Alignment:
    """Aligns excerpts stored as concatenated ``shingles`` delimited by ``offsets``."""

    def __init__(
        self, shingles: np.ndarray, offsets: np.ndarray, repeats: PassageDedupConfig
    ) -> None:
        self.shingles = shingles
        self.repeats = repeats
        self.codes = _dictionary_encode(shingles)
        self.begins = offsets[:-1]
        self.ends = offsets[1:]
        self.sizes = np.diff(offsets)
        self.index = np.sort(self.codes << 32 | np.arange(len(shingles)))
        positions = self.index & 0xFFFFFFFF
        is_repeat = (np.diff(self.index >> 32) == 0) & (
            np.diff(offsets_to_parent_indices(offsets)[positions]) == 0
        )
        self.recurring = np.sort(positions[:-1][is_repeat])
        self.lags = np.zeros(len(shingles), np.int32)
        self.lags[positions[1:][is_repeat]] = np.diff(positions)[is_repeat]
        self._table = np.full(len(shingles), _MISSING_CODE, np.int32)

    def stretches(self, targets: np.ndarray, sources: np.ndarray) -> Spans:
        """Return the spans of ``targets`` that match their ``sources``, excluding nested spans.

        Each source is scanned from its start, then rescanned after each shared run that recurs in
        it. In that case exact passages are also matched by content, which is robust to repetition.
        """
        spans = (*np.zeros((3, 0), np.int64), np.zeros(0))
        for pair_batch in _batch_slices(self.sizes[targets] + self.sizes[sources]):
            target = targets[pair_batch]
            source = sources[pair_batch]
            rescan_pairs, scan_starts = self._later_origins(target, source)
            if len(ambiguous_pairs := np.unique(rescan_pairs)):
                spans = _drop_nested_spans(
                    spans,
                    self._verbatim(target[ambiguous_pairs], source[ambiguous_pairs]),
                )
            scan_starts = np.append(self.begins[source], scan_starts)
            order = scan_starts.argsort(kind="stable")
            scan_pairs = np.append(np.arange(len(target)), rescan_pairs)[order]
            scan_starts = scan_starts[order]
            target = target[scan_pairs]
            source = source[scan_pairs]
            for batch in _batch_slices(self.sizes[target]):
                spans = _drop_nested_spans(
                    spans,
                    *self.similar(target[batch], source[batch], scan_starts[batch]),
                )
        return spans

    def _later_origins(
        self, own: np.ndarray, source: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the pairs whose source repeats a shared run, and the position after each such run."""
        low, high = self.recurring.searchsorted(
            [self.begins[source], self.ends[source]]
        )
        pairs = offsets_to_parent_indices(sizes_to_offsets(high - low))
        positions = self.recurring[concat_ranges(low, high - low)]
        keys = self.codes[positions] << 32
        targets = own[pairs]
        low, high = self.index.searchsorted(
            keys | [self.begins[targets], self.ends[targets]]
        )
        pairs = pairs[low < high]
        positions = positions[low < high]
        is_run_end = (np.diff(positions, append=-1) != 1) | (
            np.diff(pairs, append=-1) != 0
        )
        return pairs[is_run_end], positions[is_run_end] + 1

    def _first_places(
        self,
        codes: np.ndarray,
        target_pos: np.ndarray,
        offsets: np.ndarray,
        bounds: np.ndarray,
    ) -> np.ndarray:
        """Find the first occurrence of each code at ``target_pos`` within its pair's ``bounds``."""
        target_codes = codes.take(target_pos)
        source_pos = np.empty(len(target_pos), np.int32)
        group_starts = np.flatnonzero(np.diff(bounds, prepend=-1).any(axis=0))
        group_offsets = [*offsets[group_starts].tolist(), len(target_pos)]
        for low, high, (start, end) in zip(
            group_offsets, group_offsets[1:], bounds.T[group_starts].tolist()
        ):
            self._table[codes[start:end][::-1]] = np.arange(end - 1, start - 1, -1)
            source_pos[low:high] = self._table.take(target_codes[low:high])
            self._table[codes[start:end]] = _MISSING_CODE
        return source_pos

    @cached_property
    def _passage_codes(self) -> np.ndarray:
        return _dictionary_encode(shingle_hashes(self.shingles, self.repeats.width))

    def _verbatim(self, own: np.ndarray, source: np.ndarray) -> Spans:
        sizes = np.maximum(self.sizes - self.repeats.width + 1, 0)
        target_pos = concat_ranges(self.begins[own], sizes[own])
        offsets = sizes_to_offsets(sizes[own])
        bounds = np.stack([self.begins[source], self.begins[source] + sizes[source]])
        is_match = (
            self._first_places(self._passage_codes, target_pos, offsets, bounds) >= 0
        )
        first, last = _find_runs(is_match, is_match[:-1] & is_match[1:], offsets)
        sources = source[offsets.searchsorted(first, "right") - 1]
        return (
            target_pos[first],
            target_pos[last] + self.repeats.width - 1,
            sources,
            np.ones(len(first)),
        )

    def similar(
        self, own: np.ndarray, source: np.ndarray, scan_starts: np.ndarray
    ) -> Iterator[Spans]:
        """Yield what ``find_similar_spans`` finds per pair, scanning sources from ``scan_starts``."""
        target_pos = concat_ranges(self.begins[own], self.sizes[own])
        offsets = sizes_to_offsets(self.sizes[own])
        bounds = np.stack([scan_starts, self.ends[source]])
        config = self.repeats
        source_pos = self._first_places(self.codes, target_pos, offsets, bounds)
        lags = self.lags.take(target_pos)
        count_target_dups, count_shared_dups, count_source_dups = map(
            _make_duplicate_counter, (lags, lags * (source_pos >= 0), self.lags)
        )
        first, last = _find_runs(source_pos >= 0, np.diff(source_pos) == 1, offsets)
        is_span_start = np.diff(offsets.searchsorted(first, "right"), prepend=0) > 0
        while len(first):
            first_runs = np.flatnonzero(is_span_start)
            source_first = source_pos[first]
            source_last = source_pos[last]
            run_counts = np.diff(first_runs, append=len(is_span_start))
            start = first[first_runs]
            end = last[first_runs + run_counts - 1]
            source_start = np.minimum.reduceat(source_first, first_runs)
            source_end = np.maximum.reduceat(source_last, first_runs)
            intersection = np.add.reduceat(
                last - first + 1, first_runs
            ) - count_shared_dups(start, end)
            total_size = (
                end
                - start
                + source_end
                - source_start
                + 2
                - count_target_dups(start, end)
                - count_source_dups(source_start, source_end)
            )
            similarity = intersection / (total_size - intersection)
            gaps = (first - np.roll(last, 1)) * ~is_span_start
            is_long = end - start + 1 >= config.width
            is_match = is_long & (similarity >= config.min_similarity)
            is_match &= np.maximum.reduceat(gaps, first_runs) <= config.min_words
            sources = source[offsets.searchsorted(start[is_match], "right") - 1]
            yield target_pos[start[is_match]], target_pos[
                end[is_match]
            ], sources, similarity[is_match]

            split_gaps = np.maximum(
                gaps, np.abs(source_first - np.roll(source_last, 1)) * ~is_span_start
            )
            max_gaps = np.maximum.reduceat(split_gaps, first_runs)
            should_split = is_long & ~is_match & (max_gaps > 1)
            split_candidates = np.flatnonzero(
                split_gaps == np.repeat(max_gaps, run_counts)
            )
            bound_sums = split_candidates.searchsorted(
                [first_runs[should_split], (first_runs + run_counts)[should_split]]
            ).sum(axis=0)
            is_span_start[split_candidates[bound_sums // 2]] = True
            active_runs = np.flatnonzero(np.repeat(should_split, run_counts))
            first = first[active_runs]
            last = last[active_runs]
            is_span_start = is_span_start[active_runs]


def _dictionary_encode(hashes: np.ndarray) -> np.ndarray:
    return pa.array(hashes).dictionary_encode().indices.to_numpy().astype(np.int64)


def _batch_slices(sizes: np.ndarray) -> Iterator[slice]:
    starts = np.flatnonzero(
        np.diff(sizes_to_offsets(sizes)[:-1] // _SHINGLES_AT_ONCE, prepend=-1)
    )
    return map(slice, starts, [*starts[1:], None])


def _find_runs(
    mask: np.ndarray, is_consecutive: np.ndarray, offsets: np.ndarray
) -> list[np.ndarray]:
    """Return the first and last positions of each run in ``mask``. Runs never cross an offset."""
    is_boundary = np.ones(len(mask) + 1, bool)
    is_boundary[1:-1] = ~is_consecutive
    is_boundary[offsets] = True
    return [
        np.flatnonzero(mask & is_boundary[:-1]),
        np.flatnonzero(mask & is_boundary[1:]),
    ]


def _make_duplicate_counter(
    lags: np.ndarray,
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Build a function that counts the duplicate shingles within each span.

    ``lags`` holds each shingle's distance to its previous occurrence, or 0 if there is none.
    """
    duplicate_pos = np.flatnonzero(lags > 0)
    previous_pos = duplicate_pos - lags[duplicate_pos]

    def count_duplicates(first: np.ndarray, last: np.ndarray) -> np.ndarray:
        low, high = duplicate_pos.searchsorted([first, last + 1])
        in_span = previous_pos[concat_ranges(low, high - low)] >= np.repeat(
            first, high - low
        )
        return sums(in_span, sizes_to_offsets(high - low))

    return count_duplicates


def _drop_nested_spans(*batches: Spans) -> Spans:
    first, last, source, similarity = columns = [*map(np.concatenate, zip(*batches))]
    order = np.lexsort((source, -similarity, -last, first))
    maximal_idx = order[np.diff(np.maximum.accumulate(last[order]), prepend=-1) > 0]
    return tuple(column[maximal_idx] for column in columns)
