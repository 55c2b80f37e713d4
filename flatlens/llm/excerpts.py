"""Per-excerpt routines for finding the sources of duplicate passages in all earlier documents.

A duplicate passage starts and ends with a shingle of its source, and most shingles in between also
occur in the source. It is therefore enough to know which shingles occur in any earlier document:
this prunes most spans, and sources for the rest are found through their rarest shared shingle. The
excerpts containing a shingle form its candidate group (the ``circle`` column). Shingles from the
same line usually have the same candidate group.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from flatlens.llm.alignment import Alignment
from flatlens.llm.compact_windows import PassageDedupConfig
from flatlens.llm.words import FoldedWords, shingle_hashes
from flatlens.operators.batches import (
    sizes_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    mix64,
    sums,
)
from flatlens.operators.recurrence import KeyAggregator

SHINGLES_SCHEMA = (
    "doc_id long, excerpt_id long, size int, echoes int, place int, shingle long"
)
PROBES_SCHEMA = (
    "doc_id long, excerpt_id long, start long, excerpt string, circles array<long>, "
    "largest long, members long"
)

_EXCERPT_GROUPS_SCHEMA = (
    "doc_id long, excerpt_id long, size int, turns array<struct<circle long, turn long>>, "
    "seen array<struct<place int, circle long, members long>>"
)
_CANDIDATE_GROUP_DTYPE = np.dtype(
    [(name, "<i8") for name in ("earliest", "latest", "circle", "members")]
)

_EPSILON = 1e-6


def verify(batch: pa.RecordBatch, repeats: PassageDedupConfig) -> dict:
    """Return the passages of each ``excerpt`` verified as near-duplicates in its ``source_excerpt``."""
    texts = pa.concat_arrays([batch["excerpt"], batch["source_excerpt"]])
    words, shingle_starts, alignment = _build_alignment(texts, repeats)
    query_rows, source_rows = np.arange(len(texts)).reshape(2, -1)
    matches = [
        np.zeros((4, 0), int),
        *alignment.similar(query_rows, source_rows, alignment.begins[source_rows]),
    ]
    first, last, _, similarities = map(np.concatenate, zip(*matches))
    rows = words.owners[shingle_starts[first]]
    excerpt_starts = batch["start"].to_numpy()[rows]
    return {
        "doc_id": batch["doc_id"].take(rows),
        "start": excerpt_starts + words.begins[shingle_starts[first]],
        "end": excerpt_starts
        + words.ends[shingle_starts[last] + repeats.shingle_words - 1],
        "source_id": batch["source_id"].take(rows),
        "similarity": similarities,
    }


def shingles_of(batch: pa.RecordBatch, repeats: PassageDedupConfig) -> dict:
    """Return the distinct shingles of each ``excerpt``, with their first position as ``place``.

    ``size`` is the excerpt's length in bytes, and ``echoes`` is its number of duplicate shingles
    (total minus distinct).
    """
    words = FoldedWords.of(batch["excerpt"])
    shingles = shingle_hashes(words.hashes, repeats.shingle_words)
    parent_rows = words.owners[: len(shingles)]
    valid_idx = np.flatnonzero(parent_rows == words.owners[repeats.shingle_words - 1 :])
    dedup_keys = shingles[valid_idx] ^ mix64(parent_rows[valid_idx].astype(np.uint64))
    first_positions = valid_idx[np.sort(np.unique(dedup_keys, return_index=True)[1])]
    rows = parent_rows[first_positions]
    duplicate_counts = np.bincount(parent_rows[valid_idx]) - np.bincount(rows)
    return {
        "doc_id": batch["doc_id"].take(rows),
        "excerpt_id": batch["excerpt_id"].take(rows),
        "size": pc.binary_length(batch["excerpt"]).take(rows),
        "echoes": duplicate_counts[rows],
        "place": first_positions - words.offsets[rows],
        "shingle": shingles[first_positions].view(np.int64),
    }


def summarize_candidate_groups(repeats: PassageDedupConfig) -> KeyAggregator:
    """Build an aggregator that lists each excerpt's candidate groups spanning multiple documents.

    ``turns`` holds the excerpt's slot in each group. ``seen`` lists its shingles that occur in
    earlier documents, and is empty if they are too few to form a passage, even counting the
    excerpt's own duplicate shingles (``echoes``).
    """

    def init_states(shingles: np.ndarray) -> np.ndarray:
        doc_ids = shingles["doc_id"]
        return np.rec.fromarrays(
            [doc_ids, doc_ids, shingles["excerpt_id"], np.ones_like(doc_ids)],
            _CANDIDATE_GROUP_DTYPE,
        )

    def merge_states(states: np.ndarray, group_starts: np.ndarray) -> np.ndarray:
        reducers = zip(
            (np.minimum, np.maximum, np.bitwise_xor, np.add),
            _CANDIDATE_GROUP_DTYPE.names,
        )
        return np.rec.fromarrays(
            [ufunc.reduceat(states[n], group_starts) for ufunc, n in reducers],
            _CANDIDATE_GROUP_DTYPE,
        )

    def finalize(shingles: np.ndarray, groups: np.ndarray) -> dict:
        shared_idx = np.flatnonzero(groups["latest"] > groups["earliest"])
        shingles, groups = shingles.take(shared_idx), groups.take(shared_idx)
        excerpt_ids = shingles["excerpt_id"].copy()
        group_ids = groups["circle"]
        group_sizes = groups["members"]
        first_rows = _changes(excerpt_ids)
        offsets = np.append(first_rows, len(excerpt_ids))
        is_later = shingles["doc_id"] > groups["earliest"]
        parent_rows = offsets_to_parent_indices(offsets)
        id_fractions = (excerpt_ids.view(np.uint64) >> 32) / 2**32
        slots = (id_fractions * group_sizes).astype(np.int64) * is_later

        run_starts = _changes(parent_rows, group_ids, slots)
        run_starts = run_starts[
            np.lexsort(
                (slots[run_starts], group_ids[run_starts], parent_rows[run_starts])
            )
        ]
        distinct_idx = run_starts[
            _changes(parent_rows[run_starts], group_ids[run_starts], slots[run_starts])
        ]
        max_overlap = sums(is_later, offsets) + shingles["echoes"][first_rows]
        has_min_overlap = max_overlap >= int(repeats.width * repeats.min_similarity)
        seen_idx = np.flatnonzero(is_later & has_min_overlap[parent_rows])

        def build_list_array(rows: np.ndarray, **fields: np.ndarray) -> pa.ListArray:
            entries = pa.StructArray.from_arrays(
                [f[rows] for f in fields.values()], list(fields)
            )
            sizes = np.bincount(parent_rows[rows], minlength=len(first_rows))
            return pa.ListArray.from_arrays(sizes_to_offsets(sizes), entries)

        return {
            **{
                name: shingles[name][first_rows]
                for name in ("doc_id", "excerpt_id", "size")
            },
            "turns": build_list_array(distinct_idx, circle=group_ids, turn=slots),
            "seen": build_list_array(
                seen_idx, place=shingles["place"], circle=group_ids, members=group_sizes
            ),
        }

    return KeyAggregator(
        _CANDIDATE_GROUP_DTYPE,
        init_states,
        merge_states,
        finalize,
        _EXCERPT_GROUPS_SCHEMA,
    )


def _changes(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal rows."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return np.flatnonzero(is_run_start)


def probes_of(batch: pa.RecordBatch, repeats: PassageDedupConfig, met: int) -> dict:
    """Select candidate groups covering every source that could match more of each ``excerpt``.

    ``seen`` lists the excerpt's shingles that occur in earlier documents, and ``spans`` the ranges
    already marked for removal. Groups with at most ``met`` members are skipped, as are excerpts
    with no remaining groups. ``members`` is the size of the ``largest`` group.
    """
    words = FoldedWords.of(batch["excerpt"])
    seen = batch["seen"].flatten()
    offsets = sizes_to_offsets(batch["seen"].value_lengths().to_numpy())
    positions, group_ids, group_sizes = (
        seen.field(n).to_numpy() for n in ("place", "circle", "members")
    )
    excerpt_starts = batch["start"].to_numpy()
    probe_idx = [np.zeros(0, np.int64)]
    for row, spans in enumerate(batch["spans"].to_pylist()):
        word_range = words.of_text(row)
        seen_idx = np.arange(offsets[row], offsets[row + 1])
        shingles = shingle_hashes(words.hashes[word_range], repeats.shingle_words)
        _, first_positions, codes = np.unique(
            shingles, return_index=True, return_inverse=True
        )
        entry_idx = np.full(len(first_positions), -1)
        entry_idx[codes[positions[seen_idx]]] = seen_idx
        freq_levels = np.where(entry_idx >= 0, np.frexp(group_sizes[entry_idx])[1], 0)[
            codes
        ]
        covered_until = excerpt_starts[row] + words.begins[word_range][: len(shingles)]
        for start, end in _merge_spans(spans or []):
            covered_until[slice(*covered_until.searchsorted([start, end]))] = end
        char_ends = (
            excerpt_starts[row] + words.ends[word_range][repeats.shingle_words - 1 :]
        )
        probe_mask = prefix_filter_mask(
            freq_levels,
            first_positions,
            char_ends.searchsorted(covered_until, "right"),
            repeats,
        )
        entry_idx = entry_idx[codes[probe_mask]]
        probe_idx.append(
            entry_idx[np.unique(group_ids[entry_idx], return_index=True)[1]]
        )
    probe_idx = np.concatenate(probe_idx)
    probe_idx = probe_idx[group_sizes[probe_idx] > met]
    parent_rows = offsets_to_parent_indices(offsets)[probe_idx]
    probe_idx = probe_idx[np.lexsort((group_sizes[probe_idx], parent_rows))]
    rows, counts = np.unique(parent_rows, return_counts=True)
    largest_idx = probe_idx[counts.cumsum() - 1]
    return {
        **{
            name: batch[name].take(rows)
            for name in ("doc_id", "excerpt_id", "start", "excerpt")
        },
        "circles": pa.ListArray.from_arrays(
            sizes_to_offsets(counts), group_ids[probe_idx]
        ),
        "largest": group_ids[largest_idx],
        "members": group_sizes[largest_idx],
    }


def find_tile_passages(tile: pa.Table, repeats: PassageDedupConfig) -> pa.Table:
    """Find passages that a tile's excerpts share with earlier sources in their candidate groups.

    Source rows have a null ``start``. Passages contained in another passage are omitted.
    """
    [batch] = tile.sort_by("doc_id").combine_chunks().to_batches()
    doc_ids = batch["doc_id"].to_numpy()
    excerpt_starts = batch["start"].fill_null(-1).to_numpy()
    words, shingle_starts, alignment = _build_alignment(batch["excerpt"], repeats)
    first, last, source_rows, similarities = alignment.stretches(
        *_candidate_pairs(batch["circles"], doc_ids, excerpt_starts < 0)
    )
    query_rows = words.owners[shingle_starts[first]]
    passages = {
        "doc_id": doc_ids[query_rows],
        "start": excerpt_starts[query_rows] + words.begins[shingle_starts[first]],
        "end": excerpt_starts[query_rows]
        + words.ends[shingle_starts[last] + repeats.shingle_words - 1],
        "source_id": doc_ids[source_rows],
        "similarity": similarities,
    }
    return pa.table(passages)


def _build_alignment(
    texts: pa.Array, repeats: PassageDedupConfig
) -> tuple[FoldedWords, np.ndarray, Alignment]:
    """Return the tokenized texts, each shingle's first word index, and the shingle ``Alignment``."""
    words = FoldedWords.of(texts)
    shingle_counts = np.maximum(np.diff(words.offsets) - repeats.shingle_words + 1, 0)
    shingle_starts = concat_ranges(words.offsets[:-1], shingle_counts)
    shingles = shingle_hashes(words.hashes, repeats.shingle_words)[shingle_starts]
    return (
        words,
        shingle_starts,
        Alignment(shingles, sizes_to_offsets(shingle_counts), repeats),
    )


def _candidate_pairs(
    group_ids: pa.ListArray, doc_ids: np.ndarray, is_source: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pair each source with the later excerpts that share a candidate group with it.

    Returns parallel arrays of excerpt and source row indices, ordered by source.
    """
    offsets = sizes_to_offsets(group_ids.value_lengths().to_numpy())
    codes = group_ids.flatten().dictionary_encode().indices.to_numpy()
    parent_rows = offsets_to_parent_indices(offsets)
    query_rows = np.flatnonzero(~is_source)
    source_rows = np.flatnonzero(is_source)
    query_codes = codes[~is_source[parent_rows]].astype(np.int64)
    query_offsets = sizes_to_offsets(np.diff(offsets)[query_rows])[:-1]
    in_source = np.zeros(len(codes), bool)
    candidates = []
    for source_row in source_rows:
        source_codes = codes[offsets[source_row] : offsets[source_row + 1]]
        in_source[source_codes] = True
        matched_rows = query_rows[
            np.logical_or.reduceat(in_source.take(query_codes), query_offsets)
        ]
        in_source[source_codes] = False
        candidates.append(matched_rows[doc_ids[matched_rows] > doc_ids[source_row]])
    return np.concatenate(candidates), np.repeat(
        source_rows, [len(rows) for rows in candidates]
    )


def _merge_spans(spans: list[dict]) -> list[list[int]]:
    """Merge sorted spans that overlap or touch. A passage inside a merged span removes no new text."""
    merged = []
    for span in spans:
        if merged and span["start"] <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], span["end"])
        else:
            merged.append([span["start"], span["end"]])
    return merged


def prefix_filter_mask(
    freq_levels: np.ndarray,
    first_positions: np.ndarray,
    next_uncovered: np.ndarray,
    repeats: PassageDedupConfig,
) -> np.ndarray:
    """Return a mask of the shingles that could be the rarest one a passage shares with its source.

    ``freq_levels`` increases with the number of excerpts containing a shingle, and is 0 if no
    earlier document has it. ``first_positions`` holds the first occurrence of each distinct
    shingle. A passage starting at ``i`` removes new text if it reaches ``next_uncovered[i]``.
    A frequent line is needed only where shingles at least as frequent fill nearly a whole passage.
    """
    mask = np.zeros(len(freq_levels), bool)
    threshold = repeats.min_similarity
    for level in np.unique(freq_levels[freq_levels > 0]):
        positions = np.flatnonzero(freq_levels >= level)
        ranks = np.arange(len(positions))
        follows_gap = np.diff(positions, prepend=positions[0]) > repeats.min_words
        unshared_counts = np.sort(
            first_positions[freq_levels[first_positions] < level]
        ).searchsorted(positions)
        scores = (
            (1 - threshold) * ranks
            - threshold * unshared_counts
            - len(positions) * follows_gap.cumsum()
        )
        suffix_max = np.maximum.accumulate(scores[::-1])
        furthest_ends = ranks[-1] - suffix_max.searchsorted(
            scores - (1 - threshold) - _EPSILON
        )
        is_valid_start = positions[furthest_ends] >= np.maximum(
            positions + repeats.width - 1, next_uncovered[positions]
        )
        if not is_valid_start.any():
            break
        in_passage = (
            np.maximum.accumulate(np.where(is_valid_start, furthest_ends, -1)) >= ranks
        )
        mask[positions[in_passage & (freq_levels[positions] == level)]] = True
    return mask


def find_similar_spans_with_repeats(
    query: np.ndarray, source: np.ndarray, repeats: PassageDedupConfig
) -> Iterator[tuple[int, int, float]]:
    """Like ``find_similar_spans``, but parts of a passage may occur multiple times in ``source``."""
    alignment = Alignment(
        np.append(query, source), sizes_to_offsets([len(query), len(source)]), repeats
    )
    first, last, _, similarities = alignment.stretches(np.array([0]), np.array([1]))
    return zip(first, last, similarities)
