"""Per-text routines for detecting duplicate passages with compact windows.

Consider the Cartesian tree over a text's shingle hashes. All subsequences that lie within a node's
subtree and include the node have that node's hash as their min-hash, so one compact window
represents them all. Only nodes that span a whole passage matter, about two per passage length.
See Peng, Wang and Deng, "Near-Duplicate Sequence Search at Scale for Large Language Model
Memorization Evaluation" (2023).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa

from flatlens.llm.words import FoldedWords, shingle_hashes
from flatlens.operators.batches import mix64
from flatlens.operators.recurrence import KeyAggregator, structured_array_to_columns

WINDOWS_SCHEMA = (
    "doc_id long, hash_no byte, min_hash long, centre int, before int, after int, "
    "start int, size int"
)
PASSAGES_SCHEMA = "doc_id long, start long, end long, source_id long, similarity double"

_POSITION_FIELDS = ("centre", "before", "after", "start", "size")
_EARLIEST_WINDOW_DTYPE = np.dtype(
    [
        ("doc_id", "<i8"),
        *((name, "<i4") for name in _POSITION_FIELDS),
        ("is_shared", "?"),
    ]
)

_LOW_32_MASK = (1 << 32) - 1

# Multiplicative hashing of positions breaks ties evenly, keeping the tree shallow for equal hashes.
_HASH_MULTIPLIER = 0x9E3779B1
_HASH_MULTIPLIER_INVERSE = pow(_HASH_MULTIPLIER, -1, 1 << 32)


@dataclass(frozen=True)
class PassageDedupConfig:
    """Thresholds and search settings for near-duplicate passage detection.

    A duplicate passage has at least ``min_words`` words, and its shingle set has a Jaccard
    similarity of at least ``min_similarity`` with that of an earlier passage. A pair is compared
    immediately if ``min_agreeing`` of ``hashes`` min-hashes match and the source is the earliest
    to have them. For text that is not removed this way, one matching min-hash is enough, as is a
    run of ``unbroken`` consecutive shingles, which survives even if an edit changes every min-hash.
    """

    min_words: int = 50
    shingle_words: int = 5
    min_similarity: float = 0.8
    hashes: int = 4
    min_agreeing: int = 2

    @property
    def width(self) -> int:
        """The number of shingles in a minimum-length passage."""
        return self.min_words - self.shingle_words + 1

    @property
    def drift(self) -> int:
        """How many words insertions can shift a minimum-length passage relative to its source."""
        return round(self.width * (1 - self.min_similarity))

    @property
    def unbroken(self) -> int:
        """The shingle run that survives an edit: half of a minimum-length passage's required overlap."""
        return max(ceil(self.width * self.min_similarity / 2), 1)


def find_wide_nodes(
    hashes: np.ndarray, lefts: np.ndarray, rights: np.ndarray, min_width: int
) -> np.ndarray:
    """Return the left bound, center and right bound of Cartesian tree nodes at least ``min_width`` wide.

    There is one tree for each of the ascending, half-open ranges from ``lefts`` to ``rights``. All
    trees are built together from their roots, one level at a time.
    """
    tie_breakers = (
        np.arange(len(hashes) + 1, dtype=np.uint64) * _HASH_MULTIPLIER & _LOW_32_MASK
    )
    priorities = np.append(hashes, np.uint64(0)) << 32 | tie_breakers
    nodes = [np.zeros((3, 0), np.int64)]
    while (is_wide := rights - lefts >= min_width).any():
        lefts, rights = lefts[is_wide], rights[is_wide]
        min_priorities = np.minimum.reduceat(priorities, _interleave(lefts, rights))[
            ::2
        ]
        centers = (min_priorities * _HASH_MULTIPLIER_INVERSE & _LOW_32_MASK).astype(
            np.int64
        )
        nodes.append(np.stack([lefts, centers, rights]))
        lefts = _interleave(lefts, centers + 1)
        rights = _interleave(centers, rights)
    return np.concatenate(nodes, axis=1)


def _interleave(even: np.ndarray, odd: np.ndarray) -> np.ndarray:
    return np.column_stack([even, odd]).ravel()


def windows_of(batch: pa.RecordBatch, repeats: PassageDedupConfig) -> dict:
    """Compute the compact windows of each ``text`` for each hash function.

    A window represents the minimum-length passages that start between ``before`` and ``after``
    words prior to its ``centre``. Together they cover ``size`` code points from ``start``.

    One extra hash function selects anchors: the shingle with the minimum hash in every run of
    ``unbroken`` shingles. An anchor's window represents all minimum-length passages containing it.
    """
    words = FoldedWords.of(batch["text"])
    shingles = shingle_hashes(words.hashes, repeats.shingle_words)
    bounds = np.stack(
        [words.offsets[:-1], words.offsets[1:] - repeats.shingle_words + 1]
    )
    nodes_per_hash = []
    for hash_no in range(repeats.hashes + 1):
        hashes = mix64(shingles + hash_no)
        if hash_no < repeats.hashes:
            nodes = find_wide_nodes(hashes, *bounds, repeats.width)
        else:
            eligible_bounds = bounds[:, bounds[1] - bounds[0] >= repeats.width]
            nodes = find_wide_nodes(hashes, *eligible_bounds, repeats.unbroken)
            nodes[::2] = bounds[:, words.owners[nodes[1]]]
        nodes_per_hash.append(
            [*nodes, np.full(nodes.shape[1], hash_no), hashes[nodes[1]].view(np.int64)]
        )
    lefts, centers, rights, hash_nos, min_hashes = np.concatenate(
        nodes_per_hash, axis=1
    )

    first_starts = np.maximum(lefts, centers - repeats.width + 1)
    last_starts = np.minimum(centers, rights - repeats.width)
    rows = words.owners[centers]
    char_starts = words.begins[first_starts]
    return {
        "doc_id": batch["doc_id"].take(rows),
        "hash_no": hash_nos,
        "min_hash": min_hashes,
        "centre": centers - words.offsets[rows],
        "before": centers - first_starts,
        "after": centers - last_starts,
        "start": char_starts,
        "size": words.ends[last_starts + repeats.min_words - 1] - char_starts,
    }


def earliest_windows() -> KeyAggregator:
    """Build an aggregator that keeps windows whose min-hash occurs in multiple documents.

    The earliest window with that min-hash is attached as ``source``.
    """
    field_names = ["doc_id", *_POSITION_FIELDS]

    def init_states(windows: np.ndarray) -> np.ndarray:
        return np.rec.fromarrays(
            [*(windows[n] for n in field_names), np.zeros(len(windows))],
            _EARLIEST_WINDOW_DTYPE,
        )

    def merge_states(states: np.ndarray, group_starts: np.ndarray) -> np.ndarray:
        counts = np.diff(group_starts, append=len(states))
        is_tied = True
        minima = []
        for values in (states[name].copy() for name in field_names):
            minima.append(
                np.minimum.reduceat(
                    np.where(is_tied, values, values.max()), group_starts
                )
            )
            is_tied = is_tied & (values == np.repeat(minima[-1], counts))
        is_shared = states["is_shared"] | (
            states["doc_id"] > np.repeat(minima[0], counts)
        )
        return np.rec.fromarrays(
            [*minima, np.logical_or.reduceat(is_shared, group_starts)],
            _EARLIEST_WINDOW_DTYPE,
        )

    def finalize(windows: np.ndarray, earliest: np.ndarray) -> dict:
        shared_idx = np.flatnonzero(earliest["is_shared"])
        source = pa.StructArray.from_arrays(
            [earliest[name][shared_idx] for name in field_names], field_names
        )
        return {
            **structured_array_to_columns(windows.take(shared_idx)),
            "source": source,
        }

    source_schema = f"source struct<doc_id long, {', '.join(f'{name} int' for name in _POSITION_FIELDS)}>"
    return KeyAggregator(
        _EARLIEST_WINDOW_DTYPE,
        init_states,
        merge_states,
        finalize,
        f"{WINDOWS_SCHEMA}, {source_schema}",
    )


def find_similar_spans(
    query: np.ndarray, source: np.ndarray, repeats: PassageDedupConfig
) -> Iterator[tuple[int, int, float]]:
    """Yield the first and last shingle index and exact similarity of matching spans in ``query``.

    A span starts and ends with a shingle of ``source``. If it is below the similarity threshold or
    contains a passage-length run of unmatched text, it is split where the two diverge most.
    """
    unique_shingles, first_positions = np.unique(source, return_index=True)
    query_pos = np.flatnonzero(np.isin(query, unique_shingles))
    stack = [
        (query_pos, first_positions[np.searchsorted(unique_shingles, query[query_pos])])
    ]
    while stack:
        query_pos, source_pos = stack.pop()
        if not len(query_pos) or query_pos[-1] - query_pos[0] + 1 < repeats.width:
            continue
        combined = np.concatenate(
            [
                query[query_pos[0] : query_pos[-1] + 1],
                source[source_pos.min() : source_pos.max() + 1],
            ]
        )
        similarity = _count_distinct(source_pos) / _count_distinct(combined)
        query_gaps = np.diff(query_pos)
        if (
            similarity >= repeats.min_similarity
            and query_gaps.max(initial=0) <= repeats.min_words
        ):
            yield query_pos[0], query_pos[-1], similarity
            continue
        gaps = np.maximum(query_gaps, np.abs(np.diff(source_pos)))
        max_gap_idx = np.flatnonzero(gaps == gaps.max())
        split = max_gap_idx[len(max_gap_idx) // 2] + 1
        stack += [
            (query_pos[split:], source_pos[split:]),
            (query_pos[:split], source_pos[:split]),
        ]


def _count_distinct(values: np.ndarray) -> int:
    return 1 + np.count_nonzero(np.diff(np.sort(values)))
