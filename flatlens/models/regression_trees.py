"""Regression tree training and inference on a bounded number of binned rows.

Labels are integers, so all sums are exact and splits do not depend on how the rows were
partitioned across tasks.
"""

from collections.abc import Sequence
from math import ceil
from typing import NamedTuple

import numpy as np

from flatlens.operators.batches import uniform_draws

BINS = 256

# ``left`` is the offset to the left child (bin <= threshold), or 0 for a leaf. Right is left + 1.
NODE_DTYPE = np.dtype(
    [("feature", "<u2"), ("threshold", "u1"), ("left", "<i4"), ("value", "<i4")]
)

# Maximum relative jitter applied to gains to break ties between features.
_TIE_BREAK = 1e-9

# Bits per count, by number of words: all statistics in one word, or the label in a second.
_COUNT_BITS = {1: 12, 2: 31}

# Row and slot targets per batch of nodes, sized to fit in the CPU cache.
_PART_ROWS = 1 << 17
_SLOTS_PER_BATCH = 1 << 21

# Row count at which a node is aggregated separately, and the cell limit of its joint histograms.
_LARGE_ROW_COUNT = 1 << 11
_JOINT_CELLS = 1 << 11

_STEPS_PER_PASS = 4


def pack_statistics(statistics: np.ndarray, words: int = 2) -> np.ndarray:
    """Bit-pack statistics into words that can be summed as long as the counts do not overflow."""
    bits = _COUNT_BITS[words]
    counts = statistics[0] + (statistics[1] << bits)
    labels = statistics[2]
    return np.stack([counts, labels] if words == 2 else [counts + (labels << 2 * bits)])


def unpack_statistics(words: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return row count, bootstrap weight and weighted label from packed or unpacked statistics."""
    if not (bits := _COUNT_BITS.get(len(words))):
        return tuple(words)
    labels = words[1] if len(words) == 2 else words[0] >> 2 * bits
    mask = (1 << bits) - 1
    return words[0] & mask, words[0] >> bits & mask, labels


class BinSlots:
    """Maps each (feature, bin) pair to a flat slot index. ``widths`` gives the bins per feature."""

    def __init__(self, widths: Sequence[int]) -> None:
        self.size = int(np.sum(widths))
        self.starts = np.cumsum(widths) - widths
        self.widths = np.array(widths)
        self.features = np.repeat(np.arange(len(widths)), widths)
        self.bins = np.arange(self.size) - self.starts[self.features]


class Cells(NamedTuple):
    """Sparse histogram: non-empty slots and their summed statistics, sorted by node and slot."""

    owners: np.ndarray
    slots: np.ndarray
    sums: np.ndarray

    @classmethod
    def of(cls, histograms: np.ndarray, slots: BinSlots) -> "Cells":
        """Build cells from dense histograms with one column per (node, slot) pair."""
        nonempty_idx = np.flatnonzero(histograms[0] != 0)
        return cls(
            *np.divmod(nonempty_idx, slots.size), histograms.take(nonempty_idx, axis=1)
        )


class JointBins:
    """Binned rows with one joint code per feature group, so one addition updates the group."""

    def __init__(self, bins: np.ndarray, slots: BinSlots) -> None:
        self.slots, self.groups = slots, []
        ungrouped = slots.widths.argsort().tolist()
        while ungrouped:
            group = [ungrouped.pop()]
            while (
                ungrouped
                and slots.widths[[*group, ungrouped[0]]].prod() <= _JOINT_CELLS
            ):
                group.insert(0, ungrouped.pop(0))
            codes = np.zeros(bins.shape[1], np.uint16)
            for feature in group:
                codes = codes * int(slots.widths[feature]) + bins[feature]
            self.groups.append((group, codes))

    def histogram(self, members: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Sum ``words``, the packed statistics of the rows indexed by ``members``, by slot."""
        histogram = np.empty((len(words), self.slots.size), np.int64)
        widths = self.slots.widths
        for group, codes in self.groups:
            row_codes = codes.take(members).astype(np.int64)
            joint = np.zeros((len(words), widths[group].prod()), np.int64)
            for word_sums, values in zip(joint, words):
                np.add.at(word_sums, row_codes, values)
            for start, width in zip(self.slots.starts[group], widths[group]):
                joint = joint.reshape(len(words), width, -1)
                histogram[:, start : start + width], joint = joint.sum(
                    axis=2
                ), joint.sum(axis=1)
        return histogram


def find_best_splits(
    totals: np.ndarray, cells: Cells, slots: BinSlots, min_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a ``NODE_DTYPE`` record and left-child statistics for each column of ``totals``.

    ``left`` is 1 for nodes that split. ``cells.sums`` must use the same packing as ``totals``.
    """
    nodes, (counts, weights, labels) = np.zeros(
        totals.shape[1], NODE_DTYPE
    ), unpack_statistics(totals)
    nodes["value"] = np.rint(labels / weights)
    best_gains = np.zeros(len(nodes))
    left_totals = np.zeros_like(totals)
    min_rows = max(min_rows, 1)
    # Each feature's cells sum to the node total, so subtracting it resets the cumulative sum.
    segment_ids = cells.owners * len(slots.starts) + slots.features.take(cells.slots)
    segment_totals = totals.repeat(len(slots.starts), axis=1)
    left_sums = cells.sums.cumsum(axis=1)
    left_sums -= (segment_totals.cumsum(axis=1) - segment_totals).take(
        segment_ids, axis=1
    )
    left_counts = left_sums[0] & (1 << _COUNT_BITS.get(len(totals), 63)) - 1
    max_left_counts = (counts - min_rows).take(cells.owners)
    split_idx = np.flatnonzero(
        (left_counts >= min_rows) & (left_counts <= max_left_counts)
    )
    node_ids, left_sums = cells.owners.take(split_idx), left_sums.take(
        split_idx, axis=1
    )
    left_weight, left_label = (
        stat.astype(float) for stat in unpack_statistics(left_sums)[1:]
    )
    right_sums = totals.take(node_ids, axis=1) - left_sums
    right_weight, right_label = (
        stat.astype(float) for stat in unpack_statistics(right_sums)[1:]
    )
    gains = (
        (left_label / left_weight - right_label / right_weight) ** 2
        * left_weight
        * right_weight
    )

    np.maximum.at(best_gains, node_ids, gains)
    tied_idx = np.flatnonzero(gains * (1 + 2 * _TIE_BREAK) > best_gains.take(node_ids))
    node_ids, split_idx = node_ids.take(tied_idx), split_idx.take(tied_idx)
    features = slots.features.take(cells.slots.take(split_idx))
    jitter = (uniform_draws(labels) * BINS).take(node_ids) * (features + 1) ** 2
    gains = gains.take(tied_idx) * (1 + _TIE_BREAK * (jitter - np.floor(jitter)))
    np.maximum.at(best_gains, node_ids, gains)
    best_idx = np.flatnonzero(gains == best_gains.take(node_ids))
    split_nodes, split_idx = node_ids.take(best_idx), split_idx.take(best_idx)
    lower_bin, upper_bin = (
        slots.bins.take(cells.slots.take(idx)) for idx in (split_idx, split_idx + 1)
    )
    nodes["feature"][split_nodes], nodes["threshold"][split_nodes] = (
        features[best_idx],
        (lower_bin + upper_bin) // 2,
    )
    nodes["left"], left_totals[:, split_nodes] = best_gains > 0, left_sums.take(
        tied_idx.take(best_idx), axis=1
    )
    return nodes, left_totals


def grow_trees(
    node_ids: np.ndarray,
    bins: np.ndarray,
    statistics: np.ndarray,
    max_depths: np.ndarray,
    min_rows: int,
) -> list[np.ndarray]:
    """Grow multiple trees level by level, limiting each to its entry in ``max_depths``.

    ``node_ids`` assigns each row to a tree's root. ``bins`` has one row per feature. ``statistics``
    has three rows: row count, bootstrap weight and weighted label, which must be non-negative.

    Only the smaller child of each split is aggregated. The larger uses histogram subtraction.
    """
    num_nodes = len(max_depths)
    sample = _TrainingSample(bins, statistics)
    members = np.arange(len(node_ids))
    nodes = np.zeros(2 * len(node_ids), NODE_DTYPE)
    tree_ids = np.arange(2 * len(node_ids))
    stack = [
        (0, np.arange(num_nodes), *sample.roots(node_ids, num_nodes), members, node_ids)
    ]
    while stack:
        depth, positions, totals, cells, members, node_ids = stack.pop()
        if len(totals) > 1 and _fits_in_int64(totals):
            totals = pack_statistics(unpack_statistics(totals), 1)
            cells = cells._replace(
                sums=pack_statistics(unpack_statistics(cells.sums), 1)
            )
        level, left_totals = find_best_splits(totals, cells, sample.slots, min_rows)
        is_split = (level["left"] > 0) & (depth < max_depths[tree_ids[positions]])
        level["left"] = is_split * (num_nodes + 2 * is_split.cumsum() - 2)
        nodes.put(positions, level)
        num_nodes += 2 * np.count_nonzero(is_split)

        # All smaller children come first, then all larger ones.
        is_right_smaller = (
            2 * unpack_statistics(left_totals)[0] > unpack_statistics(totals)[0]
        )
        smaller_totals = np.where(is_right_smaller, totals - left_totals, left_totals)
        totals = np.hstack([smaller_totals, totals - smaller_totals])
        exists = np.append(is_split, is_split)
        children = np.append(
            level["left"] + is_right_smaller, level["left"] + ~is_right_smaller
        )
        counts, weights, labels = unpack_statistics(totals)
        nodes["value"][children[exists]] = np.rint(labels[exists] / weights[exists])
        tree_ids[children[exists]] = np.tile(tree_ids[positions[is_split]], 2)
        if not (
            batches := _batch_splittable_nodes(
                counts * exists, 2 * max(min_rows, 1), sample.slots
            )
        ):
            continue

        in_larger = sample.goes_right(
            members, node_ids, level
        ) != is_right_smaller.take(node_ids)
        smaller_idx = np.flatnonzero(~in_larger)
        sums = sample.sums(
            members.take(smaller_idx), node_ids.take(smaller_idx), len(positions), cells
        )
        sums = np.hstack([sums, cells.sums - sums])
        child_ids = node_ids + in_larger * len(positions)
        is_nonempty = sums[0] != 0
        for batch in batches:
            local_ids = np.full(len(children), -1)
            local_ids[batch] = np.arange(len(batch))
            cell_node_ids = local_ids.reshape(2, -1).take(cells.owners, axis=1)
            node_ids = local_ids.take(child_ids)
            cell_idx = np.flatnonzero(is_nonempty & (cell_node_ids.ravel() >= 0))
            batch_cells = Cells(
                cell_node_ids.take(cell_idx),
                np.tile(cells.slots, 2).take(cell_idx),
                sums.take(cell_idx, 1),
            )
            row_idx = np.flatnonzero(node_ids >= 0)
            batch_rows = members.take(row_idx), node_ids.take(row_idx)
            stack.append(
                (
                    depth + 1,
                    children[batch],
                    totals.take(batch, axis=1),
                    batch_cells,
                    *batch_rows,
                )
            )

    nodes = nodes[:num_nodes]
    tree_ids = tree_ids[:num_nodes]
    order = tree_ids.argsort(kind="stable")
    positions = np.empty(num_nodes, np.int64)
    positions[order] = np.arange(num_nodes)
    nodes["left"] = np.where(nodes["left"] > 0, positions[nodes["left"]] - positions, 0)
    return np.split(nodes.take(order), np.bincount(tree_ids).cumsum()[:-1])


class _TrainingSample:
    """Binned training rows. They are never reordered; nodes index into them via ``members``."""

    def __init__(self, bins: np.ndarray, statistics: np.ndarray) -> None:
        self.bins = np.ascontiguousarray(bins)
        self.slots = BinSlots(bins.max(axis=1).astype(int) + 1)
        starts = self.slots.starts.astype(np.min_scalar_type(self.slots.size))
        self.row_slots = (bins + starts[:, None]).T.copy()
        self.words = {
            num_words: pack_statistics(statistics, num_words)
            for num_words in _COUNT_BITS
        }
        self.joint = JointBins(self.bins, self.slots)
        self.table = np.zeros(0, np.int64)

    def roots(self, node_ids: np.ndarray, nodes: int) -> tuple[np.ndarray, Cells]:
        """Return the totals and histogram cells of the root nodes, which partition all rows."""
        histograms = np.zeros((2, nodes * self.slots.size), np.int64)
        self._add(histograms, np.arange(len(node_ids)), node_ids)
        first_feature = histograms.reshape(2, nodes, -1)[..., self.slots.features == 0]
        return first_feature.sum(axis=2), Cells.of(histograms, self.slots)

    def goes_right(
        self, members: np.ndarray, node_ids: np.ndarray, level: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the rows whose bin exceeds their node's split threshold."""
        flat_idx = (level["feature"] * np.int64(self.bins.shape[1])).take(node_ids)
        flat_idx += members
        return self.bins.take(flat_idx) > level["threshold"].take(node_ids)

    def sums(
        self, members: np.ndarray, node_ids: np.ndarray, nodes: int, cells: Cells
    ) -> np.ndarray:
        """Sum the statistics of the rows indexed by ``members`` for each of the given ``cells``."""
        size = len(cells.sums) * nodes * self.slots.size
        if len(self.table) < size:
            self.table = np.zeros(max(size, _SLOTS_PER_BATCH), np.int64)
        histograms = self.table[:size].reshape(len(cells.sums), -1)
        self._add(histograms, members, node_ids)
        flat_idx = cells.owners * self.slots.size + cells.slots
        sums = histograms.take(flat_idx, axis=1)
        # Small nodes use few slots, so zeroing those is cheaper than allocating a new buffer.
        for histogram in histograms:
            histogram[flat_idx] = 0
        return sums

    def _add(
        self, histograms: np.ndarray, members: np.ndarray, node_ids: np.ndarray
    ) -> None:
        words = self.words[len(histograms)]
        if (is_large := np.bincount(node_ids) >= _LARGE_ROW_COUNT).any():
            by_node = histograms.reshape(len(histograms), -1, self.slots.size)
            for node_id in np.flatnonzero(is_large):
                row_idx = members.compress(node_ids == node_id)
                by_node[:, node_id] = self.joint.histogram(
                    row_idx, words.take(row_idx, axis=1)
                )
            remaining_idx = np.flatnonzero(~is_large.take(node_ids))
            members, node_ids = members.take(remaining_idx), node_ids.take(
                remaining_idx
            )
        for start in range(0, len(members), _LARGE_ROW_COUNT):
            row_idx, batch_node_ids = (
                arr[start : start + _LARGE_ROW_COUNT] for arr in (members, node_ids)
            )
            flat_idx = (batch_node_ids * self.slots.size).repeat(len(self.bins))
            flat_idx += self.row_slots.take(row_idx, axis=0).ravel()
            for histogram, values in zip(histograms, words):
                np.add.at(
                    histogram, flat_idx, values.take(row_idx).repeat(len(self.bins))
                )


def _fits_in_int64(totals: np.ndarray) -> bool:
    _, weights, labels = unpack_statistics(totals)
    return (
        weights.max() < 1 << _COUNT_BITS[1]
        and labels.max() < 1 << 63 - 2 * _COUNT_BITS[1]
    )


def _batch_splittable_nodes(
    row_counts: np.ndarray, min_split_rows: int, slots: BinSlots
) -> list[np.ndarray]:
    """Batch the nodes with enough rows to split. Above ``_PART_ROWS`` in total, group by size."""
    groups = [node_ids := np.flatnonzero(row_counts >= min_split_rows)]
    if len(node_ids) > 1 and (total_rows := row_counts[node_ids].sum()) > _PART_ROWS:
        node_ids = node_ids[row_counts[node_ids].argsort()]
        midpoint = row_counts[node_ids].cumsum().searchsorted(total_rows // 2, "right")
        groups = [np.sort(node_ids[:midpoint]), np.sort(node_ids[midpoint:])]
    batch_counts = (
        min(len(group), ceil(len(group) * slots.size / _SLOTS_PER_BATCH))
        for group in groups
    )
    return [
        batch
        for group, n in zip(groups, batch_counts)
        if n
        for batch in np.array_split(group, n)
    ]


class TreeRouter:
    """Array layout for vectorised tree traversal. Leaves point to themselves."""

    def __init__(self, nodes: np.ndarray) -> None:
        self.splits = nodes["left"] > 0
        self.features = nodes["feature"].astype(np.int64)
        self.thresholds = np.where(self.splits, nodes["threshold"], BINS - 1)
        self.lefts = np.arange(len(nodes)) + nodes["left"]

    def leaves(self, roots: np.ndarray | int, bins: np.ndarray) -> np.ndarray:
        """Return the index of the leaf that each column of ``bins`` reaches from its root."""
        node_ids = np.full(bins.shape[1], roots)
        flat_bins = bins.T.ravel()
        active_idx = np.flatnonzero(self.splits.take(node_ids))
        while len(active_idx):
            current = node_ids.take(active_idx)
            row_offsets = active_idx * len(bins)
            for _ in range(_STEPS_PER_PASS):
                row_bins = flat_bins.take(row_offsets + self.features.take(current))
                current = self.lefts.take(current) + (
                    row_bins > self.thresholds.take(current)
                )
            node_ids[active_idx] = current
            active_idx = active_idx.compress(self.splits.take(current))
        return node_ids


def find_leaves(
    nodes: np.ndarray, roots: np.ndarray | int, bins: np.ndarray
) -> np.ndarray:
    """Shortcut for ``TreeRouter.leaves`` when the trees are traversed only once."""
    return TreeRouter(nodes).leaves(roots, bins)
