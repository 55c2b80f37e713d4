"""Build a bin-packing plan from a histogram of piece lengths.

This is the linear grouping scheme of Fernandez de la Vega and Lueker (1981), with the configuration
linear programme (LP) solved by column generation (Gilmore and Gomory, 1961). Sequences with the same
pattern are planned together, so the cost depends on the capacity and not on the number of pieces.
"""

from collections import Counter, defaultdict, deque
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

# The LP has converged once no configuration can reduce the sequence count by this fraction.
_TOLERANCE = 1e-4
_ROUNDS_PER_SIZE = 2

# How far below an integer the demand perturbation may have pushed a configuration's usage count.
_INTEGRALITY_TOLERANCE = 0.1


class PackingPattern(NamedTuple):
    """A group of ``count`` sequences that each contain pieces of the given ``lengths``."""

    count: int
    lengths: tuple[int, ...]


def plan_packing(
    histogram: Mapping[int, int], capacity: int, groups: int, small_length: int
) -> list[PackingPattern]:
    """Pack all pieces in a length histogram into sequences of at most ``capacity`` tokens.

    Pieces longer than ``small_length`` are rounded up to at most ``groups`` sizes. Any left over
    after rounding down the LP solution are packed with the small ones using best-fit decreasing.
    """
    large_counts = {
        size: count
        for size, count in histogram.items()
        if small_length < size < capacity
    }
    pieces_by_size = round_up_lengths(large_counts, groups)
    sizes = np.array(sorted(pieces_by_size), np.int64)
    demands = np.array(
        [sum(count for _, count in pieces_by_size[size]) for size in sizes], float
    )

    patterns = []
    for count, configuration in solve_configurations(sizes, demands, capacity):
        partial_patterns = [PackingPattern(count, ())]
        for size in np.repeat(sizes, configuration)[::-1]:
            partial_patterns = [
                subpattern
                for pattern in partial_patterns
                for subpattern in _assign_pieces(pattern, pieces_by_size[size])
            ]
        patterns += partial_patterns

    unassigned = Counter(
        {size: count for size, count in histogram.items() if size not in large_counts}
    )
    for queue in pieces_by_size.values():
        for length, count in queue:
            unassigned[length] += count
    return best_fit_decreasing(
        [pattern for pattern in patterns if pattern.lengths], unassigned, capacity
    )


def round_up_lengths(
    histogram: Mapping[int, int], groups: int
) -> dict[int, deque[tuple[int, int]]]:
    """Partition the pieces, longest first, into groups of equal cardinality.

    Returns queues of ``(length, count)`` pairs, keyed by the maximum length in their group.
    """
    cardinality = -(-sum(histogram.values()) // groups)
    pieces_by_size = defaultdict(deque)
    size = 0
    free_slots = 0
    for length, count in sorted(histogram.items(), reverse=True):
        while count:
            if not free_slots:
                size, free_slots = length, cardinality
            n_assigned = min(count, free_slots)
            pieces_by_size[size].append((length, n_assigned))
            count = count - n_assigned
            free_slots = free_slots - n_assigned
    return pieces_by_size


def solve_configurations(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> list[tuple[int, np.ndarray]]:
    """Solve the LP relaxation and return ``(count, configuration)`` pairs, with counts rounded down.

    A configuration holds a piece count for each of the ascending ``sizes``. This uses the revised
    simplex method, with slightly perturbed demands to prevent cycling. Every basis is a feasible
    packing, so reaching the iteration limit may waste capacity but never drops a piece.
    """
    if not len(sizes):
        return []
    demands = demands + np.random.default_rng(0).uniform(0, 0.01, len(sizes))
    basis = _SimplexBasis(demands)
    for exhausted_index, configuration in _greedy_configurations(
        sizes, demands, capacity
    ):
        basis.enter(configuration, exhausted_index)
    for _ in range(_ROUNDS_PER_SIZE * len(sizes)):
        candidates = _solve_pricing_problem(sizes, basis.prices, capacity)
        values = (candidates * basis.prices).sum(axis=1)
        if (
            min(values.max(), basis.uses.sum() * capacity / (sizes @ demands))
            <= 1 + _TOLERANCE
        ):
            break
        for configuration in candidates[np.argsort(-values)]:
            if configuration @ basis.prices > 1 + _TOLERANCE:
                basis.enter(configuration)
    counts = np.floor(basis.uses + _INTEGRALITY_TOLERANCE)
    return [
        (int(count), row)
        for count, row in zip(counts, basis.configurations)
        if count > 0
    ]


class _SimplexBasis:
    """A simplex basis: one configuration per size, primal values (``uses``) and dual ``prices``.

    The initial basis has one piece per sequence. The inverse is only updated incrementally, because
    multithreaded inversion routines stall on such small matrices when the machine is under load.
    """

    def __init__(self, demands: np.ndarray) -> None:
        self.configurations = np.eye(len(demands), dtype=np.int64)
        self.uses = demands.copy()
        self.prices = np.ones(len(demands))
        self._inverse = np.eye(len(demands))

    def enter(self, configuration: np.ndarray, leaving: int | None = None) -> None:
        """Pivot a configuration into the basis. By default the ratio test selects ``leaving``."""
        nonzero = np.flatnonzero(configuration)
        direction = (self._inverse[:, nonzero] * configuration[nonzero]).sum(axis=1)
        if leaving is None:
            candidates = np.flatnonzero(direction > 1e-6)
            leaving = candidates[
                (self.uses[candidates] / direction[candidates]).argmin()
            ]
        step, pivot_row = (
            array[leaving] / direction[leaving] for array in (self.uses, self._inverse)
        )
        update_mask = np.abs(direction) > 1e-12
        self.uses -= step * direction
        self.prices -= (configuration @ self.prices - 1) * pivot_row
        self._inverse[update_mask] -= np.outer(direction[update_mask], pivot_row)
        self.configurations[leaving] = configuration
        self.uses[leaving], self._inverse[leaving] = step, pivot_row


def _greedy_configurations(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield largest-first configurations, each with the index of the size it exhausts."""
    remaining = demands.copy()
    while (remaining > 0).any():
        configuration = np.zeros(len(sizes))
        free_space = capacity
        while len(
            candidates := np.flatnonzero((remaining > 0) & (sizes <= free_space))
        ):
            configuration[candidates[-1]], free_space = divmod(
                free_space, sizes[candidates[-1]]
            )
        nonzero = np.flatnonzero(configuration)
        max_uses = remaining[nonzero] / configuration[nonzero]
        exhausted_index = nonzero[max_uses.argmin()]
        remaining -= max_uses.min() * configuration
        remaining[exhausted_index] = 0
        yield exhausted_index, configuration


def _solve_pricing_problem(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """For each size, find the highest-priced configuration containing it (unbounded knapsack)."""
    best_values = np.zeros(capacity + 1)
    best_counts = np.zeros((capacity + 1, len(sizes)), np.int32)
    for space in range(sizes[0], capacity - sizes[0] + 1):
        n_feasible = np.searchsorted(sizes, space, "right")
        totals = best_values[space - sizes[:n_feasible]] + prices[:n_feasible]
        best = totals.argmax()
        if totals[best] > 0:
            best_values[space], best_counts[space] = (
                totals[best],
                best_counts[space - sizes[best]],
            )
            best_counts[space, best] += 1
    return best_counts[capacity - sizes] + np.eye(len(sizes))


def _assign_pieces(
    pattern: PackingPattern, queue: deque[tuple[int, int]]
) -> list[PackingPattern]:
    """Assign one piece from the front of ``queue`` to each sequence in ``pattern``."""
    subpatterns, n_remaining = [], pattern.count
    while n_remaining and queue:
        length, count = queue.popleft()
        n_assigned = min(count, n_remaining)
        subpatterns.append(PackingPattern(n_assigned, (*pattern.lengths, length)))
        n_remaining -= n_assigned
        if count > n_assigned:
            queue.appendleft((length, count - n_assigned))
    return (
        [*subpatterns, PackingPattern(n_remaining, pattern.lengths)]
        if n_remaining
        else subpatterns
    )


def best_fit_decreasing(
    patterns: list[PackingPattern], histogram: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Add each piece, longest first, to the sequence with the least free space that still fits it."""
    by_free_space: list[list[PackingPattern]] = [[] for _ in range(capacity + 1)]
    for pattern in patterns:
        by_free_space[capacity - sum(pattern.lengths)].append(pattern)
    for length, count in sorted(histogram.items(), reverse=True):
        while count:
            free_space = next(
                (space for space in range(length, capacity) if by_free_space[space]),
                capacity,
            )
            pattern = (
                by_free_space[free_space].pop()
                if free_space < capacity
                else PackingPattern(count, ())
            )
            per_sequence = min(free_space // length, count)
            n_sequences = min(pattern.count, count // per_sequence)
            by_free_space[free_space - per_sequence * length].append(
                PackingPattern(n_sequences, pattern.lengths + (length,) * per_sequence)
            )
            if pattern.lengths and n_sequences < pattern.count:
                by_free_space[free_space].append(
                    PackingPattern(pattern.count - n_sequences, pattern.lengths)
                )
            count -= n_sequences * per_sequence
    return [pattern for bucket in by_free_space for pattern in bucket]
