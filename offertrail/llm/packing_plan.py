"""Bin packing by linear grouping, on a histogram of lengths.

Implements the scheme of Fernandez de la Vega and Lueker (1981). It operates on counts and repeated
packing patterns, so time and memory depend on the sequence capacity but not on the corpus size.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter, defaultdict, deque
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

N_GROUPS = 256

# Candidate fractions of the capacity to reserve for small pieces when packing large ones.
RESERVE_FRACTIONS = (1 / 8, 1 / 5, 0)

_PIVOTS_PER_SIZE = 30
_TOLERANCE = 1e-9

# Unassigned pieces as (length, count) pairs, in descending order of length.
LengthQueue = deque[tuple[int, int]]


class PackingPattern(NamedTuple):
    """A layout shared by ``count`` sequences, with ``contents`` as (length, piece count) pairs."""

    free: int
    count: int
    contents: tuple[tuple[int, int], ...] = ()

    def adding(self, length: int, n_pieces: int, count: int) -> PackingPattern:
        """Return a pattern for ``count`` sequences, each with ``n_pieces`` more of ``length``."""
        return PackingPattern(
            self.free - length * n_pieces, count, (*self.contents, (length, n_pieces))
        )


def plan_sequences(
    histogram: Mapping[int, int], capacity: int, n_groups: int = N_GROUPS
) -> list[PackingPattern]:
    """Plan sequences with exactly one slot per piece in a histogram of lengths 1 to ``capacity``.

    Large pieces (at most three fit in a sequence) are rounded up to ``n_groups`` sizes. A linear
    program chooses how often to use each configuration of sizes. Those slots are then filled with
    the actual lengths, and small pieces are packed into the remaining space by best-fit decreasing.

    Tight configurations leave gaps too small for most pieces. When small pieces are common, it
    helps to reserve room for one, so several reserves are tried and the plan with the fewest
    sequences is returned.
    """
    lower_bound = -(
        -sum(length * count for length, count in histogram.items()) // capacity
    )
    plans: dict[int, list[PackingPattern]] = {}
    for fraction in RESERVE_FRACTIONS:
        patterns = _plan_with_reserve(
            histogram, capacity, n_groups, int(fraction * capacity)
        )
        plans.setdefault(sum(pattern.count for pattern in patterns), patterns)
        if lower_bound in plans:
            break
    return plans[min(plans)]


def _plan_with_reserve(
    histogram: Mapping[int, int], capacity: int, n_groups: int, reserve: int
) -> list[PackingPattern]:
    large = {
        length: n for length, n in histogram.items() if capacity / 4 < length < capacity
    }
    remaining = Counter(
        {length: n for length, n in histogram.items() if length not in large}
    )
    groups = round_up_in_groups(large, n_groups)
    demand = {size: sum(count for _, count in queue) for size, queue in groups.items()}
    patterns = [
        pattern
        for sizes, count in choose_configurations(demand, capacity - reserve)
        for pattern in _fill_slots(
            [_dequeue_pieces(groups[size], count) for size in sizes], capacity
        )
    ]
    for queue in groups.values():
        for length, count in queue:
            remaining[length] += count
    return _pack_best_fit_decreasing(patterns, remaining, capacity)


def round_up_in_groups(
    histogram: Mapping[int, int], n_groups: int
) -> dict[int, LengthQueue]:
    """Split the sorted pieces into groups of equal cardinality, keyed by their largest length."""
    pending = deque(sorted(histogram.items(), reverse=True))
    cardinality = -(-sum(histogram.values()) // n_groups)
    groups: dict[int, LengthQueue] = defaultdict(deque)
    while pending:
        size = pending[0][0]
        groups[size] += _dequeue_pieces(pending, cardinality)
    return groups


def choose_configurations(
    demand: Mapping[int, int], capacity: int
) -> list[tuple[list[int], int]]:
    """Return configurations of sizes that fit ``capacity``, each with its usage count.

    A size above the capacity gets its own configuration. The fractional optimum is rounded down,
    then up where the remaining demand allows. The few leftover pieces stay unassigned.
    """
    if not demand:
        return []
    sizes = np.array(sorted(demand))
    remaining = np.array([demand[size] for size in sizes])
    configurations, solution = _solve_cutting_stock(
        np.minimum(sizes, capacity), remaining, capacity
    )
    counts = np.zeros(len(solution), np.int64)
    for target_counts in (np.floor(solution), np.round(solution)):
        for index in np.argsort(counts - solution):
            slots = configurations[index]
            max_increment = (remaining[slots > 0] // slots[slots > 0]).min()
            increment = max(
                0, min(int(target_counts[index]) - counts[index], max_increment)
            )
            counts[index] += increment
            remaining = remaining - increment * slots
    return [
        (np.repeat(sizes, slots)[::-1].tolist(), int(count))
        for slots, count in zip(configurations, counts)
        if count
    ]


def _solve_cutting_stock(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Solve the cutting-stock LP relaxation by the simplex method with column generation."""
    configurations = np.diag(capacity // sizes)
    basis_inv = np.diag(1 / (capacity // sizes))
    # Perturb the demands to avoid degenerate pivots, which can make the simplex method cycle.
    solution = basis_inv @ (demand + np.sqrt(np.arange(2, len(sizes) + 2)) * 1e-6)
    for _ in range(_PIVOTS_PER_SIZE * len(sizes)):
        duals = basis_inv.sum(axis=0)
        entering = _solve_pricing_problem(sizes, duals, capacity)
        if duals @ entering <= 1 + _TOLERANCE:
            break
        direction = basis_inv @ entering
        candidates = np.flatnonzero(direction > _TOLERANCE)
        leaving = candidates[np.argmin(solution[candidates] / direction[candidates])]
        step = solution[leaving] / direction[leaving]
        pivot_row = basis_inv[leaving] / direction[leaving]
        solution -= step * direction
        basis_inv -= np.outer(direction, pivot_row)
        solution[leaving], basis_inv[leaving], configurations[leaving] = (
            step,
            pivot_row,
            entering,
        )
    return configurations, solution


def _solve_pricing_problem(
    sizes: np.ndarray, duals: np.ndarray, capacity: int
) -> np.ndarray:
    """Return the piece counts per size that maximise total dual value with at most three pieces."""
    prefix_max = np.maximum.accumulate(np.append(0, duals[:-1]))
    undominated = np.flatnonzero(duals > prefix_max + _TOLERANCE)
    # Index 0 is a sentinel for an empty slot.
    size = np.append(0, sizes[undominated])
    dual = np.append(0, duals[undominated])
    third = np.searchsorted(size, capacity - np.add.outer(size, size), "right") - 1
    value = np.where(third >= 0, np.add.outer(dual, dual) + dual[third], -1)
    first, second = np.unravel_index(value.argmax(), value.shape)
    selected = [
        undominated[index - 1]
        for index in (first, second, third[first, second])
        if index
    ]
    return np.bincount(selected, minlength=len(sizes))


def _fill_slots(slots: list[LengthQueue], capacity: int) -> Iterator[PackingPattern]:
    """Yield patterns of actual lengths from per-slot queues, which must have equal piece counts."""
    while slots[0]:
        pattern = PackingPattern(capacity, min(slot[0][1] for slot in slots))
        for slot in slots:
            ((length, _),) = _dequeue_pieces(slot, pattern.count)
            pattern = pattern.adding(length, 1, pattern.count)
        yield pattern


def _pack_best_fit_decreasing(
    patterns: list[PackingPattern], histogram: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Pack each piece, longest first, into the fullest sequence that has room, or a new one."""
    patterns = sorted(patterns)
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            index = bisect_left(patterns, length, key=lambda pattern: pattern.free)
            pattern = (
                patterns.pop(index)
                if index < len(patterns)
                else PackingPattern(capacity, remaining)
            )
            # Assign in bulk: a sequence remains the best fit until it has no room for this length.
            n_pieces = min(pattern.free // length, remaining)
            count = min(pattern.count, remaining // n_pieces)
            insort(patterns, pattern.adding(length, n_pieces, count))
            if pattern.contents and count < pattern.count:
                insort(patterns, pattern._replace(count=pattern.count - count))
            remaining -= n_pieces * count
    return patterns


def _dequeue_pieces(queue: LengthQueue, n_pieces: int) -> LengthQueue:
    """Remove and return up to ``n_pieces`` pieces from the front of the queue."""
    dequeued: LengthQueue = deque()
    while queue and n_pieces:
        length, count = queue.popleft()
        if count > n_pieces:
            queue.appendleft((length, count - n_pieces))
        dequeued.append((length, min(count, n_pieces)))
        n_pieces -= min(count, n_pieces)
    return dequeued
