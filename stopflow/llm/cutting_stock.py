"""Solve the cutting-stock problem by column generation (Gilmore and Gomory, 1961).

The input is a histogram of item sizes, so the runtime depends on the capacity rather than the
number of items. A *pattern* specifies how many items of each size are packed into one bin.
"""

from collections import Counter
from collections.abc import Mapping

import numpy as np

Pattern = tuple[tuple[int, int], ...]

_EPSILON = 1e-9


def find_best_pattern(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Find the highest-value pattern by solving an unbounded knapsack with dynamic programming."""
    price_by_size = np.zeros(capacity + 1)
    price_by_size[sizes] = np.maximum(prices, 0)
    best_value = np.zeros(capacity + 1)
    last_item = [0] * (capacity + 1)
    for space in range(1, capacity + 1):
        candidates = best_value[:space] + price_by_size[space:0:-1]
        remainder = candidates.argmax()
        best_value[space], last_item[space] = candidates[remainder], space - remainder
    counts, space = np.zeros(capacity + 1), capacity
    while space:
        counts[last_item[space]] += price_by_size[last_item[space]] > 0
        space -= last_item[space]
    return counts[sizes]


def solve_relaxation(
    sizes: np.ndarray, demand: np.ndarray, capacity: int, gap: float
) -> tuple[np.ndarray, np.ndarray]:
    """Solve the LP relaxation. Return the patterns as columns and their fractional bin counts.

    Uses the revised simplex method. The knapsack pricing subproblem yields the next column and a
    lower bound (Farley, 1990). The search stops within the relative ``gap`` of that bound.
    """
    patterns = np.diag(capacity // sizes).astype(float)
    inverse = np.diag(1 / patterns.diagonal())
    # Perturb the demand to break ties in the ratio test and prevent cycling.
    bins = inverse @ (demand + np.random.default_rng(0).uniform(1e-6, 1e-5, len(sizes)))
    lower_bound = sizes @ demand / capacity
    while bins.sum() > lower_bound * (1 + gap):
        prices = inverse.sum(axis=0)
        column = find_best_pattern(sizes, prices, capacity)
        if prices @ column <= 1 + _EPSILON:
            break
        lower_bound = max(lower_bound, bins.sum() / (prices @ column))
        direction = inverse @ column
        ratios = np.where(
            direction > _EPSILON, bins / np.maximum(direction, _EPSILON), np.inf
        )
        leaving = ratios.argmin()
        pivot_row = inverse[leaving] / direction[leaving]
        inverse -= np.outer(direction, pivot_row)
        bins = np.maximum(bins - direction * ratios[leaving], 0)
        inverse[leaving], bins[leaving], patterns[:, leaving] = (
            pivot_row,
            ratios[leaving],
            column,
        )
    return patterns, bins


def _find_fullest_pattern(remaining: Counter, capacity: int) -> Pattern:
    """Find the fullest pattern containing the largest remaining item, by bounded subset sum."""
    largest, *others = (
        size
        for size in sorted(remaining, reverse=True)
        for _ in range(min(remaining[size], capacity // size))
    )
    reachable = [1]
    capacity_mask = (2 << (capacity - largest)) - 1
    for size in others:
        reachable.append((reachable[-1] | reachable[-1] << size) & capacity_mask)
    chosen = Counter([largest])
    total = reachable.pop().bit_length() - 1
    for size, prev_reachable in zip(reversed(others), reversed(reachable)):
        if not prev_reachable >> total & 1:
            chosen[size] += 1
            total -= size
    return tuple(sorted(chosen.items()))


def plan_bins(
    demand: Mapping[int, int], capacity: int, gap: float = 1e-3
) -> dict[Pattern, int]:
    """Return the number of bins per pattern of (size, count) pairs that meets the demand exactly.

    The LP solution is rounded down. Regardless of demand, this leaves less than one bin's worth of
    items per distinct size, and those are packed greedily, one bin at a time.
    """
    remaining, plan = +Counter(demand), Counter()

    def allocate_bins(pattern: Pattern, max_bins: float) -> None:
        n_bins = int(
            min(max_bins, *(remaining[size] // count for size, count in pattern))
        )
        plan[pattern] += n_bins
        remaining.subtract({size: count * n_bins for size, count in pattern})

    if remaining:
        sizes, quantities = np.array(sorted(remaining.items())).T
        patterns, bins = solve_relaxation(sizes, quantities, capacity, gap)
        for counts, n_bins in zip(patterns.T, bins):
            allocate_bins(
                tuple((int(size), int(n)) for size, n in zip(sizes, counts) if n),
                n_bins + 1e-4,
            )
    while +remaining:
        allocate_bins(_find_fullest_pattern(+remaining, capacity), np.inf)
    return dict(+plan)
