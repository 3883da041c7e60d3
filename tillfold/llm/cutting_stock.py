"""Plan sequence packing from a length histogram using the configuration LP (Gilmore and Gomory, 1961).

A configuration is a multiset of lengths that fits in one sequence. The linear program chooses how often to use each
configuration so that every length is covered with as few sequences as possible. The cost depends on the capacity,
not on the number of pieces in the histogram.
"""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from collections.abc import Mapping

import numpy as np

Configuration = tuple[int, ...]


def solve_knapsack(prices: np.ndarray) -> Configuration:
    """Solve the unbounded knapsack for capacity `len(prices) - 1` and return the chosen sizes, largest first."""
    capacity = len(prices) - 1
    values = np.zeros(capacity + 1)
    choices = [0] * (capacity + 1)
    for remaining in range(1, capacity + 1):
        candidates = prices[1 : remaining + 1] + values[remaining - 1 :: -1]
        best = candidates.argmax()
        values[remaining], choices[remaining] = candidates[best], int(best) + 1
    sizes, remaining = [], capacity
    while remaining:
        sizes.append(choices[remaining])
        remaining -= choices[remaining]
    return tuple(sorted((size for size in sizes if prices[size] > 0), reverse=True))


def solve_lp_relaxation(
    demand: np.ndarray, passes: int, step: float
) -> dict[Configuration, float]:
    """Compute how often to use each configuration to cover the `demand` for each size, using multiplicative weights.

    Each size has a price, initially the size itself. Each iteration uses the highest-priced configuration until one
    size's demand is covered once more, then decays the prices of its sizes by `step` times the fraction covered (Garg
    and Könemann, 1998). Once all demand is covered `passes` times, the mean is a feasible, near-optimal solution.
    """
    sizes = np.arange(len(demand))
    coverage = np.where((demand > 0) & (sizes > 0), 0.0, passes)
    usage = defaultdict(float)
    while (is_unmet := coverage < passes - 1e-9).any():
        configuration = solve_knapsack(
            sizes * np.exp(-step * (coverage - coverage.min())) * is_unmet
        )
        used_sizes, size_counts = np.unique(configuration, return_counts=True)
        amount = (
            np.minimum(passes - coverage[used_sizes], 1)
            * demand[used_sizes]
            / size_counts
        ).min()
        coverage[used_sizes] += amount * size_counts / demand[used_sizes]
        usage[configuration] += amount / passes
    return usage


class _PieceInventory:
    """Tracks the pieces that have not been assigned to a sequence yet."""

    def __init__(self, histogram: Mapping[int, int]):
        self.counts = {length: count for length, count in histogram.items() if count}
        self.lengths = sorted(self.counts)

    def longest(self, max_length: int, selected: Counter) -> int | None:
        """Return the longest available length up to `max_length`, excluding the pieces already `selected`."""
        for index in range(bisect_right(self.lengths, max_length) - 1, -1, -1):
            if self.counts[self.lengths[index]] > selected[self.lengths[index]]:
                return self.lengths[index]
        return None

    def half_of(self, remaining: int, target: int, selected: Counter) -> int | None:
        """Return the length closest to `target` that sums to `remaining` with another available piece, or None."""
        lengths = self.lengths[: bisect_left(self.lengths, remaining)]
        candidates = [length for length in lengths if remaining - length in self.counts]
        for length in sorted(candidates, key=lambda length: abs(length - target)):
            if all(
                self.counts[x] - selected[x] > (2 * length == remaining)
                for x in (length, remaining - length)
            ):
                return length
        return None

    def take(self, pieces: Counter, max_copies: int) -> int:
        """Remove up to `max_copies` copies of `pieces` from the inventory and return the number of copies removed."""
        copies = min(
            max_copies,
            *[self.counts[length] // count for length, count in pieces.items()],
        )
        for length, count in pieces.items():
            self.counts[length] -= copies * count
            if not self.counts[length]:
                del self.counts[length]
                self.lengths.remove(length)
        return copies


def _fill_configuration(
    configuration: Configuration, unit: float, capacity: int, inventory: _PieceInventory
) -> Counter:
    """Assign actual piece lengths to the slots of a configuration.

    Where possible, the second-to-last slot leaves exactly enough space for one more piece. The last slot and any
    space left after it are filled by best fit.
    """
    pieces, remaining = Counter(), capacity
    for slot, size in enumerate(configuration[:-1]):
        reserved = (sum(configuration[slot + 1 :]) - 0.5) * unit
        if length := inventory.longest(
            math.ceil(min((size + 0.5) * unit, remaining - reserved + 1)) - 1, pieces
        ):
            if 0 < slot == len(configuration) - 2:
                length = inventory.half_of(remaining, length, pieces) or length
            pieces[length] += 1
            remaining -= length
    while length := inventory.longest(remaining, pieces):
        copies = min(remaining // length, inventory.counts[length] - pieces[length])
        pieces[length] += copies
        remaining -= copies * length
    return pieces


def plan_sequences(
    histogram: Mapping[int, int],
    capacity: int,
    num_bins: int = 128,
    passes: int = 12,
    step: float = 0.1,
) -> list[tuple[Counter, int]]:
    """Pack every piece of a histogram exactly once and return (sequence contents, number of sequences) pairs.

    Lengths are quantised into `num_bins` sizes for the LP. Its solution is rounded down one configuration at a time
    and filled with actual lengths. The LP is then solved again for the remaining pieces until none are left.
    """
    inventory, plan = _PieceInventory(histogram), []
    num_bins = min(num_bins, capacity)
    unit = capacity / num_bins
    while inventory.counts:
        sizes = (
            np.floor(np.array(list(inventory.counts)) / unit + 0.5).astype(int).clip(1)
        )
        usage = solve_lp_relaxation(
            np.bincount(sizes, list(inventory.counts.values()), num_bins + 1),
            passes,
            step,
        )
        pending_copies = 0.5
        for configuration in sorted(usage, reverse=True):
            pending_copies += usage[configuration]
            while pending_copies >= 1 and inventory.counts:
                pieces = _fill_configuration(configuration, unit, capacity, inventory)
                plan.append((pieces, inventory.take(pieces, int(pending_copies))))
                pending_copies -= plan[-1][1]
        if inventory.counts and sum(usage.values()) < 1:
            pieces = _fill_configuration((), unit, capacity, inventory)
            plan.append((pieces, inventory.take(pieces, 1)))
    return plan
