"""Subset-sum search for sets of signed amounts that net to zero within a tolerance.

Each side's reachable sums are stored as integer ranges, with each sum padded by the tolerance.
Overlapping and adjacent ranges are merged, so a side with more invoices tends to need fewer
ranges, and the magnitude of the amounts matters only through the gaps between their sums.
"""

import math
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np

# Subset sum is NP-hard, and a few dozen unrelated amounts in the tens of millions can produce more
# disjoint ranges than fit in a task's memory. Above this limit, they must be stored in a DataFrame.
MAX_RANGES = 1 << 19

# With at most this many lots, there are few enough sums to store them without padding.
_FEW_AMOUNTS_THRESHOLD = 12

SumsFactory = Callable[[dict[int, int], int, int], "Sums"]


class TooManySumsError(Exception):
    """Raised when a side's reachable sums need more than ``MAX_RANGES`` disjoint ranges."""


@dataclass(frozen=True)
class BalancedSet:
    """A balanced set with ``copies`` of each signed amount, repeated ``times`` times."""

    copies: Mapping[int, int]
    times: int = 1

    def cleared(self) -> int:
        """Return the total tax cleared on both sides across all repetitions."""
        return self.times * sum(abs(amount) * n for amount, n in self.copies.items())


def balanced_sets(
    stock: Mapping[int, int], tolerance: int
) -> tuple[list[BalancedSet], bool]:
    """Run ``search`` in memory. Return ``(sets, True)``, or ``([], False)`` if it does not fit."""
    try:
        return search(stock, tolerance, Sums), True
    except TooManySumsError:
        return [], False


def search(
    stock: Mapping[int, int], tolerance: int, sums_factory: SumsFactory
) -> list[BalancedSet]:
    """Find disjoint balanced sets in ``stock``, which maps each signed amount to its count.

    The sets clear as much of the smaller side as the largest single set can. One-to-one pairs are
    extracted first unless that reduces the total cleared, because they are the easiest to verify.
    """
    pairs = _pair_close_amounts(Counter(stock), tolerance)
    seeds = [pairs, []] if pairs else [[]]
    solutions = (
        _extend_greedily(seed, stock, tolerance, sums_factory) for seed in seeds
    )
    return max(solutions, key=lambda sets: sum(map(BalancedSet.cleared, sets)))


def _pair_close_amounts(stock: Counter, tolerance: int) -> list[BalancedSet]:
    """Greedily pair register and portal amounts that are within the tolerance, largest first."""
    amounts = sorted(stock, key=abs)
    register = [x for x in amounts if x > 0]
    portal = [x for x in amounts if x < 0]
    pairs = []
    while register and portal:
        diff = register[-1] + portal[-1]
        if abs(diff) > tolerance:
            (register if diff > 0 else portal).pop()
            continue
        num_pairs = min(stock[register[-1]], stock[portal[-1]])
        pairs.append(BalancedSet({register[-1]: 1, portal[-1]: 1}, num_pairs))
        for side in (register, portal):
            stock[side[-1]] -= num_pairs
            if not stock[side[-1]]:
                side.pop()
    return pairs


def _extend_greedily(
    sets: list[BalancedSet],
    stock: Mapping[int, int],
    tolerance: int,
    sums_factory: SumsFactory,
) -> list[BalancedSet]:
    """Repeatedly add the largest balanced set among the remaining amounts until none is left."""
    sets, remaining = list(sets), Counter(stock)
    for balanced_set in sets:
        remaining.subtract(
            {
                amount: n * balanced_set.times
                for amount, n in balanced_set.copies.items()
            }
        )
    while True:
        sides = [
            {sign * x: n for x, n in remaining.items() if sign * x > 0}
            for sign in (1, -1)
        ]
        limit = min(sum(x * n for x, n in side.items()) for side in sides) + tolerance
        if limit == tolerance:
            return sets
        register_sums, portal_sums = (
            sums_factory(side, tolerance, limit) for side in sides
        )
        target = register_sums.highest_shared(portal_sums)
        if target <= tolerance:
            return sets
        counts = register_sums.pick(target) | {
            -x: n for x, n in portal_sums.pick(target).items()
        }
        repeats = min(remaining[amount] // n for amount, n in counts.items())
        sets.append(BalancedSet(counts, repeats))
        remaining.subtract({amount: n * repeats for amount, n in counts.items()})


class Sums:
    """One side's reachable subset sums up to a limit. A sum ``s`` covers ``[s, s + tolerance]``.

    Two sides balance if and only if they cover a common value.
    """

    def __init__(self, stock: Mapping[int, int], tolerance: int, limit: int) -> None:
        self._lots = sorted(lot for lot in _lots(stock) if lot[0] <= limit)
        self._limit = limit
        self._stride = math.isqrt(len(self._lots)) + 1
        padding = 0 if len(self._lots) <= _FEW_AMOUNTS_THRESHOLD else tolerance
        self._overhang = tolerance - padding
        ranges = np.array([[0], [padding]])
        self._saved = []
        for lot_index in range(len(self._lots)):
            if lot_index % self._stride == 0:
                self._saved.append(ranges)
            ranges = self._add(ranges, lot_index)
        self._ranges = ranges

    def highest_shared(self, other: "Sums") -> int:
        """Return the highest value covered by both sides."""
        return max(self._highest_top_within(other), other._highest_top_within(self))

    def _highest_top_within(self, other: "Sums") -> int:
        """Return this side's highest range end that ``other`` covers, or 0 if there is none."""
        ends = self._ranges[1] + self._overhang
        indices = np.searchsorted(other._ranges[0], ends, side="right") - 1
        return int(
            ends[ends <= other._ranges[1, indices] + other._overhang].max(initial=0)
        )

    def pick(self, target: int) -> dict[int, int]:
        """Return the count of each amount in a subset whose sum covers ``target``.

        Backtracks through the lots, recomputing each segment from the checkpoint saved before it.
        """
        point = min(target, self._top_from(self._ranges, target))
        counts = Counter()
        for segment, saved_ranges in reversed(list(enumerate(self._saved))):
            start = segment * self._stride
            lots = self._lots[start : start + self._stride]
            prefix_ranges = [saved_ranges]
            for lot_index in range(start, start + len(lots) - 1):
                prefix_ranges.append(self._add(prefix_ranges[-1], lot_index))
            for (lot_total, amount, count), ranges in zip(
                reversed(lots), reversed(prefix_ranges)
            ):
                if self._top_from(ranges, point) < point:
                    point -= lot_total
                    counts[amount] += count
        return dict(counts)

    def _add(self, ranges: np.ndarray, lot_index: int) -> np.ndarray:
        lot_total = self._lots[lot_index][0]
        within_limit = ranges[
            :, : np.searchsorted(ranges[0], self._limit - lot_total, side="right")
        ]
        # Starts and ends can be sorted independently without changing the union of the ranges.
        starts, ends = np.sort(
            np.hstack([ranges, within_limit + lot_total]), axis=1, kind="stable"
        )
        gaps = np.flatnonzero(starts[1:] > ends[:-1] + 1)
        merged = np.stack([starts[np.append(0, gaps + 1)], ends[np.append(gaps, -1)]])
        if merged.shape[1] > MAX_RANGES:
            raise TooManySumsError
        return merged

    def _top_from(self, ranges: np.ndarray, point: int) -> int:
        """Return the end of the last range that starts at or before ``point``."""
        return int(ranges[1, np.searchsorted(ranges[0], point, side="right") - 1])


def _lots(stock: Mapping[int, int]) -> Iterator[tuple[int, int, int]]:
    """Split each amount's count into lots of 1, 2, 4, ... and yield ``(total, amount, count)``.

    With this binary decomposition, any count up to the original is the sum of a subset of lots.
    """
    for amount, remaining in stock.items():
        count = 1
        while remaining:
            count = min(count, remaining)
            yield amount * count, amount, count
            remaining, count = remaining - count, 2 * count
