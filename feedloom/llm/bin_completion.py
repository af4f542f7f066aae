"""Bin packing of one shard's lengths using bin completion (Korf, AAAI 2002).

The branch-and-bound search fills one bin at a time, starting with the largest remaining length.
It tries only undominated fillings, and prunes a branch once its wasted space rules out beating
the best known solution, which is initially the best-fit-decreasing packing.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence

from feedloom.functions.binding import register_module_by_value

Bin = tuple[int, ...]


def best_fit_decreasing(lengths: Iterable[int], capacity: int) -> list[Bin]:
    bins: list[list[int]] = []
    open_bins: list[tuple[int, int]] = []
    for length in sorted(lengths, reverse=True):
        best_fit_index = bisect_left(open_bins, (length, 0))
        if best_fit_index == len(open_bins):
            open_bins.append((capacity, len(bins)))
            bins.append([])
        free_space, bin_index = open_bins.pop(best_fit_index)
        bins[bin_index].append(length)
        if free_space > length:
            insort(open_bins, (free_space - length, bin_index))
    return [tuple(lengths) for lengths in bins]


def bin_count_lower_bound(lengths: Sequence[int], capacity: int) -> int:
    """Compute the Martello-Toth bound, which counts unusable space in bins with a large length."""
    small_lengths = sorted(
        (length for length in lengths if 2 * length <= capacity), reverse=True
    )
    waste = carry = 0
    for free_space in sorted(
        capacity - length for length in lengths if 2 * length > capacity
    ):
        while small_lengths and small_lengths[-1] <= free_space:
            carry += small_lengths.pop()
        waste += max(free_space - carry, 0)
        carry = max(carry - free_space, 0)
    return -(-(sum(lengths) + waste) // capacity)


def complete_bins(
    lengths: Sequence[int], capacity: int, max_fillings: int
) -> list[Bin]:
    """Return the best packing of ``lengths`` found within a budget of ``max_fillings`` fillings.

    The result is optimal if the search finishes early, and never worse than best fit decreasing.
    """
    best = best_fit_decreasing(lengths, capacity)
    lower_bound = bin_count_lower_bound(lengths, capacity)
    total = sum(lengths)
    remaining = _RemainingLengths(lengths, capacity, max_fillings)
    path: list[Bin] = []
    branches: list[Iterator[Bin]] = []
    waste = 0
    while len(best) > lower_bound and remaining.fillings_left > 0:
        waste_budget = (len(best) - 1) * capacity - total - waste
        if len(branches) == len(path):
            branches.append(remaining.fillings(waste_budget))
        filling = next(branches[-1], None) if waste_budget >= 0 else None
        if filling and capacity - sum(filling) <= waste_budget:
            remaining.take(filling)
            path.append(filling)
            waste += capacity - sum(filling)
            if not remaining.lengths:
                best = list(path)
        elif path:
            branches.pop()
            waste -= capacity - sum(path[-1])
            remaining.put_back(path.pop())
        else:
            break
    return min(
        best, path + best_fit_decreasing(remaining.counts.elements(), capacity), key=len
    )


class _RemainingLengths:
    """Multiset of the lengths not yet assigned to a bin."""

    def __init__(
        self, lengths: Iterable[int], capacity: int, max_fillings: int
    ) -> None:
        self.counts = Counter(lengths)
        self.lengths = sorted(self.counts)
        self.capacity = capacity
        self.fillings_left = max_fillings

    def take(self, filling: Bin) -> None:
        for length in filling:
            self.counts[length] -= 1
            if not self.counts[length]:
                del self.lengths[bisect_left(self.lengths, length)]

    def put_back(self, filling: Bin) -> None:
        for length in filling:
            if not self.counts[length]:
                insort(self.lengths, length)
            self.counts[length] += 1

    def fillings(self, max_waste: int) -> Iterator[Bin]:
        """Yield the undominated fillings that contain the largest length, fullest first.

        The remaining lengths must be the same each time the generator is resumed.
        """
        largest = self.lengths[-1]
        free_space = self.capacity - largest
        if self._beside_largest(free_space):
            yield largest, free_space
            return
        # Try balanced pairs first, to save the short lengths for filling the final gaps.
        for index in reversed(range(bisect_right(self.lengths, free_space // 2))):
            shorter = self.lengths[index]
            if free_space - shorter > largest:
                break
            if self._beside_largest(free_space - shorter) > (2 * shorter == free_space):
                self.fillings_left -= 1
                yield largest, free_space - shorter, shorter

        sum_table = self._shortest_needed(free_space)
        for waste in range(min(max_waste, free_space) + 1):
            for completion in self._summing_to(
                free_space - waste, free_space, sum_table
            ):
                self.fillings_left -= 1
                if self.fillings_left < 0:
                    return
                if (waste or len(completion) != 2) and not self._is_dominated(
                    completion, waste
                ):
                    yield largest, *completion

    def _beside_largest(self, length: int) -> int:
        return self.counts.get(length, 0) - (length == self.lengths[-1])

    def _shortest_needed(self, free_space: int) -> list[tuple[int, int]]:
        """Return ascending ``(length, sums)`` for lengths that extend the subset-sum bitset."""
        mask = (1 << free_space + 1) - 1
        sum_table = [(0, sums := 1)]
        for length in self.lengths[: bisect_right(self.lengths, free_space)]:
            for _copy in range(min(self._beside_largest(length), free_space // length)):
                sums |= sums << length & mask
            if sums != sum_table[-1][1]:
                sum_table.append((length, sums))
            if sums >> length == mask >> length:
                break
        return sum_table

    def _summing_to(
        self, total: int, limit: int, sum_table: list[tuple[int, int]]
    ) -> Iterator[Bin]:
        """Yield multisets of lengths up to ``limit`` that sum to ``total``, pruning dead ends."""
        if total == 0:
            yield ()
            return
        min_length = next(
            (length for length, sums in sum_table if sums >> total & 1), total + 1
        )
        start = bisect_left(self.lengths, min_length)
        for index in reversed(
            range(start, bisect_right(self.lengths, min(limit, total)))
        ):
            length = self.lengths[index]
            for copies in range(
                min(self._beside_largest(length), total // length), 0, -1
            ):
                for rest in self._summing_to(
                    total - copies * length, length - 1, sum_table
                ):
                    yield (length,) * copies + rest

    def _is_dominated(self, completion: Bin, waste: int) -> bool:
        """Check whether an unused length could be added, or replace one or two used lengths."""
        used = Counter(completion)
        pair_sums = {
            a + b for a in used for b in used if a < b or (a == b and used[a] > 1)
        }
        ranges = [(length + 1, length + waste) for length in (0, *used)]
        ranges += [(pair_sum, pair_sum + waste) for pair_sum in pair_sums]
        return any(
            self._beside_largest(self.lengths[index]) > used[self.lengths[index]]
            for low, high in ranges
            for index in range(
                bisect_left(self.lengths, low), bisect_right(self.lengths, high)
            )
        )


register_module_by_value(__name__)
