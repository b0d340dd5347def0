"""Bin packing for one shard of lengths: Martello and Toth's reduction (1990), then best-fit decreasing for the rest.

A set of items dominates another if the other can be partitioned into subsets, each no larger than a distinct item of
the first. If a feasible set containing a given item dominates all other feasible sets containing it, then some optimal
packing has that set as a bin. Fixing that bin shrinks the instance and may make further sets dominant.
"""

from bisect import bisect_left, bisect_right, insort
from collections.abc import Sequence
from itertools import chain, islice, repeat


class _SizeIndex:
    """A sorted index of ids by size: items by length, or bins by remaining capacity."""

    def __init__(self, sizes: Sequence[int] = ()):
        self.sizes: list[int] = []
        self._things: dict[int, list[int]] = {}
        for entry_id, size in enumerate(sizes):
            self.add(size, entry_id)

    def add(self, size: int, entry_id: int) -> None:
        if size not in self._things:
            insort(self.sizes, size)
        self._things.setdefault(size, []).append(entry_id)

    def take(self, size: int) -> int:
        entry_id = self._things[size].pop()
        if not self._things[size]:
            del self._things[size], self.sizes[bisect_left(self.sizes, size)]
        return entry_id

    def count(self, size: int) -> int:
        return len(self._things.get(size, ()))

    def largest(self, limit: int, besides: int | None = None) -> int | None:
        """Return the largest size up to `limit`, excluding one entry of size `besides`."""
        index = bisect_right(self.sizes, limit) - 1
        if index >= 0 and self.sizes[index] == besides and self.count(besides) == 1:
            index -= 1
        return self.sizes[index] if index >= 0 else None

    def smallest(self, n: int, above: int = 0) -> list[int]:
        """Return the sizes of the `n` smallest entries larger than `above`, or of all of them if there are fewer."""
        start = bisect_right(self.sizes, above)
        return list(
            islice(
                chain(
                    *(
                        repeat(size, self.count(size))
                        for size in self.sizes[start : start + n]
                    )
                ),
                n,
            )
        )

    def can_fit(self, n: int, free_space: int, above: int = 0) -> bool:
        """Return whether some `n` entries larger than `above` fit into `free_space` together."""
        smallest = self.smallest(n, above)
        return len(smallest) == n and sum(smallest) <= free_space


def pack(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Pack items into bins, returned as lists of indexes into `lengths`. Lengths must be from 1 to `capacity`."""
    fixed_bins, remaining_items = reduce_by_dominance(lengths, capacity)
    bins, bins_by_space = [], _SizeIndex()
    for item in sorted(remaining_items, key=lengths.__getitem__, reverse=True):
        if best_fit := bins_by_space.smallest(1, above=lengths[item] - 1):
            free_space = best_fit[0]
            bin_id = bins_by_space.take(best_fit[0])
        else:
            free_space, bin_id = capacity, len(bins)
            bins.append([])
        bins[bin_id].append(item)
        bins_by_space.add(free_space - lengths[item], bin_id)
    return fixed_bins + bins


def reduce_by_dominance(
    lengths: Sequence[int], capacity: int
) -> tuple[list[list[int]], list[int]]:
    """Return the bins of up to three items that are provably part of an optimal packing, and the remaining items."""
    unpacked = _SizeIndex(lengths)
    fixed_bins = []
    prev_n_fixed = None
    if unpacked.sizes and not 0 < unpacked.sizes[0] <= unpacked.sizes[-1] <= capacity:
        raise ValueError(f"lengths must be from 1 to {capacity}")
    while len(fixed_bins) != prev_n_fixed:
        prev_n_fixed = len(fixed_bins)
        for length in unpacked.sizes[::-1]:
            fill_sizes = None
            while unpacked.count(length):
                item = unpacked.take(length)
                # Fixing bins only removes alternatives, so a set stays dominant while its lengths are available.
                if fill_sizes is None or any(
                    unpacked.count(size) < fill_sizes.count(size) for size in fill_sizes
                ):
                    fill_sizes = _find_dominant_filling(unpacked, capacity - length)
                if fill_sizes is None:
                    unpacked.add(length, item)
                    break
                fixed_bins.append([item, *map(unpacked.take, fill_sizes)])
    return fixed_bins, sorted(set(range(len(lengths))).difference(*fixed_bins))


def _find_dominant_filling(
    unpacked: _SizeIndex, free_space: int
) -> tuple[int, ...] | None:
    """Return the lengths of up to two items that provably dominate every other way to fill `free_space`, or None."""
    first = unpacked.largest(free_space)
    if first is None:
        return ()
    if first == free_space or not unpacked.can_fit(2, free_space):
        return (first,)
    if unpacked.can_fit(3, free_space):
        return None
    second = unpacked.largest(free_space - first, besides=first)
    if second is not None:
        return (
            None if unpacked.can_fit(2, free_space, above=second) else (first, second)
        )
    small_sizes = unpacked.sizes[: bisect_right(unpacked.sizes, free_space // 2)]
    has_better_pair = any(
        size + (unpacked.largest(free_space - size, besides=size) or 0) > first
        for size in small_sizes
    )
    return None if has_better_pair else (first,)
