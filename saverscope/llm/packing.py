"""Best-fit-decreasing bin packing over a histogram of item sizes."""

from __future__ import annotations

import random
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

# (size, count) pairs in descending order of size.
Histogram = Sequence[tuple[int, int]]


class Placement(NamedTuple):
    """Assigns items `first` to `last` (inclusive) of a given `size` to `bin`."""

    size: int
    first: int
    last: int
    bin: int


def best_fit_decreasing(histogram: Histogram, capacity: int) -> list[Placement]:
    """Assign each item to the fullest bin that fits it, opening a new bin if none does.

    The chosen bin remains the best fit for items of the same size until they no longer fit, so
    equal-sized items are placed in batches. An item larger than `capacity` gets its own bin.
    """
    placements = []
    open_bins = _OpenBinTreap()
    n_bins = 0
    for size, count in histogram:
        n_placed = 0
        while n_placed < count:
            free_space, bin_id = open_bins.take_tightest(size) or (capacity, n_bins)
            n_bins = max(n_bins, bin_id + 1)
            batch_size = (
                min(count - n_placed, max(free_space // size, 1)) if size else count
            )
            placements.append(
                Placement(size, n_placed, n_placed + batch_size - 1, bin_id)
            )
            open_bins.add(free_space - batch_size * size, bin_id)
            n_placed += batch_size
    return placements


def find_min_capacity(histogram: Histogram, max_bins: int) -> int:
    """Return a capacity where best-fit-decreasing fits in `max_bins` bins but one less does not.

    Items larger than the average bin load take a bin each, so the lower bound for the search is
    computed from the remaining items.
    """

    def is_feasible(capacity: int) -> bool:
        return all(
            placement.bin < max_bins
            for placement in best_fit_decreasing(histogram, capacity)
        )

    remaining_size = sum(size * count for size, count in histogram)
    free_bins = max_bins
    for size, count in histogram:
        if size * free_bins <= remaining_size:
            break
        remaining_size = remaining_size - size * count
        free_bins = free_bins - count
    lower_bound = max(-(-remaining_size // free_bins), 1) - 1
    step = 1
    while not is_feasible(lower_bound + step):
        lower_bound, step = lower_bound + step, step * 2
    while step > 1:
        step //= 2
        if not is_feasible(lower_bound + step):
            lower_bound += step
    return lower_bound + 1


@dataclass(slots=True)
class _TreapNode:
    key: tuple[int, int]
    priority: float
    left: _TreapNode | None = None
    right: _TreapNode | None = None


class _OpenBinTreap:
    """A treap (randomized binary search tree) of open bins, keyed by free space."""

    def __init__(self) -> None:
        self._root: _TreapNode | None = None
        self._priorities = random.Random(0)

    def add(self, free_space: int, bin_id: int) -> None:
        left, right = _split_treap(self._root, (free_space, bin_id))
        self._root = _merge_treaps(
            _merge_treaps(
                left, _TreapNode((free_space, bin_id), self._priorities.random())
            ),
            right,
        )

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Pop the best-fit bin for `size` as (free_space, bin_id). Ties go to the oldest bin."""
        node, best_key = self._root, None
        while node:
            if node.key[0] >= size:
                best_key, node = node.key, node.left
            else:
                node = node.right
        if best_key:
            left, right = _split_treap(self._root, best_key)
            self._root = _merge_treaps(
                left, _split_treap(right, (best_key[0], best_key[1] + 1))[1]
            )
        return best_key


def _split_treap(
    node: _TreapNode | None, key: tuple[int, int]
) -> tuple[_TreapNode | None, _TreapNode | None]:
    """Split a treap into one with keys < `key` and one with keys >= `key`."""
    if node is None:
        return None, None
    if node.key < key:
        node.right, right = _split_treap(node.right, key)
        return node, right
    left, node.left = _split_treap(node.left, key)
    return left, node


def _merge_treaps(
    left: _TreapNode | None, right: _TreapNode | None
) -> _TreapNode | None:
    if left is None or right is None:
        return left or right
    if left.priority > right.priority:
        left.right = _merge_treaps(left.right, right)
        return left
    right.left = _merge_treaps(left, right.left)
    return right
