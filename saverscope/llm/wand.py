"""An inverted index that uses block-max WAND to find all items that meet a score threshold.

The method is that of Ding and Suel, "Faster Top-k Document Retrieval Using Block-Max Indexes"
(2011), with a fixed threshold in place of the k-th best score. Blocks cover the same item range in
every posting list, as in Dimopoulos, Nepomnyachiy and Suel, "A Candidate Filtering Mechanism for
Fast Top-k Query Processing on Modern CPUs" (2013). The upper bounds of all blocks can then be
computed in one vectorized sum, and the cursors skip straight to blocks that may contain a match.
"""

from __future__ import annotations

import sys
from bisect import bisect_left
from collections.abc import Iterator
from operator import attrgetter

import numpy as np

from saverscope.llm.hashing import HashLookup

_EXHAUSTED = sys.maxsize


class BlockMaxIndex:
    """An index of (term hash, item ID, impact) postings. An item's score is the sum of its impacts.

    Impacts are integers, so upper bounds and scores do not depend on summation order.
    """

    def __init__(
        self,
        terms: np.ndarray,
        items: np.ndarray,
        impacts: np.ndarray,
        block_size: int = 8,
    ) -> None:
        order = np.lexsort((items, terms))
        hashes, term_starts = np.unique(terms[order], return_index=True)
        self.terms = HashLookup(hashes)
        self.items = items[order].astype(np.int32)
        self.impacts = impacts[order].astype(np.int32)
        self.term_max = np.maximum.reduceat(self.impacts, term_starts)

        block_numbers = self.items // block_size
        block_starts = np.union1d(
            term_starts, np.flatnonzero(np.diff(block_numbers)) + 1
        )
        self.block_number = block_numbers[block_starts]
        self.block_max = np.maximum.reduceat(self.impacts, block_starts)
        self.block_start = np.append(block_starts, len(order))
        self.first_block = np.append(
            np.searchsorted(block_starts, term_starts), len(block_starts)
        )

    def search(self, terms: np.ndarray, threshold: int) -> Iterator[tuple[int, int]]:
        """Yield (item, score) for items scoring at least `threshold` on the distinct term IDs."""
        starts = self.first_block[terms]
        counts = self.first_block[terms + 1] - starts
        blocks = np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(
            counts.sum()
        )
        block_numbers = self.block_number[blocks]
        for block_number in np.flatnonzero(
            np.bincount(block_numbers, self.block_max[blocks]) >= threshold
        ):
            cursors = [
                _PostingCursor(self, block)
                for block in blocks[block_numbers == block_number].tolist()
            ]
            yield from _wand_search(cursors, threshold)


class _PostingCursor:
    """A cursor over one block of a term's posting list. `bound` is the block's maximum impact."""

    __slots__ = ("_index", "_place", "_end", "item", "bound")

    def __init__(self, index: BlockMaxIndex, block: int) -> None:
        self._index = index
        self.bound = index.block_max.item(block)
        self._place = index.block_start.item(block)
        self._end = index.block_start.item(block + 1)
        self.item = index.items.item(self._place)

    def impact(self) -> int:
        return self._index.impacts.item(self._place)

    def advance(self, item: int) -> None:
        """Move to the first posting at or after `item`."""
        self._place = bisect_left(self._index.items, item, self._place, self._end)
        self.item = (
            self._index.items.item(self._place)
            if self._place < self._end
            else _EXHAUSTED
        )


def _wand_search(
    cursors: list[_PostingCursor], threshold: int
) -> Iterator[tuple[int, int]]:
    """Yield (item, score) for items that reach `threshold`, using WAND pivoting.

    The pivot is scored once all preceding cursors point to it. Skipped items cannot qualify.
    """
    while leading_cursors := _get_cursors_through_pivot(cursors, threshold):
        target = pivot = leading_cursors[-1].item
        if leading_cursors[0].item == pivot:
            score = sum(cursor.impact() for cursor in leading_cursors)
            if score >= threshold:
                yield pivot, score
            target += 1
        for cursor in leading_cursors:
            cursor.advance(target)


def _get_cursors_through_pivot(
    cursors: list[_PostingCursor], threshold: int
) -> list[_PostingCursor]:
    """Sort the cursors in place and return those at or before the pivot.

    The pivot is the first item at which the cumulative upper bound reaches `threshold`.
    """
    cursors.sort(key=attrgetter("item"))
    upper_bound = 0
    for cursor in cursors:
        upper_bound += cursor.bound
        if upper_bound >= threshold and cursor.item != _EXHAUSTED:
            return [other for other in cursors if other.item <= cursor.item]
    return []
