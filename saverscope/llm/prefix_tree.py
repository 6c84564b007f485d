"""Jaccard similarity join of two bounded collections of ordered sets using a prefix tree.

The build side is indexed in a path-compressed trie. The probe sets traverse it together, each
tracking its running overlap, so a prefix shared by many indexed sets is compared only once. A probe
is pruned at a subtree when its remaining elements, or those on the subtree's longest path, are too
few to reach the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from fractions import Fraction
from itertools import batched

import numpy as np

# Memory limit for the element-by-probe membership matrix.
_MAX_MATRIX_BYTES = 32 << 20


@dataclass(slots=True)
class _TrieNode:
    edge: np.ndarray
    # Pruning bounds for the subtree: maximum path length from this edge on, and minimum set size.
    longest: int
    smallest: int
    # (set index, size) of each set whose path ends at this node.
    ending: Sequence[tuple[int, int]] = ()
    children: list[_TrieNode] = field(default_factory=list)


def find_similar_sets(
    paths: Sequence[np.ndarray],
    sizes: np.ndarray,
    build_ids: np.ndarray,
    probe_ids: np.ndarray,
    threshold: Fraction,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (build id, matching probe ids) for sets with Jaccard similarity >= `threshold`.

    `build_ids` and `probe_ids` index into `paths`, which stores each set as sorted 0-based element
    ids. A path may omit elements that occur in no other set; `sizes` still counts them.
    """
    numerator, denominator = threshold.as_integer_ratio()
    lengths = np.array([len(path) for path in paths])
    is_candidate = (lengths * denominator >= sizes * numerator) & (lengths > 0)
    build_ids = build_ids[is_candidate[build_ids]]
    probe_ids = probe_ids[is_candidate[probe_ids]]
    if not len(build_ids):
        return
    root = _build_trie(paths, sizes, lengths, build_ids)
    n_elements = 1 + max(int(path[-1]) for path in paths if len(path))
    for batch in batched(probe_ids, max(_MAX_MATRIX_BYTES // n_elements, 1)):
        batch_ids = np.array(batch)
        matches = _search_trie(
            root,
            [paths[probe_id] for probe_id in batch],
            sizes[batch_ids],
            n_elements,
            threshold,
        )
        yield from (
            (set_id, batch_ids[match_indices]) for set_id, match_indices in matches
        )


def _build_trie(
    paths: Sequence[np.ndarray],
    sizes: np.ndarray,
    lengths: np.ndarray,
    set_ids: np.ndarray,
) -> _TrieNode:
    """Build a path-compressed trie over the sets in `set_ids`.

    In lexicographic order each subtree is a contiguous range, so its edge comes from the common
    prefix of the range's first and last paths.
    """
    sorted_ids = np.array(
        sorted(set_ids, key=lambda set_id: paths[set_id].astype(">u4").tobytes())
    )
    terminated_paths = np.concatenate(
        [segment for path in paths for segment in (path, [-1])]
    )
    offsets = np.cumsum(lengths + 1) - lengths - 1
    roots: list[_TrieNode] = []
    stack = [(roots, sorted_ids, 0)]
    while stack:
        siblings, subtree_ids, depth = stack.pop()
        first = paths[subtree_ids[0]]
        last = paths[subtree_ids[-1]]
        min_length = min(len(first), len(last))
        mismatches = np.flatnonzero(first[depth:min_length] != last[depth:min_length])
        end = depth + mismatches[0] if len(mismatches) else min_length
        node = _TrieNode(
            first[depth:end],
            lengths[subtree_ids].max() - depth,
            sizes[subtree_ids].min(),
        )
        siblings.append(node)
        next_elements = terminated_paths[offsets[subtree_ids] + end]
        boundaries = [
            0,
            *np.flatnonzero(next_elements[1:] != next_elements[:-1]) + 1,
            len(subtree_ids),
        ]
        for start, stop in zip(boundaries, boundaries[1:]):
            if next_elements[start] < 0:
                node.ending = [
                    (set_id, sizes[set_id]) for set_id in subtree_ids[start:stop]
                ]
            else:
                stack.append((node.children, subtree_ids[start:stop], end))
    return roots[0]


def _search_trie(
    root: _TrieNode,
    paths: Sequence[np.ndarray],
    sizes: np.ndarray,
    n_elements: int,
    threshold: Fraction,
) -> Iterator[tuple[int, np.ndarray]]:
    numerator, denominator = threshold.as_integer_ratio()

    def meets_threshold(overlap: np.ndarray, size_sum: np.ndarray) -> np.ndarray:
        return overlap * (numerator + denominator) >= size_sum * numerator

    lengths = [len(path) for path in paths]
    probe_indices = np.repeat(np.arange(len(paths)), lengths)
    element_ids = np.concatenate(paths)
    membership = np.zeros((n_elements, len(paths)), np.uint8)
    membership[element_ids, probe_indices] = 1
    sorted_keys = probe_indices * n_elements + element_ids
    end_offsets = np.cumsum(lengths)

    stack = [(root, np.arange(len(paths)), np.zeros(len(paths), np.int64))]
    while stack:
        node, active, overlap = stack.pop()
        if len(node.edge):
            n_remaining = end_offsets[active] - np.searchsorted(
                sorted_keys, active * n_elements + node.edge[0]
            )
            max_overlap = overlap + np.minimum(n_remaining, node.longest)
            is_candidate = meets_threshold(max_overlap, sizes[active] + node.smallest)
            if not is_candidate.any():
                continue
            active = active[is_candidate]
            edge_overlap = membership[node.edge, active[0] : active[-1] + 1].sum(
                axis=0, dtype=np.int32
            )
            overlap = overlap[is_candidate] + edge_overlap[active - active[0]]
        for set_id, size in node.ending:
            yield set_id, active[meets_threshold(overlap, sizes[active] + size)]
        stack.extend((child, active, overlap) for child in node.children)
