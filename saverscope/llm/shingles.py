"""Shingle sets, their corpus-wide ordering, and the prefixes used for prefix filtering.

Shingles are ordered from rare to common. Any global ordering gives the same join result, but this
one keeps boilerplate out of the prefixes, where it would make unrelated texts candidate pairs.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa

from saverscope.llm.batches import ColumnBatch
from saverscope.llm.hashing import HashLookup, distinct, hash_ngrams, hash_words

SHINGLE_STATS_SCHEMA = (
    "doc_id long, text_key binary, text_bytes long, n_shingles long, sketch array<long>,"
    " shingle long, holders long, cell long"
)
PREFIX_SCHEMA = "set_id long, size long, shingle long, cell long"

_NORMALIZATION_TABLE = bytes.maketrans(
    f"{string.ascii_uppercase}\t\n\v\f\r".encode(),
    f"{string.ascii_lowercase}     ".encode(),
)
# A shingle is only counted in batches where at least this many distinct texts contain it.
_MIN_BATCH_FREQUENCY = 3


def build_shingle_sets(texts: Sequence[bytes], n: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct `n`-word shingle hashes; a shorter text is one shingle."""
    word_hashes = hash_words([text.translate(_NORMALIZATION_TABLE) for text in texts])
    return [
        distinct(hash_ngrams(hashes, min(n, len(hashes)) or 1))
        for hashes in word_hashes
    ]


class ShingleOrder:
    """Orders shingles by their counted document frequency, then by hash."""

    def __init__(self, common_shingles: pa.Table) -> None:
        common_shingles = common_shingles.sort_by("shingle")
        self._common = HashLookup(common_shingles["shingle"].to_numpy())
        self._holders = common_shingles["holders"].to_numpy()
        self._cells = common_shingles["cell"].to_numpy()

    def arrange(self, sorted_hashes: np.ndarray) -> np.ndarray:
        """Return the indices that reorder ascending hashes into the global shingle order."""
        doc_freqs = np.zeros(len(sorted_hashes), np.int64)
        found, lookup_indices = self._common.find(sorted_hashes)
        doc_freqs[found] = self._holders[lookup_indices]
        return np.argsort(doc_freqs, kind="stable")

    def cells(self, shingles: np.ndarray) -> np.ma.MaskedArray:
        """Return the cell that groups the sets containing each common shingle; mask the rest."""
        cells = np.ma.masked_all(len(shingles), np.int64)
        found, lookup_indices = self._common.find(shingles)
        cells[found] = self._cells[lookup_indices]
        return cells


def take_census(batch: pa.RecordBatch, n: int) -> Iterator[ColumnBatch]:
    """Yield one row per document with its set size and sketch, then one per common shingle."""
    set_ids, shingle_sets, row_to_set = _distinct_shingle_sets(batch, n)
    sizes = np.array([len(shingle_set) for shingle_set in shingle_sets])
    sketches = pa.array(map(_build_bitmap_sketch, shingle_sets), pa.list_(pa.int64()))
    yield {
        **{name: batch[name] for name in ("doc_id", "text_key", "text_bytes")},
        "n_shingles": sizes[row_to_set],
        "sketch": sketches.take(row_to_set),
    }

    shingles = np.concatenate(shingle_sets)
    sorted_hashes = np.sort(shingles)
    lag = _MIN_BATCH_FREQUENCY - 1
    common_shingles = distinct(
        sorted_hashes[lag:][sorted_hashes[lag:] == sorted_hashes[:-lag]]
    )
    found, lookup_indices = HashLookup(common_shingles).find(shingles)
    _, first_indices, doc_freqs = np.unique(
        lookup_indices, return_index=True, return_counts=True
    )
    first_set_indices = np.searchsorted(
        np.cumsum(sizes), found[first_indices], side="right"
    )
    yield {
        "shingle": common_shingles,
        "holders": doc_freqs,
        "cell": set_ids[first_set_indices],
    }


def emit_prefix_shingles(
    batch: pa.RecordBatch, n: int, threshold: Fraction, order: ShingleOrder
) -> Iterator[ColumnBatch]:
    """Yield one row per shingle in each set's prefix; see `min_prefix_overlap_sql`.

    Two matching sets share at least one shingle in their prefixes of length size - overlap + 1,
    and one more for each element added to both prefixes (Wang, Li and Feng, "Can We Beat the Prefix
    Filtering?", 2012). Extending them by a third filters out chance matches and short quotations.
    """
    set_ids, shingle_sets, _ = _distinct_shingle_sets(batch, n)
    prefixes = []
    extension_ratio = _prefix_extension_ratio(threshold)
    for hashes in shingle_sets:
        length = (
            len(hashes)
            - math.ceil(threshold * len(hashes))
            + 1
            + math.floor(extension_ratio * len(hashes))
        )
        prefixes.append(hashes[order.arrange(hashes)[:length]])
    lengths = [len(prefix) for prefix in prefixes]
    shingles = np.concatenate(prefixes)
    yield {
        "set_id": np.repeat(set_ids, lengths),
        "size": np.repeat([len(hashes) for hashes in shingle_sets], lengths),
        "shingle": shingles,
        "cell": order.cells(shingles),
    }


def min_prefix_overlap_sql(size: str, threshold: Fraction) -> str:
    """Return SQL for the minimum overlap between a set's prefix and that of any matching set."""
    numerator, denominator = (
        threshold * _prefix_extension_ratio(threshold)
    ).as_integer_ratio()
    return f"(decimal({size}) * {numerator}) div {denominator} + 1"


def overlap_upper_bound_sql(larger: str, smaller: str) -> str:
    """Return SQL for an upper bound on the overlap of two sets, given as (`size`, `sketch`) structs.

    Each bit set only in the larger set's sketch implies a shingle missing from the smaller set.
    """
    missing_bits = (
        f"bit_count(word & ~{smaller}.sketch[place % size({smaller}.sketch)])"
    )
    missing_per_word = f"transform({larger}.sketch, (word, place) -> {missing_bits})"
    return f"aggregate({missing_per_word}, {larger}.size, (rest, lacking) -> rest - lacking)"


def _build_bitmap_sketch(shingles: np.ndarray) -> np.ndarray:
    """Build a bitmap indexed by the hashes' low bits, sized at two to four bits per shingle."""
    bits = np.zeros(max(2 << len(shingles).bit_length(), 64), bool)
    bits[shingles & (len(bits) - 1)] = True
    return np.packbits(bits).view(np.int64)


def _prefix_extension_ratio(threshold: Fraction) -> Fraction:
    return (1 - threshold) / 3


def _distinct_shingle_sets(
    batch: pa.RecordBatch, n: int
) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    set_ids, first_rows, row_to_set = np.unique(
        batch["set_id"].to_numpy(), return_index=True, return_inverse=True
    )
    return (
        set_ids,
        build_shingle_sets(batch["text"].take(first_rows).to_pylist(), n),
        row_to_set,
    )
