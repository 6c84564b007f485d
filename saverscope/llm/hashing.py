"""Vectorized 64-bit hashing of words and word n-grams."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

# The multipliers of the SplitMix64 generator.
_GOLDEN, _MIX_1, _MIX_2 = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def hash_words(texts: Sequence[bytes]) -> list[np.ndarray]:
    """Return the hashes of the space-separated words in each text."""
    joined = b" ".join([b"", *texts, b" " * 8])
    in_word = np.frombuffer(joined, np.uint8) != ord(" ")
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]
    uint64_windows = np.ndarray(len(joined) - 7, "<u8", joined, strides=(1,))

    def hash_chunks(start: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        chunks = uint64_windows[start] & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        return _mix_bits(_mix_bits(chunks) + remaining_bytes.astype(np.uint64))

    hashes = hash_chunks(starts, lengths)
    long_words = np.flatnonzero(lengths > 8)
    extra_chunk_counts = (lengths[long_words] - 1) // 8
    first_chunk_indices = np.cumsum(extra_chunk_counts) - extra_chunk_counts
    word_indices = np.repeat(long_words, extra_chunk_counts)
    byte_offsets = 8 * (
        np.arange(len(word_indices))
        - np.repeat(first_chunk_indices, extra_chunk_counts)
        + 1
    )
    extra_chunk_hashes = hash_chunks(
        starts[word_indices] + byte_offsets, lengths[word_indices] - byte_offsets
    )
    hashes[long_words] += np.add.reduceat(extra_chunk_hashes, first_chunk_indices)

    ends = np.searchsorted(
        starts, np.cumsum([len(text) + 1 for text in texts])
    ).tolist()
    signed_hashes = hashes.view(np.int64)
    return [signed_hashes[start:end] for start, end in zip([0, *ends], ends)]


def hash_ngrams(word_hashes: np.ndarray, n: int) -> np.ndarray:
    """Return the hash of every word n-gram, in text order."""
    num_ngrams = max(len(word_hashes) - n + 1, 0)
    hashes = word_hashes[:num_ngrams].copy()
    for offset in range(1, n):
        hashes *= _GOLDEN.view(np.int64)
        hashes += word_hashes[offset : offset + num_ngrams]
    return hashes


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order, several times faster than `np.unique`."""
    sorted_values = np.sort(values)
    is_first = np.ones(len(sorted_values), bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=is_first[1:])
    return sorted_values[is_first]


class HashLookup:
    """Binary search over sorted hashes, with a bitmap prefilter that rejects most misses."""

    def __init__(self, sorted_hashes: np.ndarray) -> None:
        self._ordered = sorted_hashes
        self._mask = (16 << len(sorted_hashes).bit_length()) - 1
        self._flags = np.zeros(self._mask + 1, bool)
        self._flags[sorted_hashes & self._mask] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the matching hashes in `hashes` and in the sorted array."""
        candidates = np.flatnonzero(self._flags[hashes & self._mask])
        positions = np.searchsorted(self._ordered, hashes[candidates])
        is_match = self._ordered.take(positions, mode="clip") == hashes[candidates]
        return candidates[is_match], positions[is_match]


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values ^= values >> np.uint64(30)
    values *= _MIX_1
    values ^= values >> np.uint64(27)
    values *= _MIX_2
    values ^= values >> np.uint64(31)
    return values
