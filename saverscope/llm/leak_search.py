"""Search a batch of texts for leaked benchmark items from one index shard."""

from __future__ import annotations

import re
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from saverscope.llm.hashing import distinct, hash_ngrams, hash_words
from saverscope.llm.wand import BlockMaxIndex

# Fixed-point scale: the integer impact in the index that represents a score of 1.
SCORE_SCALE = 1 << 20
# A word counts as matched when it is part of a matching n-gram of this size.
_VERIFICATION_NGRAM_SIZE = 4

_SEPARATORS = (string.punctuation + string.whitespace).encode()
_SEPARATORS_TO_SPACES = bytes.maketrans(_SEPARATORS, b" " * len(_SEPARATORS))
# Non-ASCII whitespace and punctuation: Latin-1, General Punctuation, and CJK.
_UNICODE_SEPARATOR_PATTERN = re.compile(r"[\x80-\xbf -⁯　-〿！-／：-？]")


@dataclass(frozen=True)
class LeakRules:
    """Settings for retrieving candidate items per passage and verifying them as leaks."""

    # N-gram size of the index terms. With unigrams, every passage weakly matches every item.
    term_words: int = 2
    # Passages are sliding windows of 2 * stride words with 50% overlap.
    stride: int = 64
    # Scores are normalized so an item's own text scores 1, or `full_terms` terms of a longer item.
    threshold: float = 0.35
    full_terms: int = 24
    k1: float = 1.2
    b: float = 0.75
    # Minimum fraction of a question's or answer's words that must match, and minimum match count.
    min_overlap: float = 0.6
    min_words: int = 8
    # A contiguous match of this many words is a leak regardless of the overlap fraction.
    excerpt_words: int = 13

    def __post_init__(self) -> None:
        if min(self.term_words, self.stride, self.threshold, self.full_terms) <= 0:
            raise ValueError(
                "term_words, stride, threshold and full_terms must be positive"
            )


class BenchmarkItem(NamedTuple):
    """A benchmark item's word hashes (question first), index terms and term impacts."""

    item_id: int | None
    words: np.ndarray
    question_words: int
    terms: np.ndarray
    impacts: np.ndarray


class Leak(NamedTuple):
    item_id: int | None
    leak: str
    score: float
    question_overlap: float | None
    answer_overlap: float | None
    longest_run: int


def hash_normalized_words(texts: Sequence[bytes]) -> list[np.ndarray]:
    """Return the word hashes of each text, ignoring case and punctuation."""

    def normalize(text: bytes) -> bytes:
        if text.isascii():
            return text.lower()
        return (
            _UNICODE_SEPARATOR_PATTERN.sub(" ", text.decode(errors="replace"))
            .casefold()
            .encode()
        )

    return hash_words(
        [normalize(text).translate(_SEPARATORS_TO_SPACES) for text in texts]
    )


class LeakSearch:
    """An inverted index of benchmark items, with their word hashes for verifying candidates."""

    def __init__(self, items: Sequence[BenchmarkItem], rules: LeakRules) -> None:
        self._rules = rules
        self._items = [
            (item.item_id, item.words, item.question_words) for item in items
        ]
        self._index = BlockMaxIndex(
            np.concatenate([item.terms for item in items]),
            np.repeat(np.arange(len(items)), [len(item.terms) for item in items]),
            np.concatenate([item.impacts for item in items]),
        )

    def leaks(self, texts: Sequence[bytes]) -> Iterator[tuple[int, Leak]]:
        """Yield (text index, leak) for each benchmark item leaked in each text."""
        stride = self._rules.stride
        for text_idx, words in enumerate(hash_normalized_words(texts)):
            hits_by_item: dict[int, list[tuple[int, int]]] = {}
            for passage, item_idx, score in self._retrieve(words):
                hits_by_item.setdefault(item_idx, []).append((passage, score))
            for item_idx, hits in hits_by_item.items():
                margin = len(self._items[item_idx][1])
                start = hits[0][0] * stride - margin
                end = (hits[-1][0] + 2) * stride + margin
                max_score = max(score for _, score in hits) / SCORE_SCALE
                if leak := self._verify(
                    item_idx, words[max(start, 0) : end], max_score
                ):
                    yield text_idx, leak

    def _retrieve(self, words: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Query the index with each passage and yield (passage, item, score) in passage order."""
        index = self._index
        threshold = round(self._rules.threshold * SCORE_SCALE)
        positions, terms = index.terms.find(hash_ngrams(words, self._rules.term_words))
        pairs = (positions // self._rules.stride) << 32 | terms
        prev_passage_pairs = pairs[pairs >> 32 > 0] - (1 << 32)
        pairs = distinct(np.concatenate([pairs, prev_passage_pairs]))
        passages, terms = pairs >> 32, pairs & 0xFFFFFFFF
        # Vectorize the first WAND pivot check across all passages. Most have no pivot.
        candidate_passages = np.flatnonzero(
            np.bincount(passages, index.term_max[terms]) >= threshold
        )
        starts, ends = np.searchsorted(
            passages, [candidate_passages, candidate_passages + 1]
        )
        for passage, start, end in zip(candidate_passages.tolist(), starts, ends):
            for item_idx, score in index.search(terms[start:end], threshold):
                yield passage, item_idx, score

    def _verify(self, item_idx: int, context: np.ndarray, score: float) -> Leak | None:
        rules, (item_id, words, question_words) = self._rules, self._items[item_idx]
        parts = np.split(words, [question_words])
        question_mask, answer_mask = (
            _matched_word_mask(part, context) for part in parts
        )
        overlaps = [
            float(mask.mean()) if len(mask) else None
            for mask in (question_mask, answer_mask)
        ]
        has_question, has_answer = (
            (overlap or 0) >= rules.min_overlap for overlap in overlaps
        )
        min_matches = max(min(rules.min_words, len(words)), _VERIFICATION_NGRAM_SIZE)
        longest_run = _longest_match_length(words, context)
        if has_question and question_mask.sum() + answer_mask.sum() >= min_matches:
            leak_type = "question_and_answer" if has_answer else "question"
        elif longest_run >= rules.excerpt_words:
            leak_type = "excerpt"
        else:
            return None
        return Leak(item_id, leak_type, score, *overlaps, longest_run)


def _match_ngrams(words: np.ndarray, context: np.ndarray) -> tuple[np.ndarray, int]:
    """Return a mask of the n-grams of `words` that occur in `context`, and the n-gram size."""
    ngram_size = min(_VERIFICATION_NGRAM_SIZE, len(words))
    ngrams = hash_ngrams(words, ngram_size)
    context_ngrams = np.sort(hash_ngrams(context, ngram_size))
    return (
        np.searchsorted(context_ngrams, ngrams, "right")
        > np.searchsorted(context_ngrams, ngrams),
        ngram_size,
    )


def _matched_word_mask(words: np.ndarray, context: np.ndarray) -> np.ndarray:
    if not len(words):
        return np.zeros(0, bool)
    matched, ngram_size = _match_ngrams(words, context)
    return np.convolve(matched, np.ones(ngram_size, int)) > 0


def _longest_match_length(words: np.ndarray, context: np.ndarray) -> int:
    matched, ngram_size = _match_ngrams(words, context)
    max_consecutive = (
        int(np.diff(np.flatnonzero(np.concatenate([[True], ~matched, [True]]))).max())
        - 1
    )
    return max_consecutive + ngram_size - 1 if max_consecutive else 0
