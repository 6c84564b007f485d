"""Count tokens under a unigram model using Viterbi dynamic programming over a trie.

A unigram tokenizer (Kudo, "Subword Regularization", 2018) segments each pre-token into the pieces
with the highest total log-probability. The best segmentation of a prefix does not depend on what
follows it, so a batch's distinct pre-tokens are inserted into a trie and each node's forward score
is computed once from its ancestors' scores. A document's count is the sum over its pre-tokens'
terminal nodes. The trie is built level by level as arrays. No shuffle is needed, and the tokens
are never materialized.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from saverscope.llm.batches import ColumnBatch, map_text_batches
from saverscope.llm.hashing import HashLookup

# SentencePiece marker for the space before a pre-token.
WORD_START = "▁"
# Limits the broadcast size. The largest public vocabularies have a quarter as many pieces.
MAX_PIECES = 1 << 20

# An unknown character scores this much below the least likely piece.
_UNKNOWN_PENALTY = 10.0
_BATCH_BYTES = 4 << 20
# A longer pre-token would be alone in its deepest trie levels, so it is scored with a scalar loop.
_MAX_TRIE_DEPTH = 128
# An odd number above all code points, and the code points at which UTF-8 needs one more byte.
_EDGES_PER_STATE = 0x110001
_UTF8_LENGTH_BOUNDARIES = (0, 0x80, 0x800, 0x10000)


def read_pieces(model_file: str) -> dict[str, float]:
    """Load the non-special pieces of a SentencePiece model with their log-probabilities.

    BPE models store merge ranks instead of probabilities. Their pieces are assigned Zipfian
    probabilities in vocabulary order, so the resulting counts only estimate the BPE token counts.
    """
    model = SentencePieceProcessor(model_file=model_file)
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    pieces = {
        model.id_to_piece(piece_id): model.get_score(piece_id)
        for piece_id in range(model.get_piece_size())
        if not any(check(piece_id) for check in special_checks)
    }
    if not all(score.is_integer() for score in pieces.values()):
        return pieces
    harmonic_sum = sum(1 / rank for rank in range(1, len(pieces) + 1))
    return {
        piece: -math.log(rank * harmonic_sum)
        for rank, piece in enumerate(pieces, start=1)
    }


def count_tokens(docs: DataFrame, pieces: Mapping[str, float]) -> DataFrame:
    """Return each row's `doc_id`, `n_pretokens`, `n_tokens` and segmentation `log_probability`.

    A pre-token begins at the start of the text and at every space, and is prefixed with
    `WORD_START`. Out-of-vocabulary characters fall back to one token per UTF-8 byte. Ties between
    equally likely segmentations go to the one with the longer last piece.

    Null or empty text yields zeros. Every row is counted regardless of its id, and columns other
    than `doc_id` and `text` are ignored.
    """
    if not 0 < len(pieces) <= MAX_PIECES:
        raise ValueError(f"The vocabulary must have between 1 and {MAX_PIECES} pieces")
    model_broadcast = docs.sparkSession.sparkContext.broadcast(UnigramModel(pieces))
    return map_text_batches(
        docs.select(col("doc_id").cast("long"), "text"),
        lambda batch: _count_batch_tokens(batch, model_broadcast.value),
        "doc_id long, n_pretokens long, n_tokens long, log_probability double",
        _BATCH_BYTES,
    )


class UnigramModel:
    """The vocabulary as an automaton with one state per piece prefix; -1 is the dead state."""

    def __init__(self, pieces: Mapping[str, float]) -> None:
        proper_prefixes = (piece[:end] for piece in pieces for end in range(len(piece)))
        self.prefixes = dict.fromkeys(proper_prefixes, -math.inf) | dict(pieces)
        self.scores = np.array([*self.prefixes.values(), -math.inf])
        self.unknown_score = min(pieces.values()) - _UNKNOWN_PENALTY
        states = {prefix: state for state, prefix in enumerate(self.prefixes)}
        edges = [
            (states[p[:-1]] * _EDGES_PER_STATE + ord(p[-1]), states[p])
            for p in states
            if p
        ]
        keys, self._targets = np.array(sorted(edges)).T.copy()
        self._edges = HashLookup(keys)

    def step(self, states: np.ndarray, characters: np.ndarray) -> np.ndarray:
        next_states = np.full(len(states), -1)
        found, edges = self._edges.find(states * _EDGES_PER_STATE + characters)
        next_states[found] = self._targets[edges]
        return next_states


class Level(NamedTuple):
    """The trie nodes at one depth, and the node index of each pre-token that reaches that depth."""

    parents: np.ndarray
    characters: np.ndarray
    pretokens: np.ndarray
    nodes: np.ndarray


def build_trie_levels(
    characters: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> Iterator[Level]:
    """Yield the trie level by level. Pre-tokens must be sorted so shared prefixes are adjacent."""
    pretokens = np.arange(len(starts))
    nodes = np.zeros(len(starts), np.int64)
    for depth in range(lengths.max(initial=0)):
        is_active = lengths[pretokens] > depth
        pretokens = pretokens[is_active]
        parents = nodes[is_active]
        level_chars = characters[starts[pretokens] + depth]
        is_new = np.diff(parents * _EDGES_PER_STATE + level_chars, prepend=-1) != 0
        nodes = np.cumsum(is_new) - 1
        yield Level(parents[is_new], level_chars[is_new], pretokens, nodes)


def score_pretokens(text: str, model: UnigramModel) -> tuple[np.ndarray, np.ndarray]:
    """Return the score and token count of each sorted, space-prefixed pre-token in `text`."""
    code_points = np.frombuffer(text.encode("utf-32-le"), "<i4")
    starts = np.flatnonzero(code_points == ord(" "))
    lengths = np.diff(starts, append=len(code_points))
    characters = np.where(code_points == ord(" "), ord(WORD_START), code_points)
    is_long = lengths > _MAX_TRIE_DEPTH
    final_scores = np.zeros(len(starts))
    final_counts = np.zeros(len(starts), np.int64)

    # Each node tracks its forward score, token count and partial piece matches. A partial match
    # holds the automaton state, plus the score and count of the ancestor where the piece started.
    scores = np.zeros(1)
    counts = np.zeros(1, np.int64)
    partial_matches = []
    for parents, level_chars, pretokens, nodes in build_trie_levels(
        characters, starts, lengths * ~is_long
    ):
        candidates = [(np.zeros_like(counts), scores, counts), *partial_matches]
        partial_matches = []
        scores = scores[parents] + model.unknown_score
        counts = counts[parents] + np.searchsorted(
            _UTF8_LENGTH_BOUNDARIES, level_chars, side="right"
        )
        for states, start_scores, start_counts in candidates:
            states = model.step(states[parents], level_chars)
            if states.max() >= 0:
                start_scores = start_scores[parents]
                start_counts = start_counts[parents]
                candidate_scores = start_scores + model.scores[states]
                counts = np.where(candidate_scores >= scores, start_counts + 1, counts)
                scores = np.maximum(scores, candidate_scores)
                partial_matches.append((states, start_scores, start_counts))
        final_scores[pretokens], final_counts[pretokens] = scores[nodes], counts[nodes]

    for i in np.flatnonzero(is_long):
        pretoken = WORD_START + text[starts[i] + 1 : starts[i] + lengths[i]]
        final_scores[i], final_counts[i] = _score_single_pretoken(pretoken, model)
    return final_scores, final_counts


def _score_single_pretoken(pretoken: str, model: UnigramModel) -> tuple[float, int]:
    score, count, partial_matches = 0.0, 0, []
    for character in pretoken:
        candidates = [("", score, count), *partial_matches]
        partial_matches = []
        score = score + model.unknown_score
        count = count + len(character.encode())
        for prefix, start_score, start_count in candidates:
            if (piece_score := model.prefixes.get(prefix + character)) is not None:
                if start_score + piece_score >= score:
                    score = start_score + piece_score
                    count = start_count + 1
                partial_matches.append((prefix + character, start_score, start_count))
    return score, count


def _count_batch_tokens(
    batch: pa.RecordBatch, model: UnigramModel
) -> Iterator[ColumnBatch]:
    texts = batch["text"]
    non_empty_rows = np.flatnonzero(pc.binary_length(texts))
    pretokens = pc.split_pattern(texts.take(non_empty_rows), " ")
    encoded = pretokens.flatten().dictionary_encode()
    sort_order = pc.sort_indices(encoded.dictionary)
    joined = b" ".join(
        [b"", *encoded.dictionary.take(sort_order).to_numpy(zero_copy_only=False)]
    )
    scores, counts = np.empty((2, len(sort_order)))
    scores[sort_order], counts[sort_order] = score_pretokens(
        joined.decode(errors="replace"), model
    )

    row_indices = non_empty_rows[pc.list_parent_indices(pretokens).to_numpy()]
    pretoken_ids = encoded.indices.to_numpy()
    yield {
        "doc_id": batch["doc_id"],
        "n_pretokens": np.bincount(row_indices, minlength=len(texts)),
        "n_tokens": np.bincount(row_indices, counts[pretoken_ids], len(texts)).astype(
            np.int64
        ),
        "log_probability": np.bincount(
            row_indices, scores[pretoken_ids], len(texts)
        ).astype(float),
    }
