"""Test unigram token counts against brute-force segmentation and the `tokenizers` library."""

from __future__ import annotations

from collections import Counter
from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, normalizers, pre_tokenizers

from saverscope.llm import queries
from saverscope.llm.token_counts import (
    WORD_START,
    UnigramModel,
    count_tokens,
    read_pieces,
    score_pretokens,
    build_trie_levels,
)
from tests.llm.corpus import (
    count_row_values,
    create_documents_df,
    make_edge_case_rows,
    add_extra_columns,
)

PIECES = {
    "a": -2.0,
    "b": -3.0,
    "ab": -4.0,
    "ba": -5.0,
    "aab": -5.5,
    "bab": -9.0,
    "éa": -1.0,
}
WORDS_STRATEGY = st.lists(st.text("abé", max_size=12)).map(sorted)


def score_words(words: list[str]) -> list[tuple[float, int]]:
    model = UnigramModel(PIECES | {WORD_START: 0.0})
    return list(zip(*score_pretokens("".join(f" {word}" for word in words), model)))


@cache
def best_score(text: str) -> float:
    candidates = PIECES.items() | {(text[:1], min(PIECES.values()) - 10)}
    matches = [(piece, score) for piece, score in candidates if text.startswith(piece)]
    split_scores = (score + best_score(text[len(piece) :]) for piece, score in matches)
    return max(split_scores) if text else 0.0


@settings(database=None, deadline=None)
@given(WORDS_STRATEGY)
def test_scores_match_brute_force_segmentation(words):
    assert [score for score, _ in score_words(words)] == [
        best_score(word) for word in words
    ]


@settings(database=None, deadline=None)
@given(WORDS_STRATEGY)
def test_trie_has_one_node_per_distinct_prefix(words):
    lengths = np.array(list(map(len, words)), int)
    code_points = np.array(list(map(ord, "".join(words))), int)
    levels = build_trie_levels(code_points, np.cumsum(lengths) - lengths, lengths)
    prefixes = {word[: end + 1] for word in words for end in range(len(word))}
    assert sum(len(level.parents) for level in levels) == len(prefixes)


@pytest.mark.parametrize("times", [1, 200])
def test_ties_and_unknown_characters_in_short_and_long_pretokens(times):
    # The word-start marker adds one token with a score of 0.
    expected = {"ba?": (-24.0, 2), "a🙂ab?": (-44.0, 7), "éa?": (-20.0, 2)}
    assert score_words([word * times for word in expected]) == [
        (score * times, 1 + count * times) for score, count in expected.values()
    ]


def test_counts_match_reference_unigram_tokenizer(spark, sample_dir, monkeypatch):
    monkeypatch.setattr("saverscope.llm.token_counts._BATCH_BYTES", 100_000)
    pieces = read_pieces(queries.tokenizer_path(queries.TOKEN_COUNT_MODEL))
    byte_pieces = [(f"<0x{byte:02X}>", min(pieces.values())) for byte in range(256)]
    vocabulary = [("<unk>", 0.0), *byte_pieces, *pieces.items()]
    tokenizer = Tokenizer(models.Unigram(vocabulary, unk_id=0, byte_fallback=True))
    tokenizer.normalizer = normalizers.Prepend(WORD_START)
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace(prepend_scheme="never")

    def expected_counts(rows) -> Counter:
        return Counter(
            (doc_id, len(tokenizer.encode(text or ""))) for doc_id, text in rows
        )

    sample_rows = (
        queries.read_table(spark, sample_dir).select("doc_id", "text").collect()
    )
    counts_df = queries.unigram_token_counts(spark, sample_dir)
    assert count_row_values(counts_df, "doc_id", "n_tokens") == expected_counts(
        sample_rows
    )
    edge_case_df = add_extra_columns(
        create_documents_df(spark, make_edge_case_rows()), "n_tokens"
    )
    assert count_row_values(
        count_tokens(edge_case_df, pieces), "doc_id", "n_tokens"
    ) == expected_counts(make_edge_case_rows())


def test_empty_text_table_and_vocabulary(spark):
    counts_df = count_tokens(create_documents_df(spark, [(1, None), (2, "")]), PIECES)
    assert sorted(map(tuple, counts_df.collect())) == [(1, 0, 0, 0.0), (2, 0, 0, 0.0)]
    assert count_tokens(create_documents_df(spark, []), PIECES).count() == 0
    with pytest.raises(ValueError):
        count_tokens(create_documents_df(spark, []), {})
